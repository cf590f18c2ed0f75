"""Jobs over commit offsets: rendering, lookup, budgets, scans and backlog.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that need
running totals in offset order write intermediate tables when they are called.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.offsets import (
    offset_bytes,
    offset_increment,
    offset_to_text,
    text_to_offset,
)
from ..operators import batching
from ..operators.ranges import first_at_or_after, running_total
from ..sinks.storage import run_folder
from ..sources.changelog import between, read_after_progress, stored_offset, with_offset_metadata
from ..sources.tables import read_table
from ..streaming.batches import DEFAULT_MAX_EVENTS, Cut, Together, TransactionBatches
from ..streaming.source import change_rows, run_to_end

LSN = "cdc_start_lsn"


def _changes(spark, data_dir, name="adjustment_changes"):
    return read_table(spark, data_dir, name)


def first_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest offset (as text) and its row count; a fresh stream's first batch."""
    out = batching.first_offset(_changes(spark, data_dir), LSN)
    return out.select(offset_to_text("first_offset").alias("first_offset"), "n_rows")


FIRST_OFFSET_SQL = """
WITH m AS (SELECT min(cdc_start_lsn) AS o FROM adjustment_changes)
SELECT '0x' || lower(hex(m.o)) AS first_offset,
       (SELECT count(*) FROM adjustment_changes c WHERE c.cdc_start_lsn = m.o) AS n_rows
FROM m
"""

# Start offsets and row caps probed by the next-offset jobs.
PROBE_STARTS = ("0x000003265cac517c0000", "0x00000326833ad8f40000")
PROBE_CAPS = (100, 50000)


def _next_offset_table(spark, data_dir, rule, inclusive):
    probes = [(offset_bytes(start), cap) for start in PROBE_STARTS for cap in PROBE_CAPS]
    found = batching.next_offsets(_changes(spark, data_dir), LSN, probes, rule, inclusive)
    return found.select(
        offset_to_text("start").alias("start_offset"),
        "cap",
        offset_to_text("next_offset").alias("next_offset"),
        "n_rows",
    )


def next_offset_hard_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard row budget after each probe start: null when the next transaction is too big."""
    return _next_offset_table(spark, data_dir, "hard", inclusive=False)


def next_offset_soft_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft row budget after each probe start: the last transaction is taken whole."""
    return _next_offset_table(spark, data_dir, "soft", inclusive=False)


def next_offset_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard row budget in which rows at the start offset itself count."""
    return _next_offset_table(spark, data_dir, "hard", inclusive=True)


def _next_offset_sql(cmp: str, rule: str) -> str:
    probes = " UNION ALL ".join(
        f"SELECT '{s}' AS start_offset, {c} AS cap" for s in PROBE_STARTS for c in PROBE_CAPS
    )
    cond = "t.upto <= p.cap" if rule == "hard" else "t.upto - t.n + 1 <= p.cap"
    return f"""
WITH p AS ({probes}),
sizes AS (
  SELECT p.start_offset, p.cap, c.cdc_start_lsn AS o, count(*) AS n
  FROM p JOIN adjustment_changes c
    ON c.cdc_start_lsn {cmp} unhex(substr(p.start_offset, 3))
  GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY start_offset, cap ORDER BY o) AS upto FROM sizes),
ok AS (SELECT p.start_offset, p.cap, max(t.o) AS o, max(t.upto) AS upto
       FROM p LEFT JOIN t ON t.start_offset = p.start_offset AND t.cap = p.cap AND {cond}
       GROUP BY ALL)
SELECT start_offset, CAST(cap AS INTEGER) AS cap,
       '0x' || lower(hex(o)) AS next_offset, coalesce(upto, 0) AS n_rows
FROM ok
"""


NEXT_OFFSET_HARD_CAP_SQL = _next_offset_sql(">", "hard")
NEXT_OFFSET_SOFT_CAP_SQL = _next_offset_sql(">", "soft")
NEXT_OFFSET_INCLUSIVE_SQL = _next_offset_sql(">=", "hard")


def oversized_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions larger than the default batch budget (they stall a hard cap)."""
    return batching.oversized_transactions(_changes(spark, data_dir), LSN, DEFAULT_MAX_EVENTS)


OVERSIZED_TRANSACTIONS_SQL = f"""
SELECT '0x' || lower(hex(cdc_start_lsn)) AS "offset", count(*) AS n_rows
FROM adjustment_changes GROUP BY cdc_start_lsn HAVING count(*) > {DEFAULT_MAX_EVENTS}
"""


def batch_bounds(spark: SparkSession, data_dir: str, cap: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """Soft-capped drain of the adjustment changes with offsets as text."""
    return batching.drain_plan(_changes(spark, data_dir), LSN, [cap]).select(
        "batch_no",
        offset_to_text("start_offset").alias("start_offset"),
        offset_to_text("end_offset").alias("end_offset"),
        "n_rows",
    )


def bounded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive transaction-aligned batches under the default soft row budget."""
    return batch_bounds(spark, data_dir, DEFAULT_MAX_EVENTS)


def offset_to_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct offset as fixed-width hex text, with its row count."""
    return (
        _changes(spark, data_dir)
        .groupBy(LSN)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(offset_to_text(LSN).alias("offset_text"), "n_rows")
    )


OFFSET_TO_TEXT_SQL = """
SELECT '0x' || lower(hex(cdc_start_lsn)) AS offset_text, count(*) AS n_rows
FROM adjustment_changes GROUP BY cdc_start_lsn
"""


def text_to_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored progress offsets parsed from hex text back to binary (null if malformed)."""
    progress = read_table(spark, data_dir, "cdc_progress")
    return progress.select(
        "app_name", "table_name", text_to_offset("last_offset").alias("offset_value")
    )


TEXT_TO_OFFSET_SQL = """
SELECT app_name, table_name,
       CASE WHEN regexp_full_match(last_offset, '0[xX][0-9a-fA-F]{20}')
            THEN unhex(substr(last_offset, 3)) END AS offset_value
FROM cdc_progress
"""


def offset_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct change offset with its commit time (null if unmapped)."""
    offsets = _changes(spark, data_dir).select(LSN).distinct()
    times = read_table(spark, data_dir, "lsn_time_mapping").select(
        F.col("start_lsn").alias(LSN), F.col("tran_end_time").alias("commit_time")
    )
    return offsets.join(times, LSN, "left").select(
        offset_to_text(LSN).alias("offset_text"), "commit_time"
    )


OFFSET_TO_TIME_SQL = """
SELECT '0x' || lower(hex(o.cdc_start_lsn)) AS offset_text, m.tran_end_time AS commit_time
FROM (SELECT DISTINCT cdc_start_lsn FROM adjustment_changes) o
LEFT JOIN lsn_time_mapping m ON m.start_lsn = o.cdc_start_lsn
"""


def offset_increment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct offset and the next possible offset value (plus one, with carries)."""
    offsets = _changes(spark, data_dir).select(LSN).distinct()
    return offsets.select(
        offset_to_text(LSN).alias("offset_text"), offset_increment(LSN).alias("next_text")
    )


OFFSET_INCREMENT_SQL = """
WITH o AS (SELECT DISTINCT lower(hex(cdc_start_lsn)) AS h FROM adjustment_changes),
n AS (SELECT h, CAST(('0x' || h)::UHUGEINT + 1 AS UHUGEINT) % (CAST(1 AS UHUGEINT) << 80) AS v FROM o)
SELECT '0x' || h AS offset_text,
       '0x' || lpad(lower(to_hex(v)), 20, '0') AS next_text
FROM n
"""

# Application and table whose stored offset the lookup job returns.
LOOKUP_APP = "audit-append"
LOOKUP_TABLE = "adjustment_changes"


def offset_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored progress row of one application and table, compared exactly."""
    return stored_offset(read_table(spark, data_dir, "cdc_progress"), LOOKUP_APP, LOOKUP_TABLE)


OFFSET_LOOKUP_SQL = f"""
SELECT * FROM cdc_progress WHERE app_name = '{LOOKUP_APP}' AND table_name = '{LOOKUP_TABLE}'
"""

# End offset of a fresh stream's first read, and the increment read after it.
SCAN_START = "0x000003265cac517c0000"
SCAN_END = "0x00000326d9fb89c20000"


def scan_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """First read with no stored offset: every row up to and including an end offset."""
    return between(_changes(spark, data_dir), LSN, None, SCAN_START)


SCAN_INITIAL_SQL = f"""
SELECT * FROM adjustment_changes WHERE cdc_start_lsn <= unhex('{SCAN_START[2:]}')
"""


def scan_offset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """One increment: rows after a start offset up to and including an end offset."""
    return between(_changes(spark, data_dir), LSN, SCAN_START, SCAN_END)


SCAN_OFFSET_RANGE_SQL = f"""
SELECT * FROM adjustment_changes
WHERE cdc_start_lsn > unhex('{SCAN_START[2:]}') AND cdc_start_lsn <= unhex('{SCAN_END[2:]}')
"""

# Application whose customer stream restarts from its stored offset.
RESUME_APP = "cust-sync"


def scan_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer changes after the offset stored for the resuming application."""
    return read_after_progress(
        _changes(spark, data_dir, "cust_changes"),
        LSN,
        read_table(spark, data_dir, "cdc_progress"),
        RESUME_APP,
        "cust_changes",
    )


SCAN_RESUME_SQL = f"""
WITH p AS (SELECT unhex(substr(last_offset, 3)) AS o FROM cdc_progress
           WHERE app_name = '{RESUME_APP}' AND table_name = 'cust_changes'
             AND regexp_full_match(last_offset, '0[xX][0-9a-fA-F]{{20}}'))
SELECT c.* FROM cust_changes c
WHERE NOT EXISTS (SELECT 1 FROM p) OR c.cdc_start_lsn > (SELECT max(o) FROM p)
"""


def scan_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows plus offset text and commit time from the offset-to-time map."""
    return with_offset_metadata(
        _changes(spark, data_dir), LSN, read_table(spark, data_dir, "lsn_time_mapping")
    )


SCAN_WITH_METADATA_SQL = """
SELECT c.*, '0x' || lower(hex(c.cdc_start_lsn)) AS offset_text, m.tran_end_time AS commit_time
FROM adjustment_changes c LEFT JOIN lsn_time_mapping m ON m.start_lsn = c.cdc_start_lsn
"""


def changes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows per commit hour and operation, via the offset-to-time map.

    Rows are first counted per offset (map-side partial aggregation), so the
    join with the time map sees one row per transaction, not per change.
    """
    op = F.col("cdc_operation")
    per_offset = _changes(spark, data_dir).groupBy(LSN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(op == 1).alias("n_deletes"),
        F.count_if(op == 2).alias("n_inserts"),
        F.count_if(op == 4).alias("n_updates"),
    )
    times = read_table(spark, data_dir, "lsn_time_mapping").select(
        F.col("start_lsn").alias(LSN), "tran_end_time"
    )
    t = F.col("tran_end_time")
    hour = F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )
    return (
        per_offset.join(times, LSN, "left")
        .groupBy(hour.alias("hour"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_deletes").alias("n_deletes"),
            F.sum("n_inserts").alias("n_inserts"),
            F.sum("n_updates").alias("n_updates"),
        )
    )


CHANGES_PER_HOUR_SQL = """
SELECT date_trunc('hour', m.tran_end_time) AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE c.cdc_operation = 1) AS n_deletes,
       count(*) FILTER (WHERE c.cdc_operation = 2) AS n_inserts,
       count(*) FILTER (WHERE c.cdc_operation = 4) AS n_updates
FROM adjustment_changes c LEFT JOIN lsn_time_mapping m ON m.start_lsn = c.cdc_start_lsn
GROUP BY 1
"""

# Change tables a progress row can name.
CHANGE_TABLES = ("adjustment_changes", "cust_changes")


def replication_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored progress row, rows still waiting after its offset and the newest offset.

    Each progress row finds the first transaction after its stored offset with
    an as-of lookup over running totals, which compares no pairs.
    """
    progress = read_table(spark, data_dir, "cdc_progress").withColumn(
        "__o", text_to_offset("last_offset")
    )
    parts = []
    for name in CHANGE_TABLES:
        changes = _changes(spark, data_dir, name)
        total, newest = changes.agg(F.count(F.lit(1)), F.max(LSN)).first()
        mine = progress.where(F.col("table_name") == name)
        txn = running_total(batching.transaction_sizes(changes, LSN), [LSN], F.col("n_rows"), "upto")
        done = txn.select(F.col(LSN).alias("__o"), (F.col("upto") - F.col("n_rows")).alias("__done"))
        placed = first_at_or_after(mine, done, "__o", "__done", "__before", strict=True)
        pending = F.when(F.col("__o").isNull(), F.lit(total)).otherwise(
            F.lit(total) - F.coalesce(F.col("__before"), F.lit(total))
        )
        parts.append(
            placed.select(
                "app_name",
                "table_name",
                pending.cast("long").alias("pending_rows"),
                offset_to_text(F.lit(newest).cast("binary")).alias("newest_offset"),
            )
        )
    other = progress.where(~F.col("table_name").isin(*CHANGE_TABLES)).select(
        "app_name",
        "table_name",
        F.lit(None).cast("long").alias("pending_rows"),
        F.lit(None).cast("string").alias("newest_offset"),
    )
    out = other
    for p in parts:
        out = out.unionByName(p)
    return out


def _backlog_sql() -> str:
    parts = []
    for name in CHANGE_TABLES:
        parts.append(
            f"""
SELECT p.app_name, p.table_name,
  (SELECT count(*) FROM {name} c WHERE p.o IS NULL OR c.cdc_start_lsn > p.o) AS pending_rows,
  (SELECT '0x' || lower(hex(max(cdc_start_lsn))) FROM {name}) AS newest_offset
FROM p WHERE p.table_name = '{name}'"""
        )
    tables = ", ".join(f"'{n}'" for n in CHANGE_TABLES)
    return (
        """
WITH p AS (SELECT app_name, table_name,
           CASE WHEN regexp_full_match(last_offset, '0[xX][0-9a-fA-F]{20}')
                THEN unhex(substr(last_offset, 3)) END AS o FROM cdc_progress)"""
        + " UNION ALL ".join(parts)
        + f"""
UNION ALL SELECT app_name, table_name, NULL, NULL FROM p WHERE table_name NOT IN ({tables})
"""
    )


REPLICATION_BACKLOG_SQL = _backlog_sql()

# Marker rows a test harness waits for: inserts of this entity and client.
MARKER_ENTITY = 99990
MARKER_CLIENT = 990


def await_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each marker row, the soft-capped batch that first delivers it.

    The batch bounds come from the drain plan; each marker row finds
    the first batch end at or after its offset with an as-of lookup.
    """
    changes = _changes(spark, data_dir)
    ends = batching.drain_plan(changes, LSN, [DEFAULT_MAX_EVENTS])
    ends = ends.select(F.col("end_offset").alias(LSN), "batch_no")
    markers = changes.where(
        (F.col("cdc_operation") == 2)
        & (F.col("bill_ent_id") == MARKER_ENTITY)
        & (F.col("client_id") == MARKER_CLIENT)
    ).select("adj_id", LSN)
    found = first_at_or_after(markers, ends, LSN, "batch_no", "__batch")
    first = found.groupBy("adj_id").agg(F.min(F.struct("__batch", LSN)).alias("m"))
    return first.select(
        "adj_id",
        F.col("m.__batch").cast("int").alias("batch_no"),
        offset_to_text(F.col("m")[LSN]).alias("marker_offset"),
    )


def events_as_change_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared events table as a change stream with its timestamp as offset.

    The cut names ``ts`` as the offset column and a soft budget of 500 rows, so
    rows with a null timestamp are never delivered and rows sharing a timestamp
    are never split.  The table of delivered batches is returned.
    """
    folder = run_folder(spark, "events-stream")
    checkpoint = f"{folder}/checkpoint"
    events = change_rows(spark, data_dir, "events")
    batches = TransactionBatches(
        spark, Together(lambda run: None), Cut("ts", 500, "soft"), f"{folder}/batches", checkpoint
    )
    run_to_end(events, batches, checkpoint)
    log = batches.log(events.schema["ts"].dataType)
    return log.select("batch_no", F.col("end_offset").alias("end_ts"), "n_rows")


def replication_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batches of each stream of the table map under its own row budget.

    Streams over one source share a plan, whatever their budgets.  A source that
    is no change table has no batches.
    """
    mapping = read_table(spark, data_dir, "replication_map").select(
        "target_table", "source_table", F.coalesce("max_events", F.lit(DEFAULT_MAX_EVENTS)).alias("cap")
    )
    found = []
    for name in CHANGE_TABLES:
        streams = mapping.where(F.col("source_table") == name)
        caps = [r["cap"] for r in streams.select("cap").distinct().collect()]
        if caps:
            plan = batching.drain_plan(_changes(spark, data_dir, name), LSN, caps, "alone")
            found.append(streams.join(plan, "cap"))
    if not found:
        return spark.createDataFrame([], REPLICATION_BATCHES)
    return reduce(DataFrame.unionByName, found).select(
        "target_table",
        "batch_no",
        offset_to_text("start_offset").alias("start_offset"),
        offset_to_text("end_offset").alias("end_offset"),
        "n_rows",
    )


REPLICATION_BATCHES = "target_table string, batch_no int, start_offset string, end_offset string, n_rows long"
