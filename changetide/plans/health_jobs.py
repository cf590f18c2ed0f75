"""Jobs that watch replication: how far targets are behind, where they stall, what their streams missed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.offsets import offset_to_text, text_to_offset
from ..operators.batching import transaction_sizes
from ..operators.changes import applied
from ..operators.ranges import first_at_or_after, in_ranges, last_at_or_before
from ..sinks.storage import materialised
from ..sources.tables import ADJUSTMENT_PAYLOAD, read_table
from ..spec import ADJUSTMENT_KEYS, ADJUSTMENT_SPEC, OP_DELETE
from ..streaming.batches import DEFAULT_MAX_EVENTS
from .offset_jobs import CHANGE_TABLES

LSN = "cdc_start_lsn"
EVENT = [LSN, "cdc_seqval", "cdc_operation"]

_OFFSET_SQL = """CASE WHEN regexp_full_match(last_offset, '0[xX][0-9a-fA-F]{20}')
    THEN unhex(substr(last_offset, 3)) END"""


def replica_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and application, the commit time of the stored offset and its lag to the newest commit.

    The time of an offset is that of the last transaction at or before it.  A
    target that no application follows has one row without times.
    """
    times = read_table(spark, data_dir, "lsn_time_mapping")
    newest = times.agg(F.max("tran_end_time")).first()[0]
    progress = read_table(spark, data_dir, "cdc_progress").select(
        "app_name", "table_name", text_to_offset("last_offset").alias("start_lsn")
    )
    known = progress.where("start_lsn IS NOT NULL")
    dated = last_at_or_before(known, times, "start_lsn", "tran_end_time", "commit_time").drop("start_lsn")
    dated = dated.unionByName(progress.where("start_lsn IS NULL").drop("start_lsn"), allowMissingColumns=True)
    targets = read_table(spark, data_dir, "replication_map").select("target_table", F.col("source_table").alias("table_name"))
    lag = F.timestamp_diff("SECOND", F.col("commit_time"), F.lit(newest).cast("timestamp_ntz"))
    return targets.join(dated, "table_name", "left").select("target_table", "app_name", "commit_time", lag.alias("lag_seconds"))


REPLICA_FRESHNESS_SQL = f"""
WITH p AS (SELECT app_name, table_name, {_OFFSET_SQL} AS o FROM cdc_progress),
d AS (SELECT app_name, table_name, (SELECT max_by(tran_end_time, start_lsn) FROM lsn_time_mapping
                                    WHERE start_lsn <= p.o) AS t FROM p)
SELECT target_table, app_name, t AS commit_time,
  CAST(floor(epoch((SELECT max(tran_end_time) FROM lsn_time_mapping) - t)) AS BIGINT) AS lag_seconds
FROM replication_map LEFT JOIN d ON table_name = source_table
"""


def _late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events (``app_name``, offset, sequence, operation, ``landed_at``) that landed late for an application.

    A change is late for an application if, between its offset and the stored one,
    something landed earlier.  That is a running minimum of landing times from
    the stored offset down, taken over ranges of offsets for all applications in
    one pass; there is a column for each application, of which there are few.
    """
    progress = read_table(spark, data_dir, "cdc_progress").where("table_name = 'adjustment_changes'")
    apps = progress.select("app_name", text_to_offset("last_offset").alias("o")).where("o IS NOT NULL").collect()
    landings = read_table(spark, data_dir, "adjustment_landings")
    bounds = [F.lit(bytes(app["o"])) for app in apps]
    ranged = in_ranges(landings.groupBy(LSN).agg(F.min("landed_at").alias("t")), [LSN])
    upto = [F.when(F.col(LSN) <= bound, F.col("t")) for bound in bounds]
    above = Window.partitionBy("__range").orderBy(F.desc(LSN)).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the earliest landing in all ranges above it.
    carried = ranged.groupBy("__range").agg(F.array(*[F.min(t) for t in upto]).cast("array<timestamp_ntz>").alias("own"))
    carried = carried.select(
        "__range", *[F.min(F.col("own")[i]).over(later).alias(f"c{i}") for i in range(len(apps))]
    )
    local = ranged.select(LSN, "__range", *[F.min(t).over(above).alias(f"m{i}") for i, t in enumerate(upto)])
    # ``least`` leaves out nulls.
    passed = [
        F.struct(F.lit(app["app_name"]).alias("app_name"), F.least(f"m{i}", f"c{i}").alias("t"), (F.col(LSN) <= bound).alias("read"))
        for i, (app, bound) in enumerate(zip(apps, bounds))
    ]
    kind = "array<struct<app_name:string,t:timestamp_ntz,read:boolean>>"
    earliest = local.join(F.broadcast(carried), "__range").select(LSN, F.array(*passed).cast(kind).alias("apps"))
    landed = landings.groupBy(*EVENT).agg(F.min("landed_at").alias("landed_at")).join(earliest, LSN)
    late = landed.select(*EVENT, "landed_at", F.explode("apps").alias("app")).where("app.read AND app.t < landed_at")
    return late.select("app.app_name", *EVENT, "landed_at")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, changes up to its stored offset that landed after higher offsets.

    A stream that keeps an offset as its position may have gone past them.
    """
    changes = read_table(spark, data_dir, "adjustment_changes").select(*EVENT, *ADJUSTMENT_KEYS)
    late = _late_events(spark, data_dir).join(changes, EVENT)
    return late.dropDuplicates(["app_name", *EVENT]).select(
        "app_name",
        offset_to_text(LSN).alias("offset_text"),
        offset_to_text("cdc_seqval").alias("seq_text"),
        "cdc_operation",
        *ADJUSTMENT_KEYS,
        "landed_at",
    )


LATE_ARRIVALS_SQL = f"""
WITH p AS (SELECT app_name, {_OFFSET_SQL} AS p FROM cdc_progress WHERE table_name = 'adjustment_changes'),
l AS (SELECT cdc_start_lsn AS o, min(landed_at) AS t FROM adjustment_landings GROUP BY 1),
m AS (SELECT app_name, o, min(t) OVER (PARTITION BY app_name ORDER BY o DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM l JOIN p ON o <= p),
c AS (SELECT cdc_start_lsn AS o, cdc_seqval AS s, cdc_operation AS op, min(landed_at) AS landed_at
      FROM adjustment_landings GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT cdc_start_lsn AS o, cdc_seqval AS s, cdc_operation AS op, client_id, bill_ent_id, adj_id
      FROM adjustment_changes)
SELECT app_name, '0x' || lower(hex(o)), '0x' || lower(hex(s)), op, client_id, bill_ent_id, adj_id, landed_at
FROM c JOIN m USING (o) JOIN k USING (o, s, op) WHERE above < landed_at
"""

PAYLOAD = ADJUSTMENT_PAYLOAD.fieldNames()


def repair_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to put into or remove from each application's replica because its stream missed late changes.

    Only keys with a late change can differ.  For those, one aggregate finds both
    the last change of all and the last one that the stream saw; a hot key costs
    one row per map task and application.
    """
    keys = list(ADJUSTMENT_KEYS)
    changes = applied(read_table(spark, data_dir, "adjustment_changes"), ADJUSTMENT_SPEC).select(*EVENT, *PAYLOAD)
    late = _late_events(spark, data_dir).select("app_name", *EVENT, F.lit(True).alias("late"))
    late = materialised(late, "late-events")
    progress = read_table(spark, data_dir, "cdc_progress").where("table_name = 'adjustment_changes'")
    progress = progress.select("app_name", text_to_offset("last_offset").alias("upto"))
    touched = changes.select(*EVENT, *keys).join(late, EVENT).select("app_name", *keys).distinct().join(progress, "app_name")
    events = changes.join(touched, keys).where(F.col(LSN) <= F.col("upto")).join(late, ["app_name", *EVENT], "left")
    base = read_table(spark, data_dir, "adjustment_base").join(touched, keys)
    # Snapshot rows have no offset, which sorts before all others.
    event = F.struct(*EVENT, F.struct(*PAYLOAD).alias("row"))
    states = events.unionByName(base, allowMissingColumns=True).groupBy("app_name", *keys).agg(
        F.max(event).alias("all"), F.max(F.when(F.col("late").isNull(), event)).alias("seen")
    )
    row = lambda e: F.when(F.coalesce(F.col(f"{e}.cdc_operation"), F.lit(0)) != OP_DELETE, F.col(f"{e}.row"))
    wrong = states.select("app_name", *keys, row("all").alias("right"), row("seen").alias("held"))
    return wrong.where(~F.col("right").eqNullSafe(F.col("held"))).select(
        "app_name",
        F.when(F.col("right").isNull(), "remove").otherwise("put").alias("action"),
        *[(F.col(c) if c in keys else F.col(f"right.{c}")).alias(c) for c in PAYLOAD],
    )


_COLUMNS_SQL = ", ".join(PAYLOAD)
_KEYS_SQL = ", ".join(ADJUSTMENT_KEYS)


def _replica_sql(kept: str) -> str:
    """Each application's table from the events that ``kept`` lets through."""
    return f"""SELECT app_name, {_COLUMNS_SQL} FROM (SELECT *, row_number() OVER (PARTITION BY app_name, {_KEYS_SQL}
      ORDER BY o DESC NULLS LAST, s DESC, op DESC) AS rn FROM e WHERE {kept}) t WHERE rn = 1 AND op <> 1"""


REPAIR_REPLICAS_SQL = f"""
WITH p AS (SELECT * FROM (SELECT app_name, {_OFFSET_SQL} AS upto FROM cdc_progress WHERE table_name = 'adjustment_changes') t
           WHERE upto IS NOT NULL),
l AS (SELECT cdc_start_lsn AS o, min(landed_at) AS t FROM adjustment_landings GROUP BY 1),
m AS (SELECT app_name, o, min(t) OVER (PARTITION BY app_name ORDER BY o DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM l JOIN p ON o <= upto),
late AS (SELECT app_name, o, s, op, true AS late FROM (SELECT cdc_start_lsn AS o, cdc_seqval AS s, cdc_operation AS op,
           min(landed_at) AS landed_at FROM adjustment_landings GROUP BY 1, 2, 3) c JOIN m USING (o) WHERE above < landed_at),
e AS (SELECT app_name, o, s, op, late, {_COLUMNS_SQL}
      FROM (SELECT cdc_start_lsn AS o, cdc_seqval AS s, cdc_operation AS op, * FROM adjustment_changes
            WHERE cdc_operation IN (1, 2, 4)) c
      JOIN p ON o <= upto LEFT JOIN late USING (app_name, o, s, op)
      UNION ALL SELECT app_name, NULL, NULL, 0, NULL, {_COLUMNS_SQL} FROM adjustment_base, p),
a AS ({_replica_sql("true")}), b AS ({_replica_sql("late IS NULL")}),
k AS (SELECT DISTINCT app_name, {_KEYS_SQL} FROM (
  (SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)) t)
SELECT k.app_name, CASE WHEN a.ver IS NULL THEN 'remove' ELSE 'put' END AS action,
  {", ".join(("k." if c in ADJUSTMENT_KEYS else "a.") + c for c in PAYLOAD)}
FROM k LEFT JOIN a USING (app_name, {_KEYS_SQL})
"""


def stalled_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each followed target, whether a hard row budget stalls at the next transaction, and where it would later.

    Both questions are one lookup: the first transaction after the stored offset
    with more rows than a limit, which is zero for the next one of any size and
    the budget for the one that stalls.  Transactions are listed once for each
    limit that they exceed; limits are the few budgets of the table map.
    """
    mapping = read_table(spark, data_dir, "replication_map").where(F.col("source_table").isin(*CHANGE_TABLES)).select(
        F.col("source_table").alias("table_name"),
        "target_table",
        F.coalesce("max_events", F.lit(DEFAULT_MAX_EVENTS)).alias("budget"),
    )
    limits = sorted({0} | {max(r["budget"], 0) for r in mapping.select("budget").distinct().collect()})
    sizes = [
        transaction_sizes(read_table(spark, data_dir, name), LSN).select(F.lit(name).alias("table_name"), LSN, "n_rows")
        for name in CHANGE_TABLES
    ]
    over = F.filter(F.array(*[F.lit(n) for n in limits]), lambda limit: limit < F.col("n_rows"))
    place = F.struct("table_name", "limit", LSN).alias("place")
    transactions = reduce(DataFrame.unionByName, sizes).withColumn("limit", F.explode(over))
    transactions = transactions.select(place, F.struct("table_name", "limit", LSN, "n_rows").alias("found"))

    progress = read_table(spark, data_dir, "cdc_progress")
    # A stream without a readable offset is at the start, before every offset.
    at = F.coalesce(text_to_offset("last_offset"), F.lit(b"")).alias(LSN)
    streams = progress.select("app_name", "table_name", at).join(mapping, "table_name", "left")
    budget = F.greatest("budget", F.lit(0))
    asked = streams.where("target_table IS NOT NULL").withColumn("limit", F.explode(F.array_distinct(F.array(F.lit(0), budget))))
    asked = asked.select("app_name", "table_name", "target_table", "budget", "limit", place)
    answers = first_at_or_after(asked, transactions, "place", "found", "found", strict=True)
    same = (F.col("found.table_name") == F.col("table_name")) & (F.col("found.limit") == F.col("limit"))
    following = same & (F.col("limit") == 0)
    rows = F.coalesce(F.max(F.when(following, F.col("found.n_rows"))), F.lit(0)).cast("long")
    told = answers.groupBy("app_name", "table_name", "target_table", "budget").agg(
        offset_to_text(F.min(F.when(following, F.col(f"found.{LSN}")))).alias("next_offset"),
        rows.alias("next_rows"),
        offset_to_text(F.min(F.when(same & (F.col("limit") == budget), F.col(f"found.{LSN}")))).alias("stall_offset"),
    )
    told = told.withColumn("stalled", F.col("next_rows") > F.col("budget"))
    unmapped = streams.where("target_table IS NULL").select("app_name", "table_name")
    return told.unionByName(unmapped, allowMissingColumns=True).select(
        "app_name", "table_name", "target_table", "budget", "next_offset", "next_rows", "stalled", "stall_offset"
    )


STALLED_STREAMS_SQL = f"""
WITH t AS (""" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, cdc_start_lsn AS o, count(*) AS n FROM {name} GROUP BY 2" for name in CHANGE_TABLES
) + f"""),
p AS (SELECT app_name, p.table_name, {_OFFSET_SQL} AS stored, target_table, coalesce(max_events, {DEFAULT_MAX_EVENTS}) AS budget
      FROM cdc_progress p LEFT JOIN replication_map m
        ON m.source_table = p.table_name AND m.source_table IN ({", ".join(f"'{name}'" for name in CHANGE_TABLES)})),
r AS (SELECT app_name, p.table_name, target_table, budget, min(o) AS following, arg_min(n, o) AS n,
        min(o) FILTER (WHERE n > budget) AS stall
      FROM p LEFT JOIN t ON t.table_name = p.table_name AND (stored IS NULL OR o > stored) GROUP BY ALL)
SELECT app_name, table_name, target_table, CASE WHEN target_table IS NOT NULL THEN budget END AS budget,
  CASE WHEN target_table IS NOT NULL THEN '0x' || lower(hex(following)) END AS next_offset,
  CASE WHEN target_table IS NOT NULL THEN coalesce(n, 0) END AS next_rows,
  CASE WHEN target_table IS NOT NULL THEN coalesce(n, 0) > budget END AS stalled,
  CASE WHEN target_table IS NOT NULL THEN '0x' || lower(hex(stall)) END AS stall_offset
FROM r
"""
