"""Jobs that read the change log as history: versions, audit trail, lost changes, undo.

All of them follow one key's changes in offset order.  A key's changes go to one
task, so they are reduced to the columns that a job compares before they are
dealt out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.offsets import offset_literal, offset_to_text
from ..operators.apply import null_keys
from ..operators.changes import applied
from ..operators.ranges import first_at_or_after
from ..sources.tables import ADJUSTMENT_PAYLOAD, read_table
from ..spec import ADJUSTMENT_KEYS, ADJUSTMENT_SPEC, OP_DELETE, OP_INSERT, OP_UPDATE_AFTER, OP_UPDATE_BEFORE

LSN = "cdc_start_lsn"
EVENT = [LSN, "cdc_seqval", "cdc_operation"]
PAYLOAD = ADJUSTMENT_PAYLOAD.fieldNames()
_PAYLOAD_SQL = ", ".join(PAYLOAD)


def adjustment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every adjustment with the offsets and times between which it was valid.

    Of a key's changes in one transaction the last one counts.  A version ends
    where the key's next change begins; a delete ends one and begins none.
    """
    times = read_table(spark, data_dir, "lsn_time_mapping")
    times = times.select(F.col("start_lsn").alias(LSN), F.col("tran_end_time").alias("valid_from"))
    changes = applied(read_table(spark, data_dir, "adjustment_changes"), ADJUSTMENT_SPEC)
    changes = changes.select(*PAYLOAD, *EVENT).join(times, LSN, "left")
    versions = read_table(spark, data_dir, "adjustment_base").unionByName(changes, allowMissingColumns=True)
    # The next change gives a version's end and its time, so whole rows are dealt out by key only once.
    following = Window.partitionBy(*ADJUSTMENT_KEYS).orderBy(*[F.col(c).asc_nulls_first() for c in EVENT])
    versions = versions.withColumn("__next", F.lead(LSN).over(following)).withColumn("valid_to", F.lead("valid_from").over(following))
    last = F.col(LSN).isNull() | F.col("__next").isNull() | (F.col(LSN) != F.col("__next"))
    put = F.col("cdc_operation").isNull() | (F.col("cdc_operation") != OP_DELETE)
    return versions.where(last & put).select(
        *PAYLOAD,
        offset_to_text(LSN).alias("valid_from_offset"),
        offset_to_text("__next").alias("valid_to_offset"),
        "valid_from",
        "valid_to",
    )


ADJUSTMENT_HISTORY_SQL = f"""
WITH v AS (
  SELECT {_PAYLOAD_SQL}, NULL::BLOB AS o, true AS put FROM adjustment_base
  UNION ALL
  SELECT {_PAYLOAD_SQL}, cdc_start_lsn, cdc_operation <> 1 FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id, bill_ent_id, adj_id, cdc_start_lsn
                                 ORDER BY cdc_seqval DESC, cdc_operation DESC) AS rn
    FROM adjustment_changes WHERE cdc_operation IN (1, 2, 4)) t WHERE rn = 1),
w AS (SELECT *, lead(o) OVER (PARTITION BY client_id, bill_ent_id, adj_id ORDER BY o NULLS FIRST) AS n FROM v)
SELECT {_PAYLOAD_SQL}, '0x' || lower(hex(o)), '0x' || lower(hex(n)), a.tran_end_time, b.tran_end_time
FROM w LEFT JOIN lsn_time_mapping a ON a.start_lsn = o LEFT JOIN lsn_time_mapping b ON b.start_lsn = n WHERE put
"""


def _as_text(column: str) -> Column:
    """A value as the audit trail shows it."""
    text = F.col(column).cast("string")
    if "timestamp" in ADJUSTMENT_PAYLOAD[column].dataType.simpleString():
        # Always with six decimals, which the plain text leaves out where they are zero.
        return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")
    return text


def field_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that an update changed, with its old and new value and the commit time.

    The two images of an update meet in one aggregate, as they share offset and
    sequence; an update without both images has no changed fields.
    """
    changes = read_table(spark, data_dir, "adjustment_changes")
    images = changes.where(F.col("cdc_operation").isin(OP_UPDATE_BEFORE, OP_UPDATE_AFTER))
    values = F.struct(*ADJUSTMENT_KEYS, F.array(*[_as_text(c) for c in PAYLOAD]).alias("values"))
    image = lambda code: F.any_value(F.when(F.col("cdc_operation") == code, values), ignoreNulls=True)
    updates = images.groupBy(LSN, "cdc_seqval").agg(
        image(OP_UPDATE_BEFORE).alias("old"), image(OP_UPDATE_AFTER).alias("new")
    )
    names = F.array(*[F.lit(c) for c in PAYLOAD])
    fields = F.arrays_zip(names.alias("name"), F.col("old.values").alias("old"), F.col("new.values").alias("new"))
    changed = F.filter(fields, lambda f: ~f["old"].eqNullSafe(f["new"]))
    found = updates.where("old IS NOT NULL AND new IS NOT NULL").select(
        LSN, "cdc_seqval", *[F.col(f"new.{k}").alias(k) for k in ADJUSTMENT_KEYS], F.explode(changed).alias("field")
    )
    times = read_table(spark, data_dir, "lsn_time_mapping")
    times = times.select(F.col("start_lsn").alias(LSN), F.col("tran_end_time").alias("commit_time"))
    return found.join(times, LSN, "left").select(
        offset_to_text(LSN).alias("offset_text"),
        offset_to_text("cdc_seqval").alias("seq_text"),
        F.col("field.name").alias("column_name"),
        *ADJUSTMENT_KEYS,
        "commit_time",
        F.col("field.old").alias("old_value"),
        F.col("field.new").alias("new_value"),
    )


def _sql_text(column: str, side: str) -> str:
    kind = ADJUSTMENT_PAYLOAD[column].dataType.simpleString()
    return f"strftime({side}.{column}, '%Y-%m-%d %H:%M:%S.%f')" if "timestamp" in kind else f"{side}.{column}::VARCHAR"


FIELD_AUDIT_TRAIL_SQL = """
WITH i AS (SELECT DISTINCT * EXCLUDE (cdc_command_id, cdc_update_mask, cdc_end_lsn) FROM adjustment_changes),
u AS (""" + " UNION ALL ".join(
    f"""SELECT a.cdc_start_lsn AS o, a.cdc_seqval AS s, '{c}' AS column_name, a.client_id, a.bill_ent_id, a.adj_id,
    {_sql_text(c, "b")} AS old_value, {_sql_text(c, "a")} AS new_value
  FROM i a JOIN i b ON a.cdc_start_lsn = b.cdc_start_lsn AND a.cdc_seqval = b.cdc_seqval
  WHERE a.cdc_operation = 4 AND b.cdc_operation = 3 AND a.{c} IS DISTINCT FROM b.{c}""" for c in PAYLOAD
) + """)
SELECT '0x' || lower(hex(o)), '0x' || lower(hex(s)), column_name, client_id, bill_ent_id, adj_id, m.tran_end_time,
  old_value, new_value FROM u LEFT JOIN lsn_time_mapping m ON m.start_lsn = o
"""


def lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that do not fit the row they meet, which tells that capture lost some before them.

    'present' is an insert of a key that exists, 'absent' an update or delete of
    one that does not, 'different' one whose old image is not the row that is
    there.  A row's image is compared as a hash of 64 bits and, to make a chance
    match harmless, a second one with another seed.
    """
    image = F.struct(F.xxhash64(*PAYLOAD), F.xxhash64(F.lit(1), *PAYLOAD), *[F.col(c).isNull() for c in PAYLOAD])
    changes = read_table(spark, data_dir, "adjustment_changes").select(*EVENT, *ADJUSTMENT_KEYS, image.alias("image"))
    changes = changes.dropDuplicates(EVENT)
    before = changes.where(F.col("cdc_operation") == OP_UPDATE_BEFORE).select(LSN, "cdc_seqval", F.col("image").alias("old"))
    events = applied(changes, ADJUSTMENT_SPEC).join(before, [LSN, "cdc_seqval"], "left")
    op = F.col("cdc_operation")
    base = read_table(spark, data_dir, "adjustment_base").select(*ADJUSTMENT_KEYS, image.alias("image"))
    history = events.unionByName(base, allowMissingColumns=True)
    order = Window.partitionBy(*ADJUSTMENT_KEYS).orderBy(*[F.col(c).asc_nulls_first() for c in EVENT])
    left = F.when(op.isNull() | (op != OP_DELETE), F.col("image"))
    met = history.withColumn("met", F.lag(left).over(order)).where(op.isNotNull())
    claimed = F.when(op == OP_DELETE, F.col("image")).when(op == OP_UPDATE_AFTER, F.col("old"))
    status = (
        F.when((op == OP_INSERT) & F.col("met").isNotNull(), "present")
        .when((op != OP_INSERT) & F.col("met").isNull(), "absent")
        .when(claimed.isNotNull() & (claimed != F.col("met")), "different")
    )
    return met.withColumn("status", status).where("status IS NOT NULL").select(
        offset_to_text(LSN).alias("offset_text"),
        offset_to_text("cdc_seqval").alias("seq_text"),
        "cdc_operation",
        *ADJUSTMENT_KEYS,
        "status",
    )


_SAME = "(" + ", ".join(PAYLOAD) + ")"
LOST_CHANGES_SQL = f"""
WITH i AS (SELECT DISTINCT cdc_start_lsn AS o, cdc_seqval AS s, cdc_operation AS op, client_id, bill_ent_id, adj_id,
             row{_SAME}::VARCHAR AS image FROM adjustment_changes),
h AS (SELECT i.*, b.image AS old FROM i LEFT JOIN i b ON b.o = i.o AND b.s = i.s AND b.op = 3 WHERE i.op IN (1, 2, 4)
      UNION ALL SELECT NULL, NULL, NULL, client_id, bill_ent_id, adj_id, row{_SAME}::VARCHAR, NULL FROM adjustment_base),
m AS (SELECT *, lag(CASE WHEN op IS DISTINCT FROM 1 THEN image END) OVER (
        PARTITION BY client_id, bill_ent_id, adj_id ORDER BY o NULLS FIRST, s, op) AS met FROM h),
r AS (SELECT *, CASE WHEN op = 2 AND met IS NOT NULL THEN 'present' WHEN op <> 2 AND met IS NULL THEN 'absent'
        WHEN op = 1 AND image <> met OR op = 4 AND old <> met THEN 'different' END AS status FROM m WHERE op IS NOT NULL)
SELECT '0x' || lower(hex(o)), '0x' || lower(hex(s)), op, client_id, bill_ent_id, adj_id, status FROM r WHERE status IS NOT NULL
"""

# The faulty changes to undo: those after the first offset, up to and including the second.
FAULTY_AFTER, FAULTY_UNTIL = "0x00000326826445500000", "0x000003268c7331000000"


def undo_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to put back or remove to undo the changes of a range of offsets.

    A key's rows before and after the range are the newest of its rows up to
    either offset, so one aggregate per key finds both.  A key that has changed
    again since is marked for review.
    """
    changes = applied(read_table(spark, data_dir, "adjustment_changes"), ADJUSTMENT_SPEC)
    keys, fields = list(ADJUSTMENT_KEYS), [c for c in PAYLOAD if c not in ADJUSTMENT_KEYS]
    rows = changes.select(*PAYLOAD, *EVENT).unionByName(
        read_table(spark, data_dir, "adjustment_base").select(*PAYLOAD), allowMissingColumns=True
    )
    after, until = [offset_literal(o, changes.schema[LSN].dataType) for o in (FAULTY_AFTER, FAULTY_UNTIL)]
    # Snapshot rows have no offset, which sorts before all others.
    lsn, row = F.col(LSN), F.struct(*EVENT, F.struct(*fields).alias("row"))
    found = rows.where(~null_keys(keys)).groupBy(*keys).agg(
        F.max(F.when(lsn.isNull() | (lsn <= after), row)).alias("a"),
        F.max(F.when((lsn > after) & (lsn <= until), row)).alias("b"),
        F.coalesce(F.max(lsn > until), F.lit(False)).alias("again"),
    )
    there = lambda side: F.when(F.coalesce(F.col(f"{side}.cdc_operation") != OP_DELETE, F.lit(True)), F.col(f"{side}.row"))
    states = found.where("b IS NOT NULL").select(*keys, "again", there("a").alias("was"), there("b").alias("became"))
    action = F.when(F.col("again"), "review").when(F.col("was").isNull(), "remove").otherwise("put")
    return states.where(~F.col("was").eqNullSafe(F.col("became"))).select(
        action.alias("action"), *[(F.col(c) if c in keys else F.col(f"was.{c}")).alias(c) for c in PAYLOAD]
    )


def _state_sql(bound: str) -> str:
    """The adjustment table at an offset."""
    return f"""SELECT {_PAYLOAD_SQL} FROM (SELECT *, row_number() OVER (PARTITION BY client_id, bill_ent_id, adj_id
      ORDER BY o DESC NULLS LAST, s DESC, op DESC) AS rn FROM (
        SELECT {_PAYLOAD_SQL}, cdc_start_lsn AS o, cdc_seqval AS s, cdc_operation AS op FROM adjustment_changes
        WHERE cdc_operation IN (1, 2, 4) AND cdc_start_lsn <= unhex('{bound[2:]}')
        UNION ALL SELECT {_PAYLOAD_SQL}, NULL, NULL, 0 FROM adjustment_base) t) u WHERE rn = 1 AND op <> 1"""


UNDO_CHANGES_SQL = f"""
WITH a AS ({_state_sql(FAULTY_AFTER)}), b AS ({_state_sql(FAULTY_UNTIL)}),
k AS (SELECT DISTINCT client_id, bill_ent_id, adj_id FROM (
  (SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)) t),
again AS (SELECT DISTINCT client_id, bill_ent_id, adj_id, true AS again FROM adjustment_changes
  WHERE cdc_operation IN (1, 2, 4) AND cdc_start_lsn > unhex('{FAULTY_UNTIL[2:]}'))
SELECT CASE WHEN again THEN 'review' WHEN a.ver IS NULL THEN 'remove' ELSE 'put' END AS action,
  {", ".join(("k." if c in ADJUSTMENT_KEYS else "a.") + c for c in PAYLOAD)}
FROM k LEFT JOIN a USING (client_id, bill_ent_id, adj_id) LEFT JOIN again USING (client_id, bill_ent_id, adj_id)
"""


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's number of adjustments and balance at the close of every day.

    A day closes at the highest offset committed until then.  A key's last change
    of a day tells how much the client's totals moved; running sums of these moves
    give the totals, which hold until the client's next move.  So no day's table
    is ever built.
    """
    times = read_table(spark, data_dir, "lsn_time_mapping").select("start_lsn", F.to_date("tran_end_time").alias("day"))
    opened, closed = times.agg(F.min("day"), F.max("day")).first()
    first, last = F.lit(opened).cast("date"), F.lit(closed).cast("date")
    # One row per calendar day, so this window stays small; days that bring no higher offset close nothing new.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    closings = times.groupBy("day").agg(F.max("start_lsn").alias(LSN)).withColumn("__top", F.max(LSN).over(before))
    closings = closings.where(F.col("__top").isNull() | (F.col(LSN) > F.col("__top")))

    changes = applied(read_table(spark, data_dir, "adjustment_changes"), ADJUSTMENT_SPEC)
    days = first_at_or_after(changes.select(LSN).distinct(), closings, LSN, "day", "day").where("day IS NOT NULL")
    moved = changes.select(*ADJUSTMENT_KEYS, *EVENT, "adj_amt").join(days, LSN)
    base = read_table(spark, data_dir, "adjustment_base").select(*ADJUSTMENT_KEYS, "adj_amt", first.alias("day"))
    # Snapshot rows have no offset, which sorts before all others.
    event = F.struct(*EVENT, "adj_amt")
    ends = moved.unionByName(base, allowMissingColumns=True).groupBy(*ADJUSTMENT_KEYS, "day").agg(F.max(event).alias("e"))
    held = F.when(F.col("e.cdc_operation").isNull() | (F.col("e.cdc_operation") != OP_DELETE), F.col("e.adj_amt"))
    key_days = Window.partitionBy(*ADJUSTMENT_KEYS).orderBy("day")
    ends = ends.withColumn("now", held).withColumn("was", F.lag("now").over(key_days))
    moves = ends.groupBy("client_id", "day").agg(
        F.sum(F.col("now").isNotNull().cast("long") - F.col("was").isNotNull().cast("long")).alias("n"),
        F.sum(F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))).alias("amount"),
    )
    client_days = Window.partitionBy("client_id").orderBy("day")
    totals = moves.select(
        "client_id",
        F.sum("n").over(client_days).alias("n_adjustments"),
        F.sum("amount").over(client_days).cast("decimal(38,4)").alias("balance"),
        F.sequence("day", F.coalesce(F.date_sub(F.lead("day").over(client_days), 1), last)).alias("days"),
    )
    return totals.where("n_adjustments > 0").select(F.explode("days").alias("day"), "client_id", "n_adjustments", "balance")


DAILY_CLOSING_BALANCES_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(tran_end_time)::DATE, max(tran_end_time)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
           FROM lsn_time_mapping),
c AS (SELECT day, max(start_lsn) AS closing FROM d JOIN lsn_time_mapping ON tran_end_time::DATE <= day GROUP BY day),
e AS (SELECT client_id, bill_ent_id, adj_id, adj_amt, cdc_start_lsn AS o, cdc_seqval AS s, cdc_operation AS op
      FROM adjustment_changes WHERE cdc_operation IN (1, 2, 4)
      UNION ALL SELECT client_id, bill_ent_id, adj_id, adj_amt, NULL, NULL, 0 FROM adjustment_base),
r AS (SELECT day, e.*, row_number() OVER (PARTITION BY day, client_id, bill_ent_id, adj_id
        ORDER BY o DESC NULLS LAST, s DESC, op DESC) AS rn FROM e JOIN c ON o IS NULL OR o <= closing)
SELECT day, client_id, count(*) AS n_adjustments, CAST(sum(adj_amt) AS DECIMAL(38, 4)) AS balance
FROM r WHERE rn = 1 AND op <> 1 GROUP BY day, client_id
"""
