"""A feed of whole transactions over several change tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.offsets import offset_to_text
from ..operators.changes import applied
from ..operators.ranges import global_positions
from ..sinks.storage import materialised
from ..sources.tables import ADJUSTMENT_PAYLOAD, CUSTOMER_PAYLOAD, read_table
from ..spec import ADJUSTMENT_SPEC, CUSTOMER_SPEC

LSN = "cdc_start_lsn"
EVENT = [LSN, "cdc_seqval", "cdc_operation"]
ADJUSTMENT = ADJUSTMENT_PAYLOAD.fieldNames()
CUSTOMER = CUSTOMER_PAYLOAD.fieldNames()
# The change tables of the feed, their layout and row image.
SOURCES = {"adjustment_changes": (ADJUSTMENT_SPEC, ADJUSTMENT), "cust_changes": (CUSTOMER_SPEC, CUSTOMER)}


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes of all tables as one feed in which every transaction is complete.

    A stream per table shows a transaction that touched several tables in parts.
    Here its changes are numbered across the tables.  Places come from a global
    order of all changes, so a very large transaction is spread over many tasks.
    The feed is written in one commit and returned after it, so a reader meets
    all changes of a transaction or none.
    """
    tables = []
    for name, (spec, image) in SOURCES.items():
        changes = applied(read_table(spark, data_dir, name), spec).dropDuplicates(EVENT)
        tables.append(changes.select(*EVENT, F.lit(name).alias("table_name"), *image))
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    placed = global_positions(events, [LSN, "cdc_seqval", "table_name", "cdc_operation"], "__pos")
    transactions = placed.groupBy(LSN).agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("n_events"))
    times = read_table(spark, data_dir, "lsn_time_mapping").select(
        F.col("start_lsn").alias(LSN), F.col("tran_end_time").alias("commit_time")
    )
    feed = placed.join(transactions.join(times, LSN, "left"), LSN).select(
        offset_to_text(LSN).alias("offset_text"),
        (F.col("__pos") - F.col("__first") + 1).cast("int").alias("event_no"),
        F.col("n_events").cast("int").alias("n_events"),
        "commit_time",
        "table_name",
        "cdc_operation",
        *ADJUSTMENT,
        *CUSTOMER,
    )
    return materialised(feed, "feed")


TRANSACTION_FEED_SQL = """
WITH e AS (""" + " UNION ALL BY NAME ".join(
    f"""SELECT DISTINCT cdc_start_lsn AS o, cdc_seqval AS s, cdc_operation, '{name}' AS table_name, {", ".join(image)}
  FROM {name} WHERE cdc_operation IN (1, 2, 4)""" for name, (_, image) in SOURCES.items()
) + f""")
SELECT '0x' || lower(hex(o)) AS offset_text,
  CAST(row_number() OVER (PARTITION BY o ORDER BY s, table_name, cdc_operation) AS INTEGER) AS event_no,
  CAST(count(*) OVER (PARTITION BY o) AS INTEGER) AS n_events, m.tran_end_time AS commit_time,
  table_name, cdc_operation, {", ".join(ADJUSTMENT + CUSTOMER)}
FROM e LEFT JOIN lsn_time_mapping m ON m.start_lsn = o
"""
