"""Jobs that filter, project, order and conflate change rows.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the tables, for checking the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.offsets import offset_to_text
from ..operators import changes as ch
from ..operators.ranges import global_positions
from ..sources.tables import read_table
from ..spec import ADJUSTMENT_SPEC, CUSTOMER_SPEC


def _adjustments(spark, data_dir):
    return read_table(spark, data_dir, "adjustment_changes")


def filter_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and update-after-image rows, every column, repeats kept."""
    return ch.upserts(_adjustments(spark, data_dir), ADJUSTMENT_SPEC)


FILTER_UPSERTS_SQL = "SELECT * FROM adjustment_changes WHERE cdc_operation IN (2, 4)"


def filter_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows, every column, repeats kept."""
    return ch.deletes(_adjustments(spark, data_dir), ADJUSTMENT_SPEC)


FILTER_DELETES_SQL = "SELECT * FROM adjustment_changes WHERE cdc_operation = 1"


def drop_change_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row images of every change row, capture metadata removed."""
    return ch.drop_metadata(_adjustments(spark, data_dir), ADJUSTMENT_SPEC)


DROP_CHANGE_METADATA_SQL = """
SELECT * EXCLUDE (cdc_start_lsn, cdc_end_lsn, cdc_seqval, cdc_operation,
                  cdc_update_mask, cdc_command_id)
FROM adjustment_changes
"""


def project_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer upsert rows reduced to the key and the person columns, by name."""
    cust = read_table(spark, data_dir, "cust_changes")
    return ch.payload(
        ch.upserts(cust, CUSTOMER_SPEC), CUSTOMER_SPEC, ["c_name", "c_acctbal", "c_mktsegment"]
    )


PROJECT_PAYLOAD_SQL = """
SELECT c_custkey, c_name, c_acctbal, c_mktsegment
FROM cust_changes WHERE cdc_operation IN (2, 4)
"""


def project_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the adjustment delete rows, one row per delete row."""
    return ch.delete_keys(_adjustments(spark, data_dir), ADJUSTMENT_SPEC)


PROJECT_DELETE_KEYS_SQL = """
SELECT client_id, bill_ent_id, adj_id FROM adjustment_changes WHERE cdc_operation = 1
"""


def upserts_before_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows cancelled by a later delete of the same key."""
    return ch.upserts_before_delete(_adjustments(spark, data_dir), ADJUSTMENT_SPEC)


_CANCELLED_CONDITION = """
EXISTS (SELECT 1 FROM adjustment_changes d
        WHERE d.cdc_operation = 1
          AND d.client_id = u.client_id AND d.bill_ent_id = u.bill_ent_id
          AND d.adj_id = u.adj_id
          AND (d.cdc_start_lsn > u.cdc_start_lsn
               OR (d.cdc_start_lsn = u.cdc_start_lsn AND d.cdc_seqval > u.cdc_seqval)))
"""

UPSERTS_BEFORE_DELETE_SQL = (
    "SELECT u.* FROM adjustment_changes u WHERE u.cdc_operation IN (2, 4) AND "
    + _CANCELLED_CONDITION
)


def surviving_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows that no later delete of the same key cancels."""
    return ch.surviving_upserts(_adjustments(spark, data_dir), ADJUSTMENT_SPEC)


SURVIVING_UPSERTS_SQL = (
    "SELECT u.* FROM adjustment_changes u WHERE u.cdc_operation IN (2, 4) AND NOT "
    + _CANCELLED_CONDITION
)


def batch_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by operation plus cancelled upserts, the whole table as one batch."""
    return ch.op_counts(_adjustments(spark, data_dir), ADJUSTMENT_SPEC)


BATCH_OP_COUNTS_SQL = (
    """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE cdc_operation = 1) AS n_deletes,
       count(*) FILTER (WHERE cdc_operation = 2) AS n_inserts,
       count(*) FILTER (WHERE cdc_operation = 3) AS n_before,
       count(*) FILTER (WHERE cdc_operation = 4) AS n_after,
       count(*) FILTER (WHERE cdc_operation IS NULL OR cdc_operation NOT IN (1, 2, 3, 4)) AS n_other,
       count(*) FILTER (WHERE cdc_operation IN (2, 4) AND """
    + _CANCELLED_CONDITION
    + """) AS n_cancelled
FROM adjustment_changes u
"""
)


def conflate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest insert, update or delete per customer, so a batch writes each key once."""
    cust = read_table(spark, data_dir, "cust_changes")
    last = ch.conflate(ch.applied(cust, CUSTOMER_SPEC), CUSTOMER_SPEC)
    return last.select(
        "cdc_operation",
        offset_to_text("cdc_start_lsn").alias("offset_text"),
        "c_custkey",
        "c_name",
        "c_address",
        "c_nationkey",
        "c_phone",
        "c_acctbal",
        "c_mktsegment",
        "c_comment",
    )


CONFLATE_LATEST_SQL = """
SELECT cdc_operation, '0x' || lower(hex(cdc_start_lsn)) AS offset_text,
       c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment
FROM (
  SELECT *, row_number() OVER (PARTITION BY c_custkey
            ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC) AS rn
  FROM cust_changes WHERE cdc_operation IN (1, 2, 4)) t
WHERE rn = 1
"""


def order_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows in offset order with their 1-based positions.

    Positions come from a distributed rank (range partitioning plus per-
    partition numbering), and the result is a range-partitioned sort.
    """
    spec = ADJUSTMENT_SPEC
    rows = _adjustments(spark, data_dir).select(
        "cdc_start_lsn", "cdc_seqval", "cdc_operation", "client_id", "bill_ent_id", "adj_id"
    )
    ranked = global_positions(rows, spec.order_columns(), "row_pos")
    return ranked.select(
        F.col("row_pos").cast("long").alias("row_pos"),
        offset_to_text("cdc_start_lsn").alias("offset_text"),
        offset_to_text("cdc_seqval").alias("seqval_text"),
        "cdc_operation",
        "client_id",
        "bill_ent_id",
        "adj_id",
    ).orderBy("row_pos")


ORDER_BY_OFFSET_SQL = """
SELECT row_number() OVER (ORDER BY cdc_start_lsn, cdc_seqval, cdc_operation) AS row_pos,
       '0x' || lower(hex(cdc_start_lsn)) AS offset_text,
       '0x' || lower(hex(cdc_seqval)) AS seqval_text,
       cdc_operation, client_id, bill_ent_id, adj_id
FROM adjustment_changes ORDER BY row_pos
"""


# Number of keys in the hot-key report.
HOT_KEYS = 20


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjustment keys with the most change rows, with counts per operation.

    A skew report: these keys dominate conflation and the rewrite of their
    replica slices.  Counting is a partially aggregated group-by; the
    top-k keeps only ``HOT_KEYS`` rows per task before the final merge.
    Ties on the count are broken by the key so the report is stable.
    """
    op = F.col("cdc_operation")
    counts = _adjustments(spark, data_dir).groupBy(*ADJUSTMENT_SPEC.keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(op == 1).alias("n_deletes"),
        F.count_if(op == 2).alias("n_inserts"),
        F.count_if(op == 4).alias("n_updates"),
    )
    return counts.orderBy(
        F.col("n_rows").desc(), "client_id", "bill_ent_id", "adj_id"
    ).limit(HOT_KEYS)


HOT_KEYS_SQL = f"""
SELECT client_id, bill_ent_id, adj_id, count(*) AS n_rows,
       count(*) FILTER (WHERE cdc_operation = 1) AS n_deletes,
       count(*) FILTER (WHERE cdc_operation = 2) AS n_inserts,
       count(*) FILTER (WHERE cdc_operation = 4) AS n_updates
FROM adjustment_changes GROUP BY ALL
ORDER BY n_rows DESC, client_id, bill_ent_id, adj_id LIMIT {HOT_KEYS}
"""
