"""Jobs that cut key spaces into ranges for parallel reads and sliced applies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.offsets import offset_to_text
from ..operators import ranges as rg
from ..sources.changelog import tag_ranges
from ..sources.tables import read_table

# Ranges per parallel read of the change table.
PARALLELISM = 16


def key_ranges_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen billing-entity ranges of about equal distinct-key counts over the changes."""
    changes = read_table(spark, data_dir, "adjustment_changes")
    return rg.key_ranges(changes, "bill_ent_id", PARALLELISM)


def _ranges_sql(keys_from: str, rows_from: str, key: str, p: int) -> str:
    """The distinct-key range rule over ``key`` as one SQL statement."""
    return f"""
WITH k AS (SELECT DISTINCT {key} AS k FROM {keys_from} WHERE {key} IS NOT NULL),
n AS (SELECT count(*) AS n FROM k),
r AS (SELECT k, row_number() OVER (ORDER BY k) AS pos FROM k),
b AS (SELECT r.k, (r.pos - 1) // (n.n // {p}) AS j FROM r, n
      WHERE n.n >= {p} AND r.pos > 1 AND (r.pos - 1) % (n.n // {p}) = 0
        AND (r.pos - 1) // (n.n // {p}) BETWEEN 1 AND {p - 1}),
bounds AS (SELECT j AS range_no, lag(k) OVER (ORDER BY j) AS lo, k AS hi FROM b
           UNION ALL SELECT {p}, (SELECT max(k) FROM b), NULL
           WHERE (SELECT n FROM n) >= {p}
           UNION ALL SELECT 1, NULL, NULL WHERE (SELECT n FROM n) < {p}),
rk AS (SELECT kk.k, (SELECT count(*) FROM b WHERE kk.k >= b.k) + 1 AS range_no FROM k kk),
rr AS (SELECT (SELECT count(*) FROM b WHERE x.{key} >= b.k) + 1 AS range_no
       FROM {rows_from} x)
SELECT bounds.range_no::INTEGER AS range_no, lo, hi,
       (SELECT count(*) FROM rk WHERE rk.range_no = bounds.range_no) AS n_keys,
       (SELECT count(*) FROM rr WHERE rr.range_no = bounds.range_no) AS n_rows
FROM bounds
"""


KEY_RANGES_DISTINCT_SQL = _ranges_sql(
    "adjustment_changes", "adjustment_changes", "bill_ent_id", PARALLELISM
)

# Ranges for reads driven by a user query over the batch.
QUERY_PARALLELISM = 8


def changed_adjustment_ids(batch: DataFrame) -> DataFrame:
    """A user key query over a batch: adjustment ids of rows that insert, update or delete."""
    return batch.where(F.col("cdc_operation").isin(1, 2, 4)).select("adj_id")


def key_ranges_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key ranges over the adjustment ids a user query returns from the batch.

    Whether the query claims to be ordered does not matter: a distributed
    result has no order, so the ranks are always computed.
    """
    batch = read_table(spark, data_dir, "adjustment_changes")
    keys = changed_adjustment_ids(batch)
    return rg.key_ranges(keys, "adj_id", QUERY_PARALLELISM)


KEY_RANGES_FROM_QUERY_SQL = _ranges_sql(
    "(SELECT adj_id FROM adjustment_changes WHERE cdc_operation IN (1, 2, 4))",
    "(SELECT adj_id FROM adjustment_changes WHERE cdc_operation IN (1, 2, 4))",
    "adj_id",
    QUERY_PARALLELISM,
)

# User-given inclusive billing-entity ranges of an explicit parallel read.
EXPLICIT_RANGES = [
    (0, 4471901),
    (4471902, 4471902),
    (4471903, 10499999),
    (10500000, 10999999),
    (11000000, 9223372036854775807),
]


def key_ranges_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows per user-given inclusive billing-entity range."""
    changes = read_table(spark, data_dir, "adjustment_changes")
    return rg.explicit_range_counts(changes, "bill_ent_id", EXPLICIT_RANGES)


KEY_RANGES_EXPLICIT_SQL = (
    "WITH r(range_no, lo, hi) AS (VALUES "
    + ", ".join(f"({i + 1}, {lo}::BIGINT, {hi}::BIGINT)" for i, (lo, hi) in enumerate(EXPLICIT_RANGES))
    + """)
SELECT r.range_no::INTEGER AS range_no, r.lo, r.hi,
       (SELECT count(*) FROM adjustment_changes c WHERE c.bill_ent_id BETWEEN r.lo AND r.hi) AS n_rows
FROM r
"""
)


def key_ranges_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing-entity ranges computed once from the snapshot, reused to count change rows."""
    base = read_table(spark, data_dir, "adjustment_base")
    changes = read_table(spark, data_dir, "adjustment_changes")
    return rg.key_ranges(base, "bill_ent_id", PARALLELISM, counted=changes)


KEY_RANGES_CACHED_SQL = _ranges_sql(
    "adjustment_base", "adjustment_changes", "bill_ent_id", PARALLELISM
)


def key_ranges_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """One adjustment-id range per client over the snapshot, with its row count."""
    base = read_table(spark, data_dir, "adjustment_base")
    return rg.group_ranges(base, "adj_id", "client_id").select("client_id", "lo", "hi", "n_rows")


KEY_RANGES_BY_GROUP_SQL = """
SELECT client_id, min(adj_id) AS lo, max(adj_id) AS hi, count(*) AS n_rows
FROM adjustment_base GROUP BY client_id
"""


def key_ranges_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen equal-count tiles over the snapshot's distinct adjustment ids."""
    base = read_table(spark, data_dir, "adjustment_base")
    return rg.ntile_ranges(base, "adj_id", PARALLELISM)


KEY_RANGES_NTILE_SQL = f"""
WITH t AS (SELECT adj_id, ntile({PARALLELISM}) OVER (ORDER BY adj_id) AS tile
           FROM (SELECT DISTINCT adj_id FROM adjustment_base WHERE adj_id IS NOT NULL))
SELECT tile::INTEGER AS tile, min(adj_id) AS lo, max(adj_id) AS hi, count(*) AS n_keys
FROM t GROUP BY tile
"""


def key_ranges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen adjustment-id ranges of about equal row counts from approximate quantiles."""
    changes = read_table(spark, data_dir, "adjustment_changes")
    return rg.approx_ranges(changes, "adj_id", PARALLELISM)


def partition_key_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-key ranges over billing entity cast to text (string order)."""
    changes = read_table(spark, data_dir, "adjustment_changes")
    return rg.key_ranges(changes, F.col("bill_ent_id").cast("string"), PARALLELISM)


PARTITION_KEY_EXPR_SQL = _ranges_sql(
    "(SELECT CAST(bill_ent_id AS VARCHAR) AS bill_ent_id FROM adjustment_changes)",
    "(SELECT CAST(bill_ent_id AS VARCHAR) AS bill_ent_id FROM adjustment_changes)",
    "bill_ent_id",
    PARALLELISM,
)


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change table read per billing-entity range, each row tagged with its range."""
    changes = read_table(spark, data_dir, "adjustment_changes")
    bounds = rg.distinct_key_bounds(changes.select("bill_ent_id"), "bill_ent_id", PARALLELISM)
    tagged = tag_ranges(changes, "bill_ent_id", bounds)
    return tagged.select(
        offset_to_text("cdc_start_lsn").alias("offset_text"),
        offset_to_text("cdc_seqval").alias("seqval_text"),
        "cdc_operation",
        "client_id",
        "bill_ent_id",
        "adj_id",
        "range_no",
    )
