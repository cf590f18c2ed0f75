"""Source-to-replica reconciliation.

Compares two keyed tables: row counts first (a cheap check), then every cell
through one full outer join on the key.  Two nulls count as equal, text is
compared exactly.  Each key that differs is labelled ``missing`` (source
only), ``extra`` (replica only) or ``different`` with the number of unequal
columns; matching keys are not returned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(source: DataFrame, replica: DataFrame) -> tuple[int, int]:
    """``(source rows, replica rows)``, the first and cheapest comparison."""
    return source.count(), replica.count()


def reconcile(source: DataFrame, replica: DataFrame, keys) -> DataFrame:
    """Keys that are missing, extra or different, with the count of unequal columns."""
    keys = list(keys)
    cols = [c for c in source.columns if c not in keys]
    s = source.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in cols]).withColumn(
        "__in_s", F.lit(True)
    )
    r = replica.select(*keys, *[F.col(c).alias(f"__r_{c}") for c in cols]).withColumn(
        "__in_r", F.lit(True)
    )
    joined = s.join(r, keys, "full_outer")
    unequal = [
        F.when(~F.col(f"__s_{c}").eqNullSafe(F.col(f"__r_{c}")), 1).otherwise(0) for c in cols
    ]
    n_diff = reduce(lambda a, b: a + b, unequal, F.lit(0))
    status = (
        F.when(F.col("__in_r").isNull(), "missing")
        .when(F.col("__in_s").isNull(), "extra")
        .when(n_diff > 0, "different")
    )
    both = F.col("__in_s").isNotNull() & F.col("__in_r").isNotNull()
    return (
        joined.select(
            *keys,
            status.alias("status"),
            F.when(both, n_diff).otherwise(0).cast("int").alias("n_diff"),
        )
        .where(F.col("status").isNotNull())
    )
