"""Operators on a batch of change rows.

Each function takes ``(df, spec)`` and returns a lazy DataFrame.  They are
plain projections, filters, semi/anti joins and one keyed window, so Catalyst
pushes the filters into the scan and prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import ChangeSpec


def upserts(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Rows whose image is written: inserts and update after images."""
    return df.where(F.col(spec.operation).isin(*spec.upsert_ops))


def deletes(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Delete rows (their payload is the image before the delete)."""
    return df.where(F.col(spec.operation).isin(*spec.delete_ops))


def applied(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Rows that change the target: upserts and deletes; other codes are ignored."""
    return df.where(F.col(spec.operation).isin(*spec.applied_ops))


def drop_metadata(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The row images: every change row without the capture metadata columns."""
    return df.drop(*spec.metadata)


def payload(df: DataFrame, spec: ChangeSpec, columns: list[str]) -> DataFrame:
    """Key columns plus a chosen subset of payload columns, picked by name."""
    extra = [c for c in columns if c not in spec.keys]
    return df.select(*spec.keys, *extra)


def delete_keys(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Keys of the delete rows, one row per delete row."""
    return deletes(df, spec).select(*spec.keys)


def conflate(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Newest event per key in offset order; exact copies count once.

    ``row_number() == 1`` lets Catalyst plan a partial WindowGroupLimit before
    the shuffle, so a hot key sends at most one row per map task.
    """
    w = Window.partitionBy(*spec.keys).orderBy(
        *[F.col(c).desc() for c in spec.order_columns()]
    )
    return (
        df.withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def _last_delete(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Per key, the offset order position of its newest delete.

    A max aggregate with map-side partial aggregation: a key with many
    deletes costs one row per map task in the shuffle.
    """
    pos = [spec.offset] + ([spec.sequence] if spec.sequence else [])
    return deletes(df, spec).groupBy(*spec.keys).agg(
        F.max(F.struct(*[F.col(c) for c in pos])).alias("__last_delete")
    )


def _cancelled_flag(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    pos = [spec.offset] + ([spec.sequence] if spec.sequence else [])
    ups = upserts(df, spec)
    joined = ups.join(_last_delete(df, spec), list(spec.keys), "left")
    cancelled = F.col("__last_delete").isNotNull() & (
        F.struct(*[F.col(c) for c in pos]) < F.col("__last_delete")
    )
    return joined.withColumn("__cancelled", cancelled).select(
        *ups.columns, "__cancelled"
    )


def upserts_before_delete(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Upsert rows that a later delete of the same key cancels.

    "Later" is a larger offset, or the same offset and a larger sequence.
    Instead of a many-to-many theta join of upserts against deletes, each
    upsert is compared with the newest delete of its key only.
    """
    return _cancelled_flag(df, spec).where("__cancelled").drop("__cancelled")


def surviving_upserts(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Upsert rows that no later delete of the same key cancels."""
    return _cancelled_flag(df, spec).where(~F.col("__cancelled")).drop("__cancelled")


def op_counts(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row of counts per operation code and cancelled upserts.

    The change rows need no shuffle for their counts; only the upserts are
    joined with the newest delete of their key.  Both feed one aggregate
    through a union, so the result is a single row without a cross join.
    """
    op = F.col("__op")
    rows = df.select(F.col(spec.operation).alias("__op"), F.lit(False).alias("__cancel"))
    cancelled = upserts_before_delete(df, spec).select(
        F.lit(None).cast("int").alias("__op"), F.lit(True).alias("__cancel")
    )
    row = ~F.col("__cancel")
    known = (1, 2, 3, 4)
    return rows.unionByName(cancelled).agg(
        F.count_if(row).alias("n_rows"),
        F.count_if(row & (op == 1)).alias("n_deletes"),
        F.count_if(row & (op == 2)).alias("n_inserts"),
        F.count_if(row & (op == 3)).alias("n_before"),
        F.count_if(row & (op == 4)).alias("n_after"),
        F.count_if(row & (op.isNull() | ~op.isin(*known))).alias("n_other"),
        F.count_if(F.col("__cancel")).alias("n_cancelled"),
    )


def in_order(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The batch sorted by offset order (a range-partitioned global sort)."""
    return df.orderBy(*spec.order_columns())
