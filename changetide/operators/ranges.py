"""Key ranges for parallel reads and sliced applies.

A range table has one row per range ``(range_no, lo, hi)`` with ``lo``
inclusive and ``hi`` exclusive; the first range has an open lower bound and
also holds null keys, the last an open upper bound.  So every row falls in
exactly one range, which ``assign_ranges`` implements with plain comparisons
(no join, no UDF).

Ranks over distinct keys come from ``global_positions``, a distributed rank:
partition the rows by range, number them inside each range and add the sizes
of the earlier ranges.  No step pulls the keys into one task or onto the
driver; only the P-1 boundary keys are collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks.storage import materialised


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _search(key: Column, bounds: list, lo: int, hi: int) -> Column:
    """Number of ``bounds[lo:hi]`` at or below ``key`` plus ``lo``: a balanced comparison tree.

    Each row takes about log2(P) comparisons instead of P-1, which matters
    when the number of ranges follows a large cluster's partition count.
    """
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key >= bounds[mid], _search(key, bounds, mid + 1, hi)).otherwise(
        _search(key, bounds, lo, mid)
    )


def in_ranges(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """``df`` with the number of its range in the order of ``order_cols`` as ``__range``.

    Spark picks the ranges and deals the rows out.  The numbered rows are
    written once, so every later step sees the same ranges.
    """
    ranged = df.repartitionByRange(*order_cols).withColumn("__range", F.spark_partition_id())
    return materialised(ranged, "ranges")


def running_total(
    df: DataFrame, order_cols: list[str], value: Column, name: str
) -> DataFrame:
    """``df`` plus the running total of ``value`` in the global order of ``order_cols``.

    A distributed prefix sum with no single-partition window over the rows:
    they are cut into ranges, a window sums inside each range, and the totals
    of the earlier ranges (one row per range, so a bounded broadcast) are added.
    Rows equal in ``order_cols`` are summed in an unspecified order, so
    callers order by columns that identify rows (or their exact copies).
    """
    tagged = in_ranges(df.withColumn("__value", value), order_cols)
    w_local = (
        Window.partitionBy("__range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.withColumn("__local", F.sum("__value").over(w_local))
    totals = tagged.groupBy("__range").agg(F.sum("__value").alias("__total"))
    # One row per range: a tiny table, so its window and broadcast are bounded.
    w = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "__range", F.coalesce(F.sum("__total").over(w), F.lit(0)).alias("__before")
    )
    return (
        local.join(F.broadcast(starts), "__range")
        .withColumn(name, (F.col("__before") + F.col("__local")).cast("long"))
        .drop("__range", "__local", "__before", "__value")
    )


def first_at_or_after(
    queries: DataFrame, points: DataFrame, pos: str, value: str, name: str, strict: bool = False
) -> DataFrame:
    """For each query row, ``value`` of the first point at or after its ``pos``.

    With ``strict`` the point must lie strictly after.  An as-of lookup
    without comparing pairs: queries and points are sorted together by
    position (on ties points come after queries, or before with
    ``strict``), cut into ranges, and a backward window inside each range
    finds the next point;
    a query with no point left in its range takes the first point of the
    next range that has one, from a table with one row per range (bounded,
    so its broadcast is too).  ``points`` has columns ``pos`` and ``value``.
    """
    query_kind, point_kind = (1, 0) if strict else (0, 1)
    events = queries.withColumn("__kind", F.lit(query_kind)).withColumn(
        "__point", F.lit(None).cast(points.schema[value].dataType)
    ).unionByName(
        points.select(F.col(pos), F.col(value).alias("__point")).withColumn(
            "__kind", F.lit(point_kind)
        ),
        allowMissingColumns=True,
    )
    ranged = in_ranges(events, [pos, "__kind"])
    # Backwards, as Spark computes a frame that ends at the current row in one pass.
    ahead = (
        Window.partitionBy("__range")
        .orderBy(F.col(pos).desc(), F.col("__kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("__next", F.last("__point", ignorenulls=True).over(ahead))
    # One row per range: the first point of each range, and for each range
    # the first point of any later range (a window over the tiny table).
    own = ranged.where(F.col("__kind") == point_kind).groupBy("__range").agg(
        F.min(F.struct(pos, "__point"))["__point"].alias("__own")
    )
    carry = (
        ranged.select("__range")
        .distinct()
        .join(own, "__range", "left")
        .select(
            "__range",
            F.first("__own", ignorenulls=True)
            .over(Window.orderBy("__range").rowsBetween(1, Window.unboundedFollowing))
            .alias("__carry"),
        )
    )
    return (
        local.where(F.col("__kind") == query_kind)
        .join(F.broadcast(carry), "__range", "left")
        .withColumn(name, F.coalesce("__next", "__carry"))
        .drop("__kind", "__point", "__range", "__next", "__carry")
    )


def last_at_or_before(queries: DataFrame, points: DataFrame, pos: str, value: str, name: str) -> DataFrame:
    """For each query row, ``value`` of the last point at or before its ``pos``.

    The same lookup in the other direction: on ties points come before queries,
    and a query with no point ahead of it in its range takes the last point of an
    earlier range.
    """
    events = queries.withColumn("__kind", F.lit(1)).unionByName(
        points.select(F.col(pos), F.col(value).alias("__point"), F.lit(0).alias("__kind")), allowMissingColumns=True
    )
    ranged = in_ranges(events, [pos, "__kind"])
    so_far = (
        Window.partitionBy("__range").orderBy(pos, "__kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("__last", F.last("__point", ignorenulls=True).over(so_far))
    # One row per range: its last point, and for each range the last one of any earlier range.
    own = ranged.groupBy("__range").agg(
        F.max(F.when(F.col("__kind") == 0, F.struct(pos, "__point")))["__point"].alias("__own")
    )
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carry = own.select("__range", F.last("__own", ignorenulls=True).over(earlier).alias("__carry"))
    return (
        local.where("__kind = 1")
        .join(F.broadcast(carry), "__range", "left")
        .withColumn(name, F.coalesce("__last", "__carry"))
        .drop("__kind", "__point", "__range", "__last", "__carry")
    )


def global_positions(df: DataFrame, order_cols: list[str], name: str = "pos") -> DataFrame:
    """``df`` plus a 1-based position in the global order of ``order_cols``.

    The running count of rows, from ``running_total``: no step pulls the
    rows into one task or onto the driver.
    """
    return running_total(df, order_cols, F.lit(1), name)


def assign_ranges(key: Column, bounds: list) -> Column:
    """Range number (1-based) of ``key`` given the P-1 sorted inner boundaries.

    Range j is ``b(j-1) <= key < b(j)``; nulls go to range 1.
    """
    key = _col(key)
    if not bounds:
        return F.lit(1)
    # A null key fails every comparison and lands in range 1.
    return (_search(key, [F.lit(b) for b in bounds], 0, len(bounds)) + 1).cast("int")


def _ranges_frame(spark: SparkSession, bounds: list, key_type: T.DataType) -> DataFrame:
    """The P-row range table for the given inner boundaries."""
    lows = [None] + list(bounds)
    highs = list(bounds) + [None]
    schema = T.StructType(
        [
            T.StructField("range_no", T.IntegerType(), False),
            T.StructField("lo", key_type, True),
            T.StructField("hi", key_type, True),
        ]
    )
    return spark.createDataFrame(
        [(i + 1, lo, hi) for i, (lo, hi) in enumerate(zip(lows, highs))], schema
    )


def _bounds_of_distinct(distinct: DataFrame, n: int, parallelism: int) -> list:
    if n < parallelism:
        return []
    c = n // parallelism
    wanted = [j * c + 1 for j in range(1, parallelism)]
    ranked = global_positions(distinct, ["__k"], "__pos")
    rows = ranked.where(F.col("__pos").isin(wanted)).select("__pos", "__k").collect()
    by_pos = {r["__pos"]: r["__k"] for r in rows}
    return [by_pos[p] for p in wanted]


def distinct_key_bounds(keys: DataFrame, key: str, parallelism: int) -> list:
    """Inner boundaries that cut the sorted distinct non-null keys into chunks.

    With n distinct keys and c = n div P, boundary j is the key at position
    j*c+1 (j = 1..P-1).  With fewer keys than P there is a single range.
    """
    distinct = (
        keys.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct().persist()
    )
    try:
        return _bounds_of_distinct(distinct, distinct.count(), parallelism)
    finally:
        distinct.unpersist()


def range_stats(
    ranges: DataFrame, distinct: DataFrame, rows: DataFrame, key: str, bounds: list
) -> DataFrame:
    """``ranges`` plus n_keys (rows of ``distinct``, column ``__k``) and n_rows of ``rows``."""
    n_keys = distinct.groupBy(assign_ranges(F.col("__k"), bounds).alias("range_no")).agg(
        F.count(F.lit(1)).alias("n_keys")
    )
    n_rows = rows.groupBy(assign_ranges(F.col(key), bounds).alias("range_no")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return (
        ranges.join(n_keys, "range_no", "left")
        .join(n_rows, "range_no", "left")
        .select(
            "range_no",
            "lo",
            "hi",
            F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        )
    )


def key_ranges(
    df: DataFrame, key, parallelism: int, counted: DataFrame | None = None
) -> DataFrame:
    """Ranges over equal numbers of distinct keys, with their key and row counts.

    ``key`` is a column name or an expression (for instance a cast to text,
    so ranges follow string order).  ``counted`` is the table whose rows are
    counted per range; by default ``df`` itself.  The distinct keys are
    computed once and reused for the count, the ranks and the key counts;
    the result has ``parallelism`` rows and is returned materialised.
    """
    spark = df.sparkSession
    expr = _col(key)
    keyed = df.select(expr.alias("__key"))
    key_type = keyed.schema["__key"].dataType
    distinct = (
        keyed.select(F.col("__key").alias("__k"))
        .where(F.col("__k").isNotNull())
        .distinct()
        .persist()
    )
    try:
        bounds = _bounds_of_distinct(distinct, distinct.count(), parallelism)
        ranges = _ranges_frame(spark, bounds, key_type)
        rows = keyed if counted is None else counted.select(expr.alias("__key"))
        stats = range_stats(ranges, distinct, rows, "__key", bounds)
        return spark.createDataFrame(stats.orderBy("range_no").collect(), stats.schema)
    finally:
        distinct.unpersist()


def ntile_ranges(df: DataFrame, key: str, tiles: int) -> DataFrame:
    """Equal-count tiles over the distinct keys (sizes differ by at most one, larger first)."""
    distinct = df.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    n = distinct.count()
    q, m = divmod(n, tiles)
    pos = F.col("__pos")
    big = m * (q + 1)
    tile = F.when(pos <= big, F.floor((pos - 1) / F.lit(q + 1)) + 1)
    if q > 0:
        tile = tile.otherwise(F.lit(m) + F.floor((pos - F.lit(big) - 1) / F.lit(q)) + 1)
    ranked = global_positions(distinct, ["__k"], "__pos")
    return (
        ranked.groupBy(tile.cast("int").alias("tile"))
        .agg(
            F.min("__k").alias("lo"),
            F.max("__k").alias("hi"),
            F.count(F.lit(1)).alias("n_keys"),
        )
    )


def approx_ranges(
    df: DataFrame, key: str, parallelism: int, accuracy: int = 10000
) -> DataFrame:
    """Ranges of about equal row counts from approximate quantiles of ``key``.

    One pass with ``percentile_approx`` (relative rank error 1/accuracy), for
    key sets too large to rank exactly; row counts are then exact.
    """
    probs = [j / parallelism for j in range(1, parallelism)]
    row = df.agg(F.percentile_approx(key, probs, accuracy).alias("q")).first()
    bounds = list(row["q"]) if row and row["q"] is not None else []
    key_type = df.schema[key].dataType
    ranges = _ranges_frame(df.sparkSession, bounds, key_type)
    n_rows = df.groupBy(assign_ranges(F.col(key), bounds).alias("range_no")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return ranges.join(n_rows, "range_no", "left").select(
        "range_no", "lo", "hi", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def group_ranges(df: DataFrame, key: str, by: str) -> DataFrame:
    """One ``(lo, hi, n_rows)`` range of ``key`` per value of ``by``; ranges may overlap."""
    return df.groupBy(by).agg(
        F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n_rows")
    )


def explicit_range_counts(df: DataFrame, key: str, ranges: list[tuple]) -> DataFrame:
    """Rows per user-given inclusive range ``(lo, hi)``, numbered from 1.

    Rows are first counted per key (partial aggregation), then matched to the
    ranges with a broadcast of the user's range list, whose size is the
    length of that list.  Ranges may overlap; a row outside all is not counted.
    """
    spark = df.sparkSession
    key_type = df.schema[key].dataType
    schema = T.StructType(
        [
            T.StructField("range_no", T.IntegerType(), False),
            T.StructField("lo", key_type, True),
            T.StructField("hi", key_type, True),
        ]
    )
    r = spark.createDataFrame([(i + 1, lo, hi) for i, (lo, hi) in enumerate(ranges)], schema)
    per_key = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    matched = per_key.join(
        F.broadcast(r), (F.col("__k") >= F.col("lo")) & (F.col("__k") <= F.col("hi"))
    )
    counts = matched.groupBy("range_no").agg(F.sum("__n").alias("n_rows"))
    return r.join(counts, "range_no", "left").select(
        "range_no", "lo", "hi", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(v) if not hasattr(v, "isoformat") else f"'{v.isoformat(sep=' ')}'"


def to_predicates(bounds: list, key_sql: str) -> list[str]:
    """SQL predicates, one per range, for ``spark.read.jdbc(predicates=...)``.

    ``key_sql`` is the quoted key column or expression; values are rendered as
    escaped literals.  The first predicate also takes null keys.
    """
    if not bounds:
        return ["1=1"]
    preds = [f"({key_sql} < {_sql_literal(bounds[0])} OR {key_sql} IS NULL)"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{key_sql} >= {_sql_literal(lo)} AND {key_sql} < {_sql_literal(hi)}")
    preds.append(f"{key_sql} >= {_sql_literal(bounds[-1])}")
    return preds
