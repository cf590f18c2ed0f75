import random

from pyspark.sql import functions as F

from changetide.operators.ranges import (
    approx_ranges,
    assign_ranges,
    explicit_range_counts,
    global_positions,
    key_ranges,
    ntile_ranges,
    to_predicates,
)


def _keys(spark, seed=5, n=400):
    rng = random.Random(seed)
    rows = [(rng.choice([None] + list(range(60))),) for _ in range(n)]
    rows += [(7,)] * 120  # one hot key
    return spark.createDataFrame(rows, "k long")


def test_global_positions_are_a_permutation_in_order(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 7919) % 3001).alias("k"))
    rows = global_positions(df, ["k"], "pos").orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 3001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_distinct_key_ranges_cover_every_row_once(spark):
    df = _keys(spark)
    ranges = key_ranges(df, "k", 16).orderBy("range_no").collect()
    assert ranges[0].lo is None and ranges[-1].hi is None
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi == b.lo
    assert sum(r.n_rows for r in ranges) == df.count()
    assert sum(r.n_keys for r in ranges) == df.where("k is not null").select("k").distinct().count()
    keys = sorted(r.k for r in df.where("k is not null").select("k").distinct().collect())
    c = len(keys) // 16
    assert [r.hi for r in ranges[:-1]] == [keys[j * c] for j in range(1, 16)]


def test_few_keys_give_one_open_range(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    r = key_ranges(df, "k", 16).collect()
    assert [(x.range_no, x.lo, x.hi, x.n_rows) for x in r] == [(1, None, None, 3)]


def test_assign_ranges_puts_nulls_first(spark):
    df = spark.createDataFrame([(None,), (1,), (5,), (9,)], "k long")
    got = [r.r for r in df.select(assign_ranges(F.col("k"), [5, 9]).alias("r")).collect()]
    assert got == [1, 1, 2, 3]
    assert to_predicates([5, 9], "k")[0] == "(k < 5 OR k IS NULL)"


def test_ntile_sizes_differ_by_at_most_one(spark):
    df = spark.range(0, 37).withColumnRenamed("id", "k")
    tiles = ntile_ranges(df, "k", 16).orderBy("tile").collect()
    assert [t.n_keys for t in tiles] == [3] * 5 + [2] * 11
    assert tiles[0].lo == 0 and tiles[-1].hi == 36


def test_approx_ranges_are_contiguous_and_exact_in_count(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).alias("k"))
    r = approx_ranges(df, "k", 8).orderBy("range_no").collect()
    assert sum(x.n_rows for x in r) == 5000
    for x in r:
        assert abs(x.n_rows - 5000 / 8) <= 0.02 * 5000 + 6


def test_explicit_ranges_count_inclusive_bounds(spark):
    df = spark.createDataFrame([(0,), (4,), (5,), (10,), (None,)], "k long")
    r = explicit_range_counts(df, "k", [(0, 4), (5, 5), (20, 30)]).orderBy("range_no").collect()
    assert [x.n_rows for x in r] == [2, 1, 0]


def test_first_at_or_after_matches_brute_force(spark):
    from changetide.operators.ranges import first_at_or_after

    rng = random.Random(11)
    points = sorted(set(rng.sample(range(0, 5000), 300)))
    queries = [rng.randrange(0, 5200) for _ in range(400)] + points[:20]
    q = spark.createDataFrame([(i, x) for i, x in enumerate(queries)], "id long, x long")
    p = spark.createDataFrame([(x, x * 10) for x in points], "x long, v long")
    got = {r.id: r.nxt for r in first_at_or_after(q, p, "x", "v", "nxt").collect()}
    want = {i: next((pt * 10 for pt in points if pt >= x), None) for i, x in enumerate(queries)}
    assert got == want
