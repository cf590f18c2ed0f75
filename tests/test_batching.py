import random

from pyspark.sql import functions as F

from changetide.operators.batching import (
    drain_plan,
    first_offset,
    next_offsets,
    oversized_transactions,
    transaction_sizes,
)


def _sizes(seed):
    rng = random.Random(seed)
    sizes = {}
    for o in sorted(rng.sample(range(1, 500), 60)):
        sizes[o] = rng.choice([1, 1, 2, 3, 5, 8, 40])
    return sizes


def _frame(spark, sizes):
    rows = [(o.to_bytes(10, "big"),) for o, n in sizes.items() for _ in range(n)]
    return spark.createDataFrame(rows, "lsn binary")


def _number(offset):
    return None if offset is None else int.from_bytes(offset, "big")


def _brute(sizes, start, cap, rule, inclusive=False):
    best, before = None, 0
    for o in sorted(sizes):
        if (o < start) if inclusive else (o <= start):
            continue
        upto = before + sizes[o]
        ok = upto <= cap if rule == "hard" else before + 1 <= cap
        if ok:
            best = (o, upto)
        before = upto
    return best


def test_next_offset_matches_brute_force(spark):
    sizes = _sizes(1)
    df = _frame(spark, sizes)
    offsets = sorted(sizes)
    starts = [0, offsets[3], offsets[30], offsets[-1]]
    probes = [(start, cap) for start in starts for cap in (1, 7, 50, 10_000)]
    for rule in ("hard", "soft"):
        for inclusive in (False, True):
            asked = [(start.to_bytes(10, "big"), cap) for start, cap in probes]
            rows = next_offsets(df, "lsn", asked, rule, inclusive).collect()
            got = {(_number(r.start), r.cap): (_number(r.next_offset), r.n_rows) for r in rows}
            want = {p: _brute(sizes, *p, rule, inclusive) or (None, 0) for p in probes}
            assert got == want


def test_a_fresh_stream_counts_from_the_first_row(spark):
    df = _frame(spark, {3: 2, 5: 4})
    rows = next_offsets(df, "lsn", [(None, 2), (None, 6)], "hard").collect()
    assert [(r.start, _number(r.next_offset), r.n_rows) for r in rows] == [(None, 3, 2), (None, 5, 6)]
    empty = next_offsets(df.where(F.lit(False)), "lsn", [(None, 2)]).first()
    assert (empty.next_offset, empty.n_rows) == (None, 0)


def test_soft_cap_always_advances_hard_cap_can_stall(spark):
    sizes = {10: 100, 20: 1}
    df = _frame(spark, sizes)
    start = (1).to_bytes(10, "big")
    stalled = next_offsets(df, "lsn", [(start, 50)], "hard").first()
    assert (stalled.next_offset, stalled.n_rows) == (None, 0)
    moved = next_offsets(df, "lsn", [(start, 50)], "soft").first()
    assert (_number(moved.next_offset), moved.n_rows) == (10, 100)
    big = oversized_transactions(df, "lsn", 50).collect()
    assert [(r.offset, r.n_rows) for r in big] == [("0x" + (10).to_bytes(10, "big").hex(), 100)]


def test_drain_plan_covers_every_row_once(spark):
    sizes = _sizes(2)
    df = _frame(spark, sizes)
    plan = drain_plan(df, "lsn", [25]).orderBy("batch_no").collect()
    assert plan[0].start_offset is None and _number(plan[0].end_offset) == min(sizes)
    assert sum(b.n_rows for b in plan) == sum(sizes.values())
    for a, b in zip(plan, plan[1:]):
        assert a.end_offset == b.start_offset
    first = first_offset(df, "lsn").first()
    assert first.n_rows == sizes[min(sizes)]
    empty = first_offset(df.where(F.lit(False)), "lsn").first()
    assert empty.first_offset is None and empty.n_rows == 0


def test_timestamp_bounds_do_not_shift_with_the_session_time_zone(spark):
    from datetime import datetime

    from changetide.sources.changelog import between

    times = [datetime(2024, 5, 1, hour) for hour in range(6)]
    table = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert between(table, "ts", times[1], times[4]).count() == 3
            plan = drain_plan(table, "ts", [3]).orderBy("batch_no").collect()
            assert [r.end_offset for r in plan] == [times[0], times[3], times[5]]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _greedy(sizes, cap, rule, first_alone):
    """Batch ends and sizes, cut one after another."""
    ends, rows = [], 0
    for i, (offset, n) in enumerate(sizes):
        fits = rows < cap if rule == "soft" else rows + n <= cap
        if i and (first_alone and i == 1 or not fits):
            ends.append((sizes[i - 1][0], rows))
            rows = 0
        rows += n
    return [*ends, (sizes[-1][0], rows)]


def test_drain_plan_equals_batches_cut_one_by_one(spark):
    sizes = _sizes(3) | {10**6: 90}
    df, caps = _frame(spark, sizes), [1, 7, 40, 100_000]
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        for one_range in ("true", "false"):  # all transactions in one range, then in several
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", one_range)
            for rule, first_alone in (("soft", True), ("alone", True), ("alone", False)):
                plan = drain_plan(df, "lsn", caps, rule, first_alone).orderBy("cap", "batch_no").collect()
                for cap in caps:
                    got = [r for r in plan if r.cap == cap]
                    want = _greedy(sorted(sizes.items()), cap, rule, first_alone)
                    assert [(_number(r.end_offset), r.n_rows) for r in got] == want
                    assert [r.batch_no for r in got] == list(range(1, len(want) + 1))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    assert drain_plan(df.where(F.lit(False)), "lsn", [5]).isEmpty()
