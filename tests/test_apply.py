import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changetide.operators.apply import apply_changes, apply_split, delete_keys, upsert
from changetide.operators.changes import conflate, surviving_upserts, upserts_before_delete
from changetide.spec import ChangeSpec
from helpers import CHANGE_SCHEMA, PAYLOAD_SCHEMA, lsn, random_log, replay, to_spark_rows

SPEC = ChangeSpec(keys=("k1", "k2"), offset="lsn", sequence="seq", operation="op",
                  metadata=("lsn", "seq", "op"))


def _base(spark):
    rows = [(0, "key0", Decimal("1.0000"), "seed"), (1, "key0", Decimal("2.0000"), None),
            (3, "key2", Decimal("3.0000"), "x"), (2, "key9", Decimal("4.0000"), "untouched")]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def _as_dict(df):
    return {(r.k1, r.k2): (r.amount, r.note) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ordered_apply_equals_event_by_event_replay(spark, seed):
    log = random_log(seed)
    changes = spark.createDataFrame(to_spark_rows(log), CHANGE_SCHEMA)
    base = _base(spark)
    got = apply_changes(base, changes, SPEC)
    expected = replay(
        {(r.k1, r.k2): (r.amount, r.note) for r in base.collect()},
        [(o, s, op, k1, k2, Decimal(a) / 10000, n) for o, s, op, k1, k2, a, n in log],
    )
    rows = got.collect()
    assert len(rows) == len({(r.k1, r.k2) for r in rows})
    assert _as_dict(got) == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_any_batch_split_and_replay_give_the_same_table(spark, seed):
    log = random_log(seed)
    changes = spark.createDataFrame(to_spark_rows(log), CHANGE_SCHEMA)
    whole = _as_dict(apply_changes(_base(spark), changes, SPEC))
    cut = lsn(sorted({r[0] for r in log})[len(log) // 6])
    first = changes.where(F.col("lsn") <= F.lit(cut))
    second = changes.where(F.col("lsn") > F.lit(cut))
    table = apply_changes(_base(spark), first, SPEC)
    table = spark.createDataFrame(table.collect(), PAYLOAD_SCHEMA)
    table = apply_changes(table, second, SPEC)
    table = spark.createDataFrame(table.collect(), PAYLOAD_SCHEMA)
    assert _as_dict(table) == whole
    replayed = apply_changes(table, second, SPEC)
    assert _as_dict(replayed) == whole


def test_order_blind_modes_keep_their_documented_behaviour(spark):
    # key (1, 'a'): insert then delete; key (2, 'a'): delete then insert.
    rows = [(lsn(1), b"\x00", 2, 1, "a", Decimal("1"), "ins"),
            (lsn(2), b"\x00", 1, 1, "a", Decimal("1"), "ins"),
            (lsn(3), b"\x00", 1, 2, "a", Decimal("2"), "old"),
            (lsn(4), b"\x00", 2, 2, "a", Decimal("5"), "new")]
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    base = spark.createDataFrame([(2, "a", Decimal("2"), "old")], PAYLOAD_SCHEMA)
    ordered = _as_dict(apply_changes(base, changes, SPEC))
    deletes_first = _as_dict(apply_changes(base, changes, SPEC, mode="deletes_first"))
    upserts_first = _as_dict(apply_changes(base, changes, SPEC, mode="upserts_first"))
    assert set(ordered) == {(2, "a")}
    assert set(deletes_first) == {(1, "a"), (2, "a")}
    assert set(upserts_first) == set()


def test_two_changes_in_one_transaction_use_the_sequence(spark):
    rows = [(lsn(5), b"\x02", 4, 7, "z", Decimal("2"), "second"),
            (lsn(5), b"\x01", 2, 7, "z", Decimal("1"), "first"),
            (lsn(5), b"\x02", 3, 7, "z", Decimal("1"), "before image")]
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    empty = spark.createDataFrame([], PAYLOAD_SCHEMA)
    assert _as_dict(apply_changes(empty, changes, SPEC)) == {(7, "z"): (Decimal("2.0000"), "second")}


def test_keys_differing_in_one_column_stay_apart_and_nulls_are_kept(spark):
    base = spark.createDataFrame([(1, "a", None, None), (1, "b", Decimal("1"), "x")], PAYLOAD_SCHEMA)
    rows = [(lsn(1), b"\x00", 1, 1, "a", None, None)]
    out = _as_dict(apply_changes(base, spark.createDataFrame(rows, CHANGE_SCHEMA), SPEC))
    assert out == {(1, "b"): (Decimal("1.0000"), "x")}
    put = spark.createDataFrame([(1, "b", None, None)], PAYLOAD_SCHEMA)
    assert _as_dict(upsert(base, put, SPEC.keys))[(1, "b")] == (None, None)
    gone = spark.createDataFrame([(5, "q", None, None)], PAYLOAD_SCHEMA)
    assert delete_keys(base, gone, SPEC.keys).count() == 2


def test_cancelled_and_surviving_upserts_partition_the_upserts(spark):
    log = random_log(9)
    changes = spark.createDataFrame(to_spark_rows(log), CHANGE_SCHEMA)
    cancelled = upserts_before_delete(changes, SPEC).count()
    surviving = surviving_upserts(changes, SPEC).count()
    assert cancelled + surviving == changes.where(F.col("op").isin(2, 4)).count()
    brute = 0
    for o, s, op, k1, k2, a, n in log:
        if op in (2, 4):
            later = any(d[2] == 1 and (d[3], d[4]) == (k1, k2) and (lsn(d[0]), d[1]) > (lsn(o), s)
                        for d in log)
            brute += later
    assert cancelled == brute


def test_split_targets_hold_the_same_keys(spark):
    changes = spark.createDataFrame(to_spark_rows(random_log(11)), CHANGE_SCHEMA)
    empty = spark.createDataFrame([], PAYLOAD_SCHEMA)
    out = apply_split({"a": (empty, ["amount"]), "b": (empty, ["note"])}, changes, SPEC)
    keys_a = {(r.k1, r.k2) for r in out["a"].collect()}
    keys_b = {(r.k1, r.k2) for r in out["b"].collect()}
    assert keys_a == keys_b
    assert out["a"].columns == ["k1", "k2", "amount"]


def test_conflate_plan_limits_rows_before_the_shuffle(spark):
    changes = spark.createDataFrame(to_spark_rows(random_log(2)), CHANGE_SCHEMA)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        conflate(changes, SPEC).explain()
    plan = out.getvalue()
    assert plan.index("WindowGroupLimit") > plan.index("Window ")
    assert plan.count("WindowGroupLimit") == 2
