from decimal import Decimal

from pyspark.sql import functions as F

from changetide.sinks.keyed_table import KeyedTable
from changetide.sinks.progress import ProgressStore
from changetide.sinks.storage import run_folder
from changetide.spec import ChangeSpec
from helpers import CHANGE_SCHEMA, PAYLOAD_SCHEMA, lsn

SPEC = ChangeSpec(keys=("k1", "k2"), offset="lsn", sequence="seq", operation="op",
                  metadata=("lsn", "seq", "op"))


def test_create_refuses_null_and_repeated_keys(spark):
    rows = [(1, "a", Decimal("1"), "x"), (1, "a", Decimal("2"), "y"), (None, "b", None, None),
            (2, "b", Decimal("3"), " padded ")]
    folder = run_folder(spark, "keyed")
    table, rejected = KeyedTable.create(
        spark, folder, spark.createDataFrame(rows, PAYLOAD_SCHEMA), SPEC.keys, "k1", 4
    )
    assert [(r.k1, r.k2, r.note) for r in table.read().collect()] == [(2, "b", " padded ")]
    assert sorted(r.reject_reason for r in rejected.collect()) == ["null key", "repeated key", "repeated key"]
    reopened = KeyedTable.open(spark, folder)
    assert reopened.keys == ("k1", "k2") and reopened.n_slices == 4


def test_apply_rewrites_only_touched_slices(spark):
    base = [(k, "x", Decimal(k), "seed") for k in range(40)]
    folder = run_folder(spark, "keyed")
    table, _ = KeyedTable.create(
        spark, folder, spark.createDataFrame(base, PAYLOAD_SCHEMA), SPEC.keys, "k1", 8
    )
    changes = spark.createDataFrame(
        [(lsn(1), b"\x00", 4, 3, "x", Decimal("9"), "changed"),
         (lsn(2), b"\x00", 1, 5, "x", Decimal("5"), "seed")],
        CHANGE_SCHEMA,
    )
    files = lambda: {r.f: r.s for r in spark.read.parquet(folder).select(
        F.input_file_name().alias("f"), F.col("__slice").alias("s")).distinct().collect()}
    before = files()
    table.apply(changes, SPEC)
    after = files()
    assert {before[f] for f in before.keys() - after.keys()} == set(table.touched(changes))
    assert len(table.touched(changes)) <= 2 < len(before)
    rows = {r.k1: r.note for r in table.read().collect()}
    assert rows[3] == "changed" and 5 not in rows and len(rows) == 39
    table.apply(changes, SPEC)
    table.apply(changes.limit(0), SPEC)
    assert {r.k1: r.note for r in table.read().collect()} == rows


def test_small_batches_leave_the_slices_alone_until_they_add_up(spark, monkeypatch):
    base = [(k, "x", Decimal(k), "seed") for k in range(6)]
    folder = run_folder(spark, "keyed")
    table, _ = KeyedTable.create(spark, folder, spark.createDataFrame(base, PAYLOAD_SCHEMA), SPEC.keys, "k1", 2)
    slices = lambda: {r.f for r in spark.read.parquet(folder).where("__slice >= 0").select(F.input_file_name().alias("f")).collect()}
    notes = lambda: {r.k1: r.note for r in KeyedTable.open(spark, folder).read().collect()}
    batch = lambda at, *rows: spark.createDataFrame(
        [(lsn(at), b"\x00", op, key, "x", None, note) for op, key, note in rows], CHANGE_SCHEMA
    )
    before, want = slices(), {k: "seed" for k in range(6)}
    table.gather(batch(5, (4, 1, "new"), (1, 2, None)), SPEC)
    table.gather(batch(3, (4, 1, "late"), (2, 9, "first")), SPEC)
    want |= {1: "new", 9: "first"}
    del want[2]
    assert slices() == before and notes() == want
    monkeypatch.setattr("changetide.sinks.keyed_table.SLICE_ROWS", 4)
    table.gather(batch(6, (4, 3, "a"), (4, 4, "b"), (4, 5, "c")), SPEC)
    want |= {3: "a", 4: "b", 5: "c"}
    assert not slices() & before and notes() == want and table.sizes["gathered"] == 0


def test_older_changes_do_not_undo_newer_ones(spark):
    folder = run_folder(spark, "keyed")
    table, _ = KeyedTable.create(spark, folder, spark.createDataFrame([], PAYLOAD_SCHEMA), SPEC.keys, "k1", 2)
    change = lambda at, op, key, note: (lsn(at), b"\x00", op, key, "x", None, note)
    for batch in (
        [change(8, 2, 1, "new"), change(9, 1, 2, "gone")],
        [change(3, 4, 1, "old"), change(4, 2, 2, "old"), change(5, 2, 3, "first")],
        [change(6, 1, 3, "gone")],
    ):
        KeyedTable.open(spark, folder).apply(spark.createDataFrame(batch, CHANGE_SCHEMA), SPEC)
    assert [(r.k1, r.note) for r in table.read().collect()] == [(1, "new")]


def test_progress_commits_upsert_and_never_move_back(spark):
    store = ProgressStore(spark, run_folder(spark, "progress"))
    assert store.get("app", "t") is None
    store.create_if_missing()
    store.commit("app", "t", b"\x00" * 9 + b"\x05")
    store.commit("app", "t", b"\x00" * 9 + b"\x03")
    store.commit("other", "t", b"\x01" * 10)
    assert store.get("app", "t") == b"\x00" * 9 + b"\x05"
    assert store.read().count() == 2
    assert {r.last_offset for r in store.read().collect()} == {"0x" + "00" * 9 + "05", "0x" + "01" * 10}
