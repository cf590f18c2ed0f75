"""Change streams over made-up logs: batches, late files, stops, restarts and totals."""

from decimal import Decimal
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from changetide.operators.apply import apply_changes
from changetide.sinks.keyed_table import KeyedTable
from changetide.sinks.progress import ProgressStore
from changetide.sinks.storage import run_folder
from changetide.spec import ChangeSpec
from changetide.streaming.batches import BATCH, Cut, Together, TransactionBatches
from changetide.streaming.markers import await_markers
from changetide.streaming.sinks import (
    append_sink, callback_sink, counts_sink, fan_out, replica_sink, totals_of, totals_sink, transformed,
)
from changetide.streaming.source import landed_rows, run_to_end, start
from helpers import CHANGE_SCHEMA, PAYLOAD_SCHEMA, lsn, random_log, to_spark_rows

SPEC = ChangeSpec(keys=("k1", "k2"), offset="lsn", sequence="seq", operation="op",
                  metadata=("lsn", "seq", "op"))


class Setup:
    """A landing folder, a seeded replica and a progress table of one application."""

    def __init__(self, spark, seed=21):
        self.spark, self.folder = spark, run_folder(spark, "stream")
        self.log = to_spark_rows(random_log(seed, n_events=45))
        self.base = spark.createDataFrame([(0, "key0", Decimal("1"), "seed")], PAYLOAD_SCHEMA)
        self.table, _ = KeyedTable.create(spark, f"{self.folder}/replica", self.base, SPEC.keys, "k1", 4)
        self.store = ProgressStore(spark, f"{self.folder}/progress")

    def land(self, rows):
        self.spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/source")

    def source(self):
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.folder}/source")

    def run(self, sink, checkpoint="checkpoint", budget=12, stop_after=None):
        checkpoint = f"{self.folder}/{checkpoint}"
        batches = TransactionBatches(self.spark, sink, Cut("lsn", budget), f"{self.folder}/batches", checkpoint,
                                     self.store, "app", "src", stop_after)
        run_to_end(landed_rows(self.spark, f"{self.folder}/source", CHANGE_SCHEMA), batches, checkpoint)
        return batches.log().orderBy("batch_no").collect()


def _dict(df):
    return {(r.k1, r.k2): (r.amount, r.note) for r in df.collect()}


def test_batches_stay_whole_and_late_files_do_not_undo_newer_changes(spark):
    s = Setup(spark)
    offsets = sorted({row[0] for row in s.log})
    late = set(offsets[3::4])
    s.land([row for row in s.log if row[0] not in late])
    batches = s.run(replica_sink(s.table, SPEC))
    assert batches[0].start_offset is None and len(batches) > 3
    assert all(a.end_offset == b.start_offset for a, b in zip(batches, batches[1:]))
    sizes = {r.lsn: r["count"] for r in s.source().groupBy("lsn").count().collect()}
    assert all(b.n_rows <= 12 or b.n_rows == sizes[b.end_offset] for b in batches)
    assert s.store.get("app", "src") == batches[-1].end_offset
    s.land([row for row in s.log if row[0] in late])
    batches = s.run(replica_sink(s.table, SPEC))
    assert sum(b.n_rows for b in batches) == len(s.log)
    assert _dict(s.table.read()) == _dict(apply_changes(s.base, s.source(), SPEC))
    assert s.store.get("app", "src") == offsets[-1] or late & {offsets[-1]}


def test_batches_are_applied_together_and_finished_in_order(spark):
    s = Setup(spark, seed=23)
    s.land(s.log)
    both, finished = Barrier(2, timeout=60), []

    def sink(rows, batch):
        if batch.number <= 2:
            both.wait()  # breaks if the second batch waits for the first
        n = rows.count()
        return lambda: finished.append((batch.number, n))

    batches = s.run(sink)
    assert finished == [(b.batch_no, b.n_rows) for b in batches] and len(batches) > 3
    assert s.store.get("app", "src") == batches[-1].end_offset


def test_many_small_batches_are_written_to_a_replica_at_once(spark):
    s = Setup(spark, seed=29)
    s.land(s.log)
    batches = s.run(replica_sink(s.table, SPEC), budget=1)
    assert len(batches) > 10
    written = [path for path in Path(s.table.path, "__slice=-1").iterdir() if path.is_dir()]
    assert len(written) == 1
    assert _dict(s.table.read()) == _dict(apply_changes(s.base, s.source(), SPEC))


def test_a_replica_merges_a_landing_when_the_next_one_arrives(spark, monkeypatch):
    monkeypatch.setattr("changetide.sinks.keyed_table.SLICE_ROWS", 4)
    s = Setup(spark, seed=31)
    written = lambda: {path.name for path in Path(s.table.path, "__slice=-1").iterdir() if path.is_dir()}
    s.land(s.log[:30])
    s.run(replica_sink(s.table, SPEC))
    first = written()
    s.land(s.log[30:])
    s.run(replica_sink(s.table, SPEC))
    assert len(first) == len(written()) == 1 and not first & written()
    assert _dict(s.table.read()) == _dict(apply_changes(s.base, s.source(), SPEC))


def test_a_run_tells_its_batches_apart_and_transforms_each_by_itself(spark):
    s = Setup(spark, seed=30)
    s.land(s.log)
    runs = []
    sink = Together(lambda run: runs.append({r[BATCH]: r["count"] for r in run.rows().groupBy(BATCH).count().collect()}))
    batches = s.run(fan_out(sink, transformed(lambda rows: rows.limit(1), sink)))
    sizes = {b.batch_no: b.n_rows for b in batches}
    assert len(sizes) > 3 and sorted(runs, key=lambda run: sum(run.values())) == [dict.fromkeys(sizes, 1), sizes]


def test_restart_with_empty_checkpoint_resumes_from_progress(spark):
    s = Setup(spark, seed=22)
    s.land(s.log)
    first = s.run(replica_sink(s.table, SPEC), "first", stop_after=3)
    assert s.store.get("app", "src") == first[1].end_offset
    both = s.run(replica_sink(s.table, SPEC), "second")
    resumed = both[len(first)]
    assert (resumed.start_offset, resumed.end_offset) == (first[1].end_offset, first[2].end_offset)
    assert _dict(s.table.read()) == _dict(apply_changes(s.base, s.source(), SPEC))


def test_append_log_keeps_every_row_once_after_a_stop_before_the_commit(spark):
    s = Setup(spark, seed=25)
    s.land(s.log)
    sink = append_sink(f"{s.folder}/log", "lsn")
    # the restarted stream has a smaller budget, so its batches end elsewhere
    s.run(sink, "first", 20, stop_after=2)
    s.run(sink, "second", 12)
    got = spark.read.parquet(f"{s.folder}/log").drop("__batch")
    assert got.count() == len(s.log) and s.source().exceptAll(got).isEmpty()


def test_a_repeated_landing_replaces_what_it_wrote(spark):
    s = Setup(spark, seed=26)
    s.land(s.log)
    calls, fail = [], True

    def user_code(rows, number, options):
        calls.append((number, rows.count(), options["name"]))
        if fail and len(calls) == 3:
            raise RuntimeError("a sink that fails in its third batch")

    sink = fan_out(append_sink(f"{s.folder}/log", "lsn"), counts_sink(f"{s.folder}/counts", SPEC),
                   callback_sink(user_code, {"name": "audit"}))
    with pytest.raises(Exception, match="third batch"):
        s.run(sink)
    fail = False
    batches = s.run(sink)
    # the same batches come again under the same numbers
    assert calls[3:] == [(b.batch_no, b.n_rows, "audit") for b in batches] and calls[:3] == calls[3:6]
    got = spark.read.parquet(f"{s.folder}/log").drop("__batch")
    assert got.count() == len(s.log) and s.source().exceptAll(got).isEmpty()
    counts = spark.read.parquet(f"{s.folder}/counts")
    assert counts.count() == len(batches) and counts.agg(F.sum("n_rows")).first()[0] == len(s.log)


def test_order_blind_batches_keep_their_bounds_over_a_stop(spark):
    s = Setup(spark, seed=27)
    s.land(s.log)
    s.run(replica_sink(s.table, SPEC, mode="deletes_first"), "first", stop_after=3)
    s.run(replica_sink(s.table, SPEC, mode="deletes_first"), "second")
    table, sizes = {(0, "key0"): (Decimal("1"), "seed")}, {}
    for row in s.log:
        sizes.setdefault(row[0], []).append(row)
    ordered = sorted(sizes)
    batches, now = [[ordered[0]]], []
    for offset in ordered[1:]:
        if now and sum(len(sizes[o]) for o in now) + len(sizes[offset]) > 12:
            batches, now = [*batches, now], []
        now.append(offset)
    for batch in [*batches, now]:
        rows = sorted((row for o in batch for row in sizes[o]), key=lambda r: r[:3])
        for row in rows:
            if row[2] == 1:
                table.pop(row[3:5], None)
        for row in rows:
            if row[2] in (2, 4):
                table[row[3:5]] = row[5:7]
    assert _dict(s.table.read()) == table


def test_totals_count_replayed_and_late_rows_once(spark):
    s = Setup(spark, seed=28)
    totals, _ = KeyedTable.create(
        spark, f"{s.folder}/totals", s.base.groupBy(F.col("k1").alias("entity")).agg(*totals_of("amount")),
        ("entity",), "entity", 4, position="struct<offset:bigint,sequence:bigint,operation:int>",
    )
    sink = totals_sink(s.table, SPEC, totals, "amount")
    s.land(s.log[::2])
    s.run(sink, "first", 20, stop_after=2)
    s.run(sink, "second", 35)
    s.land(s.log[1::2])  # many of these are older than what has been applied
    s.run(sink, "second", 35)
    current = apply_changes(s.base, s.source(), SPEC)
    want = {r.k1: (r.n_rows, r.total) for r in current.groupBy("k1").agg(*totals_of("amount")).collect()}
    assert {r.entity: (r.n_rows, r.total) for r in totals.read().collect()} == want


def test_await_markers_sees_a_marker_once_the_stream_applies_it(spark):
    s = Setup(spark, seed=24)
    s.land(s.log[:5])
    marker = spark.createDataFrame([(99, "marker")], "k1 long, k2 string")
    assert not await_markers(s.table.read, marker, SPEC.keys, retries=1, interval_seconds=0)
    checkpoint = f"{s.folder}/checkpoint"
    batches = TransactionBatches(spark, replica_sink(s.table, SPEC), Cut("lsn"), f"{s.folder}/batches", checkpoint)
    query = start(landed_rows(spark, f"{s.folder}/source", CHANGE_SCHEMA), batches, checkpoint, poll_seconds=0)
    try:
        s.land([(b"\xff" * 10, b"\x00" * 10, 2, 99, "marker", Decimal("0"), "end of script")])
        assert await_markers(lambda: KeyedTable.open(spark, f"{s.folder}/replica").read(), marker, SPEC.keys,
                             retries=60, interval_seconds=1)
    finally:
        query.stop()


def test_rows_with_null_keys_are_set_aside_once(spark):
    s = Setup(spark)
    rows = [(lsn(1), b"\x00", 2, None, "a", None, "x"), (lsn(2), b"\x00", 2, 5, "a", None, "y")]
    s.land(rows)
    s.run(replica_sink(s.table, SPEC, f"{s.folder}/rejected"), "first", stop_after=1)
    s.run(replica_sink(s.table, SPEC, f"{s.folder}/rejected"), "first")
    assert [r.note for r in spark.read.parquet(f"{s.folder}/rejected").collect()] == ["x"]
