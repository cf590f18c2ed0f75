"""Landed rows in batches of whole transactions.

Spark's stream delivers rows as they land.  ``TransactionBatches`` cuts each such
landing into batches under a row budget, in offset order and without splitting a
transaction, and hands them to a sink, many at the same time: a small batch leaves
most of a cluster idle.  The bounds of a landing's
batches are stored before the first of them runs.  If the stream stops on the
way, Spark delivers the landing again and it falls into the same batches with the
same numbers, which lets a sink replace what it wrote before.

The end offset of each batch is stored as progress once it and all before it are
applied.  A stream that starts with
an empty checkpoint goes on after the stored offset: it leaves out older rows of
its first landing, which holds all files that are already there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from threading import Lock

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.batching import drain_plan
from ..sinks.progress import ProgressStore
from ..sinks.storage import materialised, table_at
from ..sources.changelog import between

DEFAULT_MAX_EVENTS = 50000
#: Batches that are applied at the same time by a sink that takes them one by one.
AT_ONCE = 12
#: Column with the number of a row's batch.
BATCH = "__batch"
#: Rows of a file of landed rows.
FILE_ROWS = 100_000
#: Column with the number of the part that holds a landed row.
PART = "__part"


@dataclass(frozen=True)
class Cut:
    """How a stream is cut into batches.

    offset      -- column whose order is commit order; rows sharing a value are
                   one transaction.  Rows without an offset are not delivered
    max_events  -- row budget of a batch
    rule        -- 'soft' (the last transaction is taken whole) or 'alone' (no
                   batch exceeds the budget but a single larger transaction)
    """

    offset: str
    max_events: int = DEFAULT_MAX_EVENTS
    rule: str = "alone"


@dataclass(frozen=True)
class Batch:
    """A batch's running number, its bounds ``start < offset <= end`` and its rows.

    ``first`` is the number of the first batch of its landing, and
    ``resumed_after`` the stored offset after which that landing was taken up
    with an empty checkpoint, else None.
    """

    number: int
    start: object
    end: object
    n_rows: int
    first: int
    resumed_after: object


class _Landed:
    """The rows of a landing as the source has them.

    Only their offsets are stored at once, which is what cutting them into batches takes.
    For single batches the rows are stored too, in files that are sorted by offset, so that a
    batch reads little beside its own rows.  Each task that reads the source writes a part of
    its own there.  So nothing is shuffled, and parts overlap no more than the source's files do.
    """

    def __init__(self, rows: DataFrame, offset: str):
        self.offset, self.rows = offset, rows.where(F.col(offset).isNotNull())
        self.offsets = materialised(self.rows.select(offset), "offsets")
        self._lock, self._parts = Lock(), None

    def _stored(self) -> tuple[DataFrame, list[Row]]:
        """The stored rows, and the first and last offset of each part."""
        with self._lock:  # several sinks may ask at once
            if self._parts is None:
                dealt = self.rows.withColumn(PART, F.spark_partition_id()).sortWithinPartitions(PART, self.offset)
                stored = materialised(dealt, "landed", PART, FILE_ROWS)
                ends = stored.groupBy(PART).agg(F.min(self.offset).alias("first"), F.max(self.offset).alias("last"))
                self._parts = stored, ends.collect()
            return self._parts

    def between(self, start, end) -> DataFrame:
        """The rows of many batches."""
        return between(self.rows, self.offset, start, end)

    def batch(self, batch: Batch) -> DataFrame:
        stored, parts = self._stored()
        held = [p[PART] for p in parts if p["first"] <= batch.end and (batch.start is None or p["last"] > batch.start)]
        return between(stored.where(F.col(PART).isin(held)), self.offset, batch.start, batch.end).drop(PART)


@dataclass(frozen=True)
class Run:
    """Consecutive batches of a landing.

    One Spark job can take them all, as each row tells its batch.  So the time of a
    stream follows its rows, not the number of its batches.
    """

    landed: _Landed
    batches: list[Batch]
    transform: Callable[[DataFrame], DataFrame] | None = None

    @property
    def n_rows(self) -> int:
        return sum(batch.n_rows for batch in self.batches)

    def of(self, batch: Batch) -> DataFrame:
        """The rows of one batch."""
        rows = self.landed.batch(batch)
        return rows if self.transform is None else rows.transform(self.transform)

    def rows(self) -> DataFrame:
        """The rows of all batches, with the number of their batch as ``__batch``."""
        if self.transform is not None:  # which may look at a batch as a whole
            return reduce(DataFrame.union, [self.of(b).withColumn(BATCH, F.lit(b.number)) for b in self.batches])
        first, last = self.batches[0], self.batches[-1]
        return self.numbered(self.landed.between(first.start, last.end), self.landed.offset)

    def numbered(self, rows: DataFrame, offset: str) -> DataFrame:
        """``rows`` of this run with the number of the batch that holds their offset."""
        kind, key = rows.schema[offset].dataType, F.col(offset)
        ends, first = [batch.end for batch in self.batches], self.batches[0].number
        if isinstance(kind, T.TimestampType):  # local times may repeat
            ends, key = [kind.toInternal(end) for end in ends], F.unix_micros(key)
        ends = pd.Series(ends).to_numpy()

        @F.pandas_udf("int")
        def number(offsets: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(ends, offsets.to_numpy()) + first)

        return rows.withColumn(BATCH, number(key))


@dataclass(frozen=True)
class Together:
    """A sink that takes a run of batches at once; what ``take`` returns is as for other sinks."""

    take: Callable[[Run], Callable[[], None] | None]


#: Takes a batch, beside others.  What has to happen in the order of the batches it returns as a
#: function, which is called when the batches taken with it are done too.
#: A sink with a method ``landed(rows)`` is shown the rows of a landing before their first batch.
Sink = Callable[[DataFrame, Batch], Callable[[], None] | None] | Together


def hand_over(run: Run, sink: Sink) -> Callable[[], None]:
    """Hand a run to ``sink``, as a whole or batch by batch; return what it left for the order of the batches."""
    if isinstance(sink, Together):
        left = [sink.take(run)]
    else:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            feed = inheritable_thread_target(run.landed.rows.sparkSession)(lambda batch: sink(run.of(batch), batch))
            running = [pool.submit(feed, batch) for batch in run.batches]
        left = [taken.result() for taken in running]

    def finish() -> None:
        for function in left:
            if function is not None:
                function()

    return finish


class TransactionBatches:
    """Hands landed rows to ``sink`` in whole transactions; pass it to ``foreachBatch``.

    ``log_path`` holds the table of all batches, shared by the runs of one
    application; ``checkpoint`` tells its runs apart.  ``stop_after`` ends the run
    after that batch, or the landing's last one, has been applied and before its
    offset is stored: what a crash at the worst moment leaves behind.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: Sink,
        cut: Cut,
        log_path: str,
        checkpoint: str,
        progress: ProgressStore | None = None,
        app_name: str | None = None,
        table_name: str | None = None,
        stop_after: int | None = None,
    ):
        self.spark, self.sink, self.cut = spark, sink, cut
        self.log_path, self.checkpoint = log_path, checkpoint
        self.progress, self.app_name, self.table_name = progress, app_name, table_name
        self.stop_after = stop_after
        self.stopped = False

    def position(self) -> bytes | None:
        """The stored offset, or None."""
        return None if self.progress is None else self.progress.get(self.app_name, self.table_name)

    def __call__(self, landed: DataFrame, landing: int) -> None:
        if self.stopped:
            return
        rows = _Landed(landed, self.cut.offset)
        batches = self._batches(rows.offsets, landing)
        if batches and hasattr(self.sink, "landed"):
            self.sink.landed(between(rows.rows, self.cut.offset, batches[0].resumed_after))
        if batches and self.stop_after is not None:
            batches = batches[: max(1, self.stop_after - batches[0].number + 1)]
            self.stopped = True
        for together in self._runs(batches):
            hand_over(Run(rows, together), self.sink)()
            ends = [b.end for b in together if not (self.stopped and b is batches[-1])]
            if self.progress is not None and ends:
                self.progress.commit(self.app_name, self.table_name, *ends)

    def _runs(self, batches: list[Batch]) -> Iterator[list[Batch]]:
        """The batches that the sink takes at the same time.

        A landing is the unit that a stopped stream delivers again, so a sink that takes a run
        gets all its batches: each run reads the landing.
        """
        at_once = max(1, len(batches)) if isinstance(self.sink, Together) else AT_ONCE
        for i in range(0, len(batches), at_once):
            yield batches[i : i + at_once]

    def _schema(self, kind: T.DataType) -> T.StructType:
        names = {"checkpoint": T.StringType(), "landing": T.LongType(), "batch_no": T.IntegerType()}
        names |= {"start_offset": kind, "end_offset": kind, "n_rows": T.LongType(), "resumed_after": kind}
        return T.StructType([T.StructField(name, kind) for name, kind in names.items()])

    def _batches(self, rows: DataFrame, landing: int) -> list[Batch]:
        """The batches of a landing as they were stored, or newly cut and stored."""
        schema = self._schema(rows.schema[self.cut.offset].dataType)
        known = table_at(self.spark, self.log_path, schema)
        before = 0
        if known is not None:
            mine = known.where((F.col("checkpoint") == self.checkpoint) & (F.col("landing") == landing))
            stored = mine.orderBy("batch_no").collect()
            if stored:
                return self._named(stored)
            before = known.agg(F.max("batch_no")).first()[0] or 0
        after = self.position() if landing == 0 else None
        plan = drain_plan(
            between(rows, self.cut.offset, after),
            self.cut.offset,
            [self.cut.max_events],
            self.cut.rule,
            first_alone=landing == 0 and after is None,
        )
        cut = [
            (self.checkpoint, landing, r["batch_no"] + before, r["start_offset"] or after, r["end_offset"], r["n_rows"], after)
            for r in plan.orderBy("batch_no").collect()
        ]
        stored = self.spark.createDataFrame(cut, schema).coalesce(1)
        stored.write.mode("append").parquet(self.log_path)
        return self._named([Row(*schema.fieldNames())(*values) for values in cut])

    @staticmethod
    def _named(rows: list) -> list[Batch]:
        first = rows[0]["batch_no"] if rows else 0
        return [
            Batch(r["batch_no"], r["start_offset"], r["end_offset"], r["n_rows"], first, r["resumed_after"]) for r in rows
        ]

    def log(self, kind: T.DataType | None = None) -> DataFrame:
        """``(batch_no, start_offset, end_offset, n_rows)`` of all batches so far.

        ``kind`` is the type of the offset, binary by default.
        """
        schema = self._schema(kind or T.BinaryType())
        rows = table_at(self.spark, self.log_path, schema)
        rows = self.spark.createDataFrame([], schema) if rows is None else rows
        return rows.select("batch_no", "start_offset", "end_offset", "n_rows")
