"""Replication streams: a change stream, an optional transform and a keyed replica."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.query import StreamingQuery

from ..sinks.keyed_table import KeyedTable
from ..sinks.progress import ProgressStore
from ..spec import ChangeSpec
from .batches import Cut, TransactionBatches
from .sinks import replica_sink, transformed
from .source import start


@dataclass
class Replication:
    """One source-to-replica stream and its settings.

    ``folder`` holds the stream's checkpoint, its table of batches and the rows
    that it had to set aside.
    """

    name: str
    source: DataFrame
    cut: Cut
    change_spec: ChangeSpec
    target: KeyedTable
    folder: str
    progress: ProgressStore
    app_name: str
    table_name: str
    transform: Callable[[DataFrame], DataFrame] | None = None
    mode: str = "ordered"
    poll_seconds: float = 60
    checkpoint: str = "checkpoint"
    stop_after: int | None = None

    def batches(self, spark: SparkSession) -> TransactionBatches:
        sink = replica_sink(self.target, self.change_spec, f"{self.folder}/rejected", self.mode)
        if self.transform is not None:
            sink = transformed(self.transform, sink)
        return TransactionBatches(
            spark, sink, self.cut, f"{self.folder}/batches", f"{self.folder}/{self.checkpoint}",
            self.progress, self.app_name, self.table_name, self.stop_after,
        )


def replicate(spark: SparkSession, job: Replication, follow: bool = False) -> StreamingQuery:
    """Start ``job``: catch up and stop, or with ``follow`` go on every ``poll_seconds``."""
    poll = job.poll_seconds if follow else None
    return start(job.source, job.batches(spark), f"{job.folder}/{job.checkpoint}", poll, job.name)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries end; if one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replicate_many(spark: SparkSession, jobs: list[Replication]) -> None:
    """Catch up with every source, one stream per job."""
    await_all([replicate(spark, job) for job in jobs])
