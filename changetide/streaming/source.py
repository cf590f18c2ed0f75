"""Change tables as streaming DataFrames.

A change table on files is read by Spark's file source.  Its checkpoint
remembers files, not offsets, so rows that land late are delivered like all
others, even if rows with higher offsets came before them.  The DataFrame can be
queried, joined and written like any other stream.

A table in a database has no files to remember.  ``follow_database`` asks it for
the rows after the stored offset instead, so there late rows are not seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.types import StructType

from ..sinks.storage import materialised
from ..sources.changelog import JdbcChangeSource
from ..sources.tables import SCHEMAS


def landed_rows(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """The rows of all files at ``path`` and of each file that lands there later.

    ``path`` is a folder, a file or a pattern.  ``max_files`` bounds the new files
    of one micro-batch.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # In braces a name is a pattern that matches itself: the source takes a single file only so.
    return reader.parquet(path if "{" in name or "*" in name else f"{folder}/{{{name}}}")


def change_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of ``data_dir`` as a stream with its declared schema."""
    schema = SCHEMAS[table] if table in SCHEMAS else spark.read.parquet(f"{data_dir}/{table}.parquet").schema
    # A landing folder is a folder of files under the table's name.
    return landed_rows(spark, f"{data_dir.rstrip('/')}/{table}.parquet", schema)


def run_to_end(stream: DataFrame, deliver: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Deliver everything that has landed by now, then stop."""
    start(stream, deliver, checkpoint).awaitTermination()


def start(
    stream: DataFrame,
    deliver: Callable[[DataFrame, int], None],
    checkpoint: str,
    poll_seconds: float | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query that hands landed rows to ``deliver``.

    It looks for new files every ``poll_seconds``, or stops after those that
    are there if that is None.
    """
    writer = stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if poll_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{poll_seconds} seconds").start()


def follow_database(
    spark: SparkSession,
    source: JdbcChangeSource,
    position: Callable[[], object],
    deliver: Callable[[DataFrame, int], None],
    checkpoint: str,
    poll_seconds: float = 60,
) -> StreamingQuery:
    """Start a query that asks a database table for new rows every ``poll_seconds``.

    ``position()`` is the offset after which rows are new, as the progress table
    has it.
    """

    def poll(_: DataFrame, tick: int) -> None:
        new = source.read(spark, start=position())
        if not new.isEmpty():
            deliver(materialised(new, "polled"), tick)  # the table may change while its rows are delivered

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return start(ticks, poll, checkpoint, poll_seconds)
