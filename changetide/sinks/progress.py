"""Stored replication progress: the last applied offset per application and table.

Progress is a Parquet table to which each commit adds a row per batch in a folder of its
own, so that several streams can commit at once.  The offset of an application and table is the largest one committed, so a late or repeated
commit never moves it back, and a commit that fails leaves the table as it was
and fails the batch that made it.

Offsets are stored as text, ``0x`` plus 20 lower-case hex digits.  Names are
compared exactly.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.offsets import bytes_to_text, offset_bytes, text_to_offset
from ..sources.changelog import stored_offset_value
from ..sources.tables import PROGRESS
from .storage import table_at


class ProgressStore:
    """The progress table at ``path``, shared by any number of streams."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def create_if_missing(self, seed: DataFrame | None = None) -> None:
        """Create the table, from ``seed`` rows or empty, unless it exists."""
        if table_at(self.spark, self.path, PROGRESS) is None:
            rows = self.spark.createDataFrame([], PROGRESS) if seed is None else seed
            self._add(rows)

    def _add(self, rows: DataFrame) -> None:
        rows.select(*PROGRESS.fieldNames()).coalesce(1).write.parquet(f"{self.path}/commit={uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """One row per application and table; text that is no offset counts as the lowest."""
        rows = table_at(self.spark, self.path, PROGRESS)
        if rows is None:
            return self.spark.createDataFrame([], PROGRESS)
        rank = F.struct(F.coalesce(text_to_offset("last_offset"), F.lit(b"")), F.col("last_offset"))
        return rows.groupBy("app_name", "table_name").agg(F.max_by("last_offset", rank).alias("last_offset"))

    def get(self, app_name: str, table_name: str) -> bytes | None:
        """The stored offset, or None if there is none or its text is no offset."""
        found = stored_offset_value(self.read(), app_name, table_name)
        return None if found is None else bytes(found)

    def commit(self, app_name: str, table_name: str, *offsets) -> None:
        """Store the offsets of one or more batches; a later one that is stored already stays in force."""
        rows = [(app_name, table_name, bytes_to_text(offset_bytes(offset))) for offset in offsets]
        columns = zip(PROGRESS.fieldNames(), zip(*rows))
        self._add(self.spark.createDataFrame(pa.table({name: list(values) for name, values in columns})))
