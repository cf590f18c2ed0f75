"""Scans of a change table: offset ranges, resume points and ranged reads.

An increment of a change table is the rows with ``start < offset <= end``:
the lower bound is exclusive (those rows are done), the upper inclusive.
Splitting a range at any offset and reading both parts gives the same rows,
which is what makes micro-batches composable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.offsets import offset_bytes, offset_literal, offset_to_text, offset_value, text_to_offset
from ..operators.ranges import assign_ranges, to_predicates


def between(df: DataFrame, offset: str, start=None, end=None) -> DataFrame:
    """Rows with ``start < offset <= end``; a missing bound is open.

    Bounds are binary offsets (as text or bytes) or plain values of the
    offset column.  The filter is a plain comparison, so it is pushed into
    the Parquet scan and prunes row groups by their statistics.
    """
    c, data_type = F.col(offset), df.schema[offset].dataType
    if start is not None:
        df = df.where(c > offset_literal(start, data_type))
    if end is not None:
        df = df.where(c <= offset_literal(end, data_type))
    return df


def stored_offset(progress: DataFrame, app_name: str, table_name: str) -> DataFrame:
    """The progress row of ``(app_name, table_name)``, compared exactly; at most one."""
    return progress.where(
        (F.col("app_name") == F.lit(app_name)) & (F.col("table_name") == F.lit(table_name))
    )


def stored_offset_value(progress: DataFrame, app_name: str, table_name: str):
    """The stored offset as bytes, or None when no valid progress row exists."""
    row = (
        stored_offset(progress, app_name, table_name)
        .select(text_to_offset("last_offset").alias("o"))
        .first()
    )
    return None if row is None else row["o"]


def read_after_progress(
    changes: DataFrame, offset: str, progress: DataFrame, app_name: str, table_name: str
) -> DataFrame:
    """Rows after the stored offset, as a restarted stream with no start reads them.

    With no stored offset, every row.
    """
    return between(changes, offset, start=stored_offset_value(progress, app_name, table_name))


def with_offset_metadata(
    changes: DataFrame, offset: str, time_map: DataFrame | None = None
) -> DataFrame:
    """Change rows plus ``offset_text`` and ``commit_time`` from the offset-to-time map.

    The map has one row per transaction; the left join keeps change rows whose
    offset has no mapping (their time is null).
    """
    out = changes.withColumn("offset_text", offset_to_text(offset))
    if time_map is None:
        return out.withColumn("commit_time", F.lit(None).cast("timestamp_ntz"))
    times = time_map.select(
        F.col("start_lsn").alias("__lsn"), F.col("tran_end_time").alias("commit_time")
    )
    return out.join(times, F.col(offset) == F.col("__lsn"), "left").drop("__lsn")


def tag_ranges(df: DataFrame, key, bounds: list, name: str = "range_no") -> DataFrame:
    """Each row tagged with the key range that reads it; a projection, no shuffle.

    On Parquet every scan split is already read in parallel, so ranges only
    label rows.  Reshuffling by range would send a hot key's range to one
    task, which a plain scan avoids.
    """
    key = F.col(key) if isinstance(key, str) else key
    return df.withColumn(name, assign_ranges(key, bounds))


@dataclass(frozen=True)
class JdbcChangeSource:
    """A change table in a database, read per offset range and per key range.

    ``spark.read.jdbc`` with ``predicates`` opens one task per key range, and
    the offset bounds are part of the pushed-down subquery, so the database
    returns only the increment.  ``binary_literal`` renders a binary offset
    for the database's SQL (for example ``0x{hex}`` or ``X'{hex}'``); numeric
    offsets are rendered as numbers.  Connection properties stay out of
    ``repr``.
    """

    url: str
    table: str
    offset: str
    binary_literal: str = "X'{hex}'"
    properties: dict | None = None

    def __repr__(self):
        return f"JdbcChangeSource(table={self.table!r}, offset={self.offset!r})"

    def _lit(self, value) -> str:
        if isinstance(value, (bytes, bytearray)) or (
            isinstance(value, str) and value[:2].lower() == "0x"
        ):
            return self.binary_literal.format(hex=offset_bytes(value).hex())
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return repr(value)
        return "'" + str(value).replace("'", "''") + "'"

    def query(self, start=None, end=None) -> str:
        conds = []
        if start is not None:
            conds.append(f"{self.offset} > {self._lit(start)}")
        if end is not None:
            conds.append(f"{self.offset} <= {self._lit(end)}")
        where = (" WHERE " + " AND ".join(conds)) if conds else ""
        return f"(SELECT * FROM {self.table}{where}) changes"

    def read(
        self, spark: SparkSession, start=None, end=None, bounds=None, key_sql=None
    ) -> DataFrame:
        """Rows with ``start < offset <= end``; one task per key range when ``bounds`` are given."""
        props = dict(self.properties or {})
        if bounds is None:
            return spark.read.jdbc(self.url, self.query(start, end), properties=props)
        return spark.read.jdbc(
            self.url,
            self.query(start, end),
            predicates=to_predicates(bounds, key_sql),
            properties=props,
        )
