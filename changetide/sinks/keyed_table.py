"""A keyed replica: a Parquet table partitioned into slices of its keys.

A slice is a hash bucket of one key column.  ``apply`` reads and overwrites only
the partitions of the changed keys.  ``slices_for`` sizes slices to the table:
many small ones cost a file each, few large ones are rewritten for a single change.

A stream of small batches would rewrite the whole table again and again.
``gather`` therefore adds the changes to a partition of its own, of which ``read``
puts the newest of each key over the slices.  Once it holds as many rows as the slices, it
is merged into them, so a change is rewritten a few times, however large the table.
Several batches can be added at the same time: in one job if a column tells their
rows apart, or in several, as each has a folder of its own there.

Each row remembers the position (offset, sequence, operation) of the change it
came from, and a deleted key stays as a row that is marked as gone.  The newest
position of a key wins, whenever its change arrives.  So a change that lands late
cannot undo a newer one, and a batch that is applied again changes nothing.

The key columns and the slicing are recorded in the metadata of the table's
columns.  A table has one writer; a read that meets a slice while it is being
replaced fails and can be repeated.  A lost executor costs nothing, as Spark swaps
partitions after all tasks; a driver that dies during the swap can leave a slice
missing, and the replica is then built anew from its snapshot and the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import changes as ch
from ..operators.apply import MODES, null_keys
from ..spec import ChangeSpec
from .storage import overwrite_partitions

SLICE, AT, GONE = "__slice", "__at", "__gone"
#: Number of the batch that a gathered change came with, where that counts and not its position.
TURN = "__turn"
#: The partition of changes that are not merged into their slices yet.
GATHERED = -1
#: Type of a change's position where offset and sequence are binary.
POSITION = "struct<offset:binary,sequence:binary,operation:int>"


#: Rows that a new slice is meant to hold.  One task writes it.
NEW_SLICE_ROWS = 500_000
#: Rows that are gathered at least before they are merged.
SLICE_ROWS = 2_000_000
#: Rows that one task adds without a shuffle.
TASK_ROWS = 100_000


def slices_for(rows: DataFrame) -> int:
    """A number of slices for a table of about as many rows as ``rows``."""
    return 1 + rows.count() // NEW_SLICE_ROWS


@dataclass(frozen=True)
class KeyedTable:
    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    slice_column: str
    n_slices: int
    schema: T.StructType
    position: T.DataType
    # Rows in the slices and rows gathered, as far as this writer has counted them.
    sizes: dict[str, int] = field(default_factory=dict, compare=False, repr=False)

    def slice_of(self) -> Column:
        """The slice of a row, by hash of its slice column."""
        return F.pmod(F.xxhash64(self.slice_column), F.lit(self.n_slices)).cast("int")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        rows: DataFrame,
        keys,
        slice_column: str,
        n_slices: int = 32,
        validate: bool = True,
        position: str = POSITION,
    ) -> tuple["KeyedTable", DataFrame]:
        """Create the table from ``rows``; return it and the rows it refused.

        With ``validate``, rows with a null key column and every row of a key
        that occurs more than once are not loaded.  They are written to
        ``<path>/_rejected`` with a reason and returned.  Without it, for a
        snapshot whose keys are unique by construction, rows are loaded as
        they are, which saves a shuffle.  ``position`` is the type of a
        change's offset, sequence and operation.
        """
        keys, path = tuple(keys), path.rstrip("/")
        if slice_column not in keys:
            raise ValueError(f"rows are sliced by a key column, which {slice_column!r} is not")
        kind = spark.createDataFrame([], f"p {position}").schema["p"].dataType
        table = cls(spark, path, keys, slice_column, n_slices, rows.schema, kind)
        copies = F.count(F.lit(1)).over(Window.partitionBy(*keys)) if validate else F.lit(1)
        checked = rows.withColumn(
            "reject_reason",
            F.when(null_keys(keys) if validate else F.lit(False), "null key").when(copies > 1, "repeated key"),
        )
        if validate:
            checked.where("reject_reason IS NOT NULL").write.parquet(f"{path}/_rejected")
        good = checked.where("reject_reason IS NULL").select(*rows.columns, table.slice_of().alias(SLICE), F.lit(False).alias(GONE))
        stored = good.unionByName(table._nothing_gathered(), allowMissingColumns=True)
        stored = stored.withColumn(AT, F.lit(None).cast(kind))
        overwrite_partitions(table._noted(stored), path, SLICE)
        if not validate:
            return table, spark.createDataFrame([], checked.schema)
        return table, spark.read.schema(checked.schema).parquet(f"{path}/_rejected")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table; its keys and slices come from its columns' metadata."""
        fields = {f.name: f for f in spark.read.parquet(path).schema if f.name != TURN}
        position = fields.pop(AT).dataType
        noted = sorted((f for f in fields.values() if "key" in f.metadata), key=lambda f: f.metadata["key"])
        (sliced,) = [f for f in noted if "slices" in f.metadata]
        schema = T.StructType([T.StructField(n, f.dataType) for n, f in fields.items() if n not in (SLICE, GONE)])
        keys = tuple(f.name for f in noted)
        return cls(spark, path.rstrip("/"), keys, sliced.name, sliced.metadata["slices"], schema, position)

    def _nothing_gathered(self) -> DataFrame:
        """A row of nulls, which empties the partition of gathered changes and keeps the table's schema."""
        return self.spark.range(1).select(F.lit(GATHERED).alias(SLICE), F.lit(True).alias(GONE))

    def _noted(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the keys and slices recorded in their columns, from which ``open`` takes them."""
        notes = {k: {"key": i} for i, k in enumerate(self.keys)}
        notes[self.slice_column]["slices"] = self.n_slices
        return rows.select(*[F.col(c).alias(c, metadata=notes[c]) if c in notes else F.col(c) for c in rows.columns])

    def _rows(self) -> DataFrame:
        """All rows in the files, deleted keys and gathered changes included."""
        extra = {AT: self.position, GONE: T.BooleanType(), TURN: T.LongType(), SLICE: T.IntegerType()}
        schema = T.StructType([*self.schema.fields, *[T.StructField(name, kind) for name, kind in extra.items()]])
        return self.spark.read.schema(schema).parquet(self.path)

    def _stored(self, slices: list[int] | None = None) -> DataFrame:
        """The rows of the slices, deleted keys included."""
        return self._rows().where(F.col(SLICE) >= 0 if slices is None else F.col(SLICE).isin(slices))

    def states(self) -> DataFrame:
        """One row per key, deleted ones included, with the position of its newest change in ``__at``.

        A gathered change with a turn beats a stored row, one without gives way to a
        stored row of its own or a later position.  All rows are shuffled once for it.
        """
        gathered = F.col(SLICE) == GATHERED
        # Rows that a snapshot repeats have equal ranks and stay, copies of a change have not.
        ranked = self._rows().where(~gathered | ~null_keys(self.keys)).withColumn(
            "__copy", F.when(gathered, F.monotonically_increasing_id())
        )
        newest = Window.partitionBy(*self.keys).orderBy(F.desc(TURN), F.desc(AT), F.asc_nulls_first("__copy"))
        best = ranked.withColumn("__rank", F.rank().over(newest)).where("__rank = 1")
        place = F.when(gathered, self.slice_of()).otherwise(F.col(SLICE)).alias(SLICE)
        return best.select(*self.schema.fieldNames(), AT, GONE, place)

    def read(self) -> DataFrame:
        """The current rows."""
        return self.states().where(~F.col(GONE)).select(*self.schema.fieldNames())

    def touched(self, rows: DataFrame) -> list[int]:
        """The slices that hold the keys of ``rows``; at most ``n_slices`` numbers."""
        return [r[0] for r in rows.select(self.slice_of()).distinct().collect()]

    def _newest(self, changes: DataFrame, spec: ChangeSpec, mode: str, turn: int | str) -> DataFrame:
        """The change that counts of each key in a batch, as the table keeps it.

        ``turn`` is the batch's turn, or the column that holds it where there are several batches.
        """
        batch = [turn] if isinstance(turn, str) else []
        removes = F.col(spec.operation).isin(*spec.delete_ops)
        first = {"ordered": F.lit(0), "deletes_first": removes.cast("int"), "upserts_first": (~removes).cast("int")}[mode]
        newest = Window.partitionBy(*batch, *spec.keys).orderBy(first, *[c.desc() for c in _places(spec)])
        best = changes.where(~null_keys(spec.keys)).withColumn("__rank", F.row_number().over(newest)).where("__rank = 1")
        return self._kept(best, spec, F.lit(None) if mode == "ordered" else F.col(turn) if batch else F.lit(turn))

    def _kept(self, changes: DataFrame, spec: ChangeSpec, turn: Column) -> DataFrame:
        """Changes as the table keeps them."""
        return changes.select(
            *self.schema.fieldNames(),
            F.struct(*_places(spec)).cast(self.position).alias(AT),
            F.col(spec.operation).isin(*spec.delete_ops).alias(GONE),
            turn.cast("long").alias(TURN),
        )

    def _merged(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        """Stored rows with ``new``, one change per key, put over them.

        A change without a turn gives way to a stored row of a later position.
        """
        keys = list(self.keys)
        later = F.col("__new.turn").isNull() & F.coalesce(F.col(AT) >= F.col("__new.at"), F.lit(False))
        marks = new.select(*keys, F.struct(F.col(AT).alias("at"), F.col(TURN).alias("turn")).alias("__new"))
        kept = stored.join(marks, keys, "left").where(F.col("__new").isNull() | later)
        beaten = stored.where(F.col(AT).isNotNull()).select(*keys, AT).join(marks, keys).where(later).select(*keys)
        columns = [*self.schema.fieldNames(), AT, GONE, SLICE]
        put = new.join(beaten, keys, "left_anti").withColumn(SLICE, self.slice_of())
        return kept.select(*columns).unionByName(put.select(*columns))

    def apply(
        self, changes: DataFrame, spec: ChangeSpec, mode: str = "ordered", on_null_keys: Callable[[], None] | None = None
    ) -> None:
        """Apply a batch of changes; only the slices of its keys are overwritten.

        ``mode`` 'ordered' leaves each key with its newest change.  The
        order-blind modes look at one batch at a time: they remove its deleted
        keys and put its newest upserts, in the order that their names tell.
        Rows with a null key column match no key; if there are any,
        ``on_null_keys`` is called to set them aside.
        """
        _check(mode)
        if mode != "ordered":
            self.merge_gathered()  # which came before this batch
        relevant, absent = ch.applied(changes, spec), null_keys(spec.keys)
        found = relevant.select(F.when(absent, -1).otherwise(self.slice_of())).distinct().collect()
        slices = [r[0] for r in found if r[0] >= 0]
        if len(slices) < len(found) and on_null_keys is not None:
            on_null_keys()
        if not slices:
            return
        new = self._newest(relevant, spec, mode, 0).persist()
        try:
            overwrite_partitions(self._merged(self._stored(slices), new), self.path, SLICE)
        finally:
            new.unpersist()

    def gather(
        self,
        changes: DataFrame,
        spec: ChangeSpec,
        mode: str = "ordered",
        on_null_keys: Callable[[], None] | None = None,
        turn: int = 0,
        n_rows: int = 0,
    ) -> None:
        """Apply one of many small batches at a cost that does not grow with the table.

        Reads see the batch at once.  ``mode`` and ``on_null_keys`` are those of
        ``apply``.  In the order-blind modes a batch with a higher ``turn`` comes
        later; one that is delivered again keeps its turn.  ``n_rows`` is the
        size of the batch, as far as it is known.
        """
        self.settle(self.add(changes, spec, mode, on_null_keys, turn, n_rows))

    def add(self, changes, spec, mode="ordered", on_null_keys=None, turn=0, n_rows=0) -> int:
        """``gather`` without merging, which may run for several batches at once; ``settle`` takes the result.

        ``turn`` may name a column that tells the batches in ``changes`` apart.
        """
        _check(mode)
        seen = Observation()
        absent = F.count_if(null_keys(spec.keys)).alias("absent")
        relevant = ch.applied(changes, spec).observe(seen, absent, F.count(F.lit(1)).alias("n"))
        # One task without a shuffle, and one file, for a small batch.
        dealt = relevant.coalesce(1) if n_rows <= TASK_ROWS else relevant
        if mode == "ordered":  # a read finds the newest change by its position, so all can stay
            kept = self._kept(dealt.where(~null_keys(spec.keys)), spec, F.lit(None))
        else:
            kept = self._newest(dealt, spec, mode, turn)
        self._noted(kept).write.parquet(f"{self.path}/{SLICE}={GATHERED}/{uuid.uuid4().hex}")
        if seen.get["absent"] and on_null_keys is not None:
            on_null_keys()
        return seen.get["n"]

    def note(self, added: int) -> None:
        """Count the changes of a batch that has been added."""
        if self.sizes:
            self.sizes["gathered"] += added
        else:
            self._count()

    def settle(self, added: int = 0) -> None:
        """Merge the gathered changes if they have added up, while no batch is being added."""
        self.note(added)
        if self.sizes["gathered"] > max(self.sizes["stored"], SLICE_ROWS):
            self.merge_gathered()

    def _count(self) -> None:
        counts = self._rows().groupBy((F.col(SLICE) == GATHERED).alias("g")).count().collect()
        found = {r["g"]: r["count"] for r in counts}
        # One row of nulls is always there.
        self.sizes.update(stored=found.get(False, 0), gathered=found.get(True, 1) - 1)

    def merge_gathered(self) -> None:
        """Merge the gathered changes into their slices."""
        self._count()
        if not self.sizes["gathered"]:
            return
        merged = self.states().unionByName(self._nothing_gathered(), allowMissingColumns=True)
        overwrite_partitions(self._noted(merged), self.path, SLICE)
        self._count()


def _places(spec: ChangeSpec) -> list[Column]:
    """The parts of a change's position."""
    return [F.col(c) for c in (spec.offset, spec.sequence or spec.offset, spec.operation)]


def _check(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown apply mode {mode!r}; expected one of {MODES}")
