"""Batch sinks: replica, split replica, entity totals, append log, console, counts, user code.

A sink is a function of the rows and the batch, or takes a run of many batches
together.  It takes several batches at the same
time; what it returns, if anything, is called in their order.  It may get the same batch
again after a stop; what it writes then replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from itertools import groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.apply import null_keys
from ..operators.changes import applied, op_counts
from ..sinks.keyed_table import AT, GONE, KeyedTable
from ..sinks.storage import materialised, overwrite_partitions, table_at
from ..sources.changelog import between
from ..spec import ChangeSpec
from .batches import BATCH, Batch, Run, Sink, Together, hand_over

#: Transformed batches in one job, as each has a part of its own in the plan.
TRANSFORMED = 50


def transformed(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Apply a user DataFrame transformation to each batch before ``sink``."""

    def take(run: Run) -> None:
        for i in range(0, len(run.batches), TRANSFORMED):
            hand_over(replace(run, batches=run.batches[i : i + TRANSFORMED], transform=transform), sink)()

    return Together(take)


def _keep(rows: DataFrame, batch: Batch, path: str) -> None:
    overwrite_partitions(rows.withColumn(BATCH, F.lit(batch.number)), path, BATCH)


def append_sink(path: str, offset: str) -> Sink:
    """Keep every row of each batch exactly once, metadata included, in a Parquet table.

    Each batch has a partition of its own, which a repeated delivery replaces.
    A stream that goes on after the stored offset with an empty checkpoint may
    have written more batches than it stored; those rows are left out, copy by
    copy.
    """

    def run(rows: DataFrame, batch: Batch) -> None:
        if batch.resumed_after is not None:
            schema = T.StructType([*rows.schema.fields, T.StructField(BATCH, T.IntegerType())])
            held = table_at(rows.sparkSession, path, schema)
            if held is not None:
                held = held.where((F.col(BATCH) < batch.first) & (F.col(offset) > F.lit(batch.start)))
                rows = rows.exceptAll(held.select(*rows.columns))
        _keep(rows, batch, path)

    return run


def replica_sink(table: KeyedTable, spec: ChangeSpec, rejected_path: str | None = None, mode: str = "ordered") -> Sink:
    """Apply each batch to a keyed replica; ``mode`` as in ``KeyedTable.gather``.

    Rows with a null key column match no key; they are kept at ``rejected_path``.
    What earlier landings have added up is merged before the first batch of a new one,
    so catching up with a long log rewrites the replica once at most.
    """

    def take(run: Run) -> Callable[[], None]:
        rows = run.rows()
        if run.batches[0].number == run.batches[0].first:
            table.settle()

        def set_aside() -> None:
            if rejected_path is not None:
                overwrite_partitions(rows.where(null_keys(spec.keys)), rejected_path, BATCH)

        return partial(table.note, table.add(rows, spec, mode, set_aside, BATCH, run.n_rows))

    return Together(take)


def split_sink(tables: dict[str, KeyedTable], spec: ChangeSpec, rejected_path: str | None = None) -> Sink:
    """Apply each batch to several replicas that each keep a column subset.

    Every replica takes the same winning event per key, so they always hold
    the same keys.
    """
    first, *rest = tables.values()
    return fan_out(replica_sink(first, spec, rejected_path), *[replica_sink(table, spec) for table in rest])


#: How changed totals are written: a put or a removal, the last of which counts.
_TOTALS = ChangeSpec(("entity",), "at", None, "op", (2,), (1,), ("at", "op"))


class totals_sink:
    """Keep the number and the sum of each entity's rows current beside a replica.

    Entities are the values of the replica's slice column.  When rows land, one
    pass over them and the replica finds the totals of a row's entity after each
    row, so no batch has to read the replica.  Changes that the replica already has, or has
    newer ones for, move nothing.  So neither a batch that is delivered again nor
    a stop between the two tables can count a row twice.
    """

    def __init__(self, replica: KeyedTable, spec: ChangeSpec, totals: KeyedTable, amount: str):
        self.replica, self.spec, self.totals, self.amount = replica, spec, totals, amount

    def landed(self, rows: DataFrame) -> None:
        spec, keys, entity = self.spec, list(self.spec.keys), self.replica.slice_column
        places = F.struct(spec.offset, spec.sequence or spec.offset, spec.operation).cast(self.replica.position)
        removed = F.col(spec.operation).isin(*spec.delete_ops)
        changes = applied(rows, spec).where(~null_keys(keys)).select(
            *keys, F.col(self.amount).alias("amount"), places.alias(AT), removed.alias(GONE), F.lit(False).alias("held")
        )
        states = self.replica.states().select(*keys, F.col(self.amount).alias("amount"), AT, GONE, F.lit(True).alias("held"))
        of_key = Window.partitionBy(*keys)
        in_order = of_key.orderBy(F.col(AT).asc_nulls_first(), "held")
        known = F.max(F.when(F.col("held"), F.col(AT))).over(of_key)
        there = (~F.col(GONE)).cast("long")
        counts = {
            "rows": there,
            "amounts": there * F.col("amount").isNotNull().cast("long"),
            "total": F.when(~F.col(GONE), F.col("amount")).cast("decimal(38,4)"),
        }
        history = changes.unionByName(states).withColumn("known", known)
        for name, value in counts.items():
            value = F.coalesce(value, F.lit(0))
            moved = value - F.coalesce(F.lag(value).over(in_order), F.lit(0))
            new = F.col("known").isNull() | (F.col(AT) > F.col("known"))
            history = history.withColumn(name, F.when(F.col("held"), value).when(new, moved).otherwise(F.lit(0)))
        until = Window.partitionBy(entity).orderBy(F.desc("held"), F.col(AT).asc_nulls_first())
        sums = {name: F.sum(name).over(until) for name in counts}
        after = history.select(
            F.col(entity).alias("entity"),
            AT,
            "held",
            sums["rows"].alias("n_rows"),
            F.when(sums["amounts"] > 0, sums["total"]).cast("decimal(38,4)").alias("total"),
        )
        after = after.where(~F.col("held")).select("entity", F.col(f"{AT}.offset").alias("offset"), AT, "n_rows", "total")
        self.after = materialised(after.repartitionByRange("offset").sortWithinPartitions("offset"), "totals")

    def __call__(self, rows: DataFrame, batch: Batch) -> Callable[[], None]:
        changed = self.replica.add(rows, self.spec, turn=batch.number, n_rows=batch.n_rows)
        last = F.max_by(F.struct("n_rows", "total"), AT)
        found = between(self.after, "offset", batch.start, batch.end).groupBy("entity").agg(last.alias("now"))
        found = found.select(
            "entity",
            "now.n_rows",
            "now.total",
            F.lit(batch.number).cast("long").alias("at"),
            F.when(F.col("now.n_rows") > 0, 2).otherwise(1).alias("op"),
        )
        counted = self.totals.add(found, _TOTALS, "deletes_first", turn=batch.number, n_rows=batch.n_rows)

        def settle() -> None:
            self.replica.settle(changed)
            self.totals.settle(counted)

        return settle


def totals_of(amount: str) -> list[F.Column]:
    """The aggregates that ``totals_sink`` keeps."""
    return [F.count(F.lit(1)).alias("n_rows"), F.sum(amount).cast("decimal(38,4)").alias("total")]


def console_sink(num_rows: int = 20, truncate: bool = True) -> Sink:
    """Print each batch like Spark's console sink, in order."""

    def take(run: Run) -> Callable[[], None]:
        rows, spark = run.rows(), run.landed.rows.sparkSession
        in_order = Window.partitionBy(BATCH).orderBy(run.landed.offset)
        # One more than is printed, which tells that there are more.
        first = rows.withColumn("__rank", F.row_number().over(in_order)).where(F.col("__rank") <= num_rows + 1)
        schema = T.StructType(rows.schema.fields[:-1])

        def show() -> None:
            line = "-" * 43
            found = first.orderBy(BATCH, "__rank").toLocalIterator()
            for number, batch in groupby(found, key=lambda row: row[BATCH]):
                print(f"{line}\nBatch: {number}\n{line}")
                spark.createDataFrame([row[:-2] for row in batch], schema).show(num_rows, truncate=truncate)

        return show

    return Together(take)


def counts_sink(path: str, spec: ChangeSpec) -> Sink:
    """Keep one row of operation counts per batch."""
    return lambda rows, batch: _keep(op_counts(rows, spec), batch, path)


def callback_sink(fn: Callable[[DataFrame, int, dict], None], options: dict) -> Sink:
    """Hand each batch, its number and the sink options to user code, one after the other.

    A batch that is delivered again has the number it had before.
    """

    def finish(rows: DataFrame, number: int) -> None:
        fn(rows, number, dict(options))

    return lambda rows, batch: partial(finish, rows, batch.number)


def fan_out(*sinks: Sink) -> Sink:
    """One sink that feeds several sinks from the same batch, all at once.

    The batch is done when all of them are; the first error is raised then.
    """

    def take(run: Run) -> Callable[[], None]:
        with ThreadPoolExecutor(len(sinks)) as pool:
            feed = inheritable_thread_target(run.landed.rows.sparkSession)(partial(hand_over, run))
            running = [pool.submit(feed, sink) for sink in sinks]
        left = [done.result() for done in running]

        def finish() -> None:
            for function in left:
                function()

        return finish

    return Together(take)
