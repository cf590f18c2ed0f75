"""Cutting a change table into transaction-aligned batches.

A batch is the rows with ``start < offset <= end``.  ``end`` is chosen from a
row budget and never splits a transaction, because all rows of a transaction
share one offset.  Two budgets exist:

hard  -- the largest offset whose running row count after ``start`` stays
         within the cap.  If the next transaction alone exceeds the cap there
         is no such offset (null) and a hard-capped stream would stall.
soft  -- the largest offset whose rank (1 + rows strictly between ``start``
         and it) is within the cap.  The last transaction is taken whole, so
         a batch may overshoot, but the stream always advances.

Rows are counted per transaction and summed up in offset order, both as
distributed steps; only scalars reach the driver.  Draining a whole table is a
chain of such steps, which ``drain_plan`` computes as a distributed plan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.offsets import offset_literal, offset_to_text
from ..sinks.storage import materialised
from .ranges import in_ranges, running_total


def first_offset(df: DataFrame, offset: str) -> DataFrame:
    """One row: the smallest offset (ending a fresh stream's first batch) and its rows.

    The minimum is one aggregate; its rows are counted through a join with
    that single row, broadcast, so no per-offset grouping is shuffled.  On
    an empty table the offset is null and the count 0.
    """
    first = df.agg(F.min(offset).alias("first_offset"))
    at_first = (
        df.join(F.broadcast(first), F.col(offset) == F.col("first_offset"))
        .groupBy("first_offset")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return first.join(at_first, "first_offset", "left").select(
        "first_offset", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("n_rows")
    )


def transaction_sizes(df: DataFrame, offset: str) -> DataFrame:
    """Rows per offset (per transaction); a partial-aggregated group-by."""
    return df.groupBy(offset).agg(F.count(F.lit(1)).alias("n_rows"))


def _window_after(df: DataFrame, offset: str, start, inclusive: bool) -> DataFrame:
    if start is None:
        return df
    c, bound = F.col(offset), offset_literal(start, df.schema[offset].dataType)
    return df.where(c >= bound) if inclusive else df.where(c > bound)


def next_offsets(
    df: DataFrame, offset: str, probes: list[tuple], rule: str = "soft", inclusive: bool = False
) -> DataFrame:
    """``(start, cap, next_offset, n_rows)`` for each ``(start, cap)`` in ``probes``.

    ``start`` is the current offset (exclusive unless ``inclusive``), or None
    for a fresh stream.  ``n_rows`` is the number of rows the batch would
    hold; ``next_offset`` is null (and ``n_rows`` 0) when there is no batch.
    The table is read and summed up once, however many probes there are.
    """
    if rule not in ("soft", "hard"):
        raise ValueError("rule must be 'soft' or 'hard'")
    if any(cap < 1 for _, cap in probes):
        raise ValueError("cap must be positive")
    starts, kind = [start for start, _ in probes], df.schema[offset].dataType
    lowest = None if None in starts else min(starts)
    sizes = transaction_sizes(_window_after(df, offset, lowest, inclusive), offset)
    running = running_total(sizes, [offset], F.col("n_rows"), "__upto")
    literals = [F.lit(None).cast(kind) if s is None else offset_literal(s, kind) for s in starts]
    follows = [
        F.lit(True) if s is None else (F.col(offset) >= x if inclusive else F.col(offset) > x)
        for s, x in zip(starts, literals)
    ]
    before = F.col("__upto") - F.col("n_rows")
    skipped = running.agg(*[F.min(F.when(f, before)).alias(f"p{i}") for i, f in enumerate(follows)]).first()
    ends = []
    for follow, (_, cap), done in zip(follows, probes, skipped):
        last = F.lit((done or 0) + cap)
        fits = F.col("__upto") <= last if rule == "hard" else before < last
        size = (F.col("__upto") - F.lit(done or 0)).alias("n")
        ends.append(F.max(F.when(follow & fits, F.struct(F.col(offset).alias("end"), size))))
    found = running.agg(*[end.alias(f"p{i}") for i, end in enumerate(ends)])
    rows = [
        F.struct(
            start.alias("start"),
            F.lit(cap).cast("int").alias("cap"),
            F.col(f"p{i}.end").alias("next_offset"),
            F.coalesce(f"p{i}.n", F.lit(0)).cast("long").alias("n_rows"),
        )
        for i, (start, (_, cap)) in enumerate(zip(literals, probes))
    ]
    return found.select(F.inline(F.array(*rows)))


def oversized_transactions(df: DataFrame, offset: str, cap: int) -> DataFrame:
    """Transactions with more rows than ``cap``: they stall a hard-capped stream."""
    return (
        transaction_sizes(df, offset)
        .where(F.col("n_rows") > cap)
        .select(offset_to_text(offset).alias("offset"), F.col("n_rows"))
    )


# Rows that the search for the entry points of ranges fetches at a time.
_FETCHED = 1_000_000


@dataclass(frozen=True)
class _Batches:
    """How transactions in offset order fall into batches of ``cap`` rows.

    ``before`` holds the rows ahead of each transaction.  The batch that begins
    at row b goes on up to the first transaction whose ``key`` is b + cap or more.
    """

    before: np.ndarray
    key: np.ndarray
    cap: int

    @classmethod
    def of(cls, sizes: np.ndarray, start: int, cap: int, rule: str) -> "_Batches":
        before = start + np.cumsum(sizes) - sizes
        return cls(before, before if rule == "soft" else before + sizes - 1, cap)

    def first_from(self, threshold: int) -> int:
        return int(np.searchsorted(self.key, threshold))

    def following(self) -> np.ndarray:
        """For each transaction, the one that begins the next batch if it begins one."""
        ends = np.searchsorted(self.key, self.before + self.cap)
        return np.maximum(ends, np.arange(len(ends)) + 1)

    def last_begun(self) -> tuple[np.ndarray, np.ndarray]:
        """For each transaction as a begin: the begin of the last batch here, and the batches until then."""
        size = len(self.before)
        jump = self.following()
        steps = (jump < size).astype(np.int64)
        jump = np.where(jump < size, jump, np.arange(size))
        while (steps[jump] > 0).any():
            steps, jump = steps + steps[jump], jump[jump]
        return jump, steps


def drain_plan(
    changes: DataFrame, offset: str, caps: list[int], rule: str = "soft", first_alone: bool = True
) -> DataFrame:
    """The batches in which streams with the row budgets ``caps`` drain a change table.

    With ``first_alone``, as for a fresh stream, batch 1 is the first transaction
    alone.  With ``rule`` 'soft' a batch takes whole transactions while fewer than ``cap`` rows precede the last one;
    with 'alone' it takes as many as fit into ``cap`` rows, or a larger one alone.

    Where a batch ends depends on all batches before it, so the transactions
    are cut into ranges of offsets.  One pass over each range finds, for every
    transaction that may begin a batch there, where the last batch of the range
    begins.  With that the entry point of each range follows from the one
    before it, and a second pass lists the batches of all ranges at once.  A
    table that fits into one range needs only the second pass.

    Returns ``(cap, batch_no, start_offset, end_offset, n_rows)`` with offsets
    in their own type; an empty table has no batches.
    """
    if rule not in ("soft", "alone"):
        raise ValueError("rule must be 'soft' or 'alone'")
    caps, kind = sorted(set(caps)), changes.schema[offset].dataType.simpleString()
    sizes = transaction_sizes(changes.where(F.col(offset).isNotNull()), offset)
    ranged = in_ranges(sizes.select(F.col(offset).alias("o"), "n_rows"), ["o"])
    # One row per range, of which there are as many as shuffle partitions.
    parts = (
        ranged.groupBy("__range")
        .agg(F.sum("n_rows").alias("n"), F.max("o").alias("last"), F.min_by("n_rows", "o").alias("first"))
        .orderBy("__range")
        .collect()
    )
    start, previous = {}, {}
    total, last = 0, None
    for part in parts:
        start[part["__range"]], previous[part["__range"]] = total, last
        total, last = total + part["n"], part["last"]
    final = parts[-1]["__range"] if parts else None

    def leave(block: pd.DataFrame) -> pd.DataFrame:
        block, number = block.sort_values("o"), int(block["__range"].iloc[0])
        found = []
        for cap in caps:
            batches = _Batches.of(block["n_rows"].to_numpy(), start[number], cap, rule)
            begins, steps = batches.last_begun()
            # A batch that began before this range ends among its first ``cap`` rows.
            n = batches.first_from(start[number] + cap) + 2
            found.append(
                pd.DataFrame({"key": batches.key, "next": batches.before[begins] + cap, "n": steps + 1})[:n].assign(cap=cap)
            )
        return pd.concat(found).assign(range=number)

    # Per budget, the row from which on a transaction begins a batch, and the batches so far, for each range.
    entries = {cap: {} for cap in caps}
    reached = {cap: (parts[0]["first"], 1) if first_alone else (0, 0) for cap in caps if parts}
    exits = None
    if len(parts) > 1:
        exits = ranged.groupBy("__range").applyInPandas(leave, "key long, next long, n long, cap int, range int")
        exits = materialised(exits, "batch-exits")
    at_once = max(1, _FETCHED // sum(caps))
    for i in range(0, len(parts), at_once):
        numbers = [part["__range"] for part in parts[i : i + at_once]]
        if exits is not None:
            fetched = exits.where(F.col("range").between(numbers[0], numbers[-1])).toPandas()
            tables = {k: t.sort_values("key") for k, t in fetched.groupby(["range", "cap"])}
        for number in numbers:
            for cap in caps:
                threshold, done = entries[cap][number] = reached[cap]
                if exits is not None:
                    table = tables[number, cap]
                    at = int(np.searchsorted(table["key"].to_numpy(), threshold))
                    if at < len(table):
                        reached[cap] = int(table["next"].iloc[at]), done + int(table["n"].iloc[at])

    def listed(block: pd.DataFrame) -> pd.DataFrame:
        """Each begin of a batch, which is the end of the one before it too."""
        block, number = block.sort_values("o"), int(block["__range"].iloc[0])
        offsets, rows = block["o"].tolist(), []
        for cap in caps:
            batches = _Batches.of(block["n_rows"].to_numpy(), start[number], cap, rule)
            following, (threshold, done) = batches.following(), entries[cap][number]
            if start[number] == 0 and first_alone:
                rows.append((cap, 1, None, None, 0, None))
            at = batches.first_from(threshold)
            while at < len(offsets):
                bound, row = offsets[at - 1] if at else previous[number], int(batches.before[at])
                rows.append((cap, done + 1, bound, None, row, None))
                if done:
                    rows.append((cap, done, None, bound, None, row))
                at, done = int(following[at]), done + 1
            if number == final:
                rows.append((cap, done, None, offsets[-1], None, total))
        found = pd.DataFrame(rows, columns=["cap", "batch_no", "start_offset", "end_offset", "a", "b"])
        return found.astype({"a": "Int64", "b": "Int64"})

    schema = f"cap int, batch_no int, start_offset {kind}, end_offset {kind}, a long, b long"
    return (
        ranged.groupBy("__range")
        .applyInPandas(listed, schema)
        .groupBy("cap", "batch_no")
        .agg(
            F.max("start_offset").alias("start_offset"),
            F.max("end_offset").alias("end_offset"),
            (F.max("b") - F.max("a")).alias("n_rows"),
        )
    )
