"""Exact near-copies among embeddings: a metric range join over pivot cells.

Vectors of length one whose cosine is at least c lie within r = sqrt(2 - 2c)
of each other.  Every vector belongs to the cell of its nearest pivot.  By the
triangle inequality, a vector can only have a partner at home in another cell
if it lies within r of the plane between both pivots; it is copied to those
cells.  Each cell then joins its own vectors with all it holds, in blocks of
bounded size, and sends back counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.graph import components, forest
from changetide.sinks.storage import materialised

#: Vectors at home in a cell on average, and vectors in a block.
CELL, BLOCK = 8192, 8192
MAX_PIVOTS = 1024


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """vec_id and unit vector (bytes); null where a vector has no direction."""
    for batch in batches:
        units = []
        for vector in batch.column(1).to_pylist():
            x = np.array(vector if vector is not None else [], float)  # null components become NaN
            top = np.abs(x).max(initial=0)
            usable = np.isfinite(x).all() and top > 0
            x = x / top if usable else x
            units.append((x / np.sqrt(x @ x) + 0.0).tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["vec_id", "unit"])


def _matrix(units) -> np.ndarray:
    return np.frombuffer(b"".join(units), float).reshape(len(units), -1)


def cells(units: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and a table of which cells it must be copied to."""
    far = np.maximum(0, 2 - 2 * units @ pivots.T)  # squared distances
    home = far.argmin(axis=1)
    # From differences: products of nearly equal pivots would make them equal.
    apart = np.stack([np.linalg.norm(pivots - p, axis=1) for p in pivots])[home]
    near = far[np.arange(len(far)), home][:, None]
    copied = far - near <= 2 * (radius + 1e-9) * apart + 1e-12
    copied[np.arange(len(far)), home] = True
    return home, copied


def _links(left: pd.DataFrame, right: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Partners counted for the left block (a = b) and a forest of the links (a != b)."""
    own, other = left["node"].to_numpy(), right["node"].to_numpy()
    copies, counts, pairs = right["copies"].to_numpy(float), np.zeros(len(own)), []
    x, y = _matrix(left["unit"]), _matrix(right["unit"])
    for i in range(0, len(own), 512):
        near = x[i : i + 512] @ y.T >= cosine
        near &= own[i : i + 512, None] != other
        counts[i : i + 512] = near @ copies
        a, b = np.nonzero(near)
        pairs.append(np.stack(forest(own[i + a], other[b])))
    a, b = forest(*np.concatenate(pairs, axis=1))
    return pd.DataFrame(
        {
            "a": np.concatenate([own, a]),
            "b": np.concatenate([own, b]),
            "n": np.concatenate([counts, np.zeros(len(a))]).astype(np.int64),
        }
    )


def near_copies(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector (vec_id, embedding).

    n_links counts the other vectors with at least this cosine; component_id is
    the smallest vec_id reachable by links, and the vector with that id is
    kept.  Null and zero vectors and those with null or non-finite components
    link with nothing.  Vectors of other lengths are compared among their own.
    Other columns are not read.
    """
    spark, radius = vectors.sparkSession, float(np.sqrt(2 - 2 * cosine))
    units = vectors.select("vec_id", "embedding").mapInArrow(_unit, "vec_id long, unit binary")
    units = materialised(units, "units")
    nodes = units.where("unit is not null").groupBy("unit")
    nodes = nodes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = materialised(nodes.withColumn("size", F.length("unit")), "distinct-units")
    parts = []
    for size, count in nodes.groupBy("size").count().collect():
        own = nodes.where(F.col("size") == size)
        number = min(MAX_PIVOTS, -(-count // CELL))
        picked = own.orderBy(F.xxhash64("node"), "node").limit(number).select("unit").collect()
        parts.append(_joined(own, _matrix([r.unit for r in picked]), radius, cosine))
    found = spark.createDataFrame([], "a long, b long, n long")
    for part in parts:
        found = found.unionAll(part)
    found = materialised(found, "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = components(found.where("a != b"))
    known = nodes.join(counts, "node", "left").join(roots, "node", "left")
    known = known.select("unit", (F.col("n") + F.col("copies") - 1).alias("n"), F.coalesce("root", "node").alias("root"))
    placed = units.join(known, "unit", "left")
    component = F.coalesce("root", "vec_id")
    return placed.select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _joined(nodes: DataFrame, pivots: np.ndarray, radius: float, cosine: float) -> DataFrame:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                home, copied = cells(_matrix(batch.column(0).to_pylist()), pivots, radius)
                places = [np.flatnonzero(row) for row in copied]
                out = [*batch.columns, pa.array(home, pa.int64()), pa.array(places, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(out, ["unit", "node", "copies", "home", "cells"])

    dealt = nodes.select("unit", "node", "copies").mapInArrow(
        deal, "unit binary, node long, copies long, home long, cells array<long>"
    )
    dealt = materialised(dealt, "cells")
    sizes = dealt.select("home", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.ceil(F.sum((F.col("home") == F.col("cell")).cast("int")) / BLOCK).alias("rows"),
        F.ceil(F.count("*") / BLOCK).alias("columns"),
    )
    sizes = F.broadcast(sizes)  # one row for each pivot
    base = ["unit", "node", "copies"]
    one = F.pmod(F.xxhash64("node"), F.col("rows")).alias("i")
    left = dealt.withColumn("cell", F.col("home")).join(sizes, "cell")
    left = left.select(*base, "cell", one, F.expr("explode(sequence(0L, columns - 1))").alias("j"), F.lit(0).alias("side"))
    right = dealt.withColumn("cell", F.explode("cells")).join(sizes, "cell").where("rows > 0")
    column = F.pmod(F.hash("node"), F.col("columns")).cast("long").alias("j")
    right = right.select(*base, "cell", F.expr("explode(sequence(0L, rows - 1))").alias("i"), column, F.lit(1).alias("side"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["side"] == 0], rows[rows["side"] == 1]
        if a.empty or b.empty:
            return pd.DataFrame({"a": a["node"], "b": a["node"], "n": 0})
        return _links(a, b, cosine)

    return left.unionAll(right).groupBy("cell", "i", "j").applyInPandas(run, "a long, b long, n long")
