"""Connected components of a graph given as edges, with no group gathered in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.sinks.storage import materialised


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges (a, b) but the smallest of its component, with that smallest one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = forest(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ends], ["a", "b"])


def _heads(edges: DataFrame, turn: int) -> DataFrame:
    """node and head of every node in edges: the least of the node and its neighbours.

    Even turns go by the nodes themselves, which finishes stars around a small
    node at once.  Odd turns go by a new hash, which shortens long chains; there
    the head is then renamed to the smallest node that has it.
    """
    rank = lambda node: F.struct((F.xxhash64(node, F.lit(turn)) if turn % 2 else node).alias("rank"), node.alias("node"))
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("least"))
    heads = least.select(F.col("a").alias("node"), F.least("least", rank(F.col("a")))["node"].alias("head"))
    if turn % 2:
        names = heads.groupBy("head").agg(F.min("node").alias("name"))
        heads = heads.join(names, "head").select("node", F.col("name").alias("head"))
    return heads


def components(edges: DataFrame) -> DataFrame:
    """node and root (smallest node reachable) of every node in edges (a long, b long).

    Edges of a task are first thinned to a forest.  Then, turn by turn, every
    node moves into its head and only edges between different heads go on, so
    the work shrinks from turn to turn.  At the end the heads are followed back.
    Edges with a null end are ignored; a node whose only edge is to itself is
    its own root and may be missing.
    """
    thin = lambda rows: materialised(rows.mapInArrow(_thinned, "a long, b long"), "edges")
    edges, turns = thin(edges.select("a", "b").where("a is not null and b is not null")), []
    while not turns or not edges.isEmpty():
        heads = materialised(_heads(edges, len(turns)), "heads")
        turns.append(heads)
        moved = edges.join(heads.toDF("a", "low"), "a").join(heads.toDF("b", "high"), "b")
        edges = thin(moved.where("low != high").select(F.col("low").alias("a"), F.col("high").alias("b")).distinct())
    roots = turns.pop().toDF("node", "root")
    while turns:
        roots = turns.pop().join(roots.toDF("head", "root"), "head", "left").select("node", F.coalesce("root", "head").alias("root"))
    return roots


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """node and root after more links (a, b); only the components that they touch are worked on."""
    ends = links.join(roots.toDF("a", "low"), "a", "left").join(roots.toDF("b", "high"), "b", "left")
    ends = ends.select(F.coalesce("low", "a").alias("a"), F.coalesce("high", "b").alias("b"))
    top = components(ends.where("a != b").distinct())
    moved = roots.join(top.toDF("root", "top"), "root", "left")
    moved = moved.select("node", F.coalesce("top", "root").alias("root"))
    return materialised(moved.unionAll(top.join(roots, "node", "left_anti")), "roots")
