"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves.  Per group, leaves lie in order and every 16 neighbours are
hashed into a node, then every 16 nodes, until one is left: the group's root.
The groups' roots are leaves of one more tree, whose root covers the dataset.
A row's proof is the other digests that its way up to the root needs.

Trees are cut into superblocks of 256 nodes, two levels high.  On the way up
each superblock is reduced to its top node, and these top nodes are the leaves
of a tree 256 times smaller.  On the way down each superblock meets the outer
nodes of its own way to the root, in a cogroup, and continues them for its own
leaves; the last such exchange finishes the proofs of the rows.  No task holds
more than a superblock, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from changetide.operators.ranges import global_positions
from changetide.sinks.storage import materialised

#: Neighbours that form a node, and leaves of a superblock.
ARITY, BLOCK = 16, 256

_NODES = "tree long, at long, size long, digest string"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its byte count, a colon and its text, or ``-`` for null."""
    fields = []
    for value in values:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _levels(digests: list[str], whole: bool) -> list[list[str]]:
    """The nodes of a superblock by level: up to the top of a whole tree, else two levels up."""
    levels = [digests]
    while len(levels[-1]) > 1 if whole else ARITY ** (len(levels) - 1) < BLOCK:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def _reduced(block: pd.DataFrame) -> pd.DataFrame:
    """The top node of one superblock, as a leaf of the next tree."""
    block = block.sort_values("at")
    first = block.iloc[0]
    top = _levels(block["digest"].tolist(), first["size"] <= BLOCK)[-1][0]
    return pd.DataFrame(
        {"tree": [first["tree"]], "at": [first["at"] // BLOCK], "size": [-(-first["size"] // BLOCK)], "digest": [top]}
    )


def _ways(levels: list[list[str]]) -> list[list[tuple[str, str]]]:
    """For each leaf, the siblings before and after it on every level below the top."""
    sides = []
    for level in levels[:-1]:
        runs = [level[i : i + ARITY] for i in range(0, len(level), ARITY)]
        sides.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
    return [[side[leaf // ARITY**k] for k, side in enumerate(sides)] for leaf in range(len(levels[0]))]


def _written(way: list[tuple[str, str]]) -> str:
    return "".join(f"{before},{after};" for before, after in way)


def _read(way: str) -> list[tuple[str, ...]]:
    return [tuple(step.split(",")) for step in way.split(";")[:-1]]


def _continued(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The way to the root for every node of a superblock."""
    block = block.sort_values("at")
    ways = _ways(_levels(block["digest"].tolist(), block["size"].iloc[0] <= BLOCK))
    above = outer.iloc[0]
    return pd.DataFrame(
        {"tree": block["tree"], "at": block["at"], "way": [_written(w) + above["way"] for w in ways], "top": above["top"]}
    )


def fold(digest: str, way: str) -> str:
    """The root that ``digest`` leads to with the siblings of a proof."""
    for before, after in _read(way):
        digest = _hash(before + digest + after)
    return digest


def _ascent(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the smaller trees above them, down to one node for each tree."""
    tables = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = tables[-1].groupBy("tree", F.expr(f"at div {BLOCK}"))
        tables.append(materialised(blocks.applyInPandas(_reduced, _NODES), "merkle-nodes"))
        largest = -(-largest // BLOCK)
    return tables


def _descent(tables: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The ways to the root of the superblocks of ``tables[0]``, from those of the single top nodes."""
    for nodes in reversed(tables[1:-1]):
        pairs = nodes.groupBy("tree", F.expr(f"at div {BLOCK}")).cogroup(outer.groupBy("tree", "at"))
        outer = materialised(pairs.applyInPandas(_continued, "tree long, at long, way string, top string"), "merkle-ways")
    return outer


def manifest(
    rows: DataFrame, leaf_col: str, group_col: str, order_col: str, carry: Sequence[str], claimed_col: str | None = None
) -> DataFrame:
    """The proof of every row, and the root that its claimed digest leads to.

    ``leaf_col`` holds the rows' digests as hex text.  Groups come in the order
    of their names' bytes, null first; the rows of a group in the order of
    ``order_col``, null first, then of their digests, so that repeated rows get
    neighbouring leaves.  ``claimed_col`` holds digests to check against the
    manifest, null where that is the leaf itself.  An empty table has no rows.

    Returns the columns in ``carry``, then leaf, subroot (of the group), root,
    proof (per level the siblings before and after, ``before,after;``),
    proof_sha256 (digest of the siblings from the leaf up, without separators)
    and folded_root.  Columns that are not read are not worked out.
    """
    spark, carried = rows.sparkSession, [f"_c{i}" for i in range(len(carry))]
    # pandas turns whole numbers into floats where some are null, so they travel as text.
    kinds = {c: rows.schema[c].dataType for c in carry}
    moved = {c: "string" if isinstance(kind, IntegralType) else kind for c, kind in kinds.items()}
    claimed = F.lit(None) if claimed_col is None else F.col(f"`{claimed_col}`")
    leaves = rows.select(
        *[F.col(f"`{c}`").cast(moved[c]).alias(name) for c, name in zip(carry, carried)],
        F.col(f"`{group_col}`").alias("_group"),
        F.col(f"`{order_col}`").alias("_order"),
        F.col(f"`{leaf_col}`").alias("digest"),
        claimed.cast("string").alias("claimed"),
    )
    placed = materialised(global_positions(leaves, ["_group", "_order", "digest"], "_pos"), "merkle-leaves")
    # A tree is named by the place of its first leaf.
    trees = placed.groupBy(F.col("_group").alias("_of")).agg(F.min("_pos").alias("tree"), F.count("*").alias("size"))
    leaves = placed.join(trees, F.col("_group").eqNullSafe(F.col("_of"))).withColumn("at", F.col("_pos") - F.col("tree"))

    tables = _ascent(leaves.select("tree", "at", "size", "digest"))
    tops = global_positions(tables[-1].select(F.col("tree").alias("of"), "digest"), ["of"], "_pos")
    tops = materialised(tops.withColumn("at", F.col("_pos") - 1).drop("_pos"), "merkle-tops")
    one, size = F.lit(0).cast("long"), F.lit(tops.count()).cast("long")
    upper = _ascent(tops.select(one.alias("tree"), "at", size.alias("size"), "digest"))
    root = (upper[-1].select("digest").first() or [None])[0]
    start = spark.createDataFrame([(0, 0, "", "")], "tree long, at long, way string, top string")
    if len(upper) > 1:
        pairs = upper[0].groupBy("tree", F.expr(f"at div {BLOCK}")).cogroup(_descent(upper, start).groupBy("tree", "at"))
        start = pairs.applyInPandas(_continued, "tree long, at long, way string, top string")
    outer = start.join(tops, "at").select(
        F.col("of").alias("tree"), one.alias("at"), "way", F.col("digest").alias("top")
    )
    outer = _descent(tables, materialised(outer, "merkle-ways"))

    def proven(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        levels = _levels(block["digest"].tolist(), block["size"].iloc[0] <= BLOCK)
        above = outer.iloc[0]
        ways = [_written(way) + above["way"] for way in _ways(levels)]
        shown = block["claimed"].where(block["claimed"].notna(), block["digest"])
        out = block[[*carried, "digest"]].copy()
        out["subroot"] = above["top"]
        out["proof"] = ways
        out["proof_sha256"] = [_hash(way.replace(",", "").replace(";", "")) for way in ways]
        out["folded_root"] = [fold(digest, way) for digest, way in zip(shown, ways)]
        return out

    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in placed.schema if f.name in carried)
    schema += "digest string, subroot string, proof string, proof_sha256 string, folded_root string"
    pairs = leaves.drop("_of", "_group", "_order", "_pos").groupBy("tree", F.expr(f"at div {BLOCK}"))
    found = pairs.cogroup(outer.groupBy("tree", "at")).applyInPandas(proven, schema)
    return found.select(
        *[F.col(name).cast(kinds[c]).alias(c) for c, name in zip(carry, carried)],
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root).cast("string").alias("root"),
        "proof",
        "proof_sha256",
        "folded_root",
    )
