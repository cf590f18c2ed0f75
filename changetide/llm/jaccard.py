"""Exact join of documents whose word shingle sets have a high Jaccard similarity.

Texts with equal sets are one node, so copies cost nothing.  The join then
narrows down in exact steps:

1. A partner shares at least ``threshold`` of a set's shingles.  Shingles are
   dealt out by hash and counted; sets with too few shared ones are done.
2. In the order of their hashes, partners share one of their first shingles.
   A few times, every set is compared with one such partner, the smallest.  This
   links large groups of near copies without comparing all their pairs.
3. All sets with such a shingle form a tile, unless they are linked by now.
4. What is not yet linked to its tile's smallest node meets the rest of the
   tile, in blocks of bounded size.  Set sizes and the bit counts of hashed
   bitmap signatures bound the overlap from above; pairs that could reach the
   threshold are decided by intersecting their sorted shingles.  At first each
   set is only compared with its most promising partner in a block, which
   links most of a group; then all pairs follow that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.graph import components, merged
from changetide.llm.shingles import mixed, shingle_sets
from changetide.llm.texts import map_texts, slices, text_slices
from changetide.sinks.storage import materialised

#: Sets in a block of a tile.
BLOCK = 2048
_BITS = 4096
#: Times that each set is compared with one partner before tiles are built.
_STARS = 3
#: Times that each set in a tile is compared with its most promising partner only.
_NEAREST = 2


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mixed(np.array([mixed(shingles + places).sum(dtype=np.uint64)])).astype(np.int64)[0])


def _needed(size, percent: int):
    """Least overlap with any partner of a set of ``size`` shingles."""
    return -(-size * percent // 100)


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


#: A set in a packet of shingles (0: several sets), and how many of the shingles are its own.
_OWNER = np.dtype([("node", "<i8"), ("tokens", "<i4")])


def _packet(tokens: np.ndarray, owners: np.ndarray, nodes: np.ndarray) -> tuple[bytes, bytes]:
    """Shingles by owner, 5 bytes each, and the table of their owners."""
    order = np.argsort(owners, kind="stable")
    own, sizes = np.unique(owners, return_counts=True)
    table = np.zeros(len(own), _OWNER)
    table["node"], table["tokens"] = np.where(own < 0, 0, nodes[own]) if len(own) else 0, sizes
    return tokens[order].view(np.uint8).reshape(-1, 8)[:, :5].tobytes(), table.tobytes()


def _dealt(docs: DataFrame, buckets: int) -> DataFrame:
    """Shingles of all documents dealt to buckets, 5 bytes each, beside a row per document.

    A shingle that several sets of a slice of texts share is counted there and
    sent once, so frequent shingles stay small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch.column(1), 8 << 20):
                sets = [s for own in slices(texts, 1 << 20) for s in shingle_sets(texts[own])]
                nodes = np.array([_node(s) if len(s) else 0 for s in sets], np.int64)
                _, first = np.unique(nodes, return_index=True)
                first = first[nodes[first] != 0]
                tokens = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in first)])
                owners = np.repeat(np.arange(len(first)), [len(sets[i]) for i in first])
                order = np.argsort(tokens)
                tokens, owners = tokens[order], owners[order]
                new = np.append(True, tokens[1:] != tokens[:-1])[: len(tokens)]
                begins = np.flatnonzero(new)
                many = np.diff(np.append(begins, len(tokens))) > 1
                counted = np.bincount(owners[np.repeat(many, np.diff(np.append(begins, len(tokens))))], minlength=len(first))
                shared = np.zeros(len(sets), np.int64)
                shared[first] = counted
                size = len(sets)
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array(np.arange(size) % buckets, pa.int32()),
                        "doc_id": batch.column(0).slice(part.start, size),
                        "node": pa.array(nodes),
                        "size": pa.array([len(s) for s in sets], pa.int64()),
                        "shared": pa.array(shared),
                        "tokens": pa.nulls(size, pa.binary()),
                        "owners": pa.nulls(size, pa.binary()),
                    }
                )
                tokens, owners = tokens[begins], np.where(many, -1, owners[begins])
                edges = np.searchsorted(tokens, [np.uint64(i * 2**64 // buckets) for i in range(buckets)])
                packets = [
                    _packet(tokens[a:b], owners[a:b], nodes[first])
                    for a, b in zip(edges, np.append(edges[1:], len(tokens)))
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array(np.arange(buckets), pa.int32()),
                        **{k: pa.nulls(buckets, pa.int64()) for k in ("doc_id", "node", "size", "shared")},
                        "tokens": pa.array([p[0] for p in packets], pa.binary()),
                        "owners": pa.array([p[1] for p in packets], pa.binary()),
                    }
                )

    schema = "bucket int, doc_id long, node long, size long, shared long, tokens binary, owners binary"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def _counted(parts: int):
    """The documents of a bucket, and how many shingles each set shares there, packed by part."""

    def run(rows: pa.Table) -> pa.Table:
        packed = rows.filter(rows["tokens"].is_valid())
        data = np.frombuffer(b"".join(packed["tokens"].to_pylist()), np.uint8).reshape(-1, 5)
        tokens = np.zeros((len(data), 8), np.uint8)
        tokens[:, :5] = data
        tokens = tokens.view(np.int64).ravel()
        table = np.frombuffer(b"".join(packed["owners"].to_pylist()), _OWNER)
        owners = np.repeat(table["node"], table["tokens"])
        order = np.lexsort((owners, tokens))
        tokens, owners = tokens[order], owners[order]
        begins = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])[: len(tokens)])
        ends = np.append(begins[1:], len(tokens))[: len(begins)]
        # a shingle that came for several sets at once has owner 0 and is shared by any other
        several = owners[begins] != owners[ends - 1]
        mine = np.repeat(several, ends - begins) & (owners != 0)
        nodes, shared = np.unique(owners[mine], return_counts=True)
        counts = np.zeros(len(nodes), _OWNER)
        counts["node"], counts["tokens"] = nodes, shared
        order = np.argsort(nodes % parts, kind="stable")
        own, starts = np.unique(nodes[order] % parts, return_index=True)
        pieces = [x.tobytes() for x in np.split(counts[order], starts[1:])] if len(own) else []
        none = pa.nulls(len(own), pa.int64())
        found = pa.table([pa.array(own, pa.int32()), none, none, none, none, pa.array(pieces, pa.binary())], _COUNTED)
        docs = rows.filter(rows["size"].is_valid())
        docs = pa.table([docs[c] for c in ("bucket", "doc_id", "node", "size", "shared", "tokens")], _COUNTED)
        return pa.concat_tables([docs, found])

    return run


_COUNTED = ["part", "doc_id", "node", "size", "shared", "counts"]


def _summed(rows: pa.Table) -> pa.Table:
    """The documents of a part, and for each set all shingles it shares."""
    counts = np.frombuffer(b"".join(x for x in rows["counts"].to_pylist() if x), _OWNER)
    nodes, place = np.unique(counts["node"], return_inverse=True)
    shared = np.bincount(place, counts["tokens"], len(nodes)).astype(np.int64)
    none = pa.nulls(len(nodes), pa.int64())
    found = pa.table([none, pa.array(nodes), none, pa.array(shared)], _COUNTED[1:5])
    return pa.concat_tables([rows.filter(rows["size"].is_valid()).select(_COUNTED[1:5]), found])


def _sets(docs: DataFrame) -> DataFrame:
    """node, size, bitmap signature and packed shingles of every document."""

    def run(rows, texts):
        sets = shingle_sets(texts)
        return {
            "node": [_node(s) if len(s) else None for s in sets],
            "size": [len(s) for s in sets],
            "signature": [x.tobytes() for x in _signatures(sets)],
            "shingles": [s.tobytes() for s in sets],
        }

    return map_texts(docs, [], run, "node long, size long, signature binary, shingles binary")


def _first_shingles(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x, np.int64) for x in batch.column(1).to_pylist()]
            sizes = [len(s) - _needed(len(s), percent) + 1 for s in sets]
            tokens = np.concatenate([np.zeros(0, np.int64), *(s[:n] for s, n in zip(sets, sizes))])
            nodes = np.repeat(batch.column(0).to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(nodes)], ["token", "node"])

    return run


def _compared(percent: int):
    """Links among rows (a, its shingles, b, its shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, own, b, head = (c.to_pylist() for c in batch.columns)
            pairs = [
                (x, y)
                for x, s, y, t in zip(a, own, b, head)
                if min(len(s), len(t)) * 100 >= percent * max(len(s), len(t))
                and _linked(np.frombuffer(s, np.uint64), np.frombuffer(t, np.uint64), percent)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"]
            )

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough."""
    own = sets.select(F.col("node").alias("a"), F.col("shingles").alias("own"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    joined = pairs.join(own, "a").join(other, "b").select("a", "own", "b", "other")
    return joined.mapInArrow(_compared(percent), "a long, b long")


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap for every set in which each shingle sets the bit of its hash."""
    bits = np.zeros((len(sets), _BITS), bool)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits[rows, np.concatenate([np.zeros(0, np.uint64), *sets]) % np.uint64(_BITS)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def block_candidates(left: pd.DataFrame, right: pd.DataFrame, percent: int, nearest: bool = False) -> pd.DataFrame:
    """Pairs of two blocks (node, root, size, signature) with different roots that may be links.

    Bits that only one signature has stand for shingles that only its set has,
    which bounds the overlap from above.  With ``nearest``, only the pair with
    the highest bound is returned for each row of ``left``.
    """
    matrix = lambda rows: np.frombuffer(b"".join(rows["signature"]), np.uint64).reshape(-1, _BITS // 64)
    bits, roots, sizes = matrix(right), right["root"].to_numpy(), right["size"].to_numpy()
    nodes, pairs = right["node"].to_numpy(), [np.zeros((2, 0), np.int64)]
    for node, root, n, own in zip(left["node"], left["root"], left["size"], matrix(left)):
        able = np.flatnonzero((roots != root) & (100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n)))
        missing = np.bitwise_count(own & ~bits[able]).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(bits[able] & ~own).sum(axis=1, dtype=np.int64)
        bound = np.minimum(n - missing, sizes[able] - extra)
        union = n + sizes[able] - bound
        close = np.flatnonzero(100 * bound >= percent * union)
        if nearest and len(close):
            close = close[[np.argmax(bound[close] / union[close])]]
        other = nodes[able[close]]
        pairs.append(np.stack([np.minimum(node, other), np.maximum(node, other)]))
    a, b = np.concatenate(pairs, axis=1)
    return pd.DataFrame({"a": a, "b": b})


def _mixed(first: DataFrame, roots: DataFrame) -> DataFrame:
    """token, node and root, for the shingles whose sets are not all linked yet."""
    rooted = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ends = rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return rooted.join(ends.where("low < high").select("token"), "token")


def _star_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between each set and one other that shares a shingle: the smallest of another root."""
    heads = rows.groupBy("token").agg(F.min(F.struct("root", "node")).alias("head"))
    pairs = rows.join(heads, "token").where("root != head.root").groupBy(F.col("node").alias("a"))
    pairs = pairs.agg(F.min("head").alias("head")).select("a", F.col("head.node").alias("b"))
    return materialised(_links(pairs, sets, percent), "star-links")


def _tile_links(rows: DataFrame, sets: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Links between what is not in its tile head's component and the whole tile, or its nearest there."""
    heads = rows.groupBy("token").agg(F.min(F.struct("root", "node")).alias("head"))
    rooted = rows.join(heads, "token").select(
        F.col("head.node").alias("head"), "node", "root", (F.col("root") != F.col("head.root")).alias("apart")
    ).distinct()
    counts = rooted.groupBy("head").agg(
        F.ceil(F.sum(F.col("apart").cast("int")) / BLOCK).alias("rows"),
        F.ceil(F.count("*") / BLOCK).alias("columns"),
    )
    open_ = rooted.join(counts.where("rows > 0"), "head")
    one, all_ = F.pmod(F.xxhash64("node"), F.col("rows")), F.expr("sequence(0L, rows - 1)")
    column, columns = F.pmod(F.hash("node"), F.col("columns")), F.expr("sequence(0L, columns - 1)")
    left = open_.where("apart").withColumns({"i": one, "j": F.explode(columns), "side": F.lit(0)})
    right = open_.withColumns({"j": column, "i": F.explode(all_), "side": F.lit(1)})
    keys = ["head", "i", "j"]
    blocks = left.select(*keys, "node", "root", "side").unionAll(right.select(*keys, "node", "root", "side"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return block_candidates(rows[rows["side"] == 0], rows[rows["side"] == 1], percent, nearest)

    signed = blocks.join(sets.select("node", "size", "signature"), "node")
    pairs = signed.groupBy(*keys).applyInPandas(run, "a long, b long").distinct()
    return _links(pairs, sets, percent)


def jaccard_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked when their shingle sets' intersection makes up
    ``percent`` of their union; component_id is the smallest doc_id reachable
    by links, the document's own included.  Null texts and texts without words
    have no shingles and no links.  Equal rows count once.  Only doc_id and
    text are read.
    """
    spark = docs.sparkSession
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    columns = "doc_id long, node long, size long, shared long"
    counted = _dealt(docs, buckets).groupBy("bucket")
    counted = counted.applyInArrow(_counted(buckets), f"part int, {columns}, counts binary")
    found = counted.groupBy("part").applyInArrow(_summed, columns)
    found = materialised(found, "shingle-counts")
    known = found.where("size is not null").select("doc_id", F.when(F.col("size") > 0, F.col("node")).alias("node"), "size").distinct()
    per_node = found.where("node != 0").groupBy("node").agg(
        F.sum("shared").alias("shared"), F.max("size").alias("size"), F.min("doc_id").alias("doc_id")
    )
    candidates = per_node.where(F.col("shared") * 100 >= F.col("size") * percent)
    wanted = candidates.select(F.col("doc_id").alias("_id"))
    texts = docs.join(wanted, F.col("doc_id") == F.col("_id"), "left_semi")
    sets = materialised(_sets(texts).join(candidates.select("node"), "node").dropDuplicates(["node"]), "shingle-sets")
    first = sets.select("node", "shingles").mapInArrow(_first_shingles(percent), "token long, node long")
    first = materialised(first, "first-shingles")
    roots = materialised(components(_star_links(first.withColumn("root", F.col("node")), sets, percent)), "roots")
    for _ in range(_STARS - 1):
        roots = merged(roots, _star_links(_mixed(first, roots), sets, percent))
    for turn in range(_NEAREST + 1):
        roots = merged(roots, _tile_links(_mixed(first, roots), sets, percent, nearest=turn < _NEAREST))
    placed = known.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without the documents that have a smaller doc_id in their group."""
    groups = jaccard_groups(docs, percent)
    gone = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
