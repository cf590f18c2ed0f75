"""Removing long passages that an earlier document already has, to the byte.

A passage counts if some ``WINDOW`` bytes of it also start in a document with
a smaller doc_id.  Comparing all windows would multiply the corpus, so windows
are grouped by an anchor, the smallest-hashed short string inside them:

1. Each anchor sends a hash of the stretch that its neighbouring windows
   cover.  Where an earlier document has the same stretch, all its windows
   are found.
2. Where earlier documents share the anchor but not the stretch, as at the
   edges of a copied passage, the windows themselves are compared.
3. The windows found are cut out of the texts.

Equal windows have equal anchors, so nothing is missed.  Work is dealt out by
anchor and by document into as many parts as the session shuffles into.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.texts import give_back_memory, slices, text_slices
from changetide.llm.windows import WindowHashes, anchored
from changetide.sinks.storage import materialised

WINDOW = 50
#: Order of documents without an id: after all others.
_LAST = 2**62
#: Neighbouring windows of a text: document, checksum of its text, first window, how many, still open.
_SPAN = np.dtype([("doc", "<i8"), ("sum", "<u4"), ("begin", "<i4"), ("count", "u1"), ("open", "?")])


def _first_docs(keys: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every row by its keys, and the smallest document of the row's group."""
    order = np.lexsort((docs, *keys))
    new = np.zeros(len(docs), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    group = np.empty(len(docs), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, docs[order][new][group] if len(docs) else docs


def _packed(spans: np.ndarray, parts: int, bucket: int) -> pa.RecordBatch:
    """Spans as one row for each part of the documents that they belong to."""
    part = (spans["doc"] + spans["sum"]) % parts
    order = np.argsort(part, kind="stable")
    own, begins = np.unique(part[order], return_index=True)
    pieces = np.split(spans[order], begins[1:]) if len(own) else []
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(own), bucket), pa.int32()),
            pa.array(own, pa.int32()),
            pa.array([p.tobytes() for p in pieces], pa.binary()),
        ],
        ["bucket", "part", "spans"],
    )


def _spans(column) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), _SPAN)


def _stretches(parts: int):
    """Anchored stretches of all texts by bucket; repeats inside a slice of texts are judged at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part, texts in text_slices(batch.column(1), 4 << 20):
                found = []
                for own in slices(texts, 1 << 20):
                    some = texts[own]
                    ends = np.cumsum([len(t) for t in some])
                    hashes = WindowHashes(b"".join(some))
                    begins, counts, anchors = anchored(hashes, ends, WINDOW)
                    which = np.searchsorted(ends, begins, side="right")
                    stretch = hashes.between(begins, begins + counts + WINDOW - 1)
                    start = begins - np.append(0, ends)[which]
                    found.append((anchors, stretch, own.start + which, start, counts))
                anchors, stretch, which, start, counts = map(np.concatenate, zip(*found))
                docs = ids[part]
                sums = np.array([zlib.crc32(t) for t in texts], "<u4")
                known = _first_docs([anchors, stretch], docs[which])[1] < docs[which]
                spans = np.zeros(known.sum(), _SPAN)
                spans["doc"], spans["sum"] = docs[which[known]], sums[which[known]]
                spans["begin"], spans["count"] = start[known], counts[known]
                local = _packed(spans, parts, 0)
                yield pa.RecordBatch.from_arrays(
                    [local["part"], local["part"], local["spans"], pa.nulls(len(local), pa.binary()), pa.nulls(len(local), pa.binary())],
                    names,
                )
                bucket = ((anchors >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                order = np.lexsort((anchors, bucket, known))[: len(known) - known.sum()]
                rows = np.empty((len(order), 16), np.uint8)
                bytes_of = lambda x, n: np.ascontiguousarray(x[order]).view(np.uint8).reshape(-1, 8)[:, :n]
                rows[:, :5], rows[:, 5:10] = bytes_of(anchors, 5), bytes_of(stretch, 5)
                rows[:, 10:14] = start[order].astype("<i4").view(np.uint8).reshape(-1, 4)
                rows[:, 14] = counts[order]
                edges = np.searchsorted(bucket[order], np.arange(parts + 1))
                sent, owners = [], []
                for a, b in zip(edges, edges[1:]):
                    own, sizes = np.unique(which[order[a:b]], return_counts=True)
                    inner = np.argsort(which[order[a:b]], kind="stable")
                    sent.append(rows[a:b][inner][:, :15].tobytes())
                    table = np.zeros(len(own), _OWNER)
                    table["doc"], table["sum"], table["rows"] = docs[own], sums[own], sizes
                    owners.append(table.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(parts), pa.int32()),
                        pa.nulls(parts, pa.int32()),
                        pa.nulls(parts, pa.binary()),
                        pa.array(sent, pa.binary()),
                        pa.array(owners, pa.binary()),
                    ],
                    names,
                )

    names = ["bucket", "part", "spans", "anchors", "owners"]
    return run


#: A document in a packet of anchors, and how many of the packet's rows are its own.
_OWNER = np.dtype([("doc", "<i8"), ("sum", "<u4"), ("rows", "<i4")])


def _judged(parts: int):
    """Spans of a bucket that an earlier document has whole, and those left open."""

    def run(rows: pa.Table) -> pa.Table:
        give_back_memory()  # of the bucket before
        bucket = rows["bucket"][0].as_py()
        data = np.frombuffer(b"".join(x for x in rows["anchors"].to_pylist() if x), np.uint8).reshape(-1, 15)
        owners = np.frombuffer(b"".join(x for x in rows["owners"].to_pylist() if x), _OWNER)
        wide = np.zeros((2, len(data), 8), np.uint8)
        wide[0, :, :5], wide[1, :, :5] = data[:, :5], data[:, 5:10]
        anchors, stretch = wide.view(np.int64)[:, :, 0]
        spans = np.zeros(len(data), _SPAN)
        spans["doc"] = np.repeat(owners["doc"], owners["rows"])
        spans["sum"] = np.repeat(owners["sum"], owners["rows"])
        spans["begin"] = np.ascontiguousarray(data[:, 10:14]).view("<i4").ravel()
        spans["count"] = data[:, 14]
        same, first = _first_docs([stretch, anchors], spans["doc"])
        known = first < spans["doc"]
        group, _ = _first_docs([anchors], spans["doc"])
        kinds = np.bincount(group[np.unique(same, return_index=True)[1]], minlength=1)
        spans["open"] = ~known & (kinds[group] > 1 if len(group) else known)
        found = _packed(spans[known | spans["open"]], parts, bucket)
        passed = rows.filter(rows["spans"].is_valid()).select(found.schema.names)
        return pa.concat_tables([passed, pa.Table.from_batches([found])])

    return run


def _by_document(texts: pa.Table, spans: np.ndarray) -> Iterator[tuple[bytes, np.ndarray]]:
    """Text of every document of a part, and where its spans are, by their begin."""
    order = np.lexsort((spans["begin"], spans["sum"], spans["doc"]))
    spans = spans[order]
    keys = np.empty(len(spans), [("doc", "<i8"), ("sum", "<i8")])
    keys["doc"], keys["sum"] = spans["doc"], spans["sum"]
    own, begins = np.unique(keys, return_index=True)
    index = {(int(d), int(s)): i for i, (d, s) in enumerate(own)}
    begins = np.append(begins, len(spans))
    for doc, text in zip(texts["doc"].to_pylist(), texts["text"].to_pylist()):
        at = index.get((doc, zlib.crc32(text)))
        yield text, order[:0] if at is None else order[begins[at] : begins[at + 1]]


def _open_windows(texts: pa.Table, rows: pa.Table) -> pa.Table:
    """Hashes of the windows of open spans, for the buckets that asked."""
    give_back_memory()
    spans = _spans(rows["spans"])
    counts = [len(x) // _SPAN.itemsize for x in rows["spans"].to_pylist()]
    buckets = np.repeat(rows["bucket"].to_numpy(), counts)[spans["open"]]
    spans = spans[spans["open"]]
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for text, own in _by_document(texts, spans):
        if len(own):
            sizes = spans["count"][own].astype(np.int64)
            shift = spans["begin"][own] - np.cumsum(sizes) + sizes
            at = np.repeat(shift, sizes) + np.arange(sizes.sum())
            places.append(own)
            hashes.append(WindowHashes(text).all_of(WINDOW)[at])
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    asked, sizes = buckets[places], spans["count"][places].astype(np.int64)
    order, wide = np.argsort(asked, kind="stable"), np.repeat(asked, sizes)
    own, begins = np.unique(asked[order], return_index=True)
    ordered = hashes[np.argsort(wide, kind="stable")]
    edges = np.append(0, np.cumsum(sizes[order]))[np.append(begins, len(order))]
    sent = np.split(spans[places[order]], begins[1:]) if len(own) else []
    return pa.table(
        {
            "bucket": pa.array(own, pa.int32()),
            "spans": pa.array([x.tobytes() for x in sent], pa.binary()),
            "hashes": pa.array([ordered[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
        }
    )


def _compared(parts: int):
    """Windows of a bucket that an earlier document has."""

    def run(rows: pa.Table) -> pa.Table:
        give_back_memory()
        spans = _spans(rows["spans"])
        hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64)
        sizes = spans["count"].astype(np.int64)
        windows = np.repeat(spans, sizes)
        windows["begin"] += np.arange(len(windows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hit = _first_docs([hashes], windows["doc"])[1] < windows["doc"]
        new = hit.copy()
        edge = np.zeros(len(hit) + 1, bool)
        edge[np.cumsum(sizes)] = True
        new[1:] &= ~hit[:-1] | edge[1:-1]
        begins = np.flatnonzero(new)
        found = windows[begins]
        found["count"] = np.add.reduceat(hit, begins, dtype=np.int64) if len(begins) else 0
        found["open"] = False
        return pa.Table.from_batches([_packed(found, parts, rows["bucket"][0].as_py())])

    return run


def _cut(texts: pa.Table, rows: pa.Table) -> pa.Table:
    """Removed byte ranges and remaining bytes of every document of a part."""
    give_back_memory()
    spans, begins, ends, kept = _spans(rows["spans"]), [], [], []
    spans = spans[~spans["open"]]
    for text, own in _by_document(texts, spans):
        a = spans["begin"][own].astype(np.int64)
        b = np.maximum.accumulate(a + spans["count"][own] + WINDOW - 1) if len(a) else a
        first = np.append(True, a[1:] > b[:-1])[: len(a)]
        a, b = a[first], b[np.append(first[1:], True)[: len(b)]]
        begins.append(a.tolist())
        ends.append(b.tolist())
        edges = zip([0, *b.tolist()], [*a.tolist(), len(text)])
        kept.append(b"".join(text[x:y] for x, y in edges))
    doc_ids = texts["doc_id"].combine_chunks()
    lists = pa.list_(pa.int64())
    columns = [doc_ids, pa.array(begins, lists), pa.array(ends, lists), pa.array(kept, pa.binary())]
    return pa.table(columns, ["doc_id", "begins", "ends", "kept"])


#: Bytes of text for each bucket of anchors and each part of the documents; a task holds one at a time.
PART_BYTES = 4 << 20


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, begins and ends of the removed byte ranges, and kept (the remaining bytes).

    Null and empty texts keep nothing, and texts shorter than a window lose
    nothing.  Documents of one id never remove each other's text; those
    without an id come after all others.  Repeated rows are treated alike.
    Only doc_id and text are read.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, -(-size // PART_BYTES))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), text.alias("text"))
    schema = "bucket int, part int, spans binary"
    dealt = texts.select("doc", "text").mapInArrow(_stretches(parts), schema + ", anchors binary, owners binary")
    judged = materialised(dealt.groupBy("bucket").applyInArrow(_judged(parts), schema), "stretches")
    placed = texts.withColumn("part", F.pmod(F.col("doc") + F.crc32("text"), F.lit(parts)).cast("int"))
    asked = placed.groupBy("part").cogroup(judged.groupBy("part"))
    windows = asked.applyInArrow(_open_windows, "bucket int, spans binary, hashes binary")
    compared = windows.groupBy("bucket").applyInArrow(_compared(parts), schema)
    found = judged.unionAll(compared)
    return (
        placed.groupBy("part")
        .cogroup(found.groupBy("part"))
        .applyInArrow(_cut, "doc_id long, begins array<long>, ends array<long>, kept binary")
    )
