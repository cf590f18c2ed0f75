"""Token ids of documents in ORC files, in ascending document order.

ORC stores the ids as run-length encoded integers in stripes, with row
indexes and a Bloom filter on doc_id, so a reader takes stripes in parallel
and skips those that cannot hold a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changetide.llm.texts import text_slices

_CACHED_CHUNKS = 1_000_000
#: A character with an id of its own; chunks that hold it are encoded alone.
_MARK = "\x00"


class ChunkEncoder:
    """Ids of whole texts through a tokenizer that drops white space.

    Such a tokenizer never joins characters across a blank, so the ids of a
    text are those of its blank-separated chunks.  Chunks recur, and their ids
    are kept while the cache has room.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > _CACHED_CHUNKS:
            self.known.clear()
        chunks = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*chunks).difference(self.known)
        odd = [c for c in new if _MARK in c]
        plain = list(new.difference(odd))
        for i in range(0, len(plain), 2000):
            self._learn(plain[i : i + 2000], f" {_MARK} ")
        for chunk in odd:
            self._learn([chunk], "")
        return [b"".join(map(self.known.__getitem__, own)) for own in chunks]

    def _learn(self, chunks: list[str], between: str) -> None:
        """Encode chunks together; the mark between them has an id that no chunk has."""
        (found,) = self.tokenizer.encode_batch_fast([between.join(chunks)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = np.flatnonzero(ids == self.mark) if between else np.zeros(0, int)
        begins = np.append(0, ends + 1)
        data = ids.tobytes()
        for chunk, a, b in zip(chunks, begins.tolist(), [*ends.tolist(), len(ids)], strict=True):
            self.known[chunk] = data[4 * a : 4 * b]


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    """One encoder for all tasks of a worker, so that its cache stays warm."""
    return ChunkEncoder(path)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Write doc_id, ids, part and part_start of every document to ``path``.

    ``ids`` ends with ``end_id``; a null or empty text has only that.  ``part``
    numbers the files in document order and ``part_start`` counts the ids
    before the document in its file.  Repeated ids stay, side by side.  The
    tokenizer file must be at ``tokenizer_path`` on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for own, texts in text_slices(batch.column(1), 1 << 20):
                ids = [data + end for data in encoder.encode([t or "" for t in texts])]
                sizes = np.array([len(data) // 4 for data in ids])
                ends = np.cumsum(sizes)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), flat)
                doc_ids = batch.column(0).slice(own.start, len(ids))
                starts = pa.array(start + ends - sizes, pa.int64())
                parts = pa.array(np.full(len(ids), part, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, lists, parts, starts], ["doc_id", "ids", "part", "part_start"]
                )
                start += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    tokens = ordered.mapInArrow(run, "doc_id bigint, ids array<int>, part int, part_start bigint")
    tokens.write.options(
        **{"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.create.index": "true"}
    ).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ids and start (ids of all documents before it) from the files in ``path``."""
    schema = "doc_id bigint, ids array<int>, part int, part_start bigint"
    rows = spark.read.schema(schema).orc(path)
    ends = rows.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = ends.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    joined = rows.join(F.broadcast(first), "part")  # a row for each file
    return joined.select("doc_id", "ids", (F.col("first") + F.col("part_start")).alias("start"))


def digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            edges, flat = np.asarray(lists.offsets), np.asarray(lists.values).astype("<u4", copy=False)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(edges), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return tokens.select("doc_id", "ids", "start").mapInArrow(run, schema)
