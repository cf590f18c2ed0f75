"""Words of a text and the plain plumbing that runs a function over whole texts.

Texts travel to Python as UTF-8 bytes.  Both word rules below fold only the
letters A-Z, so they agree with the same patterns applied to characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A-Z become a-z, other ASCII characters that are neither letters nor digits become blanks.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case."""
    return text.translate(_FOLD).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z in lower case."""
    return text.lower().split() if text else []


def slices(texts: list[bytes | None], max_bytes: int = 4 << 20) -> Iterator[slice]:
    """Consecutive slices of about ``max_bytes`` of text, a longer text alone."""
    yield from _cuts([len(t or b"") for t in texts], max_bytes)


def _cuts(sizes: list[int], max_bytes: int) -> Iterator[slice]:
    start = size = 0
    for i, own in enumerate(sizes):
        if size and size + own + 64 > max_bytes:
            yield slice(start, i)
            start, size = i, 0
        size += own + 64
    if start < len(sizes):
        yield slice(start, len(sizes))


_LIBC = ctypes.CDLL(None)


def give_back_memory() -> None:
    """Return freed memory to the system; a worker that waits for its next task would keep it."""
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[slice, list]]:
    """Slices of an Arrow column of texts with their values; only one is in Python at a time."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    for part in _cuts(sizes, max_bytes):
        yield part, column.slice(part.start, part.stop - part.start).to_pylist()
        give_back_memory()


def map_texts(
    docs: DataFrame,
    columns: list[str],
    function: Callable[[list, list[bytes | None]], dict[str, object]],
    schema: str,
    text_col: str = "text",
    at_end: Callable[[], None] | None = None,
) -> DataFrame:
    """Apply ``function(rows, texts)`` to bounded slices of whole texts.

    ``columns`` are handed over as one list per column and ``texts`` as bytes
    (None for null).  The function returns the output columns of ``schema``.
    ``at_end`` runs at the end of each task and drops what the function has kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch.column(len(columns))):
                size = part.stop - part.start
                rows = [
                    batch.column(i).slice(part.start, size).to_pylist() for i in range(len(columns))
                ]
                out = function(rows, texts)
                yield pa.RecordBatch.from_pydict(
                    {
                        f.name: pa.array(out[f.name], type=f.type, from_pandas=False)
                        for f in arrow_schema
                    }
                )
        if at_end is not None:
            at_end()
            give_back_memory()

    chosen = docs.select(
        *[F.col(f"`{c}`") for c in columns], F.col(f"`{text_col}`").cast("binary").alias("_text")
    )
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return chosen.mapInArrow(run, schema)
