"""Quality rules from the lines that documents of one host share.

A line that many documents of a host hold is furniture: a menu, a notice, a
footer.  Lines are normalised (lower case, single blanks) and hashed, and the
distinct documents that hold each are counted per host; copies of a text count
as one document.  Lines above the limits are removed, and a document that
loses most of its words with them is rejected.  Documents also fail on counts
of their own: too few words, or too many words in repeated passages.

Everything is built from DataFrame functions.  The lines of a document are
written once as hashes and word counts, and all later steps read only those.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changetide.sinks.storage import materialised

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Words of a window; words in windows that a text holds twice count as repeated.
WINDOW = 8


def _with(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), function)[0]


def _words_covered(repeated: Column) -> Column:
    """Words inside the windows that begin at the sorted places ``repeated``."""
    start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))

    def add(seen: Column, place: Column) -> Column:
        new = F.least(F.lit(WINDOW), place - seen["last"])
        return F.struct((seen["total"] + new).alias("total"), place.alias("last"))

    return F.aggregate(repeated, start, add, lambda seen: seen["total"].cast("long"))


def _places_of_equals(hashes: Column) -> Column:
    """Places of the values that occur more than once, sorted."""
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(order: Column) -> Column:
        pairs = F.zip_with(
            order,
            F.slice(order, 2, F.size(order)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
        )
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    return _with(ranked, places)


def repeated_words(words: Column) -> Column:
    """Words of a text in windows of eight words that it holds twice or more, the first included."""

    def count(hashes: Column) -> Column:
        alike = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(alike, F.lit(0).cast("long")).otherwise(_words_covered(_places_of_equals(hashes)))

    def pairs(hashes: Column, apart: int) -> Column:
        return _with(
            hashes, lambda h: F.zip_with(h, F.slice(h, apart + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))
        )

    def of_long(words: Column) -> Column:
        # Hashes of 2, 4 and then 8 words; the last 7 places begin no window.
        windows = pairs(pairs(pairs(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
        return _with(F.slice(windows, 1, F.size(words) - (WINDOW - 1)), count)

    return _with(words, lambda w: F.when(F.size(w) < WINDOW, F.lit(0).cast("long")).otherwise(of_long(w)))


def _measures(text: Column) -> Column:
    """One struct of a text's own counts and its lines, each as a hash and a number of words."""
    symbols = F.regexp_count(text, F.lit(SYMBOL)).cast("long")

    def of_lines(lines: Column) -> Column:
        full = F.filter(lines, lambda line: line["n"] > 0)
        return F.struct(
            symbols.alias("n_symbols"),
            _with(full, lambda f: F.size(f) - F.size(F.array_distinct(F.transform(f, lambda line: line["text"]))))
            .cast("long")
            .alias("n_dup_lines"),
            _with(
                F.flatten(F.transform(lines, lambda line: line["words"])),
                lambda words: F.struct(
                    F.size(words).cast("long").alias("n_words"),
                    F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    repeated_words(words).alias("n_repeat_words"),
                ),
            ).alias("words"),
            F.transform(
                lines,
                lambda line: F.struct(
                    F.xxhash64(F.lower(F.array_join(line["words"], " "))).alias("hash"), line["n"].alias("n")
                ),
            ).alias("lines"),
        )

    def line(raw: Column) -> Column:
        return _with(
            F.regexp_extract_all(raw, F.lit(WORD), F.lit(0)),
            lambda words: F.struct(raw.alias("text"), words.alias("words"), F.size(words).alias("n")),
        )

    return _with(F.transform(F.split(text, "\n"), line), of_lines)


def _frequent_lines(measured: DataFrame, min_docs: int, max_share: float) -> DataFrame:
    """(_host, hash) of the lines that too many distinct documents of a host hold."""
    lines = measured.select(
        "_host", "_text_id", F.explode(F.array_distinct(F.transform("_lines", lambda line: line["hash"]))).alias("hash")
    )
    held = lines.groupBy("_host", "hash").agg(F.count_distinct("_text_id").alias("n_docs"))
    hosts = measured.groupBy(F.col("_host").alias("_of")).agg(F.count_distinct("_text_id").alias("n_all"))
    limit = F.greatest(F.lit(min_docs), F.col("n_all") * max_share)
    return (
        held.where(F.col("n_docs") > min_docs)
        .join(hosts, F.col("_host").eqNullSafe(F.col("_of")))
        .where(F.col("n_docs") > limit)
        .select(F.col("_host").alias("_of"), F.col("hash").alias("_hash"))
    )


def line_report(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
    min_docs: int = 10,
    max_share: float = 0.01,
    min_left: float = 0.5,
    min_words: int = 20,
    max_repeated: float = 0.3,
) -> DataFrame:
    """Counts and verdict for every row of ``docs``, beside the columns named in ``carry``.

    A line is removed when more than ``min_docs`` distinct documents of its
    host and more than the share ``max_share`` of them hold it.  ``kept`` is
    false for a document with fewer than ``min_words`` words, with more than
    ``max_repeated`` of its words in repeated passages (both: ``base_failed``),
    or with less than ``min_left`` of its words outside removed lines.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_removed_words, removed_lines (numbers of the removed lines, from 0),
    base_failed and kept.  A null text has no words and fails.  Documents
    without a host form a host of their own.  Repeated rows each get a row.
    Carried columns keep their values, whatever their names.
    """
    carried = [f"_c{i}" for i in range(len(carry))]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    measured = materialised(
        docs.select(
            *[F.col(f"`{c}`").alias(name) for c, name in zip(carry, carried)],
            F.col(f"`{host_col}`").alias("_host"),
            F.xxhash64(text).alias("_text_id"),
            _measures(text).alias("_m"),
        ).select(
            *carried, "_host", "_text_id", "_m.words.*", "_m.n_symbols", "_m.n_dup_lines",
            F.col("_m.lines").alias("_lines"), F.monotonically_increasing_id().alias("_row"),
        ),
        "line-counts",
    )
    lines = measured.select("_row", "_host", F.posexplode("_lines").alias("_at", "_line")).where("_line.n > 0")
    removed = (
        lines.join(
            _frequent_lines(measured, min_docs, max_share),
            F.col("_host").eqNullSafe(F.col("_of")) & (F.col("_line.hash") == F.col("_hash")),
            "left_semi",
        )
        .groupBy("_row")
        .agg(F.sum("_line.n").alias("_gone"), F.sort_array(F.collect_list("_at")).alias("_places"))
    )
    n, gone = F.col("n_words"), F.coalesce("_gone", F.lit(0)).cast("long")
    failed = (n < min_words) | (F.col("n_repeat_words") > n * F.lit(max_repeated).cast("decimal(9,6)"))
    return measured.join(removed, "_row", "left").select(
        *[F.col(name).alias(c) for c, name in zip(carry, carried)],
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        gone.alias("n_removed_words"),
        F.coalesce("_places", F.array().cast("array<int>")).alias("removed_lines"),
        failed.alias("base_failed"),
        (~failed & (n - gone >= n * min_left)).alias("kept"),
    )


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines of the numbers ``removed`` (sorted, from 0)."""

    def joined(lines: Column) -> Column:
        after = F.concat(F.array(F.lit(-1)), removed)
        until = F.concat(removed, F.array(F.size(lines)))
        runs = F.zip_with(after, until, lambda a, b: F.slice(lines, a + 2, b - a - 1))
        return F.array_join(F.flatten(runs), "\n")

    return _with(F.split(text, "\n"), joined)


def without_frequent_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text", **limits) -> DataFrame:
    """The documents that ``line_report`` keeps, with all their columns and without removed lines."""
    names = [f"_d{i}" for i in range(len(docs.columns))]
    host, place = names[docs.columns.index(host_col)], names[docs.columns.index(text_col)]
    report = line_report(docs.toDF(*names), host, place, names, **limits).where("kept")
    cleaned = report.withColumn(place, without_lines(F.col(place), F.col("removed_lines")))
    return cleaned.select(*[F.col(name).alias(c) for name, c in zip(names, docs.columns)])
