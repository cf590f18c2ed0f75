"""Finding test items in training text with a generalised suffix automaton.

The automaton holds every run of words of the test items.  Training texts
stream through it word by word; it tells the longest run ending at each word
that some item contains.  A window is ``WINDOW`` consecutive words of an item,
or the whole item if it is shorter.  Words inside an occurring window are hit.

Test sets are small beside the corpus, so an automaton of bounded size goes
to every task.  A larger set is cut into several, each run over all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.texts import map_texts, plain_words

WINDOW = 13
#: Words of test items in one automaton; about 400 bytes each in a task.
MAX_WORDS = 500_000


class _Vocabulary(dict):
    """Numbers of the items' words; 0 for every other word."""

    def __missing__(self, word: bytes) -> int:
        return 0


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.vocabulary = _Vocabulary()
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = []
        for item, words in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            numbered.append((item, codes))
            last = 0
            for code in codes:
                last = self._extend(last, code)
        #: state -> length of a window ending there -> items that hold the window
        self.windows: dict[int, dict[int, set[str]]] = {}
        self.shortest = min((min(window, len(c)) for _, c in numbered if c), default=0)
        for item, codes in numbered:
            size, state, matched = min(window, len(codes)), 0, 0
            for i, code in enumerate(codes):
                state, matched = self.step(state, matched, code)
                if i + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    matched = min(matched, self.length[state])
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        #: nearest state with windows among a state and its suffixes; 0: none
        self.ending = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ending[state] = state if state in self.windows else self.ending[self.link[state]]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """A copy of ``target`` for the suffixes that ``state`` leads to."""
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        self.link[target] = copy
        return copy

    def _extend(self, last: int, code: int) -> int:
        if (target := self.next[last].get(code)) is not None:
            exact = self.length[target] == self.length[last] + 1
            return target if exact else self._split(last, code, target)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][code]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, code, target)
        return new

    def step(self, state: int, matched: int, code: int) -> tuple[int, int]:
        """The state and length of the longest item run that ends with ``code``."""
        while state and code not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if code in self.next[state]:
            return self.next[state][code], matched + 1
        return 0, 0

    def hits(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Positions of the hit words, ascending, and the items whose windows occur.

        A word that no item has ends every match, so only runs of known words
        that can hold a window pass through the automaton.
        """
        codes = np.fromiter(map(self.vocabulary.__getitem__, words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes > 0, [0]))))
        found: set[str] = set()
        hit: set[int] = set()
        for begin, end in edges.reshape(-1, 2):
            if end - begin < self.shortest or not self.shortest:
                continue
            state = matched = 0
            for at, code in enumerate(codes[begin:end].tolist(), int(begin)):
                state, matched = self.step(state, matched, code)
                here, longest = self.ending[state], 0
                while here:
                    for size, items in self.windows[here].items():
                        if size <= matched:
                            longest = max(longest, size)
                            found |= items
                    here = self.ending[self.link[here]]
                hit.update(range(at - longest + 1, at + 1))
        return sorted(hit), found


def _automata(items: DataFrame, max_words: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, each of about ``max_words`` words at most."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = plain_words((row.text or "").encode())
        if block and size + len(words) > max_words:
            yield ItemAutomaton(block)
            block, size = [], 0
        block.append((str(row.item_id), words))
        size += len(words)
    yield ItemAutomaton(block)


def contamination(docs: DataFrame, items: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, hits (positions of hit words), items (ids, sorted as text).

    Null texts and texts without words have no hits, and items without words
    hit nothing.  Repeated documents are reported each; equal item ids count
    once.  Other columns are not read.
    """

    def scan(automaton: ItemAutomaton) -> DataFrame:
        def run(rows, texts):
            words = [plain_words(t) for t in texts]
            found = [automaton.hits(w) for w in words]
            return {
                "doc_id": rows[0],
                "text_id": rows[1],
                "n_words": [len(w) for w in words],
                "hits": [h for h, _ in found],
                "items": [sorted(i) for _, i in found],
            }

        schema = "doc_id bigint, text_id bigint, n_words bigint, hits array<int>, items array<string>"
        return map_texts(named, ["doc_id", "text_id"], run, schema)

    # Rows of one id may have different texts, whose hits must not be merged.
    named = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    parts = [scan(a) for a in _automata(items, max_words)]
    if len(parts) == 1:
        return parts[0].drop("text_id")
    merged = reduce(DataFrame.unionAll, parts).groupBy("doc_id", "text_id", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / len(parts)).cast("int").alias("copies"),
    )
    return merged.withColumn("copies", F.explode(F.expr("sequence(1, copies)"))).drop("copies", "text_id")


def is_contaminated(report: DataFrame, min_share: float = 0.05):
    """Whether the hit words make up ``min_share`` of a document's words."""
    hit = F.size(report["hits"])
    return (hit > 0) & (hit >= F.lit(min_share) * report["n_words"])


def decontaminated(
    docs: DataFrame, items: DataFrame, min_share: float = 0.05, max_span: int | None = None
) -> DataFrame:
    """``docs`` without the contaminated documents, columns as before.

    With ``max_span``, hit passages of more than so many words are also cut
    out of the documents that stay; by default these stay as they are.
    """
    report = contamination(docs, items).where(F.size("hits") > 0)
    gone = report.where(is_contaminated(report, min_share)).select(F.col("doc_id").alias("_gone"))
    kept = docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
    if max_span is None:
        return kept
    hits = report.groupBy(F.col("doc_id").alias("_id")).agg(F.max("hits").alias("_hits"))
    joined = kept.join(hits, kept["doc_id"] == hits["_id"], "left")
    cut = F.udf(lambda text, hit: cut_spans(text, hit, max_span), "string")
    text = F.when(F.col("_hits").isNull(), F.col("text")).otherwise(cut("text", "_hits"))
    return joined.withColumn("text", text).select(docs.columns)


def cut_spans(text: str, hits: list[int], max_span: int) -> str:
    """``text`` without its runs of more than ``max_span`` hit words."""
    import re

    spans = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    runs = np.split(np.array(hits), np.flatnonzero(np.diff(hits) > 1) + 1)
    kept, at = [], 0
    for run in runs:
        if len(run) > max_span:
            kept.append(text[at : spans[run[0]][0]])
            at = spans[run[-1]][1]
    return "".join([*kept, text[at:]])
