"""The suffix automaton against a plain search for every window."""

import random

from changetide.llm import contamination
from changetide.llm.contamination import ItemAutomaton, cut_spans


def _plain(words, items, window):
    hit, found = set(), set()
    for item, own in items:
        size = min(window, len(own))
        for k in range(len(own) - size + 1) if size else ():
            for i in range(len(words) - size + 1):
                if words[i : i + size] == own[k : k + size]:
                    hit |= set(range(i, i + size))
                    found.add(item)
    return sorted(hit), found


def test_hits_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        draw = lambda n: [rng.choice([b"a", b"b", b"c"]) for _ in range(n)]
        items = [(str(i), draw(rng.randint(0, 9))) for i in range(5)]
        words = draw(40) + [b"z"] + draw(10)
        assert ItemAutomaton(items, 4).hits(words) == _plain(words, items, 4)


def test_documents_of_every_kind(spark):
    item = " ".join(f"q{i}" for i in range(20))
    items = spark.createDataFrame([(1, item), (2, "Short one"), (2, "Short one"), (3, None), (None, "")], "item_id long, text string")
    long = "word " * 50000
    rows = [(1, None), (2, ""), (3, item.upper() + "!"), (4, long + item), (5, "a short, one b"), (5, "a short, one b"), (6, "q1 q2 q3")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, items int")
    for max_words in (contamination.MAX_WORDS, 3):
        got = sorted(map(tuple, contamination.contamination(docs, items, max_words).collect()), key=lambda r: r[0])
        assert [(r[0], r[1], len(r[2]), r[3]) for r in got] == [
            (1, 0, 0, []), (2, 0, 0, []), (3, 20, 20, ["1"]), (4, 50020, 20, ["1"]),
            (5, 4, 2, ["2"]), (5, 4, 2, ["2"]), (6, 3, 0, []),
        ]
    kept = contamination.decontaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 6]
    cut = contamination.decontaminated(docs, items, max_span=15).where("doc_id = 4").first()
    assert cut.text == long
    assert contamination.contamination(docs.limit(0), items.limit(0)).count() == 0


def test_texts_of_one_id_keep_their_own_hits(spark):
    items = spark.createDataFrame([(1, "red green"), (2, "blue white")], "item_id long, text string")
    docs = spark.createDataFrame([(7, "red green x"), (7, "x blue white")], "doc_id long, text string")
    for max_words in (contamination.MAX_WORDS, 2):  # one automaton, and one for each item
        got = sorted((r["hits"], r["items"]) for r in contamination.contamination(docs, items, max_words).collect())
        assert got == [([0, 1], ["1"]), ([1, 2], ["2"])]


def test_cut_spans_keeps_short_passages():
    assert cut_spans("a, b. c d", [0, 2, 3], 1) == "a, b. "
