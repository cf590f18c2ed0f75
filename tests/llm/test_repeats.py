"""Removed bytes against a comparison of all windows."""

import random

from changetide.llm import repeats


def _expected(docs, size=repeats.WINDOW):
    first = {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        for k in range(len(text) - size + 1):
            first.setdefault(text[k : k + size], i)
    out = []
    for i, text in docs:
        gone = [False] * len(text)
        for k in range(len(text) - size + 1):
            if first[text[k : k + size]] < i:
                gone[k : k + size] = [True] * size
        out.append((i, bytes(c for c, g in zip(text, gone) if not g), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))))
    return sorted(out)


def test_removed_bytes_equal_all_windows(spark):
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choice("abcdefgé ") for _ in range(n))
    pool = [draw(rng.choice([49, 50, 51, 80, 200])) for _ in range(8)] + ["ab" * 60, "x" * 130]
    docs = [(i, "".join(rng.choice([rng.choice(pool), draw(rng.randint(0, 40))]) for _ in range(rng.randint(0, 9)))) for i in range(120)]
    docs += [(500, docs[3][1]), (501, docs[3][1]), (502, pool[4] * 900), (502, pool[4] * 900)]
    table = spark.createDataFrame([(*d, 1) for d in docs] + [(600, None, 1)], "doc_id long, text string, part int").repartition(5)
    got = sorted((r.doc_id, bytes(r.kept), len(r.begins)) for r in repeats.without_repeats(table).collect())
    assert got == _expected([(i, t.encode()) for i, t in docs] + [(600, b"")])
    assert repeats.without_repeats(table.limit(0)).count() == 0
