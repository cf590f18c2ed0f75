"""The shingle join against a comparison of all pairs."""

import random

import pytest

from changetide.llm import graph, jaccard


def _expected(docs):
    sets = {}
    for i, text in docs:
        words = (text or "").lower().split()
        runs = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
        sets[i] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets.items())


@pytest.mark.parametrize("block", [3, 2048])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rng = random.Random(5)
    shared = [f"p{i}" for i in range(40)]
    docs = []
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 8, 60, 90]))] + shared * (base % 2)
        for _ in range(rng.randrange(1, 9)):
            own = list(words)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(99)}"
            docs.append((len(docs), rng.choice([" ", "\n", "  "]).join(own).title()))
    docs += [(900, None), (901, ""), (902, " \t"), (903, "a b"), (904, "A  b"), (905, "a b c"), (906, "z " * 90000)]
    table = spark.createDataFrame([(*d, 1) for d in docs + docs[:3]], "doc_id long, text string, node int")
    got = sorted(map(tuple, jaccard.jaccard_groups(table).collect()))
    assert got == _expected(docs)
    kept = jaccard.one_of_each_group(table.dropDuplicates(["doc_id"]))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, g in got if i == g]
    assert jaccard.jaccard_groups(table.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1100)] + [(5000, 5000)]
    root = {x: x for e in edges for x in e}
    for a, b in edges:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {x: new if r == old else r for x, r in root.items()}
    table = spark.createDataFrame(edges + [(None, 4)], "a long, b long").repartition(5)
    got = {r.node: r.root for r in graph.components(table).collect()}
    assert {x: got.get(x, x) for x in root} == root
