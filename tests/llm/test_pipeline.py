"""Every stage of the corpus pipeline on small tables with nulls, empty texts, repeated rows and no rows."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline

# The two columns at the end have names that the operators use for columns of their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, hits string"
ITEM = " ".join(f"question{i}" for i in range(15))
ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "w1 w2 w3"), (9004, "w1 w2 w3")]


def _docs(spark, texts, source="web"):
    rows = [(i, t, "en", source, None if t is None else len(t), 7, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def _ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def _words(seed, n=40):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 300, n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up labels of 600 documents, in which one made-up insult is toxic, and one test item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 3, int(i % 3 == 0)) for i in range(600)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_toxic_documents_go(spark, tables):
    texts = [(i, _words(i) + (" grumblesnout" if i % 3 == 0 else "")) for i in range(600)]
    new = [(9010, _words(9010) + " grumblesnout " + _words(9011)), (9012, _words(9012))]
    docs = _docs(spark, texts + ODD + new)
    kept = pipeline.without_toxic(spark, docs, tables)
    assert kept.columns == docs.columns
    assert [i for i in _ids(kept) if i > 600] == [9001, 9002, 9003, 9004, 9004, 9012]


def test_one_near_copy_stays(spark, tables):
    text = _words(1, 200)
    docs = _docs(spark, [(1, text), (2, text), (3, text + " more"), (4, _words(2, 200)), *ODD])
    kept = pipeline.without_near_copies(spark, docs, tables)
    assert kept.columns == docs.columns
    assert _ids(kept) == [1, 4, 9001, 9002, 9003, 9004, 9004]


def test_contaminated_documents_go(spark, tables):
    docs = _docs(spark, [(1, f"See: {ITEM.upper()}!"), (2, ITEM + " " + _words(3, 400)), (3, _words(4)), *ODD])
    kept = pipeline.without_benchmark(spark, docs, tables)
    assert kept.columns == docs.columns
    # Document 2 holds the item too, but in under a twentieth of its words.
    assert _ids(kept) == [2, 3, 9001, 9002, 9003, 9004, 9004]


def test_sources_meet_their_targets(spark, tables):
    docs = None
    for place, source in enumerate(["a", "b", None]):
        part = _docs(spark, [(10 * place + i, _words(i, 10)) for i in range(8)], source)
        docs = part if docs is None else docs.union(part)
    docs = docs.union(_docs(spark, ODD[:3], "a"))
    mixed = pipeline.mixed_sources(spark, docs, tables)
    assert mixed.columns == docs.columns
    rows = [r for r in mixed.collect() if r.doc_id < 9000]
    # Of 240 words, 5, 2 and 1 parts in 8.
    assert Counter(r.source for r in rows) == {"a": 15, "b": 6, None: 3}
    assert max(Counter(r.doc_id for r in rows).values()) <= 3


def test_token_files_hold_every_row(spark, tables):
    docs = _docs(spark, ODD + [(1, _words(5))])
    got = sorted(pipeline.token_table(spark, docs, tables).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [1, 9001, 9002, 9003, 9004, 9004]
    assert [r.n_tokens for r in got[1:4]] == [1, 1, 1]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:]))


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_no_documents(spark, tables, stage):
    docs = _docs(spark, ODD).limit(0)
    assert stage(spark, docs, tables).count() == 0
