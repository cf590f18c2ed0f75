"""The toxicity network: gradients, held-out accuracy and odd texts."""

import numpy as np
import pytest

from changetide.llm import toxicity


def _corpus(n, seed):
    """Made-up texts; a text is toxic if it holds one of two made-up insults."""
    rng = np.random.default_rng(seed)
    plain = [f"w{i}" for i in range(300)]
    texts, labels = [], []
    for _ in range(n):
        words = list(rng.choice(plain, rng.integers(5, 120)))
        toxic = int(rng.random() < 0.4)
        if toxic:
            words[rng.integers(len(words))] = rng.choice(["grumblesnout", "Fizzwit"])
        texts.append(" ".join(words).encode())
        labels.append(toxic)
    return texts, labels


@pytest.fixture(scope="module")
def model():
    return toxicity.fit(*_corpus(600, 1))


def test_held_out_accuracy(model):
    texts, labels = _corpus(300, 2)
    scores = model.scores([toxicity.plain_words(t) for t in texts])
    assert np.mean((scores >= 0.3) == np.array(labels)) > 0.95


def test_equal_inputs_give_equal_models(model):
    again = toxicity.fit(*_corpus(600, 1))
    assert all(np.array_equal(model.params[k], again.params[k]) for k in model.params)


def test_gradients_match_differences(model):
    p = {k: v.astype(np.float64) for k, v in model.params.items()}
    rng = np.random.default_rng(0)
    rows = rng.integers(1, 5, (3, toxicity.WINDOW))
    there = np.arange(toxicity.WINDOW) < np.array([[32], [7], [1]])
    gates, label = rng.normal(size=(5, p["gates_w"].shape[1])), np.array([1.0, 0.0, 1.0])

    def loss():
        s = toxicity._forward(p, gates, rows, there)[0]
        return -np.sum(label * np.log(s) + (1 - label) * np.log(1 - s))

    score, saved = toxicity._forward(p, gates, rows, there)
    grads = toxicity._backward(p, rows, saved, score - label, len(gates))
    for name, array in [("recur_f", p["recur_f"]), ("recur_b", p["recur_b"]), ("attend_w", p["attend_w"]), ("gates", gates)]:
        at = tuple(np.array(array.shape) // 2)
        old, step = array[at], 1e-2
        array[at] = old + step
        up = loss()
        array[at] = old - step
        down = loss()
        array[at] = old
        assert grads[name][at] == pytest.approx((up - down) / (2 * step), rel=0.05, abs=1e-3)


def test_documents_of_every_kind(spark, model):
    long = " ".join(["w1 w2 w3"] * 20000)
    rows = [(1, None), (2, ""), (3, " .,! "), (4, "w1 fizzwit w2"), (4, "w1 fizzwit w2"), (5, long), (6, long + " fizzwit")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    got = sorted(map(tuple, toxicity.score_documents(docs, model).collect()))
    assert [s for i, s in got if i <= 3] == [0, 0, 0]
    assert got[3] == got[4] and got[3][1] > 0.5 and got[5][1] < 0.3 < got[6][1]
    kept = toxicity.non_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5]
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_rows_do_not_wait_in_memory_for_their_scores(spark, model, capsys):
    docs = spark.createDataFrame([("w1 fizzwit w2", 1), ("w1", 2), ("w1", 2)], "text string, other int")
    kept = toxicity.non_toxic(docs, model)
    assert [tuple(r) for r in kept.collect()] == [("w1", 2), ("w1", 2)]
    kept.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out  # it keeps every row until its score is back
