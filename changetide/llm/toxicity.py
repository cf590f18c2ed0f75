"""Toxicity scores from a small recurrent network over words and characters.

Every word enters as two vectors: an embedding of the word, if it is in the
training vocabulary, and the mean embedding of its letter trigrams, which
also covers words never seen before.  A gated recurrent unit reads a window
of words in each direction, attention pools the states, and a logistic unit
gives the window's score.  A text is scored through all of its overlapping
windows and takes the highest score; a text without words scores 0.

The network is trained in numpy on a bounded sample of labelled texts.  Only
the text decides a score.  Labels hold for whole texts, so each training pass
learns from the window of a text that the network finds most toxic, beside
one at random for clean texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetide.llm.texts import give_back_memory, map_texts, plain_words, text_slices

WINDOW = 32
STRIDE = 16
_TRIGRAMS = 4096
_CACHED_WORDS = 300_000
_TOGETHER = 1024  # windows whose states fit a core's cache


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram numbers of all words, one per byte, and where each word begins."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    codes = (data[:-2] * 7919 + data[1:-1] * 131 + data[2:] * 31) % _TRIGRAMS
    inside = data[1:-1] != 32
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return codes[inside], np.concatenate(([0], np.cumsum(sizes)[:-1]))


def _windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions (windows x WINDOW), which of them exist, and the text of each window."""
    counts = np.maximum(1, -(-(sizes - STRIDE) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum(sizes) - sizes
    at = (begins[owner] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return at, at < (begins + sizes)[owner][:, None], owner


class ToxicityModel:
    """The network's parameters with the scoring of texts."""

    def __init__(self, vocabulary: dict[bytes, int], params: dict[str, np.ndarray]):
        self.vocabulary = vocabulary
        self.params = params
        self.forget()

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "params": self.params}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["vocabulary"], state["params"])

    def forget(self) -> None:
        """Empty the cache of words met so far; row 0 stands for no word."""
        self._rows: dict[bytes, int] = {}
        self._gates = np.zeros((1, self.params["gates_w"].shape[1]), np.float32)

    def _inputs(self, words: list[bytes]) -> np.ndarray:
        p = self.params
        codes, begins = _trigrams(words)
        sizes = np.diff(np.append(begins, len(codes)))
        chars = np.add.reduceat(p["char"][codes], begins) / sizes[:, None]
        known = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        return np.hstack([p["word"][known], chars]).astype(np.float32)

    def _lookup(self, texts: list[list[bytes]]) -> np.ndarray:
        """Cache rows of all words, one text after another."""
        if len(self._rows) > _CACHED_WORDS:
            self.forget()
        rows, new = self._rows, []
        for words in texts:
            for word in set(words).difference(rows):
                new.append(word)
                rows[word] = len(rows) + 1
        if new:
            p = self.params
            self._gates = np.vstack([self._gates, self._inputs(new) @ p["gates_w"] + p["gates_b"]])
        total = sum(map(len, texts))
        return np.fromiter(map(rows.__getitem__, chain.from_iterable(texts)), np.int64, total)

    def window_scores(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Score and text number of every window."""
        flat = self._lookup(texts)
        at, there, owner = _windows(np.fromiter(map(len, texts), np.int64, len(texts)))
        scores = np.zeros(len(owner), np.float32)
        for i in range(0, len(owner) if len(flat) else 0, _TOGETHER):
            part = slice(i, i + _TOGETHER)
            rows = np.where(there[part], flat[np.minimum(at[part], len(flat) - 1)], 0)
            scores[part] = _forward(self.params, self._gates, rows, there[part])[0]
        return scores, owner

    def scores(self, texts: list[list[bytes]]) -> np.ndarray:
        """Highest window score of each text; 0 without words."""
        if not texts:
            return np.zeros(0)
        scores, owner = self.window_scores(texts)
        begins = np.searchsorted(owner, np.arange(len(texts)))
        has_words = np.fromiter(map(bool, texts), bool, len(texts))
        return np.where(has_words, np.maximum.reduceat(scores, begins), 0.0).astype(float)


def _summed(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` by their index."""
    columns = [np.bincount(index, column, size) for column in values.T]
    return np.stack(columns, axis=1).astype(np.float32)


def _forward(p: dict, gates: np.ndarray, rows: np.ndarray, there: np.ndarray):
    """Scores of windows of gate rows, and what the backward pass needs.

    Arrays hold one feature per row and one window per column, so that every
    step works on contiguous memory.
    """
    n, h = len(rows), p["recur_f"].shape[0]
    inputs = np.ascontiguousarray(gates.take(rows.T, axis=0).transpose(0, 2, 1))
    absent = np.ascontiguousarray(~there.T).astype(np.float32)
    both, tape = np.empty((WINDOW, 2 * h, n), np.float32), []
    for way, name in enumerate(("recur_f", "recur_b")):
        recur = np.ascontiguousarray(p[name].T)
        state = np.zeros((h, n), np.float32)
        for t in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
            x, u = inputs[t, way * 3 * h : (way + 1) * 3 * h], recur @ state
            rz = _sigmoid(x[: 2 * h] + u[: 2 * h])
            reset, keep = rz[:h], np.maximum(rz[h:], absent[t])
            fresh = np.tanh(x[2 * h :] + reset * u[2 * h :])
            before, state = state, fresh + keep * (state - fresh)
            both[t, way * h : (way + 1) * h] = state
            tape.append((way, t, before, u, reset, keep, fresh))
    hidden = np.tanh(p["attend_w"].T @ both)
    weight = p["attend_v"] @ hidden - 1e9 * absent
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[:, None] * both).sum(axis=0)
    return _sigmoid(p["out_w"] @ pooled + p["out_b"][0]), (both, hidden, weight, pooled, tape)


def _backward(p: dict, rows: np.ndarray, saved: tuple, error: np.ndarray, n_rows: int) -> dict:
    """Gradients of the summed log loss; ``gates`` holds those of the gate rows."""
    both, hidden, weight, pooled, tape = saved
    h = p["recur_f"].shape[0]
    grads = {"out_w": pooled @ error, "out_b": np.array([error.sum()])}
    d_pooled = p["out_w"][:, None] * error
    d_weight = (both * d_pooled).sum(axis=1)
    d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grads["attend_v"] = (hidden * d_weight[:, None]).sum(axis=(0, 2))
    d_hidden = d_weight[:, None] * p["attend_v"][:, None] * (1 - hidden**2)
    grads["attend_w"] = (both @ d_hidden.transpose(0, 2, 1)).sum(axis=0)
    d_both = weight[:, None] * d_pooled + p["attend_w"] @ d_hidden
    grads |= {name: np.zeros_like(p[name]) for name in ("recur_f", "recur_b")}
    d_inputs, d_state, last = np.empty((WINDOW, 6 * h, len(rows)), np.float32), 0, 1
    for way, t, before, u, reset, keep, fresh in reversed(tape):
        if way != last:
            d_state, last = 0, way
        name = ("recur_f", "recur_b")[way]
        d = d_both[t, way * h : (way + 1) * h] + d_state
        d_fresh = d * (1 - keep) * (1 - fresh**2)
        d_keep = d * (before - fresh) * keep * (1 - keep)
        d_reset = d_fresh * u[2 * h :] * reset * (1 - reset)
        d_u = np.vstack([d_reset, d_keep, d_fresh * reset])
        grads[name] += before @ d_u.T
        d_state = d * keep + p[name] @ d_u
        d_inputs[t, way * 3 * h : (way + 1) * 3 * h] = np.vstack([d_reset, d_keep, d_fresh])
    d_inputs = d_inputs.transpose(1, 0, 2).reshape(6 * h, -1).T
    return grads | {"gates": _summed(rows.T.ravel(), d_inputs, n_rows)}


def fit(
    texts: list[bytes],
    labels: list[int],
    hidden: int = 8,
    word_size: int = 8,
    char_size: int = 8,
    min_share: float = 0.0025,
    passes: int = 10,
    seed: int = 7,
) -> ToxicityModel:
    """Train on labelled texts (label 1: toxic); equal inputs give equal models.

    The vocabulary holds the words that occur in at least ``min_share`` of the
    texts, and in three.  The
    first component of a word's embedding starts at the log odds of its texts'
    labels, so the first pass already picks telling windows.
    """
    rng = np.random.default_rng(seed)
    words = [plain_words(t) for t in texts]
    label = np.array(labels, np.float32)[[i for i, w in enumerate(words) if w]]
    words = [w for w in words if w]
    seen: dict[bytes, list[int]] = {}
    for own, toxic in zip(words, label):
        for w in set(own):
            seen.setdefault(w, [0, 0])[int(toxic)] += 1
    common = sorted(w for w, c in seen.items() if sum(c) >= max(3, min_share * len(words)))
    vocabulary = {w: i + 1 for i, w in enumerate(common)}
    h, d = hidden, word_size + char_size
    scaled = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    p = {
        "word": (0.1 * rng.normal(size=(len(common) + 1, word_size))).astype(np.float32),
        "char": (0.1 * rng.normal(size=(_TRIGRAMS, char_size))).astype(np.float32),
        "gates_w": scaled(d, 6 * h),
        "gates_b": np.zeros(6 * h, np.float32),
        "recur_f": scaled(h, 3 * h),
        "recur_b": scaled(h, 3 * h),
        "attend_w": scaled(2 * h, h),
        "attend_v": scaled(h),
        "out_w": scaled(2 * h),
        "out_b": np.zeros(1, np.float32),
    }
    n_toxic, n_clean = max(1.0, label.sum()), max(1.0, (1 - label).sum())
    counts = np.array([seen[w] for w in common], float).reshape(-1, 2)
    odds = np.log((counts[:, 1] + 0.5) / n_toxic) - np.log((counts[:, 0] + 0.5) / n_clean)
    p["word"][0] = 0
    p["word"][1:, 0] = np.clip(odds / 2, -2, 2)
    model = ToxicityModel(vocabulary, p)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    at, there, owner = _windows(sizes)
    distinct = {w: i + 1 for i, w in enumerate(seen)}
    flat = np.fromiter((distinct[w] for own in words for w in own), np.int64, sizes.sum())
    number = np.where(there, flat[np.minimum(at, max(0, len(flat) - 1))], 0) if len(flat) else at
    order = [b""] + list(distinct)
    begins = np.searchsorted(owner, np.arange(len(words)))
    first = np.array([0.0] + [p["word"][vocabulary.get(w, 0), 0] for w in distinct])
    telling, step = first[number].max(axis=1), 0
    for _ in range(passes if len(words) else 0):
        ranked = np.lexsort((-telling, owner))
        chosen = ranked[begins]
        random = rng.permutation(np.flatnonzero(label[owner] == 0))[: len(words)]
        chosen = np.unique(np.concatenate([chosen, random]))
        for part in np.array_split(rng.permutation(chosen), -(-len(chosen) // 256)):
            step += 1
            _learn(model, order, number[part], there[part], label[owner[part]], moments, step)
        inputs = np.vstack([np.zeros((1, d), np.float32), model._inputs(order[1:])])
        gates = inputs @ p["gates_w"] + p["gates_b"]
        for i in range(0, len(owner), _TOGETHER):
            part = slice(i, i + _TOGETHER)
            telling[part] = _forward(p, gates, number[part], there[part])[0]
    return model


def _learn(model, order, number, there, label, moments, step, rate=0.01) -> None:
    """One Adam step on a group of windows."""
    p, (own, rows) = model.params, np.unique(number, return_inverse=True)
    rows = rows.reshape(number.shape)
    real = own > 0
    words = [order[i] for i in own[real]]
    x = np.zeros((len(own), p["gates_w"].shape[0]), np.float32)
    x[real] = model._inputs(words)
    score, saved = _forward(p, x @ p["gates_w"] + p["gates_b"], rows, there)
    grads = _backward(p, rows, saved, ((score - label) / len(label)).astype(np.float32), len(own))
    d_gates = grads.pop("gates")
    grads |= {"gates_w": x.T @ d_gates, "gates_b": d_gates.sum(axis=0)}
    d_x, width = (d_gates @ p["gates_w"].T)[real], p["word"].shape[1]
    codes, begins = _trigrams(words)
    sizes = np.diff(np.append(begins, len(codes)))
    known = np.array([model.vocabulary.get(w, 0) for w in words], np.int64)
    grads["word"] = _summed(known, d_x[:, :width], len(p["word"]))
    spread = np.repeat(d_x[:, width:] / sizes[:, None], sizes, axis=0)
    grads["char"] = _summed(codes, spread, len(p["char"]))
    grads["word"][0] = 0
    for k, g in grads.items():
        mean, square = moments[k]
        mean += 0.1 * (g - mean)
        square += 0.001 * (g * g - square)
        size = np.sqrt(square / (1 - 0.999**step)) + 1e-8
        p[k] -= (rate / (1 - 0.9**step) * mean / size).astype(np.float32)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 4000
) -> DataFrame:
    """Texts to train on: ``per_class`` labelled ids of each class, picked by hash.

    Texts of more than ``max_chars`` characters are left out of the sample, so
    it holds at most ``2 * per_class * max_chars`` characters.  Rows without a
    label or text take no part.  Columns: text, toxic.
    """
    picked = None
    for toxic in (0, 1):
        own = labels.where(F.col("toxic") == toxic).select("doc_id", "toxic")
        own = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = own if picked is None else picked.unionAll(own)
    texts = docs.where(F.length("text") <= max_chars).select("doc_id", "text")
    joined = texts.join(F.broadcast(picked), "doc_id")
    return joined.orderBy("doc_id").select("text", "toxic")


def train(docs: DataFrame, labels: DataFrame, **sample) -> ToxicityModel:
    """A model fitted on the bounded sample of ``labelled_sample``."""
    rows = labelled_sample(docs, labels, **sample).collect()
    return fit([r.text.encode() for r in rows], [r.toxic for r in rows])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity score (0 to 1) of every document.

    Null and empty texts, and texts without words, score 0.  Repeated rows are
    scored each; other columns are not read.
    """

    def run(rows, texts):
        return {"doc_id": rows[0], "score": model.scores([plain_words(t) for t in texts])}

    return map_texts(docs, ["doc_id"], run, "doc_id bigint, score double", at_end=model.forget)


def non_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Whole rows pass through Python, so that none waits in memory for its score.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch.column(at).cast(pa.binary())):
                kept = model.scores([plain_words(t) for t in texts]) < threshold
                yield batch.slice(part.start, len(texts)).filter(pa.array(kept))
        model.forget()
        give_back_memory()

    return docs.mapInArrow(run, docs.schema)
