"""The metric join against a comparison of all pairs."""

import numpy as np
import pytest

from changetide.llm import embeddings


@pytest.mark.parametrize("size", [7, 8192])
def test_groups_equal_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(embeddings, "CELL", size)
    monkeypatch.setattr(embeddings, "BLOCK", size)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 6))
    x = base[rng.integers(0, 12, 60)] + 0.12 * rng.normal(size=(60, 6))
    x[1], x[2] = x[0], 3 * x[0]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    reach = np.linalg.matrix_power(near.astype(float), 60) > 0
    expected = [(i, int(near[i].sum()) - 1, int(reach[i].argmax()), i == reach[i].argmax()) for i in range(60)]
    rows = [(i, [float(v) for v in x[i]]) for i in range(60)]
    odd = [None, [0.0] * 6, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, []]
    rows += [(100 + i, v) for i, v in enumerate(odd)] + [(200, [1.0]), (201, [5.0])]
    expected += [(100 + i, 0, 100 + i, True) for i in range(6)] + [(200, 1, 200, True), (201, 1, 200, False)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, node int")
    assert sorted(map(tuple, embeddings.near_copies(table).collect())) == expected
    assert embeddings.near_copies(table.limit(0)).count() == 0


def test_nearly_equal_pivots_lose_no_links():
    rng = np.random.default_rng(6)
    units = rng.normal(size=(400, 16)).astype(np.float32).astype(float)
    units[1] = np.nextafter(units[0].astype(np.float32), np.float32(9)).astype(float)  # one step apart
    units[2:200] = units[0] + 0.05 * rng.normal(size=(198, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    home, copied = embeddings.cells(units, units[:2], np.sqrt(2 - 2 * 0.95))
    near = units @ units.T >= 0.95
    assert len(set(home)) == 2 and all(copied[near[i], home[i]].all() for i in range(len(units)))
