"""Vector classes against brute force, on vectors made up for the test."""

import numpy as np
import pytest

import pricepanel.llm.vector_duplicates as module
from pricepanel.llm.vector_duplicates import vector_classes

SCHEMA = "vec_id long, embedding array<double>, label int, id string, copies int"


def sample(seed, rows=700, size=16):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, size))
    vectors = centres[rng.integers(0, 40, rows)] + rng.normal(size=(rows, size)) * rng.choice([0.05, 0.3, 0.5], (rows, 1))
    vectors[:60] = vectors[0] * np.linspace(1, 3, 60)[:, None]
    vectors[60:90] = vectors[61]
    return [(i, vector.tolist(), int(i % 3 == 0), "x", 1) for i, vector in enumerate(vectors)]


def brute_force(rows):
    usable = [(i, np.array(v), label) for i, v, label, *_ in rows if i is not None and label is not None and v
              and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    size = max(len(v) for _, v, _ in usable)
    matrix = np.array([np.pad(v, (0, size - len(v))) for _, v, _ in usable])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([label for *_, label in usable])
    linked = (matrix @ matrix.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    near = np.array([i for i, *_ in usable])
    while True:
        new = np.minimum(near, np.where(linked, near, near.max()).min(1))
        if (new == near).all():
            return {i: (int(n), int(c)) for (i, *_), n, c in zip(usable, linked.sum(1), near, strict=True)}
        near = new


@pytest.mark.parametrize("block_rows", [2048, 100])
def test_links_and_components_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    rows = sample(1)
    rows += [(900, None, 1, "x", 1), (901, [], 1, "x", 1), (902, [0.0] * 16, 1, "x", 1), (903, [float("nan")] * 16, 1, "x", 1),
             (904, [None] + [1.0] * 15, 1, "x", 1), (905, rows[0][1], None, "x", 1), (906, [3.0, 4.0], 1, "x", 1),
             (907, [3.0, 4.1], 1, "x", 1), (908, [1e200] * 16, 1, "x", 1), (909, [1e-200] * 16, 1, "x", 1)]
    expected = brute_force([r for r in rows if r[0] < 908]) | {908: (1, 908), 909: (1, 908)}
    found = vector_classes(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows)
    for row in found:
        links, component = expected.get(row.vec_id, (0, row.vec_id))
        assert (row.n_links, row.component_id, row.kept) == (links, component, component == row.vec_id), row


def test_empty_table(spark):
    assert vector_classes(spark.createDataFrame([], SCHEMA)).count() == 0
