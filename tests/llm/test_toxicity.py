"""Toxicity model on texts made up for the test."""

import random
import tracemalloc
import zlib

import numpy as np

from pricepanel.llm.toxicity import fit_machine, score_toxicity


def sample(rows=1200):
    """Toxic are texts that insult a group; naming a group or insulting a thing is not."""
    rng = random.Random(2)
    texts, labels = [], []
    for _ in range(rows):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 60))]
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["Badword"] * insult + ["groupname"] * group
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(int(insult and group))
    return texts, labels


def test_held_out_accuracy_and_odd_rows(spark):
    texts, toxic = sample()
    documents = [(i, text, "x", 0.0) for i, text in enumerate(texts)]
    documents += [(5000, None, "x", 0.0), (5001, "", None, 0.0), (5002, "w1 " * 50_000, "x", 0.0), documents[3]]
    labels = list(enumerate(toxic)) + [(5000, 1), (5001, None), (None, 1), (9999, 1)]
    found = score_toxicity(
        spark.createDataFrame(documents, "doc_id long, text string, toxic string, score double"),
        spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(documents)
    right = total = 0
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
        if row.held_out and row.doc_id < 5000:
            total += 1
            right += row.predicted == toxic[row.doc_id]
    assert right / total > 0.97


def test_pairs_count_beyond_single_terms():
    terms = [[], [0], [1], [0, 1]] * 50
    row = np.repeat(np.arange(200), [len(t) for t in terms])
    term = np.array([t for one in terms for t in one])
    label = np.array([0.0, 1.0, 1.0, 0.0] * 50)
    machine = fit_machine(np.arange(2), row, term, label, steps=1500)
    scores = machine.scores(row, term, 200)
    assert ((scores > 0.5) == (label > 0.5)).all()


def test_fitting_takes_little_memory_beside_its_terms():
    rng = np.random.default_rng(3)
    row, label = np.repeat(np.arange(20_000), 50), (rng.random(20_000) < 0.3).astype(float)
    term = rng.integers(0, 500, len(row))
    tracemalloc.start()
    machine = fit_machine(np.arange(500), row, term, label, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < row.nbytes + term.nbytes and np.isfinite(machine.weights).all()


def test_label_that_depends_on_a_pair_alone(spark):
    """Made-up texts that are toxic if exactly one of two words occurs: neither word tells anything by itself."""
    rng = random.Random(5)
    rows = []
    for i in range(2000):
        one, other = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 60))] + ["alpha"] * one + ["beta"] * other
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(one != other)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic")).where("held_out").collect()
    assert sum((row.score > 0.5) == bool(rows[row.doc_id][2]) for row in found) / len(found) > 0.95


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = score_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len({row.score for row in found}) == 1
    assert score_toxicity(documents.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).count() == 0
