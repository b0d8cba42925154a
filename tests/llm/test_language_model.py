"""Language model scores on texts made up for the test."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import pricepanel.llm.language_model as module
from pricepanel.llm.language_model import CLASSES, FEATURES, Model, score_documents


def sample_texts():
    """Texts in two made-up languages, whose words are told apart by the words around them."""
    rng = random.Random(8)
    words = [[f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{i}{end}" for i in range(60) for end in ends]
             for ends in (("en", "or"), ("us", "ix"))]
    texts = [" ".join(rng.choice(words[i % 2]) for _ in range(rng.randrange(30, 200))) for i in range(500)]
    return [None, "", " \n ", "One one\tONE\x1cone é", "only unknown words here", "x " * 40_000, *texts]


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


@pytest.mark.parametrize("share", [1 << 20, 50])
def test_scores(spark, monkeypatch, share):
    monkeypatch.setattr(module, "FREQUENT_SHARE", share)
    texts = sample_texts()
    rows = [(i, text, 0, "x") for i, text in enumerate(texts)] + [(9, texts[9], 0, "x"), (None, "no id", 0, "x")]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string, n int, rare string").repartition(3)).collect()
    assert len(found) == len(rows)
    held_out = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2
    counts = Counter(token for i, text, *_ in rows if not held_out(i) for token in tokens(text))
    total = sum(counts.values())
    gain = 0
    for row in found:
        own = tokens("no id" if row.doc_id is None else texts[row.doc_id])
        assert row.held_out == held_out(row.doc_id) and row.train_tokens == total
        assert row.n_tokens == len(own) and row.n_known == sum(counts[token] > 0 for token in own)
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score < 0
        gain += (row.score - row.base_score) / row.n_tokens if row.held_out else 0
    assert gain / sum(row.held_out for row in found) > 0.15


def test_probabilities_sum_to_one():
    """Over all classes and their branches, after any context of the class."""
    rng = np.random.default_rng(0)
    model = Model.untrained(rng.integers(0, 1000, (CLASSES, CLASSES)), 64)
    model.weights[:] = rng.normal(size=model.weights.shape)
    leaf = np.arange(CLASSES * CLASSES)
    features = np.repeat(rng.integers(0, 64, (FEATURES, 1)), len(leaf), 1)
    assert np.exp(model.log_probabilities(features, leaf // CLASSES, leaf % CLASSES)).sum() == pytest.approx(1, abs=1e-5)


def test_words_of_a_class_follow_their_context(spark):
    """Made-up words with one ending, so of one class, each always followed by the same other word."""
    words = [f"w{i}en" for i in range(40)]
    rng = random.Random(3)
    texts = []
    for _ in range(600):
        at, text = rng.randrange(40), []
        for _ in range(60):
            text.append(words[at])
            at = (at * 7 + 3) % 40 if rng.random() < 0.9 else rng.randrange(40)
        texts.append(" ".join(text))
    rows = score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)).collect()
    gains = [(r.score - r.base_score) / r.n_tokens for r in rows if r.held_out]
    assert min(gains) > 0.4


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
