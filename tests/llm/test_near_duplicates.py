"""Near-duplicate classes against brute force, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from pricepanel.llm.components import connected_components
from pricepanel.llm.near_duplicates import dart_signatures, fingerprints, near_duplicate_classes


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def sample_texts():
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(90))
    texts = [None, "", " .,", "one", "One!", "one two", "word " * 30_000]
    for copies in (1, 1, 1, 2, 3, 40):
        original = [word() for _ in range(200)]
        texts.append(" ".join(original))
        for _ in range(copies):
            copy = list(original)
            for _ in range(rng.choice([0, 1, 2, 3])):
                copy[rng.randrange(200)] = word()
            texts.append(", ".join(copy).upper())
    return texts + [" ".join(word() for _ in range(rng.randrange(5, 80))) for _ in range(100)]


def brute_force(texts):
    sets = [shingles(text) for text in texts]
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and len(one & sets[j]) >= 0.8 * len(one | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_classes_match_brute_force(spark):
    texts = sample_texts()
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(8, texts[8], 1, "x"), (None, "a text without an id", 1, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, content int, node string").repartition(4)
    found = near_duplicate_classes(frame).collect()
    assert len(found) == len(rows)
    expected = brute_force(texts)
    for row in found:
        assert row.class_id == (None if row.doc_id is None else expected[row.doc_id])
        assert row.kept == (row.class_id == row.doc_id)


def test_similar_pairs_among_pages_of_one_template(spark):
    rng = random.Random(8)
    words = lambda count: [f"v{rng.randrange(10 ** 6)}" for _ in range(count)]
    template = words(267)
    # pages are 0.78 alike, and 0.82 where they share the first seven words of their own
    pages = [template + words(37) for _ in range(200)]
    pages += [page[:274] + words(30) for page in pages[:40]]
    texts = [" ".join(page) for page in pages]
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert {row.doc_id: row.class_id for row in found.collect()} == dict(enumerate(brute_force(texts)))


def test_copies_that_repeat_their_text(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(60):
        once = [f"v{rng.randrange(10 ** 6)}" for _ in range(100)]
        edited = list(once)
        edited[50] = "edited"
        texts += [" ".join(once), " ".join(edited + edited + edited)]
    signed = fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    bands = {row.doc_id: set(row.bands) for row in signed}
    assert all(bands[i] & bands[i + 1] for i in range(0, len(texts), 2))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    agreed = []
    for _ in range(40):
        shingle = rng.integers(0, 2 ** 63, 200).astype(np.uint64)
        weight = rng.uniform(0.5, 6, (2, 200))
        signatures = dart_signatures(np.repeat([0, 1], 200), np.tile(shingle, 2), weight.ravel(), 2, 256)
        agreed.append((signatures[0] == signatures[1]).mean() - weight.min(0).sum() / weight.max(0).sum())
    assert abs(np.mean(agreed)) < 0.02


@pytest.mark.parametrize("links, components", [
    ([(i, i + 1) for i in range(50)], {i: 0 for i in range(51)}),
    ([(9, i) for i in range(20, 60)] + [(3, 9), (70, 71), (71, 70), (80, 80)],
     {i: 3 for i in [3, 9, *range(20, 60)]} | {70: 70, 71: 70}),
    ([], {}),
])
def test_connected_components(spark, links, components):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == components and len(found) == len(components)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
