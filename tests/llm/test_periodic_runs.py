"""Runs of words compared with a scan over every lag of small texts."""

import random

import numpy as np

from pricepanel.llm.periodic_runs import collapse_runs, find_runs


def every_run(words):
    """All runs by their definition, lag by lag."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                # a stretch with a smaller period has been found at that one
                smaller = any(period % p == 0 and s <= start and start + length <= s + n for s, n, p in found)
                if length >= max(24, 3 * period) and not smaller:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def periodic_words(rng):
    words = []
    while len(words) < rng.choice([5, 60, 300]):
        letters = rng.choice(["a", "ab", "abc", "abcdefghijklmnop"])
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 40))]
        words += (part * rng.randrange(1, 9))[:rng.randrange(1, 200)]
        if rng.random() < 0.3:
            words.append(f"new{len(words)}")
    return words


def test_runs_of_random_texts(spark):
    rng = random.Random(8)
    texts = {i: periodic_words(rng) for i in range(400)}
    space = lambda: rng.choice([" ", "\n", " \t", "\x0b", "\r\n", "  "])
    rows = [(i, space() * (i % 2) + "".join(word + space() for word in words) + "é" * (i % 3 == 0)) for i, words in texts.items()]
    for i in range(0, 400, 3):
        texts[i] = [*texts[i], "é"]
    rows += [(900, None), (901, ""), (902, " \n "), (None, "word " * 30), (903, "Word word " * 11), (904, "Word word " * 12), rows[5]]
    texts |= {900: [], 901: [], 902: [], None: ["word"] * 30, 903: ["Word", "word"] * 11, 904: ["Word", "word"] * 12}
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = every_run(texts[row.doc_id])
        assert [tuple(run) for run in row.runs] == expected
        assert row.collapsed == collapsed(texts[row.doc_id], expected)
    assert sum(bool(row.runs) for row in found) > 200
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string, runs int")).count() == 0


def test_very_long_text():
    """Half a million words from a small vocabulary, with one long period planted in the middle."""
    rng = np.random.default_rng(3)
    words = rng.integers(1, 300, 500_000).astype(np.uint64)
    words[100_000:400_000] = np.tile(rng.integers(1, 300, 90_000), 4)[:300_000]
    start, length, period = find_runs(words, np.zeros(len(words), np.int64))
    assert period.tolist() == [90_000] and abs(start[0] - 100_000) < 5 and abs(length[0] - 300_000) < 5


def test_texts_without_any_repeated_word():
    for size in (0, 1, 100):
        assert [len(part) for part in find_runs(np.arange(size, dtype=np.uint64), np.arange(size) // 40)] == [0, 0, 0]
