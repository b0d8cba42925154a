"""Finds stretches of text that repeat themselves, such as looping generated text.

A word of a stretch that repeats at least three times occurs at least three
times in it.  Words that are rarer in their segment so split it, and the parts
are counted again until nothing changes; most texts fall apart completely.  What
is left is scanned for lags: equal word sequences at a constant distance form a
run.  Sequences double in length from scan to scan, and each length finds the
periods up to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricepanel.llm.words import NOT_SPACE, find_words, mix, text_chunks

# A run has at least so many words and so many repetitions.
RUN_WORDS = 24
REPETITIONS = 3

STEP = np.uint64(0x9E3779B97F4A7C15)
SPACE = 32


def _ends(begins: np.ndarray, size: int) -> np.ndarray:
    return np.append(begins, size)[1:]


def surviving_segments(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that can belong to runs, in order, and the number of each one's segment."""
    place, segment = np.arange(len(hashes)), row.astype(np.int64)
    done = []
    while len(place):
        _, group, count = np.unique(mix(hashes[place] ^ (segment.astype(np.uint64) * STEP)), return_inverse=True, return_counts=True)
        common = count[group] >= REPETITIONS
        # segments are numbered by their first place, so numbers never meet again
        begins = np.flatnonzero(np.diff(segment, prepend=-1))
        stable = np.repeat(np.logical_and.reduceat(common, begins), _ends(begins, len(place)) - begins)
        done.append(place[stable])
        place, segment = place[common & ~stable], segment[common & ~stable]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (np.diff(place) > 1) | (np.diff(segment) != 0)
        begins = np.flatnonzero(new)
        length = _ends(begins, len(place)) - begins
        long = np.repeat(length >= RUN_WORDS, length)
        place, segment = place[long], np.repeat(place[begins], length)[long]
    place = np.sort(np.concatenate(done)) if done else place
    new = np.ones(len(place), dtype=bool)
    new[1:] = (np.diff(place) > 1) | (np.diff(row[place]) != 0)
    return place, np.cumsum(new) - 1


def find_runs(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by first word and then by period.

    A run has its smallest period and cannot be extended to either side.  Where
    a sequence at least as long as the period recurs within a run, it does so
    exactly one period later, which makes the distance to the next equal
    sequence the period itself.
    """
    place, segment = surviving_segments(hashes, row)
    found = [np.zeros((3, 0), np.int64)]
    begins = np.flatnonzero(np.diff(segment, prepend=-1))
    lengths = _ends(begins, len(place)) - begins
    left = np.repeat(_ends(begins, len(place)), lengths) - np.arange(len(place))
    longest = int(lengths.max(initial=0))

    sequence, span = hashes[place], 1
    candidates = np.arange(len(place))
    while len(candidates) and span * REPETITIONS < longest:
        doubled = np.zeros_like(sequence)
        doubled[:len(sequence) - span] = mix(sequence[:len(sequence) - span] * STEP + sequence[span:])
        sequence, span = doubled, 2 * span
        if span * REPETITIONS < RUN_WORDS:
            continue
        candidates = candidates[left[candidates] >= span]
        key = sequence[candidates] ^ mix(segment[candidates].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        here, there = order[:-1][same], order[1:][same]
        distance = np.zeros(len(candidates), np.int64)
        distance[here] = candidates[there] - candidates[here]
        shortest = 1 if span * REPETITIONS < 2 * RUN_WORDS else span // 2 + 1
        near = (distance >= shortest) & (distance <= span)
        at, period = candidates[near], distance[near]
        if len(at):
            new = np.ones(len(at), dtype=bool)
            new[1:] = (np.diff(at) != 1) | (np.diff(period) != 0)
            first = np.flatnonzero(new)
            length = _ends(first, len(at)) - first - 1 + span + period[first]
            enough = length >= np.maximum(RUN_WORDS, REPETITIONS * period[first])
            found.append(np.stack([place[at[first]], length, period[first]])[:, enough])
        # longer sequences recur only where shorter ones do
        recurs = np.zeros(len(candidates), dtype=bool)
        recurs[here] = recurs[there] = True
        candidates = candidates[recurs]
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(data: np.ndarray, offsets: np.ndarray, words, kept: np.ndarray) -> pa.Array:
    """Text of every row's kept words, with one space between them."""
    start, end, row = words.start[kept], words.end[kept], words.row[kept]
    change = np.zeros(len(data) + 2, dtype=np.int8)
    change[start] += 1
    # the byte behind a word becomes the space, but for the row's last word
    last = np.ones(len(row), dtype=bool)
    last[:-1] = row[1:] != row[:-1]
    text = np.append(data, np.uint8(SPACE))
    text[end[~last]] = SPACE
    np.subtract.at(change, end + ~last, 1)
    taken = np.cumsum(change[:len(text)], dtype=np.int8).astype(bool)
    size = np.concatenate([[0], np.cumsum(np.bincount(row, end - start + ~last, len(offsets) - 1))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(size), pa.py_buffer(text[taken]))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Runs of every document's whole text and the text with one period of each.

    Returns ``doc_id``, ``runs``, an array of ``(start, length, period)`` counted
    in words from 0 and sorted by start and period, and ``collapsed``, the words
    outside runs and each run's first period, joined by single spaces.  Words are
    what white space separates, and case matters.  A run has 24 words or more,
    repeats its smallest period at least three times and is as long as it can be.
    A NULL, empty or blank text has no runs and an empty collapsed text.
    Repeated rows come back each time.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            words = find_words(data, offsets, NOT_SPACE, lower=False)
            start, length, period = find_runs(words.hashes(), words.row)
            covered = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(covered, start + period, 1)
            np.subtract.at(covered, start + length, 1)
            before = np.concatenate([[0], np.cumsum(words.counts())])
            row = words.row[start]
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(start - before[row]), pa.array(length), pa.array(period)],
                                              names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends), runs),
                 _joined(data, offsets, words, np.cumsum(covered[:-1]) == 0)], names=["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
