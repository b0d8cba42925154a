"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight of its own and a short factor vector; the product of two
vectors is what the pair adds when both terms occur, such as an insult together
with the name of a group.  Labels are learnt from a bounded sample of rows;
every document is scored whole.

Terms that matter by themselves are found by how far they depend on the label.
A word that is harmless alone but not beside another one would never be among
them, so the errors of a first machine are compared with all pairs of frequent
terms, and terms of telling pairs join in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.words import Words, find_words, text_chunks

# Labelled rows the model is fitted on, at most.
TRAINING_ROWS = 30_000
# Term hashes share this many buckets.
BUCKETS = 1 << 20
# Word beginnings, in bytes, that are terms beside the whole words.
PREFIXES = (5, 6, 7, 8)
# Terms used: in at least so many sampled texts, and this far (chi-squared) from independence of the label.
MIN_TEXTS = 3
MIN_CHI_SQUARED = 15.0
MAX_TERMS = 4_000
# Terms whose pairs are looked at, and how far a pair's errors must be from chance (squared deviations); there are millions.
PAIR_TERMS = 3_000
MIN_PAIR_DEVIATION = 40.0

# Texts whose terms are worked on at once while fitting, which bounds the memory beside the terms themselves.
BLOCK_TEXTS = 2_000

FACTORS = 4
STEPS = 200
RATE = 0.05
SHRINKAGE = 2e-4
THRESHOLD = 0.3


@dataclass
class FactorizationMachine:
    """Bias, weights and factors of the used term buckets; ``place`` finds a bucket's row."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """Probability per row from its distinct used terms."""
        return 1 / (1 + np.exp(-_margins(self.bias, self.weights, self.factors, row, term, rows)[0]))


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    if values.ndim == 1:
        return np.bincount(index, values, size)
    return np.stack([np.bincount(index, column, size) for column in values.T], axis=1)


def _margins(bias: float, weights: np.ndarray, factors: np.ndarray, row: np.ndarray, term: np.ndarray,
             rows: int) -> tuple[np.ndarray, np.ndarray]:
    sums = _sum_by(row, factors[term], rows)
    own = np.bincount(row, (factors ** 2).sum(1)[term], rows)
    return np.clip(bias + np.bincount(row, weights[term], rows) + ((sums ** 2).sum(1) - own) / 2, -30, 30), sums


def _blocks(row: np.ndarray, term: np.ndarray, rows: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The texts block by block: which they are, and row within the block and term of each entry; ``row`` is sorted."""
    for at in range(0, rows, BLOCK_TEXTS):
        low, high = np.searchsorted(row, [at, at + BLOCK_TEXTS])
        yield slice(at, min(at + BLOCK_TEXTS, rows)), row[low:high] - at, term[low:high]


def fit_machine(buckets: np.ndarray, row: np.ndarray, term: np.ndarray, label: np.ndarray, factors: int = FACTORS,
                steps: int = STEPS, start: np.ndarray | None = None) -> FactorizationMachine:
    """Logistic loss with shrinkage, minimised by Adam over all sampled rows at each step.

    ``row`` is sorted; ``start`` holds factors to begin with, as many as asked for.
    """
    size, rows = len(buckets), len(label)
    rate = (label.sum() + 0.5) / (rows + 1)
    parameters = np.zeros((size, factors + 1))
    parameters[:, 1:] = np.random.default_rng(7).normal(0, 0.05, (size, factors))
    if start is not None:
        parameters[:, 1:] += start
    bias = np.array([np.log(rate / (1 - rate))])
    state = [(value, np.zeros_like(value), np.zeros_like(value)) for value in (parameters, bias)]
    for step in range(1, steps + 1 if rows else 1):
        slope, total = np.zeros_like(parameters), np.zeros(1)
        for texts, place, used in _blocks(row, term, rows):
            margins, sums = _margins(bias[0], parameters[:, 0], parameters[:, 1:], place, used, len(label[texts]))
            error = (1 / (1 + np.exp(-margins)) - label[texts]) / rows
            slope[:, 0] += np.bincount(used, error[place], size)
            slope[:, 1:] += _sum_by(used, error[place][:, None] * (sums[place] - parameters[used, 1:]), size)
            total += error.sum()
        slope += SHRINKAGE / rows ** 0.5 * parameters
        for (value, mean, square), gradient in zip(state, (slope, total), strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient ** 2 - square)
            value -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    return FactorizationMachine(buckets, float(bias[0]), parameters[:, 0].copy(), parameters[:, 1:].copy())


def telling_pairs(row: np.ndarray, term: np.ndarray, error: np.ndarray, size: int) -> np.ndarray:
    """Matrix of how much the log odds are off where two terms occur together; 0 for pairs that may be off by chance."""
    sums, squares = np.zeros((size, size), np.float32), np.zeros((size, size), np.float32)
    for at in range(0, len(error), 1000):
        low, high = np.searchsorted(row, [at, at + 1000])
        part = error[at:at + 1000].astype(np.float32)[:, None]
        texts = np.zeros((len(part), size), np.float32)
        texts[row[low:high] - at, term[low:high]] = 1
        sums += texts.T @ (texts * part)
        squares += texts.T @ (texts * part ** 2)
    np.fill_diagonal(sums, 0)
    np.maximum(squares, 1, out=squares)
    chance = sums ** 2 < MIN_PAIR_DEVIATION * squares
    sums /= squares
    sums[chance] = 0
    return sums


def fit_with_pairs(buckets: np.ndarray, alone: np.ndarray, paired: np.ndarray, row: np.ndarray, term: np.ndarray,
                   label: np.ndarray) -> FactorizationMachine:
    """Fits the terms that matter ``alone`` roughly first, then fully with those of pairs that explain what is left.

    ``alone`` and ``paired`` mark which buckets may be used for either.  The
    leading eigenvectors of the pairs' matrix are the factors to begin with.
    """
    def only(used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.where(used, np.cumsum(used) - 1, -1)[term]
        return row[place >= 0], place[place >= 0]

    machine = fit_machine(buckets[alone], *only(alone), label, steps=STEPS // 4)
    error = label - np.concatenate([machine.scores(place, used, len(label[texts]))
                                    for texts, place, used in _blocks(*only(alone), len(label))])
    pairs = telling_pairs(*only(paired), error, int(paired.sum()))
    joined = np.flatnonzero(pairs.any(1))
    if not len(joined):
        return fit_machine(buckets[alone], *only(alone), label)
    values, vectors = np.linalg.eigh(pairs[np.ix_(joined, joined)].astype(float))
    best = np.argsort(-values)[:FACTORS]
    found = np.flatnonzero(paired)[joined]
    start = np.zeros((len(buckets), FACTORS))
    start[found, :len(best)] = vectors[:, best] * np.sqrt(np.clip(values[best], 0, 4))
    used = alone.copy()
    used[found] = True
    return fit_machine(buckets[used], *only(used), label, start=start[used])


def text_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every occurrence of a term."""
    found = [(words.row, words.hashes())]
    for length in PREFIXES:
        long = words.end - words.start > length
        start = words.start[long]
        found.append((words.row[long], words.hashes(start, start + length) + np.uint64(length)))
    return (np.concatenate([row for row, _ in found]),
            (np.concatenate([hashes for _, hashes in found]) & np.uint64(BUCKETS - 1)).astype(np.int64))


def _distinct(row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct terms, sorted by row."""
    both = np.unique(row * BUCKETS + term)
    return both // BUCKETS, both % BUCKETS


def _held_out() -> F.Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def train_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fits the machine on at most ``training_rows`` labelled documents, none of them held out.

    Rows without a label or a document take no part.  Without any labelled row
    the machine gives every text the same score.
    """
    sample = (labels.where("toxic is not null and doc_id is not null").where(~_held_out())
              .select("doc_id", F.col("toxic").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(training_rows))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            row, bucket = _distinct(*text_terms(find_words(data, offsets)))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32)))],
                names=["label", "terms"])

    # the sample is bounded, and so is what is sent to every task to pick its texts
    texts = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
             .mapInArrow(terms, "label double, terms array<int>").persist())
    rows, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not toxic or toxic == rows:
        texts.unpersist()
        return fit_machine(np.zeros(0, np.int64), np.zeros(0, int), np.zeros(0, int), np.full(rows, float(bool(toxic))))
    n, t = F.col("n"), F.col("t")
    expected = n * toxic / rows
    counted = (texts.select("label", F.explode("terms").alias("term")).groupBy("term")
               .agg(F.count("*").alias("n"), F.sum("label").alias("t")).where(n >= MIN_TEXTS)
               .withColumn("chi", F.pow(t - expected, 2) * rows / (expected * (1 - toxic / rows) * (rows - n + 1))).persist())
    alone = [r["term"] for r in counted.where(F.col("chi") >= MIN_CHI_SQUARED).orderBy(F.desc("chi"), "term").limit(MAX_TERMS).collect()]
    paired = alone[:PAIR_TERMS // 2]
    paired += [r["term"] for r in counted.where(~F.col("term").isin(paired)).orderBy(F.desc("n"), "term")
               .limit(PAIR_TERMS - len(paired)).collect()]
    counted.unpersist()
    buckets = np.array(sorted({*alone, *paired}), dtype=np.int64)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places(buckets)
        for batch in batches:
            lists = batch.column(1)
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            term = place[lists.flatten().to_numpy()]
            row, term = row[term >= 0], term[term >= 0]
            ends = np.searchsorted(row, np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(term.astype(np.int32)))],
                names=["label", "terms"])

    fitted_on = texts.mapInArrow(used, "label double, terms array<int>").toArrow()
    texts.unpersist()
    lists = fitted_on.column("terms").combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return fit_with_pairs(buckets, np.isin(buckets, alone), np.isin(buckets, paired), row, lists.flatten().to_numpy(),
                          fitted_on.column("label").to_numpy())


def places(buckets: np.ndarray) -> np.ndarray:
    """Place of every possible bucket among the used ones, or -1."""
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[buckets] = np.arange(len(buckets))
    return place


def _scored_chunks(batches: Iterator[pa.RecordBatch],
                   machine: FactorizationMachine) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    place = places(machine.buckets)
    for batch, data, offsets in text_chunks(batches):
        row, bucket = text_terms(find_words(data, offsets))
        term = place[bucket]
        used = term >= 0
        yield batch, machine.scores(*_distinct(row[used], term[used]), batch.num_rows)


def score_texts(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher means more likely toxic) of every row, from its whole text.

    A NULL or empty text, or one without any used term, gets the score that the
    labelled texts' overall rate suggests.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored_chunks(batches, machine):
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(scores)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    machine = train_toxicity(documents, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored_chunks(batches, machine):
            yield batch.filter(pa.array(scores < threshold))

    return documents.mapInArrow(keep, documents.schema)


def score_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of 0.3 or more).

    ``held_out`` marks the documents whose labels are never learnt from.
    Repeated rows are scored each time.
    """
    machine = train_toxicity(documents, labels, training_rows)
    return (score_texts(documents, machine)
            .select("doc_id", _held_out().alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
