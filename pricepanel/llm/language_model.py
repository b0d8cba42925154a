"""Scores texts with a hashed maximum-entropy language model.

The probability of a token is a product of three parts: that of its class and
that of its branch of the class, both given hashed features of the tokens before
it, and its share in the branch.  Classes and branches are softmaxes that start
from plain frequencies; every task updates their weights by gradient steps over
its own texts, and the tasks' weights are then averaged by how often each saw a
feature.  The shares come from token counts over all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.words import NOT_SPACE, find_words, mix, text_chunks
from pricepanel.session import checkpoint_dir, new_run_folder

# Class 0 is the end of a text; words fall into the others by their last letters, and into branches by their hash.
CLASSES = 32
LEAVES = CLASSES * CLASSES
# Contexts of a class: the word before, the endings of the two before, and the two before those.
# Contexts of a branch, each together with the class: the word before, and the one before that.
CLASS_FEATURES, FEATURES = 3, 5
# Each feature has this many buckets times the cube root of the training tokens, and no fewer than the least.
BUCKETS_BY_TOKENS = 16
LEAST_BUCKETS = 1 << 13
BATCH_TOKENS = 16_384
RATE = 0.5
# Least probability that is told from 0.
TINY = 1e-30
# Tokens that make up at least one in so many of all tokens are sent to every task: there can be no more than that.
FREQUENT_SHARE = 1 << 20
# Distinct tokens a task counts before it passes them on.
COUNTED_TOKENS = 2_000_000
# Weights are averaged in blocks, first within this many groups of tasks.
BLOCK_ROWS = 1024
TASK_GROUPS = 32

STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Tokens:
    """Tokens of a text chunk, each text closed by an end token.

    The five lowest bits of a token's number are its class, the next five its branch.
    """

    row: np.ndarray
    number: np.ndarray
    ending: np.ndarray
    rows: int

    def features(self, buckets: int) -> np.ndarray:
        """Bucket of each context feature (first axis) of every token."""
        size = len(self.row)
        position = np.arange(size) - np.flatnonzero(np.diff(self.row, prepend=-1))[self.row]

        def back(values: np.ndarray, steps: int) -> np.ndarray:
            shifted = np.full(size, 0xFFFF, np.uint64)
            shifted[steps:] = values[:size - steps]
            shifted[position < steps] = 0xFFFF
            return shifted

        word, skipped = back(self.number, 1), back(self.number, 2)
        endings = [back(self.ending, steps) for steps in (1, 2, 3)]
        own = (self.number & np.uint64(CLASSES - 1)) * STEP
        contexts = (word, endings[0] * STEP + endings[1], endings[1] * STEP + endings[2], word + own, skipped + own)
        kind = np.uint16 if buckets <= 1 << 16 else np.uint32
        return np.stack([(mix(context + np.uint64(at)) & np.uint64(buckets - 1)).astype(kind) for at, context in enumerate(contexts)])

    def classes(self) -> np.ndarray:
        return (self.number & np.uint64(CLASSES - 1)).astype(np.int64)

    def branches(self) -> np.ndarray:
        return (self.number // np.uint64(CLASSES) & np.uint64(CLASSES - 1)).astype(np.int64)


def find_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Number and ending of every token."""
    words = find_words(data, offsets, NOT_SPACE)
    place = np.arange(len(words.start)) + words.row
    size = len(place) + words.rows
    number, ending = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
    last = words.hashes(np.maximum(words.end - 2, words.start), words.end) & np.uint64(0xFF)
    ending[place] = last + np.uint64(1)
    number[place] = (words.hashes() & ~np.uint64(CLASSES - 1)) | (last % np.uint64(CLASSES - 1) + np.uint64(1))
    return Tokens(np.repeat(np.arange(words.rows), words.counts() + 1), number, ending, words.rows)


@dataclass
class Model:
    """Weights by feature, bucket and choice, on top of the logarithms of plain frequencies."""

    weights: np.ndarray
    class_logs: np.ndarray
    branch_logs: np.ndarray

    @classmethod
    def untrained(cls, leaf_tokens: np.ndarray, buckets: int) -> Model:
        """``leaf_tokens`` holds the number of training tokens by class and branch."""
        counts = leaf_tokens + 1.0
        return cls(np.zeros((FEATURES, buckets, CLASSES), np.float32), np.log(counts.sum(1)).astype(np.float32),
                   np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))

    def choices(self, features: np.ndarray, classes: np.ndarray, branches: np.ndarray) -> list[tuple]:
        """The two softmaxes of each token: feature numbers, weightless logarithms, and what was chosen."""
        return [(range(CLASS_FEATURES), np.broadcast_to(self.class_logs, (len(classes), CLASSES)), classes),
                (range(CLASS_FEATURES, FEATURES), self.branch_logs[classes], branches)]

    def odds(self, kinds: range, logs: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unnormalised probability of every choice, and their sums."""
        total = logs + self.weights[kinds[0]][features[kinds[0]]]
        for kind in kinds[1:]:
            total += self.weights[kind][features[kind]]
        total -= total.max(1, keepdims=True)
        np.exp(total, out=total)
        return total, total.sum(1)

    def log_probabilities(self, features: np.ndarray, classes: np.ndarray, branches: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each token's class and branch after its context."""
        result = np.zeros(len(classes))
        for kinds, logs, chosen in self.choices(features, classes, branches):
            odds, sums = self.odds(kinds, logs, features)
            result += np.log(np.maximum(odds[np.arange(len(chosen)), chosen], TINY) / sums)
        return result

    def learn(self, squares: np.ndarray, features: np.ndarray, classes: np.ndarray, branches: np.ndarray) -> None:
        """One AdaGrad update of the weights."""
        for kinds, logs, chosen in self.choices(features, classes, branches):
            error, sums = self.odds(kinds, logs, features)
            error /= sums[:, None]
            error[np.arange(len(chosen)), chosen] -= 1
            for kind in kinds:
                order = np.argsort(features[kind], kind="stable")
                ordered = features[kind][order]
                starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                slope, used = np.add.reduceat(error[order], starts), ordered[starts]
                squares[kind][used] += slope ** 2
                self.weights[kind][used] -= RATE * slope / np.sqrt(squares[kind][used] + 1)


def train_model(documents: DataFrame, leaf_tokens: np.ndarray) -> Model:
    """The model learnt from all the given texts, each read once."""
    wanted = BUCKETS_BY_TOKENS * float(leaf_tokens.sum()) ** (1 / 3)
    buckets = max(LEAST_BUCKETS, 1 << round(np.log2(max(wanted, 1))))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model.untrained(leaf_tokens, buckets)
        squares, seen = np.zeros_like(model.weights), np.zeros((FEATURES, buckets), np.float32)
        for _, data, offsets in text_chunks(batches):
            tokens = find_tokens(data, offsets)
            features, classes, branches = tokens.features(buckets), tokens.classes(), tokens.branches()
            for kind in range(FEATURES):
                seen[kind] += np.bincount(features[kind], minlength=buckets)
            for at in range(0, len(classes), BATCH_TOKENS):
                part = slice(at, at + BATCH_TOKENS)
                model.learn(squares, features[:, part], classes[part], branches[part])
        if seen.any():
            weights, seen = model.weights.reshape(-1, CLASSES), seen.reshape(-1, 1)
            for block, at in enumerate(range(0, len(weights), BLOCK_ROWS)):
                part = slice(at, at + BLOCK_ROWS)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], pa.int32()),
                    "tasks": pa.array([TaskContext.get().partitionId() % TASK_GROUPS], pa.int32()),
                    "sums": [np.column_stack([weights[part] * seen[part], seen[part]]).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(2):
                values = np.frombuffer(block.as_buffer(), np.float32)
                total = values.copy() if total is None else total + values
        yield pa.RecordBatch.from_arrays([batch.column(0)[:1], batch.column(1)[:1], pa.array([total.tobytes()])],
                                         names=["block", "tasks", "sums"])

    schema = "block int, tasks int, sums binary"
    parts = documents.select("text").mapInArrow(learn, schema)
    summed = parts.groupBy("block", "tasks").applyInArrow(add, schema).groupBy("block").applyInArrow(add, schema)
    model = Model.untrained(leaf_tokens, buckets)
    weights = model.weights.reshape(-1, CLASSES)
    for row in summed.toLocalIterator():
        sums = np.frombuffer(row["sums"], np.float32).reshape(-1, CLASSES + 1)
        weights[row["block"] * BLOCK_ROWS:][:len(sums)] = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    return model


def count_tokens(documents: DataFrame) -> DataFrame:
    """``token`` (hash) and ``n``, its occurrences in all the given texts with their end tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            tokens, counts = (np.concatenate(parts) for parts in zip(*held, strict=True))
            distinct, place = np.unique(tokens, return_inverse=True)
            return distinct, np.bincount(place, counts).astype(np.int64)

        for _, data, offsets in text_chunks(batches):
            held.append(np.unique(find_tokens(data, offsets).number, return_counts=True))
            size += len(held[-1][0])
            if size > 2 * COUNTED_TOKENS:
                held = [merged()]
                size = len(held[0][0])
                if size > COUNTED_TOKENS:
                    yield pa.RecordBatch.from_pydict({"token": held[0][0].view(np.int64), "n": held[0][1]})
                    held, size = [], 0
        if held:
            tokens, counts = merged()
            yield pa.RecordBatch.from_pydict({"token": tokens.view(np.int64), "n": counts})

    return (documents.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under the model and under plain token frequencies.

    Learns from the documents whose crc32 of the id, modulo 7, is not 2.
    Returns ``doc_id``, ``held_out``, ``n_tokens`` (with the end token),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (add-one smoothed token frequencies) and ``score``.  A NULL
    or empty text is its end token alone.  Repeated rows are scored, and learnt
    from, each time.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    training = documents.where(~held_out)
    folder = new_run_folder(spark, "token-counts")
    count_tokens(training).write.parquet(folder)
    counts = spark.read.schema("token long, n long").parquet(folder)
    leaf_tokens, leaf_words = np.zeros(LEAVES, np.int64), np.zeros(LEAVES, np.int64)
    for leaf, n, words in counts.groupBy(F.col("token").bitwiseAND(LEAVES - 1)).agg(F.sum("n"), F.count("*")).collect():
        leaf_tokens[leaf], leaf_words[leaf] = n, words
    train_tokens, distinct = int(leaf_tokens.sum()), int(leaf_words.sum())
    shares = np.log10(leaf_tokens + leaf_words + 1)
    is_frequent = F.col("n") * FREQUENT_SHARE >= train_tokens
    frequent = counts.where(is_frequent).orderBy("token").toArrow()
    known, logs = frequent["token"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1.0)
    shared = spark.sparkContext.broadcast((known, logs, train_model(training, leaf_tokens.reshape(CLASSES, CLASSES).T)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, model = shared.value
        part, done = TaskContext.get().partitionId() << 40, 0
        for batch, data, offsets in text_chunks(batches):
            tokens = find_tokens(data, offsets)
            features, classes, branches = tokens.features(model.weights.shape[1]), tokens.classes(), tokens.branches()
            context = np.concatenate([model.log_probabilities(features[:, at:at + BATCH_TOKENS], classes[at:at + BATCH_TOKENS],
                                                              branches[at:at + BATCH_TOKENS])
                                      for at in range(0, len(classes), BATCH_TOKENS)]) / np.log(10)
            number = tokens.number.view(np.int64)
            place = np.minimum(np.searchsorted(known, number), max(0, len(known) - 1))
            found = known[place] == number if len(known) else np.zeros(len(number), bool)
            rare = number[~found]
            ends = np.searchsorted(tokens.row[~found], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "row_id": part + done + np.arange(batch.num_rows), "doc_id": batch.column(0).cast(pa.int64()),
                "n_tokens": np.bincount(tokens.row, minlength=batch.num_rows),
                "n_known": np.bincount(tokens.row[found], minlength=batch.num_rows),
                "counted": np.bincount(tokens.row[found], logs[place[found]], batch.num_rows).astype(np.float64),
                "context": np.bincount(tokens.row, context - shares[classes + CLASSES * branches], batch.num_rows),
                "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(rare))})
            done += batch.num_rows

    partly = new_run_folder(spark, "partly-scored")
    (documents.select("doc_id", "text").mapInArrow(
        score, "row_id long, doc_id long, n_tokens long, n_known long, counted double, context double, rare array<long>")
     .write.parquet(partly))
    texts = spark.read.schema("row_id long, doc_id long, n_tokens long, n_known long, counted double, context double,"
                              " rare array<long>").parquet(partly)
    rest = (texts.select("row_id", F.explode("rare").alias("token")).join(counts.where(~is_frequent), "token")
            .groupBy("row_id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs")))
    logs_of_counts = F.col("counted") + F.coalesce("logs", F.lit(0.0))
    return (texts.drop("rare").join(rest, "row_id", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs_of_counts - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + distinct + 1)))).alias("base_score"),
        (logs_of_counts + F.col("context")).alias("score")))
