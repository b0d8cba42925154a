"""Packs tokenised documents into fixed windows with best-fit decreasing.

Only the lengths decide where a piece goes, so the plan is made from the number
of pieces of each length: at most one count per length up to the window, however
many documents there are.  The plan says for the n-th piece of a length which
window and offset it gets, and every task looks its own pieces up in it.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricepanel.llm.words import text_chunks
from pricepanel.session import checkpoint_dir

WINDOW = 4096
END_ID = 2

# Words a task keeps encoded; it starts afresh beyond that, which costs time but changes nothing.
CACHE_ENTRIES = 700_000
# New words handed to the tokenizer as one text.
JOINED_WORDS = 500
# Text encoded together; its repeated words are looked up once.
TEXT_BYTES = 4 << 20

# Marks that often follow a word directly.
STOPS = frozenset(".,")
LETTERS = frozenset("abcdefghijklmnopqrstuvwxyz")

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, place long")
PLAN = ("length", "first", "per_window", "window", "offset")


class WordEncoder:
    """Token ids of texts.

    The tokenizer treats white space only as a separator and ignores case, so
    each new word is encoded once and reused.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.closes_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.closes_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode_letters(self, groups: list[list[str]]) -> Iterator[list[bytes] | None]:
        """Ids of groups of words made of letters alone, each encoded as one text.

        The text is divided where tokens close a word; None where that does not
        give one part for each word.
        """
        joined = [" ".join(words) for words in groups]
        for words, encoding in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.closes_word[ids]) + 4).tolist()
            raw = ids.tobytes()
            yield [raw[start:end] for start, end in zip([0, *ends], ends, strict=False)] if len(ends) == len(words) else None

    def _learn(self, words: set[str]) -> None:
        # a full stop or comma after a letter is a token run of its own, so the word before it is enough
        tails = [word for word in words if word[-1:] in STOPS and word[-2:-1] in LETTERS]
        needed = words.difference(tails)
        needed.update([word[:-1] for word in tails], STOPS)
        needed.difference_update(self.known)
        plain = [word for word in needed if word.isalpha()]
        others = list(needed.difference(plain))
        groups = [plain[at:at + JOINED_WORDS] for at in range(0, len(plain), JOINED_WORDS)]
        for group, encoded in zip(groups, self._encode_letters(groups), strict=True):
            if encoded is None:
                others += group
            else:
                self.known.update(zip(group, encoded, strict=True))
        for word, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(encoding.ids, dtype="<u4").tobytes()
        known = self.known
        known.update([(word, known[word[:-1]] + known[word[-1]]) for word in tails])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin and the last one's end."""
        if len(self.known) > CACHE_ENTRIES:
            self.known = {}
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        found = list(map(self.known.get, distinct))
        if None in found:
            self._learn({word for word, ids in zip(distinct, found, strict=True) if ids is None})
            found = list(map(self.known.__getitem__, distinct))
        # copy each word's ids to its places
        word = words.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        source = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        ids = np.frombuffer(b"".join(found), dtype="<u4")[
            np.repeat(source[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])]
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per process."""
    return WordEncoder(path)


class OpenWindows:
    """Open windows by remaining capacity, as runs of equal windows, under a segment tree."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.filled = [0] * (2 * self.size)
        self.runs: dict[int, deque[tuple[int, int]]] = {}

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.size
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, capacity: int, first: int, count: int) -> None:
        if capacity and count:
            self.runs.setdefault(capacity, deque()).append((first, count))
            self._count(capacity, 1)

    def tightest(self, length: int) -> int | None:
        """Smallest remaining capacity of an open window that still holds ``length``."""
        node = length + self.size
        if self.filled[node]:
            return length
        while node > 1:
            if not node & 1 and self.filled[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None

    def take(self, capacity: int) -> tuple[int, int]:
        self._count(capacity, -1)
        return self.runs[capacity].popleft()


def plan_windows(lengths: Mapping[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of pieces by length.

    Each entry (length, first, per_window, window, offset) places the pieces of
    a length from number ``first`` on: ``per_window`` of them go one after the
    other into each window from ``window`` on, beginning at ``offset``.
    """
    free = OpenWindows(window)
    plan = []
    opened = 0
    for length in sorted(lengths, reverse=True):
        placed, count = 0, lengths[length]
        while placed < count:
            capacity = free.tightest(length)
            if capacity is None:
                capacity = window
                first, windows = opened, -(-(count - placed) // (window // length))
                opened += windows
            else:
                first, windows = free.take(capacity)
            per_window = capacity // length
            plan.append((length, placed, per_window, first, window - capacity))
            full = min(windows, (count - placed) // per_window)
            placed += full * per_window
            free.add(capacity - per_window * length, first, full)
            if full < windows:
                part = count - placed
                placed = count
                free.add(capacity - part * length, first + full, 1 if part else 0)
                free.add(capacity, first + full + bool(part), windows - full - bool(part))
    return plan


def cut_documents(documents: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenises whole texts and cuts overlong ones into full windows and a rest.

    Each piece also carries the task that made it and its number among that
    task's pieces of the same length.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        part = TaskContext.get().partitionId()
        made: Counter[int] = Counter()
        for batch, *_ in text_chunks(batches, size=TEXT_BYTES):
            rows = []
            ids, ends = encoder.encode(batch.column(1))
            for doc_id, begin, stop in zip(batch.column(0).to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                closed = ids[begin:stop].tobytes() + end
                total = stop - begin + 1
                for start in range(0, total, window):
                    piece = closed[4 * start:4 * (start + window)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, part, made[length]))
                    made[length] += 1
            if rows:
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int32() if name == "part" else pa.int64())
                     for name, column in zip(names, columns, strict=True)], names=names)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Packs every document, closed by the end id, into windows of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence, without gaps from 0.  A NULL or empty text is
    the end id alone; repeated rows are packed each time.  Pieces are never
    dropped or shortened.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    pieces = cut_documents(documents, tokenizer_path, window, end_id).checkpoint()
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")).checkpoint()
    # at most one row per length up to the window
    lengths = {row["length"]: row["pieces"] for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces"))
               .collect()}
    plan = np.array(sorted(plan_windows(lengths, window)), dtype=np.int64).reshape(-1, len(PLAN))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("earlier", F.coalesce(F.sum("pieces").over(before), F.lit(0))).drop("pieces")
    shared = spark.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(name)).to_numpy() for name in ("length", "number"))
            entry = plan[np.searchsorted(keys, (length << 48) + number, "right") - 1]
            later = number - entry[:, 1]
            columns = {name: batch.column(batch.schema.get_field_index(name))
                       for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
            columns["sequence_id"] = pa.array(entry[:, 3] + later // entry[:, 2])
            columns["offset"] = pa.array(entry[:, 4] + later % entry[:, 2] * length)
            yield pa.RecordBatch.from_pydict(columns)

    return (pieces.join(ranked, ["length", "part"])
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("place") + F.col("earlier")).alias("number"))
            .mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
                               " sequence_id long, offset long"))
