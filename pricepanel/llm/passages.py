"""Removes passages that other documents already hold.

Paragraphs (lines) get MinHash signatures; those that share a band are compared
by exact Jaccard similarity of their shingles, and similar ones form components
of which only the earliest paragraph stays.  Whole texts of equal words count
as one piece, however their lines break.

A passage can also begin and end anywhere, in the middle of a sentence or over
many short lines.  Every run of 20 words is named by the smallest hash among its
12-word parts, so equal runs have equal names.  Only runs whose name occurs
in paragraphs of different words are looked up, for equal ones are settled
already.  Together they cover each repeated passage exactly from its first word
to its last, and no word that is not repeated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.llm.components import connected_components
from pricepanel.llm.near_duplicates import shared_buckets, similar_links
from pricepanel.llm.shuffles import frees_shuffles, step_folder
from pricepanel.llm.words import ALNUM, Words, find_words, mix, shingles, text_chunks
from pricepanel.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8, 6 bands of 3 minima miss one pair in 70.
BANDS = 6
BAND_MINIMA = 3
# Shortest repeated passage that is removed, in words.
PASSAGE_WORDS = 20
# Most bits of the filters that hold names and contents of repeated runs, and bits per value where there are fewer;
# a fuller filter lets more runs be looked up, and loses none.
FILTER_BITS = 1 << 28
BITS_PER_VALUE = 64

SEEDS = mix(np.arange(1, BANDS * BAND_MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
STEP = np.uint64(0xD6E8FEB86659FD93)

# A settled word becomes a digit and separators, over which no run reaches.
DIGIT, BLANK = 0x30, 0x1F

AFTER_PASSAGE = re.compile(rb"[^\sA-Za-z0-9\x80-\xff]*\s?")


def _lines(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of every line that has words."""
    line = np.cumsum(data == 10)[words.start]
    new = np.ones(len(words.start), dtype=bool)
    new[1:] = (words.row[1:] != words.row[:-1]) | (line[1:] != line[:-1])
    first = np.flatnonzero(new)
    return first, np.append(first, len(new))[1:] - 1


def _paragraphs(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of every line that is long enough to be a passage."""
    first, last = _lines(words, data)
    long = last - first + 1 >= PASSAGE_WORDS
    return first[long], last[long]


def _texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of every text that has words."""
    first = np.flatnonzero(np.diff(words.row, prepend=-1))
    return first, np.append(first, len(words.row))[1:] - 1


def _contents(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the words of each piece, in their order."""
    length = last - first + 1
    piece = np.repeat(np.arange(len(first)), length)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(length) - length, length)
    sums = np.zeros(len(piece) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes[first[piece] + place] + place.astype(np.uint64) * STEP), out=sums[1:])
    ends = np.cumsum(length)
    return mix(sums[ends] - sums[ends - length])


def _line_shingles(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = last - first + 1
    piece = np.repeat(np.arange(len(first)), length)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(length) - length, length)
    return shingles(hashes[first[piece] + place], piece, len(first), SHINGLE_WORDS)


def find_pieces(documents: DataFrame) -> DataFrame:
    """Paragraphs with band keys and whole texts without, each with its place in its text and a hash of its words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            words = find_words(data, offsets)
            hashes = words.hashes()
            first, last = _paragraphs(words, data)
            if len(first):
                shingle, line = _line_shingles(hashes, first, last)
                starts = np.searchsorted(line, np.arange(len(first)))
                keys = np.zeros((len(first), BANDS), dtype=np.uint64)
                for number, seed in enumerate(SEEDS):
                    least = np.minimum.reduceat(mix(shingle ^ seed), starts)
                    keys[:, number // BAND_MINIMA] = mix(keys[:, number // BAND_MINIMA] * STEP + least + seed)
                bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32),
                                                 pa.array(keys.reshape(-1).view(np.int64)))
                yield _placed(batch, offsets, words, first, last, _contents(hashes, first, last), bands)
            first, last = _texts(words)
            long = last - first + 1 >= PASSAGE_WORDS
            first, last = first[long], last[long]
            yield _placed(batch, offsets, words, first, last, _contents(hashes, first, last),
                          pa.nulls(len(first), pa.list_(pa.int64())))

    return documents.select("doc_id", "text").mapInArrow(find, f"{PLACE}, bands array<long>")


PLACE = "doc_id long, text_key long, start long, end long, first_word long, last_word long, content long"


def _placed(batch: pa.RecordBatch, offsets: np.ndarray, words: Words, first: np.ndarray, last: np.ndarray,
            content: np.ndarray, bands: pa.Array | None = None, keys: np.ndarray | None = None) -> pa.RecordBatch:
    """The pieces between given words of a chunk, with places counted from the start of each text."""
    keys = words.hashes(offsets[:-1], offsets[1:]).view(np.int64) if keys is None else keys
    row, before = words.row[first], np.concatenate([[0], np.cumsum(words.counts())])
    columns = {
        "doc_id": batch.column(0).take(pa.array(row)).cast(pa.int64()),
        "text_key": keys[row],
        "start": words.start[first] - offsets[row], "end": words.end[last] - offsets[row],
        "first_word": first - before[row], "last_word": last - before[row], "content": content.view(np.int64)}
    return pa.RecordBatch.from_pydict(columns if bands is None else columns | {"bands": bands})


def _runs(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, name and content hash of every run of 20 words within a text that holds no settled word."""
    def joined(parts: np.ndarray, step: int) -> np.ndarray:
        return mix(parts[:-step] * STEP + parts[step:])

    def least(parts: np.ndarray, step: int) -> np.ndarray:
        return np.minimum(parts[:-step], parts[step:])

    if len(words.start) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    eight = joined(joined(joined(words.hashes(), 1), 2), 4)
    twelve = joined(eight, 4)
    name = least(least(least(least(twelve, 1), 2), 4), 1)
    content = mix(twelve[:len(name)] * STEP + eight[12:])
    blanks = np.append(np.cumsum(data == BLANK), 0)
    blanks[-1] = blanks[-2]
    first = np.flatnonzero((words.row[:len(name)] == words.row[PASSAGE_WORDS - 1:])
                           & (blanks[words.start[:len(name)]] == blanks[words.end[PASSAGE_WORDS - 1:]]))
    return first, name[first], content[first]


def _holders(words: Words, data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of the words of what holds each run: its line, or the whole text where it crosses lines."""
    hashes = words.hashes()
    begins, ends = _lines(words, data)
    line = np.repeat(np.arange(len(begins)), ends - begins + 1)
    text = np.repeat(_contents(hashes, *_texts(words)), (counts := words.counts())[counts > 0])
    inside = line[first] == line[first + PASSAGE_WORDS - 1]
    return np.where(inside, _contents(hashes, begins, ends)[line[first]], text[first])


def repeated_names(rest: DataFrame) -> np.ndarray:
    """Bit filter of the run names that occur in paragraphs or texts of different words (``text`` only is read)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_chunks(batches):
            words = find_words(data, offsets)
            first, name, _ = _runs(words, data)
            if len(first):
                holder = _holders(words, data, first)
                new = np.ones(len(name), dtype=bool)
                new[1:] = (name[1:] != name[:-1]) | (holder[1:] != holder[:-1])
                yield pa.RecordBatch.from_pydict({"holder": holder[new].astype(np.uint32).view(np.int32), "name": name[new].view(np.int64)})

    return bit_filter(rest.select("text").mapInArrow(find, "holder int, name long")
                      .groupBy("name").agg(F.min("holder").alias("low"), F.max("holder").alias("high")).where("low < high")
                      .select(F.col("name").alias("value")))


def bit_filter(values: DataFrame) -> np.ndarray:
    """Bits that tell which hashes (column ``value``) can be among the given ones; few values take a small filter."""
    bit = F.col("value").bitwiseAND(FILTER_BITS - 1)
    cells = (values.select(F.shiftright(bit, 6).cast("int").alias("cell"), F.expr("shiftleft(1L, cast(value & 63 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    found = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    found[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    bits = found.view(np.uint64)
    needed = BITS_PER_VALUE * int(np.bitwise_count(bits).sum())
    while len(bits) > 1 and 32 * len(bits) >= needed:
        # half as many bits: the places of the upper half fall onto the lower one
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    return bits


def can_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the hashes a ``bit_filter`` lets pass."""
    cell = bits[((values >> np.uint64(6)) & np.uint64(len(bits) - 1)).astype(np.int64)]
    return (cell >> (values & np.uint64(63))) & np.uint64(1) == 1


def find_runs(rest: DataFrame) -> DataFrame:
    """Runs of 20 words that other paragraphs may hold too, in the form of ``find_pieces`` without bands.

    ``rest`` has ``doc_id``, ``text`` and ``text_key``.  No run reaches over a blanked passage.
    """
    names = rest.sparkSession.sparkContext.broadcast(repeated_names(rest))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            words = find_words(data, offsets)
            first, name, content = _runs(words, data)
            known = can_hold(names.value, name)
            first, content = first[known], content[known]
            if len(first):
                keys = batch.column(2).to_numpy()
                yield _placed(batch, offsets, words, first, first + PASSAGE_WORDS - 1, content, keys=keys)

    return rest.mapInArrow(find, PLACE)


def paragraph_sets(documents: DataFrame) -> DataFrame:
    """``content`` and shingle hashes of every paragraph."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_chunks(batches):
            words = find_words(data, offsets)
            first, last = _paragraphs(words, data)
            if len(first):
                hashes = words.hashes()
                shingle, line = _line_shingles(hashes, first, last)
                ends = np.searchsorted(line, np.arange(len(first) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "content": _contents(hashes, first, last).view(np.int64),
                    "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.view(np.int64)))})

    return documents.select("text").mapInArrow(collect, "content long, shingles array<long>")


def similar_paragraphs(documents: DataFrame, pieces: DataFrame, similarity: float) -> DataFrame:
    """``content`` and ``component`` of the paragraphs that are similar to another one with other words."""
    contents = (pieces.where("bands is not null").groupBy("content")
                .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    buckets = shared_buckets(contents).checkpoint()
    needed = buckets.select(F.col("node").alias("content")).distinct()
    holders = needed.join(contents, "content").select(F.col("doc_id").alias("needed_id")).distinct()
    texts = documents.select("doc_id", "text").join(holders, F.col("doc_id").eqNullSafe(F.col("needed_id")), "left_semi")
    sets = (paragraph_sets(texts).join(needed, "content", "left_semi").groupBy("content")
            .agg(F.first("shingles").alias("shingles")).checkpoint())
    return connected_components(similar_links(buckets, sets, similarity)).withColumnRenamed("node", "content")


@frees_shuffles
def repeated_passages(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages to remove because a document with a smaller id holds them too.

    Returns one row per passage: ``doc_id``, ``text_key`` (hash of the whole
    text), ``start`` and ``end`` (bytes of the UTF-8 text), ``n_words`` and
    ``kept_doc_id``, the document that keeps it.  A passage consists of
    paragraphs of at least 20 words whose five-word shingles have a Jaccard
    similarity of ``similarity`` or more with another's, and of runs of at least
    20 words that occur word for word elsewhere.  Those that touch or overlap are
    one passage; a word between them that is not repeated stays.  Repeats within
    one document stay.  NULL, empty and short texts have no passages, and
    documents without an id are left alone.
    """
    checkpoint_dir(documents.sparkSession)
    paragraphs = later_paragraphs(documents, similarity)
    return merge_spans(paragraphs.unionByName(later_runs(documents, paragraphs)))


def later_paragraphs(documents: DataFrame, similarity: float) -> DataFrame:
    """Paragraphs and whole texts that an earlier document keeps, or one similar to them."""
    spark = documents.sparkSession
    with step_folder(spark, "passages") as folder:
        find_pieces(documents).write.parquet(folder)
        pieces = spark.read.schema(f"{PLACE}, bands array<long>").parquet(folder)
        components = similar_paragraphs(documents, pieces, similarity)
        repeated = (pieces.groupBy("content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .join(components, "content", "left").where("component is not null or low < high")
                    .select("content", "low", "high", F.coalesce("component", "content").alias("component")).checkpoint())
        keepers = (repeated.groupBy("component").agg(F.min("low").alias("kept_doc_id"), F.max("high").alias("latest"))
                   .where("kept_doc_id < latest"))
        kept = repeated.join(keepers, "component").select("content", "kept_doc_id").checkpoint()
        return later_pieces(pieces.drop("bands"), kept).checkpoint()


def later_runs(documents: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Runs of words that an earlier document keeps, in what the paragraphs leave, so that each one removed stays somewhere."""
    spark = documents.sparkSession
    with step_folder(spark, "passages") as folder:
        with step_folder(spark, "passages") as rest_folder:
            change_texts(documents.where("doc_id is not null").select("doc_id", "text"), paragraphs, blank_text,
                         "text_key").write.parquet(rest_folder)
            rest = spark.read.schema("doc_id long, text string, text_key long").parquet(rest_folder)
            find_runs(rest).write.parquet(folder)
        runs = spark.read.schema(PLACE).parquet(folder)
        first_runs = (runs.groupBy("content").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("latest"))
                      .where("kept_doc_id < latest").select("content", "kept_doc_id").checkpoint())
        return later_pieces(runs, first_runs).checkpoint()


def later_pieces(pieces: DataFrame, kept: DataFrame) -> DataFrame:
    """The pieces whose content an earlier document keeps; ``kept`` has ``content`` and ``kept_doc_id``.

    A filter over the kept contents spares the other pieces the way to the join.
    """
    bits = pieces.sparkSession.sparkContext.broadcast(bit_filter(kept.select(F.col("content").alias("value"))))
    place = pieces.columns.index("content")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(can_hold(bits.value, batch.column(place).to_numpy().view(np.uint64))))

    return pieces.mapInArrow(choose, pieces.schema).join(kept, "content").where("doc_id > kept_doc_id").drop("content")


def merge_spans(found: DataFrame) -> DataFrame:
    """Joins the spans of a text that overlap or touch."""
    text = Window.partitionBy("doc_id", "text_key").orderBy("first_word", "last_word")
    reached = F.max("last_word").over(text.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_word") > reached + 1, F.lit(True)).cast("int")
    return (found.withColumn("begins", begins).withColumn("run", F.sum("begins").over(text))
            .groupBy("doc_id", "text_key", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("last_word") - F.min("first_word") + 1).alias("n_words"), F.min("kept_doc_id").alias("kept_doc_id"))
            .drop("run"))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the given passages; a text may become empty, and every row and column stays."""
    return change_texts(documents, passages, cut_text)


def change_texts(documents: DataFrame, passages: DataFrame, change: Callable[[str | None, list[tuple[int, int]]], str | None],
                 key_name: str | None = None) -> DataFrame:
    """The documents with every text that has passages changed by ``change``, which gets their byte spans.

    With ``key_name``, a column of that name holds the hash of the text as it was.
    """
    spans = (passages.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "start", "end")).alias("spans")))
    names = documents.columns
    place = names.index("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            found = batch.column(1)
            keys = np.zeros(0, np.int64)
            rows = np.arange(len(found)) if key_name else np.flatnonzero(found.is_valid())
            if len(rows):
                chosen = pa.RecordBatch.from_arrays([columns[place].take(pa.array(rows))], names=["text"])
                keys = np.concatenate([find_words(data, offsets).hashes(offsets[:-1], offsets[1:])
                                       for _, data, offsets in text_chunks([chosen])]).view(np.int64)
            if found.null_count < len(found):
                texts = columns[place].to_pylist()
                for row, key in zip(rows.tolist(), keys.tolist(), strict=True):
                    if found[row].is_valid:
                        texts[row] = change(texts[row], [(span["start"], span["end"]) for span in found[row].as_py()
                                                         if span["text_key"] == key])
                columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(keys)] if key_name else columns,
                                             names=[*names, key_name] if key_name else names)

    schema = documents.schema
    if key_name:
        schema = T.StructType([*schema.fields, T.StructField(key_name, T.LongType())])
    return (documents.select(F.col("doc_id").alias("cut_id"), F.struct("*").alias("row"))
            .join(spans, F.col("cut_id") == F.col("doc_id"), "left").select("row", "spans")
            .mapInArrow(work, schema))


def blank_text(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text with the inner words of byte spans made unreadable; words and bytes keep their places.

    As many words as a run can have outside a span stay readable at its ends,
    so that repeated words next to a settled passage are still found.
    """
    if not spans:
        return text
    raw = np.frombuffer(text.encode(), dtype=np.uint8).copy()
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and not ALNUM[raw[joined[-1][1]:start]].any():
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    for start, end in joined:
        inside = ALNUM[raw[start:end]]
        begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if len(begins) >= 2 * PASSAGE_WORDS:
            blanked = begins[PASSAGE_WORDS - 1:1 - PASSAGE_WORDS]
            raw[start + blanked[0]:start + begins[1 - PASSAGE_WORDS]] = BLANK
            raw[start + blanked] = DIGIT
    return raw.tobytes().decode()


def cut_text(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without byte spans, each with the punctuation and the one white space after it."""
    if not spans:
        return text
    raw, parts, at = text.encode(), [], 0
    for start, end in sorted(set(spans)):
        parts.append(raw[at:max(at, start)])
        at = max(at, AFTER_PASSAGE.match(raw, end).end())
    return b"".join([*parts, raw[at:]]).decode()
