"""Near-duplicate documents by banded DartMinHash signatures.

Each shingle of a text owns a region as high as its weight, into which its hash
throws darts one after the other; every signature coordinate keeps the earliest
dart that names it.  Two texts agree on a coordinate about as often as their
weighted shingle sets overlap, and a signature takes a fixed number of darts
however long the text is.

Texts that agree on a whole band meet in a bucket.  Each is then compared, by
exact Jaccard similarity, with the bucket's most central text, and where that
leaves texts apart with one other member.  Most groups are joined by then.  For
buckets whose texts are still apart, such as pages made from one template, all
remaining partners are found by their rarest shingles: two similar sets always
share one of these, while texts that share only the template do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.components import connected_components
from pricepanel.llm.shuffles import frees_shuffles
from pricepanel.llm.words import ROW_BITS, find_words, mix, shingles, text_chunks
from pricepanel.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8, 21 bands of 6 coordinates miss one pair in 600.
BANDS = 21
BAND_COORDINATES = 6

# Darts thrown at once, about; it bounds a task's memory and changes no signature.
DARTS_AT_ONCE = 1 << 19

STEP = np.uint64(0x9E3779B97F4A7C15)
LAYER = np.uint64(0xC2B2AE3D27D4EB4F)
LAYERS = mix(np.arange(64, dtype=np.uint64) * LAYER)


def distinct_shingles(words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each row's distinct shingles."""
    hashes, row = shingles(words.hashes(), words.row, words.rows, width)
    # one sort of row and hash together; the hash keeps its upper bits
    shift, bits = np.uint64(64 - ROW_BITS), np.uint64(ROW_BITS)
    keys = np.unique((row.astype(np.uint64) << shift) | (hashes >> bits))
    return (keys >> shift).astype(np.int64), mix(keys << bits)


def _throw(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, until: np.ndarray,
           size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row-and-coordinate, time and hash of all darts that land before each row's time limit."""
    layer, low, high = 0, 0.0, 1.0
    while len(row):
        # one layer of the weight axis at a time; in it, darts arrive as a Poisson process
        seed, now, thrown, block = mix(shingle + LAYERS[layer]), np.zeros(len(row)), 0, 1
        at, limit, top = row, until[row], weight
        while len(at):
            dart = mix(seed[:, None] + np.arange(thrown + 1, thrown + block + 1, dtype=np.uint64) * STEP)
            gaps = -np.log(((dart >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52) / (high - low)
            times = now[:, None] + np.cumsum(gaps, axis=1)
            second = mix(dart)
            inside = times < limit[:, None]
            inside &= low + (high - low) * ((second >> np.uint64(40)).astype(np.float64) * 2.0 ** -24) < top[:, None]
            which, _ = np.nonzero(inside)
            second = second[inside]
            yield at[which] * size + ((second & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64), times[inside], second
            more = times[:, -1] < limit
            seed, now, at, limit, top = seed[more], times[more, -1], at[more], limit[more], top[more]
            thrown, block = thrown + block, max(1, min(4 * block, DARTS_AT_ONCE // max(1, len(at))))
        layer, low, high = layer + 1, high, 2 * high
        taller = weight > low
        row, shingle, weight = row[taller], shingle[taller], weight[taller]


def dart_signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int,
                    size: int = BANDS * BAND_COORDINATES) -> np.ndarray:
    """Signature matrix (rows x size) of weighted shingle sets; rows without a shingle stay 0."""
    values = np.zeros(rows * size, dtype=np.uint64)
    total = np.bincount(row, weight, rows)
    until = np.divide(size * (np.log(size) + 2), total, out=np.zeros(rows), where=total > 0)
    open_rows = total > 0
    while open_rows.any():
        chosen = open_rows[row]
        darts = list(_throw(row[chosen], shingle[chosen], weight[chosen], until, size))
        place, time, value = (np.concatenate(parts) for parts in zip(*darts, strict=True))
        earliest = np.full(rows * size, np.inf)
        np.minimum.at(earliest, place, time)
        first = time == earliest[place]
        values[place[first]] = value[first]
        # a row with an empty coordinate throws again for twice as long
        open_rows &= np.isinf(earliest.reshape(rows, size)).any(1)
        until = np.where(open_rows, 2 * until, until)
    return values.reshape(rows, size)


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``content`` (hashes of the text and of its shingle set) and band keys of every document.

    ``content`` is NULL for a text without words.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            rows = batch.num_rows
            row, shingle = distinct_shingles(find_words(data, offsets))
            # every distinct shingle counts once, as in the exact comparison
            signatures = dart_signatures(row, shingle, np.ones(len(row)), rows).reshape(rows, BANDS, BAND_COORDINATES)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (rows, BANDS))
            for coordinate in range(BAND_COORDINATES):
                keys = mix(keys * STEP + signatures[:, :, coordinate])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(2), _set_hashes(row, shingle, rows),
                 pa.ListArray.from_arrays(np.arange(0, rows * BANDS + 1, BANDS, dtype=np.int32),
                                          pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "text_key", "content", "bands"])

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        sign, "doc_id long, text_key long, content long, bands array<long>")


def _set_hashes(row: np.ndarray, shingle: np.ndarray, rows: int) -> pa.Array:
    """Order-free hash of each row's shingle set, NULL where it is empty."""
    sums = np.zeros(len(shingle) + 1, dtype=np.uint64)
    np.cumsum(mix(shingle ^ LAYER), out=sums[1:])
    ends = np.searchsorted(row, np.arange(rows + 1))
    return pa.array(mix(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64), mask=ends[1:] == ends[:-1])


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``content`` and the hashes of its distinct shingles, for every document with words."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            row, shingle = distinct_shingles(find_words(data, offsets))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [_set_hashes(row, shingle, batch.num_rows),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.view(np.int64)))], names=["content", "shingles"])

    return documents.select("text").mapInArrow(collect, "content long, shingles array<long>").where("content is not null")


def shared_buckets(contents: DataFrame) -> DataFrame:
    """``node``, ``band`` and two texts to compare with, for every band that texts share.

    A text whose buckets are large agrees with many others, so the one with the
    most neighbours over all its buckets is the centre of its group (``hub``).
    ``other`` is a member picked by hash, another one in each bucket.
    """
    rows = contents.select(F.col("content").alias("node"), F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    met = rows.join(shared, "band").checkpoint()
    central = met.groupBy("node").agg(F.sum("texts").alias("neighbours"))
    picked = met.join(central, "node").groupBy("band").agg(
        F.max_by("node", F.struct("neighbours", "node")).alias("hub"),
        F.max_by("node", F.xxhash64("band", "node")).alias("other"))
    return met.join(picked, "band").select("node", "band", "hub", "other")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    common = F.size(F.array_intersect("shingles", "others"))
    return (pairs.join(sets.withColumnRenamed("content", "a"), "a")
            .join(sets.select(F.col("content").alias("b"), F.col("shingles").alias("others")), "b")
            .where(common >= similarity * (F.size("shingles") + F.size("others") - common)).select("a", "b"))


def apart_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The distinct pairs (``a``, ``b``) whose members the links do not connect yet."""
    joined = connected_components(links)
    return (pairs.where("a != b").distinct().join(joined.select(F.col("node").alias("a"), F.col("component").alias("of_a")), "a", "left")
            .join(joined.select(F.col("node").alias("b"), F.col("component").alias("of_b")), "b", "left")
            .where("coalesce(of_a, a) != coalesce(of_b, b)").select("a", "b"))


def similar_links(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs (``a``, ``b``) that connect all similar texts of the buckets, directly or through others."""
    central = buckets.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = similar_pairs(central, sets, similarity).checkpoint()
    # what the centres leave apart is compared with other members of its buckets
    others = buckets.where("other != hub").select(F.col("node").alias("a"), F.col("other").alias("b"))
    links = links.union(similar_pairs(apart_pairs(others, links), sets, similarity)).checkpoint()
    placed = placed_nodes(buckets.select("node", "band"), links)
    divided = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = placed.join(divided, "band", "left_semi").select(F.col("node").alias("content")).distinct()
    rare = rarest_shingles(sets.join(apart, "content", "left_semi"), similarity).checkpoint()
    # texts around one original gather at a rare shingle, where its centre joins them before all others are paired
    gathered = shared_buckets(rare.groupBy(F.col("node").alias("content")).agg(F.collect_list("shingle").alias("bands")))
    centres = gathered.select(F.col("node").alias("a"), F.col("hub").alias("b"))
    links = links.union(similar_pairs(apart_pairs(centres, links), sets, similarity)).checkpoint()
    return links.union(similar_pairs(rare_partners(placed_nodes(rare, links), similarity), sets, similarity))


def placed_nodes(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows with the ``component`` of their ``node``, itself where nothing is linked with it."""
    return rows.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))


def rarest_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """``node``, ``size``, ``place`` and ``shingle``: of each set, the rarest shingles that a similar set cannot all lack.

    ``place`` counts from the rarest.  Shingles that no other set holds take
    their places but are left out.
    """
    single = sets.select(F.col("content").alias("node"), F.explode("shingles").alias("shingle"))
    # stored first, so that the join can split shingles that very many texts hold
    common = single.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1").checkpoint()
    ranked = (single.join(common, "shingle", "left").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), "shingle"))).alias("ranked")))
    return (ranked.select("node", F.size("ranked").alias("size"), F.posexplode(
                F.slice("ranked", 1, F.floor(F.size("ranked") * (1 - similarity) + 1e-6).cast("int") + 1)).alias("place", "one"))
            .where("one.texts > 1").select("node", "size", "place", "one.shingle"))


def rare_partners(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs (``a``, ``b``) of different components that can be similar enough, by their rarest shingles.

    ``rare`` comes from ``rarest_shingles`` and has each node's ``component``.
    Sets of m and n shingles that are similar have at least
    (m + n) * similarity / (1 + similarity) in common, and so many must be left
    in both from the rarest common one on.
    """
    share = similarity / (1 + similarity)
    rare = rare.checkpoint()
    # the largest component at a shingle meets the others there, but not itself
    held = (rare.groupBy("shingle", "component").agg(F.count("*").alias("texts")).groupBy("shingle")
            .agg(F.max_by("component", F.struct("texts", "component")).alias("largest"), F.count("*").alias("components"))
            .where("components > 1").select("shingle", "largest").checkpoint())
    met = rare.join(held, "shingle").withColumn("left", F.col("size") - F.col("place")).checkpoint()
    inside = F.col("component") == F.col("largest")
    shorter = (met.where(F.col("left") >= 2 * share * F.col("size") - 1e-6)
               .select("shingle", inside.alias("to_others"), F.col("node").alias("a"), F.col("component").alias("of_a"),
                       F.col("size").alias("size_a"), F.col("left").alias("left_a")))
    longer = met.select("shingle", F.explode(F.when(inside, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
                        .alias("to_others"), F.col("node").alias("b"), F.col("component").alias("of_b"),
                        F.col("size").alias("size_b"), F.col("left").alias("left_b"))
    enough = F.least("left_a", "left_b") >= share * (F.col("size_a") + F.col("size_b")) - 1e-6
    return (shorter.join(longer, ["shingle", "to_others"]).where("of_a != of_b and size_a <= size_b").where(enough)
            .select("a", "b").distinct())


@frees_shuffles
def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of every document: ``doc_id``, ``class_id``, ``kept``, ``text_key`` and ``component``.

    Documents whose sets of five-word shingles have a Jaccard similarity of at
    least ``similarity`` are linked, and linked documents form a class, named by
    its smallest ``doc_id``; that document is the one kept.  A text of fewer
    than five words is one shingle.  Texts that are NULL or without words
    resemble nothing and are kept.  Repeated rows share their class and their
    mark.  ``text_key`` is the hash of the text, and ``component`` tells classes
    apart where ids repeat; it is NULL for texts without words.
    """
    checkpoint_dir(documents.sparkSession)
    signed = fingerprints(documents).checkpoint()
    contents = (signed.where("content is not null").groupBy("content")
                .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    buckets = shared_buckets(contents).checkpoint()
    needed = (buckets.select(F.col("node").alias("content")).distinct().join(contents, "content")
              .select(F.col("doc_id").alias("needed_id")).distinct())
    texts = documents.select("doc_id", "text").join(needed, F.col("doc_id").eqNullSafe(F.col("needed_id")), "left_semi")
    sets = shingle_sets(texts).groupBy("content").agg(F.first("shingles").alias("shingles")).checkpoint()
    links = similar_links(buckets, sets, similarity)
    members = (signed.groupBy("content").agg(F.min("doc_id").alias("first_id"))
               .join(connected_components(links).withColumnRenamed("node", "content"), "content", "left")
               .withColumn("component", F.coalesce("component", "content")).where("content is not null"))
    classes = members.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = members.join(classes, "component").select("content", "component", "class_id")
    return (signed.select("doc_id", "text_key", "content").join(named, "content", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "text_key", "component")
            .select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"), "text_key", "component"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one of each near-duplicate class, the one with the smallest id.

    Repeated rows count as copies, also those without words.
    """
    classes = near_duplicate_classes(documents, similarity)
    first = F.min(F.struct("doc_id", "text_key"))
    keepers = (classes.where("component is not null").groupBy("component").agg(first.alias("first")).select("first.*")
               .union(classes.where("component is null").select("doc_id", "text_key")).distinct()
               .select(F.struct("doc_id", "text_key").alias("keeper")))
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    return (documents.select(F.struct("*").alias("row"), key.alias("key"))
            .join(keepers, F.col("key") == F.col("keeper"), "left_semi")
            .groupBy("key").agg(F.first("row").alias("row")).select("row.*"))
