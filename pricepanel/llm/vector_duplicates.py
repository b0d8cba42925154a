"""Near-duplicate vectors by product quantisation.

A coarse quantiser puts every vector on a list, and the rest of it is coded in
short subspace codes.  A vector probes each list that can hold a neighbour.
Inner products with coded vectors are sums of table entries; together with the
length of the coding error they bound the true cosine from above, so only pairs
that can reach the threshold are computed exactly.

Vectors travel in blocks of neighbouring lists, and a task compares two blocks
at a time.  However many copies a vector has, no task holds more than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.components import connected_components
from pricepanel.session import checkpoint_dir

COSINE = 0.93
# Vectors the quantisers are fitted on, at most; every vector is then indexed.
SAMPLE_ROWS = 16_384
MAX_LISTS = 1024
SUBSPACES = 8
CODEWORDS = 256
ROUNDS = 8
BLOCK_ROWS = 2048
# Rows of a block compared at once.
TILE_ROWS = 256


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Nearest centre of each point."""
    half = (centres ** 2).sum(1) / 2
    return np.concatenate([np.argmax(points[i:i + 4096] @ centres.T - half, axis=1)
                           for i in range(0, len(points), 4096)] or [np.zeros(0, np.int64)])


def fit_centres(points: np.ndarray, count: int, seed: int = 11) -> np.ndarray:
    """k-means centres; a centre that loses all its points stays where it is."""
    chosen = np.random.default_rng(seed).permutation(len(points))[:count]
    centres = points[chosen].copy()
    for _ in range(ROUNDS):
        nearest = _nearest(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """List centres and, for each subspace, the codewords of what the centres leave."""

    centres: np.ndarray
    columns: list[np.ndarray]
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = fit_centres(sample, lists)
        rest = sample - centres[_nearest(sample, centres)]
        columns = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        return cls(centres, columns, [fit_centres(rest[:, own], CODEWORDS) for own in columns])

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and length of the coding error of each vector."""
        place = _nearest(vectors, self.centres)
        rest = vectors - self.centres[place]
        codes = np.stack([_nearest(rest[:, own], words) for own, words in zip(self.columns, self.codewords, strict=True)], 1)
        for number, (own, words) in enumerate(zip(self.columns, self.codewords, strict=True)):
            rest[:, own] -= words[codes[:, number]]
        return place, codes, np.sqrt((rest ** 2).sum(1))

    def probes(self, vectors: np.ndarray, place: np.ndarray, radius: float) -> np.ndarray:
        """Which lists can hold a vector within the radius.

        Such a vector lies on the far side of the plane halfway between the two
        centres, so that plane is no further away than the radius.
        """
        distances = (self.centres ** 2).sum(1) - 2 * vectors @ self.centres.T
        own = np.take_along_axis(distances, place[:, None], 1)
        apart = np.sqrt(np.maximum(((self.centres[:, None] - self.centres[None]) ** 2).sum(2), 0))
        return distances - own <= 2 * radius * apart[place] + 1e-9

    def bounds(self, queries: np.ndarray, place: np.ndarray, codes: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Highest possible inner product of each unit query with each coded vector."""
        total = (queries @ self.centres.T)[:, place] + error
        for number, (own, words) in enumerate(zip(self.columns, self.codewords, strict=True)):
            total += (queries[:, own] @ words.T)[:, codes[:, number]]
        return total


def _unit_rows(column: pa.ListArray, size: int) -> np.ndarray:
    """Vectors as unit rows, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(1, initial=0, keepdims=True)
    return out / np.sqrt((out ** 2).sum(1, keepdims=True))


def _local_components(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column of a link matrix reaches."""
    none = np.iinfo(np.int64).max
    while True:
        low = np.minimum(left, np.where(linked, right, none).min(1, initial=none))
        high = np.minimum(right, np.where(linked, low[:, None], none).min(0, initial=none))
        if (low == left).all() and (high == right).all():
            return left, right
        left, right = low, high


def _compare(quantiser: Quantiser, one: dict, two: dict, threshold: float) -> Iterator[dict]:
    """Links between two blocks: how many each vector has, and the smallest vector it reaches through them."""
    same = one["block"] == two["block"]
    linked = np.zeros((len(one["id"]), len(two["id"])), dtype=bool)
    for at in range(0, len(one["id"]), TILE_ROWS):
        queries = one["vectors"][at:at + TILE_ROWS]
        possible = quantiser.bounds(queries, two["place"], two["codes"], two["error"]) >= threshold - 1e-9
        columns = np.flatnonzero(possible.any(0))
        linked[at:at + TILE_ROWS, columns] = possible[:, columns] & (queries @ two["vectors"][columns].T >= threshold)
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = linked.any(1), linked.any(0)
    linked = linked[rows][:, columns]
    left, right = _local_components(linked, one["id"][rows], two["id"][columns])
    yield {"id": one["id"][rows], "links": linked @ two["copies"][columns], "near": left}
    if not same:
        yield {"id": two["id"][columns], "links": one["copies"][rows] @ linked, "near": right}


def vector_classes(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """Vectors of the same label that point almost the same way.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors whose
    cosine with it is at least ``threshold``), ``component_id`` (smallest
    ``vec_id`` reachable by links) and ``kept``.  Vectors that are NULL, empty
    or zero, hold NULL or non-finite components or have no label link with
    nothing.  Shorter vectors count as ending in zeros.  Equal vectors link as
    often as they occur.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite
                        & F.exists(values, lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", "label", "embedding",
                           F.when(usable, F.xxhash64("label", "embedding")).alias("content"))
    distinct = (keyed.where("content is not null").groupBy("content")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
                     F.first("embedding").cast("array<double>").alias("vector")).checkpoint())
    count, size = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    sample = distinct.orderBy(F.xxhash64("content")).limit(SAMPLE_ROWS).select("vector").toArrow()
    if not count:
        return _described(keyed, spark.createDataFrame([], "id long, links long, near long"), distinct)
    quantiser = Quantiser.fit(_unit_rows(sample["vector"].combine_chunks(), size), min(MAX_LISTS, int(count ** 0.5) + 1))
    radius = np.sqrt(max(0.0, 2 - 2 * threshold))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit_rows(batch.column(3), size)
            place, _, _ = quantiser.encode(unit)
            probes = quantiser.probes(unit, place, radius)
            ends = np.concatenate([[0], probes.sum(1).cumsum()]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(place.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(probes)[1].astype(np.int32))),
                 pa.array([row.tobytes() for row in unit], pa.binary())],
                names=["id", "copies", "label", "list", "probes", "unit"])

    kind = dict(distinct.dtypes)["label"]
    indexed = distinct.select("id", "copies", "label", "vector").mapInArrow(
        index, f"id long, copies long, label {kind}, list int, probes array<int>, unit binary").checkpoint()
    # neighbouring lists of a label share a block, and a large list is dealt out over several
    sizes = indexed.groupBy("label", "list").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("label").orderBy("list").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0))).checkpoint()
    slot = F.col("first") + F.pmod(F.xxhash64("id"), F.col("rows"))
    placed = indexed.join(starts, ["label", "list"]).withColumn("block", F.floor(slot / BLOCK_ROWS))
    spans = starts.select("label", F.col("list").alias("probe"), F.explode(F.sequence(
        F.floor(F.col("first") / BLOCK_ROWS), F.floor((F.col("first") + F.col("rows") - 1) / BLOCK_ROWS))).alias("other"))
    wanted = (placed.select("label", "block", F.explode("probes").alias("probe")).distinct().join(spans, ["label", "probe"])
              .select("label", F.least("block", "other").alias("block"), F.greatest("block", "other").alias("other")).distinct())
    # a block is about BLOCK_ROWS rows, so collecting it is bounded
    packed = placed.groupBy("label", "block").agg(F.collect_list(F.struct("id", "copies", "unit")).alias("rows")).checkpoint()
    pairs = (wanted.join(packed, ["label", "block"])
             .join(packed.select("label", F.col("block").alias("other"), F.col("rows").alias("other_rows")), ["label", "other"])
             .select("block", "rows", "other", "other_rows").repartition(F.xxhash64("block", "other", F.size("rows"))))

    def unpack(block: int, rows: pa.StructArray) -> dict:
        unit = np.frombuffer(b"".join(rows.field("unit").to_pylist()), dtype=np.float64).reshape(len(rows), size)
        place, codes, error = quantiser.encode(unit)
        return {"block": block, "id": rows.field("id").to_numpy(), "copies": rows.field("copies").to_numpy(),
                "vectors": unit, "place": place, "codes": codes, "error": error}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, other = batch.column(0)[row].as_py(), batch.column(2)[row].as_py()
                one = unpack(block, batch.column(1)[row].values)
                two = one if block == other else unpack(other, batch.column(3)[row].values)
                for found in _compare(quantiser, one, two, threshold):
                    yield pa.RecordBatch.from_pydict({name: pa.array(part, pa.int64()) for name, part in found.items()})

    return _described(keyed, pairs.mapInArrow(compare, "id long, links long, near long").checkpoint(), distinct)


def _described(keyed: DataFrame, links: DataFrame, distinct: DataFrame) -> DataFrame:
    """Every vector with the links and component of its content."""
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    contents = (distinct.select("content", "id", "copies").join(counts, "id", "left")
                .join(components.withColumnRenamed("node", "id"), "id", "left")
                .select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component")))
    return (keyed.join(contents, "content", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
