"""Exact top-k inner-product search by distributed histogram selection.

Every query is scored against every candidate.  The first pass counts scores in
wide bins over all scores a query can reach; each further pass divides only the
bin that holds the query's k-th score, until that bin is one score wide or few
candidates lie above its lower edge.  The last pass keeps the candidates from
that edge on and breaks ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.session import checkpoint_dir

K = 10
SCALE = 1024
# Queries scored in one sweep over the candidates, about; more queries take more sweeps.
QUERY_BLOCK = 8192
# Bins each pass divides a score range into; the last one also counts everything above the range.
BINS = 256
# A bin is not divided further once at most this many times k candidates lie above its lower edge.
SPARE = 4
# Scores held at once in a task.
SCORE_CELLS = 1 << 21


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``codes``, each component x as floor(scale * x).

    Vectors that are NULL or hold NULL or non-finite components are left out.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
            .select("vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("codes")))


def _product(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in doubles, which are faster, where those are exact."""
    largest = [float(np.abs(side.astype(np.float64)).max(initial=0)) for side in (queries, candidates)]
    if largest[0] * largest[1] * queries.shape[1] < 2 ** 53:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def _score_tiles(batches: Iterator[pa.RecordBatch], ids: np.ndarray,
                 queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Candidate ids, scores (queries x candidates) and which of them are no query's own row."""
    size = queries.shape[1]
    step = max(1, SCORE_CELLS // len(ids))
    for batch in batches:
        candidates = batch.column(0).to_numpy()
        matrix = batch.column(1).flatten().to_numpy().reshape(len(candidates), size)
        for at in range(0, len(candidates), step):
            tile = candidates[at:at + step]
            yield tile, _product(queries, matrix[at:at + step]), ids[:, None] != tile[None, :]


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best candidates of each query."""
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], vec_id[place < k], score[place < k]


def _select(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> DataFrame:
    """The k best candidates of each query within every task."""
    reach = np.ceil(np.sqrt((queries.astype(np.float64) ** 2).sum(1)) * longest).astype(np.int64) + 1
    lower, width = -reach, 2 * reach // BINS + 1
    active = np.arange(len(ids))
    while len(active):
        def histogram(batches: Iterator[pa.RecordBatch], active: np.ndarray = active, lower: np.ndarray = lower[active],
                      width: np.ndarray = width[active]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(active) * BINS, dtype=np.int64)
            base = np.arange(len(active))[:, None] * BINS
            for _, scores, others in _score_tiles(batches, ids[active], queries[active]):
                bins = np.minimum((scores - lower[:, None]) // width[:, None], BINS - 1)
                counts += np.bincount((base + bins)[others & (bins >= 0)], minlength=len(counts))
            counts = counts.reshape(len(active), BINS)
            # the k-th score of all candidates is no lower than that of these, so lower bins are not needed
            higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            row, column = np.nonzero((counts > 0) & (higher < k))
            yield pa.RecordBatch.from_pydict({"query": active[row], "bin": column, "n": counts[row, column]})

        sums = (candidates.mapInArrow(histogram, "query long, bin long, n long").groupBy("query", "bin")
                .agg(F.sum("n").alias("n")).toArrow())
        counts = np.zeros((len(ids), BINS), np.int64)
        counts[sums["query"].to_numpy(), sums["bin"].to_numpy()] = sums["n"].to_numpy()
        reached = counts[active, ::-1].cumsum(1)[:, ::-1]
        # the highest bin from which on k candidates are found; the lowest one, where there are fewer
        place = np.maximum((reached >= k).sum(1) - 1, 0)
        lower = lower.copy()
        lower[active] += place * width[active]
        divide = (reached[np.arange(len(active)), place] > SPARE * k) & (width[active] > 1)
        active = active[divide]
        width = np.where(np.isin(np.arange(len(ids)), active), -(-width // (BINS - 1)), width)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int64),) * 3
        for tile, scores, others in _score_tiles(batches, ids, queries):
            row, column = np.nonzero((scores >= lower[:, None]) & others)
            kept = tuple(np.concatenate(pair) for pair in zip(kept, (row, tile[column], scores[row, column]), strict=True))
            if len(kept[0]) > 2 * k * len(ids):
                kept = _best(*kept, k)
        row, vec_id, score = _best(*kept, k)
        yield pa.RecordBatch.from_pydict({"query_id": ids[row], "vec_id": vec_id, "score": score})

    return candidates.mapInArrow(keep, "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, is_query: F.Column, k: int = K, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k candidates with the highest integer inner product for each query row.

    Candidates are all rows but the query's own; vectors of another length than
    the query's do not compare.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.  Ties go to the smaller id.  A query with fewer
    candidates gets them all; a repeated query id is answered once, by its
    smallest vector, while repeated candidates each count.  Scores must fit a
    64-bit integer.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    codes = integer_vectors(vectors).checkpoint()
    size = F.size("codes")
    queries = codes.where(is_query).groupBy("vec_id").agg(F.min("codes").alias("codes"))
    norm = F.sqrt(F.aggregate("codes", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = dict(codes.groupBy(size).agg(F.max(norm)).collect())
    found = []
    for length, count in sorted(queries.groupBy(size).count().collect()):
        blocks = -(-count // query_block)
        for block in range(blocks if length else 0):
            chosen = (queries.where((size == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
                      .orderBy("vec_id").toArrow())
            if chosen.num_rows:
                ids = chosen["vec_id"].to_numpy()
                matrix = chosen["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), length)
                matches = _select(codes.where(size == length), ids, matrix, longest[length], k)
                found.append(matches if blocks == 1 else matches.checkpoint())
    result = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for matches in found:
        result = matches if matches is found[0] else result.union(matches)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
