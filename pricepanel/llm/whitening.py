"""Whitens vectors: uncorrelated components of unit variance, the strongest first.

The components are right singular vectors of the centred rows, found by
Golub-Kahan-Lanczos bidiagonalisation.  Every step is one pass over the stored
rows, in which each task multiplies its rows X with a vector v and the products
with the transposed rows.  New vectors are orthogonalised against all earlier
ones on both sides.  Only vectors as long as one row come back to the driver,
where the singular value decomposition of the small bidiagonal matrix gives
components and deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.session import checkpoint_dir, new_run_folder

SCALE = 64
COMPONENTS = 32
# A component is settled when what later steps could add to it is this small beside the largest deviation.
SETTLED = 1e-15
# Directions whose deviation is this small beside the largest one carry no variance but rounding.
NEGLIGIBLE = 1e-12
# Result rows that a task builds at once.
ROWS_AT_ONCE = 65_536


@dataclass
class Whitening:
    """What turns a vector of whole numbers into whitened components."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.rows) @ self.components.T / np.sqrt(self.variances)


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the entries times ``scale`` rounded down, of all rows fit for use.

    Left out are vectors that are NULL or empty or hold NULL, NaN or infinite entries.
    """
    entry = F.col("embedding")
    fit = F.forall(entry, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(entry, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.where(entry.isNotNull() & (F.size(entry) > 0)).where(fit).select("vec_id", whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def add_up(vectors: DataFrame, width: int, products: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all blocks of rows of what ``products`` gives for a block, an array of fixed length."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = products(_matrix(batch.column(0), width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    summed = (vectors.select("vector").mapInArrow(work, f"place int, value {kind}")
              .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow())
    return summed["value"].to_numpy()


def bidiagonalise(vectors: DataFrame, mean: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (as rows) and singular values of the centred rows.

    A left vector is as long as the table, so it is never stored: it is the rows
    times a short vector, its ``image``, and tasks compute it again.
    """
    width = len(mean)
    rng = np.random.default_rng(0)
    right, images, backs = (np.zeros((0, width)) for _ in range(3))
    diagonal, above = [], []

    def unit_beside(vector: np.ndarray) -> tuple[np.ndarray, float]:
        """The vector without its part along earlier right vectors, at length 1, and the length it had."""
        for _ in range(2):
            vector = vector - right.T @ (right @ vector)
        length = float(np.linalg.norm(vector))
        return vector / length if length else vector, length

    after = unit_beside(rng.normal(size=width))[0]
    while True:
        right = np.vstack([right, after])
        image = after - (above[-1] * images[-1] if above else 0)

        def products(block: np.ndarray, image: np.ndarray = image, images: np.ndarray = images) -> np.ndarray:
            centred = block - mean
            left = centred @ image
            return np.concatenate([left @ centred, (left @ centred) @ images.T, [left @ left]])

        found = add_up(vectors, width, products)
        back, along, square = found[:width], found[width:-1], found[-1]
        # left vectors are orthogonalised through their images
        image, back, square = image - along @ images, back - along @ backs, square - along @ along
        length = float(np.sqrt(max(square, 0.0)))
        largest = max([length, *diagonal])
        if length > NEGLIGIBLE * largest:
            image, back = image / length, back / length
        else:
            length, image, back = 0.0, np.zeros(width), np.zeros(width)
        diagonal.append(length)
        images, backs = np.vstack([images, image]), np.vstack([backs, back])

        small = np.diag(diagonal) + np.diag(above, 1)
        left, values, turned = np.linalg.svd(small)
        after, step = unit_beside(back - length * right[-1])
        settled = step * np.abs(left[-1, :wanted]) <= SETTLED * values[0]
        if len(right) == width or (len(right) > wanted and length and settled.all()):
            return turned[:wanted] @ right, values[:wanted]
        if step <= NEGLIGIBLE * largest:
            # nothing more is tied to the vectors so far: go on in a direction that is free
            after, step = unit_beside(rng.normal(size=width))[0], 0.0
        above.append(step)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learns the whitening of all rows of ``whole_vectors``; None without rows.

    All vectors must have one length.  Directions without variance are no components.
    """
    first = vectors.select(F.size("vector").alias("width")).agg(F.min("width"), F.max("width")).first()
    if first[0] is None:
        return None
    if first[0] != first[1]:
        raise ValueError(f"vectors have between {first[0]} and {first[1]} entries")
    width = first[0]
    counts = add_up(vectors, width, lambda block: np.append(block.sum(0), len(block)), "long")
    sums, rows = counts[:-1], int(counts[-1])
    mean = sums / rows
    total = float(add_up(vectors, width, lambda block: np.array([((block - mean) ** 2).sum()]))[0])
    if not total:
        return Whitening(rows, sums, np.zeros((0, width)), np.zeros(0), 0.0)
    found, values = bidiagonalise(vectors, mean, min(components, width))
    strong = values > NEGLIGIBLE * values[0]
    return Whitening(rows, sums, found[strong], values[strong] ** 2 / rows, total / rows)


def whitening_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity."""
    size = len(fitted.variances)
    if not size:
        return 0.0
    sums = add_up(vectors, len(fitted.sums), lambda block: np.append((w := fitted.apply(block)).T @ w, w.sum(0)))
    mean = sums[size * size:] / fitted.rows
    covariance = sums[:size * size].reshape(size, size) / fitted.rows - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector: one row per vector and component.

    Entries times 64, rounded down, are what is whitened.  Returns ``vec_id``,
    ``component`` (from 1), ``n`` (vectors fitted), ``deviation`` (squared
    distance from the mean, times n squared, a whole number), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``, which tells how far the whitened components are from
    uncorrelated with unit variance.  Vectors that are NULL, empty or hold NULL,
    NaN or infinite entries are left out.  Repeated rows count, and come back,
    each time.  If all vectors are equal, or there are none, the result is empty.
    """
    spark = embeddings.sparkSession
    checkpoint_dir(spark)
    folder = new_run_folder(spark, "whole-vectors")
    whole_vectors(embeddings).write.parquet(folder)
    vectors = spark.read.schema("vec_id long, vector array<long>").parquet(folder)
    fitted = fit_whitening(vectors, components)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], schema)
    error, size = whitening_error(vectors, fitted), len(fitted.variances)
    explained = fitted.variances / fitted.total_variance

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, ROWS_AT_ONCE // size)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                block = _matrix(part.column(1), len(fitted.sums))
                count = len(block)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part.column(0).take(pa.array(np.repeat(np.arange(count), size))),
                    "component": np.tile(np.arange(1, size + 1, dtype=np.int32), count),
                    "n": np.full(count * size, fitted.rows),
                    "deviation": np.repeat(((fitted.rows * block - fitted.sums) ** 2).sum(1), size),
                    "whitened": fitted.apply(block).reshape(-1), "explained": np.tile(explained, count),
                    "identity_error": np.full(count * size, error)})

    return vectors.mapInArrow(rows, schema)
