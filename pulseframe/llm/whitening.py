"""Whitening of embeddings: uncorrelated coordinates of unit variance on the principal components.

The covariance matrix is never formed. It is applied to a block of trial vectors Q in passes over the rows, each of which
sums the products of the centred rows X with X Q. Between passes, a Chebyshev
polynomial of the covariance keeps what lies in the spectrum's unwanted part below one and makes the
wanted part grow as fast as any polynomial of its degree can. Orthogonal vectors and the best components within their span
(QR, then Rayleigh-Ritz) follow, until the residuals certify the wanted components.

Every pass sums up its tasks' matrices on the executors; one matrix as wide as the block comes to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.storage import stored

#: Trial vectors for each wanted component, and at least so many more than components.
BLOCK_FACTOR, BLOCK_SPARE = 4, 8
#: Passes between two Rayleigh-Ritz steps.
DEGREE = 8
#: Greatest error of a component's direction that its residual and its distance from other eigenvalues may allow.
TOLERANCE = 1e-9
#: Residuals, as parts of the greatest eigenvalue, that are rounding alone.
ROUNDING = 1e-14
MOST_ROUNDS = 100


def fixed_point(vectors: DataFrame, column: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """(vec_id, x): the vectors with whole-number entries floor(scale * c) + shift.

    Left out are rows whose vector is null or empty or holds a null or non-finite entry.
    """
    sound = F.forall(column, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    x = F.transform(column, lambda c: (F.floor(c.cast("double") * scale) + shift).cast("long"))
    return vectors.where((F.size(column) > 0) & sound).select("vec_id", x.alias("x"))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, product: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows' batches of a matrix with `width` columns."""
    names = [f"c{i}" for i in range(width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = product(_rows(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, np.ascontiguousarray(total.T))], names=["i", *names])

    parts = rows.select("x").mapInArrow(partial, "i long, " + ", ".join(f"{name} double" for name in names))
    sums = parts.groupBy("i").agg(*[F.sum(name) for name in names]).collect()
    return np.array([row[1:] for row in sorted(sums)], float).reshape(-1, width)


def principal_components(apply: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors, their images) of a symmetric matrix without negative eigenvalues, greatest first.

    The matrix is known only by `apply`, which multiplies it with a block of vectors. The search ends when
    each wanted vector is certified to TOLERANCE, or when its residual is rounding alone, as for equal eigenvalues.
    """
    width = min(dimensions, max(BLOCK_FACTOR * wanted, wanted + BLOCK_SPARE))
    vectors = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, width)))[0]
    for _ in range(MOST_ROUNDS):
        images = apply(vectors)
        values, turn = np.linalg.eigh((vectors.T @ images + images.T @ vectors) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, images = vectors @ turn, images @ turn
        residuals = np.linalg.norm(images - vectors * values, axis=0)[:wanted]
        between = -np.diff([math.inf, *values, -math.inf])
        distance = np.minimum(between[:-1], between[1:])[:wanted]
        if np.all((residuals <= TOLERANCE * distance) | (residuals <= ROUNDING * values[0])):
            break
        # The polynomial damps eigenvalues from 0 to the least one that the block has found.
        half = max(values[-1], ROUNDING * values[0]) / 2
        before, now = vectors, (images - half * vectors) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (apply(now) - half * now) / half - before
            size = np.linalg.norm(now, axis=0)
            before, now = before / size, now / size
        vectors = np.linalg.qr(now)[0]
    else:
        raise ArithmeticError("the principal components did not settle")
    return values[:wanted], vectors[:, :wanted], images[:, :wanted]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Coordinates of unit variance for every row and component.

    `vectors` has vec_id and x, an array of whole numbers. Returns vec_id, component (from 1, by falling variance), n
    (rows), deviation (n times n the squared distance from the mean, exact; null if it exceeds a long), whitened, explained
    (the component's share of all variance) and identity_error (the greatest entry of the coordinates' covariance minus the
    identity). Rows with another number of entries than most rows are left out, and so are components
    without variance. Equal rows each give their own. Without rows there is no result.
    """
    rows = stored(vectors.select("vec_id", "x"), "vectors")
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)
    length, n = lengths
    rows = rows.where(F.size("x") == length)

    # Sums of whole numbers are exact in doubles up to 2**53, which 50 billion rows don't reach.
    sums = _summed(rows, lambda x: x.sum(axis=0, dtype=float)[:, None], 1)[:, 0]
    mean = sums / n
    trace = float(_summed(rows, lambda x: np.square(x - mean).sum(keepdims=True), 1)[0, 0]) / n

    def covariance(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _summed(rows, product, q.shape[1]) / n

    values, directions, images = principal_components(covariance, length, min(components, length))
    some = values > ROUNDING * length * trace
    values, scaled = values[some], directions[:, some] / np.sqrt(values[some])
    count = len(values)
    error = float(np.abs(scaled.T @ images[:, some] / np.sqrt(values) - np.eye(count)).max()) if count else 0.0
    totals = sums.astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = _rows(batch)
            apart = n * x - totals
            deviation = pa.array(np.square(apart).sum(axis=1), mask=np.square(apart.astype(float)).sum(axis=1) >= 2.0**63)
            row = np.repeat(np.arange(len(x)), count)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(row)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(row), n)),
                "deviation": deviation.take(pa.array(row)),
                "whitened": pa.array(((x - mean) @ scaled).reshape(-1)),
                "explained": pa.array(np.tile(values / trace, len(x))),
                "identity_error": pa.array(np.full(len(row), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(project, schema)
