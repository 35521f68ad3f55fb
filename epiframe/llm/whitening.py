"""Whitened embeddings: their strongest components at unit variance, found by contour integration.

Spark sums up the covariance, a matrix as wide as one vector. Its eigenvectors come from
intervals of eigenvalues: complex shifted solves around an interval, added up as a
quadrature of the contour integral, project random vectors onto the interval's
eigenvectors, and a Rayleigh-Ritz step separates them. The inertia of shifted
matrices says how many eigenvalues an interval holds, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import stored

#: Solves on the upper half of a contour.
NODES = 8
#: Eigenvalues that one contour encloses, unless more are too close to part.
TOGETHER = 4


class Inertia:
    """Counts the eigenvalues of a symmetric matrix below a shift, by the signs of an elimination.

    The matrix is first reflected into three diagonals, so that each count takes
    one pass over them.
    """

    def __init__(self, matrix: np.ndarray):
        left, between = matrix.copy(), []
        for k in range(len(matrix) - 2):
            mirror = left[k + 1 :, k].copy()
            length = np.linalg.norm(mirror)
            between.append(length**2)
            mirror[0] += length if mirror[0] >= 0 else -length
            if length:
                mirror /= np.linalg.norm(mirror)
                rest = left[k + 1 :, k + 1 :]
                moved = rest @ mirror
                moved -= (mirror @ moved) * mirror
                rest -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
        self.between = [0.0, *between, *(left[k, k - 1] ** 2 for k in range(max(len(left) - 1, 1), len(left)))]
        self.diagonal = left.diagonal().tolist()
        self.tiny = 1e-300 + 1e-18 * float(np.abs(matrix).max(initial=0))

    def below(self, shift: float) -> int:
        negative, pivot = 0, 1.0
        for own, square in zip(self.diagonal, self.between):
            pivot = own - shift - square / pivot
            if abs(pivot) < self.tiny:
                pivot = -self.tiny
            negative += pivot < 0
        return negative


def _intervals(inertia: Inertia, count: int, scale: float) -> list[tuple[float, float, int]]:
    """Intervals from the top down with at least ``count`` eigenvalues together: lower end, upper end, how many."""
    found: list[tuple[float, float, int]] = []
    waiting = [(-1.01 * scale, 1.01 * scale, 0, len(inertia.diagonal))]
    while waiting and sum(size for _, _, size in found) < count:
        low, high, under, until = waiting.pop()
        if until - under <= TOGETHER or high - low < 1e-9 * scale:
            if until > under:
                found.append((low, high, until - under))
            continue
        for share in (0.5, 0.47, 0.53, 0.44, 0.56):
            middle = low + share * (high - low)
            between = inertia.below(middle)
            # An eigenvalue right at the border could be counted on either side.
            if between == inertia.below(middle - 1e-11 * scale) == inertia.below(middle + 1e-11 * scale):
                break
        waiting += [(low, middle, under, between), (middle, high, between, until)]
    return found


def _within(matrix: np.ndarray, inertia: Inertia, low: float, high: float, size: int, scale: float) -> np.ndarray:
    """The ``size`` eigenvectors whose eigenvalues lie in an interval, as columns."""
    centre, radius = (low + high) / 2, (high - low) / 2
    # The filter hardly passes eigenvalues beyond twice the radius, so that many vectors are enough.
    width = min(len(matrix), inertia.below(centre + 2 * radius) - inertia.below(centre - 2 * radius) + 2)
    vectors = np.random.default_rng(5).normal(size=(len(matrix), width))
    turns, weights = np.polynomial.legendre.leggauss(NODES)
    offsets = radius * np.exp(0.5j * np.pi * (turns + 1))
    for _ in range(50):
        solves = (weight * offset * np.linalg.solve((centre + offset) * np.eye(len(matrix)) - matrix, vectors) for weight, offset in zip(weights, offsets))
        basis = np.linalg.qr(sum(solves).real / 2)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        inside = np.flatnonzero((values >= low) & (values < high))
        error = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max(initial=0)
        if len(inside) == size and error <= 1e-14 * scale * len(matrix):
            return vectors[:, inside]
    raise ArithmeticError(f"{len(inside)} of {size} eigenvalues between {low} and {high} found, error {error}")


def strongest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``count`` eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Components without variance, up to rounding, are left out.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if scale == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    inertia = Inertia(matrix)
    parts = [_within(matrix, inertia, low, high, size, scale) for low, high, size in _intervals(inertia, min(count, len(matrix)), scale)]
    basis = np.linalg.qr(np.hstack(parts))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(values)[::-1][:count]
    order = order[values[order] > 1e-12 * scale]
    return values[order], basis @ turned[:, order]


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(table: DataFrame, column: str, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, sum and sum of products of a vector column around a centre. Tasks add up their rows; Spark adds up the tasks."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros((len(centre) + 1, len(centre)))
        for batch in batches:
            if batch.num_rows:
                own = _rows(batch.column(column)) - centre
                count += len(own)
                total[0] += own.sum(axis=0)
                total[1:] += own.T @ own
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array([count] * len(total)), pa.array(list(total))], ["line", "count", "numbers"])

    lines = table.select(column).mapInArrow(partial, "line long, count long, numbers array<double>")
    summed = lines.groupBy("line").agg(F.sum("count").alias("count"), *(F.sum(F.col("numbers")[k]).alias(f"s{k}") for k in range(len(centre))))
    found = np.array([tuple(row)[1:] for row in summed.orderBy("line").collect()])
    return int(found[0, 0]), found[0, 1:], found[1:, 1:]


def whitened_vectors(vectors: DataFrame, components: int = 8, fineness: int = 1024, offset: int = 100_000) -> DataFrame:
    """Project vectors on the strongest components of their covariance, each scaled to variance 1.

    ``vectors`` needs ``vec_id`` and ``embedding``. Entries are first made whole
    numbers, ``floor(fineness * entry) + offset``, so that sums are exact and reruns
    agree. Rows are left out if their vector is NULL or empty or holds NULL or
    non-finite entries; repeated rows count each time. All others must have the same
    number of entries.

    Returns one row per vector and component (``component`` from 1, by falling
    variance): ``vec_id``, ``component``, ``n`` (vectors), ``deviation`` (squared
    distance from the mean times ``n`` squared, exact; NULL beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the whole variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from the
    identity at most). There are fewer components if the others have no variance.
    """
    entry = lambda one: F.floor(one.cast("double") * fineness).cast("long") + offset
    usable = F.expr("size(embedding) > 0 and forall(embedding, one -> one is not null and abs(double(one)) < double('infinity'))")
    whole = stored(vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", entry).alias("entries")), "entries")
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    first = whole.select(F.size("entries")).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], f"{result}, identity_error double")
    count, *sums = whole.agg(F.count("*"), *(F.sum(F.col("entries")[k]) for k in range(first[0]))).first()
    # Around the whole number next to the mean, products are small and their sums exact.
    near = np.array([round(one / count) for one in sums], np.int64)
    rest = np.array([one - count * int(middle) for one, middle in zip(sums, near)]) / count
    covariance = _moments(whole, "entries", near)[2] / count - np.outer(rest, rest)
    variances, directions = strongest_components(covariance, components)
    shares, scaled = variances / covariance.trace(), directions / np.sqrt(variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            entries = _rows(batch.column("entries"))
            apart = [sum((count * own - total) ** 2 for own, total in zip(row, sums)) for row in entries.tolist()]
            deviation = pa.array([one if one < 2**63 else None for one in apart], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, pa.array(list((entries - near - rest) @ scaled), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    projected = stored(whole.mapInArrow(project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    if len(variances):
        _, total, products = _moments(projected, "whitened", np.zeros(len(variances)))
        error = float(np.abs(products / count - np.outer(total, total) / count**2 - np.eye(len(variances))).max())
    else:
        error = 0.0
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, shares.tolist())), F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest components of all embeddings, whitened."""
    return whitened_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
