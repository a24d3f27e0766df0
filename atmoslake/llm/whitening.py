"""Whiten embeddings: independent components of variance one, the widest first.

Covariances come from variances alone: as var(a + b) = var(a) + var(b) +
2 cov(a, b), tasks only sum up squares, of every dimension and of the sum of
every two.  Entries are first made whole numbers, in steps of `1 / SCALE`, and
centred near their mean, so the sums are exact and hence the same on every run
and for every order of the rows.  The matrix has the size of one vector squared;
its eigenvectors are found on the driver.

Defined cases: vectors that are null, empty or hold a null or non-finite entry
are left out, as are those whose length isn't the most common one; repeated
vectors count once in the fit and are all returned; a component without
variance has null as its value; without vectors there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.llm.staging import stored, unused_name

SCALE = 256
COMPONENTS = 4
#: Vectors handled at once.
BLOCK = 4096
INT64 = 2**63 - 1


@dataclass
class Whitening:
    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def whole_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    """The usable rows, with their vector in whole steps as `steps`."""
    entries = F.transform(column, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    usable = embeddings.where(F.coalesce(finite, F.lit(False)) & (F.size(column) > 0))
    lengths = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    name = unused_name(embeddings.columns, "steps")
    return (usable.where(F.size(column) == (lengths["length"] if lengths else 0))
            .withColumn(name, F.transform(entries, lambda c: F.floor(c * SCALE).cast("long"))))


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches, each with its vectors as the rows of a matrix."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def wide(x: np.ndarray, largest: int) -> np.ndarray:
    """The matrix in a type in which sums up to `largest` are exact."""
    return x.astype(object) if largest > INT64 else x


def _summed(vectors: DataFrame, centre: list[int] | None) -> dict[tuple[int, int], int]:
    """Sums over all vectors: of each dimension i, as (i, -1), or, given a centre, of the
    squares of its centred entries, as (i, i), and of those of each two dimensions' sum, as (i, j)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], int] = {}
        for _, x in blocks(batches, "steps"):
            z = x.astype(object) - np.array(centre, object) if centre and np.abs(x).max() > 2**60 else x - np.array(centre or [0], np.int64)
            most = int(max(abs(z.max()), abs(z.min())))
            z = wide(z, 4 * most * most * len(z) if centre else most * len(z))
            for i in range(z.shape[1]):
                if centre is None:
                    found = {(i, -1): z[:, i].sum()}
                else:
                    pairs = ((z[:, i + 1 :] + z[:, i : i + 1]) ** 2).sum(axis=0)
                    found = {(i, i): (z[:, i] ** 2).sum()} | {(i, i + 1 + k): q for k, q in enumerate(pairs)}
                for key, value in found.items():
                    totals[key] = totals.get(key, 0) + int(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in totals], pa.int32()), pa.array([k[1] for k in totals], pa.int32()),
             pa.array([str(v) for v in totals.values()], pa.string())], ["i", "j", "total"])

    parts = vectors.select("steps").mapInArrow(partial, "i int, j int, total string")
    sums = parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return {(r["i"], r["j"]): int(r["total"]) for r in sums.collect()}


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to distinct vectors of whole numbers (`steps`); None if there are none."""
    n = distinct.count()
    if not n:
        return None
    means = _summed(distinct, None)
    sums = [means[i, -1] for i in range(len(means))]
    centre = [(2 * s + n) // (2 * n) for s in sums]
    left = [s - n * c for s, c in zip(sums, centre, strict=True)]
    squares = _summed(distinct, centre)

    def variance(i: int, j: int) -> int:
        """n * n times the variance of dimension i, or of the sum of dimensions i and j."""
        return n * squares[i, j] - (left[i] if i == j else left[i] + left[j]) ** 2

    size = len(sums)
    covariance = np.zeros((size, size))
    for i in range(size):
        covariance[i, i] = variance(i, i) / n**2
        for j in range(i + 1, size):
            covariance[i, j] = covariance[j, i] = (variance(i, j) - variance(i, i) - variance(j, j)) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    # What is left of a component without variance is rounding.
    values = np.where(values > trace * 1e-12, values, 0.0)
    return Whitening(n, sums, values, vectors, values / trace if trace else np.zeros(len(values)))


def _projected(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """n times the centred vectors, exactly, and their whitened components."""
    bound = model.n * int(max(abs(x.max()), abs(x.min()))) + max(map(abs, model.sums))
    off = wide(x, len(model.sums) * bound * bound) * model.n - np.array(model.sums, object if len(model.sums) * bound * bound > INT64 else np.int64)
    with np.errstate(divide="ignore", invalid="ignore"):
        return off, (off.astype(float) / model.n) @ model.components / np.sqrt(model.eigenvalues)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at most."""
    kept = np.flatnonzero(model.eigenvalues)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(kept) + 1, len(kept)))
        for _, x in blocks(batches, "steps"):
            w = _projected(x, model)[1][:, kept]
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["total"])

    parts = distinct.select("steps").mapInArrow(partial, "total array<double>").select(F.posexplode("total").alias("at", "v"))
    sums = {r["at"]: r["v"] for r in parts.groupBy("at").agg(F.sum("v").alias("v")).collect()}
    if not len(kept):
        return 0.0
    total = np.array([sums[i] for i in range(len(sums))]).reshape(len(kept) + 1, len(kept)) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(kept))).max())


def whitened(embeddings: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Per usable row and component: its whitened value, and how well the component was fitted.

    `deviation` is the squared distance, in steps, of n times the vector from the
    sum of all n distinct ones; null where that needs more than 64 bits.
    """
    schema = ("component int, n long, deviation long, whitened double, explained double, identity_error double")
    vectors = whole_vectors(embeddings.select(F.col(key).cast("long").alias("key"), F.col(column).alias("vector")), "vector").select("key", "steps")
    distinct = stored(vectors.select("steps").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], f"{key} long, {schema}")
    error = identity_error(distinct, model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in blocks(batches, "steps"):
            off, values = _projected(x, model)
            deviation = [int(d) if d <= INT64 else None for d in (off**2).sum(axis=1)]
            for k in range(values.shape[1]):
                there = bool(model.eigenvalues[k])
                yield pa.RecordBatch.from_arrays([
                    part.column("key"), pa.array(np.full(len(x), k + 1, np.int32)), pa.array(np.full(len(x), model.n, np.int64)),
                    pa.array(deviation, pa.int64()), pa.array(values[:, k] if there else [None] * len(x), pa.float64()),
                    pa.array(np.full(len(x), model.explained[k])), pa.array(np.full(len(x), error))],
                    ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(apply, f"key long, {schema}").withColumnRenamed("key", key)
