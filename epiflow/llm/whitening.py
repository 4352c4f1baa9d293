"""Whitening of embeddings: uncorrelated components of unit variance, from a covariance computed in parallel."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.eigen import leading_eigenpairs
from epiflow.llm.tables import saved
from epiflow.session import ship_package

COMPONENTS = 16
LEAST_VARIANCE = 1e-12  # share of the total variance below which a component counts as constant


@dataclass
class Whitening:
    """What whitening learns from ``n`` distinct vectors; its size depends on their length alone."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # unit eigenvectors of the covariance as rows
    variances: np.ndarray
    explained: np.ndarray  # each component's share of the total variance
    identity_error: float = 0.0  # largest deviation of the whitened vectors' covariance from the identity

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def complete_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has the table's usual length and only finite numbers.

    The usual length is the most frequent one among such vectors (the greatest
    of several); null and empty vectors never count.
    """
    value = F.col(column)
    number = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    sound = rows.where(F.coalesce((F.size(value) > 0) & number, F.lit(False)))
    usual = sound.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size(value) == (usual["size"] if usual else 0))


def _sums(fit: DataFrame, kind: str) -> tuple[int, np.ndarray]:
    """The number of vectors, and the sum of each of their dimensions."""

    def partial(batches):
        total, n = 0, 0
        for batch in batches:
            if len(batch):
                total, n = total + _matrix(batch.column(0)).sum(axis=0), n + len(batch)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total), pa.array([n] * len(total))], ["i", "s", "n"])

    of_dimension = fit.mapInArrow(partial, f"i long, s {kind}, n long").groupBy("i").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    rows = of_dimension.orderBy("i").collect()
    return (rows[0].n if rows else 0), np.array([r.s for r in rows])


def _covariance(fit: DataFrame, n: int, view) -> np.ndarray:
    """The covariance of ``view(vectors)``, whose mean is zero.

    Each task adds up one matrix, of which equal entries are then summed.
    """

    def partial(batches):
        total = None
        for batch in batches:
            if len(batch):
                seen = view(_matrix(batch.column(0)))
                total = seen.T @ seen + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "s"])

    entries = fit.mapInArrow(partial, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    out = np.zeros((int(entries.j.max()) + 1,) * 2)
    out[entries.i, entries.j] = out[entries.j, entries.i] = entries.s / n
    return out


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors in ``column``; none if there are none.

    Vectors are arrays of equal length without nulls (see ``complete_vectors``)
    of longs, whose sums are exact, or of doubles. Copies count once, so that a
    vector found often has no more weight than another. Constant components are
    left out: there may be fewer than asked for. The driver holds one square
    matrix of a vector's length.
    """
    ship_package(vectors.sparkSession)
    kind = vectors.schema[column].dataType.elementType.simpleString()
    fit = saved(vectors.select(column).distinct(), "distinct-vectors")
    n, sums = _sums(fit, kind)
    if not n:
        return None
    mean = sums / n
    covariance = _covariance(fit, n, lambda x: x - mean)
    total = np.trace(covariance)
    values, axes = leading_eigenpairs(covariance, components)
    kept = values > LEAST_VARIANCE * total
    found = Whitening(n, sums, axes[kept], values[kept], values[kept] / (total or 1))
    if kept.any():
        found.identity_error = float(np.abs(_covariance(fit, n, found.apply) - np.eye(kept.sum())).max())
    return found


def whitened(rows: DataFrame, whitening: Whitening, column: str = "embedding") -> DataFrame:
    """``rows`` with an array ``whitened``, the vector's components in falling order of variance."""
    ship_package(rows.sparkSession)
    place = rows.columns.index(column)

    def project(batches):
        for batch in batches:
            out = whitening.apply(_matrix(batch.column(place))) if len(batch) else np.zeros((0, 1))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * out.shape[1]
            names = [*batch.schema.names, "whitened"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, out.reshape(-1))], names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("whitened").schema)
    return rows.drop("whitened").mapInArrow(project, f"{fields}, whitened array<double>")
