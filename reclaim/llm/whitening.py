"""Whitening of embeddings: projection on the main axes of their spread, each scaled to variance one.

Every task keeps the eigenvalues and eigenvectors of its own vectors current, one vector at
a time (``spectrum``).  Those of several tasks are combined in rounds, each adding the
eigenvectors of up to ``FAN`` tasks one after the other.  The axes found are then refined by a
Rayleigh-Ritz step over all vectors: the scatter is summed up in the coordinates of these axes,
where it is almost diagonal, and its eigenvectors turn the axes into the final ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from reclaim.llm.spectrum import EPS, Spectrum
from reclaim.sources.stages import Stages

FAN = 8


@dataclass(frozen=True)
class Whitening:
    """The fitted axes, one column each, by falling variance.

    ``sums`` has the sum of every dimension, exact where the vectors hold whole numbers;
    ``total`` is the variance of all dimensions together, ``identity_error`` how far the
    covariance of the whitened vectors is from the identity.
    """

    count: int
    sums: tuple
    variances: np.ndarray
    axes: np.ndarray
    total: float
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.count, self.sums) @ (self.axes / np.sqrt(self.variances))


def usable(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor empty nor holds a null, NaN or infinite entry."""
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return df.where(F.coalesce((F.size(vector) > 0) & F.forall(vector, entry_ok), F.lit(False)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _centred(vectors: np.ndarray, count: int, sums: tuple) -> np.ndarray:
    """Distances from the mean.  The mean's whole part goes first, so large offsets cost no digits."""
    whole = [round(Fraction(s) / count) for s in sums]
    rest = [float(Fraction(s) / count - w) for s, w in zip(sums, whole)]
    return (vectors - np.array(whole, float)) - np.array(rest)


def _summed(rows: DataFrame, vector: str, products: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The ``size`` x ``size`` matrix that ``products`` gives, summed over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                held += products(_matrix(batch[vector]))
        yield pa.RecordBatch.from_arrays([pa.array([held.ravel()], pa.list_(pa.float64()))], ["part"])

    parts = rows.select(vector).mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("place", "part"))
    found = parts.groupBy("place").agg(F.sum("part").alias("part")).collect()
    out = np.zeros(size * size)
    out[[r["place"] for r in found]] = [r["part"] for r in found]
    return out.reshape(size, size)


_SPECTRUM = "task bigint, count bigint, mean binary, axis_values binary, axes binary"


def _packed(task: int, found: Spectrum) -> list:
    return [task, found.count, found.mean.tobytes(), found.values.tobytes(), found.vectors.tobytes()]


def _unpacked(row) -> Spectrum:
    mean, values, axes = (np.frombuffer(row[c]).copy() for c in ("mean", "axis_values", "axes"))
    return Spectrum(int(row["count"]), mean, values, axes.reshape(len(mean), -1))


def _spectrum(rows: DataFrame, vector: str, origin: np.ndarray, stages: Stages) -> Spectrum:
    """The eigenvectors of all rows' scatter, from those of each task."""
    size = len(origin)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.of((row for batch in batches if batch.num_rows for row in _matrix(batch[vector]) - origin), size)
        if found.count:
            yield pa.RecordBatch.from_pylist([dict(zip(("task", "count", "mean", "axis_values", "axes"), _packed(TaskContext.get().partitionId(), found)))])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        rows = [row for _, row in parts.sort_values("task").iterrows()]
        found = _unpacked(rows[0])
        for row in rows[1:]:
            found.merge(_unpacked(row))
        return pd.DataFrame([_packed(rows[0]["task"] // FAN, found)], columns=parts.columns)

    parts = stages.keep(rows.select(vector).mapInArrow(run, _SPECTRUM), "tasks")
    while parts.count() > 1:
        parts = stages.keep(parts.groupBy(F.floor(F.col("task") / FAN)).applyInPandas(merge, _SPECTRUM), "merged")
    return _unpacked(parts.first())


def fit(df: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening:
    """Fit up to ``components`` axes to the vectors of all usable rows, which must be of one length.

    Directions without variance get no axis, so equal vectors, a single one or none give no
    axes.  Repeated rows count as often as they occur.
    """
    rows = usable(df, vector)
    sums = rows.select(F.posexplode(vector).alias("place", "entry")).groupBy("place").agg(
        F.sum("entry").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    if not sums:
        return Whitening(0, (), np.empty(0), np.empty((0, 0)), 0.0)
    if len({r["n"] for r in sums}) > 1:
        raise ValueError(f"the vectors in {vector} differ in length")
    count, totals, size = sums[0]["n"], tuple(r["total"] for r in sums), len(sums)
    origin = np.array([float(round(Fraction(s) / count)) for s in totals])
    start, _ = np.linalg.qr(_spectrum(rows, vector, origin, Stages(df.sparkSession, "whitening")).vectors)

    def scatter(vectors: np.ndarray) -> np.ndarray:
        turned = _centred(vectors, count, totals) @ start
        return turned.T @ turned

    spread = _summed(rows, vector, scatter, size) / count
    values, turn = np.linalg.eigh((spread + spread.T) / 2)
    values, axes = values[::-1], (start @ turn)[:, ::-1]
    some = int((values[:components] > size * EPS * max(values[0], 0)).sum())
    axes = axes[:, :some] * np.sign(axes[np.abs(axes[:, :some]).argmax(0), np.arange(some)])
    found = Whitening(count, totals, values[:some], axes, float(np.trace(spread)))
    if not some:
        return found

    def covariance(vectors: np.ndarray) -> np.ndarray:
        white = found.project(vectors)
        return white.T @ white

    error = np.abs(_summed(rows, vector, covariance, some) / count - np.eye(some)).max()
    return Whitening(count, totals, found.variances, axes, found.total, float(error))


def whiten(df: DataFrame, fitted: Whitening, vector: str = "embedding", output: str = "whitened") -> DataFrame:
    """The usable rows with the column ``output``: their whitened vector, one entry per axis.

    All columns stay; one that is named like ``output`` is replaced.
    """
    rows = usable(df, vector).drop(output)
    schema = StructType([*rows.schema.fields, StructField(output, ArrayType(DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = fitted.project(_matrix(batch[vector]))
                edges = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                column = pa.ListArray.from_arrays(pa.array(edges), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, output])

    return rows.mapInArrow(run, schema)
