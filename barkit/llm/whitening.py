"""Whitening of embeddings: uncorrelated components of unit variance.

1. Each entry becomes a whole number of 1/``STEPS``, so that sums and
   deviations from the mean are exact however the rows are distributed.
2. Every task reduces its centred rows block by block to a triangular matrix (QR),
   and a tree of tasks reduces those to one.  It has the same singular values and
   right singular vectors as all the rows, without squaring them first.
3. Its singular values and vectors (see ``spectrum``) give the whitening
   directions; this matrix has the size of one vector squared, whatever the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm.common import stored, table
from barkit.llm.spectrum import leading_directions

STEPS = 1024
#: Entries of this size or more count as not finite, so that whole numbers stay exact.
LARGEST = 2.0**30
#: Triangular matrices that one task of the tree reduces to one.
FAN_IN = 16
#: A component whose deviation is below this share of the first one's is rounding noise.
NOISE = 1e-12


class Whitening(NamedTuple):
    """What is fitted: rows, exact sums per dimension, directions as columns, and all variances in falling order."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray

    def deviations(self, numbers: np.ndarray) -> np.ndarray:
        """n times the numbers less the sums: n times the distance from the mean, exactly."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums])
        apart = numbers - whole
        fits = len(whole) * (self.n * (float(np.abs(apart).max(initial=0)) + 1)) ** 2 < 2**62
        return apart.astype(np.int64 if fits else object) * self.n - rest

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        return (self.deviations(numbers) / self.n).astype(float)

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        """The rows' components; NaN where a component has no variance."""
        sizes = np.sqrt(self.variances[: self.directions.shape[1]])
        scale = np.divide(1.0, sizes, out=np.full(len(sizes), np.nan), where=sizes > NOISE * self.variances[0] ** 0.5)
        return self.centred(numbers) @ self.directions * scale


def _numbers(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The usable rows of each batch and their vectors as whole numbers."""
    for batch in batches:
        vectors = batch.column("_vector")
        batch = batch.filter(pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(vectors), dims), False))
        entries = batch.column("_vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
        good = (np.abs(entries) < LARGEST).all(axis=1)  # null entries are NaN here
        if good.any():
            yield batch.filter(pa.array(good)), np.floor(entries[good] * STEPS).astype(np.int64)


def _rows(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"))


def _dimensions(rows: DataFrame) -> int:
    """The most frequent length of a vector, of equally frequent ones the greatest; 0 without vectors."""
    lengths = rows.where("size(_vector) > 0").groupBy(F.size("_vector").alias("dims")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    return found["dims"] if found else 0


def _triangle(rows: DataFrame, dims: int, mean: Whitening) -> np.ndarray:
    """The triangular factor of all centred rows."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, dims))
        for _, numbers in _numbers(batches, dims):
            r = np.linalg.qr(np.vstack([r, mean.centred(numbers)]), mode="r")
        if len(r):
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": [part], "r": [r.ravel()]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        r = np.linalg.qr(np.concatenate(group["r"].to_list()).reshape(-1, dims), mode="r")
        return pd.DataFrame({"part": group["part"].iloc[:1] // FAN_IN, "r": [r.ravel()]})

    parts = stored(rows.mapInArrow(reduce, "part long, r array<double>"), "triangles")
    last = parts.agg(F.max("part")).first()[0]
    while last:
        parts = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(merge, "part long, r array<double>")
        last //= FAN_IN
    r = np.array(parts.first()["r"]).reshape(-1, dims)
    return np.vstack([r, np.zeros((dims - len(r), dims))])


def fit_whitening(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening | None:
    """Fit on all usable rows; None if there are none.

    Usable are vectors of the most frequent length without null, non-finite or huge entries.
    """
    rows = _rows(vectors, id_col, vector_col)
    dims = _dimensions(rows)
    if not dims:
        return None

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, numbers in _numbers(batches, dims):
            sums = {"dim": np.arange(dims), "total": numbers.sum(axis=0), "n": np.full(dims, len(numbers))}
            yield pa.RecordBatch.from_pydict(sums)

    exact = F.sum(F.col("total").cast("decimal(20,0)"))
    sums = rows.mapInArrow(add, "dim long, total long, n long").groupBy("dim").agg(exact.alias("total"), F.sum("n").alias("n"))
    sums = sums.orderBy("dim").collect()  # one row per dimension
    if not sums:
        return None
    mean = Whitening(sums[0]["n"], [int(r["total"]) for r in sums], np.empty((dims, 0)), np.empty(0))
    squares, directions = leading_directions(_triangle(rows, dims, mean), components)
    return mean._replace(directions=directions, variances=squares / mean.n)


def whiten(
    vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per usable row: the id, ``deviation`` and ``whitened``, an array with a value per component.

    ``deviation`` is the exact sum over the dimensions of (n * number - sum)^2, where
    a number is an entry in steps of 1/``STEPS``.  A component without variance is
    null.  Null and empty vectors, those of another length, and those with null,
    non-finite or huge entries have no row; repeated rows have one each.
    """
    rows = _rows(vectors, id_col, vector_col)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = pa.decimal128(38, 0)
        for batch, numbers in _numbers(batches, len(fitted.sums)):
            squares = (fitted.deviations(numbers) ** 2).sum(axis=1)
            whole = pa.array(squares).cast(exact) if squares.dtype != object else pa.array(map(Decimal, squares), exact)
            values = fitted.whitened(numbers)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), whole, whitened], ["_id", "deviation", "whitened"])

    id_type = rows.schema["_id"].dataType.simpleString()
    found = rows.mapInArrow(transform, f"_id {id_type}, deviation decimal(38,0), whitened array<double>")
    return found.withColumnRenamed("_id", id_col)


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest difference of an entry of the components' covariance from the identity.

    The components' means are zero.  Those without variance don't count; null if none is left.
    """
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    value = [F.get("whitened", F.lit(i)) for i in range(components)]
    found = whitened.agg(*[F.avg(value[i] * value[j]) for i, j in pairs]).first()
    errors = [abs(x - (i == j)) for (i, j), x in zip(pairs, found, strict=True) if x is not None]
    return max(errors, default=None)


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """A row per embedding and component: the whitened value and what the component explains of all variance.

    ``deviation`` is null where it exceeds a long.  Without usable embeddings there are no rows.
    """
    vectors = table(spark, data_dir, "embeddings")
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    rows = stored(whiten(vectors, fitted), "whitened")
    total = fitted.variances.sum()
    shares = [float(v / total) if total else None for v in fitted.variances[: fitted.directions.shape[1]]]
    error = identity_error(rows, len(shares))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(F.array(*[F.lit(s).cast("double") for s in shares]), F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
