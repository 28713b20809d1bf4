"""Whitening embeddings: principal components with unit variance.

Equal vectors are grouped first.  Means and covariance are fitted on the
distinct vectors, each weighted by 1 or by its number of copies; each distinct
vector is whitened once, and every row gets its vector's result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.llm.common import python_ready, settle
from supplywise.sources.erp import table_path

COMPONENTS = 16
# Embeddings are put on a grid of this many steps per unit, moved so that they are positive.
GRID, SHIFT = 64, 1_000_000
# Grid values have to fit 64-bit integers.
LARGEST = 2.0**61
# A vector with more than this share of all rows is joined in several tasks; fewer than its inverse can be so frequent.
HOT_SHARE = 0.001
# Variance below this share of the largest is rounding noise.
NOISE = 1e-12

RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def on_grid(vector: Column) -> Column:
    """An embedding as 64-bit integers; null if it is null or empty, or has entries that are null, not finite or beyond the grid."""
    steps = F.transform(vector, lambda c: c.cast("double") * GRID)
    fits = F.forall(steps, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(steps, lambda c: F.floor(c).cast("long") + SHIFT))


def _blocks(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its vectors as the rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _within(values: np.ndarray, factor: int) -> np.ndarray:
    """``values`` as they are if products with ``factor`` fit 64 bits, else as Python's integers."""
    return values if int(np.abs(values).max(initial=0)) * factor < 2**62 else values.astype(object)


def _summed(rows: DataFrame, kind: str) -> np.ndarray:
    """Sum of the vectors of all tasks, per place; as many numbers reach the driver as one vector has."""
    places = rows.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    found = places.orderBy("at").collect()
    return np.array([int(r.value) if kind == "exact" else r.value for r in found], dtype=object if kind == "exact" else float)


def _sums(groups: DataFrame) -> list[int]:
    """Exact weighted sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch, x in _blocks(batches):
            weight = batch.column("weight").to_numpy()
            block = (_within(x, int(weight.sum())) * weight[:, None]).sum(axis=0).astype(object)
            total = block if total is None else total + block
        if total is not None:
            decimals = pa.array([[str(v) for v in total]], pa.list_(pa.string()))
            yield pa.record_batch([decimals], names=["sums"])

    found = groups.select("x", "weight").mapInArrow(add, "sums array<string>")
    return list(_summed(found.select(F.col("sums").cast("array<decimal(38,0)>").alias("sums")), "exact"))


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exactly, from small numbers: whole parts of the means are taken off before multiplying."""
    whole = np.array([s // n for s in sums], dtype=np.int64)
    rest = np.array([s % n for s in sums], dtype=np.int64)
    return _within(x - whole, n) * n - rest


def _products(groups: DataFrame, column: str, centre: tuple[int, list[int]] | None = None) -> np.ndarray:
    """Weighted sum of the outer products of the vectors in ``column`` with themselves, after centring."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch, x in _blocks(batches, column):
            d = x if centre is None else (_centred(x, *centre) / centre[0]).astype(float)
            total = total + (d * batch.column("weight").to_numpy()[:, None]).T @ d
        if not np.isscalar(total):
            yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

    sums = _summed(groups.select(column, "weight").mapInArrow(add, "sums array<double>"), "float")
    return sums.reshape(int(len(sums) ** 0.5), -1)


def _directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and unit vectors of the first components; each vector's largest entry is positive."""
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0)
    return variances, vectors * np.sign(largest)


def whiten(rows: DataFrame, id_col: str, vector: Column, components: int = COMPONENTS, by_copies: bool = False) -> DataFrame:
    """Whiten vectors of 64-bit integers: one row per input row and component, in the order of falling variance.

    ``n`` is the fit's total weight, ``deviation`` the vector's exact sum of
    squared distances from the mean, each times n (null beyond 64 bits),
    ``explained`` the component's share of all variance, and
    ``identity_error`` how far the whitened fit vectors are from unit
    variance without correlation.  Rows with a null vector, or with one of
    another length than most distinct vectors have, are left out.  Components
    without variance have whitened values of 0 and don't count as an error.

    A covariance matrix and sums go through the driver; their size depends on
    the number of dimensions only.
    """
    spark = rows.sparkSession
    python_ready(spark)
    result = f"{id_col} long, {RESULT}"
    # The key stands for the vector in the join, so vectors are shuffled once, after equal ones have met within each task.
    key = F.unhex(F.sha2(F.concat_ws(",", F.col("x").cast("array<string>")), 256))
    given = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("x")).where("x IS NOT NULL")
    groups = settle(given.groupBy("x").agg(F.count("*").alias("copies")).withColumn("key", key))
    lengths = groups.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"), F.sum("copies").alias("copies"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return spark.createDataFrame([], result)
    groups = groups.where(F.size("x") == most.length).withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long"))

    n = most.copies if by_copies else most.n
    sums = _sums(groups)
    covariance = _products(groups, "x", (n, sums)) / n
    variances, vectors = _directions(covariance, components)
    real = variances > max(NOISE * variances[0], 0)
    scale = np.divide(1, np.sqrt(np.where(real, variances, 1)), where=real, out=np.zeros(len(real)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches):
            exact = _centred(x, n, sums)
            squares = (_within(exact, int(np.abs(exact).max(initial=0)) * len(sums)) ** 2).sum(axis=1)
            deviation = [int(s) if s < 2**63 else None for s in squares]
            whitened = (exact / n).astype(float) @ vectors * scale
            arrays = [batch.column("key"), batch.column("copies"), batch.column("weight"), pa.array(deviation, pa.int64()),
                      pa.array(list(whitened), pa.list_(pa.float64()))]
            yield pa.record_batch(arrays, names=["key", "copies", "weight", "deviation", "whitened"])

    done = groups.select("key", "copies", "weight", "x").mapInArrow(project, "key binary, copies long, weight long, deviation long, whitened array<double>")
    done = settle(done)
    # The whitened values' own covariance, as a check of the whole computation.
    spread = _products(done, "whitened") / n
    error = float(np.abs(spread - np.eye(len(real)))[np.ix_(real, real)].max(initial=0))

    total = covariance.trace()
    shares = F.array(*[F.lit(float(v / total) if total > 0 else 0.0) for v in variances])
    joined = _join_copies(given.select("id", key.alias("key")), done, most.copies)
    each = joined.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def _join_copies(rows: DataFrame, done: DataFrame, total: int) -> DataFrame:
    """Give every row its vector's result; rows of a very frequent vector are spread over several tasks."""
    limit = max(1, int(total * HOT_SHARE))
    spread = F.floor(F.col("copies") / limit).cast("int")
    # At most 1 / HOT_SHARE keys have that many rows, so this list is small whatever the table's size.
    hot = F.broadcast(done.where(F.col("copies") > limit).select("key", spread.alias("parts")))
    rows = rows.join(hot, "key", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts") + 1), F.lit(0)).cast("int"))
    parts = F.sequence(F.lit(0), F.when(F.col("copies") > limit, spread).otherwise(0))
    done = done.select("key", "deviation", "whitened", F.explode(parts).alias("part"))
    return rows.join(done, ["key", "part"])


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every usable row of ``embeddings``."""
    return whiten(spark.read.parquet(table_path(root, "embeddings")), "vec_id", on_grid(F.col("embedding")))
