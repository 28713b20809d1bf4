"""Approximate nearest neighbours along shifted space-filling curves.

Several Hilbert curves, each through its own rotated and shifted projection
of the vectors, put similar vectors close together in a line.  Every line is
cut into windows of equal length; a query is compared with its own window and
those beside it on each curve, and the nearest of all are kept.  How many
curves and windows that takes is measured on some queries, whose true
neighbours a full pass finds.  Vectors without structure can't be put in any
useful line: then every query is compared with all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplywise.llm.common import python_ready, settle
from supplywise.sources.erp import table_path

CURVES = 12
AXES, AXIS_BITS = 8, 7
# A window has at least this many vectors.  It grows with the root of their number, so that neither the windows nor their
# length get out of hand, up to this many components.
WINDOW, WINDOW_GROWTH, WINDOW_VALUES = 400, 12, 1 << 22
# Queries that set how far to look, and the share of their neighbours that has to be found.
TRIED, TRIED_RECALL = 200, 0.95
# Rows that set the centre and the main directions of the projections.
FIT_ROWS = 5_000
SEED = 20


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of non-negative integer coordinates.

    The coordinates' bits are corrected from the top down, one bit plane at a
    time, for the reflections and exchanges of axes made so far.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            high = (x[axis] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] & (1 << level)) > 0, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def _fit(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, main directions and their spread, from at most ``FIT_ROWS`` vectors chosen by hash."""
    sample = vectors.orderBy(F.xxhash64("vector"), "vector").limit(FIT_ROWS).select("vector").collect()
    points = np.array([r[0] for r in sample], dtype=float)
    centre = points.mean(axis=0)
    _, spread, directions = np.linalg.svd(points - centre, full_matrices=False)
    return centre, directions, np.maximum(spread / np.sqrt(len(points)), 1e-12)


def _curve_keys(centre: np.ndarray, directions: np.ndarray, spread: np.ndarray) -> Callable[[pd.Series], pd.Series]:
    """A function from vectors to their keys on all curves."""
    rng = np.random.default_rng(SEED)
    curves = []
    for _ in range(CURVES):
        turn = np.linalg.qr(rng.normal(size=(len(directions), len(directions))))[0][:AXES]
        # Directions with more spread weigh more; the width is the spread along each axis.
        width = np.sqrt((turn**2 * spread**4).sum(axis=1))
        curves.append(((turn * spread) @ directions / width[:, None], rng.random(len(turn))))

    def keys(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        points = np.stack(vectors.to_numpy()).astype(float) - centre
        columns = []
        for axes, shift in curves:
            # Four spreads to either side fill the grid; the shift moves the cell borders.
            cells = np.floor((points @ axes.T / 8 + 0.5) * (1 << AXIS_BITS) + shift)
            columns.append(hilbert_keys(np.clip(cells, 0, (1 << AXIS_BITS) - 1), AXIS_BITS))
        return pd.Series(list(np.stack(columns, axis=1)))

    return keys


def _closest(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances of the ``k`` points nearest to each query, smaller ids first among equals."""
    sizes = (points**2).sum(axis=1)
    for at in range(0, len(queries), 64):
        block = queries[at : at + 64]
        own = (block**2).sum(axis=1)[:, None]
        rough = own + sizes - 2 * block @ points.T
        # Products round off, so all points that may be among the nearest are measured again.
        limit = np.partition(rough, min(k, len(points)) - 1, axis=1)[:, min(k, len(points)) - 1, None]
        limit = limit + 8 * points.shape[1] * np.finfo(float).eps * (own + sizes.max())
        for query, far in zip(block, rough > limit):
            near = np.flatnonzero(~far)
            distance = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], distance))[:k]
            yield near[order], distance[order]


def _compare(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The ``k`` nearest ids of a window's vectors to each query vector that looks into it."""

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        queries, held = rows[asks], rows[~asks]
        out = {"point": [], "vec_id": [], "score": []}
        if len(queries) and len(held):
            points = np.stack(held["vector"].to_numpy()).astype(float)
            ids = held["ids"].to_numpy()
            first = np.array([i[0] for i in ids])
            vectors = np.stack(queries["vector"].to_numpy()).astype(float)
            for query, (order, distance) in zip(queries["point"], _closest(points, first, vectors, k)):
                found = sorted((d, i) for j, d in zip(order, distance) if np.isfinite(d) for i in ids[j])[:k]
                out["point"] += [query] * len(found)
                out["vec_id"] += [i for _, i in found]
                out["score"] += [d for d, _ in found]
        return pd.DataFrame(out)

    return nearest


def _how_far(points: DataFrame, asked: DataFrame, windows: DataFrame, count: int, k: int) -> tuple[int, int]:
    """On how many curves, and how many of the ``count`` windows to either side, queries have to look."""
    tried = asked.orderBy(F.xxhash64("vector"), "vector").limit(TRIED).select("point", "vector").collect()
    names, vectors = [r.point for r in tried], np.array([r.vector for r in tried], dtype=float)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            held, ids = np.stack(batch["vector"].to_numpy()).astype(float), batch["vec_id"].to_numpy()
            for name, (order, distance) in zip(names, _closest(held, ids, vectors, k + 1)):
                yield pd.DataFrame({"query": name, "point": batch["point"].to_numpy()[order], "vec_id": ids[order], "score": distance})

    found = points.select("point", F.col("ids")[0].alias("vec_id"), "vector").mapInPandas(nearest, "query long, point long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    true = found.where("point <> query").withColumn("place", place).where(F.col("place") <= k).select("query", "point")
    own = windows.select(F.col("point").alias("query"), "curve", F.col("window").alias("own"))
    gaps = true.join(windows, "point").join(own, ["query", "curve"]).select("query", "point", "curve", F.abs(F.col("window") - F.col("own")).alias("gap"))
    gaps = gaps.toPandas().pivot(index=["query", "point"], columns="curve", values="gap").to_numpy()
    # One curve with all its windows is the full comparison.
    cost, best = count, (1, count)
    for curves in range(1, gaps.shape[1] + 1):
        gap = np.sort(gaps[:, :curves].min(axis=1))
        reach = int(gap[math.ceil(TRIED_RECALL * len(gap)) - 1])
        if curves * (2 * reach + 1) < cost:
            cost, best = curves * (2 * reach + 1), (curves, reach)
    return best


def nearest_neighbours(
    embeddings: DataFrame, every: int = 100, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors, by Euclidean distance, of each vector whose id is a multiple of ``every``.

    Returns query_id, rank (from 1), vec_id and score, nearest first and
    smaller ids first among equals; fewer rows where there are fewer vectors.
    Vectors that are null, all zero, or hold null or non-finite components,
    and rows without an id, take no part; all others need the same length.
    A repeated id with the same vector counts once.  Equal vectors are one
    point on the curves, searched once, and each of their queries gets the
    point's answer without its own id.
    """
    spark = embeddings.sparkSession
    python_ready(spark)
    vectors = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    unique = vectors.where(F.col("vec_id").isNotNull() & usable).dropDuplicates(["vec_id", "vector"])
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    # Of equal vectors only the k + 1 smallest ids can be results.
    few = unique.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    points = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = settle(points.withColumn("point", F.monotonically_increasing_id()))
    if points.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = unique.where(F.col("vec_id") % every == 0).join(points.select("vector", "point"), "vector")
    queries = settle(queries.select("point", F.col("vec_id").alias("query_id")))
    keys = F.pandas_udf(_curve_keys(*_fit(points)), "array<long>")
    placed = settle(points.select("point", F.col("ids")[0].alias("vec_id"), F.posexplode(keys("vector")).alias("curve", "key")))
    total = points.count()
    length = min(max(WINDOW, int(WINDOW_GROWTH * total**0.5)), max(WINDOW_VALUES // len(points.first()["vector"]), 1))
    count = -(-total // length)
    windows = settle(_windows(placed, length))
    asked = points.join(queries.select("point").distinct(), "point", "left_semi")
    curves, reach = _how_far(points, asked, windows, count, k) if count > 1 and not queries.isEmpty() else (1, 0)
    windows = windows.where(F.col("curve") < curves)
    located = points.join(windows, "point")
    held = located.select("curve", "window", F.lit(False).alias("asks"), "point", "ids", "vector")
    around = F.explode(F.sequence(F.greatest(F.col("window") - reach, F.lit(0)), F.least(F.col("window") + reach, F.lit(count - 1))))
    asked = asked.join(windows, "point").select("curve", around.alias("window"), F.lit(True).alias("asks"), "point", "ids", "vector")
    # One more than asked for, as a query may find itself.
    found = held.unionByName(asked).groupBy("curve", "window").applyInPandas(_compare(k + 1), "point long, vec_id long, score double")
    order = Window.partitionBy("point").orderBy("score", "vec_id")
    best = found.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    others = queries.join(best, "point").where("vec_id <> query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _windows(placed: DataFrame, length: int) -> DataFrame:
    """Cut every curve into windows of ``length`` vectors.

    Rows are numbered within ranges of keys and each range starts where the
    one before it ends, so no task sorts a whole curve and a window does not
    depend on how Spark deals the rows.
    """
    ranges = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = placed.groupBy("curve").agg(F.percentile_approx("key", shares, 100 * ranges).alias("cuts"))
    ranged = placed.join(F.broadcast(cuts), "curve")  # one row per curve
    ranged = settle(ranged.withColumn("range", F.size(F.filter("cuts", lambda c: c <= F.col("key")))).drop("cuts"))
    earlier = Window.partitionBy("curve").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("curve", "range").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    number = F.row_number().over(Window.partitionBy("curve", "range").orderBy("key", "vec_id", "point")) - 1
    numbered = ranged.withColumn("number", number).join(counts.drop("count"), ["curve", "range"])
    return numbered.select("point", "curve", F.floor((F.col("before") + F.col("number")) / length).alias("window"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector of ``embeddings``, against all vectors."""
    return nearest_neighbours(spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding"))
