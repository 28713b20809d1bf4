"""Distributed ranking, running sums and exact quantiles.

A window without ``partitionBy`` (or partitioned by a key holding a third of
the rows) sends everything to one task.  These helpers work in parallel:

1. range-partition on ``(group..., value)``, so a hot group is split over
   several slices;
2. add up inside each slice with a window;
3. add what the group's earlier slices hold -- a table with at most one row
   per slice and group.

Where ties share a rank, only the distinct values are sorted, each with its
number of rows, so a mass of equal values is one row from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplywise.session import checkpoint_root

_KEY, _SLICE, _COUNT, _UPTO = "_rk_key", "_rk_slice", "_rk_count", "_rk_upto"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _with_running_sums(rows: DataFrame, by: list[str], order: list[str], sums: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add each of ``sums``: the total over the group's rows up to and including this one (NULL order keys last)."""
    ordered = [F.col(c).asc_nulls_last() for c in order]
    keys = [F.col(c).asc_nulls_last() for c in by] + ordered
    # Without a forced count, AQE may coalesce the range partitions of a small input.
    ranged = rows.repartitionByRange(partitions, *keys) if partitions else rows.repartitionByRange(*keys)
    # Slices are cut by a sample of the rows; stored, they stay the same for the totals and the rows.
    checkpoint_root(rows.sparkSession)
    sliced = ranged.withColumn(_SLICE, F.spark_partition_id()).checkpoint(eager=True)
    totals = sliced.groupBy(_SLICE, *by).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    earlier = Window.partitionBy(*by).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(_SLICE, *by, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums])
    within = Window.partitionBy(_SLICE, *by).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.select("*", *[F.sum(c).over(within).alias(f"_within_{name}") for name, c in sums.items()])
    joined = _null_safe_join(summed, before, [_SLICE, *by])
    return joined.select(*rows.columns, *[(F.col(f"_before_{name}") + F.col(f"_within_{name}")).alias(name) for name in sums])


def cumulative_counts(df: DataFrame, by: list[str], value_col: str, partitions: int | None = None) -> DataFrame:
    """Distinct values per group with their ``_rk_count`` rows and ``_rk_upto``, the rows that are not greater."""
    counted = df.groupBy(*by, value_col).agg(F.count(F.lit(1)).alias(_COUNT))
    return _with_running_sums(counted, by, [value_col], {_UPTO: F.col(_COUNT)}, partitions)


def rank_within(
    df: DataFrame,
    by: list[str],
    order_col: str,
    out_col: str,
    method: str = "min",
    descending: bool = False,
    tiebreak: list[str] | None = None,
    partitions: int | None = None,
    running_sum: tuple[str, str] | None = None,
) -> DataFrame:
    """Add ``out_col`` (bigint): the 1-based rank of ``order_col`` within each ``by`` group.

    ``method="min"`` gives ties the lowest rank (1, 1, 3), like SQL ``rank()``;
    ``method="row"`` numbers rows (1, 2, 3), ordering ties by ``tiebreak``.
    ``descending`` ranks the largest value first.  NULL values sort last.
    ``running_sum=(value, out)``, for row numbers only, also adds ``out``: the
    sum of ``value`` over the group's rows up to and including this one in
    rank order (NULL as 0).
    """
    by = list(by)
    base = df.withColumn(_KEY, -F.col(order_col) if descending else F.col(order_col))
    if method == "row":
        sums = {out_col: F.lit(1).cast("bigint")}
        if running_sum:
            sums[running_sum[1]] = F.coalesce(F.col(running_sum[0]).cast("double"), F.lit(0.0))
        return _with_running_sums(base, by, [_KEY, *(tiebreak or [])], sums, partitions).drop(_KEY)
    if running_sum:
        raise ValueError("running sums need method='row'")
    ranks = cumulative_counts(base, by, _KEY, partitions)
    ranks = ranks.select(*by, _KEY, (F.col(_UPTO) - F.col(_COUNT) + 1).alias(out_col))
    return _null_safe_join(base, ranks, [*by, _KEY]).drop(_KEY)


def _lerp(lo, hi, t):
    """Linear interpolation written as NumPy does it (exact at both ends)."""
    diff = hi - lo
    return F.when(t >= 0.5, hi - diff * (1.0 - t)).otherwise(lo + diff * t)


def exact_quantiles(df: DataFrame, by: list[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position ``p (n - 1)``.

    Unlike ``percentile``, no group is gathered into one task: distinct
    values are counted in parallel, and of them only those at the two
    places around each position are kept.  NULL values are ignored.  Returns
    ``by``, one column per entry of ``probs`` and ``value_count``.
    """
    by = list(by)
    counted = cumulative_counts(df.filter(F.col(value_col).isNotNull()).select(*by, F.col(value_col).alias("_q_v")), by, "_q_v")
    totals = counted.groupBy(*by).agg(F.max(_UPTO).alias("value_count"))
    rows = _null_safe_join(counted, totals, by) if by else counted.crossJoin(totals)

    def at(place: Column) -> Column:
        """The value at a 0-based place of the group's sorted rows."""
        holds = (F.col(_UPTO) - F.col(_COUNT) <= place) & (place < F.col(_UPTO))
        return F.max(F.when(holds, F.col("_q_v")))

    found = []
    for name, p in probs.items():
        place = F.lit(float(p)) * (F.col("value_count") - 1)
        found += [at(F.floor(place)).alias(f"_lo_{name}"), at(F.ceil(place)).alias(f"_hi_{name}")]
    ends = rows.groupBy(*by, "value_count").agg(*found)

    def between(name: str, p: float) -> Column:
        place = F.lit(float(p)) * (F.col("value_count") - 1)
        return _lerp(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), place - F.floor(place)).alias(name)

    return ends.select(*by, "value_count", *[between(name, p) for name, p in probs.items()])


def least_reached(df: DataFrame, by: list[str], value_col: str, share: float) -> DataFrame:
    """Per group, the smallest value that at least ``share`` of the group's rows don't exceed."""
    counted = cumulative_counts(df, by, value_col)
    rows = _null_safe_join(counted, counted.groupBy(*by).agg(F.max(_UPTO).alias("_rk_total")), by)
    return rows.filter(F.col(_UPTO) >= F.lit(share) * F.col("_rk_total")).groupBy(*by).agg(F.min(value_col).alias(value_col))
