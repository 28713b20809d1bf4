"""Trailing demand summaries per SKU and warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplywise.functions.columns import scalar

PAIR = ["sku_id", "warehouse_id"]
WINDOWS = (30, 90, 365)
# Days of a pair that are shuffled as one row.
DAYS_TOGETHER = 16
# Stands for unknown units there, below any number of units.
UNKNOWN_UNITS = -(1 << 63)


def demand_anchor(demand: DataFrame) -> dt.date:
    """The last demand date of the whole table (not per pair, not today)."""
    return scalar(demand, F.max("demand_date"))


def sku_demand_history(demand: DataFrame, anchor: dt.date | None = None) -> DataFrame:
    """30-, 90- and 365-day totals, daily means and the 90-day deviation per pair.

    Means divide by the window length even when days are missing.  The
    deviation covers the non-NULL units present in the last 90 days and is
    0 with fewer than two of them.

    Plan: the anchor is a literal, so only the last 365 days are read,
    de-duplicated and aggregated; the set of pairs comes from a two-column
    partial aggregate over the rest.  Both sides end up hash-partitioned by
    pair, so the final join adds no exchange.
    """
    a = anchor if anchor is not None else demand_anchor(demand)
    pairs = demand.select(*PAIR).distinct()
    recent = demand.filter(F.col("demand_date") > F.date_sub(F.lit(a), max(WINDOWS)))
    return summarize_demand(recent, pairs, a)


def days_together(demand: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` and ``DAYS_TOGETHER`` days with the units of each day, which removes copies.

    Copies agree on every column, so any of them stands for all.  A table of
    daily rows shuffles few rows this way.
    """
    day, units = F.unix_date("demand_date"), F.coalesce(F.col("units_demanded").cast("bigint"), F.lit(UNKNOWN_UNITS))
    each = [F.max(F.when(F.pmod(day, F.lit(DAYS_TOGETHER)) == i, units)) for i in range(DAYS_TOGETHER)]
    return demand.groupBy(*keys, F.floor(day / DAYS_TOGETHER).alias("_days")).agg(F.array(*each).alias("_units"))


def day_by_day(together: DataFrame) -> DataFrame:
    """The rows of ``days_together`` with a row for every ``demand_date`` again."""
    keys = [c for c in together.columns if c not in ("_days", "_units")]
    each = together.select(*keys, "_days", F.posexplode("_units").alias("_day", "_value")).filter(F.col("_value").isNotNull())
    date = F.date_from_unix_date((F.col("_days") * DAYS_TOGETHER + F.col("_day")).cast("int"))
    return each.select(date.alias("demand_date"), *keys, F.nullif("_value", F.lit(UNKNOWN_UNITS)).alias("units_demanded"))


def summarize_demand(recent: DataFrame, pairs: DataFrame, anchor: dt.date) -> DataFrame:
    """The trailing summary from the rows of the last 365 days (copies allowed) and the set of pairs."""
    a = F.lit(anchor)
    rows = day_by_day(days_together(recent, PAIR))
    in_window = {n: F.col("demand_date") > F.date_sub(a, n) for n in WINDOWS}
    sums = [F.sum(F.when(in_window[n], F.col("units_demanded"))).alias(f"_u{n}") for n in WINDOWS]
    agg = rows.groupBy(*PAIR).agg(
        *sums, F.stddev_samp(F.when(in_window[90], F.col("units_demanded"))).alias("_sd90")
    )
    out = pairs.join(agg, PAIR, "left")
    units = {n: F.coalesce(F.col(f"_u{n}"), F.lit(0)).cast("bigint") for n in WINDOWS}
    return out.select(
        *PAIR,
        a.alias("max_demand_date"),
        *[units[n].alias(f"units_{n}d") for n in WINDOWS],
        *[(units[n] / F.lit(float(n))).alias(f"avg_daily_demand_{n}d") for n in WINDOWS],
        F.coalesce(F.col("_sd90"), F.lit(0.0)).alias("units_std_90d"),
    )


SKU_DEMAND_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_demand_daily),
a AS (SELECT max(demand_date) AS a FROM fact_demand_daily)
SELECT sku_id, warehouse_id, a.a AS max_demand_date,
       CAST(COALESCE(sum(units_demanded) FILTER (WHERE demand_date > a.a - 30), 0) AS BIGINT) AS units_30d,
       CAST(COALESCE(sum(units_demanded) FILTER (WHERE demand_date > a.a - 90), 0) AS BIGINT) AS units_90d,
       CAST(COALESCE(sum(units_demanded) FILTER (WHERE demand_date > a.a - 365), 0) AS BIGINT) AS units_365d,
       COALESCE(sum(units_demanded) FILTER (WHERE demand_date > a.a - 30), 0) / 30.0 AS avg_daily_demand_30d,
       COALESCE(sum(units_demanded) FILTER (WHERE demand_date > a.a - 90), 0) / 90.0 AS avg_daily_demand_90d,
       COALESCE(sum(units_demanded) FILTER (WHERE demand_date > a.a - 365), 0) / 365.0 AS avg_daily_demand_365d,
       COALESCE(stddev_samp(units_demanded) FILTER (WHERE demand_date > a.a - 90), 0) AS units_std_90d
FROM d, a
GROUP BY sku_id, warehouse_id, a.a
"""
