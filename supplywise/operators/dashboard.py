"""Queries behind the dashboard pages: each returns a DataFrame over the marts.

NULL group keys are dropped where a page groups by them (region, class,
category, country), since such a group has nothing to show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplywise.functions.ranking import exact_quantiles
from supplywise.operators.staging import stage_demand_forecast

PAIR = ["sku_id", "warehouse_id"]
HISTOGRAM_BINS = 50
FIVE_NUMBERS = {"min_point": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max_point": 1.0}
REORDER_METHODS = {"textbook": "reorder_point_textbook", "optimized": "reorder_point_optimized"}


# Executive overview ----------------------------------------------------------


def executive_kpis(health: DataFrame, otif: DataFrame, recs: DataFrame) -> DataFrame:
    """Stock value, overall OTIF rate, rows at stockout risk, rows to reorder, slow-moving value.

    The three marts are projected to one shape, stacked and aggregated once.
    """
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    h = health.select(
        F.col("on_hand_value_usd").alias("_value"),
        F.when(F.col("is_slow_moving"), F.col("on_hand_value_usd")).alias("_slow"),
        F.when(F.col("stockout_risk_score") >= 0.85, 1).otherwise(0).cast("bigint").alias("_risk"),
        null_l.alias("_otif"), null_l.alias("_ships"), null_l.alias("_reorder"),
    )
    o = otif.select(null_d.alias("_value"), null_d.alias("_slow"), null_l.alias("_risk"),
                    F.col("otif_count").alias("_otif"), F.col("shipment_count").alias("_ships"), null_l.alias("_reorder"))
    r = recs.select(null_d.alias("_value"), null_d.alias("_slow"), null_l.alias("_risk"), null_l.alias("_otif"),
                    null_l.alias("_ships"), F.when(F.col("needs_reorder"), 1).otherwise(0).cast("bigint").alias("_reorder"))
    stacked = h.unionByName(o).unionByName(r)
    return stacked.agg(
        F.sum("_value").alias("total_stock_value"),
        (F.coalesce(F.sum("_otif"), F.lit(0)) / F.greatest(F.coalesce(F.sum("_ships"), F.lit(0)), F.lit(1))).alias(
            "otif_rate"
        ),
        F.coalesce(F.sum("_risk"), F.lit(0)).cast("bigint").alias("at_risk_count"),
        F.coalesce(F.sum("_reorder"), F.lit(0)).cast("bigint").alias("reorder_count"),
        F.coalesce(F.sum("_slow"), F.lit(0.0)).alias("slow_moving_value"),
    )


def otif_trend(otif: DataFrame, months: int = 12) -> DataFrame:
    """Monthly OTIF rate over all warehouses and categories, the latest ``months`` ship months."""
    monthly = otif.groupBy("ship_month").agg(
        (F.sum("otif_count") / F.sum("shipment_count")).alias("otif_rate")
    )
    return monthly.orderBy(F.col("ship_month").desc()).limit(months).orderBy("ship_month")


def inventory_by_abc(health: DataFrame) -> DataFrame:
    """Stock value, mean stockout risk and row count per ABC class (as stored)."""
    return (
        health.filter(F.col("abc_class").isNotNull())
        .groupBy("abc_class")
        .agg(
            F.sum("on_hand_value_usd").alias("total_stock_value"),
            F.avg("stockout_risk_score").alias("avg_stockout_risk"),
            F.count(F.lit(1)).alias("pair_rows"),
        )
    )


# Inventory page --------------------------------------------------------------


def inventory_slice(health: DataFrame, regions: list[str] | None = None, classes: list[str] | None = None) -> DataFrame:
    """Health rows in the chosen regions and classes (default: every non-NULL value)."""
    region, cls = F.col("region"), F.col("abc_class")
    cond = (region.isin(regions) if regions is not None else region.isNotNull()) & (
        cls.isin(classes) if classes is not None else cls.isNotNull()
    )
    return health.filter(cond).select(
        *PAIR,
        "region",
        "abc_class",
        "on_hand_units",
        "reserved_units",
        "in_transit_units",
        "days_of_supply_30d",
        "stockout_risk_score",
        "is_slow_moving",
        "on_hand_value_usd",
    )


def slice_filter_options(health: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL regions and classes, the page's filter choices."""
    regions = health.filter(F.col("region").isNotNull()).select(F.lit("region").alias("field"), F.col("region").alias("value"))
    classes = health.filter(F.col("abc_class").isNotNull()).select(F.lit("abc_class").alias("field"), F.col("abc_class").alias("value"))
    return regions.unionByName(classes).distinct().orderBy("field", "value")


def days_of_supply_histogram(slice_: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Row counts per ABC class in ``bins`` equal bins of days of supply over the whole slice.

    The bounds are two scalars of the slice, used as literals; the maximum
    falls in the last bin.
    """
    bounds = slice_.agg(F.min("days_of_supply_30d").alias("lo"), F.max("days_of_supply_30d").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return slice_.select("abc_class", F.lit(0).alias("bin"), F.lit(0.0).alias("bin_low"),
                             F.lit(0.0).alias("bin_high"), F.lit(0).cast("bigint").alias("pair_count")).limit(0)
    width = (hi - lo) / bins
    x = F.col("days_of_supply_30d")
    b = F.lit(0) if hi == lo else F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counted = slice_.filter(x.isNotNull()).groupBy("abc_class", b.alias("bin")).agg(F.count(F.lit(1)).alias("pair_count"))
    low = F.lit(lo) + F.col("bin") * F.lit(width)
    return counted.select("abc_class", "bin", low.alias("bin_low"), (low + F.lit(width)).alias("bin_high"), "pair_count")


def stockout_risk_matrix(slice_: DataFrame) -> DataFrame:
    """Mean stockout risk by region and ABC class."""
    return slice_.groupBy("region", "abc_class").agg(F.avg("stockout_risk_score").alias("avg_stockout_risk"))


def top_slow_movers(slice_: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` slow-moving rows with the most stock value."""
    return (
        slice_.filter(F.col("is_slow_moving"))
        .orderBy(F.col("on_hand_value_usd").desc_nulls_last(), "sku_id", "warehouse_id", "on_hand_units")
        .limit(n)
        .select(*PAIR, "region", "abc_class", "on_hand_units", "days_of_supply_30d", "on_hand_value_usd")
    )


# Forecast page ---------------------------------------------------------------


def accuracy_by_category(accuracy: DataFrame) -> DataFrame:
    """Unweighted mean MAPE and WAPE per category and the number of SKUs they cover."""
    return (
        accuracy.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.avg("mape").alias("avg_mape"),
            F.avg("wape").alias("avg_wape"),
            F.count_distinct("sku_id").alias("series_count"),
        )
        .orderBy(F.col("avg_mape").desc())
    )


def worst_forecasts(accuracy: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` series with the highest WAPE."""
    return (
        accuracy.orderBy(F.col("wape").desc_nulls_last(), "sku_id", "warehouse_id")
        .limit(n)
        .select(*PAIR, "sku_name", "category", "mape", "wape", "mean_bias", "observation_count")
    )


def forecast_series_index(forecast: DataFrame) -> DataFrame:
    """Saved forecast series with their row counts and a ``sku @ warehouse`` label."""
    fc = stage_demand_forecast(forecast)
    return fc.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("forecast_rows")).select(
        *PAIR, "forecast_rows", F.concat(F.col("sku_id"), F.lit(" @ "), F.col("warehouse_id")).alias("label")
    )


def default_series(forecast: DataFrame) -> tuple[str, str] | None:
    """The first saved series by SKU and warehouse."""
    first = forecast_series_index(forecast).orderBy(*PAIR).select(*PAIR).first()
    return None if first is None else (first["sku_id"], first["warehouse_id"])


def _series(df: DataFrame, series: tuple[str, str] | None) -> DataFrame:
    """Rows of one series; none when there is no series to show."""
    if series is None:
        return df.limit(0)
    return df.filter((F.col("sku_id") == series[0]) & (F.col("warehouse_id") == series[1]))


def forecast_vs_actual(demand: DataFrame, forecast: DataFrame, series: tuple[str, str], days: int = 120) -> DataFrame:
    """One series: its ``days`` latest actual days stacked on its saved forecast."""
    actual = (
        _series(demand, series)
        .dropDuplicates(["demand_date", *PAIR])
        .orderBy(F.col("demand_date").desc())
        .limit(days)
        .select(F.col("demand_date").alias("ds"), F.col("units_demanded").cast("double").alias("y"), F.lit("actual").alias("kind"))
    )
    fc = _series(stage_demand_forecast(forecast), series).select(
        F.col("forecast_date").alias("ds"), F.col("forecast_units").alias("y"), F.lit("forecast").alias("kind")
    )
    return actual.unionByName(fc)


def forecast_band(forecast: DataFrame, series: tuple[str, str]) -> DataFrame:
    """One series: the saved forecast's lower and upper bound per day."""
    return _series(stage_demand_forecast(forecast), series).select(
        "forecast_date",
        F.col("forecast_units_lower").alias("yhat_lower"),
        F.col("forecast_units_upper").alias("yhat_upper"),
    )


def all_forecasts_vs_actuals(demand: DataFrame, forecast: DataFrame, days: int = 120) -> DataFrame:
    """``forecast_vs_actual`` of every saved series at once, with the series' SKU and warehouse."""
    fc = stage_demand_forecast(forecast)
    latest = Window.partitionBy(*PAIR).orderBy(F.col("demand_date").desc())
    actual = (
        demand.join(fc.select(*PAIR).distinct(), PAIR, "left_semi")
        .dropDuplicates(["demand_date", *PAIR])
        .withColumn("_day", F.row_number().over(latest))
        .filter(F.col("_day") <= days)
        .select(*PAIR, F.col("demand_date").alias("ds"), F.col("units_demanded").cast("double").alias("y"), F.lit("actual").alias("kind"))
    )
    return actual.unionByName(fc.select(*PAIR, F.col("forecast_date").alias("ds"), F.col("forecast_units").alias("y"), F.lit("forecast").alias("kind")))


def all_forecast_bands(forecast: DataFrame) -> DataFrame:
    """``forecast_band`` of every saved series at once, with the series' SKU and warehouse."""
    return stage_demand_forecast(forecast).select(
        *PAIR, "forecast_date", F.col("forecast_units_lower").alias("yhat_lower"), F.col("forecast_units_upper").alias("yhat_upper"))


# Replenishment page ----------------------------------------------------------


def replenishment_view(recs: DataFrame, optimized: DataFrame) -> DataFrame:
    """Reorder mart rows with the optimizer's and textbook points, cost and saving beside them."""
    o = optimized.select(
        *PAIR, "reorder_point_optimized", "reorder_point_textbook", "expected_total_cost", "cost_savings_vs_textbook"
    )
    return recs.join(o, PAIR, "left").select(
        *PAIR,
        "abc_class",
        "inventory_position",
        "reorder_point_baseline",
        "needs_reorder",
        "reorder_point_optimized",
        "reorder_point_textbook",
        "expected_total_cost",
        "cost_savings_vs_textbook",
    )


def replenishment_totals(view: DataFrame) -> DataFrame:
    """Total expected saving, total expected cost (NULL as 0) and rows flagged for reorder."""
    return view.agg(
        F.coalesce(F.sum(F.coalesce("cost_savings_vs_textbook", F.lit(0.0))), F.lit(0.0)).alias("total_savings"),
        F.coalesce(F.sum(F.coalesce("expected_total_cost", F.lit(0.0))), F.lit(0.0)).alias("total_expected_cost"),
        F.count_if(F.col("needs_reorder")).alias("flagged_count"),
    )


def _reorder_points_long(view: DataFrame, classes: list[str] | None, mode: str) -> DataFrame:
    if mode not in ("both", "textbook", "optimized"):
        raise ValueError(f"mode must be both, textbook or optimized, not {mode!r}")
    methods = [m for m in REORDER_METHODS if mode in ("both", m)]
    cls = F.col("abc_class")
    rows = view.filter(cls.isin(classes) if classes is not None else cls.isNotNull())
    stacked = rows.select(
        "abc_class",
        F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(REORDER_METHODS[m]).alias("value")) for m in methods])).alias("_p"),
    ).select("abc_class", "_p.method", "_p.value")
    return stacked.filter(F.col("value").isNotNull())


def reorder_point_distribution(view: DataFrame, classes: list[str] | None = None, mode: str = "both") -> DataFrame:
    """Exact five-number summary of textbook and optimized reorder points per class and method."""
    long = _reorder_points_long(view, classes, mode)
    q = exact_quantiles(long, ["abc_class", "method"], "value", FIVE_NUMBERS)
    return q.select("abc_class", "method", *FIVE_NUMBERS, "value_count")


def approx_reorder_point_quartiles(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The same summary with approximate quartiles (``percentile_approx``), for very many pairs.

    Minimum, maximum and count stay exact; each quartile is a value whose
    rank is within ``n / accuracy`` of the exact position.
    """
    long = _reorder_points_long(view, None, "both")
    qs = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    agg = long.groupBy("abc_class", "method").agg(
        F.min("value").alias("min_point"), qs.alias("_q"), F.max("value").alias("max_point"),
        F.count(F.lit(1)).alias("value_count"),
    )
    return agg.select(
        "abc_class", "method", "min_point",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "max_point", "value_count",
    )


def reorder_candidates(view: DataFrame, classes: list[str] | None = None, n: int = 50) -> DataFrame:
    """The ``n`` flagged rows where the optimizer saves most against the textbook policy."""
    cls = F.col("abc_class")
    return (
        view.filter(F.col("needs_reorder") & (cls.isin(classes) if classes is not None else cls.isNotNull()))
        .orderBy(F.col("cost_savings_vs_textbook").desc_nulls_last(), "sku_id", "warehouse_id", "inventory_position")
        .limit(n)
        .select(*PAIR, "abc_class", "inventory_position", "reorder_point_baseline", "reorder_point_optimized",
                "cost_savings_vs_textbook")
    )


# Vendor page -----------------------------------------------------------------


def vendor_leaderboard(scores: DataFrame | None, scorecard: DataFrame) -> DataFrame:
    """Vendors best first, with country, 365-day spend and defect cost.

    Without scores, the scorecard's own composite score is used and the rank
    is NULL.
    """
    card = scorecard.select("vendor_id", "country", "total_po_cost_365d", "defect_cost_impact_usd")
    if scores is None:
        rows = scorecard.select(
            "vendor_id", "vendor_name", "country", "composite_score", F.lit(None).cast("int").alias("rank"),
            "late_arrival_rate", "defect_rate", "total_po_cost_365d", "defect_cost_impact_usd",
        )
    else:
        rows = scores.select("vendor_id", "vendor_name", "composite_score", "rank", "late_arrival_rate", "defect_rate").join(
            card, "vendor_id", "left"
        ).select(
            "vendor_id", "vendor_name", "country", "composite_score", "rank", "late_arrival_rate", "defect_rate",
            "total_po_cost_365d", "defect_cost_impact_usd",
        )
    return rows.orderBy("composite_score", "vendor_id")


def vendor_lead_time_comparison(scores: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Contract against actual mean lead time per leaderboard vendor, with the deviation."""
    board = vendor_leaderboard(scores, scorecard).select("vendor_id", "country")
    s = scores.select("vendor_id", "vendor_name", "contract_lead_time_days", "actual_lead_time_avg")
    return board.join(s, "vendor_id", "left").select(
        "vendor_id", "vendor_name", "country", "contract_lead_time_days", "actual_lead_time_avg",
        (F.col("actual_lead_time_avg") - F.col("contract_lead_time_days")).alias("deviation_days"),
    )


def vendor_country_summary(board: DataFrame) -> DataFrame:
    """Mean late rate, mean score and vendor count per country, worst late rate first."""
    return (
        board.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.avg("late_arrival_rate").alias("avg_late_rate"),
            F.avg("composite_score").alias("avg_score"),
            F.count(F.lit(1)).alias("vendor_count"),
        )
        .orderBy(F.col("avg_late_rate").desc())
    )


# Warehouse page --------------------------------------------------------------


def warehouse_totals(perf: DataFrame) -> DataFrame:
    """Network totals; the on-time rate is the plain mean over warehouses."""
    return perf.agg(
        F.sum("shipment_count_90d").cast("bigint").alias("total_shipments"),
        F.sum("units_shipped_90d").cast("bigint").alias("total_units"),
        F.avg("on_time_rate_90d").alias("avg_on_time_rate"),
        F.sum("backlog_units_30d").cast("bigint").alias("total_backlog_units"),
    )


def warehouse_rankings(perf: DataFrame) -> DataFrame:
    """Positions by on-time rate and by backlog units, both descending.

    The warehouse master has a fixed, small size, so one ordered window is
    the simplest correct plan.
    """
    on_time = Window.orderBy(F.col("on_time_rate_90d").desc(), "warehouse_id")
    backlog = Window.orderBy(F.col("backlog_units_30d").desc(), "warehouse_id")
    return perf.select(
        "warehouse_id", "warehouse_name", "on_time_rate_90d", "backlog_units_30d",
        F.row_number().over(on_time).alias("on_time_position"),
        F.row_number().over(backlog).alias("backlog_position"),
    )


def otif_by_region(otif: DataFrame) -> DataFrame:
    """Monthly OTIF rate per warehouse region."""
    return (
        otif.filter(F.col("region").isNotNull())
        .groupBy("region", "ship_month")
        .agg((F.sum("otif_count") / F.sum("shipment_count")).alias("otif_rate"))
    )


# DuckDB statements over a published ``otif_monthly`` / ``warehouse_performance`` mart.
OTIF_TREND_SQL = """
SELECT ship_month, sum(otif_count) / sum(shipment_count) AS otif_rate
FROM otif_monthly GROUP BY ship_month ORDER BY ship_month DESC LIMIT 12
"""

OTIF_BY_REGION_SQL = """
SELECT region, ship_month, sum(otif_count) / sum(shipment_count) AS otif_rate
FROM otif_monthly WHERE region IS NOT NULL GROUP BY ALL
"""

WAREHOUSE_TOTALS_SQL = """
SELECT CAST(sum(shipment_count_90d) AS BIGINT) AS total_shipments, CAST(sum(units_shipped_90d) AS BIGINT) AS total_units,
       avg(on_time_rate_90d) AS avg_on_time_rate, CAST(sum(backlog_units_30d) AS BIGINT) AS total_backlog_units
FROM warehouse_performance
"""

WAREHOUSE_RANKINGS_SQL = """
SELECT warehouse_id, warehouse_name, on_time_rate_90d, backlog_units_30d,
       CAST(row_number() OVER (ORDER BY on_time_rate_90d DESC, warehouse_id) AS INTEGER) AS on_time_position,
       CAST(row_number() OVER (ORDER BY backlog_units_30d DESC, warehouse_id) AS INTEGER) AS backlog_position
FROM warehouse_performance
"""
