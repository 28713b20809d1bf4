"""Forecast accuracy of a saved forecast against actual demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplywise.functions import metrics
from supplywise.operators.staging import stage_demand_forecast

PAIR = ["sku_id", "warehouse_id"]


def forecast_beside_actual(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Forecast rows with the actual demand of their date and pair as ``_actual`` (inner join).

    The forecast covers few of the demand's dates, so only these are read.
    The join runs before de-duplicating the actuals and only matched rows are
    de-duplicated.
    """
    fc = stage_demand_forecast(forecast)
    first, last = fc.agg(F.min("forecast_date"), F.max("forecast_date")).first()
    actual = demand.filter(F.col("demand_date").between(F.lit(first), F.lit(last))).select(
        F.col("demand_date").alias("forecast_date"), *PAIR, F.col("units_demanded").alias("_actual")
    )
    return fc.join(actual, ["forecast_date", *PAIR]).dropDuplicates(["forecast_date", *PAIR])


def forecast_accuracy(forecast: DataFrame, demand: DataFrame, skus: DataFrame) -> DataFrame:
    """Per forecast series: MAPE, WAPE, bias and band coverage against actual demand.

    ``coverage_95`` keeps its historical name; the band it measures is the
    forecast's own.
    """
    joined = forecast_beside_actual(forecast, demand)
    a, f = F.col("_actual"), F.col("forecast_units")
    agg = joined.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("observation_count"),
        metrics.mape(a, f).alias("mape"),
        metrics.wape(a, f).alias("wape"),
        metrics.bias(a, f).alias("mean_bias"),
        metrics.interval_coverage(a, "forecast_units_lower", "forecast_units_upper").alias("coverage_95"),
        F.max("model_run_id").alias("latest_model_run_id"),
    )
    k = skus.select("sku_id", "sku_name", "category", "abc_class")
    return agg.join(k, "sku_id", "left").select(
        *PAIR,
        "sku_name",
        "category",
        "abc_class",
        "observation_count",
        "mape",
        "wape",
        "mean_bias",
        "coverage_95",
        "latest_model_run_id",
    )


FORECAST_ACCURACY_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_demand_daily),
f AS (SELECT * FROM fact_demand_forecast WHERE sku_id <> '__placeholder__'),
j AS (SELECT f.*, d.units_demanded AS a FROM f JOIN d
      ON f.forecast_date = d.demand_date AND f.sku_id = d.sku_id AND f.warehouse_id = d.warehouse_id),
g AS (
  SELECT sku_id, warehouse_id, CAST(count(*) AS BIGINT) AS observation_count,
         avg(CASE WHEN a > 0 THEN abs(yhat - a) / a END) AS mape,
         CASE WHEN sum(a) > 0 THEN sum(CASE WHEN a IS NOT NULL THEN abs(yhat - a) END) / sum(a) END AS wape,
         avg(yhat - a) AS mean_bias,
         avg(CASE WHEN a >= yhat_lower AND a <= yhat_upper THEN 1.0 ELSE 0.0 END) AS coverage_95,
         max(model_run_id) AS latest_model_run_id
  FROM j GROUP BY sku_id, warehouse_id)
SELECT g.sku_id, g.warehouse_id, k.sku_name, k.category, k.abc_class, observation_count, mape, wape, mean_bias,
       CAST(coverage_95 AS DOUBLE) AS coverage_95, latest_model_run_id
FROM g LEFT JOIN dim_skus k ON g.sku_id = k.sku_id
"""
