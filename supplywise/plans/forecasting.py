"""Forecasting jobs: choose series, fit, write the forecast and the run log,
score holdouts and backtests, and compare runs."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.functions.columns import ntz_literal
from supplywise.operators import accuracy
from supplywise.operators import forecast as ops
from supplywise.operators.calendar import holiday_dates
from supplywise.operators.calendar import holiday_calendar as calendar_of
from supplywise.sources.artifacts import write_artifact
from supplywise.sources.catalog import publish_table, table_location
from supplywise.sources.erp import ErpTables

log = logging.getLogger(__name__)

FORECAST_ARTIFACT = "fact_demand_forecast"
SERIES_LOG = "forecast_series_runs"
BATCH_LOG = "forecast_runs"
BACKTEST_CUTOFF = dt.date(2025, 12, 1)


@dataclass
class ForecastRun:
    run_id: str
    run_at: dt.datetime
    cutoff: dt.date
    selected: DataFrame
    fits: DataFrame
    forecast: DataFrame
    log: DataFrame
    batch: DataFrame


def run_forecast(
    tables: ErpTables,
    top_n: int | None = 50,
    horizon_days: int = 30,
    holdout_days: int = 30,
    cutoff: dt.date | None = None,
    run_id: str | None = None,
    calendar: DataFrame | None = None,
) -> ForecastRun:
    """Fit the chosen series once and derive the forecast, run log and batch record.

    ``calendar`` is a holiday calendar such as the job ``holiday_calendar``
    writes; by default US public holidays are used.
    """
    if cutoff is None:
        cutoff = tables.demand.agg(F.max("demand_date")).first()[0]
    return run_forecasts(tables, [cutoff], top_n, horizon_days, holdout_days, run_id, calendar)[0]


def run_forecasts(
    tables: ErpTables,
    cutoffs: list[dt.date],
    top_n: int | None = 50,
    horizon_days: int = 30,
    holdout_days: int = 30,
    run_id: str | None = None,
    calendar: DataFrame | None = None,
) -> list[ForecastRun]:
    """A run of ``run_forecast`` for each cutoff; they share one pass over the demand history."""
    run_at = dt.datetime.now()
    selected = {c: ops.select_forecast_series(tables.demand, top_n, c) for c in cutoffs}
    found = ops.fit_series_at(tables.demand, tables.skus, selected, horizon_days, holdout_days,
                              holidays=None if calendar is None else holiday_dates(calendar))
    runs = []
    for cutoff in cutoffs:
        fits, own_id = found[cutoff], run_id or ops.new_run_id()
        series_log = ops.run_log(fits, selected[cutoff], tables.skus, own_id)
        batch = ops.batch_record(series_log, own_id, run_at, top_n, horizon_days, holdout_days, cutoff)
        runs.append(ForecastRun(own_id, run_at, cutoff, selected[cutoff], fits, ops.forecast_rows(fits, own_id), series_log, batch))
    return runs


def record_run(spark: SparkSession, run: ForecastRun) -> None:
    """Append the run's series records and batch record to the run history tables."""
    run.log.write.mode("append").parquet(table_location(spark, SERIES_LOG))
    run.batch.write.mode("append").parquet(table_location(spark, BATCH_LOG))


def select_forecast_series(spark: SparkSession, root: str, top_n: int | None = 50) -> DataFrame:
    """The series to forecast: top ``top_n`` pairs by units over the last 91 days."""
    return ops.select_forecast_series(ErpTables(spark, root).demand, top_n)


def forecast_demand(
    spark: SparkSession,
    root: str,
    top_n: int | None = 50,
    horizon_days: int = 30,
    holdout_days: int = 30,
    cutoff: dt.date | None = None,
    write: bool = True,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Forecast the chosen series; overwrite the forecast artifact and append the run log.

    Fails when no series is fitted successfully.
    """
    run = run_forecast(ErpTables(spark, root), top_n, horizon_days, holdout_days, cutoff, calendar=calendar)
    ok = run.log.filter(F.col("status") == "ok").limit(1).count()
    if ok == 0:
        raise RuntimeError(f"forecast run {run.run_id}: no series was fitted")
    if not write:
        return run.forecast
    record_run(spark, run)
    written = write_artifact(run.forecast, FORECAST_ARTIFACT)
    log.info("forecast run %s written", run.run_id)
    return written


def forecast_holdout_metrics(spark: SparkSession, root: str, top_n: int | None = 50) -> DataFrame:
    """Per fitted series, MAPE, WAPE, bias and count on its last 30 days."""
    return ops.holdout_metrics(run_forecast(ErpTables(spark, root), top_n).fits)


def forecast_run_log(spark: SparkSession, root: str, top_n: int | None = 50) -> DataFrame:
    """One record per attempted series of a default run; appended to the run history."""
    run = run_forecast(ErpTables(spark, root), top_n)
    record_run(spark, run)
    return run.log


def backtest_forecast_accuracy(spark: SparkSession, root: str, cutoff: dt.date = BACKTEST_CUTOFF,
                               horizon_days: int = 30) -> DataFrame:
    """Forecast every series from ``cutoff`` and score it against the actuals that followed."""
    t = ErpTables(spark, root)
    run = run_forecast(t, None, horizon_days, cutoff=cutoff)
    return accuracy.forecast_accuracy(run.forecast, t.demand, t.skus)


def degraded_series(series_log: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Fitted series whose holdout MAPE exceeds ``threshold``."""
    return series_log.filter((F.col("status") == "ok") & (F.col("mape") > threshold)).select(
        "model_run_id", "sku_id", "warehouse_id", "mape", "wape"
    )


def degraded_models(spark: SparkSession, root: str, days: int = 7, threshold: float = 0.30) -> DataFrame:
    """Series of runs started in the last ``days`` days with holdout MAPE above ``threshold``.

    Runs a full forecast (every series) first and records it; the recent
    runs considered are those of this job.
    """
    run = run_forecast(ErpTables(spark, root), None)
    record_run(spark, run)
    recent = run.batch.filter(F.col("run_at") >= ntz_literal(dt.datetime.now() - dt.timedelta(days=days))).select(
        "model_run_id"
    )
    return degraded_series(run.log.join(recent, "model_run_id", "left_semi"), threshold)


def compare_runs(log_a: DataFrame, log_b: DataFrame) -> DataFrame:
    """Per series fitted in both runs: holdout metrics of each and their change."""
    cols = ["sku_id", "warehouse_id"]
    a = log_a.filter(F.col("status") == "ok").select(*cols, F.col("mape").alias("mape_a"), F.col("wape").alias("wape_a"))
    b = log_b.filter(F.col("status") == "ok").select(*cols, F.col("mape").alias("mape_b"), F.col("wape").alias("wape_b"))
    return a.join(b, cols).select(
        *cols,
        "mape_a",
        "mape_b",
        (F.col("mape_b") - F.col("mape_a")).alias("mape_change"),
        "wape_a",
        "wape_b",
        (F.col("wape_b") - F.col("wape_a")).alias("wape_change"),
    )


def compare_forecast_runs(spark: SparkSession, root: str, cutoff_a: dt.date = dt.date(2025, 11, 1),
                          cutoff_b: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Holdout metrics of two full runs with different cutoffs, side by side."""
    runs = {run.cutoff: run.log for run in run_forecasts(ErpTables(spark, root), list(dict.fromkeys([cutoff_a, cutoff_b])), None)}
    return compare_runs(runs[cutoff_a], runs[cutoff_b])


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Public holidays of every year of the demand history and the year after, written as table ``holiday_calendar``."""
    first, last = ErpTables(spark, root).demand.agg(F.min("demand_date"), F.max("demand_date")).first()
    years = range(first.year, last.year + 2) if first else ()
    return publish_table(calendar_of(spark, years), "holiday_calendar")


def forecast_interval_calibration(spark: SparkSession, root: str, months: int = 4, horizon_days: int = 30) -> DataFrame:
    """Coverage of the forecast band per ABC class over the last ``months`` backtests, and how much to widen it."""
    t = ErpTables(spark, root)
    last = t.demand.agg(F.max("demand_date")).first()[0] or BACKTEST_CUTOFF
    cutoffs = [last - dt.timedelta(days=horizon_days * k) for k in range(months, 0, -1)]
    return ops.interval_calibration(ops.backtest_rows(t.demand, t.skus, cutoffs, horizon_days), t.skus)


def forecast_staleness(spark: SparkSession, root: str, ages: tuple[int, ...] = (0, 30, 60, 90), scored_days: int = 30) -> DataFrame:
    """How accurate forecasts are that planners have used for ``ages`` days already, per ABC class, on the last ``scored_days`` days."""
    t = ErpTables(spark, root)
    last = t.demand.agg(F.max("demand_date")).first()[0] or BACKTEST_CUTOFF
    cutoffs = [last - dt.timedelta(days=scored_days + age) for age in ages]
    return ops.forecast_staleness(ops.backtest_rows(t.demand, t.skus, cutoffs, scored_days + max(ages)), t.skus, last, len(ages), scored_days)
