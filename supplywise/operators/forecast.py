"""Demand forecasting as one distributed job over all chosen series.

Series are chosen in Spark, their history is shuffled once by pair and each
series, gathered into one row, goes to a Python worker with ``mapInArrow``,
which fits many at once (a series is at most a few years of days, so a group
is small whatever the table size).  One fit result carries the holdout
predictions, the horizon forecast and a status row per series; it is
checkpointed so the forecast, metrics and run log never refit.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from supplywise.functions import metrics
from supplywise.functions.columns import ntz_literal, scalar
from supplywise.functions.ranking import least_reached, rank_within
from supplywise.operators.calendar import us_holidays
from supplywise.operators.demand import day_by_day, days_together
from supplywise.operators.series_model import ModelSettings, fit_all
from supplywise.session import checkpoint_root, ship_package

PAIR = ["sku_id", "warehouse_id"]
MIN_TRAINING_ROWS = 30
# Series that one task fits, a few seconds of work.
SERIES_PER_TASK = 500
# Bytes of series that a worker takes at once.
BATCH_BYTES = 4 << 20
# Series that are fitted in one call of the model.
SERIES_AT_ONCE = 64
# So many chosen series, at most, are sent to every task, which then drops the others before the shuffle.
BROADCAST_SERIES = 100_000

FIT_SCHEMA = StructType(
    [
        StructField("sku_id", StringType()),
        StructField("warehouse_id", StringType()),
        StructField("kind", StringType()),
        StructField("ds", DateType()),
        StructField("yhat", DoubleType()),
        StructField("yhat_lower", DoubleType()),
        StructField("yhat_upper", DoubleType()),
        StructField("actual", DoubleType()),
        StructField("status", StringType()),
        StructField("history_rows", LongType()),
    ]
)

# What the Python workers exchange: days as integers since 1970-01-01, which
# convert to and from NumPy without per-row Python objects.
_WORKER_SCHEMA = StructType(
    [f if f.name != "ds" else StructField("day", LongType()) for f in FIT_SCHEMA.fields]
)


def new_run_id() -> str:
    """A run id of 12 lower-case hex digits."""
    return uuid.uuid4().hex[:12]


def select_forecast_series(demand: DataFrame, top_n: int | None = 50, cutoff: dt.date | None = None) -> DataFrame:
    """The top ``top_n`` pairs by units over the 91 days ending at the last date (<= cutoff).

    Ties go to the smaller SKU id, then warehouse id.  ``top_n=None`` keeps
    every candidate; the ranking is then distributed (no single-task window).
    """
    rows = demand if cutoff is None else demand.filter(F.col("demand_date") <= F.lit(cutoff))
    anchor = scalar(rows, F.max("demand_date"))
    recent = (
        rows.filter(F.col("demand_date") >= F.date_sub(F.lit(anchor), 90))
        .dropDuplicates(["demand_date", *PAIR])
        .groupBy(*PAIR)
        .agg(F.coalesce(F.sum("units_demanded"), F.lit(0)).cast("bigint").alias("recent_units"))
    )
    order = [F.col("recent_units").desc(), F.col("sku_id"), F.col("warehouse_id")]
    if top_n is None:
        ranked = rank_within(recent, [], "recent_units", "series_rank", method="row", descending=True, tiebreak=PAIR)
        return ranked.withColumn("series_rank", F.col("series_rank").cast("int"))
    top = recent.orderBy(*order).limit(top_n)
    return top.withColumn("series_rank", F.row_number().over(Window.orderBy(*order)))


_EPOCH = dt.date(1970, 1, 1)


# Ascending days, their demand (NaN if unknown) and whether the series is seasonal.
Series = tuple[np.ndarray, np.ndarray, bool]


def _fit_function(horizon_days: int, holdout_days: int, cutoff: dt.date, holidays, settings: ModelSettings, active_after: int | None = None):
    """A function that fits many series on their days up to ``cutoff``.

    For each it returns the number of these days, the status and, if that is
    ok, rows of yhat and both ends of its band over the holdout and then the
    horizon.  Series without a day later than ``active_after`` are skipped.
    """
    dates = tuple((name, tuple((d - _EPOCH).days for d in found)) for name, found in holidays.items())
    end = (cutoff - _EPOCH).days
    future = np.arange(1, horizon_days + 1) + end

    def fit(series: list[Series]) -> list[tuple[int, str, np.ndarray | None]]:
        lengths = [int(np.searchsorted(day, end, "right")) for day, _, _ in series]
        found: list[tuple[int, str, np.ndarray | None]] = [(n, "skipped", None) for n in lengths]
        groups: dict[bool, list[int]] = {False: [], True: []}
        for k, ((day, y, seasonal), n) in enumerate(zip(series, lengths)):
            if n < holdout_days + MIN_TRAINING_ROWS or (active_after is not None and day[n - 1] <= active_after):
                continue
            if np.count_nonzero(~np.isnan(y[:n - holdout_days])) < 2:
                found[k] = (n, "failed", None)
            else:
                groups[bool(seasonal)].append(k)
        for seasonal, group in groups.items():
            for start in range(0, len(group), SERIES_AT_ONCE):
                some = group[start:start + SERIES_AT_ONCE]
                days = np.unique(np.concatenate([*[series[k][0][:lengths[k]] for k in some], future]))
                y = np.full((len(some), len(days)), np.nan)
                for row, k in zip(y, some):
                    trained = lengths[k] - holdout_days
                    row[np.searchsorted(days, series[k][0][:trained])] = series[k][1][:trained]
                fits = fit_all(days, y, seasonal, settings, dates)
                for i, k in enumerate(some):
                    held = series[k][0][lengths[k] - holdout_days:lengths[k]]
                    yhat = fits.yhat[i, np.searchsorted(days, np.concatenate([held, future]))]
                    found[k] = (lengths[k], "ok", np.vstack([yhat, yhat + fits.below[i], yhat + fits.above[i]]))
        return found

    return fit


def _each_series(history: DataFrame, run: Callable[..., pa.Table], schema: StructType | str, fits: list[Callable[[list[Series]], list]] | None = None) -> DataFrame:
    """Rows of ``run`` for every series: its SKU, warehouse, ascending days, demand (NaN if unknown) and seasonality.

    Each of ``fits`` sees all series of a batch first; ``run`` also gets what they found for its series.
    """
    conf = history.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    # A task's series fit in memory: gathering them needs no sort of their rows.
    conf.set("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", str(20 * SERIES_PER_TASK))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            sku, warehouse, seasonal = (batch.column(c).to_pylist() for c in ("sku_id", "warehouse_id", "is_seasonal"))
            series = batch.column("series")
            ends = series.offsets.to_numpy() - series.offsets[0].as_py()
            day, y = (c.to_numpy(zero_copy_only=False) for c in series.flatten().flatten())
            every = []
            for k, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                order = np.argsort(day[start:end], kind="stable")
                every.append((day[start:end][order], y[start:end][order], seasonal[k]))
            found = [fit(every) for fit in fits or ()]
            tables = [run(sku[k], warehouse[k], *one, *([[f[k] for f in found]] if fits else [])) for k, one in enumerate(every)]
            if tables:
                yield from pa.concat_tables(tables).combine_chunks().to_batches()

    whole = history.groupBy(*PAIR).agg(F.max("is_seasonal").alias("is_seasonal"), F.collect_list(F.struct("day", "y")).alias("series"))
    return whole.mapInArrow(batches, schema)


def _numbers(values: np.ndarray) -> pa.Array:
    """Doubles with null for NaN."""
    return pa.array(values, pa.float64(), from_pandas=True)


def default_holidays(demand: DataFrame, last: dt.date) -> dict[str, list[dt.date]]:
    """US public holidays from the first demand date to the year after ``last``."""
    first = scalar(demand, F.min("demand_date")) or last
    years = [us_holidays(year) for year in range(first.year, last.year + 2)]
    return {name: [year[name] for year in years] for name in years[0]}


def series_history(demand: DataFrame, skus: DataFrame, selected: DataFrame) -> DataFrame:
    """Demand of the chosen series without copies, dealt to tasks by series.

    Copies are removed first; from there on several days of a series travel as
    one row.  An unknown SKU is non-seasonal.  Fitting is CPU-bound: the task count follows the
    series, with a few tasks per core at least, and is fixed explicitly so
    AQE does not merge the stage into long tasks by byte size.
    """
    count = selected.count()
    tasks = max(demand.sparkSession.sparkContext.defaultParallelism * 4, count // SERIES_PER_TASK)
    seasonal = F.coalesce(F.col("seasonality_flag"), F.lit(False)).alias("is_seasonal")
    chosen = selected.select(*PAIR).join(skus.select("sku_id", "seasonality_flag"), "sku_id", "left").select(*PAIR, seasonal)
    if count <= BROADCAST_SERIES:
        together = days_together(demand.join(F.broadcast(chosen), PAIR), [*PAIR, "is_seasonal"]).repartition(tasks, *PAIR)
    else:
        together = days_together(demand, PAIR).repartition(tasks, *PAIR).join(chosen.repartition(tasks, *PAIR), PAIR)
    return day_by_day(together).select(
        *PAIR, F.unix_date("demand_date").cast("bigint").alias("day"), F.col("units_demanded").cast("double").alias("y"), "is_seasonal")


def fit_series(
    demand: DataFrame,
    skus: DataFrame,
    selected: DataFrame,
    cutoff: dt.date,
    horizon_days: int = 30,
    holdout_days: int = 30,
    holidays: dict[str, list[dt.date]] | None = None,
    settings: ModelSettings | None = None,
) -> DataFrame:
    """Fit every selected series on its history up to ``cutoff``; returns the fit result rows.

    ``kind`` is ``holdout`` (predictions for the last ``holdout_days`` rows,
    with actuals), ``forecast`` (the ``horizon_days`` days after the cutoff)
    or ``status`` (one per series: ok, skipped or failed).  An unknown SKU is
    non-seasonal.  The result is checkpointed to the shared checkpoint folder.
    """
    return fit_series_at(demand, skus, {cutoff: selected}, horizon_days, holdout_days, holidays, settings)[cutoff]


def fit_series_at(
    demand: DataFrame,
    skus: DataFrame,
    selected: dict[dt.date, DataFrame],
    horizon_days: int = 30,
    holdout_days: int = 30,
    holidays: dict[str, list[dt.date]] | None = None,
    settings: ModelSettings | None = None,
) -> dict[dt.date, DataFrame]:
    """The result of ``fit_series`` for each cutoff and its selected series, all fitted in one pass over the history."""
    spark = demand.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    cutoffs = list(selected)
    holidays = holidays or default_holidays(demand, max(cutoffs))
    fits = [_fit_function(horizon_days, holdout_days, c, holidays, settings or ModelSettings()) for c in cutoffs]
    kinds = pa.array(["holdout"] * holdout_days + ["forecast"] * horizon_days + ["status"])
    future = [np.arange(1, horizon_days + 1) + (c - _EPOCH).days for c in cutoffs]

    def run(sku: str, warehouse: str, day: np.ndarray, y: np.ndarray, seasonal: bool, found: list) -> pa.Table:
        tables, first = [], {}
        for k, (length, status, predicted) in enumerate(found):
            n = 1 if predicted is None else len(kinds)
            values = np.full((4, n), np.nan)
            days = np.zeros(n, dtype=np.int64)
            if predicted is not None:
                # A series without days between two cutoffs has the same holdout at both, not even rounded otherwise.
                predicted[:, :holdout_days] = first.setdefault(length, predicted)[:, :holdout_days]
                held = slice(length - holdout_days, length)
                values[:3, :-1], values[3, :holdout_days] = predicted, y[held]
                days[:-1] = np.concatenate([day[held], future[k]])
            pair = [pa.repeat(pa.scalar(v, pa.string()), n) for v in (sku, warehouse)]
            rest = [pa.repeat(pa.scalar(v), n) for v in (status, length, k)]
            tables.append(pa.table([*pair, kinds[len(kinds) - n:], pa.array(days), *map(_numbers, values), *rest], names=[*_WORKER_SCHEMA.names, "run"]))
        return pa.concat_tables(tables)

    chosen = None
    for one in selected.values():
        chosen = one.select(*PAIR) if chosen is None else chosen.union(one.select(*PAIR)).distinct()
    history = series_history(demand.filter(F.col("demand_date") <= F.lit(max(cutoffs))), skus, chosen)
    fitted = _each_series(history, run, StructType([*_WORKER_SCHEMA.fields, StructField("run", LongType())]), fits)
    rows = fitted.select(
        *PAIR,
        "kind",
        F.when(F.col("kind") != "status", F.date_from_unix_date(F.col("day").cast("int"))).alias("ds"),
        *[F.col(c) for c in ("yhat", "yhat_lower", "yhat_upper", "actual", "status", "history_rows", "run")],
    ).checkpoint(eager=True)
    if len(cutoffs) == 1:
        return {cutoffs[0]: rows.drop("run")}
    # A series may be selected for some of the cutoffs only.
    return {c: rows.filter(F.col("run") == k).drop("run").join(selected[c].select(*PAIR), PAIR, "left_semi") for k, c in enumerate(cutoffs)}


def backtest_rows(
    demand: DataFrame, skus: DataFrame, cutoffs: list[dt.date], horizon_days: int = 30, holdout_days: int = 30,
    holidays: dict[str, list[dt.date]] | None = None, settings: ModelSettings | None = None,
) -> DataFrame:
    """Forecasts from several past cutoffs beside what followed, all fitted in one pass over each series.

    At each cutoff a series takes part if it has rows in the 91 days before
    it, as in ``select_forecast_series``.  Days without a known demand are
    left out.
    """
    spark = demand.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    holidays = holidays or default_holidays(demand, max(cutoffs))
    anchors = demand.agg(*[F.max(F.when(F.col("demand_date") <= F.lit(c), F.unix_date("demand_date"))) for c in cutoffs]).first()
    known = {c: last for c, last in zip(cutoffs, anchors) if last is not None}
    fits = [_fit_function(horizon_days, holdout_days, c, holidays, settings or ModelSettings(), last - 91) for c, last in known.items()]
    columns = ["sku_id", "warehouse_id", "cutoff", "day", "yhat", "yhat_lower", "yhat_upper", "actual"]

    def run(sku: str, warehouse: str, day: np.ndarray, y: np.ndarray, seasonal: bool, found: list) -> pa.Table:
        cut, days, values = [], [np.empty(0, dtype=np.int64)], [np.empty((4, 0))]
        for cutoff, (length, _, predicted) in zip(known, found):
            if predicted is not None:
                end = (cutoff - _EPOCH).days
                at = np.arange(length, np.searchsorted(day, end + horizon_days, "right"))
                at = at[~np.isnan(y[at])]
                cut += [cutoff] * len(at)
                days.append(day[at])
                values.append(np.vstack([predicted[:, holdout_days + day[at] - end - 1], y[at]]))
        pair = [pa.array([k] * len(cut), pa.string()) for k in (sku, warehouse)]
        return pa.table([*pair, pa.array(cut, pa.date32()), pa.array(np.concatenate(days)), *map(_numbers, np.hstack(values))], names=columns)

    history = series_history(demand, skus, demand.select(*PAIR).distinct())
    schema = "sku_id string, warehouse_id string, cutoff date, day long, yhat double, yhat_lower double, yhat_upper double, actual double"
    return _each_series(history, run, schema, fits).checkpoint(eager=True)


def interval_calibration(backtests: DataFrame, skus: DataFrame, level: float = 0.8) -> DataFrame:
    """Coverage of the forecast band per ABC class, and the factor on its width that covers ``level`` of the rows.

    A row lies in the band from the factor at which the band's edge on the
    row's side reaches it; the answer is the smallest factor that enough rows
    have reached, or null if none does.
    """
    k = skus.select("sku_id", "abc_class")
    gap = F.col("actual") - F.col("yhat")
    side = F.when(gap > 0, F.col("yhat_upper") - F.col("yhat")).otherwise(F.col("yhat") - F.col("yhat_lower"))
    # A band without width on that side never reaches the row.
    needed = F.when(gap == 0, F.lit(0.0)).when(side > 0, F.abs(gap) / side).otherwise(F.lit(float("inf")))
    inside = F.col("actual").between(F.col("yhat_lower"), F.col("yhat_upper"))
    rows = backtests.join(k, "sku_id", "left").select("abc_class", inside.cast("double").alias("inside"), needed.alias("needed"))
    summary = rows.groupBy("abc_class").agg(F.count(F.lit(1)).alias("row_count"), F.avg("inside").alias("coverage"))
    least = least_reached(rows, ["abc_class"], "needed", level).withColumnRenamed("abc_class", "_class")
    return summary.join(least, summary["abc_class"].eqNullSafe(least["_class"]), "left").select(
        "abc_class", "row_count", "coverage", F.when(F.col("needed") < float("inf"), F.col("needed")).alias("width_factor"))


def forecast_staleness(backtests: DataFrame, skus: DataFrame, last: dt.date, ages: int, scored_days: int = 30) -> DataFrame:
    """Error of forecasts of different age on the same days, per ABC class and age.

    ``backtests`` are rows of ``backtest_rows`` from ``ages`` cutoffs.  Scored
    are the last ``scored_days`` days up to ``last``, and of these only the rows
    forecast from every cutoff, so the ages differ in nothing else.
    """
    first = last - dt.timedelta(days=scored_days - 1)
    age = F.datediff(F.date_sub(F.lit(first), 1), "cutoff")
    rows = backtests.filter(F.col("day").between(F.unix_date(F.lit(first)), F.unix_date(F.lit(last)))).select(*PAIR, "day", "yhat", "actual", age.alias("age_days"))
    together = rows.groupBy(*PAIR, "day", "actual").agg(F.collect_list(F.struct("age_days", "yhat")).alias("_by_age"))
    each = together.filter(F.size("_by_age") == ages).select("sku_id", "actual", F.inline("_by_age"))
    a, f = F.col("actual"), F.col("yhat")
    return each.join(skus.select("sku_id", "abc_class"), "sku_id", "left").groupBy("abc_class", "age_days").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(a).cast("bigint").alias("actual_units"), metrics.wape(a, f).alias("wape"), metrics.bias(a, f).alias("mean_bias"))


def forecast_rows(fits: DataFrame, run_id: str) -> DataFrame:
    """The forecast artifact: one row per successful series and horizon day."""
    return fits.filter(F.col("kind") == "forecast").select(
        F.col("ds").alias("forecast_date"), *PAIR, "yhat", "yhat_lower", "yhat_upper",
        F.lit(run_id).alias("model_run_id"),
    )


def holdout_metrics(fits: DataFrame) -> DataFrame:
    """Per fitted series: MAPE, WAPE, bias and row count on its holdout."""
    a, f = F.col("actual"), F.col("yhat")
    return (
        fits.filter(F.col("kind") == "holdout")
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("observation_count"),
            metrics.mape(a, f).alias("mape"),
            metrics.wape(a, f).alias("wape"),
            metrics.bias(a, f).alias("mean_bias"),
        )
        .select(*PAIR, "observation_count", "mape", "wape", "mean_bias")
    )


def run_log(fits: DataFrame, selected: DataFrame, skus: DataFrame, run_id: str) -> DataFrame:
    """One record per selected series: class ('?' if unknown), seasonality, status and metrics."""
    status = fits.filter(F.col("kind") == "status").select(*PAIR, "status")
    k = skus.select("sku_id", "abc_class", F.col("seasonality_flag").alias("_seasonal"))
    rows = (
        selected.select(*PAIR)
        .join(status, PAIR, "left")
        .join(holdout_metrics(fits), PAIR, "left")
        .join(k, "sku_id", "left")
    )
    ok = F.col("_status") == "ok"
    rows = rows.withColumn("_status", F.coalesce(F.col("status"), F.lit("skipped")))
    return rows.select(
        F.lit(run_id).alias("model_run_id"),
        *PAIR,
        F.coalesce(F.col("abc_class"), F.lit("?")).alias("abc_class"),
        F.coalesce(F.col("_seasonal"), F.lit(False)).alias("is_seasonal"),
        F.col("_status").alias("status"),
        F.when(ok, F.col("mape")).alias("mape"),
        F.when(ok, F.col("wape")).alias("wape"),
        F.when(ok, F.col("mean_bias")).alias("mean_bias"),
        F.when(ok, F.col("observation_count")).cast("bigint").alias("observation_count"),
    )


def batch_record(log: DataFrame, run_id: str, run_at: dt.datetime, top_n: int | None, horizon_days: int,
                 holdout_days: int, cutoff: dt.date) -> DataFrame:
    """One row describing a run: parameters, series count and skipped count."""
    return log.agg(
        F.count(F.lit(1)).alias("series_count"),
        F.count_if(F.col("status") == "skipped").alias("skipped_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
    ).select(
        F.lit(run_id).alias("model_run_id"),
        ntz_literal(run_at).alias("run_at"),
        F.lit(cutoff).alias("cutoff"),
        F.lit(horizon_days).alias("horizon_days"),
        F.lit(holdout_days).alias("holdout_days"),
        F.lit(top_n).cast("int").alias("top_n"),
        "series_count",
        "skipped_count",
        "failed_count",
    )


# DuckDB statement of ``select_forecast_series`` with the default top 50.
SELECT_FORECAST_SERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_demand_daily),
a AS (SELECT max(demand_date) AS a FROM fact_demand_daily),
r AS (SELECT sku_id, warehouse_id, CAST(COALESCE(sum(units_demanded), 0) AS BIGINT) AS recent_units
      FROM d, a WHERE demand_date >= a.a - 90 GROUP BY sku_id, warehouse_id)
SELECT sku_id, warehouse_id, recent_units,
       CAST(row_number() OVER (ORDER BY recent_units DESC, sku_id, warehouse_id) AS INTEGER) AS series_rank
FROM r ORDER BY series_rank LIMIT 50
"""
