import datetime as dt

import pyarrow as pa
import numpy as np
from pyspark.sql import functions as F

from supplywise.operators import forecast as fc
from supplywise.operators.calendar import CALENDAR_SCHEMA, observed, us_holidays
from supplywise.operators.series_model import ModelSettings, fit_all
from supplywise.plans import forecasting as jobs
from supplywise.plans.quality import holiday_demand_lift
from supplywise.sources.erp import ErpTables

DEMAND_SCHEMA = "demand_date date, sku_id string, warehouse_id string, units_demanded bigint"
SKU_SCHEMA = "sku_id string, seasonality_flag boolean, abc_class string"
START = dt.date(2024, 1, 1)


def planted_demand(spark, days=200):
    """Made-up demand: a weekly cycle around 50 units for two SKUs in two warehouses, plus a short series."""
    rng = np.random.default_rng(3)
    rows = []
    for sku in ("A", "B"):
        for wh in ("w1", "w2"):
            for t in range(days):
                y = 50 + 10 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 3)
                rows.append((START + dt.timedelta(days=t), sku, wh, int(round(max(y, 0)))))
    for t in range(20):
        rows.append((START + dt.timedelta(days=days - 20 + t), "C", "w1", 5))
    rows.append(rows[0])  # a re-delivered copy
    rows.append((START + dt.timedelta(days=days - 1), "A", "w1", None))
    return spark.createDataFrame(rows, DEMAND_SCHEMA)


def skus(spark):
    return spark.createDataFrame([("A", True, "A"), ("B", False, None)], SKU_SCHEMA)


def test_select_forecast_series_ranks_and_ties(spark):
    demand = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "s2", "w", 10), (dt.date(2025, 1, 1), "s1", "w", 10), (dt.date(2025, 1, 1), "s3", "w", 5),
         (dt.date(2024, 9, 1), "s4", "w", 999), (dt.date(2024, 10, 3), "s5", "w", 1)],
        DEMAND_SCHEMA,
    )
    top = [(r.sku_id, r.recent_units, r.series_rank) for r in fc.select_forecast_series(demand, 2).orderBy("series_rank").collect()]
    assert top == [("s1", 10, 1), ("s2", 10, 2)]
    every = {r.sku_id: r.series_rank for r in fc.select_forecast_series(demand, None).collect()}
    # s5 is exactly 90 days before the last date, inside the 91-day window; s4 is outside.
    assert every == {"s1": 1, "s2": 2, "s3": 3, "s5": 4}


def test_forecast_shape_band_and_skips(spark):
    demand = planted_demand(spark)
    cutoff = START + dt.timedelta(days=199)
    selected = fc.select_forecast_series(demand, None, cutoff)
    fits = fc.fit_series(demand, skus(spark), selected, cutoff, horizon_days=14, holdout_days=30)
    rows = fc.forecast_rows(fits, "abcdef012345")
    assert rows.count() == 4 * 14
    assert rows.filter(~((F.col("yhat_lower") <= F.col("yhat")) & (F.col("yhat") <= F.col("yhat_upper")))).count() == 0
    dates = sorted({r.forecast_date for r in rows.select("forecast_date").distinct().collect()})
    assert dates[0] == cutoff + dt.timedelta(days=1) and len(dates) == 14
    log = {r.sku_id + r.warehouse_id: r for r in fc.run_log(fits, selected, skus(spark), "abcdef012345").collect()}
    assert log["Cw1"].status == "skipped" and log["Cw1"].mape is None
    assert log["Aw1"].status == "ok" and log["Aw1"].observation_count == 30
    assert log["Bw1"].abc_class == "?" and log["Bw1"].is_seasonal is False
    metrics = {r.sku_id + r.warehouse_id: r for r in fc.holdout_metrics(fits).collect()}
    assert set(metrics) == {"Aw1", "Aw2", "Bw1", "Bw2"}


def test_weekly_cycle_beats_flat_forecast(spark):
    demand = planted_demand(spark)
    cutoff = START + dt.timedelta(days=199)
    selected = fc.select_forecast_series(demand, None, cutoff)
    fits = fc.fit_series(demand, skus(spark), selected, cutoff, horizon_days=7, holdout_days=30).toPandas()
    hold = fits[(fits.kind == "holdout") & (fits.sku_id == "B")]
    actual = hold.actual.to_numpy(dtype=float)
    ok = ~np.isnan(actual)
    model_wape = np.abs(hold.yhat.to_numpy()[ok] - actual[ok]).sum() / actual[ok].sum()
    flat_wape = np.abs(actual[ok].mean() - actual[ok]).sum() / actual[ok].sum()
    assert model_wape < 0.7 * flat_wape


def test_results_do_not_depend_on_partitioning(spark):
    demand = planted_demand(spark)
    cutoff = START + dt.timedelta(days=199)
    selected = fc.select_forecast_series(demand, None, cutoff)
    a = fc.fit_series(demand.repartition(1), skus(spark), selected, cutoff, 7, 30)
    b = fc.fit_series(demand.repartition(7, "units_demanded"), skus(spark), selected, cutoff, 7, 30)
    key = ["sku_id", "warehouse_id", "kind", "ds"]
    pa = a.toPandas().sort_values(key).reset_index(drop=True)
    pb = b.toPandas().sort_values(key).reset_index(drop=True)
    assert np.allclose(pa.yhat.fillna(0).to_numpy(float), pb.yhat.fillna(0).to_numpy(float), rtol=1e-9, atol=1e-9)


def test_run_id_format():
    run_id = fc.new_run_id()
    assert len(run_id) == 12 and all(ch in "0123456789abcdef" for ch in run_id)


def test_backtest_band_coverage_is_plausible(spark, sf001):
    from supplywise.plans import forecasting

    acc = forecasting.backtest_forecast_accuracy(spark, sf001).toPandas()
    assert len(acc) > 0 and acc.latest_model_run_id.nunique() == 1
    pooled = (acc.coverage_95 * acc.observation_count).sum() / acc.observation_count.sum()
    assert 0.6 <= pooled <= 0.95


def test_holiday_calendar_covers_history_and_next_year(spark, sf0001):
    rows = jobs.holiday_calendar(spark, sf0001).collect()
    assert len(rows) == 33 and spark.table("holiday_calendar").count() == 33
    found = {(r.holiday_year, r.holiday_name): (r.holiday_date, r.observed_date) for r in rows}
    assert found[2024, "Memorial Day"][0] == dt.date(2024, 5, 27) and found[2025, "Thanksgiving Day"][0] == dt.date(2025, 11, 27)
    assert found[2026, "Independence Day"] == (dt.date(2026, 7, 4), dt.date(2026, 7, 3))
    assert us_holidays(2022)["Christmas Day"] == dt.date(2022, 12, 25) and observed(dt.date(2022, 12, 25)) == dt.date(2022, 12, 26)
    assert observed(dt.date(2028, 1, 1)) == dt.date(2027, 12, 31)


def test_another_calendar_changes_forecasts_and_lift(spark, sf0001):
    # A made-up calendar with a holiday on the first of every month.
    days = [(2024 + k // 12, "first", dt.date(2024 + k // 12, k % 12 + 1, 1), None) for k in range(25)]
    calendar = spark.createDataFrame(days, CALENDAR_SCHEMA)
    plain, other = (jobs.forecast_demand(spark, sf0001, top_n=3, write=False, calendar=c).toPandas() for c in (None, calendar))
    key = ["sku_id", "warehouse_id", "forecast_date"]
    both = plain.merge(other, on=key)
    assert len(both) == len(plain) and (abs(both.yhat_x - both.yhat_y) > 1e-6).any()
    assert holiday_demand_lift(spark, sf0001, calendar=calendar).first().holiday_days == 24


def test_history_is_shuffled_once_and_copies_count_once(spark, sf0001):
    t = ErpTables(spark, sf0001)
    selected = spark.createDataFrame(fc.select_forecast_series(t.demand, 20).select("sku_id", "warehouse_id").toPandas())
    history = fc.series_history(t.demand.unionByName(t.demand), t.skus, selected)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1 and "demand_date" not in "".join(x for x in plan.splitlines() if "hashpartitioning" in x)
    chosen = t.demand.join(selected, ["sku_id", "warehouse_id"], "left_semi")
    assert history.count() == chosen.select("demand_date", "sku_id", "warehouse_id").distinct().count()


def test_backtests_in_one_pass_equal_separate_runs(spark, sf0001):
    t = ErpTables(spark, sf0001)
    cutoffs = [dt.date(2025, 10, 2), dt.date(2025, 12, 1)]
    got = fc.backtest_rows(t.demand, t.skus, cutoffs).toPandas()
    for cutoff in cutoffs:
        single = jobs.run_forecast(t, None, cutoff=cutoff).forecast.toPandas()
        rows = got[got.cutoff == cutoff].assign(forecast_date=lambda x: [dt.date(1970, 1, 1) + dt.timedelta(days=int(d)) for d in x.day])
        both = rows.merge(single, on=["sku_id", "warehouse_id", "forecast_date"], how="left")
        assert len(both) == len(rows) > 0 and abs(both.yhat_x - both.yhat_y).max() < 1e-6
        actual = t.demand.dropDuplicates().filter("units_demanded IS NOT NULL").toPandas().rename(columns={"demand_date": "forecast_date"})
        assert len(single.merge(actual, on=["sku_id", "warehouse_id", "forecast_date"])) == len(rows)


def test_band_width_equals_a_plain_search(spark):
    rng = np.random.default_rng(4)
    rows = [(f"s{k % 3}", 10.0, 10.0 - float(a), 10.0 + float(b), float(y)) for k, (a, b, y) in enumerate(zip(rng.uniform(0, 4, 900), rng.uniform(0, 4, 900), rng.normal(10, 3, 900)))]
    rows += [("s9", 5.0, 5.0, 5.0, 7.0)] * 3 + [("s9", 5.0, 4.0, 6.0, 5.0)]
    backtests = spark.createDataFrame(rows, "sku_id string, yhat double, yhat_lower double, yhat_upper double, actual double")
    skus = spark.createDataFrame([("s0", "A"), ("s1", "B"), ("s2", None)], "sku_id string, abc_class string")
    got = {r.abc_class: r for r in fc.interval_calibration(backtests.filter("sku_id <> 's9'"), skus).collect()}
    for cls, sku in (("A", "s0"), ("B", "s1"), (None, "s2")):
        mine = [r for r in rows if r[0] == sku]

        def covered(f):
            return sum(p - f * (p - lo) - 1e-9 <= y <= p + f * (hi - p) + 1e-9 for _, p, lo, hi, y in mine) / len(mine)

        r = got[cls]
        assert r.row_count == 300 and abs(r.coverage - covered(1)) < 1e-12
        assert covered(r.width_factor) >= 0.8 > covered(r.width_factor - 1e-6)
        assert (r.width_factor <= 1) == (r.coverage >= 0.8)
    # A band without width never reaches most of these rows.
    assert fc.interval_calibration(backtests.filter("sku_id = 's9'"), skus).first().width_factor is None


def test_forecasts_of_every_age_are_scored_on_the_same_rows(spark):
    last = dt.date(2025, 6, 30)
    day = (last - dt.date(1970, 1, 1)).days
    new, old = last - dt.timedelta(days=30), last - dt.timedelta(days=60)
    rows = [("a", new, day, 12.0, 10.0), ("a", old, day, 5.0, 10.0), ("a", new, day - 29, 10.0, 10.0), ("a", old, day - 29, 20.0, 10.0),
            ("a", old, day - 30, 99.0, 1.0), ("a", old, day - 1, 99.0, 1.0), ("b", new, day, 3.0, 0.0), ("b", old, day, 4.0, 0.0)]
    rows = spark.createDataFrame([(sku, "w", *rest) for sku, *rest in rows], "sku_id string, warehouse_id string, cutoff date, day long, yhat double, actual double")
    skus = spark.createDataFrame([("a", "A")], "sku_id string, abc_class string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fc.forecast_staleness(rows, skus, last, 2).collect()}
    assert got == {("A", 0): (2, 20, 0.1, 1.0), ("A", 30): (2, 20, 0.75, 2.5), (None, 0): (1, 0, None, 3.0), (None, 30): (1, 0, None, 4.0)}
    assert fc.forecast_staleness(rows, skus, last, 3).count() == 0


def test_series_go_to_workers_in_batches(spark):
    rows = [("s", "w1", 3, None, True), ("s", "w1", 1, 5.0, True), ("s", "w2", 2, 7.0, False)]
    history = spark.createDataFrame(rows, "sku_id string, warehouse_id string, day long, y double, is_seasonal boolean").coalesce(1)

    def run(sku, warehouse, day, y, seasonal):
        text = f"{day.tolist()} {y.tolist()} {seasonal}"
        return pa.table({"warehouse_id": [warehouse], "text": [text]})

    found = fc._each_series(history, run, "warehouse_id string, text string")
    assert {tuple(r) for r in found.collect()} == {("w1", "[1, 3] [5.0, nan] True"), ("w2", "[2] [7.0] False")}
    assert "MapInArrow" in found._jdf.queryExecution().executedPlan().toString()


def test_series_fitted_together_equal_series_fitted_alone():
    rng = np.random.default_rng(5)
    days = np.arange(20000, 20400)
    y = np.round(40 + 9 * np.sin(days / 7 * 2 * np.pi) + rng.normal(0, 4, (5, 400)))
    # One series starts late, one lacks single days, one is short and one is all zeros.
    y[1, :150], y[2, ::37], y[3, :370], y[4] = np.nan, np.nan, np.nan, 0.0
    y[:, -30:] = np.nan
    y[3, 340:370] = 12.0
    for seasonal in (False, True):
        together = fit_all(days, y, seasonal, ModelSettings())
        for k, one in enumerate(y):
            mine = ~np.isnan(one)
            mine[-30:] = True
            alone = fit_all(days[mine], one[None, mine], seasonal, ModelSettings())
            assert np.allclose(together.yhat[k, mine], alone.yhat[0], atol=1e-6)
            assert np.allclose([together.below[k], together.above[k]], [alone.below[0], alone.above[0]], atol=1e-6)


def test_runs_with_several_cutoffs_share_one_pass(spark, sf0001, monkeypatch):
    passes = []
    gather = fc.series_history
    monkeypatch.setattr(fc, "series_history", lambda *args: passes.append(1) or gather(*args))
    got = jobs.compare_forecast_runs(spark, sf0001).toPandas().set_index(["sku_id", "warehouse_id"]).sort_index()
    assert len(passes) == 1
    t = ErpTables(spark, sf0001)
    logs = [jobs.run_forecast(t, None, cutoff=c).log for c in (dt.date(2025, 11, 1), jobs.BACKTEST_CUTOFF)]
    want = jobs.compare_runs(*logs).toPandas().set_index(["sku_id", "warehouse_id"]).sort_index()
    assert len(got) > 0 and got.index.equals(want.index)
    assert np.allclose(got.to_numpy(float), want.to_numpy(float), atol=1e-6, equal_nan=True)


def test_a_series_without_new_days_has_the_same_holdout_at_both_cutoffs(spark):
    demand = planted_demand(spark).dropna()
    cutoffs = [START + dt.timedelta(days=n) for n in (199, 230)]
    selected = fc.select_forecast_series(demand, None)
    found = fc.fit_series_at(demand, skus(spark), dict.fromkeys(cutoffs, selected), 7, 30)
    first, second = ({tuple(r) for r in found[c].filter("kind = 'holdout'").collect()} for c in cutoffs)
    assert len(first) == 4 * 30 and first == second
