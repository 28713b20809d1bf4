import datetime as dt
import re

import duckdb
from conftest import rows_of_duck, rows_of_spark

from supplywise.operators import dashboard as ops
from supplywise.operators import replenishment as replenishment_ops
from supplywise.plans import dashboard as jobs
from supplywise.plans import fulfilment, marts
from supplywise.sources.schemas import RAW_SCHEMAS


def _mart_con(spark, root):
    con = duckdb.connect()
    con.register("otif_monthly", fulfilment.otif_monthly(spark, root, publish=False).toPandas())
    con.register("warehouse_performance", fulfilment.warehouse_performance(spark, root, publish=False).toPandas())
    return con


def test_mart_views_match_sql(spark, sf001):
    con = _mart_con(spark, sf001)
    for df, sql in (
        (jobs.otif_trend(spark, sf001), ops.OTIF_TREND_SQL),
        (jobs.otif_by_region(spark, sf001), ops.OTIF_BY_REGION_SQL),
        (jobs.warehouse_totals(spark, sf001), ops.WAREHOUSE_TOTALS_SQL),
        (jobs.warehouse_rankings(spark, sf001), ops.WAREHOUSE_RANKINGS_SQL),
    ):
        assert rows_of_spark(df) == rows_of_duck(con, sql)


def test_inventory_page(spark, sf001):
    health = marts.inventory_health(spark, sf001, publish=False).toPandas()
    sl = health[health.region.notna() & health.abc_class.notna()]
    assert jobs.inventory_slice(spark, sf001).count() == len(sl)
    hist = jobs.days_of_supply_histogram(spark, sf001).toPandas()
    assert hist.pair_count.sum() == len(sl) and hist.bin.between(0, 49).all()
    assert hist.loc[hist.bin_low.idxmax(), "bin"] == 49
    slow = jobs.top_slow_movers(spark, sf001).toPandas()
    want = sl[sl.is_slow_moving].sort_values(["on_hand_value_usd", "sku_id"], ascending=[False, True]).head(20)
    assert list(slow.on_hand_value_usd) == list(want.on_hand_value_usd)
    kpis = jobs.executive_kpis(spark, sf001).first()
    assert abs(kpis.total_stock_value - health.on_hand_value_usd.sum()) < 1e-6
    assert kpis.at_risk_count == int((health.stockout_risk_score >= 0.85).sum())
    assert abs(kpis.slow_moving_value - health[health.is_slow_moving].on_hand_value_usd.sum()) < 1e-6


def test_replenishment_page(spark, sf001):
    view = jobs.replenishment_view(spark, sf001).toPandas()
    dist = jobs.reorder_point_distribution(spark, sf001).toPandas()
    for _, row in dist.iterrows():
        col = "reorder_point_textbook" if row.method == "textbook" else "reorder_point_optimized"
        values = view[view.abc_class == row.abc_class][col].dropna()
        assert row.value_count == len(values)
        assert abs(row["median"] - values.quantile(0.5)) < 1e-9 and abs(row["q3"] - values.quantile(0.75)) < 1e-9
    approx = jobs.approx_reorder_point_quartiles(spark, sf001).toPandas()
    for _, row in approx.iterrows():
        assert row["min_point"] <= row["q1"] <= row["median"] <= row["q3"] <= row["max_point"]
    totals = jobs.replenishment_totals(spark, sf001).first()
    assert totals.flagged_count == int(view.needs_reorder.sum())
    cands = jobs.reorder_candidates(spark, sf001).toPandas()
    assert len(cands) <= 50 and cands.sku_id.isin(view[view.needs_reorder].sku_id).all()


def test_vendor_page(spark, sf001):
    board = jobs.vendor_leaderboard(spark, sf001).toPandas()
    assert list(board.composite_score) == sorted(board.composite_score)
    assert board["rank"].iloc[0] == 1
    comparison = jobs.vendor_lead_time_comparison(spark, sf001).toPandas()
    assert (abs(comparison.deviation_days - (comparison.actual_lead_time_avg - comparison.contract_lead_time_days)) < 1e-12).all()
    countries = jobs.vendor_country_summary(spark, sf001).toPandas()
    assert countries.vendor_count.sum() == board.country.notna().sum()


def test_forecast_page(spark, sf001):
    index = jobs.forecast_series_index(spark, sf001).toPandas()
    first = index.sort_values(["sku_id", "warehouse_id"]).iloc[0]
    stacked = jobs.forecast_vs_actual(spark, sf001).toPandas()
    assert (stacked.kind == "forecast").sum() == first.forecast_rows
    assert (stacked.kind == "actual").sum() <= 120
    band = jobs.forecast_band(spark, sf001).toPandas()
    assert len(band) == first.forecast_rows
    worst = jobs.worst_forecasts(spark, sf001).toPandas()
    assert len(worst) == 10 and list(worst.wape) == sorted(worst.wape, reverse=True)


def test_refreshed_datasets_equal_each_query_on_the_raw_tables(spark, sf0001, monkeypatch):
    built = []
    reorder = replenishment_ops.reorder_recommendations
    monkeypatch.setattr(replenishment_ops, "reorder_recommendations", lambda *a, **k: built.append(1) or reorder(*a, **k))
    counts = {r.dataset_name: r.row_count for r in jobs.refresh_dashboard(spark, sf0001).collect()}
    assert len(counts) == 22 and len(built) == 1
    monkeypatch.undo()
    for name, count in counts.items():
        table = spark.table(name)
        assert table.count() == count
        if name in ("forecast_vs_actual", "forecast_band"):
            first = spark.table("forecast_series_index").orderBy("sku_id", "warehouse_id").first()
            table = table.filter((table.sku_id == first.sku_id) & (table.warehouse_id == first.warehouse_id)).drop("sku_id", "warehouse_id")
        fresh = getattr(jobs, name)(spark, sf0001)
        assert table.dtypes == fresh.dtypes
        assert rows_of_spark(table) == rows_of_spark(fresh), name


def test_pages_can_read_published_marts_only(spark, sf0001):
    jobs.refresh_dashboard(spark, sf0001)
    m = marts.Marts.published(spark, sf0001)
    for query in jobs.PAGE_DATASETS:
        files = query(spark, sf0001, marts=m).inputFiles()
        assert not any(sf0001 in f for f in files), query.__name__


def test_classes_categories_and_risks_match_the_marts(spark, sf001):
    health = marts.inventory_health(spark, sf001, publish=False).toPandas()
    by_class = health.groupby("abc_class").agg(value=("on_hand_value_usd", "sum"), risk=("stockout_risk_score", "mean"), n=("sku_id", "size"))
    got = jobs.inventory_by_abc(spark, sf001).toPandas().set_index("abc_class").sort_index()
    assert abs(got.total_stock_value - by_class.value).max() < 1e-6 and abs(got.avg_stockout_risk - by_class.risk).max() < 1e-12
    assert (got.pair_rows == by_class.n).all() and len(got) == len(by_class)
    risks = health.groupby(["region", "abc_class"]).stockout_risk_score.mean()
    got = jobs.stockout_risk_matrix(spark, sf001).toPandas().set_index(["region", "abc_class"]).sort_index().avg_stockout_risk
    assert len(got) == len(risks) and abs(got - risks).max() < 1e-12
    accuracy = marts.forecast_accuracy(spark, sf001, publish=False).toPandas().groupby("category").agg(m=("mape", "mean"), n=("sku_id", "nunique"))
    got = jobs.accuracy_by_category(spark, sf001).toPandas().set_index("category").sort_index()
    assert abs(got.avg_mape - accuracy.m).max() < 1e-12 and (got.series_count == accuracy.n).all() and len(got) == len(accuracy)


def test_categories_compare_only_the_demand_of_the_forecast_dates(spark, tmp_path):
    days = [dt.date(2025, 12, 31) - dt.timedelta(days=n) for n in range(100)]
    tables = {  # made up for the test
        "dim_skus": [(s, s, c, None, 1.0, 2.0, 0.1, None, False, "A", None) for s, c in (("s1", "tea"), ("s2", "tea"), ("s3", None))],
        "fact_demand_daily": [(day, s, "w1", 10) for day in [*days, days[0]] for s in ("s1", "s2", "s3")],
        "fact_demand_forecast": [(day, s, "w1", y, None, None, "run") for day in days[:2] for s, y in (("s1", 15.0), ("s2", 10.0), ("s3", 90.0))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    df = jobs.accuracy_by_category(spark, str(tmp_path))
    assert [tuple(r) for r in df.collect()] == [("tea", 0.25, 0.25, 2)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"demand_date#\d+ >= 2025-12-30\b", plan) and re.search(r"demand_date#\d+ <= 2025-12-31\b", plan)
