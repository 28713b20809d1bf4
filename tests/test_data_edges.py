"""Cases at the edges: two counts on one day, missing forecasts, declared tests on dirty rows."""

import os

import pandas as pd

from supplywise.operators import replenishment
from supplywise.plans import alerts, dashboard, quality
from supplywise.sources.catalog import publish_table


def test_pair_with_two_latest_counts_gets_one_optimizer_row(spark):
    # 7 * 5.84 / 7 is not 5.84 in binary arithmetic.
    recs = spark.createDataFrame(
        [("s", "w", "A", 0.95, 5.84, n, 50, 3.0, 2.0, 7) for n in (0, 7)],
        "sku_id string, warehouse_id string, abc_class string, target_service_level double, unit_cost double, on_hand_units long, inventory_position long,"
        " avg_daily_demand_30d double, units_std_90d double, contract_lead_time_days long")
    warehouses = spark.createDataFrame([("w", 1000)], "warehouse_id string, capacity_units long")
    levels = spark.createDataFrame([("A", 0.95, 5.0)], "abc_class string, target_service_level double, stockout_penalty_per_unit double")
    overrides = spark.createDataFrame([], "sku_id string, stockout_penalty_per_unit double")
    inputs = replenishment.optimization_inputs(recs, warehouses, levels, overrides)
    assert replenishment.optimize_reorder_points(inputs).dropDuplicates().count() == 1


def test_declared_tests_find_the_dirty_rows(spark, odd_dir):
    found = {(r.table_name, r.test, r.column_name): r.failures for r in quality.source_test_failures(spark, odd_dir).collect()}
    stock = pd.read_parquet(os.path.join(odd_dir, "fact_inventory_snapshot.parquet"))
    bad = (stock.on_hand_units < 0) | (stock.reserved_units < 0) | (stock.reserved_units > stock.on_hand_units)
    assert found["fact_inventory_snapshot", "inventory_integrity", "row"] == bad.sum()
    orders = pd.read_parquet(os.path.join(odd_dir, "fact_purchase_orders.parquet"))
    assert found["fact_purchase_orders", "po_dates", "row"] == (orders.expected_arrival_date <= orders.po_date).sum()
    for table, column in (("dim_skus", "abc_class"), ("dim_skus", "primary_vendor_id"), ("fact_shipments", "order_id")):
        nulls = pd.read_parquet(os.path.join(odd_dir, f"{table}.parquet"))[column].isna().sum()
        assert found[table, "not_null", column] == nulls > 0


def test_series_pages_without_a_saved_forecast(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "fact_demand_forecast.parquet":
            (tmp_path / name).symlink_to(os.path.join(sf0001, name))
    assert dashboard.forecast_band(spark, str(tmp_path)).count() == 0
    assert dashboard.forecast_vs_actual(spark, str(tmp_path)).count() == 0


def test_reading_the_alert_log_adds_no_line(spark, sf0001):
    alerts.raise_alerts(spark, sf0001)
    before = alerts.latest_alerts(spark, sf0001, 1000).count()
    assert before >= 1 and alerts.latest_alerts(spark, sf0001, 1000).count() == before


def test_republishing_keeps_the_table_in_place(spark):
    publish_table(spark.range(3), "kept_in_place")
    publish_table(spark.range(5), "kept_in_place")
    assert spark.table("kept_in_place").count() == 5
    publish_table(spark.range(2).selectExpr("id", "'x' as name"), "kept_in_place")
    assert spark.table("kept_in_place").columns == ["id", "name"]
