"""Edge cases on small hand-built tables (all rows are made up for the tests)."""

import datetime as dt
import os
import statistics

import pytest

from supplywise.plans import alerts, fulfilment, marts
from supplywise.sources.artifacts import read_forecast_artifact
from supplywise.sources.schemas import RAW_SCHEMAS

D = dt.date
A = D(2025, 12, 31)


def days_before(n):
    return A - dt.timedelta(days=n)


TABLES = {
    "dim_skus": [
        ("s1", "One", "cat", None, 2.0, 3.0, 0.01, 100, False, "A", "v1"),
        ("s2", "Two", "cat", None, 1.0, 2.0, 0.01, None, False, "B", "v_gone"),
        ("s3", "Three", "dog", None, 5.0, 9.0, 0.01, 30, True, "C", "v2"),
    ],
    "dim_vendors": [
        ("v1", "Vendor One", "X", 10, 2.0, 30, 0.01, D(2020, 1, 1)),
        ("v2", "Vendor Two", "Y", 0, None, None, 0.02, D(2020, 1, 1)),
        ("v3", "Vendor Three", "Y", 5, 1.0, 30, 0.05, D(2020, 1, 1)),
    ],
    "dim_warehouses": [("w1", "Main", "North", 1000, None, None), ("w2", "Tiny", "South", 10, None, None)],
    "fact_demand_daily": [
        (A, "s1", "w1", 10),
        (days_before(29), "s1", "w1", 5),
        (days_before(30), "s1", "w1", 100),
        (days_before(89), "s1", "w1", 7),
        (days_before(90), "s1", "w1", 1000),
        (days_before(364), "s1", "w1", 3),
        (days_before(365), "s1", "w1", 50000),
        (days_before(29), "s1", "w1", 5),  # a re-delivered copy
        (A, "s2", "w1", 4),
        (days_before(10), "s2", "w1", None),
    ],
    "fact_orders": [
        ("o1", dt.datetime(2025, 12, 20, 9, 30), "s1", "w1", " Retail ", 10, 10),
        ("o2", dt.datetime(2025, 12, 21, 9, 30), "s1", "w1", "retail", 10, 6),
        ("o3", dt.datetime(2025, 12, 22, 9, 30), "s2", "w1", None, 5, 0),
        ("o4", dt.datetime(2025, 12, 23, 9, 30), "s2", "w1", None, 5, None),
    ],
    "fact_shipments": [
        ("sh1", "o1", "s1", "w1", D(2025, 12, 25), D(2025, 12, 21), D(2025, 12, 24), 10),
        ("sh2", "o2", "s1", "w1", D(2025, 12, 25), D(2025, 12, 22), D(2025, 12, 27), 6),
        ("sh3", None, "s1", "w1", D(2025, 12, 25), D(2025, 12, 22), None, 3),
        ("sh4", "o_missing", "s2", "w2", D(2025, 12, 25), D(2025, 12, 22), D(2025, 12, 22), 2),
    ],
    "fact_purchase_orders": [
        ("p1", D(2025, 12, 1), "v1", "s1", "w1", 40, D(2025, 12, 11), D(2026, 1, 5), 2.0),
        ("p2", D(2025, 11, 1), "v1", "s1", "w1", 20, D(2025, 11, 11), None, 2.0),
        ("p3", D(2025, 10, 1), "v2", "s3", "w2", 10, D(2025, 10, 1), D(2025, 10, 3), None),
    ],
    "fact_inventory_snapshot": [
        (D(2025, 12, 22), "s1", "w1", 50, 0, 0),
        (D(2025, 12, 29), "s1", "w1", 30, 0, 0),
        (D(2025, 12, 29), "s1", "w1", 31, 0, 0),
        (D(2025, 12, 29), "s1", "w1", 30, 0, 0),  # a re-delivered copy
        (D(2025, 12, 29), "s2", "w1", 0, 0, 0),
        (D(2025, 12, 22), "s3", "w2", 20, 2, None),
    ],
    "service_level_targets": [("A", 0.98, 12.5), ("B", 0.95, 5.0), ("C", 0.9, 2.0)],
    "stockout_cost_overrides": [("s1", 25.0), ("s_gone", 30.0)],
}


@pytest.fixture(scope="module")
def erp(spark, scratch):
    root = os.path.join(scratch, "edge_erp")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root


def by_key(df, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in df.collect()}


def test_trailing_windows_exclude_their_boundary_days(spark, erp):
    h = by_key(marts.sku_demand_history(spark, erp), "sku_id", "warehouse_id")
    s1 = h[("s1", "w1")]
    assert (s1.units_30d, s1.units_90d, s1.units_365d) == (15, 122, 1125)
    assert s1.units_std_90d == pytest.approx(statistics.stdev([10, 5, 100, 7]))
    assert s1.avg_daily_demand_30d == pytest.approx(15 / 30)
    s2 = h[("s2", "w1")]
    assert (s2.units_30d, s2.units_std_90d) == (4, 0.0)
    assert set(h) == {("s1", "w1"), ("s2", "w1")}


def test_position_keeps_both_counts_of_the_latest_date(spark, erp):
    rows = marts.inventory_position(spark, erp).collect()
    s1 = sorted((r.on_hand_units, r.open_po_units, r.inventory_position) for r in rows if r.sku_id == "s1")
    assert s1 == [(30, 40, 70), (31, 40, 71)]
    s3 = [r for r in rows if r.sku_id == "s3"][0]
    assert s3.inventory_position is None and s3.open_po_units == 0


def test_health_rules(spark, erp):
    h = by_key(marts.inventory_health(spark, erp, publish=False), "sku_id", "on_hand_units")
    s1 = h[("s1", 30)]
    assert s1.days_of_supply_30d == pytest.approx(60.0) and s1.stockout_risk_score == 0.05
    assert s1.is_slow_moving is False  # 30 / (122 / 90) = 22.1 days of cover, under half of 100
    assert h[("s2", 0)].stockout_risk_score == 1.0
    s3 = h[("s3", 20)]
    assert (s3.days_of_supply_30d, s3.stockout_risk_score, s3.is_slow_moving) == (999.0, 1.0, True)
    assert s3.avg_daily_demand_30d == 0.0


def test_reorder_mart_defaults(spark, erp):
    r = by_key(marts.reorder_recommendations(spark, erp, publish=False), "sku_id", "inventory_position")
    s2 = r[("s2", 0)]
    assert s2.contract_lead_time_days is None and s2.primary_vendor_id == "v_gone"
    assert s2.reorder_point_baseline == pytest.approx(4 / 30 * 14)
    assert r[("s3", None)].needs_reorder is False
    s1 = r[("s1", 70)]
    assert s1.safety_stock_baseline == pytest.approx(1.65 * 10 ** 0.5 * statistics.stdev([10, 5, 100, 7]))
    assert s1.forecast_units_30d == 0.0


def test_otif_classes_and_unknown_orders(spark, erp):
    c = by_key(fulfilment.shipment_otif_class(spark, erp), "shipment_id")
    assert c[("sh1",)].otif_status == "on_time_in_full"
    assert c[("sh2",)].otif_status == "late_and_short"  # 6 of 10 units, delivered after the promise
    assert c[("sh3",)].otif_status == "late_and_short" and c[("sh3",)].units_ordered == 3
    assert c[("sh4",)].otif_status == "on_time_in_full" and c[("sh4",)].units_ordered == 2


def test_vendor_edges(spark, erp):
    lt = by_key(marts.vendor_lead_times(spark, erp), "vendor_id")
    assert lt[("v3",)].po_count_365d == 0 and lt[("v3",)].late_arrival_rate == 0.0
    assert lt[("v3",)].actual_lead_time_avg is None
    assert lt[("v1",)].late_arrivals_count == 2  # late, and a missing arrival counts late
    card = by_key(marts.vendor_scorecard(spark, erp, publish=False), "vendor_id")
    assert card[("v3",)].late_arrival_rate is None
    # Zero lead time: no overshoot, variability at its cap of 10; the one PO arrived late.
    assert card[("v2",)].composite_score == pytest.approx(30 * 1.0 + min(1000 * 0.02, 30) + 10.0)
    assert card[("v2",)].total_po_cost_365d == 0.0  # a NULL cost adds nothing


def test_missing_forecast_reads_empty(spark, erp):
    fc = read_forecast_artifact(spark, os.path.join(erp, "no_such_forecast.parquet"))
    assert fc.count() == 0 and "forecast_units" in fc.columns


def test_alerts_and_summary(spark, erp):
    rows = alerts.raise_alerts(spark, erp, log=False).collect()
    kinds = {(r.sku_id, r.alert_type) for r in rows}
    assert ("s2", "imminent_stockout") in kinds and ("s3", "imminent_stockout") in kinds
    from supplywise.operators.alerts import alert_summary

    empty = spark.createDataFrame([], "alert_type string")
    assert alert_summary(empty).first().summary == "alerts: none (total 0)"
