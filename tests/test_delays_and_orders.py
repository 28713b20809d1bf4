"""Late deliveries, the monthly review and draft purchase orders."""

import datetime as dt
import math

from supplywise.operators import fulfilment, replenishment, vendors


def test_an_order_counts_once_per_late_vendor(spark):
    day = dt.date(2024, 3, 1)
    later = [day + dt.timedelta(days=n) for n in range(40)]
    pos = [("v1", "s", "w", later[0], later[9]), ("v1", "s", "w", later[3], later[30]), ("v2", "s", "w", later[5], later[6]), ("v1", "s", "w", later[5], None)]
    pos = spark.createDataFrame(pos, "vendor_id string, sku_id string, warehouse_id string, expected_arrival_date date, actual_arrival_date date")
    orders = [("s", "w", later[5], 10, 4), ("s", "w", later[30], 10, 4), ("s", "w", later[5], 10, 10), ("s", "w", later[5], 10, None), ("t", "w", later[5], 10, 0)]
    orders = spark.createDataFrame(orders, "sku_id string, warehouse_id string, order_date date, units_ordered long, units_fulfilled long")
    names = spark.createDataFrame([("v1", "One"), ("v2", "Two"), ("v3", "Three")], "vendor_id string, vendor_name string")
    got = sorted(tuple(r) for r in vendors.vendor_delay_impact(pos, orders, names).collect())
    assert got == [("v1", "One", 2, 36, 1, 6), ("v2", "Two", 1, 1, 1, 6), ("v3", "Three", 0, 0, 0, 0)]


def test_review_keeps_months_without_shipments(spark):
    sites = spark.createDataFrame([("w1", "north", 100), ("w2", "north", 0), ("w3", "south", 0)], "warehouse_id string, region string, capacity_units long")
    classified = spark.createDataFrame([], "warehouse_id string, ship_month date, otif_status string, units_shipped long, units_ordered long")
    orders = spark.createDataFrame([("w1", dt.datetime(2024, 1, 31, 23), 5, 2), ("w1", dt.datetime(2024, 1, 2), 5, None), ("x", dt.datetime(2024, 1, 2), 5, 0)],
                                   "warehouse_id string, order_date timestamp_ntz, units_ordered long, units_fulfilled long")
    counts = [(dt.date(2024, 2, 5), "w1", 50), (dt.date(2024, 2, 5), "w1", 50), (dt.date(2024, 2, 5), "w2", 100), (dt.date(2024, 2, 12), "w1", 50), (dt.date(2024, 2, 5), "w3", 1)]
    snapshots = spark.createDataFrame(counts, "snapshot_date date, warehouse_id string, on_hand_units long")
    got = sorted((tuple(r) for r in fulfilment.monthly_operations_review(classified, orders, snapshots, sites).collect()), key=repr)
    assert got == [("north", dt.date(2024, 1, 1), 0, None, None, 3, None), ("north", dt.date(2024, 2, 1), 0, None, None, 0, 1.0), ("south", dt.date(2024, 2, 1), 0, None, None, 0, None)]


def test_two_stock_counts_of_a_pair_give_one_order(spark):
    view = spark.createDataFrame([("s", "w", 5, 10.0), ("s", "w", 7, 10.0), ("t", "w", 10, 10.0005), ("u", "w", None, 3.0), ("x", "w", 1, None)],
                                 "sku_id string, warehouse_id string, inventory_position long, reorder_point_optimized double")
    skus = spark.createDataFrame([("s", 2.0, "gone")], "sku_id string, unit_cost double, primary_vendor_id string")
    names = spark.createDataFrame([("v", "V", 3)], "vendor_id string, vendor_name string, contract_lead_time_days long")
    got = [tuple(r) for r in replenishment.draft_purchase_orders(view, skus, names, dt.date(2025, 1, 1)).collect()]
    assert got == [("s", "w", "gone", None, 5, 10.0, 5, 10.0, dt.date(2025, 1, 15))]
