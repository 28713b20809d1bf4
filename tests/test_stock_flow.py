"""Stock ageing, promises to waiting customers, transfers between warehouses and the weekly review."""

import datetime as dt
from collections import defaultdict

import pytest

from supplywise.operators import stock_flow

AS_OF = dt.date(2025, 12, 31)


def test_stock_comes_from_the_newest_deliveries(spark):
    day = dt.date(2025, 3, 1)
    counts = [(day, "s", "w", 12), (day, "s", "w", 15), (day - dt.timedelta(days=7), "s", "w", 1), (day, "gone", "w", 5), (day, "s", "v", -3)]
    counts = spark.createDataFrame(counts, "snapshot_date date, sku_id string, warehouse_id string, on_hand_units long")
    ages = [("s", "w", 4, 2), ("s", "w", 3, 10), ("s", "w", 100, 40), ("s", "w", 50, -1), ("gone", "w", 2, 1), ("s", "v", 9, 1)]
    pos = [(sku, site, units, day - dt.timedelta(days=age)) for sku, site, units, age in ages]
    pos = spark.createDataFrame([*pos, ("s", "w", 9, None)], "sku_id string, warehouse_id string, units_ordered long, actual_arrival_date date")
    skus = spark.createDataFrame([("s", 2.0, 0.5, 9)], "sku_id string, unit_cost double, storage_cost_per_unit_per_day double, shelf_life_days long")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in stock_flow.stock_ageing(counts, pos, skus).collect()}
    assert got == {
        ("s", "w"): (12, 12, (4 * 2 + 3 * 10 + 5 * 40) / 12, 119.0, 8, 16.0),
        ("gone", "w"): (5, 2, 1.0, None, None, None),
        ("s", "v"): (0, 0, None, 0.0, 0, 0.0),
    }


def test_orders_are_served_in_turn(spark):
    noon = dt.datetime(2025, 12, 30, 12)
    rows = [("b", noon, 5, 0), ("a", noon, 5, 3), ("c", noon - dt.timedelta(hours=1), 4, 0), ("d", noon + dt.timedelta(hours=1), 90, 0), ("full", noon, 5, 5), ("unknown", noon, 5, None),
            ("old", noon - dt.timedelta(days=30), 5, 0)]
    orders = spark.createDataFrame([(o, at, "s", "w", want, had) for o, at, want, had in rows],
                                   "order_id string, order_date timestamp_ntz, sku_id string, warehouse_id string, units_ordered long, units_fulfilled long")
    counts = spark.createDataFrame([(AS_OF, "s", "w", 1, 3, 0)], "snapshot_date date, sku_id string, warehouse_id string, on_hand_units long, reserved_units long, in_transit_units long")
    later = AS_OF + dt.timedelta(days=4)
    pos = spark.createDataFrame([("s", "w", 6, AS_OF), ("s", "w", 7, later), ("s", "w", 99, AS_OF - dt.timedelta(days=1))],
                                "sku_id string, warehouse_id string, units_ordered long, actual_arrival_date date")
    got = {r.order_id: (r.open_units, r.promise_date) for r in stock_flow.promise_backorders(orders, counts, pos, AS_OF).collect()}
    # Two units are reserved beyond the stock, so four of the first six are free: order c, then a, b and d.
    assert got == {"c": (4, AS_OF), "a": (2, later), "b": (5, later), "d": (90, None)}
    assert stock_flow.promise_backorders(orders.limit(0), counts, pos, AS_OF).count() == 0


def plain_transfers(need: dict, spare: dict) -> dict:
    """Unit by unit: the first spare one goes to the first needed one."""
    found = defaultdict(int)
    for sku in {s for s, _ in need}:
        sides = []
        for side in (spare, need):
            rows = sorted(((-n, w) for (s, w), n in side.items() if s == sku))
            sides.append([w for n, w in rows for _ in range(-n)])
        for sender, receiver in zip(*sides):
            found[sku, sender, receiver] += 1
    return dict(found)


def test_transfers_match_a_unit_by_unit_version(spark):
    need = {("s", "a"): 5, ("s", "b"): 5, ("s", "c"): 2, ("t", "a"): 3, ("u", "a"): 4, ("x", "a"): 1}
    spare = {("s", "d"): 7, ("s", "e"): 1, ("s", "f"): 1, ("t", "b"): 3, ("t", "c"): 3, ("v", "a"): 9, ("x", "b"): 2}
    drafts = spark.createDataFrame([(*k, n, 2.0 * n) for k, n in need.items()], "sku_id string, warehouse_id string, order_units long, order_cost double")
    free = spark.createDataFrame([(*k, n) for k, n in spare.items()], "sku_id string, warehouse_id string, spare_units long")
    skus = spark.createDataFrame([("s", 2.0), ("t", None)], "sku_id string, unit_cost double")
    moved = stock_flow.stock_transfers(drafts, free, skus)
    got = {tuple(r)[:3]: r.transfer_units for r in moved.collect()}
    assert got == plain_transfers(need, spare)
    left = {tuple(r)[:2]: tuple(r)[2:] for r in stock_flow.orders_after_transfers(drafts, moved).collect()}
    assert left == {("s", "b"): (1, 2.0), ("s", "c"): (2, 4.0), ("u", "a"): (4, 8.0)}
