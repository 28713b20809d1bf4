import datetime as dt
from collections import Counter

import pandas as pd
import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from supplywise.operators import quality as ops
from supplywise.plans import quality as jobs


@pytest.mark.parametrize("root_name", ["sf001", "odd_dir"])
def test_checks_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    con = duck(root)
    assert_same_rows(jobs.warehouse_capacity_breaches(spark, root), con, ops.WAREHOUSE_CAPACITY_BREACHES_SQL)
    assert_same_rows(jobs.holiday_demand_lift(spark, root), con, ops.HOLIDAY_DEMAND_LIFT_SQL)
    assert_same_rows(jobs.weekly_demand_swing(spark, root), con, ops.WEEKLY_DEMAND_SWING_SQL)
    assert_same_rows(jobs.foreign_key_violations(spark, root), con, ops.FOREIGN_KEY_VIOLATIONS_SQL)
    assert_same_rows(jobs.fulfilment_profile(spark, root), con, ops.FULFILMENT_PROFILE_SQL)


def test_null_counts_and_unique_keys_against_pandas(spark, odd_dir):
    counts = {(r.table_name, r.column_name): (r.null_count, r.row_count) for r in jobs.null_counts(spark, odd_dir).collect()}
    skus = pd.read_parquet(f"{odd_dir}/dim_skus.parquet")
    for col in skus.columns:
        assert counts[("dim_skus", col)] == (int(skus[col].isna().sum()), len(skus))
    dups = jobs.unique_key_violations(spark, odd_dir).toPandas()
    demand = pd.read_parquet(f"{odd_dir}/fact_demand_daily.parquet")
    size = demand.groupby(["demand_date", "sku_id", "warehouse_id"]).size()
    assert (dups.table_name == "fact_demand_daily").sum() == int((size > 1).sum())


def test_row_rules_and_integrity(spark, odd_dir):
    snap = pd.read_parquet(f"{odd_dir}/fact_inventory_snapshot.parquet")
    bad = (snap.on_hand_units < 0) | (snap.reserved_units < 0) | (snap.reserved_units > snap.on_hand_units)
    assert jobs.inventory_integrity_violations(spark, odd_dir).count() == int(bad.sum())
    rules = {r.rule_name: r for r in jobs.row_rule_violations(spark, odd_dir).collect()}
    orders = pd.read_parquet(f"{odd_dir}/fact_orders.parquet")
    over = (orders.units_fulfilled > orders.units_ordered) | (orders.units_fulfilled < 0)
    assert rules["fulfilled_within_ordered"].violation_count == int(over.sum())
    assert rules["available_matches"].violation_count == 0
    pos = pd.read_parquet(f"{odd_dir}/fact_purchase_orders.parquet")
    assert jobs.po_date_violations(spark, odd_dir).count() == int((pos.expected_arrival_date <= pos.po_date).sum())


def test_spearman_matches_pandas(spark, sf001):
    got = jobs.lead_time_variability_correlation(spark, sf001).first()
    pos = pd.read_parquet(f"{sf001}/fact_purchase_orders.parquet")
    pos = pos[pos.actual_arrival_date.notna()]
    off = (pd.to_datetime(pos.actual_arrival_date) - pd.to_datetime(pos.expected_arrival_date)).dt.days
    spread = off.groupby(pos.vendor_id).agg(["count", "std"])
    spread = spread[spread["count"] >= 2]
    vendors = pd.read_parquet(f"{sf001}/dim_vendors.parquet").set_index("vendor_id")
    both = spread.join(vendors.contract_lead_time_days, how="inner")
    want = both.contract_lead_time_days.rank().corr(both["std"].rank())
    assert got.vendor_count == len(both)
    assert got.spearman_rho == pytest.approx(want, rel=1e-9)


def test_table_contract_and_policy(spark, sf001):
    rows = jobs.table_contract_check(spark, sf001).collect()
    assert len(rows) == 8 and all(r.passed and r.missing_columns == [] for r in rows)
    assert jobs.load_policy_tables(spark, sf001).count() == 3


def test_policy_checks_reject_bad_rows(spark):
    from supplywise.sources.policy import policy_problems

    levels = spark.createDataFrame([("A", 0.95, 5.0), ("A", 1.2, 0.0), ("x", 0.5, 1.0)],
                                   "abc_class string, target_service_level double, stockout_penalty_per_unit double")
    overrides = spark.createDataFrame([("s1", 3.0), ("s1", -1.0)], "sku_id string, stockout_penalty_per_unit double")
    problems = " ".join(policy_problems(levels, overrides))
    for word in ("dup_key", "bad_class", "bad_level", "bad_penalty"):
        assert word in problems


def test_bad_rows_are_quarantined_with_their_reasons(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(ops, "COPIES_PER_TASK", 2)
    got = {(r.table_name, r.reasons): r.row_count for r in jobs.quarantine_bad_rows(spark, odd_dir).collect()}
    known = {c: set(pd.read_parquet(f"{odd_dir}/{t}.parquet")[c]) for t, c in (("dim_skus", "sku_id"), ("dim_warehouses", "warehouse_id"), ("dim_vendors", "vendor_id"))}
    rules = {
        "fact_demand_daily": {"demand_units_non_negative": lambda r: r.units_demanded < 0},
        "fact_orders": {"order_units_positive": lambda r: r.units_ordered <= 0, "fulfilled_within_ordered": lambda r: r.units_fulfilled < 0 or r.units_fulfilled > r.units_ordered},
        "fact_shipments": {"shipped_units_non_negative": lambda r: r.units_shipped < 0, "delivered_after_shipped": lambda r: bool(r.delivered_date) and r.delivered_date < r.shipped_date},
        "fact_inventory_snapshot": {"inventory_integrity": lambda r: r.on_hand_units < 0 or r.reserved_units < 0 or r.reserved_units > r.on_hand_units},
        "fact_purchase_orders": {"po_dates": lambda r: r.expected_arrival_date <= r.po_date},
    }
    want = Counter()
    for name, checks in rules.items():
        seen = set()
        for r in pd.read_parquet(f"{odd_dir}/{name}.parquet").itertuples(index=False):
            found = [rule for rule, broken in checks.items() if broken(r)]
            found += [f"unknown_{c[:-3]}" for c, values in known.items() if hasattr(r, c) and getattr(r, c) is not None and getattr(r, c) not in values]
            found += ["repeated_row"] * (repr(r) in seen)
            seen.add(repr(r))
            want[name, ", ".join(sorted(found))] += 1
    assert got == dict(want)
    assert any("repeated_row" in reasons for _, reasons in got)
    assert spark.table("quarantined_fact_demand_daily").filter("reasons = ''").count() == 0


def test_copies_of_a_bad_row_keep_its_reasons(spark, monkeypatch):
    monkeypatch.setattr(ops, "COPIES_PER_TASK", 3)
    fact = spark.createDataFrame([("a", -1)] * 9 + [("b", 1)] * 4 + [(None, None)] * 2 + [("x", 5)], "sku_id string, units long")
    skus = spark.createDataFrame([("a",), ("b",)], "sku_id string")
    masters = {"unknown_sku": ("sku_id", skus)}
    judged = ops.judge_rows(fact, {"positive": F.col("units") > 0}, masters)
    bad = Counter((r.sku_id, r.reasons) for r in ops.quarantined_rows(judged).collect())
    assert bad == {("a", "positive"): 1, ("a", "positive, repeated_row"): 8, ("b", "repeated_row"): 3, (None, "repeated_row"): 1, ("x", "unknown_sku"): 1}
    clean = ops.clean_rows(judged)
    assert sorted(map(tuple, clean.collect()), key=repr) == [("b", 1), (None, None)]
    assert ops.quarantined_rows(ops.judge_rows(clean, {"positive": F.col("units") > 0}, masters)).count() == 0


def test_repeated_days_are_found_with_days_counted_side_by_side(spark):
    days = [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    rows = [(day, sku, "w", 1) for sku in ("a", "b") for day in days] + [(days[0], "a", "w", 1), (days[3], "b", "w", 1), (days[3], "b", "w", 2)]
    demand = spark.createDataFrame(rows, "demand_date date, sku_id string, warehouse_id string, units_demanded long")
    found = ops.unique_key_violations({"d": demand}, {"d": ("demand_date", "sku_id", "warehouse_id")})
    assert {tuple(r) for r in found.collect()} == {("d", "1969-12-31|a|w", 2), ("d", "2025-03-02|b|w", 3)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "demand_date" not in "".join(x for x in plan.splitlines() if "hashpartitioning" in x)
