import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from supplywise.functions import normal
from supplywise.operators import replenishment as rp
from supplywise.operators import vendors

INPUT_SCHEMA = (
    "sku_id string, warehouse_id string, inventory_position bigint, avg_daily_demand double, "
    "std_daily_demand double, lead_time_days double, holding_cost_per_unit_per_day double, "
    "stockout_penalty_per_unit double, target_service_level double, capacity_units bigint"
)


def inputs(spark, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMA)


def base(p=5.0, capacity=10000, sku="s1", **kw):
    row = dict(d=10.0, sigma=3.0, lead=14.0, h=0.05, p=p, level=0.95, capacity=capacity)
    row.update(kw)
    return (sku, "w1", 100, row["d"], row["sigma"], row["lead"], row["h"], row["p"], row["level"], row["capacity"])


def test_optimizer_known_answers(spark):
    df = inputs(spark, [base(5.0, 10000, "a"), base(50.0, 10000, "b"), base(50.0, 400, "c")])
    got = {r.sku_id: r for r in rp.optimize_reorder_points(df).collect()}
    expected = {
        "a": (158.463436, 12.924405, 1.172614, 4.372402),
        "b": (158.463436, 12.924405, 11.726144, -4.469434),
        "c": (165.386197, 17.770338, 2.298376, 0.112401),
    }
    for sku, (r, hold, stock, saving) in expected.items():
        row = got[sku]
        assert row.reorder_point_optimized == pytest.approx(r, abs=1e-6)
        assert row.expected_holding_cost == pytest.approx(hold, abs=1e-6)
        assert row.expected_stockout_cost == pytest.approx(stock, abs=1e-6)
        assert row.cost_savings_vs_textbook == pytest.approx(saving, abs=1e-6)
        assert row.reorder_point_textbook == pytest.approx(166.113190, abs=1e-6)
        assert row.expected_total_cost == pytest.approx(hold + stock, abs=1e-6)


def test_newsvendor_known_answers_and_never_worse_than_grid(spark):
    df = inputs(spark, [base(5.0, 10000, "a"), base(50.0, 10000, "b"), base(50.0, 400, "c")])
    nv = {r.sku_id: r for r in rp.newsvendor_reorder_point(df).collect()}
    grid = {r.sku_id: r for r in rp.optimize_reorder_points(df).collect()}
    assert nv["a"].reorder_point == pytest.approx(158.463436, abs=1e-6)
    assert nv["b"].reorder_point == pytest.approx(164.664478, abs=1e-6)
    assert nv["c"].reorder_point == pytest.approx(164.664478, abs=1e-6)
    for sku in "abc":
        assert nv[sku].expected_total_cost <= grid[sku].expected_total_cost + 1e-9


def test_optimizer_monotone_in_penalty_and_level(spark):
    rows = [base(p, 400, f"p{p}") for p in (1.0, 5.0, 20.0, 80.0)]
    rows += [base(5.0, 400, f"l{lv}", level=lv) for lv in (0.8, 0.9, 0.95, 0.99)]
    got = {r.sku_id: r.reorder_point_optimized for r in rp.optimize_reorder_points(inputs(spark, rows)).collect()}
    ps = [got[f"p{p}"] for p in (1.0, 5.0, 20.0, 80.0)]
    lv = [got[f"l{x}"] for x in (0.8, 0.9, 0.95, 0.99)]
    assert ps == sorted(ps) and lv == sorted(lv)


def test_optimizer_zero_variance_and_skips(spark):
    rows = [
        base(sku="flat", sigma=0.0),
        base(sku="no_demand", d=0.0),
        base(sku="null_demand", d=None),
        base(sku="neg_sigma", sigma=-1.0),
        base(sku="bad_level", level=1.0),
    ]
    got = {r.sku_id: r for r in rp.optimize_reorder_points(inputs(spark, rows)).collect()}
    assert set(got) == {"flat"}
    assert 139 <= got["flat"].reorder_point_optimized <= 145


def test_expected_costs_tail_goes_to_zero(spark):
    # A reorder point far above demand: z is huge and the stockout term must vanish, not overflow.
    df = spark.createDataFrame([(1e12,), (5.0,), (-3.0,), (0.0,)], "z double").select(
        "z", normal.expected_shortfall("z").alias("loss")
    )
    for r in df.collect():
        exact = NormalDist().pdf(r.z) - r.z * (1 - NormalDist().cdf(r.z)) if abs(r.z) < 30 else 0.0
        assert r.loss == pytest.approx(exact, abs=1e-12)


def test_service_level_z(spark):
    df = spark.createDataFrame([(0.5,), (0.95,), (0.99,), (0.90,), (0.98,)], "lv double")
    got = [r.z for r in normal.with_service_level_z(df, "lv", "z").collect()]
    want = [0.0, 1.6448536270, 2.3263478740, 1.2815515655, 2.0537489106]
    assert got == pytest.approx(want, rel=1e-9, abs=1e-12)
    for bad in (0.0, 1.0, -0.1, 1.5):
        with pytest.raises(Exception):
            normal.with_service_level_z(spark.createDataFrame([(bad,)], "lv double"), "lv", "z").collect()


RECS_SCHEMA = (
    "sku_id string, warehouse_id string, inventory_position bigint, avg_daily_demand_30d double, "
    "units_std_90d double, contract_lead_time_days bigint, lead_time_variance_days double, "
    "target_service_level double"
)


def test_safety_stock_textbook_and_variance(spark):
    recs = spark.createDataFrame(
        [
            ("a", "w", 1, 10.0, 5.0, 16, 0.0, 0.95),
            ("b", "w", 1, 10.0, 5.0, 16, 5.0, 0.95),
            ("neg", "w", 1, -1.0, 5.0, 16, 0.0, 0.95),
            ("lvl", "w", 1, 10.0, 5.0, 16, 0.0, 1.0),
            ("nolt", "w", 1, 10.0, 5.0, None, None, None),
        ],
        RECS_SCHEMA,
    )
    tb = {r.sku_id: r for r in rp.safety_stock_textbook(recs).collect()}
    assert tb["a"].safety_stock == pytest.approx(32.897072, abs=1e-5)
    assert tb["a"].reorder_point == pytest.approx(192.897072, abs=1e-5)
    assert tb["neg"].safety_stock is None and tb["lvl"].z_score is None
    assert tb["nolt"].reorder_point == pytest.approx(10 * 14 + 1.6448536269514722 * math.sqrt(14) * 5, rel=1e-12)
    lv = {r.sku_id: r for r in rp.safety_stock_lead_time_variance(recs).collect()}
    assert lv["a"].safety_stock == pytest.approx(tb["a"].safety_stock, rel=1e-12)
    assert lv["b"].safety_stock > tb["b"].safety_stock
    assert lv["lvl"].safety_stock is None


def test_vendor_scores_known_answers(spark):
    schema = (
        "vendor_id string, vendor_name string, contract_lead_time_days bigint, actual_lead_time_avg double, "
        "actual_lead_time_std double, late_arrival_rate double, defect_rate double"
    )
    rows = [
        ("v1", "base", 20, 20.0, 2.0, 0.05, 0.01),
        ("v2", "same", 20, 20.0, 2.0, 0.05, 0.01),
        ("v3", "flawless", 20, 18.0, 0.0, 0.0, 0.0),
        ("v4", "no history", 20, None, None, None, 0.01),
        ("v5", "zero contract", 0, 5.0, 3.0, 0.0, 0.0),
    ]
    scored = {r.vendor_id: r for r in vendors.score_vendors(spark.createDataFrame(rows, schema)).collect()}
    assert scored["v1"].composite_score == pytest.approx(5.5)
    assert scored["v1"].rank == scored["v2"].rank
    assert scored["v3"].composite_score == 0.0
    assert scored["v4"].score_lead_time_overshoot == 0.0 and scored["v4"].actual_lead_time_avg == 20.0
    assert scored["v5"].score_variance == 0.0 and scored["v5"].score_lead_time_overshoot == 0.0
    ranks = sorted((r.composite_score, r.rank) for r in scored.values())
    assert [r for _, r in ranks] == [1, 1, 3, 4, 4]
    card = spark.createDataFrame([(20, 20.0, 2.0, 0.05, 0.01)], "c bigint, a double, s double, l double, d double")
    points = card.select(vendors.capped_points_score(F.col("c"), F.col("a"), F.col("s"), F.col("l"), F.col("d"))).first()[0]
    assert points == pytest.approx(21.5)
    with pytest.raises(ValueError):
        vendors.score_vendors(spark.createDataFrame(rows, schema).drop("defect_rate"))
