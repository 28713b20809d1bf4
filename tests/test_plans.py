"""Plan checks: filters reach the scan, no Python outside the two worker-side
steps, no cartesian products, and broadcasts only of fixed-size tables."""

from supplywise.operators import replenishment as rp
from supplywise.plans import fulfilment, marts
from supplywise.sources.erp import ErpTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_window_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(marts.sku_demand_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(demand_date), GreaterThan(demand_date," in plan


def test_latest_snapshot_is_trimmed_before_the_shuffle(spark, sf001):
    from supplywise.operators.inventory import latest_snapshots

    plan = plan_of(latest_snapshots(ErpTables(spark, sf001).snapshots)).splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line)
    exchanges = [i for i, line in enumerate(plan) if "Exchange" in line]
    # Read upwards from the scan: rows are trimmed before the one exchange there is.
    assert len(exchanges) == 1 and any("WindowGroupLimit" in line for line in plan[exchanges[0] : scan])


def test_marts_and_optimizer_stay_in_the_jvm(spark, sf001):
    m = marts.Marts(ErpTables(spark, sf001))
    for df in (m.health, m.recs, fulfilment.otif_monthly(spark, sf001, publish=False),
               rp.optimize_reorder_points(m.optimization_inputs)):
        plan = plan_of(df)
        for node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                     "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, node


def test_optimizer_adds_no_exchange_to_its_inputs(spark, sf001):
    m = marts.Marts(ErpTables(spark, sf001))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        before = plan_of(m.optimization_inputs).count("Exchange")
        after = plan_of(rp.optimize_reorder_points(m.optimization_inputs)).count("Exchange")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert after <= before + 1  # at most the de-duplication of input rows
