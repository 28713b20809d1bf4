from conftest import assert_same_rows, duck

from supplywise.operators import accuracy, demand, inventory, vendors
from supplywise.plans import marts


def test_sku_demand_history(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(marts.sku_demand_history(spark, root), duck(root), demand.SKU_DEMAND_HISTORY_SQL)


def test_inventory_position(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(marts.inventory_position(spark, root), duck(root), inventory.INVENTORY_POSITION_SQL)


def test_inventory_health(spark, sf001, odd_dir):
    sql = inventory._inventory_health_sql(inventory.INVENTORY_POSITION_SQL, demand.SKU_DEMAND_HISTORY_SQL)
    for root in (sf001, odd_dir):
        assert_same_rows(marts.inventory_health(spark, root, publish=False), duck(root), sql)


def test_vendor_lead_times_and_scorecard(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        lt = marts.vendor_lead_times(spark, root)
        assert_same_rows(lt, duck(root), vendors.VENDOR_LEAD_TIMES_SQL)
        assert_same_rows(marts.vendor_scorecard(spark, root, publish=False), duck(root), vendors.VENDOR_SCORECARD_SQL)


def test_forecast_accuracy(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(marts.forecast_accuracy(spark, root, publish=False), duck(root), accuracy.FORECAST_ACCURACY_SQL)


def test_stockout_weeks(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(marts.stockout_weeks(spark, root), duck(root), inventory.STOCKOUT_WEEKS_SQL)


def test_abc_reclassification_against_pandas(spark, sf001):
    import pandas as pd

    got = {r.sku_id: r for r in marts.abc_reclassification(spark, sf001).collect()}
    d = pd.read_parquet(f"{sf001}/fact_demand_daily.parquet").drop_duplicates(["demand_date", "sku_id", "warehouse_id"])
    anchor = d.demand_date.max()
    d = d[d.demand_date > anchor - pd.Timedelta(days=365)]
    units = d.groupby("sku_id").units_demanded.sum()
    skus = pd.read_parquet(f"{sf001}/dim_skus.parquet").set_index("sku_id")
    value = (units.reindex(skus.index).fillna(0) * skus.unit_cost.fillna(0)).rename("value")
    order = value.reset_index().sort_values(["value", "sku_id"], ascending=[False, True]).reset_index(drop=True)
    total = order.value.sum()
    before = (order.value.cumsum() - order.value) / total
    order["cls"] = ["A" if b < 0.8 else "B" if b < 0.95 else "C" for b in before]
    assert set(got) == set(order.sku_id)
    for i, row in order.iterrows():
        g = got[row.sku_id]
        assert g.value_rank == i + 1 and g.computed_abc_class == row.cls
        assert abs(g.cumulative_share - (before[i] + row.value / total)) < 1e-9


def test_forecast_accuracy_reads_only_the_dates_of_the_forecast(spark, sf0001):
    plan = marts.forecast_accuracy(spark, sf0001, publish=False)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(demand_date," in plan and "LessThanOrEqual(demand_date," in plan
