"""The daily run: raw extracts to staged tables, marts, forecast, reorder points,
vendor scores and alerts, each step once and in order; any failure fails the run."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.operators import alerts as alert_ops
from supplywise.operators import quality
from supplywise.operators import staging
from supplywise.plans import forecasting
from supplywise.plans.alerts import ALERT_LOG, current_alerts
from supplywise.plans.marts import DEFAULT_AS_OF, Marts, publish_base_marts, publish_forecast_marts
from supplywise.plans.quality import source_test_failures, table_contract_check
from supplywise.sources.artifacts import write_artifact
from supplywise.sources.catalog import publish_table, table_location
from supplywise.sources.erp import ErpTables
from supplywise.sources.policy import load_policy_tables
from supplywise.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """A step of the daily run failed."""


def check_sources(spark: SparkSession, root: str) -> None:
    """Every raw table exists with its columns and rows, and both policy tables are valid."""
    failed = [r.table_name for r in table_contract_check(spark, root).filter(~F.col("passed")).collect()]
    if failed:
        raise RunFailed(f"source tables failed their contract: {', '.join(failed)}")
    load_policy_tables(spark, root)


class StagedTables(ErpTables):
    """The raw tables as the run staged them, in the columns and types that the marts expect."""

    RENAMED = {"seasonality_flag": "is_seasonal", ("fact_orders", "order_date"): "order_at"}

    def table(self, name: str) -> DataFrame:
        if name not in STAGED:
            return super().table(name)
        staged = self.spark.table(STAGED[name][0])
        sources = {f.name: self.RENAMED.get((name, f.name), self.RENAMED.get(f.name, f.name)) for f in RAW_SCHEMAS[name]}
        return staged.select(*[F.col(sources[f.name]).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name]])


# Staged table and staging step of each raw table.
STAGED = {
    "dim_skus": ("stg_skus", staging.stage_skus),
    "dim_vendors": ("stg_vendors", staging.stage_vendors),
    "dim_warehouses": ("stg_warehouses", staging.stage_warehouses),
    "fact_orders": ("stg_orders", staging.stage_orders),
    "fact_shipments": ("stg_shipments", staging.stage_shipments),
    "fact_purchase_orders": ("stg_purchase_orders", staging.stage_purchase_orders),
    "fact_inventory_snapshot": ("stg_inventory_snapshot", staging.stage_inventory_snapshot),
    "fact_demand_daily": ("stg_demand_daily", staging.stage_demand_daily),
}


def publish_staged_tables(t: ErpTables) -> None:
    for raw, (name, stage) in STAGED.items():
        staged = stage(t.table(raw))
        if raw == "fact_demand_daily":
            publish_table(staged.repartitionByRange("demand_date", "sku_id", "warehouse_id"), name, partition_by=["demand_date"])
        else:
            publish_table(staged, name)


def daily_supply_chain_run(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_time: dt.datetime | None = None,
    top_n: int | None = 50,
) -> DataFrame:
    """Run every step once and in order; returns the alerts raised on this run's marts.

    Each step reads the tables that the one before it published.
    """
    run_time = run_time or dt.datetime.now()
    check_sources(spark, root)
    # Failed data tests are recorded, not fatal: the marts are built to cope with dirty rows.
    publish_table(source_test_failures(spark, root), "source_test_failures")
    publish_staged_tables(ErpTables(spark, root))
    t = StagedTables(spark, root)
    marts = Marts(t, as_of)
    published = publish_base_marts(marts)

    run = forecasting.run_forecast(t, top_n)
    if run.log.filter(F.col("status") == "ok").limit(1).count() == 0:
        raise RunFailed(f"forecast run {run.run_id}: no series was fitted")
    forecasting.record_run(spark, run)
    marts.forecast = write_artifact(run.forecast, forecasting.FORECAST_ARTIFACT)

    published.update(publish_forecast_marts(marts))
    quality.assert_mart_tests(published)
    marts.publish("optimized")
    marts.publish("scores")

    alerts = publish_table(current_alerts(marts), "alerts")
    alert_ops.append_alert_log(alert_ops.alert_summary(alerts), table_location(spark, ALERT_LOG), run_time)
    log.info("daily run finished: forecast %s", run.run_id)
    return alerts
