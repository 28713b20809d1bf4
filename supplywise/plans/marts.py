"""Mart jobs: trailing demand, inventory position and health, vendor lead
times and scorecard, forecast accuracy and the reorder mart; and
``build_marts``, which publishes all six marts."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.operators import accuracy, dashboard, demand, fulfilment, inventory, replenishment, staging, vendors
from supplywise.sources.catalog import publish_table, publish_view
from supplywise.sources.erp import ErpTables
from supplywise.session import checkpoint_root

DEFAULT_AS_OF = inventory.DEFAULT_AS_OF


class Marts:
    """The marts of one folder of raw tables, each planned lazily.

    Publishing a mart puts the written table in its place, so whatever is
    built on it afterwards reads that table and plans nothing twice.
    ``forecast`` overrides the saved forecast table (e.g. a fresh run's
    output) for the forecast-dependent marts.
    """

    def __init__(self, tables: ErpTables, as_of: dt.date = DEFAULT_AS_OF, forecast: DataFrame | None = None):
        self.t = tables
        self.as_of = as_of
        self._forecast = forecast

    @cached_property
    def forecast(self) -> DataFrame:
        return self._forecast if self._forecast is not None else self.t.forecast

    @cached_property
    def demand_history(self) -> DataFrame:
        return demand.sku_demand_history(self.t.demand)

    @cached_property
    def position(self) -> DataFrame:
        return inventory.inventory_position(self.t.snapshots, self.t.purchase_orders, self.as_of)

    @cached_property
    def health(self) -> DataFrame:
        return inventory.inventory_health(
            self.position, self.demand_history, self.t.skus, self.t.warehouses, self.t.service_levels
        )

    @cached_property
    def lead_times(self) -> DataFrame:
        return vendors.vendor_lead_times(self.t.purchase_orders, self.t.vendors)

    @cached_property
    def scorecard(self) -> DataFrame:
        return vendors.vendor_scorecard(
            self.t.vendors, vendors.vendor_lead_times(self.t.purchase_orders, self.t.vendors, with_spend=True)
        )

    @cached_property
    def classified(self) -> DataFrame:
        return fulfilment.shipment_otif_class(self.t.shipments, self.t.orders)

    @cached_property
    def otif(self) -> DataFrame:
        return fulfilment.otif_monthly(self.classified, self.t.skus, self.t.warehouses)

    @cached_property
    def warehouse_perf(self) -> DataFrame:
        return fulfilment.warehouse_performance(self.t.shipments, self.t.orders, self.t.warehouses)

    @cached_property
    def accuracy(self) -> DataFrame:
        return accuracy.forecast_accuracy(self.forecast, self.t.demand, self.t.skus)

    @cached_property
    def reorder_rows(self) -> DataFrame:
        """The reorder mart with the stock counts of each row, which the optimizer and the alerts need."""
        return replenishment.reorder_recommendations(
            self.position,
            self.demand_history,
            self.t.skus,
            self.t.vendors,
            self.t.service_levels,
            self.forecast,
            carry=tuple(inventory.STOCK_COUNTS),
        )

    @cached_property
    def recs(self) -> DataFrame:
        return self.reorder_rows.drop(*inventory.STOCK_COUNTS)

    def inputs(self, carry: tuple[str, ...] = ()) -> DataFrame:
        return replenishment.optimization_inputs(
            self.reorder_rows,
            self.t.warehouses,
            self.t.service_levels,
            self.t.stockout_overrides,
            carry=carry,
        )

    @cached_property
    def optimization_inputs(self) -> DataFrame:
        return self.inputs()

    @cached_property
    def optimized(self) -> DataFrame:
        """Optimized reorder points, one row per pair."""
        return replenishment.optimize_reorder_points(self.optimization_inputs).dropDuplicates()

    @cached_property
    def scores(self) -> DataFrame:
        return vendors.score_vendors(self.scorecard)

    @cached_property
    def replenishment_view(self) -> DataFrame:
        if "optimized" not in vars(self):
            # The view joins the reorder mart with what the optimizer makes of it; stored, it is built once for both.
            checkpoint_root(self.t.spark)
            self.reorder_rows = self.reorder_rows.checkpoint()
        return dashboard.replenishment_view(self.recs, self.optimized)

    @classmethod
    def published(cls, spark: SparkSession, root: str) -> Marts:
        """The marts as the last run published them; only masters, policies and raw demand are read from ``root``."""
        m = cls(ErpTables(spark, root))
        for part, name in TABLES.items():
            setattr(m, part, spark.table(name))
        return m

    def publish(self, part: str) -> DataFrame:
        """Write one of the frames as its named table and go on with the written rows."""
        written = publish_table(getattr(self, part), TABLES[part])
        setattr(self, part, written)
        return written


# The named table of each frame of ``Marts``.
TABLES = {
    "demand_history": "sku_demand_history",
    "position": "inventory_position",
    "health": "inventory_health",
    "otif": "otif_monthly",
    "scorecard": "vendor_scorecard",
    "warehouse_perf": "warehouse_performance",
    "forecast": "marts_forecast",
    "accuracy": "forecast_accuracy",
    "reorder_rows": "reorder_rows",
    "recs": "reorder_recommendations",
    "optimized": "reorder_points",
    "scores": "vendor_scores",
}


def _marts(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> Marts:
    return Marts(ErpTables(spark, root), as_of)


# Staged tables -----------------------------------------------------------


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with the order time split into timestamp and date and a fulfilment status."""
    return staging.stage_orders(ErpTables(spark, root).orders)


def stage_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders with the arrival offset and an on-time or late status."""
    return staging.stage_purchase_orders(ErpTables(spark, root).purchase_orders)


def stage_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Weekly stock counts with available units; nothing removed."""
    return staging.stage_inventory_snapshot(ErpTables(spark, root).snapshots)


def stage_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKU master with typed columns and ``is_seasonal``."""
    return staging.stage_skus(ErpTables(spark, root).skus)


def stage_demand_daily(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """Daily demand without re-delivered copies, published partitioned by date."""
    demand = ErpTables(spark, root).demand
    if not publish:
        return staging.stage_demand_daily(demand)
    # Copies are removed first (map-side), then rows are range-partitioned on the
    # full key, so each writer task covers a run of dates and a busy date is
    # split over several tasks.
    staged = staging.stage_demand_daily(demand).repartitionByRange("demand_date", "sku_id", "warehouse_id")
    written = publish_table(staged, "stg_demand_daily", partition_by=["demand_date"])
    return written.select("demand_date", "sku_id", "warehouse_id", "units_demanded")


def read_forecast_artifact(spark: SparkSession, root: str) -> DataFrame:
    """The saved forecast, renamed for the marts; an absent artifact reads as empty."""
    from supplywise.sources.artifacts import read_forecast_artifact as read

    return read(spark, f"{root.rstrip('/')}/fact_demand_forecast.parquet")


# Intermediates and marts ---------------------------------------------------


def sku_demand_history(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 30-, 90- and 365-day demand per SKU and warehouse."""
    return _marts(spark, root).demand_history


def vendor_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Lead-time and lateness statistics per vendor over the last 365 days of POs."""
    return _marts(spark, root).lead_times


def inventory_position(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest stock count plus open purchase orders per SKU and warehouse."""
    return _marts(spark, root, as_of).position


def inventory_health(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, publish: bool = True) -> DataFrame:
    """Inventory health mart, published as ``inventory_health``."""
    mart = _marts(spark, root, as_of).health
    return publish_table(mart, "inventory_health") if publish else mart


def vendor_scorecard(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """Vendor scorecard mart, published as ``vendor_scorecard``."""
    mart = _marts(spark, root).scorecard
    return publish_table(mart, "vendor_scorecard") if publish else mart


def forecast_accuracy(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """Forecast accuracy mart of the saved forecast, published as ``forecast_accuracy``."""
    mart = _marts(spark, root).accuracy
    return publish_table(mart, "forecast_accuracy") if publish else mart


def reorder_recommendations(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, publish: bool = True
) -> DataFrame:
    """Reorder mart, published as ``reorder_recommendations``."""
    mart = _marts(spark, root, as_of).recs
    return publish_table(mart, "reorder_recommendations") if publish else mart


def inventory_turnover(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Annual inventory turns per stock row and the excess-stock flag."""
    m = _marts(spark, root, as_of)
    return inventory.inventory_turnover(
        m.health, m.demand_history, m.t.snapshots, demand.demand_anchor(m.t.demand)
    )


MART_NAMES = (
    "inventory_health",
    "otif_monthly",
    "vendor_scorecard",
    "warehouse_performance",
    "forecast_accuracy",
    "reorder_recommendations",
)


def publish_staged_views(t: ErpTables) -> None:
    """Expose the staged tables as views (``stg_*``), as the marts' inputs."""
    publish_view(staging.stage_skus(t.skus), "stg_skus")
    publish_view(staging.stage_vendors(t.vendors), "stg_vendors")
    publish_view(staging.stage_warehouses(t.warehouses), "stg_warehouses")
    publish_view(staging.stage_demand_daily(t.demand), "stg_demand_daily")
    publish_view(staging.stage_orders(t.orders), "stg_orders")
    publish_view(staging.stage_shipments(t.shipments), "stg_shipments")
    publish_view(staging.stage_purchase_orders(t.purchase_orders), "stg_purchase_orders")
    publish_view(staging.stage_inventory_snapshot(t.snapshots), "stg_inventory_snapshot")
    publish_view(staging.stage_demand_forecast(t.forecast), "stg_demand_forecast")


def publish_base_marts(m: Marts) -> dict[str, DataFrame]:
    """Overwrite the four marts that do not read the forecast, and first the two summaries that several marts share."""
    m.publish("demand_history")
    m.publish("position")
    return {TABLES[part]: m.publish(part) for part in ("health", "otif", "scorecard", "warehouse_perf")}


def publish_forecast_marts(m: Marts) -> dict[str, DataFrame]:
    """Overwrite the two marts built on the forecast as it stands, which is kept with them."""
    m.publish("forecast")
    m.publish("reorder_rows")
    return {TABLES[part]: m.publish(part) for part in ("accuracy", "recs")}


def publish_marts(m: Marts) -> dict[str, DataFrame]:
    """Overwrite every mart as a named table; the forecast-dependent two last."""
    published = publish_base_marts(m)
    published.update(publish_forecast_marts(m))
    return published


def build_marts(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build and publish all six marts; returns each mart's name and row count.

    Staged tables are published as views, the marts fully replaced, and the
    mart column tests run on the written tables afterwards (a failure fails
    the job).
    """
    from supplywise.operators import quality

    t = ErpTables(spark, root)
    publish_staged_views(t)
    published = publish_marts(Marts(t, as_of))
    quality.assert_mart_tests(published)
    counts = None
    for name in MART_NAMES:
        one = published[name].select(F.lit(name).alias("mart_name"), F.count(F.lit(1)).alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def approx_active_skus_by_warehouse_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of SKUs with positive demand per warehouse and month."""
    from supplywise.operators.activity import approx_active_skus_by_warehouse_month as approx

    return approx(ErpTables(spark, root).demand)


def stockout_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU and warehouse: stock counts of the last year, how many were stock-outs, and the last one."""
    return inventory.stockout_weeks(ErpTables(spark, root).snapshots)


def abc_reclassification(spark: SparkSession, root: str) -> DataFrame:
    """Every SKU's ABC class recomputed from its last year of demand value, beside its stored class."""
    t = ErpTables(spark, root)
    return inventory.abc_reclassification(t.demand, t.skus)
