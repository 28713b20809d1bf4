"""Staging: typed projections of the raw extracts, one row per input row.

Only ``stage_demand_daily`` removes anything: exact re-deliveries of a daily
demand row.  Text is passed through as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACEHOLDER_SKU = "__placeholder__"


def stage_skus(skus: DataFrame) -> DataFrame:
    return skus.select(
        "sku_id",
        "sku_name",
        "category",
        "subcategory",
        "unit_cost",
        "selling_price",
        "storage_cost_per_unit_per_day",
        F.col("shelf_life_days").cast("int").alias("shelf_life_days"),
        F.col("seasonality_flag").alias("is_seasonal"),
        "abc_class",
        "primary_vendor_id",
    )


def stage_vendors(vendors: DataFrame) -> DataFrame:
    return vendors.select(
        "vendor_id",
        "vendor_name",
        "country",
        F.col("contract_lead_time_days").cast("int").alias("contract_lead_time_days"),
        "lead_time_variance_days",
        F.col("payment_terms_days").cast("int").alias("payment_terms_days"),
        "defect_rate",
        "contract_start_date",
    )


def stage_warehouses(warehouses: DataFrame) -> DataFrame:
    return warehouses.select(
        "warehouse_id",
        "warehouse_name",
        "region",
        F.col("capacity_units").cast("int").alias("capacity_units"),
        "location_lat",
        "location_lon",
    )


def stage_demand_daily(demand: DataFrame) -> DataFrame:
    """Daily demand with exact re-deliveries removed.

    Copies of a row agree on every column, so de-duplicating on the
    (date, SKU, warehouse) key is the same as on the whole row.
    """
    return demand.dropDuplicates(["demand_date", "sku_id", "warehouse_id"]).select(
        "demand_date",
        "sku_id",
        "warehouse_id",
        F.col("units_demanded").cast("int").alias("units_demanded"),
    )


def fulfillment_status(units_ordered, units_fulfilled):
    """``unfilled`` at 0 fulfilled, ``partial`` below ordered, otherwise ``complete``."""
    return (
        F.when(units_fulfilled == 0, F.lit("unfilled"))
        .when(units_fulfilled < units_ordered, F.lit("partial"))
        .otherwise(F.lit("complete"))
    )


def stage_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        F.col("order_date").cast("timestamp_ntz").alias("order_at"),
        F.to_date("order_date").alias("order_date"),
        "sku_id",
        "warehouse_id",
        "customer_segment",
        F.col("units_ordered").cast("int").alias("units_ordered"),
        F.col("units_fulfilled").cast("int").alias("units_fulfilled"),
        fulfillment_status(F.col("units_ordered"), F.col("units_fulfilled")).alias("fulfillment_status"),
    )


def stage_purchase_orders(pos: DataFrame) -> DataFrame:
    actual, expected = F.col("actual_arrival_date"), F.col("expected_arrival_date")
    return pos.select(
        "po_id",
        "po_date",
        "vendor_id",
        "sku_id",
        "warehouse_id",
        F.col("units_ordered").cast("int").alias("units_ordered"),
        "expected_arrival_date",
        "actual_arrival_date",
        F.datediff(actual, expected).alias("arrival_offset_days"),
        F.when(actual <= expected, F.lit("on_time")).otherwise(F.lit("late")).alias("arrival_status"),
        "unit_cost_at_po",
    )


def stage_inventory_snapshot(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "snapshot_date",
        "sku_id",
        "warehouse_id",
        F.col("on_hand_units").cast("int").alias("on_hand_units"),
        F.col("reserved_units").cast("int").alias("reserved_units"),
        F.col("in_transit_units").cast("int").alias("in_transit_units"),
        (F.col("on_hand_units") - F.col("reserved_units")).cast("int").alias("available_units"),
    )


def stage_shipments(shipments: DataFrame) -> DataFrame:
    delivered = F.col("delivered_date")
    return shipments.select(
        "shipment_id",
        "order_id",
        "sku_id",
        "warehouse_id",
        "promised_date",
        "shipped_date",
        "delivered_date",
        F.col("units_shipped").cast("int").alias("units_shipped"),
        F.datediff(delivered, F.col("shipped_date")).alias("transit_days"),
        F.datediff(delivered, F.col("promised_date")).alias("delivery_offset_days"),
    )


def stage_demand_forecast(forecast: DataFrame) -> DataFrame:
    """Saved forecast rows for downstream marts; placeholder rows are dropped."""
    return forecast.filter(F.col("sku_id").isNull() | (F.col("sku_id") != PLACEHOLDER_SKU)).select(
        "forecast_date",
        "sku_id",
        "warehouse_id",
        F.col("yhat").alias("forecast_units"),
        F.col("yhat_lower").alias("forecast_units_lower"),
        F.col("yhat_upper").alias("forecast_units_upper"),
        "model_run_id",
    )


# DuckDB statements over the raw tables stating what the staging queries return.
STAGE_ORDERS_SQL = """
SELECT order_id, order_date AS order_at, CAST(order_date AS DATE) AS order_date, sku_id, warehouse_id,
       customer_segment, CAST(units_ordered AS INTEGER) AS units_ordered,
       CAST(units_fulfilled AS INTEGER) AS units_fulfilled,
       CASE WHEN units_fulfilled = 0 THEN 'unfilled' WHEN units_fulfilled < units_ordered THEN 'partial'
            ELSE 'complete' END AS fulfillment_status
FROM fact_orders
"""

STAGE_PURCHASE_ORDERS_SQL = """
SELECT po_id, po_date, vendor_id, sku_id, warehouse_id, CAST(units_ordered AS INTEGER) AS units_ordered,
       expected_arrival_date, actual_arrival_date,
       CAST(actual_arrival_date - expected_arrival_date AS INTEGER) AS arrival_offset_days,
       CASE WHEN actual_arrival_date <= expected_arrival_date THEN 'on_time' ELSE 'late' END AS arrival_status,
       unit_cost_at_po
FROM fact_purchase_orders
"""

STAGE_INVENTORY_SNAPSHOT_SQL = """
SELECT snapshot_date, sku_id, warehouse_id, CAST(on_hand_units AS INTEGER) AS on_hand_units,
       CAST(reserved_units AS INTEGER) AS reserved_units, CAST(in_transit_units AS INTEGER) AS in_transit_units,
       CAST(on_hand_units - reserved_units AS INTEGER) AS available_units
FROM fact_inventory_snapshot
"""

STAGE_SKUS_SQL = """
SELECT sku_id, sku_name, category, subcategory, unit_cost, selling_price, storage_cost_per_unit_per_day,
       CAST(shelf_life_days AS INTEGER) AS shelf_life_days, seasonality_flag AS is_seasonal, abc_class,
       primary_vendor_id
FROM dim_skus
"""

STAGE_DEMAND_DAILY_SQL = """
SELECT DISTINCT demand_date, sku_id, warehouse_id, CAST(units_demanded AS INTEGER) AS units_demanded
FROM fact_demand_daily
"""

READ_FORECAST_ARTIFACT_SQL = """
SELECT forecast_date, sku_id, warehouse_id, yhat AS forecast_units, yhat_lower AS forecast_units_lower,
       yhat_upper AS forecast_units_upper, model_run_id
FROM fact_demand_forecast WHERE sku_id <> '__placeholder__'
"""
