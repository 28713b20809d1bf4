"""Fulfilment jobs: OTIF classification, the OTIF mart, warehouse performance,
service attainment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplywise.operators import fulfilment as ops
from supplywise.sources.catalog import publish_table
from supplywise.sources.erp import ErpTables


def shipment_otif_class(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment classified as on time in full, late only, short only or late and short."""
    t = ErpTables(spark, root)
    return ops.shipment_otif_class(t.shipments, t.orders)


def otif_monthly_frame(t: ErpTables) -> DataFrame:
    return ops.otif_monthly(ops.shipment_otif_class(t.shipments, t.orders), t.skus, t.warehouses)


def otif_monthly(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """OTIF mart by warehouse, category and ship month, published as table ``otif_monthly``."""
    mart = otif_monthly_frame(ErpTables(spark, root))
    return publish_table(mart, "otif_monthly") if publish else mart


def warehouse_performance_frame(t: ErpTables) -> DataFrame:
    return ops.warehouse_performance(t.shipments, t.orders, t.warehouses)


def warehouse_performance(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """Warehouse mart: 90-day shipping and 30-day backlog, published as ``warehouse_performance``."""
    mart = warehouse_performance_frame(ErpTables(spark, root))
    return publish_table(mart, "warehouse_performance") if publish else mart


def service_attainment(spark: SparkSession, root: str) -> DataFrame:
    """OTIF and fill rate per ABC class against the class service target."""
    t = ErpTables(spark, root)
    return ops.service_attainment(ops.shipment_otif_class(t.shipments, t.orders), t.skus)


def monthly_operations_review(spark: SparkSession, root: str) -> DataFrame:
    """OTIF, fill rate, order backlog and capacity utilization per region and month."""
    t = ErpTables(spark, root)
    return ops.monthly_operations_review(ops.shipment_otif_class(t.shipments, t.orders), t.orders, t.snapshots, t.warehouses)
