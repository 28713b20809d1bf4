"""Scanning the raw tables of a folder: ``{root}/{name}.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from supplywise.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Column pruning and filters reach the Parquet scan, so later projections
    only read the columns they use.
    """
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class ErpTables:
    """Lazy access to the raw tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def skus(self) -> DataFrame:
        return self.table("dim_skus")

    @cached_property
    def vendors(self) -> DataFrame:
        return self.table("dim_vendors")

    @cached_property
    def vendor_extracts(self) -> DataFrame:
        return self.table("vendor_contract_extracts")

    @cached_property
    def warehouses(self) -> DataFrame:
        return self.table("dim_warehouses")

    @cached_property
    def demand(self) -> DataFrame:
        return self.table("fact_demand_daily")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("fact_orders")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.table("fact_shipments")

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self.table("fact_purchase_orders")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("fact_inventory_snapshot")

    @cached_property
    def forecast(self) -> DataFrame:
        """The saved forecast; absent means no forecast yet, read as an empty table."""
        from supplywise.sources.artifacts import read_artifact

        return read_artifact(self.spark, table_path(self.root, "fact_demand_forecast"), RAW_SCHEMAS["fact_demand_forecast"])

    @cached_property
    def service_levels(self) -> DataFrame:
        return self.table("service_level_targets")

    @cached_property
    def stockout_overrides(self) -> DataFrame:
        return self.table("stockout_cost_overrides")
