"""Data-quality jobs over the raw tables: column tests, row rules, referential
checks, plausibility profiles and the declared test suite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from supplywise.operators import quality as ops
from supplywise.operators.calendar import holiday_dates
from supplywise.operators import staging
from supplywise.sources.catalog import publish_table
from supplywise.sources.erp import ErpTables, table_path
from supplywise.sources.schemas import ERP_TABLES, POLICY_TABLES, RAW_SCHEMAS

# Tables whose key must be unique (snapshots are included: a repeated count is reported).
UNIQUE_KEYS = {
    "dim_skus": ("sku_id",),
    "stockout_cost_overrides": ("sku_id",),
    "dim_vendors": ("vendor_id",),
    "dim_warehouses": ("warehouse_id",),
    "fact_orders": ("order_id",),
    "fact_shipments": ("shipment_id",),
    "fact_purchase_orders": ("po_id",),
    "service_level_targets": ("abc_class",),
    "fact_demand_daily": ("demand_date", "sku_id", "warehouse_id"),
    "fact_inventory_snapshot": ("snapshot_date", "sku_id", "warehouse_id"),
}

# The US holiday dates whose demand lift is profiled by default.
DEFAULT_HOLIDAY_DATES = (
    dt.date(2024, 7, 4),
    dt.date(2024, 11, 29),
    dt.date(2024, 12, 2),
    dt.date(2025, 7, 4),
    dt.date(2025, 11, 28),
    dt.date(2025, 12, 1),
)


def _tables(t: ErpTables, names) -> dict[str, DataFrame]:
    return {name: t.table(name) for name in names}


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column of the raw and policy tables."""
    return ops.null_counts(_tables(ErpTables(spark, root), ERP_TABLES + POLICY_TABLES))


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once in tables with a unique key."""
    t = ErpTables(spark, root)
    return ops.unique_key_violations(_tables(t, UNIQUE_KEYS), UNIQUE_KEYS)


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values outside their allowed set in enumerated columns."""
    t = ErpTables(spark, root)
    parts = [
        ops.value_violations(t.skus, "dim_skus", "abc_class", ops.ABC_CLASSES),
        ops.value_violations(t.service_levels, "service_level_targets", "abc_class", ops.ABC_CLASSES),
        ops.value_violations(staging.stage_orders(t.orders), "stage_orders", "fulfillment_status", ops.FULFILLMENT_STATUSES),
        ops.value_violations(
            staging.stage_purchase_orders(t.purchase_orders), "stage_purchase_orders", "arrival_status", ops.ARRIVAL_STATUSES
        ),
    ]
    return ops.stack_frames(parts)


def inventory_integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stock counts with negative units or more reserved than on hand."""
    return ops.inventory_integrity_violations(ErpTables(spark, root).snapshots)


def po_date_violations(spark: SparkSession, root: str) -> DataFrame:
    """POs expected on or before their order date."""
    return ops.po_date_violations(ErpTables(spark, root).purchase_orders)


CONTRACT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("missing_columns", ArrayType(StringType())),
        StructField("row_count", LongType()),
        StructField("passed", BooleanType()),
    ]
)


def table_contract_check(spark: SparkSession, root: str, tables: tuple[str, ...] = ERP_TABLES) -> DataFrame:
    """Each raw table exists, holds its required columns and is not empty.

    The file's own schema is inspected (not the declared one) and rows are
    counted from Parquet metadata where Spark can.
    """
    parts = []
    for name in tables:
        required = [f.name for f in RAW_SCHEMAS[name]]
        try:
            df = spark.read.parquet(table_path(root, name))
        except AnalysisException:
            parts.append(spark.createDataFrame([(name, sorted(required), 0, False)], CONTRACT_SCHEMA))
            continue
        missing = sorted(set(required) - set(df.columns))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
                "row_count",
                ((F.col("row_count") > 0) & F.lit(not missing)).alias("passed"),
            )
        )
    return ops.stack_frames(parts)


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows naming a SKU, warehouse or vendor missing from its master."""
    t = ErpTables(spark, root)
    facts = {
        "fact_demand_daily": t.demand,
        "fact_orders": t.orders,
        "fact_shipments": t.shipments,
        "fact_purchase_orders": t.purchase_orders,
        "fact_inventory_snapshot": t.snapshots,
    }
    parts = []
    for name, fact in facts.items():
        parts.append(ops.foreign_key_violations(fact, name, "sku_id", t.skus, "sku_id"))
        parts.append(ops.foreign_key_violations(fact, name, "warehouse_id", t.warehouses, "warehouse_id"))
    parts.append(ops.foreign_key_violations(t.purchase_orders, "fact_purchase_orders", "vendor_id", t.vendors, "vendor_id"))
    return ops.stack_frames(parts)


def row_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the per-row business rules, per rule."""
    t = ErpTables(spark, root)
    parts = [ops.rule_counts(t.table(name), name, rules) for name, rules in ops.row_rules().items()]
    staged = staging.stage_inventory_snapshot(t.snapshots)
    matches = F.col("available_units") == F.col("on_hand_units") - F.col("reserved_units")
    return ops.stack_frames([*parts, ops.rule_counts(staged, "fact_inventory_snapshot", {"available_matches": matches})])


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split each fact extract into table ``clean_<name>`` and table ``quarantined_<name>``, whose rows state their reasons.

    One bad row then doesn't stop a run on the clean tables.  Returns the
    number of rows per table and combination of reasons, '' for clean rows.
    """
    t = ErpTables(spark, root)
    rules = ops.row_rules() | {
        "fact_inventory_snapshot": {"inventory_integrity": ~ops.inconsistent_count()},
        "fact_purchase_orders": {"po_dates": ~ops.arrives_too_early()},
    }
    masters = {"unknown_sku": ("sku_id", t.skus.select("sku_id")), "unknown_warehouse": ("warehouse_id", t.warehouses.select("warehouse_id"))}
    vendors = {"unknown_vendor": ("vendor_id", t.vendors.select("vendor_id"))}
    counts = []
    for name, checks in rules.items():
        # The file's own columns are kept, more than the marts need included.
        fact = spark.read.parquet(table_path(root, name))
        judged = ops.judge_rows(fact, checks, masters | (vendors if name == "fact_purchase_orders" else {}))
        clean = publish_table(ops.clean_rows(judged), f"clean_{name}")
        bad = publish_table(ops.quarantined_rows(judged), f"quarantined_{name}")
        rows = F.count(F.lit(1)).alias("row_count")
        counts.append(clean.agg(rows).filter(F.col("row_count") > 0).select(F.lit(name).alias("table_name"), F.lit("").alias("reasons"), "row_count"))
        counts.append(bad.groupBy("reasons").agg(rows).select(F.lit(name).alias("table_name"), "reasons", "row_count"))
    return ops.stack_frames(counts)


def warehouse_capacity_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot dates where a warehouse holds more than its capacity."""
    t = ErpTables(spark, root)
    return ops.warehouse_capacity_breaches(t.snapshots, t.warehouses)


def fulfilment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Plausibility shares of the fulfilment extracts and the demand span."""
    t = ErpTables(spark, root)
    return ops.fulfilment_profile(staging.stage_orders(t.orders), t.shipments, t.demand)


def lead_time_variability_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman correlation of contract lead time with arrival-offset spread across vendors."""
    t = ErpTables(spark, root)
    return ops.lead_time_variability_correlation(t.vendors, t.purchase_orders)


def weekly_demand_swing(spark: SparkSession, root: str) -> DataFrame:
    """Strength of the weekly demand cycle for seasonal and other SKUs."""
    t = ErpTables(spark, root)
    return ops.weekly_demand_swing(t.demand, t.skus)


def holiday_demand_lift(spark: SparkSession, root: str, dates: tuple[dt.date, ...] = DEFAULT_HOLIDAY_DATES,
                        calendar: DataFrame | None = None) -> DataFrame:
    """Mean daily demand on the given dates, or on those of a holiday calendar, relative to all dates."""
    if calendar is not None:
        dates = tuple(day for days in holiday_dates(calendar).values() for day in days)
    return ops.holiday_demand_lift(ErpTables(spark, root).demand, list(dates))


def load_policy_tables(spark: SparkSession, root: str) -> DataFrame:
    """Service-level targets as stored, after both policy tables pass their checks."""
    from supplywise.sources.policy import load_policy_tables as load

    service_levels, _ = load(spark, root)
    return service_levels


def export_csv_samples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """First 1,000 rows of each raw table, by key, as one CSV file each."""
    from supplywise.sources.catalog import table_location
    from supplywise.sources.export import export_csv_samples as export

    return export(spark, root, out_dir or table_location(spark, "csv_samples"))


# The declared column tests: tables, columns that must not be NULL, unique keys, enumerations.
NOT_NULL_TESTS = {
    "dim_skus": ("sku_id", "sku_name", "category", "unit_cost", "selling_price", "storage_cost_per_unit_per_day",
                 "seasonality_flag", "abc_class", "primary_vendor_id"),
    "dim_vendors": ("vendor_id", "vendor_name", "country", "contract_lead_time_days", "defect_rate",
                    "contract_start_date"),
    "dim_warehouses": ("warehouse_id", "warehouse_name", "region", "capacity_units"),
    "fact_demand_daily": ("demand_date", "sku_id", "warehouse_id", "units_demanded"),
    "fact_orders": ("order_id", "order_date", "sku_id", "warehouse_id", "units_ordered", "units_fulfilled"),
    "fact_shipments": ("shipment_id", "order_id", "sku_id", "warehouse_id", "promised_date", "shipped_date", "units_shipped"),
    "fact_purchase_orders": ("po_id", "po_date", "vendor_id", "sku_id", "warehouse_id", "units_ordered",
                             "expected_arrival_date"),
    "fact_inventory_snapshot": ("snapshot_date", "sku_id", "warehouse_id", "on_hand_units", "reserved_units",
                                "in_transit_units"),
    "fact_demand_forecast": ("forecast_date", "sku_id", "warehouse_id", "yhat"),
    "service_level_targets": ("abc_class", "target_service_level", "stockout_penalty_per_unit"),
    "stockout_cost_overrides": ("sku_id", "stockout_penalty_per_unit"),
    "stg_orders": ("order_id", "order_at", "order_date", "fulfillment_status"),
    "stg_purchase_orders": ("po_id", "arrival_status"),
    "stg_inventory_snapshot": ("available_units",),
}
TEST_RESULT_COLUMNS = ["table_name", "test", "column_name", "failures"]


def _failures(df: DataFrame, table: str, test: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(test).alias("test"), F.lit("row").alias("column_name"), "failures"
    )


def source_test_failures(spark: SparkSession, root: str) -> DataFrame:
    """Run the declared column tests (not null, unique, accepted values) and row tests (stock
    counts, purchase order dates) over sources, staged tables and policy tables; one row per
    failing test with its failing rows."""
    t = ErpTables(spark, root)
    frames = _tables(t, ERP_TABLES + POLICY_TABLES)
    frames["fact_demand_forecast"] = t.forecast
    frames["stg_orders"] = staging.stage_orders(t.orders)
    frames["stg_purchase_orders"] = staging.stage_purchase_orders(t.purchase_orders)
    frames["stg_inventory_snapshot"] = staging.stage_inventory_snapshot(t.snapshots)
    parts = []
    for name, cols in NOT_NULL_TESTS.items():
        counts = ops.null_counts({name: frames[name].select(*cols)})
        parts.append(counts.select("table_name", F.lit("not_null").alias("test"), "column_name",
                                   F.col("null_count").alias("failures")))
    uniq = ops.unique_key_violations(frames, UNIQUE_KEYS).groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures")
    )
    parts.append(uniq.select("table_name", F.lit("unique").alias("test"),
                             F.lit("key").alias("column_name"), "failures"))
    accepted = accepted_value_violations(spark, root).groupBy("table_name", "column_name").agg(
        F.sum("row_count").cast("bigint").alias("failures")
    )
    parts.append(accepted.select("table_name", F.lit("accepted_values").alias("test"), "column_name", "failures"))
    parts.append(_failures(ops.inventory_integrity_violations(t.snapshots), "fact_inventory_snapshot", "inventory_integrity"))
    parts.append(_failures(ops.po_date_violations(t.purchase_orders), "fact_purchase_orders", "po_dates"))
    return ops.stack_frames(parts).filter(F.col("failures") > 0)


def test_warehouse_models(spark: SparkSession, root: str) -> DataFrame:
    """Run all declared tests, those of the sources and those of the marts; one row per failing test."""
    from supplywise.plans.marts import Marts

    marts = Marts(ErpTables(spark, root))
    parts = [source_test_failures(spark, root)]
    mart_failures = ops.mart_test_failures(
        {"inventory_health": marts.health, "otif_monthly": marts.otif, "vendor_scorecard": marts.scorecard,
         "warehouse_performance": marts.warehouse_perf, "forecast_accuracy": marts.accuracy,
         "reorder_recommendations": marts.recs}
    )
    if mart_failures is not None:
        parts.append(mart_failures.select(*TEST_RESULT_COLUMNS))
    return ops.stack_frames(parts).filter(F.col("failures") > 0)
