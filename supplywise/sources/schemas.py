"""Declared schemas of the raw ERP extracts and the policy tables.

Raw integers are 64-bit, money and rates double, business dates ``date`` and
the order time a timestamp without zone.  Reading with these schemas pins the
types instead of trusting whatever a writer produced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, DT, B, TS = StringType(), LongType(), DoubleType(), DateType(), BooleanType(), TimestampNTZType()

VENDOR_COLUMNS = (
    ("vendor_id", S),
    ("vendor_name", S),
    ("country", S),
    ("contract_lead_time_days", L),
    ("lead_time_variance_days", D),
    ("payment_terms_days", L),
    ("defect_rate", D),
    ("contract_start_date", DT),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "dim_skus": _schema(
        ("sku_id", S),
        ("sku_name", S),
        ("category", S),
        ("subcategory", S),
        ("unit_cost", D),
        ("selling_price", D),
        ("storage_cost_per_unit_per_day", D),
        ("shelf_life_days", L),
        ("seasonality_flag", B),
        ("abc_class", S),
        ("primary_vendor_id", S),
    ),
    "dim_vendors": _schema(*VENDOR_COLUMNS),
    "vendor_contract_extracts": _schema(("extracted_at", TS), *VENDOR_COLUMNS),
    "dim_warehouses": _schema(
        ("warehouse_id", S),
        ("warehouse_name", S),
        ("region", S),
        ("capacity_units", L),
        ("location_lat", D),
        ("location_lon", D),
    ),
    "fact_demand_daily": _schema(
        ("demand_date", DT),
        ("sku_id", S),
        ("warehouse_id", S),
        ("units_demanded", L),
    ),
    "fact_orders": _schema(
        ("order_id", S),
        ("order_date", TS),
        ("sku_id", S),
        ("warehouse_id", S),
        ("customer_segment", S),
        ("units_ordered", L),
        ("units_fulfilled", L),
    ),
    "fact_shipments": _schema(
        ("shipment_id", S),
        ("order_id", S),
        ("sku_id", S),
        ("warehouse_id", S),
        ("promised_date", DT),
        ("shipped_date", DT),
        ("delivered_date", DT),
        ("units_shipped", L),
    ),
    "fact_purchase_orders": _schema(
        ("po_id", S),
        ("po_date", DT),
        ("vendor_id", S),
        ("sku_id", S),
        ("warehouse_id", S),
        ("units_ordered", L),
        ("expected_arrival_date", DT),
        ("actual_arrival_date", DT),
        ("unit_cost_at_po", D),
    ),
    "fact_inventory_snapshot": _schema(
        ("snapshot_date", DT),
        ("sku_id", S),
        ("warehouse_id", S),
        ("on_hand_units", L),
        ("reserved_units", L),
        ("in_transit_units", L),
    ),
    "fact_demand_forecast": _schema(
        ("forecast_date", DT),
        ("sku_id", S),
        ("warehouse_id", S),
        ("yhat", D),
        ("yhat_lower", D),
        ("yhat_upper", D),
        ("model_run_id", S),
    ),
    "service_level_targets": _schema(
        ("abc_class", S),
        ("target_service_level", D),
        ("stockout_penalty_per_unit", D),
    ),
    "stockout_cost_overrides": _schema(
        ("sku_id", S),
        ("stockout_penalty_per_unit", D),
    ),
}

# The eight ERP extracts a daily run starts from.
ERP_TABLES = (
    "dim_skus",
    "dim_vendors",
    "dim_warehouses",
    "fact_demand_daily",
    "fact_orders",
    "fact_shipments",
    "fact_purchase_orders",
    "fact_inventory_snapshot",
)

POLICY_TABLES = ("service_level_targets", "stockout_cost_overrides")

# Key columns of each raw table, in sort order (used by exports and checks).
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_skus": ("sku_id",),
    "dim_vendors": ("vendor_id",),
    "dim_warehouses": ("warehouse_id",),
    "fact_demand_daily": ("demand_date", "sku_id", "warehouse_id"),
    "fact_orders": ("order_id",),
    "fact_shipments": ("shipment_id",),
    "fact_purchase_orders": ("po_id",),
    "fact_inventory_snapshot": ("snapshot_date", "sku_id", "warehouse_id"),
    "service_level_targets": ("abc_class",),
    "stockout_cost_overrides": ("sku_id",),
}
