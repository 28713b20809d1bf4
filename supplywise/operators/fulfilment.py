"""Fulfilment: OTIF classification, the monthly OTIF mart, warehouse
performance and service attainment per ABC class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplywise.functions import metrics
from supplywise.functions.columns import otif_status, ratio, scalar

OTIF_CLASSES = ("on_time_in_full", "late_only", "short_only", "late_and_short")

# Service targets by ABC class: 95% for A, 90% for B and C.
SERVICE_TARGETS = {"A": 0.95, "B": 0.90, "C": 0.90}


def shipment_otif_class(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per shipment with its OTIF class against the ordered units.

    A shipment whose order is missing or unknown takes its shipped units as
    ordered.  ``order_id`` is unique in orders, so the left join keeps one
    row per shipment.
    """
    ordered = orders.select("order_id", F.col("units_ordered").alias("_order_units"))
    # Shipments without an order id cannot match; keeping them out of the join
    # stops a mass of NULL keys from landing in one shuffle partition.
    keyed = shipments.filter(F.col("order_id").isNotNull()).join(ordered, "order_id", "left")
    unkeyed = shipments.filter(F.col("order_id").isNull()).withColumn("_order_units", F.lit(None).cast("bigint"))
    s = keyed.unionByName(unkeyed)
    units_ordered = F.coalesce(F.col("_order_units"), F.col("units_shipped"))
    return s.select(
        "shipment_id",
        "order_id",
        "warehouse_id",
        "sku_id",
        F.trunc("shipped_date", "month").alias("ship_month"),
        F.col("units_shipped").cast("bigint").alias("units_shipped"),
        units_ordered.cast("bigint").alias("units_ordered"),
        F.datediff("delivered_date", "shipped_date").alias("transit_days"),
        F.datediff("delivered_date", "promised_date").alias("delivery_offset_days"),
        otif_status("promised_date", "delivered_date", units_ordered, "units_shipped").alias("otif_status"),
    )


def otif_monthly(classified: DataFrame, skus: DataFrame, warehouses: DataFrame) -> DataFrame:
    """OTIF mart: counts per class, OTIF rate and fill rate by warehouse, category and ship month.

    Names, region and category are left lookups; a NULL lookup is a group of
    its own.  The aggregation is partial map-side, so a hot warehouse only
    shuffles one row per group and task.
    """
    w = warehouses.select("warehouse_id", "warehouse_name", "region")
    k = skus.select("sku_id", "category")
    rows = classified.join(w, "warehouse_id", "left").join(k, "sku_id", "left")
    counts = [
        F.count_if(F.col("otif_status") == F.lit(name)).alias(
            "otif_count" if name == "on_time_in_full" else f"{name}_count"
        )
        for name in OTIF_CLASSES
    ]
    agg = rows.groupBy("warehouse_id", "warehouse_name", "region", "category", "ship_month").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        *counts,
        F.sum("units_shipped").alias("_shipped"),
        F.sum("units_ordered").alias("_ordered"),
    )
    return agg.select(
        "warehouse_id",
        "warehouse_name",
        "region",
        "category",
        "ship_month",
        "shipment_count",
        "otif_count",
        "late_only_count",
        "short_only_count",
        "late_and_short_count",
        (F.col("otif_count") / F.col("shipment_count")).alias("otif_rate"),
        ratio("_shipped", "_ordered").alias("fill_rate"),
    )


def warehouse_performance(shipments: DataFrame, orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per warehouse: 90-day shipping volume, speed and punctuality; 30-day order backlog.

    Two anchors: the last ship date of all shipments and the last order day.
    Both are single values, applied as literal filters.
    """
    ship_anchor = scalar(shipments, F.max("shipped_date"))
    order_day = F.to_date("order_date")
    order_anchor = scalar(orders, F.max(order_day))

    o = orders.select("order_id", order_day.alias("order_day"))
    recent = shipments.filter(F.col("shipped_date") > F.date_sub(F.lit(ship_anchor), 90)).join(o, "order_id")
    shipping = recent.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("shipment_count_90d"),
        F.sum("units_shipped").alias("units_shipped_90d"),
        F.avg(F.datediff("shipped_date", "order_day")).alias("avg_order_to_ship_days"),
        F.avg(F.datediff("delivered_date", "shipped_date")).alias("avg_transit_days"),
        F.avg(F.when(F.col("delivered_date") <= F.col("promised_date"), 1.0).otherwise(0.0)).alias(
            "on_time_rate_90d"
        ),
    )
    is_backlog = F.col("units_fulfilled") < F.col("units_ordered")
    backlog = (
        orders.filter(order_day > F.date_sub(F.lit(order_anchor), 30))
        .groupBy("warehouse_id")
        .agg(
            F.count_if(is_backlog).alias("backlog_count_30d"),
            F.sum(F.when(is_backlog, F.col("units_ordered") - F.col("units_fulfilled"))).alias("backlog_units_30d"),
        )
    )
    w = warehouses.select("warehouse_id", "warehouse_name", "region", "capacity_units")
    out = w.join(shipping, "warehouse_id", "left").join(backlog, "warehouse_id", "left")
    return out.select(
        "warehouse_id",
        "warehouse_name",
        "region",
        "capacity_units",
        F.coalesce("shipment_count_90d", F.lit(0)).cast("bigint").alias("shipment_count_90d"),
        F.coalesce("units_shipped_90d", F.lit(0)).cast("bigint").alias("units_shipped_90d"),
        "avg_order_to_ship_days",
        "avg_transit_days",
        F.coalesce("on_time_rate_90d", F.lit(0.0)).alias("on_time_rate_90d"),
        F.coalesce("backlog_count_30d", F.lit(0)).cast("bigint").alias("backlog_count_30d"),
        F.coalesce("backlog_units_30d", F.lit(0)).cast("bigint").alias("backlog_units_30d"),
    )


def service_attainment(classified: DataFrame, skus: DataFrame) -> DataFrame:
    """OTIF and fill rate per ABC class against the class service target.

    Shipments of unknown SKUs or with no class are left out; classes are
    compared as stored, and a class without a target gets NULL verdicts.
    """
    k = skus.select("sku_id", "abc_class").filter(F.col("abc_class").isNotNull())
    rows = classified.join(k, "sku_id")
    agg = rows.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg(F.when(F.col("otif_status") == "on_time_in_full", 1.0).otherwise(0.0)).alias("otif_rate"),
        metrics.fill_rate("units_shipped", "units_ordered").alias("fill_rate"),
    )
    target = F.lit(None).cast("double")
    for cls, level in SERVICE_TARGETS.items():
        target = F.when(F.col("abc_class") == cls, F.lit(level)).otherwise(target)
    return agg.withColumn("target", target).select(
        "abc_class",
        "shipment_count",
        "otif_rate",
        "fill_rate",
        "target",
        (F.col("otif_rate") >= F.col("target")).alias("meets_otif_target"),
        (F.col("fill_rate") >= F.col("target")).alias("meets_fill_target"),
    )


# DuckDB statements over the raw tables stating what the queries above return.
SHIPMENT_OTIF_CLASS_SQL = """
SELECT s.shipment_id, s.order_id, s.warehouse_id, s.sku_id,
       CAST(date_trunc('month', s.shipped_date) AS DATE) AS ship_month,
       CAST(s.units_shipped AS BIGINT) AS units_shipped,
       CAST(COALESCE(o.units_ordered, s.units_shipped) AS BIGINT) AS units_ordered,
       CAST(s.delivered_date - s.shipped_date AS INTEGER) AS transit_days,
       CAST(s.delivered_date - s.promised_date AS INTEGER) AS delivery_offset_days,
       CASE
         WHEN s.delivered_date <= s.promised_date AND s.units_shipped >= COALESCE(o.units_ordered, s.units_shipped)
           THEN 'on_time_in_full'
         WHEN s.delivered_date > s.promised_date AND s.units_shipped >= COALESCE(o.units_ordered, s.units_shipped)
           THEN 'late_only'
         WHEN s.delivered_date <= s.promised_date AND s.units_shipped < COALESCE(o.units_ordered, s.units_shipped)
           THEN 'short_only'
         ELSE 'late_and_short'
       END AS otif_status
FROM fact_shipments s LEFT JOIN fact_orders o ON s.order_id = o.order_id
"""

OTIF_MONTHLY_SQL = f"""
WITH c AS ({SHIPMENT_OTIF_CLASS_SQL})
SELECT c.warehouse_id, w.warehouse_name, w.region, k.category, c.ship_month,
       CAST(count(*) AS BIGINT) AS shipment_count,
       CAST(count(*) FILTER (WHERE otif_status = 'on_time_in_full') AS BIGINT) AS otif_count,
       CAST(count(*) FILTER (WHERE otif_status = 'late_only') AS BIGINT) AS late_only_count,
       CAST(count(*) FILTER (WHERE otif_status = 'short_only') AS BIGINT) AS short_only_count,
       CAST(count(*) FILTER (WHERE otif_status = 'late_and_short') AS BIGINT) AS late_and_short_count,
       count(*) FILTER (WHERE otif_status = 'on_time_in_full') / count(*) AS otif_rate,
       CASE WHEN sum(c.units_ordered) > 0
            THEN CAST(sum(c.units_shipped) AS DOUBLE) / sum(c.units_ordered) END AS fill_rate
FROM c
LEFT JOIN dim_warehouses w ON c.warehouse_id = w.warehouse_id
LEFT JOIN dim_skus k ON c.sku_id = k.sku_id
GROUP BY ALL
"""

WAREHOUSE_PERFORMANCE_SQL = """
WITH sa AS (SELECT max(shipped_date) AS a FROM fact_shipments),
oa AS (SELECT max(CAST(order_date AS DATE)) AS a FROM fact_orders),
ship AS (
  SELECT s.warehouse_id, count(*) AS n, sum(s.units_shipped) AS units,
         avg(s.shipped_date - CAST(o.order_date AS DATE)) AS o2s,
         avg(s.delivered_date - s.shipped_date) AS transit,
         avg(CASE WHEN s.delivered_date <= s.promised_date THEN 1.0 ELSE 0.0 END) AS on_time
  FROM fact_shipments s JOIN fact_orders o ON s.order_id = o.order_id, sa
  WHERE s.shipped_date > sa.a - 90
  GROUP BY s.warehouse_id),
bl AS (
  SELECT o.warehouse_id,
         count(*) FILTER (WHERE units_fulfilled < units_ordered) AS n,
         sum(CASE WHEN units_fulfilled < units_ordered THEN units_ordered - units_fulfilled END) AS units
  FROM fact_orders o, oa
  WHERE CAST(o.order_date AS DATE) > oa.a - 30
  GROUP BY o.warehouse_id)
SELECT w.warehouse_id, w.warehouse_name, w.region, CAST(w.capacity_units AS BIGINT) AS capacity_units,
       CAST(COALESCE(ship.n, 0) AS BIGINT) AS shipment_count_90d,
       CAST(COALESCE(ship.units, 0) AS BIGINT) AS units_shipped_90d,
       CAST(ship.o2s AS DOUBLE) AS avg_order_to_ship_days,
       CAST(ship.transit AS DOUBLE) AS avg_transit_days,
       CAST(COALESCE(ship.on_time, 0) AS DOUBLE) AS on_time_rate_90d,
       CAST(COALESCE(bl.n, 0) AS BIGINT) AS backlog_count_30d,
       CAST(COALESCE(bl.units, 0) AS BIGINT) AS backlog_units_30d
FROM dim_warehouses w
LEFT JOIN ship ON w.warehouse_id = ship.warehouse_id
LEFT JOIN bl ON w.warehouse_id = bl.warehouse_id
"""

SERVICE_ATTAINMENT_SQL = f"""
WITH c AS ({SHIPMENT_OTIF_CLASS_SQL}),
g AS (
  SELECT k.abc_class, CAST(count(*) AS BIGINT) AS shipment_count,
         avg(CASE WHEN otif_status = 'on_time_in_full' THEN 1.0 ELSE 0.0 END) AS otif_rate,
         CASE WHEN sum(c.units_ordered) > 0 THEN CAST(sum(c.units_shipped) AS DOUBLE) / sum(c.units_ordered) END
           AS fill_rate,
         CASE k.abc_class WHEN 'A' THEN 0.95 WHEN 'B' THEN 0.90 WHEN 'C' THEN 0.90 END AS target
  FROM c JOIN dim_skus k ON c.sku_id = k.sku_id
  WHERE k.abc_class IS NOT NULL
  GROUP BY k.abc_class)
SELECT abc_class, shipment_count, CAST(otif_rate AS DOUBLE) AS otif_rate, fill_rate,
       CAST(target AS DOUBLE) AS target,
       otif_rate >= target AS meets_otif_target, fill_rate >= target AS meets_fill_target
FROM g
"""


def monthly_operations_review(classified: DataFrame, orders: DataFrame, snapshots: DataFrame, warehouses: DataFrame) -> DataFrame:
    """OTIF and fill rate, order backlog and capacity utilization per warehouse region and month.

    Each source is summed to region and month on its own before they meet;
    rows of unknown warehouses are left out.
    """
    site = warehouses.select("warehouse_id", "region")
    key = ["region", "month"]
    shipped = classified.join(site, "warehouse_id").groupBy("region", F.col("ship_month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg((F.col("otif_status") == "on_time_in_full").cast("double")).alias("otif_rate"),
        ratio(F.sum("units_shipped"), F.sum("units_ordered")).alias("fill_rate"),
    )
    open_units = F.when(F.col("units_fulfilled") < F.col("units_ordered"), F.col("units_ordered") - F.col("units_fulfilled"))
    backlog = orders.join(site, "warehouse_id").groupBy("region", F.to_date(F.trunc("order_date", "month")).alias("month")).agg(
        F.sum(open_units).alias("backlog_units"))
    counted = snapshots.dropDuplicates().join(site, "warehouse_id").groupBy("region", "snapshot_date").agg(F.sum("on_hand_units").alias("on_hand"))
    capacity = warehouses.groupBy("region").agg(F.sum("capacity_units").alias("capacity"))
    used = counted.join(capacity, "region").groupBy("region", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.avg(ratio(F.col("on_hand"), F.col("capacity"))).alias("capacity_utilization"))
    rows = shipped.join(backlog, key, "full_outer").join(used, key, "full_outer")
    return rows.select(
        *key, F.coalesce("shipment_count", F.lit(0)).cast("bigint").alias("shipment_count"), "otif_rate", "fill_rate",
        F.coalesce("backlog_units", F.lit(0)).cast("bigint").alias("backlog_units"), "capacity_utilization")


MONTHLY_OPERATIONS_REVIEW_SQL = f"""
WITH c AS ({SHIPMENT_OTIF_CLASS_SQL}),
s AS (SELECT w.region, c.ship_month AS month, count(*) AS n, avg(CASE WHEN otif_status = 'on_time_in_full' THEN 1.0 ELSE 0 END) AS otif,
             sum(units_shipped) / NULLIF(sum(units_ordered), 0) AS fill
      FROM c JOIN dim_warehouses w USING (warehouse_id) GROUP BY ALL),
b AS (SELECT w.region, CAST(date_trunc('month', order_date) AS DATE) AS month,
             sum(CASE WHEN units_fulfilled < units_ordered THEN units_ordered - units_fulfilled ELSE 0 END) AS units
      FROM fact_orders JOIN dim_warehouses w USING (warehouse_id) GROUP BY ALL),
d AS (SELECT w.region, snapshot_date, sum(on_hand_units) AS units
      FROM (SELECT DISTINCT * FROM fact_inventory_snapshot) JOIN dim_warehouses w USING (warehouse_id) GROUP BY ALL),
u AS (SELECT region, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
             avg(units / NULLIF((SELECT sum(capacity_units) FROM dim_warehouses w WHERE w.region = d.region), 0)) AS used
      FROM d GROUP BY ALL)
SELECT region, month, CAST(COALESCE(n, 0) AS BIGINT) AS shipment_count, otif AS otif_rate, fill AS fill_rate,
       CAST(COALESCE(units, 0) AS BIGINT) AS backlog_units, used AS capacity_utilization
FROM s FULL JOIN b USING (region, month) FULL JOIN u USING (region, month)
"""
