"""Inventory position, the inventory health mart and inventory turnover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplywise.functions.columns import days_of_supply, is_slow_moving, stockout_risk_score

PAIR = ["sku_id", "warehouse_id"]
STOCK_COUNTS = ["on_hand_units", "reserved_units", "in_transit_units"]
DEFAULT_AS_OF = dt.date(2025, 12, 31)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every distinct stock count on each pair's own latest snapshot date.

    ``rank() == 1`` keeps ties, so a pair with two different counts on its
    latest date keeps both.  Spark plans a partial ``WindowGroupLimit`` before
    the shuffle by pair, so only each task's latest rows per pair are exchanged,
    never the history; copies are removed from what is left, where the rows
    already lie together.
    """
    w = Window.partitionBy(*PAIR).orderBy(F.col("snapshot_date").desc())
    return (
        snapshots.withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
        .dropDuplicates()
    )


def open_po_units(purchase_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Units on purchase orders still to arrive on ``as_of`` (no arrival date: not open)."""
    return (
        purchase_orders.filter(F.col("actual_arrival_date") >= F.lit(as_of))
        .groupBy(*PAIR)
        .agg(F.sum("units_ordered").alias("open_po_units"))
    )


def inventory_position(
    snapshots: DataFrame, purchase_orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Latest stock count per pair plus open purchase orders.

    position = on hand + in transit + open POs - reserved.  Pairs without a
    snapshot are absent.
    """
    latest = latest_snapshots(snapshots)
    out = latest.join(open_po_units(purchase_orders, as_of), PAIR, "left")
    open_units = F.coalesce(F.col("open_po_units"), F.lit(0)).cast("bigint")
    return out.select(
        *PAIR,
        F.col("snapshot_date").alias("latest_snapshot_date"),
        *[F.col(c).cast("bigint").alias(c) for c in STOCK_COUNTS],
        (F.col("on_hand_units") - F.col("reserved_units")).cast("bigint").alias("available_units"),
        open_units.alias("open_po_units"),
        (F.col("on_hand_units") + F.col("in_transit_units") + open_units - F.col("reserved_units"))
        .cast("bigint")
        .alias("inventory_position"),
    )


def inventory_health(
    position: DataFrame,
    history: DataFrame,
    skus: DataFrame,
    warehouses: DataFrame,
    service_levels: DataFrame,
) -> DataFrame:
    """Per latest stock row: days of supply, stockout risk, slow-mover flag, value, target.

    Cover and risk use on-hand units.  Warehouses and service levels are
    fixed-size tables and are broadcast; the SKU master and the demand
    history are joined on their keys and left to the planner and AQE.
    """
    h = history.select(*PAIR, "avg_daily_demand_30d", "avg_daily_demand_90d", "units_90d")
    k = skus.select("sku_id", "sku_name", "category", "abc_class", "unit_cost", "shelf_life_days")
    w = warehouses.select("warehouse_id", "warehouse_name", "region")
    t = service_levels.select("abc_class", "target_service_level")
    rows = (
        position.join(h, PAIR, "left")
        .join(k, "sku_id", "left")
        .join(w, "warehouse_id", "left")
        .join(t, "abc_class", "left")
    )
    d30 = F.coalesce(F.col("avg_daily_demand_30d"), F.lit(0.0))
    d90 = F.coalesce(F.col("avg_daily_demand_90d"), F.lit(0.0))
    return rows.select(
        *PAIR,
        "sku_name",
        "category",
        "abc_class",
        "warehouse_name",
        "region",
        "latest_snapshot_date",
        *STOCK_COUNTS,
        "available_units",
        "inventory_position",
        d30.alias("avg_daily_demand_30d"),
        d90.alias("avg_daily_demand_90d"),
        days_of_supply("on_hand_units", d30).alias("days_of_supply_30d"),
        stockout_risk_score("on_hand_units", d30).alias("stockout_risk_score"),
        is_slow_moving("on_hand_units", "units_90d", "shelf_life_days").alias("is_slow_moving"),
        (F.col("on_hand_units") * F.col("unit_cost")).alias("on_hand_value_usd"),
        "target_service_level",
    )


def inventory_turnover(health: DataFrame, history: DataFrame, snapshots: DataFrame, anchor: dt.date) -> DataFrame:
    """Annual turns per stock row: 365-day demand over mean on-hand of the same 365 days.

    Excess stock turns under twice a year and covers more than 180 days.
    """
    since = F.date_sub(F.lit(anchor), 365)
    avg_on_hand = (
        snapshots.filter(F.col("snapshot_date") > since)
        .dropDuplicates()
        .groupBy(*PAIR)
        .agg(F.avg("on_hand_units").alias("avg_on_hand"))
    )
    rows = health.join(history.select(*PAIR, "units_365d"), PAIR, "left").join(avg_on_hand, PAIR, "left")
    units = F.coalesce(F.col("units_365d"), F.lit(0)).cast("bigint")
    turnover = F.when(F.col("avg_on_hand") > 0, units / F.col("avg_on_hand"))
    return rows.select(
        *PAIR,
        "on_hand_units",
        units.alias("units_365d"),
        "avg_on_hand",
        turnover.alias("turnover"),
        "days_of_supply_30d",
        F.coalesce((turnover < 2) & (F.col("days_of_supply_30d") > 180), F.lit(False)).alias("is_excess"),
    )


INVENTORY_POSITION_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_inventory_snapshot),
l AS (SELECT s.* FROM s JOIN (SELECT sku_id, warehouse_id, max(snapshot_date) AS d FROM s GROUP BY ALL) m
      ON s.sku_id = m.sku_id AND s.warehouse_id = m.warehouse_id AND s.snapshot_date = m.d),
p AS (SELECT sku_id, warehouse_id, sum(units_ordered) AS u FROM fact_purchase_orders
      WHERE actual_arrival_date >= DATE '2025-12-31' GROUP BY ALL)
SELECT l.sku_id, l.warehouse_id, l.snapshot_date AS latest_snapshot_date,
       CAST(on_hand_units AS BIGINT) AS on_hand_units, CAST(reserved_units AS BIGINT) AS reserved_units,
       CAST(in_transit_units AS BIGINT) AS in_transit_units,
       CAST(on_hand_units - reserved_units AS BIGINT) AS available_units,
       CAST(COALESCE(p.u, 0) AS BIGINT) AS open_po_units,
       CAST(on_hand_units + in_transit_units + COALESCE(p.u, 0) - reserved_units AS BIGINT) AS inventory_position
FROM l LEFT JOIN p ON l.sku_id = p.sku_id AND l.warehouse_id = p.warehouse_id
"""


def _inventory_health_sql(position_sql: str, history_sql: str) -> str:
    return f"""
WITH pos AS ({position_sql}), h AS ({history_sql}),
r AS (
  SELECT pos.*, k.sku_name, k.category, k.abc_class, k.unit_cost, k.shelf_life_days,
         w.warehouse_name, w.region, t.target_service_level,
         COALESCE(h.avg_daily_demand_30d, 0) AS d30, COALESCE(h.avg_daily_demand_90d, 0) AS d90, h.units_90d
  FROM pos
  LEFT JOIN h ON pos.sku_id = h.sku_id AND pos.warehouse_id = h.warehouse_id
  LEFT JOIN dim_skus k ON pos.sku_id = k.sku_id
  LEFT JOIN dim_warehouses w ON pos.warehouse_id = w.warehouse_id
  LEFT JOIN service_level_targets t ON k.abc_class = t.abc_class)
SELECT sku_id, warehouse_id, sku_name, category, abc_class, warehouse_name, region, latest_snapshot_date,
       on_hand_units, reserved_units, in_transit_units, available_units, inventory_position,
       d30 AS avg_daily_demand_30d, d90 AS avg_daily_demand_90d,
       CASE WHEN d30 <= 0 THEN 999.0 ELSE least(on_hand_units / d30, 999.0) END AS days_of_supply_30d,
       CASE WHEN d30 = 0 OR on_hand_units = 0 THEN 1.0
            WHEN on_hand_units / d30 < 7 THEN 0.85 WHEN on_hand_units / d30 < 14 THEN 0.55
            WHEN on_hand_units / d30 < 30 THEN 0.20 ELSE 0.05 END::DOUBLE AS stockout_risk_score,
       CASE WHEN units_90d IS NULL OR units_90d = 0 THEN true
            ELSE COALESCE(on_hand_units / (units_90d / 90.0) > 0.5 * shelf_life_days, false) END AS is_slow_moving,
       on_hand_units * unit_cost AS on_hand_value_usd, target_service_level
FROM r
"""


def _history_sql() -> str:
    from supplywise.operators.demand import SKU_DEMAND_HISTORY_SQL

    return SKU_DEMAND_HISTORY_SQL


INVENTORY_HEALTH_SQL = _inventory_health_sql(INVENTORY_POSITION_SQL, _history_sql())

INVENTORY_TURNOVER_SQL = f"""
WITH hm AS ({INVENTORY_HEALTH_SQL}), h AS ({_history_sql()}),
a AS (SELECT max(demand_date) AS a FROM fact_demand_daily),
s AS (SELECT sku_id, warehouse_id, avg(on_hand_units) AS avg_on_hand
      FROM (SELECT DISTINCT * FROM fact_inventory_snapshot), a WHERE snapshot_date > a.a - 365 GROUP BY ALL)
SELECT hm.sku_id, hm.warehouse_id, hm.on_hand_units, CAST(COALESCE(h.units_365d, 0) AS BIGINT) AS units_365d,
       s.avg_on_hand,
       CASE WHEN s.avg_on_hand > 0 THEN COALESCE(h.units_365d, 0) / s.avg_on_hand END AS turnover,
       hm.days_of_supply_30d,
       COALESCE(CASE WHEN s.avg_on_hand > 0 THEN COALESCE(h.units_365d, 0) / s.avg_on_hand END < 2
                AND hm.days_of_supply_30d > 180, false) AS is_excess
FROM hm
LEFT JOIN h ON hm.sku_id = h.sku_id AND hm.warehouse_id = h.warehouse_id
LEFT JOIN s ON hm.sku_id = s.sku_id AND hm.warehouse_id = s.warehouse_id
"""


def stockout_weeks(snapshots: DataFrame, anchor: dt.date | None = None, days: int = 365) -> DataFrame:
    """Per pair, stock counts of the last ``days`` days and how many showed no stock.

    Copies of a count are counted once; a count of zero or less is a stock-out.
    The anchor is the table's last snapshot date, applied as a literal so the
    window reaches the scan.
    """
    from supplywise.functions.columns import scalar

    a = anchor if anchor is not None else scalar(snapshots, F.max("snapshot_date"))
    recent = snapshots.filter(F.col("snapshot_date") > F.date_sub(F.lit(a), days)).dropDuplicates()
    out = recent.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("counts"),
        F.count_if(F.col("on_hand_units") <= 0).alias("stockout_counts"),
        F.max(F.when(F.col("on_hand_units") <= 0, F.col("snapshot_date"))).alias("last_stockout_date"),
    )
    return out.select(
        *PAIR,
        F.col("counts").cast("bigint"),
        F.col("stockout_counts").cast("bigint"),
        (F.col("stockout_counts") / F.col("counts")).alias("stockout_share"),
        "last_stockout_date",
    )


STOCKOUT_WEEKS_SQL = """
WITH a AS (SELECT max(snapshot_date) AS a FROM fact_inventory_snapshot),
s AS (SELECT DISTINCT f.* FROM fact_inventory_snapshot f, a WHERE f.snapshot_date > a.a - 365)
SELECT sku_id, warehouse_id, CAST(count(*) AS BIGINT) AS counts,
       CAST(count(*) FILTER (WHERE on_hand_units <= 0) AS BIGINT) AS stockout_counts,
       count(*) FILTER (WHERE on_hand_units <= 0) / count(*) AS stockout_share,
       max(CASE WHEN on_hand_units <= 0 THEN snapshot_date END) AS last_stockout_date
FROM s GROUP BY sku_id, warehouse_id
"""


# Cumulative shares of demand value that bound classes A and B; the rest is C.
ABC_BOUNDS = (("A", 0.80), ("B", 0.95))


def abc_reclassification(demand: DataFrame, skus: DataFrame, anchor: dt.date | None = None, days: int = 365) -> DataFrame:
    """ABC class of every SKU recomputed from its demand value, beside the stored class.

    Value = units demanded in the last ``days`` days (copies counted once,
    all warehouses) x unit cost.  SKUs are ranked by value, largest first (ties
    by id), and a SKU is A while the value of the SKUs before it is under 80%
    of the total, B under 95%, C after.  The running total over the ranking is
    computed in parallel (``rank_within`` with a running sum), not in one task.
    """
    from supplywise.functions.columns import scalar
    from supplywise.functions.ranking import rank_within
    from supplywise.operators.demand import demand_anchor

    a = anchor if anchor is not None else demand_anchor(demand)
    units = (
        demand.filter(F.col("demand_date") > F.date_sub(F.lit(a), days))
        .dropDuplicates(["demand_date", "sku_id", "warehouse_id"])
        .groupBy("sku_id")
        .agg(F.sum("units_demanded").alias("_units"))
    )
    rows = skus.select("sku_id", "abc_class", "unit_cost").join(units, "sku_id", "left").withColumn(
        "value_365d", F.coalesce(F.col("_units"), F.lit(0)) * F.coalesce(F.col("unit_cost"), F.lit(0.0))
    )
    total = scalar(rows, F.sum("value_365d")) or 0.0
    ranked = rank_within(
        rows, [], "value_365d", "value_rank", method="row", descending=True, tiebreak=["sku_id"],
        running_sum=("value_365d", "_cumulative"),
    ).withColumn("value_rank", F.col("value_rank").cast("int"))
    share = F.col("value_365d") / F.lit(total) if total > 0 else F.lit(None).cast("double")
    cumulative = F.col("_cumulative") / F.lit(total) if total > 0 else F.lit(None).cast("double")
    before = (F.col("_cumulative") - F.col("value_365d")) / F.lit(total) if total > 0 else F.lit(1.0)
    computed = F.lit("C")
    for cls, bound in reversed(ABC_BOUNDS):
        computed = F.when(before < bound, F.lit(cls)).otherwise(computed)
    return ranked.select(
        "sku_id",
        F.col("abc_class").alias("stored_abc_class"),
        "value_365d",
        share.alias("value_share"),
        cumulative.alias("cumulative_share"),
        "value_rank",
        computed.alias("computed_abc_class"),
        (~F.col("abc_class").eqNullSafe(computed)).alias("class_changed"),
    )

ABC_RECLASSIFICATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_demand_daily),
a AS (SELECT max(demand_date) AS a FROM fact_demand_daily),
u AS (SELECT sku_id, sum(units_demanded) AS units FROM d, a WHERE demand_date > a.a - 365 GROUP BY sku_id),
v AS (SELECT k.sku_id, k.abc_class, COALESCE(u.units, 0) * COALESCE(k.unit_cost, 0.0) AS value_365d
      FROM dim_skus k LEFT JOIN u ON k.sku_id = u.sku_id),
t AS (SELECT sum(value_365d) AS total FROM v),
r AS (SELECT v.*, row_number() OVER (ORDER BY value_365d DESC, sku_id) AS value_rank,
             sum(value_365d) OVER (ORDER BY value_365d DESC, sku_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM v),
c AS (SELECT r.*, t.total,
             CASE WHEN t.total > 0 AND (cum - value_365d) / t.total < 0.80 THEN 'A'
                  WHEN t.total > 0 AND (cum - value_365d) / t.total < 0.95 THEN 'B' ELSE 'C' END AS computed
      FROM r, t)
SELECT sku_id, abc_class AS stored_abc_class, value_365d,
       CASE WHEN total > 0 THEN value_365d / total END AS value_share,
       CASE WHEN total > 0 THEN cum / total END AS cumulative_share,
       CAST(value_rank AS INTEGER) AS value_rank, computed AS computed_abc_class,
       abc_class IS DISTINCT FROM computed AS class_changed
FROM c
"""
