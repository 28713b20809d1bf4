"""Matching stock with what it came from and where it goes: ageing, promises to waiting customers and transfers between warehouses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplywise.functions.columns import ntz_literal, scalar
from supplywise.functions.ranking import rank_within
from supplywise.operators.inventory import DEFAULT_AS_OF, PAIR, latest_snapshots
from supplywise.operators.replenishment import ORDER_TOLERANCE


def stock_ageing(snapshots: DataFrame, purchase_orders: DataFrame, skus: DataFrame) -> DataFrame:
    """Age, storage cost and expired part of each pair's latest stock, assuming that the oldest units leave first.

    What is left then came with the newest deliveries.  Deliveries of a day
    are added up first, so a pair has at most one row per day to line up.
    Units older than any known delivery have no age.  A negative or missing
    count is no stock; without a shelf life nothing expires.
    """
    # The largest (date, -count) is the latest date with its lowest count.
    latest = snapshots.groupBy(*PAIR).agg(F.max(F.struct("snapshot_date", (-F.col("on_hand_units")).alias("minus"))).alias("_last")).select(
        *PAIR, F.col("_last.snapshot_date").alias("_counted"), F.greatest(-F.col("_last.minus"), F.lit(0)).cast("bigint").alias("on_hand_units"))
    deliveries = purchase_orders.filter((F.col("units_ordered") > 0) & F.col("actual_arrival_date").isNotNull()).groupBy(
        *PAIR, F.col("actual_arrival_date").alias("_arrived")).agg(F.sum("units_ordered").alias("_units"))
    newer = Window.partitionBy(*PAIR).orderBy(F.col("_arrived").desc()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("on_hand_units") - F.coalesce(F.sum("_units").over(newer), F.lit(0))
    k = skus.select("sku_id", "unit_cost", "storage_cost_per_unit_per_day", "shelf_life_days", F.lit(True).alias("_known"))
    dated = (
        latest.join(deliveries, PAIR).filter(F.col("_arrived") <= F.col("_counted"))
        .withColumn("_dated", F.greatest(F.least("_units", left), F.lit(0)))
        .join(k.select("sku_id", "shelf_life_days"), "sku_id", "left")
    )
    age = F.datediff("_counted", "_arrived")
    ages = dated.groupBy(*PAIR).agg(
        F.sum("_dated").alias("_dated"),
        F.sum(F.col("_dated") * age).alias("_days"),
        F.sum(F.when(age > F.col("shelf_life_days"), F.col("_dated")).otherwise(0)).alias("_expired"),
    )
    days, expired = (F.coalesce(c, F.lit(0)) for c in ("_days", "_expired"))
    return latest.join(ages, PAIR, "left").join(k, "sku_id", "left").select(
        *PAIR,
        "on_hand_units",
        F.coalesce("_dated", F.lit(0)).cast("bigint").alias("dated_units"),
        F.when(F.col("_dated") > 0, F.col("_days") / F.col("_dated")).alias("avg_age_days"),
        (days * F.col("storage_cost_per_unit_per_day")).alias("storage_cost"),
        F.when(F.col("_known"), expired).cast("bigint").alias("expired_units"),
        (expired * F.col("unit_cost")).alias("expired_value"),
    )


def promise_backorders(
    orders: DataFrame, snapshots: DataFrame, purchase_orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, backlog_days: int = 30
) -> DataFrame:
    """For each order of the last ``backlog_days`` days still short, the day on which stock and arriving purchase orders complete it.

    The orders of a pair are served by order time, then id, and the running
    sum of what they lack is built in parallel, so one busy pair is no single
    task.  Supply is one step per pair and arrival day.  An order that no
    known supply reaches has no date.
    """
    last = scalar(orders, F.max("order_date"))
    since = dt.datetime.combine((last.date() if last else as_of) - dt.timedelta(days=backlog_days - 1), dt.time())
    backlog = orders.filter((F.col("order_date") >= ntz_literal(since)) & (F.col("units_fulfilled") < F.col("units_ordered"))).select(
        "order_id", *PAIR, "order_date", (F.col("units_ordered") - F.col("units_fulfilled")).cast("bigint").alias("open_units"))
    queue = rank_within(backlog, PAIR, "order_date", "_place", method="row", tiebreak=["order_id"], running_sum=("open_units", "_owed"))

    stock = latest_snapshots(snapshots).select(*PAIR, F.lit(as_of).alias("_day"), (F.col("on_hand_units") - F.col("reserved_units")).alias("_units"))
    stock = stock.groupBy(*PAIR, "_day").agg(F.min("_units").alias("_units"))
    arrivals = purchase_orders.filter(F.col("actual_arrival_date") >= F.lit(as_of)).select(*PAIR, F.col("actual_arrival_date").alias("_day"), F.col("units_ordered").alias("_units"))
    steps = stock.unionByName(arrivals).groupBy(*PAIR, "_day").agg(F.sum("_units").alias("_units"))
    so_far = Window.partitionBy(*PAIR).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    supply = steps.withColumn("_total", F.sum("_units").over(so_far)).groupBy(*PAIR).agg(F.collect_list(F.struct("_day", "_total")).alias("_steps"))
    enough = F.filter("_steps", lambda step: step["_total"] >= F.col("_owed"))
    return queue.join(supply, PAIR, "left").select(
        "order_id", *PAIR, F.to_date("order_date").alias("order_day"), "open_units", F.array_min(F.transform(enough, lambda step: step["_day"])).alias("promise_date"))


def spare_stock(view: DataFrame, position: DataFrame) -> DataFrame:
    """Whole units that each pair can give away without falling below its own optimized reorder point.

    Neither reserved nor expected units are given away.  Of several stock
    counts of a pair, the lowest value counts.
    """
    points = view.groupBy(*PAIR).agg(F.min("inventory_position").alias("_position"), F.min("reorder_point_optimized").alias("_point"))
    available = position.groupBy(*PAIR).agg(F.min("available_units").alias("_available"))
    spare = F.floor(F.least("_available", "_position") - F.col("_point") + ORDER_TOLERANCE).cast("bigint")
    return points.filter(F.col("_position").isNotNull()).join(available, PAIR).select(*PAIR, spare.alias("spare_units")).filter(F.col("spare_units") > 0)


def stock_transfers(drafts: DataFrame, spare: DataFrame, skus: DataFrame) -> DataFrame:
    """Which warehouse ships how many units of a SKU to which, to cover draft orders from spare stock.

    Per SKU both sides are lined up, largest first, and the units at the same
    place meet.  Each side has at most one row per warehouse, and only the
    places where a sender or a receiver begins are looked at, never all pairs
    of warehouses.
    """
    earlier = Window.partitionBy("sku_id").orderBy(F.col("_units").desc(), "warehouse_id").rowsBetween(Window.unboundedPreceding, -1)

    def lined_up(rows: DataFrame, units: str, side: str, other: str) -> DataFrame:
        placed = rows.select(*PAIR, F.col(units).alias("_units")).withColumn("_start", F.coalesce(F.sum("_units").over(earlier), F.lit(0)))
        site = F.struct("warehouse_id", (F.col("_start") + F.col("_units")).alias("end"))
        return placed.select("sku_id", "_start", site.alias(side), F.lit(None).cast("struct<warehouse_id:string,end:bigint>").alias(other))

    both = lined_up(spare, "spare_units", "_from", "_to").unionByName(lined_up(drafts.filter(F.col("order_units") > 0), "order_units", "_to", "_from"))
    places = both.groupBy("sku_id", "_start").agg(F.max("_from").alias("_from"), F.max("_to").alias("_to"))
    along = Window.partitionBy("sku_id").orderBy("_start")
    met = places.select(
        "sku_id", "_start", F.lead("_start").over(along).alias("_next"),
        *[F.last(side, ignorenulls=True).over(along).alias(side) for side in ("_from", "_to")],
    ).filter(F.col("_from").isNotNull() & F.col("_to").isNotNull())
    units = (F.least("_next", "_from.end", "_to.end") - F.col("_start")).cast("bigint")
    return met.withColumn("transfer_units", units).filter(F.col("transfer_units") > 0).join(skus.select("sku_id", "unit_cost"), "sku_id", "left").select(
        "sku_id", F.col("_from.warehouse_id").alias("from_warehouse_id"), F.col("_to.warehouse_id").alias("to_warehouse_id"),
        "transfer_units", (F.col("transfer_units") * F.col("unit_cost")).alias("transfer_value"))


def orders_after_transfers(drafts: DataFrame, transfers: DataFrame) -> DataFrame:
    """The draft orders less the units that other warehouses send; orders covered in full are gone."""
    received = transfers.groupBy("sku_id", F.col("to_warehouse_id").alias("warehouse_id")).agg(F.sum("transfer_units").alias("_received"))
    left = F.col("order_units") - F.coalesce("_received", F.lit(0))
    rows = drafts.join(received, PAIR, "left").filter(left > 0)
    changed = {"order_units": left.cast("bigint"), "order_cost": F.col("order_cost") * left / F.col("order_units")}
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in drafts.columns])


STOCK_AGEING_SQL = """
WITH l AS (SELECT sku_id, warehouse_id, max(snapshot_date) AS d FROM fact_inventory_snapshot GROUP BY ALL),
c AS (SELECT l.sku_id, l.warehouse_id, l.d, greatest(min(s.on_hand_units), 0) AS on_hand
      FROM l JOIN fact_inventory_snapshot s ON s.sku_id = l.sku_id AND s.warehouse_id = l.warehouse_id AND s.snapshot_date = l.d
      GROUP BY ALL),
p AS (SELECT c.*, o.units_ordered AS u, c.d - o.actual_arrival_date AS age,
             COALESCE(sum(o.units_ordered) OVER (PARTITION BY c.sku_id, c.warehouse_id ORDER BY o.actual_arrival_date DESC, o.po_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
      FROM c JOIN fact_purchase_orders o ON o.sku_id = c.sku_id AND o.warehouse_id = c.warehouse_id
      WHERE o.actual_arrival_date <= c.d AND o.units_ordered > 0),
t AS (SELECT p.sku_id, p.warehouse_id, greatest(least(u, on_hand - newer), 0) AS n, age, k.shelf_life_days AS life
      FROM p LEFT JOIN dim_skus k ON p.sku_id = k.sku_id),
a AS (SELECT sku_id, warehouse_id, sum(n) AS n, sum(n * age) AS days, sum(CASE WHEN age > life THEN n ELSE 0 END) AS old FROM t GROUP BY ALL)
SELECT c.sku_id, c.warehouse_id, CAST(c.on_hand AS BIGINT) AS on_hand_units, CAST(COALESCE(a.n, 0) AS BIGINT) AS dated_units,
       CASE WHEN a.n > 0 THEN a.days / a.n END AS avg_age_days,
       CAST(COALESCE(a.days, 0) AS DOUBLE) * k.storage_cost_per_unit_per_day AS storage_cost,
       CASE WHEN k.sku_id IS NOT NULL THEN CAST(COALESCE(a.old, 0) AS BIGINT) END AS expired_units,
       CAST(COALESCE(a.old, 0) AS DOUBLE) * k.unit_cost AS expired_value
FROM c LEFT JOIN a ON a.sku_id = c.sku_id AND a.warehouse_id = c.warehouse_id LEFT JOIN dim_skus k ON k.sku_id = c.sku_id
"""

PROMISE_BACKORDERS_SQL = """
WITH b AS (SELECT order_id, sku_id, warehouse_id, order_date, units_ordered - units_fulfilled AS open_units FROM fact_orders
           WHERE units_fulfilled < units_ordered
             AND CAST(order_date AS DATE) > (SELECT CAST(max(order_date) AS DATE) - 30 FROM fact_orders)),
q AS (SELECT *, sum(open_units) OVER (PARTITION BY sku_id, warehouse_id ORDER BY order_date, order_id ROWS UNBOUNDED PRECEDING) AS owed FROM b),
l AS (SELECT sku_id, warehouse_id, max(snapshot_date) AS d FROM fact_inventory_snapshot GROUP BY ALL),
s AS (SELECT l.sku_id, l.warehouse_id, DATE '2025-12-31' AS day, min(f.on_hand_units - f.reserved_units) AS u
      FROM l JOIN fact_inventory_snapshot f ON f.sku_id = l.sku_id AND f.warehouse_id = l.warehouse_id AND f.snapshot_date = l.d GROUP BY ALL
      UNION ALL SELECT sku_id, warehouse_id, actual_arrival_date, units_ordered FROM fact_purchase_orders
      WHERE actual_arrival_date >= DATE '2025-12-31'),
t AS (SELECT sku_id, warehouse_id, day, sum(u) OVER (PARTITION BY sku_id, warehouse_id ORDER BY day RANGE UNBOUNDED PRECEDING) AS total FROM s)
SELECT q.order_id, q.sku_id, q.warehouse_id, CAST(q.order_date AS DATE) AS order_day, CAST(q.open_units AS BIGINT) AS open_units,
       min(t.day) AS promise_date
FROM q LEFT JOIN t ON t.sku_id = q.sku_id AND t.warehouse_id = q.warehouse_id AND t.total >= q.owed
GROUP BY ALL
"""
