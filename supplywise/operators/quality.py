"""Data-quality checks: each returns violations or a statistic as a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplywise.operators.demand import DAYS_TOGETHER

# Columns of each mart that must never be NULL, and mart keys that must be unique.
MART_NOT_NULL = {
    "inventory_health": ("sku_id", "warehouse_id", "on_hand_units", "stockout_risk_score", "days_of_supply_30d"),
    "otif_monthly": ("warehouse_id", "ship_month", "shipment_count", "otif_rate"),
    "vendor_scorecard": ("vendor_id", "composite_score"),
    "warehouse_performance": ("warehouse_id", "shipment_count_90d", "on_time_rate_90d"),
    "forecast_accuracy": ("sku_id", "warehouse_id", "observation_count"),
    "reorder_recommendations": ("sku_id", "warehouse_id", "reorder_point_baseline", "needs_reorder"),
}
MART_UNIQUE = {
    "vendor_scorecard": ("vendor_id",),
    "warehouse_performance": ("warehouse_id",),
    "forecast_accuracy": ("sku_id", "warehouse_id"),
}
MART_RANGES = {
    "otif_monthly": ("otif_rate", 0.0, 1.0),
    "vendor_scorecard": ("composite_score", 0.0, 100.0),
    "inventory_health": ("stockout_risk_score", 0.0, 1.0),
}


def mart_test_failures(marts: dict[str, DataFrame]) -> DataFrame | None:
    """Failed column tests over published marts: (mart, test, column, failing rows)."""
    parts = []
    for name, df in marts.items():
        checks = []
        for c in MART_NOT_NULL.get(name, ()):
            checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
        if name in MART_RANGES:
            c, lo, hi = MART_RANGES[name]
            checks.append(("range", c, F.count_if((F.col(c) < lo) | (F.col(c) > hi))))
        if checks:
            row = df.agg(*[expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)])
            parts.append(
                row.select(
                    F.explode(
                        F.array(
                            *[
                                F.struct(
                                    F.lit(name).alias("table_name"),
                                    F.lit(test).alias("test"),
                                    F.lit(col).alias("column_name"),
                                    F.col(f"_{i}").cast("bigint").alias("failures"),
                                )
                                for i, (test, col, _) in enumerate(checks)
                            ]
                        )
                    ).alias("r")
                ).select("r.*")
            )
        for key in [MART_UNIQUE[name]] if name in MART_UNIQUE else []:
            dup = (
                df.groupBy(*key)
                .count()
                .filter(F.col("count") > 1)
                .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                .select(
                    F.lit(name).alias("table_name"),
                    F.lit("unique").alias("test"),
                    F.lit(",".join(key)).alias("column_name"),
                    "failures",
                )
            )
            parts.append(dup)
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("failures") > 0)


def assert_mart_tests(marts: dict[str, DataFrame]) -> None:
    """Raise when any mart column test fails."""
    failures = mart_test_failures(marts)
    if failures is None:
        return
    bad = failures.collect()
    if bad:
        raise AssertionError("mart tests failed: " + "; ".join(f"{r.table_name}.{r.column_name} {r.test} x{r.failures}" for r in bad))


# Source checks ----------------------------------------------------------------

# Enumerated columns and their allowed values.
ABC_CLASSES = ("A", "B", "C")
FULFILLMENT_STATUSES = ("unfilled", "partial", "complete")
ARRIVAL_STATUSES = ("on_time", "late")


def stack_frames(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column of each table (one aggregate per table), zero counts included."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        parts.append(
            agg.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
                ).alias("c"),
                "_rows",
            ).select(
                F.lit(name).alias("table_name"),
                "c.column_name",
                F.col("c.null_count").cast("bigint").alias("null_count"),
                F.col("_rows").cast("bigint").alias("row_count"),
            )
        )
    return stack_frames(parts)


def _key_counts(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values with their ``occurrences``, at least those of several rows.

    Days of an otherwise equal key are counted side by side in one row per
    ``DAYS_TOGETHER`` days, so a table of daily rows shuffles few of them.
    """
    dated = next((k for k in key if dict(df.dtypes)[k] == "date"), None)
    if dated is None:
        return df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
    others, day = [k for k in key if k != dated], F.unix_date(dated)
    counts = [F.count_if(F.pmod(day, F.lit(DAYS_TOGETHER)) == i) for i in range(DAYS_TOGETHER)]
    together = df.groupBy(*others, F.floor(day / DAYS_TOGETHER).alias("_days")).agg(F.array(*counts).alias("_counts"))
    each = together.filter(F.array_max("_counts") > 1).select(*others, "_days", F.posexplode("_counts").alias("_day", "occurrences"))
    return each.withColumn(dated, F.date_from_unix_date((F.col("_days") * DAYS_TOGETHER + F.col("_day")).cast("int")))


def unique_key_violations(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """Key values held by two or more rows (identical rows included); NULL keys are skipped."""
    parts = []
    for name, key in keys.items():
        df = tables[name]
        not_null = F.lit(True)
        for k in key:
            not_null = not_null & F.col(k).isNotNull()
        parts.append(
            _key_counts(df.filter(not_null), key)
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    return stack_frames(parts)


def value_violations(df: DataFrame, table: str, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Values of ``column`` outside ``allowed`` (exact comparison), with their row counts."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(*allowed))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
    )


def inconsistent_count() -> Column:
    """Negative on-hand or reserved units, or more reserved than on hand."""
    on_hand, reserved = F.col("on_hand_units"), F.col("reserved_units")
    return (on_hand < 0) | (reserved < 0) | (reserved > on_hand)


def inventory_integrity_violations(snapshots: DataFrame) -> DataFrame:
    """Stock counts with negative on-hand or reserved units, or more reserved than on hand."""
    return snapshots.filter(inconsistent_count())


def arrives_too_early() -> Column:
    """Expected to arrive on or before the order date."""
    return F.col("expected_arrival_date") <= F.col("po_date")


def po_date_violations(purchase_orders: DataFrame) -> DataFrame:
    """Purchase orders expected to arrive on or before their order date."""
    return purchase_orders.filter(arrives_too_early())


def row_rules() -> dict[str, dict[str, Column]]:
    """The rules that every row of a fact table must meet, by table and name."""
    c = F.col
    return {
        "fact_demand_daily": {"demand_units_non_negative": c("units_demanded") >= 0},
        "fact_orders": {
            "order_units_positive": c("units_ordered") > 0,
            "fulfilled_within_ordered": (c("units_fulfilled") >= 0) & (c("units_fulfilled") <= c("units_ordered")),
        },
        "fact_shipments": {
            "shipped_units_non_negative": c("units_shipped") >= 0,
            "delivered_after_shipped": c("delivered_date") >= c("shipped_date"),
        },
    }


def foreign_key_violations(fact: DataFrame, table: str, column: str, master: DataFrame, master_key: str) -> DataFrame:
    """Values of ``fact.column`` absent from the master, with row counts.

    The fact is reduced to (value, count) before the anti-join, so only the
    distinct values meet the master.
    """
    counts = fact.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    known = master.select(F.col(master_key).alias("value")).distinct()
    return counts.join(known, "value", "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count"
    )


def rule_counts(df: DataFrame, table: str, rules: dict[str, object]) -> DataFrame:
    """Rows breaking each rule (a rule on NULL is not broken) and rows checked."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(~rule).alias(f"_r{i}") for i, rule in enumerate(rules.values())])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule_name"), F.col(f"_r{i}").alias("v")) for i, n in enumerate(rules)])).alias("r"),
        "_rows",
    ).select(
        "r.rule_name",
        F.lit(table).alias("table_name"),
        F.col("r.v").cast("bigint").alias("violation_count"),
        F.col("_rows").cast("bigint").alias("rows_checked"),
    )


# Copies of a row that one task writes out; more are dealt to several tasks.
COPIES_PER_TASK = 100_000


def judge_rows(fact: DataFrame, rules: dict[str, Column], masters: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """The distinct rows of ``fact`` with ``_copies``, their number, and ``_found``, the names of what is wrong with them.

    ``rules`` name conditions that must not be false.  ``masters`` maps a
    reason to a column and the table whose first column lists its known
    values; a missing value is not unknown.  Copies are counted before the
    shuffle.
    """
    columns = fact.columns
    rows = fact.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    found = [F.when(~rule, F.lit(name)) for name, rule in rules.items()]
    for reason, (column, master) in masters.items():
        known = master.select(F.col(master.columns[0]).alias(f"_{reason}")).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"_{reason}"), "left")
        found.append(F.when(F.col(column).isNotNull() & F.col(f"_{reason}").isNull(), F.lit(reason)))
    return rows.select(*columns, "_copies", F.array_compact(F.array(*found)).alias("_found"))


def clean_rows(judged: DataFrame) -> DataFrame:
    """One of each row that nothing is wrong with."""
    return judged.filter(F.size("_found") == 0).drop("_copies", "_found")


def quarantined_rows(judged: DataFrame) -> DataFrame:
    """The other rows with their ``reasons``, in alphabetical order joined by ', '.

    All but one of several equal rows are a ``repeated_row``.  They are written
    out again here, a mass of copies by several tasks.
    """
    columns = [c for c in judged.columns if c not in ("_copies", "_found")]

    def listed(reasons: Column) -> Column:
        return F.array_join(F.array_sort(reasons), ", ").alias("reasons")

    more = F.col("_copies") - 1
    blocks = judged.filter(more > 0).withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((more - 1) / COPIES_PER_TASK)))).repartition(*columns, "_block")
    size = F.least(more - F.col("_block") * COPIES_PER_TASK, F.lit(COPIES_PER_TASK))
    repeated = blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), size)))
    return judged.filter(F.size("_found") > 0).select(*columns, listed(F.col("_found"))).unionByName(
        repeated.select(*columns, listed(F.array_append("_found", F.lit("repeated_row")))))


def warehouse_capacity_breaches(snapshots: DataFrame, warehouses: DataFrame) -> DataFrame:
    """(date, warehouse) where distinct stock counts add up to more than the warehouse's capacity."""
    totals = snapshots.dropDuplicates().groupBy("snapshot_date", "warehouse_id").agg(
        F.sum("on_hand_units").alias("total_on_hand")
    )
    w = warehouses.select("warehouse_id", "capacity_units")
    return (
        totals.join(w, "warehouse_id")
        .filter(F.col("total_on_hand") > F.col("capacity_units"))
        .select("snapshot_date", "warehouse_id", F.col("total_on_hand").cast("bigint"), F.col("capacity_units").cast("bigint"))
    )


def fulfilment_profile(orders_staged: DataFrame, shipments: DataFrame, demand: DataFrame) -> DataFrame:
    """Shares of delivered-after-shipped, partial orders, late deliveries, and the demand span in days.

    The three tables are projected to one shape, stacked and aggregated once.
    """
    nd = F.lit(None).cast("double")
    nt = F.lit(None).cast("date")
    delivered = F.col("delivered_date").isNotNull()
    s = shipments.select(
        F.when(delivered, F.when(F.col("delivered_date") >= F.col("shipped_date"), 1.0).otherwise(0.0)).alias("_after"),
        F.when(delivered, F.when(F.col("delivered_date") > F.col("promised_date"), 1.0).otherwise(0.0)).alias("_late"),
        nd.alias("_partial"), nt.alias("_d"),
    )
    o = orders_staged.select(nd.alias("_after"), nd.alias("_late"),
                             F.when(F.col("fulfillment_status") == "partial", 1.0).otherwise(0.0).alias("_partial"), nt.alias("_d"))
    d = demand.select(nd.alias("_after"), nd.alias("_late"), nd.alias("_partial"), F.col("demand_date").alias("_d"))
    return s.unionByName(o).unionByName(d).agg(
        F.avg("_after").alias("delivered_after_ship_share"),
        F.avg("_partial").alias("partial_order_share"),
        F.avg("_late").alias("late_shipment_share"),
        F.datediff(F.max("_d"), F.min("_d")).alias("demand_span_days"),
    )


def average_ranks(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Rank of ``value_col`` with tied values sharing their average rank (distributed)."""
    from supplywise.functions.ranking import rank_within

    ties = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = rank_within(df, [], value_col, "_min_rank").join(ties, value_col)
    return ranked.withColumn(out_col, F.col("_min_rank") + (F.col("_ties") - 1) / 2.0).drop("_min_rank", "_ties")


def lead_time_variability_correlation(vendors: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Spearman correlation across vendors of contract lead time and the spread of arrival offsets."""
    offset = F.datediff("actual_arrival_date", "expected_arrival_date")
    spread = (
        purchase_orders.filter(F.col("actual_arrival_date").isNotNull())
        .groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(offset).alias("offset_std"))
        .filter(F.col("_n") >= 2)
    )
    rows = vendors.select("vendor_id", F.col("contract_lead_time_days").cast("double").alias("lead")).join(spread, "vendor_id")
    ranked = average_ranks(average_ranks(rows, "lead", "_r_lead"), "offset_std", "_r_std")
    sd_a, sd_b = F.stddev_samp("_r_lead"), F.stddev_samp("_r_std")
    return ranked.agg(
        F.count(F.lit(1)).alias("vendor_count"),
        F.when((F.count(F.lit(1)) >= 2) & (sd_a > 0) & (sd_b > 0), F.covar_samp("_r_lead", "_r_std") / (sd_a * sd_b)).alias(
            "spearman_rho"
        ),
    )


def weekly_demand_swing(demand: DataFrame, skus: DataFrame) -> DataFrame:
    """(max - min) / mean of the seven weekday means of daily totals, per seasonality flag."""
    rows = demand.dropDuplicates(["demand_date", "sku_id", "warehouse_id"]).join(
        skus.select("sku_id", "seasonality_flag"), "sku_id"
    )
    daily = rows.groupBy("seasonality_flag", "demand_date").agg(
        F.sum(F.coalesce(F.col("units_demanded"), F.lit(0))).alias("total")
    )
    weekday = daily.groupBy("seasonality_flag", F.dayofweek("demand_date").alias("wd")).agg(F.avg("total").alias("m"))
    return weekday.groupBy("seasonality_flag").agg(
        ((F.max("m") - F.min("m")) / F.avg("m")).alias("swing")
    )


def holiday_demand_lift(demand: DataFrame, dates: list) -> DataFrame:
    """Mean daily total on the listed dates present over the mean daily total of all dates."""
    daily = demand.dropDuplicates(["demand_date", "sku_id", "warehouse_id"]).groupBy("demand_date").agg(
        F.sum(F.coalesce(F.col("units_demanded"), F.lit(0))).alias("total")
    )
    is_holiday = F.col("demand_date").isin(*[F.lit(d) for d in dates])
    return daily.agg(
        F.count_if(is_holiday).cast("bigint").alias("holiday_days"),
        (F.avg(F.when(is_holiday, F.col("total"))) / F.avg("total")).alias("lift"),
    )


# DuckDB statements over the raw tables stating what some checks return.
WAREHOUSE_CAPACITY_BREACHES_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_inventory_snapshot),
t AS (SELECT snapshot_date, warehouse_id, sum(on_hand_units) AS total_on_hand FROM s GROUP BY ALL)
SELECT t.snapshot_date, t.warehouse_id, CAST(t.total_on_hand AS BIGINT) AS total_on_hand,
       CAST(w.capacity_units AS BIGINT) AS capacity_units
FROM t JOIN dim_warehouses w ON t.warehouse_id = w.warehouse_id
WHERE t.total_on_hand > w.capacity_units
"""

HOLIDAY_DEMAND_LIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_demand_daily),
t AS (SELECT demand_date, sum(COALESCE(units_demanded, 0)) AS total FROM d GROUP BY demand_date),
h AS (SELECT * FROM t WHERE demand_date IN (DATE '2024-07-04', DATE '2024-11-29', DATE '2024-12-02',
                                            DATE '2025-07-04', DATE '2025-11-28', DATE '2025-12-01'))
SELECT CAST((SELECT count(*) FROM h) AS BIGINT) AS holiday_days,
       (SELECT avg(total) FROM h) / (SELECT avg(total) FROM t) AS lift
"""

WEEKLY_DEMAND_SWING_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_demand_daily),
j AS (SELECT d.*, k.seasonality_flag FROM d JOIN dim_skus k ON d.sku_id = k.sku_id),
t AS (SELECT seasonality_flag, demand_date, sum(COALESCE(units_demanded, 0)) AS total FROM j GROUP BY ALL),
w AS (SELECT seasonality_flag, isodow(demand_date) AS wd, avg(total) AS m FROM t GROUP BY ALL)
SELECT seasonality_flag, (max(m) - min(m)) / avg(m) AS swing FROM w GROUP BY seasonality_flag
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
WITH f AS (
  SELECT 'fact_demand_daily' AS t, sku_id, warehouse_id FROM fact_demand_daily
  UNION ALL SELECT 'fact_orders', sku_id, warehouse_id FROM fact_orders
  UNION ALL SELECT 'fact_shipments', sku_id, warehouse_id FROM fact_shipments
  UNION ALL SELECT 'fact_purchase_orders', sku_id, warehouse_id FROM fact_purchase_orders
  UNION ALL SELECT 'fact_inventory_snapshot', sku_id, warehouse_id FROM fact_inventory_snapshot)
SELECT t AS table_name, 'sku_id' AS column_name, sku_id AS value, CAST(count(*) AS BIGINT) AS row_count
FROM f WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM dim_skus WHERE sku_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT t, 'warehouse_id', warehouse_id, CAST(count(*) AS BIGINT)
FROM f WHERE warehouse_id IS NOT NULL
  AND warehouse_id NOT IN (SELECT warehouse_id FROM dim_warehouses WHERE warehouse_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'fact_purchase_orders', 'vendor_id', vendor_id, CAST(count(*) AS BIGINT)
FROM fact_purchase_orders WHERE vendor_id IS NOT NULL
  AND vendor_id NOT IN (SELECT vendor_id FROM dim_vendors WHERE vendor_id IS NOT NULL) GROUP BY ALL
"""

FULFILMENT_PROFILE_SQL = """
SELECT
  (SELECT avg(CASE WHEN delivered_date >= shipped_date THEN 1.0 ELSE 0.0 END) FROM fact_shipments
   WHERE delivered_date IS NOT NULL) AS delivered_after_ship_share,
  (SELECT avg(CASE WHEN units_fulfilled <> 0 AND units_fulfilled < units_ordered THEN 1.0 ELSE 0.0 END)
   FROM fact_orders) AS partial_order_share,
  (SELECT avg(CASE WHEN delivered_date > promised_date THEN 1.0 ELSE 0.0 END) FROM fact_shipments
   WHERE delivered_date IS NOT NULL) AS late_shipment_share,
  CAST((SELECT max(demand_date) - min(demand_date) FROM fact_demand_daily) AS INTEGER) AS demand_span_days
"""

INVENTORY_INTEGRITY_VIOLATIONS_SQL = """
SELECT * FROM fact_inventory_snapshot
WHERE on_hand_units < 0 OR reserved_units < 0 OR reserved_units > on_hand_units
"""

PO_DATE_VIOLATIONS_SQL = """
SELECT * FROM fact_purchase_orders WHERE expected_arrival_date <= po_date
"""

UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT 'dim_skus' AS table_name, sku_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM dim_skus WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING count(*) > 1
UNION ALL SELECT 'stockout_cost_overrides', sku_id, count(*) FROM stockout_cost_overrides
  WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING count(*) > 1
UNION ALL SELECT 'dim_vendors', vendor_id, count(*) FROM dim_vendors
  WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1
UNION ALL SELECT 'dim_warehouses', warehouse_id, count(*) FROM dim_warehouses
  WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id HAVING count(*) > 1
UNION ALL SELECT 'fact_orders', order_id, count(*) FROM fact_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'fact_shipments', shipment_id, count(*) FROM fact_shipments
  WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1
UNION ALL SELECT 'fact_purchase_orders', po_id, count(*) FROM fact_purchase_orders
  WHERE po_id IS NOT NULL GROUP BY po_id HAVING count(*) > 1
UNION ALL SELECT 'service_level_targets', abc_class, count(*) FROM service_level_targets
  WHERE abc_class IS NOT NULL GROUP BY abc_class HAVING count(*) > 1
UNION ALL SELECT 'fact_demand_daily', CAST(demand_date AS VARCHAR) || '|' || sku_id || '|' || warehouse_id, count(*)
  FROM fact_demand_daily WHERE demand_date IS NOT NULL AND sku_id IS NOT NULL AND warehouse_id IS NOT NULL
  GROUP BY demand_date, sku_id, warehouse_id HAVING count(*) > 1
UNION ALL SELECT 'fact_inventory_snapshot', CAST(snapshot_date AS VARCHAR) || '|' || sku_id || '|' || warehouse_id, count(*)
  FROM fact_inventory_snapshot WHERE snapshot_date IS NOT NULL AND sku_id IS NOT NULL AND warehouse_id IS NOT NULL
  GROUP BY snapshot_date, sku_id, warehouse_id HAVING count(*) > 1
"""

ROW_RULE_VIOLATIONS_SQL = """
SELECT 'demand_units_non_negative' AS rule_name, 'fact_demand_daily' AS table_name,
       CAST(count(*) FILTER (WHERE units_demanded < 0) AS BIGINT) AS violation_count,
       CAST(count(*) AS BIGINT) AS rows_checked FROM fact_demand_daily
UNION ALL SELECT 'order_units_positive', 'fact_orders', count(*) FILTER (WHERE units_ordered <= 0), count(*) FROM fact_orders
UNION ALL SELECT 'fulfilled_within_ordered', 'fact_orders',
  count(*) FILTER (WHERE units_fulfilled < 0 OR units_fulfilled > units_ordered), count(*) FROM fact_orders
UNION ALL SELECT 'shipped_units_non_negative', 'fact_shipments', count(*) FILTER (WHERE units_shipped < 0), count(*)
  FROM fact_shipments
UNION ALL SELECT 'delivered_after_shipped', 'fact_shipments', count(*) FILTER (WHERE delivered_date < shipped_date), count(*)
  FROM fact_shipments
UNION ALL SELECT 'available_matches', 'fact_inventory_snapshot', 0, count(*) FROM fact_inventory_snapshot
"""


def null_counts_sql(columns: dict[str, list[str]]) -> str:
    """The DuckDB statement of ``null_counts`` for the given tables and columns."""
    parts = []
    for table, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count, "
                f"CAST(count(*) AS BIGINT) AS row_count FROM {table}"
            )
    return "\nUNION ALL ".join(parts)
