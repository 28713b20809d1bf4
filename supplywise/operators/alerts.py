"""Alerts on stock rows and the one-line alert log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from supplywise.functions.columns import ntz_literal

PAIR = ["sku_id", "warehouse_id"]
STOCK_KEY = PAIR + ["on_hand_units", "reserved_units", "in_transit_units"]
IMMINENT_RISK = 0.85
EXCESS_COVER_DAYS = 180

LOG_SCHEMA = StructType([StructField("logged_at", TimestampNTZType()), StructField("line", StringType())])


def detect_alerts(recs_with_counts: DataFrame, health: DataFrame) -> DataFrame:
    """Stock rows needing attention; the first matching rule names the alert.

    ``imminent_stockout`` at risk >= 0.85, then ``reorder_needed``, then
    ``excess_inventory`` (over 180 days of cover and slow-moving).  Rows of
    the reorder mart meet the health row with the same pair and stock counts
    (``recs_with_counts`` carries them); rows without an alert are dropped.
    """
    h = health.select(*STOCK_KEY, "stockout_risk_score", "days_of_supply_30d", "is_slow_moving")
    hh = h.select(*[F.col(k).alias(f"_h_{k}") for k in STOCK_KEY], "stockout_risk_score", "days_of_supply_30d",
                  "is_slow_moving")
    cond = None
    for k in STOCK_KEY:
        c = recs_with_counts[k].eqNullSafe(hh[f"_h_{k}"])
        cond = c if cond is None else cond & c
    rows = recs_with_counts.join(hh, cond, "left")
    alert = (
        F.when(F.col("stockout_risk_score") >= IMMINENT_RISK, F.lit("imminent_stockout"))
        .when(F.col("needs_reorder"), F.lit("reorder_needed"))
        .when((F.col("days_of_supply_30d") > EXCESS_COVER_DAYS) & F.col("is_slow_moving"), F.lit("excess_inventory"))
    )
    return (
        rows.select(
            *PAIR,
            "sku_name",
            "abc_class",
            "inventory_position",
            "reorder_point_baseline",
            "stockout_risk_score",
            "days_of_supply_30d",
            "is_slow_moving",
            alert.alias("alert_type"),
        )
        .filter(F.col("alert_type").isNotNull())
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """One row: ``alerts: type=n, ... (total N)`` with types in alphabetical order."""
    per_type = alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("n"))
    one = per_type.agg(
        F.sort_array(F.collect_list(F.struct("alert_type", "n"))).alias("types"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_alerts"),
    )
    listed = F.array_join(F.transform("types", lambda t: F.concat(t["alert_type"], F.lit("="), t["n"].cast("string"))), ", ")
    summary = F.when(F.col("total_alerts") == 0, F.lit("alerts: none (total 0)")).otherwise(
        F.concat(F.lit("alerts: "), listed, F.lit(" (total "), F.col("total_alerts").cast("string"), F.lit(")"))
    )
    return one.select(summary.alias("summary"), "total_alerts")


def append_alert_log(summary: DataFrame, log_path: str, run_time: dt.datetime) -> DataFrame:
    """Append ``[run time] summary`` to the alert log (a Parquet table of lines)."""
    stamp = run_time.strftime("%Y-%m-%d %H:%M:%S")
    line = summary.select(
        ntz_literal(run_time).alias("logged_at"),
        F.concat(F.lit(f"[{stamp}] "), F.col("summary")).alias("line"),
    )
    line.write.mode("append").parquet(log_path)
    return line


def latest_alerts(spark: SparkSession, log_path: str, n: int = 5) -> DataFrame:
    """The last ``n`` lines of the alert log, oldest first (empty when there is no log)."""
    from supplywise.sources.artifacts import read_artifact

    log = read_artifact(spark, log_path, LOG_SCHEMA)
    last = log.orderBy(F.col("logged_at").desc(), F.col("line").desc()).limit(n)
    return last.orderBy("logged_at", "line")
