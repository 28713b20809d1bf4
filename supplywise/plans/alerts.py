"""Alert jobs: raise alerts, summarise them and keep the alert log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supplywise.operators import alerts as ops
from supplywise.plans.marts import DEFAULT_AS_OF, Marts
from supplywise.sources.catalog import publish_table, table_location
from supplywise.sources.erp import ErpTables

ALERT_LOG = "alert_log"


def current_alerts(m: Marts) -> DataFrame:
    return ops.detect_alerts(m.reorder_rows, m.health)


def raise_alerts(
    spark: SparkSession,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_time: dt.datetime | None = None,
    log: bool = True,
) -> DataFrame:
    """Stock rows flagged imminent_stockout, reorder_needed or excess_inventory.

    The alerts are published once as table ``alerts``; the log line (unless
    ``log`` is false) and the returned rows both read that table.
    """
    alerts = publish_table(current_alerts(Marts(ErpTables(spark, root), as_of)), "alerts")
    if log:
        ops.append_alert_log(ops.alert_summary(alerts), table_location(spark, ALERT_LOG), run_time or dt.datetime.now())
    return alerts


def alert_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                  run_time: dt.datetime | None = None) -> DataFrame:
    """The one-line count of current alerts by type; the line is appended to the alert log."""
    alerts = raise_alerts(spark, root, as_of, run_time, log=False)
    summary = ops.alert_summary(alerts)
    ops.append_alert_log(summary, table_location(spark, ALERT_LOG), run_time or dt.datetime.now())
    return summary


def latest_alerts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The last ``n`` lines that runs have added to the alert log, oldest first; none if there is no log yet."""
    return ops.latest_alerts(spark, table_location(spark, ALERT_LOG), n)
