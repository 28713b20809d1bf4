"""History jobs: versions of vendor contracts and SKU prices, grown run by run, and as-of lookups into them."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.functions.columns import ntz_literal
from supplywise.operators import history as ops
from supplywise.sources.catalog import publish_table, table_location
from supplywise.sources.erp import ErpTables


class History(NamedTuple):
    """A named history table: its key, and the columns whose changes open a version or are only carried along."""

    name: str
    key: str
    tracked: list[str]
    carried: list[str]


VENDOR_CONTRACTS = History("vendor_contracts", "vendor_id", ops.VENDOR_TRACKED, ops.VENDOR_CARRIED)
SKU_PRICES = History("sku_prices", "sku_id", ops.SKU_TRACKED, ops.SKU_CARRIED)


class OlderRun(ValueError):
    """A run is older than the last one that the history holds."""


def runs_table(history: History) -> str:
    """The table that records what each applied run changed."""
    return f"{history.name}_runs"


def reset_history(spark: SparkSession, history: History) -> None:
    """Forget a history and its runs, so that the next run begins it anew; written versions stay in storage."""
    for name in (history.name, runs_table(history)):
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def apply_run(history: History, source: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Merge one run into the stored history and return the record of all runs.

    A run that the record holds changes nothing, whichever it is.  An unknown
    run older than the last one is refused, as the history can't be changed
    in its middle.  The history is published before the record: if the job is
    lost in between, repeating it leaves the history as it is and adds the
    record.
    """
    spark = source.sparkSession
    record = spark.table(runs_table(history)) if spark.catalog.tableExists(runs_table(history)) else None
    done = [r.run_at for r in record.select("run_at").collect()] if record is not None else []
    if run_at in done:
        return record
    if done and run_at < max(done):
        raise OlderRun(f"{history.name}: run {run_at} is older than {max(done)}")
    stored = spark.table(history.name) if spark.catalog.tableExists(history.name) else ops.empty_history(source, history.key, history.tracked, history.carried)
    written = publish_table(ops.apply_run(stored, source, history.key, history.tracked, history.carried, run_at), history.name)

    at = ntz_literal(run_at)
    keys = source.agg(F.count_distinct(history.key).alias("source_keys"))
    changes = written.agg(
        F.count_if(F.col("valid_from") == at).alias("began"), F.count_if(F.col("valid_to") == at).alias("changed"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"))
    row = keys.crossJoin(changes).select(
        F.lit(history.name).alias("history_name"), at.alias("run_at"), "source_keys", (F.col("began") - F.col("changed")).alias("opened"),
        "changed", "open_versions")
    return publish_table(row if record is None else record.unionByName(row), runs_table(history))


def grow_history(history: History, runs: DataFrame, run_col: str) -> DataFrame:
    """Apply all runs stacked in ``runs`` in the order of their times; returns the record of runs."""
    times = [r[0] for r in runs.select(F.col(run_col).cast("timestamp_ntz")).distinct().orderBy(run_col).collect()]
    return [apply_run(history, runs.filter(F.col(run_col) == ntz_literal(t)), t) for t in times][-1]


def rebuild_histories(spark: SparkSession, runs: list[tuple[History, DataFrame, str]]) -> DataFrame:
    """Grow each history from nothing, run by run; one row per history and run with what the run changed."""
    records = []
    for history, rows, run_col in runs:
        reset_history(spark, history)
        if not rows.isEmpty():
            records.append(grow_history(history, rows, run_col))
    if not records:
        return spark.createDataFrame([], "history_name string, run_at timestamp_ntz, source_keys long, opened long, changed long, open_versions long")
    return reduce(DataFrame.unionByName, records)


def write_new_history(history: DataFrame, name: str) -> DataFrame:
    """Write a history to a fresh folder (never over the one being read) and return it as written."""
    spark = history.sparkSession
    path = f"{table_location(spark, name)}/version={uuid.uuid4().hex[:12]}"
    history.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def snapshot_vendor_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 vendor contract history from every monthly extract, written as a new version."""
    history = ops.vendor_contract_history(ErpTables(spark, root).vendor_extracts)
    return write_new_history(history, "vendor_contract_history")


def po_contract_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase order with the vendor contract terms in force on its order date."""
    t = ErpTables(spark, root)
    return ops.po_contract_as_of(t.purchase_orders, ops.vendor_contract_history(t.vendor_extracts))


def lead_time_shift(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's change in lead time per quarter, split into new contract terms and slippage against them."""
    t = ErpTables(spark, root)
    return ops.lead_time_shift(t.purchase_orders, ops.vendor_contract_history(t.vendor_extracts))


def snapshot_sku_pricing(runs: DataFrame) -> DataFrame:
    """Type-2 history of SKU prices from runs of the SKU master stacked with their time ``run_ts``, written as a new version."""
    return write_new_history(ops.sku_pricing_history(runs), "sku_pricing_history")


def sku_price_as_of(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Stock counts valued at the SKU prices in force on their date, from runs of the SKU master."""
    return ops.sku_price_as_of(snapshots, ops.sku_pricing_history(runs))
