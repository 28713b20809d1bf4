"""Jobs that write: CSV samples, policy CSVs, the alert log, published marts and the daily run."""

import datetime as dt
import glob
import os
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from supplywise.operators import alerts as alert_ops
from supplywise.plans import alerts, daily, marts
from supplywise.session import output_root
from supplywise.sources.catalog import table_location
from supplywise.sources.export import export_csv_samples
from supplywise.sources.policy import read_policy_csv


def test_csv_samples_are_the_first_rows_by_key(spark, sf0001, scratch):
    out = os.path.join(scratch, "csv_samples")
    written = {r.table_name: r.rows_written for r in export_csv_samples(spark, sf0001, out).collect()}
    assert written["dim_warehouses"] == 24
    assert written["fact_demand_daily"] == 1000
    files = glob.glob(os.path.join(out, "fact_orders", "*.csv"))
    assert len(files) == 1
    sample = pd.read_csv(files[0])
    orders = pd.read_parquet(os.path.join(sf0001, "fact_orders.parquet")).sort_values("order_id")
    assert list(sample.order_id) == list(orders.order_id.head(len(sample)))


def test_policy_csv_reads_with_declared_types(spark, scratch):
    path = os.path.join(scratch, "service_level_targets.csv")
    with open(path, "w") as fh:
        fh.write("abc_class,target_service_level,stockout_penalty_per_unit\nA,0.98,12.50\nB,0.95,5.00\nC,0.90,2.00\n")
    df = read_policy_csv(spark, path, "service_level_targets")
    assert [f.dataType.simpleString() for f in df.schema] == ["string", "double", "double"]
    assert df.count() == 3


def test_alert_log_keeps_the_latest_lines_oldest_first(spark, scratch):
    log = os.path.join(scratch, "alert_log_test")
    summary = spark.createDataFrame([("alerts: none (total 0)", 0)], "summary string, total_alerts long")
    for day in range(1, 8):
        alert_ops.append_alert_log(summary, log, dt.datetime(2025, 1, day, 6, 0))
    lines = [r.line for r in alert_ops.latest_alerts(spark, log, 5).collect()]
    assert lines[0].startswith("[2025-01-03 06:00:00]") and lines[-1].startswith("[2025-01-07 06:00:00]")
    assert len(lines) == 5
    assert alert_ops.latest_alerts(spark, os.path.join(scratch, "no_log"), 5).count() == 0


def test_build_marts_publishes_every_mart(spark, sf0001):
    counts = {r.mart_name: r.row_count for r in marts.build_marts(spark, sf0001).collect()}
    assert set(counts) == set(marts.MART_NAMES)
    for name, n in counts.items():
        assert spark.table(name).count() == n
    assert counts["inventory_health"] == marts.inventory_health(spark, sf0001, publish=False).count()
    assert spark.catalog.tableExists("stg_orders")


def test_daily_run_writes_every_output(spark, sf0001):
    run_time = dt.datetime(2026, 1, 1, 5, 0)
    got = daily.daily_supply_chain_run(spark, sf0001, run_time=run_time, top_n=5)
    want = alerts.raise_alerts(spark, sf0001, log=False)
    key = ["sku_id", "warehouse_id", "inventory_position", "alert_type"]
    assert sorted(map(tuple, got.select(*key).collect()), key=repr) == sorted(
        map(tuple, want.select(*key).collect()), key=repr
    )
    forecast = spark.table("fact_demand_forecast")
    assert forecast.select("model_run_id").distinct().count() == 1 and forecast.count() > 0
    assert spark.table("reorder_points").count() > 0
    assert spark.table("vendor_scores").count() > 0
    log = spark.read.parquet(table_location(spark, "alert_log"))
    assert log.filter(F.col("line").startswith("[2026-01-01 05:00:00] alerts: ")).count() == 1
    runs = spark.read.parquet(table_location(spark, "forecast_runs"))
    assert runs.filter(F.col("top_n") == 5).count() >= 1


def test_publishing_keeps_earlier_results_and_replaces_views(spark):
    from supplywise.sources.catalog import publish_table, publish_view

    df = spark.range(5).withColumnRenamed("id", "x")
    publish_view(df, "published_probe")
    first = publish_table(df, "published_probe")
    second = publish_table(df.filter("x > 2").withColumn("y", df.x * 2), "published_probe", partition_by=["x"])
    assert first.count() == 5 and second.count() == 2
    assert spark.table("published_probe").count() == 2


def test_a_cluster_writes_to_its_warehouse_folder():
    settings = {"spark.sql.warehouse.dir": "file:/mnt/shared/warehouse/"}
    cluster = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="spark://host:7077"))
    assert output_root(cluster) == "/mnt/shared/warehouse"
    settings["supplywise.output.dir"] = "hdfs://store/marts"
    assert output_root(cluster) == "hdfs://store/marts"
