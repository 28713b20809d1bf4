"""Streaming jobs.

Both read a folder of Parquet files as a stream (files in arrival order, any
batch sizes), keep their progress in a checkpoint under the shared checkpoint
folder and write their result with ``foreachBatch`` so that a replayed batch
overwrites, never doubles, what it wrote.  What batches write stays beside the
checkpoint, so a restarted query that finds nothing new still returns the
result.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.operators import demand as demand_ops
from supplywise.operators import fulfilment
from supplywise.session import checkpoint_root
from supplywise.sources.catalog import latest_version, publish_table
from supplywise.sources.erp import ErpTables, table_path
from supplywise.sources.schemas import RAW_SCHEMAS


def _stream_dir(spark: SparkSession, name: str, source: str) -> str:
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/supplywise-streams/{name}-{tag}"


# Files taken by one batch: enough to keep a cluster busy, bounded for recovery.
MAX_FILES_PER_TRIGGER = 1_000


def _is_folder(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(found) and system.getFileStatus(found).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
                      file_glob: str | None = None) -> DataFrame:
    """A stream over ``folder``: the table's own file or folder of part files (``{table}.parquet``),
    or every file matching ``file_glob`` (e.g. a folder of daily drops)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob is None and _is_folder(spark, table_path(folder, table)):
        return reader.parquet(table_path(folder, table))
    return reader.option("pathGlobFilter", file_glob or f"{table}.parquet").parquet(folder)


def otif_monthly_stream(shipments: DataFrame, tables: ErpTables) -> DataFrame:
    """Running OTIF counts and unit sums per (warehouse, category, month) over streamed shipments.

    Orders, SKUs and warehouses are static lookups (stream-static joins); the
    state holds one row per group, so it stays small however long it runs.
    """
    classified = fulfilment.shipment_otif_class(shipments, tables.orders)
    w = tables.warehouses.select("warehouse_id", "warehouse_name", "region")
    k = tables.skus.select("sku_id", "category")
    rows = classified.join(w, "warehouse_id", "left").join(k, "sku_id", "left")
    return rows.groupBy("warehouse_id", "warehouse_name", "region", "category", "ship_month").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        *[
            F.count_if(F.col("otif_status") == name).alias("otif_count" if name == "on_time_in_full" else f"{name}_count")
            for name in fulfilment.OTIF_CLASSES
        ],
        F.sum("units_shipped").alias("_shipped"),
        F.sum("units_ordered").alias("_ordered"),
    )


def _finish_otif(counts: DataFrame) -> DataFrame:
    return counts.select(
        "warehouse_id", "warehouse_name", "region", "category", "ship_month", "shipment_count", "otif_count",
        "late_only_count", "short_only_count", "late_and_short_count",
        (F.col("otif_count") / F.col("shipment_count")).alias("otif_rate"),
        F.when(F.col("_ordered") > 0, F.col("_shipped") / F.col("_ordered")).alias("fill_rate"),
    )


def streaming_otif_monthly(spark: SparkSession, root: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
                           shipments_folder: str | None = None, file_glob: str | None = None) -> DataFrame:
    """Keep the OTIF mart current while shipments stream in; publishes it as ``otif_monthly`` once caught up.

    Complete output mode hands every micro-batch the whole (small) aggregate,
    which overwrites the mart: a replay after a failure rewrites the same rows.
    """
    tables = ErpTables(spark, root)
    folder = shipments_folder or root
    stream = read_table_stream(spark, folder, "fact_shipments", max_files_per_trigger, file_glob)
    state = _stream_dir(spark, "otif_monthly", f"{folder}|{file_glob}")
    out = f"{state}/output"

    def write(batch: DataFrame, batch_id: int) -> None:
        _finish_otif(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        otif_monthly_stream(stream, tables)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return publish_table(latest_version(spark.read.parquet(out), "batch_id"), "otif_monthly")


def streaming_demand_history(spark: SparkSession, root: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
                             demand_folder: str | None = None, file_glob: str | None = None) -> DataFrame:
    """Keep the trailing demand summary current while daily demand rows stream in.

    Each micro-batch only files its own rows, under its own batch id
    (overwritten on replay, so nothing is counted twice): de-duplicated rows
    partitioned by month, distinct pairs and the last date.  Its cost follows
    its rows.  Once all waiting files are filed, the summary is computed from
    the last 365 days of the ledger (other months are pruned): copies across
    batches are removed there and late rows land on their own dates.
    """
    folder = demand_folder or root
    state = _stream_dir(spark, "demand_history", f"{folder}|{file_glob}")
    ledger, pairs_dir, marks = (f"{state}/{part}" for part in ("ledger", "pairs", "marks"))
    stream = read_table_stream(spark, folder, "fact_demand_daily", max_files_per_trigger, file_glob)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["demand_date", "sku_id", "warehouse_id"])
        rows.withColumn("demand_month", F.trunc("demand_date", "month")).write.mode("overwrite").partitionBy(
            "demand_month"
        ).parquet(f"{ledger}/batch_id={batch_id}")
        batch.select("sku_id", "warehouse_id").distinct().write.mode("overwrite").parquet(f"{pairs_dir}/batch_id={batch_id}")
        batch.agg(F.max("demand_date").alias("last_date")).write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")

    query = (
        stream.writeStream.option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    anchor = spark.read.parquet(marks).agg(F.max("last_date")).first()[0]
    if anchor is None:
        none = spark.createDataFrame([], RAW_SCHEMAS["fact_demand_daily"])
        return demand_ops.summarize_demand(none, none.select("sku_id", "warehouse_id"), dt.date(1970, 1, 1))
    since = F.date_sub(F.lit(anchor), max(demand_ops.WINDOWS))
    window = (
        spark.read.parquet(ledger)
        .filter(F.col("demand_month") >= F.trunc(since, "month"))
        .filter(F.col("demand_date") > since)
        .select(*[f.name for f in RAW_SCHEMAS["fact_demand_daily"]])
    )
    pairs = spark.read.parquet(pairs_dir).select("sku_id", "warehouse_id").distinct()
    return publish_table(demand_ops.summarize_demand(window, pairs, anchor), "streamed_demand_history")
