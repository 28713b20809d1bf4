"""Publishing outputs as named tables and reading them back.

Every publish writes a new version folder under the table's location and then
points the catalog table at it.  A reader holding an earlier result keeps
reading complete files, and nobody sees a half-replaced table.  Old versions
stay on storage; pruning them is left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.session import output_root


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}"


def new_version_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{table_location(spark, name, root)}/version={stamp}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, name: str, root: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table ``name`` with ``df``; returns the version just written.

    Reading the result back also cuts the lineage of everything built on it.
    """
    spark = df.sparkSession
    path = new_version_path(spark, name, root)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # A temporary view of the same name (a staged view) would shadow the table.
    spark.catalog.dropTempView(name)
    qualified = f"`{spark.catalog.currentDatabase()}`.`{name}`"
    name_in_catalog = qualified.replace("`", "")
    if spark.catalog.tableExists(name_in_catalog) and _same_columns(spark.table(name_in_catalog), df):
        # Readers always find the table: it only points at another folder.
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name_in_catalog)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(name_in_catalog, path=path, source="parquet")
    if partition_by:
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return spark.read.parquet(path)


def _same_columns(table: DataFrame, df: DataFrame) -> bool:
    return sorted(table.dtypes) == sorted(df.dtypes)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose an intermediate (a staged table) by name without writing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def latest_version(df: DataFrame, column: str) -> DataFrame:
    """Rows of the highest value of ``column`` (a version or batch partition column)."""
    top = df.agg(F.max(column)).first()[0]
    return df.filter(F.col(column) == F.lit(top)).drop(column)
