"""CSV samples of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.sources.erp import read_table
from supplywise.sources.schemas import ERP_TABLES, TABLE_KEYS


def export_csv_samples(spark: SparkSession, root: str, out_dir: str, rows: int = 1000,
                       tables: tuple[str, ...] = ERP_TABLES) -> DataFrame:
    """Write the first ``rows`` rows of each table, in key order, to one CSV file with a header.

    ``orderBy(...).limit(n)`` is a distributed top-k (each task keeps its own
    first n), so no table is sorted as a whole.  Returns rows written per table.
    """
    written = []
    for name in tables:
        sample = read_table(spark, root, name).orderBy(*TABLE_KEYS[name]).limit(rows)
        path = f"{out_dir.rstrip('/')}/{name}"
        sample.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        written.append(spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows_written"))
                       .select(F.lit(name).alias("table_name"), "rows_written"))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out
