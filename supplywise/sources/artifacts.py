"""Model outputs saved as Parquet: the forecast, reorder points and vendor scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from supplywise.operators.staging import stage_demand_forecast
from supplywise.sources.schemas import RAW_SCHEMAS


def read_artifact(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a saved artifact; an absent one reads as an empty frame of ``schema``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_forecast_artifact(spark: SparkSession, path: str) -> DataFrame:
    """The saved forecast renamed for the marts, placeholder rows dropped; empty when absent."""
    return stage_demand_forecast(read_artifact(spark, path, RAW_SCHEMAS["fact_demand_forecast"]))


def write_artifact(df: DataFrame, name: str) -> DataFrame:
    """Replace the model output ``name`` (a catalog table, versioned like every
    published table) and return it as written."""
    from supplywise.sources.catalog import publish_table

    return publish_table(df, name)
