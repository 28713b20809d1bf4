"""The two policy tables: class service levels and SKU stockout penalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.sources.erp import read_table
from supplywise.sources.schemas import RAW_SCHEMAS

ALLOWED_CLASSES = ("A", "B", "C")


class PolicyError(ValueError):
    """A policy table breaks its key or range rules."""


def read_policy_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a policy table kept as CSV with a header, using its declared types."""
    return spark.read.schema(RAW_SCHEMAS[name]).option("header", True).csv(path)


def policy_problems(service_levels: DataFrame, overrides: DataFrame) -> list[str]:
    """Every broken rule of the two tables, as text (empty when both are valid)."""
    lv, pen = F.col("target_service_level"), F.col("stockout_penalty_per_unit")
    s = service_levels.agg(
        F.count_if(F.col("abc_class").isNull()).alias("null_key"),
        (F.count(F.lit(1)) - F.count_distinct("abc_class") - F.count_if(F.col("abc_class").isNull())).alias("dup_key"),
        F.count_if(F.col("abc_class").isNotNull() & ~F.col("abc_class").isin(*ALLOWED_CLASSES)).alias("bad_class"),
        F.count_if(lv.isNull() | (lv <= 0) | (lv >= 1)).alias("bad_level"),
        F.count_if(pen.isNull() | (pen <= 0)).alias("bad_penalty"),
    ).first()
    o = overrides.agg(
        F.count_if(F.col("sku_id").isNull()).alias("null_key"),
        (F.count(F.lit(1)) - F.count_distinct("sku_id") - F.count_if(F.col("sku_id").isNull())).alias("dup_key"),
        F.count_if(pen.isNull() | (pen <= 0)).alias("bad_penalty"),
    ).first()
    problems = [f"service_level_targets: {k} x{v}" for k, v in s.asDict().items() if v]
    problems += [f"stockout_cost_overrides: {k} x{v}" for k, v in o.asDict().items() if v]
    return problems


def load_policy_tables(
    spark: SparkSession, root: str, publish: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read both policy tables with declared types, validate them and publish them as views.

    Raises ``PolicyError`` on a NULL or repeated key, a class other than A, B
    or C, a level outside (0, 1) or a penalty that is NULL or not positive.
    An override for an unknown SKU is allowed; it simply never matches.
    """
    service_levels = read_table(spark, root, "service_level_targets")
    overrides = read_table(spark, root, "stockout_cost_overrides")
    problems = policy_problems(service_levels, overrides)
    if problems:
        raise PolicyError("; ".join(problems))
    if publish:
        service_levels.createOrReplaceTempView("service_level_targets")
        overrides.createOrReplaceTempView("stockout_cost_overrides")
    return service_levels, overrides
