"""Approximate activity counts for very large demand tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketch behind the distinct counts.
DISTINCT_RSD = 0.01


def approx_active_skus_by_warehouse_month(demand: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct SKUs with positive demand per warehouse and month.

    ``approx_count_distinct`` merges fixed-size sketches map-side, so a hot
    warehouse costs one sketch per task, not its rows; repeated rows do not
    change a distinct count, so no de-duplication is needed.
    """
    return (
        demand.filter(F.col("units_demanded") > 0)
        .groupBy("warehouse_id", F.trunc("demand_date", "month").alias("month"))
        .agg(F.approx_count_distinct("sku_id", rsd).alias("active_skus"))
    )
