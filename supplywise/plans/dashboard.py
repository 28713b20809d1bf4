"""Dashboard jobs: the queries of the executive, inventory, forecast, replenishment,
vendor and warehouse pages, and the job that publishes them all.

Every query builds the marts it needs from the raw tables, unless it is given
``marts``: those of ``Marts.published`` read what the last run published.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.operators import dashboard as ops
from supplywise.plans.marts import DEFAULT_AS_OF, Marts, publish_marts, publish_staged_views
from supplywise.sources.catalog import publish_table
from supplywise.sources.erp import ErpTables


def _built(spark: SparkSession, root: str) -> Marts:
    return Marts(ErpTables(spark, root))


def executive_kpis(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Headline stock value, OTIF rate, risk and reorder counts and slow-moving value."""
    m = marts or _built(spark, root)
    return ops.executive_kpis(m.health, m.otif, m.recs)


def otif_trend(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """OTIF rate of the latest twelve ship months."""
    return ops.otif_trend((marts or _built(spark, root)).otif)


def inventory_by_abc(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Stock value and mean risk per ABC class."""
    return ops.inventory_by_abc((marts or _built(spark, root)).health)


def inventory_slice(spark: SparkSession, root: str, regions: list[str] | None = None, classes: list[str] | None = None, marts: Marts | None = None) -> DataFrame:
    """Inventory health rows for the chosen regions and classes."""
    return ops.inventory_slice((marts or _built(spark, root)).health, regions, classes)


def days_of_supply_histogram(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Days-of-supply histogram per class over the default slice."""
    return ops.days_of_supply_histogram(inventory_slice(spark, root, marts=marts))


def stockout_risk_matrix(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Mean stockout risk by region and class over the default slice."""
    return ops.stockout_risk_matrix(inventory_slice(spark, root, marts=marts))


def top_slow_movers(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """The 20 slow-moving rows with the most stock value."""
    return ops.top_slow_movers(inventory_slice(spark, root, marts=marts))


def accuracy_by_category(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Mean MAPE and WAPE per category of the saved forecast."""
    return ops.accuracy_by_category((marts or _built(spark, root)).accuracy)


def worst_forecasts(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """The ten series with the highest WAPE."""
    return ops.worst_forecasts((marts or _built(spark, root)).accuracy)


def forecast_series_index(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Saved forecast series, row counts and labels."""
    return ops.forecast_series_index((marts or _built(spark, root)).forecast)


def forecast_vs_actual(spark: SparkSession, root: str, series: tuple[str, str] | None = None, marts: Marts | None = None) -> DataFrame:
    """The last 120 actual days of a series, by default the first, stacked on its saved forecast."""
    m = marts or _built(spark, root)
    return ops.forecast_vs_actual(m.t.demand, m.forecast, series or ops.default_series(m.forecast))


def forecast_band(spark: SparkSession, root: str, series: tuple[str, str] | None = None, marts: Marts | None = None) -> DataFrame:
    """A series' saved forecast band per day."""
    m = marts or _built(spark, root)
    return ops.forecast_band(m.forecast, series or ops.default_series(m.forecast))


def replenishment_view(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Reorder mart rows with optimized and textbook points, cost and saving."""
    return (marts or _built(spark, root)).replenishment_view


def replenishment_totals(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Total saving, total expected cost and rows flagged for reorder."""
    return ops.replenishment_totals((marts or _built(spark, root)).replenishment_view)


def reorder_point_distribution(spark: SparkSession, root: str, classes: list[str] | None = None, mode: str = "both", marts: Marts | None = None) -> DataFrame:
    """Exact five-number summary of reorder points per class and method."""
    return ops.reorder_point_distribution((marts or _built(spark, root)).replenishment_view, classes, mode)


def approx_reorder_point_quartiles(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Approximate quartiles of reorder points per class and method."""
    return ops.approx_reorder_point_quartiles((marts or _built(spark, root)).replenishment_view)


def reorder_candidates(spark: SparkSession, root: str, classes: list[str] | None = None, marts: Marts | None = None) -> DataFrame:
    """The 50 flagged rows with the largest saving."""
    return ops.reorder_candidates((marts or _built(spark, root)).replenishment_view, classes)


def vendor_leaderboard(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Vendors best first with country, spend and defect cost."""
    m = marts or _built(spark, root)
    return ops.vendor_leaderboard(m.scores, m.scorecard)


def vendor_lead_time_comparison(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Contract against actual lead time per vendor."""
    m = marts or _built(spark, root)
    return ops.vendor_lead_time_comparison(m.scores, m.scorecard)


def vendor_country_summary(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Late rate, score and vendor count per country."""
    return ops.vendor_country_summary(vendor_leaderboard(spark, root, marts=marts))


def warehouse_totals(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Network shipping, on-time and backlog totals."""
    return ops.warehouse_totals((marts or _built(spark, root)).warehouse_perf)


def warehouse_rankings(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Warehouses ranked by on-time rate and by backlog."""
    return ops.warehouse_rankings((marts or _built(spark, root)).warehouse_perf)


def otif_by_region(spark: SparkSession, root: str, marts: Marts | None = None) -> DataFrame:
    """Monthly OTIF rate per region."""
    return ops.otif_by_region((marts or _built(spark, root)).otif)


# The datasets that the pages open with; replenishment_view first, as others are taken from it.
PAGE_DATASETS = (
    replenishment_view, executive_kpis, otif_trend, inventory_by_abc, inventory_slice, days_of_supply_histogram, stockout_risk_matrix,
    top_slow_movers, accuracy_by_category, worst_forecasts, forecast_series_index, replenishment_totals, reorder_point_distribution,
    reorder_candidates, vendor_leaderboard, vendor_lead_time_comparison, vendor_country_summary, warehouse_totals, warehouse_rankings,
    otif_by_region,
)


def refresh_dashboard(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, forecast: DataFrame | None = None) -> DataFrame:
    """Publish the marts once and every dashboard dataset from them as a named table, so that pages only read.

    ``forecast`` may be one that a forecasting run has just saved; by default
    the folder's own is used.  The two charts of a single series are
    published for all series.  Returns each dataset's name and row count.
    """
    t = ErpTables(spark, root)
    m = Marts(t, as_of, forecast)
    publish_staged_views(t)
    publish_marts(m)
    m.publish("optimized")
    m.publish("scores")
    written = {}
    for dataset in PAGE_DATASETS:
        written[dataset.__name__] = publish_table(dataset(spark, root, marts=m), dataset.__name__)
        if dataset is replenishment_view:
            m.replenishment_view = written[dataset.__name__]
    written["forecast_vs_actual"] = publish_table(ops.all_forecasts_vs_actuals(t.demand, m.forecast), "forecast_vs_actual")
    written["forecast_band"] = publish_table(ops.all_forecast_bands(m.forecast), "forecast_band")
    counts = [df.select(F.lit(name).alias("dataset_name"), F.count(F.lit(1)).alias("row_count")) for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)
