"""Vendor lead times, the capped-points scorecard and the weighted vendor score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplywise.functions.columns import scalar
from supplywise.functions.ranking import rank_within

# Weights of the four clipped components of the vendor score (lower is better).
SCORE_WEIGHTS = {"lead_time_overshoot": 0.30, "late_arrival": 0.30, "defect": 0.30, "variance": 0.10}
REQUIRED_SCORE_COLUMNS = (
    "vendor_id",
    "contract_lead_time_days",
    "actual_lead_time_avg",
    "actual_lead_time_std",
    "late_arrival_rate",
    "defect_rate",
)


def po_window(purchase_orders: DataFrame, end: dt.date | None = None, days: int = 365) -> DataFrame:
    """POs placed in the ``days`` days up to ``end`` (default: the last PO date)."""
    end = end if end is not None else scalar(purchase_orders, F.max("po_date"))
    d = F.col("po_date")
    return purchase_orders.filter((d > F.date_sub(F.lit(end), days)) & (d <= F.lit(end)))


def _lead_time_stats(window_pos: DataFrame) -> DataFrame:
    lead = F.datediff("actual_arrival_date", "po_date")
    offset = F.datediff("actual_arrival_date", "expected_arrival_date")
    late = F.when(F.col("actual_arrival_date") <= F.col("expected_arrival_date"), 0).otherwise(1)
    return window_pos.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("po_count_365d"),
        F.avg(lead).alias("actual_lead_time_avg"),
        F.stddev_samp(lead).alias("actual_lead_time_std"),
        F.avg(offset).alias("arrival_offset_avg"),
        F.stddev_samp(offset).alias("arrival_offset_std"),
        F.sum(late).alias("late_arrivals_count"),
        F.sum("units_ordered").alias("units_ordered_365d"),
        F.sum(F.col("units_ordered") * F.col("unit_cost_at_po")).alias("total_po_cost_365d"),
    )


def vendor_lead_times(
    purchase_orders: DataFrame, vendors: DataFrame, end: dt.date | None = None, with_spend: bool = False
) -> DataFrame:
    """Per vendor: lead-time and lateness statistics of POs of the last 365 days.

    A PO is late unless it arrived on or before its expected date, so one
    without an arrival date is late.  Vendors without POs in the window get
    zero counts and rate, and NULL means and deviations.  ``with_spend``
    adds the window's PO spend (units x unit cost) for the scorecard.
    """
    stats = _lead_time_stats(po_window(purchase_orders, end))
    v = vendors.select("vendor_id", "contract_lead_time_days", "lead_time_variance_days", "defect_rate")
    rows = v.join(stats, "vendor_id", "left")
    count = F.coalesce(F.col("po_count_365d"), F.lit(0)).cast("bigint")
    late = F.coalesce(F.col("late_arrivals_count"), F.lit(0)).cast("bigint")
    return rows.select(
        "vendor_id",
        "contract_lead_time_days",
        "lead_time_variance_days",
        "defect_rate",
        count.alias("po_count_365d"),
        "actual_lead_time_avg",
        "actual_lead_time_std",
        "arrival_offset_avg",
        "arrival_offset_std",
        late.alias("late_arrivals_count"),
        F.when(count > 0, late / count).otherwise(F.lit(0.0)).alias("late_arrival_rate"),
        F.coalesce(F.col("units_ordered_365d"), F.lit(0)).cast("bigint").alias("units_ordered_365d"),
        *([F.coalesce(F.col("total_po_cost_365d"), F.lit(0.0)).alias("total_po_cost_365d")] if with_spend else []),
    )


def capped_points_score(contract, avg, std, late_rate, defect_rate):
    """Scorecard points: overshoot, lateness, defects and variability, capped at 100.

    A missing mean, deviation or late rate scores 0.  With a zero contract
    lead time the overshoot scores 0 and the variability its cap of 10.
    """
    c = contract.cast("double")
    avg0, std0, late0 = (F.coalesce(x, F.lit(0.0)) for x in (avg, std, late_rate))
    overshoot = F.when(c == 0, F.lit(0.0)).otherwise(30.0 * F.greatest(F.lit(0.0), (avg0 - c) / c))
    variability = F.when(c == 0, F.lit(10.0)).otherwise(F.least(100.0 * std0 / c, F.lit(10.0)))
    defects = F.least(1000.0 * defect_rate, F.lit(30.0))
    return F.least(F.lit(100.0), overshoot + 30.0 * late0 + defects + variability)


def vendor_scorecard(vendors: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Vendor scorecard mart: 365-day spend, defect cost and capped-points score.

    Lead-time mean, deviation and late rate are NULL for a vendor without
    POs in its window.
    """
    lt = lead_times.select(
        "vendor_id",
        "po_count_365d",
        "actual_lead_time_avg",
        "actual_lead_time_std",
        "late_arrival_rate",
        "total_po_cost_365d",
    )
    rows = vendors.select("vendor_id", "vendor_name", "country", "contract_lead_time_days", "defect_rate").join(
        lt, "vendor_id", "left"
    )
    has_pos = F.col("po_count_365d") > 0
    late = F.when(has_pos, F.col("late_arrival_rate"))
    spend = F.coalesce(F.col("total_po_cost_365d"), F.lit(0.0))
    return rows.select(
        "vendor_id",
        "vendor_name",
        "country",
        "contract_lead_time_days",
        "actual_lead_time_avg",
        "actual_lead_time_std",
        late.alias("late_arrival_rate"),
        "defect_rate",
        spend.alias("total_po_cost_365d"),
        (spend * F.col("defect_rate")).alias("defect_cost_impact_usd"),
        capped_points_score(
            F.col("contract_lead_time_days"),
            F.col("actual_lead_time_avg"),
            F.col("actual_lead_time_std"),
            late,
            F.col("defect_rate"),
        ).alias("composite_score"),
    )


def _clip(c):
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(100.0))


def score_vendors(scorecard: DataFrame, weights: dict[str, float] | None = None, by: list[str] | None = None) -> DataFrame:
    """Weighted 0 to 100 vendor score from four clipped components, with a rank.

    Missing mean lead time becomes the contract value, missing deviation and
    late rate become 0, and those filled values are returned.  Ties share the
    lowest rank (1, 1, 3).  ``by`` ranks within groups, e.g. per month.
    """
    missing = [c for c in REQUIRED_SCORE_COLUMNS if c not in scorecard.columns]
    if missing:
        raise ValueError(f"vendor score input lacks columns: {', '.join(missing)}")
    w = dict(SCORE_WEIGHTS, **(weights or {}))
    c = F.col("contract_lead_time_days").cast("double")
    avg = F.coalesce(F.col("actual_lead_time_avg"), c)
    std = F.coalesce(F.col("actual_lead_time_std"), F.lit(0.0))
    late = F.coalesce(F.col("late_arrival_rate"), F.lit(0.0))
    keep = [x for x in (by or []) + ["vendor_name"] if x in scorecard.columns]
    filled = scorecard.select(
        *keep,
        "vendor_id",
        "contract_lead_time_days",
        avg.alias("actual_lead_time_avg"),
        std.alias("actual_lead_time_std"),
        late.alias("late_arrival_rate"),
        "defect_rate",
    )
    c = F.col("contract_lead_time_days").cast("double")
    components = filled.select(
        "*",
        _clip(F.when(c == 0, F.lit(0.0)).otherwise(100.0 * F.greatest(F.lit(0.0), (F.col("actual_lead_time_avg") - c) / c))).alias(
            "score_lead_time_overshoot"
        ),
        _clip(100.0 * F.col("late_arrival_rate")).alias("score_late_arrival"),
        _clip(1000.0 * F.col("defect_rate")).alias("score_defect"),
        _clip(F.when(c == 0, F.lit(0.0)).otherwise(100.0 * F.col("actual_lead_time_std") / c)).alias("score_variance"),
    )
    composite = _clip(
        w["lead_time_overshoot"] * F.col("score_lead_time_overshoot")
        + w["late_arrival"] * F.col("score_late_arrival")
        + w["defect"] * F.col("score_defect")
        + w["variance"] * F.col("score_variance")
    )
    scored = components.withColumn("composite_score", composite)
    ranked = rank_within(scored, by or [], "composite_score", "rank").withColumn("rank", F.col("rank").cast("int"))
    cols = (by or []) + [
        "vendor_id",
        "vendor_name",
        "contract_lead_time_days",
        "actual_lead_time_avg",
        "actual_lead_time_std",
        "late_arrival_rate",
        "defect_rate",
        "score_lead_time_overshoot",
        "score_late_arrival",
        "score_defect",
        "score_variance",
        "composite_score",
        "rank",
    ]
    return ranked.select(*[x for x in cols if x in ranked.columns])


VENDOR_LEAD_TIMES_SQL = """
WITH a AS (SELECT max(po_date) AS a FROM fact_purchase_orders),
p AS (SELECT p.* FROM fact_purchase_orders p, a WHERE p.po_date > a.a - 365),
g AS (
  SELECT vendor_id, count(*) AS n,
         avg(actual_arrival_date - po_date) AS lt_avg, stddev_samp(actual_arrival_date - po_date) AS lt_std,
         avg(actual_arrival_date - expected_arrival_date) AS off_avg,
         stddev_samp(actual_arrival_date - expected_arrival_date) AS off_std,
         count(*) FILTER (WHERE NOT COALESCE(actual_arrival_date <= expected_arrival_date, false)) AS late,
         sum(units_ordered) AS units
  FROM p GROUP BY vendor_id)
SELECT v.vendor_id, v.contract_lead_time_days, v.lead_time_variance_days, v.defect_rate,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS po_count_365d,
       CAST(g.lt_avg AS DOUBLE) AS actual_lead_time_avg, g.lt_std AS actual_lead_time_std,
       CAST(g.off_avg AS DOUBLE) AS arrival_offset_avg, g.off_std AS arrival_offset_std,
       CAST(COALESCE(g.late, 0) AS BIGINT) AS late_arrivals_count,
       CASE WHEN g.n > 0 THEN g.late / g.n ELSE 0.0 END AS late_arrival_rate,
       CAST(COALESCE(g.units, 0) AS BIGINT) AS units_ordered_365d
FROM dim_vendors v LEFT JOIN g ON v.vendor_id = g.vendor_id
"""

VENDOR_SCORECARD_SQL = """
WITH a AS (SELECT max(po_date) AS a FROM fact_purchase_orders),
p AS (SELECT p.* FROM fact_purchase_orders p, a WHERE p.po_date > a.a - 365),
g AS (
  SELECT vendor_id, count(*) AS n,
         avg(actual_arrival_date - po_date) AS lt_avg, stddev_samp(actual_arrival_date - po_date) AS lt_std,
         count(*) FILTER (WHERE NOT COALESCE(actual_arrival_date <= expected_arrival_date, false)) / count(*) AS late,
         sum(units_ordered * unit_cost_at_po) AS spend
  FROM p GROUP BY vendor_id),
r AS (
  SELECT v.vendor_id, v.vendor_name, v.country, v.contract_lead_time_days, CAST(g.lt_avg AS DOUBLE) AS avg_lt,
         g.lt_std AS std_lt, CAST(g.late AS DOUBLE) AS late, v.defect_rate, COALESCE(g.spend, 0.0) AS spend,
         CAST(v.contract_lead_time_days AS DOUBLE) AS c
  FROM dim_vendors v LEFT JOIN g ON v.vendor_id = g.vendor_id)
SELECT vendor_id, vendor_name, country, contract_lead_time_days, avg_lt AS actual_lead_time_avg,
       std_lt AS actual_lead_time_std, late AS late_arrival_rate, defect_rate, spend AS total_po_cost_365d,
       spend * defect_rate AS defect_cost_impact_usd,
       least(100.0,
         CASE WHEN c = 0 THEN 0.0 ELSE 30.0 * greatest(0.0, (COALESCE(avg_lt, 0.0) - c) / c) END
         + 30.0 * COALESCE(late, 0.0)
         + least(1000.0 * defect_rate, 30.0)
         + CASE WHEN c = 0 THEN 10.0 ELSE least(100.0 * COALESCE(std_lt, 0.0) / c, 10.0) END) AS composite_score
FROM r
"""


def vendor_score_history(purchase_orders: DataFrame, vendors: DataFrame, month_ends: list[dt.date]) -> DataFrame:
    """Scores as of each month end M, from the POs dated in (M - 365 days, M].

    The month ends are a short parameter list: each PO is expanded to the
    month ends whose window holds it (at most 13 for 365-day windows), so
    every month is aggregated in one pass and ranked per month in parallel.
    """
    ends = F.array(*[F.lit(m) for m in month_ends])
    covering = F.filter(ends, lambda m: (F.col("po_date") > F.date_sub(m, 365)) & (F.col("po_date") <= m))
    pos = purchase_orders.withColumn("score_month", F.explode(covering))
    lead = F.datediff("actual_arrival_date", "po_date")
    late = F.when(F.col("actual_arrival_date") <= F.col("expected_arrival_date"), 0).otherwise(1)
    stats = pos.groupBy("vendor_id", "score_month").agg(
        F.count(F.lit(1)).alias("po_count_365d"),
        F.avg(lead).alias("actual_lead_time_avg"),
        F.stddev_samp(lead).alias("actual_lead_time_std"),
        F.sum(late).alias("_late"),
    )
    grid = vendors.select(
        "vendor_id", "vendor_name", "contract_lead_time_days", "defect_rate", F.explode(ends).alias("score_month")
    )
    rows = grid.join(stats, ["vendor_id", "score_month"], "left")
    count = F.coalesce(F.col("po_count_365d"), F.lit(0)).cast("bigint")
    card = rows.select(
        "score_month",
        "vendor_id",
        "vendor_name",
        "contract_lead_time_days",
        "actual_lead_time_avg",
        "actual_lead_time_std",
        F.when(count > 0, F.col("_late") / count).alias("late_arrival_rate"),
        "defect_rate",
        count.alias("po_count_365d"),
    )
    scored = score_vendors(card, by=["score_month"])
    counts = card.select("vendor_id", "score_month", "po_count_365d")
    return scored.join(counts, ["vendor_id", "score_month"]).select(
        "vendor_id", "score_month", "po_count_365d", "composite_score", "rank"
    )


def vendor_score_p90_trend(history: DataFrame) -> DataFrame:
    """Exact 90th percentile of the month's scores (linear interpolation) and its monthly change."""
    from pyspark.sql import Window

    from supplywise.functions.ranking import exact_quantiles

    q = exact_quantiles(history, ["score_month"], "composite_score", {"p90_score": 0.9})
    w = Window.orderBy("score_month")
    return q.select(
        "score_month",
        F.col("value_count").alias("vendor_count"),
        "p90_score",
        (F.col("p90_score") - F.lag("p90_score").over(w)).alias("change"),
    )


def vendor_delay_impact(purchase_orders: DataFrame, orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor, late purchase orders and the customer orders left short while one of them was overdue.

    A late order is overdue from its expected date to the day before it
    arrives.  Overdue days are laid out once per vendor, SKU, warehouse and
    day, so a short order meets a vendor at most once, however many of its
    deliveries were late, and a busy pair is spread over its days.
    """
    late = purchase_orders.filter(F.col("actual_arrival_date") > F.col("expected_arrival_date"))
    delays = late.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("late_po_count"),
        F.sum(F.datediff("actual_arrival_date", "expected_arrival_date")).alias("overdue_days"),
    )
    overdue = F.sequence("expected_arrival_date", F.date_sub("actual_arrival_date", 1))
    days = late.select("vendor_id", "sku_id", "warehouse_id", F.explode(overdue).alias("day")).distinct()
    short = orders.filter(F.col("units_fulfilled") < F.col("units_ordered")).select(
        "sku_id", "warehouse_id", F.to_date("order_date").alias("day"), (F.col("units_ordered") - F.col("units_fulfilled")).alias("short_units"))
    hits = short.join(days, ["sku_id", "warehouse_id", "day"]).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("hit_order_count"), F.sum("short_units").alias("hit_units"))
    rows = vendors.select("vendor_id", "vendor_name").join(delays, "vendor_id", "left").join(hits, "vendor_id", "left")
    counts = ("late_po_count", "overdue_days", "hit_order_count", "hit_units")
    return rows.select("vendor_id", "vendor_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


VENDOR_DELAY_IMPACT_SQL = """
WITH late AS (SELECT * FROM fact_purchase_orders WHERE actual_arrival_date > expected_arrival_date),
hit AS (SELECT DISTINCT l.vendor_id, o.order_id, o.units_ordered - o.units_fulfilled AS units
        FROM fact_orders o JOIN late l ON l.sku_id = o.sku_id AND l.warehouse_id = o.warehouse_id
         AND CAST(o.order_date AS DATE) >= l.expected_arrival_date AND CAST(o.order_date AS DATE) < l.actual_arrival_date
        WHERE o.units_fulfilled < o.units_ordered)
SELECT v.vendor_id, v.vendor_name,
       (SELECT count(*) FROM late l WHERE l.vendor_id = v.vendor_id) AS late_po_count,
       (SELECT CAST(COALESCE(sum(actual_arrival_date - expected_arrival_date), 0) AS BIGINT) FROM late l WHERE l.vendor_id = v.vendor_id) AS overdue_days,
       (SELECT count(*) FROM hit h WHERE h.vendor_id = v.vendor_id) AS hit_order_count,
       (SELECT CAST(COALESCE(sum(units), 0) AS BIGINT) FROM hit h WHERE h.vendor_id = v.vendor_id) AS hit_units
FROM dim_vendors v
"""
