"""Type-2 (slowly changing) histories and as-of lookups into them.

A history holds one row per version of a key: the tracked values, the
carried values of the row that opened the version, and ``valid_from`` /
``valid_to`` (NULL while open).  Rules: a new key opens a version; a
null-safe change in a tracked column closes the open version at the run time
and opens another from it; other changes do nothing; a key missing from a run
keeps its open version; re-applying a run changes nothing.

``history_from_runs`` builds the whole history from stacked runs in one pass
(a window per key, so keys are processed in parallel); ``apply_run`` merges a
single new run into an existing history.  Both give the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplywise.functions.columns import ntz_literal

VENDOR_TRACKED = ["contract_lead_time_days", "lead_time_variance_days", "payment_terms_days", "defect_rate"]
VENDOR_CARRIED = ["vendor_name", "country", "contract_start_date"]
SKU_TRACKED = ["unit_cost", "selling_price", "storage_cost_per_unit_per_day"]
SKU_CARRIED = ["sku_name", "category", "subcategory", "abc_class"]


class ConflictingRunRows(ValueError):
    """A run holds two different rows for one key."""


def _changed(tracked: list[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def check_run_keys(rows: DataFrame, key: str, run_col: str | None = None) -> None:
    """Fail when a run has two different rows for one key (exact copies are fine)."""
    group = [key] + ([run_col] if run_col else [])
    dup = rows.dropDuplicates().groupBy(*group).count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ConflictingRunRows(f"runs hold conflicting rows for {key}: " + ", ".join(str(r[key]) for r in dup))


def history_from_runs(
    runs: DataFrame, key: str, tracked: list[str], carried: list[str], run_col: str = "run_ts"
) -> DataFrame:
    """All versions from runs stacked in one frame (``run_col`` = run time), applied in time order."""
    cols = [key] + carried + tracked
    rows = runs.select(run_col, *cols).dropDuplicates()
    check_run_keys(rows, key, run_col)
    w = Window.partitionBy(key).orderBy(run_col)
    prev = rows.select(
        "*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in tracked], F.lag(run_col).over(w).alias("_p_run")
    )
    starts = prev.filter(F.col("_p_run").isNull() | _changed(tracked, "", "_p_"))
    return starts.select(
        *cols,
        F.col(run_col).cast("timestamp_ntz").alias("valid_from"),
        F.lead(run_col).over(w).cast("timestamp_ntz").alias("valid_to"),
    )


def empty_history(source: DataFrame, key: str, tracked: list[str], carried: list[str]) -> DataFrame:
    return source.select(key, *carried, *tracked).limit(0).select(
        "*", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")
    )


def apply_run(
    history: DataFrame, source: DataFrame, key: str, tracked: list[str], carried: list[str], run_ts: dt.datetime
) -> DataFrame:
    """The history after applying one run taken at ``run_ts``; write it to a new location.

    Closed versions pass through untouched; only open versions meet the run
    (a full outer join on the key).
    """
    cols = [key] + carried + tracked
    src = source.select(*cols).dropDuplicates()
    check_run_keys(src, key)
    ts = ntz_literal(run_ts)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    o = open_.select(*[F.col(c).alias(f"_o_{c}") for c in cols + ["valid_from"]])
    s = src.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    m = o.join(s, F.col(f"_o_{key}") == F.col(f"_s_{key}"), "full_outer")
    in_open, in_src = F.col(f"_o_{key}").isNotNull(), F.col(f"_s_{key}").isNotNull()
    changed = in_open & in_src & _changed(tracked, "_o_", "_s_")
    kept = m.filter(in_open).select(
        *[F.col(f"_o_{c}").alias(c) for c in cols],
        F.col("_o_valid_from").alias("valid_from"),
        F.when(changed, ts).cast("timestamp_ntz").alias("valid_to"),
    )
    opened = m.filter((~in_open) | changed).select(
        *[F.col(f"_s_{c}").alias(c) for c in cols], ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")
    )
    return closed.select(*cols, "valid_from", "valid_to").unionByName(kept).unionByName(opened)


def as_of(facts: DataFrame, history: DataFrame, key: str, date_col: str, value_cols: list[str]) -> DataFrame:
    """Attach the version in force on each fact's date: ``valid_from <= date < valid_to``.

    An equi-join on the key with a range condition; facts without a version
    keep NULL values.  ``version_valid_from`` identifies the version used.
    """
    h = history.select(
        F.col(key).alias("_h_key"), *value_cols, F.col("valid_from").alias("version_valid_from"),
        F.col("valid_to").alias("_h_to"),
    )
    at = F.col(date_col).cast("timestamp_ntz")
    cond = (
        (facts[key] == F.col("_h_key"))
        & (F.col("version_valid_from") <= at)
        & (F.col("_h_to").isNull() | (at < F.col("_h_to")))
    )
    return facts.join(h, cond, "left").drop("_h_key", "_h_to")


def po_contract_as_of(purchase_orders: DataFrame, vendor_history: DataFrame) -> DataFrame:
    """Each PO with the vendor contract in force on its order date."""
    terms = ["contract_lead_time_days", "lead_time_variance_days", "payment_terms_days", "defect_rate"]
    pos = purchase_orders.select("po_id", "vendor_id", "po_date", "expected_arrival_date")
    joined = as_of(pos, vendor_history, "vendor_id", "po_date", terms)
    return joined.select(
        "po_id",
        "vendor_id",
        "po_date",
        *terms,
        "version_valid_from",
        (F.datediff("expected_arrival_date", "po_date") - F.col("contract_lead_time_days")).cast("bigint").alias(
            "expected_vs_contract_days"
        ),
    )


def sku_price_as_of(snapshots: DataFrame, sku_history: DataFrame) -> DataFrame:
    """Distinct stock counts valued at the SKU prices in force on their snapshot date."""
    snaps = snapshots.dropDuplicates().select("snapshot_date", "sku_id", "warehouse_id", "on_hand_units")
    joined = as_of(snaps, sku_history, "sku_id", "snapshot_date", ["unit_cost", "selling_price"])
    return joined.select(
        "snapshot_date",
        "sku_id",
        "warehouse_id",
        "on_hand_units",
        "unit_cost",
        "selling_price",
        (F.col("selling_price") - F.col("unit_cost")).alias("unit_margin"),
        (F.col("on_hand_units") * F.col("unit_cost")).alias("stock_value"),
    )


def vendor_contract_history(extracts: DataFrame) -> DataFrame:
    """Vendor contract versions from the monthly vendor extracts."""
    h = history_from_runs(extracts, "vendor_id", VENDOR_TRACKED, VENDOR_CARRIED, run_col="extracted_at")
    return h.select(
        "vendor_id", "vendor_name", "country", *VENDOR_TRACKED, "contract_start_date", "valid_from", "valid_to"
    )


def sku_pricing_history(runs: DataFrame) -> DataFrame:
    """SKU price versions from stacked runs of the SKU master (``run_ts`` = run time)."""
    h = history_from_runs(runs, "sku_id", SKU_TRACKED, SKU_CARRIED)
    return h.select("sku_id", *SKU_CARRIED, *SKU_TRACKED, "valid_from", "valid_to")


def lead_time_shift(purchase_orders: DataFrame, vendor_history: DataFrame) -> DataFrame:
    """Mean lead time per vendor and quarter, and its change from the calendar quarter just before.

    An order's lead time is its contract's plus its slippage, so the change
    is the sum of the two parts' changes.  Orders without an arrival or
    without a contract lead time in force on their date are left out.
    """
    pos = purchase_orders.filter(F.col("actual_arrival_date").isNotNull()).select("vendor_id", "po_date", "actual_arrival_date")
    rows = as_of(pos, vendor_history, "vendor_id", "po_date", ["contract_lead_time_days"])
    rows = rows.filter(F.col("contract_lead_time_days").isNotNull())
    lead = F.datediff("actual_arrival_date", "po_date")
    quarterly = rows.groupBy("vendor_id", F.trunc("po_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("po_count"),
        F.avg(lead).alias("avg_lead_time_days"),
        F.avg("contract_lead_time_days").alias("avg_contract_days"),
        F.avg(lead - F.col("contract_lead_time_days")).alias("avg_slippage_days"),
    )
    w = Window.partitionBy("vendor_id").orderBy("quarter_start")
    follows = F.add_months(F.lag("quarter_start").over(w), 3) == F.col("quarter_start")

    def change(c: str) -> Column:
        return F.when(follows, F.col(c) - F.lag(c).over(w))

    return quarterly.select(
        "*", change("avg_lead_time_days").alias("lead_time_change"), change("avg_contract_days").alias("contract_change"),
        change("avg_slippage_days").alias("slippage_change"))


LEAD_TIME_SHIFT_SQL = """
WITH runs AS (SELECT DISTINCT extracted_at, vendor_id, contract_lead_time_days FROM vendor_contract_extracts),
p AS (SELECT vendor_id, po_date, date_diff('day', po_date, actual_arrival_date) AS lead_days,
             (SELECT arg_max(r.contract_lead_time_days, r.extracted_at) FROM runs r
              WHERE r.vendor_id = o.vendor_id AND r.extracted_at <= o.po_date) AS contract_days
      FROM fact_purchase_orders o WHERE actual_arrival_date IS NOT NULL),
q AS (SELECT vendor_id, CAST(date_trunc('quarter', po_date) AS DATE) AS quarter_start, count(*) AS po_count,
             avg(lead_days) AS l, avg(contract_days) AS c, avg(lead_days - contract_days) AS s
      FROM p WHERE contract_days IS NOT NULL GROUP BY ALL)
SELECT q.vendor_id, q.quarter_start, q.po_count, q.l AS avg_lead_time_days, q.c AS avg_contract_days, q.s AS avg_slippage_days,
       q.l - b.l AS lead_time_change, q.c - b.c AS contract_change, q.s - b.s AS slippage_change
FROM q LEFT JOIN q b ON b.vendor_id = q.vendor_id AND b.quarter_start = q.quarter_start - INTERVAL 3 MONTH
"""
