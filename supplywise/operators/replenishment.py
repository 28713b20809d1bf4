"""Replenishment: the reorder mart, safety stock, optimizer inputs, expected
costs, the grid-search reorder-point optimizer and the exact newsvendor point.

Everything is per row and stays in the JVM: the 25-point grid is an array
evaluated with higher-order functions, so the optimizer adds no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplywise.functions import metrics, normal
from supplywise.functions.columns import scalar
from supplywise.operators.accuracy import forecast_beside_actual
from supplywise.operators.staging import stage_demand_forecast
from supplywise.session import checkpoint_root

PAIR = ["sku_id", "warehouse_id"]
BASELINE_Z = 1.65
DEFAULT_LEAD_TIME_DAYS = 14
DEFAULT_SERVICE_LEVEL = 0.95
DEFAULT_STOCKOUT_PENALTY = 5.0
DEFAULT_CAPACITY = 100000
HOLDING_RATE_PER_DAY = 0.0008
TEXTBOOK_SERVICE_LEVEL = 0.99
GRID_POINTS = 25
SIGMA_FLOOR = 1e-9
INPUT_COLUMNS = (
    "avg_daily_demand",
    "std_daily_demand",
    "lead_time_days",
    "holding_cost_per_unit_per_day",
    "stockout_penalty_per_unit",
    "target_service_level",
    "capacity_units",
)


def forecast_units_30d(forecast: DataFrame) -> DataFrame:
    """Per pair, forecast units of the last 30 days of the saved forecast."""
    fc = stage_demand_forecast(forecast)
    last = scalar(fc, F.max("forecast_date"))
    if last is None:
        return fc.groupBy(*PAIR).agg(F.sum("forecast_units").alias("forecast_units_30d")).limit(0)
    return (
        fc.filter(F.col("forecast_date") > F.date_sub(F.lit(last), 30))
        .groupBy(*PAIR)
        .agg(F.sum("forecast_units").alias("forecast_units_30d"))
    )


def reorder_recommendations(
    position: DataFrame,
    history: DataFrame,
    skus: DataFrame,
    vendors: DataFrame,
    service_levels: DataFrame,
    forecast: DataFrame,
    z: float = BASELINE_Z,
    default_lead_time: int = DEFAULT_LEAD_TIME_DAYS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Reorder mart: baseline safety stock and reorder point per latest stock row.

    L is the primary vendor's contract lead time (``default_lead_time`` when
    unknown), safety stock ``z sqrt(L) sigma_90d`` and the reorder point
    ``d_30 L + safety``.  ``needs_reorder`` compares the inventory position
    and is never NULL.  ``carry`` keeps extra position columns (e.g. the
    stock counts) for downstream joins.
    """
    h = history.select(*PAIR, "avg_daily_demand_30d", "units_std_90d")
    k = skus.select("sku_id", "sku_name", "category", "abc_class", "unit_cost", "primary_vendor_id")
    v = vendors.select(
        F.col("vendor_id").alias("primary_vendor_id"), "contract_lead_time_days", "lead_time_variance_days"
    )
    t = service_levels.select("abc_class", "target_service_level")
    rows = (
        position.select(*PAIR, "inventory_position", *carry)
        .join(h, PAIR, "left")
        .join(k, "sku_id", "left")
        .join(v, "primary_vendor_id", "left")
        .join(t, "abc_class", "left")
        .join(forecast_units_30d(forecast), PAIR, "left")
    )
    d = F.coalesce(F.col("avg_daily_demand_30d"), F.lit(0.0))
    s = F.coalesce(F.col("units_std_90d"), F.lit(0.0))
    lead = F.coalesce(F.col("contract_lead_time_days"), F.lit(default_lead_time)).cast("double")
    staged = rows.select("*", d.alias("_d"), s.alias("_s"), lead.alias("_L"))
    safety = F.lit(z) * F.sqrt("_L") * F.col("_s")
    staged = staged.withColumn("safety_stock_baseline", safety)
    rop = F.col("_d") * F.col("_L") + F.col("safety_stock_baseline")
    staged = staged.withColumn("reorder_point_baseline", rop)
    return staged.select(
        *PAIR,
        "sku_name",
        "category",
        "abc_class",
        "unit_cost",
        "primary_vendor_id",
        "contract_lead_time_days",
        "lead_time_variance_days",
        "target_service_level",
        "inventory_position",
        F.col("_d").alias("avg_daily_demand_30d"),
        F.col("_s").alias("units_std_90d"),
        F.coalesce(F.col("forecast_units_30d"), F.lit(0.0)).alias("forecast_units_30d"),
        "safety_stock_baseline",
        "reorder_point_baseline",
        F.coalesce(F.col("inventory_position") < F.col("reorder_point_baseline"), F.lit(False)).alias(
            "needs_reorder"
        ),
        *carry,
    )


def _valid_level(c):
    return (c > 0) & (c < 1)


def safety_stock_textbook(recs: DataFrame, default_lead_time: int = DEFAULT_LEAD_TIME_DAYS) -> DataFrame:
    """Textbook safety stock ``z sqrt(L) sigma`` and reorder point ``d L + safety``.

    z is the normal quantile of the class service level (0.95 when unknown).
    Rows with negative d, sigma or L or a level outside (0, 1) get NULLs.
    """
    base = recs.select(
        *PAIR,
        "inventory_position",
        F.col("avg_daily_demand_30d").alias("_d"),
        F.col("units_std_90d").alias("_sigma"),
        F.coalesce(F.col("contract_lead_time_days"), F.lit(default_lead_time)).cast("double").alias("_L"),
        F.coalesce(F.col("target_service_level"), F.lit(DEFAULT_SERVICE_LEVEL)).alias("_level"),
    )
    valid = (F.col("_d") >= 0) & (F.col("_sigma") >= 0) & (F.col("_L") >= 0) & _valid_level(F.col("_level"))
    z = normal.with_ppf(base, "_level", "_z").withColumn("_z", F.when(valid, F.col("_z")))
    safety = F.col("_z") * F.sqrt("_L") * F.col("_sigma")
    return z.select(
        *PAIR,
        "inventory_position",
        F.col("_z").alias("z_score"),
        safety.alias("safety_stock"),
        (F.col("_d") * F.col("_L") + safety).alias("reorder_point"),
    )


def safety_stock_lead_time_variance(recs: DataFrame, default_lead_time: int = DEFAULT_LEAD_TIME_DAYS) -> DataFrame:
    """Safety stock that also covers lead-time variability: ``z sqrt(L sigma^2 + d^2 s^2)``.

    s is the primary vendor's lead-time standard deviation in days (0 when
    unknown); with s = 0 this equals the textbook result.
    """
    base = recs.select(
        *PAIR,
        "inventory_position",
        F.col("avg_daily_demand_30d").alias("_d"),
        F.col("units_std_90d").alias("_sigma"),
        F.coalesce(F.col("contract_lead_time_days"), F.lit(default_lead_time)).cast("double").alias("_L"),
        F.coalesce(F.col("lead_time_variance_days"), F.lit(0.0)).alias("_slt"),
        F.coalesce(F.col("target_service_level"), F.lit(DEFAULT_SERVICE_LEVEL)).alias("_level"),
    )
    valid = (F.col("_slt") >= 0) & _valid_level(F.col("_level"))
    z = normal.with_ppf(base, "_level", "_z").withColumn("_z", F.when(valid, F.col("_z")))
    d, sigma, lead, slt = F.col("_d"), F.col("_sigma"), F.col("_L"), F.col("_slt")
    safety = F.col("_z") * F.sqrt(lead * sigma * sigma + d * d * slt * slt)
    return z.select(
        *PAIR,
        "inventory_position",
        F.col("_z").alias("z_score"),
        safety.alias("safety_stock"),
        (d * lead + safety).alias("reorder_point"),
    )


def optimization_inputs(
    recs: DataFrame,
    warehouses: DataFrame,
    service_levels: DataFrame,
    overrides: DataFrame,
    default_lead_time: int = DEFAULT_LEAD_TIME_DAYS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Per stock row: d, sigma, L, holding cost, stockout penalty, service target, capacity.

    Holding cost is 0.0008 x the unit cost, taken as it is: a value derived
    from each stock count would differ in its last digits between two counts of
    one pair.  The penalty is the SKU override, else the class penalty, else 5.0.
    """
    t = service_levels.select("abc_class", F.col("stockout_penalty_per_unit").alias("_class_penalty"))
    o = overrides.select("sku_id", F.col("stockout_penalty_per_unit").alias("_sku_penalty"))
    w = warehouses.select("warehouse_id", "capacity_units")
    rows = recs.join(t, "abc_class", "left").join(o, "sku_id", "left").join(
        w, "warehouse_id", "left"
    )
    return rows.select(
        *PAIR,
        "inventory_position",
        F.col("avg_daily_demand_30d").alias("avg_daily_demand"),
        F.col("units_std_90d").alias("std_daily_demand"),
        F.coalesce(F.col("contract_lead_time_days"), F.lit(default_lead_time)).cast("double").alias("lead_time_days"),
        (F.lit(HOLDING_RATE_PER_DAY) * F.col("unit_cost")).alias("holding_cost_per_unit_per_day"),
        F.coalesce("_sku_penalty", "_class_penalty", F.lit(DEFAULT_STOCKOUT_PENALTY)).alias(
            "stockout_penalty_per_unit"
        ),
        F.coalesce(F.col("target_service_level"), F.lit(DEFAULT_SERVICE_LEVEL)).alias("target_service_level"),
        F.coalesce(F.col("capacity_units"), F.lit(DEFAULT_CAPACITY)).cast("bigint").alias("capacity_units"),
        *carry,
    )


def _lead_time_demand(df: DataFrame) -> DataFrame:
    """Add ``_mu`` = d L and ``_sl`` = max(sigma sqrt(L), 1e-9)."""
    return df.withColumn("_mu", F.col("avg_daily_demand") * F.col("lead_time_days")).withColumn(
        "_sl", F.greatest(F.col("std_daily_demand") * F.sqrt("lead_time_days"), F.lit(SIGMA_FLOOR))
    )


def _holding(r, mu, h, lead):
    return F.greatest(r - mu, F.lit(0.0)) * h * lead


def _stockout(z, sl, p):
    return F.greatest(sl * normal.expected_shortfall(z), F.lit(0.0)) * p


def _with_costs(df: DataFrame, r: str, prefix: str) -> DataFrame:
    """Add holding, stockout and total cost of reorder point column ``r``."""
    z = f"_{prefix}_z"
    staged = df.withColumn(z, (F.col(r) - F.col("_mu")) / F.col("_sl"))
    h, p, lead = F.col("holding_cost_per_unit_per_day"), F.col("stockout_penalty_per_unit"), F.col("lead_time_days")
    staged = staged.withColumn(f"{prefix}_holding", _holding(F.col(r), F.col("_mu"), h, lead)).withColumn(
        f"{prefix}_stockout", _stockout(F.col(z), F.col("_sl"), p)
    )
    return staged.withColumn(f"{prefix}_total", F.col(f"{prefix}_holding") + F.col(f"{prefix}_stockout")).drop(z)


def expected_costs_at_baseline(inputs: DataFrame) -> DataFrame:
    """Expected holding, stockout and total cost per lead-time window at the baseline reorder point.

    ``inputs`` are optimizer inputs that carry ``reorder_point_baseline``
    from the same stock row.
    """
    rows = inputs.withColumnRenamed("reorder_point_baseline", "reorder_point")
    costs = _with_costs(_lead_time_demand(rows), "reorder_point", "c")
    return costs.select(
        *PAIR,
        "inventory_position",
        "reorder_point",
        F.col("c_holding").alias("expected_holding_cost"),
        F.col("c_stockout").alias("expected_stockout_cost"),
        F.col("c_total").alias("expected_total_cost"),
    )


def _optimizable(inputs: DataFrame) -> DataFrame:
    """Rows the optimizer accepts, with mu, sigma_L and the service floor and ceiling."""
    d, sigma, lead = F.col("avg_daily_demand"), F.col("std_daily_demand"), F.col("lead_time_days")
    ok = (d > 0) & (sigma >= 0) & (lead >= 0) & _valid_level(F.col("target_service_level"))
    rows = _lead_time_demand(
        inputs.filter(ok).select(*PAIR, *[c for c in INPUT_COLUMNS if c not in PAIR]).dropDuplicates()
    )
    rows = normal.with_ppf(rows, "target_service_level", "_zt")
    rows = rows.withColumn("_low", F.col("_mu") + F.col("_zt") * F.col("_sl"))
    return rows.withColumn("_high", F.greatest(F.col("_low") + 1.0, F.col("capacity_units") / 2.0))


def optimize_reorder_points(inputs: DataFrame, grid_points: int = GRID_POINTS) -> DataFrame:
    """Cheapest of ``grid_points`` evenly spaced reorder points from the service floor up.

    The floor is ``mu + z(target) sigma_L``, the ceiling ``max(floor + 1,
    capacity / 2)``; ties go to the lowest point.  The saving compares the
    0.99 textbook reorder point ``mu + z(0.99) sigma sqrt(L)``.  Rows with
    d <= 0, negative sigma or L, or a target outside (0, 1) are skipped.
    """
    n = grid_points - 1
    rows = _optimizable(inputs).withColumn("_step", (F.col("_high") - F.col("_low")) / float(n))
    mu, sl = F.col("_mu"), F.col("_sl")
    h, p, lead = F.col("holding_cost_per_unit_per_day"), F.col("stockout_penalty_per_unit"), F.col("lead_time_days")
    points = F.transform(
        F.sequence(F.lit(0), F.lit(n)),
        lambda i: F.when(i == n, F.col("_high")).otherwise(i.cast("double") * F.col("_step") + F.col("_low")),
    )
    rows = rows.withColumn("_r", points)
    rows = rows.withColumn("_z", F.transform("_r", lambda r: (r - mu) / sl))
    rows = rows.withColumn("_hold", F.transform("_r", lambda r: _holding(r, mu, h, lead)))
    rows = rows.withColumn("_stock", F.transform("_z", lambda z: _stockout(z, sl, p)))
    rows = rows.withColumn("_cost", F.zip_with("_hold", "_stock", lambda a, b: a + b))
    best = F.aggregate(
        F.sequence(F.lit(1), F.lit(n)),
        F.lit(0),
        lambda acc, i: F.when(F.get(F.col("_cost"), i) < F.get(F.col("_cost"), acc), i).otherwise(acc),
    )
    rows = rows.withColumn("_best", best)
    z99 = normal.ppf_value(TEXTBOOK_SERVICE_LEVEL)
    rows = rows.withColumn(
        "_textbook", mu + F.lit(z99) * F.col("std_daily_demand") * F.sqrt("lead_time_days")
    )
    rows = _with_costs(rows, "_textbook", "tb")

    def pick(name: str):
        return F.get(F.col(name), F.col("_best"))

    return rows.select(
        *PAIR,
        pick("_r").alias("reorder_point_optimized"),
        F.col("_textbook").alias("reorder_point_textbook"),
        pick("_hold").alias("expected_holding_cost"),
        pick("_stock").alias("expected_stockout_cost"),
        pick("_cost").alias("expected_total_cost"),
        (F.col("tb_total") - pick("_cost")).alias("cost_savings_vs_textbook"),
    )


def newsvendor_reorder_point(inputs: DataFrame) -> DataFrame:
    """Exact minimiser of the expected cost: ``mu + sigma_L z(1 - h L / p)``, clamped to the grid's range.

    When ``h L >= p`` holding always costs more than a shortage and the
    floor is optimal.
    """
    rows = _optimizable(inputs)
    hl = F.col("holding_cost_per_unit_per_day") * F.col("lead_time_days")
    p = F.col("stockout_penalty_per_unit")
    rows = rows.withColumn("_crit", F.when(hl < p, 1.0 - hl / p))
    rows = normal.with_ppf(rows, "_crit", "_zc")
    interior = F.least(F.greatest(F.col("_mu") + F.col("_sl") * F.col("_zc"), F.col("_low")), F.col("_high"))
    rows = rows.withColumn("_rn", F.when(hl >= p, F.col("_low")).otherwise(interior))
    rows = _with_costs(rows, "_rn", "nv")
    return rows.select(*PAIR, F.col("_rn").alias("reorder_point"), F.col("nv_total").alias("expected_total_cost"))


def _reorder_sql() -> str:
    from supplywise.operators.demand import SKU_DEMAND_HISTORY_SQL
    from supplywise.operators.inventory import INVENTORY_POSITION_SQL

    return f"""
WITH pos AS ({INVENTORY_POSITION_SQL}), h AS ({SKU_DEMAND_HISTORY_SQL}),
f AS (SELECT * FROM fact_demand_forecast WHERE sku_id <> '__placeholder__'),
fa AS (SELECT max(forecast_date) AS a FROM f),
fs AS (SELECT sku_id, warehouse_id, sum(yhat) AS u FROM f, fa WHERE forecast_date > fa.a - 30 GROUP BY ALL),
r AS (
  SELECT pos.sku_id, pos.warehouse_id, k.sku_name, k.category, k.abc_class, k.unit_cost, k.primary_vendor_id,
         v.contract_lead_time_days, v.lead_time_variance_days, t.target_service_level, pos.inventory_position,
         pos.on_hand_units,
         COALESCE(h.avg_daily_demand_30d, 0) AS d, COALESCE(h.units_std_90d, 0) AS s,
         COALESCE(fs.u, 0) AS forecast_units_30d,
         CAST(COALESCE(v.contract_lead_time_days, 14) AS DOUBLE) AS l
  FROM pos
  LEFT JOIN h ON pos.sku_id = h.sku_id AND pos.warehouse_id = h.warehouse_id
  LEFT JOIN dim_skus k ON pos.sku_id = k.sku_id
  LEFT JOIN dim_vendors v ON k.primary_vendor_id = v.vendor_id
  LEFT JOIN service_level_targets t ON k.abc_class = t.abc_class
  LEFT JOIN fs ON pos.sku_id = fs.sku_id AND pos.warehouse_id = fs.warehouse_id)
"""


REORDER_RECOMMENDATIONS_SQL = _reorder_sql() + """
SELECT sku_id, warehouse_id, sku_name, category, abc_class, unit_cost, primary_vendor_id, contract_lead_time_days,
       lead_time_variance_days, target_service_level, inventory_position, d AS avg_daily_demand_30d,
       s AS units_std_90d, forecast_units_30d, 1.65 * sqrt(l) * s AS safety_stock_baseline,
       d * l + 1.65 * sqrt(l) * s AS reorder_point_baseline,
       COALESCE(inventory_position < d * l + 1.65 * sqrt(l) * s, false) AS needs_reorder
FROM r
"""

OPTIMIZATION_INPUTS_SQL = _reorder_sql() + """
SELECT r.sku_id, r.warehouse_id, r.inventory_position, r.d AS avg_daily_demand, r.s AS std_daily_demand,
       r.l AS lead_time_days,
       0.0008 * COALESCE(CASE WHEN r.on_hand_units <> 0 THEN (r.on_hand_units * r.unit_cost) / r.on_hand_units END,
                         r.unit_cost) AS holding_cost_per_unit_per_day,
       COALESCE(o.stockout_penalty_per_unit, t.stockout_penalty_per_unit, 5.0) AS stockout_penalty_per_unit,
       COALESCE(r.target_service_level, 0.95) AS target_service_level,
       CAST(COALESCE(w.capacity_units, 100000) AS BIGINT) AS capacity_units
FROM r
LEFT JOIN service_level_targets t ON r.abc_class = t.abc_class
LEFT JOIN stockout_cost_overrides o ON r.sku_id = o.sku_id
LEFT JOIN dim_warehouses w ON r.warehouse_id = w.warehouse_id
"""


# An inventory position this close to the reorder point needs no order.
ORDER_TOLERANCE = 0.001


def draft_purchase_orders(view: DataFrame, skus: DataFrame, vendors: DataFrame, as_of: dt.date, default_lead_time: int = DEFAULT_LEAD_TIME_DAYS) -> DataFrame:
    """What to order for each pair whose position is below its optimized reorder point, from whom and at what cost.

    Of several stock counts of a pair, the lowest position counts.  Orders
    without a known vendor are kept, for a buyer to assign.
    """
    pairs = view.groupBy(*PAIR).agg(F.min("inventory_position").alias("inventory_position"), F.max("reorder_point_optimized").alias("reorder_point"))
    missing = F.col("reorder_point") - F.col("inventory_position")
    k = skus.select("sku_id", "unit_cost", F.col("primary_vendor_id").alias("vendor_id"))
    v = vendors.select("vendor_id", "vendor_name", "contract_lead_time_days")
    rows = pairs.filter(missing > ORDER_TOLERANCE).withColumn("order_units", F.ceil(missing - ORDER_TOLERANCE).cast("bigint"))
    return rows.join(k, "sku_id", "left").join(v, "vendor_id", "left").select(
        *PAIR, "vendor_id", "vendor_name", "inventory_position", "reorder_point", "order_units",
        (F.col("order_units") * F.col("unit_cost")).alias("order_cost"),
        F.date_add(F.lit(as_of), F.coalesce("contract_lead_time_days", F.lit(default_lead_time)).cast("int")).alias("expected_arrival_date"))


def weekly_planning_review(skus: DataFrame, forecast: DataFrame, demand: DataFrame, drafts: DataFrame, purchase_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per SKU: accuracy of its forecast over all warehouses, what is due to be ordered and which deliveries are overdue.

    Each part is reduced to one row per SKU before it meets the SKU master.
    Errors are pooled over the SKU's rows, so a busy warehouse weighs more.
    """
    a, f = F.col("_actual"), F.col("forecast_units")
    accuracy = forecast_beside_actual(forecast, demand).groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("forecast_rows"), metrics.wape(a, f).alias("wape"), metrics.bias(a, f).alias("mean_bias"))
    due = drafts.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("reorder_pairs"), F.sum("order_units").alias("reorder_units"), F.sum("order_cost").alias("reorder_cost"))
    late = purchase_orders.filter((F.col("expected_arrival_date") < F.lit(as_of)) & (F.col("actual_arrival_date") >= F.lit(as_of)))
    late = late.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("overdue_po_count"), F.sum("units_ordered").alias("overdue_units"),
        F.max(F.datediff("actual_arrival_date", "expected_arrival_date")).alias("max_delay_days"))

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    rows = skus.select("sku_id", "sku_name", "abc_class").join(accuracy, "sku_id", "left").join(due, "sku_id", "left").join(late, "sku_id", "left")
    return rows.select(
        "sku_id", "sku_name", "abc_class", total("forecast_rows"), "wape", "mean_bias", total("reorder_pairs"), total("reorder_units"),
        F.coalesce("reorder_cost", F.lit(0.0)).alias("reorder_cost"), total("overdue_po_count"), total("overdue_units"), "max_delay_days")


def _priced(rows: DataFrame, price: str, out: str) -> DataFrame:
    """Add ``out``: the reorder point from 0 to ``_cap`` at which expected cost plus ``price`` per unit of space is least.

    The cost is convex with a bend at the mean.  On either side its slope
    follows from the normal upper tail, so the point is a quantile.
    """
    x, p, held = F.col(price), F.col("stockout_penalty_per_unit"), F.col("holding_cost_per_unit_per_day") * F.col("lead_time_days")
    below, above = (x > p / 2) & (x < p), (x + held < p / 2) & (x + held > 0)
    staged = rows.withColumn("_tail", F.when(below, x / p).when(above, (x + held) / p).otherwise(0.5))
    point = F.when(x >= p, F.lit(0.0)).when(x + held <= 0, F.col("_cap")).otherwise(F.col("_mu") - F.col("_sl") * F.col("_z"))
    return normal.with_ppf(staged, "_tail", "_z").withColumn(out, F.greatest(F.least(point, F.col("_cap")), F.lit(0.0))).drop("_tail", "_z")


def _points_that_fill(rows: DataFrame, sites: DataFrame, passes: int, steps: int) -> DataFrame:
    """``_shared`` per pair of ``sites``: the cheapest points that add up to the site's ``_limit``.

    Every unit of space has the same price within a site.  Each pass tries
    ``steps`` prices at once for all sites, adds up the points that they lead
    to, and keeps the interval around the right price.  The points at its two
    ends are mixed so that the sum is exact.
    """
    crowded = rows.join(sites.select("warehouse_id"), "warehouse_id")
    for _ in range(passes):
        width = (F.col("_dear") - F.col("_cheap")) / steps
        tried = sites.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(steps)))).withColumn(
            "_price", F.when(F.col("_step") == steps, F.col("_dear")).otherwise(F.col("_cheap") + F.col("_step") * width))
        filled = _priced(crowded.join(tried.drop("_step"), "warehouse_id"), "_price", "_point").groupBy("warehouse_id", "_limit", "_price").agg(F.sum("_point").alias("_sum"))
        over = F.col("_sum") >= F.col("_limit")
        sites = filled.groupBy("warehouse_id", "_limit").agg(
            F.coalesce(F.max(F.when(over, F.col("_price"))), F.min("_price")).alias("_cheap"),
            F.coalesce(F.min(F.when(~over, F.col("_price"))), F.max("_price")).alias("_dear")).checkpoint()
    ends = crowded.join(sites.withColumn("_price", F.explode(F.array("_cheap", "_dear"))), "warehouse_id")
    # A higher price never leads to a higher point.
    both = _priced(ends, "_price", "_point").groupBy(*PAIR).agg(F.max("_point").alias("_most"), F.min("_point").alias("_least")).checkpoint()
    sums = both.groupBy("warehouse_id").agg(F.sum("_most").alias("_high"), F.sum("_least").alias("_low")).join(sites, "warehouse_id")
    part = F.when(F.col("_high") > F.col("_low"), (F.col("_limit") - F.col("_low")) / (F.col("_high") - F.col("_low"))).otherwise(0.0)
    return both.join(sums.select("warehouse_id", part.alias("_part")), "warehouse_id").select(
        *PAIR, (F.col("_least") + F.col("_part") * (F.col("_most") - F.col("_least"))).alias("_shared"))


def share_warehouse_capacity(inputs: DataFrame, optimized: DataFrame, passes: int = 6, steps: int = 16) -> DataFrame:
    """Reorder points that fit into each warehouse together, at the least total expected cost.

    Where the optimized points fit, they stay.  Elsewhere the service floors
    give way and each point lies between 0 and the optimized one.  Only sums
    per warehouse are shuffled to find them.
    """
    points = optimized.select(*PAIR, "reorder_point_optimized", F.greatest("reorder_point_optimized", F.lit(0.0)).alias("_cap"))
    rows = _optimizable(inputs).join(points, PAIR).withColumn("_space", F.greatest("capacity_units", F.lit(0)).cast("double"))
    checkpoint_root(inputs.sparkSession)
    rows = rows.checkpoint()
    held = F.col("holding_cost_per_unit_per_day") * F.col("lead_time_days")
    full = rows.groupBy("warehouse_id").agg(
        F.max("_space").alias("_limit"), F.sum("_cap").alias("_wanted"), (-F.max(held)).alias("_cheap"), F.max("stockout_penalty_per_unit").alias("_dear"))
    full = full.filter(F.col("_wanted") > F.col("_limit")).drop("_wanted").checkpoint()
    if full.isEmpty():
        out = rows.withColumn("_shared", F.lit(None).cast("double"))
    else:
        out = rows.join(_points_that_fill(rows, full, passes, steps), PAIR, "left")
    return _with_costs(out.withColumn("reorder_point_shared", F.coalesce("_shared", "_cap")), "reorder_point_shared", "sh").select(
        *PAIR, "reorder_point_optimized", "reorder_point_shared", F.col("sh_total").alias("expected_total_cost"), F.col("_shared").isNotNull().alias("capacity_binds"))
