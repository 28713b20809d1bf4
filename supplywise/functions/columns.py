"""Row-level business rules as native ``Column`` expressions.

Everything here stays inside the JVM and whole-stage code generation; none of
it is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator).cast("double") / d)


def days_of_supply(on_hand: ColumnOrName, avg_daily_demand: ColumnOrName, cap: float = 999.0) -> Column:
    """Days the stock lasts at the given daily demand, capped; the cap when demand is missing or <= 0."""
    demand = _col(avg_daily_demand)
    return (
        F.when(demand.isNull() | (demand <= 0), F.lit(float(cap)))
        .otherwise(F.least(_col(on_hand).cast("double") / demand, F.lit(float(cap))))
    )


def otif_status(
    promised: ColumnOrName, delivered: ColumnOrName, ordered: ColumnOrName, shipped: ColumnOrName
) -> Column:
    """``on_time_in_full``, ``late_only``, ``short_only`` or ``late_and_short``.

    On time is delivered <= promised, in full is shipped >= ordered.  Any NULL
    comparison fails its branch, so a shipment with no delivery date ends up
    as ``late_and_short``.
    """
    on_time = _col(delivered) <= _col(promised)
    late = _col(delivered) > _col(promised)
    in_full = _col(shipped) >= _col(ordered)
    return (
        F.when(on_time & in_full, F.lit("on_time_in_full"))
        .when(late & in_full, F.lit("late_only"))
        .when(on_time & ~in_full, F.lit("short_only"))
        .otherwise(F.lit("late_and_short"))
    )


# Stockout risk by days of cover: cover below each bound scores the paired value.
RISK_BANDS = ((7.0, 0.85), (14.0, 0.55), (30.0, 0.20))
RISK_FLOOR = 0.05
RISK_CERTAIN = 1.0


def stockout_risk_score(on_hand: ColumnOrName, avg_daily_demand: ColumnOrName) -> Column:
    """1.0 with no demand figure, zero demand or empty stock; otherwise by days of cover."""
    demand, stock = _col(avg_daily_demand), _col(on_hand)
    cover = stock.cast("double") / demand
    expr = F.when(demand.isNull() | (demand == 0) | (stock == 0), F.lit(RISK_CERTAIN))
    for bound, score in RISK_BANDS:
        expr = expr.when(cover < bound, F.lit(score))
    return expr.otherwise(F.lit(RISK_FLOOR))


def is_slow_moving(on_hand: ColumnOrName, units_90d: ColumnOrName, shelf_life_days: ColumnOrName) -> Column:
    """True without recent demand, or when cover at the 90-day rate exceeds half the shelf life.

    Never NULL: an unknown shelf life does not make stock slow-moving.
    """
    units = _col(units_90d)
    cover = _col(on_hand).cast("double") / (units.cast("double") / F.lit(90.0))
    return (
        F.when(units.isNull() | (units == 0), F.lit(True))
        .otherwise(F.coalesce(cover > F.lit(0.5) * _col(shelf_life_days), F.lit(False)))
    )


def scalar(df: DataFrame, expr: Column):
    """Evaluate one aggregate over a whole table and return it as a Python value.

    Used for anchors such as ``max(demand_date)``: a literal anchor reaches the
    Parquet scan as a pushed filter (row-group and partition skipping), which
    a joined anchor never does.  Only one value crosses to the driver.
    """
    return df.select(expr.alias("v")).first()["v"]


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on any time zone setting.

    ``F.lit(datetime)`` yields a zoned timestamp interpreted in the Python
    process's zone; going through text keeps wall-clock times exact.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
