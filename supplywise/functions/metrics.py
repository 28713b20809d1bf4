"""Forecast and fulfilment metrics as aggregate expressions.

Each works under any ``groupBy`` (partial aggregation happens map-side) and
returns NULL where the quantity is undefined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplywise.functions.columns import ColumnOrName, _col


def mape(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Mean of |f - a| / a over rows with a > 0; NULL when there are none."""
    a, f = _col(actual), _col(forecast)
    return F.avg(F.when(a > 0, F.abs(f - a) / a))


def wape(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Sum |f - a| / sum a over rows with an actual; NULL when sum a <= 0."""
    a, f = _col(actual), _col(forecast)
    total = F.sum(a.cast("double"))
    return F.when(total > 0, F.sum(F.when(a.isNotNull(), F.abs(f - a))) / total)


def bias(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Mean of f - a; positive means over-forecast."""
    return F.avg(_col(forecast) - _col(actual))


def fill_rate(units_shipped: ColumnOrName, units_ordered: ColumnOrName) -> Column:
    """Sum shipped / sum ordered; NULL when nothing was ordered."""
    ordered = F.sum(_col(units_ordered))
    return F.when(ordered > 0, F.sum(_col(units_shipped)).cast("double") / ordered)


def otif_rate(
    promised: ColumnOrName, delivered: ColumnOrName, units_ordered: ColumnOrName, units_shipped: ColumnOrName
) -> Column:
    """Share of rows delivered on time and in full; a missing date is a miss."""
    hit = (_col(delivered) <= _col(promised)) & (_col(units_shipped) >= _col(units_ordered))
    return F.avg(F.when(hit, 1.0).otherwise(0.0))


def interval_coverage(actual: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName) -> Column:
    """Share of rows whose actual lies in [lower, upper]; NULL ends or actuals count as misses."""
    a = _col(actual)
    inside = (a >= _col(lower)) & (a <= _col(upper))
    return F.avg(F.when(inside, 1.0).otherwise(0.0))
