"""The standard normal distribution as native ``Column`` expressions.

Spark has no ``erf``.  The distribution function uses Hart's rational
approximation (as published by West, "Better approximations to cumulative
normal functions", 2005) below |z| = 3 and the tail's continued fraction
(Abramowitz and Stegun 26.2.14, 40 levels) beyond, both near 1e-13 relative;
the quantile starts from Acklam's rational approximation and takes one
Halley step on that distribution function, which brings it to double
precision.  The builders repeat their argument, so pass a column (an
attribute), not a long expression, to keep plans small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplywise.functions.columns import ColumnOrName, _col

SQRT_2PI = math.sqrt(2.0 * math.pi)

# Hart's approximation: numerator and denominator coefficients, highest power first.
HART_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
HART_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
HART_SWITCH = 3.0
TAIL_FRACTION_DEPTH = 40
HART_LIMIT = 37.0

# Acklam's approximation of the quantile: central (a, b) and tail (c, d) coefficients.
ACKLAM_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
            -3.066479806614716e01, 2.506628277459239e00)
ACKLAM_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
            -1.328068155288572e01)
ACKLAM_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
            4.374664141464968e00, 2.938163982698783e00)
ACKLAM_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
ACKLAM_LOW = 0.02425


def _horner(x: Column, coefficients) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def pdf(z: ColumnOrName) -> Column:
    """Standard normal density."""
    x = _col(z)
    return F.exp(-0.5 * x * x) / F.lit(SQRT_2PI)


def _lower_tail_of_abs(z: Column) -> Column:
    """P(Z > |z|), accurate far into the tail and exactly 0 beyond |z| = 37."""
    a = F.abs(z)
    e = F.exp(-a * a / 2.0)
    rational = e * _horner(a, HART_NUMERATOR) / _horner(a, HART_DENOMINATOR)
    cf = a
    for k in range(TAIL_FRACTION_DEPTH, 0, -1):
        cf = a + F.lit(float(k)) / cf
    continued = e / F.lit(SQRT_2PI) / cf
    return F.when(a > HART_LIMIT, F.lit(0.0)).when(a < HART_SWITCH, rational).otherwise(continued)


def cdf(z: ColumnOrName) -> Column:
    """Standard normal distribution function Phi(z)."""
    x = _col(z)
    tail = _lower_tail_of_abs(x)
    return F.when(x > 0, 1.0 - tail).otherwise(tail)


def sf(z: ColumnOrName) -> Column:
    """Upper tail 1 - Phi(z), without cancellation for large z."""
    x = _col(z)
    tail = _lower_tail_of_abs(x)
    return F.when(x > 0, tail).otherwise(1.0 - tail)


def _acklam(p: Column) -> Column:
    q_low = F.sqrt(-2.0 * F.log(p))
    q_high = F.sqrt(-2.0 * F.log(1.0 - p))
    q = p - 0.5
    r = q * q
    central = _horner(r, ACKLAM_A) * q / (_horner(r, ACKLAM_B) * r + 1.0)
    low = _horner(q_low, ACKLAM_C) / (_horner(q_low, ACKLAM_D) * q_low + 1.0)
    high = -_horner(q_high, ACKLAM_C) / (_horner(q_high, ACKLAM_D) * q_high + 1.0)
    return F.when(p < ACKLAM_LOW, low).when(p > 1.0 - ACKLAM_LOW, high).otherwise(central)


def with_ppf(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add ``out`` = the standard normal quantile of column ``p``; NULL unless 0 < p < 1.

    Two projections: the first approximation is materialised as a column,
    so the refinement step references it instead of repeating it (Catalyst
    does not merge projections that would duplicate expensive expressions).
    """
    tmp = f"_ppf0_{out}"
    prob = F.col(p)
    staged = df.withColumn(tmp, F.when((prob > 0) & (prob < 1), _acklam(prob)))
    x = F.col(tmp)
    e = cdf(x) - prob
    u = e * F.lit(SQRT_2PI) * F.exp(x * x / 2.0)
    return staged.withColumn(out, x - u / (1.0 + x * u / 2.0)).drop(tmp)


def ppf_value(p: float) -> float:
    """The same quantile for a Python number (used for constants such as a fixed service level)."""
    from statistics import NormalDist

    if not 0.0 < p < 1.0:
        raise ValueError(f"probability must lie strictly between 0 and 1, got {p}")
    return NormalDist().inv_cdf(p)


def with_service_level_z(df: DataFrame, level: str, out: str) -> DataFrame:
    """Add ``out`` = z for a one-sided service level; the job fails unless 0 < level < 1."""
    lv = F.col(level)
    checked = df.withColumn(
        f"_chk_{out}",
        F.when((lv > 0) & (lv < 1), lv).otherwise(
            F.raise_error(F.concat(F.lit("service level must lie strictly between 0 and 1, got "), lv.cast("string")))
        ),
    )
    return with_ppf(checked, f"_chk_{out}", out).drop(f"_chk_{out}")


def expected_shortfall(z: ColumnOrName) -> Column:
    """Standard normal loss function phi(z) - z (1 - Phi(z))."""
    x = _col(z)
    return pdf(x) - x * sf(x)
