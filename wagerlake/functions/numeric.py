"""Numeric column helpers: the complementary error function and ratios.

Spark has no ``erf``/``erfc``. ``erfc`` below evaluates the power series
``erf(x) = 2/sqrt(pi) * exp(-x^2) * sum_n t_n`` with ``t_0 = x`` and
``t_n = t_(n-1) * 2x^2 / (2n + 1)`` (Abramowitz and Stegun 7.1.6) inside one
``aggregate`` over a fixed term index, so it stays a JVM expression. With 150
terms the absolute error is below 1e-14 on [0, 6]; above 6 ``erfc`` is below
2e-17 and is returned as 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS = 150
_CUTOFF = 6.0


def erfc(x: Column) -> Column:
    """erfc(x) for a double column; NULL stays NULL."""
    ax = F.abs(x)
    two_x2 = ax * ax * F.lit(2.0)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        F.struct(ax.alias("t"), ax.alias("s")),
        lambda acc, n: F.struct(
            (acc["t"] * two_x2 / (n * 2 + 1)).alias("t"),
            (acc["s"] + acc["t"] * two_x2 / (n * 2 + 1)).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    erf_abs = F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-(ax * ax)) * series
    upper = F.when(ax > _CUTOFF, F.lit(0.0)).otherwise(
        F.greatest(F.least(F.lit(1.0) - erf_abs, F.lit(1.0)), F.lit(0.0)))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        x >= 0, upper).otherwise(F.lit(2.0) - upper)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL (never raises)."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def pct_change(actual: Column, baseline: Column, places: int = 2) -> Column:
    """(actual - baseline) / baseline * 100, rounded; NULL at a 0 or NULL baseline.

    The baseline is signed, so a negative baseline flips the sign."""
    return F.round(safe_ratio(actual - baseline, baseline) * 100, places)


# Money is summed in whole micro-dollars (64-bit integers): amounts carry at
# most six decimals, so the sums are exact, do not depend on the order in
# which partitions are combined, and stay on the fast integer path of the
# generated code. A total is turned into an exact decimal and rounded half-up
# once, at the end.
MICROS = 1_000_000


def money(amount: Column) -> Column:
    """A dollar amount as whole micro-dollars, for exact summing."""
    return F.rint(amount * MICROS).cast("long")


def money_value(total: Column) -> Column:
    """A micro-dollar total as an exact decimal number of dollars."""
    return total.cast("decimal(38,10)") / F.lit(MICROS)


def round_money(total: Column, places: int = 2) -> Column:
    """A micro-dollar total rounded half-up to ``places``, as a double."""
    return F.round(money_value(total), places).cast("double")
