"""Exact decimal arithmetic for money, means and percentages.

All figures round half away from zero. Spark's decimal division keeps only six
fractional digits once precision runs out, and a second rounding of that
result can move a value that lies just below a half. The helpers here divide
whole numbers instead: quotient and remainder are exact, and the remainder
decides the rounding. Everything stays a JVM expression inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TOTAL = DecimalType(20, 2)
PERCENT = DecimalType(10, 2)

_WHOLE = "decimal(38,0)"


def whole(c: Column, scale: int = 0) -> Column:
    """``c * 10**scale`` as an exact whole number (decimal(38,0))."""
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(_WHOLE)


def div_half_away(n: Column, d: Column) -> Column:
    """``n / d`` rounded to a whole number, halves away from zero.

    ``n`` and ``d`` hold whole numbers. NULL when either is NULL or ``d`` is 0.
    """
    d = F.when(d != 0, d)
    q = F.call_function("div", n, d)
    r = n - q * d
    away = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(F.abs(r) * 2 >= F.abs(d), q + away).otherwise(q)


def ratio(
    num: Column,
    den: Column,
    *,
    places: int = 2,
    times: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
    precision: int = 20,
) -> Column:
    """``num * times / den`` rounded half away from zero to ``places`` decimals.

    ``num_scale`` and ``den_scale`` are the decimal places of the inputs (2 for
    money, 0 for counts). The result is ``decimal(precision, places)``; it is
    NULL when an input is NULL or the divisor is zero.
    """
    n = whole(num, num_scale) * F.lit(times * 10 ** (places + den_scale))
    d = whole(den, den_scale) * F.lit(10**num_scale)
    q = div_half_away(n.cast(_WHOLE), d.cast(_WHOLE))
    return (q.cast(_WHOLE) / F.lit(10**places)).cast(DecimalType(precision, places))


def percent(part: Column, whole_: Column, *, part_scale: int = 0, whole_scale: int = 0) -> Column:
    """``part * 100 / whole`` to 2 places as decimal(10,2)."""
    return ratio(
        part, whole_, times=100, num_scale=part_scale, den_scale=whole_scale, precision=10
    )


def money_mean(total: Column, count: Column, precision: int = 20) -> Column:
    """Mean of money values from their sum and count, to the cent."""
    return ratio(total, count, num_scale=2, precision=precision)


def count_mean(total: Column, count: Column, precision: int = 10) -> Column:
    """Mean of whole numbers from their sum and count, to 2 places."""
    return ratio(total, count, precision=precision)


def money_sum(c: Column | str) -> Column:
    """Sum of non-NULL money values as decimal(20,2); NULL when none contribute."""
    return F.sum(c).cast(MONEY_TOTAL)


def count_rows() -> Column:
    return F.count(F.lit(1))
