"""Exact money and ratio arithmetic.

Amounts arrive as doubles.  Sums, means and differences are computed in
DECIMAL, rounded half up, and only the final value is turned back into a
double.  Doing the arithmetic in doubles would make results depend on
summation order and round 1.005 down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale 8 keeps float noise such as 129.99000000000001 out of cent-level
# results while staying exact for any amount written to the cent.
# 28 digits before the point hold every amount that passes validation.
MONEY_TYPE = "decimal(36,8)"


# Whole numbers in ratios, such as cents.
WHOLE_TYPE = "decimal(30,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double amount as an exact decimal."""
    return _col(c).cast(MONEY_TYPE)


def cents(c: Column | str) -> Column:
    """Round an exact decimal half up to 2 places and return a double."""
    return F.round(_col(c), 2).cast("double")


def sum_money(c: Column | str, when: Column | None = None, zero: bool = True) -> Column:
    """Exact sum of an amount column, optionally filtered; 0 (or NULL) when empty."""
    v = money(c)
    if when is not None:
        v = F.when(when, v)
    s = F.sum(v)
    return F.coalesce(s, F.lit(0).cast(MONEY_TYPE)) if zero else s


def whole_cents(c: Column | str) -> Column:
    """An exact decimal amount as a whole number of cents, rounded half up."""
    return (F.round(_col(c), 2) * 100).cast(WHOLE_TYPE)


def _floor_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative whole decimals; without the rest, the quotient is exact."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def ratio_half_up(num: Column | str, den: Column | str, places: int) -> Column:
    """num / den for non-negative whole numbers, rounded half up; NULL when den is 0.

    Uses integer arithmetic, floor((2 * num * 10^p + den) / (2 * den)), so the
    rounding is exact rather than subject to binary fractions.
    """
    num, den = _col(num).cast(WHOLE_TYPE), _col(den).cast(WHOLE_TYPE)
    scale = 10**places
    q = _floor_div((num * F.lit(2 * scale) + den).cast("decimal(38,0)"), (den * F.lit(2)).cast("decimal(38,0)"))
    return F.when(den > 0, q.cast("double") / float(scale))
