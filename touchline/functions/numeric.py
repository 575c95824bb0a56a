"""Exact money and ratio arithmetic on Spark decimals.

Sums of money stay decimal so that totals do not depend on how rows are
split across partitions. Ratios are divided as decimals with enough scale
and rounded half up (Spark's ``round`` on a decimal is HALF_UP), then given
a fixed ``decimal(38, places)`` result type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Raw click costs and costs per order, kept to 12 places.
COST = DecimalType(28, 12)
# Money in the shop and lead tables, in 2 places.
BRL = DecimalType(18, 2)


def dec(places: int) -> DecimalType:
    """The widest decimal type with ``places`` fractional digits."""
    return DecimalType(38, places)


def round_half_up(col: Column, places: int) -> Column:
    """Round a decimal (or exact integer) half up and type it ``decimal(38, places)``."""
    return F.round(col, places).cast(dec(places))


# Fractional digits that a ratio's two sides keep; each side may have 17 digits before the point.
RATIO_SCALE = 15


def ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up at ``places``, NULL when ``den`` is 0 or NULL.

    Both sides become whole numbers in units of 1e-15 and are divided as
    such, so the rounding is exact however large the counts or sums are.
    """
    def units(value: Column) -> Column:
        return (value.cast(DecimalType(38, RATIO_SCALE)) * F.lit(10**RATIO_SCALE)).cast(DecimalType(38, 0))

    n, d = units(num), units(den)
    doubled = F.abs(d) * F.lit(2)
    # floor(x + 1/2) of the absolute quotient, in units of the last place
    steps = F.call_function("div", F.abs(n) * F.lit(2 * 10**places) + F.abs(d), F.nullif(doubled, F.lit(0)))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -steps).otherwise(steps)
    return round_half_up(signed.cast(DecimalType(20, 0)) / F.lit(10**places), places)


def pct(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` for counts, rounded half up; NULL when ``whole`` is 0."""
    return round_half_up(ratio(part, whole, places + 2) * F.lit(100), places)


def exact_fraction(num: Column, den: Column) -> Column:
    """``num / den`` for integers as ``decimal(38,20)``, rounded half up at 20 places."""
    return F.try_divide(num.cast(DecimalType(38, 20)), den.cast(DecimalType(10, 0)))


def snap(sum_of_fractions: Column) -> Column:
    """Round a sum of 20-place fraction terms to 15 places.

    Each term is off by at most 5e-21, so a sum of a few hundred terms is off
    by far less than 5e-16. Rounding to 15 places therefore lands exactly on
    any total that has 15 or fewer decimals (every half-up tie at 2 places is
    one), which makes a later ``round(x, 2)`` agree with the exact rational sum.
    """
    return F.round(sum_of_fractions, 15).cast(DecimalType(38, 15))
