"""Money arithmetic that does not depend on row order.

Amounts carry a fixed number of decimal places (cents by default).  Summing
doubles gives results that change with partitioning, so sums are taken over
the amounts scaled to whole units of the smallest place, as 64-bit integers,
and scaled back once.  That is exact, order-independent and stays a fast
primitive aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_PLACES = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_units(c: Column | str, places: int = MONEY_PLACES) -> Column:
    """The amount as a whole number of its smallest unit (cents for 2 places)."""
    return F.round(_col(c) * (10 ** places)).cast("long")


def money_sum(c: Column | str, places: int = MONEY_PLACES) -> Column:
    """Exact sum of non-NULL amounts as a double; NULL when there are none."""
    return (F.sum(money_units(c, places)) / F.lit(float(10 ** places))).cast("double")


def money_mean(c: Column | str, places: int = MONEY_PLACES) -> Column:
    """Mean of non-NULL amounts from the exact sum; NULL when there are none."""
    return F.try_divide(F.sum(money_units(c, places)).cast("double"),
                        F.count(_col(c)) * float(10 ** places))


def round_half_even(c: Column | str, places: int) -> Column:
    """Round the scaled double half to even (13/32 -> 0.4062 at 4 places).

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion; scaling the double and applying ``rint`` rounds the value the
    way binary floating point arithmetic does.  ``-0.0`` becomes ``0.0``.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * scale) / scale + F.lit(0.0)
