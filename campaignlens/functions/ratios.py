"""Ratios that are NULL, not an error, for a zero or NULL divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Double division; NULL when the divisor is 0 or NULL (ANSI-safe)."""
    return F.try_divide(_col(numerator).cast("double"), _col(divisor).cast("double"))
