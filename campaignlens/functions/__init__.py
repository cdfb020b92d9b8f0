"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from campaignlens.functions.dates import iso_date, is_iso_date, strip_text
from campaignlens.functions.money import money_sum, money_mean, round_half_even
from campaignlens.functions.ratios import safe_ratio

__all__ = [
    "iso_date", "is_iso_date", "strip_text", "money_sum", "money_mean",
    "round_half_even", "safe_ratio",
]
