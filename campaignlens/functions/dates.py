"""Typing dates that arrive as text.

A valid date text, once leading and trailing white space is removed, reads
year-month-day with a 4-digit year and a 1- or 2-digit month and day joined
by hyphens, and names a real calendar date (``2026-02-30`` does not).  Other
layouts (``2025/02/05``, ``05.02.2025``), junk (``TBD``) and empty text are
not dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of text before it is compared or parsed.
WHITESPACE = " \t\n\r\f\v"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Text without leading and trailing white space (NULL stays NULL)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def iso_date(c: Column | str) -> Column:
    """Lenient parse: the date named by a valid date text, else NULL."""
    t = strip_text(c)
    return F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, "y-M-d"))


def is_iso_date(c: Column | str) -> Column:
    """True when the text is a valid date; false for NULL and invalid text."""
    return iso_date(c).isNotNull()


def invalid_date_text(c: Column | str) -> Column:
    """True for non-NULL text that is not a valid date (empty text included)."""
    return _col(c).isNotNull() & iso_date(c).isNull()
