"""Column expressions shared by the text operators.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return, and nothing else, so results do not
depend on a runtime's Unicode tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column) -> Column:
    """Runs of characters that are not white space; an empty array for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_CLASS + "+"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Inside a higher-order function a plain column expression is evaluated
    again for every element; a lambda variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def row_key(doc_id: Column, text: Column) -> Column:
    """A 128-bit key of one document row, as a struct of two numbers.

    Rows that share it hold the same id and text, so whatever is derived from
    the text is the same for all of them.  It spreads rows evenly even when
    ids are NULL or repeated.
    """
    both = [F.coalesce(doc_id.cast("string"), F.lit("\x00")), F.coalesce(text, F.lit("\x00"))]
    return F.struct(F.xxhash64(*both).alias("a"), F.xxhash64(F.lit(1), *both[::-1]).alias("b"))


def unused_names(taken: list[str], *names: str) -> list[str]:
    """Column names that no column in ``taken`` has, for helper columns."""
    lower = {c.lower() for c in taken}
    found = []
    for name in names:
        while name.lower() in lower:
            name = f"_{name}"
        found.append(name)
    return found
