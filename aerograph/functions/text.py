"""Rendering values as report text.

Doubles print as the JVM prints them (shortest digits that read back to the same
value, at least one fractional digit, E notation at or above 1e7 or below 1e-3),
integer lists as ``[13, 62]``, and nulls as ``null``.  Fields are joined by bare
tabs with no quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def as_text(c: Column | str) -> Column:
    """Any value as its JVM string form, ``null`` for nulls."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def tab_line(*cols: Column | str) -> Column:
    """Fields joined by single tabs; nulls print ``null`` so columns never shift."""
    return F.concat_ws("\t", *[as_text(c) for c in cols])


def itinerary(*codes: Column | str) -> Column:
    """``[A, B, C]``: airport codes in travel order, comma and space separated."""
    return F.concat(F.lit("["), F.concat_ws(", ", *[as_text(c) for c in codes]), F.lit("]"))


def header(*titles: str) -> str:
    """Report header: titles separated by a tab with a space on each side."""
    return " \t ".join(titles)
