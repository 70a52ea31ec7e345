"""Vertex and edge predicates.  Labels and codes compare exactly: case and
surrounding spaces matter, so 'Airport' or 'SEA ' never match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AIRPORT = "airport"
COUNTRY = "country"
CONTINENT = "continent"
ROUTE = "route"
CONTAINS = "contains"

# The destination the route queries search for by default.
DEFAULT_DESTINATION = "SEA"


def has_label(label: str, column: str = "labelV") -> Column:
    return F.col(column) == F.lit(label)


def is_airport() -> Column:
    return has_label(AIRPORT)


def is_route() -> Column:
    return has_label(ROUTE, "labelE")


def is_contains() -> Column:
    return has_label(CONTAINS, "labelE")


def southwest(lat: str = "lat", lon: str = "lon") -> Column:
    """Strictly negative latitude and longitude; zero and null both fail."""
    return (F.col(lat) < 0) & (F.col(lon) < 0)
