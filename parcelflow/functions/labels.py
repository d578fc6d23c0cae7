"""Readable labels for the cleaned property codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Property type codes and their descriptions.
PROPERTY_TYPES = {
    "D": "Detached",
    "S": "Semi-Detached",
    "T": "Terraced",
    "F": "Flat or Maisonette",
    "O": "Other",
}
# New-build flag.
AGE_CATEGORIES = {"Y": "New Build", "N": "Established"}
# Tenure codes.
TENURES = {"F": "Freehold", "L": "Leasehold"}


def _decode(c: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr.otherwise(UNKNOWN)


def decode_property_type(c: Column) -> Column:
    """D, S, T, F, O to their names; anything else, null included, is Unknown."""
    return _decode(c, PROPERTY_TYPES)


def decode_age(c: Column) -> Column:
    """Y is New Build, N Established, anything else Unknown."""
    return _decode(c, AGE_CATEGORIES)


def decode_tenure(c: Column) -> Column:
    """F is Freehold, L Leasehold, anything else Unknown."""
    return _decode(c, TENURES)
