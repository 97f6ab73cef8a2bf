"""Station rules: type flags, decoded country and category, tier and surrogate key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Station types counted as intercity stations.
INTERCITY_TYPES = ["megastation", "knooppuntIntercitystation", "intercitystation"]

# Country code to English name; anything else, NULL included, is 'Other'.
COUNTRY_NAMES = {
    "NL": "Netherlands",
    "D": "Germany",
    "B": "Belgium",
    "F": "France",
    "A": "Austria",
    "CH": "Switzerland",
    "GB": "United Kingdom",
}

# Station type to category; anything else, NULL included, is 'Unknown'.
STATION_CATEGORIES = {
    "megastation": "Major Hub",
    "knooppuntIntercitystation": "Intercity Junction",
    "intercitystation": "Intercity",
    "knooppuntSneltreinstation": "Fast Train Junction",
    "sneltreinstation": "Fast Train",
    "knooppuntStoptreinstation": "Local Junction",
    "stoptreinstation": "Local",
    "facultatiefStation": "Optional",
}


def is_junction(station_type: Column) -> Column:
    """Type contains 'knooppunt' (case-sensitive); NULL when the type is NULL."""
    return station_type.contains("knooppunt")


def is_intercity(station_type: Column) -> Column:
    return station_type.isin(INTERCITY_TYPES)


def is_major_hub(station_type: Column) -> Column:
    return F.coalesce(station_type == F.lit("megastation"), F.lit(False))


def is_dutch(country: Column) -> Column:
    return F.coalesce(country == F.lit("NL"), F.lit(False))


def _decode(value: Column, mapping: dict[str, str], default: str) -> Column:
    expr = None
    for code, label in mapping.items():
        expr = (F.when(value == code, label) if expr is None
                else expr.when(value == code, label))
    return expr.otherwise(default)


def country_name(code: Column) -> Column:
    return _decode(code, COUNTRY_NAMES, "Other")


def station_category(station_type: Column) -> Column:
    return _decode(station_type, STATION_CATEGORIES, "Unknown")


def station_tier(hub: Column, intercity: Column, junction: Column) -> Column:
    """First match wins, NULL flags read as false: hub 1, intercity junction 2,
    intercity 3, junction 4, otherwise 5."""
    h, i, j = (F.coalesce(c, F.lit(False)) for c in (hub, intercity, junction))
    return (F.when(h, 1).when(i & j, 2).when(i, 3).when(j, 4).otherwise(5)).cast("int")


def station_key(code: Column) -> Column:
    """Repeatable surrogate key of a station code: the first 60 bits of its MD5.

    Non-negative, never -1, and with 60 bits collisions are negligible even
    for millions of codes (a 32-bit hash already collides at tens of
    thousands).  NULL codes give NULL.
    """
    return F.conv(F.substring(F.md5(code), 1, 15), 16, 10).cast("long")
