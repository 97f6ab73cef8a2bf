"""Parsing of the feed's text fields: flags, delays, times and header names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 schedule times as delivered: local time with an offset, or UTC with Z.
RFC3339_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
RFC3339_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
# A decimal number such as 4, -2, +3, 3.5 or .5, after trimming spaces.
DECIMAL_REGEX = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_flag(text: Column) -> Column:
    """True exactly when the lower-cased, untrimmed text is 'true'; NULL gives false."""
    return F.coalesce(F.lower(text.cast("string")) == F.lit("true"), F.lit(False))


def parse_delay(text: Column) -> Column:
    """Minutes as an int: a decimal number truncated toward zero, anything else NULL.

    The integer part is cut from the text itself, so truncation is exact for
    any number of fraction digits and never goes through a double.
    """
    trimmed = F.trim(text.cast("string"))
    whole = F.substring_index(trimmed, ".", 1)
    return F.when(trimmed.rlike(DECIMAL_REGEX), F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int")))


def parse_time(text: Column) -> Column:
    """The instant an RFC 3339 text denotes; malformed text gives NULL.

    The text is checked against the RFC 3339 shape (so an offset or 'Z' is
    always present and the session time zone never applies), then converted
    by Spark's ISO 8601 cast, which is faster than a pattern-based parse and
    rejects impossible dates and times.
    """
    t = text.cast("string")
    return F.when(t.rlike(RFC3339_REGEX), t.try_cast("timestamp"))


def is_decimal_text(text: Column) -> Column:
    return F.trim(text).rlike(DECIMAL_REGEX)


def is_rfc3339_text(text: Column) -> Column:
    return text.rlike(RFC3339_REGEX)


def sanitize_name(name: str) -> str:
    """Each character that is not an ASCII letter or digit becomes '_', then lower case."""
    return re.sub(r"[^A-Za-z0-9]", "_", name).lower()
