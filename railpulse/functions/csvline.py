"""Field rules of a delivered CSV line, as Column expressions.

A field that starts with a double quote runs to the next quote that is not
doubled and must then end at a comma or the end of the line; any other
field runs to the next comma.  These rules count and split the fields of a
raw line so malformed lines can be quarantined with their text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats never step back, so a long line needs no deeper stack than a short one.
_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'(?!")[^,]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
WELL_FORMED_REGEX = f"^{_FIELD}(?:,{_FIELD})*+$"
#: Fields of a line that was given a comma in front, so that no match is empty.
FIELD_REGEX = f",({_QUOTED}|{_PLAIN})"


def is_well_quoted(line: Column) -> Column:
    """Every quoted field is closed and followed by a comma or the line's end."""
    return line.rlike(WELL_FORMED_REGEX)


def raw_fields(line: Column) -> Column:
    """The line's fields as written (quoted ones still quoted); NULL if quoting is broken."""
    return F.when(is_well_quoted(line), F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_REGEX), 1))


def field_count(line: Column) -> Column:
    """Number of fields, or NULL when quoting is broken."""
    return F.size(raw_fields(line)).cast("int")


def unquote(field: Column) -> Column:
    """Field value: quotes removed and doubled quotes undone; an empty field is NULL."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))
