"""Aggregate measures with exact half-up rounding.

Rates and means are computed from integer numerators and denominators, so
rounding is done in integer arithmetic instead of on a double: the result
is the exact half-up rounding of the true ratio at any data size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PCT_TYPE = "decimal(27,2)"


def _floor_div(x: Column, y: Column) -> Column:
    """floor(x / y) for x >= 0 and y > 0, computed exactly on decimals."""
    return ((x - x % y) / y).cast("long")


def _rounded_units(num: Column, den: Column, factor: int) -> Column:
    """round_half_up(factor * num / den) as a long; NULL if den is 0 or NULL."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = _floor_div(F.abs(n) * (2 * factor) + d, d * 2)
    return F.when(d != 0, F.when(n < 0, -q).otherwise(q))


def ratio_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half up to ``places`` decimals, as a double."""
    return _rounded_units(num, den, 10 ** places) / F.lit(float(10 ** places))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, half up to two places, as decimal(27,2); NULL if den is 0."""
    hundredths = _rounded_units(num, den, 10000)
    return (hundredths.cast("decimal(27,0)") * F.lit(Decimal("0.01"))).cast(PCT_TYPE)


def mean_half_up(values: Column, places: int = 2) -> Column:
    """Mean of non-NULL integer values, half up to ``places``; NULL if none."""
    return ratio_half_up(F.sum(values), F.count(values), places)


def n_rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, 1))


def on_time_pct(on_time: Column, with_time: Column, cancelled: Column) -> Column:
    """Percentage on time among rows with the event that were not cancelled."""
    return pct(on_time, with_time - cancelled)


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a plain double."""
    return F.lit(100.0) * part / whole
