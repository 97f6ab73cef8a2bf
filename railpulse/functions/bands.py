"""Stop-level bands: delay categories, parts of the day, hour and total delay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.functions.calendar import LOCAL_TIME_ZONE, local_wall_clock

# Delay band labels, first match wins.
NOT_APPLICABLE = "N/A"
EARLY_ON_TIME = "Early/On-time"
MINOR = "Minor (1-5 min)"
MODERATE = "Moderate (6-15 min)"
SIGNIFICANT = "Significant (16-30 min)"
SEVERE = "Severe (>30 min)"

# Parts of the day by local hour, both ends included; other hours are night.
MORNING_RUSH = "Morning Rush"
EVENING_RUSH = "Evening Rush"
TIME_PERIODS = [(6, 9, MORNING_RUSH), (10, 15, "Midday"), (16, 19, EVENING_RUSH),
                (20, 23, "Evening")]
NIGHT = "Night"

ON_TIME_THRESHOLD_MIN = 5


def delay_category(delay: Column, cancelled: Column) -> Column:
    return (
        F.when(cancelled | delay.isNull(), NOT_APPLICABLE)
        .when(delay <= 0, EARLY_ON_TIME)
        .when(delay <= 5, MINOR)
        .when(delay <= 15, MODERATE)
        .when(delay <= 30, SIGNIFICANT)
        .otherwise(SEVERE)
    )


def time_period(hour: Column) -> Column:
    expr = None
    for low, high, label in TIME_PERIODS:
        cond = hour.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def hour_of_day(arrival: Column, departure: Column, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Local hour of the scheduled arrival, or of the departure when there is none."""
    return F.hour(local_wall_clock(F.coalesce(arrival, departure), zone)).cast("int")


def total_delay(arrival_delay: Column, departure_delay: Column) -> Column:
    return (F.coalesce(arrival_delay, F.lit(0)) + F.coalesce(departure_delay, F.lit(0))).cast("int")


def on_time(delay: Column, cancelled: Column, threshold: int = ON_TIME_THRESHOLD_MIN) -> Column:
    """Not cancelled and at most ``threshold`` minutes late; never NULL."""
    return F.coalesce(~cancelled & (delay <= threshold), F.lit(False))
