"""Delay percentiles of any period, rolled up from one stored summary per station and day.

A summary is a KLL quantile sketch: it merges with others without losing more
accuracy, so years are answered from days instead of stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col
#: Keeps every delay of a group below this many rows; above it, ranks are off by far less than 1%.
SKETCH_SIZE = 2000
PERIODS = ("week", "month", "quarter", "year")


def daily_delay_summaries(stops: DataFrame) -> DataFrame:
    """Per station and service date with arrival delays, their number and a sketch of them."""
    return stops.where("stop_station_code IS NOT NULL AND stop_arrival_delay IS NOT NULL").groupBy(
        "stop_station_code", "service_date").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint(c("stop_arrival_delay").cast("long"), SKETCH_SIZE).alias("delays"))


def period_delay_percentiles(summaries: DataFrame) -> DataFrame:
    """Median and 95th percentile arrival delay of every station, by week, month, quarter and year."""
    starts = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("service_date", p).alias("period_start")) for p in PERIODS]))
    merged = summaries.withColumn("p", starts).groupBy("stop_station_code", "p.period", "p.period_start").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("delays", SKETCH_SIZE).alias("delays"))
    return merged.select(
        "stop_station_code", "period", "period_start", "n",
        *[F.kll_sketch_get_quantile_bigint("delays", F.lit(p)).cast("int").alias(name)
          for name, p in (("median_delay", 0.5), ("p95_delay", 0.95))])
