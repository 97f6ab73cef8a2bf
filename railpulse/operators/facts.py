"""The stop fact and its company slices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions import bands, calendar as cal
from railpulse.functions import sqltext as sq
from railpulse.operators.dimensions import DIM_STATION_SQL
from railpulse.operators.silver import SILVER_STOPS_SQL, run_stamp
from railpulse.schemas import FACT_STOP_COLUMNS

UNKNOWN_STATION_KEY = -1

# Operators with their own slice of the fact, as table name and exact company text.
COMPANY_SLICES = {
    "fact_stops_ns": "NS",
    "stops_arriva": "Arriva",
    "stops_blauwnet": "Blauwnet",
    "stops_rnet": "R-net",
}


def lookup_station_key(stops: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Attach ``station_key`` by exact code; unmatched or NULL codes get -1.

    A stop pairs with every dimension row of its code, so a repeated code
    repeats the stop.
    """
    keys = (
        dim_station.select(F.col("station_code").alias("_code"), "station_key"))
    joined = stops.join(keys, stops["stop_station_code"] == keys["_code"], "left")
    return joined.withColumn(
        "station_key", F.coalesce(F.col("station_key"), F.lit(UNKNOWN_STATION_KEY).cast("long"))
    ).drop("_code")


def fact_stops(silver: DataFrame, dim_station: DataFrame, at: datetime | None = None,
               zone: str = cal.LOCAL_TIME_ZONE) -> DataFrame:
    """Silver stops with date and station keys, local hour, part of day, total delay
    and delay bands."""
    c = F.col
    keyed = lookup_station_key(silver, dim_station).withColumn(
        "hour_of_day", bands.hour_of_day(c("stop_arrival_time"), c("stop_departure_time"), zone))
    return keyed.select(
        cal.date_key(c("service_date")).alias("date_key"),
        "station_key", "service_id", "stop_id", "service_type", "service_company",
        "service_train_number", "service_day_name", "stop_arrival_time",
        "stop_departure_time",
        "hour_of_day",
        bands.time_period(c("hour_of_day")).alias("time_period"),
        "stop_arrival_delay", "stop_departure_delay", "service_maximum_delay",
        bands.total_delay(c("stop_arrival_delay"), c("stop_departure_delay"))
        .alias("total_delay_min"),
        "is_on_time_arrival", "is_on_time_departure",
        bands.delay_category(c("stop_arrival_delay"), c("stop_arrival_cancelled"))
        .alias("arrival_delay_category"),
        bands.delay_category(c("stop_departure_delay"), c("stop_departure_cancelled"))
        .alias("departure_delay_category"),
        "stop_arrival_cancelled", "stop_departure_cancelled",
        "service_completely_cancelled", "service_partly_cancelled", "stop_platform_changed",
        "stop_planned_platform", "stop_actual_platform", "stop_station_code",
        "stop_station_name", "service_year", "service_month",
        c("bronze_ingest_timestamp").alias("_source_timestamp"),
        run_stamp(at).alias("_processed_at"),
    ).select(FACT_STOP_COLUMNS)


def company_slice(fact: DataFrame, company: str) -> DataFrame:
    """Fact rows whose operator text equals ``company`` exactly (case and spaces matter)."""
    return fact.where(F.col("service_company") == F.lit(company))


def _band_sql(delay: str, cancelled: str) -> str:
    return (f"CASE WHEN {cancelled} OR {delay} IS NULL THEN 'N/A' WHEN {delay} <= 0 THEN 'Early/On-time'"
            f" WHEN {delay} <= 5 THEN 'Minor (1-5 min)' WHEN {delay} <= 15 THEN 'Moderate (6-15 min)'"
            f" WHEN {delay} <= 30 THEN 'Significant (16-30 min)' ELSE 'Severe (>30 min)' END")


# Reference SQL of the stop fact over ``train_stops`` and ``stations``.
FACT_STOPS_SQL = f"""
WITH s AS ({SILVER_STOPS_SQL}),
d AS (SELECT station_code, station_key FROM ({DIM_STATION_SQL}) x),
j AS (SELECT s.*, coalesce(d.station_key, -1) AS station_key,
        {sq.local_hour('coalesce(s.stop_arrival_time, s.stop_departure_time)')} AS hour_of_day
      FROM s LEFT JOIN d ON s.stop_station_code = d.station_code)
SELECT {sq.date_key('service_date')} AS date_key, station_key, service_id, stop_id, service_type,
  service_company, service_train_number, service_day_name, stop_arrival_time, stop_departure_time,
  hour_of_day,
  CASE WHEN hour_of_day BETWEEN 6 AND 9 THEN 'Morning Rush' WHEN hour_of_day BETWEEN 10 AND 15
    THEN 'Midday' WHEN hour_of_day BETWEEN 16 AND 19 THEN 'Evening Rush'
    WHEN hour_of_day BETWEEN 20 AND 23 THEN 'Evening' ELSE 'Night' END AS time_period,
  stop_arrival_delay, stop_departure_delay, service_maximum_delay,
  CAST(coalesce(stop_arrival_delay, 0) + coalesce(stop_departure_delay, 0) AS INTEGER) AS total_delay_min,
  is_on_time_arrival, is_on_time_departure,
  {_band_sql('stop_arrival_delay', 'stop_arrival_cancelled')} AS arrival_delay_category,
  {_band_sql('stop_departure_delay', 'stop_departure_cancelled')} AS departure_delay_category,
  stop_arrival_cancelled, stop_departure_cancelled, service_completely_cancelled,
  service_partly_cancelled, stop_platform_changed, stop_planned_platform, stop_actual_platform,
  stop_station_code, stop_station_name, service_year, service_month,
  bronze_ingest_timestamp AS _source_timestamp, now() AS _processed_at
FROM j
"""


def company_slice_sql(company: str) -> str:
    return f"SELECT * FROM ({FACT_STOPS_SQL}) f WHERE service_company = '{company}'"


FACT_STOPS_NS_SQL = company_slice_sql("NS")
STOPS_ARRIVA_SQL = company_slice_sql("Arriva")
STOPS_BLAUWNET_SQL = company_slice_sql("Blauwnet")
STOPS_RNET_SQL = company_slice_sql("R-net")
