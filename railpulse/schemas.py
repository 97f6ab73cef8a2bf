"""Column names and schemas of the raw feeds and of every stored table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

# The services feed's documented CSV headers, in the documented order.
SERVICES_FEED_HEADERS = [
    "Service:RDT-ID",
    "Service:Date",
    "Service:Type",
    "Service:Company",
    "Service:Train number",
    "Service:Completely cancelled",
    "Service:Partly cancelled",
    "Service:Maximum delay",
    "Stop:RDT-ID",
    "Stop:Station code",
    "Stop:Station name",
    "Stop:Arrival time",
    "Stop:Arrival delay",
    "Stop:Arrival cancelled",
    "Stop:Departure time",
    "Stop:Departure delay",
    "Stop:Departure cancelled",
    "Stop:Platform change",
    "Stop:Planned platform",
    "Stop:Actual platform",
]

# Typed columns of the raw stop table; everything else stays text as delivered.
RAW_STOP_TYPES = {
    "service_rdt_id": LongType(),
    "service_date": DateType(),
    "service_train_number": IntegerType(),
    "stop_rdt_id": LongType(),
}

RAW_STOP_COLUMNS = [
    "service_rdt_id", "service_date", "service_type", "service_company",
    "service_train_number", "service_completely_cancelled", "service_partly_cancelled",
    "service_maximum_delay", "stop_rdt_id", "stop_station_code", "stop_station_name",
    "stop_arrival_time", "stop_arrival_delay", "stop_arrival_cancelled",
    "stop_departure_time", "stop_departure_delay", "stop_departure_cancelled",
    "stop_platform_change", "stop_planned_platform", "stop_actual_platform",
]
LINEAGE_COLUMNS = ["file_name", "ingest_datetime"]

FLAG_COLUMNS = [
    "service_completely_cancelled", "service_partly_cancelled",
    "stop_arrival_cancelled", "stop_departure_cancelled", "stop_platform_change",
]
DELAY_COLUMNS = ["service_maximum_delay", "stop_arrival_delay", "stop_departure_delay"]
TIME_COLUMNS = ["stop_arrival_time", "stop_departure_time"]

STATION_COLUMNS = [
    "rdt_id", "code", "uic", "name_short", "name_medium", "name_long", "slug",
    "country", "type", "geo_lat", "geo_lng",
]

STATIONS_SCHEMA = StructType([
    StructField("rdt_id", LongType()),
    StructField("code", StringType()),
    StructField("uic", LongType()),
    StructField("name_short", StringType()),
    StructField("name_medium", StringType()),
    StructField("name_long", StringType()),
    StructField("slug", StringType()),
    StructField("country", StringType()),
    StructField("type", StringType()),
    StructField("geo_lat", DoubleType()),
    StructField("geo_lng", DoubleType()),
])

SILVER_STOP_COLUMNS = [
    "service_id", "service_type", "service_company", "service_train_number",
    "service_date", "stop_id", "stop_actual_platform", "stop_planned_platform",
    "stop_arrival_time", "stop_departure_time", "bronze_ingest_timestamp",
    "service_completely_cancelled", "service_partly_cancelled", "service_maximum_delay",
    "stop_arrival_delay", "stop_departure_delay", "stop_station_code", "stop_station_name",
    "stop_arrival_cancelled", "stop_departure_cancelled", "stop_platform_changed",
    "silver_processed_timestamp", "service_day_name", "is_on_time_arrival",
    "is_on_time_departure", "service_year", "service_month",
]

SILVER_STATION_COLUMNS = [
    "station_code", "station_name", "station_name_short", "station_name_medium",
    "station_country", "station_type", "station_uic", "station_slug", "station_lat",
    "station_lng", "is_junction", "is_intercity", "is_major_hub", "is_dutch",
    "bronze_ingest_timestamp", "silver_processed_timestamp",
]

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "year", "quarter", "month", "month_name", "week_of_year",
    "day_of_month", "day_of_week", "day_name", "day_of_year", "is_weekend", "is_weekday",
    "is_dutch_holiday", "year_quarter", "year_month", "year_week",
]

DIM_STATION_COLUMNS = [
    "station_key", "station_code", "uic_code", "name_short", "name_medium", "name_long",
    "station_name", "slug", "country_code", "country_name", "latitude", "longitude",
    "station_type_code", "station_category", "is_junction", "is_intercity",
    "is_major_hub", "is_dutch", "station_tier", "_valid_from", "_source_timestamp",
]

FACT_STOP_COLUMNS = [
    "date_key", "station_key", "service_id", "stop_id", "service_type", "service_company",
    "service_train_number", "service_day_name", "stop_arrival_time", "stop_departure_time",
    "hour_of_day", "time_period", "stop_arrival_delay", "stop_departure_delay",
    "service_maximum_delay", "total_delay_min", "is_on_time_arrival", "is_on_time_departure",
    "arrival_delay_category", "departure_delay_category", "stop_arrival_cancelled",
    "stop_departure_cancelled", "service_completely_cancelled", "service_partly_cancelled",
    "stop_platform_changed", "stop_planned_platform", "stop_actual_platform",
    "stop_station_code", "stop_station_name", "service_year", "service_month",
    "_source_timestamp", "_processed_at",
]

DAILY_PERFORMANCE_COLUMNS = [
    "date_key", "station_key", "year_month", "full_date", "year", "month", "day_name",
    "is_weekend", "station_code", "station_name", "station_category", "is_major_hub",
    "total_stops", "unique_services", "arrival_count", "on_time_arrivals",
    "delayed_arrivals", "cancelled_arrivals", "avg_arrival_delay_min",
    "max_arrival_delay_min", "median_arrival_delay_min", "p95_arrival_delay_min",
    "departure_count", "on_time_departures", "delayed_departures", "cancelled_departures",
    "avg_departure_delay_min", "max_departure_delay_min", "median_departure_delay_min",
    "p95_departure_delay_min", "platform_changes", "arrival_on_time_pct",
    "departure_on_time_pct", "cancellation_rate_pct", "platform_change_rate_pct",
    "_processed_at",
]

RAW_STOPS_SCHEMA = StructType(
    [StructField(name, RAW_STOP_TYPES.get(name, StringType())) for name in RAW_STOP_COLUMNS]
    + [StructField("file_name", StringType()), StructField("ingest_datetime", TimestampType())]
)

TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
