"""From delivered CSV files to the daily station table, through stored and named tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railpulse.plans.refresh import REFRESH_ORDER, refresh_tables
from railpulse.plans.storage import current_version, materialize_table, register_table
from railpulse.schemas import DAILY_PERFORMANCE_COLUMNS
from railpulse.session import scratch_path
from railpulse.sources import feeds

# Catalog comment and tags of each table; the company slices have neither.
TABLE_COMMENTS = {
    "bronze_services": "Batch ingestion of raw services data",
    "bronze_stations": "Stations Raw Data Processing",
    "silver_stops": "Cleaned and validated services with typed delays, boolean flags, and derived on-time metrics.",
    "silver_stations": "Cleaned and standardized station data with geo coordinates and classification flags",
    "dim_date": "Date dimension for delay analytics (2022-2025)",
    "dim_station": "Station dimension with surrogate keys and business attributes",
    "fact_stops": "Stop-level facts. Grain: one stop at one station for one service.",
    "daily_station_performance": "Daily station performance metrics. Grain: one station per day.",
}
BRONZE_TAGS = {"quality": "bronze", "layer": "bronze", "source_format": "csv"}
SILVER_TAGS = {"quality": "silver", "layer": "silver"}
GOLD_TAGS = {"quality": "gold"}
TABLE_TAGS = {
    "silver_stops": SILVER_TAGS, "silver_stations": SILVER_TAGS, "dim_date": GOLD_TAGS, "dim_station": GOLD_TAGS,
    "fact_stops": GOLD_TAGS, "daily_station_performance": GOLD_TAGS,
}


def csv_to_daily_performance(spark: SparkSession, services_path: str, stations_path: str,
                             warehouse: str | None = None, at: datetime | None = None) -> DataFrame:
    """Load service and station files and rebuild every table from them.

    Both bronze tables are stored first, malformed lines included with their
    text, and the silver and gold tables are built from what was stored.  Each
    table is named in the session's catalog with its comment and tags.  Every
    run replaces all tables, so nothing of an earlier delivery stays.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")

    def bronze(df: DataFrame, name: str) -> DataFrame:
        return materialize_table(df, name, f"{warehouse}/{name}", TABLE_COMMENTS[name], BRONZE_TAGS)

    stops = bronze(feeds.read_evolving_csv(spark, services_path, at=at), "bronze_services")
    stations = bronze(feeds.read_stations_csv(spark, stations_path, at), "bronze_stations")
    refresh_tables(stops.where(stops[feeds.CORRUPT_COLUMN].isNull()), stations, warehouse, at, resume=False)
    for name, _, _ in REFRESH_ORDER:
        register_table(spark, name, current_version(spark, f"{warehouse}/{name}"), TABLE_COMMENTS.get(name),
                       TABLE_TAGS.get(name))
    return spark.table("daily_station_performance").select(*DAILY_PERFORMANCE_COLUMNS)
