"""Reading the delivered Parquet tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAIN_STOPS = "train_stops"
STATIONS = "stations"
STATION_SNAPSHOTS = "station_snapshots"
FEED_LINES = "feed_lines"
PLANNED_TRANSFERS = "planned_transfers"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A delivered table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def train_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TRAIN_STOPS)


def stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STATIONS)


def station_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STATION_SNAPSHOTS)


def feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, FEED_LINES)


def planned_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, PLANNED_TRANSFERS)
