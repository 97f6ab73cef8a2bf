"""Lazy access to every layer built from one source folder."""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import dimensions, facts, silver
from railpulse.operators.dimensions import CALENDAR_END, CALENDAR_START
from railpulse.sources import tables


class StarSchema:
    """Silver tables, dimensions and the stop fact over the delivered inputs.

    Each property is a lazy DataFrame; nothing runs until an action.  Spark
    plans every report from the raw scans, so filters and column pruning
    reach the Parquet files.
    """

    def __init__(self, spark: SparkSession, source_dir: str, at: datetime | None = None,
                 calendar_start: date = CALENDAR_START, calendar_end: date = CALENDAR_END):
        self.spark = spark
        self.source_dir = source_dir
        self.at = at
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @cached_property
    def train_stops(self) -> DataFrame:
        return tables.train_stops(self.spark, self.source_dir)

    @cached_property
    def stations(self) -> DataFrame:
        return tables.stations(self.spark, self.source_dir)

    @cached_property
    def silver_stops(self) -> DataFrame:
        return silver.silver_stops(self.train_stops, self.at)

    @cached_property
    def silver_stations(self) -> DataFrame:
        return silver.silver_stations(silver.bronze_stations(self.stations, self.at), self.at)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_station(self) -> DataFrame:
        return dimensions.dim_station(self.silver_stations, self.at)

    @cached_property
    def fact_stops(self) -> DataFrame:
        return facts.fact_stops(self.silver_stops, self.dim_station, self.at)

    @cached_property
    def calendar_fact_stops(self) -> DataFrame:
        """The stop fact on calendar days; the range of service dates reaches the scan."""
        days = self.silver_stops.where(
            F.col("service_date").between(F.lit(self.calendar_start), F.lit(self.calendar_end)))
        return facts.fact_stops(days, self.dim_station, self.at)
