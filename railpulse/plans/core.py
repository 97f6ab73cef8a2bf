"""Jobs that build and store the silver and gold tables.

Each job reads the delivered tables under ``source_dir``, writes its table
(with the layout the table is meant to have) under ``target`` - by default
a fresh folder in the session's shared folder - and returns the stored
table read back.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.measures import count_if
from railpulse.operators import dimensions, facts, performance, silver
from railpulse.plans.star import StarSchema
from railpulse.plans.storage import read_parquet, write_parquet
from railpulse.schemas import (
    DAILY_PERFORMANCE_COLUMNS, DIM_DATE_COLUMNS, DIM_STATION_COLUMNS, FACT_STOP_COLUMNS,
    SILVER_STATION_COLUMNS, SILVER_STOP_COLUMNS,
)
from railpulse.session import scratch_path

log = logging.getLogger(__name__)

SILVER_STOP_PARTITIONS = ["service_year", "service_month"]
FACT_PARTITIONS = ["date_key"]
DAILY_PARTITIONS = ["year_month"]
CLUSTER_KEY = ["station_key"]


def store(df: DataFrame, target: str, columns: list[str], partition_by=(), cluster_by=()) -> DataFrame:
    """Write ``df`` to ``target`` and return the stored rows in ``columns`` order."""
    schema = df.schema
    write_parquet(df, target, partition_by, cluster_by)
    return read_parquet(df.sparkSession, target, columns, schema)


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or scratch_path(spark, name)


def observed_rule_counts(df: DataFrame, name: str = "silver_rules") -> tuple[DataFrame, Observation]:
    """Attach the silver not-NULL rule counts to a write, computed in the same pass."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    for rule, column in silver.STOP_RULES:
        metrics.append(count_if(F.col(column).isNotNull()).alias(rule))
    return df.observe(obs, *metrics), obs


def build_silver_stops(spark: SparkSession, source_dir: str, target: str | None = None,
                       at: datetime | None = None) -> DataFrame:
    """Silver stops, stored partitioned by service year and month, with the rule
    counts of the output observed during the write."""
    star = StarSchema(spark, source_dir, at)
    df, obs = observed_rule_counts(star.silver_stops)
    out = store(df, _target(spark, target, "silver_stops"), SILVER_STOP_COLUMNS,
                SILVER_STOP_PARTITIONS)
    log.info("silver stop rules on output: %s", obs.get)
    return out


def build_silver_stations(spark: SparkSession, source_dir: str, target: str | None = None,
                          at: datetime | None = None) -> DataFrame:
    star = StarSchema(spark, source_dir, at)
    return store(star.silver_stations, _target(spark, target, "silver_stations"),
                 SILVER_STATION_COLUMNS)


def build_dim_date(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Calendar dimension; it runs with the refresh but never depends on the stops."""
    star = StarSchema(spark, source_dir)
    return store(star.dim_date, _target(spark, target, "dim_date"), DIM_DATE_COLUMNS)


def build_dim_station(spark: SparkSession, source_dir: str, target: str | None = None,
                      at: datetime | None = None) -> DataFrame:
    """Station dimension as a full rebuild; repeated codes are stored as a table of their own."""
    star = StarSchema(spark, source_dir, at)
    out = store(star.dim_station, _target(spark, target, "dim_station"), DIM_STATION_COLUMNS)
    repeated = dimensions.duplicate_station_codes(star.stations).select("station_code")
    report = scratch_path(spark, "repeated_station_codes")
    write_parquet(repeated, report)
    if n := read_parquet(spark, report).count():
        log.warning("%d station codes were delivered more than once; they are listed in %s", n, report)
    return out


def duplicate_station_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.duplicate_station_codes(StarSchema(spark, source_dir).stations)


def build_fact_stops(spark: SparkSession, source_dir: str, target: str | None = None,
                     at: datetime | None = None) -> DataFrame:
    """Stop fact stored by day, with each station's rows contiguous within files."""
    star = StarSchema(spark, source_dir, at)
    return store(star.fact_stops, _target(spark, target, "fact_stops"), FACT_STOP_COLUMNS,
                 FACT_PARTITIONS, CLUSTER_KEY)


def build_company_slice(spark: SparkSession, source_dir: str, table: str,
                        target: str | None = None, at: datetime | None = None) -> DataFrame:
    star = StarSchema(spark, source_dir, at)
    company = facts.COMPANY_SLICES[table]
    return store(facts.company_slice(star.fact_stops, company), _target(spark, target, table),
                 FACT_STOP_COLUMNS)


def build_fact_stops_ns(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_company_slice(spark, source_dir, "fact_stops_ns")


def build_stops_arriva(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_company_slice(spark, source_dir, "stops_arriva")


def build_stops_blauwnet(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_company_slice(spark, source_dir, "stops_blauwnet")


def build_stops_rnet(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_company_slice(spark, source_dir, "stops_rnet")


def daily_station_performance(spark: SparkSession, source_dir: str,
                              at: datetime | None = None) -> DataFrame:
    """The daily station table as a lazy DataFrame (not stored)."""
    star = StarSchema(spark, source_dir, at)
    return performance.daily_station_performance(star.calendar_fact_stops, star.dim_date,
                                                 star.dim_station, at)


def build_daily_station_performance(spark: SparkSession, source_dir: str,
                                    target: str | None = None,
                                    at: datetime | None = None) -> DataFrame:
    """Daily station table stored by month, each station's rows contiguous in files."""
    df = daily_station_performance(spark, source_dir, at)
    return store(df, _target(spark, target, "daily_station_performance"),
                 DAILY_PERFORMANCE_COLUMNS, DAILY_PARTITIONS, CLUSTER_KEY)


def stop_rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.stop_rule_counts(StarSchema(spark, source_dir).train_stops)


def silver_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_drop_report(StarSchema(spark, source_dir).train_stops)
