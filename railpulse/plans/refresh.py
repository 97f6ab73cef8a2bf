"""Whole-pipeline jobs: full refresh, resumable refresh, compaction."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import dimensions, facts, performance, silver
from railpulse.plans.core import (
    CLUSTER_KEY, DAILY_PARTITIONS, FACT_PARTITIONS, SILVER_STOP_PARTITIONS, observed_rule_counts,
)
from railpulse.plans.storage import (
    current_version, partition_file_counts, publish_table, read_parquet,
)
from railpulse.session import scratch_path
from railpulse.sources import tables

log = logging.getLogger(__name__)


def _refresh_counts_sql() -> str:
    from railpulse.operators.dimensions import DIM_DATE_SQL, DIM_STATION_SQL
    from railpulse.operators.facts import (
        FACT_STOPS_NS_SQL, FACT_STOPS_SQL, STOPS_ARRIVA_SQL, STOPS_BLAUWNET_SQL, STOPS_RNET_SQL,
    )
    from railpulse.operators.performance import DAILY_STATION_PERFORMANCE_SQL
    from railpulse.operators.silver import SILVER_STATIONS_SQL, SILVER_STOPS_SQL
    parts = [("silver_stops", SILVER_STOPS_SQL), ("silver_stations", SILVER_STATIONS_SQL),
             ("dim_date", DIM_DATE_SQL), ("dim_station", DIM_STATION_SQL),
             ("fact_stops", FACT_STOPS_SQL), ("fact_stops_ns", FACT_STOPS_NS_SQL),
             ("stops_arriva", STOPS_ARRIVA_SQL), ("stops_blauwnet", STOPS_BLAUWNET_SQL),
             ("stops_rnet", STOPS_RNET_SQL), ("daily_station_performance", DAILY_STATION_PERFORMANCE_SQL)]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t{i}"
        for i, (name, sql) in enumerate(parts))

# The refreshed tables in dependency order, with their storage layout.
REFRESH_ORDER = [
    ("silver_stops", SILVER_STOP_PARTITIONS, []),
    ("silver_stations", [], []),
    ("dim_date", [], []),
    ("dim_station", [], []),
    ("fact_stops", FACT_PARTITIONS, CLUSTER_KEY),
    ("fact_stops_ns", [], []),
    ("stops_arriva", [], []),
    ("stops_blauwnet", [], []),
    ("stops_rnet", [], []),
    ("daily_station_performance", DAILY_PARTITIONS, CLUSTER_KEY),
]


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after a number of tables."""


def _build(spark: SparkSession, name: str, stops: DataFrame, stations: DataFrame, stored,
           at: datetime | None) -> DataFrame:
    """The DataFrame of table ``name``, reading only inputs and tables stored before it."""
    if name == "silver_stops":
        return silver.silver_stops(stops, at)
    if name == "silver_stations":
        return silver.silver_stations(stations, at)
    if name == "dim_date":
        return dimensions.dim_date(spark)
    if name == "dim_station":
        return dimensions.dim_station(stored("silver_stations"), at)
    if name == "fact_stops":
        return facts.fact_stops(stored("silver_stops"), stored("dim_station"), at)
    if name in facts.COMPANY_SLICES:
        return facts.company_slice(stored("fact_stops"), facts.COMPANY_SLICES[name])
    if name == "daily_station_performance":
        return performance.daily_station_performance(stored("fact_stops"), stored("dim_date"),
                                                     stored("dim_station"), at)
    raise KeyError(name)


def version_name(path: str | None) -> str:
    """Folder name of a version, which sorts by time; empty without one."""
    return path.rsplit("/", 1)[-1] if path else ""


def refresh(spark: SparkSession, source_dir: str, warehouse: str, at: datetime | None = None,
            stop_after: int | None = None) -> DataFrame:
    """Build every silver and gold table from the delivered tables under ``source_dir``."""
    stations = silver.bronze_stations(tables.stations(spark, source_dir), at)
    return refresh_tables(tables.train_stops(spark, source_dir), stations, warehouse, at, stop_after)


def refresh_tables(stops: DataFrame, stations: DataFrame, warehouse: str, at: datetime | None = None,
                   stop_after: int | None = None, resume: bool = True) -> DataFrame:
    """Build every silver and gold table in dependency order under ``warehouse``
    from bronze stops and stations.

    Every run writes new versions of all tables.  Only a run that stopped is
    resumed: a run ends with the last table, so tables with a complete version
    newer than that one belong to a run that has not ended, and are kept.  A
    partly written version has no ``_SUCCESS`` marker and is ignored.  Each table
    is published as a new version only once its write has committed.  Without
    ``resume`` every table is built, as new inputs require.  Returns one row per table with its row count.
    """
    spark = stops.sparkSession
    counts: list[tuple[str, int]] = []
    done = 0
    ended = version_name(current_version(spark, f"{warehouse}/{REFRESH_ORDER[-1][0]}"))

    opened: dict[str, DataFrame] = {}

    def stored(name: str) -> DataFrame:
        # one DataFrame per stored table, so its files are listed once per refresh
        if name not in opened:
            version = current_version(spark, f"{warehouse}/{name}")
            if version is None:
                raise FileNotFoundError(f"{name} has not been written")
            opened[name] = read_parquet(spark, version)
        return opened[name]

    for name, partition_by, cluster_by in REFRESH_ORDER:
        table_dir = f"{warehouse}/{name}"
        version = current_version(spark, table_dir)
        if not resume or version_name(version) <= ended:
            if stop_after is not None and done >= stop_after:
                raise RefreshStopped(f"stopped before {name}")
            df = _build(spark, name, stops, stations, stored, at)
            obs = Observation(f"rows_{name}")
            df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            if name == "silver_stops":
                df, rules = observed_rule_counts(df, "silver_rules_refresh")
            publish_table(df, table_dir, partition_by, cluster_by)
            counts.append((name, int(obs.get["rows"])))
            if name == "silver_stops":
                log.info("silver stop rules on output: %s", rules.get)
            done += 1
        else:
            counts.append((name, stored(name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def full_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                 at: datetime | None = None) -> DataFrame:
    """Rebuild all ten tables into a fresh warehouse folder and report their row counts."""
    return refresh(spark, source_dir, warehouse or scratch_path(spark, "warehouse"), at)


def stored_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    version = current_version(spark, f"{warehouse}/{name}")
    if version is None:
        raise FileNotFoundError(f"{name} has not been written under {warehouse}")
    return read_parquet(spark, version)


# ------------------------------------------------------------------ compaction

def compact_table(spark: SparkSession, source: str, target: str, partition_by: list[str],
                  max_rows_per_file: int = 1_000_000, seed: int = 7) -> DataFrame:
    """Rewrite a partitioned table from many small files into few, at a new location.

    Each partition's rows are spread over ceil(rows / max_rows_per_file)
    buckets by a seeded random draw, and each bucket is written by one task
    as one file, so a partition never gets more files than that and a large
    partition is written by several tasks in parallel.  The source is only
    read; it stays valid until the caller switches to the copy.
    Returns rows and files per partition of the copy.
    """
    src = spark.read.parquet(source)
    sizes = (src.groupBy(*partition_by).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(max_rows_per_file)).cast("int").alias("_buckets")))
    keyed = src.join(sizes, partition_by).withColumn(
        "_bucket", (F.rand(seed) * F.col("_buckets")).cast("int"))
    out = keyed.repartition(*[F.col(c) for c in partition_by], F.col("_bucket")) \
        .drop("_buckets", "_bucket")
    out.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return partition_file_counts(spark, target, partition_by)


# Reference SQL: the row count of every refreshed table.
FULL_REFRESH_SQL = _refresh_counts_sql()
