"""Silver, fact and daily tables that follow the loads, one service date at a time.

A run stores all rows of the service dates it touches, in every table, under a
folder of its own, and ends by storing the list of those dates.  A date's rows
are those of the last finished run that lists it.  So other dates stay as they
were, all tables change together, a stopped run changes nothing, and a date that
has lost its rows is simply listed without any.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions import calendar as cal
from railpulse.operators import dimensions, facts, performance, silver
from railpulse.operators.facts import FACT_STOPS_SQL
from railpulse.operators.performance import DAILY_STATION_PERFORMANCE_SQL
from railpulse.operators.silver import SILVER_STOPS_SQL
from railpulse.plans.storage import is_complete, layout, list_dirs, new_version_name
from railpulse.session import scratch_path
from railpulse.sources import tables

c = F.col
RUN_DATES = "run_dates"
# by table: the service date of a row
TABLE_DATES = {
    "stops": "service_date",
    "silver_stops": "service_date",
    "fact_stops": "to_date(string(date_key), 'yyyyMMdd')",
    "daily_station_performance": "full_date",
}


def read_current(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """The table's current rows, or None before the first finished run."""
    runs = [run for run in list_dirs(spark, f"{warehouse}/{RUN_DATES}")
            if is_complete(spark, f"{warehouse}/{RUN_DATES}/{run}")]
    if not runs:
        return None

    def stored(name: str) -> DataFrame:
        return spark.read.option("basePath", f"{warehouse}/{name}").parquet(
            *[f"{warehouse}/{name}/{run}" for run in runs])

    latest = stored(RUN_DATES).groupBy(c("service_date").alias("_date")).agg(F.max("run").alias("_run"))
    return stored(table).join(F.broadcast(latest), (c("run") == c("_run")) & (F.expr(TABLE_DATES[table]) == c("_date")), "left_semi").drop("run")


def replace_dates(spark: SparkSession, warehouse: str, stops: DataFrame, dates: DataFrame, stations: DataFrame,
                  at: datetime | None = None) -> None:
    """Rebuild every table for the service ``dates``, of which ``stops`` are all raw rows.

    The raw rows are arranged by date and station once.  The silver and fact
    rows made from the stored ones keep that order, without a further shuffle.
    """
    run = f"run={new_version_name()}"

    def store(df: DataFrame, table: str) -> DataFrame:
        path = f"{warehouse}/{table}/{run}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    dim_station = dimensions.dim_station(silver.silver_stations(silver.bronze_stations(stations, at), at), at)
    arranged = layout(stops, ["service_date"], ["stop_station_code", "stop_rdt_id"])
    cleaned = store(silver.silver_stops(store(arranged, "stops"), at), "silver_stops")
    fact = store(facts.fact_stops(cleaned, dim_station, at), "fact_stops")
    daily = performance.daily_station_performance(fact, dimensions.dim_date(spark), dim_station, at)
    store(layout(daily, ["date_key"], ["station_key"]), "daily_station_performance")
    dates.write.parquet(f"{warehouse}/{RUN_DATES}/{run}")


def add_loads(spark: SparkSession, warehouse: str, loads: DataFrame, stations: DataFrame,
              at: datetime | None = None) -> None:
    """Bring the tables up to date with newly delivered rows.

    Rows of a load are known by their ``ingest_datetime``; loads that the
    tables hold already are skipped, and without a new one nothing changes.
    """
    current = read_current(spark, warehouse, "stops")
    if current is not None:
        # without the hint, Spark shuffles every column of the delivered rows before it sees how few the loads are
        loads = loads.join(F.broadcast(current.select("ingest_datetime").distinct()), "ingest_datetime", "left_anti")
    if loads.isEmpty():
        return
    dates = loads.select("service_date").distinct()
    stops = loads if current is None else \
        loads.unionByName(current.join(F.broadcast(dates), "service_date", "left_semi"))
    replace_dates(spark, warehouse, stops, dates, stations, at)


def load_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per service date: its loads, the last of them, and its rows in each table."""
    report = read_current(spark, warehouse, "stops").groupBy("service_date").agg(
        F.count_distinct("ingest_datetime").alias("loads"), F.max("ingest_datetime").alias("last_load"))
    counts = {"silver_rows": "silver_stops", "fact_rows": "fact_stops", "daily_rows": "daily_station_performance"}
    for name, table in counts.items():
        rows = read_current(spark, warehouse, table).groupBy(F.expr(TABLE_DATES[table]).alias("service_date")) \
            .agg(F.count(F.lit(1)).alias(name))
        report = report.join(rows, "service_date", "left")
    return report.fillna(0, list(counts))


def withdraw_loads(spark: SparkSession, warehouse: str, stations: DataFrame, first: date, last: date,
                   at: datetime | None = None) -> DataFrame:
    """Take back all rows loaded from ``first`` to ``last`` (dates in UTC, inclusive).

    The tables become what they would be had the loads never come.  Returns one
    row per stop that lost a row: 'removed' if none is left, 'restored' if an
    earlier version is current again, 'unaffected' if its current version stays.
    """
    before = read_current(spark, warehouse, "stops")
    withdrawn = cal.utc_date(c("ingest_datetime")).between(F.lit(first), F.lit(last))
    dates = before.where(withdrawn).select("service_date").distinct()
    if not dates.isEmpty():
        remaining = before.where(~withdrawn).join(F.broadcast(dates), "service_date", "left_semi")
        replace_dates(spark, warehouse, remaining, dates, stations, at)

    # the rows of finished runs are never changed, so the former state can still be read
    taken, left = F.when(withdrawn, c("ingest_datetime")), F.when(~withdrawn, c("ingest_datetime"))
    stops = before.groupBy("stop_rdt_id").agg(
        F.max(taken).alias("_taken"), F.max_by("file_name", left).alias("current_file_name"),
        F.max(left).alias("current_ingest_datetime")).where(c("_taken").isNotNull())
    outcome = (F.when(c("current_ingest_datetime").isNull(), "removed")
               .when(c("_taken") > c("current_ingest_datetime"), "restored").otherwise("unaffected"))
    return stops.select("stop_rdt_id", outcome.alias("outcome"), "current_file_name", "current_ingest_datetime")


def partition_backfill(spark: SparkSession, source_dir: str, first_date: date = date(2024, 1, 1),
                       last_date: date = date(2024, 1, 31), warehouse: str | None = None,
                       at: datetime | None = None) -> DataFrame:
    """Recompute all service dates from ``first_date`` to ``last_date`` from the delivered tables.

    A warehouse without tables, as by default, first gets all loads.  Returns
    the rows of the fact and the daily table per date of the range with stops.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    raw, stations = tables.train_stops(spark, source_dir), tables.stations(spark, source_dir)
    if read_current(spark, warehouse, "stops") is None:
        add_loads(spark, warehouse, raw, stations, at)
    dates = dimensions.date_spine(spark, first_date, last_date).toDF("service_date")
    stops = raw.where(c("service_date").between(F.lit(first_date), F.lit(last_date)))
    replace_dates(spark, warehouse, stops, dates, stations, at)

    def rows(table: str, name: str) -> DataFrame:
        low, high = (cal.date_key(F.lit(day)) for day in (first_date, last_date))
        return read_current(spark, warehouse, table).where(c("date_key").between(low, high)) \
            .groupBy("date_key").agg(F.count(F.lit(1)).alias(name))

    return rows("fact_stops", "fact_rows").join(rows("daily_station_performance", "daily_rows"), "date_key", "left") \
        .fillna(0, ["daily_rows"])


# ---------------------------------------------------------------- reference SQL

LOAD_REPORT_SQL = f"""
SELECT t.*, coalesce(s.n, 0) AS silver_rows, coalesce(f.n, 0) AS fact_rows, coalesce(d.n, 0) AS daily_rows
FROM (SELECT service_date, count(DISTINCT ingest_datetime) AS loads, max(ingest_datetime) AS last_load
      FROM train_stops GROUP BY 1) t
LEFT JOIN (SELECT service_date, count(*) AS n FROM ({SILVER_STOPS_SQL}) x GROUP BY 1) s USING (service_date)
LEFT JOIN (SELECT strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS service_date, count(*) AS n
           FROM ({FACT_STOPS_SQL}) x GROUP BY 1) f USING (service_date)
LEFT JOIN (SELECT full_date AS service_date, count(*) AS n FROM ({DAILY_STATION_PERFORMANCE_SQL}) x GROUP BY 1) d
  USING (service_date)
"""

# Withdrawal of the loads of November 2025.
WITHDRAW_LOADS_SQL = """
WITH r AS (SELECT *, CAST(ingest_datetime AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
             AS gone FROM train_stops),
v AS (SELECT stop_rdt_id, gone, file_name, ingest_datetime FROM r
      QUALIFY row_number() OVER (PARTITION BY stop_rdt_id, gone ORDER BY ingest_datetime DESC) = 1)
SELECT g.stop_rdt_id, CASE WHEN k.stop_rdt_id IS NULL THEN 'removed'
    WHEN g.ingest_datetime > k.ingest_datetime THEN 'restored' ELSE 'unaffected' END AS outcome,
  k.file_name AS current_file_name, k.ingest_datetime AS current_ingest_datetime
FROM v g LEFT JOIN v k ON k.stop_rdt_id = g.stop_rdt_id AND NOT k.gone WHERE g.gone
"""

def _backfill_sql(first: str, last: str) -> str:
    lo, hi = first.replace("-", ""), last.replace("-", "")
    return f"""
WITH f AS (SELECT date_key, count(*) AS fact_rows FROM ({FACT_STOPS_SQL}) a
           WHERE date_key BETWEEN {lo} AND {hi} GROUP BY 1),
d AS (SELECT date_key, count(*) AS daily_rows FROM ({DAILY_STATION_PERFORMANCE_SQL}) b
      WHERE date_key BETWEEN {lo} AND {hi} GROUP BY 1)
SELECT f.date_key, f.fact_rows, coalesce(d.daily_rows, 0) AS daily_rows FROM f LEFT JOIN d USING (date_key)
"""


# Reference SQL: per day of the default backfill range, rows of the fact and daily tables.
PARTITION_BACKFILL_SQL = _backfill_sql("2024-01-01", "2024-01-31")
