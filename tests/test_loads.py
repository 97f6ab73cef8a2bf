"""Tables that follow the loads: touched dates only, repeated loads, withdrawn loads."""

import glob
import os
from datetime import date

from pyspark.sql import functions as F

from railpulse.operators import performance
from railpulse.plans import loads
from railpulse.plans.star import StarSchema
from railpulse.session import scratch_path
from tests.compare import assert_same, rows_of_spark
from tests.test_storage import _same_rows

FIRST, LAST = date(2025, 11, 1), date(2025, 11, 30)


def test_loads_arrive_in_runs_and_a_period_is_withdrawn(spark, odd):
    star, warehouse = StarSchema(spark, odd), scratch_path(spark, "load-tables")
    raw = star.train_stops
    split = F.col("ingest_datetime") < F.lit("2025-09-01").cast("timestamp")
    loads.add_loads(spark, warehouse, raw.where(split), star.stations)
    early = loads.read_current(spark, warehouse, "silver_stops")
    stamps = set(rows_of_spark(early, ["service_date", "silver_processed_timestamp"]))
    loads.add_loads(spark, warehouse, raw, star.stations)
    assert_same(loads.load_report(spark, warehouse), odd, loads.LOAD_REPORT_SQL)

    now = loads.read_current(spark, warehouse, "silver_stops")
    assert _same_rows(now, star.silver_stops)
    touched = {r[0] for r in raw.where(~split).select("service_date").distinct().collect()}
    kept = {s for s in stamps if s[0] not in touched}
    assert kept and kept <= set(rows_of_spark(now, ["service_date", "silver_processed_timestamp"]))

    loads.add_loads(spark, warehouse, raw, star.stations)  # nothing new
    runs = loads.list_dirs(spark, f"{warehouse}/{loads.RUN_DATES}")
    assert len(runs) == 2

    assert_same(loads.withdraw_loads(spark, warehouse, star.stations, FIRST, LAST), odd, loads.WITHDRAW_LOADS_SQL)
    rest = StarSchema(spark, odd)
    rest.train_stops = raw.where(~F.to_date("ingest_datetime").between(F.lit(FIRST), F.lit(LAST)))
    assert _same_rows(loads.read_current(spark, warehouse, "fact_stops"), rest.fact_stops)
    daily = performance.daily_station_performance(rest.fact_stops, rest.dim_date, rest.dim_station)
    assert _same_rows(loads.read_current(spark, warehouse, "daily_station_performance"), daily)
    assert loads.withdraw_loads(spark, warehouse, star.stations, FIRST, LAST).isEmpty()


def test_new_loads_are_found_without_shuffling_the_stops(spark, sf0001, monkeypatch):
    star, warehouse, rebuilt = StarSchema(spark, sf0001), scratch_path(spark, "large-tables"), []
    early = star.train_stops.where("ingest_datetime < '2025-09-01'")
    loads.add_loads(spark, warehouse, early, star.stations)
    monkeypatch.setattr(loads, "replace_dates", lambda spark, warehouse, stops, *rest: rebuilt.append(stops))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plans joins as for tables above the limit
    try:
        loads.add_loads(spark, warehouse, star.train_stops, star.stations)
        plan = rebuilt[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _files(warehouse):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{warehouse.replace('file:', '')}/*/run=*/*")}


def test_backfill_replaces_only_the_range(spark, sf0001):
    source, warehouse = scratch_path(spark, "source"), scratch_path(spark, "backfill-tables")
    before = StarSchema(spark, sf0001)
    loads.add_loads(spark, warehouse, before.train_stops, before.stations)
    files = _files(warehouse)

    in_range = F.col("date_key").between(20240110, 20240120)
    lost = before.fact_stops.where(in_range).agg(F.min("date_key")).first()[0]
    # the new delivery has lost that day, all of February and every second stop
    before.train_stops.where(f"date_format(service_date, 'yyyyMMdd') <> '{lost}' AND month(service_date) <> 2 AND stop_rdt_id % 2 = 0") \
        .write.parquet(f"{source}/train_stops.parquet")
    before.stations.write.parquet(f"{source}/stations.parquet")
    out = loads.partition_backfill(spark, source, date(2024, 1, 10), date(2024, 1, 20), warehouse)

    after = StarSchema(spark, source)
    want = before.fact_stops.where(~in_range).unionByName(after.fact_stops.where(in_range))
    assert _same_rows(loads.read_current(spark, warehouse, "fact_stops"), want)
    daily = performance.daily_station_performance(want, before.dim_date, before.dim_station)
    assert _same_rows(loads.read_current(spark, warehouse, "daily_station_performance"), daily)
    counts = {r.date_key: r.fact_rows for r in out.collect()}
    assert counts and lost not in counts and sum(counts.values()) == after.fact_stops.where(in_range).count()
    assert files.items() <= _files(warehouse).items()


def test_backfill_job_matches_sql(spark, sf0001):
    assert_same(loads.partition_backfill(spark, sf0001), sf0001, loads.PARTITION_BACKFILL_SQL)
