"""Earliest arrivals over a timetable, one round for each change of train."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.services import stop_order
from railpulse.session import scratch_path

c = F.col
START_HOUR = 8
CHANGE_MIN = 5
LOCAL_ZONE = "Europe/Amsterdam"


def store_calls(current: DataFrame, start: Column, tasks: int) -> str:
    """Store the calls from ``start`` on in buckets by service, so that no round shuffles them; returns the table's name."""
    calls = current.repartition(tasks, "service_id").withColumn("_start", start).select(
        "service_date", "service_id", c("stop_station_code").alias("station_code"), "_start",
        F.row_number().over(Window.partitionBy("service_id").orderBy(*stop_order())).alias("place"),
        F.when(~c("stop_arrival_cancelled"), c("stop_arrival_time")).alias("arrives"),
        F.when(~c("stop_departure_cancelled"), c("stop_departure_time")).alias("leaves")).where(
        "arrives >= _start OR leaves >= _start").drop("_start")
    table = f"calls_{uuid.uuid4().hex[:12]}"
    calls.write.bucketBy(tasks, "service_id").option("path", scratch_path(current.sparkSession, table)).saveAsTable(table)
    return table


def earliest_arrivals(current: DataFrame, hub: str | None, start_hour: int = START_HOUR,
                      change_min: int = CHANGE_MIN, tasks: int | None = None) -> DataFrame:
    """Per service date and station other than ``hub``: the earliest arrival and the fewest changes for it.

    A traveller leaves the hub at ``start_hour`` local time or later and needs
    ``change_min`` minutes between trains.  Round k knows the earliest arrival
    with up to k changes at every station.  The next round lets travellers board
    where the last one brought them earlier, and carries them down each train.
    The calls are dealt by service to ``tasks`` tasks once and stored that way;
    after that only the arrivals move, one row for each date and station.
    Callers need a checkpoint folder.
    """
    spark = current.sparkSession
    day = c("service_date")
    start = F.make_timestamp(F.year(day), F.month(day), F.day(day), F.lit(start_hour), F.lit(0), F.lit(0), F.lit(LOCAL_ZONE))
    run = Window.partitionBy("service_date", "service_id").orderBy("place")
    stored = store_calls(current, start, tasks or spark.sparkContext.defaultParallelism)
    calls = spark.table(stored)
    news = calls.select("service_date").distinct().select(
        "service_date", F.lit(hub).alias("station_code"), start.alias("ready")).checkpoint()
    known, changes = None, 0
    while True:
        boarded = calls.join(F.broadcast(news), ["service_date", "station_code"], "left")
        caught = F.min(F.when(c("leaves") >= c("ready"), c("leaves"))).over(run.rowsBetween(Window.unboundedPreceding, -1))
        found = boarded.withColumn("_caught", caught).where(
            (c("arrives") >= c("_caught")) & c("station_code").isNotNull() & (c("station_code") != F.lit(hub))).groupBy(
            "service_date", "station_code").agg(F.min("arrives").alias("arrival_time")).withColumn("changes", F.lit(changes))
        if known is not None:
            # of equally early arrivals, the one with fewer changes stays
            found = known.union(found.select(*known.columns)).groupBy("service_date", "station_code").agg(
                F.min(F.struct("arrival_time", "changes")).alias("a")).select("service_date", "station_code", "a.*")
        known = found.checkpoint()
        news = known.where(c("changes") == changes).select(
            "service_date", "station_code", (c("arrival_time") + F.make_dt_interval(mins=F.lit(change_min))).alias("ready"))
        if news.isEmpty():
            spark.sql(f"DROP TABLE {stored}")
            return known
        changes += 1
