"""Earliest arrivals against a plain search, and percentiles from stored days against all delays."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from railpulse.operators import percentiles, routing
from railpulse.plans import reports
from railpulse.plans.star import StarSchema
from railpulse.session import shared_dir

START = dt.datetime(2024, 3, 1, 7)  # 08:00 in Amsterdam


def plain_search(calls, hub, change=dt.timedelta(minutes=5)):
    """Earliest arrival and fewest changes by extending every journey until none gets better."""
    trains = defaultdict(list)
    for service, place, station, arrives, leaves in sorted(calls, key=lambda r: r[:2]):
        trains[service].append((station, arrives, leaves))
    best, todo = {}, [(hub, START, -1)]
    while todo:
        at, ready, changes = todo.pop()
        for stops in trains.values():
            for i, (station, _, leaves) in enumerate(stops):
                if station == at and leaves and leaves >= ready:
                    for other, arrives, _ in stops[i + 1:]:
                        label = (arrives, changes + 1)
                        if other and other != hub and arrives and arrives >= leaves and not any(
                                a <= label[0] and n <= label[1] for a, n in best.get(other, [])):
                            best.setdefault(other, []).append(label)
                            todo.append((other, arrives + change, changes + 1))
    return {station: min(labels) for station, labels in best.items()}


def test_earliest_arrivals_equal_a_plain_search(spark):
    shared_dir(spark)
    rng, rows, calls = random.Random(4), [], []
    for service in range(60):  # made-up trains over twelve stations
        at = START + dt.timedelta(minutes=rng.randint(-60, 400))
        for place, station in enumerate(rng.sample("ABCDEFGHIJKL", rng.randint(2, 5))):
            leaves = at + dt.timedelta(minutes=rng.randint(0, 3))
            gone, code = (rng.random() < .1, rng.random() < .1), None if rng.random() < .05 else station
            rows.append((service, service * 10 + place, START.date(), code, at, leaves, *gone))
            calls.append((service, place, code, None if gone[0] else at, None if gone[1] else leaves))
            at = leaves + dt.timedelta(minutes=rng.randint(4, 40))
    current = spark.createDataFrame(rows, "service_id long, stop_id long, service_date date, stop_station_code string, stop_arrival_time timestamp,"
                                    " stop_departure_time timestamp, stop_arrival_cancelled boolean, stop_departure_cancelled boolean")
    found = {r.station_code: (r.arrival_time, r.changes) for r in routing.earliest_arrivals(current, "A").collect()}
    assert found == plain_search(calls, "A") and max(n for _, n in found.values()) >= 2
    assert routing.earliest_arrivals(current, None).count() == 0


def test_earliest_arrivals_of_delivered_stops(spark, odd):
    rows = reports.earliest_arrivals(spark, odd)
    assert rows.count() == rows.select("service_date", "station_code").distinct().count() > 0


def test_percentiles_have_the_right_rank(spark, odd):
    stops = StarSchema(spark, odd).silver_stops
    # made-up repeats, so that some groups are larger than a sketch
    many = stops.withColumn("stop_station_code", F.lit("ALL")).withColumn("stop_arrival_delay", F.col("stop_arrival_delay") * 7 + F.col("stop_id") % 7)
    delays = defaultdict(list)
    both = stops.union(many.select(*stops.columns)).checkpoint()
    for r in both.where("stop_station_code IS NOT NULL AND stop_arrival_delay IS NOT NULL").select(
            "stop_station_code", "service_date", "stop_arrival_delay").collect():
        day = r.service_date
        for period, start in (("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1)),
                              ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)), ("year", day.replace(month=1, day=1))):
            delays[r.stop_station_code, period, start].append(r.stop_arrival_delay)
    found = percentiles.period_delay_percentiles(percentiles.daily_delay_summaries(both)).collect()
    assert len(found) == len(delays)
    for r in found:
        values = sorted(delays[r.stop_station_code, r.period, r.period_start])
        assert r.n == len(values)
        for got, percent in ((r.median_delay, 50), (r.p95_delay, 95)):
            rank, first, last = -(-percent * r.n // 100), values.index(got) + 1, len(values) - values[::-1].index(got)
            assert first - 0.01 * r.n <= rank <= last + 0.01 * r.n if r.n >= 100 else values[rank - 1] == got
    assert max(r.n for r in found) > percentiles.SKETCH_SIZE


def test_percentile_job_counts_every_delay(spark, odd):
    years = reports.period_delay_percentiles(spark, odd).where("period = 'year'").agg(F.sum("n")).first()[0]
    assert years == StarSchema(spark, odd).silver_stops.where("stop_station_code IS NOT NULL AND stop_arrival_delay IS NOT NULL").count()


def test_rounds_do_not_shuffle_the_calls(spark, sf0001):
    stored = routing.store_calls(reports._current(spark, sf0001), F.to_timestamp("service_date"), 5)
    along = Window.partitionBy("service_date", "service_id").orderBy("place")
    ridden = spark.table(stored).withColumn("before", F.lag("leaves").over(along))
    text = spark._jvm.PythonSQLUtils.explainString(ridden._jdf.queryExecution(), "formatted")
    assert "Window" in text and "Exchange" not in text
    assert ridden.count()
