"""Hand-worked cases: one station-day, single rules, change feed and catalog registration."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from railpulse.functions import bands, parsing, stations
from railpulse.functions.calendar import date_key
from railpulse.operators import dimensions, facts, performance, silver, snapshots
from railpulse.plans.storage import register_table, write_parquet
from railpulse.schemas import RAW_STOPS_SCHEMA
from railpulse.session import scratch_path

INGEST = datetime(2024, 3, 2, 3, 0, tzinfo=timezone.utc)


def _stop(stop_id, arr_delay, arr_cancelled, dep_cancelled, changed, code="UT"):
    # made-up stop rows for one station-day
    return (stop_id * 10, date(2024, 3, 1), "Intercity", "NS", 100 + stop_id, "false", "false", "5",
            stop_id, code, "Utrecht", "2024-03-01T08:00:00+01:00", arr_delay, arr_cancelled,
            "2024-03-01T08:02:00+01:00", "0", dep_cancelled, changed, "5", "5", "f.csv", INGEST)


def _stations(spark, rows):
    return spark.createDataFrame(rows, "rdt_id bigint, code string, uic bigint, name_short string, "
                                 "name_medium string, name_long string, slug string, country string, "
                                 "type string, geo_lat double, geo_lng double")


def test_one_station_day(spark):
    raw = spark.createDataFrame([
        _stop(1, "-1", "false", "false", "false"),
        _stop(2, "5", "false", "false", "true"),
        _stop(3, "6", "false", "true", "false"),
        _stop(4, "31", "false", "false", "false"),
        _stop(5, None, "false", "false", "false"),
        _stop(6, "0", "true", "true", "false"),
    ], RAW_STOPS_SCHEMA)
    # made-up station row
    st = _stations(spark, [(1, "UT", 8400621, "Utrecht", "Utrecht C.", "Utrecht Centraal", "utrecht-centraal",
                            "NL", "megastation", 52.09, 5.11)])
    dim_station = dimensions.dim_station(silver.silver_stations(silver.bronze_stations(st)))
    fact = facts.fact_stops(silver.silver_stops(raw), dim_station)
    bands_seen = sorted(r.arrival_delay_category for r in fact.collect())
    assert bands_seen == sorted(["Early/On-time", "Minor (1-5 min)", "Moderate (6-15 min)",
                                 "Severe (>30 min)", "N/A", "N/A"])
    row = performance.daily_station_performance(fact, dimensions.dim_date(spark), dim_station).first()
    assert (row.total_stops, row.on_time_arrivals, row.delayed_arrivals, row.cancelled_arrivals) == (6, 2, 4, 1)
    assert row.avg_arrival_delay_min == 8.2 and row.median_arrival_delay_min == 5
    assert row.p95_arrival_delay_min == 31 and row.max_arrival_delay_min == 31
    assert row.arrival_on_time_pct == Decimal("40.00")
    assert row.cancellation_rate_pct == Decimal("33.33")
    assert row.platform_change_rate_pct == Decimal("16.67")
    assert row.station_category == "Major Hub" and row.is_major_hub


def test_single_rules(spark):
    df = spark.createDataFrame(
        [("true", "0"), ("TRUE", "1"), ("1", "15"), ("yes", "16"), (None, "30"), (" true", " 4"),
         ("True", "x"), ("false", "3.7"), ("no", "-3.7"), ("true", ".5")], "f string, d string")
    got = df.select(parsing.parse_flag(F.col("f")).alias("f"), parsing.parse_delay(F.col("d")).alias("d")).collect()
    assert [r.f for r in got] == [True, True, False, False, False, False, True, False, False, True]
    assert [r.d for r in got] == [0, 1, 15, 16, 30, 4, None, 3, -3, 0]
    cats = df.select(bands.delay_category(parsing.parse_delay(F.col("d")), F.lit(False)).alias("c")).collect()
    assert [r.c for r in cats][:5] == ["Early/On-time", "Minor (1-5 min)", "Moderate (6-15 min)",
                                        "Significant (16-30 min)", "Significant (16-30 min)"]
    hours = spark.createDataFrame([(h,) for h in [5, 6, 9, 10, 15, 16, 19, 20, 23, None]], "h int")
    assert [r.p for r in hours.select(bands.time_period(F.col("h")).alias("p")).collect()] == [
        "Night", "Morning Rush", "Morning Rush", "Midday", "Midday", "Evening Rush", "Evening Rush",
        "Evening", "Evening", "Night"]
    t = spark.createDataFrame([("2024-03-01T06:30:00+01:00",), ("2024-03-01T05:30:00Z",)], "t string")
    hrs = t.select(bands.hour_of_day(parsing.parse_time(F.col("t")), F.lit(None).cast("timestamp")).alias("h"))
    assert [r.h for r in hrs.collect()] == [6, 6]
    tot = spark.createDataFrame([(None, None), (-2, 5)], "a int, b int")
    assert [r.t for r in tot.select(bands.total_delay(F.col("a"), F.col("b")).alias("t")).collect()] == [0, 3]
    assert parsing.sanitize_name("A: b") == "a__b" and parsing.sanitize_name("Service:RDT-ID") == "service_rdt_id"
    keys = spark.createDataFrame([("UT",), ("ASD",), (None,)], "c string") \
        .select(stations.station_key(F.col("c")).alias("k")).collect()
    assert keys[0].k != keys[1].k and keys[0].k >= 0 and keys[2].k is None
    d = spark.createDataFrame([(date(2024, 1, 31),)], "d date").select(date_key(F.col("d")).alias("k")).first()
    assert d.k == 20240131


def test_station_without_type_or_country(spark):
    st = _stations(spark, [(1, "ZZ", 8400001, "Z", "Zz", "Zzz", "zzz", None, None, None, None)])
    row = dimensions.dim_station(silver.silver_stations(silver.bronze_stations(st))).first()
    assert (row.station_category, row.country_name, row.station_tier, row.is_dutch) == ("Unknown", "Other", 5, False)
    assert row.is_junction is None and row.is_intercity is None and row.is_major_hub is False


def test_table_changes(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", 2.0)], "k int, x string, y double")
    new = spark.createDataFrame([(1, "a", None), (2, "B", 1.0), (4, "d", 3.0)], "k int, x string, y double")
    got = sorted((r.k, r.change_type, r.x) for r in snapshots.table_changes(old, new, ["k"]).collect())
    assert got == [(2, "update_postimage", "B"), (2, "update_preimage", "b"), (3, "delete", "c"),
                   (4, "insert", "d")]


def test_register_table_with_tags(spark):
    path = scratch_path(spark, "registered")
    write_parquet(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    t = register_table(spark, "registered_test", path, "a test table", {"layer": "gold"})
    assert t.count() == 1
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES registered_test").collect()}
    assert props.get("layer") == "gold"


def test_materialize_partitioned_table(spark):
    from railpulse.plans.storage import materialize_table
    df = spark.createDataFrame([(1, "a", 2024), (2, "b", 2025)], "k int, v string, y int")
    t = materialize_table(df, "materialized_test", scratch_path(spark, "materialized"),
                          "partitioned test table", {"layer": "silver"}, partition_by=["y"])
    assert sorted((r.k, r.y) for r in t.collect()) == [(1, 2024), (2, 2025)]


def test_platform_occupancy_conflicts_by_hand(spark):
    from railpulse.operators.services import platform_occupancy_conflicts

    def t(day, hh, mm):
        return datetime(2024, 3, day, hh, mm)

    # made-up stops: (station, platform, stop id, arrival, departure, arrival cancelled, departure cancelled)
    rows = [
        ("UT", "1", 1, t(1, 23, 50), t(2, 0, 20), False, False),   # overnight, meets stop 2 after midnight
        ("UT", "1", 2, t(2, 0, 10), t(2, 0, 15), False, False),
        ("UT", "1", 3, t(2, 8, 0), t(2, 8, 5), False, False),      # touches stop 4 only at 08:05
        ("UT", "1", 4, t(2, 8, 5), t(2, 8, 9), False, False),
        ("UT", "1", 5, t(2, 9, 0), t(2, 9, 4), False, False),      # same arrival as stop 6
        ("UT", "1", 6, t(2, 9, 0), t(2, 9, 2), False, False),
        ("UT", "1", 7, t(2, 10, 0), t(2, 10, 30), False, False),   # long dwell covering stop 8 ...
        ("UT", "1", 8, t(2, 10, 5), t(2, 10, 6), False, False),
        ("UT", "1", 9, t(2, 10, 20), t(2, 10, 25), False, False),  # ... and stop 9, not next to it in order
        ("UT", "1", 10, t(2, 10, 10), t(2, 10, 12), True, False),  # cancelled: occupies nothing
        ("UT", "1", 11, t(2, 11, 0), t(2, 11, 0), False, False),   # no dwell: occupies nothing
        ("UT", None, 12, t(2, 10, 0), t(2, 10, 30), False, False),  # no planned platform
        ("UT", "2", 13, t(2, 10, 0), t(2, 10, 30), False, False),  # other platform, alone
    ]
    current = spark.createDataFrame(
        rows, "stop_station_code string, stop_planned_platform string, stop_id bigint, "
              "stop_arrival_time timestamp, stop_departure_time timestamp, "
              "stop_arrival_cancelled boolean, stop_departure_cancelled boolean")
    got = {(r.stop_planned_platform, r.stops, r.conflicting_stops, r.conflict_pct)
           for r in platform_occupancy_conflicts(current).collect()}
    assert got == {("1", 9, 7, Decimal("77.78")), ("2", 1, 0, Decimal("0.00"))}
