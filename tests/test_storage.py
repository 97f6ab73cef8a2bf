"""Table writing: full refresh, clustered fact layout."""

from collections import Counter

from pyspark.sql import functions as F

from railpulse.plans import core, refresh
from railpulse.plans.star import StarSchema
from railpulse.session import scratch_path
from tests.compare import rows_of_spark

STAMPS = {"silver_processed_timestamp", "bronze_ingest_timestamp", "_processed_at", "_valid_from",
          "_source_timestamp"}


def _same_rows(a, b):
    cols = [c for c in a.columns if c not in STAMPS]
    return Counter(rows_of_spark(a, cols)) == Counter(rows_of_spark(b, cols))


def test_full_refresh_writes_ten_tables_twice_alike(spark, odd):
    warehouse = scratch_path(spark, "warehouse-test")
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, odd, warehouse).collect()}
    assert list(counts) == [name for name, _, _ in refresh.REFRESH_ORDER]
    star = StarSchema(spark, odd)
    assert counts["silver_stops"] == star.silver_stops.count()
    assert counts["fact_stops"] == star.fact_stops.count()
    assert counts["dim_date"] == 1461
    from tests.compare import rows_of_sql
    assert counts == dict(rows_of_sql(odd, refresh.FULL_REFRESH_SQL, ["table_name", "row_count"]))
    first_fact = refresh.stored_table(spark, warehouse, "fact_stops")
    again = scratch_path(spark, "warehouse-test")
    refresh.full_refresh(spark, odd, again)
    assert _same_rows(first_fact, refresh.stored_table(spark, again, "fact_stops"))
    assert _same_rows(refresh.stored_table(spark, warehouse, "daily_station_performance"),
                      refresh.stored_table(spark, again, "daily_station_performance"))


def test_a_second_refresh_rebuilds_and_a_stopped_one_resumes(spark, sf0001, odd):
    warehouse = scratch_path(spark, "warehouse-test")

    def counts(df):
        return {r.table_name: r.row_count for r in df.collect()}

    first = counts(refresh.refresh(spark, sf0001, warehouse))
    try:
        refresh.refresh(spark, odd, warehouse, stop_after=2)
    except refresh.RefreshStopped:
        pass
    kept = refresh.current_version(spark, f"{warehouse}/silver_stops")
    second = counts(refresh.refresh(spark, odd, warehouse))
    assert refresh.current_version(spark, f"{warehouse}/silver_stops") == kept
    assert second["fact_stops"] == StarSchema(spark, odd).fact_stops.count() != first["fact_stops"]


def test_fact_files_are_ordered_by_station(spark, sf0001):
    fact = core.build_fact_stops(spark, sf0001)
    rows = fact.select("station_key", F.col("_metadata.file_path").alias("f"),
                       F.monotonically_increasing_id().alias("i")).collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: r.i):
        by_file.setdefault(r.f, []).append(r.station_key)
    assert all(keys == sorted(keys) for keys in by_file.values())
    assert all("date_key=" in f for f in by_file)
    assert _same_rows(fact, StarSchema(spark, sf0001).fact_stops)
