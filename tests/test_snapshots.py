"""Station change feed and history against reference SQL and each other."""

from collections import Counter

from railpulse.operators import snapshots
from railpulse.plans import reports as jobs
from railpulse.sources import tables
from tests.compare import assert_same, rows_of_spark


def test_station_changes(spark, odd):
    assert_same(jobs.station_changes(spark, odd), odd, snapshots.STATION_CHANGES_SQL)


def test_history_merge_equals_runs_and_sql(spark, odd):
    merged = jobs.station_history(spark, odd)
    runs = snapshots.station_history_runs(tables.station_snapshots(spark, odd))
    cols = snapshots.HISTORY_COLUMNS
    assert Counter(rows_of_spark(merged, cols)) == Counter(rows_of_spark(runs, cols))
    assert_same(merged, odd, snapshots.STATION_HISTORY_SQL)
