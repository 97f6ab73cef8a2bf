"""Physical plans: dimension joins broadcast, filters and pruning reach the scan, no Python in the hot path."""

from railpulse.plans import core, reports
from railpulse.plans.star import StarSchema


def _explain(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_plan(spark, sf0001):
    fact = StarSchema(spark, sf0001).fact_stops
    text = _explain(fact)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "IsNotNull(stop_actual_platform)" in text and "IsNotNull(stop_arrival_time)" in text
    assert "EvalPython" not in text


def test_daily_plan_reads_only_needed_columns(spark, sf0001):
    daily = core.daily_station_performance(spark, sf0001)
    text = _explain(daily)
    # dimensions are broadcast; only the two aggregates by day and station meet in a merge join
    assert text.count("BroadcastHashJoin") >= 3 and text.count("SortMergeJoin Inner (") == 1
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<service_")]
    assert len(scans) == text.count("GreaterThanOrEqual(service_date") == 2
    assert not any("stop_planned_platform" in scan or "file_name" in scan for scan in scans)
    assert "EvalPython" not in text


def test_reports_stay_in_the_jvm(spark, sf0001):
    for job in (reports.kpi_on_time, reports.company_monthly_punctuality, reports.delay_propagation,
                reports.column_quality_profile, reports.station_network_edges):
        assert "EvalPython" not in _explain(job(spark, sf0001))


def test_aggregates_are_partial_before_the_shuffle(spark, sf0001):
    text = _explain(reports.kpi_on_time(spark, sf0001))
    assert "HashAggregate" in text and "partial_count" in text


def test_current_stop_reports_read_only_their_columns(spark, sf0001):
    for job in (reports.service_run_summary, reports.delay_propagation, reports.platform_occupancy_conflicts,
                reports.train_number_reliability):
        text = _explain(job(spark, sf0001))
        scan = [line for line in text.splitlines() if line.startswith("ReadSchema:")][0]
        assert "file_name" not in scan and "stop_station_name" not in scan and "service_type" not in scan


def test_platform_overlaps_pair_no_stops(spark, sf0001):
    text = _explain(reports.platform_occupancy_conflicts(spark, sf0001))
    assert "Window" in text and "Join" not in text and "EvalPython" not in text
