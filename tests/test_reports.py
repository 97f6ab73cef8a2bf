"""Reports over the fact, silver and raw stops against their reference SQL."""

import pytest

from railpulse.operators import disruptions, performance, quality, reports, services
from railpulse.plans import reports as jobs
from tests.compare import assert_same

CASES = [
    ("kpi_on_time", reports.KPI_ON_TIME_SQL),
    ("kpi_cancellations", reports.KPI_CANCELLATIONS_SQL),
    ("kpi_platform_change_severity", reports.KPI_PLATFORM_CHANGE_SEVERITY_SQL),
    ("kpi_peak_hours", reports.KPI_PEAK_HOURS_SQL),
    ("company_monthly_punctuality", reports.COMPANY_MONTHLY_PUNCTUALITY_SQL),
    ("service_type_punctuality", reports.SERVICE_TYPE_PUNCTUALITY_SQL),
    ("hourly_delay_profile", reports.HOURLY_DELAY_PROFILE_SQL),
    ("weekday_profile", reports.WEEKDAY_PROFILE_SQL),
    ("holiday_performance", reports.HOLIDAY_PERFORMANCE_SQL),
    ("station_tier_rollup", reports.STATION_TIER_ROLLUP_SQL),
    ("cross_border_services", reports.CROSS_BORDER_SERVICES_SQL),
    ("delay_band_distribution", reports.DELAY_BAND_DISTRIBUTION_SQL),
    ("weekly_punctuality_trend", reports.WEEKLY_PUNCTUALITY_TREND_SQL),
    ("out_of_calendar_stops", reports.OUT_OF_CALENDAR_STOPS_SQL),
    ("unmatched_station_codes", reports.UNMATCHED_STATION_CODES_SQL),
    ("delay_histogram", reports.DELAY_HISTOGRAM_SQL),
    ("worst_train_numbers", reports.WORST_TRAIN_NUMBERS_SQL),
    ("top_delayed_stations_per_day", reports.TOP_DELAYED_STATIONS_PER_DAY_SQL),
    ("platform_change_by_platform", reports.PLATFORM_CHANGE_BY_PLATFORM_SQL),
    ("after_midnight_stops", reports.AFTER_MIDNIGHT_STOPS_SQL),
    ("company_station_share", reports.COMPANY_STATION_SHARE_SQL),
    ("delay_anomaly_station_days", reports.DELAY_ANOMALY_STATION_DAYS_SQL),
    ("dwell_recovery", reports.DWELL_RECOVERY_SQL),
    ("monthly_station_performance", performance.MONTHLY_STATION_PERFORMANCE_SQL),
    ("month_over_month_change", performance.MONTH_OVER_MONTH_CHANGE_SQL),
    ("rolling_7day_on_time", performance.ROLLING_7DAY_ON_TIME_SQL),
    ("column_quality_profile", quality.COLUMN_QUALITY_PROFILE_SQL),
    ("station_name_variants", quality.STATION_NAME_VARIANTS_SQL),
    ("late_delivery_report", quality.LATE_DELIVERY_REPORT_SQL),
    ("stop_redelivery_report", quality.STOP_REDELIVERY_REPORT_SQL),
    ("stop_redelivery_merge", services.STOP_REDELIVERY_MERGE_SQL),
    ("service_run_summary", services.SERVICE_RUN_SUMMARY_SQL),
    ("service_summary_consistency", services.SERVICE_SUMMARY_CONSISTENCY_SQL),
    ("delay_propagation", services.DELAY_PROPAGATION_SQL),
    ("segment_delay_gain", services.SEGMENT_DELAY_GAIN_SQL),
    ("platform_flag_mismatches", services.PLATFORM_FLAG_MISMATCHES_SQL),
    ("cancellation_streaks", services.CANCELLATION_STREAKS_SQL),
    ("train_number_reliability", services.TRAIN_NUMBER_RELIABILITY_SQL),
    ("station_network_edges", services.STATION_NETWORK_EDGES_SQL),
    ("platform_occupancy_conflicts", services.PLATFORM_OCCUPANCY_CONFLICTS_SQL),
    ("disruption_episodes", disruptions.DISRUPTION_EPISODES_SQL),
    ("connection_reliability", disruptions.CONNECTION_RELIABILITY_SQL),
    ("on_time_restatement", disruptions.ON_TIME_RESTATEMENT_SQL),
    ("historic_category_punctuality", disruptions.HISTORIC_CATEGORY_PUNCTUALITY_SQL),
    ("station_code_repair", disruptions.STATION_CODE_REPAIR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_report_matches_sql(spark, odd, name, sql):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, odd, sql)
