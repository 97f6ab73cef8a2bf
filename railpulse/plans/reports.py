"""Report jobs: each reads the delivered tables under ``source_dir`` and returns
the report as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import (
    disruptions, matches, network, percentiles, performance, quality, reports, routing, services, snapshots, trends,
)
from railpulse.operators.silver import parse_stops
from railpulse.plans.current_stops import delivered_stops, sort_tasks, store_delivered_stops
from railpulse.plans.star import StarSchema
from railpulse.plans.storage import publish_table, read_parquet, write_parquet
from railpulse.session import scratch_path, shared_dir
from railpulse.sources import tables


def _star(spark: SparkSession, source_dir: str) -> StarSchema:
    return StarSchema(spark, source_dir)


# dashboard KPIs over the stop fact
def kpi_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_on_time(_star(spark, source_dir).fact_stops)


def kpi_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_cancellations(_star(spark, source_dir).fact_stops)


def kpi_platform_change_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_platform_change_severity(_star(spark, source_dir).fact_stops)


def kpi_peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_peak_hours(_star(spark, source_dir).fact_stops)


# station performance over time
def monthly_station_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return performance.monthly_station_performance(star.calendar_fact_stops, star.dim_date, star.dim_station)


def month_over_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return performance.month_over_month_change(monthly_station_performance(spark, source_dir))


def rolling_7day_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return performance.rolling_on_time(_star(spark, source_dir).fact_stops, 7)


# breakdowns over the stop fact
def company_monthly_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.company_monthly_punctuality(_star(spark, source_dir).fact_stops)


def service_type_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.service_type_punctuality(_star(spark, source_dir).fact_stops)


def hourly_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_delay_profile(_star(spark, source_dir).fact_stops)


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_profile(_star(spark, source_dir).fact_stops)


def holiday_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.holiday_performance(star.fact_stops, star.dim_date)


def station_tier_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.station_tier_rollup(star.fact_stops, star.dim_station)


def cross_border_services(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.cross_border_services(star.fact_stops, star.dim_station)


def delay_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delay_band_distribution(_star(spark, source_dir).fact_stops)


def weekly_punctuality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_punctuality_trend(_star(spark, source_dir).fact_stops)


def out_of_calendar_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.out_of_calendar_stops(_star(spark, source_dir).fact_stops)


def unmatched_station_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return reports.unmatched_station_codes(star.silver_stops, star.stations)


# reports over the silver stops
def delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delay_histogram(_star(spark, source_dir).silver_stops)


def worst_train_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.worst_train_numbers(_star(spark, source_dir).silver_stops)


def top_delayed_stations_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_delayed_stations_per_day(_star(spark, source_dir).silver_stops)


def platform_change_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.platform_change_by_platform(_star(spark, source_dir).silver_stops)


def after_midnight_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.after_midnight_stops(_star(spark, source_dir).silver_stops)


def company_station_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.company_station_share(_star(spark, source_dir).silver_stops)


def approx_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_delay_percentiles(_star(spark, source_dir).silver_stops)


def period_delay_percentiles(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Delay percentiles of weeks to years; the daily summaries are stored and alone are read for them."""
    target = target or scratch_path(spark, "daily_delay_summaries")
    write_parquet(percentiles.daily_delay_summaries(_star(spark, source_dir).silver_stops), target, cluster_by=["service_date"])
    return percentiles.period_delay_percentiles(spark.read.parquet(target))


def approx_unique_services(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_unique_services(_star(spark, source_dir).silver_stops)


def heavy_hitter_delay_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.heavy_hitter_delay_stations(_star(spark, source_dir).silver_stops)


def stratified_stop_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stratified_stop_sample(_star(spark, source_dir).silver_stops)


def dwell_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dwell_recovery(_star(spark, source_dir).silver_stops)


def delay_anomaly_station_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delay_anomaly_station_days(_star(spark, source_dir).silver_stops)


# data quality of the raw rows
def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_quality_profile(_star(spark, source_dir).train_stops)


def station_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.station_name_variants(_star(spark, source_dir).train_stops)


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_delivery_report(_star(spark, source_dir).train_stops)


def stop_redelivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.stop_redelivery_report(_star(spark, source_dir).train_stops)


# current stops: latest delivered version of each stop
def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_stops(delivered_stops(spark, source_dir))


def _by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stops with those of a service in one task, for reports that follow trains from call to call."""
    return _current(spark, source_dir).repartition(sort_tasks(spark, source_dir), "service_id")


def stop_redelivery_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_delivered_stops(spark, source_dir)


def service_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return services.service_run_summary(_by_service(spark, source_dir))


def platform_occupancy_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return services.platform_occupancy_conflicts(_current(spark, source_dir), sort_tasks(spark, source_dir))


def service_summary_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return services.service_summary_consistency(_by_service(spark, source_dir))


def delay_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    return services.delay_propagation(_by_service(spark, source_dir))


def segment_delay_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    return services.segment_delay_gain(delay_propagation(spark, source_dir))


def platform_flag_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return services.platform_flag_mismatches(_current(spark, source_dir))


def cancellation_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return services.cancellation_streaks(_current(spark, source_dir))


def train_number_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return services.train_number_reliability(_current(spark, source_dir))


def station_network_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return services.station_network_edges(_by_service(spark, source_dir))


# disruptions and what changed later
def disruption_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return disruptions.disruption_episodes(_current(spark, source_dir))


def connection_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return disruptions.connection_reliability(
        tables.planned_transfers(spark, source_dir),
        _current(spark, source_dir), _star(spark, source_dir).dim_station)


def on_time_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return disruptions.on_time_restatement(_star(spark, source_dir).train_stops)


def historic_category_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    return disruptions.historic_category_punctuality(
        _star(spark, source_dir).silver_stops,
        snapshots.station_history_runs(tables.station_snapshots(spark, source_dir)))


def station_code_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return disruptions.station_code_repair(star.silver_stops, star.dim_station)


# real changes and their causes
def punctuality_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.punctuality_shifts(_star(spark, source_dir).silver_stops)


def on_time_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.on_time_confidence(_star(spark, source_dir).silver_stops)


def punctuality_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.punctuality_change_drivers(_star(spark, source_dir).silver_stops)


def joint_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    shared_dir(spark)
    return matches.joint_cancellations(_current(spark, source_dir))


def misspelled_station_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return matches.misspelled_station_names(_star(spark, source_dir).train_stops, tables.stations(spark, source_dir))


# network analysis
def network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.connected_components(station_network_edges(spark, source_dir))


def hops_from_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hops from the busiest station (most silver stop rows) to every network station."""
    hub = network.busiest_station(_star(spark, source_dir).silver_stops).first()
    edges = station_network_edges(spark, source_dir)
    hub_code = hub.hub if hub else None
    hops = network.hops_from(edges, hub_code) if hub_code is not None else \
        network.vertices(edges).select(F.col("v").alias("station_code"),
                                       F.lit(None).cast("int").alias("hops"))
    return hops.select("station_code", F.lit(hub_code).cast("string").alias("hub_code"), "hops")


def station_centrality(spark: SparkSession, source_dir: str) -> DataFrame:
    moves = services.station_moves(_by_service(spark, source_dir))
    return network.page_rank(network.weighted_moves(moves))


def earliest_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """How early a traveller from the busiest station can be at every other one, by service date."""
    shared_dir(spark)
    hub = network.busiest_station(_star(spark, source_dir).silver_stops).first()
    return routing.earliest_arrivals(
        _current(spark, source_dir), hub.hub if hub else None, tasks=sort_tasks(spark, source_dir))


# station deliveries over time
def station_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshots.station_changes(tables.station_snapshots(spark, source_dir))


def station_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """History table maintained by merging each delivery in date order.

    Each merge result is written as a new version of the table, so a stopped
    run keeps the history of the deliveries merged so far.
    """
    snaps = tables.station_snapshots(spark, source_dir)
    table_dir = target or scratch_path(spark, "station_history")
    dates = [r.snapshot_date for r in
             snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    history = None
    for day in dates:
        merged = snapshots.merge_delivery(history, snaps.where(F.col("snapshot_date") == F.lit(day)), day)
        history = read_parquet(spark, publish_table(merged, table_dir))
    if history is None:
        return snapshots.station_history_runs(snaps)
    return history.select(*snapshots.HISTORY_COLUMNS)


# learning from history
def delay_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from railpulse.operators import models
    return models.delay_risk_model(_star(spark, source_dir).silver_stops)


def daily_on_time_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day on-time forecast per Dutch station from its daily history in the calendar."""
    from railpulse.operators import models
    star = _star(spark, source_dir)
    facts = performance.domestic_station_facts(star.calendar_fact_stops, star.dim_date, star.dim_station)
    return models.on_time_forecast(models.daily_station_pct(facts))
