"""Silver tables, dimensions, fact and the daily station table against reference SQL."""

import pytest

from railpulse.operators import dimensions, facts, performance, silver
from railpulse.plans import core
from railpulse.plans.star import StarSchema
from railpulse.schemas import (
    DAILY_PERFORMANCE_COLUMNS, DIM_DATE_COLUMNS, DIM_STATION_COLUMNS, FACT_STOP_COLUMNS,
    SILVER_STATION_COLUMNS, SILVER_STOP_COLUMNS,
)
from tests.compare import assert_same

STAMPS = ("silver_processed_timestamp", "bronze_ingest_timestamp", "_processed_at",
          "_valid_from", "_source_timestamp")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_silver_stops(spark, request, which):
    src = request.getfixturevalue(which)
    df = StarSchema(spark, src).silver_stops
    assert df.columns == SILVER_STOP_COLUMNS
    assert_same(df, src, silver.SILVER_STOPS_SQL, exclude=STAMPS[:1])


def test_silver_stations(spark, odd):
    df = StarSchema(spark, odd).silver_stations
    assert df.columns == SILVER_STATION_COLUMNS
    assert_same(df, odd, silver.SILVER_STATIONS_SQL, exclude=STAMPS)


def test_rule_and_drop_reports(spark, odd):
    raw = StarSchema(spark, odd).train_stops
    assert_same(silver.stop_rule_counts(raw), odd, silver.STOP_RULE_REPORT_SQL)
    assert_same(silver.silver_drop_report(raw), odd, silver.SILVER_DROP_REPORT_SQL)


def test_dim_date(spark, sf0001):
    df = StarSchema(spark, sf0001).dim_date
    assert df.columns == DIM_DATE_COLUMNS
    assert df.count() == 1461
    assert_same(df, sf0001, dimensions.DIM_DATE_SQL)
    labels = {r.full_date.isoformat(): r.year_week for r in
              df.where("full_date in ('2022-01-01', '2024-12-30')").collect()}
    assert labels == {"2022-01-01": "2022-W52", "2024-12-30": "2024-W01"}
    assert df.where("is_dutch_holiday").count() == 20


def test_dim_station_and_duplicates(spark, odd):
    star = StarSchema(spark, odd)
    assert star.dim_station.columns == DIM_STATION_COLUMNS
    assert_same(star.dim_station, odd, dimensions.DIM_STATION_SQL, exclude=STAMPS)
    assert_same(dimensions.duplicate_station_codes(star.stations), odd,
                dimensions.DUPLICATE_STATION_CODES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_stops(spark, request, which):
    src = request.getfixturevalue(which)
    df = StarSchema(spark, src).fact_stops
    assert df.columns == FACT_STOP_COLUMNS
    assert_same(df, src, facts.FACT_STOPS_SQL, exclude=STAMPS)


def test_company_slices_are_disjoint(spark, odd):
    fact = StarSchema(spark, odd).fact_stops
    total = 0
    for table, company in facts.COMPANY_SLICES.items():
        part = facts.company_slice(fact, company)
        assert part.where(f"service_company <> '{company}'").count() == 0
        total += part.count()
    assert total == fact.where("service_company in ('NS','Arriva','Blauwnet','R-net')").count()
    assert_same(facts.company_slice(fact, "NS"), odd, facts.FACT_STOPS_NS_SQL, exclude=STAMPS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_station_performance(spark, request, which):
    src = request.getfixturevalue(which)
    df = core.daily_station_performance(spark, src)
    assert df.columns == DAILY_PERFORMANCE_COLUMNS
    assert_same(df, src, performance.DAILY_STATION_PERFORMANCE_SQL, exclude=STAMPS)


def test_monthly_and_changes(spark, odd):
    star = StarSchema(spark, odd)
    monthly = performance.monthly_station_performance(star.fact_stops, star.dim_date,
                                                      star.dim_station)
    assert_same(monthly, odd, performance.MONTHLY_STATION_PERFORMANCE_SQL)
    assert_same(performance.month_over_month_change(monthly), odd,
                performance.MONTH_OVER_MONTH_CHANGE_SQL)
    assert_same(performance.rolling_on_time(star.fact_stops), odd,
                performance.ROLLING_7DAY_ON_TIME_SQL)
