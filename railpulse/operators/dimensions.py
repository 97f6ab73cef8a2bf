"""Gold dimensions: the calendar and the stations."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions import calendar as cal
from railpulse.functions import sqltext as sq
from railpulse.functions import stations as st
from railpulse.operators.silver import SILVER_STATIONS_SQL, run_stamp
from railpulse.schemas import DIM_DATE_COLUMNS, DIM_STATION_COLUMNS

CALENDAR_START = date(2022, 1, 1)
CALENDAR_END = date(2025, 12, 31)


def date_spine(spark: SparkSession, start: date = CALENDAR_START,
               end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, generated in parallel."""
    days = (end - start).days + 1
    return spark.range(0, days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END,
             holidays: list[str] | None = None) -> DataFrame:
    """Calendar dimension with parts, English names, weekend/holiday flags and labels.

    ``year_week`` joins the calendar year to the ISO week (2022-01-01 is
    '2022-W52'); it is a display label, not a grouping key.
    """
    d = F.col("full_date")
    weekend = cal.is_weekend(d)
    return date_spine(spark, start, end).select(
        cal.date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        cal.month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        cal.day_name(d).alias("day_name"),
        F.dayofyear(d).alias("day_of_year"),
        weekend.alias("is_weekend"),
        (~weekend).alias("is_weekday"),
        cal.holiday_flag(d, holidays).alias("is_dutch_holiday"),
        F.concat(F.year(d), F.lit("-Q"), F.quarter(d)).alias("year_quarter"),
        cal.year_month(d).alias("year_month"),
        F.concat(F.year(d), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))
        .alias("year_week"),
    ).select(DIM_DATE_COLUMNS)


def dim_station(silver_stations: DataFrame, at: datetime | None = None) -> DataFrame:
    """Station dimension: coded stations with surrogate key, decoded attributes and tier.

    A full rebuild on every run; repeated codes stay repeated, and
    ``duplicate_station_codes`` reports them.
    """
    c = F.col
    return (
        silver_stations.where(c("station_code").isNotNull())
        .select(
            st.station_key(c("station_code")).alias("station_key"),
            "station_code",
            c("station_uic").alias("uic_code"),
            c("station_name_short").alias("name_short"),
            c("station_name_medium").alias("name_medium"),
            c("station_name").alias("name_long"),
            "station_name",
            c("station_slug").alias("slug"),
            c("station_country").alias("country_code"),
            st.country_name(c("station_country")).alias("country_name"),
            c("station_lat").alias("latitude"),
            c("station_lng").alias("longitude"),
            c("station_type").alias("station_type_code"),
            st.station_category(c("station_type")).alias("station_category"),
            "is_junction",
            "is_intercity",
            "is_major_hub",
            "is_dutch",
            st.station_tier(c("is_major_hub"), c("is_intercity"), c("is_junction"))
            .alias("station_tier"),
            run_stamp(at).alias("_valid_from"),
            c("silver_processed_timestamp").alias("_source_timestamp"),
        )
        .select(DIM_STATION_COLUMNS)
    )


def duplicate_station_codes(stations: DataFrame) -> DataFrame:
    """Codes delivered more than once, how many distinct versions, and case clashes."""
    attrs = [c for c in stations.columns if c != "rdt_id"]
    coded = stations.where(F.col("code").isNotNull())
    repeated = (
        coded.groupBy("code")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.count_distinct(F.struct(*attrs)).alias("variants"))
        .where(F.col("copies") > 1)
    )
    spellings = (
        coded.groupBy(F.lower("code").alias("folded"))
        .agg(F.count_distinct("code").alias("spellings"))
    )
    return (
        repeated.join(spellings, F.lower(repeated["code"]) == spellings["folded"], "left")
        .select(
            F.col("code").alias("station_code"),
            "copies",
            "variants",
            F.coalesce(F.col("spellings") > 1, F.lit(False)).alias("casefold_clash"),
        )
    )


DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
  CAST(dayofyear(d) AS INTEGER) AS day_of_year,
  dayofweek(d) IN (0, 6) AS is_weekend, NOT dayofweek(d) IN (0, 6) AS is_weekday,
  strftime(d, '%m-%d') IN ('01-01', '04-27', '05-05', '12-25', '12-26') AS is_dutch_holiday,
  year(d) || '-Q' || quarter(d) AS year_quarter, strftime(d, '%Y-%m') AS year_month,
  year(d) || '-W' || lpad(CAST(weekofyear(d) AS VARCHAR), 2, '0') AS year_week
FROM (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
"""

DIM_STATION_SQL = f"""
SELECT {sq.station_key('station_code')} AS station_key, station_code, station_uic AS uic_code,
  station_name_short AS name_short, station_name_medium AS name_medium, station_name AS name_long,
  station_name, station_slug AS slug, station_country AS country_code,
  CASE station_country WHEN 'NL' THEN 'Netherlands' WHEN 'D' THEN 'Germany'
    WHEN 'B' THEN 'Belgium' WHEN 'F' THEN 'France' WHEN 'A' THEN 'Austria'
    WHEN 'CH' THEN 'Switzerland' WHEN 'GB' THEN 'United Kingdom' ELSE 'Other' END AS country_name,
  station_lat AS latitude, station_lng AS longitude, station_type AS station_type_code,
  CASE station_type WHEN 'megastation' THEN 'Major Hub'
    WHEN 'knooppuntIntercitystation' THEN 'Intercity Junction' WHEN 'intercitystation' THEN 'Intercity'
    WHEN 'knooppuntSneltreinstation' THEN 'Fast Train Junction' WHEN 'sneltreinstation' THEN 'Fast Train'
    WHEN 'knooppuntStoptreinstation' THEN 'Local Junction' WHEN 'stoptreinstation' THEN 'Local'
    WHEN 'facultatiefStation' THEN 'Optional' ELSE 'Unknown' END AS station_category,
  is_junction, is_intercity, is_major_hub, is_dutch,
  CAST(CASE WHEN coalesce(is_major_hub, false) THEN 1
    WHEN coalesce(is_intercity, false) AND coalesce(is_junction, false) THEN 2
    WHEN coalesce(is_intercity, false) THEN 3 WHEN coalesce(is_junction, false) THEN 4
    ELSE 5 END AS INTEGER) AS station_tier,
  now() AS _valid_from, silver_processed_timestamp AS _source_timestamp
FROM ({SILVER_STATIONS_SQL}) s
WHERE station_code IS NOT NULL
"""

DUPLICATE_STATION_CODES_SQL = """
WITH coded AS (SELECT * FROM stations WHERE code IS NOT NULL),
rep AS (
  SELECT code, count(*) AS copies,
    count(DISTINCT (code, uic, name_short, name_medium, name_long, slug, country, type,
                    geo_lat, geo_lng)) AS variants
  FROM coded GROUP BY code HAVING count(*) > 1),
fold AS (SELECT lower(code) AS folded, count(DISTINCT code) AS spellings FROM coded GROUP BY 1)
SELECT code AS station_code, copies, variants, coalesce(spellings > 1, false) AS casefold_clash
FROM rep LEFT JOIN fold ON lower(rep.code) = fold.folded
"""
