"""Silver layer: cleaned and typed stops and stations, and the silver rule counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions import bands, calendar, stations as st
from railpulse.functions import sqltext as sq
from railpulse.functions.parsing import parse_delay, parse_flag, parse_time
from railpulse.functions.measures import count_if
from railpulse.schemas import SILVER_STATION_COLUMNS, SILVER_STOP_COLUMNS

# The silver not-NULL rules on raw stops: rule name and the column it checks.
STOP_RULES = [
    ("valid_actual_platform", "stop_actual_platform"),
    ("valid_arrival_time", "stop_arrival_time"),
    ("valid_departure_time", "stop_departure_time"),
]
REQUIRED_STOP_COLUMNS = [column for _, column in STOP_RULES]


def run_stamp(at: datetime | None = None) -> Column:
    """Run-time stamp: a fixed instant for repeatable runs, else the query start."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def parse_stops(raw: DataFrame, at: datetime | None = None) -> DataFrame:
    """Type every raw stop row by the silver rules, without dropping any row.

    Parsing happens in one projection and the derived flags in the next, so
    each text field is parsed once (Catalyst keeps the two projections apart
    because the parse expressions are not cheap and are used twice).
    """
    c = F.col
    typed = raw.select(
        c("service_rdt_id").alias("service_id"),
        "service_type",
        "service_company",
        "service_train_number",
        "service_date",
        c("stop_rdt_id").alias("stop_id"),
        "stop_actual_platform",
        "stop_planned_platform",
        parse_time(c("stop_arrival_time")).alias("stop_arrival_time"),
        parse_time(c("stop_departure_time")).alias("stop_departure_time"),
        c("ingest_datetime").alias("bronze_ingest_timestamp"),
        parse_flag(c("service_completely_cancelled")).alias("service_completely_cancelled"),
        parse_flag(c("service_partly_cancelled")).alias("service_partly_cancelled"),
        parse_delay(c("service_maximum_delay")).alias("service_maximum_delay"),
        parse_delay(c("stop_arrival_delay")).alias("stop_arrival_delay"),
        parse_delay(c("stop_departure_delay")).alias("stop_departure_delay"),
        "stop_station_code",
        "stop_station_name",
        parse_flag(c("stop_arrival_cancelled")).alias("stop_arrival_cancelled"),
        parse_flag(c("stop_departure_cancelled")).alias("stop_departure_cancelled"),
        parse_flag(c("stop_platform_change")).alias("stop_platform_changed"),
    )
    return typed.select(
        "*",
        run_stamp(at).alias("silver_processed_timestamp"),
        calendar.day_name(c("service_date")).alias("service_day_name"),
        bands.on_time(c("stop_arrival_delay"), c("stop_arrival_cancelled")).alias("is_on_time_arrival"),
        bands.on_time(c("stop_departure_delay"), c("stop_departure_cancelled"))
        .alias("is_on_time_departure"),
        F.year("service_date").alias("service_year"),
        F.month("service_date").alias("service_month"),
    ).select(SILVER_STOP_COLUMNS)


def drop_incomplete_stops(raw: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Keep stops whose actual platform and both scheduled times are present.

    Origins (no arrival) and terminals (no departure) are therefore dropped.
    Written as IS NOT NULL conjuncts so the filter reaches the Parquet scan.
    """
    cond = None
    for column in required or REQUIRED_STOP_COLUMNS:
        cond = F.col(column).isNotNull() if cond is None else cond & F.col(column).isNotNull()
    return raw.where(cond)


def silver_stops(raw: DataFrame, at: datetime | None = None) -> DataFrame:
    """Cleaned stops: complete rows only, typed, flagged and with calendar parts."""
    return parse_stops(drop_incomplete_stops(raw), at)


def check_expectations(df: DataFrame, rules: dict[str, Column], stage: str) -> DataFrame:
    """Passes and failures of named row rules, counted in one aggregate; drops nothing."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, cond in enumerate(rules.values()):
        aggs.append(count_if(cond).alias(f"_r{i}"))
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("rule"), F.lit(stage).alias("stage"),
                     F.col(f"_r{i}").alias("passed"), (F.col("_rows") - F.col(f"_r{i}")).alias("failed"))
            for i, name in enumerate(rules)]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def stop_rules() -> dict[str, Column]:
    return {rule: F.col(column).isNotNull() for rule, column in STOP_RULES}


def stop_rule_counts(raw: DataFrame) -> DataFrame:
    """Passes and failures of the silver rules before ('input') and after ('output') cleaning."""
    return check_expectations(raw, stop_rules(), "input").unionByName(
        check_expectations(drop_incomplete_stops(raw), stop_rules(), "output"))


def silver_drop_report(raw: DataFrame) -> DataFrame:
    """Why cleaning drops rows: the list of missing parts, with origin and terminal counts."""
    missing = F.filter(
        F.array(
            F.when(F.col("stop_arrival_time").isNull(), F.lit("arrival_time")),
            F.when(F.col("stop_departure_time").isNull(), F.lit("departure_time")),
            F.when(F.col("stop_actual_platform").isNull(), F.lit("actual_platform")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select(missing.alias("missing"), "stop_arrival_time", "stop_departure_time")
        .where(F.size("missing") > 0)
        .groupBy("missing")
        .agg(F.count(F.lit(1)).alias("rows"),
             count_if(F.col("stop_arrival_time").isNull()).alias("first_stops"),
             count_if(F.col("stop_departure_time").isNull()).alias("last_stops"))
    )


def bronze_stations(stations: DataFrame, at: datetime | None = None) -> DataFrame:
    """Stations delivery with a load stamp (the file name is added by the CSV reader)."""
    return stations.withColumn("ingest_datetime", run_stamp(at))


def silver_stations(bronze: DataFrame, at: datetime | None = None) -> DataFrame:
    """Renamed, typed station rows with junction, intercity, hub and Dutch flags."""
    c = F.col
    typed = bronze.select(
        c("code").alias("station_code"),
        c("name_long").alias("station_name"),
        c("name_short").alias("station_name_short"),
        c("name_medium").alias("station_name_medium"),
        c("country").alias("station_country"),
        c("type").alias("station_type"),
        c("uic").cast("long").alias("station_uic"),
        c("slug").alias("station_slug"),
        c("geo_lat").try_cast("double").alias("station_lat"),
        c("geo_lng").try_cast("double").alias("station_lng"),
        st.is_junction(c("type")).alias("is_junction"),
        st.is_intercity(c("type")).alias("is_intercity"),
        st.is_major_hub(c("type")).alias("is_major_hub"),
        st.is_dutch(c("country")).alias("is_dutch"),
        c("ingest_datetime").alias("bronze_ingest_timestamp"),
        run_stamp(at).alias("silver_processed_timestamp"),
    )
    return typed.select(SILVER_STATION_COLUMNS)


# Reference SQL: the silver typing rules as a select list over raw stop rows.
PARSED_STOPS_SELECT = f"""
service_rdt_id AS service_id, service_type, service_company, service_train_number,
  service_date, stop_rdt_id AS stop_id, stop_actual_platform, stop_planned_platform,
  {sq.instant('stop_arrival_time')} AS stop_arrival_time,
  {sq.instant('stop_departure_time')} AS stop_departure_time,
  ingest_datetime AS bronze_ingest_timestamp,
  {sq.flag('service_completely_cancelled')} AS service_completely_cancelled,
  {sq.flag('service_partly_cancelled')} AS service_partly_cancelled,
  {sq.delay('service_maximum_delay')} AS service_maximum_delay,
  {sq.delay('stop_arrival_delay')} AS stop_arrival_delay,
  {sq.delay('stop_departure_delay')} AS stop_departure_delay,
  stop_station_code, stop_station_name,
  {sq.flag('stop_arrival_cancelled')} AS stop_arrival_cancelled,
  {sq.flag('stop_departure_cancelled')} AS stop_departure_cancelled,
  {sq.flag('stop_platform_change')} AS stop_platform_changed,
  now() AS silver_processed_timestamp,
  dayname(service_date) AS service_day_name,
  coalesce(NOT {sq.flag('stop_arrival_cancelled')} AND {sq.delay('stop_arrival_delay')} <= 5, false)
    AS is_on_time_arrival,
  coalesce(NOT {sq.flag('stop_departure_cancelled')} AND {sq.delay('stop_departure_delay')} <= 5, false)
    AS is_on_time_departure,
  CAST(year(service_date) AS INTEGER) AS service_year,
  CAST(month(service_date) AS INTEGER) AS service_month
"""

# Reference SQL of the silver stop table over the raw ``train_stops`` table.
SILVER_STOPS_SQL = f"""
SELECT {PARSED_STOPS_SELECT}
FROM train_stops
WHERE stop_actual_platform IS NOT NULL AND stop_arrival_time IS NOT NULL
  AND stop_departure_time IS NOT NULL
"""

# Reference SQL of the silver station rules over the ``stations`` table.
SILVER_STATIONS_SQL = """
SELECT code AS station_code, name_long AS station_name, name_short AS station_name_short,
  name_medium AS station_name_medium, country AS station_country, type AS station_type,
  uic AS station_uic, slug AS station_slug, geo_lat AS station_lat, geo_lng AS station_lng,
  contains(type, 'knooppunt') AS is_junction,
  type IN ('megastation', 'knooppuntIntercitystation', 'intercitystation') AS is_intercity,
  coalesce(type = 'megastation', false) AS is_major_hub,
  coalesce(country = 'NL', false) AS is_dutch,
  now() AS bronze_ingest_timestamp, now() AS silver_processed_timestamp
FROM stations
"""

STOP_RULE_REPORT_SQL = """
WITH t AS (
  SELECT count(*) AS n,
    count(stop_actual_platform) AS p, count(stop_arrival_time) AS a,
    count(stop_departure_time) AS d,
    count(*) FILTER (WHERE stop_actual_platform IS NOT NULL AND stop_arrival_time IS NOT NULL
                     AND stop_departure_time IS NOT NULL) AS k
  FROM train_stops)
SELECT 'valid_actual_platform' AS rule, 'input' AS stage, p AS passed, n - p AS failed FROM t
UNION ALL SELECT 'valid_arrival_time', 'input', a, n - a FROM t
UNION ALL SELECT 'valid_departure_time', 'input', d, n - d FROM t
UNION ALL SELECT 'valid_actual_platform', 'output', k, 0 FROM t
UNION ALL SELECT 'valid_arrival_time', 'output', k, 0 FROM t
UNION ALL SELECT 'valid_departure_time', 'output', k, 0 FROM t
"""

SILVER_DROP_REPORT_SQL = """
WITH m AS (
  SELECT list_filter([CASE WHEN stop_arrival_time IS NULL THEN 'arrival_time' END,
                      CASE WHEN stop_departure_time IS NULL THEN 'departure_time' END,
                      CASE WHEN stop_actual_platform IS NULL THEN 'actual_platform' END],
                     lambda x: x IS NOT NULL) AS missing,
         stop_arrival_time, stop_departure_time
  FROM train_stops)
SELECT missing, count(*) AS rows,
  count(*) FILTER (WHERE stop_arrival_time IS NULL) AS first_stops,
  count(*) FILTER (WHERE stop_departure_time IS NULL) AS last_stops
FROM m WHERE len(missing) > 0 GROUP BY missing
"""
