"""Station punctuality over days and months, from stop fact rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions import sqltext as sq
from railpulse.operators.dimensions import DIM_DATE_SQL, DIM_STATION_SQL
from railpulse.operators.facts import FACT_STOPS_SQL
from railpulse.functions.measures import count_if, mean_half_up, on_time_pct, pct
from railpulse.operators.silver import run_stamp
from railpulse.schemas import DAILY_PERFORMANCE_COLUMNS

# Percentiles of the delay distributions and the sketch accuracy: the rank
# error of an approximate percentile is at most n / accuracy.
MEDIAN, P95 = 0.5, 0.95
PERCENTILE_ACCURACY = 10000


def fact_service_date() -> Column:
    """Service date of a fact row, recovered from its yyyymmdd ``date_key``."""
    return F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")


def join_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows on calendar days, with the calendar attributes of the daily table.

    The calendar's key range is also applied to the fact directly, which
    prunes day partitions of a stored fact table.
    """
    low, high = dim_date.agg(F.min("date_key"), F.max("date_key")).first()
    if low is not None:
        fact = fact.where(F.col("date_key").between(low, high))
    # one row per calendar day: its size is bounded by the calendar span
    dates = F.broadcast(dim_date.select(
        "date_key", "year_month", "full_date", "year", "month", "day_name", "is_weekend"))
    return fact.join(dates, "date_key")


def join_stations(fact: DataFrame, dim_station: DataFrame, dutch_only: bool = True) -> DataFrame:
    """Fact rows with their station's code, name, category and hub flag (Dutch stations
    only by default); a row counts once per matching station row."""
    stations = dim_station.where(F.col("is_dutch")) if dutch_only else dim_station
    stations = (stations.select(
        "station_key", "station_code", "station_name", "station_category", "is_major_hub"))
    return fact.join(stations, "station_key")


def domestic_station_facts(fact: DataFrame, dim_date: DataFrame,
                           dim_station: DataFrame) -> DataFrame:
    """Fact rows on calendar dates at Dutch stations, with calendar and station attributes."""
    return join_stations(join_calendar(fact, dim_date), dim_station)


def _either_cancelled() -> Column:
    return F.col("stop_arrival_cancelled") | F.col("stop_departure_cancelled")


def punctuality_measures() -> dict[str, Column]:
    """Counts of a station day by name; a station delivered twice doubles them."""
    c = F.col
    return {
        "total_stops": F.count(F.lit(1)),
        "arrival_count": F.count("stop_arrival_time"),
        "on_time_arrivals": count_if(c("is_on_time_arrival")),
        "delayed_arrivals": count_if(~c("is_on_time_arrival")),
        "cancelled_arrivals": count_if(c("stop_arrival_cancelled")),
        "departure_count": F.count("stop_departure_time"),
        "on_time_departures": count_if(c("is_on_time_departure")),
        "delayed_departures": count_if(~c("is_on_time_departure")),
        "cancelled_departures": count_if(c("stop_departure_cancelled")),
        "platform_changes": count_if(c("stop_platform_changed")),
        "_cancelled_stops": count_if(_either_cancelled()),
    }


def delay_measures(event: str) -> list[Column]:
    """Mean, greatest, median and 95th percentile delay of arrivals or departures."""
    delay = F.col(f"stop_{event}_delay")
    return [mean_half_up(delay).alias(f"avg_{event}_delay_min"), F.max(delay).alias(f"max_{event}_delay_min"),
            F.percentile_approx(delay, [MEDIAN, P95], PERCENTILE_ACCURACY).alias(f"_{event}_q")]


def daily_station_performance(fact: DataFrame, dim_date: DataFrame, dim_station: DataFrame,
                              at: datetime | None = None) -> DataFrame:
    """Per Dutch station and calendar day: volumes, punctuality, delays, cancellations
    and platform changes.

    Stops are aggregated by day and station key alone, and their distinct
    services in a narrow aggregate of their own, so no percentile sketch is
    kept per service.  Attributes join the finished days.  Station rows alike
    in every shown attribute count as copies, which multiply a day's counts.
    """
    c = F.col
    keys = ["date_key", "station_key"]
    counts = punctuality_measures()
    days = fact.groupBy(*keys).agg(*[value.alias(name) for name, value in counts.items()],
                                   *delay_measures("arrival"), *delay_measures("departure"))
    services = fact.select(*keys, "service_id").distinct().groupBy(*keys) \
        .agg(F.count("service_id").alias("unique_services"))
    stations = dim_station.where("is_dutch").groupBy(
        "station_key", "station_code", "station_name", "station_category", "is_major_hub") \
        .agg(F.count(F.lit(1)).alias("_copies"))
    table = join_calendar(days.join(services, keys), dim_date).join(stations, "station_key") \
        .withColumns({name: c(name) * c("_copies") for name in counts})
    return table.withColumns({
        "median_arrival_delay_min": c("_arrival_q")[0],
        "p95_arrival_delay_min": c("_arrival_q")[1],
        "median_departure_delay_min": c("_departure_q")[0],
        "p95_departure_delay_min": c("_departure_q")[1],
        "arrival_on_time_pct": on_time_pct(c("on_time_arrivals"), c("arrival_count"), c("cancelled_arrivals")),
        "departure_on_time_pct": on_time_pct(c("on_time_departures"), c("departure_count"),
                                             c("cancelled_departures")),
        "cancellation_rate_pct": pct(c("_cancelled_stops"), c("total_stops")),
        "platform_change_rate_pct": pct(c("platform_changes"), c("total_stops")),
        "_processed_at": run_stamp(at),
    }).select(DAILY_PERFORMANCE_COLUMNS)


def monthly_station_performance(fact: DataFrame, dim_date: DataFrame,
                                dim_station: DataFrame) -> DataFrame:
    """Per Dutch station and month, computed from stop rows (never by averaging days)."""
    c = F.col
    rows = domestic_station_facts(fact, dim_date, dim_station)
    return rows.groupBy("year_month", "station_code").agg(
        F.count(F.lit(1)).alias("total_stops"),
        F.count_distinct("service_id").alias("unique_services"),
        on_time_pct(count_if(c("is_on_time_arrival")), F.count("stop_arrival_time"),
                    count_if(c("stop_arrival_cancelled"))).alias("arrival_on_time_pct"),
        on_time_pct(count_if(c("is_on_time_departure")), F.count("stop_departure_time"),
                    count_if(c("stop_departure_cancelled"))).alias("departure_on_time_pct"),
        pct(count_if(_either_cancelled()), F.count(F.lit(1))).alias("cancellation_rate_pct"),
        mean_half_up(c("stop_arrival_delay")).alias("avg_arrival_delay_min"),
    )


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    """Each station-month's on-time percentage against the previous calendar month.

    The previous month is found by an equi-join on (station, month - 1), so
    a gap month yields NULL rather than an older month's value.
    """
    c = F.col
    current = monthly.select(
        "year_month", "station_code", "arrival_on_time_pct",
        F.date_format(F.add_months(F.to_date(F.concat(c("year_month"), F.lit("-01"))), -1),
                      "yyyy-MM").alias("_prev_month"))
    previous = monthly.select(c("year_month").alias("_prev_month"),
                              c("station_code").alias("_prev_code"),
                              c("arrival_on_time_pct").alias("prev_arrival_on_time_pct"))
    joined = current.join(
        previous,
        (current["_prev_month"] == previous["_prev_month"])
        & (current["station_code"] == previous["_prev_code"]),
        "left",
    )
    return joined.select(
        "year_month", "station_code", "arrival_on_time_pct", "prev_arrival_on_time_pct",
        (c("arrival_on_time_pct") - c("prev_arrival_on_time_pct")).cast("decimal(28,2)")
        .alias("change_pct_points"),
    )


def rolling_on_time(fact: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day arrival on-time percentage per station code and service date.

    Daily partial counts are aggregated first (map-side combined), then a
    range window over the day number sums the trailing days per station.
    """
    c = F.col
    daily = (
        fact.where(c("station_key") != -1)
        .groupBy("stop_station_code", fact_service_date().alias("service_date"))
        .agg(F.count(F.lit(1)).alias("stops"),
             count_if(c("is_on_time_arrival")).alias("on_time"),
             F.count("stop_arrival_time").alias("arrivals"),
             count_if(c("stop_arrival_cancelled")).alias("cancelled"))
        .withColumn("_day", F.unix_date("service_date"))
    )
    w = Window.partitionBy("stop_station_code").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "stop_station_code", "service_date",
        F.sum("stops").over(w).alias("stops_7d"),
        on_time_pct(F.sum("on_time").over(w), F.sum("arrivals").over(w),
                    F.sum("cancelled").over(w)).alias("arrival_on_time_pct_7d"),
    )


# Fact rows on calendar dates at Dutch stations, with the dimension attributes.
DOMESTIC_FACTS_SQL = f"""
SELECT f.*, dd.year_month, dd.full_date, dd.year, dd.month, dd.day_name, dd.is_weekend,
  ds.station_code, ds.station_name, ds.station_category, ds.is_major_hub
FROM ({FACT_STOPS_SQL}) f
JOIN ({DIM_DATE_SQL}) dd ON f.date_key = dd.date_key
JOIN ({DIM_STATION_SQL}) ds ON f.station_key = ds.station_key AND ds.is_dutch
"""

DAILY_STATION_PERFORMANCE_SQL = f"""
SELECT date_key, station_key, year_month, full_date, year, month, day_name, is_weekend,
  station_code, station_name, station_category, is_major_hub,
  count(*) AS total_stops, count(DISTINCT service_id) AS unique_services,
  count(stop_arrival_time) AS arrival_count,
  {sq.count_if('is_on_time_arrival')} AS on_time_arrivals,
  {sq.count_if('NOT is_on_time_arrival')} AS delayed_arrivals,
  {sq.count_if('stop_arrival_cancelled')} AS cancelled_arrivals,
  {sq.mean('stop_arrival_delay')} AS avg_arrival_delay_min,
  max(stop_arrival_delay) AS max_arrival_delay_min,
  {sq.quantile('stop_arrival_delay', '0.5')} AS median_arrival_delay_min,
  {sq.quantile('stop_arrival_delay', '0.95')} AS p95_arrival_delay_min,
  count(stop_departure_time) AS departure_count,
  {sq.count_if('is_on_time_departure')} AS on_time_departures,
  {sq.count_if('NOT is_on_time_departure')} AS delayed_departures,
  {sq.count_if('stop_departure_cancelled')} AS cancelled_departures,
  {sq.mean('stop_departure_delay')} AS avg_departure_delay_min,
  max(stop_departure_delay) AS max_departure_delay_min,
  {sq.quantile('stop_departure_delay', '0.5')} AS median_departure_delay_min,
  {sq.quantile('stop_departure_delay', '0.95')} AS p95_departure_delay_min,
  {sq.count_if('stop_platform_changed')} AS platform_changes,
  {sq.pct(sq.count_if('is_on_time_arrival'), f"count(stop_arrival_time) - {sq.count_if('stop_arrival_cancelled')}")} AS arrival_on_time_pct,
  {sq.pct(sq.count_if('is_on_time_departure'), f"count(stop_departure_time) - {sq.count_if('stop_departure_cancelled')}")} AS departure_on_time_pct,
  {sq.pct(sq.count_if('stop_arrival_cancelled OR stop_departure_cancelled'), 'count(*)')} AS cancellation_rate_pct,
  {sq.pct(sq.count_if('stop_platform_changed'), 'count(*)')} AS platform_change_rate_pct,
  now() AS _processed_at
FROM ({DOMESTIC_FACTS_SQL}) x
GROUP BY ALL
"""

MONTHLY_STATION_PERFORMANCE_SQL = f"""
SELECT year_month, station_code, count(*) AS total_stops,
  count(DISTINCT service_id) AS unique_services,
  {sq.pct(sq.count_if('is_on_time_arrival'), f"count(stop_arrival_time) - {sq.count_if('stop_arrival_cancelled')}")} AS arrival_on_time_pct,
  {sq.pct(sq.count_if('is_on_time_departure'), f"count(stop_departure_time) - {sq.count_if('stop_departure_cancelled')}")} AS departure_on_time_pct,
  {sq.pct(sq.count_if('stop_arrival_cancelled OR stop_departure_cancelled'), 'count(*)')} AS cancellation_rate_pct,
  {sq.mean('stop_arrival_delay')} AS avg_arrival_delay_min
FROM ({DOMESTIC_FACTS_SQL}) x
GROUP BY year_month, station_code
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS ({MONTHLY_STATION_PERFORMANCE_SQL})
SELECT a.year_month, a.station_code, a.arrival_on_time_pct,
  b.arrival_on_time_pct AS prev_arrival_on_time_pct,
  CAST(a.arrival_on_time_pct - b.arrival_on_time_pct AS DECIMAL(28,2)) AS change_pct_points
FROM m a LEFT JOIN m b ON a.station_code = b.station_code
  AND b.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

ROLLING_7DAY_ON_TIME_SQL = f"""
WITH f AS (SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS service_date
           FROM ({FACT_STOPS_SQL}) x WHERE station_key <> -1),
days AS (SELECT DISTINCT stop_station_code, service_date FROM f)
SELECT d.stop_station_code, d.service_date, count(*) AS stops_7d,
  {sq.pct(sq.count_if('f.is_on_time_arrival'), f"count(f.stop_arrival_time) - {sq.count_if('f.stop_arrival_cancelled')}")} AS arrival_on_time_pct_7d
FROM days d JOIN f ON f.stop_station_code IS NOT DISTINCT FROM d.stop_station_code
  AND f.service_date BETWEEN d.service_date - INTERVAL 6 DAY AND d.service_date
GROUP BY d.stop_station_code, d.service_date
"""
