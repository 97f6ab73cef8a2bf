"""Punctuality, cancellation, platform and delay reports over stop rows.

Every report is computed from rows (never by averaging pre-computed
percentages) in a single aggregation where possible, so Spark combines
partial counts before the shuffle and busy stations or operators do not
create skewed tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions import bands
from railpulse.functions import calendar as cal
from railpulse.functions import sqltext as sq
from railpulse.functions.measures import (
    count_if, mean_half_up, n_rows, on_time_pct, pct, ratio_half_up, share_pct,
)
from railpulse.operators.dimensions import (
    CALENDAR_END, CALENDAR_START, DIM_DATE_SQL, DIM_STATION_SQL,
)
from railpulse.operators.facts import FACT_STOPS_SQL
from railpulse.operators.performance import fact_service_date
from railpulse.operators.silver import SILVER_STOPS_SQL
from railpulse.operators.stats import rank_quantiles

c = F.col


def _arrival_pct() -> Column:
    return on_time_pct(count_if(c("is_on_time_arrival")), F.count("stop_arrival_time"),
                       count_if(c("stop_arrival_cancelled")))


def _departure_pct() -> Column:
    return on_time_pct(count_if(c("is_on_time_departure")), F.count("stop_departure_time"),
                       count_if(c("stop_departure_cancelled")))


def _either_cancelled() -> Column:
    return c("stop_arrival_cancelled") | c("stop_departure_cancelled")


# ---------------------------------------------------------------- dashboard KPIs

def kpi_on_time(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Arrival and departure on-time percentages, by operator unless told otherwise."""
    return fact.groupBy(*(by or ["service_company"])).agg(
        F.count("stop_arrival_time").alias("arrival_count"),
        count_if(c("is_on_time_arrival")).alias("on_time_arrivals"),
        count_if(c("stop_arrival_cancelled")).alias("cancelled_arrivals"),
        _arrival_pct().alias("arrival_on_time_pct"),
        F.count("stop_departure_time").alias("departure_count"),
        count_if(c("is_on_time_departure")).alias("on_time_departures"),
        count_if(c("stop_departure_cancelled")).alias("cancelled_departures"),
        _departure_pct().alias("departure_on_time_pct"),
    )


def kpi_cancellations(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Cancellation counts and rate, by operator and service type unless told otherwise."""
    return fact.groupBy(*(by or ["service_company", "service_type"])).agg(
        n_rows().alias("total_stops"),
        count_if(c("stop_arrival_cancelled")).alias("cancelled_arrivals"),
        count_if(c("stop_departure_cancelled")).alias("cancelled_departures"),
        count_if(_either_cancelled()).alias("cancelled_stops"),
        pct(count_if(_either_cancelled()), n_rows()).alias("cancellation_rate_pct"),
        F.count_distinct(F.when(c("service_completely_cancelled"), c("service_id")))
        .alias("cancelled_services"),
    )


def kpi_platform_change_severity(fact: DataFrame) -> DataFrame:
    """Platform change count and rate for each arrival delay band."""
    return fact.groupBy("arrival_delay_category").agg(
        n_rows().alias("total_stops"),
        count_if(c("stop_platform_changed")).alias("platform_changes"),
        pct(count_if(c("stop_platform_changed")), n_rows()).alias("platform_change_rate_pct"),
    )


def kpi_peak_hours(fact: DataFrame) -> DataFrame:
    """Volume, mean delay and punctuality of the morning rush against the evening rush."""
    return fact.where(c("time_period").isin(bands.MORNING_RUSH, bands.EVENING_RUSH)) \
        .groupBy("time_period").agg(
            n_rows().alias("total_stops"),
            mean_half_up(c("stop_arrival_delay")).alias("avg_arrival_delay_min"),
            _arrival_pct().alias("arrival_on_time_pct"),
            _departure_pct().alias("departure_on_time_pct"),
        )


# ---------------------------------------------------------------- breakdowns

def company_monthly_punctuality(fact: DataFrame) -> DataFrame:
    """Monthly on-time and cancellation rate and exact p95 arrival delay per operator."""
    rows = fact.withColumn("year_month", cal.year_month(fact_service_date()))
    keys = ["year_month", "service_company"]
    rates = rows.groupBy(*keys).agg(
        n_rows().alias("total_stops"),
        _arrival_pct().alias("arrival_on_time_pct"),
        pct(count_if(_either_cancelled()), n_rows()).alias("cancellation_rate_pct"),
    )
    p95 = rank_quantiles(rows, keys, "stop_arrival_delay", {"p95_arrival_delay_min": 0.95})
    return rates.join(p95, [rates[k].eqNullSafe(p95[k]) for k in keys], "left").select(
        *[rates[k] for k in keys], "total_stops", "arrival_on_time_pct",
        "cancellation_rate_pct", c("p95_arrival_delay_min").cast("int"))


def service_type_punctuality(fact: DataFrame) -> DataFrame:
    return fact.groupBy("service_type").agg(
        n_rows().alias("total_stops"),
        F.count_distinct("service_id").alias("services"),
        _arrival_pct().alias("arrival_on_time_pct"),
        mean_half_up(c("stop_arrival_delay")).alias("avg_arrival_delay_min"),
        pct(count_if(c("arrival_delay_category") == bands.SEVERE), n_rows()).alias("severe_share_pct"),
    )


def hourly_delay_profile(fact: DataFrame) -> DataFrame:
    """Stops, mean delay and on-time share by local hour, weekdays apart from weekends."""
    return fact.groupBy("hour_of_day", cal.is_weekend(fact_service_date()).alias("is_weekend")).agg(
        n_rows().alias("total_stops"),
        mean_half_up(c("stop_arrival_delay")).alias("avg_arrival_delay_min"),
        _arrival_pct().alias("arrival_on_time_pct"),
    )


def weekday_profile(fact: DataFrame) -> DataFrame:
    return fact.groupBy("service_day_name").agg(
        n_rows().alias("total_stops"),
        F.count_distinct("date_key").alias("days"),
        (n_rows() / F.count_distinct("date_key")).alias("stops_per_day"),
        _arrival_pct().alias("arrival_on_time_pct"),
    )


def holiday_performance(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Volume and punctuality on Dutch public holidays against other days, per year."""
    dates = F.broadcast(dim_date.select("date_key", "year", "is_dutch_holiday"))
    return fact.join(dates, "date_key").groupBy("year", "is_dutch_holiday").agg(
        F.count_distinct("date_key").alias("days"),
        n_rows().alias("total_stops"),
        (n_rows() / F.count_distinct("date_key")).alias("stops_per_day"),
        _arrival_pct().alias("arrival_on_time_pct"),
        pct(count_if(_either_cancelled()), n_rows()).alias("cancellation_rate_pct"),
    )


def station_tier_rollup(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Punctuality rolled up from (country, tier) to country to the grand total."""
    stations = (dim_station.select(
        "station_key", c("station_code").alias("_code"), "country_name", "station_tier"))
    paired = fact.where(c("station_key") != -1).join(stations, "station_key")
    return paired.rollup("country_name", "station_tier").agg(
        F.grouping_id().cast("int").alias("_gid"),
        n_rows().alias("total_stops"),
        F.count_distinct("_code").alias("stations"),
        _arrival_pct().alias("arrival_on_time_pct"),
    ).select(
        F.when(c("_gid") == 0, 0).when(c("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
        "country_name", "station_tier", "total_stops", "stations", "arrival_on_time_pct")


def cross_border_services(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Services calling at stations in two or more countries."""
    countries = dim_station.select("station_key", "country_name")
    paired = fact.where(c("station_key") != -1).join(countries, "station_key")
    per_service = paired.groupBy("service_id").agg(
        F.min(fact_service_date()).alias("service_date"),
        F.sort_array(F.collect_set("country_name")).alias("countries"),
        F.max("stop_arrival_delay").alias("max_arrival_delay"),
    )
    stops = fact.where(c("station_key") != -1).groupBy("service_id").agg(n_rows().alias("stops"))
    return per_service.where(F.size("countries") >= 2).join(stops, "service_id").select(
        "service_id", "service_date", "countries", "stops", "max_arrival_delay")


def delay_band_distribution(fact: DataFrame) -> DataFrame:
    """Share of each arrival delay band within each operator's stops."""
    counts = fact.groupBy("service_company", "arrival_delay_category").agg(n_rows().alias("stops"))
    total = F.sum("stops").over(Window.partitionBy("service_company"))
    return counts.select("service_company", "arrival_delay_category", "stops",
                         share_pct(c("stops"), total).alias("share_pct"))


def weekly_punctuality_trend(fact: DataFrame) -> DataFrame:
    """On-time trend per operator by ISO week-numbering year and week."""
    d = fact_service_date()
    return fact.groupBy(cal.iso_year(d).alias("iso_year"), F.weekofyear(d).alias("iso_week"),
                        "service_company").agg(
        n_rows().alias("total_stops"), _arrival_pct().alias("arrival_on_time_pct"))


def out_of_calendar_stops(fact: DataFrame, start: date = CALENDAR_START,
                          end: date = CALENDAR_END) -> DataFrame:
    """Fact rows dated outside the calendar dimension, which the daily table drops."""
    d = fact_service_date()
    return fact.where((d < F.lit(start)) | (d > F.lit(end))).groupBy(
        "service_year", "service_month").agg(
        n_rows().alias("rows"), F.count_distinct("service_id").alias("services"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def unmatched_station_codes(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Stop codes matching no station (the fact's key -1), NULL included."""
    codes = stations.where(c("code").isNotNull()).select("code").distinct()
    folded = (stations.where(c("code").isNotNull())
                                .select(F.lower(F.trim("code")).alias("_folded")).distinct())
    per_code = silver.groupBy("stop_station_code").agg(
        n_rows().alias("rows"), F.count_distinct("service_id").alias("services"))
    unmatched = per_code.join(codes, per_code["stop_station_code"] == codes["code"], "left_anti")
    with_fold = unmatched.join(
        folded, F.lower(F.trim(unmatched["stop_station_code"])) == folded["_folded"], "left")
    return with_fold.select(
        "stop_station_code", "rows", "services",
        F.when(c("stop_station_code").isNotNull(), c("_folded").isNotNull())
        .alias("matches_ignoring_case"))


# ---------------------------------------------------------------- silver-level reports

def _punctual_arrivals(silver: DataFrame) -> DataFrame:
    return silver.where(~c("stop_arrival_cancelled") & c("stop_arrival_delay").isNotNull())


def delay_histogram(silver: DataFrame) -> DataFrame:
    """Exact distribution of arrival delay minutes with cumulative shares."""
    counts = _punctual_arrivals(silver).groupBy(c("stop_arrival_delay").alias("delay_min")) \
        .agg(n_rows().alias("stops"))
    running = F.sum("stops").over(Window.orderBy("delay_min")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("stops").over(Window.partitionBy(F.lit(1)))
    return counts.select("delay_min", "stops", (running / total).alias("cumulative_share"))


def worst_train_numbers(silver: DataFrame, min_arrivals: int = 30, top: int = 20) -> DataFrame:
    """Train numbers with the highest share of late arrivals among those with enough arrivals."""
    per_train = _punctual_arrivals(silver).groupBy("service_train_number").agg(
        n_rows().alias("arrivals"), count_if(c("stop_arrival_delay") > 5).alias("late"))
    best = per_train.where(c("arrivals") >= min_arrivals) \
        .select("*", (c("late") / c("arrivals")).alias("late_share")) \
        .orderBy(c("late_share").desc(), c("service_train_number").asc()).limit(top)
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(
        c("late_share").desc(), c("service_train_number").asc()))
    return best.select(rank.cast("int").alias("rank"), "service_train_number", "arrivals",
                       "late", "late_share")


def top_delayed_stations_per_day(silver: DataFrame, top: int = 3) -> DataFrame:
    """Per service date, the stations with the most positive arrival delay minutes."""
    per_day = _punctual_arrivals(silver).where(c("stop_station_code").isNotNull()) \
        .groupBy("service_date", "stop_station_code") \
        .agg(F.sum(F.greatest(c("stop_arrival_delay"), F.lit(0))).cast("long")
             .alias("delay_minutes"))
    rank = F.row_number().over(Window.partitionBy("service_date").orderBy(
        c("delay_minutes").desc(), c("stop_station_code").asc()))
    return per_day.where(c("delay_minutes") > 0).select(
        "service_date", rank.cast("int").alias("rank"), "stop_station_code", "delay_minutes"
    ).where(c("rank") <= top)


def platform_change_by_platform(silver: DataFrame) -> DataFrame:
    return silver.groupBy("stop_station_code", "stop_planned_platform").agg(
        n_rows().alias("stops"), count_if(c("stop_platform_changed")).alias("changes"),
        share_pct(count_if(c("stop_platform_changed")), n_rows()).alias("change_rate_pct"))


def after_midnight_stops(silver: DataFrame, zone: str = cal.LOCAL_TIME_ZONE) -> DataFrame:
    """Stops whose local scheduled arrival falls on a later day than the service date."""
    days_after = F.datediff(F.to_date(cal.local_wall_clock(c("stop_arrival_time"), zone)),
                            c("service_date"))
    return silver.select("service_date", "service_id", days_after.alias("_after")) \
        .where(c("_after") > 0).groupBy("service_date").agg(
            n_rows().alias("stops"), F.count_distinct("service_id").alias("services"),
            F.max("_after").cast("int").alias("max_days_after"))


def company_station_share(silver: DataFrame) -> DataFrame:
    counts = silver.where(c("stop_station_code").isNotNull()) \
        .groupBy("stop_station_code", "service_company").agg(n_rows().alias("stops"))
    total = F.sum("stops").over(Window.partitionBy("stop_station_code"))
    return counts.select("stop_station_code", "service_company", "stops",
                         share_pct(c("stops"), total).alias("share_pct"))


def approx_delay_percentiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, p90 and p99 arrival delay per station and month (mergeable sketches)."""
    rows = silver.where(c("stop_arrival_delay").isNotNull() & c("stop_station_code").isNotNull())
    q = F.percentile_approx("stop_arrival_delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("stop_station_code", cal.year_month(c("service_date")).alias("year_month")) \
        .agg(n_rows().alias("n"), q.alias("_q")).select(
            "stop_station_code", "year_month", "n", c("_q")[0].alias("p50_delay"),
            c("_q")[1].alias("p90_delay"), c("_q")[2].alias("p99_delay"))


def approx_unique_services(silver: DataFrame, lg_size: int = 14) -> DataFrame:
    """Distinct services per station and month estimated with HyperLogLog sketches,
    which keep small groups as exact lists."""
    return silver.where(c("stop_station_code").isNotNull()).groupBy(
        "stop_station_code", cal.year_month(c("service_date")).alias("year_month")).agg(
        n_rows().alias("stops"), F.hll_sketch_estimate(F.hll_sketch_agg("service_id", lg_size)).alias("approx_services"))


def heavy_hitter_delay_stations(silver: DataFrame, top: int = 10) -> DataFrame:
    """The stations accumulating the most positive arrival delay minutes.

    Totals per station are exact: partial sums per task make the shuffle as
    small as the number of stations, so no sketch is needed for the ranking.
    """
    totals = _punctual_arrivals(silver).where(c("stop_station_code").isNotNull()) \
        .groupBy("stop_station_code").agg(
            F.sum(F.greatest(c("stop_arrival_delay"), F.lit(0))).cast("long").alias("est_minutes"))
    best = totals.orderBy(c("est_minutes").desc(), c("stop_station_code")).limit(top)
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(
        c("est_minutes").desc(), c("stop_station_code")))
    return best.select(rank.cast("int").alias("rank"), "stop_station_code", "est_minutes")


def stratified_stop_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row is kept with chance ``fraction``, so every operator keeps its share.

    The draw is a hash of the row, the number of its copy and the seed: the same
    rows give the same sample on any cluster, and copies are drawn one by one.
    Only rows that have copies are brought together.
    """
    content = [x for x in silver.columns if x != "silver_processed_timestamp"]
    rows = silver.withColumn("_row", F.xxhash64(*content))
    repeated = rows.groupBy("_row").count().where("count > 1")

    def drawn(copy: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), c("_row"), copy), F.lit(1_000_000)) < F.lit(fraction * 1_000_000)

    single = rows.join(repeated, "_row", "left_anti").where(drawn(F.lit(1).cast("long")))
    copies = rows.dropDuplicates(["_row"]).join(repeated, "_row").withColumn(
        "_copy", F.explode(F.filter(F.sequence(F.lit(1).cast("long"), c("count")), drawn)))
    return single.select(*silver.columns).union(copies.select(*silver.columns))


FLOAT_NOISE = 1e-9


def delay_anomaly_station_days(silver: DataFrame, min_days: int = 20,
                               sigmas: float = 3.0) -> DataFrame:
    """Station-days whose on-time share falls far below that station's usual level."""
    daily = silver.where(c("stop_station_code").isNotNull()) \
        .groupBy("stop_station_code", "service_date").agg(
            count_if(c("is_on_time_arrival")).alias("_on"),
            (F.count("stop_arrival_time") - count_if(c("stop_arrival_cancelled"))).alias("_den")) \
        .select("stop_station_code", "service_date",
                F.when(c("_den") != 0, F.lit(100.0) * c("_on") / c("_den"))
                .alias("arrival_on_time_pct")) \
        .where(c("arrival_on_time_pct").isNotNull())
    w = Window.partitionBy("stop_station_code")
    stats = daily.select("*", F.count(F.lit(1)).over(w).alias("_days"),
                         F.avg("arrival_on_time_pct").over(w).alias("station_mean"),
                         F.stddev_pop("arrival_on_time_pct").over(w).alias("station_std"))
    # a spread below FLOAT_NOISE is rounding error of identical days, not variation
    return stats.where((c("_days") >= min_days) & (c("station_std") > FLOAT_NOISE)
                       & (c("arrival_on_time_pct")
                          < c("station_mean") - sigmas * c("station_std") - FLOAT_NOISE)) \
        .select("stop_station_code", "service_date", "arrival_on_time_pct", "station_mean",
                "station_std")


def dwell_recovery(silver: DataFrame) -> DataFrame:
    """Per station: scheduled dwell and the delay trains make up (or lose) while calling.

    For each stop with both events running (neither cancelled) and both
    delays known, recovered = arrival delay - departure delay minutes.
    Reported per station code: stops, mean scheduled dwell in minutes
    (departure minus arrival time), mean recovered minutes (half up, two
    places) and the percentage of stops that recovered time.
    """
    running = silver.where(~c("stop_arrival_cancelled") & ~c("stop_departure_cancelled")
                           & c("stop_arrival_delay").isNotNull() & c("stop_departure_delay").isNotNull())
    dwell_s = F.unix_seconds(c("stop_departure_time")) - F.unix_seconds(c("stop_arrival_time"))
    recovered = c("stop_arrival_delay") - c("stop_departure_delay")
    return running.select("stop_station_code", dwell_s.alias("_dwell_s"), recovered.alias("_rec")) \
        .groupBy("stop_station_code").agg(
            n_rows().alias("stops"),
            ratio_half_up(F.sum("_dwell_s"), F.count("_dwell_s") * 60).alias("avg_dwell_min"),
            mean_half_up(c("_rec")).alias("avg_recovered_min"),
            pct(count_if(c("_rec") > 0), n_rows()).alias("recovering_pct"))


# ---------------------------------------------------------------- reference SQL

_FACT = f"(SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS service_date FROM ({FACT_STOPS_SQL}) f0)"
_SILVER = f"({SILVER_STOPS_SQL})"
_ARR_PCT = sq.pct(sq.count_if("is_on_time_arrival"),
                  f"count(stop_arrival_time) - {sq.count_if('stop_arrival_cancelled')}")
_DEP_PCT = sq.pct(sq.count_if("is_on_time_departure"),
                  f"count(stop_departure_time) - {sq.count_if('stop_departure_cancelled')}")
_CANCELLED = "stop_arrival_cancelled OR stop_departure_cancelled"

KPI_ON_TIME_SQL = f"""
SELECT service_company, count(stop_arrival_time) AS arrival_count,
  {sq.count_if('is_on_time_arrival')} AS on_time_arrivals,
  {sq.count_if('stop_arrival_cancelled')} AS cancelled_arrivals, {_ARR_PCT} AS arrival_on_time_pct,
  count(stop_departure_time) AS departure_count,
  {sq.count_if('is_on_time_departure')} AS on_time_departures,
  {sq.count_if('stop_departure_cancelled')} AS cancelled_departures,
  {_DEP_PCT} AS departure_on_time_pct
FROM {_FACT} f GROUP BY service_company
"""

KPI_CANCELLATIONS_SQL = f"""
SELECT service_company, service_type, count(*) AS total_stops,
  {sq.count_if('stop_arrival_cancelled')} AS cancelled_arrivals,
  {sq.count_if('stop_departure_cancelled')} AS cancelled_departures,
  {sq.count_if(_CANCELLED)} AS cancelled_stops,
  {sq.pct(sq.count_if(_CANCELLED), 'count(*)')} AS cancellation_rate_pct,
  count(DISTINCT service_id) FILTER (WHERE service_completely_cancelled) AS cancelled_services
FROM {_FACT} f GROUP BY service_company, service_type
"""

KPI_PLATFORM_CHANGE_SEVERITY_SQL = f"""
SELECT arrival_delay_category, count(*) AS total_stops,
  {sq.count_if('stop_platform_changed')} AS platform_changes,
  {sq.pct(sq.count_if('stop_platform_changed'), 'count(*)')} AS platform_change_rate_pct
FROM {_FACT} f GROUP BY arrival_delay_category
"""

KPI_PEAK_HOURS_SQL = f"""
SELECT time_period, count(*) AS total_stops, {sq.mean('stop_arrival_delay')} AS avg_arrival_delay_min,
  {_ARR_PCT} AS arrival_on_time_pct, {_DEP_PCT} AS departure_on_time_pct
FROM {_FACT} f WHERE time_period IN ('Morning Rush', 'Evening Rush') GROUP BY time_period
"""

COMPANY_MONTHLY_PUNCTUALITY_SQL = f"""
SELECT strftime(service_date, '%Y-%m') AS year_month, service_company, count(*) AS total_stops,
  {_ARR_PCT} AS arrival_on_time_pct,
  {sq.pct(sq.count_if(_CANCELLED), 'count(*)')} AS cancellation_rate_pct,
  CAST({sq.quantile('stop_arrival_delay', '0.95')} AS INTEGER) AS p95_arrival_delay_min
FROM {_FACT} f GROUP BY 1, 2
"""

SERVICE_TYPE_PUNCTUALITY_SQL = f"""
SELECT service_type, count(*) AS total_stops, count(DISTINCT service_id) AS services,
  {_ARR_PCT} AS arrival_on_time_pct, {sq.mean('stop_arrival_delay')} AS avg_arrival_delay_min,
  {sq.pct(sq.count_if("arrival_delay_category = 'Severe (>30 min)'"), 'count(*)')} AS severe_share_pct
FROM {_FACT} f GROUP BY service_type
"""

HOURLY_DELAY_PROFILE_SQL = f"""
SELECT hour_of_day, dayofweek(service_date) IN (0, 6) AS is_weekend, count(*) AS total_stops,
  {sq.mean('stop_arrival_delay')} AS avg_arrival_delay_min, {_ARR_PCT} AS arrival_on_time_pct
FROM {_FACT} f GROUP BY 1, 2
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT service_day_name, count(*) AS total_stops, count(DISTINCT service_date) AS days,
  count(*) / count(DISTINCT service_date) AS stops_per_day, {_ARR_PCT} AS arrival_on_time_pct
FROM {_FACT} f GROUP BY service_day_name
"""

HOLIDAY_PERFORMANCE_SQL = f"""
SELECT d.year, d.is_dutch_holiday, count(DISTINCT f.date_key) AS days, count(*) AS total_stops,
  count(*) / count(DISTINCT f.date_key) AS stops_per_day, {_ARR_PCT} AS arrival_on_time_pct,
  {sq.pct(sq.count_if(_CANCELLED), 'count(*)')} AS cancellation_rate_pct
FROM {_FACT} f JOIN ({DIM_DATE_SQL}) d ON f.date_key = d.date_key GROUP BY 1, 2
"""

STATION_TIER_ROLLUP_SQL = f"""
WITH p AS (SELECT f.*, s.station_code AS code, s.country_name, s.station_tier
           FROM {_FACT} f JOIN ({DIM_STATION_SQL}) s ON f.station_key = s.station_key
           WHERE f.station_key <> -1)
SELECT CAST(CASE grouping(country_name, station_tier) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  country_name, station_tier, count(*) AS total_stops, count(DISTINCT code) AS stations,
  {_ARR_PCT} AS arrival_on_time_pct
FROM p GROUP BY ROLLUP (country_name, station_tier)
"""

CROSS_BORDER_SERVICES_SQL = f"""
WITH f AS (SELECT * FROM {_FACT} x WHERE station_key <> -1),
c AS (SELECT f.service_id, list_sort(list(DISTINCT s.country_name)) AS countries,
        min(f.service_date) AS service_date, max(f.stop_arrival_delay) AS max_arrival_delay
      FROM f JOIN ({DIM_STATION_SQL}) s ON f.station_key = s.station_key GROUP BY f.service_id),
n AS (SELECT service_id, count(*) AS stops FROM f GROUP BY service_id)
SELECT c.service_id, service_date, countries, stops, max_arrival_delay
FROM c JOIN n USING (service_id) WHERE len(countries) >= 2
"""

DELAY_BAND_DISTRIBUTION_SQL = f"""
SELECT service_company, arrival_delay_category, count(*) AS stops,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY service_company) AS share_pct
FROM {_FACT} f GROUP BY 1, 2
"""

WEEKLY_PUNCTUALITY_TREND_SQL = f"""
SELECT CAST(isoyear(service_date) AS INTEGER) AS iso_year, CAST(weekofyear(service_date) AS INTEGER) AS iso_week,
  service_company, count(*) AS total_stops, {_ARR_PCT} AS arrival_on_time_pct
FROM {_FACT} f GROUP BY 1, 2, 3
"""

OUT_OF_CALENDAR_STOPS_SQL = f"""
SELECT service_year, service_month, count(*) AS rows, count(DISTINCT service_id) AS services,
  min(service_date) AS first_date, max(service_date) AS last_date
FROM {_FACT} f WHERE service_date < DATE '2022-01-01' OR service_date > DATE '2025-12-31'
GROUP BY 1, 2
"""

UNMATCHED_STATION_CODES_SQL = f"""
SELECT stop_station_code, count(*) AS rows, count(DISTINCT service_id) AS services,
  CASE WHEN stop_station_code IS NOT NULL THEN EXISTS (
    SELECT 1 FROM stations t WHERE lower(trim(t.code)) = lower(trim(s.stop_station_code))) END
    AS matches_ignoring_case
FROM {_SILVER} s
WHERE NOT EXISTS (SELECT 1 FROM stations t WHERE t.code = s.stop_station_code)
GROUP BY stop_station_code
"""

_ARRIVALS = f"(SELECT * FROM {_SILVER} s0 WHERE NOT stop_arrival_cancelled AND stop_arrival_delay IS NOT NULL)"

DELAY_HISTOGRAM_SQL = f"""
SELECT stop_arrival_delay AS delay_min, count(*) AS stops,
  sum(count(*)) OVER (ORDER BY stop_arrival_delay) / sum(count(*)) OVER () AS cumulative_share
FROM {_ARRIVALS} a GROUP BY 1
"""

WORST_TRAIN_NUMBERS_SQL = f"""
WITH t AS (SELECT service_train_number, count(*) AS arrivals,
             count(*) FILTER (WHERE stop_arrival_delay > 5) AS late
           FROM {_ARRIVALS} a GROUP BY 1 HAVING count(*) >= 30)
SELECT CAST(row_number() OVER (ORDER BY late / arrivals DESC, service_train_number) AS INTEGER) AS rank,
  service_train_number, arrivals, late, late / arrivals AS late_share
FROM t QUALIFY rank <= 20
"""

TOP_DELAYED_STATIONS_PER_DAY_SQL = f"""
WITH d AS (SELECT service_date, stop_station_code,
             CAST(sum(greatest(stop_arrival_delay, 0)) AS BIGINT) AS delay_minutes
           FROM {_ARRIVALS} a WHERE stop_station_code IS NOT NULL GROUP BY 1, 2)
SELECT service_date,
  CAST(row_number() OVER (PARTITION BY service_date ORDER BY delay_minutes DESC, stop_station_code) AS INTEGER) AS rank,
  stop_station_code, delay_minutes
FROM d WHERE delay_minutes > 0 QUALIFY rank <= 3
"""

PLATFORM_CHANGE_BY_PLATFORM_SQL = f"""
SELECT stop_station_code, stop_planned_platform, count(*) AS stops,
  {sq.count_if('stop_platform_changed')} AS changes,
  100.0 * {sq.count_if('stop_platform_changed')} / count(*) AS change_rate_pct
FROM {_SILVER} s GROUP BY 1, 2
"""

AFTER_MIDNIGHT_STOPS_SQL = f"""
WITH s AS (SELECT service_date, service_id,
             CAST(CAST(stop_arrival_time AT TIME ZONE 'Europe/Amsterdam' AS DATE) - service_date AS INTEGER) AS after
           FROM {_SILVER} x)
SELECT service_date, count(*) AS stops, count(DISTINCT service_id) AS services,
  max(after) AS max_days_after
FROM s WHERE after > 0 GROUP BY service_date
"""

COMPANY_STATION_SHARE_SQL = f"""
SELECT stop_station_code, service_company, count(*) AS stops,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY stop_station_code) AS share_pct
FROM {_SILVER} s WHERE stop_station_code IS NOT NULL GROUP BY 1, 2
"""

DELAY_ANOMALY_STATION_DAYS_SQL = f"""
WITH d AS (
  SELECT stop_station_code, service_date,
    CASE WHEN count(stop_arrival_time) - {sq.count_if('stop_arrival_cancelled')} <> 0 THEN
      100.0 * {sq.count_if('is_on_time_arrival')} / (count(stop_arrival_time) - {sq.count_if('stop_arrival_cancelled')})
    END AS arrival_on_time_pct
  FROM {_SILVER} s WHERE stop_station_code IS NOT NULL GROUP BY 1, 2),
v AS (SELECT *, count(*) OVER w AS days, avg(arrival_on_time_pct) OVER w AS station_mean,
        stddev_pop(arrival_on_time_pct) OVER w AS station_std
      FROM d WHERE arrival_on_time_pct IS NOT NULL WINDOW w AS (PARTITION BY stop_station_code))
SELECT stop_station_code, service_date, arrival_on_time_pct, station_mean, station_std
FROM v WHERE days >= 20 AND station_std > 1e-9 AND arrival_on_time_pct < station_mean - 3 * station_std - 1e-9
"""

HEAVY_HITTER_DELAY_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY est_minutes DESC, stop_station_code) AS INTEGER) AS rank,
  stop_station_code, est_minutes
FROM (SELECT stop_station_code, CAST(sum(greatest(stop_arrival_delay, 0)) AS BIGINT) AS est_minutes
      FROM {_ARRIVALS} a WHERE stop_station_code IS NOT NULL GROUP BY 1) t
QUALIFY rank <= 10
"""

DWELL_RECOVERY_SQL = f"""
WITH r AS (SELECT stop_station_code,
             CAST(epoch(stop_departure_time) - epoch(stop_arrival_time) AS BIGINT) AS dwell_s,
             stop_arrival_delay - stop_departure_delay AS rec
           FROM {_SILVER} s
           WHERE NOT stop_arrival_cancelled AND NOT stop_departure_cancelled
             AND stop_arrival_delay IS NOT NULL AND stop_departure_delay IS NOT NULL)
SELECT stop_station_code, count(*) AS stops,
  {sq.ratio('sum(dwell_s)', 'count(dwell_s) * 60')} AS avg_dwell_min,
  {sq.mean('rec')} AS avg_recovered_min,
  {sq.pct('count(*) FILTER (WHERE rec > 0)', 'count(*)')} AS recovering_pct
FROM r GROUP BY stop_station_code
"""
