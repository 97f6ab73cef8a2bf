"""Service-level views over the current stops: run summaries, delay propagation,
consistency checks, streaks and the station network's edges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions import sqltext as sq
from railpulse.functions.measures import count_if, n_rows, pct
from railpulse.operators.silver import PARSED_STOPS_SELECT, parse_stops

c = F.col
LATE_THRESHOLD_MIN = 5


def stop_redelivery_merge(raw: DataFrame) -> DataFrame:
    """Latest delivered version of every stop (upsert of loads in ingest order).

    The version without a later one is kept.  Columns that a report does not
    read are never shuffled, because the rows are not packed into one value.
    Applying a load twice leaves the same result.
    """
    versions = Window.partitionBy("stop_rdt_id").orderBy("ingest_datetime")
    return raw.withColumn("_later", F.lead(F.lit(True)).over(versions)).where("_later IS NULL").drop("_later")


def current_stops(raw: DataFrame, at: datetime | None = None) -> DataFrame:
    """Current stops typed by the silver rules, without dropping incomplete rows."""
    return parse_stops(stop_redelivery_merge(raw), at)


def stop_order() -> list[Column]:
    """Stops of a service by arrival time, else departure time, then stop id."""
    return [F.coalesce(c("stop_arrival_time"), c("stop_departure_time")).asc_nulls_last(),
            c("stop_id").asc()]


def service_run_summary(current: DataFrame) -> DataFrame:
    """One row per service recomputed from its stops: calls, first and last
    station, worst delay and cancellation state."""
    order_key = F.struct(
        F.coalesce(c("stop_arrival_time"), c("stop_departure_time")).isNull().alias("n"),
        F.coalesce(c("stop_arrival_time"), c("stop_departure_time")).alias("t"),
        c("stop_id").alias("id"))
    worst = F.greatest(F.when(~c("stop_arrival_cancelled"), c("stop_arrival_delay")),
                       F.when(~c("stop_departure_cancelled"), c("stop_departure_delay")))
    either = c("stop_arrival_cancelled") | c("stop_departure_cancelled")
    both = c("stop_arrival_cancelled") & c("stop_departure_cancelled")
    return current.groupBy(c("service_id").alias("service_rdt_id")).agg(
        F.min("service_date").alias("service_date"),
        n_rows().alias("stops"),
        F.min_by("stop_station_code", order_key).alias("origin_code"),
        F.max_by("stop_station_code", order_key).alias("terminal_code"),
        F.max(worst).alias("max_delay"),
        count_if(either).alias("cancelled_stops"),
        F.bool_and(both).alias("fully_cancelled"),
    )


def service_summary_consistency(current: DataFrame) -> DataFrame:
    """Services whose feed-level maximum delay or cancellation flags disagree with
    their own stops; feed values come from the lowest stop id's row."""
    summary = service_run_summary(current)
    feed = current.groupBy(c("service_id").alias("service_rdt_id")).agg(
        F.min_by(F.struct("service_maximum_delay", "service_completely_cancelled",
                          "service_partly_cancelled"), c("stop_id")).alias("f"),
        (F.count_distinct(F.struct("service_maximum_delay", "service_completely_cancelled",
                                   "service_partly_cancelled")) > 1).alias("feed_values_conflict"),
    ).select("service_rdt_id", c("f.service_maximum_delay").alias("feed_max_delay"),
             c("f.service_completely_cancelled").alias("feed_completely_cancelled"),
             c("f.service_partly_cancelled").alias("feed_partly_cancelled"),
             "feed_values_conflict")
    joined = summary.join(feed, "service_rdt_id")
    disagrees = (
        ~c("feed_max_delay").eqNullSafe(c("max_delay"))
        | (c("feed_completely_cancelled") != c("fully_cancelled"))
        | (c("feed_partly_cancelled") & (c("cancelled_stops") == 0))
        | (~c("feed_partly_cancelled") & (c("cancelled_stops") > 0) & ~c("fully_cancelled"))
    )
    return joined.where(disagrees).select(
        "service_rdt_id", "feed_max_delay", "max_delay", "feed_completely_cancelled",
        "fully_cancelled", "feed_partly_cancelled", "cancelled_stops", "feed_values_conflict")


def sequenced_stops(current: DataFrame) -> DataFrame:
    """Current stops numbered within their service, with the previous stop's fields.

    A service is one train run on one date, so its window holds tens of stops.
    """
    w = Window.partitionBy("service_id").orderBy(*stop_order())
    return current.select(
        "*",
        F.row_number().over(w).cast("int").alias("stop_seq"),
        F.lag("stop_station_code").over(w).alias("prev_station_code"),
        F.lag("stop_departure_delay").over(w).alias("prev_departure_delay"),
        F.lag("stop_departure_cancelled").over(w).alias("prev_departure_cancelled"),
        F.lag("service_id").over(w).isNotNull().alias("_has_prev"),
    )


def delay_propagation(current: DataFrame) -> DataFrame:
    """Per stop with a previous call, the delay gained since that call."""
    gained = F.when(~c("stop_arrival_cancelled") & ~c("prev_departure_cancelled"),
                    c("stop_arrival_delay") - c("prev_departure_delay"))
    return sequenced_stops(current).where(c("_has_prev")).select(
        c("service_id").alias("service_rdt_id"), c("stop_id").alias("stop_rdt_id"), "stop_seq",
        "stop_station_code", "prev_station_code",
        c("stop_arrival_delay").alias("arrival_delay"), "prev_departure_delay",
        gained.cast("int").alias("delay_gained"))


def segment_delay_gain(propagation: DataFrame, gain_threshold: int = 2) -> DataFrame:
    """Delay gained per directed track segment, over all runs."""
    return propagation.where(c("delay_gained").isNotNull()) \
        .groupBy("prev_station_code", "stop_station_code").agg(
            n_rows().alias("runs"), F.avg("delay_gained").alias("avg_gain"),
            count_if(c("delay_gained") > gain_threshold).alias("gaining_runs"),
            F.max("delay_gained").alias("max_gain"))


def platform_flag_mismatches(current: DataFrame) -> DataFrame:
    """Stops where the platform-change flag disagrees with the two platforms."""
    both = c("stop_planned_platform").isNotNull() & c("stop_actual_platform").isNotNull()
    differ = c("stop_planned_platform") != c("stop_actual_platform")
    kind = F.when(differ & ~c("stop_platform_changed"), "unflagged_change") \
        .when(~differ & c("stop_platform_changed"), "flag_without_change")
    return current.where(both).select(
        c("stop_id").alias("stop_rdt_id"), c("service_id").alias("service_rdt_id"),
        "stop_station_code", "stop_planned_platform", "stop_actual_platform",
        kind.alias("kind")).where(c("kind").isNotNull())


def cancellation_streaks(current: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive days on which a train number had a fully cancelled service.

    Days are reduced to one row per (number, date) first; consecutive dates
    share ``date - row_number`` (gaps and islands), so each run is one group.
    """
    days = current.where(c("service_completely_cancelled")) \
        .select("service_train_number", "service_date").distinct()
    w = Window.partitionBy("service_train_number").orderBy("service_date")
    islands = days.select("*", F.date_sub(c("service_date"), F.row_number().over(w)).alias("_grp"))
    return islands.groupBy("service_train_number", "_grp").agg(
        F.min("service_date").alias("streak_start"), F.max("service_date").alias("streak_end"),
        n_rows().cast("int").alias("days")).where(c("days") >= min_days).drop("_grp")


def train_number_reliability(current: DataFrame) -> DataFrame:
    """Service days, cancelled days, late days and worst delay of each train number."""
    ok_arrival = F.when(~c("stop_arrival_cancelled"), c("stop_arrival_delay"))
    per_day = current.groupBy("service_train_number", "service_date").agg(
        F.bool_or(c("service_completely_cancelled")).alias("_cancelled"),
        F.max(ok_arrival).alias("_worst"))
    return per_day.groupBy("service_train_number").agg(
        n_rows().alias("service_days"), count_if(c("_cancelled")).alias("cancelled_days"),
        count_if(c("_worst") > LATE_THRESHOLD_MIN).alias("late_days"),
        F.max("_worst").alias("worst_delay"))


def station_moves(current: DataFrame) -> DataFrame:
    """Consecutive calls of a service at two different, known stations."""
    return sequenced_stops(current).where(
        c("prev_station_code").isNotNull() & c("stop_station_code").isNotNull()
        & (c("prev_station_code") != c("stop_station_code"))).select(
        "service_id", c("prev_station_code").alias("src"), c("stop_station_code").alias("dst"))


def station_network_edges(current: DataFrame) -> DataFrame:
    """Undirected station pairs served consecutively, with the services using them."""
    moves = station_moves(current)
    return moves.select(F.least("src", "dst").alias("station_a"),
                        F.greatest("src", "dst").alias("station_b"), "service_id") \
        .groupBy("station_a", "station_b").agg(F.count_distinct("service_id").alias("services"))


def platform_occupancy_conflicts(current: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per station and planned platform: stops whose planned occupancy overlaps another's.

    A stop occupies its planned platform from its scheduled arrival to its
    scheduled departure (both events running, departure after arrival).  Two
    occupancies overlap when each starts before the other ends.  No stop pairs
    are formed: ordered by arrival, a stop overlaps an earlier one exactly when
    the latest departure before it is after its arrival, and a later one
    exactly when the next arrival is before its departure.  The windows run
    per (station, platform, day), each occupancy placed in every day it
    touches, so years of a busy platform never form one window group while an
    overnight occupancy still meets the next day's arrivals; a stop counts
    once however many days it spans.  Besides reading the stops, the only
    shuffle of row size is the one feeding the window; ``tasks`` is the number
    of tasks that share it.
    """
    arr, dep = c("stop_arrival_time"), c("stop_departure_time")
    occupied = current.where(
        ~c("stop_arrival_cancelled") & ~c("stop_departure_cancelled") & (dep > arr)
        & c("stop_station_code").isNotNull() & c("stop_planned_platform").isNotNull()) \
        .select("stop_station_code", "stop_planned_platform", "stop_id", arr, dep,
                F.explode(F.sequence(F.to_date(arr), F.to_date(dep))).alias("_day"))
    if tasks:
        occupied = occupied.repartition(tasks, "stop_station_code", "stop_planned_platform", "_day")
    w = Window.partitionBy("stop_station_code", "stop_planned_platform", "_day") \
        .orderBy(arr, dep, c("stop_id"))
    before = F.max(dep).over(w.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (before > arr) | (F.lead(arr).over(w) < dep)
    # A one-day stop has one row, so its rows are summed map-side per platform;
    # only the rows of stops spanning days are brought together by stop.
    spans_days = F.to_date(arr) != F.to_date(dep)
    flagged = occupied.select("stop_station_code", "stop_planned_platform",
                              F.when(spans_days, F.struct("stop_id")).alias("_stop"),
                              F.coalesce(overlaps, F.lit(False)).alias("_overlaps"))
    per_key = flagged.groupBy("stop_station_code", "stop_planned_platform", "_stop").agg(
        n_rows().alias("_rows"), count_if(c("_overlaps")).alias("_hits"))
    one_day = c("_stop").isNull()
    per_platform = per_key.groupBy("stop_station_code", "stop_planned_platform").agg(
        F.sum(F.when(one_day, c("_rows")).otherwise(1)).alias("stops"),
        F.sum(F.when(one_day, c("_hits")).otherwise(F.least(c("_hits"), F.lit(1)))).alias("conflicting_stops"))
    return per_platform.withColumn("conflict_pct", pct(c("conflicting_stops"), c("stops")))


# ---------------------------------------------------------------- reference SQL

STOP_REDELIVERY_MERGE_SQL = """
SELECT * FROM train_stops
QUALIFY row_number() OVER (PARTITION BY stop_rdt_id ORDER BY ingest_datetime DESC) = 1
"""

CURRENT_STOPS_SQL = f"SELECT {PARSED_STOPS_SELECT} FROM ({STOP_REDELIVERY_MERGE_SQL}) m"

_ORDER = "coalesce(stop_arrival_time, stop_departure_time) ASC NULLS LAST, stop_id"

SERVICE_RUN_SUMMARY_SQL = f"""
SELECT service_id AS service_rdt_id, min(service_date) AS service_date, count(*) AS stops,
  first(stop_station_code ORDER BY {_ORDER}) AS origin_code,
  last(stop_station_code ORDER BY {_ORDER}) AS terminal_code,
  max(greatest(CASE WHEN NOT stop_arrival_cancelled THEN stop_arrival_delay END,
               CASE WHEN NOT stop_departure_cancelled THEN stop_departure_delay END)) AS max_delay,
  count(*) FILTER (WHERE stop_arrival_cancelled OR stop_departure_cancelled) AS cancelled_stops,
  bool_and(stop_arrival_cancelled AND stop_departure_cancelled) AS fully_cancelled
FROM ({CURRENT_STOPS_SQL}) c GROUP BY service_id
"""

SERVICE_SUMMARY_CONSISTENCY_SQL = f"""
WITH s AS ({SERVICE_RUN_SUMMARY_SQL}),
f AS (SELECT service_id AS service_rdt_id,
        first(service_maximum_delay ORDER BY stop_id) AS feed_max_delay,
        first(service_completely_cancelled ORDER BY stop_id) AS feed_completely_cancelled,
        first(service_partly_cancelled ORDER BY stop_id) AS feed_partly_cancelled,
        count(DISTINCT (service_maximum_delay, service_completely_cancelled,
                        service_partly_cancelled)) > 1 AS feed_values_conflict
      FROM ({CURRENT_STOPS_SQL}) c GROUP BY service_id)
SELECT service_rdt_id, feed_max_delay, max_delay, feed_completely_cancelled, fully_cancelled,
  feed_partly_cancelled, cancelled_stops, feed_values_conflict
FROM s JOIN f USING (service_rdt_id)
WHERE feed_max_delay IS DISTINCT FROM max_delay OR feed_completely_cancelled <> fully_cancelled
  OR (feed_partly_cancelled AND cancelled_stops = 0)
  OR (NOT feed_partly_cancelled AND cancelled_stops > 0 AND NOT fully_cancelled)
"""

_SEQUENCED_SQL = f"""
SELECT *, CAST(row_number() OVER w AS INTEGER) AS stop_seq,
  lag(stop_station_code) OVER w AS prev_station_code,
  lag(stop_departure_delay) OVER w AS prev_departure_delay,
  lag(stop_departure_cancelled) OVER w AS prev_departure_cancelled
FROM ({CURRENT_STOPS_SQL}) c WINDOW w AS (PARTITION BY service_id ORDER BY {_ORDER})
"""

DELAY_PROPAGATION_SQL = f"""
SELECT service_id AS service_rdt_id, stop_id AS stop_rdt_id, stop_seq, stop_station_code,
  prev_station_code, stop_arrival_delay AS arrival_delay, prev_departure_delay,
  CAST(CASE WHEN NOT stop_arrival_cancelled AND NOT prev_departure_cancelled
       THEN stop_arrival_delay - prev_departure_delay END AS INTEGER) AS delay_gained
FROM ({_SEQUENCED_SQL}) q WHERE stop_seq > 1
"""

SEGMENT_DELAY_GAIN_SQL = f"""
SELECT prev_station_code, stop_station_code, count(*) AS runs, avg(delay_gained) AS avg_gain,
  count(*) FILTER (WHERE delay_gained > 2) AS gaining_runs, max(delay_gained) AS max_gain
FROM ({DELAY_PROPAGATION_SQL}) p WHERE delay_gained IS NOT NULL GROUP BY 1, 2
"""

PLATFORM_FLAG_MISMATCHES_SQL = f"""
SELECT stop_id AS stop_rdt_id, service_id AS service_rdt_id, stop_station_code,
  stop_planned_platform, stop_actual_platform,
  CASE WHEN stop_planned_platform <> stop_actual_platform THEN 'unflagged_change'
       ELSE 'flag_without_change' END AS kind
FROM ({CURRENT_STOPS_SQL}) c
WHERE stop_planned_platform IS NOT NULL AND stop_actual_platform IS NOT NULL
  AND ((stop_planned_platform <> stop_actual_platform AND NOT stop_platform_changed)
       OR (stop_planned_platform = stop_actual_platform AND stop_platform_changed))
"""

CANCELLATION_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT service_train_number, service_date FROM ({CURRENT_STOPS_SQL}) c
           WHERE service_completely_cancelled),
g AS (SELECT *, service_date - CAST(row_number() OVER (PARTITION BY service_train_number
        ORDER BY service_date) AS INTEGER) AS grp FROM d)
SELECT service_train_number, min(service_date) AS streak_start, max(service_date) AS streak_end,
  CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY service_train_number, grp HAVING count(*) >= 2
"""

TRAIN_NUMBER_RELIABILITY_SQL = f"""
WITH d AS (SELECT service_train_number, service_date,
             bool_or(service_completely_cancelled) AS cancelled,
             max(CASE WHEN NOT stop_arrival_cancelled THEN stop_arrival_delay END) AS worst
           FROM ({CURRENT_STOPS_SQL}) c GROUP BY 1, 2)
SELECT service_train_number, count(*) AS service_days,
  count(*) FILTER (WHERE cancelled) AS cancelled_days,
  count(*) FILTER (WHERE worst > 5) AS late_days, max(worst) AS worst_delay
FROM d GROUP BY 1
"""

STATION_MOVES_SQL = f"""
SELECT service_id, prev_station_code AS src, stop_station_code AS dst FROM ({_SEQUENCED_SQL}) q
WHERE prev_station_code IS NOT NULL AND stop_station_code IS NOT NULL
  AND prev_station_code <> stop_station_code
"""

STATION_NETWORK_EDGES_SQL = f"""
SELECT least(src, dst) AS station_a, greatest(src, dst) AS station_b,
  count(DISTINCT service_id) AS services
FROM ({STATION_MOVES_SQL}) m GROUP BY 1, 2
"""

# Reference SQL stated directly over pairs of stops on the same platform.
PLATFORM_OCCUPANCY_CONFLICTS_SQL = f"""
WITH o AS (SELECT stop_station_code, stop_planned_platform, stop_id, stop_arrival_time AS a,
             stop_departure_time AS d
           FROM ({CURRENT_STOPS_SQL}) c
           WHERE NOT stop_arrival_cancelled AND NOT stop_departure_cancelled
             AND stop_departure_time > stop_arrival_time
             AND stop_station_code IS NOT NULL AND stop_planned_platform IS NOT NULL),
f AS (SELECT o.*, EXISTS (SELECT 1 FROM o t WHERE t.stop_station_code = o.stop_station_code
             AND t.stop_planned_platform = o.stop_planned_platform
             AND t.stop_id IS DISTINCT FROM o.stop_id
             AND t.a < o.d AND o.a < t.d) AS x FROM o)
SELECT stop_station_code, stop_planned_platform, count(*) AS stops,
  count(*) FILTER (WHERE x) AS conflicting_stops,
  {sq.pct("count(*) FILTER (WHERE x)", "count(*)")} AS conflict_pct
FROM f GROUP BY stop_station_code, stop_planned_platform
"""
