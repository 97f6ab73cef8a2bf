"""What disturbed travel and how its record changed: disruption episodes, broken
connections, restated punctuality, and punctuality by a station's category at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions import bands, calendar as cal, stations as st
from railpulse.functions import sqltext as sq
from railpulse.functions.measures import count_if, n_rows, pct
from railpulse.functions.parsing import parse_delay, parse_flag
from railpulse.operators.dimensions import DIM_STATION_SQL
from railpulse.operators.services import CURRENT_STOPS_SQL
from railpulse.operators.silver import REQUIRED_STOP_COLUMNS, SILVER_STOPS_SQL
from railpulse.operators.snapshots import STATION_HISTORY_SQL

c = F.col
SEVERE_DELAY_MIN = 30
EPISODE_GAP_MIN = 60
PUBLICATION_DAYS = 3
NO_STATION = "No station"


def disruption_episodes(current: DataFrame, gap_min: int = EPISODE_GAP_MIN,
                        severe_min: int = SEVERE_DELAY_MIN) -> DataFrame:
    """Cancelled and severely delayed stops of a station, grouped into disruptions.

    Disrupted stops belong together as long as each is at most ``gap_min``
    minutes after the one before.  Only the distinct times of a station pass
    through the window, so its size is bounded by the period and not by the
    station's traffic; the stops then join their episode on station and time.
    """
    worst = F.greatest(F.when(~c("stop_arrival_cancelled"), c("stop_arrival_delay")),
                       F.when(~c("stop_departure_cancelled"), c("stop_departure_delay")))
    cancelled = c("stop_arrival_cancelled") | c("stop_departure_cancelled")
    disrupted = current.select(
        "stop_station_code", F.coalesce("stop_arrival_time", "stop_departure_time").alias("_time"),
        "service_id", cancelled.alias("_cancelled"), worst.alias("_worst")).where(
        (c("_cancelled") | (c("_worst") > severe_min)) & c("_time").isNotNull() & c("stop_station_code").isNotNull())

    w = Window.partitionBy("stop_station_code").orderBy("_time")
    previous = F.lag("_time").over(w)
    opens = previous.isNull() | (c("_time") > previous + F.make_dt_interval(mins=F.lit(gap_min)))
    starts = disrupted.select("stop_station_code", "_time").distinct() \
        .withColumn("_opened", F.when(opens, c("_time"))) \
        .withColumn("started_at", F.max("_opened").over(w)).drop("_opened")
    return disrupted.join(starts, ["stop_station_code", "_time"]).groupBy("stop_station_code", "started_at").agg(
        F.max("_time").alias("ended_at"), F.count_distinct("service_id").alias("services"),
        count_if(c("_cancelled")).alias("cancelled_stops"), F.max("_worst").alias("max_delay"))


def connection_reliability(transfers: DataFrame, current: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Per hub station, the planned transfers that still work given the feeding train's delay.

    A transfer is kept when the feeder arrives, with its delay and the time a
    traveller needs, no later than the connecting train leaves; it is missed
    when that fails or the feeder's arrival is cancelled, and unknown when the
    feeder or one of the values is missing.
    """
    hubs = dim_station.where("is_major_hub").select("station_code").distinct()
    feeders = current.select(c("stop_id").alias("feeder_stop_id"), "stop_arrival_time", "stop_arrival_delay",
                             "stop_arrival_cancelled")
    ready = c("stop_arrival_time") + F.make_dt_interval(mins=c("stop_arrival_delay") + c("min_transfer_min"))
    outcome = (F.when(c("stop_arrival_cancelled").isNull(), "unknown")
               .when(c("stop_arrival_cancelled"), "missed")
               .when(ready.isNull(), "unknown")
               .when(ready <= c("connecting_departure_time"), "kept").otherwise("missed"))
    judged = transfers.join(hubs, "station_code", "left_semi").join(feeders, "feeder_stop_id", "left") \
        .select("station_code", outcome.alias("_outcome"))
    return judged.groupBy("station_code").agg(
        n_rows().alias("transfers"),
        *[count_if(c("_outcome") == x).alias(x) for x in ("kept", "missed", "unknown")]
    ).withColumn("reliability_pct", pct(c("kept"), c("kept") + c("missed")))


def on_time_restatement(raw: DataFrame, days: int = PUBLICATION_DAYS) -> DataFrame:
    """How each station's daily on-time figure moved after its first publication.

    The first view knows only the rows loaded before the service date plus
    ``days`` days, the final view knows all.  Both take each stop's latest
    version from one aggregation by stop, which carries five small values.
    """
    complete = F.lit(True)
    for column in REQUIRED_STOP_COLUMNS:
        complete = complete & c(column).isNotNull()
    cancelled = parse_flag(c("stop_arrival_cancelled"))
    versions = raw.select(
        "stop_rdt_id", "ingest_datetime",
        F.struct("service_date", "stop_station_code", complete.alias("complete"), cancelled.alias("cancelled"),
                 bands.on_time(parse_delay(c("stop_arrival_delay")), cancelled).alias("on_time")).alias("_stop"),
        (c("ingest_datetime") < cal.utc_midnight(F.date_add("service_date", days))).alias("_published"))
    latest = versions.groupBy("stop_rdt_id").agg(
        F.max_by("_stop", F.when(c("_published"), c("ingest_datetime"))).alias("first"),
        F.max_by("_stop", "ingest_datetime").alias("final"))
    views = latest.select(F.explode(F.array(
        F.struct(F.lit(True).alias("is_first"), c("first").alias("s")),
        F.struct(F.lit(False).alias("is_first"), c("final").alias("s")))).alias("v")) \
        .select("v.is_first", "v.s.*").where("complete")

    def measures(view: Column, name: str) -> list[Column]:
        return [count_if(view).alias(f"{name}_stops"),
                pct(count_if(view & c("on_time")), count_if(view & ~c("cancelled"))).alias(f"{name}_on_time_pct")]

    first, final = measures(c("is_first"), "first"), measures(~c("is_first"), "final")
    return views.groupBy("service_date", "stop_station_code").agg(first[0], final[0], first[1], final[1]) \
        .withColumn("pct_change", (c("final_on_time_pct") - c("first_on_time_pct")).cast("decimal(27,2)"))


def historic_category_punctuality(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly punctuality by the category a station had on the day of travel.

    Stops are first counted per station code and day, so a busy station meets
    its few versions once a day.  Of several versions valid on a day, the one
    with the smallest station id counts.
    """
    days = silver.groupBy("stop_station_code", "service_date").agg(
        n_rows().alias("_stops"), count_if(c("is_on_time_arrival")).alias("_on_time"),
        count_if(c("stop_arrival_cancelled")).alias("_cancelled"))
    versions = history.select("code", "rdt_id", "valid_from", "valid_to",
                              st.station_category(c("type")).alias("_category"))
    valid = ((c("stop_station_code") == c("code")) & (c("valid_from") <= c("service_date"))
             & (c("valid_to").isNull() | (c("valid_to") > c("service_date"))))
    categorised = days.join(versions, valid, "left") \
        .groupBy("stop_station_code", "service_date", "_stops", "_on_time", "_cancelled") \
        .agg(F.coalesce(F.min_by("_category", "rdt_id"), F.lit(NO_STATION)).alias("station_category"))
    return categorised.groupBy(cal.year_month(c("service_date")).alias("year_month"), "station_category").agg(
        F.sum("_stops").alias("stops"), F.count_distinct("stop_station_code").alias("stations"),
        pct(F.sum("_on_time"), F.sum("_stops") - F.sum("_cancelled")).alias("arrival_on_time_pct"))


def station_code_repair(silver: DataFrame, dim_station: DataFrame) -> DataFrame:
    """The station meant by stops whose code matches no station.

    Codes are compared without case and surrounding spaces; only if no code is
    alike are names.  A proposal is made when exactly one station qualifies.
    """
    def folded(text: str) -> Column:
        return F.lower(F.trim(text))

    def candidates(by: str, source: str) -> DataFrame:
        return dim_station.groupBy(folded(source).alias(f"_{by}")).agg(
            F.count_distinct("station_code").alias(f"_{by}_count"), F.min("station_code").alias(f"_{by}_first"))

    unmatched = silver.groupBy("stop_station_code", "stop_station_name").agg(n_rows().alias("stops")) \
        .join(dim_station, c("stop_station_code") == c("station_code"), "left_anti") \
        .withColumns({"_code": folded("stop_station_code"), "_name": folded("stop_station_name")})
    found = unmatched.join(candidates("code", "station_code"), "_code", "left") \
        .join(candidates("name", "station_name"), "_name", "left")
    count = F.coalesce("_code_count", "_name_count", F.lit(0))
    return found.select(
        "stop_station_code", "stop_station_name", "stops",
        F.when(c("_code_count").isNotNull(), "code").when(c("_name_count").isNotNull(), "name").alias("matched_by"),
        count.cast("long").alias("candidates"),
        F.when(count == 1, F.coalesce("_code_first", "_name_first")).alias("proposed_code"))


# ---------------------------------------------------------------- reference SQL

DISRUPTION_EPISODES_SQL = f"""
WITH d AS (SELECT stop_station_code, coalesce(stop_arrival_time, stop_departure_time) AS t, service_id,
             stop_arrival_cancelled OR stop_departure_cancelled AS x,
             greatest(CASE WHEN NOT stop_arrival_cancelled THEN stop_arrival_delay END,
                      CASE WHEN NOT stop_departure_cancelled THEN stop_departure_delay END) AS worst
           FROM ({CURRENT_STOPS_SQL}) c),
s AS (SELECT *, CASE WHEN t <= lag(t) OVER w + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS opens
      FROM d WHERE (x OR worst > 30) AND t IS NOT NULL AND stop_station_code IS NOT NULL
      WINDOW w AS (PARTITION BY stop_station_code ORDER BY t)),
e AS (SELECT *, sum(opens) OVER (PARTITION BY stop_station_code ORDER BY t
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM s)
SELECT stop_station_code, min(t) AS started_at, max(t) AS ended_at, count(DISTINCT service_id) AS services,
  count(*) FILTER (WHERE x) AS cancelled_stops, max(worst) AS max_delay
FROM e GROUP BY stop_station_code, episode
"""

CONNECTION_RELIABILITY_SQL = f"""
WITH o AS (SELECT t.station_code,
    CASE WHEN c.stop_id IS NULL THEN 'unknown' WHEN c.stop_arrival_cancelled THEN 'missed'
      WHEN c.stop_arrival_time IS NULL OR c.stop_arrival_delay IS NULL OR t.min_transfer_min IS NULL THEN 'unknown'
      WHEN c.stop_arrival_time + to_minutes(c.stop_arrival_delay + t.min_transfer_min)
           <= t.connecting_departure_time THEN 'kept'
      ELSE 'missed' END AS outcome
  FROM planned_transfers t LEFT JOIN ({CURRENT_STOPS_SQL}) c ON c.stop_id = t.feeder_stop_id
  WHERE t.station_code IN (SELECT station_code FROM ({DIM_STATION_SQL}) d WHERE is_major_hub))
SELECT station_code, count(*) AS transfers, {sq.count_if("outcome = 'kept'")} AS kept,
  {sq.count_if("outcome = 'missed'")} AS missed, {sq.count_if("outcome = 'unknown'")} AS unknown,
  {sq.pct(sq.count_if("outcome = 'kept'"), sq.count_if("outcome <> 'unknown'"))} AS reliability_pct
FROM o GROUP BY station_code
"""


def _view_sql(condition: str) -> str:
    """On-time figures per day and station from the versions meeting ``condition``."""
    latest = (f"(SELECT * FROM train_stops WHERE {condition} "
              "QUALIFY row_number() OVER (PARTITION BY stop_rdt_id ORDER BY ingest_datetime DESC) = 1)")
    cleaned = SILVER_STOPS_SQL.replace("FROM train_stops", f"FROM {latest} v")
    share = sq.pct(sq.count_if("is_on_time_arrival"), sq.count_if("NOT stop_arrival_cancelled"))
    return (f"SELECT service_date, stop_station_code, count(*) AS n, {share} AS p "
            f"FROM ({cleaned}) s GROUP BY 1, 2")


ON_TIME_RESTATEMENT_SQL = f"""
SELECT coalesce(a.service_date, b.service_date) AS service_date,
  coalesce(a.stop_station_code, b.stop_station_code) AS stop_station_code,
  coalesce(a.n, 0) AS first_stops, coalesce(b.n, 0) AS final_stops, a.p AS first_on_time_pct,
  b.p AS final_on_time_pct, b.p - a.p AS pct_change
FROM ({_view_sql("ingest_datetime < timezone('UTC', CAST(service_date + 3 AS TIMESTAMP))")}) a
FULL JOIN ({_view_sql("true")}) b ON a.service_date = b.service_date
  AND a.stop_station_code IS NOT DISTINCT FROM b.stop_station_code
"""

HISTORIC_CATEGORY_PUNCTUALITY_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS n, * FROM ({SILVER_STOPS_SQL}) q),
m AS (SELECT s.*, h.rdt_id,
        CASE WHEN h.rdt_id IS NULL THEN 'No station' ELSE CASE h.type WHEN 'megastation' THEN 'Major Hub'
    WHEN 'knooppuntIntercitystation' THEN 'Intercity Junction' WHEN 'intercitystation' THEN 'Intercity'
    WHEN 'knooppuntSneltreinstation' THEN 'Fast Train Junction' WHEN 'sneltreinstation' THEN 'Fast Train'
    WHEN 'knooppuntStoptreinstation' THEN 'Local Junction' WHEN 'stoptreinstation' THEN 'Local'
    WHEN 'facultatiefStation' THEN 'Optional' ELSE 'Unknown' END END AS station_category
      FROM s LEFT JOIN ({STATION_HISTORY_SQL}) h ON h.code = s.stop_station_code
        AND h.valid_from <= s.service_date AND (h.valid_to > s.service_date OR h.valid_to IS NULL)
      QUALIFY row_number() OVER (PARTITION BY s.n ORDER BY h.rdt_id) = 1)
SELECT strftime(service_date, '%Y-%m') AS year_month, station_category, count(*) AS stops,
  count(DISTINCT stop_station_code) AS stations,
  {sq.pct(sq.count_if("is_on_time_arrival"), sq.count_if("NOT stop_arrival_cancelled"))} AS arrival_on_time_pct
FROM m GROUP BY 1, 2
"""

STATION_CODE_REPAIR_SQL = f"""
WITH d AS (SELECT * FROM ({DIM_STATION_SQL}) x),
u AS (SELECT stop_station_code AS code, stop_station_name AS name, count(*) AS stops FROM ({SILVER_STOPS_SQL}) s
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.station_code = s.stop_station_code) GROUP BY 1, 2),
m AS (SELECT *, (SELECT list(DISTINCT station_code) FROM d WHERE lower(trim(station_code)) = lower(trim(code))) AS a,
        (SELECT list(DISTINCT station_code) FROM d WHERE lower(trim(station_name)) = lower(trim(name))) AS b FROM u)
SELECT code AS stop_station_code, name AS stop_station_name, stops,
  CASE WHEN len(a) > 0 THEN 'code' WHEN len(b) > 0 THEN 'name' END AS matched_by,
  coalesce(len(coalesce(a, b)), 0) AS candidates,
  CASE WHEN len(coalesce(a, b)) = 1 THEN coalesce(a, b)[1] END AS proposed_code
FROM m
"""
