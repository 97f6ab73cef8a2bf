"""Alerts for trains that left a station and are not reported at their next call in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.operators.services import stop_order
from railpulse.plans.ingest import FILE_AGE
from railpulse.streaming.stops import batch_partition, run_stream

c = F.col
GRACE_MIN = 5
#: How far reports may arrive out of order.
DISORDER_MS = 10 * 60 * 1000
#: A departure or an arrival is forgotten this long after its time.
FORGET_MS = 3 * 24 * 3600 * 1000
REPORT_SCHEMA = "stop_id long, service_id long, event string, delay_min int, reported_at timestamp"
_ALERT = "stop_id long, service_id long, next_stop_id long, overdue_ms long, arrived_ms long"
# a departure awaits ``call`` until ``at_ms``; an arrival at ``call`` has no stop_id; the clock has neither
_WATCHED = "call long, stop_id long, service_id long, at_ms long, raised boolean, arrived_ms long, alert boolean, keep boolean"


def next_calls(current: DataFrame) -> DataFrame:
    """The timetable as ``stop_id, next_stop_id, next_arrival_time``: where a train from each stop is awaited next.

    Stops without an arrival time or with a cancelled arrival are passed over.
    """
    later = Window.partitionBy("service_id").orderBy(*stop_order()).rowsBetween(1, Window.unboundedFollowing)
    call = F.when(c("stop_arrival_time").isNotNull() & ~c("stop_arrival_cancelled"), F.struct("stop_id", "stop_arrival_time"))
    return current.select("stop_id", F.first(call, ignorenulls=True).over(later).alias("n")).where("n IS NOT NULL").select(
        "stop_id", c("n.stop_id").alias("next_stop_id"), c("n.stop_arrival_time").alias("next_arrival_time"))


def _watch(reports: DataFrame, timetable: DataFrame, watched: DataFrame, grace_min: int) -> DataFrame:
    """All that is watched after a batch of reports, with the alerts that it raises.

    Departures meet arrivals at the call they await.  A departure that is still
    without one is overdue once the time of all reports has passed its limit.
    """
    due = F.unix_millis("next_arrival_time") + (c("delay_min") + grace_min) * 60_000
    none, no = F.lit(None).cast("long"), F.lit(False)
    told = reports.agg((F.max(F.unix_millis("reported_at")) - DISORDER_MS).alias("now"))
    clock = watched.where("call IS NULL").select(c("at_ms").alias("now")).union(told).agg(F.max("now")).first()[0] or 0
    waiting = watched.where("keep AND stop_id IS NOT NULL").select("call", "stop_id", "service_id", "at_ms", "raised").union(
        reports.where("event = 'departure'").join(timetable, "stop_id").select(
            "next_stop_id", "stop_id", "service_id", due, no))
    came = watched.where("keep AND stop_id IS NULL AND call IS NOT NULL").select("call", c("at_ms").alias("arrived_ms")).union(
        reports.where("event = 'arrival'").select("stop_id", F.unix_millis("reported_at"))).groupBy("call").agg(
        F.min("arrived_ms").alias("arrived_ms"))
    overdue, recent = c("at_ms") <= clock, c("at_ms") > clock - FORGET_MS
    missing = c("arrived_ms").isNull()
    trains = waiting.join(came, "call", "left").select(
        "call", "stop_id", "service_id", "at_ms", (c("raised") | overdue).alias("raised"), "arrived_ms",
        F.when(missing, overdue & ~c("raised")).otherwise(c("arrived_ms") > c("at_ms")).alias("alert"),
        (missing & recent).alias("keep")).where("alert OR keep")
    arrivals = came.select("call", none, none, c("arrived_ms").alias("at_ms"), no, none, no, F.lit(True)).where(recent)
    time = reports.sparkSession.range(1).select(none, none, none, F.lit(clock).cast("long"), no, none, no, F.lit(True))
    return trains.union(arrivals).union(time)


def stream_overdue_trains(spark: SparkSession, landing: str, timetable: DataFrame, target: str, checkpoint: str,
                          trigger: dict | None = None, grace_min: int = GRACE_MIN) -> DataFrame:
    """One alert for each departure whose next call is reported over ``grace_min`` minutes late, or never.

    A train is due at its scheduled arrival plus the delay it left with.
    ``landing`` receives Parquet files of reports (``REPORT_SCHEMA``); an event is
    'arrival', 'departure', or 'clock' for a message that only tells the time.
    Alerts are raised once the time of all reports has passed, so a silent train
    is noticed too.  What is watched is stored beside the checkpoint after each
    batch: running trains, recent arrivals, the clock and which alerts were
    raised.  A batch reads what the one before it left and writes its own
    folder, so a replay changes nothing.  A late arrival adds its time to the alert.
    """
    reports = spark.readStream.schema(REPORT_SCHEMA).option("maxFileAge", FILE_AGE).parquet(landing)

    def folder(batch_id: int) -> str:
        return f"{checkpoint}/watched/batch-{batch_id}"

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.schema(_WATCHED).parquet(folder(batch_id - 1)) if batch_id else session.createDataFrame([], _WATCHED)
        _watch(batch, timetable, before, grace_min).write.mode("overwrite").parquet(folder(batch_id))
        batch_partition(session.read.schema(_WATCHED).parquet(folder(batch_id)).where("alert").select(
            "stop_id", "service_id", c("call").alias("next_stop_id"), c("at_ms").alias("overdue_ms"), "arrived_ms"), batch_id, target)

    run_stream(reports.writeStream.foreachBatch(raise_alerts), checkpoint, trigger)
    return read_alerts(spark, target)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts stored so far, with the arrival time of trains that came later."""
    return spark.read.schema(_ALERT).parquet(target).groupBy("stop_id", "service_id", "next_stop_id").agg(
        F.timestamp_millis(F.max("overdue_ms")).alias("overdue_at"), F.timestamp_millis(F.max("arrived_ms")).alias("arrived_at")).select(
        c("stop_id").alias("stop_rdt_id"), c("service_id").alias("service_rdt_id"), c("next_stop_id").alias("next_stop_rdt_id"),
        "overdue_at", "arrived_at")
