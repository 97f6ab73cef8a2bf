"""Streaming jobs over stop rows arriving as Parquet loads.

Every job keeps its progress in a checkpoint folder, so stopping and
starting it again resumes after the last committed micro-batch; each sink
is written so that replaying a batch after a failure leaves the same table.
Jobs run with ``availableNow`` (process what has arrived, then stop), which
suits scheduled runs; a continuous deployment passes another trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from railpulse.functions import calendar as cal
from railpulse.functions.measures import count_if, pct
from railpulse.operators.silver import silver_stops
from railpulse.plans.core import SILVER_STOP_PARTITIONS
from railpulse.plans.ingest import FILE_AGE
from railpulse.plans.storage import path_exists
from railpulse.schemas import RAW_STOPS_SCHEMA, SILVER_STOP_COLUMNS

c = F.col
LATENESS_DAYS = 3
SEVERE_DELAY_MIN = 30


def read_loads(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw stop rows as a stream of Parquet files arriving under ``landing``."""
    reader = spark.readStream.schema(RAW_STOPS_SCHEMA).option("maxFileAge", FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_stream(writer, checkpoint: str, trigger: dict | None = None) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()


def stream_stop_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       trigger: dict | None = None) -> DataFrame:
    """Clean arriving stop rows into the partitioned silver table.

    The Parquet file sink records committed batches in its own log, so a
    batch replayed after a restart is never added twice, and readers of the
    table see only committed files.
    """
    cleaned = silver_stops(read_loads(spark, landing))
    run_stream(cleaned.writeStream.format("parquet").option("path", target)
         .partitionBy(*SILVER_STOP_PARTITIONS).outputMode("append"), checkpoint, trigger)
    return spark.read.parquet(target).select(*SILVER_STOP_COLUMNS)


def batch_partition(df: DataFrame, batch_id: int, target: str) -> None:
    """Write a micro-batch's rows as its own partition; a replayed batch replaces it."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target)


def with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema, StructField("batch_id", LongType())])


def add_up_batches(rows: DataFrame, keys: Sequence[str], counts: dict[str, Column], target: str,
                   checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Keep ``counts`` of a stream per ``keys``, as sums over its micro-batches.

    Each batch adds its own counts as a partition of ``target``.  Counts are
    sums, so no state has to be kept for any day, old partitions are never
    rewritten, and a crash during a write can lose nothing.
    """
    def summarise(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(*[value.alias(name) for name, value in counts.items()])

    run_stream(rows.writeStream.foreachBatch(lambda batch, n: batch_partition(summarise(batch), n, target)),
         checkpoint, trigger)
    stored = rows.sparkSession.read.schema(with_batch_id(summarise(rows).schema)).parquet(target)
    return stored.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts])


def timely(service_date: Column, ingest: Column, days: int = LATENESS_DAYS) -> Column:
    """Loaded before 00:00 UTC of the service date plus ``days`` days."""
    return ingest < cal.utc_midnight(F.date_add(service_date, days))


def stream_daily_station_counts(spark: SparkSession, landing: str, target: str, checkpoint: str,
                                trigger: dict | None = None) -> DataFrame:
    """Running station-day punctuality counts that accept rows up to three days late.

    A row loaded after its day's limit is counted in ``late_rows`` only, so
    a day's punctuality counts are final once its limit has passed.
    """
    rows = silver_stops(read_loads(spark, landing)).withColumn(
        "_timely", timely(c("service_date"), c("bronze_ingest_timestamp")))
    t = c("_timely")
    totals = add_up_batches(rows, ["service_date", "stop_station_code"], {
        "total_stops": count_if(t),
        "arrival_count": count_if(t & c("stop_arrival_time").isNotNull()),
        "on_time_arrivals": count_if(t & c("is_on_time_arrival")),
        "cancelled_arrivals": count_if(t & c("stop_arrival_cancelled")),
        "late_rows": count_if(~t),
    }, target, checkpoint, trigger)
    return totals.select(
        "service_date", "stop_station_code", "total_stops", "arrival_count", "on_time_arrivals",
        "cancelled_arrivals",
        pct(c("on_time_arrivals"), c("arrival_count") - c("cancelled_arrivals")).alias("arrival_on_time_pct"),
        "late_rows")


def stream_company_daily_on_time(spark: SparkSession, landing: str, target: str, checkpoint: str,
                                 trigger: dict | None = None) -> DataFrame:
    """Running daily on-time arrival share per operator, updated as loads arrive."""
    totals = add_up_batches(silver_stops(read_loads(spark, landing)), ["service_date", "service_company"], {
        "stops": F.count(F.lit(1)),
        "on_time_arrivals": count_if(c("is_on_time_arrival")),
        "cancelled_arrivals": count_if(c("stop_arrival_cancelled")),
        "_arrivals": F.count("stop_arrival_time"),
    }, target, checkpoint, trigger)
    return totals.select(
        "service_date", "service_company", "stops", "on_time_arrivals", "cancelled_arrivals",
        pct(c("on_time_arrivals"), c("_arrivals") - c("cancelled_arrivals")).alias("arrival_on_time_pct"))


ALERT_COLUMNS = ["stop_id", "service_id", "service_date", "stop_station_code", "service_company",
                 "stop_arrival_delay", "ingest_datetime"]


def stream_severe_delay_alerts(spark: SparkSession, landing: str, target: str, checkpoint: str,
                               trigger: dict | None = None, threshold: int = SEVERE_DELAY_MIN) -> DataFrame:
    """One alert per stop, the first time a delivered version arrives more than
    ``threshold`` minutes late and not cancelled.

    Alerts already raised are the job's memory: each batch keeps, per stop,
    its earliest qualifying version and drops stops alerted by earlier
    batches.  A batch writes its own ``batch_id`` partition by overwrite, so
    a replay after a restart replaces rather than repeats its alerts.
    """
    qualifying = silver_stops(read_loads(spark, landing)).where(
        ~c("stop_arrival_cancelled") & (c("stop_arrival_delay") > threshold)) \
        .select(*[c(x) for x in ALERT_COLUMNS[:-1]], c("bronze_ingest_timestamp").alias("ingest_datetime"))

    # a load without severe delays leaves a table without files, which has no schema of its own
    alerts = with_batch_id(qualifying.schema)

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        spark_b = batch.sparkSession
        first = batch.groupBy("stop_id").agg(
            F.min_by(F.struct(*ALERT_COLUMNS), c("ingest_datetime")).alias("a")).select("a.*")
        if path_exists(spark_b, target):
            earlier = spark_b.read.schema(alerts).parquet(target).where(c("batch_id") < batch_id).select("stop_id")
            first = first.join(earlier, "stop_id", "left_anti")
        batch_partition(first, batch_id, target)

    run_stream(qualifying.writeStream.foreachBatch(raise_alerts), checkpoint, trigger)
    return spark.read.schema(alerts).parquet(target).select(*ALERT_COLUMNS)
