"""Bronze ingestion jobs over delivered CSV files, and reports over raw lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, NullType

from railpulse.operators import feedlines
from railpulse.plans.core import store
from railpulse.schemas import RAW_STOP_TYPES
from railpulse.session import scratch_path
from railpulse.sources import feeds, tables

#: Spark skips files much older than the newest one it has seen; no delivery is too old here.
FILE_AGE = "36500d"


def bronze_services_ingest(spark: SparkSession, csv_path: str, target: str | None = None,
                           at: datetime | None = None) -> DataFrame:
    """Load delivered service files (plain or gzip) into the bronze stops table.

    Headers are aligned by name, names sanitized, lineage added, malformed
    lines kept with their text.  The table is written whole, then read back.
    """
    df = feeds.read_evolving_csv(spark, csv_path, at=at)
    return store(df, target or scratch_path(spark, "bronze_services"), df.columns)


def bronze_stations_ingest(spark: SparkSession, csv_path: str, target: str | None = None,
                           at: datetime | None = None) -> DataFrame:
    """Load the stations delivery into the bronze stations table."""
    df = feeds.read_stations_csv(spark, csv_path, at)
    return store(df, target or scratch_path(spark, "bronze_stations"), df.columns)


def malformed_feed_lines(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Quarantine table of malformed data lines, stored as its own table."""
    df = feedlines.malformed_feed_lines(tables.feed_lines(spark, source_dir))
    return store(df, target or scratch_path(spark, "quarantined_lines"), df.columns)


def header_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return feedlines.header_drift_report(tables.feed_lines(spark, source_dir))


def feed_type_drift(spark: SparkSession, csv_path: str) -> DataFrame:
    """Columns of delivered service files whose values no longer read as the type they are stored in.

    One row for each header layout and such column, with the type that Spark
    infers from the layout's files: a train number inferred as text, say, will
    lose values when the files are loaded.  Columns without values and columns
    stored as text never drift.
    """
    headers = feeds.file_headers(spark, csv_path)
    layouts = headers.groupBy("header").agg(F.collect_list("file_name").alias("files")).orderBy("header")
    found = []
    for layout in layouts.toLocalIterator():
        stored = feeds.sanitize_columns(feeds.read_services_csv(spark, layout.files)).schema
        for field in stored:
            expected = RAW_STOP_TYPES.get(field.name)
            if expected and not can_hold(expected, field.dataType):
                found.append((layout.header, len(layout.files), field.name, expected.simpleString(), field.dataType.simpleString()))
    return spark.createDataFrame(found, "header string, files int, column_name string, stored_type string, inferred_type string")


def can_hold(stored: DataType, inferred: DataType) -> bool:
    """Whether every value of the ``inferred`` type survives a cast to the ``stored`` one."""
    return inferred in (stored, NullType()) or (stored, inferred) == (LongType(), IntegerType())


def incremental_file_ingest(spark: SparkSession, landing: str, bronze_dir: str,
                            checkpoint: str) -> DataFrame:
    """Load only files not loaded before from ``landing`` and append them to the bronze table.

    The file stream source records every file it has handed out in its
    checkpoint, so a file offered again is skipped and a stopped run resumes
    with the files it had not committed.  Each micro-batch is written to its
    own ``batch_id`` partition with partition overwrite, so replaying a batch
    after a failure rewrites the same rows instead of adding them twice.
    """
    files = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length long, content binary")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv*")
             .option("maxFileAge", FILE_AGE)
             .load(landing).select("path"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.select("path").distinct().collect()]
        if not paths:
            return
        rows = feeds.read_evolving_csv(batch.sparkSession, paths)
        out = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(bronze_dir)

    query = (files.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_bronze(spark, bronze_dir)


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The bronze stops table without its batch bookkeeping column.

    Later batches may have columns that earlier ones lack, so all are merged.
    """
    return spark.read.option("mergeSchema", "true").parquet(bronze_dir).drop("batch_id")
