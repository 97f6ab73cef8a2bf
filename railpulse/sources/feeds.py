"""Reading delivered CSV files: stops with drifting headers, and stations.

Files may be plain or gzip-compressed (Spark picks the codec from the file
extension; a gzip file is read by one task).  Header layouts differ between
service files, so each line is split by its own file's header line.
Malformed lines are kept with their raw text in ``_corrupt_record``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railpulse.functions.csvline import raw_fields, unquote
from railpulse.functions.parsing import sanitize_name
from railpulse.operators.silver import run_stamp
from railpulse.schemas import RAW_STOP_COLUMNS, RAW_STOP_TYPES, STATIONS_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"
CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by ``sanitize_name``; two names becoming one is an error."""
    names = [sanitize_name(c) if c != CORRUPT_COLUMN else c for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after sanitizing: {df.columns}")
    return df.toDF(*names)


def add_lineage(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the source file's full path and the load time."""
    return df.select("*", F.col("_metadata.file_path").alias("file_name"),
                     run_stamp(at).alias("ingest_datetime"))


def read_services_csv(spark: SparkSession, path: str | Sequence[str],
                      schema: StructType | None = None) -> DataFrame:
    """Stop CSV files of one header layout, read permissively; types inferred unless ``schema``."""
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def capture_corrupt_records(line: Column, fields: Column, expected: Column) -> Column:
    """The line's text if its quoting is broken or its field count is not ``expected``."""
    return F.when(fields.isNull() | (F.size(fields) != expected), line)


def file_headers(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Line 1 of every file as ``file_name, header``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return (lines.where(F.col("_metadata.file_block_start") == 0)
            .select(F.col("_metadata.file_path").alias("file_name"), "value", F.monotonically_increasing_id().alias("n"))
            .groupBy("file_name").agg(F.min_by("value", "n").alias("header")))


def unified_columns(layouts: Sequence[Sequence[str]], documented: Sequence[str]) -> list[str]:
    """Documented columns first, then extra columns in the order first seen."""
    return list(dict.fromkeys([*documented, *(n for names in layouts for n in names)]))


def read_evolving_csv(spark: SparkSession, path: str | Sequence[str],
                      documented: Sequence[str] = RAW_STOP_COLUMNS,
                      types: dict | None = None, at: datetime | None = None) -> DataFrame:
    """Combine service files whose headers add, lack or reorder columns, by name.

    Each file's own line 1 says which field is which column, whatever its first
    column is; columns that a file lacks are NULL, as are empty fields, quoted
    or not.  Only the distinct header layouts reach the driver.  ``try_cast``
    keeps a bad value from failing the load.  A malformed line, such as a blank
    one, keeps its text in ``_corrupt_record`` and has NULL in every feed column.
    Only line 1 of a file is no data: a header that comes again is a line like
    any other.
    """
    types = RAW_STOP_TYPES if types is None else types
    headers = file_headers(spark, path)
    layouts = sorted(r.header for r in headers.select("header").distinct().collect())
    if not layouts:
        raise FileNotFoundError(f"no service files under {path}")
    names = {header: [sanitize_name(h) for h in header.split(",")] for header in layouts}
    for header, columns in names.items():
        if len(set(columns)) != len(columns):
            raise ValueError(f"column names collide after sanitizing: {header}")
    columns = unified_columns(list(names.values()), documented)

    # by layout, the place of every unified column among the file's fields
    places = spark.createDataFrame(
        [(h, len(own), [own.index(n) if n in own else None for n in columns]) for h, own in names.items()],
        "header string, expected int, places array<int>")
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"))
    known = lines.join(headers.join(F.broadcast(places), "header"), "file_name")
    # lines have no numbers, but all that read like line 1 are the same: one of them is left out
    is_header = F.col("line") == F.col("header")
    repeats = known.where(is_header).groupBy(*known.columns).count().select(
        *known.columns, F.explode(F.expr("slice(sequence(1, count), 2, int(count))"))).drop("col")
    parsed = (known.where(~is_header).union(repeats)
              .withColumn("fields", raw_fields(F.col("line")))
              .withColumn(CORRUPT_COLUMN, capture_corrupt_records(F.col("line"), F.col("fields"), F.col("expected"))))

    def value(n: int, name: str) -> Column:
        text = unquote(F.get("fields", F.get("places", F.lit(n))))
        typed = text.try_cast(types[name]) if name in types else text
        return F.when(F.col(CORRUPT_COLUMN).isNull(), typed).alias(name)

    return parsed.select(*[value(n, name) for n, name in enumerate(columns)], CORRUPT_COLUMN, "file_name",
                         run_stamp(at).alias("ingest_datetime"))


def read_stations_csv(spark: SparkSession, path: str | Sequence[str],
                      at: datetime | None = None) -> DataFrame:
    """The stations delivery with its declared types and lineage columns."""
    df = spark.read.options(**{k: v for k, v in CSV_OPTIONS.items()
                               if k != "columnNameOfCorruptRecord"}).schema(STATIONS_SCHEMA).csv(path)
    return add_lineage(df, at)
