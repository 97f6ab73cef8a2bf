"""Reports over raw delivered text lines (file path, line number, text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.csvline import field_count
from railpulse.schemas import SERVICES_FEED_HEADERS

c = F.col


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each file: its header text and field count."""
    return lines.where(c("line_number") == 1).select(
        "file_path", c("line").alias("header"), field_count(c("line")).alias("expected_fields"))


def malformed_feed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header, or whose quoting
    is broken (``found_fields`` NULL).

    Field counts are computed by regular expressions inside the JVM; the
    per-file header table is broadcast when its size allows, so a large file
    never funnels its lines into one task.
    """
    headers = file_headers(lines).select("file_path", "expected_fields")
    data = lines.where(c("line_number") > 1).select(
        "file_path", "line_number", field_count(c("line")).alias("found_fields"), "line")
    return data.join(headers, "file_path").where(
        c("found_fields").isNull() | (c("found_fields") != c("expected_fields"))
    ).select("file_path", "line_number", "expected_fields", "found_fields", "line")


def header_drift_report(lines: DataFrame, documented: list[str] | None = None) -> DataFrame:
    """Distinct header layouts with their file and line counts and their drift from
    the documented columns."""
    doc = F.array(*[F.lit(h) for h in (documented or SERVICES_FEED_HEADERS)])
    per_file = lines.groupBy("file_path").agg(
        F.max(F.when(c("line_number") == 1, c("line"))).alias("header"),
        F.count(F.when(c("line_number") > 1, 1)).alias("data_lines"))
    layouts = per_file.where(c("header").isNotNull()).groupBy("header").agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_lines").alias("data_lines"))
    cols = F.split(c("header"), ",")
    present = F.filter(cols, lambda x: F.array_contains(doc, x))
    expected_order = F.filter(doc, lambda x: F.array_contains(cols, x))
    return layouts.select(
        cols.alias("header_columns"), "files", c("data_lines").cast("long").alias("data_lines"),
        F.filter(doc, lambda x: ~F.array_contains(cols, x)).alias("missing_columns"),
        F.filter(cols, lambda x: ~F.array_contains(doc, x)).alias("extra_columns"),
        (present != expected_order).alias("reordered"))


def _sql_field_count(col: str) -> str:
    """SQL text of ``field_count`` (DuckDB regular expressions have no lookahead,
    so an unquoted field is written as 'empty, or starting with a non-quote')."""
    field = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
    return (f"CASE WHEN regexp_full_match({col}, '{field}(?:,{field})*') THEN "
            f"CAST(len(regexp_extract_all(',' || {col}, ',{field}')) AS INTEGER) END")


MALFORMED_FEED_LINES_SQL = f"""
WITH h AS (SELECT file_path, {_sql_field_count('line')} AS expected_fields
           FROM feed_lines WHERE line_number = 1),
d AS (SELECT file_path, line_number, {_sql_field_count('line')} AS found_fields, line
      FROM feed_lines WHERE line_number > 1)
SELECT d.file_path, d.line_number, h.expected_fields, d.found_fields, d.line
FROM d JOIN h USING (file_path)
WHERE d.found_fields IS NULL OR d.found_fields <> h.expected_fields
"""

_DOC = "[" + ", ".join(f"'{h}'" for h in SERVICES_FEED_HEADERS) + "]"

HEADER_DRIFT_REPORT_SQL = f"""
WITH f AS (SELECT file_path, max(CASE WHEN line_number = 1 THEN line END) AS header,
             count(*) FILTER (WHERE line_number > 1) AS data_lines
           FROM feed_lines GROUP BY file_path),
l AS (SELECT header, count(*) AS files, sum(data_lines) AS data_lines FROM f
      WHERE header IS NOT NULL GROUP BY header),
s AS (SELECT string_split(header, ',') AS cols, files, data_lines FROM l)
SELECT cols AS header_columns, files, CAST(data_lines AS BIGINT) AS data_lines,
  list_filter({_DOC}, lambda x: NOT list_contains(cols, x)) AS missing_columns,
  list_filter(cols, lambda x: NOT list_contains({_DOC}, x)) AS extra_columns,
  list_filter(cols, lambda x: list_contains({_DOC}, x))
    <> list_filter({_DOC}, lambda x: list_contains(cols, x)) AS reordered
FROM s
"""
