"""Data-quality reports on the raw stop rows as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions import calendar as cal
from railpulse.functions.measures import count_if, n_rows
from railpulse.functions.parsing import DECIMAL_REGEX, RFC3339_REGEX, is_decimal_text, is_rfc3339_text
from railpulse.schemas import DELAY_COLUMNS, FLAG_COLUMNS, LINEAGE_COLUMNS, RAW_STOP_COLUMNS, TIME_COLUMNS

c = F.col
LATE_DELIVERY_DAYS = 2


def _format_check(name: str, value):
    """Column expression: is this non-NULL value invalid for the column's format?"""
    if name in FLAG_COLUMNS:
        return ~F.lower(value).isin("true", "false")
    if name in DELAY_COLUMNS:
        return ~is_decimal_text(value)
    if name in TIME_COLUMNS:
        return ~is_rfc3339_text(value)
    return None


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Nulls, distinct values and format failures of every raw column.

    All columns are unpivoted into (column, value) pairs and counted once per
    distinct pair; the per-column figures then come from those counts, so
    the exact distinct counts of all columns cost a single shuffle.
    """
    columns = raw.columns
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("column_name"),
                 c(name).cast("string").alias("value"))
        for i, name in enumerate(columns)])).alias("p")).select("p.*")
    counted = pairs.groupBy("pos", "column_name", "value").agg(n_rows().alias("n"))
    invalid = None
    for name in columns:
        check = _format_check(name, c("value"))
        if check is not None:
            cond = (c("column_name") == name) & c("value").isNotNull() & check
            invalid = F.when(cond, c("n")) if invalid is None else invalid.when(cond, c("n"))
    checked = F.when(c("column_name").isin([n for n in columns if _format_check(n, c("value")) is not None]),
                     F.coalesce(F.sum(invalid.otherwise(0)), F.lit(0)).cast("long"))
    return counted.groupBy("pos", "column_name").agg(
        F.coalesce(F.sum(F.when(c("value").isNull(), c("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").alias("distinct_values"),
        checked.alias("invalid"),
    ).orderBy("pos").select("column_name", "nulls", "distinct_values", "invalid")


def station_name_variants(raw: DataFrame) -> DataFrame:
    """Station codes whose stops carry more than one spelling of the station name.

    Distinct (code, name) pairs are formed first, so collecting a code's
    names holds its spellings, never its rows.
    """
    rows = raw.where(c("stop_station_code").isNotNull() & c("stop_station_name").isNotNull())
    pairs = rows.groupBy("stop_station_code", "stop_station_name").agg(n_rows().alias("n"))
    return pairs.groupBy("stop_station_code").agg(
        F.sort_array(F.collect_list("stop_station_name")).alias("names"),
        F.sum("n").alias("rows"),
        (F.count_distinct(F.lower(F.trim("stop_station_name"))) == 1).alias("only_case_or_space"),
    ).where(F.size("names") >= 2)


def late_delivery_report(raw: DataFrame, late_days: int = LATE_DELIVERY_DAYS) -> DataFrame:
    """Per delivered file and load, how many rows came late relative to their service date."""
    lag = F.datediff(cal.utc_date(c("ingest_datetime")), c("service_date"))
    return raw.select("file_name", "ingest_datetime", "service_date", lag.alias("_lag")) \
        .groupBy("file_name", "ingest_datetime").agg(
            n_rows().alias("rows"), count_if(c("_lag") > late_days).alias("late_rows"),
            F.max("_lag").cast("int").alias("max_lag_days"),
            F.min("service_date").alias("oldest_service_date"))


def stop_redelivery_report(raw: DataFrame) -> DataFrame:
    """Stops delivered more than once: versions, first and last load, changed columns.

    Rows are first reduced to distinct versions per stop (one shuffle with
    map-side combining), then compared per stop with NULL-safe min/max tests
    instead of one distinct count per column.
    """
    feed = [col for col in raw.columns if col not in LINEAGE_COLUMNS]
    versions = raw.groupBy(*feed).agg(n_rows().alias("_n"), F.min("ingest_datetime").alias("_first"),
                                      F.max("ingest_datetime").alias("_last"))
    others = [col for col in feed if col != "stop_rdt_id"]
    changed = [
        F.when((F.max(col) != F.min(col))
               | ((F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))), F.lit(col))
        for col in others
    ]
    return versions.groupBy("stop_rdt_id").agg(
        F.sum("_n").alias("deliveries"), n_rows().alias("versions"),
        F.min("_first").alias("first_ingest"), F.max("_last").alias("last_ingest"),
        F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_columns"),
    ).where(c("deliveries") > 1)


# ---------------------------------------------------------------- reference SQL

def _profile_sql(name: str) -> str:
    v = f"CAST({name} AS VARCHAR)"
    if name in FLAG_COLUMNS:
        bad = f"lower({v}) NOT IN ('true', 'false')"
    elif name in DELAY_COLUMNS:
        bad = f"NOT regexp_matches(trim({v}), '{DECIMAL_REGEX}')"
    elif name in TIME_COLUMNS:
        bad = f"NOT regexp_matches({v}, '{RFC3339_REGEX}')"
    else:
        bad = None
    invalid = f"count(*) FILTER (WHERE {v} IS NOT NULL AND {bad})" if bad else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{name}' AS column_name, count(*) - count({v}) AS nulls,"
            f" count(DISTINCT {v}) AS distinct_values, {invalid} AS invalid FROM train_stops")


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(n) for n in RAW_STOP_COLUMNS + LINEAGE_COLUMNS)

STATION_NAME_VARIANTS_SQL = """
SELECT stop_station_code, list_sort(list(DISTINCT stop_station_name)) AS names, count(*) AS rows,
  count(DISTINCT lower(trim(stop_station_name))) = 1 AS only_case_or_space
FROM train_stops WHERE stop_station_code IS NOT NULL AND stop_station_name IS NOT NULL
GROUP BY stop_station_code HAVING count(DISTINCT stop_station_name) >= 2
"""

LATE_DELIVERY_REPORT_SQL = """
WITH r AS (SELECT file_name, ingest_datetime, service_date,
             CAST(CAST(ingest_datetime AT TIME ZONE 'UTC' AS DATE) - service_date AS INTEGER) AS lag
           FROM train_stops)
SELECT file_name, ingest_datetime, count(*) AS rows, count(*) FILTER (WHERE lag > 2) AS late_rows,
  max(lag) AS max_lag_days, min(service_date) AS oldest_service_date
FROM r GROUP BY 1, 2
"""

_FEED = [n for n in RAW_STOP_COLUMNS]
_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {n}) > 1 OR (count({n}) > 0 AND count({n}) < count(*)) THEN '{n}' END"
    for n in _FEED if n != "stop_rdt_id")

STOP_REDELIVERY_REPORT_SQL = f"""
SELECT stop_rdt_id, count(*) AS deliveries,
  count(DISTINCT ({", ".join(_FEED)})) AS versions,
  min(ingest_datetime) AS first_ingest, max(ingest_datetime) AS last_ingest,
  list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
FROM train_stops GROUP BY stop_rdt_id HAVING count(*) > 1
"""
