"""SQL text of the column rules, for the reference queries that check the jobs.

Each helper returns an expression in portable SQL (as run by DuckDB) that
states the same rule as the Column function of the same name.
"""

from __future__ import annotations

from railpulse.functions.parsing import DECIMAL_REGEX, RFC3339_REGEX


def flag(col: str) -> str:
    return f"coalesce(lower({col}) = 'true', false)"


def delay(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_matches({t}, '{DECIMAL_REGEX}') THEN TRY_CAST("
            f"regexp_extract({t}, '^([+-]?)', 1) || CASE WHEN regexp_extract({t}, '^[+-]?(\\d*)', 1) = ''"
            f" THEN '0' ELSE regexp_extract({t}, '^[+-]?(\\d*)', 1) END AS INTEGER) END")


def instant(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{RFC3339_REGEX}') THEN TRY_CAST({col} AS TIMESTAMPTZ) END"


def date_key(col: str) -> str:
    return f"CAST(strftime({col}, '%Y%m%d') AS INTEGER)"


def station_key(col: str) -> str:
    return f"CAST('0x' || substr(md5({col}), 1, 15) AS BIGINT)"


def local_hour(col: str) -> str:
    return f"CAST(hour({col} AT TIME ZONE 'Europe/Amsterdam') AS INTEGER)"


def pct(num: str, den: str) -> str:
    """100 * num / den half up to 2 places as DECIMAL(27,2); NULL if den = 0."""
    n, d = f"({num})", f"({den})"
    return (f"CASE WHEN {d} <> 0 THEN CAST(CAST(sign({n}) * ((abs({n}) * 20000 + {d}) // (2 * {d}))"
            f" AS DECIMAL(27,0)) * 0.01 AS DECIMAL(27,2)) END")


def ratio(num: str, den: str, places: int = 2) -> str:
    """num / den half up to ``places`` as DOUBLE; NULL if den = 0."""
    n, d, k = f"({num})", f"({den})", 10 ** places
    return (f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * ((abs({n}) * {2 * k} + {d}) // (2 * {d}))"
            f" AS DOUBLE) / {k} END")


def mean(col: str) -> str:
    return ratio(f"sum({col})", f"count({col})")


def quantile(col: str, p: str) -> str:
    """Value at rank ceil(p * n) of the sorted non-NULL values."""
    return (f"CASE WHEN count({col}) > 0 THEN list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
            f"[CAST(ceil({p} * count({col})) AS BIGINT)] END")


def count_if(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"
