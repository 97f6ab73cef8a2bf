"""URL filters whose lists change over time.

A list is a log of dated entries that add a host, or a host with the beginning
of a path, to a category or take it off again.  Each entry holds until the next
one for the same pattern, so the log becomes validity intervals.  A capture is
looked up under its host, its parent domains and its path prefixes, and matches
the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and final dot; null without one."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def patterns_of(url: Column) -> Column:
    """Patterns that cover a URL: host, parent domains, and host with each beginning of the path."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)", 1)
    parts = F.array_remove(F.split(path, "/"), "")
    prefixes = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i), "/")))
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, prefixes)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals ``pattern, category, valid_from, valid_to`` in which a pattern is listed.

    ``entries`` has ``pattern, category, listed, changed_at``.  An entry holds
    from its time on, until just before the next.  Of entries with the same
    time, one that takes the pattern off wins.  Hosts are compared in lower
    case, paths as they are.  Entries with a null pattern, category, flag or
    time are ignored.
    """
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.lower(host), F.substring(F.col("pattern"), F.char_length(host) + 1, F.char_length("pattern")))
    log = entries.dropna(subset=["pattern", "category", "listed", "changed_at"]).groupBy(
        pattern.alias("pattern"), "category", "changed_at").agg(F.min("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("pattern", "category").orderBy("changed_at"))
    return log.withColumn("valid_to", following).filter("listed").select(
        "pattern", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def filter_urls(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
                fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``categories`` and ``blocked`` for the entries active when each row was fetched.

    Rows are told apart by ``key``, time and a hash of the URL, so that keys may
    be null or repeated.  Null or unreadable URLs and null times match nothing.
    Only these three and patterns are shuffled.  Columns of ``captures`` named
    like the new ones are replaced; others may have any name.
    """
    known = [F.col(key).alias("_key"), F.col(fetched_at).alias("_at"), F.xxhash64(url).alias("_url")]
    asked = captures.select(*known, F.explode(patterns_of(F.col(url))).alias("pattern"))
    active = (F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    hits = asked.join(validity_intervals(entries), "pattern").filter(active)
    found = hits.groupBy("_key", "_at", "_url").agg(F.sort_array(F.collect_set("category")).alias("categories")).alias("found")
    rows = captures.select(F.struct(*[F.col(f"`{name}`") for name in captures.columns if name not in ("categories", "blocked")])
                           .alias("capture"), *known).alias("rows")
    same = (F.col("rows._key").eqNullSafe(F.col("found._key")) & (F.col("rows._at") == F.col("found._at"))
            & (F.col("rows._url") == F.col("found._url")))
    return rows.join(found, same, "left").select(
        "capture.*", F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.col("categories").isNotNull().alias("blocked"))
