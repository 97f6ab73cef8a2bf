"""Stations that belong together: cancelled in the same hours, or named almost alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.measures import n_rows

c = F.col
MIN_HOURS = 3
MIN_HOUR_SHARE = 0.001
MAX_TYPOS = 2


def joint_cancellations(current: DataFrame, min_hours: int = MIN_HOURS, min_share: float = MIN_HOUR_SHARE) -> DataFrame:
    """Pairs and triples of stations that keep having cancellations in the same hours.

    Sets are counted level by level: only stations that were hit often enough
    form pairs, and only triples of which every pair is frequent are counted.
    Pairs are added up where they meet.  For triples, each station's hours are
    held as bits, 64 to a number, so that the hours themselves are never copied
    to every set.  ``lift`` compares with stations that are hit independently.
    Callers need a checkpoint folder.
    """
    hour = F.floor(F.unix_timestamp(F.coalesce("stop_arrival_time", "stop_departure_time")) / 3600)
    hits = current.where("stop_arrival_cancelled OR stop_departure_cancelled").select(
        c("stop_station_code").alias("station"), hour.alias("hour")).dropna().distinct().checkpoint()
    # one row for each clock hour with a cancellation, numbered without gaps
    numbered = hits.select("hour").distinct().withColumn("at", F.row_number().over(Window.orderBy("hour")) - 1).checkpoint()
    total = numbered.count()
    enough = max(min_hours, min_share * total)
    often = hits.groupBy("station").agg(n_rows().alias("n")).where(c("n") >= enough)
    hit = hits.join(often, "station").join(numbered, "hour").select("station", "n", "at").checkpoint()
    one, two = (hit.select("at", c("station").alias(f"station_{x}"), c("n").alias(f"n_{x}")) for x in "ab")
    pairs = one.join(two, "at").where("station_a < station_b").groupBy("station_a", "station_b", "n_a", "n_b").agg(
        n_rows().alias("hours")).where(c("hours") >= enough).checkpoint()

    blank = often.select("station", F.explode(F.sequence(F.lit(0), F.lit(max(total - 1, 0) // 64))).alias("word"), F.lit(0).cast("long").alias("bit"))
    words = hit.select("station", F.expr("int(at div 64)").alias("word"), F.expr("shiftleft(1L, at % 64)").alias("bit")).union(blank) \
        .groupBy("station", "word").agg(F.bit_or("bit").alias("bits"))
    held = words.groupBy("station").agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")).checkpoint()

    sides = pairs.select("station_a", "station_b", "n_a", "n_b")
    third = sides.select("station_a", c("station_b").alias("station_c"), c("n_b").alias("n_c"))
    last = sides.select(c("station_a").alias("_b"), c("station_b").alias("_c"))
    triples = sides.join(third, "station_a").where("station_b < station_c").join(
        last, (c("station_b") == c("_b")) & (c("station_c") == c("_c")), "left_semi")
    for x in "abc":
        triples = triples.join(F.broadcast(held.select(c("station").alias(f"station_{x}"), c("bits").alias(f"bits_{x}"))), f"station_{x}")
    together = F.zip_with(F.zip_with("bits_a", "bits_b", lambda x, y: x.bitwiseAND(y)), "bits_c", lambda x, y: F.bit_count(x.bitwiseAND(y)))
    triples = triples.withColumn("hours", F.aggregate(together, F.lit(0).cast("long"), lambda n, more: n + more)).where(c("hours") >= enough)

    def lift(*stations: str) -> Column:
        expected = F.lit(1.0)
        for x in stations:
            expected = expected * c(f"n_{x}") / total
        return (c("hours") / total / expected).alias("lift")

    return pairs.select(
        "station_a", "station_b", F.lit(None).cast("string").alias("station_c"), "hours", lift("a", "b")).union(
        triples.select("station_a", "station_b", "station_c", "hours", lift("a", "b", "c")))


def _shortened(name: Column, letters: int) -> Column:
    """A name and all that is left of it after deleting up to ``letters`` characters."""
    found = F.array(name)
    for _ in range(letters):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))))))
    return found


def misspelled_station_names(raw: DataFrame, stations: DataFrame, max_typos: int = MAX_TYPOS) -> DataFrame:
    """Names in the stops feed that no station bears, with the known name each was probably meant to be.

    Two names that differ by few typing errors have a common rest once a few
    letters are deleted from both.  Names meet on these rests, so that they are
    never compared all with all.  Names too long for any known one are not
    shortened.  ``proposed_name`` is null when several names are equally near.
    """
    def plain(name: str) -> Column:
        return F.lower(F.trim(name))

    known = stations.select(plain("name_long").alias("known")).where("known <> ''").distinct()
    unknown = raw.groupBy(plain("stop_station_name").alias("stop_name")).agg(n_rows().alias("stops")).where(
        "stop_name <> ''").join(known, c("stop_name") == c("known"), "left_anti")
    longest = known.agg(F.max(F.char_length("known")).alias("longest"))
    near = unknown.join(F.broadcast(longest), F.char_length("stop_name") <= c("longest") + max_typos).select(
        "stop_name", F.explode(_shortened(c("stop_name"), max_typos)).alias("rest"))
    meetings = near.join(known.select("known", F.explode(_shortened(c("known"), max_typos)).alias("rest")), "rest").select(
        "stop_name", "known").distinct().withColumn("distance", F.levenshtein("stop_name", "known")).where(c("distance") <= max_typos)
    nearest = meetings.groupBy("stop_name", "distance").agg(n_rows().alias("candidates"), F.min("known").alias("known")).groupBy(
        "stop_name").agg(F.min(F.struct("distance", "candidates", "known")).alias("best"))
    return unknown.join(nearest, "stop_name", "left").select(
        "stop_name", "stops", c("best.distance").alias("distance"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(c("best.candidates") == 1, c("best.known")).alias("proposed_name"))
