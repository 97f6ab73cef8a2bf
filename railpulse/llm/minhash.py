"""Near-duplicate documents by the overlap of their word shingles.

Every set of shingles gets a sketch of hashed bins.  Each round of placement
hashes the whole set over all bins anew until none is empty; should chance leave
one empty, later rounds aim at one bin each.  So every coordinate is filled, and
two sets agree in a share of coordinates close to their similarity.  Bands of
coordinates bring similar sets into common buckets, where the full sets are
compared.

Buckets overlap heavily within a large group of near copies, so each set first
meets only the others that share its smallest neighbour.  Only buckets whose
sets are not all connected by then are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.components import connected_components
from railpulse.llm.tables import documents, settle

SHINGLE_WORDS = 3
#: Least share of common shingles, in percent.
MIN_PERCENT = 85
#: Two sets at the least similarity share none of the 30 bands of 5 with a chance of 2 in 100 million.
BANDS, BAND_SIZE = 30, 5
HASH_SEED = 42
#: Shingles that are sketched, or compared, at a time; this bounds a worker's memory.
CHUNK_SHINGLES = 500_000


def shingle_hashes(text: bytes | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; empty without words.

    ASCII letters are lower-cased and words split at ASCII white space.  A text
    shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    last = max(1, len(words) - length + 1)
    distinct = {b" ".join(words[i:i + length]) for i in range(last)}
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in distinct), np.uint64, len(distinct)))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """A new hash of each 64-bit value for every seed."""
    z = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def sketches(sets: list[np.ndarray], bins: int = BANDS * BAND_SIZE) -> np.ndarray:
    """One row of ``bins`` filled coordinates for every set; an empty set keeps empty ones.

    A coordinate is the least value placed in it.  Values of a later round are
    larger than all earlier ones, so a set that stops early loses nothing.
    """
    empty = np.uint64(2 ** 64 - 1)
    table = np.full(len(sets) * bins, empty)
    values, owner = np.concatenate([*sets, np.empty(0, np.uint64)]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * bins):
        if not len(values):
            break
        hashed = _mixed(values, turn)
        bin_of = ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        placed = np.uint64(turn << 53) | (_mixed(hashed, turn) >> np.uint64(11))
        np.minimum.at(table, owner * bins + bin_of, placed)
        unfilled = (table.reshape(-1, bins) == empty).any(1)[owner]
        values, owner = values[unfilled], owner[unfilled]
    return table.reshape(-1, bins)


def band_keys(table: np.ndarray, size: int = BAND_SIZE) -> np.ndarray:
    """One hash for each band of ``size`` neighbouring coordinates."""
    key = np.zeros((len(table), table.shape[1] // size), np.uint64)
    for place in range(size):
        key = _mixed(key ^ table[:, place::size], place)
    return key.view(np.int64)


def similar_links(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that connect what all pairs with at least ``percent`` common shingles would connect.

    Each set is compared once with those not reached yet, by counting its
    shingles in all of them at once.  No set may be empty.
    """
    sizes = np.array([len(s) for s in sets])
    flat, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    own, waiting, links = np.zeros(len(flat), np.int64), np.ones(len(sets), bool), []
    for first in range(len(sets)):
        frontier = [first] if waiting[first] else []
        waiting[first] = False
        while frontier and waiting.any():
            one = frontier.pop()
            mine = codes[starts[one]:starts[one + 1]]
            own[mine] = 1
            common = np.add.reduceat(own[codes], starts[:-1])
            own[mine] = 0
            found = np.flatnonzero(waiting & (100 * common >= percent * (sizes + sizes[one] - common)))
            waiting[found] = False
            links += [(one, int(other)) for other in found]
            frontier += found.tolist()
    return links


def sketched(docs: DataFrame, text: str = "text", length: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``n_shingles, same, bands`` to every row: set size, a hash that equal sets share, and band keys."""

    @F.pandas_udf("n_shingles long, same string, bands array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts, held, size = [], [], 0

            def flush() -> None:
                keys = band_keys(sketches(held))
                parts.append(pd.DataFrame({
                    "n_shingles": [len(s) for s in held], "same": [xxhash.xxh3_128_hexdigest(s.tobytes()) for s in held],
                    "bands": list(keys)}))

            for value in texts:
                held.append(shingle_hashes(value, length))
                size += len(held[-1])
                if size >= CHUNK_SHINGLES:
                    flush()
                    held, size = [], 0
            if held or not parts:
                flush()
            yield pd.concat(parts, ignore_index=True)

    return docs.withColumn("sketch", of(F.col(text).cast("binary"))).select(*docs.columns, "sketch.*")


def compared(groups: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the similar sets of each ``part`` of ``groups``; texts are fetched by ``row``."""

    @F.pandas_udf("array<struct<a:string,b:string>>")
    def links(members: pd.Series) -> pd.Series:
        found = []
        for group in members:
            sets = [shingle_hashes(m["text"], length) for m in group]
            found.append([{"a": group[a]["same"], "b": group[b]["same"]} for a, b in similar_links(sets, percent)])
        return pd.Series(found)

    return (groups.join(texts, "row").groupBy("part").agg(F.collect_list(F.struct("same", "text")).alias("members"))
            .select(F.explode(links("members")).alias("l")).select("l.a", "l.b"))


def _cut(groups: DataFrame, key: str) -> DataFrame:
    """Add ``pieces`` and the row's own ``piece``, so that no piece has many more shingles than can be compared at a time."""
    sizes = groups.groupBy(key).agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("pieces"))
    return groups.join(sizes, key).withColumn("piece", F.pmod(F.xxhash64("same"), "pieces").cast("int"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE_WORDS,
                    percent: int = MIN_PERCENT) -> DataFrame:
    """Rows ``key, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links between sets with
    at least ``percent`` common shingles.  Texts without words have an empty set
    and are linked with nothing, so their component is their own key.  Rows with
    a null key are compared but never name a component, unless all its keys are
    null.  Repeated rows are linked like any equal texts.  An empty table gives
    an empty one, and columns other than ``key`` and ``text`` are left out.
    """
    # two hashes name a row, as keys can be null or repeated
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).select(
        "key", "text", F.struct(F.xxhash64("key", "text").alias("h"), F.xxhash64(F.lit(1), "key", "text").alias("g")).alias("row"))
    marked = settle(sketched(texts, "text", length).drop("text"))
    sets = settle(marked.filter("n_shingles > 0").groupBy("same").agg(
        F.min("row").alias("row"), F.min("key").alias("low"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    keyed = sets.select("same", F.explode("bands").alias("bucket"))
    buckets = keyed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("same").alias("head")).filter("n > 1")
    members, own, texts = settle(keyed.join(buckets, "bucket")), sets.select("same", "row", "n_shingles"), texts.select("row", "text")

    # each set meets those with the same smallest neighbour, which joins every piece of a large group
    near = members.groupBy("same").agg(F.min("head").alias("head")).join(own, "same")
    stars = settle(_cut(near, "head").withColumn("part", F.struct("head", "piece")))
    heads = stars.select("part", F.col("head").alias("same")).distinct().join(own, "same")
    links = settle(compared(stars.select("part", "same", "row").union(heads.select("part", "same", "row")).distinct(), texts, length, percent))

    # buckets whose sets were neither connected nor all compared; equal ones count once
    roots = connected_components(links).withColumnsRenamed({"node": "same"})
    placed = members.join(stars.select("same", "part", "row", "n_shingles"), "same").join(roots, "same", "left").withColumn(
        "root", F.coalesce("root", "same"))
    open_buckets = placed.groupBy("bucket").agg(
        F.min("root").alias("a"), F.max("root").alias("b"), F.min("part").alias("p"), F.max("part").alias("q"), F.count("*").alias("n"),
        F.sum(F.xxhash64("same").cast("decimal(38,0)")).alias("sum")).filter("a != b and p != q").groupBy("n", "sum").agg(F.min("bucket").alias("bucket"))
    rest = _cut(placed.select("bucket", "same", "row", "n_shingles").join(open_buckets.select("bucket"), "bucket"), "bucket")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda x: (x != F.col("piece")) | (F.col("pieces") == 1))
    meets = F.transform(others, lambda x: F.struct("bucket", F.least("piece", x).alias("i"), F.greatest("piece", x).alias("j")))
    more = compared(rest.select(F.explode(meets).alias("part"), "same", "row"), texts, length, percent)

    roots = connected_components(links.union(more)).withColumnRenamed("node", "same")
    classes = sets.select("same", "low").join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    lowest = classes.groupBy("root").agg(F.min("low").alias("component_id"))
    found = marked.select("key", "n_shingles", "same").join(classes.join(lowest, "root").select("same", "component_id"), "same", "left")
    return found.select(F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def near_duplicate_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count and near-duplicate class of every document, and whether it stands for its class."""
    return near_duplicates(documents(spark, source_dir)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
