"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so similar texts differ in few bits.  To find all
pairs within a few bits, fingerprints are cut into blocks: with more blocks than
allowed differences, any close pair agrees on some of the blocks.  Fingerprints
meet on every such choice of blocks and are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.components import connected_components
from railpulse.llm.tables import documents, settle

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCKS = 6
#: Fingerprints of one bucket that are compared in one task at a time.
CHUNK = 8192


def simhash(text: bytes | None, length: int = SHINGLE_WORDS) -> int:
    """Fingerprint of UTF-8 text as a signed 64-bit number; 0 without words.

    ASCII letters are lower-cased and words split at ASCII white space, which
    is what these methods of ``bytes`` do.  A text shorter than a shingle is
    one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    counts, total, digest = np.zeros(64, np.int64), max(1, len(words) - length + 1), xxhash.xxh64_intdigest
    for first in range(0, total, 1 << 16):
        spans = zip(starts[first:min(total, first + (1 << 16))], ends[min(length, len(words)) - 1 + first:])
        hashes = np.array([digest(joined[s:e - 1], HASH_SEED) for s, e in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", length: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (long) to every row; null and empty texts get 0."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, length) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(F.col(text).cast("binary")))


def block_keys(fingerprint: str, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> Column:
    """One key for each choice of the ``blocks - max_bits`` blocks on which a close pair agrees."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(n).alias("choice"), F.col(fingerprint).bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links within ``max_bits`` that connect what all such links would connect.

    Each value is compared once with those not reached yet, so there are fewer
    links than values.
    """
    rest, a, b = np.unique(values), [], []
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            value = frontier.pop()
            near = np.bitwise_count(np.bitwise_xor(rest, value).view(np.uint64)) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                a += [int(value)] * len(found)
                b += found.tolist()
                frontier += list(found)
    return a, b


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, chunk: int = CHUNK) -> DataFrame:
    """Links ``a, b`` joining all ``fingerprint`` values that differ in at most ``max_bits`` bits.

    Buckets of two values need no further join.  A larger bucket is cut into
    chunks, every two chunks meet in a task of their own, and only links that
    are needed to connect them come back.
    """
    keyed = distinct.select("fingerprint", F.explode(block_keys("fingerprint", max_bits, blocks)).alias("key"))
    buckets = settle(keyed.groupBy("key").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).filter("n > 1"))
    pairs = buckets.filter((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))

    chunks = F.ceil(F.col("n") / chunk).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    meets = F.when(F.col("chunks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda x: x != F.col("own")),
                    lambda x: F.struct(F.least("own", x).alias("i"), F.greatest("own", x).alias("j"))))

    @F.pandas_udf("struct<a:array<long>,b:array<long>>")
    def connect(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([spanning_links(np.asarray(g, np.int64), max_bits) for g in groups], columns=["a", "b"])

    crowded = (
        keyed.join(buckets.filter("n > 2").select("key", "n"), "key")
        .withColumn("chunks", chunks).withColumn("own", own)
        .select("key", "fingerprint", F.explode(meets).alias("meet"))
        .groupBy("key", "meet").agg(F.collect_list("fingerprint").alias("group"))
        .select(connect("group").alias("l"))
        .select(F.explode(F.arrays_zip("l.a", "l.b")).alias("l")).select("l.a", "l.b"))
    return pairs.select("a", "b").union(crowded).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows ``key, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links between close
    fingerprints.  Texts without words share fingerprint 0 and are linked like
    any others.  Rows with a null key are compared but never name a component,
    unless all keys of the component are null.
    """
    marked = settle(fingerprints(docs.select(F.col(key), F.col(text).alias("_text")), "_text", length).drop("_text"))
    distinct = settle(marked.groupBy("fingerprint").agg(F.min(key).alias("_low")))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    lowest = placed.groupBy("root").agg(F.min("_low").alias("component_id"))
    classes = placed.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(documents(spark, source_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id.

    Rows are told apart by id and a hash of all columns, so ids may be null or
    repeated; a null id comes last.  Rows that are the same in every column
    are one document.  Further columns may have any name.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64(*docs.columns).alias("hash"))
    marked = docs.select(F.struct("*").alias("doc"), "text", row.alias("_row"))
    found = settle(near_duplicates(marked, "_row").select("_row", (F.col("_row") == F.col("component_id")).alias("first")))
    repeated = settle(found.filter("first").groupBy("_row").count().filter("count > 1").select("_row"))
    kept = _matching(marked, found.filter("not first").select("_row").union(repeated), "left_anti")
    if not repeated.isEmpty():
        kept = kept.union(_matching(marked, repeated, "left_semi").dropDuplicates(["_row"]))
    return kept.select("doc.*")


def _matching(marked: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join on ``_row``, whose id can be null."""
    keys = rows.select(F.col("_row.hash").alias("_hash"), F.col("_row.id").alias("_id"))
    return marked.join(keys, (F.col("_row.hash") == F.col("_hash")) & F.col("_row.id").eqNullSafe(F.col("_id")), how)
