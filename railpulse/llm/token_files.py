"""Token-id files: a corpus as one stream of ids, coded and checksummed.

Documents are stored in ascending order of their ids, each closed by an end id.
A file row holds a run of documents: their ids and lengths, and their tokens in
blocks of the range coder.  Files are Parquet, so Spark writes them to any store
and commits each task's output as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.byte_bpe import encode_texts, load_codec, read_vocabulary
from railpulse.llm.range_coder import decode_blocks, encode_blocks
from railpulse.llm.tables import documents
from railpulse.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: Ids that are coded together, which bounds a worker's memory.
RUN_IDS = 4_000_000
#: Runs whose places are sent to every executor; with more, they are joined by a shuffle.
BROADCAST_RUNS = 1_000_000
FILE_SCHEMA = "part int, run int, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes, end_id: int = END_ID) -> None:
    """Encode the ``doc_id, text`` rows of ``docs`` and store their ids under ``path``.

    Documents are ordered by id over all files, a null id first.  A null text is
    an empty one: only the end id is stored.  Repeated rows are stored one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, number = load_codec(vocabulary), TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        keys: list[int | None] = []

        def coded() -> pa.RecordBatch:
            ids, lengths = np.concatenate(held), [len(x) for x in held]
            return pa.RecordBatch.from_pylist([{
                "part": part, "run": number, "n_ids": len(ids), "doc_ids": keys, "lengths": lengths,
                "blocks": encode_blocks(ids)}], schema=ARROW_SCHEMA)

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, ids, ends in encode_texts(batch.column("text"), codec):
                held += [np.append(x, end_id) for x in np.split(ids, ends[:-1])]
                keys += names[first:first + len(ends)]
                if sum(map(len, held)) >= RUN_IDS:
                    yield coded()
                    held, keys, number = [], [], number + 1
        if held:
            yield coded()

    ordered = docs.select("doc_id", F.col("text").cast("binary").alias("text")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(run, FILE_SCHEMA).write.option("compression", "none").parquet(path)


ARROW_SCHEMA = pa.schema({
    "part": pa.int32(), "run": pa.int32(), "n_ids": pa.int64(), "doc_ids": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()), "blocks": pa.list_(pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``doc_id, start, ids, ids_crc32`` of the files under ``path``.

    The checksum is that of the ids as little-endian 32-bit numbers.  ``start``
    counts the ids of all documents before this one.  It comes from the runs'
    sizes, which are read without their blocks.  An empty table has no rows.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    runs = files.select("part", "run", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = runs.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("run_start", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part").select(
        "part", "run", (F.col("part_start") + F.col("run_start")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {c: batch.column(c)[row] for c in batch.schema.names}
                ids = decode_blocks(value["blocks"].as_py())
                lengths = value["lengths"].values.to_numpy()
                bounds = np.append(0, np.cumsum(lengths))
                n, plain = len(lengths), memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(plain[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, value["part"].as_py()), pa.int32()), pa.array(np.full(n, value["run"].as_py()), pa.int32()),
                    value["doc_ids"].values, pa.array(bounds[:-1]),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                    pa.array(sums, pa.int64())], names=["part", "run", "doc_id", "at", "ids", "ids_crc32"])

    decoded = files.mapInArrow(run, "part int, run int, doc_id long, at long, ids array<long>, ids_crc32 long")
    placed = decoded.join(F.broadcast(starts) if runs.count() <= BROADCAST_RUNS else starts, ["part", "run"])
    return placed.select("doc_id", (F.col("at") + F.col("before")).alias("start"), "ids", "ids_crc32")


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the stored stream of ids."""
    path = scratch_path(spark, "token-ids")
    write_token_files(documents(spark, source_dir), path, read_vocabulary(VOCABULARY))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), "ids_crc32")
