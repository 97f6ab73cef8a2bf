"""Exact nearest vectors by inner product, with KD-trees over shards.

The vectors are dealt into shards.  Every query first searches the shard that it
is in itself, and its k-th best score from there goes with it to all others, where
queries arrive in blocks, so that a task has a bounded size.  A task splits its shard at medians into
leaves with tight bounding boxes.  A box gives an upper bound of the inner
product, each query visits leaves in the order of their bounds, and it stops
when no bound reaches its k-th best score so far, here or in its first shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.tables import settle
from railpulse.sources.tables import read_table

TOP = 10
SHARD_ROWS = 8192
BLOCK_ROWS = 32768
LEAF_ROWS = 512
SCALE = 1024
QUERY_STEP = 100
#: Stands for a score that is not there.
NONE = -2 ** 63 + 1


def scaled_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows ``row, id, vector``: components as ``floor(1024 * x)``, and a number for each row.

    Vectors that are null, empty or hold a null or non-finite component are left
    out, and so are those without an id.  Store the result before it is used
    twice, so that rows keep their numbers.
    """
    value = F.col(vector).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad
    return vectors.filter(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("id"), F.transform(value, lambda x: F.floor(x * SCALE)).alias("vector"))


def leaves(points: np.ndarray, rows: np.ndarray, most: int = LEAF_ROWS) -> list[np.ndarray]:
    """Split at the median of the widest side until every leaf is small or has equal points."""
    side = points[rows].max(0) - points[rows].min(0)
    if len(rows) <= most or not side.any():
        return [rows]
    order = rows[np.argsort(points[rows, side.argmax()], kind="stable")]
    half = len(rows) // 2
    return leaves(points, order[:half], most) + leaves(points, order[half:], most)


def best_rows(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each row with their ids; smaller ids first in a tie."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :top]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(queries: np.ndarray, query_rows: np.ndarray, reached: np.ndarray, points: np.ndarray, rows: np.ndarray,
           ids: np.ndarray, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``points`` for each query, except the query's own row.

    ``reached`` is each query's k-th score so far; lower scores may be missing.
    Missing places have the lowest possible score.  Numbers are whole: floating
    point is used only where it cannot round.
    """
    none = -np.inf
    exact = max(np.abs(queries).max(), np.abs(points).max()) ** 2 * points.shape[1] < 2 ** 53
    if exact:
        queries, points, floor = queries.astype(np.float64), points.astype(np.float64), reached.astype(np.float64)
        floor[reached == NONE] = none
    else:
        none, floor = NONE, reached
    best = np.full((len(queries), top), none, queries.dtype)
    found = np.full((len(queries), top), np.iinfo(np.int64).max)

    parts = leaves(points, np.arange(len(points)))
    low, high = (np.array([f(points[p], axis=0) for p in parts]) for f in (np.min, np.max))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    active = np.arange(len(queries))
    for turn in range(len(parts)):
        nearest = order[active, turn]
        kth = np.maximum(best[active, -1], floor[active])
        going = bounds[active, nearest] >= kth
        active, nearest = active[going], nearest[going]
        for leaf in np.unique(nearest):
            who, part = active[nearest == leaf], parts[leaf]
            scores = queries[who] @ points[part].T
            scores[query_rows[who][:, None] == rows[part][None]] = none
            best[who], found[who] = best_rows(
                np.hstack([best[who], scores]), np.hstack([found[who], np.broadcast_to(ids[part], scores.shape)]), top)
    return best, found


def nearest_vectors(candidates: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """Rows ``query_id, rank, vec_id, score`` for every query.

    Both inputs have ``row, id, vector`` with whole components, and the queries
    are rows of the candidates.  A query never finds its own row.  Ties go to
    the smaller id.  Only vectors of equal length meet; with fewer than ``top``
    candidates all are returned.  Rows with a repeated id are found, and answered
    as queries, one by one.  Empty inputs give an empty result.
    """
    shards, blocks = -(-candidates.count() // SHARD_ROWS) or 1, -(-queries.count() // BLOCK_ROWS) or 1
    shard, block = (F.pmod(F.xxhash64("row"), F.lit(n)).cast("int") for n in (shards, blocks))
    keys, empty = ["length", "shard", "block"], pa.table({n: pa.array([], pa.int64()) for n in ("query", "query_id", "vec_id", "score")})

    def run(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return empty
        vectors = [t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (block, shard)]
        own, names, reached = (block[n].to_numpy() for n in ("row", "id", "reached"))
        scores, ids = search(vectors[0], own, reached, vectors[1], shard["row"].to_numpy(), shard["id"].to_numpy(), top)
        real = scores > (-np.inf if scores.dtype == np.float64 else NONE)
        return pa.table({"query": np.repeat(own, real.sum(1)), "query_id": np.repeat(names, real.sum(1)), "vec_id": ids[real],
                         "score": scores[real].astype(np.int64)})

    def met(asked: DataFrame, held: DataFrame) -> DataFrame:
        # columns get new identities, as both sides can come from one table
        asked, held = (df.select(*[F.col(c).alias(c) for c in df.columns], F.size("vector").alias("length")).groupBy(*keys)
                       for df in (asked, held))
        return asked.cogroup(held).applyInArrow(run, "query long, query_id long, vec_id long, score long")

    held = candidates.withColumn("shard", shard)
    asked = queries.withColumn("shard", shard)
    near = settle(met(asked.withColumn("block", F.lit(0)).withColumn("reached", F.lit(NONE)), held.withColumn("block", F.lit(0))))
    reached = near.groupBy(F.col("query").alias("row")).agg(
        F.when(F.count("*") == top, F.min("score")).otherwise(F.lit(NONE)).alias("reached"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("own")))
    far = met(
        asked.join(reached, "row", "left").withColumnRenamed("shard", "own").select(
            "row", "id", "vector", F.coalesce("reached", F.lit(NONE)).alias("reached"), block.alias("block"), others.alias("shard")),
        held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return near.union(far).withColumn("rank", rank).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vector_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding among all embeddings."""
    vectors = settle(scaled_vectors(read_table(spark, source_dir, "embeddings")))
    return nearest_vectors(vectors, vectors.filter(F.col("id") % QUERY_STEP == 0))
