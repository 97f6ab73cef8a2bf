"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  Its documents are laid end to end,
each as long as its expected number of copies, from one random offset; a
document is emitted once for each whole number that its stretch crosses.  The
copies of a document therefore differ from the expected number by less than
one, and documents of similar size lie together, so that the words taken come
near the target.

The running sum is never computed over a whole source in one task: documents
fall into cells by size class and hash, the cells' totals are summed first, and
each cell continues from its own start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.tables import WORD_SPACE, documents, settle

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 20240517
SLOTS = 256


def word_count(text: str = "text"):
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WORD_SPACE), "")).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Target words of each source, from ``source, source_size`` rows.

    Sources in code-point order (null last) take the weights in turn and share
    the total.  No target exceeds ``most_copies`` times its source; what is cut
    off goes to the others by weight.  The sources that are cut are those with
    the least room per weight, so ordering by that room finds the final shares
    in one pass.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    before = Window.orderBy("room", "turn").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = (
        sizes.withColumn("turn", turn)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("turn") % len(weights)))
        .withColumn("room", F.lit(most_copies) * F.col("source_size") / F.col("weight"))
        .withColumn("left_words", F.sum("source_size").over(everything)
                    - most_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        .withColumn("left_weight", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.col("left_words") / F.col("left_weight"))
        # the first source with room for the level fixes it for all that follow
        .withColumn("final", F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "turn", "level")))
                    .over(everything)["level"])
    )
    target = F.least(F.lit(most_copies) * F.col("source_size"), F.col("final") * F.col("weight"))
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
                seed: int = SEED, slots: int = SLOTS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every row of ``docs``, in place of columns of these names.

    ``size`` counts a row's words.  Null sources form one source.  Rows of size
    0 are sampled like others but take no words; a source without words has
    target 0 and no copies.  Repeated rows are sampled one by one.  The result
    depends on the rows and the seed only, never on their partitions.
    """
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("source_size", "target", "copies")]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(source).alias("source"),
                       F.col(size).alias("_size"), F.col(key).alias("_key"))
    rows = rows.withColumns({
        "_class": F.floor(F.log2(F.col("_size") + 1) * 4).cast("int"),
        "_slot": F.pmod(F.xxhash64(F.col("_key"), F.lit(seed)), F.lit(slots)).cast("int"),
        "_tie": F.xxhash64("_row"),
    })
    cell = ["source", "_class", "_slot"]
    cells = rows.groupBy(*cell).agg(F.count("*").alias("_rows"), F.sum("_size").alias("_words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("_words").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("_class", "_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(*[F.col(c).alias(f"c{c}") for c in cell],
                          F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    targets = targets.select(F.col("source").alias("t_source"), "source_size", "target")
    starts = starts.join(targets, F.col("csource").eqNullSafe(F.col("t_source"))).drop("t_source")

    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("_size", "_key", "_tie")) + F.col("_start")
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30)
    each = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    joined = rows.join(starts, F.col("source").eqNullSafe(F.col("csource"))
                       & (F.col("_class") == F.col("c_class")) & (F.col("_slot") == F.col("c_slot")))
    copies = F.floor(each * F.col("_rank") + offset) - F.floor(each * (F.col("_rank") - 1) + offset)
    return (
        joined.withColumn("_rank", rank)
        .select("_row", "source_size", "target", copies.cast("int").alias("copies"))
        .select("_row.*", "source_size", "target", "copies")
    )


def mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    sized = settle(documents(spark, source_dir).select("doc_id", "source", word_count().alias("size")))
    return mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def sample_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count().alias("size"))
    mixed = mix_sources(sized).filter("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
