"""A Merkle manifest: one hash that proves every row of a dataset.

Rows are leaves in a fixed order.  Every eight neighbours are hashed into a
parent until one node is left for each group (say, a language); the groups'
nodes are then hashed the same way into the root.  A row's path lists its
siblings on the way up, so one row can be checked against the root without the
others.

Nodes of one level are found by lag and lead at fixed offsets over the ordered
leaves.  A block of leaves holds whole subtrees, so several levels need one
shuffle, and no group is ordered or hashed in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.tables import documents, settle

FAN_OUT = 8
#: Levels that one block of leaves covers: 8 ** 3 leaves a block.
BLOCK_LEVELS = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_SIBLINGS = "array<struct<left:string,right:string>>"


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Hash of a row's values, each written with its length so that no two rows read alike.

    A null is ``-``; an empty text is ``0:``.
    """
    texts = [v.cast("string") for v in values]
    return _digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``pos``, the row's place from 0 within its ``grp`` by ``order``, and ``n``, the group's rows.

    Rows are sorted over all partitions; what a partition adds to the places in
    the next one is a count for each group and partition.
    """
    keys = ["grp", *order]
    placed = settle(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    earlier = Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        "grp", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("grp")).alias("n"))
    return placed.join(parts, ["grp", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _level(nodes: DataFrame, level: int) -> DataFrame:
    """Hash the nodes ``digest`` of one level into their parents, and add the leaf's siblings there.

    A node stands in the row of its first leaf.  Offsets reach that row of each
    sibling; slot and run length mask what lies outside the node's own run.
    """
    step = FAN_OUT ** level
    rows = Window.partitionBy("grp", "block").orderBy("pos")
    slot = F.expr(f"pos div {step} % {FAN_OUT}")
    count = F.ceil(F.col("n") / step)
    length = F.least(F.lit(FAN_OUT), count - F.expr(f"pos div {step * FAN_OUT}") * FAN_OUT)
    before = [F.when(slot >= o, F.lag("digest", o * step).over(rows)) for o in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(slot + o < length, F.lead("digest", o * step).over(rows)) for o in range(1, FAN_OUT)]
    is_node = (F.col("pos") % step == 0) & (count > 1)
    found = nodes.withColumn("own", F.when(is_node, F.struct(
        F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))))
    parent = F.when(is_node & (slot == 0), _digest(F.col("digest"), F.col("own.right"))).otherwise(F.col("digest"))
    nearest = F.last("own", ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, 0))
    return found.select(*[c for c in nodes.columns if c != "digest"], parent.alias("digest"),
                        F.when(count > 1, nearest).alias(f"level{level}"))


def climb(nodes: DataFrame, widest: int) -> DataFrame:
    """Add ``top``, the last node above a row in its ``grp``, and ``path``, the siblings up to it.

    ``nodes`` has ``grp, pos, n, digest``, and ``widest`` is the largest ``n``.
    A node alone in its group is the top itself.
    """
    if widest <= 1:
        return nodes.withColumn("top", F.col("digest")).withColumn("path", F.array().cast(NO_SIBLINGS))
    size = FAN_OUT ** BLOCK_LEVELS
    hashed = nodes.withColumn("given", F.col("digest")).withColumn("block", F.expr(f"pos div {size}"))
    for level in range(BLOCK_LEVELS):
        hashed = _level(hashed, level)
    upper = settle(hashed.filter(F.col("pos") % size == 0).select(
        "grp", F.col("block").alias("pos"), F.ceil(F.col("n") / size).alias("n"), "digest"))
    above = climb(upper, -(-widest // size)).select("grp", F.col("pos").alias("block"), "top", F.col("path").alias("rest"))
    steps = F.array(*[f"level{level}" for level in range(BLOCK_LEVELS)])
    return hashed.join(above, ["grp", "block"]).select(
        *[F.col("given").alias("digest") if c == "digest" else c for c in nodes.columns], "top",
        F.concat(F.filter(steps, lambda s: s.isNotNull()), "rest").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, s: _digest(s["left"], node, s["right"]))


def path_digest(path: Column) -> Column:
    """One hash of all siblings of a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)


def manifest(docs: DataFrame, columns: Sequence[str] = LEAF_COLUMNS, key: str = "doc_id", group: str = "lang",
             carry: dict[str, Column] | None = None) -> DataFrame:
    """Rows ``key, leaf, path, subroot, root`` for every row of ``docs``.

    Leaves are ordered by ``key`` within ``group``, and groups by name; nulls
    come first.  Rows with the same key are ordered by their hash, so repeated
    rows have leaves of their own and the root does not depend on how the rows
    are stored.  An empty table has no rows and no root.  ``carry`` adds columns
    computed from ``docs``; its other columns are left out and may have any name.
    """
    name = F.struct(F.col(group).isNotNull().alias("named"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("name"))
    extra = F.struct(F.lit(0).alias("_"), *[value.alias(k) for k, value in (carry or {}).items()])
    leaves = numbered(docs.select(name.alias("grp"), F.col(key).alias("key"), extra.alias("extra"),
                                  leaf_digest(*[F.col(c) for c in columns]).alias("digest")), ["key", "digest"])
    groups = leaves.filter("pos = 0").agg(F.max("n"), F.count("*")).first()
    rows = climb(leaves, groups[0] or 0)
    subroots = settle(rows.filter("pos = 0").select("grp", F.col("top").alias("digest")))
    ordered = numbered(subroots.select(F.lit(0).alias("grp"), F.col("grp").alias("name"), "digest"), ["name"])
    upper = climb(ordered, groups[1]).select(F.col("name").alias("grp"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return rows.join(upper, "grp").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), F.concat("path", "rest").alias("path"),
        F.col("top").alias("subroot"), "root", *[F.col(f"extra.{k}").alias(k) for k in (carry or {})])


def tamper_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every document against the root after a third of them were changed to lower case.

    A changed text without capital letters is the same text and still verifies.
    """
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    text = F.when(changed, F.translate("text", LETTERS, LETTERS.lower())).otherwise(F.col("text"))
    seen = leaf_digest(*[text if c == "text" else F.col(c) for c in LEAF_COLUMNS])
    rows = manifest(documents(spark, source_dir), carry={"seen": seen})
    return rows.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                       folded(F.col("seen"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
