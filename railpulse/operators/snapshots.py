"""Station deliveries over time: change feed and slowly changing history."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.schemas import STATION_COLUMNS

c = F.col
ATTRIBUTES = [col for col in STATION_COLUMNS if col != "rdt_id"]


def _same(left: str, right: str, columns: list[str] = ATTRIBUTES) -> Column:
    """All attribute columns equal, NULL equal to NULL."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{x}").eqNullSafe(F.col(f"{right}.{x}")) for x in columns])


def deliveries(snapshots: DataFrame) -> DataFrame:
    """Distinct station rows per delivery date (repeated identical rows count once)."""
    return snapshots.select("snapshot_date", *STATION_COLUMNS).distinct()


def delivery_sequence(snapshots: DataFrame) -> DataFrame:
    """Each delivery date with its position and the previous and next delivery dates.

    Only the distinct dates pass through the window, one row per delivery.
    """
    dates = snapshots.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select("snapshot_date", F.row_number().over(w).alias("seq"),
                        F.lag("snapshot_date").over(w).alias("prev_date"),
                        F.lead("snapshot_date").over(w).alias("next_date"))


def station_changes(snapshots: DataFrame) -> DataFrame:
    """Inserted, deleted and updated stations between consecutive deliveries.

    Rows of delivery d meet rows of the delivery before it on (d, rdt_id) in
    one full outer join; unchanged stations produce nothing.
    """
    rows = deliveries(snapshots)
    seq = F.broadcast(delivery_sequence(snapshots))
    later = rows.join(seq, "snapshot_date").where(c("prev_date").isNotNull()) \
        .select(c("snapshot_date").alias("pair_date"), *STATION_COLUMNS)
    earlier = rows.join(seq, "snapshot_date").where(c("next_date").isNotNull()) \
        .select(c("next_date").alias("pair_date"), *STATION_COLUMNS)
    joined = later.alias("n").join(
        earlier.alias("o"),
        (c("n.pair_date") == c("o.pair_date")) & (c("n.rdt_id") == c("o.rdt_id")), "full_outer")
    pair_date = F.coalesce(c("n.pair_date"), c("o.pair_date"))
    rdt = F.coalesce(c("n.rdt_id"), c("o.rdt_id"))

    def image(kind: str, side: str) -> Column:
        return F.struct(F.lit(kind).alias("change_type"),
                        *[c(f"{side}.{x}").alias(x) for x in ATTRIBUTES])

    images = (
        F.when(c("o.rdt_id").isNull(), F.array(image("insert", "n")))
        .when(c("n.rdt_id").isNull(), F.array(image("delete", "o")))
        .when(~_same("n", "o"), F.array(image("update_preimage", "o"), image("update_postimage", "n")))
    )
    return joined.select(pair_date.alias("snapshot_date"), rdt.alias("rdt_id"),
                         F.explode(images).alias("i")) \
        .select("snapshot_date", "rdt_id", "i.*")


def table_changes(old: DataFrame, new: DataFrame, keys: list[str],
                  ignore: list[str] | None = None) -> DataFrame:
    """Change feed between two snapshots of a table, matched on ``keys``.

    Emits ``insert`` (new values), ``delete`` (old values) and, for keys
    whose compared columns differ (NULL equal to NULL), ``update_preimage``
    and ``update_postimage``.  Columns in ``ignore`` (audit stamps) are
    carried but not compared.  One full outer join; identical rows vanish.
    """
    ignore = ignore or []
    columns = [x for x in new.columns if x not in keys]
    compared = [x for x in columns if x not in ignore]
    joined = new.alias("n").join(old.alias("o"), [c(f"n.{k}") == c(f"o.{k}") for k in keys], "full_outer")
    present_new = reduce(lambda a, b: a & b, [c(f"n.{k}").isNotNull() for k in keys])
    present_old = reduce(lambda a, b: a & b, [c(f"o.{k}").isNotNull() for k in keys])

    def image(kind: str, side: str) -> Column:
        return F.struct(*[c(f"{side}.{k}").alias(k) for k in keys], F.lit(kind).alias("change_type"),
                        *[c(f"{side}.{x}").alias(x) for x in columns])

    images = (F.when(~present_old, F.array(image("insert", "n")))
              .when(~present_new, F.array(image("delete", "o")))
              .when(~_same("n", "o", compared) if compared else F.lit(False),
                    F.array(image("update_preimage", "o"), image("update_postimage", "n"))))
    return joined.select(F.explode(images).alias("i")).select("i.*")


HISTORY_COLUMNS = STATION_COLUMNS + ["valid_from", "valid_to", "is_current"]


def merge_delivery(history: DataFrame | None, delivery: DataFrame, delivery_date: date) -> DataFrame:
    """Fold one delivery into the history.

    Current versions absent from the delivery or with changed attributes
    are closed at ``delivery_date``; changed and new stations open a version
    from that date; unchanged stations keep their open version.
    """
    incoming = delivery.select(*STATION_COLUMNS).distinct()
    if history is None:
        return incoming.select(*STATION_COLUMNS, F.lit(delivery_date).alias("valid_from"),
                               F.lit(None).cast("date").alias("valid_to"),
                               F.lit(True).alias("is_current"))
    closed = history.where(~c("is_current"))
    current = history.where(c("is_current"))
    joined = current.alias("h").join(incoming.alias("d"), c("h.rdt_id") == c("d.rdt_id"), "full_outer")
    same = c("h.rdt_id").isNotNull() & c("d.rdt_id").isNotNull() & _same("h", "d")
    kept_or_closed = joined.where(c("h.rdt_id").isNotNull()).select(
        *[c(f"h.{x}").alias(x) for x in STATION_COLUMNS], c("h.valid_from"),
        F.when(same, F.lit(None).cast("date")).otherwise(F.lit(delivery_date)).alias("valid_to"),
        same.alias("is_current"))
    opened = joined.where(c("d.rdt_id").isNotNull() & ~same).select(
        *[c(f"d.{x}").alias(x) for x in STATION_COLUMNS],
        F.lit(delivery_date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))
    return closed.unionByName(kept_or_closed).unionByName(opened)


def station_history_runs(snapshots: DataFrame) -> DataFrame:
    """The same history computed in one pass: gaps and islands over delivery positions."""
    rows = deliveries(snapshots).join(F.broadcast(delivery_sequence(snapshots)), "snapshot_date")
    w = Window.partitionBy("rdt_id").orderBy("seq")
    prev_attrs = F.lag(F.struct(*ATTRIBUTES)).over(w)
    starts = (F.lag("seq").over(w).isNull() | (F.lag("seq").over(w) != c("seq") - 1)
              | ~F.struct(*ATTRIBUTES).eqNullSafe(prev_attrs))
    flagged = rows.select("*", F.when(starts, 1).otherwise(0).alias("_start"))
    versioned = flagged.select("*", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, 0)).alias("_version"))
    runs = versioned.groupBy("rdt_id", "_version").agg(
        F.min_by(F.struct(*ATTRIBUTES), c("seq")).alias("a"),
        F.min("snapshot_date").alias("valid_from"), F.max("seq").alias("_last"))
    seq = delivery_sequence(snapshots).select(c("seq").alias("_last"), c("next_date").alias("valid_to"))
    return runs.join(F.broadcast(seq), "_last").select(
        "rdt_id", *[c(f"a.{x}").alias(x) for x in ATTRIBUTES], "valid_from", "valid_to",
        c("valid_to").isNull().alias("is_current")).select(*HISTORY_COLUMNS)


_ATTRS_SQL = ", ".join(ATTRIBUTES)
_SAME_SQL = " AND ".join(f"n.{x} IS NOT DISTINCT FROM o.{x}" for x in ATTRIBUTES)

# Reference SQL over the ``station_snapshots`` table.
STATION_CHANGES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM station_snapshots),
s AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
      FROM (SELECT DISTINCT snapshot_date FROM r) x),
n AS (SELECT r.*, s.prev_date FROM r JOIN s USING (snapshot_date) WHERE s.prev_date IS NOT NULL),
o AS (SELECT r.*, s.snapshot_date AS pair_date FROM r JOIN s ON r.snapshot_date = s.prev_date)
SELECT n.snapshot_date, n.rdt_id, 'insert' AS change_type, {", ".join("n." + x for x in ATTRIBUTES)}
FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.pair_date = n.snapshot_date AND o.rdt_id = n.rdt_id)
UNION ALL
SELECT o.pair_date, o.rdt_id, 'delete', {", ".join("o." + x for x in ATTRIBUTES)}
FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE o.pair_date = n.snapshot_date AND o.rdt_id = n.rdt_id)
UNION ALL
SELECT n.snapshot_date, n.rdt_id, 'update_preimage', {", ".join("o." + x for x in ATTRIBUTES)}
FROM n JOIN o ON o.pair_date = n.snapshot_date AND o.rdt_id = n.rdt_id WHERE NOT ({_SAME_SQL})
UNION ALL
SELECT n.snapshot_date, n.rdt_id, 'update_postimage', {", ".join("n." + x for x in ATTRIBUTES)}
FROM n JOIN o ON o.pair_date = n.snapshot_date AND o.rdt_id = n.rdt_id WHERE NOT ({_SAME_SQL})
"""

STATION_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM station_snapshots),
s AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS seq,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
      FROM (SELECT DISTINCT snapshot_date FROM r) x),
q AS (SELECT r.*, s.seq FROM r JOIN s USING (snapshot_date)),
f AS (SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1
        OR ({" OR ".join(f"lag({x}) OVER w IS DISTINCT FROM {x}" for x in ATTRIBUTES)}) THEN 1 ELSE 0 END AS st
      FROM q WINDOW w AS (PARTITION BY rdt_id ORDER BY seq)),
v AS (SELECT *, sum(st) OVER (PARTITION BY rdt_id ORDER BY seq) AS ver FROM f),
g AS (SELECT rdt_id, ver, min(snapshot_date) AS valid_from, max(seq) AS last_seq,
        {", ".join(f"first({x} ORDER BY seq) AS {x}" for x in ATTRIBUTES)}
      FROM v GROUP BY rdt_id, ver)
SELECT g.rdt_id, {", ".join("g." + x for x in ATTRIBUTES)}, g.valid_from, s.next_date AS valid_to,
  s.next_date IS NULL AS is_current
FROM g JOIN s ON g.last_seq = s.seq
"""
