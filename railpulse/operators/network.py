"""Graph views of the railway network derived from consecutive calls.

The algorithms iterate DataFrame joins until a fixed point.  Each round is
a distributed join and aggregation over vertices and edges; lineage is cut
with reliable ``checkpoint()`` (written to the session's checkpoint folder),
so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.services import STATION_NETWORK_EDGES_SQL
from railpulse.operators.silver import SILVER_STOPS_SQL
from railpulse.session import shared_dir

c = F.col
DAMPING = 0.85


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` to the checkpoint folder and read it back."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every (station_a, station_b) edge as (src, dst)."""
    forward = edges.select(c("station_a").alias("src"), c("station_b").alias("dst"))
    backward = edges.select(c("station_b").alias("src"), c("station_a").alias("dst"))
    return forward.unionByName(backward).distinct()


def vertices(edges: DataFrame) -> DataFrame:
    return edges.select(c("station_a").alias("v")).unionByName(
        edges.select(c("station_b").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable code per station, by min-label propagation with pointer jumping.

    Each round a vertex takes the smallest label among itself and its
    neighbours, then the label of its label (pointer jumping), which halves
    distances and needs O(log diameter) extra rounds instead of O(diameter).
    """
    edges = _materialize(edges.select("station_a", "station_b"))
    adj = _materialize(undirected_edges(edges))
    labels = _materialize(vertices(edges).select("v", c("v").alias("label")))
    while True:
        via_neighbours = adj.join(labels, adj["src"] == labels["v"]) \
            .select(c("dst").alias("v"), "label")
        step = labels.unionByName(via_neighbours).groupBy("v").agg(F.min("label").alias("label"))
        jumped = step.alias("a").join(step.alias("b"), c("a.label") == c("b.v"), "left") \
            .select(c("a.v").alias("v"),
                    F.least(c("a.label"), F.coalesce(c("b.label"), c("a.label"))).alias("label"))
        new = _materialize(jumped)
        changed = new.alias("n").join(labels.alias("o"), "v") \
            .where(c("n.label") != c("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        c("v").alias("station_code"), c("label").alias("component_id"), "component_size")


def hops_from(edges: DataFrame, source: str | DataFrame) -> DataFrame:
    """Fewest hops from ``source`` to every vertex (breadth-first, one join per level).

    ``source`` is a code or a one-row DataFrame with column ``hub``.  Vertices
    not reachable get NULL.
    """
    edges = _materialize(edges.select("station_a", "station_b"))
    adj = _materialize(undirected_edges(edges))
    verts = vertices(edges)
    if isinstance(source, str):
        hub = adj.sparkSession.createDataFrame([(source,)], "hub string")
    else:
        hub = source.select("hub")
    frontier = _materialize(hub.join(verts, hub["hub"] == verts["v"]).select("v", F.lit(0).alias("hops")))
    reached = frontier
    level = 0
    while frontier.limit(1).count() > 0:
        level += 1
        nxt = frontier.join(adj, frontier["v"] == adj["src"]).select(c("dst").alias("v")).distinct()
        nxt = nxt.join(reached, "v", "left_anti").select("v", F.lit(level).alias("hops"))
        frontier = _materialize(nxt)
        reached = _materialize(reached.unionByName(frontier))
    return verts.join(reached, "v", "left").select(
        c("v").alias("station_code"), F.col("hops").cast("int").alias("hops"))


def weighted_moves(moves: DataFrame) -> DataFrame:
    """Directed edge weights: services moving from ``src`` to ``dst``."""
    return moves.groupBy("src", "dst").agg(F.count_distinct("service_id").alias("w"))


def page_rank(weights: DataFrame, damping: float = DAMPING, tol: float = 1e-12,
              checkpoint_every: int = 10) -> DataFrame:
    """Stationary scores of the damped random walk over weighted directed edges.

    score(v) = (1-d)/N + d * (sum of score(u) w(u,v) / W(u) over in-edges
    + dangling mass / N).  Every vertex also gets a zero-weight edge to
    itself that carries its old score and dangling flag, so a round reads
    the previous scores once: one join and one aggregation.  Rounds are
    cached and checkpointed every ``checkpoint_every`` rounds, which keeps
    lineage short; one small action per round returns the L1 change and the
    next dangling mass.  Iterates until the L1 change is below ``tol``; without
    edges there are no scores.
    """
    weights = _materialize(weights)
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_weight"))
    verts = _materialize(weights.select(c("src").alias("v")).unionByName(
        weights.select(c("dst").alias("v"))).distinct()
        .join(out_w.select(c("src").alias("v"), F.lit(False).alias("dangling")), "v", "left")
        .select("v", F.coalesce("dangling", F.lit(True)).alias("dangling")))
    moves = weights.join(out_w, "src").select(
        "src", "dst", (c("w") / c("out_weight")).alias("p"), F.lit(False).alias("self"))
    selves = verts.select(c("v").alias("src"), c("v").alias("dst"), F.lit(0.0).alias("p"),
                          F.lit(True).alias("self"))
    edges = _materialize(moves.unionByName(selves))
    n, dangling_count = verts.agg(F.count(F.lit(1)), F.count(F.when(c("dangling"), 1))).first()
    if not n:
        return verts.select(c("v").alias("station_code"), F.lit(0.0).alias("score"))
    scores = verts.select("v", "dangling", F.lit(1.0 / n).alias("score"))
    dangling_mass = dangling_count / n
    previous = None
    for round_no in count(1):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        flows = scores.join(edges, scores["v"] == edges["src"]).groupBy(c("dst").alias("v")).agg(
            F.sum(c("score") * c("p")).alias("inflow"),
            F.max(F.when(c("self"), c("score"))).alias("old"),
            F.max(F.when(c("self"), c("dangling"))).alias("dangling"))
        new = flows.select("v", "dangling", "old",
                           (F.lit(base) + F.lit(damping) * c("inflow")).alias("score"))
        new = _materialize(new) if round_no % checkpoint_every == 0 else new.cache()
        delta, dangling_mass = new.agg(F.sum(F.abs(c("score") - c("old"))),
                                       F.sum(F.when(c("dangling"), c("score")))).first()
        dangling_mass = dangling_mass or 0.0
        if previous is not None:
            previous.unpersist()
        previous = new
        scores = new.drop("old")
        if delta < tol:
            break
    return scores.select(c("v").alias("station_code"), "score")


def busiest_station(silver: DataFrame) -> DataFrame:
    """One-row DataFrame (``hub``): the non-NULL code with most rows, ties to the smaller code."""
    counts = silver.where(c("stop_station_code").isNotNull()).groupBy("stop_station_code") \
        .agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(c("n").desc(), c("stop_station_code")).limit(1) \
        .select(c("stop_station_code").alias("hub"))


_ADJ_SQL = f"""
SELECT station_a AS src, station_b AS dst FROM ({STATION_NETWORK_EDGES_SQL}) e0
UNION SELECT station_b, station_a FROM ({STATION_NETWORK_EDGES_SQL}) e1
"""

# Reference SQL: reachability closure over the undirected network.
NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE adj AS ({_ADJ_SQL}),
reach(v, w) AS (SELECT DISTINCT src, src FROM adj
                UNION SELECT r.v, a.dst FROM reach r JOIN adj a ON r.w = a.src),
comp AS (SELECT v, min(w) AS component_id FROM reach GROUP BY v)
SELECT v AS station_code, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
"""

# Reference SQL: breadth-first levels from the station with most silver rows.
HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE adj AS ({_ADJ_SQL}),
hub AS (SELECT stop_station_code AS hub FROM ({SILVER_STOPS_SQL}) s WHERE stop_station_code IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
verts AS (SELECT DISTINCT src AS v FROM adj),
bfs(v, d) AS (SELECT hub, 0 FROM hub WHERE hub IN (SELECT v FROM verts)
              UNION SELECT a.dst, b.d + 1 FROM bfs b JOIN adj a ON b.v = a.src
              WHERE b.d < (SELECT count(*) FROM verts)),
best AS (SELECT v, min(d) AS hops FROM bfs GROUP BY v)
SELECT verts.v AS station_code, (SELECT hub FROM hub) AS hub_code, CAST(best.hops AS INTEGER) AS hops
FROM verts LEFT JOIN best USING (v)
"""
