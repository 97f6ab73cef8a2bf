"""Graph algorithms against brute-force versions, approximate reports against exact bounds."""

import math
from collections import defaultdict, deque

import numpy as np

from railpulse.operators import network
from railpulse.plans import reports as jobs
from tests.compare import duck
from railpulse.operators import services, reports
from railpulse.operators.silver import SILVER_STOPS_SQL


def _edges(spark, src):
    return [(r.station_a, r.station_b) for r in jobs.station_network_edges(spark, src).collect()]


def test_components_and_hops_small_graph(spark):
    # two components, a chain long enough to need several rounds, and a lone pair
    pairs = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "E"), ("E", "F"), ("X", "Y"), ("B", "G")]
    edges = spark.createDataFrame(pairs, "station_a string, station_b string")
    comp = {r.station_code: (r.component_id, r.component_size)
            for r in network.connected_components(edges).collect()}
    assert comp["F"] == ("A", 7) and comp["Y"] == ("X", 2) and comp["G"] == ("A", 7)
    hops = {r.station_code: r.hops for r in network.hops_from(edges, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 2, "G": 2, "D": 3, "E": 4, "F": 5, "X": None, "Y": None}


def test_components_match_union_find(spark, odd):
    pairs = _edges(spark, odd)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.station_code: (r.component_id, r.component_size)
           for r in jobs.network_components(spark, odd).collect()}
    assert got == want


def test_hops_match_bfs(spark, odd):
    pairs = _edges(spark, odd)
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    con = duck(odd)
    hub = con.sql("SELECT stop_station_code FROM train_stops WHERE stop_actual_platform IS NOT NULL"
                  " AND stop_arrival_time IS NOT NULL AND stop_departure_time IS NOT NULL"
                  " AND stop_station_code IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1"
                  " LIMIT 1").fetchall()[0][0]
    dist = {hub: 0} if hub in adj else {}
    queue = deque(dist)
    while queue:
        v = queue.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    got = {r.station_code: (r.hub_code, r.hops) for r in jobs.hops_from_hub(spark, odd).collect()}
    assert got == {v: (hub, dist.get(v)) for v in adj}


def test_centrality_matches_power_iteration(spark, odd):
    moves = services.station_moves(services.current_stops(jobs._star(spark, odd).train_stops))
    weights = {(r.src, r.dst): r.w for r in network.weighted_moves(moves).collect()}
    nodes = sorted({v for e in weights for v in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[idx[a]] += w
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n) + 0.85 * score[out == 0].sum() / n
        for (a, b), w in weights.items():
            new[idx[b]] += 0.85 * score[idx[a]] * w / out[idx[a]]
        done = np.abs(new - score).sum() < 1e-14
        score = new
        if done:
            break
    got = {r.station_code: r.score for r in jobs.station_centrality(spark, odd).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - score[idx[v]]) < 1e-9


def test_approx_percentiles_within_rank_error(spark, odd):
    got = {(r.stop_station_code, r.year_month): r for r in
           jobs.approx_delay_percentiles(spark, odd).collect()}
    rows = duck(odd).sql(
        f"SELECT stop_station_code, strftime(service_date, '%Y-%m'), list_sort(list(stop_arrival_delay))"
        f" FROM ({SILVER_STOPS_SQL}) s WHERE stop_arrival_delay IS NOT NULL"
        f" AND stop_station_code IS NOT NULL GROUP BY 1, 2").fetchall()
    assert len(rows) == len(got)
    for code, ym, values in rows:
        r = got[(code, ym)]
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50_delay), (0.9, r.p90_delay), (0.99, r.p99_delay)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_unique_services_within_five_percent(spark, odd):
    got = {(r.stop_station_code, r.year_month): (r.stops, r.approx_services) for r in
           jobs.approx_unique_services(spark, odd).collect()}
    rows = duck(odd).sql(
        f"SELECT stop_station_code, strftime(service_date, '%Y-%m'), count(*), count(DISTINCT service_id)"
        f" FROM ({SILVER_STOPS_SQL}) s WHERE stop_station_code IS NOT NULL GROUP BY 1, 2").fetchall()
    assert len(rows) == len(got)
    for code, ym, stops, exact in rows:
        s, est = got[(code, ym)]
        assert s == stops and abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_are_the_true_top(spark, odd):
    got = jobs.heavy_hitter_delay_stations(spark, odd).collect()
    exact = duck(odd).sql(
        f"SELECT stop_station_code, sum(greatest(stop_arrival_delay, 0)) FROM ({SILVER_STOPS_SQL}) s"
        f" WHERE NOT stop_arrival_cancelled AND stop_arrival_delay IS NOT NULL"
        f" AND stop_station_code IS NOT NULL GROUP BY 1 ORDER BY 2 DESC").fetchall()
    totals = dict(exact)
    assert [r.rank for r in got] == list(range(1, min(10, len(exact)) + 1))
    tenth = exact[min(9, len(exact) - 1)][1]
    for r in got:
        assert abs(r.est_minutes - totals[r.stop_station_code]) <= 0.01 * totals[r.stop_station_code]
    must = {code for code, t in exact if t > 1.02 * tenth}
    assert must <= {r.stop_station_code for r in got}


def test_stratified_sample_is_repeatable_and_sized(spark, sf001):
    a = jobs.stratified_stop_sample(spark, sf001)
    b = jobs.stratified_stop_sample(spark, sf001)
    key = ["stop_id", "bronze_ingest_timestamp"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    sizes = {r.service_company: r.n for r in a.groupBy("service_company").count()
             .withColumnRenamed("count", "n").collect()}
    totals = {r.service_company: r.n for r in jobs._star(spark, sf001).silver_stops
              .groupBy("service_company").count().withColumnRenamed("count", "n").collect()}
    for company, n in totals.items():
        k = sizes.get(company, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_graph_queries_match_recursive_sql(spark, odd):
    from tests.compare import assert_same
    assert_same(jobs.network_components(spark, odd), odd, network.NETWORK_COMPONENTS_SQL)
    assert_same(jobs.hops_from_hub(spark, odd), odd, network.HOPS_FROM_HUB_SQL)
    assert_same(jobs.heavy_hitter_delay_stations(spark, odd), odd,
                reports.HEAVY_HITTER_DELAY_STATIONS_SQL)


def test_stops_are_numbered_within_their_service(spark):
    from datetime import datetime, timedelta
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    # made-up current stops: one service with 3,000 calls next to 50 small ones
    base = datetime(2024, 1, 1, 6, 0)
    rows = [(1, i, f"S{i % 97}", base + timedelta(minutes=i), i % 7, False) for i in range(3000)]
    rows += [(100 + k, 10_000 + 10 * k + j, f"S{j}", base + timedelta(minutes=j), j, j == 1)
             for k in range(50) for j in range(4)]
    rows.append((2, 99_999, "SX", None, 3, False))
    cur = spark.createDataFrame(rows, "service_id long, stop_id long, stop_station_code string, "
                                "stop_arrival_time timestamp, stop_departure_delay int, "
                                "stop_departure_cancelled boolean") \
        .withColumn("stop_departure_time", F.col("stop_arrival_time"))
    got = services.sequenced_stops(cur)
    order = [F.coalesce("stop_arrival_time", "stop_departure_time").asc_nulls_last(), F.col("stop_id")]
    w = Window.partitionBy("service_id").orderBy(*order)
    want = cur.select("stop_id", F.row_number().over(w).alias("seq"),
                      F.lag("stop_station_code").over(w).alias("prev"),
                      F.lag("stop_departure_delay").over(w).alias("pd"),
                      F.lag("stop_departure_cancelled").over(w).alias("pc"))
    a = {r.stop_id: (r.stop_seq, r.prev_station_code, r.prev_departure_delay, r.prev_departure_cancelled)
         for r in got.collect()}
    b = {r.stop_id: (r.seq, r.prev, r.pd, r.pc) for r in want.collect()}
    assert a == b


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    # made-up stops: one with 5,000 copies, and 3,000 single ones
    rows = spark.range(8000).selectExpr("greatest(id, 5000) AS stop_id", "'NS' AS service_company")
    drawn = reports.stratified_stop_sample(rows, 0.5)
    assert 2300 < drawn.where("stop_id = 5000").count() < 2700 and 1350 < drawn.where("stop_id > 5000").count() < 1650
    again = reports.stratified_stop_sample(rows.repartition(3), 0.5)
    assert sorted(r.stop_id for r in again.collect()) == sorted(r.stop_id for r in drawn.collect())


def test_centrality_without_moves_is_empty(spark):
    assert network.page_rank(spark.createDataFrame([], "src string, dst string, w long")).count() == 0
