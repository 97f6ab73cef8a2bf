"""Lasting shifts, confidence bounds, joint cancellations and misspelled names against plain versions."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np

from railpulse.operators import matches, trends
from railpulse.plans import reports
from railpulse.plans.star import StarSchema
from railpulse.session import shared_dir
from tests.compare import assert_same


def every_cut(values, shortest):
    """The cheapest of all ways to cut a series; ties as the library settles them."""
    n, found = len(values), []
    price = np.mean(np.diff(values) ** 2) * math.log(n) if n > 1 else 0
    for count in range(n // shortest if n >= 2 * shortest else 1):
        for inner in itertools.combinations(range(shortest, n), count):
            bounds = [0, *inner, n]
            parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
            if count == 0 or min(map(len, parts)) >= shortest:
                found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * count, 6), count, bounds[:-1]))
    return min(found)[2]


def test_best_cuts_equal_trying_all():
    rng = np.random.default_rng(8)
    for n in [1, 5, 6, *range(7, 19)] * 3:
        values = np.repeat(rng.integers(0, 100, n // 4 + 1), 4)[:n] + rng.integers(0, 9, n).astype(float)
        assert trends.best_cuts(values, 3) == every_cut(values, 3)
    assert trends.best_cuts(np.full(100, 50.0)) == [0]
    assert trends.best_cuts(np.repeat([90.0, 60.0, 90.0], 40)) == [0, 40, 80]


def test_shifts_cover_every_day(spark, odd):
    found = defaultdict(list)
    for r in reports.punctuality_shifts(spark, odd).orderBy("period_start").collect():
        found[r.stop_station_code].append(r)
    days = Counter()
    for r in StarSchema(spark, odd).silver_stops.where("NOT stop_arrival_cancelled AND stop_station_code IS NOT NULL").select(
            "stop_station_code", "service_date").distinct().collect():
        days[r.stop_station_code] += 1
    assert {k: sum(r.days for r in v) for k, v in found.items()} == days
    for rows in found.values():
        assert rows[0].change is None and all(a.period_end < b.period_start for a, b in zip(rows, rows[1:]))
        assert all(abs(b.mean_pct - a.mean_pct - b.change) < 1e-9 for a, b in zip(rows, rows[1:]))


STOPS = ("service_company string, service_id long, service_date date, stop_arrival_cancelled boolean, is_on_time_arrival boolean")


def test_confidence_bounds_cover_the_true_share(spark):
    rng, rows, truth = random.Random(2), [], 0.8
    for operator in range(120):  # made-up operators whose trains are all late or all punctual together
        for service in range(80):
            late = rng.random() > truth
            rows += [(f"o{operator}", service, dt.date(2024, 3, 1), False, not late)] * rng.randint(1, 9)
    rows += [(None, 1, dt.date(2024, 3, 1), False, True), (None, 2, dt.date(2024, 3, 1), True, False)]
    stops = spark.createDataFrame(rows, STOPS)
    found = {r.service_company: r for r in trends.on_time_confidence(stops).collect()}
    assert found == {r.service_company: r for r in trends.on_time_confidence(stops.repartition(5)).collect()}
    alone = found.pop(None)
    assert (alone.arrivals, alone.services, alone.ci_low, alone.ci_high) == (1, 1, 100, 100)
    assert 0.88 <= sum(r.ci_low <= 100 * truth <= r.ci_high for r in found.values()) / len(found) <= 1
    services = defaultdict(Counter)
    for company, service, _, _, on_time in rows:
        services[company, service][on_time] += 1
    for name, r in found.items():
        p = r.on_time_pct / 100
        e = 100 * math.sqrt(sum((n[True] - p * n.total()) ** 2 for (co, _), n in services.items() if co == name)) / r.arrivals
        assert abs(r.ci_low - (r.on_time_pct - 1.96 * e)) <= 0.7 * e and abs(r.ci_high - (r.on_time_pct + 1.96 * e)) <= 0.7 * e


def test_change_drivers_match_sql_and_add_up(spark, odd):
    found = reports.punctuality_change_drivers(spark, odd)
    assert_same(found, odd, trends.PUNCTUALITY_CHANGE_DRIVERS_SQL)
    share = {}
    for r in StarSchema(spark, odd).silver_stops.where("NOT stop_arrival_cancelled").selectExpr(
            "date_format(service_date, 'yyyy-MM') m", "int(is_on_time_arrival) k").groupBy("m").avg("k").collect():
        share[r.m] = 100 * r[1]
    parts = defaultdict(float)
    for r in found.collect():
        parts[r.year_month] += r.rate_effect + r.mix_effect
    for month, change in parts.items():
        before = (dt.date.fromisoformat(month + "-01") - dt.timedelta(days=1)).strftime("%Y-%m")
        assert abs(share[month] - share[before] - change) < 1e-6


def test_joint_cancellations_equal_counting_all_sets(spark):
    shared_dir(spark)
    rng, rows, hours = random.Random(6), [], defaultdict(set)
    for hour in range(200):  # made-up disruptions: some stations fail together
        hit = set(rng.sample("ABCDEFGH", rng.randint(0, 3))) | (set("CEF") if rng.random() < .1 else set())
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
        for station in hit:
            hours[station].add(hour)
            rows += [(station, None, at + dt.timedelta(minutes=59), False, True), (station, at, None, True, False)]
        rows += [("Z", at, at, False, False), (None, at, at, True, True), ("A", None, None, True, True)]
    current = spark.createDataFrame(rows, "stop_station_code string, stop_arrival_time timestamp, stop_departure_time timestamp,"
                                    " stop_arrival_cancelled boolean, stop_departure_cancelled boolean")
    total, expected = len(set().union(*hours.values())), {}
    for size in (2, 3):
        for group in itertools.combinations(sorted(hours), size):
            n = len(set.intersection(*(hours[s] for s in group)))
            if n >= 5:
                lift = n / total / math.prod(len(hours[s]) / total for s in group)
                expected[(*group, None)[:3]] = (n, round(lift, 9))
    found = matches.joint_cancellations(current, min_hours=5).collect()
    assert {(r.station_a, r.station_b, r.station_c): (r.hours, round(r.lift, 9)) for r in found} == expected
    assert len(found) == len(expected) and any(r.station_c for r in found)
    assert matches.joint_cancellations(current.limit(0)).count() == 0


def typos(a, b):
    """Edit distance by the plain table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_names_equal_comparing_all(spark):
    rng = random.Random(1)
    known = ["Aa", "Ede", "Epe", "Ypres", "Düren", "Zürich HB", "'s-Hertogenbosch", "Den Haag HS", "Den Haag CS"]
    names = [None, "", "  ", "x", "é", "DEN HAAG CS ", "Den Haag XS", "d" * 5000, *known]
    for name in known * 12:  # made-up typing errors
        letters = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "e", "ü"])
        names.append("".join(letters) + rng.choice(["", " "]))
    raw = spark.createDataFrame([(n,) for n in names], "stop_station_name string")
    stations = spark.createDataFrame([(n,) for n in [*known, "EDE "]], "name_long string")
    plain, treated = {k.lower() for k in known}, Counter(n.strip(" ").lower() for n in names if n and n.strip(" "))
    expected = {}
    for name in set(treated) - plain:
        near = defaultdict(list)
        for k in plain if len(name) < 100 else ():
            near[typos(name, k)].append(k)
        best = min(near, default=9)
        expected[name] = (treated[name], best, len(near[best]), near[best][0] if len(near[best]) == 1 else None) \
            if best <= 2 else (treated[name], None, 0, None)
    found = {r.stop_name: tuple(r)[1:] for r in matches.misspelled_station_names(raw, stations).collect()}
    assert found == expected


def test_match_jobs_run_on_delivered_stops(spark, odd):
    names = reports.misspelled_station_names(spark, odd)
    assert names.count() == names.select("stop_name").distinct().count()
    assert reports.joint_cancellations(spark, odd).where("hours < 3").count() == 0
