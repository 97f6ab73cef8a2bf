"""Whether punctuality really changed: lasting shifts, their causes, and what chance alone explains.

Stops are first counted by day, month or service, which Spark does before the
shuffle.  Only these counts reach the steps that need a whole series at once.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.measures import count_if, n_rows, share_pct
from railpulse.operators.silver import SILVER_STOPS_SQL

c = F.col
MIN_PERIOD_DAYS = 28
#: Costs of two ways to cut a series that differ by less count as equal.
SAME_COST = 1e-6
DRAWS = 2000


def best_cuts(values: np.ndarray, shortest: int = MIN_PERIOD_DAYS) -> list[int]:
    """Starts of the periods with the least cost.

    The cost is the squared deviation from each period's mean, plus a price for
    every period after the first that grows with the day-to-day noise.  Of equal
    costs, fewer periods win, then the earlier start.  ``rest[i]`` is the least
    cost from place i on, found from the end of the series to its beginning.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    price = np.mean(np.diff(values) ** 2) * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred ** 2))
    rest, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    rest[n] = -price
    for i in range(n - shortest, -1, -1):
        ends = np.append(np.arange(i + shortest, n - shortest + 1), n)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        costs = spread + price + rest[ends]
        equal = ends[costs < costs.min() + SAME_COST]
        end = equal[np.argmin(periods[equal])]
        rest[i], periods[i], following[i] = costs[ends == end][0], periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def punctuality_shifts(stops: DataFrame, shortest: int = MIN_PERIOD_DAYS) -> DataFrame:
    """Periods between the dates on which a station's daily on-time share changed for good.

    A station's task holds one number for each day, whatever the number of stops.
    """
    running = n_rows() - count_if(c("stop_arrival_cancelled"))
    days = stops.where("stop_station_code IS NOT NULL").groupBy("stop_station_code", "service_date").agg(
        share_pct(count_if(c("is_on_time_arrival")), F.nullif(running, F.lit(0))).alias("pct")).where("pct IS NOT NULL")

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("service_date")
        dates, values = days["service_date"].to_numpy(), days["pct"].to_numpy()
        starts = np.array(best_cuts(values, shortest))
        ends = np.append(starts[1:], len(values))
        means = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({
            "stop_station_code": days["stop_station_code"].iloc[0], "period_start": dates[starts], "period_end": dates[ends - 1],
            "days": ends - starts, "mean_pct": means, "change": pd.Series([None, *np.diff(means)], dtype="Float64")})

    return days.groupBy("stop_station_code").applyInPandas(
        cut, "stop_station_code string, period_start date, period_end date, days long, mean_pct double, change double")


def on_time_confidence(stops: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Monthly on-time share of each operator, with the bounds that chance puts around it.

    The stops of a train are late together, so whole services are drawn anew with
    replacement.  Services with equal numbers of arrivals and of punctual ones
    are interchangeable.  A draw therefore only decides how many of each kind
    come, and its work does not grow with the number of services.
    """
    month = F.date_format("service_date", "yyyy-MM").alias("year_month")
    services = stops.where(~c("stop_arrival_cancelled")).groupBy(month, "service_company", "service_id").agg(
        n_rows().alias("arrivals"), count_if(c("is_on_time_arrival")).alias("on_time"))
    kinds = services.groupBy("year_month", "service_company", "arrivals", "on_time").agg(n_rows().alias("services"))

    def bounds(kinds: pd.DataFrame) -> pd.DataFrame:
        kinds = kinds.sort_values(["arrivals", "on_time"])
        month, company = kinds["year_month"].iloc[0], kinds["service_company"].iloc[0]
        arrivals, on_time, services = (kinds[x].to_numpy() for x in ("arrivals", "on_time", "services"))
        rng = np.random.default_rng(zlib.crc32(f"{month} {company}".encode()))
        drawn = rng.multinomial(services.sum(), services / services.sum(), draws)
        low, high = np.quantile(100.0 * (drawn @ on_time) / (drawn @ arrivals), [0.025, 0.975])
        total = (services * arrivals).sum()
        return pd.DataFrame({
            "year_month": [month], "service_company": [company], "arrivals": [total], "services": [services.sum()],
            "on_time_pct": [100.0 * (services * on_time).sum() / total], "ci_low": [low], "ci_high": [high]})

    return kinds.groupBy("year_month", "service_company").applyInPandas(
        bounds, "year_month string, service_company string, arrivals long, services long, on_time_pct double, ci_low double, ci_high double")


def punctuality_change_drivers(stops: DataFrame) -> DataFrame:
    """What each operator and service type added to the change of the on-time share since the month before.

    ``rate_effect`` is the part that comes from better or worse running,
    ``mix_effect`` the part that comes from more or fewer of these trains.
    Over a month they add up to the whole change.
    """
    month = F.trunc("service_date", "month").alias("month")
    groups = stops.where(~c("stop_arrival_cancelled")).groupBy(month, "service_company", "service_type").agg(
        n_rows().alias("n"), count_if(c("is_on_time_arrival")).alias("k"))
    # every month counts twice: for itself and as the month before the next
    roles = F.explode(F.array(F.struct(c("month").alias("month"), F.lit(1).alias("now")),
                              F.struct(F.add_months("month", 1).alias("month"), F.lit(0).alias("now"))))

    def both(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.select("*", roles.alias("role")).groupBy("role.month", *keys).agg(*[
            F.sum(F.when(c("role.now") == now, c(x))).alias(f"{x}{now}") for x in ("n", "k") for now in (0, 1)])

    totals = both(groups.groupBy("month").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))).where(
        "n0 IS NOT NULL AND n1 IS NOT NULL").select(
        "month", *[c(f"{x}{now}").alias(f"all_{x}{now}") for x in ("n", "k") for now in (0, 1)])
    share = [F.coalesce(c(f"n{now}") / c(f"all_n{now}"), F.lit(0.0)) for now in (0, 1)]
    rate = [F.coalesce(share_pct(c(f"k{now}"), c(f"n{now}")), share_pct(c(f"k{1 - now}"), c(f"n{1 - now}"))) for now in (0, 1)]
    whole = [share_pct(c(f"all_k{now}"), c(f"all_n{now}")) for now in (0, 1)]
    return both(groups, "service_company", "service_type").join(totals, "month").select(
        F.date_format("month", "yyyy-MM").alias("year_month"), "service_company", "service_type",
        F.coalesce("n1", F.lit(0)).alias("arrivals"),
        ((rate[1] - rate[0]) * (share[0] + share[1]) / 2).alias("rate_effect"),
        ((share[1] - share[0]) * ((rate[0] + rate[1]) / 2 - (whole[0] + whole[1]) / 2)).alias("mix_effect"))


PUNCTUALITY_CHANGE_DRIVERS_SQL = f"""
WITH g AS (
    SELECT CAST(date_trunc('month', service_date) AS DATE) AS m, service_company AS co, service_type AS ty,
           count(*) AS n, 100.0 * count(*) FILTER (WHERE is_on_time_arrival) / count(*) AS r
    FROM ({SILVER_STOPS_SQL}) WHERE NOT stop_arrival_cancelled GROUP BY ALL),
t AS (SELECT m, sum(n) AS n, sum(n * r) / sum(n) AS r FROM g GROUP BY m),
months AS (
    SELECT a.m, a.n AS n1, a.r AS r1, b.n AS n0, b.r AS r0, b.m AS m0
    FROM t a JOIN t b ON b.m = a.m - INTERVAL 1 MONTH),
keys AS (
    SELECT DISTINCT months.*, co, ty FROM months JOIN g ON g.m IN (months.m, months.m0)),
e AS (
    SELECT strftime(k.m, '%Y-%m') AS year_month, k.co AS service_company, k.ty AS service_type,
           coalesce(a.n, 0) AS arrivals, coalesce(a.n / k.n1, 0) AS w1, coalesce(b.n / k.n0, 0) AS w0,
           coalesce(a.r, b.r) AS r1, coalesce(b.r, a.r) AS r0, (k.r0 + k.r1) / 2 AS r
    FROM keys k
    LEFT JOIN g a ON a.m = k.m AND a.co IS NOT DISTINCT FROM k.co AND a.ty IS NOT DISTINCT FROM k.ty
    LEFT JOIN g b ON b.m = k.m0 AND b.co IS NOT DISTINCT FROM k.co AND b.ty IS NOT DISTINCT FROM k.ty)
SELECT year_month, service_company, service_type, arrivals, (r1 - r0) * (w0 + w1) / 2 AS rate_effect,
       (w1 - w0) * ((r0 + r1) / 2 - r) AS mix_effect
FROM e
"""
