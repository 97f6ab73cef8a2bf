"""Learning from stop history: late-arrival risk and short on-time forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions import calendar as cal
from railpulse.functions.measures import count_if
from railpulse.session import shared_dir

c = F.col
LATE_MIN = 5
TRAIN_BEFORE = date(2025, 7, 1)
SMOOTHING = 20.0

# Schedule attributes a prediction may use: known before the train runs.
RISK_FEATURES = ["service_type", "service_company", "stop_station_code", "service_train_number",
                 "arrival_hour", "weekday", "month"]


def risk_rows(silver: DataFrame) -> DataFrame:
    """Non-cancelled arrivals with a known delay, their label and schedule attributes."""
    local = cal.local_wall_clock(c("stop_arrival_time"))
    return silver.where(~c("stop_arrival_cancelled") & c("stop_arrival_delay").isNotNull()).select(
        "stop_id", "service_date", "service_type", "service_company", "stop_station_code",
        "service_train_number",
        F.hour(local).alias("arrival_hour"), F.dayofweek("service_date").alias("weekday"),
        F.month("service_date").alias("month"),
        (c("stop_arrival_delay") > LATE_MIN).cast("double").alias("label"))


def target_encode(train: DataFrame, rows: DataFrame, features: list[str],
                  smoothing: float = SMOOTHING) -> DataFrame:
    """Replace each attribute by the log-odds of its smoothed late share in ``train``.

    Shares are aggregated per attribute value (map-side combined) and joined
    back; unseen values and NULLs fall back to the overall share.
    """
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    out = rows
    for f in features:
        stats = train.groupBy(f).agg(
            ((F.sum("label") + F.lit(smoothing * prior)) / (F.count(F.lit(1)) + F.lit(smoothing)))
            .alias(f"_{f}_rate"))
        out = out.join(stats, out[f].eqNullSafe(stats[f]), "left").drop(stats[f])
        rate = F.coalesce(c(f"_{f}_rate"), F.lit(prior))
        out = out.withColumn(f"enc_{f}", F.log(rate / (F.lit(1.0) - rate))).drop(f"_{f}_rate")
    return out


def delay_risk_model(silver: DataFrame, train_before: date = TRAIN_BEFORE) -> DataFrame:
    """Probability that an arrival is more than five minutes late, from schedule attributes.

    Trains a logistic regression on target-encoded attributes over stops
    dated before ``train_before`` and scores every stop from that date on.
    """
    shared_dir(silver.sparkSession)
    rows = risk_rows(silver).checkpoint(eager=True)  # parsed once for all attributes
    in_past = c("service_date") < F.lit(train_before)
    enc_cols = [f"enc_{f}" for f in RISK_FEATURES]
    encoded = target_encode(rows.where(in_past), rows, RISK_FEATURES).checkpoint(eager=True)
    train_enc, score_enc = encoded.where(in_past), encoded.where(~in_past)
    features = VectorAssembler(inputCols=enc_cols, outputCol="features").transform(train_enc)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50).fit(features)
    # A fitted model holds on to its session, which cannot be sent to executors once
    # the session has observed a write; its coefficients can.
    log_odds = F.lit(float(model.intercept))
    for name, weight in zip(enc_cols, model.coefficients):
        log_odds = log_odds + c(name) * F.lit(float(weight))
    return score_enc.select(
        "stop_id", "service_date", (F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))).alias("late_probability"))


def station_baseline_risk(silver: DataFrame, train_before: date = TRAIN_BEFORE) -> DataFrame:
    """Reference scorer: each stop scored by its station's late share in training."""
    rows = risk_rows(silver)
    train = rows.where(c("service_date") < F.lit(train_before))
    score = rows.where(c("service_date") >= F.lit(train_before))
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    shares = train.groupBy("stop_station_code").agg(F.avg("label").alias("share"))
    return score.join(shares, score["stop_station_code"].eqNullSafe(shares["stop_station_code"]), "left") \
        .select("stop_id", "service_date", "label",
                F.coalesce("share", F.lit(prior)).alias("late_probability"))


# ---------------------------------------------------------------- forecast

FORECAST_DAYS = 7
#: Days after which an observation counts for half.
HALF_LIFE_DAYS = 28


def daily_station_pct(domestic_facts: DataFrame) -> DataFrame:
    """Daily arrival on-time percentage per station from its fact rows (double)."""
    den = F.count("stop_arrival_time") - count_if(c("stop_arrival_cancelled"))
    return domestic_facts.groupBy("station_code", "full_date").agg(
        F.when(den != 0, F.lit(100.0) * count_if(c("is_on_time_arrival")) / den).alias("pct")) \
        .where(c("pct").isNotNull())


def on_time_forecast(daily: DataFrame, days: int = FORECAST_DAYS,
                     half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Next ``days`` days of on-time percentage per station after the last day in the data.

    The forecast blends the station's level with its weekday effect (mean per
    weekday minus the level), shrunk toward zero when a weekday has few
    observations.  All history counts, older days for less: an observation
    loses half its weight every ``half_life`` days.  Everything is per-station aggregation.
    """
    last = daily.agg(F.max("full_date").alias("last_date"))  # one row
    weighted = daily.crossJoin(F.broadcast(last)).withColumn(
        "w", F.pow(F.lit(0.5), F.datediff("last_date", "full_date") / F.lit(half_life)))
    mean = F.sum(c("w") * c("pct")) / F.sum("w")
    level = weighted.groupBy("station_code", "last_date").agg(
        mean.alias("level"), F.count(F.lit(1)).alias("history_days"))
    weekday = weighted.groupBy("station_code", F.dayofweek("full_date").alias("weekday")).agg(
        mean.alias("wd_mean"), F.count(F.lit(1)).alias("wd_n"))
    horizon = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon")) \
        .withColumn("forecast_date", F.date_add(c("last_date"), c("horizon"))) \
        .withColumn("weekday", F.dayofweek("forecast_date"))
    joined = horizon.join(weekday, ["station_code", "weekday"], "left")
    shrink = c("wd_n") / (c("wd_n") + F.lit(2.0))
    effect = F.coalesce((c("wd_mean") - c("level")) * shrink, F.lit(0.0))
    value = F.least(F.greatest(c("level") + effect, F.lit(0.0)), F.lit(100.0))
    return joined.select("station_code", "forecast_date", c("horizon").cast("int"),
                         value.alias("forecast_on_time_pct"), "history_days")
