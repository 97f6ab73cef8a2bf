"""Risk model against its station baseline; forecast on a made-up series and held-out days."""

from datetime import date, timedelta

from pyspark.sql import Observation
from pyspark.sql import functions as F

from railpulse.operators import models, performance
from railpulse.plans import reports as jobs
from railpulse.plans.star import StarSchema


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_risk_model_beats_station_baseline(spark, sf001):
    # a session that has observed a query must still be able to score
    spark.range(3).observe(Observation("rows"), F.count(F.lit(1))).collect()
    silver = StarSchema(spark, sf001).silver_stops
    scored = models.delay_risk_model(silver)
    base = models.station_baseline_risk(silver)
    labels = {(r.stop_id, r.service_date): r.label for r in base.collect()}
    assert scored.count() == base.count() > 0
    model_pairs = [(r.late_probability, labels[(r.stop_id, r.service_date)]) for r in scored.collect()]
    base_pairs = [(r.late_probability, r.label) for r in base.collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in model_pairs)
    assert _auc(model_pairs) >= _auc(base_pairs) - 0.01


def test_forecast_reproduces_weekday_pattern(spark):
    start = date(2024, 1, 1)
    # made-up history: 90 on weekdays, 70 at weekends, for 12 weeks
    rows = [("X", start + timedelta(d), 70.0 if (start + timedelta(d)).weekday() >= 5 else 90.0)
            for d in range(84)]
    daily = spark.createDataFrame(rows, "station_code string, full_date date, pct double")
    out = {r.forecast_date: r.forecast_on_time_pct for r in models.on_time_forecast(daily).collect()}
    assert len(out) == 7
    weekend = [v for d, v in out.items() if d.weekday() >= 5]
    weekday = [v for d, v in out.items() if d.weekday() < 5]
    assert max(weekend) < min(weekday)
    assert all(0 <= v <= 100 for v in out.values())


def test_forecast_job_covers_each_station(spark, sf001):
    out = jobs.daily_on_time_forecast(spark, sf001)
    per_station = out.groupBy("station_code").count().collect()
    assert per_station and all(r["count"] == 7 for r in per_station)
    assert out.where((F.col("forecast_on_time_pct") < 0) | (F.col("forecast_on_time_pct") > 100)).count() == 0


def test_forecast_beats_station_mean_on_held_out_week(spark, sf001):
    from datetime import timedelta
    star = StarSchema(spark, sf001)
    daily = models.daily_station_pct(performance.domestic_station_facts(
        star.fact_stops, star.dim_date, star.dim_station)).cache()
    cut = daily.agg(F.max("full_date")).first()[0] - timedelta(days=7)
    history = daily.where(F.col("full_date") <= F.lit(cut))
    held_out = daily.where(F.col("full_date") > F.lit(cut)).withColumnRenamed("full_date", "forecast_date")
    forecast = models.on_time_forecast(history)
    means = history.groupBy("station_code").agg(F.avg("pct").alias("mean_pct"))
    scored = forecast.join(held_out, ["station_code", "forecast_date"]).join(means, "station_code")
    row = scored.agg(F.avg(F.abs(F.col("forecast_on_time_pct") - F.col("pct"))).alias("model"),
                     F.avg(F.abs(F.col("mean_pct") - F.col("pct"))).alias("baseline"),
                     F.count(F.lit(1)).alias("n")).first()
    assert row.n > 0 and row.model <= row.baseline * 1.02
