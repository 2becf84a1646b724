"""Learned views checked by their purpose: known outages, an exact trend, held-out accuracy."""

from datetime import date, datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from repopulse.operators import models
from repopulse.session import configure
from repopulse.sources import tables


def test_missing_hours_are_outages(spark, data_root):
    configure(spark)
    out = models.hourly_volume_anomalies(tables.archive_lines(spark, f"{data_root}/sf0.1"))
    day = out.filter(F.to_date("hour_start") == date(2024, 3, 10)).select("status").distinct().collect()
    assert [r["status"] for r in day] == ["outage"]
    gap = out.filter((F.col("hour_start") >= datetime(2024, 4, 2, 3)) & (F.col("hour_start") < datetime(2024, 4, 2, 6)))
    assert {r["status"] for r in gap.collect()} == {"outage"}
    assert out.filter("status = 'normal'").count() > out.count() * 0.8


def test_linear_history_is_extended(spark):
    configure(spark)
    rows = [("r/lin", date(2024, 1, 1 + 7 * i), 10 * (i + 1)) for i in range(4)] + [("r/one", date(2024, 1, 22), 5)]
    series = spark.createDataFrame(rows, "repo_name string, week_start date, events long")
    got = {r["repo_name"]: r for r in models.forecast_next_week(series).collect()}
    assert abs(got["r/lin"]["forecast"] - 50.0) < 1e-9 and got["r/lin"]["next_week_start"] == date(2024, 1, 29)
    assert got["r/one"]["forecast"] == 5.0


def test_weekly_series_fills_gaps(spark, sf0001):
    configure(spark)
    s = models.weekly_series(tables.stored_events(spark, sf0001))
    per_repo = s.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n"), F.min("week_start").alias("a"), F.max("week_start").alias("b"))
    for r in per_repo.collect():
        assert r["n"] == (r["b"] - r["a"]).days // 7 + 1


def test_bot_scores_beat_chance_on_held_out_accounts(spark, data_root):
    configure(spark)
    feats = models.account_features(tables.stored_events(spark, f"{data_root}/sf0.1")).checkpoint()
    train = feats.filter(F.pmod(F.xxhash64("actor_login"), F.lit(2)) == 0)
    test = feats.filter(F.pmod(F.xxhash64("actor_login"), F.lit(2)) == 1)
    model = models.bot_model(train)
    scored = model.transform(test).withColumn("label", F.col("marked_bot").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc > 0.7, auc
    assert scored.select(vector_to_array("probability")[1].alias("p")).filter("p < 0 or p > 1").count() == 0


def test_every_repository_gets_a_profile(spark, sf001):
    configure(spark)
    events = tables.stored_events(spark, sf001)
    out = models.repo_type_mix_clusters(events)
    named = events.filter("repo_name is not null and repo_name <> ''").select("repo_name").distinct()
    assert out.count() == named.count()
    assert out.select("cluster").distinct().count() <= 4
    assert out.filter("dominant_share < 0 or dominant_share > 1").count() == 0


def test_forecast_beats_the_last_value_on_held_out_weeks(spark, data_root):
    configure(spark)
    series = models.weekly_series(tables.stored_events(spark, f"{data_root}/sf0.1")).checkpoint()
    weeks = [r["week_start"] for r in series.select("week_start").distinct().orderBy("week_start").collect()]
    ours = naive = 0.0
    for week in weeks[-4:]:
        before = series.filter(F.col("week_start") < week)
        last = before.groupBy("repo_name").agg(F.max_by("events", "week_start").alias("last"))
        both = models.forecast_next_week(before).join(last, "repo_name").join(series.filter(F.col("week_start") == week), "repo_name")
        a, b = both.agg(F.sum(F.pow(F.col("forecast") - F.col("events"), 2)), F.sum(F.pow(F.col("last") - F.col("events"), 2))).first()
        ours, naive = ours + a, naive + b
    assert ours < naive, (ours, naive)


def test_quiet_hours_are_no_outages(spark, sf001):
    configure(spark)
    out = models.hourly_volume_anomalies(tables.archive_lines(spark, sf001))
    assert out.filter("status = 'outage' and abs(score) < 3.5 and baseline < 5").count() == 0
