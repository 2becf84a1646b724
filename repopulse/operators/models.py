"""Learned views of activity: weekly forecasts, hourly volume anomalies, bot scoring and
repository activity profiles.

Features are built with DataFrame aggregates; models are Spark ML estimators, so training
and scoring run in the executors and only model parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.expressions import file_hour, week_start
from repopulse.schema import BOT_SUFFIX


def _named(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


# -- weekly forecast -------------------------------------------------------------------------
def weekly_series(events: DataFrame) -> DataFrame:
    """Events per named repository and whole week, weeks without events filled with 0, from each
    repository's first week to the table's last. Weeks that the table covers in part are left out."""
    day = F.to_date("created_at")
    first = events.agg(F.trunc(F.date_add(F.min(day), 6), "week")).scalar()
    last = events.agg(F.date_sub(F.trunc(F.date_add(F.max(day), 1), "week"), 7)).scalar()
    week = week_start("created_at")
    whole = events.filter(_named("repo_name")).filter(week.between(first, last))
    weekly = whole.groupBy("repo_name", week.alias("week_start")).agg(F.count(F.lit(1)).alias("events"))
    spans = weekly.groupBy("repo_name").agg(F.min("week_start").alias("_first")).withColumn("_last", last)
    weeks = spans.select("repo_name", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return weeks.join(weekly, ["repo_name", "week_start"], "left").select(
        "repo_name", "week_start", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )


def forecast_next_week(series: DataFrame, half_life: float = 3.0) -> DataFrame:
    """Next week's events per repository from a least-squares line through all its weeks.

    A week weighs half as much as one ``half_life`` weeks later. Columns: repo_name,
    next_week_start, forecast (never below 0), recent_mean (weighted), trend_per_week and
    weeks_used. One week of history gives its value as the forecast.
    """
    last = series.groupBy("repo_name").agg(F.max("week_start").alias("_last"))
    aged = series.join(last, "repo_name").withColumn("_x", -F.datediff("_last", "week_start") / 7)
    w, x, y = F.pow(F.lit(2.0), F.col("_x") / half_life), F.col("_x"), F.col("events")
    sums = aged.groupBy("repo_name", "_last").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * y).alias("wy"), F.sum(w * x * x).alias("wxx"),
        F.sum(w * x * y).alias("wxy"), F.count(F.lit(1)).alias("weeks_used"),
    )
    mean = F.col("wy") / F.col("w")
    slope = F.when(F.col("weeks_used") > 1, F.expr("(w * wxy - wx * wy) / (w * wxx - wx * wx)"))
    forecast = F.coalesce(mean + slope * (1 - F.col("wx") / F.col("w")), mean)
    return sums.select(
        "repo_name",
        F.date_add("_last", 7).alias("next_week_start"),
        F.greatest(F.lit(0.0), forecast).alias("forecast"),
        mean.alias("recent_mean"),
        slope.alias("trend_per_week"),
        "weeks_used",
    )


def weekly_events_forecast(events: DataFrame, half_life: float = 3.0) -> DataFrame:
    return forecast_next_week(weekly_series(events), half_life)


# -- hourly volume anomalies -----------------------------------------------------------------
def hourly_volume(lines: DataFrame) -> DataFrame:
    """Lines per archive hour, collector folders merged, hours without files included as 0."""
    per_hour = lines.select(file_hour("file_name").alias("hour_start")).filter(F.col("hour_start").isNotNull())
    counts = per_hour.groupBy("hour_start").agg(F.count(F.lit(1)).alias("volume"))
    bounds = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return hours.join(counts, "hour_start", "left").select("hour_start", F.coalesce("volume", F.lit(0)).cast("long").alias("volume"))


def hourly_volume_anomalies(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Archive hours against a robust weekday-and-hour baseline (median and median absolute
    deviation over all such hours). Status: 'outage' for an hour far below the baseline, or
    without lines where a Poisson count of that mean is 0 less than once in a thousand hours;
    'burst' far above it, else 'normal'."""
    vol = hourly_volume(lines).withColumn("day_of_week", F.date_format("hour_start", "EEEE")).withColumn(
        "hour_of_day", F.hour("hour_start")
    )
    slot = ["day_of_week", "hour_of_day"]
    med = vol.groupBy(*slot).agg(F.percentile_approx("volume", 0.5, 10_000).alias("baseline"))
    dev = vol.join(med, slot).withColumn("_dev", F.abs(F.col("volume") - F.col("baseline")))
    mad = dev.groupBy(*slot).agg(F.percentile_approx("_dev", 0.5, 10_000).alias("_mad"))
    scored = dev.join(mad, slot).withColumn("spread", F.greatest(F.col("_mad") * 1.4826, F.lit(1.0)))
    score = (F.col("volume") - F.col("baseline")) / F.col("spread")
    status = F.when(((F.col("volume") == 0) & (F.exp(-F.col("baseline")) < 0.001)) | (score < -threshold), "outage").when(score > threshold, "burst").otherwise("normal")
    return scored.select(
        "hour_start", "day_of_week", "hour_of_day", "volume", F.col("baseline").cast("double").alias("baseline"), "spread",
        score.alias("score"), status.alias("status"),
    ).orderBy("hour_start")


# -- bot scoring -----------------------------------------------------------------------------
FEATURES = ["log_events", "log_repos", "types", "push_share", "log_events_per_day", "hours_active", "weekend_share", "top_repo_share"]


def account_features(events: DataFrame) -> DataFrame:
    """Activity features per account (login not NULL and not ''), with ``marked_bot``."""
    named = events.filter(_named("actor_login"))
    per_repo = named.groupBy("actor_login", "repo_name").agg(F.count(F.lit(1)).alias("_n"))
    top_repo = per_repo.groupBy("actor_login").agg(F.max("_n").alias("_top"))
    weekend = F.col("day_of_week").isin("Saturday", "Sunday")
    base = named.groupBy("actor_login").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_distinct("repo_name").alias("_repos"),
        F.count_distinct("event_type").alias("types"),
        (F.count_if(F.col("event_type") == "PushEvent") / F.count(F.lit(1))).alias("push_share"),
        F.count_distinct(F.to_date("created_at")).alias("_days"),
        F.count_distinct("hour_of_day").alias("hours_active"),
        (F.count_if(weekend) / F.count(F.lit(1))).alias("weekend_share"),
    )
    feats = base.join(top_repo, "actor_login").select(
        "actor_login",
        F.col("actor_login").endswith(BOT_SUFFIX).alias("marked_bot"),
        F.log1p("_events").alias("log_events"),
        F.log1p("_repos").alias("log_repos"),
        F.col("types").cast("double").alias("types"),
        "push_share",
        F.log1p(F.col("_events") / F.col("_days")).alias("log_events_per_day"),
        F.col("hours_active").cast("double").alias("hours_active"),
        "weekend_share",
        (F.col("_top") / F.col("_events")).alias("top_repo_share"),
        F.col("_events").alias("events"),
    )
    return feats


def bot_model(features: DataFrame):
    """Logistic regression from account features to the bot mark, classes weighted to balance."""
    rate = features.agg(F.avg(F.col("marked_bot").cast("double"))).first()[0] or 0.0
    weighted = features.withColumn("label", F.col("marked_bot").cast("double")).withColumn(
        "weight", F.when(F.col("marked_bot"), F.lit(0.5 / max(rate, 1e-9))).otherwise(F.lit(0.5 / max(1 - rate, 1e-9)))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=100),
        ]
    )
    return pipeline.fit(weighted)


def bot_account_classifier(events: DataFrame) -> DataFrame:
    """Score every account for automated behaviour, learned from accounts marked with the bot suffix."""
    feats = account_features(events).checkpoint()
    model = bot_model(feats)
    scored = model.transform(feats)
    return scored.select(
        "actor_login", "marked_bot", "events", vector_to_array("probability")[1].alias("bot_score"),
        (vector_to_array("probability")[1] >= 0.5).alias("predicted_bot"),
    )


# -- activity profiles -----------------------------------------------------------------------
PROFILE_OF_TYPE = {
    "PushEvent": "push-heavy",
    "PullRequestEvent": "review-heavy",
    "PullRequestReviewEvent": "review-heavy",
    "PullRequestReviewCommentEvent": "review-heavy",
    "WatchEvent": "star-driven",
    "ForkEvent": "fork-driven",
    "IssuesEvent": "issue-driven",
    "IssueCommentEvent": "issue-driven",
}


def type_shares(events: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per named repository: its events and the share of each event type, null types as 'other'."""
    named = events.filter(_named("repo_name")).withColumn("_kind", F.coalesce("event_type", F.lit("other")))
    # Event types are a short vocabulary of the source, so one row for each comes here.
    kinds = sorted(r["_kind"] for r in named.select("_kind").distinct().collect())
    per = named.groupBy("repo_name").pivot("_kind", kinds).agg(F.count(F.lit(1))).fillna(0)
    total = sum((F.col(f"`{k}`") for k in kinds), F.lit(0))
    return per.select("repo_name", total.alias("events"), *[(F.col(f"`{k}`") / total).alias(f"share_{i}") for i, k in enumerate(kinds)]), kinds


def repo_type_mix_clusters(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster repositories by their event type mix; each cluster is named by the type that
    weighs most in its centre (push-heavy, review-heavy, star-driven, issue-driven, ...)."""
    shares, kinds = type_shares(events)
    cols = [f"share_{i}" for i in range(len(kinds))]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(shares).checkpoint()
    n = data.count()
    if n == 0:
        return events.sparkSession.createDataFrame([], "repo_name string, events long, cluster int, profile string, dominant_share double")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    names = []
    for i, centre in enumerate(model.clusterCenters()):
        top = max(range(len(kinds)), key=lambda j: centre[j])
        names.append((i, PROFILE_OF_TYPE.get(kinds[top], f"{kinds[top]}-heavy"), kinds[top]))
    labels = events.sparkSession.createDataFrame(names, "cluster int, profile string, _dominant string")
    scored = model.transform(data).join(F.broadcast(labels), "cluster")
    dominant = F.greatest(*[F.col(c) for c in cols])
    return scored.select("repo_name", "events", F.col("cluster").cast("int"), "profile", dominant.alias("dominant_share"))
