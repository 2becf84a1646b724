"""Lateness of archive events by file hour, over a whole batch of kept events.

A kept event is late for a limit of L hours when its created_at is more than L hours before
the latest created_at among kept events of files of earlier hours. The streaming jobs
apply the same rule one micro-batch at a time; these batch forms give their final results
directly, e.g. to backfill or to check a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.operators.sessions import sessions


def with_prior_max(kept: DataFrame) -> DataFrame:
    """Add ``prior_max``: the latest created_at among rows of files of earlier hours."""
    per_hour = kept.groupBy("file_hour").agg(F.max("created_at").alias("_m"))
    # One row per file hour reaches this window.
    earlier = Window.orderBy("file_hour").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_hour.select("file_hour", F.max("_m").over(earlier).alias("prior_max"))
    return kept.join(F.broadcast(prior), "file_hour")


def is_late(hours: int) -> F.Column:
    threshold = F.timestamp_add("HOUR", F.lit(-hours), F.col("prior_max"))
    return F.col("prior_max").isNotNull() & (F.col("created_at") < threshold)


def late_rows(kept: DataFrame, hours: int = 2) -> DataFrame:
    rows = with_prior_max(kept).filter(is_late(hours))
    return rows.select(
        "file_name", "line_no", "event_id", "created_at", F.timestamp_add("HOUR", F.lit(-hours), F.col("prior_max")).alias("threshold")
    )


def on_time(kept: DataFrame, hours: int) -> DataFrame:
    return with_prior_max(kept).filter(~is_late(hours))


def hourly_type_counts(kept: DataFrame, hours: int = 2) -> DataFrame:
    rows = on_time(kept, hours)
    return rows.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def sliding_top_repositories(kept: DataFrame, hours: int = 24, top_n: int = 5) -> DataFrame:
    rows = on_time(kept, hours).filter(F.col("repo_name").isNotNull() & (F.col("repo_name") != ""))
    w = F.window(F.col("created_at").cast("timestamp"), "24 hours", "6 hours")
    counts = rows.groupBy(w.alias("w"), "repo_name").agg(F.count(F.lit(1)).alias("event_count"))
    counts = counts.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "repo_name", "event_count")
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("event_count"), F.asc("repo_name")))
    ranked = counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top_n)
    return ranked.select("window_start", "rank", "repo_name", "event_count")


def daily_active(kept: DataFrame, hours: int = 24) -> DataFrame:
    rows = on_time(kept, hours)
    login = F.col("actor_login")
    return rows.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(login.isNotNull() & (login != ""), login)).alias("active_actors"),
        F.count_distinct("repo_name").alias("active_repos"),
    )


def actor_sessions(kept: DataFrame, hours: int = 2) -> DataFrame:
    return sessions(on_time(kept, hours))
