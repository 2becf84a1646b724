"""Splitting each actor's activity into sessions separated by idle gaps.

A new session starts at an event whose gap to the actor's previous event exceeds the
limit; equal times share a session. The work is exact and partitioned by
(actor, gap-sized time bucket) rather than by actor, so one very active account is
spread over many tasks: the previous event across a bucket edge and the last session
start of earlier buckets come from windows over one row per (actor, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(events: DataFrame, key: str = "actor_login", ts: str = "created_at", gap_minutes: int = 30) -> DataFrame:
    """Map every (key, time) present to the start time (micros) of its session."""
    gap_us = gap_minutes * 60 * 1_000_000
    us = F.unix_micros(F.col(ts).cast("timestamp"))
    times = events.select(key, us.alias("_us")).distinct().withColumn("_b", F.floor(F.col("_us") / gap_us))
    in_bucket = Window.partitionBy(key, "_b").orderBy("_us")
    by_bucket = Window.partitionBy(key).orderBy("_b")
    times = times.withColumn("_prev", F.lag("_us").over(in_bucket))
    edges = times.groupBy(key, "_b").agg(F.max("_us").alias("_bmax"))
    edges = edges.withColumn("_prev_bmax", F.lag("_bmax").over(by_bucket))
    # The first time of each bucket compares with the last time of the previous non-empty bucket.
    times = times.join(edges.select(key, "_b", "_prev_bmax"), [key, "_b"])
    prev = F.coalesce("_prev", "_prev_bmax")
    starts = times.withColumn("_start", prev.isNull() | ((F.col("_us") - prev) > gap_us))
    starts = starts.withColumn(
        "_last_in", F.max(F.when(F.col("_start"), F.col("_us"))).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    carried = starts.groupBy(key, "_b").agg(F.max(F.when(F.col("_start"), F.col("_us"))).alias("_bstart"))
    carried = carried.withColumn("_carry", F.max("_bstart").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    out = starts.join(carried.select(key, "_b", "_carry"), [key, "_b"])
    return out.select(key, "_us", F.coalesce("_last_in", "_carry").alias("_session"))


def sessions(events: DataFrame, key: str = "actor_login", ts: str = "created_at", gap_minutes: int = 30) -> DataFrame:
    """One row per session: key, session_start, session_end, events and distinct repositories."""
    login = F.col(key)
    named = events.filter(login.isNotNull() & (login != "")).select(key, ts, "repo_name")
    mapping = session_starts(named, key, ts, gap_minutes)
    rows = named.withColumn("_us", F.unix_micros(F.col(ts).cast("timestamp"))).join(mapping, [key, "_us"])
    return rows.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_name").alias("repos"),
    ).select(key, "session_start", "session_end", "events", "repos")


ACTOR_SESSIONS_SQL = """
WITH t AS (
  SELECT actor_login, created_at, repo_name,
         lag(created_at) OVER (PARTITION BY actor_login ORDER BY created_at) AS prev
  FROM stored_events WHERE actor_login IS NOT NULL AND actor_login <> ''),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY actor_login ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid
  FROM t)
SELECT actor_login, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS events, count(DISTINCT repo_name) AS repos
FROM s GROUP BY actor_login, sid
"""
