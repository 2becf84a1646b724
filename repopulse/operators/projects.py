"""How projects are followed and kept alive: releases, forks against stars, and contributor churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.expressions import day_start, pct, sql_day_start, sql_pct

FORK, STAR, RELEASE = "ForkEvent", "WatchEvent", "ReleaseEvent"


def release_cadence(events: DataFrame) -> DataFrame:
    """Releases per repository and month, and the mean days since the release before each.

    The gaps of a month add up to the time from the last release before it to its own last one, so
    only one row per repository and month reaches the window.
    """
    time = F.unix_micros(F.col("created_at").cast("timestamp"))
    months = events.filter(F.col("event_type") == RELEASE).groupBy("repo_name", F.date_format("created_at", "yyyy-MM").alias("month"))
    months = months.agg(F.count(F.lit(1)).alias("releases"), F.min(time).alias("first"), F.max(time).alias("last"))
    before = F.lag("last").over(Window.partitionBy("repo_name").orderBy("month"))
    gaps = F.col("releases") - F.col("before").isNull().cast("long")
    total = F.col("last") - F.coalesce("before", "first")
    return months.withColumn("before", before).select("repo_name", "month", "releases", F.when(gaps > 0, total / gaps / 8.64e10).alias("avg_gap_days"))


RELEASE_CADENCE_SQL = """
WITH g AS (SELECT repo_name, strftime(created_at, '%Y-%m') AS month,
                  epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY repo_name ORDER BY created_at) AS gap
           FROM stored_events WHERE event_type = 'ReleaseEvent')
SELECT repo_name, month, count(*) AS releases, avg(gap) / 8.64e10 AS avg_gap_days FROM g GROUP BY repo_name, month
"""


def fork_star_ratio(events: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Forks against stars per repository since midnight ``days`` days before ``as_of`` (default today)."""
    recent = events.filter(F.col("event_type").isin(FORK, STAR) & (F.col("created_at") >= day_start(as_of, days)))
    counts = recent.groupBy("repo_name").agg(F.count_if(F.col("event_type") == FORK).alias("forks"), F.count_if(F.col("event_type") == STAR).alias("stars"))
    ratio = F.when(F.col("stars") > 0, F.col("forks") / F.col("stars"))
    return counts.select("repo_name", "forks", "stars", ratio.alias("fork_star_ratio"), pct("forks", F.col("forks") + F.col("stars")).alias("fork_percentage"))


def fork_star_ratio_sql(as_of, days: int = 90) -> str:
    """DuckDB form of :func:`fork_star_ratio` over a view named ``stored_events``."""
    return f"""
WITH c AS (SELECT repo_name, count(*) FILTER (WHERE event_type = 'ForkEvent') AS forks, count(*) FILTER (WHERE event_type = 'WatchEvent') AS stars
           FROM stored_events WHERE event_type IN ('ForkEvent', 'WatchEvent') AND created_at >= {sql_day_start(as_of, days)} GROUP BY repo_name)
SELECT repo_name, forks, stars, CASE WHEN stars > 0 THEN forks / stars END AS fork_star_ratio, {sql_pct("forks", "forks + stars")} AS fork_percentage FROM c
"""


def contributor_churn_monthly(events: DataFrame) -> DataFrame:
    """Contributors per repository and month: all, and those gained, kept and lost against the month before.

    Each contributor counts in the month of an event and, as one to be kept or lost, in the month after.
    """
    named = events.filter("repo_name <> '' and actor_login <> ''")
    active = named.select("repo_name", "actor_login", F.trunc("created_at", "month").alias("month")).distinct()
    now, before = F.col("now"), F.col("before")
    both = active.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    seen = both.groupBy("repo_name", "actor_login", F.add_months("month", F.col("later")).alias("month")).agg(F.bool_or(F.col("later") == 0).alias("now"), F.bool_or(F.col("later") == 1).alias("before"))
    last = named.agg(F.trunc(F.max("created_at"), "month")).scalar()
    return seen.filter(F.col("month") <= last).groupBy("repo_name", F.date_format("month", "yyyy-MM").alias("month")).agg(
        F.count_if(now).alias("contributors"), F.count_if(now & ~before).alias("gained"), F.count_if(now & before).alias("kept"), F.count_if(~now).alias("lost")
    )


CONTRIBUTOR_CHURN_MONTHLY_SQL = """
WITH a AS (SELECT DISTINCT repo_name, actor_login, date_trunc('month', created_at) AS m FROM stored_events WHERE repo_name <> '' AND actor_login <> ''),
p AS (SELECT repo_name, actor_login, m + INTERVAL 1 MONTH AS m FROM a),
j AS (SELECT coalesce(a.repo_name, p.repo_name) AS repo_name, coalesce(a.m, p.m) AS m, a.m IS NOT NULL AS here, p.m IS NOT NULL AS before
      FROM a FULL JOIN p ON a.repo_name = p.repo_name AND a.actor_login = p.actor_login AND a.m = p.m)
SELECT repo_name, strftime(m, '%Y-%m') AS month, count(*) FILTER (WHERE here) AS contributors, count(*) FILTER (WHERE here AND NOT before) AS gained,
       count(*) FILTER (WHERE here AND before) AS kept, count(*) FILTER (WHERE NOT here) AS lost
FROM j WHERE m <= (SELECT max(m) FROM a) GROUP BY repo_name, m
"""
