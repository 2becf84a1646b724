"""Week-by-week and cumulative views of repository activity.

Windows here run over already-aggregated rows (one per repository and week or day), so
a repository's window holds at most one row per period, however busy it is.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.expressions import _as_date, day_start, pct, sql_day_start, sql_pct, top_k, week_start
from repopulse.operators.reports import REPORT_DATE


def weekly_activity(events: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Events per repository and week (Monday start) since midnight of ``as_of - days``, with the
    previous observed week's count. Gaps are not filled; NULL repo_name is its own group."""
    start = day_start(as_of, days)
    first_month = (_as_date(as_of) - timedelta(days=days)).strftime("%Y-%m")
    # The month bound is implied by the time bound; stated, it prunes month partitions.
    recent = events.filter((F.col("month") >= first_month) & (F.col("created_at") >= start))
    weekly = recent.groupBy("repo_name", week_start("created_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("weekly_events")
    )
    w = Window.partitionBy("repo_name").orderBy("week_start")
    return weekly.withColumn("prev_week_events", F.lag("weekly_events", 1).over(w))


WEEKLY_ACTIVITY_SQL = f"""
WITH w AS (
  SELECT repo_name, CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS weekly_events
  FROM stored_events WHERE created_at >= {sql_day_start(REPORT_DATE, 90)} GROUP BY 1, 2)
SELECT repo_name, week_start, weekly_events,
       lag(weekly_events) OVER (PARTITION BY repo_name ORDER BY week_start) AS prev_week_events
FROM w
"""


def weekly_growth(events: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Weekly activity plus week-over-week growth and the four-observed-week moving average."""
    w = Window.partitionBy("repo_name").orderBy("week_start")
    weekly = weekly_activity(events, as_of, days)
    growth = F.when(F.col("prev_week_events").isNull(), F.lit(0.0)).otherwise(
        pct(F.col("weekly_events") - F.col("prev_week_events"), "prev_week_events")
    )
    return weekly.select(
        "repo_name",
        "week_start",
        "weekly_events",
        "prev_week_events",
        growth.alias("growth_percentage"),
        F.avg("weekly_events").over(w.rowsBetween(-3, 0)).alias("moving_avg_4_weeks"),
    )


WEEKLY_GROWTH_SQL = f"""
WITH a AS ({WEEKLY_ACTIVITY_SQL})
SELECT repo_name, week_start, weekly_events, prev_week_events,
       CASE WHEN prev_week_events IS NULL THEN 0.0
            ELSE {sql_pct("weekly_events - prev_week_events", "prev_week_events")} END AS growth_percentage,
       avg(weekly_events) OVER (PARTITION BY repo_name ORDER BY week_start
                                ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_avg_4_weeks
FROM a
"""


def trend_category(growth) -> F.Column:
    g = F.col(growth) if isinstance(growth, str) else growth
    return (
        F.when(g > 50, "Rapid Growth").when(g > 20, "Steady Growth").when(g < -20, "Declining").otherwise("Stable")
    )


def detect_trends(events: DataFrame, as_of=None, top_n: int | None = 20, window_days: int = 90, recent_days: int = 30) -> DataFrame:
    """The fastest-growing repository weeks that start in the last ``recent_days`` days."""
    since = (_as_date(as_of) - timedelta(days=recent_days)).isoformat()
    growth = weekly_growth(events, as_of, window_days).filter(F.col("week_start") >= F.lit(since).cast("date"))
    shaped = growth.select(
        "repo_name",
        "week_start",
        "weekly_events",
        "growth_percentage",
        "moving_avg_4_weeks",
        trend_category("growth_percentage").alias("trend_category"),
    )
    return top_k(shaped, top_n, F.desc("growth_percentage"), F.asc_nulls_last("repo_name"), F.asc("week_start"))


DETECT_TRENDS_SQL = f"""
WITH g AS ({WEEKLY_GROWTH_SQL})
SELECT repo_name, week_start, weekly_events, growth_percentage, moving_avg_4_weeks,
       CASE WHEN growth_percentage > 50 THEN 'Rapid Growth' WHEN growth_percentage > 20 THEN 'Steady Growth'
            WHEN growth_percentage < -20 THEN 'Declining' ELSE 'Stable' END AS trend_category
FROM g WHERE week_start >= DATE '{(_as_date(REPORT_DATE) - timedelta(days=30)).isoformat()}'
ORDER BY growth_percentage DESC, repo_name ASC NULLS LAST, week_start LIMIT 20
"""


def first_time_contributors_weekly(events: DataFrame) -> DataFrame:
    """Per repository and week: contributors that week and those appearing there for the first time."""
    named = events.filter(
        F.col("repo_name").isNotNull() & (F.col("repo_name") != "") & F.col("actor_login").isNotNull() & (F.col("actor_login") != "")
    )
    seen = named.select("repo_name", "actor_login", week_start("created_at").alias("week_start")).distinct()
    weekly = seen.groupBy("repo_name", "week_start").agg(F.count(F.lit(1)).alias("contributors"))
    first = seen.groupBy("repo_name", "actor_login").agg(F.min("week_start").alias("week_start"))
    new = first.groupBy("repo_name", "week_start").agg(F.count(F.lit(1)).alias("new_contributors"))
    return weekly.join(new, ["repo_name", "week_start"], "left").select(
        "repo_name", "week_start", "contributors", F.coalesce("new_contributors", F.lit(0)).cast("long").alias("new_contributors")
    )


FIRST_TIME_CONTRIBUTORS_WEEKLY_SQL = """
WITH s AS (
  SELECT DISTINCT repo_name, actor_login, CAST(date_trunc('week', created_at) AS DATE) AS week_start
  FROM stored_events WHERE repo_name IS NOT NULL AND repo_name <> '' AND actor_login IS NOT NULL AND actor_login <> ''),
f AS (SELECT repo_name, actor_login, min(week_start) AS week_start FROM s GROUP BY 1, 2)
SELECT s.repo_name, s.week_start, count(*) AS contributors,
       count(*) FILTER (WHERE f.week_start = s.week_start) AS new_contributors
FROM s JOIN f USING (repo_name, actor_login) GROUP BY 1, 2
"""


def repo_stars_cumulative(events: DataFrame) -> DataFrame:
    """Daily new stars per repository with the running star total."""
    stars = events.filter(F.col("event_type") == "WatchEvent")
    login = F.col("actor_login")
    daily = stars.groupBy("repo_name", F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("new_stars"),
        F.count_distinct(F.when(login != "", login)).alias("stargazers"),
    )
    w = Window.partitionBy("repo_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_stars", F.sum("new_stars").over(w).cast("long"))


REPO_STARS_CUMULATIVE_SQL = """
WITH d AS (
  SELECT repo_name, CAST(created_at AS DATE) AS date, count(*) AS new_stars,
         count(DISTINCT CASE WHEN actor_login <> '' THEN actor_login END) AS stargazers
  FROM stored_events WHERE event_type = 'WatchEvent' GROUP BY 1, 2)
SELECT repo_name, date, new_stars, stargazers,
       CAST(sum(new_stars) OVER (PARTITION BY repo_name ORDER BY date) AS BIGINT) AS cumulative_stars
FROM d
"""


def contributor_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the actors first active in each month, how many are active in each later month."""
    login = F.col("actor_login")
    active = events.filter(login.isNotNull() & (login != "")).select("actor_login", "month").distinct()
    cohort = active.groupBy("actor_login").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = (
        active.join(cohort, "actor_login")
        .groupBy("cohort_month", F.col("month").alias("activity_month"))
        .agg(F.count(F.lit(1)).alias("active_actors"))
    )

    def index(m):
        return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")

    return per_month.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        (index(F.col("activity_month")) - index(F.col("cohort_month"))).cast("int").alias("months_since"),
        "cohort_size",
        "active_actors",
        pct("active_actors", "cohort_size").alias("retention_percentage"),
    )


CONTRIBUTOR_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT actor_login, month FROM stored_events WHERE actor_login IS NOT NULL AND actor_login <> ''),
c AS (SELECT actor_login, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
p AS (SELECT cohort_month, month AS activity_month, count(*) AS active_actors FROM a JOIN c USING (actor_login) GROUP BY 1, 2)
SELECT cohort_month, activity_month,
       CAST((CAST(substr(activity_month, 1, 4) AS INT) * 12 + CAST(substr(activity_month, 6, 2) AS INT))
          - (CAST(substr(cohort_month, 1, 4) AS INT) * 12 + CAST(substr(cohort_month, 6, 2) AS INT)) AS INT) AS months_since,
       cohort_size, active_actors, {sql_pct("active_actors", "cohort_size")} AS retention_percentage
FROM p JOIN s USING (cohort_month)
"""
