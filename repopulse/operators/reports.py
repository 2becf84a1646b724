"""Aggregate reports over the event table.

Each report takes the event DataFrame first and returns a DataFrame. Shares of a total
divide by a scalar subquery over the grouped rows, which Spark computes once (reusing the
grouping's shuffle) and passes to every task as a value; no join is needed and the
grouped rows are never gathered into one task. Every ``*_SQL`` constant states the same report in DuckDB SQL
over a view named ``stored_events`` and is the reference the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions.expressions import day_start, pct, sql_day_start, sql_pct, top_k, weekday_position
from repopulse.schema import DEFAULT_PACKAGES, ISSUES, PULL_REQUEST, PUSH, WATCH

# The date that reports over a folder of tables are made for.
REPORT_DATE = "2024-05-01"


def with_total(grouped: DataFrame, count_col: str, alias: str = "_total") -> DataFrame:
    """Attach the sum of ``count_col`` over all rows, as a scalar subquery."""
    return grouped.withColumn(alias, grouped.agg(F.sum(count_col)).scalar())


def _named(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c).cast("timestamp"))


def days_spanned(start: str, end: str) -> Column:
    """Whole days of 24 hours between two time columns; 0 where either is NULL."""
    span = _micros(end) - _micros(start)
    day_us = F.lit(86_400_000_000)
    return F.coalesce(((span - F.pmod(span, day_us)) / day_us).cast("long"), F.lit(0).cast("long"))


# ---------------------------------------------------------------------------------------
def basic_statistics(events: DataFrame) -> DataFrame:
    """Size, time bounds, whole days spanned and distinct repositories, actors, types and organisations."""
    agg = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("created_at").alias("start_at"),
        F.max("created_at").alias("end_at"),
        F.count_distinct("repo_name").alias("repositories"),
        F.count_distinct("actor_login").alias("actors"),
        F.count_distinct("event_type").alias("event_types"),
        F.count_distinct("org_login").alias("organizations"),
    )
    return agg.select(
        "total_events", "start_at", "end_at", days_spanned("start_at", "end_at").alias("days"), "repositories", "actors", "event_types", "organizations"
    )


BASIC_STATISTICS_SQL = """
SELECT count(*) AS total_events, min(created_at) AS start_at, max(created_at) AS end_at,
       coalesce((epoch_us(max(created_at)) - epoch_us(min(created_at))) // 86400000000, 0) AS days,
       count(DISTINCT repo_name) AS repositories, count(DISTINCT actor_login) AS actors,
       count(DISTINCT event_type) AS event_types, count(DISTINCT org_login) AS organizations
FROM stored_events
"""


def event_type_distribution(events: DataFrame, top_n: int | None = 10) -> DataFrame:
    """The most frequent event types with their count and share of all events."""
    grouped = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
    shared = with_total(grouped, "count").select("event_type", "count", pct("count", "_total").alias("percentage"))
    return top_k(shared, top_n, F.desc("count"), F.asc_nulls_last("event_type"))


EVENT_TYPE_DISTRIBUTION_SQL = f"""
WITH g AS (SELECT event_type, count(*) AS count FROM stored_events GROUP BY event_type)
SELECT event_type, count, {sql_pct("count", "(SELECT sum(count) FROM g)")} AS percentage
FROM g ORDER BY count DESC, event_type ASC NULLS LAST LIMIT 10
"""


def top_repositories(events: DataFrame, top_n: int | None = 15) -> DataFrame:
    """The most active named repositories; the share is of events with a named repository."""
    grouped = (
        events.filter(_named("repo_name"))
        .groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("event_type").alias("event_types_count"),
            F.count_distinct("actor_login").alias("unique_contributors"),
            F.min("created_at").alias("first_event"),
            F.max("created_at").alias("last_event"),
        )
    )
    shared = with_total(grouped, "total_events").select(
        "repo_name",
        "total_events",
        "event_types_count",
        "unique_contributors",
        "first_event",
        "last_event",
        pct("total_events", "_total").alias("percentage"),
    )
    return top_k(shared, top_n, F.desc("total_events"), F.asc("repo_name"))


TOP_REPOSITORIES_SQL = f"""
WITH g AS (
  SELECT repo_name, count(*) AS total_events, count(DISTINCT event_type) AS event_types_count,
         count(DISTINCT actor_login) AS unique_contributors, min(created_at) AS first_event,
         max(created_at) AS last_event
  FROM stored_events WHERE repo_name IS NOT NULL AND repo_name <> '' GROUP BY repo_name)
SELECT *, {sql_pct("total_events", "(SELECT sum(total_events) FROM g)")} AS percentage
FROM g ORDER BY total_events DESC, repo_name LIMIT 15
"""


def top_contributors(events: DataFrame, top_n: int | None = 20) -> DataFrame:
    """The most active actors (bots included) with type variety, repositories and activity span."""
    grouped = (
        events.filter(_named("actor_login"))
        .groupBy("actor_login")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("event_type").alias("event_types_count"),
            F.count_distinct("repo_name").alias("repos_contributed_to"),
            F.min("created_at").alias("first_activity"),
            F.max("created_at").alias("last_activity"),
        )
    )
    return top_k(grouped, top_n, F.desc("total_events"), F.asc("actor_login"))


TOP_CONTRIBUTORS_SQL = """
SELECT actor_login, count(*) AS total_events, count(DISTINCT event_type) AS event_types_count,
       count(DISTINCT repo_name) AS repos_contributed_to, min(created_at) AS first_activity,
       max(created_at) AS last_activity
FROM stored_events WHERE actor_login IS NOT NULL AND actor_login <> ''
GROUP BY actor_login ORDER BY total_events DESC, actor_login LIMIT 20
"""


def hourly_pattern(events: DataFrame) -> DataFrame:
    """Events and distinct event types per UTC hour of day; hours without events have no row."""
    return (
        events.groupBy("hour_of_day")
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_distinct("event_type").alias("unique_event_types"))
        .orderBy("hour_of_day")
    )


HOURLY_PATTERN_SQL = """
SELECT hour_of_day, count(*) AS event_count, count(DISTINCT event_type) AS unique_event_types
FROM stored_events GROUP BY hour_of_day ORDER BY hour_of_day
"""


def weekday_pattern(events: DataFrame) -> DataFrame:
    """Events and share of all events per weekday, Monday first."""
    grouped = events.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("event_count"))
    shared = with_total(grouped, "event_count")
    return shared.orderBy(weekday_position("day_of_week").asc_nulls_last(), "day_of_week").select(
        "day_of_week", "event_count", pct("event_count", "_total").alias("percentage")
    )


WEEKDAY_PATTERN_SQL = f"""
WITH g AS (SELECT day_of_week, count(*) AS event_count FROM stored_events GROUP BY day_of_week)
SELECT day_of_week, event_count, {sql_pct("event_count", "(SELECT sum(event_count) FROM g)")} AS percentage
FROM g ORDER BY list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day_of_week)
"""


def monthly_pattern(events: DataFrame) -> DataFrame:
    """Events, distinct repositories and distinct actors per calendar month."""
    return (
        events.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("repo_name").alias("unique_repos"),
            F.count_distinct("actor_login").alias("unique_actors"),
        )
        .orderBy("month")
    )


MONTHLY_PATTERN_SQL = """
SELECT month, count(*) AS event_count, count(DISTINCT repo_name) AS unique_repos,
       count(DISTINCT actor_login) AS unique_actors
FROM stored_events GROUP BY month ORDER BY month
"""


def daily_aggregates(events: DataFrame, view_name: str | None = "daily_aggregates") -> DataFrame:
    """Per UTC date and event type: events, distinct repositories and actors; also a temp view."""
    daily = (
        events.groupBy(F.to_date("created_at").alias("date"), "event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("repo_name").alias("unique_repos"),
            F.count_distinct("actor_login").alias("unique_actors"),
        )
        .orderBy(F.desc("date"), F.desc("event_count"))
    )
    if view_name:
        daily.createOrReplaceTempView(view_name)
    return daily


DAILY_AGGREGATES_SQL = """
SELECT CAST(created_at AS DATE) AS date, event_type, count(*) AS event_count,
       count(DISTINCT repo_name) AS unique_repos, count(DISTINCT actor_login) AS unique_actors
FROM stored_events GROUP BY 1, 2 ORDER BY date DESC, event_count DESC
"""


def quality_summary(events: DataFrame) -> DataFrame:
    """Post-load profile: rows, time bounds and distinct repositories, actors and types."""
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("created_at").alias("min_created_at"),
        F.max("created_at").alias("max_created_at"),
        F.count_distinct("repo_name").alias("unique_repos"),
        F.count_distinct("actor_login").alias("unique_actors"),
        F.count_distinct("event_type").alias("unique_event_types"),
    )


QUALITY_SUMMARY_SQL = """
SELECT count(*) AS total_events, min(created_at) AS min_created_at, max(created_at) AS max_created_at,
       count(DISTINCT repo_name) AS unique_repos, count(DISTINCT actor_login) AS unique_actors,
       count(DISTINCT event_type) AS unique_event_types
FROM stored_events
"""


def quality_events_by_type(events: DataFrame) -> DataFrame:
    """Count of events for every event type, NULL as its own row, with no limit."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc_nulls_last("event_type"))


QUALITY_EVENTS_BY_TYPE_SQL = """
SELECT event_type, count(*) AS count FROM stored_events GROUP BY event_type
ORDER BY count DESC, event_type NULLS LAST
"""


def _type_counts() -> list[Column]:
    t = F.col("event_type")
    return [
        F.count_if(t == PUSH).alias("push_events"),
        F.count_if(t == ISSUES).alias("issue_events"),
        F.count_if(t == PULL_REQUEST).alias("pr_events"),
        F.count_if(t == WATCH).alias("star_events"),
    ]


def repository_health(events: DataFrame, as_of=None, min_events: int = 10, top_n: int | None = 50, recent_days: int = 30) -> DataFrame:
    """Contributors, type variety, push/issue/PR/star counts, shares and recent activity of busy repositories."""
    recent = F.col("created_at") >= day_start(as_of, recent_days)
    grouped = (
        events.filter(F.col("repo_name").isNotNull())
        .groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("actor_login").alias("unique_contributors"),
            F.count_distinct("event_type").alias("activity_diversity"),
            *_type_counts(),
            F.count_if(recent).alias("recent_activity"),
        )
        .filter(F.col("total_events") >= min_events)
    )
    shaped = grouped.select(
        "repo_name",
        "total_events",
        "unique_contributors",
        "activity_diversity",
        "push_events",
        "issue_events",
        "pr_events",
        "star_events",
        pct("push_events", "total_events").alias("push_percentage"),
        pct(F.col("issue_events") + F.col("pr_events"), "total_events").alias("collaboration_percentage"),
        "recent_activity",
    )
    return top_k(shaped, top_n, F.desc("total_events"), F.asc("repo_name"))


REPOSITORY_HEALTH_SQL = f"""
WITH g AS (
  SELECT repo_name, count(*) AS total_events, count(DISTINCT actor_login) AS unique_contributors,
         count(DISTINCT event_type) AS activity_diversity,
         count(*) FILTER (WHERE event_type = 'PushEvent') AS push_events,
         count(*) FILTER (WHERE event_type = 'IssuesEvent') AS issue_events,
         count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS pr_events,
         count(*) FILTER (WHERE event_type = 'WatchEvent') AS star_events,
         count(*) FILTER (WHERE created_at >= {sql_day_start(REPORT_DATE, 30)}) AS recent_activity
  FROM stored_events WHERE repo_name IS NOT NULL GROUP BY repo_name HAVING count(*) >= 10)
SELECT repo_name, total_events, unique_contributors, activity_diversity, push_events, issue_events,
       pr_events, star_events, {sql_pct("push_events", "total_events")} AS push_percentage,
       {sql_pct("issue_events + pr_events", "total_events")} AS collaboration_percentage, recent_activity
FROM g ORDER BY total_events DESC, repo_name LIMIT 50
"""


def package_list(spark, names=None) -> DataFrame:
    """A one-column frame of distinct package names (the default five when ``names`` is None)."""
    names = DEFAULT_PACKAGES if names is None else names
    return spark.createDataFrame([(n,) for n in names], "package_name string").distinct()


# Longer package lists are joined without a broadcast.
BROADCAST_PACKAGES = 10_000
# Characters of a package name that a repository name must share before the patterns are tried.
KEY_LENGTH = 3


def _package_key(package: str) -> Column:
    """The start of a package name's longest plain piece; every repository name that matches holds it."""
    # Wildcards, and characters whose lower case depends on their neighbours, end a piece.
    pieces = F.split(F.lower(package), r"[%_\\]|[^ -~]")
    longest = F.array_max(F.transform(pieces, lambda piece: F.struct(F.length(piece), piece.alias("piece"))))
    return F.substring(longest["piece"], 1, KEY_LENGTH)


def _parts(name: str, size: str) -> Column:
    """The distinct parts of a name, in lower case, that have ``size`` characters."""
    lowered, size = F.lower(name), F.col(size)
    starts = F.sequence(F.lit(1), F.greatest(F.length(lowered) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substr(lowered, at, size)))


def compare_packages(events: DataFrame, packages: DataFrame, as_of=None, span_days: int = 90, recent_days: int = 30) -> DataFrame:
    """Activity per package, matched by repository name; one row per package, matched or not.

    An event matches package ``p`` when ``lower(repo_name)`` is like ``%p%``, or
    ``repo_name`` is like ``%p-dev%`` or ``%plib%``; ``_`` and ``%`` in ``p`` are wildcards.
    Events are counted by repository, type and actor in a single scan before any name is matched.
    Names meet only the packages whose key they hold, so long lists cost little more than short ones.
    """
    packages = packages.select("package_name").distinct()
    keyed = packages.withColumn("key", _package_key("package_name")).withColumn("size", F.length("key"))
    sizes = keyed.agg(F.collect_set("size")).scalar()
    patterns = F.broadcast(keyed) if packages.count() <= BROADCAST_PACKAGES else keyed
    p, name = F.col("package_name"), F.col("repo_name")
    match = (
        F.like(F.lower(name), F.concat(F.lit("%"), p, F.lit("%")))
        | F.like(name, F.concat(F.lit("%"), p, F.lit("-dev%")))
        | F.like(name, F.concat(F.lit("%"), p, F.lit("lib%")))
    )
    recent = F.count_if(F.col("created_at") >= day_start(as_of, recent_days))
    counted = events.groupBy("repo_name", "event_type", "actor_login").agg(F.count(F.lit(1)).alias("n"), recent.alias("recent"))
    parts = counted.withColumn("size", F.explode(sizes)).withColumn("key", F.explode(_parts("repo_name", "size")))
    matched = parts.join(patterns, ["size", "key"]).filter(match)

    def events_of(event_type: str) -> Column:
        return F.sum(F.when(F.col("event_type") == event_type, F.col("n")).otherwise(0))

    per_package = matched.groupBy("package_name").agg(
        F.sum("n").alias("total_events"),
        F.count_distinct("event_type").alias("event_types"),
        F.count_distinct("actor_login").alias("unique_contributors"),
        events_of(PUSH).alias("push_events"),
        events_of(WATCH).alias("star_events"),
        events_of(ISSUES).alias("issue_events"),
        events_of(PULL_REQUEST).alias("pr_events"),
        F.sum("recent").alias("events_last_30_days"),
    )
    total = F.coalesce("total_events", F.lit(0)).cast("long")
    out = packages.join(per_package, "package_name", "left").select(
        "package_name",
        total.alias("total_events"),
        F.coalesce("event_types", F.lit(0)).cast("long").alias("event_types"),
        F.coalesce("unique_contributors", F.lit(0)).cast("long").alias("unique_contributors"),
        "push_events",
        "star_events",
        "issue_events",
        "pr_events",
        pct("push_events", "total_events").alias("push_percentage"),
        F.coalesce("events_last_30_days", F.lit(0)).cast("long").alias("events_last_30_days"),
        (total / F.lit(float(span_days))).alias("events_per_day"),
    )
    return out.orderBy(F.desc("total_events"), F.asc("package_name"))


COMPARE_PACKAGES_SQL = f"""
WITH p AS (SELECT DISTINCT package_name FROM package_lists WHERE list_name = 'default'),
m AS (
  SELECT p.package_name, e.event_type, e.actor_login, e.created_at
  FROM stored_events e JOIN p
    ON lower(e.repo_name) LIKE '%' || p.package_name || '%'
    OR e.repo_name LIKE '%' || p.package_name || '-dev%'
    OR e.repo_name LIKE '%' || p.package_name || 'lib%'),
g AS (
  SELECT package_name, count(*) AS total_events, count(DISTINCT event_type) AS event_types,
         count(DISTINCT actor_login) AS unique_contributors,
         count(*) FILTER (WHERE event_type = 'PushEvent') AS push_events,
         count(*) FILTER (WHERE event_type = 'WatchEvent') AS star_events,
         count(*) FILTER (WHERE event_type = 'IssuesEvent') AS issue_events,
         count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS pr_events,
         count(*) FILTER (WHERE created_at >= {sql_day_start(REPORT_DATE, 30)}) AS events_last_30_days
  FROM m GROUP BY package_name)
SELECT p.package_name, coalesce(g.total_events, 0) AS total_events, coalesce(g.event_types, 0) AS event_types,
       coalesce(g.unique_contributors, 0) AS unique_contributors, g.push_events, g.star_events,
       g.issue_events, g.pr_events, {sql_pct("g.push_events", "g.total_events")} AS push_percentage,
       coalesce(g.events_last_30_days, 0) AS events_last_30_days,
       coalesce(g.total_events, 0) / 90.0 AS events_per_day
FROM p LEFT JOIN g USING (package_name)
ORDER BY total_events DESC, package_name
"""


def weekday_hour_matrix(events: DataFrame) -> DataFrame:
    """Events and share of all events per (weekday, UTC hour) pair present."""
    grouped = events.groupBy("day_of_week", "hour_of_day").agg(F.count(F.lit(1)).alias("event_count"))
    return (
        with_total(grouped, "event_count")
        .orderBy(weekday_position("day_of_week").asc_nulls_last(), "hour_of_day")
        .select("day_of_week", "hour_of_day", "event_count", pct("event_count", "_total").alias("percentage"))
    )


WEEKDAY_HOUR_MATRIX_SQL = f"""
WITH g AS (SELECT day_of_week, hour_of_day, count(*) AS event_count FROM stored_events GROUP BY 1, 2)
SELECT day_of_week, hour_of_day, event_count,
       {sql_pct("event_count", "(SELECT sum(event_count) FROM g)")} AS percentage
FROM g
"""


def type_month_rollup(events: DataFrame) -> DataFrame:
    """Events per (type, month) with subtotals per type, per month and a grand total."""
    login = F.col("actor_login")
    cubed = events.cube("event_type", "month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_name").alias("unique_repos"),
        F.count_distinct(F.when(login != "", login)).alias("unique_actors"),
    )
    level = (
        F.when(F.col("_gid") == 0, "type_month").when(F.col("_gid") == 1, "type").when(F.col("_gid") == 2, "month").otherwise("total")
    )
    return cubed.select(level.alias("level"), "event_type", "month", "events", "unique_repos", "unique_actors")


TYPE_MONTH_ROLLUP_SQL = """
SELECT CASE grouping(event_type, month) WHEN 0 THEN 'type_month' WHEN 1 THEN 'type'
            WHEN 2 THEN 'month' ELSE 'total' END AS level,
       event_type, month, count(*) AS events, count(DISTINCT repo_name) AS unique_repos,
       count(DISTINCT CASE WHEN actor_login <> '' THEN actor_login END) AS unique_actors
FROM stored_events GROUP BY CUBE (event_type, month)
"""
