"""Headline findings and the numbers that the dashboard charts draw.

The counts behind the headlines come from one pass, which groups the events by every wanted
column at once (grouping sets); contributors of repositories take a second. The leading value of a column is the least of its ordered
counts, so nothing is sorted, and an empty table gives a row of NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.expressions import pct, short_name, sql_pct, weekday_position
from repopulse.operators.reports import COMPARE_PACKAGES_SQL, compare_packages, days_spanned, event_type_distribution


def _headlines(events: DataFrame, *columns: str) -> Column:
    """A scalar subquery: the total, the first and last time, and each column's leading value with its count.

    Ties go to the lowest hour, the earliest weekday and the first name. Repositories without a name don't lead.
    """
    counts = events.groupingSets([*([F.col(c)] for c in columns), []], *columns).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in columns],
        F.count(F.lit(1)).alias("n"),
        F.min("created_at").alias("start_at"),
        F.max("created_at").alias("end_at"),
    )

    def leader(c: str) -> Column:
        order = weekday_position(c) if c == "day_of_week" else F.col(c)
        named = F.col(c) != "" if c == "repo_name" else F.lit(True)
        key = F.struct((-F.col("n")).alias("least"), order.isNull().alias("unknown"), order.alias("order"), F.col(c).alias("value"), F.col("n").alias("events"))
        return F.min(F.when(F.col(f"by_{c}") & named, key)).alias(c)

    # No group is larger than the one of all events.
    total = F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("total_events")
    row = counts.agg(total, F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"), *map(leader, columns))
    return row.select(F.struct(*row.columns)).scalar()


def _top_repository(events: DataFrame) -> Column:
    """A scalar subquery: the leading repository with its events and distinct contributors."""
    # Counted by contributor first, a busy repository is spread over them.
    pairs = events.filter(F.col("repo_name") != "").groupBy("repo_name", "actor_login").agg(F.count(F.lit(1)).alias("n"))
    repos = pairs.groupBy("repo_name").agg(F.sum("n").alias("events"), F.count("actor_login").alias("contributors"))
    key = F.struct((-F.col("events")).alias("least"), F.col("repo_name").alias("value"), F.col("events"), F.col("contributors"))
    return repos.agg(F.min(key)).scalar()


def _row(events: DataFrame, headlines: Column, **others: Column) -> DataFrame:
    """One row with the headlines as columns."""
    named = [column.alias(name) for name, column in others.items()]
    return events.sparkSession.range(1).select(headlines.alias("h"), *named).select("h.*", *others)


def _top_type() -> list[Column]:
    count = F.col("event_type.events")
    return [F.col("event_type.value").alias("top_event_type"), count.alias("top_event_count"), pct(count, "total_events").alias("top_event_percentage")]


def _top_repo() -> list[Column]:
    return [F.col("repo_name.value").alias("top_repo"), F.col("repo_name.events").alias("top_repo_events"), F.col("repo_name.contributors").alias("top_repo_contributors")]


def _busiest_hour() -> list[Column]:
    return [F.col("hour_of_day.value").cast("int").alias("busiest_hour"), F.col("hour_of_day.events").alias("busiest_hour_events")]


def _busiest_day() -> list[Column]:
    return [F.col("day_of_week.value").alias("busiest_day"), pct("day_of_week.events", "total_events").alias("busiest_day_percentage")]


def peak_times(events: DataFrame) -> DataFrame:
    """Busiest hour (ties: lowest hour) and busiest weekday (ties: earliest), with counts and share."""
    return _row(events, _headlines(events, "hour_of_day", "day_of_week")).select(*_busiest_hour(), *_busiest_day())


def leaders(events: DataFrame) -> DataFrame:
    """Leading event type and leading named repository with their counts."""
    return _row(events, _headlines(events, "event_type"), repo_name=_top_repository(events)).select(*_top_type(), *_top_repo())


def insights(events: DataFrame) -> DataFrame:
    """Scale, date span, leading type and repository, busiest hour and weekday in one row."""
    found = _headlines(events, "event_type", "hour_of_day", "day_of_week")
    return _row(events, found, repo_name=_top_repository(events)).select(
        "total_events",
        days_spanned("start_at", "end_at").alias("date_range_days"),
        *_top_type(),
        *_busiest_hour(),
        *_top_repo(),
        *_busiest_day(),
    )


def event_type_shares(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Each top type's share of the top ``top_n`` types only, to one decimal, as the chart shows it."""
    top = event_type_distribution(events, top_n).select("event_type", "count")
    # At most top_n rows reach this window.
    total = F.sum("count").over(Window.partitionBy())
    return top.withColumn("share", pct("count", total, 1)).orderBy(F.desc("count"), F.asc_nulls_last("event_type"))


def package_composition(events: DataFrame, packages: DataFrame, as_of=None) -> DataFrame:
    """Push, star, issue and PR counts per package in stacking order, with running offsets."""
    cmp = compare_packages(events, packages, as_of)
    metrics = ["push_events", "star_events", "issue_events", "pr_events"]
    vals = [F.coalesce(F.col(m), F.lit(0)).cast("long") for m in metrics]
    rows = []
    for i, m in enumerate(metrics):
        offset = F.lit(0).cast("long")
        for v in vals[:i]:
            offset = offset + v
        rows.append(F.struct(F.lit(i + 1).alias("metric_order"), F.lit(m).alias("metric"), vals[i].alias("value"), offset.alias("offset")))
    return cmp.select("package_name", F.explode(F.array(*rows)).alias("r")).select("package_name", "r.*")


def dashboard_summary(events: DataFrame) -> DataFrame:
    """One-row dashboard: totals, date span, leading type and share, leading repository, peak hour."""
    row = _row(events, _headlines(events, "event_type", "repo_name", "hour_of_day"))
    hour = F.col("hour_of_day.value").cast("int")
    return row.select(
        "total_events",
        F.to_date("start_at").alias("start_date"),
        F.to_date("end_at").alias("end_date"),
        F.col("event_type.value").alias("top_event_type"),
        pct("event_type.events", "total_events").alias("top_event_percentage"),
        short_name("repo_name.value").alias("top_repo_short"),
        F.col("repo_name.events").alias("top_repo_events"),
        F.when(hour.isNotNull(), F.format_string("%02d:00 UTC", hour)).alias("peak_hour_label"),
        F.col("hour_of_day.events").alias("peak_hour_events"),
    )


# DuckDB statements of the insight rows, over a view named ``stored_events`` (and
# ``package_lists`` for the composition).
_DAYS = "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']"

_PEAK_PARTS = f"""
h AS (SELECT hour_of_day, count(*) AS c FROM stored_events GROUP BY 1),
d AS (SELECT day_of_week, count(*) AS c FROM stored_events GROUP BY 1),
bh AS (SELECT hour_of_day, c FROM h ORDER BY c DESC, hour_of_day LIMIT 1),
bd AS (SELECT day_of_week, c FROM d ORDER BY c DESC, list_position({_DAYS}, day_of_week) LIMIT 1),
ty AS (SELECT event_type, count(*) AS c FROM stored_events GROUP BY 1),
bt AS (SELECT event_type, c FROM ty ORDER BY c DESC, event_type NULLS LAST LIMIT 1),
rp AS (SELECT repo_name, count(*) AS c, count(DISTINCT actor_login) AS u FROM stored_events
       WHERE repo_name IS NOT NULL AND repo_name <> '' GROUP BY 1),
br AS (SELECT repo_name, c, u FROM rp ORDER BY c DESC, repo_name LIMIT 1),
n AS (SELECT count(*) AS total FROM stored_events)
"""

PEAK_TIMES_SQL = f"""
WITH {_PEAK_PARTS}
SELECT (SELECT hour_of_day FROM bh) AS busiest_hour, (SELECT c FROM bh) AS busiest_hour_events,
       (SELECT day_of_week FROM bd) AS busiest_day,
       (SELECT {sql_pct("bd.c", "n.total")} FROM bd, n) AS busiest_day_percentage
"""

LEADERS_SQL = f"""
WITH {_PEAK_PARTS}
SELECT (SELECT event_type FROM bt) AS top_event_type, (SELECT c FROM bt) AS top_event_count,
       (SELECT {sql_pct("bt.c", "n.total")} FROM bt, n) AS top_event_percentage,
       (SELECT repo_name FROM br) AS top_repo, (SELECT c FROM br) AS top_repo_events, (SELECT u FROM br) AS top_repo_contributors
"""

INSIGHTS_SQL = f"""
WITH {_PEAK_PARTS}
SELECT (SELECT total FROM n) AS total_events,
       coalesce((SELECT (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 86400000000 FROM stored_events), 0) AS date_range_days,
       (SELECT event_type FROM bt) AS top_event_type, (SELECT c FROM bt) AS top_event_count,
       (SELECT {sql_pct("bt.c", "n.total")} FROM bt, n) AS top_event_percentage,
       (SELECT hour_of_day FROM bh) AS busiest_hour, (SELECT c FROM bh) AS busiest_hour_events,
       (SELECT repo_name FROM br) AS top_repo, (SELECT c FROM br) AS top_repo_events, (SELECT u FROM br) AS top_repo_contributors,
       (SELECT day_of_week FROM bd) AS busiest_day,
       (SELECT {sql_pct("bd.c", "n.total")} FROM bd, n) AS busiest_day_percentage
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH {_PEAK_PARTS}
SELECT (SELECT total FROM n) AS total_events,
       (SELECT CAST(min(created_at) AS DATE) FROM stored_events) AS start_date,
       (SELECT CAST(max(created_at) AS DATE) FROM stored_events) AS end_date,
       (SELECT event_type FROM bt) AS top_event_type,
       (SELECT {sql_pct("bt.c", "n.total")} FROM bt, n) AS top_event_percentage,
       (SELECT substr(string_split(repo_name, '/')[-1], 1, 15) FROM br) AS top_repo_short,
       (SELECT c FROM br) AS top_repo_events,
       (SELECT lpad(CAST(hour_of_day AS VARCHAR), 2, '0') || ':00 UTC' FROM bh) AS peak_hour_label,
       (SELECT c FROM bh) AS peak_hour_events
"""

EVENT_TYPE_SHARES_SQL = f"""
WITH t AS (SELECT event_type, count(*) AS count FROM stored_events GROUP BY 1
           ORDER BY count DESC, event_type NULLS LAST LIMIT 10)
SELECT event_type, count, {sql_pct("count", "(SELECT sum(count) FROM t)", 1)} AS share FROM t
"""

PACKAGE_COMPOSITION_SQL = f"""
WITH c AS ({COMPARE_PACKAGES_SQL})
SELECT package_name, 1 AS metric_order, 'push_events' AS metric, coalesce(push_events, 0) AS value, CAST(0 AS BIGINT) AS "offset" FROM c
UNION ALL SELECT package_name, 2, 'star_events', coalesce(star_events, 0), coalesce(push_events, 0) FROM c
UNION ALL SELECT package_name, 3, 'issue_events', coalesce(issue_events, 0), coalesce(push_events, 0) + coalesce(star_events, 0) FROM c
UNION ALL SELECT package_name, 4, 'pr_events', coalesce(pr_events, 0),
                 coalesce(push_events, 0) + coalesce(star_events, 0) + coalesce(issue_events, 0) FROM c
"""
