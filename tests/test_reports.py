"""Reports over the event table against their DuckDB statements, plus edge cases built here."""

import math
import re
from datetime import datetime, timedelta

import duckdb
import pytest

from repopulse.operators import activity, graph, insights, projects, reports, sessions, threads, trends
from repopulse.schema import EVENT_SCHEMA
from repopulse.session import configure
from repopulse.sources import tables

CASES = [
    (reports.basic_statistics, reports.BASIC_STATISTICS_SQL),
    (reports.event_type_distribution, reports.EVENT_TYPE_DISTRIBUTION_SQL),
    (reports.top_repositories, reports.TOP_REPOSITORIES_SQL),
    (reports.top_contributors, reports.TOP_CONTRIBUTORS_SQL),
    (reports.hourly_pattern, reports.HOURLY_PATTERN_SQL),
    (reports.weekday_pattern, reports.WEEKDAY_PATTERN_SQL),
    (reports.monthly_pattern, reports.MONTHLY_PATTERN_SQL),
    (reports.daily_aggregates, reports.DAILY_AGGREGATES_SQL),
    (reports.quality_summary, reports.QUALITY_SUMMARY_SQL),
    (reports.quality_events_by_type, reports.QUALITY_EVENTS_BY_TYPE_SQL),
    (lambda e: reports.repository_health(e, as_of=reports.REPORT_DATE), reports.REPOSITORY_HEALTH_SQL),
    (reports.weekday_hour_matrix, reports.WEEKDAY_HOUR_MATRIX_SQL),
    (reports.type_month_rollup, reports.TYPE_MONTH_ROLLUP_SQL),
    (lambda e: trends.weekly_activity(e, as_of=reports.REPORT_DATE), trends.WEEKLY_ACTIVITY_SQL),
    (lambda e: trends.weekly_growth(e, as_of=reports.REPORT_DATE), trends.WEEKLY_GROWTH_SQL),
    (lambda e: trends.detect_trends(e, as_of=reports.REPORT_DATE), trends.DETECT_TRENDS_SQL),
    (trends.first_time_contributors_weekly, trends.FIRST_TIME_CONTRIBUTORS_WEEKLY_SQL),
    (trends.repo_stars_cumulative, trends.REPO_STARS_CUMULATIVE_SQL),
    (trends.contributor_retention_cohorts, trends.CONTRIBUTOR_RETENTION_COHORTS_SQL),
    (activity.push_commit_volume, activity.PUSH_COMMIT_VOLUME_SQL),
    (activity.owner_activity, activity.OWNER_ACTIVITY_SQL),
    (activity.bot_activity_share, activity.BOT_ACTIVITY_SHARE_SQL),
    (activity.repo_name_case_conflicts, activity.REPO_NAME_CASE_CONFLICTS_SQL),
    (graph.contributor_overlap, graph.REPO_CONTRIBUTOR_OVERLAP_SQL),
    (sessions.sessions, sessions.ACTOR_SESSIONS_SQL),
    (insights.peak_times, insights.PEAK_TIMES_SQL),
    (insights.leaders, insights.LEADERS_SQL),
    (insights.insights, insights.INSIGHTS_SQL),
    (insights.dashboard_summary, insights.DASHBOARD_SUMMARY_SQL),
    (insights.event_type_shares, insights.EVENT_TYPE_SHARES_SQL),
    (projects.release_cadence, projects.RELEASE_CADENCE_SQL),
    (lambda e: projects.fork_star_ratio(e, as_of="2024-02-20"), projects.fork_star_ratio_sql("2024-02-20")),
    (projects.contributor_churn_monthly, projects.CONTRIBUTOR_CHURN_MONTHLY_SQL),
]
THREAD_CASES = [
    (threads.issue_response_times, threads.ISSUE_RESPONSE_TIMES_SQL),
    (threads.issue_backlog_daily, threads.ISSUE_BACKLOG_DAILY_SQL),
    (threads.pull_request_cycle_times, threads.PULL_REQUEST_CYCLE_TIMES_SQL),
    (threads.thread_states, threads.THREAD_STATES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _same(df, con, sql):
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
    assert got == want


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("stored_events", "package_lists", "thread_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_reports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    configure(spark)
    events = tables.stored_events(spark, folder)
    con = _duck(folder)
    for fn, sql in CASES:
        _same(fn(events), con, sql)
    packages = tables.read_table(spark, folder, "package_lists").filter("list_name = 'default'")
    _same(reports.compare_packages(events, packages, as_of=reports.REPORT_DATE), con, reports.COMPARE_PACKAGES_SQL)


def _event(spark, rows):
    """Event-table rows from (event_id, event_type, repo_name, actor_login, created_at)."""
    out = []
    for eid, etype, repo, login, ts in rows:
        out.append(
            (
                eid, etype, repo, (repo.split("/")[0] if repo and "/" in repo else ""), login, "", ts, True, "{}", "{}",
                ts, ts.hour, ts.strftime("%A"), ts.strftime("%Y-%m"), ts.year,
            )
        )
    return spark.createDataFrame(out, EVENT_SCHEMA)


def test_empty_table_keeps_schema_and_zeroes(spark):
    configure(spark)
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    row = reports.basic_statistics(empty).first()
    assert (row["total_events"], row["days"], row["start_at"], row["repositories"]) == (0, 0, None, 0)
    ins = insights.insights(empty).first()
    assert ins["total_events"] == 0 and ins["date_range_days"] == 0 and ins["busiest_hour"] is None
    assert insights.dashboard_summary(empty).first()["peak_hour_label"] is None


def test_days_ties_and_cutoffs(spark):
    configure(spark)
    t0 = datetime(2024, 1, 1, 23, 0)
    rows = [("1", "PushEvent", "a/b", "u", t0), ("2", "PushEvent", "a/b", "u", datetime(2024, 1, 3, 1, 0))]
    rows += [("h3", "WatchEvent", "c/d", "v", datetime(2024, 1, 2, 3, 0)), ("h15", "WatchEvent", "c/d", "v", datetime(2024, 1, 2, 15, 0))]
    df = _event(spark, rows)
    assert reports.basic_statistics(df).first()["days"] == 1
    # Hours 23, 1, 3 and 15 each hold one event: the lowest hour wins.
    assert insights.peak_times(df).first()["busiest_hour"] == 1
    edge = [("x", "PushEvent", "r/s", "u", datetime(2024, 3, 31)), ("y", "PushEvent", "r/s", "u", datetime(2024, 3, 30, 23, 59, 59))]
    health = reports.repository_health(_event(spark, edge), as_of="2024-04-30", min_events=1).first()
    assert (health["total_events"], health["recent_activity"]) == (2, 1)


def test_empty_names_excluded_from_top_repositories_only(spark):
    configure(spark)
    t = datetime(2024, 4, 1, 12)
    rows = [(f"e{i}", "PushEvent", "", "u", t) for i in range(10)] + [(f"f{i}", "PushEvent", "a/b", "u", t) for i in range(10)]
    df = _event(spark, rows)
    top = reports.top_repositories(df).collect()
    assert [(r["repo_name"], r["percentage"]) for r in top] == [("a/b", 100.0)]
    assert reports.repository_health(df, as_of="2024-04-30").count() == 2


def test_nine_and_ten_events(spark):
    configure(spark)
    t = datetime(2024, 4, 1, 12)
    rows = [(f"a{i}", "PushEvent", "x/nine", "u", t) for i in range(9)] + [(f"b{i}", "PushEvent", "x/ten", "u", t) for i in range(10)]
    names = [r["repo_name"] for r in reports.repository_health(_event(spark, rows), as_of="2024-04-30").collect()]
    assert names == ["x/ten"]


def test_trend_weeks(spark):
    configure(spark)
    weeks = {"2024-03-18": 10, "2024-04-01": 15, "2024-04-08": 18, "2024-04-15": 30, "2024-04-22": 24, "2024-04-29": 6}
    rows = []
    for start, n in weeks.items():
        day = datetime.fromisoformat(start) + timedelta(hours=12)
        rows += [(f"{start}-{i}", "PushEvent", "t/r", "u", day) for i in range(n)]
    got = {str(r["week_start"]): r for r in trends.detect_trends(_event(spark, rows), as_of="2024-04-30").collect()}
    assert "2024-03-18" not in got
    want = {
        "2024-04-01": (50.0, 12.5, "Steady Growth"),
        "2024-04-08": (20.0, 43 / 3, "Stable"),
        "2024-04-15": (66.67, 18.25, "Rapid Growth"),
        "2024-04-22": (-20.0, 21.75, "Stable"),
        "2024-04-29": (-75.0, 19.5, "Declining"),
    }
    for week, (g, avg, cat) in want.items():
        r = got[week]
        assert r["growth_percentage"] == g and abs(r["moving_avg_4_weeks"] - avg) < 1e-9 and r["trend_category"] == cat


def test_packages_without_match_and_double_match(spark):
    configure(spark)
    t = datetime(2024, 4, 20)
    df = _event(spark, [("1", "PushEvent", "acme/numpy-pandas-bridge", "u", t), ("2", "WatchEvent", "pandas-dev/pandas", "v", t)])
    pk = reports.package_list(spark, ["pandas", "numpy", "polars"])
    got = {r["package_name"]: r for r in reports.compare_packages(df, pk, as_of="2024-04-30").collect()}
    assert got["pandas"]["total_events"] == 2 and got["numpy"]["total_events"] == 1
    p = got["polars"]
    assert (p["total_events"], p["push_events"], p["push_percentage"], p["events_per_day"]) == (0, None, None, 0.0)
    many = reports.package_list(spark, ["pandas", *(f"package {k}" for k in range(reports.BROADCAST_PACKAGES))])
    top = reports.compare_packages(df, many, as_of="2024-04-30").first()
    assert (top["package_name"], top["total_events"]) == ("pandas", 2)
    comp = insights.package_composition(df, pk, as_of="2024-04-30").filter("package_name = 'pandas'").orderBy("metric_order").collect()
    assert [(r["metric"], r["value"], r["offset"]) for r in comp] == [("push_events", 1, 0), ("star_events", 1, 1), ("issue_events", 0, 2), ("pr_events", 0, 2)]


def test_package_names_of_any_length_and_wildcards(spark):
    names = ["A/Pandas-dev", "x/y", "", None, "o/NP-dev", "o/np_x", "o/nplib", "o/\u0130stanbul-dev", "o/k-means"]
    events = _event(spark, [(str(k), "PushEvent", name, "a", datetime(2024, 1, 1)) for k, name in enumerate(names)])
    packages = ["np", "NP", "n_x", "n%x", "%", "_", "", "pan_as", "Pandas", "y", "\u0130stanbul", "missing", "k-m"]

    def like(name, pattern):
        parts = {"%": ".*", "_": "."}
        return re.fullmatch("".join(parts.get(c, re.escape(c)) for c in pattern), name, re.DOTALL) is not None

    def matches(name, p):
        return name is not None and (like(name.lower(), f"%{p}%") or like(name, f"%{p}-dev%") or like(name, f"%{p}lib%"))

    compared = reports.compare_packages(events, reports.package_list(spark, packages), as_of="2024-04-30")
    assert {r.package_name: r.total_events for r in compared.collect()} == {p: sum(matches(n, p) for n in names) for p in packages}
    assert "NestedLoop" not in compared._jdf.queryExecution().executedPlan().toString()


def test_rounding_is_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from repopulse.functions.expressions import pct

    df = spark.createDataFrame([(201, 20000), (-201, 20000), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [1.01, -1.01, 33.33, 66.67, None]
    assert [r[0] for r in df.select(pct(F.col("n"), F.col("d"), 1)).collect()][:2] == [1.0, -1.0]


def test_daily_aggregates_is_a_named_view(spark, sf0001):
    configure(spark)
    df = reports.daily_aggregates(tables.stored_events(spark, sf0001))
    assert sorted(tuple(r) for r in spark.table("daily_aggregates").collect()) == sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_thread_reports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    configure(spark)
    rows, con = tables.read_table(spark, folder, "thread_events"), _duck(folder)
    for fn, sql in THREAD_CASES:
        _same(fn(rows), con, sql)


def test_reopened_issue_and_comment_before_opening(spark):
    # Made-up rows: issue 1 is answered before and after its opening, closed and reopened.
    def row(id, kind, at, action, number=1):
        return (id, kind, "a/b", datetime(2024, 1, *at), f'{{"action": "{action}", "issue": {{"number": {number}}}}}')

    rows = [
        row("1", "IssueCommentEvent", (1, 1), "created"),
        row("2", "IssuesEvent", (1, 2), "opened"),
        row("3", "IssueCommentEvent", (1, 5), "created"),
        row("4", "IssuesEvent", (2, 1), "closed"),
        row("5", "IssuesEvent", (4, 1), "closed"),
        row("6", "IssuesEvent", (4, 1), "reopened"),
        row("7", "IssuesEvent", (4, 3), "opened", '"2"'),
    ]
    df = spark.createDataFrame(rows, "event_id string, event_type string, repo_name string, created_at timestamp_ntz, payload string")
    assert [tuple(r) for r in threads.issue_response_times(df).collect()] == [("a/b", 1, 1, 3.0, 3.0)]
    days = threads.issue_backlog_daily(df).orderBy("date").collect()
    assert [(r.date.day, r.opened, r.closed, r.open_issues) for r in days] == [(1, 1, 0, 1), (2, 0, 1, 0), (3, 0, 0, 0), (4, 1, 1, 1)]
