"""One entry point per report or job, each taking a Spark session and a folder of input tables.

The folder holds ``<name>.parquet`` tables: ``archive_lines`` (landed archive lines),
``stored_events`` (the event table as the last load left it), ``feed_pages``,
``watch_repos``, ``load_ledger``, ``package_lists`` and ``thread_events`` (issues and pull requests). Jobs that write (loads, snapshots,
quarantine) write under a fresh folder below the session's shared checkpoint folder and
return what they wrote, read back.

Reports that cut by date use :data:`REPORT_DATE`, the day after the bundled activity ends.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import activity, approx, events, graph, insights, projects, reports, sessions, threads, trends
from repopulse.operators.reports import REPORT_DATE
from repopulse.plans import daily, ingest
from repopulse.session import configure, materialize, new_run_dir
from repopulse.sources import archive, feed, ledger, store, tables

ARCHIVE_SELECT_DATE = "2024-04-30"
# The last day of the stored events.
STORED_UNTIL = "2024-02-20"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.stored_events(spark, folder)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.archive_lines(spark, folder)


def _packages(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    lists = tables.read_table(spark, folder, "package_lists")
    return lists.filter(F.col("list_name") == list_name).select("package_name").distinct()


# -- reports over the event table ------------------------------------------------------------
def basic_statistics(spark, folder):
    return reports.basic_statistics(_events(spark, folder))


def event_type_distribution(spark, folder):
    return reports.event_type_distribution(_events(spark, folder))


def top_repositories(spark, folder):
    return reports.top_repositories(_events(spark, folder))


def top_contributors(spark, folder):
    return reports.top_contributors(_events(spark, folder))


def hourly_pattern(spark, folder):
    return reports.hourly_pattern(_events(spark, folder))


def weekday_pattern(spark, folder):
    return reports.weekday_pattern(_events(spark, folder))


def monthly_pattern(spark, folder):
    return reports.monthly_pattern(_events(spark, folder))


def daily_aggregates(spark, folder):
    return reports.daily_aggregates(_events(spark, folder))


def quality_summary(spark, folder):
    return reports.quality_summary(_events(spark, folder))


def quality_events_by_type(spark, folder):
    return reports.quality_events_by_type(_events(spark, folder))


def repository_health(spark, folder):
    return reports.repository_health(_events(spark, folder), as_of=REPORT_DATE)


def compare_packages(spark, folder):
    return reports.compare_packages(_events(spark, folder), _packages(spark, folder), as_of=REPORT_DATE)


def weekday_hour_matrix(spark, folder):
    return reports.weekday_hour_matrix(_events(spark, folder))


def type_month_rollup(spark, folder):
    return reports.type_month_rollup(_events(spark, folder))


def weekly_activity(spark, folder):
    return trends.weekly_activity(_events(spark, folder), as_of=REPORT_DATE)


def weekly_growth(spark, folder):
    return trends.weekly_growth(_events(spark, folder), as_of=REPORT_DATE)


def detect_trends(spark, folder):
    return trends.detect_trends(_events(spark, folder), as_of=REPORT_DATE)


def first_time_contributors_weekly(spark, folder):
    return trends.first_time_contributors_weekly(_events(spark, folder))


def repo_stars_cumulative(spark, folder):
    return trends.repo_stars_cumulative(_events(spark, folder))


def contributor_retention_cohorts(spark, folder):
    return trends.contributor_retention_cohorts(_events(spark, folder))


def peak_times(spark, folder):
    return insights.peak_times(_events(spark, folder))


def leaders(spark, folder):
    return insights.leaders(_events(spark, folder))


def insights_report(spark, folder):
    return insights.insights(_events(spark, folder))


def event_type_shares(spark, folder):
    return insights.event_type_shares(_events(spark, folder))


def package_composition(spark, folder):
    return insights.package_composition(_events(spark, folder), _packages(spark, folder), as_of=REPORT_DATE)


def dashboard_summary(spark, folder):
    return insights.dashboard_summary(_events(spark, folder))


def push_commit_volume(spark, folder):
    return activity.push_commit_volume(_events(spark, folder))


def owner_activity(spark, folder):
    return activity.owner_activity(_events(spark, folder))


def bot_activity_share(spark, folder):
    return activity.bot_activity_share(_events(spark, folder))


def repo_name_case_conflicts(spark, folder):
    return activity.repo_name_case_conflicts(_events(spark, folder))


def pull_request_outcomes(spark, folder):
    return activity.pull_request_outcomes(_events(spark, folder))


def commit_message_terms(spark, folder):
    return activity.commit_message_terms(_events(spark, folder))


def release_cadence(spark, folder):
    return projects.release_cadence(_events(spark, folder))


def fork_star_ratio(spark, folder):
    return projects.fork_star_ratio(_events(spark, folder), as_of=STORED_UNTIL)


def contributor_churn_monthly(spark, folder):
    return projects.contributor_churn_monthly(_events(spark, folder))


def _threads(spark, folder):
    configure(spark)
    return tables.read_table(spark, folder, "thread_events")


def issue_response_times(spark, folder):
    return threads.issue_response_times(_threads(spark, folder))


def issue_backlog_daily(spark, folder):
    return threads.issue_backlog_daily(_threads(spark, folder))


def pull_request_cycle_times(spark, folder):
    return threads.pull_request_cycle_times(_threads(spark, folder))


def thread_states(spark, folder):
    """The current state of every issue and pull request, written as a table and read back."""
    return materialize(threads.thread_states(_threads(spark, folder)), f"{new_run_dir(spark, 'threads')}/thread_states")


def stream_unanswered_issues(spark, folder):
    """Issues without a comment in the seven days after their opening, found as their events stream in."""
    from repopulse.streaming.issue_stream import UnansweredIssues

    # As a pattern, the path may name a single file, too.
    stream = UnansweredIssues(spark, f"{folder.rstrip('/')}/thread_events.parquet*", f"{new_run_dir(spark, 'issues')}/state")
    stream.run()
    return stream.alerts()


def actor_sessions(spark, folder):
    return sessions.sessions(_events(spark, folder))


def repo_contributor_overlap(spark, folder):
    return graph.contributor_overlap(_events(spark, folder))


def repo_contributor_components(spark, folder):
    return graph.contributor_components(_events(spark, folder))


def repo_rank(spark, folder):
    return graph.repo_rank(_events(spark, folder))


def approx_distinct_counts(spark, folder):
    return approx.distinct_counts(_events(spark, folder))


def approx_contributors_per_repo(spark, folder):
    return approx.contributors_per_repo(_events(spark, folder))


def approx_top_repositories(spark, folder):
    return approx.top_repositories(_events(spark, folder))


def approx_repo_activity_quantiles(spark, folder):
    return approx.repo_activity_quantiles(_events(spark, folder))


def sampled_event_type_distribution(spark, folder):
    return approx.sampled_event_type_distribution(_events(spark, folder))


def approx_repo_similarity(spark, folder):
    return approx.repo_similarity(_events(spark, folder))


# -- archive lines ---------------------------------------------------------------------------
def line_status_counts(spark, folder):
    return events.status_counts(events.classify_lines(_lines(spark, folder)))


def quarantine_rejects(spark, folder):
    """Rejected lines, written to a quarantine table and read back."""
    run = new_run_dir(spark, "quarantine")
    events.rejects(events.classify_lines(_lines(spark, folder))).write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def flatten_events(spark, folder):
    flat = events.flatten_lines(_lines(spark, folder))
    return flat.select("file_name", "line_no", *events.FLAT_COLUMNS)


def dedup_content(spark, folder):
    flat = events.flatten_lines(_lines(spark, folder)).select("content_key", *events.ARCHIVE_ORDER, "event_id")
    return events.dedup_content(flat).select("file_name", "line_no", "event_id")


def duplicate_audit(spark, folder):
    return events.duplicate_audit(events.flatten_lines(_lines(spark, folder)))


def late_event_report(spark, folder):
    return events.late_event_report(events.flatten_lines(_lines(spark, folder)))


def archive_scan(spark, folder):
    return archive.scan_events(_lines(spark, folder))


def archive_select(spark, folder):
    return archive.select_hours(_lines(spark, folder), as_of=ARCHIVE_SELECT_DATE)


def archive_cap_lines(spark, folder):
    return archive.cap_lines(_lines(spark, folder), n=100)


def archive_cap_events(spark, folder):
    return archive.cap_events(_lines(spark, folder), n=100)


def archive_hour_coverage(spark, folder):
    return archive.hour_coverage(_lines(spark, folder))


# -- loads -----------------------------------------------------------------------------------
def _open_store(spark, folder, run):
    """An event table of this run's own over the stored one, which is neither copied nor changed."""
    return store.EventStore(spark, f"{run}/events").adopt(f"{folder.rstrip('/')}/stored_events.parquet")


def events_table_read(spark, folder):
    """Open the event table, creating it from the stored rows when absent."""
    configure(spark)
    run = new_run_dir(spark, "table")
    return _open_store(spark, folder, run).read()


def ingest_archive_hours(spark, folder):
    run = new_run_dir(spark, "ingest")
    table = _open_store(spark, folder, run)
    ingest.ingest_archive(spark, _lines(spark, folder), table, run)
    return table.read()


def refresh_daily_aggregates(spark, folder):
    """The stored daily aggregates after a load of archive hours, which renews only the dates it touched."""
    run = new_run_dir(spark, "daily")
    table = _open_store(spark, folder, run)
    stored = daily.DailyAggregates(spark, f"{run}/daily").create(table)
    report = ingest.ingest_archive(spark, _lines(spark, folder), table, run, snapshot=False)
    stored.refresh(table, report.upsert)
    return stored.read(report.upsert.version)


def upsert_change_summary(spark, folder):
    run = new_run_dir(spark, "ingest")
    table = _open_store(spark, folder, run)
    report = ingest.ingest_archive(spark, _lines(spark, folder), table, run, snapshot=False)
    return store.change_summary(report.upsert.before, report.upsert.batch)


def ingest_repo_feed(spark, folder):
    configure(spark)
    run = new_run_dir(spark, "feed")
    table = _open_store(spark, folder, run)
    pages = tables.read_table(spark, folder, "feed_pages")
    watch = tables.read_table(spark, folder, "watch_repos")
    ingest.ingest_feed(spark, pages, watch, table, run)
    return table.read()


def backfill_archive_gaps(spark, folder):
    """Feed events added to the event table for archive hours that never landed, after a load of those that did."""
    run = new_run_dir(spark, "backfill")
    table, lines = _open_store(spark, folder, run), _lines(spark, folder)
    ingest.ingest_archive(spark, lines, table, run, snapshot=False)
    pages, watch = (tables.read_table(spark, folder, name) for name in ("feed_pages", "watch_repos"))
    return ingest.backfill_gaps(spark, lines, pages, watch, table, f"{run}/backfill")


def repo_feed_select(spark, folder):
    watch = tables.read_table(spark, folder, "watch_repos")
    return feed.newest_stored(_events(spark, folder), watch)


def feed_fetch_audit(spark, folder):
    configure(spark)
    return feed.fetch_audit(tables.read_table(spark, folder, "feed_pages"), tables.read_table(spark, folder, "watch_repos"))


def collect_events_to_target(spark, folder):
    run = new_run_dir(spark, "collect")
    kept, _ = ingest.archive_batch(materialize(events.assess_lines(_lines(spark, folder)), f"{run}/assessed"))
    pages = tables.read_table(spark, folder, "feed_pages")
    watch = tables.read_table(spark, folder, "watch_repos")
    feed_kept, _ = ingest.feed_batch(pages, watch)
    return ingest.collect_to_target(kept, feed_kept, n=50_000)


def collect_hours_to_target(spark, folder):
    """Events of the peak hours of three days, and of further hours while there are fewer than 50,000."""
    read = partial(archive.select_hours, _lines(spark, folder))
    return ingest.collect_hours(read, new_run_dir(spark, "hours"), as_of=ARCHIVE_SELECT_DATE)


def reprocess_stored_events(spark, folder):
    """The event table after every row was derived anew from its raw event."""
    configure(spark)
    run = new_run_dir(spark, "reprocess")
    table = _open_store(spark, folder, run)
    ingest.reprocess_events(spark, table, run)
    return table.read()


def resume_interrupted_load(spark, folder):
    run = new_run_dir(spark, "resume")
    table = _open_store(spark, folder, run)
    book = ledger.LoadLedger(spark, f"{run}/ledger")
    book.append(tables.read_table(spark, folder, "load_ledger"))
    prior = book.read().agg(F.max("run_id")).first()[0] or 0
    ingest.resume_load(spark, _lines(spark, folder), book, table, run, run_id=prior + 1)
    return table.read()


def load_progress_report(spark, folder):
    configure(spark)
    return ledger.load_progress(_lines(spark, folder), tables.read_table(spark, folder, "load_ledger"))


def replay_raw_snapshot(spark, folder):
    run = new_run_dir(spark, "snapshot")
    assessed = materialize(events.assess_lines(_lines(spark, folder)).withColumn("row", F.monotonically_increasing_id()), f"{run}/assessed")
    ok = assessed.filter("status = 'ok'")
    kept = events.dedup_content(ok.select("content_key", *events.ARCHIVE_ORDER, "row"))
    path = ingest.write_snapshot(ok.join(kept.select("row"), "row", "left_semi"), f"{run}/raw")
    event_id = F.try_variant_get(F.try_parse_json("line"), "$.id", "string").alias("event_id")
    return ingest.read_snapshot(spark, path).select(event_id, F.col("line").alias("raw_event"))


# -- whole runs ------------------------------------------------------------------------------
def analysis_run(spark, folder):
    """Reports of a run after a load, written under a fresh run folder; returns the manifest."""
    from repopulse.plans import runs

    return runs.analysis_run(spark, _events(spark, folder), new_run_dir(spark, "analysis"), as_of=REPORT_DATE)


def hourly_flow_run(spark, folder):
    """The latest landed hour file through load, profile and reports; returns the manifest."""
    from repopulse.plans import runs

    run = new_run_dir(spark, "hourly")
    table = _open_store(spark, folder, run)
    return runs.hourly_flow_run(spark, _lines(spark, folder), table, _packages(spark, folder), run, as_of=REPORT_DATE)


def collect_load_report_run(spark, folder):
    """Collect to 50,000 events, snapshot, load, profile and chart reports; returns the manifest."""
    from repopulse.plans import runs

    run = new_run_dir(spark, "collect")
    table = _open_store(spark, folder, run)
    pages = tables.read_table(spark, folder, "feed_pages")
    watch = tables.read_table(spark, folder, "watch_repos")
    return runs.collect_load_report_run(
        spark, _lines(spark, folder), pages, watch, table, _packages(spark, folder), run, as_of=REPORT_DATE
    )


# -- learned views ---------------------------------------------------------------------------
def weekly_events_forecast(spark, folder):
    from repopulse.operators import models

    return models.weekly_events_forecast(_events(spark, folder))


def hourly_volume_anomalies(spark, folder):
    from repopulse.operators import models

    return models.hourly_volume_anomalies(_lines(spark, folder))


def bot_account_classifier(spark, folder):
    from repopulse.operators import models

    return models.bot_account_classifier(_events(spark, folder))


def repo_type_mix_clusters(spark, folder):
    from repopulse.operators import models

    return models.repo_type_mix_clusters(_events(spark, folder))
