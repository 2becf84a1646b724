"""Whole runs: a reporting run after a load, the scheduled hourly flow, and the collect-load-report run.

Each run writes every report it computes as Parquet under ``<run_dir>/reports/<name>`` and
returns a manifest: one row per report with its path and row count. The narrow columns
the reports read are persisted once per run, so the event table is scanned once, not once
per report; a lost partition is recomputed from the table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.expressions import file_hour
from repopulse.operators import events as ev
from repopulse.operators import insights, reports, trends
from repopulse.plans import ingest
from repopulse.schema import EVENT_COLUMNS
from repopulse.session import configure, materialize, run_time
from repopulse.sources.store import EventStore

REPORT_COLUMNS = [c for c in EVENT_COLUMNS if c not in ("payload", "raw_event")]


def write_reports(spark: SparkSession, named: dict[str, DataFrame], run_dir: str) -> DataFrame:
    """Write each report and return the manifest (report, path, rows)."""
    rows = []
    for name, df in named.items():
        path = f"{run_dir}/reports/{name}"
        df.write.parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows long")


def analysis_reports(events: DataFrame, as_of) -> dict[str, DataFrame]:
    """The reports of a reporting run: statistics, type mix, leaders, time patterns, health, insights."""
    return {
        "basic_statistics": reports.basic_statistics(events),
        "event_type_distribution": reports.event_type_distribution(events),
        "top_repositories": reports.top_repositories(events),
        "top_contributors": reports.top_contributors(events),
        "hourly_pattern": reports.hourly_pattern(events),
        "weekday_pattern": reports.weekday_pattern(events),
        "monthly_pattern": reports.monthly_pattern(events),
        "repository_health": reports.repository_health(events, as_of=as_of),
        "insights": insights.insights(events),
    }


def analysis_run(spark: SparkSession, events: DataFrame, run_dir: str, as_of=None) -> DataFrame:
    """Compute and write the reports of a run after a load."""
    configure(spark)
    narrow = events.select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_reports(spark, analysis_reports(narrow, as_of), run_dir)
    finally:
        narrow.unpersist()


def latest_hour_file(lines: DataFrame) -> str | None:
    """The file name of the latest archive hour (then the greatest name); one value to the driver."""
    last = lines.select("file_name").distinct().agg(F.max(F.struct(file_hour("file_name"), F.col("file_name"))).alias("m"))
    row = last.first()
    return None if row["m"] is None else row["m"]["file_name"]


def hourly_flow_run(
    spark: SparkSession, lines: DataFrame, store: EventStore, packages: DataFrame, run_dir: str, file_name: str | None = None, as_of=None
) -> DataFrame:
    """One archive hour file through the load, then statistics, types, repositories, packages, insights."""
    configure(spark)
    chosen = file_name or latest_hour_file(lines)
    hour = lines.filter(F.col("file_name") == chosen)
    load = ingest.ingest_archive(spark, hour, store, run_dir)
    table = store.read().select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        named = {
            "status_counts": load.status_counts,
            "quality_profile": load.profile,
            "basic_statistics": reports.basic_statistics(table),
            "event_type_distribution": reports.event_type_distribution(table),
            "top_repositories": reports.top_repositories(table),
            "compare_packages": reports.compare_packages(table, packages, as_of=as_of),
            "insights": insights.insights(table),
        }
        return write_reports(spark, named, run_dir)
    finally:
        table.unpersist()


def collect_load_report_run(
    spark: SparkSession,
    lines: DataFrame,
    pages: DataFrame,
    watch: DataFrame,
    store: EventStore,
    packages: DataFrame,
    run_dir: str,
    n: int | None = 50_000,
    as_of=None,
) -> DataFrame:
    """Collect events to a target, snapshot them raw, validate and upsert, profile the table,
    then compute every report the dashboard charts draw."""
    configure(spark)
    kept, _ = ingest.archive_batch(materialize(ev.assess_lines(lines), f"{run_dir}/assessed"))
    feed_kept, _ = ingest.feed_batch(pages, watch)
    collected = materialize(ingest.collect_to_target(kept, feed_kept, n), f"{run_dir}/collected")
    snapshot = f"{run_dir}/raw/{run_time().strftime('%Y-%m-%dT%H%M%S')}"
    collected.select(F.col("raw_event").alias("value")).write.option("compression", "gzip").text(snapshot)
    as_lines = collected.select(F.col("source").alias("file_name"), F.col("arrival_rank").alias("line_no"), F.col("raw_event").alias("line"))
    flat = ev.flatten(ev.classify_lines(as_lines), ["line_no"])
    batch = ev.last_arrivals(flat, "event_id", ["line_no"])
    store.upsert(ingest.to_table_rows(batch, run_time()))
    table = store.read().select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        named = {
            "quality_profile": reports.quality_summary(table),
            "quality_events_by_type": reports.quality_events_by_type(table),
            "top_repositories": reports.top_repositories(table),
            "hourly_pattern": reports.hourly_pattern(table),
            "weekday_pattern": reports.weekday_pattern(table),
            "monthly_pattern": reports.monthly_pattern(table),
            "repository_health": reports.repository_health(table, as_of=as_of),
            "compare_packages": reports.compare_packages(table, packages, as_of=as_of),
            "event_type_shares": insights.event_type_shares(table),
            "package_composition": insights.package_composition(table, packages, as_of=as_of),
            "dashboard_summary": insights.dashboard_summary(table),
            "weekly_growth": trends.weekly_growth(table, as_of=as_of),
        }
        return write_reports(spark, named, run_dir)
    finally:
        table.unpersist()
