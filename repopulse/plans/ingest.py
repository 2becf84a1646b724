"""Batch loads into the event table: archive hours, repository feed, collection to a target,
repeated and restarted loads of landed files, raw snapshots and reprocessing of the table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.expressions import calendar_columns, file_hour
from repopulse.functions.ranking import rank_in_groups
from repopulse.operators.events import (
    ARCHIVE_ORDER,
    accepted,
    assess_lines,
    classify_lines,
    classify_values,
    dedup_content,
    flat_columns,
    flatten,
    last_arrivals,
    rejects,
    status_counts,
)
from repopulse.operators.reports import quality_summary
from repopulse.schema import EVENT_COLUMNS
from repopulse.session import configure, materialize, run_time
from repopulse.sources.archive import landed_files, read_landed_files, scan_events, write_landed_files
from repopulse.sources.feed import page_elements, watched
from repopulse.sources.ledger import LoadLedger, latest_attempts
from repopulse.sources.store import EventStore, UpsertResult


# At most this many numbers of lost rows are broadcast.
LOST_ROWS = 4_000_000


@dataclass
class LoadReport:
    """Outputs of one load: per-status counts, where rejects and the raw snapshot went,
    the upsert and the post-load profile."""

    status_counts: DataFrame
    quarantine_path: str
    snapshot_path: str | None
    upsert: UpsertResult
    profile: DataFrame


def to_table_rows(flat: DataFrame, processed_at, *others: str) -> DataFrame:
    """Flat events stamped with one load time, as event-table rows; columns named in ``others`` stay."""
    stamp = F.lit(processed_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return flat.withColumn("processed_at", stamp).select(*EVENT_COLUMNS, *others)


def archive_batch(assessed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, batch): the first arrival of each content, and the last arrival per event_id."""
    kept = dedup_content(accepted(assessed))
    batch = last_arrivals(kept, "event_id", ARCHIVE_ORDER)
    return kept, batch


def write_snapshot(lines: DataFrame, folder: str) -> str:
    """Save (file_name, line_no, line) unchanged under ``folder/<run time>``, each landed file under its own name.

    The archive reader reads the snapshot like any landing folder, so it can be loaded again.
    """
    path = f"{folder}/{run_time().strftime('%Y-%m-%dT%H%M%S')}"
    write_landed_files(lines, path)
    return path


def numbered_rows(events: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """The stored ``events`` whose number, ``row``, is in ``rows``.

    Few rows lose as a rule. Then their numbers are broadcast, and the long texts of the others aren't shuffled.
    """
    lost = materialize(events.select("row").join(rows.select("row"), "row", "left_anti"), folder)
    if lost.count() > LOST_ROWS:
        return events.join(rows.select("row"), "row", "left_semi")
    return events.join(F.broadcast(lost), "row", "left_anti")


def ingest_archive(spark: SparkSession, lines: DataFrame, store: EventStore, run_dir: str, snapshot: bool = True) -> LoadReport:
    """Landed archive lines to validated, de-duplicated, flattened events upserted into ``store``.

    Writes lines per status to ``run_dir/status_counts``, the rejected lines to
    ``run_dir/quarantine``, the accepted raw events to ``run_dir/raw`` and the post-load profile to
    ``run_dir/profile``. Which lines win is decided on their keys alone; their events are then
    fetched once, for the table.
    """
    configure(spark)
    numbered = assess_lines(lines).withColumn("row", F.monotonically_increasing_id())
    assessed = materialize(numbered, f"{run_dir}/assessed")
    counts = materialize(status_counts(assessed), f"{run_dir}/status_counts")
    quarantine = f"{run_dir}/quarantine"
    rejects(assessed).write.parquet(quarantine)
    events = assessed.filter("status = 'ok'")
    kept = materialize(dedup_content(events.select("content_key", *ARCHIVE_ORDER, "row", "event_id", "month")).drop("content_key"), f"{run_dir}/kept")
    last = materialize(last_arrivals(kept, "event_id", ARCHIVE_ORDER).select("event_id", "month", "row"), f"{run_dir}/last")
    snap = write_snapshot(numbered_rows(events, kept, f"{run_dir}/copies"), f"{run_dir}/raw") if snapshot else None
    batch = numbered_rows(events, last, f"{run_dir}/replaced").withColumnRenamed("line", "raw_event")
    result = store.upsert(to_table_rows(batch, run_time()), ids=last.select("event_id", "month"))
    profile = materialize(quality_summary(store.read()), f"{run_dir}/profile")
    return LoadReport(counts, quarantine, snap, result, profile)


# -- repository feed ------------------------------------------------------------------------
FEED_ORDER = ["fetched_at", "repo_name_fetched", "page", "position"]


def feed_events(pages: DataFrame, watch: DataFrame) -> DataFrame:
    """Accepted, content-de-duplicated events of watched repositories' feed pages."""
    elements = watched(page_elements(pages), watch).withColumnRenamed("repo_name", "repo_name_fetched")
    classified = classify_values(elements, "element")
    flat = flatten(classified, FEED_ORDER, raw=F.to_json(F.col("element")))
    return dedup_content(flat, FEED_ORDER)


def newest_per_repo(flat: DataFrame, limit: int = 500) -> DataFrame:
    """Keep, per fetched repository, the ``limit`` distinct event ids with the newest created_at."""
    ids = flat.groupBy("repo_name_fetched", "event_id").agg(F.max("created_at").alias("_newest"))
    w = Window.partitionBy("repo_name_fetched").orderBy(F.desc("_newest"), F.asc("event_id"))
    top = ids.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit)
    return flat.join(top.select("repo_name_fetched", "event_id"), ["repo_name_fetched", "event_id"], "left_semi")


def feed_batch(pages: DataFrame, watch: DataFrame, limit: int = 500) -> tuple[DataFrame, DataFrame]:
    """(kept, batch) for a feed load, as :func:`archive_batch` gives for archive lines."""
    kept = newest_per_repo(feed_events(pages, watch), limit)
    return kept, last_arrivals(kept, "event_id", FEED_ORDER)


def ingest_feed(spark: SparkSession, pages: DataFrame, watch: DataFrame, store: EventStore, run_dir: str) -> UpsertResult:
    """Feed pages of watched repositories upserted into ``store``; skipped pages are counted
    in ``run_dir/page_outcomes``."""
    configure(spark)
    outcomes = pages.groupBy("status_code").agg(F.count(F.lit(1)).alias("pages"))
    outcomes.write.parquet(f"{run_dir}/page_outcomes")
    _, batch = feed_batch(pages, watch)
    return store.upsert(to_table_rows(batch.drop(*FEED_ORDER), run_time()))


def backfill_gaps(spark: SparkSession, lines: DataFrame, pages: DataFrame, watch: DataFrame, store: EventStore, run_dir: str) -> DataFrame:
    """Fill archive hours that never landed with feed events that ``store`` doesn't have yet.

    An hour is missing if it lies between the first and the last file hour of ``lines`` and no file has
    it. Rows that ``store`` has stay as they are, so a second run adds nothing. Returns the added events with their
    missing_hour.
    """
    configure(spark)
    landed = lines.select(file_hour("file_name").alias("missing_hour")).distinct().filter("missing_hour is not null")
    first, last = (landed.agg(bound("missing_hour")).scalar() for bound in (F.min, F.max))
    found = last_arrivals(feed_events(pages, watch), "event_id", FEED_ORDER).drop(*FEED_ORDER)
    hour = F.date_trunc("hour", "created_at").cast("timestamp_ntz")
    missed = found.withColumn("missing_hour", hour).filter(F.col("missing_hour").between(first, last)).join(landed, "missing_hour", "left_anti")
    new = missed.join(store.read().select("event_id"), "event_id", "left_anti")
    added = materialize(to_table_rows(new, run_time(), "missing_hour"), f"{run_dir}/added")
    # Nothing is replaced, so no month needs to be rewritten for these few rows.
    store.append(added)
    return added.select("event_id", "event_type", "repo_name", "actor_login", "created_at", "missing_hour")


# -- collection to a target ----------------------------------------------------------------
def collect_to_target(archive_kept: DataFrame, feed_kept: DataFrame, n: int | None = 50_000) -> DataFrame:
    """At most ``n`` events: archive events first in arrival order, feed events fill the shortfall."""
    none = F.lit(0).cast("long")
    event = ["event_id", "raw_event"]
    archived = archive_kept.select(F.lit("archive").alias("source"), F.col("file_hour").alias("time"), F.col("file_name").alias("name"), F.col("line_no").cast("long").alias("a"), none.alias("b"), *event)
    fed = feed_kept.select(F.lit("feed").alias("source"), F.col("fetched_at").alias("time"), F.col("repo_name_fetched").alias("name"), F.col("page").cast("long").alias("a"), F.col("position").cast("long").alias("b"), *event)
    # "archive" sorts before "feed". A file, or the pages of one fetch, is numbered in one task.
    ranked = rank_in_groups(archived.unionByName(fed), ["source", "time", "name"], ["a", "b"], n, "arrival_rank")
    return ranked.select("arrival_rank", "source", *event)


def collect_hours(read_hours: Callable[..., DataFrame], run_dir: str, as_of, days: int = 3, hours=(12, 15, 18), extra_hours=(10, 11, 13, 14), target: int = 50_000) -> DataFrame:
    """Events of the preferred hours of recent days, and of further hours of the last day while there are fewer than ``target``.

    ``read_hours(as_of=, days=, hours=)`` gives the lines of the chosen hour files. An hour counts whole, and
    the files of one that isn't needed are never read. Returns file_name, line_no, file_hour, source
    (preferred or extra) and event; the events are saved as a snapshot under ``run_dir/raw``, too.
    """
    def take(source: str, name: str, days: int, hours) -> DataFrame:
        found = scan_events(read_hours(as_of=as_of, days=days, hours=hours))
        return materialize(found.select("file_name", "line_no", "file_hour", F.lit(source).alias("source"), "event"), f"{run_dir}/{name}")

    taken = [take("preferred", "preferred", days, hours)]
    count = taken[0].count()
    for hour in dict.fromkeys(h for h in extra_hours if h not in hours):
        if count >= target:
            break
        taken.append(take("extra", f"extra-{hour}", 1, (hour,)))
        count += taken[-1].count()
    events = reduce(DataFrame.union, taken)
    write_snapshot(events.withColumnRenamed("event", "line"), f"{run_dir}/raw")
    return events


# -- loads that know what was loaded before -------------------------------------------------
def files_to_load(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """The archive files in ``files`` whose latest ledger attempt is not done (files without attempts included)."""
    done = latest_attempts(ledger).filter(F.col("status") == "done").select("file_name")
    return files.select("file_name").distinct().join(done, "file_name", "left_anti")


def _load_files(spark: SparkSession, files: DataFrame, read: Callable[[list[str]], DataFrame], ledger: LoadLedger, store: EventStore, run_dir: str, run_id: int) -> LoadReport | None:
    """Load what ``read`` gives for the names of the files not yet done, recording each attempt as running, then done."""
    configure(spark)
    todo = materialize(files_to_load(files, ledger.read()), f"{run_dir}/files")
    # One name for each landed hour: the scan takes them as a list, so that other files aren't opened.
    names = [r.file_name for r in todo.collect()]
    if not names:
        return None
    ledger.start(todo, run_id)
    report = ingest_archive(spark, read(names), store, run_dir)
    lines = spark.read.parquet(f"{run_dir}/assessed").groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_read"))
    # A file without lines is done, too.
    ledger.finish(todo.join(lines, "file_name", "left").select("file_name", F.coalesce("lines_read", F.lit(0)).alias("lines_read")), run_id)
    return report


def resume_load(spark: SparkSession, lines: DataFrame, ledger: LoadLedger, store: EventStore, run_dir: str, run_id: int) -> LoadReport | None:
    """Load only the files of a table of lines that are not yet done; None if there are none."""
    return _load_files(spark, lines, lambda names: lines.filter(F.col("file_name").isin(names)), ledger, store, run_dir, run_id)


def load_landed(spark: SparkSession, root: str, ledger: LoadLedger, store: EventStore, run_dir: str, run_id: int) -> LoadReport | None:
    """Load the hour files that landed under ``root`` since the last run; None if there are none.

    Made to be run again and again over one landing folder, ledger and event table. A run that
    stopped half-way left its files undone, so the next one takes them again.
    """
    return _load_files(spark, landed_files(spark, root), lambda names: read_landed_files(spark, root, only=names), ledger, store, run_dir, run_id)


# -- replay and reprocessing ----------------------------------------------------------------
def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The lines saved by :func:`write_snapshot`, as (file_name, line_no, line), under the names of their landed files."""
    configure(spark)
    # Landed names have a landing folder, a collector's folder and a file.
    lines = read_landed_files(spark, path, folders="*/*")
    return lines.withColumn("file_name", F.regexp_replace("file_name", "^[^/]*/", ""))


def reprocess_events(spark: SparkSession, store: EventStore, run_dir: str) -> DataFrame:
    """Derive every row of the event table anew from its raw event, after parsing rules have changed.

    A row whose raw event isn't accepted, or has another id, stays as it is. Those rows are returned
    with the ``reason`` and kept in ``run_dir/set_aside``.
    """
    configure(spark)
    stored = store.read(load_no=True)
    judged = classify_lines(stored.select(F.struct("*").alias("old"), F.col("raw_event").alias("line")))
    new = F.struct(*flat_columns(F.col("_v"), F.col("line")))
    judged = judged.select("old", "reason", F.when(F.col("status") == "ok", new).alias("new"))
    other = F.when(F.col("reason").isNull() & (F.col("new.event_id") != F.col("old.event_id")), "other_id")
    judged = materialize(judged.withColumn("reason", F.coalesce("reason", other)), f"{run_dir}/judged")
    derived = judged.filter("reason is null").select("new.*", "old.load_no").select("*", *calendar_columns("created_at"))
    aside = judged.filter("reason is not null")
    store.rewrite(to_table_rows(derived, run_time(), "load_no").unionByName(aside.select("old.*")))
    return materialize(aside.select("old.*", "reason"), f"{run_dir}/set_aside")


__all__ = [
    "LoadReport",
    "archive_batch",
    "backfill_gaps",
    "collect_hours",
    "collect_to_target",
    "feed_batch",
    "files_to_load",
    "ingest_archive",
    "ingest_feed",
    "load_landed",
    "read_snapshot",
    "reprocess_events",
    "resume_load",
    "to_table_rows",
    "write_snapshot",
]
