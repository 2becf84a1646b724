"""Structured Streaming load of landed archive hour files.

Hour files arrive in a landing folder in file-hour order. Each micro-batch (``foreachBatch``):

1. numbers the lines of its files and gives every line a status; rejects go to quarantine;
2. keeps the first arrival of each event content, across the whole stream, by checking a
   table of content keys already seen, kept by event day so a batch reads only its days;
3. adds the last arrival per event_id to the event table, if one is given, where it hides the row
   it replaces; a run that has taken all files then folds these rows into the table's months;
4. records, per file hour, the latest event time, which sets each row's lateness threshold:
   the latest event time among rows of files of earlier hours;
5. feeds the consumers: hourly type counts, late rows, a sliding-window leaderboard, daily
   active actors and actor sessions.

Every side table is written per batch id, a new folder per attempt, and readers take the
latest finished attempt of each batch, so a batch replayed after a failure replaces its own
output without anything being deleted: the stream is exactly-once, and a stop and restart from
the checkpoint gives the same final results. Consumers that must wait for late rows keep
only their open rows as state (sessions not yet closed, days not yet final) and emit rows
once no row that is not late can change them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.expressions import file_hour
from repopulse.operators.events import ARCHIVE_ORDER, assess_lines, dedup_content, last_arrivals, rejects
from repopulse.operators.sessions import session_starts
from repopulse.plans.ingest import numbered_rows, to_table_rows
from repopulse.session import configure, materialize, run_time
from repopulse.sources import fs
from repopulse.sources.archive import lines_from_scan
from repopulse.sources.store import EventStore

HOUR_US = 3600 * 1_000_000
# A batch takes files up to this size, so that their number grows with the data and not with the files.
BATCH_BYTES = 512 << 20

# What the consumers read of an event.
EVENT_COLUMNS = ["event_id", "event_type", "repo_name", "actor_login", "created_at"]
KEPT_COLUMNS = ["file_name", "line_no", "file_hour", *EVENT_COLUMNS, "prior_max"]


def trigger_limit(files: int | None) -> dict[str, str]:
    """Options of the file source: batches of so many files, or of BATCH_BYTES if None."""
    return {"maxBytesPerTrigger": str(BATCH_BYTES)} if files is None else {"maxFilesPerTrigger": str(files)}


def _us(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(col.cast("timestamp"))


def _micros_of(t) -> int:
    return int(t.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000 + t.microsecond


def _from_us(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(col).cast("timestamp_ntz")


@dataclass
class StreamTables:
    """Where one stream keeps its checkpoint and side tables.

    Each attempt at a batch writes a new folder ``<name>/b<batch id>-<attempt>``; nothing is
    overwritten or removed. Readers take, per batch id, the latest attempt whose write
    finished (it holds ``_SUCCESS``), so a batch replayed after a failure replaces its
    earlier output without deleting it.
    """

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def new_path(self, name: str, batch_id: int) -> str:
        attempt = run_time().strftime("%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:6]
        return self.path(name, f"b{batch_id:012d}-{attempt}")

    def _attempts(self, spark: SparkSession, name: str) -> dict[int, str]:
        latest: dict[int, str] = {}
        for folder in fs.list_names(spark, self.path(name), True):
            if not folder.startswith("b") or "-" not in folder:
                continue
            batch_id = int(folder[1:].split("-", 1)[0])
            if folder > latest.get(batch_id, "") and fs.exists(spark, self.path(name, folder, "_SUCCESS")):
                latest[batch_id] = folder
        return latest

    def batches(self, spark: SparkSession, name: str) -> list[int]:
        return sorted(self._attempts(spark, name))

    def folders(self, spark: SparkSession, name: str, before: int | None = None) -> list[str]:
        """Paths of the valid attempt of each batch (before ``before``), in batch order."""
        found = self._attempts(spark, name)
        return [self.path(name, found[b]) for b in sorted(found) if before is None or b < before]

    def write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        return materialize(df, self.new_path(name, batch_id))

    def read(self, spark: SparkSession, name: str, schema: str, before: int | None = None) -> DataFrame:
        paths = self.folders(spark, name, before)
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

    def latest(self, spark: SparkSession, name: str, schema: str, before: int | None = None) -> DataFrame:
        paths = self.folders(spark, name, before)
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(paths[-1])


KEPT_SCHEMA = (
    "file_name string, line_no long, file_hour timestamp_ntz, event_id string, event_type string, "
    "repo_name string, actor_login string, created_at timestamp_ntz, prior_max timestamp_ntz"
)


class Consumer:
    """Something a batch of kept rows feeds. ``lateness_hours`` decides which rows it drops."""

    name = ""
    lateness_hours = 2
    state_schema: str | None = None
    out_schema = ""

    def late(self, kept: DataFrame) -> F.Column:
        return F.col("prior_max").isNotNull() & (
            _us("created_at") < _us("prior_max") - self.lateness_hours * HOUR_US
        )

    def step(self, rows: DataFrame, state: DataFrame | None, horizon_us: int | None) -> tuple[DataFrame, DataFrame | None]:
        raise NotImplementedError

    def finish(self, state: DataFrame) -> DataFrame:
        raise NotImplementedError


class HourlyTypeCounts(Consumer):
    """Per UTC hour of event time and event type: rows that are not late. Partial counts add up."""

    name = "hourly_type_counts"
    out_schema = "window_start timestamp_ntz, event_type string, event_count long"

    def step(self, rows, state, horizon_us):
        out = rows.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("window_start"), "event_type").agg(
            F.count(F.lit(1)).alias("event_count")
        )
        return out, None

    @staticmethod
    def result(outs: DataFrame) -> DataFrame:
        return outs.groupBy("window_start", "event_type").agg(F.sum("event_count").cast("long").alias("event_count"))


class SlidingTopRepositories(Consumer):
    """Rows per repository in day-long windows every six hours; the leaderboard ranks the sums."""

    name = "sliding_repo_counts"
    lateness_hours = 24
    out_schema = "window_start timestamp_ntz, repo_name string, event_count long"

    def step(self, rows, state, horizon_us):
        named = rows.filter(F.col("repo_name").isNotNull() & (F.col("repo_name") != ""))
        w = F.window(F.col("created_at").cast("timestamp"), "24 hours", "6 hours")
        out = named.groupBy(w.alias("w"), "repo_name").agg(F.count(F.lit(1)).alias("event_count"))
        return out.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "repo_name", "event_count"), None

    @staticmethod
    def result(outs: DataFrame, top_n: int = 5) -> DataFrame:
        sums = outs.groupBy("window_start", "repo_name").agg(F.sum("event_count").cast("long").alias("event_count"))
        w = Window.partitionBy("window_start").orderBy(F.desc("event_count"), F.asc("repo_name"))
        ranked = sums.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top_n)
        return ranked.select("window_start", "rank", "repo_name", "event_count")


class DailyActive(Consumer):
    """Events, distinct actors and distinct repositories per UTC day, emitted once the day is final."""

    name = "daily_active"
    lateness_hours = 24
    state_schema = "day date, actor_login string, repo_name string, n long"
    out_schema = "day date, events long, active_actors long, active_repos long"

    @staticmethod
    def _summarise(state: DataFrame) -> DataFrame:
        login = F.col("actor_login")
        return state.groupBy("day").agg(
            F.sum("n").cast("long").alias("events"),
            F.count_distinct(F.when(login.isNotNull() & (login != ""), login)).alias("active_actors"),
            F.count_distinct("repo_name").alias("active_repos"),
        )

    def step(self, rows, state, horizon_us):
        new = rows.select(F.to_date("created_at").alias("day"), "actor_login", "repo_name", F.lit(1).cast("long").alias("n"))
        merged = new if state is None else new.unionByName(state)
        merged = merged.groupBy("day", "actor_login", "repo_name").agg(F.sum("n").cast("long").alias("n"))
        if horizon_us is None:
            return self._summarise(merged.limit(0)), merged
        # A day is final when its end lies before the earliest time a row can have and not be late.
        final = _us(F.col("day").cast("timestamp_ntz")) + 24 * HOUR_US <= F.lit(horizon_us)
        return self._summarise(merged.filter(final)), merged.filter(~final)

    def finish(self, state):
        return self._summarise(state)


class Sessions(Consumer):
    """Actor sessions split by idle gaps, emitted once no row that is not late can extend them."""

    name = "actor_sessions"
    gap_minutes = 30
    state_schema = "actor_login string, created_at timestamp_ntz, repo_name string"
    out_schema = "actor_login string, session_start timestamp_ntz, session_end timestamp_ntz, events long, repos long"

    def _sessions(self, rows: DataFrame) -> DataFrame:
        mapping = session_starts(rows, "actor_login", "created_at", self.gap_minutes)
        tagged = rows.withColumn("_us", _us("created_at")).join(mapping, ["actor_login", "_us"])
        return tagged

    @staticmethod
    def _summarise(tagged: DataFrame) -> DataFrame:
        return tagged.groupBy("actor_login", "_session").agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("repo_name").alias("repos"),
        )

    def step(self, rows, state, horizon_us):
        login = F.col("actor_login")
        new = rows.filter(login.isNotNull() & (login != "")).select("actor_login", "created_at", "repo_name")
        tagged = self._sessions(new if state is None else new.unionByName(state))
        if horizon_us is None:
            return self._summarise(tagged.limit(0)).drop("_session"), tagged.select("actor_login", "created_at", "repo_name")
        ends = tagged.groupBy("actor_login", "_session").agg(F.max("_us").alias("_end"))
        closed = F.col("_end") + self.gap_minutes * 60 * 1_000_000 < F.lit(horizon_us)
        marked = tagged.join(ends.select("actor_login", "_session", closed.alias("_closed")), ["actor_login", "_session"]).checkpoint()
        out = self._summarise(marked.filter("_closed")).drop("_session")
        return out, marked.filter("not _closed").select("actor_login", "created_at", "repo_name")

    def finish(self, state):
        return self._summarise(self._sessions(state)).drop("_session")


LATE_ROWS_SCHEMA = "file_name string, line_no long, event_id string, created_at timestamp_ntz, threshold timestamp_ntz"


@dataclass
class ArchiveStream:
    """A streaming archive load from ``landing`` with its state under ``root``."""

    spark: SparkSession
    landing: str
    root: str
    store: EventStore | None = None
    consumers: list[Consumer] = field(default_factory=list)
    lateness_hours: int = 2
    max_files_per_trigger: int | None = None

    def __post_init__(self):
        configure(self.spark)
        self.tables = StreamTables(self.root)

    # -- the stream ------------------------------------------------------------------
    def _source(self) -> DataFrame:
        # List collector folders and filter file names, rather than expanding a glob over
        # every file, which Spark would list with one task per file.
        raw = (
            self.spark.readStream.options(**trigger_limit(self.max_files_per_trigger))
            .option("pathGlobFilter", "*.json.gz")
            .text(f"{self.landing.rstrip('/')}/*")
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"))
        )
        return raw

    def run(self, max_batches: int | None = None) -> None:
        """Process every file landed so far (all of them, or stop after ``max_batches`` batches)."""
        if max_batches is None:
            writer = self._source().writeStream.trigger(availableNow=True)
        else:
            writer = self._source().writeStream.trigger(processingTime="0 seconds")
        query = writer.option("checkpointLocation", self.tables.path("checkpoint")).foreachBatch(self._batch).start()
        if max_batches is None:
            query.awaitTermination()
            if self.store is not None:
                self.store.fold()
            return
        import time

        while query.isActive and len(self.tables.batches(self.spark, "seen")) < max_batches:
            time.sleep(0.2)
        query.stop()

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        configure(spark)
        t = self.tables
        # The hour of a file is cheap to tell when the rows are read again.
        assessed = assess_lines(lines_from_scan(batch)).drop("file_hour")
        narrow = ["content_key", *EVENT_COLUMNS]
        if self.store is None:
            # Only the event table needs the text of accepted lines and their other columns.
            text = F.when(F.col("status") != "ok", F.col("line")).alias("line")
            assessed = assessed.select("file_name", "line_no", text, "status", "reason", *narrow)
        else:
            assessed = assessed.withColumn("row", F.monotonically_increasing_id())
            narrow.append("row")
        assessed = materialize(assessed, t.new_path("assessed", batch_id))
        t.write(rejects(assessed), "quarantine", batch_id)
        # Which rows win is decided without their text.
        events = assessed.filter("status = 'ok'").withColumn("file_hour", file_hour("file_name"))
        fresh = materialize(self._fresh(events.select(*ARCHIVE_ORDER, *narrow), batch_id), t.new_path("fresh", batch_id))
        seen_rows = fresh.select("content_key", F.to_date("created_at").alias("day"))
        # In order of days, so that a task writes files for few of them.
        seen_rows.repartitionByRange("day", "content_key").write.partitionBy("day").parquet(t.new_path("seen", batch_id))
        if self.store is not None:
            last = last_arrivals(fresh.select("event_id", *ARCHIVE_ORDER, "row"), "event_id", ARCHIVE_ORDER).select("row")
            won = numbered_rows(events, last, t.new_path("lost", batch_id))
            self.store.append(to_table_rows(won.withColumnRenamed("line", "raw_event"), run_time()))
        # Latest event time per file hour, over this batch and all earlier ones.
        t.write(fresh.groupBy("file_hour").agg(F.max("created_at").alias("max_created")), "hour_max", batch_id)
        maxima = t.read(spark, "hour_max", "file_hour timestamp_ntz, max_created timestamp_ntz", before=batch_id + 1)
        maxima = maxima.filter("file_hour is not null").groupBy("file_hour").agg(F.max("max_created").alias("max_created"))
        # One row for each file hour reaches this window.
        earlier = Window.orderBy("file_hour").rowsBetween(Window.unboundedPreceding, -1)
        prior = materialize(maxima.select("file_hour", F.max("max_created").over(earlier).alias("prior_max")), t.new_path("prior", batch_id))
        kept = t.write(fresh.join(F.broadcast(prior), "file_hour").select(*KEPT_COLUMNS), "kept", batch_id)
        horizon_base = prior.agg(F.max_by("prior_max", "file_hour")).first()[0]
        late_threshold = _from_us(_us("prior_max") - self.lateness_hours * HOUR_US)
        late = kept.filter(F.col("prior_max").isNotNull() & (F.col("created_at") < late_threshold))
        t.write(late.select("file_name", "line_no", "event_id", "created_at", late_threshold.alias("threshold")), "late_rows", batch_id)
        for c in self.consumers:
            rows = kept.filter(~c.late(kept))
            state = None
            if c.state_schema:
                state = t.latest(spark, f"{c.name}/state", c.state_schema, before=batch_id)
            horizon = None
            if horizon_base is not None:
                # No later row that is not late can be older than this.
                horizon = _micros_of(horizon_base) - c.lateness_hours * HOUR_US
            out, new_state = c.step(rows, state, horizon)
            t.write(out, f"{c.name}/out", batch_id)
            if c.state_schema and new_state is not None:
                t.write(new_state, f"{c.name}/state", batch_id)

    def _fresh(self, events: DataFrame, batch_id: int) -> DataFrame:
        """The first arrival of each event content that no earlier batch has seen."""
        seen = self._seen(events, batch_id)
        if seen is None:
            return dedup_content(events)
        # A key seen earlier comes before all arrivals of this batch, so one shuffle finds both kinds of copies.
        arrivals = events.withColumn("_new", F.lit(True)).unionByName(seen.withColumn("_new", F.lit(False)), allowMissingColumns=True)
        return dedup_content(arrivals, ["_new", *ARCHIVE_ORDER]).filter("_new").drop("_new")

    def _seen(self, events: DataFrame, batch_id: int) -> DataFrame | None:
        """Content keys of earlier batches on the event days of this batch, None if there are none.

        Copies share their created_at, so keys are kept by event day and a batch reads only
        the days it holds: the lookup grows with the active days, not with the stream.
        """
        t = self.tables
        earlier = t.folders(self.spark, "seen", before=batch_id)
        if not earlier:
            return None
        days = {f"day={r[0].isoformat()}" for r in events.select(F.to_date("created_at")).distinct().collect()}
        paths = [f"{folder}/{d}" for folder in earlier for d in fs.list_names(self.spark, folder, True) if d in days]
        if not paths:
            return None
        return self.spark.read.schema("content_key string").parquet(*paths)

    # -- results ---------------------------------------------------------------------
    def outputs(self, c: Consumer) -> DataFrame:
        outs = self.tables.read(self.spark, f"{c.name}/out", c.out_schema)
        if c.state_schema:
            state = self.tables.latest(self.spark, f"{c.name}/state", c.state_schema)
            outs = outs.unionByName(c.finish(state))
        return outs

    def quarantine(self) -> DataFrame:
        return self.tables.read(self.spark, "quarantine", "file_name string, line_no long, line string, status string, reason string")

    def late_rows(self) -> DataFrame:
        return self.tables.read(self.spark, "late_rows", LATE_ROWS_SCHEMA)

    def kept(self) -> DataFrame:
        return self.tables.read(self.spark, "kept", KEPT_SCHEMA)
