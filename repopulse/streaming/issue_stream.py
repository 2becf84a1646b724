"""Streaming alert on issues that nobody answers in time.

Openings and comments may arrive late and in any order. Spark's checkpointed state store keeps,
for every issue, its earliest opening and the comments that can still matter, so a restart
loses no waiting issue. A batch writes the issues it changed; the latest row of an issue counts.
A second, small stream follows the greatest event time, which tells whose deadline has passed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from repopulse.operators.threads import THREAD, issue_steps
from repopulse.session import configure
from repopulse.streaming.archive_stream import StreamTables

EVENTS_SCHEMA = "event_id string, event_type string, repo_name string, actor_login string, created_at timestamp_ntz, payload string"
ISSUES_SCHEMA = "repo_name string, number long, opened_us long, opened_by string, answered boolean"
STATE_SCHEMA = "opened_us long, event_id string, opened_by string, comments array<long>"


def thin_out(times: list[int], wait: int) -> list[int]:
    """Leave out times that lie between two others at most ``wait`` apart.

    Any span of length ``wait`` that held a time still holds one, so an issue with very many comments
    keeps about two for each ``wait``.
    """
    kept: list[int] = []
    for time in sorted(set(times)):
        if len(kept) > 1 and time - kept[-2] <= wait:
            kept[-1] = time
        else:
            kept.append(time)
    return kept


def follow_issues(wait: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The step that brings one issue's state up to date; times are in microseconds."""

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        opened, event_id, by, comments = state.get if state.exists else (None, None, None, [])
        for frame in frames:
            comments = thin_out([*comments, *frame.loc[~frame["opens"], "us"].tolist()], wait)
            openings = frame[frame["opens"]]
            for us, new_id, login in zip(openings["us"].tolist(), openings["event_id"], openings["actor_login"]):
                if opened is None or (us, new_id) < (opened, event_id):
                    opened, event_id, by = us, new_id, login
        if opened is not None:
            # The opening can only move back, and its deadline with it.
            comments = [c for c in comments if c <= opened + wait]
            answered = any(c >= opened for c in comments)
            yield pd.DataFrame([(*key, opened, by, answered)], columns=["repo_name", "number", "opened_us", "opened_by", "answered"])
        state.update((opened, event_id, by, comments))

    return follow


class UnansweredIssues:
    """Follows issue events that arrive as Parquet files at ``source``; ``root`` holds state and results."""

    def __init__(self, spark: SparkSession, source: str, root: str, wait: timedelta = timedelta(days=7), max_files_per_trigger: int = 1000):
        configure(spark)
        self.spark, self.source, self.tables = spark, source, StreamTables(root)
        self.wait = wait // timedelta(microseconds=1)
        self.max_files_per_trigger = max_files_per_trigger

    def _consume(self, name: str, output: Callable[[DataFrame], DataFrame], mode: str) -> None:
        """Run what has arrived through one stream, whose batches are written as side table ``name``."""

        def write(batch: DataFrame, batch_id: int) -> None:
            self.tables.write(batch.withColumn("batch", F.lit(batch_id).cast("long")), name, batch_id)

        events = self.spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", self.max_files_per_trigger).parquet(self.source)
        writer = output(events).writeStream.outputMode(mode).option("checkpointLocation", self.tables.path("checkpoints", name))
        writer.trigger(availableNow=True).foreachBatch(write).start().awaitTermination()

    def run(self) -> None:
        """Take in all files that have arrived since the last run."""

        def issues(events: DataFrame) -> DataFrame:
            steps = issue_steps(events).select(*THREAD, F.unix_micros(F.col("created_at").cast("timestamp")).alias("us"), "event_id", "actor_login", "opens")
            return steps.groupBy(*THREAD).applyInPandasWithState(follow_issues(self.wait), ISSUES_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

        self._consume("issues", issues, "update")
        self._consume("clock", lambda events: events.agg(F.max("created_at").alias("now")), "complete")

    def alerts(self) -> DataFrame:
        """Issues without a comment from their opening to their deadline, once an event as late as that has arrived."""
        written = self.tables.read(self.spark, "issues", f"{ISSUES_SCHEMA}, batch long")
        latest = written.groupBy(*THREAD).agg(F.max_by(F.struct("opened_us", "opened_by", "answered"), "batch").alias("i")).select(*THREAD, "i.*")
        now = self.tables.latest(self.spark, "clock", "now timestamp_ntz, batch long").agg(F.max("now")).scalar()

        def time(us) -> Column:
            return F.timestamp_micros(us).cast("timestamp_ntz")

        waiting = latest.filter(~F.col("answered")).withColumn("deadline", time(F.col("opened_us") + self.wait))
        return waiting.filter(F.col("deadline") <= now).select(*THREAD, time("opened_us").alias("opened_at"), "opened_by", "deadline")
