"""Schemas and fixed vocabularies of the event data."""

from __future__ import annotations

from pyspark.sql import types as T

# The event table: fifteen columns, keyed by event_id, partitioned by month.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), False),
        T.StructField("event_type", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("repo_owner", T.StringType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("org_login", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("is_public", T.BooleanType()),
        T.StructField("payload", T.StringType()),
        T.StructField("raw_event", T.StringType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# One landed archive line: the file it came from and its 1-based position.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# One attempt to load one archive file.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("started_at", T.TimestampNTZType(), False),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("lines_read", T.LongType()),
        T.StructField("status", T.StringType(), False),
    ]
)

# Weekday names in report order, Monday first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Event types that the health and package reports count by name.
PUSH, ISSUES, PULL_REQUEST, WATCH = "PushEvent", "IssuesEvent", "PullRequestEvent", "WatchEvent"

# Packages compared when no list is given.
DEFAULT_PACKAGES = ["pandas", "numpy", "matplotlib", "pytorch", "tensorflow"]

# Suffix that marks automation accounts.
BOT_SUFFIX = "[bot]"
