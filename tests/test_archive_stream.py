"""Batches of the archive stream. All events are made up for the test."""

import json
from datetime import date, datetime

from repopulse.session import configure
from repopulse.sources import fs
from repopulse.sources.archive import write_landed_files
from repopulse.streaming.archive_stream import ArchiveStream, DailyActive


def test_many_small_hour_files_make_one_batch(spark, scratch):
    configure(spark)
    event = {"type": "PushEvent", "repo": {"name": "a/b"}, "actor": {"login": "u"}}
    hours = [(day, hour) for day in (1, 2, 3) for hour in range(24)]
    lines = [(f"landing/c0/2024-04-{day:02d}-{hour}.json.gz", 1, json.dumps(event | {"id": f"{day}-{hour}", "created_at": f"2024-04-{day:02d}T{hour:02d}:10:00Z"})) for day, hour in hours]
    write_landed_files(spark.createDataFrame(lines, "file_name string, line_no int, line string"), scratch)
    stream = ArchiveStream(spark, f"{scratch}/landing", f"{scratch}/state")
    stream.run()
    assert stream.tables.batches(spark, "seen") == [0]
    assert stream.kept().count() == len(lines)


def test_active_days_are_added_up_in_one_shuffle(spark):
    configure(spark)
    rows = spark.createDataFrame([(datetime(2024, 4, 1, hour), "u", "a/b") for hour in (1, 2)], "created_at timestamp_ntz, actor_login string, repo_name string")
    state = spark.createDataFrame([(date(2024, 4, 1), "u", "a/b", 3)], DailyActive.state_schema)
    _, merged = DailyActive().step(rows, state, None)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in merged.collect()] == [(date(2024, 4, 1), "u", "a/b", 5)]


def landed_copies(spark, scratch):
    """A stream without an event table over two hours, one file a batch; the second repeats the first one's event."""
    configure(spark)
    event = {"type": "PushEvent", "repo": {"name": "a/b"}, "actor": {"login": "u"}, "created_at": "2024-04-01T00:10:00Z"}
    lines = [(f"landing/c0/2024-04-01-{hour}.json.gz", n + 1, json.dumps(event | {"id": name})) for hour, names in enumerate(["a", "abb"]) for n, name in enumerate(names)]
    write_landed_files(spark.createDataFrame(lines, "file_name string, line_no int, line string"), scratch)
    stream = ArchiveStream(spark, f"{scratch}/landing", f"{scratch}/state", max_files_per_trigger=1)
    stream.run()
    assert sorted(r.event_id for r in stream.kept().collect()) == ["a", "b"]
    return stream


def test_columns_of_the_event_table_are_not_worked_out_without_one(spark, scratch):
    stream = landed_copies(spark, scratch)
    columns = spark.read.parquet(*stream.tables.folders(spark, "assessed")).columns
    assert not {"payload", "month", "day_of_week", "org_login"} & set(columns)


def test_events_of_a_batch_are_written_once_to_find_copies(spark, scratch):
    stream = landed_copies(spark, scratch)
    keyed = [name for name in fs.list_names(spark, stream.root, True) if name not in ("checkpoint", "sources") and "content_key" in spark.read.parquet(*stream.tables.folders(spark, name)).columns]
    assert keyed == ["assessed", "fresh", "seen"]
