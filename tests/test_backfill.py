"""Archive hours that never landed, filled from the feed. All events are made up for the test."""

import json
from datetime import datetime

from repopulse.plans import ingest
from repopulse.schema import EVENT_COLUMNS
from repopulse.session import configure
from repopulse.sources.store import EventStore


def _event(event_id, hour, kind="PushEvent"):
    return {"id": event_id, "type": kind, "repo": {"name": "a/b"}, "actor": {"login": "u"}, "created_at": f"2024-04-29T{hour:02d}:10:00Z"}


def test_gaps_are_filled_once_and_stored_rows_stay(spark, scratch):
    configure(spark)
    # Hours 10, 12 and 15 landed, so 11, 13 and 14 are missing.
    landed = [(f"landing/c{n}/2024-04-29-{hour}.json.gz", 1, json.dumps(_event(f"archived{hour}", hour))) for n, hour in enumerate((10, 12, 15))]
    lines = spark.createDataFrame(landed, "file_name string, line_no int, line string")
    fetches = [
        [_event("new", 11), _event("archived12", 11, "WatchEvent"), _event("landed hour", 12), _event("before", 9), _event("after", 16), _event("moved", 13)],
        [_event("new", 11), _event("moved", 12), _event("late", 14)],
    ]
    pages = spark.createDataFrame(
        [("a/b", 1, datetime(2024, 4, 30, n), 200, json.dumps(body)) for n, body in enumerate(fetches)],
        "repo_name string, page int, fetched_at timestamp_ntz, status_code int, body string",
    )
    watch = spark.createDataFrame([("a/b", 1, datetime(2024, 1, 1))], "repo_name string, priority int, added_at timestamp_ntz")
    store = EventStore(spark, f"{scratch}/events").create()
    ingest.ingest_archive(spark, lines, store, f"{scratch}/load", snapshot=False)
    before = {tuple(r) for r in store.read().collect()}
    files = set(store.read().inputFiles())

    added = ingest.backfill_gaps(spark, lines, pages, watch, store, f"{scratch}/first").collect()
    assert {(r.event_id, r.missing_hour.hour, r.created_at.minute) for r in added} == {("new", 11, 10), ("late", 14, 10)}
    after = store.read().select(*EVENT_COLUMNS).collect()
    assert before < {tuple(r) for r in after} and len(after) == len(before) + 2
    # The month of the two new events isn't written again.
    assert files < set(store.read().inputFiles())
    assert ingest.backfill_gaps(spark, lines, pages, watch, store, f"{scratch}/second").count() == 0
    assert {tuple(r) for r in store.read().collect()} == {tuple(r) for r in after}
