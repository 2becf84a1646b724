"""The stored daily aggregates after loads, against aggregating the whole event table."""

import os
from datetime import datetime

from repopulse.operators.reports import daily_aggregates
from repopulse.plans.daily import COLUMNS, DailyAggregates
from repopulse.schema import EVENT_SCHEMA
from repopulse.session import configure
from repopulse.sources.store import EventStore


def _events(spark, *rows):
    """Event-table rows from (event_id, event_type, repo_name, day of January or February 2024)."""
    times = [datetime(2024, 1 + (day > 31), (day - 1) % 31 + 1, 5) for *_, day in rows]
    return spark.createDataFrame(
        [(i, kind, repo, "", "a", "", t, True, "{}", "{}", t, t.hour, t.strftime("%A"), t.strftime("%Y-%m"), t.year) for (i, kind, repo, _), t in zip(rows, times)],
        EVENT_SCHEMA,
    )


def test_only_touched_dates_are_written_again(spark, scratch):
    configure(spark)
    store = EventStore(spark, f"{scratch}/events").create(
        _events(spark, ("1", "PushEvent", "a/b", 1), ("2", None, "a/b", 2), ("3", "PushEvent", "a/b", 2), ("4", "WatchEvent", "a/c", 3), ("5", "ForkEvent", "a/c", 35))
    )
    daily = DailyAggregates(spark, f"{scratch}/daily").create(store)

    def check(load, dates):
        got = daily.read(load.version).collect()
        assert {r.date.strftime("%m-%d") for r in got if r.refreshed} == dates
        key = [tuple(r[c] for c in COLUMNS) for r in got]
        assert sorted(key, key=repr) == sorted((tuple(r[c] for c in COLUMNS) for r in daily_aggregates(store.read(), None).collect()), key=repr)

    # Event 1 leaves the first of January without events, 2 stays as it is, and 6 is new.
    batch = _events(spark, ("1", "PushEvent", "a/b", 35), ("2", None, "a/b", 2), ("6", "WatchEvent", "a/d", 2))
    for _ in range(2):
        load = store.upsert(batch)
        daily.refresh(store, load)
        # A refresh that is run again changes nothing.
        daily.refresh(store, load)
        check(load, {"01-02", "02-04"})
    load = store.upsert(_events(spark).limit(0))
    daily.refresh(store, load)
    check(load, set())
    assert len([name for name in os.listdir(f"{scratch}/daily") if name.startswith("version=")]) == 4
