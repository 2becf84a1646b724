"""The month-partitioned event table: creation, upsert rules, idempotence and change counts."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from brute import as_text, flatten, reason
from repopulse.plans import ingest
from repopulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from repopulse.session import configure
from repopulse.sources import store, tables
from repopulse.sources.archive import write_landed_files
from repopulse.sources.ledger import LoadLedger


def _row(eid, month_day, etype="PushEvent"):
    ts = datetime.fromisoformat(month_day)
    return (eid, etype, "a/b", "a", "u", "", ts, True, "{}", "{}", ts, ts.hour, ts.strftime("%A"), ts.strftime("%Y-%m"), ts.year)


def test_absent_table_reads_empty_with_schema(spark, scratch):
    configure(spark)
    t = store.EventStore(spark, f"{scratch}/events").create()
    df = t.read()
    assert df.count() == 0 and df.schema == EVENT_SCHEMA


def test_upsert_replaces_inserts_and_moves(spark, scratch):
    configure(spark)
    old = spark.createDataFrame([_row("1", "2024-01-05"), _row("2", "2024-01-06"), _row("3", "2024-02-01")], EVENT_SCHEMA)
    t = store.EventStore(spark, f"{scratch}/events").create(old)
    batch = spark.createDataFrame([_row("2", "2024-03-01", "WatchEvent"), _row("4", "2024-02-02")], EVENT_SCHEMA)
    result = t.upsert(batch)
    after = {r["event_id"]: r for r in t.read().collect()}
    assert set(after) == {"1", "2", "3", "4"}
    assert after["2"]["event_type"] == "WatchEvent" and after["2"]["month"] == "2024-03"
    assert sorted(result.months_rewritten) == ["2024-01", "2024-02", "2024-03"]
    summary = {r["outcome"]: r["row_count"] for r in store.change_summary(result.before, result.batch).collect()}
    assert summary == {"inserted": 1, "replaced": 1, "kept": 2, "moved": 1}
    # The earlier version stays readable.
    assert t.read(version=1).count() == 3


def test_month_emptied_by_moves_disappears(spark, scratch):
    configure(spark)
    t = store.EventStore(spark, f"{scratch}/events").create(spark.createDataFrame([_row("1", "2024-01-05")], EVENT_SCHEMA))
    t.upsert(spark.createDataFrame([_row("1", "2024-02-05")], EVENT_SCHEMA))
    rows = t.read().collect()
    assert [(r["event_id"], r["month"]) for r in rows] == [("1", "2024-02")]


def test_archive_load_twice_is_idempotent(spark, sf0001, scratch):
    configure(spark)
    lines = tables.archive_lines(spark, sf0001)
    t = store.EventStore(spark, f"{scratch}/events").create(tables.stored_events(spark, sf0001))
    ingest.ingest_archive(spark, lines, t, f"{scratch}/run1")
    first = sorted(tuple(r[c] for c in EVENT_COLUMNS if c != "processed_at") for r in t.read().collect())
    ingest.ingest_archive(spark, lines, t, f"{scratch}/run2")
    second = sorted(tuple(r[c] for c in EVENT_COLUMNS if c != "processed_at") for r in t.read().collect())
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_empty_load_changes_nothing(spark, sf0001, scratch):
    configure(spark)
    t = store.EventStore(spark, f"{scratch}/events").create(tables.stored_events(spark, sf0001))
    before = t.read().count()
    empty = spark.createDataFrame([], "file_name string, line_no long, line string")
    ingest.ingest_archive(spark, empty, t, f"{scratch}/run")
    assert t.read().count() == before


def test_ingest_keeps_last_arrival_and_stored_rows(spark, sf0001, scratch):
    """Expected table built from the stored rows and the de-duplicated lines, in plain Python."""
    import json

    import pyarrow.parquet as pq

    from brute import file_hour, kept_lines

    configure(spark)
    t = store.EventStore(spark, f"{scratch}/events").create(tables.stored_events(spark, sf0001))
    ingest.ingest_archive(spark, tables.archive_lines(spark, sf0001), t, f"{scratch}/run")
    got = {r["event_id"]: r["raw_event"] for r in t.read().collect()}
    stored = {r["event_id"]: r["raw_event"] for r in pq.read_table(f"{sf0001}/stored_events.parquet").to_pylist()}
    rows = pq.read_table(f"{sf0001}/archive_lines.parquet").to_pylist()
    line_of = {(r["file_name"], r["line_no"]): r["line"] for r in rows}
    kept = sorted(kept_lines(rows), key=lambda k: (file_hour(k[0]), k[0], k[1]))
    want = dict(stored)
    for f, n, eid in kept:
        want[eid] = line_of[(f, n)]
    assert got.keys() == want.keys()
    assert all(json.loads(got[k]) == json.loads(want[k]) for k in want)


def test_second_resume_loads_nothing(spark, sf0001, scratch):
    from repopulse.sources import ledger

    configure(spark)
    t = store.EventStore(spark, f"{scratch}/events").create(tables.stored_events(spark, sf0001))
    book = ledger.LoadLedger(spark, f"{scratch}/ledger")
    book.append(tables.read_table(spark, sf0001, "load_ledger"))
    lines = tables.archive_lines(spark, sf0001)
    first = ingest.resume_load(spark, lines, book, t, f"{scratch}/run1", run_id=10_000)
    assert first is not None
    after_first = sorted(tuple(r) for r in t.read().collect())
    versions = t.versions()
    assert ingest.resume_load(spark, lines, book, t, f"{scratch}/run2", run_id=10_001) is None
    assert t.versions() == versions
    assert sorted(tuple(r) for r in t.read().collect()) == after_first
    # Every landed file's latest attempt is now done.
    latest = {r["file_name"]: r["status"] for r in ledger.latest_attempts(book.read()).collect()}
    assert {f for f in latest if latest[f] == "done"} >= {r["file_name"] for r in lines.select("file_name").distinct().collect()}


def test_a_version_commits_once(spark, scratch):
    import pytest

    configure(spark)
    t = store.EventStore(spark, f"{scratch}/events").create(spark.createDataFrame([_row("1", "2024-01-05")], EVENT_SCHEMA))
    t.upsert(spark.createDataFrame([_row("2", "2024-01-06")], EVENT_SCHEMA))
    with pytest.raises(Exception):
        t._write_commit(2, "another-run", {})
    assert sorted(r["event_id"] for r in t.read().collect()) == ["1", "2"]


def test_the_ledger_has_one_row_for_each_attempt(spark, scratch):
    ledger = LoadLedger(spark, f"{scratch}/ledger")
    files = spark.createDataFrame([("a.json.gz",), ("b.json.gz",)], "file_name string")
    ledger.start(files, run_id=1)
    ledger.finish(files.limit(1).withColumn("lines_read", F.lit(5)), run_id=1)
    assert sorted(r["status"] for r in ledger.read().collect()) == ["done", "running"]
    ledger.start(files, run_id=2)
    assert sorted(r["attempt"] for r in ledger.read().collect()) == [1, 1, 2, 2]


def test_an_adopted_table_stays_in_place(spark, scratch):
    configure(spark)
    path = f"{scratch}/given"
    spark.createDataFrame([_row("1", "2024-01-05"), _row("2", "2024-02-06"), _row("3", "2024-03-01")], EVENT_SCHEMA).write.parquet(path)
    t = store.EventStore(spark, f"{scratch}/events").adopt(path)
    assert t.read().count() == 3 and t.read(months=["2024-02"]).count() == 1
    t.upsert(spark.createDataFrame([_row("2", "2024-03-02")], EVENT_SCHEMA))
    t.upsert(spark.createDataFrame([_row("4", "2024-02-02")], EVENT_SCHEMA))
    assert {r["event_id"]: (r["month"], r["load_no"]) for r in t.read(load_no=True).collect()} == {"1": ("2024-01", 0), "2": ("2024-03", 1), "3": ("2024-03", 0), "4": ("2024-02", 2)}
    assert t.read(version=1).count() == spark.read.parquet(path).count() == 3


def _landed(name, *events):
    # Made-up events: (id, day of creation, type).
    lines = [json.dumps({"id": i, "type": kind, "repo": {"name": "a/b"}, "actor": {"login": "u"}, "created_at": f"{day}T10:00:00Z"}) for i, day, kind in events]
    return [(name, n, line) for n, line in enumerate([*lines, "{bad"], 1)]


def test_each_run_loads_what_landed_since_the_last(spark, scratch):
    configure(spark)
    path, lines = f"{scratch}/given", "file_name string, line_no long, line string"
    spark.createDataFrame([_row("1", "2024-01-05"), _row("2", "2024-01-06")], EVENT_SCHEMA).write.parquet(path)
    t, book = store.EventStore(spark, f"{scratch}/events").adopt(path), LoadLedger(spark, f"{scratch}/ledger")
    load = lambda number: ingest.load_landed(spark, f"{scratch}/landing", book, t, f"{scratch}/run{number}", run_id=number)
    state = lambda: {r["event_id"]: (r["event_type"], r["month"], r["load_no"]) for r in t.read(load_no=True).collect()}
    write_landed_files(spark.createDataFrame(_landed("landing/c/2024-02-01-7.json.gz", ("2", "2024-02-01", "A"), ("3", "2024-02-01", "A")), lines), scratch)
    load(1)
    assert state() == {"1": ("PushEvent", "2024-01", 0), "2": ("A", "2024-02", 1), "3": ("A", "2024-02", 1)}
    assert load(2) is None and t.versions() == [1, 2]
    write_landed_files(spark.createDataFrame(_landed("landing/d/2024-02-01-9.json.gz", ("3", "2024-03-01", "B")), lines), scratch)
    report = load(3)
    assert state() == {"1": ("PushEvent", "2024-01", 0), "2": ("A", "2024-02", 1), "3": ("B", "2024-03", 2)}
    assert {r["status"]: r["line_count"] for r in report.status_counts.collect()} == {"ok": 1, "malformed": 1}
    assert spark.read.parquet(f"{scratch}/run3/assessed").select("file_name").distinct().count() == 1


def test_rows_are_derived_anew_from_their_raw_events(spark, sf0001, scratch):
    configure(spark)
    rows = [r.asDict() for r in tables.stored_events(spark, sf0001).collect()]
    # Deliberately damaged rows: a month that is wrong, a raw event that is cut off, and one of another event.
    rows[0]["month"], rows[1]["raw_event"], rows[2]["raw_event"] = "1999-01", "{bad", rows[3]["raw_event"]
    t = store.EventStore(spark, f"{scratch}/events").create(spark.createDataFrame([tuple(r[c] for c in EVENT_COLUMNS) for r in rows], EVENT_SCHEMA))
    aside = {r["event_id"]: r["reason"] for r in ingest.reprocess_events(spark, t, f"{scratch}/run1").collect()}
    want = {}
    for row in rows:
        why, event = reason(row["raw_event"])
        if why is None and as_text(event["id"]) == row["event_id"]:
            assert row["event_id"] not in aside
            row = flatten(event, row["raw_event"])
        else:
            assert aside.pop(row["event_id"]) == (why or "other_id")
            row["payload"] = json.loads(row["payload"])
        want[row["event_id"]] = row
    got = lambda: {r["event_id"]: {**r.asDict(), "payload": json.loads(r["payload"])} for r in t.read().drop("processed_at").collect()}
    for row in want.values():
        row.pop("processed_at", None)
    first = got()
    assert first == want and not aside
    ingest.reprocess_events(spark, t, f"{scratch}/run2")
    assert got() == first


def test_appended_rows_replace_stored_ones_before_and_after_they_are_folded_in(spark, scratch):
    def rows(*events):
        # Events made up for the test.
        made = spark.createDataFrame(events, "event_id string, event_type string, month string")
        return made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA])

    table = store.EventStore(spark, f"{scratch}/events").create(rows(("a", "old", "2024-01"), ("b", "old", "2024-01"), ("c", "old", "2024-02")))
    before = table._commit()["months"]
    table.append(rows(("a", "first", "2024-02"), ("d", "first", "2024-03")))
    table.append(rows(("a", "second", "2024-03")))
    # Nothing but the new rows is written.
    assert table._commit()["months"] == before
    want = {("a", "second", "2024-03", 2), ("b", "old", "2024-01", 0), ("c", "old", "2024-02", 0), ("d", "first", "2024-03", 1)}
    found = lambda **only: sorted(tuple(r) for r in table.read(load_no=True, **only).select("event_id", "event_type", "month", "load_no").collect())
    assert found() == sorted(want)
    assert found(months=["2024-02"]) == [("c", "old", "2024-02", 0)]
    table.fold()
    assert table._commit()["appended"] == [] and found() == sorted(want)
