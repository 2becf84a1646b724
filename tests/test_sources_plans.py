"""Landed files, caps, snapshots, and properties of the physical plans."""

import gzip
import json
import os
import re
from collections import Counter

import pytest
from brute import as_text, file_hour, kept_lines, reason, status
from repopulse.operators import events, insights, reports, trends
from repopulse.plans import ingest
from repopulse.schema import EVENT_COLUMNS
from repopulse.session import configure
from repopulse.sources import archive, store, tables


def _event(i, hour):
    return json.dumps({"id": str(i), "type": "PushEvent", "repo": {"name": "a/b"}, "actor": {"login": "u"}, "created_at": f"2024-04-29T{hour:02d}:10:00Z"})


def _land(root):
    # Made-up hour files in two collector folders; one line is cut off and one is empty.
    expected = {}
    for collector in ("c1", "c2"):
        for day in (27, 28, 29, 30):
            for hour in (9, 12, 15, 18):
                name = f"landing/{collector}/2024-04-{day}-{hour}.json.gz"
                lines = [_event(day * 100 + hour * 3 + k, hour) for k in range(3)]
                if hour == 12:
                    lines += ['{"id": "cut', ""]
                path = os.path.join(root, name)
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with gzip.open(path, "wt") as f:
                    f.write("\n".join(lines) + "\n")
                expected[name] = lines
    return os.path.join(root, "landing"), expected


def test_landed_files_round_trip(spark, scratch):
    configure(spark)
    root, expected = _land(scratch)
    got = archive.read_landed_files(spark, root).collect()
    want = Counter((name, i + 1, line) for name, lines in expected.items() for i, line in enumerate(lines))
    assert Counter((r["file_name"], r["line_no"], r["line"]) for r in got) == want
    counts = {r["status"]: r["line_count"] for r in events.status_counts(events.classify_lines(archive.read_landed_files(spark, root))).collect()}
    assert counts == {"ok": 96, "malformed": 16}


def test_landed_hours_are_chosen_by_file(spark, scratch):
    configure(spark)
    root, expected = _land(scratch)
    got = archive.read_landed_hours(spark, root, as_of="2024-04-30", days=3, hours=(9, 12)).collect()
    names = {r["file_name"] for r in got}
    want = {n for n in expected if any(f"2024-04-{d}-{h}." in n for d in (28, 29, 30) for h in (9, 12))}
    assert names == want
    table_form = archive.select_hours(archive.read_landed_files(spark, root), as_of="2024-04-30", days=3, hours=(9, 12))
    assert sorted(tuple(r) for r in table_form.collect()) == sorted(tuple(r) for r in got)


def test_hour_presets(spark, scratch):
    configure(spark)
    root, expected = _land(scratch)
    as_of, days, hours = archive.preset_window("yesterday_afternoon", "2024-04-30")
    got = {r["file_name"] for r in archive.read_landed_hours(spark, root, as_of, days, hours).collect()}
    assert got == {"landing/c1/2024-04-29-15.json.gz", "landing/c2/2024-04-29-15.json.gz"}


def test_caps_per_file(spark, sf001):
    configure(spark)
    lines = tables.archive_lines(spark, sf001)
    per_file = {r["file_name"]: r["count"] for r in lines.groupBy("file_name").count().collect()}
    capped = {r["file_name"]: r["count"] for r in archive.cap_lines(lines, 2).groupBy("file_name").count().collect()}
    assert capped == {f: min(2, n) for f, n in per_file.items()}
    import pyarrow.parquet as pq

    from brute import reason

    parsed = Counter()
    first = {}
    for r in sorted(pq.read_table(f"{sf001}/archive_lines.parquet").to_pylist(), key=lambda r: r["line_no"]):
        if reason(r["line"])[0] != "not_json":
            parsed[r["file_name"]] += 1
            first.setdefault(r["file_name"], r["line_no"])
    got = {r["file_name"]: r["line_no"] for r in archive.cap_events(lines, 1).collect()}
    assert got == first


def test_landed_lines_are_numbered_without_moving_the_text(spark, scratch):
    root, _ = _land(scratch)
    plan = _plan(archive.read_landed_files(spark, root))
    assert "Window" not in plan and "Exchange" not in plan


def test_landed_names_survive_odd_folders(spark, scratch):
    configure(spark)
    root = f"{scratch}/landing/a+b c/landing"
    lines = [("landing/c 1/2024-04-29-7.json.gz", 1, "first"), ("landing/c 1/2024-04-29-7.json.gz", 2, None), ("landing/c+2/2024-04-29-8.json.gz", 1, "é")]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert archive.write_landed_files(frame, root.removesuffix("/landing")).agg({"lines": "sum"}).first()[0] == 3
    got = {tuple(r) for r in archive.read_landed_files(spark, root).collect()}
    assert got == {(name, n, line or "") for name, n, line in lines}
    assert {r.file_name for r in archive.landed_files(spark, root).collect()} == {name for name, _, _ in lines}
    assert archive.read_landed_files(spark, root, only=[lines[2][0]]).collect() == [lines[2]]


def test_a_snapshot_can_be_loaded_again(spark, sf0001, scratch):
    configure(spark)
    lines, columns = tables.archive_lines(spark, sf0001), [c for c in EVENT_COLUMNS if c != "processed_at"]
    first = store.EventStore(spark, f"{scratch}/first").adopt(f"{sf0001}/stored_events.parquet")
    report = ingest.ingest_archive(spark, lines, first, f"{scratch}/run1")
    saved = ingest.read_snapshot(spark, report.snapshot_path)
    kept = {(f, line_id) for f, _, line_id in kept_lines([r.asDict() for r in lines.collect()])}
    assert {(r["file_name"], as_text(json.loads(r["line"])["id"])) for r in saved.collect()} == kept
    again = store.EventStore(spark, f"{scratch}/again").adopt(f"{sf0001}/stored_events.parquet")
    ingest.ingest_archive(spark, saved, again, f"{scratch}/run2", snapshot=False)
    assert sorted(map(tuple, again.read().select(columns).collect())) == sorted(map(tuple, first.read().select(columns).collect()))
    counts = {r["status"]: r["line_count"] for r in report.status_counts.collect()}
    assert counts == Counter(status(reason(r["line"])[0]) for r in lines.collect())


def test_further_hours_are_read_only_while_events_are_missing(spark, sf001, scratch):
    configure(spark)
    lines, asked = tables.archive_lines(spark, sf001), []
    rows = [r.asDict() for r in lines.collect() if reason(r["line"])[0] != "not_json"]

    def read(as_of, days, hours):
        asked.append(tuple(hours))
        return archive.select_hours(lines, as_of, days, hours)

    events_of = lambda days, hours: {(r["file_name"], r["line_no"]) for r in rows if file_hour(r["file_name"]).day in days and file_hour(r["file_name"]).hour in hours and "2024-04" in r["file_name"]}
    preferred = events_of((28, 29, 30), (12, 15, 18))
    further = [events_of((30,), (h,)) for h in (10, 11, 13, 14)]
    for target in (1, len(preferred), len(preferred) + 1, len(preferred) + len(further[0]) + 1, 50_000):
        asked.clear()
        got = ingest.collect_hours(read, f"{scratch}/{target}", "2024-04-30", target=target).collect()
        want, hours = set(), iter(further)
        while len(preferred | want) < target and (hour := next(hours, None)) is not None:
            want |= hour
        assert {(r.file_name, r.line_no) for r in got if r.source == "preferred"} == preferred
        assert {(r.file_name, r.line_no) for r in got if r.source == "extra"} == want
        assert len(asked) == (1 if target <= len(preferred) else 2 if target == len(preferred) + 1 else len(asked))
        assert target < 50_000 or len(asked) == 5


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_read_narrow_columns(spark, sf001):
    configure(spark)
    ev = tables.stored_events(spark, sf001)
    for df in (reports.top_repositories(ev), reports.repository_health(ev, as_of="2024-05-01"), insights.insights(ev), trends.detect_trends(ev, as_of="2024-05-01")):
        plan = _plan(df)
        assert "EvalPython" not in plan
        assert "raw_event" not in plan and "payload" not in plan


def test_leaders_sort_nothing(spark, sf001):
    configure(spark)
    assert "rangepartitioning" not in _plan(insights.leaders(tables.stored_events(spark, sf001)))


@pytest.mark.parametrize(("report", "most"), [(insights.insights, 2), (insights.leaders, 2), (insights.peak_times, 1), (insights.dashboard_summary, 1)])
def test_headlines_share_one_pass(spark, sf001, capsys, report, most):
    configure(spark)
    df = report(tables.stored_events(spark, sf001))
    df.collect()
    capsys.readouterr()
    df.explain("formatted")
    # Every operator that runs has one numbered section; plans before adaptive changes and reused ones have none of their own.
    final = capsys.readouterr().out
    assert 1 <= len(re.findall(r"^\(\d+\) Scan parquet", final, re.MULTILINE)) <= most


def test_package_comparison_scans_events_once(spark, sf001):
    configure(spark)
    ev = tables.stored_events(spark, sf001)
    pk = reports.package_list(spark)
    plan = _plan(reports.compare_packages(ev, pk, as_of="2024-05-01"))
    assert plan.count("stored_events.parquet") == 1


def test_weekly_activity_prunes_month_partitions(spark, sf001, scratch):
    configure(spark)
    t = store.EventStore(spark, f"{scratch}/events").create(tables.stored_events(spark, sf001))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = trends.weekly_activity(t.read(), as_of="2024-05-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    # 90 days before 2024-05-01 is 2024-02-01: earlier months are skipped as folders.
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan and ">= 2024-02)" in plan


def test_hot_groups_are_combined_before_the_shuffle(spark, sf001):
    configure(spark)
    flat = events.flatten_lines(tables.archive_lines(spark, sf001))
    for df in (events.dedup_content(flat), events.last_arrivals(flat, "event_id", events.ARCHIVE_ORDER)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        # The partial aggregate runs in every map task, so a group of copies collapses there.
        assert "partial_min" in plan or "partial_max" in plan


def test_sessions_never_window_by_actor_alone(spark, sf001):
    from repopulse.operators import sessions

    configure(spark)
    plan = sessions.sessions(tables.stored_events(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for w in windows:
        spec = w.split("windowspecdefinition(", 1)[1]
        assert "_b" in spec.split(",", 2)[1] or "_b" in spec.split(",", 2)[0]
