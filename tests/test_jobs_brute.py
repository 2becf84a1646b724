"""Loads and audits against plain-Python readings of the same tables."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from brute import as_text, canonical, file_hour, kept_lines, parse_time, reason
from repopulse import jobs
from repopulse.operators import events
from repopulse.plans import ingest
from repopulse.session import configure
from repopulse.sources import ledger, tables


def _t(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _feed_kept(folder, limit=500):
    """Feed elements kept before the upsert, in feed arrival order: (order, event_id, element)."""
    watch = {r["repo_name"] for r in _t(folder, "watch_repos")}
    elements = []
    for p in _t(folder, "feed_pages"):
        if p["status_code"] != 200 or p["repo_name"] not in watch:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for i, el in enumerate(body):
            elements.append(((p["fetched_at"], p["repo_name"], p["page"], i), el))
    elements.sort(key=lambda x: x[0])
    seen, kept = set(), []
    for order, el in elements:
        why, v = reason(json.dumps(el))
        if why is not None:
            continue
        key = canonical(v)
        if key in seen:
            continue
        seen.add(key)
        kept.append((order, as_text(v["id"]), v))
    newest = defaultdict(dict)
    for order, eid, v in kept:
        t = parse_time(v["created_at"])
        cur = newest[order[1]].get(eid)
        newest[order[1]][eid] = t if cur is None or t > cur else cur
    allowed = set()
    for repo, ids in newest.items():
        for eid, _ in sorted(ids.items(), key=lambda x: (-x[1].timestamp(), x[0]))[:limit]:
            allowed.add((repo, eid))
    return [k for k in kept if (k[0][1], k[1]) in allowed]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


def test_feed_load(spark, folder):
    configure(spark)
    got = {r["event_id"]: json.loads(r["raw_event"]) for r in jobs.ingest_repo_feed(spark, folder).collect()}
    want = {r["event_id"]: json.loads(r["raw_event"]) for r in _t(folder, "stored_events")}
    for order, eid, v in _feed_kept(folder):
        want[eid] = v
    assert got == want


@pytest.mark.parametrize("n", [100, None])
def test_collect_to_target(spark, folder, n):
    configure(spark)
    lines = _t(folder, "archive_lines")
    line_of = {(r["file_name"], r["line_no"]): r["line"] for r in lines}
    primary = sorted(kept_lines(lines), key=lambda k: (file_hour(k[0]), k[0], k[1]))
    want = [("archive", eid, json.loads(line_of[(f, ln)])) for f, ln, eid in primary]
    want += [("feed", eid, v) for _, eid, v in _feed_kept(folder)]
    if n is None:
        n = len(primary) + 3  # crosses into the feed
    want = want[:n]
    kept, _ = ingest.archive_batch(events.assess_lines(tables.archive_lines(spark, folder)))
    feed_kept, _ = ingest.feed_batch(tables.read_table(spark, folder, "feed_pages"), tables.read_table(spark, folder, "watch_repos"))
    got = ingest.collect_to_target(kept, feed_kept, n).orderBy("arrival_rank").collect()
    assert [r["arrival_rank"] for r in got] == list(range(1, len(want) + 1))
    assert [(r["source"], r["event_id"], json.loads(r["raw_event"])) for r in got] == want


def test_resume_loads_only_unfinished_files(spark, folder):
    configure(spark)
    book = _t(folder, "load_ledger")
    latest = {}
    for r in book:
        k = (r["attempt"], r["started_at"])
        if r["file_name"] not in latest or k > latest[r["file_name"]][0]:
            latest[r["file_name"]] = (k, r["status"])
    done = {f for f, (_, s) in latest.items() if s == "done"}
    lines = [r for r in _t(folder, "archive_lines") if r["file_name"] not in done]
    line_of = {(r["file_name"], r["line_no"]): r["line"] for r in lines}
    want = {r["event_id"]: json.loads(r["raw_event"]) for r in _t(folder, "stored_events")}
    for f, ln, eid in sorted(kept_lines(lines), key=lambda k: (file_hour(k[0]), k[0], k[1])):
        want[eid] = json.loads(line_of[(f, ln)])
    got = {r["event_id"]: json.loads(r["raw_event"]) for r in jobs.resume_interrupted_load(spark, folder).collect()}
    assert got == want
    progress = {r["file_name"]: r for r in ledger.load_progress(tables.archive_lines(spark, folder), tables.read_table(spark, folder, "load_ledger")).collect()}
    assert {f for f, r in progress.items() if not r["needs_load"]} == done
    landed = Counter(r["file_name"] for r in _t(folder, "archive_lines"))
    for f, r in progress.items():
        assert r["landed_lines"] == landed.get(f, 0)
        assert r["latest_status"] == (latest[f][1] if f in latest else "never")


def test_fetch_audit(spark, folder):
    configure(spark)
    watch = {r["repo_name"] for r in _t(folder, "watch_repos")}
    pages = _t(folder, "feed_pages")
    want = {}
    for name in {p["repo_name"] for p in pages} | watch:
        mine = [p for p in pages if p["repo_name"] == name]
        els = []
        for p in mine:
            if p["status_code"] == 200:
                try:
                    body = json.loads(p["body"])
                except ValueError:
                    body = None
                if isinstance(body, list):
                    els += [e for e in body if isinstance(e, dict)]
        ids = {as_text(e["id"]) for e in els if e.get("id") is not None}
        times = [parse_time(e.get("created_at")) for e in els]
        times = [t for t in times if t is not None]
        want[name] = (
            name in watch, len(mine), sum(p["status_code"] == 200 for p in mine), sum(p["status_code"] == 403 for p in mine),
            sum(p["status_code"] == 404 for p in mine), len(els), len(ids), max(times) if times else None,
        )
    got = {r["repo_name"]: tuple(r)[1:] for r in jobs.feed_fetch_audit(spark, folder).collect()}
    assert got == want


def test_duplicates_lateness_and_coverage(spark, folder):
    configure(spark)
    lines = _t(folder, "archive_lines")
    ok = []
    for r in lines:
        why, v = reason(r["line"])
        if why is None:
            ok.append((file_hour(r["file_name"]), r["file_name"], r["line_no"], v))
    ok.sort(key=lambda x: x[:3])
    by_id = defaultdict(list)
    for h, f, n, v in ok:
        by_id[as_text(v["id"])].append((f, canonical(v)))
    want = {eid: (len(x), len({c for _, c in x}), x[0][0], x[-1][0]) for eid, x in by_id.items() if len(x) >= 2}
    got = {r["event_id"]: tuple(r)[1:] for r in jobs.duplicate_audit(spark, folder).collect()}
    assert got == want

    buckets = Counter()
    worst = {}
    for h, f, n, v in ok:
        d = h - parse_time(v["created_at"])
        b = "early" if d <= -timedelta(hours=1) else "on_time" if d <= timedelta(0) else "late_under_1h" if d <= timedelta(hours=1) else "late_1h_to_24h" if d <= timedelta(hours=24) else "late_over_24h"
        buckets[b] += 1
        if b.startswith("late"):
            worst[b] = max(worst.get(b, 0), int(d.total_seconds() // 1))
    got = {r["bucket"]: (r["event_count"], r["max_delay_seconds"]) for r in jobs.late_event_report(spark, folder).collect()}
    for b in events.LATENESS_BUCKETS:
        assert got[b] == (buckets.get(b, 0), worst.get(b))

    hours = defaultdict(set)
    files = defaultdict(set)
    count = Counter()
    for r in lines:
        h = file_hour(r["file_name"])
        hours[h.date()].add(h.hour)
        files[h.date()].add(r["file_name"])
        count[h.date()] += 1
    lo, hi = min(hours), max(hours)
    cov = {r["date"]: tuple(r)[1:] for r in jobs.archive_hour_coverage(spark, folder).collect()}
    d = lo
    while d <= hi:
        assert cov[d] == (len(hours.get(d, ())), 24 - len(hours.get(d, ())), len(files.get(d, ())), count.get(d, 0))
        d += timedelta(days=1)
    assert len(cov) == (hi - lo).days + 1
    assert datetime(2024, 3, 10).date() in cov and cov[datetime(2024, 3, 10).date()][0] == 0
