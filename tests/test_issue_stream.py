"""The alert on unanswered issues against a plain statement of its rule, over runs that stop in between."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row

from repopulse.session import configure
from repopulse.sources import tables
from repopulse.streaming.issue_stream import EVENTS_SCHEMA, UnansweredIssues, thin_out

WEEK = timedelta(days=7)


def _expected(rows):
    opened, comments = {}, {}
    for r in rows:
        try:
            payload = json.loads(r.payload)
            number = payload["issue"]["number"]
        except (ValueError, KeyError, TypeError):
            continue
        if type(number) is not int:
            continue
        key = r.repo_name, number
        if r.event_type == "IssuesEvent" and payload.get("action") == "opened":
            first = r.created_at, r.event_id, r.actor_login
            opened[key] = min(opened.get(key, first), first, key=lambda o: o[:2])
        elif r.event_type == "IssueCommentEvent":
            comments.setdefault(key, []).append(r.created_at)
    now = max((r.created_at for r in rows), default=None)
    return {
        (*key, at, by, at + WEEK)
        for key, (at, _, by) in opened.items()
        if at + WEEK <= now and not any(at <= c <= at + WEEK for c in comments.get(key, []))
    }


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_arrival_order_and_restarts_change_nothing(spark, request, scratch, which):
    configure(spark)
    rows = tables.read_table(spark, request.getfixturevalue(which), "thread_events").collect()
    # Made-up issues: an earlier opening that arrives late, a comment at the very deadline, one just after it.
    start = datetime(2024, 1, 1)
    for number, after in ((1, WEEK), (2, WEEK + timedelta(microseconds=1)), (3, timedelta(days=-1))):
        payload = json.dumps({"action": "opened", "issue": {"number": number}})
        rows += [
            Row(event_id=f"o{number}", event_type="IssuesEvent", repo_name="made/up", actor_login=None, created_at=start, payload=payload),
            Row(event_id=f"p{number}", event_type="IssuesEvent", repo_name="made/up", actor_login="b", created_at=start + timedelta(days=2), payload=payload),
            Row(event_id=f"c{number}", event_type="IssueCommentEvent", repo_name="made/up", actor_login="c", created_at=start + after, payload=payload),
        ]
    random.Random(7).shuffle(rows)
    for part in range(3):
        spark.createDataFrame(rows[part::3], EVENTS_SCHEMA).coalesce(2).write.mode("append").parquet(f"{scratch}/events")
        stream = UnansweredIssues(spark, f"{scratch}/events", f"{scratch}/state", max_files_per_trigger=1)
        stream.run()
        arrived = [r for p in range(part + 1) for r in rows[p::3]]
        got = [tuple(r) for r in stream.alerts().collect()]
        assert len(got) == len(set(got)) and set(got) == _expected(arrived)
    assert {r[1] for r in got if r[0] == "made/up"} == {2, 3}


def test_thinned_out_times_answer_for_all():
    draw = random.Random(3)
    for _ in range(200):
        times, wait = [draw.randrange(60) for _ in range(draw.randrange(25))], draw.randrange(1, 15)
        kept = thin_out(times, wait)
        assert set(kept) <= set(times)
        for start in range(-wait, 61):
            assert any(start <= t <= start + wait for t in times) == any(start <= t <= start + wait for t in kept)
