"""Payload reports against plain-Python readings of the same payloads."""

import json
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

from repopulse.operators import activity
from repopulse.session import configure
from repopulse.sources import tables

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def _rows(folder):
    return pq.read_table(f"{folder}/stored_events.parquet", columns=["event_id", "event_type", "repo_name", "payload"]).to_pylist()


def _obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def test_commit_terms_match_python(spark, sf001):
    configure(spark)
    occ, pushes, repos = Counter(), defaultdict(set), defaultdict(set)
    for r in _rows(sf001):
        if r["event_type"] != "PushEvent":
            continue
        p = _obj(r["payload"]) or {}
        commits = p.get("commits")
        for c in commits if isinstance(commits, list) else []:
            m = c.get("message") if isinstance(c, dict) else None
            if not isinstance(m, str):
                continue
            for w in WORD.findall(unicodedata.normalize("NFC", m).lower()):
                occ[w] += 1
                pushes[w].add(r["event_id"])
                if r["repo_name"] is not None:
                    repos[w].add(r["repo_name"])
    want = sorted(occ, key=lambda w: (-occ[w], w))[:100]
    got = activity.commit_message_terms(tables.stored_events(spark, sf001)).orderBy("rank").collect()
    assert [r["word"] for r in got] == want
    for r in got:
        assert (r["occurrences"], r["pushes"], r["repositories"]) == (occ[r["word"]], len(pushes[r["word"]]), len(repos[r["word"]]))


def test_pull_request_outcomes_match_python(spark, sf001):
    configure(spark)
    want = defaultdict(lambda: {"pr_events": 0, "opened": 0, "closed": 0, "reopened": 0, "merged": 0, "prs": set()})
    for r in _rows(sf001):
        if r["event_type"] != "PullRequestEvent":
            continue
        w = want[r["repo_name"]]
        w["pr_events"] += 1
        p = _obj(r["payload"])
        if p is None:
            continue
        action = p.get("action")
        if action in ("opened", "closed", "reopened"):
            w[action] += 1
        pr = p.get("pull_request") if isinstance(p.get("pull_request"), dict) else {}
        if action == "closed" and pr.get("merged") is True:
            w["merged"] += 1
        num = p.get("number") if isinstance(p.get("number"), int) and not isinstance(p.get("number"), bool) else None
        if num is None and isinstance(pr.get("number"), int) and not isinstance(pr.get("number"), bool):
            num = pr["number"]
        if num is not None:
            w["prs"].add(num)
    got = {r["repo_name"]: r for r in activity.pull_request_outcomes(tables.stored_events(spark, sf001)).collect()}
    assert set(got) == set(want)
    for repo, w in want.items():
        g = got[repo]
        assert (g["pr_events"], g["opened"], g["closed"], g["reopened"], g["merged"], g["distinct_prs"]) == (
            w["pr_events"], w["opened"], w["closed"], w["reopened"], w["merged"], len(w["prs"])
        )
        if w["closed"]:
            assert g["merge_percentage"] == round(100 * w["merged"] / w["closed"] + 1e-12, 2)
        else:
            assert g["merge_percentage"] is None
