"""Graph and approximate reports against brute-force answers computed in plain Python."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from repopulse.operators import graph, sessions
from repopulse.schema import EVENT_SCHEMA
from repopulse.session import configure
from repopulse.sources import tables


def _edges(folder):
    rows = pq.read_table(f"{folder}/stored_events.parquet", columns=["repo_name", "actor_login"]).to_pylist()
    edges = set()
    repos = set()
    for r in rows:
        if r["repo_name"]:
            repos.add(r["repo_name"])
            a = r["actor_login"]
            if a and not a.endswith("[bot]"):
                edges.add((r["repo_name"], a))
    return repos, edges


def test_components_match_union_find(spark, sf001):
    configure(spark)
    repos, edges = _edges(sf001)
    parent = {r: r for r in repos}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_login = defaultdict(list)
    for repo, login in edges:
        by_login[login].append(repo)
    for rs in by_login.values():
        for r in rs[1:]:
            a, b = find(rs[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for r in repos:
        members[find(r)].append(r)
    want = {r: (min(m), len(m)) for m in members.values() for r in m}
    got = {r["repo_name"]: (r["component"], r["component_size"]) for r in graph.contributor_components(tables.stored_events(spark, sf001)).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark, sf0001):
    configure(spark)
    repos, edges = _edges(sf0001)
    names = sorted(repos)
    idx = {r: i for i, r in enumerate(names)}
    n = len(names)
    contributors = defaultdict(set)
    for repo, login in edges:
        contributors[repo].add(login)
    w = np.zeros((n, n))
    for a, b in itertools.combinations(names, 2):
        s = len(contributors[a] & contributors[b])
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = s
    out_w = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for a in range(n):
            if out_w[a] > 0:
                flow += s[a] * w[a] / out_w[a]
        dangling = s[out_w == 0].sum()
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(nxt - s).sum() < 1e-13:
            s = nxt
            break
        s = nxt
    got = {r["repo_name"]: r["score"] for r in graph.repo_rank(tables.stored_events(spark, sf0001)).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for r, i in idx.items():
        assert abs(got[r] - s[i]) < 1e-8


def test_pairs_within_large_groups_are_complete(spark):
    rows = [("g", f"r{i:03d}") for i in range(60)] + [("h", "r001"), ("h", "r002")]
    members = spark.createDataFrame(rows, "grp string, item string")
    got = Counter((r["grp"], r["a"], r["b"]) for r in graph.pairs_within(members, "grp", "item", chunk=7).collect())
    want = Counter(("g", a, b) for a, b in itertools.combinations(sorted(f"r{i:03d}" for i in range(60)), 2))
    want[("h", "r001", "r002")] += 1
    assert got == want


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    from datetime import datetime, timedelta

    configure(spark)
    t0 = datetime(2024, 1, 1, 10)
    # Made-up activity of one very busy account and one quiet one.
    times = [t0, t0, t0 + timedelta(minutes=30), t0 + timedelta(minutes=60, seconds=1), t0 + timedelta(hours=5)]
    times += [t0 + timedelta(days=1, seconds=i * 17) for i in range(4000)]
    rows = [(f"e{i}", "PushEvent", f"r/{i % 3}", "r", "busy", "", ts, True, "{}", "{}", ts, ts.hour, "Monday", "2024-01", 2024) for i, ts in enumerate(times)]
    rows.append(("q", "PushEvent", "r/q", "r", "quiet", "", t0, True, "{}", "{}", t0, 10, "Monday", "2024-01", 2024))
    got = sorted((r["actor_login"], r["session_start"], r["events"]) for r in sessions.sessions(spark.createDataFrame(rows, EVENT_SCHEMA)).collect())
    assert got == [
        ("busy", t0, 3),
        ("busy", t0 + timedelta(minutes=60, seconds=1), 1),
        ("busy", t0 + timedelta(hours=5), 1),
        ("busy", t0 + timedelta(days=1), 4000),
        ("quiet", t0, 1),
    ]


def test_a_long_chain_is_one_community(spark):
    configure(spark)
    # Made-up repositories r000, r001, ...; neighbours share one contributor, in mixed order.
    names = [f"o/r{(k * 37) % 50:03d}" for k in range(50)]
    pairs = [(names[k + d], f"person{k}") for k in range(49) for d in (0, 1)]
    out = graph.contributor_components(spark.createDataFrame(pairs, "repo_name string, actor_login string")).collect()
    assert {(r["component"], r["component_size"]) for r in out} == {("o/r000", 50)} and len(out) == 50
