"""Line statuses, flattening and content de-duplication against a plain-Python statement of the rules."""

import json
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import flatten as brute_flatten
from brute import kept_lines, reason, status
from repopulse.functions.expressions import file_date, parse_iso_time
from repopulse.operators import events
from repopulse.session import configure

BASE = {"id": "1", "type": "PushEvent", "repo": {"name": "a/b"}, "actor": {"login": "u"}, "created_at": "2024-03-04T15:00:00Z"}


def _variant(**changes):
    e = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            e.pop(k)
        else:
            e[k] = v
    return json.dumps(e)


# Made-up raw lines covering each rule; the file name carries the hour 2024-03-04 15:00.
EDGE_LINES = [
    (_variant(), "ok"),
    (_variant(id=7), "ok"),
    (_variant(type=...), "invalid"),
    (_variant(type=None), "ok"),
    (_variant(repo="a/b"), "invalid"),
    (_variant(repo={}), "invalid"),
    (_variant(repo={"name": None}), "dropped"),
    (_variant(repo={"name": "noslash"}), "ok"),
    (_variant(repo={"name": "a/b/c"}), "ok"),
    (_variant(actor={}), "ok"),
    (_variant(actor={"login": None}), "ok"),
    (_variant(actor=None), "dropped"),
    (_variant(org=None), "dropped"),
    (_variant(public=None, payload=None), "ok"),
    (_variant(created_at="nope"), "dropped"),
    (_variant(created_at="2024-03-04T23:30:00-08:00"), "ok"),
    (_variant(created_at="March 4, 2024"), "dropped"),
    (_variant(created_at="12:00"), "dropped"),
    (_variant(id=None), "dropped"),
    ("5", "invalid"),
    ("null", "invalid"),
    ("[]", "invalid"),
    ('"text"', "invalid"),
    ("{bad", "malformed"),
    ("", "malformed"),
    (_variant() + " trailing", "malformed"),
    (_variant() + "]", "malformed"),
    (_variant() + _variant(), "malformed"),
    ('{"id": "9", "id": "10", "type": "X", "repo": {"name": "r"}, "actor": {}, "created_at": "2024-03-04T15:00:00.123456Z"}', "ok"),
    (_variant(extra={"nested": [1, 2.0]}), "ok"),
]


@pytest.fixture(scope="module")
def edge_frame(spark):
    configure(spark)
    rows = [("landing/t/2024-03-04-15.json.gz", i + 1, line) for i, (line, _) in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_edge_statuses(edge_frame):
    got = {r["line_no"]: r["status"] for r in events.classify_lines(edge_frame).select("line_no", "status").collect()}
    for i, (line, want) in enumerate(EDGE_LINES):
        assert got[i + 1] == want, (line, got[i + 1])
        assert status(reason(line)[0]) == want, line


def test_edge_flat_values(edge_frame):
    flat = {r["line_no"]: r for r in events.flatten_lines(edge_frame).collect()}
    first = flat[1]
    assert (first["repo_owner"], first["org_login"], first["is_public"], first["payload"]) == ("a", "", True, "{}")
    assert (first["hour_of_day"], first["day_of_week"], first["month"], first["year"]) == (15, "Monday", "2024-03", 2024)
    assert flat[2]["event_id"] == "7"
    assert flat[4]["event_type"] is None
    assert flat[8]["repo_owner"] == "" and flat[9]["repo_owner"] == "a"
    assert flat[10]["actor_login"] == "" and flat[11]["actor_login"] is None
    assert flat[14]["is_public"] is None and flat[14]["payload"] == "null"
    assert (flat[16]["hour_of_day"], flat[16]["day_of_week"]) == (7, "Tuesday")
    assert flat[29]["event_id"] == "10" and flat[29]["created_at"] == datetime(2024, 3, 4, 15, 0, 0, 123456)


def _rows(folder):
    return pq.read_table(f"{folder}/archive_lines.parquet").to_pylist()


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_statuses_and_reasons_match_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    configure(spark)
    lines = spark.read.parquet(f"{folder}/archive_lines.parquet")
    got = Counter((r["file_name"], r["line_no"], r["reason"]) for r in events.classify_lines(lines).select("file_name", "line_no", "reason").collect())
    want = Counter((r["file_name"], r["line_no"], reason(r["line"])[0]) for r in _rows(folder))
    assert got == want
    counts = {r["status"]: r["line_count"] for r in events.status_counts(events.classify_lines(lines)).collect()}
    assert sum(counts.values()) == len(_rows(folder))


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_flatten_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    configure(spark)
    lines = spark.read.parquet(f"{folder}/archive_lines.parquet")
    flat = events.flatten_lines(lines).collect()
    got = Counter()
    for r in flat:
        d = r.asDict()
        d["payload"] = json.dumps(json.loads(d["payload"]), sort_keys=True)
        got[tuple(d[c] for c in ["file_name", "line_no"] + events.FLAT_COLUMNS)] += 1
    want = Counter()
    for r in _rows(folder):
        why, v = reason(r["line"])
        if why is None:
            d = brute_flatten(v, r["line"])
            d["payload"] = json.dumps(d["payload"], sort_keys=True)
            want[tuple([r["file_name"], r["line_no"]] + [d[c] for c in events.FLAT_COLUMNS])] += 1
    assert got == want


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_dedup_content_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    configure(spark)
    lines = spark.read.parquet(f"{folder}/archive_lines.parquet")
    kept = events.dedup_content(events.flatten_lines(lines)).select("file_name", "line_no", "event_id").collect()
    assert Counter(tuple(r) for r in kept) == Counter(kept_lines(_rows(folder)))


def test_same_id_other_content_is_kept(spark):
    configure(spark)
    a = _variant()
    b = _variant(type="ReleaseEvent")
    reordered = json.dumps(dict(reversed(list(json.loads(a).items()))))
    rows = [("l/2024-03-04-15.json.gz", 1, a), ("l/2024-03-04-9.json.gz", 1, reordered), ("l/2024-03-04-15.json.gz", 2, b)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    kept = {(r["file_name"], r["line_no"]) for r in events.dedup_content(events.flatten_lines(lines)).collect()}
    # Hour 9 arrives before hour 15, although "15" sorts first as text.
    assert kept == {("l/2024-03-04-9.json.gz", 1), ("l/2024-03-04-15.json.gz", 2)}


def test_iso_times(spark):
    cases = {
        "2024-03-04T15:00:00,25Z": "2024-03-04 15:00:00.25",
        "2024-03-04T15:00Z": "2024-03-04 15:00:00", "2024-03-04T15+01": "2024-03-04 14:00:00", "2024-03-04": "2024-03-04 00:00:00",
        "2024-03-04T15:00:00.25-0830": "2024-03-04 23:30:00.25", "2024-03-04 15:00:00": "2024-03-04 15:00:00",
        "2024-03-04T15:00:00 PST": None, "2024-03-04T15:00:00 America/New_York": None, "2024-03-04T5:1:2Z": None,
        "2024-03-04T15:00:00Z ": None, "2024-03-04T15:00:00Z\n": None, "2024-13-04T15:00:00Z": None, "12:00": None, "": None,
    }
    frame = spark.createDataFrame([(c,) for c in cases], "t string")
    assert {r[0]: r[1] for r in frame.select("t", parse_iso_time("t").cast("string")).collect()} == cases


def test_file_names_without_an_hour_have_no_date(spark):
    frame = spark.createDataFrame([("landing/readme.txt",), ("a/2024-02-31-5.json.gz",), ("a/2024-03-01-5.json.gz",)], "f string")
    assert [r[0] and str(r[0]) for r in frame.select(file_date("f")).collect()] == [None, None, "2024-03-01"]


def test_equal_numbers_have_equal_content(spark):
    from repopulse.operators.events import content_key

    # Made-up values; text that looks like a number stays as it is.
    equal = ['{"n": 100, "s": "1.0"}', '{"s": "1.0", "n": 1e2}', '{"n": 100.0, "s": "1.0"}']
    other = ['{"n": 100, "s": "1"}', '{"n": 100.05, "s": "1.0"}', '{"n": 1000, "s": "1.0"}', '{"n": 100, "s": "\\"1.0"}', '{"n": 100, "s": "\\"1"}']
    rows = spark.createDataFrame([(t,) for t in equal + other], "t string")
    keys = [r[0] for r in rows.select(content_key(F.try_parse_json("t"))).collect()]
    assert len(set(keys[:3])) == 1 and len(set(keys)) == 1 + len(other)


@pytest.mark.parametrize("spellings", [["1e7", "10000000", "1.0E7"], ["5e-4", "0.0005", "0.00050"], ["0", "-0.0", "0e9"], ["-1.5", "-15e-1", "-1.50"], ["123456789012", "1.23456789012e11"]])
def test_a_number_is_its_value_however_it_is_written(spark, spellings):
    from repopulse.operators.events import content_key

    texts = [f'{{"n": [{n}, true], "s": "1e7, :1.50"}}' for n in spellings]
    rows = spark.createDataFrame([(t,) for t in [*texts, '{"n": [7, true], "s": "1e7, :1.50"}']], "t string")
    keys = [r[0] for r in rows.select(content_key(F.try_parse_json("t"))).collect()]
    assert len(set(keys[:-1])) == 1 and len(set(keys)) == 2
