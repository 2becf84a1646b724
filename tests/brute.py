"""Plain-Python statements of the line rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

REQUIRED = ["id", "type", "repo", "actor", "created_at"]


def parse_time(text):
    if not isinstance(text, str) or not re.match(r"^\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        t = datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


def reason(line: str):
    try:
        v = json.loads(line)
    except ValueError:
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", v
    for k in REQUIRED:
        if k not in v:
            return f"missing_{k}", v
    if not isinstance(v["repo"], dict):
        return "repo_not_object", v
    if "name" not in v["repo"]:
        return "repo_without_name", v
    if v["id"] is None:
        return "null_id", v
    if not isinstance(v["repo"]["name"], str):
        return "bad_repo_name", v
    if not isinstance(v["actor"], dict):
        return "bad_actor", v
    if "org" in v and not isinstance(v["org"], dict):
        return "bad_org", v
    if parse_time(v["created_at"]) is None:
        return "bad_created_at", v
    return None, v


def status(r):
    if r is None:
        return "ok"
    if r == "not_json":
        return "malformed"
    if r in ("not_object", "missing_id", "missing_type", "missing_repo", "missing_actor", "missing_created_at", "repo_not_object", "repo_without_name"):
        return "invalid"
    return "dropped"


def as_text(x):
    if isinstance(x, str):
        return x
    return json.dumps(x)


def flatten(v: dict, line: str) -> dict:
    name = v["repo"]["name"]
    t = parse_time(v["created_at"])
    actor, org = v["actor"], v.get("org")
    return {
        "event_id": as_text(v["id"]),
        "event_type": None if v["type"] is None else as_text(v["type"]),
        "repo_name": name,
        "repo_owner": name.split("/", 1)[0] if "/" in name else "",
        "actor_login": actor.get("login", "") if "login" in actor else "",
        "org_login": (org.get("login") if "login" in org else "") if org is not None else "",
        "created_at": t,
        "is_public": v.get("public", True) if "public" in v else True,
        "payload": json.loads(json.dumps(v["payload"])) if "payload" in v else {},
        "raw_event": line,
        "hour_of_day": t.hour,
        "day_of_week": t.strftime("%A"),
        "month": t.strftime("%Y-%m"),
        "year": t.year,
    }


def canonical(v) -> str:
    """Content identity: key order and number spelling do not matter."""

    def norm(x):
        if isinstance(x, dict):
            return {k: norm(x[k]) for k in sorted(x)}
        if isinstance(x, list):
            return [norm(i) for i in x]
        if isinstance(x, float) and x.is_integer():
            return int(x)
        return x

    return json.dumps(norm(v), sort_keys=True, ensure_ascii=False)


def file_hour(name: str) -> datetime:
    m = re.search(r"(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$", name)
    return datetime.fromisoformat(m.group(1)).replace(hour=int(m.group(2)))


def kept_lines(rows):
    """First arrival of each content among accepted lines: list of (file_name, line_no, event_id)."""
    ok = []
    for r in rows:
        why, v = reason(r["line"])
        if why is None:
            ok.append(((file_hour(r["file_name"]), r["file_name"], r["line_no"]), canonical(v), v))
    ok.sort(key=lambda x: x[0])
    seen, out = set(), []
    for order, key, v in ok:
        if key in seen:
            continue
        seen.add(key)
        out.append((order[1], order[2], as_text(v["id"])))
    return out
