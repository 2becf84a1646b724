"""Conversation repair against a turn-by-turn search. All conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from repopulse.llm import structure

BLANKS = " \t\n\x0b\f\r"
NEXT = {"": {"system": "s", "user": "u"}, "s": {"user": "u"}, "u": {"assistant": "a"}, "a": {"user": "u"}}


def _grown(found):
    """Add what inserted turns lead to: least (cost, edits, result) by the last role so far."""
    for _ in range(3):
        for state, (cost, edits, result) in list(found.items()):
            for role, after in NEXT[state].items():
                option = (cost + 3, edits + "I", [*result, f"{role}:"])
                if role != "system" and (after not in found or option[:2] < found[after][:2]):
                    found[after] = option
    return found


def _repaired(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one conversation."""
    digest = lambda text: hashlib.md5(text.encode()).hexdigest()
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], digest(r[2])))
    seen, faults, found = set(), [], _grown({"": (0, "", [])})
    for _, role, text in rows:
        end = text.strip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
        options = defaultdict(list)
        for state, (cost, edits, result) in found.items():
            options[state].append((cost + 4, edits + "D", result))
            if faults[-1] not in ("blank", "duplicate"):
                cost += 3 * (faults[-1] == "truncated")
                for new, after in NEXT[state].items():
                    if new == role:
                        options[after].append((cost, edits + "K", [*result, f"{role}:{text}"]))
                    elif new != "system":
                        options[after].append((cost + 3, edits + "R", [*result, f"{new}:{text}"]))
        found = _grown({state: min(of, key=lambda o: o[:2]) for state, of in options.items()})
    cost, audit, result = min(found[state] for state in ("", "a") if state in found)
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(result).encode()).hexdigest()


def _conversations():
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Ja. ", "long " * 50_000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(k, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts[:8])) for k in range(120) for _ in range(draw.randrange(1, 9))]
    rows += [(500, k, draw.choice(roles), f"{k % 70}.") for k in range(300)]
    return rows + [(None, 1, "user", texts[8]), (None, 2, "assistant", texts[8]), (None, 2, "assistant", texts[8])]


@pytest.mark.parametrize("stretch", [512, 7])
def test_repairs_equal_a_search_turn_by_turn(spark, monkeypatch, stretch):
    monkeypatch.setattr(structure, "STRETCH", stretch)
    rows, of = _conversations(), defaultdict(list)
    for conv_id, *row in rows:
        of[conv_id].append(row)
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, place string, cost int")
    ids = turns.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in structure.structure_report(turns, ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {conv_id: _repaired(of[conv_id]) for conv_id in of}
    assert structure.structure_report(turns.limit(0), ids.limit(0)).collect() == []


def test_repaired_turns_take_turns(spark):
    rows = [(1, 1, "system", "Be kind."), (1, 2, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 4, "user", "Bye.")]
    found = structure.repair_structure(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).turns
    got = [(r.edit, r.role, r.text) for r in found.orderBy("position").collect()]
    assert got == [("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Bye."), ("I", "assistant", "")]
