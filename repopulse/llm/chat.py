"""Repairing the roles of chat turns at minimum cost, then rendering them.

A legal conversation is an optional system turn, then user and assistant turns in alternation
from a user turn on. Each turn can keep its role, take another one, join the turn before it, or
have an empty turn of the missing role put before it. An automaton over the role of the last turn knows
what each choice leads to; dynamic programming finds the cheapest sequence of choices.

The costs of a stretch of turns form a small matrix from entry to exit state. Matrices combine
associatively, so long conversations are cut into stretches that are repaired in
parallel once the states between them are known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.tables import Workspace

# The role of the last turn so far; 0 is the start.
ROLES = (None, "system", "user", "assistant")
MERGE, RELABEL, INSERT = 1, 3, 2
STRETCH = 1024
_NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
_FAR = 1 << 40


def _choices() -> dict[str | None, list[tuple[int, int, int, str, int]]]:
    """For each role: (state before, state after, cost, action, role of an empty turn put before)."""
    out = {}
    for role in (*ROLES[1:], "other"):
        rows = []
        for state in range(4):
            for to in range(1, 4):
                change = 0 if ROLES[to] == role else RELABEL
                name = "relabel" if change else "keep"
                if to in _NEXT[state]:
                    rows.append((state, to, change, name, 0))
                if to == state:
                    rows.append((state, to, change + MERGE, "merge", 0))
                rows += [(state, to, change + INSERT, "insert", between) for between in _NEXT[state] if to in _NEXT[between]]
        out[role] = sorted(rows, key=lambda r: r[2])
    return out


CHOICES = _choices()
_STEP = {role: np.full((4, 4), _FAR) for role in CHOICES}
for _role, _rows in CHOICES.items():
    for _a, _b, _cost, *_ in reversed(_rows):
        _STEP[_role][_a, _b] = _cost


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Costs of one stretch after another: the least over the state between them."""
    return np.minimum((a[:, :, None] + b[None]).min(axis=1), _FAR)


def repair(roles: list[str], start: int = 0, end: int | None = None) -> list[tuple[int, str, int]]:
    """(role, action, role of an empty turn before) of each turn, at least total cost, between two states."""
    costs = [np.where(np.arange(4) == start, 0, _FAR)]
    for role in roles:
        costs.append(np.minimum((costs[-1][:, None] + _STEP[role]).min(axis=0), _FAR))
    state, out = int(np.argmin(costs[-1])) if end is None else end, []
    for role, before, now in zip(reversed(roles), reversed(costs[:-1]), reversed(costs[1:])):
        chosen = next(r for r in CHOICES[role] if r[1] == state and before[r[0]] + r[2] == now[state])
        out.append((state, chosen[3], chosen[4]))
        state = chosen[0]
    return out[::-1]


def _known(table: pa.Table) -> list[str]:
    return [r if r in ROLES[1:] else "other" for r in table.column("role").to_pylist()]


def _matrix(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    total = np.where(np.eye(4, dtype=bool), 0, _FAR)
    for role in _known(table):
        total = combine(total, _STEP[role])
    return pa.table({"conversation": table.column("conversation")[:1], "stretch": table.column("stretch")[:1], "costs": pa.array([total.ravel().tolist()], pa.list_(pa.int64()))})


def _borders(table: pa.Table) -> pa.Table:
    """The states between the stretches of one conversation, from one small matrix for each."""
    table = table.sort_by("stretch")
    steps = [np.array(c).reshape(4, 4) for c in table.column("costs").to_pylist()]
    costs = [np.array([0, _FAR, _FAR, _FAR])]
    for step in steps:
        costs.append((costs[-1][:, None] + step).min(axis=0))
    states = [int(np.argmin(costs[-1]))]
    for before, step in zip(reversed(costs[:-1]), reversed(steps)):
        states.append(int(np.argmin(before + step[:, states[-1]])))
    states.reverse()
    last = [False] * (len(steps) - 1) + [True]
    return pa.table({"conversation": table.column("conversation"), "stretch": table.column("stretch"), "entry": pa.array(states[:-1]), "exit": pa.array(states[1:]), "last": last})


def _repaired(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    entry, size = table.column("entry")[0].as_py(), len(table)
    found = repair(_known(table), entry, table.column("exit")[0].as_py())
    opens, closes = np.zeros(size, bool), np.zeros(size, bool)
    opens[0], closes[-1] = entry == 0, table.column("last")[0].as_py()
    return pa.table({"row": table.column("row"), "new_role": [ROLES[s] for s, _, _ in found], "action": [a for _, a, _ in found], "inserted": pa.array([ROLES[i] for _, _, i in found], pa.string()), "opens": opens, "closes": closes})


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, place, role, new_role, action, inserted, rendered) for each turn of a table.

    ``rendered`` is the turn's part of its conversation: joined in order of place they give the
    whole, so that even a huge conversation is never in one task. An empty turn that was put in
    is rendered with the turn after it. Turns are ordered by turn, then role,
    nulls first; further ones by a hash of their texts.
    An unknown or null role is relabelled or joined to a turn beside it; a null text is empty;
    repeated rows are turns of their own. A null conv_id is a conversation like any other.
    """
    work = Workspace(turns.sparkSession, "chats")
    rows = work.save(turns.select("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()))
    order = ["conversation", "turn", "role", "text", "row"]
    narrow = rows.select(F.to_json(F.struct("conv_id")).alias("conversation"), "turn", "role", F.xxhash64("text").alias("text"), "row")
    # All turns are sorted once; a stretch is a run of neighbours in one task.
    ordered = narrow.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = work.save(ordered.select("conversation", "role", "row", "place", F.floor(F.col("place") / STRETCH).alias("stretch")))
    matrices = work.save(placed.groupBy("conversation", "stretch").applyInArrow(_matrix, "conversation string, stretch long, costs array<long>"))
    borders = work.save(matrices.groupBy("conversation").applyInArrow(_borders, "conversation string, stretch long, entry long, exit long, last boolean"))
    repaired = placed.join(borders, ["conversation", "stretch"]).groupBy("conversation", "stretch")
    fixed = work.save(repaired.applyInArrow(_repaired, "row long, new_role string, action string, inserted string, opens boolean, closes boolean"))

    start = lambda role: F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    end, text, nothing = F.lit("<|im_end|>\n"), F.coalesce("text", F.lit("")), F.lit("")
    empty = F.when(F.col("inserted").isNotNull(), F.concat(start(F.col("inserted")), end)).otherwise(nothing)
    begun = F.concat(F.when(F.col("opens"), nothing).otherwise(end), empty, start(F.col("new_role")))
    rendered = F.concat(F.when(F.col("action") == "merge", F.lit("\n")).otherwise(begun), text, F.when(F.col("closes"), end).otherwise(nothing))
    return rows.join(fixed.join(placed.select("row", "place"), "row"), "row").select("conv_id", "turn", "place", "role", "new_role", "action", "inserted", rendered.alias("rendered"))
