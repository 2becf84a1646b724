"""Repairing the structure of damaged conversations at least cost, by parsing spans of turns.

A whole conversation is an optional system turn, then pairs of a user's and an assistant's turn.
Each turn can be kept, given another role or deleted, and empty turns can be inserted. What a
span of turns can become is a set of cells: for each state of the grammar before the span and
each state after it, the least (cost, edits). In normal form, the grammar makes a span from ``a``
to ``c`` of one from ``a`` to ``b`` and one from ``b`` to ``c``.

Such a grammar gives a span the same cells wherever it is split. So one split for each span is
enough: neighbours are combined from single turns up, in spans of doubling length, and the work
is linear in the number of turns. Long conversations are parsed in stretches, by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.quality import BLANKS
from repopulse.llm.tables import Workspace

# States of the grammar (s?(ua)+)? and the state that each role's initial leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
RELABEL, DELETE, INSERT = 3, 4, 3
# What a truncated turn adds to the cost unless it is deleted.
TRUNCATED = 3
STRETCH = 512

# For each state before a span, the least (cost, edits) by state after it.
Cells = list[dict[int, tuple[int, str]]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans together. Of equal costs, the edits that sort first win.

    Edits of one cell with equal costs never begin with each other, since only insertions could
    make them longer. So the least edits of a whole are made of the least ones of its parts.
    """
    found: Cells = []
    for row in left:
        best: dict[int, tuple[int, str]] = {}
        for middle, (cost, edits) in row.items():
            for state, (more, rest) in right[middle].items():
                option = (cost + more, edits + rest)
                if state not in best or option < best[state]:
                    best[state] = option
        found.append(best)
    return found


def _insertions() -> Cells:
    once: Cells = [{state: (0, "")} for state in range(4)]
    for (state, role), after in STEPS.items():
        if role != "s":
            once[state][after] = (INSERT, "I")
    # No state is further than three turns from another.
    return combine(combine(once, once), once)


_INSERTED = _insertions()


@lru_cache(None)
def turn_cells(initial: str, fault: str) -> Cells:
    """Cells of one turn, with what can be inserted around it; ``fault`` is one of ``FAULTS``."""
    edits: Cells = [{state: (DELETE, "D")} for state in range(4)]
    if fault in "-t":
        extra = TRUNCATED if fault == "t" else 0
        for (state, role), after in STEPS.items():
            if role == initial:
                edits[state][after] = (extra, "K")
            elif role != "s":
                edits[state][after] = (extra + RELABEL, "R")
    return combine(combine(_INSERTED, edits), _INSERTED)


def combine_all(cells: list[Cells]) -> Cells:
    """Cells of consecutive spans together, from the shortest spans up."""
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs) :]
    return cells[0]


def cheapest(cells: Cells) -> tuple[int, str]:
    """The least cost of a whole conversation, and its edits: K(eep), R(elabel), D(elete), I(nsert)."""
    return min(cells[START][state] for state in (START, ASSISTANT) if state in cells[START])


def resulting_turns(edits: str) -> Iterator[tuple[int, str, str | None]]:
    """(number of the turn that an edit is at, edit, new role) for each turn that remains; a kept one has no new role."""
    total = len(edits) - edits.count("D")
    # Pairs of turns are even in number; one more is the system's.
    at, position = 0, total % 2 * -1
    last = len(edits) - edits.count("I") - 1
    for edit in edits:
        if edit != "D":
            yield min(at, last), edit, None if edit == "K" else ("user", "assistant")[position % 2]
            position += 1
        at += edit != "I"


# A turn's first fault, as a letter: none, blank, duplicate or truncated.
FAULTS = "-bdt"
_CELLS = "array<struct<before:int,after:int,cost:long,edits:string>>"
_REPAIR = "cost long, audit string, illegal long, turns array<struct<place:long,edit:string,role:string>>"


def _stretch_cells(initials: pd.Series, faults: pd.Series) -> pd.Series:
    found = (combine_all([*map(turn_cells, i, f)]) for i, f in zip(initials, faults))
    return pd.Series([[(a, b, *cell) for a, row in enumerate(cells) for b, cell in row.items()] for cells in found])


def _repairs(stretches: pd.Series) -> pd.DataFrame:
    """The repair of each conversation from the cells of its stretches."""
    rows = []
    for parts in stretches:
        spans = []
        for part in parts:
            cells: Cells = [{} for _ in range(4)]
            for cell in part["cells"]:
                cells[cell["before"]][cell["after"]] = (cell["cost"], cell["edits"])
            spans.append(cells)
        cost, audit = cheapest(combine_all(spans))
        initials = "".join(part["initials"] for part in parts)
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        places = [part["first"] + k for part in parts for k in range(len(part["initials"]))]
        rows.append((cost, audit, illegal, [(places[at], edit, role) for at, edit, role in resulting_turns(audit)]))
    return pd.DataFrame(rows, columns=["cost", "audit", "illegal", "turns"])


class Repair(NamedTuple):
    """``conversations``: conversation, conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit;
    ``turns``: conversation, conv_id, position, edit, role and text of each turn after the repair."""

    conversations: DataFrame
    turns: DataFrame


def repair_structure(turns: DataFrame) -> Repair:
    """Find the faults of each conversation in a table with conv_id, turn, role and text, and repair it.

    A turn's first fault counts: blank text, a role and text seen earlier in the conversation, or an
    end other than ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted. ``gaps`` are numbers
    missing between the first and the last turn. Turns are ordered by turn, nulls first, then by
    role and text. Null roles and texts are read as one space, so an unknown role is never kept.
    A null conv_id is a conversation like any other; ``conversation`` is its key as text.
    """
    spark = turns.sparkSession
    work = Workspace(spark, "structure")
    space = F.lit(" ")
    filled = turns.select(F.to_json(F.struct("conv_id")).alias("conversation"), "conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = ["conversation", "turn", "role", "digest"]
    ordered = filled.withColumn("digest", F.md5("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    # Places are consecutive within a task, so a turn's place follows from that of its stretch.
    rows = work.save(ordered.withColumn("place", F.monotonically_increasing_id()))

    ending = F.right(F.btrim("text", F.lit(BLANKS)), F.lit(1))
    first = rows.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(ending == "", "b").when(F.col("new").isNull(), "d").when(~ending.isin(".", "!", "?"), "t").otherwise("-")
    start = F.left("role", F.lit(1))
    initial = F.when(start.isin("s", "u", "a"), start).otherwise("-")
    judged = work.save(rows.join(first, "place", "left").select("conversation", "turn", "place", initial.alias("initial"), fault.alias("fault")))

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    letters = lambda name: F.array_join(F.transform("turns", lambda t: t[name]), "")
    stretches = judged.repartition(tasks, "conversation", F.floor(F.col("place") / STRETCH)).groupBy("conversation", F.floor(F.col("place") / STRETCH).alias("stretch"))
    # At most STRETCH turns, of two letters each, come together here.
    stretches = stretches.agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("turns"))
    stretches = stretches.select("conversation", "first", letters("initial").alias("initials"), letters("fault").alias("faults"))
    parsed = work.save(stretches.select("conversation", F.struct("first", "initials", F.pandas_udf(_stretch_cells, _CELLS)("initials", "faults").alias("cells")).alias("part")))
    # What comes together for a conversation is in proportion to its row of edits.
    repaired = work.save(parsed.groupBy("conversation").agg(F.array_sort(F.collect_list("part")).alias("parts")).select("conversation", F.pandas_udf(_repairs, _REPAIR)("parts").alias("r")))

    count = lambda letter, name: F.count_if(F.col("fault") == letter).alias(name)
    faults = judged.groupBy("conversation").agg(count("b", "blank"), count("d", "duplicate"), count("t", "truncated"))
    numbers = judged.groupBy("conversation").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    ids = rows.select("conversation", "conv_id").distinct()
    found = ids.join(numbers, "conversation").join(faults, "conversation").join(repaired, "conversation")
    conversations = found.select("conversation", "conv_id", "gaps", "blank", "duplicate", "truncated", "r.illegal", "r.cost", "r.audit")

    edits = repaired.select("conversation", F.posexplode("r.turns").alias("position", "t")).select("position", "t.place", "t.edit", F.col("t.role").alias("new_role"))
    texts = rows.select("conversation", "conv_id", "place", "role", "text").join(edits, "place")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return Repair(conversations, texts.select("conversation", "conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), text.alias("text")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, digest = None, None
    for batch in batches:
        ended = []
        for conversation, line in zip(batch.column("conversation").to_pylist(), batch.column("line").to_pylist()):
            if conversation == name:
                digest.update(b"\n")
            else:
                ended.append((name, digest))
                name, digest = conversation, hashlib.sha256()
            digest.update(line.encode())
        yield _named(ended)
    yield _named([(name, digest)])


def _named(ended: list) -> pa.RecordBatch:
    found = [(name, digest.hexdigest()) for name, digest in ended if name is not None]
    return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], names=["conversation", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conversation, sha256) of the ``role:text`` lines of repaired turns, joined by newlines.

    Turns pass through a task one after another, so a long conversation need not fit in memory.
    """
    lines = turns.select("conversation", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conversation").sortWithinPartitions("conversation", "position").mapInArrow(_digests, "conversation string, sha256 string")


def structure_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each different conv_id of ``ids``: its faults, the cost and edits of its repair, and a digest of the result.

    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    found = repair_structure(turns)
    known = found.conversations.drop("conv_id").join(conversation_digests(found.turns), "conversation", "left")
    wanted = ids.select("conv_id").distinct().withColumn("conversation", F.to_json(F.struct("conv_id")))
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return wanted.join(known, "conversation", "left").select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), digest)
