"""Duplicates, mixing and chat repair against brute force. All rows are made up for the test."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repopulse.llm import chat, line_duplicates, mixing, near_duplicates
from repopulse.llm.components import connected_components
from repopulse.llm.embedding_duplicates import embedding_groups
from repopulse.llm.tables import Workspace, numbered

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture()
def stored(spark, tmp_path):
    """Write rows as a table and read it back."""
    numbers = itertools.count()

    def store(rows, schema):
        path = str(tmp_path / f"t{next(numbers)}")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return store


@pytest.fixture()
def shrinking(spark, monkeypatch):
    """Once a step is stored, one core is left, so files are split in another way from then on."""
    save, cores = Workspace.save, "spark.sql.leafNodeDefaultParallelism"

    def save_and_shrink(work, df):
        saved = save(work, df)
        spark.conf.set(cores, 1)
        return saved

    monkeypatch.setattr(Workspace, "save", save_and_shrink)
    yield lambda: spark.conf.unset(cores)
    spark.conf.unset(cores)


def _components(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k + 1, k) for k in range(300)] + [(1000, k) for k in range(1001, 1400)] + [(5, 5), (None, 7)]
    random.Random(1).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == {k: 0 for k in range(301)} | {k: 1000 for k in range(1000, 1400)}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_NODES, 4])
def test_near_duplicates_equal_all_pairs(stored, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block)
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two"]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(rng.choice([1, 2, 8])):
            copy = [w if rng.random() > 0.04 else f"x{rng.randrange(500)}" for w in base]
            texts += [" ".join(copy)] * rng.choice([1, 1, 3])
    docs = stored([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, node string")
    sets = {}
    for k, text in enumerate(texts):
        words = WORDS.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    got = near_duplicates.near_duplicate_groups(docs, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), expected[k]) for k, s in sets.items()}


def test_one_row_of_each_group_stays(stored):
    text = " ".join(f"w{k}" for k in range(30))
    docs = stored([(3, text, 1), (2, text, 1), (2, text, 1), (None, text, 1), (5, None, 1), (6, "", 1)], "doc_id long, text string, _n int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 6]
    assert near_duplicates.drop_near_duplicates(stored([], "doc_id long, text string")).count() == 0


def test_columns_of_the_caller_keep_their_values(spark, stored):
    text = lambda name: "\n".join(f"{name}{k} " * 30 for k in range(3))
    names = ["_row", "_file", "_place", "_number", "pass", "block_order", "block", "draw", "n", "spans", "token_ids"]
    rows = [(k, "s", text(k), *(f"{name}{k}" for name in names)) for k in range(4)]
    docs = stored(rows, "doc_id long, source string, text string, " + ", ".join(f"`{name}` string" for name in names))
    for drop in (near_duplicates.drop_near_duplicates, line_duplicates.drop_repeated_lines):
        assert sorted(map(tuple, drop(docs).collect())) == rows
    assert sorted({tuple(r.doc) for r in mixing.mix_sources(docs).collect()}) == rows
    # The pipeline gives the columns it needs itself to the dealt order and the ids.
    mixed = Workspace(spark, "test").save(corpus_pipeline.mix(spark, docs, ""))
    encoded = corpus_pipeline.encode(spark, mixed, "").collect()
    assert {(r.doc_id, r._row, r.spans) for r in encoded} == {(k, f"_row{k}", f"spans{k}") for k in range(4)}


def test_the_same_table_is_mixed_alike_by_any_number_of_cores(spark, stored):
    docs = stored([(k, f"s{k % 7 // 3}", "some words") for k in range(3000)], "doc_id long, source string, text string")
    deal = lambda: sorted((r.doc.doc_id, r["pass"], r.block_order) for r in mixing.mix_sources(docs).collect())
    first = deal()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        assert deal() == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_different_texts_stay_under_null_and_repeated_ids(stored):
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("d")), (7, text("e")), (8, text("e")), (None, text("e"))]
    kept = near_duplicates.drop_near_duplicates(stored(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.text[0]) for r in kept.collect()) == Counter([(None, "a"), (None, "b"), (7, "c"), (7, "d"), (7, "e")])


def test_rows_keep_their_numbers_when_cores_leave(stored, shrinking):
    text = lambda k: " ".join(f"w{k}.{n}" for n in range(60))
    docs = stored([(k, f"s{k % 9}", text(k % 40)) for k in range(60)], "doc_id long, source string, text string")
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == list(range(40))
    shrinking()
    assert sorted(r.doc_id for r in line_duplicates.drop_repeated_lines(docs).collect()) == list(range(40))
    shrinking()
    assert {r.doc.doc_id for r in mixing.mix_sources(docs).collect()} == set(range(60))


def _later_copies(rows, least):
    """Line numbers by row that lie in a run of ``least`` words or more that stands earlier too."""
    seen, gone = set(), defaultdict(set)
    for _, row, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        lines = [(i, line, len(WORDS.findall(line))) for i, line in enumerate((text or "").split("\n")) if WORDS.search(line)]
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                if sum(n for *_, n in lines[i : j + 1]) >= least:
                    run = tuple(line for _, line, _ in lines[i : j + 1])
                    if run in seen:
                        gone[row].update(k for k, *_ in lines[i : j + 1])
                    seen.add(run)
    return gone


def test_later_copies_of_line_runs_go(stored):
    rng = random.Random(3)
    lines = ["a " * 30, "b " * 20, "c " * 10, "d " * 60, "", "  ", "e", "f " * 5, "g " * 25]
    make = lambda: "\n".join(rng.choice(lines) + rng.choice(["", "", "x"]) for _ in range(rng.randrange(14)))
    docs = stored([(rng.choice([None, *range(40)]), make() if rng.random() > 0.05 else None, 7) for _ in range(40)], "doc_id long, text string, line_no int")
    rows = [(r.doc.doc_id, r._row, r.doc.text) for r in numbered(docs, Workspace(docs.sparkSession, "test")).collect()]
    gone = _later_copies(rows, 50)
    cut = lambda row, text: None if text is None else "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone[row])
    got = line_duplicates.without_repeated_lines(docs).select("doc.*", "deleted_lines").collect()
    assert Counter((r.doc_id, r.text, r.deleted_lines) for r in got) == Counter((d, cut(row, t), len(gone[row])) for d, row, t in rows)
    assert sum(map(len, gone.values())) > 20
    assert line_duplicates.drop_repeated_lines(docs.limit(0)).count() == 0


def test_mixing_keeps_every_document_and_both_limits(stored):
    sizes = {"big": 4000, "mid": 900, "small": 300, None: 100}
    docs = stored([(k, s, "some words here") for s, n in sizes.items() for k in range(n)], "doc_id long, source string, text string")
    rows = mixing.mix_sources(docs, max_repeats=2.5, max_entropy=1.0).select("doc.*", "pass").collect()
    seen = Counter((r.source, r.doc_id) for r in rows)
    assert len(seen) == sum(sizes.values())
    passes = {s: sum(c for (t, _), c in seen.items() if t == s) / n for s, n in sizes.items()}
    assert passes["big"] == 1 and abs(passes[None] - 2.5) < 0.03
    assert max(seen.values()) == 3
    # The shares follow one exponent.
    exponent = 1 + np.log(2.5) / np.log(100 / 4000)
    assert all(abs(passes[s] - (n / 4000) ** (exponent - 1)) < 0.03 for s, n in sizes.items())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_are_encoded_in_the_order_they_are_dealt(spark, stored):
    docs = stored([(k, "small" if k % 4 == 0 else "big", f"words of {k}") for k in range(400)], "doc_id long, source string, text string")
    mixed = Workspace(spark, "test").save(corpus_pipeline.mix(spark, docs, ""))
    block = {r.doc_id: r.block_order for r in mixed.collect()}
    encoded = corpus_pipeline.encode(spark, mixed, "")
    ids = [r.doc_id for r in encoded.collect()]
    assert encoded.columns == [*docs.columns, "token_ids"] and len(ids) > 400
    for dealt in (ids[:400], ids[400:]):
        places = [block[k] for k in dealt]
        assert len(set(dealt)) == len(dealt) and places == sorted(places)


def test_embedding_links_equal_all_pairs(stored):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 32))
    vectors = [(base[k % 12] + rng.normal(size=32) * rng.choice([0, 0.1, 0.14, 0.2])).tolist() for k in range(240)]
    rows = [(k, v, int(k % 3) if k % 17 else None) for k, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [float("inf")] * 32, 1), (904, [None] * 32, 1), (905, [1.0, 2.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_groups(stored(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(240), 2) if rows[a][2] is not None and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    count, lowest = Counter(itertools.chain.from_iterable(links)), _components([r[0] for r in rows], links)
    assert got == {k: (count[k], lowest[k]) for k, *_ in rows}


def _least_cost(roles):
    """The least cost over every sequence of choices."""
    costs = {0: 0}
    for role in roles:
        after = {}
        for state, to, cost, *_ in chat.CHOICES[role]:
            if state in costs:
                after[to] = min(after.get(to, 1 << 40), costs[state] + cost)
        costs = after
    return min(costs.values())


def test_repaired_chats_are_legal_whole_and_cheapest(stored, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH", 4)
    rng = random.Random(6)
    turns = [(c, t, rng.choice(["system", "user", "assistant", "user", "assistant", "bot", None]), f"t{c}.{t}" if t % 5 else None) for c in range(30) for t in range(rng.randrange(1, 15))]
    found = defaultdict(list)
    for r in chat.format_chats(stored(turns, "conv_id long, turn int, role string, text string")).collect():
        found[r.conv_id].append(r)
    assert sum(map(len, found.values())) == len(turns)
    for conv, rows in found.items():
        rows.sort(key=lambda r: r.place)
        whole = "".join(r.rendered for r in rows)
        roles = re.findall(r"<\|im_start\|>(\w+)\n", whole)
        assert re.fullmatch(r"(system )?(user assistant )*(user )?", " ".join(roles) + " ") and whole.count("<|im_end|>\n") == len(roles)
        assert all((f"t{conv}.{r.turn}" in whole) == bool(r.turn % 5) for r in rows)
        known = [r.role if r.role in chat.ROLES[1:] else "other" for r in rows]
        cost = sum(chat.MERGE * (r.action == "merge") + chat.INSERT * (r.action == "insert") + chat.RELABEL * (r.new_role != r.role) for r in rows)
        assert cost == _least_cost(known)


def test_chats_of_an_empty_table(stored):
    assert chat.format_chats(stored([], "conv_id long, turn int, role string, text string")).count() == 0
