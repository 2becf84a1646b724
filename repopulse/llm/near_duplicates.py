"""Near-duplicate documents: MinHash banding, exact checks on full shingle sets, components.

1. Every text becomes its set of word shingles. Equal sets are one node from there on, so
   exact copies cost nothing more.
2. Universal hash minima of each set are banded; nodes that share a band value are candidates.
3. Candidates are gathered into bounded blocks around the lowest node they share a band with.
   Inside a block, signatures rule out hopeless pairs and full sets decide the others. Pairs
   that are connected already are not compared, and only a star for each component leaves a block.
4. Groups too large for one block are compared block against block. Blocks that already hang
   together are not compared again; only what lies outside the group's main component is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.batches import part_rows
from repopulse.llm.components import connected_components
from repopulse.llm.shingles import shingle_set
from repopulse.llm.tables import Workspace, narrow_side, numbered

# 32 bands of 5 minima: a pair at similarity 0.8 shares no band once in 300,000 pairs.
BANDS, BAND_ROWS = 32, 5
MINIMA = BANDS * BAND_ROWS
# A signature estimates similarity with a standard error of at most 0.04; pairs this far
# (over four errors) below the threshold are not compared in full.
SIGNATURE_SLACK = 0.17
# A block holds about this many nodes, and about this many shingles.
BLOCK_NODES, BLOCK_SHINGLES = 512, 2_000_000

_RANDOM = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RANDOM.integers(0, 2**63, (MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, (MINIMA, 1), dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash (multiply, add, keep the high half) over a set."""
    keys, lowest = shingles >> np.uint64(32), np.full(MINIMA, 2**64 - 1, np.uint64)
    for at in range(0, len(keys), 2048):
        np.minimum(lowest, (keys[None, at : at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


def _features(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
                parts = signature(shingles).reshape(BANDS, BAND_ROWS)
                bands.append([hash_ for hash_ in _band_keys(parts)] if len(shingles) else [])
            yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], names=["_row", "doc_id", "n_shingles", "key", "bands"])

    return run


def _band_keys(parts: np.ndarray) -> list[int]:
    """One 64-bit key per band; the band's number is part of it."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in parts.astype(np.uint64).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64).tolist()


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(*rows) for rows in part_rows(batch.column("text"))):
                sets = [shingle_set(text.as_py(), words) for text in part.column("text")]
                marks = [(signature(s) & np.uint32(255)).astype(np.uint8).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(marks, pa.binary())], names=["node", "shingles", "signature"])

    return run


def _links(percent: int):
    """Join what can be connected among the rows of one block or pair of blocks.

    Returns links from each component known before, or node without one, to the lowest it joins.
    """

    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        names = [node if known is None else known for known, node in zip(table.column("component").to_pylist(), nodes)]
        sets = [np.frombuffer(b, np.uint64) for b in table.column("shingles").to_pylist()]
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, MINIMA)
        sizes = np.array([len(s) for s in sets])
        group = np.unique(names, return_inverse=True)[1]
        for i in range(len(nodes) - 1):
            rest = slice(i + 1, None)
            near = (marks[rest] == marks[i]).mean(axis=1)
            fits = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
            maybe = np.flatnonzero((near >= percent / 100 - SIGNATURE_SLACK) & fits & (group[rest] != group[i]))
            for j in (maybe[np.argsort(-near[maybe], kind="stable")] + i + 1).tolist():
                if group[i] != group[j]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                        group[group == group[j]] = group[i]
        heads: dict[int, int] = {}
        found = [(name, heads.setdefault(g, name)) for name, g in sorted(set(zip(names, group.tolist())))]
        found = [(name, head) for name, head in found if name != head]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``, which has doc_id and text.

    Texts link when ``100 * shared >= percent * union`` of their distinct ``words``-word
    shingles, A-Z read as a-z; a shorter text is one shingle. component_id is the lowest
    doc_id reachable over links, null ids aside. Null and wordless texts link with nothing.
    Repeated rows and ids are rows of their own.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    return _grouped(numbered(docs.select("doc_id", "text"), work), work, words, percent).drop("_row", "component")


def _grouped(docs: DataFrame, work: Workspace, words: int, percent: int) -> DataFrame:
    """``near_duplicate_groups`` of rows with lasting numbers, with those as ``_row``, and ``component``.

    Rows have the same component if and only if they are linked, whatever their ids; it is null without words.
    """
    texts = docs.select("_row", "doc.doc_id", "doc.text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    features = work.save(texts.mapInArrow(_features(words), f"_row long, doc_id {id_type}, n_shingles long, key binary, bands array<long>"))
    # A node is a distinct set, named after the lowest row that has it.
    nodes = work.save(features.filter("key is not null").groupBy("key").agg(F.min("_row").alias("node"), F.min("doc_id").alias("low_id"), F.first("n_shingles").alias("size")))

    # Candidates: nodes that share a band, and for each the lowest node ("hub") it shares one with.
    own = features.withColumnRenamed("_row", "node").join(nodes.select("node"), "node", "left_semi")
    banded = own.select("node", F.explode("bands").alias("band"))
    shared = work.save(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("hub")).filter("n > 1").select("band", "hub"))
    members = banded.join(shared, "band").groupBy("node").agg(F.min("hub").alias("hub"), F.collect_list("band").alias("bands"))
    around = work.save(members.join(nodes.select("node", "size"), "node"))
    wanted = narrow_side(around.select(F.col("node").alias("_row")))
    wanted_texts = texts.join(wanted, "_row").select(F.col("_row").alias("node"), "text")
    sets = work.save(wanted_texts.mapInArrow(_full_sets(words), "node long, shingles binary, signature binary"))

    def linked(placed: DataFrame) -> DataFrame:
        """Compare the nodes placed under the same tile; placed: tile, node, component."""
        return work.save(placed.join(sets, "node").groupBy("tile").applyInArrow(_links(percent), "a long, b long"))

    def blocks(rows: DataFrame, *keys: str) -> DataFrame:
        """Add ``block``, which splits each group into parts of bounded size, and ``parts``."""
        sizes = rows.groupBy(*keys).agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_NODES, F.sum("size") / BLOCK_SHINGLES)).alias("parts"))
        split = rows.join(work.save(sizes.filter("parts > 1")), [*keys], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        return split.withColumn("block", F.xxhash64(*keys, F.pmod(F.xxhash64("node"), "parts")))

    # Inside blocks; each block also holds its hub, which ties the blocks of a group together.
    first = work.save(blocks(around, "hub"))
    hubs = first.select(F.col("block").alias("tile"), F.col("hub").alias("node"))
    inside = linked(first.select(F.col("block").alias("tile"), "node").union(hubs).distinct().withColumn("component", F.lit(None).cast("long")))
    joined = connected_components(inside, work)

    # Between blocks. What hangs on a large group's hub forms blocks of its own, never compared with each other.
    labels = joined.withColumnRenamed("component", "label")
    placed = first.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    hub_labels = labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label"))
    placed = placed.join(hub_labels, "hub", "left").withColumn("main", F.when(F.col("parts") > 1, F.col("label") == F.coalesce("hub_label", "hub")))
    placed = work.save(placed.withColumn("large", F.col("parts") > 1).drop("parts", "block").withColumn("main", F.coalesce("main", F.lit(False))))
    second = work.save(blocks(placed, "hub", "main").select("node", "label", "block", "bands", F.when(F.col("main"), F.col("label")).alias("main"), F.col("large")))
    meets = work.save(second.select(F.explode("bands").alias("band"), "block", "main", "large").distinct())
    several = work.save(meets.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("large") & F.col("main").isNull()).alias("loose")).filter("n > 1 or loose").select("band"))
    meets = work.save(meets.join(several, "band"))
    other = meets.select("band", F.col("block").alias("block2"), F.col("main").alias("main2"))
    apart = (F.col("block") < F.col("block2")) & ~F.coalesce(F.col("main") == F.col("main2"), F.lit(False))
    again = (F.col("block") == F.col("block2")) & F.col("large") & F.col("main").isNull()
    tiles = work.save(meets.join(other, "band").filter(apart | again).select("block", "block2").distinct())
    sides = tiles.select(F.xxhash64("block", "block2").alias("tile"), F.explode(F.array_distinct(F.array("block", "block2"))).alias("block"))
    between = linked(sides.join(second, "block").select("tile", "node", F.col("label").alias("component")))
    final = second.select("node", F.col("label").alias("component"))
    if not between.isEmpty():
        heads = narrow_side(connected_components(between, work).select(F.col("node").alias("component"), F.col("component").alias("head")))
        final = work.save(final.join(heads, "component", "left").select("node", F.coalesce("head", "component").alias("component")))

    # The lowest document of each component, then of each row.
    of_node = nodes.join(final, "node", "left").select("key", "low_id", F.coalesce("component", "node").alias("component"))
    lowest = of_node.groupBy("component").agg(F.min("low_id").alias("component_id"))
    named = work.save(of_node.join(lowest, "component").select("key", "component", "component_id"))
    return features.select("_row", "doc_id", "n_shingles", "key").join(named, "key", "left").select("_row", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the lowest doc_id.

    Among rows that repeat that id, the first stays. Rows without words all stay. Ids only choose
    within a group: different texts stay even if they share an id or have none.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    rows = numbered(docs, work)
    groups = _grouped(rows, work, words, percent)
    wordless = groups.filter("n_shingles = 0").select("_row")
    grouped = groups.filter("n_shingles > 0").groupBy("component").agg(F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row"))
    kept = narrow_side(work.save(grouped.select("_row").union(wordless)))
    return rows.join(kept, "_row", "left_semi").select("doc.*")
