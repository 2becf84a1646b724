"""Near-duplicate embeddings by tiles of int8 products with exact error bounds.

Vectors of one label are dealt to blocks of bounded size, and every pair of blocks is a tile of
its own task. A tile multiplies 8-bit roundings of unit vectors. The length of what rounding
left over bounds how far each product can be from the cosine, so most pairs are settled
at once; only those whose bounds hold the threshold between them are computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.components import connected_components
from repopulse.llm.tables import Workspace

BLOCK = 2048
# Rounding errors of the bounds themselves are far below this.
_MARGIN = 1e-6
# Dimensions whose int8 products still add up exactly in single precision.
_SLAB = 1024


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their scale, and the length of the rest, for each unit vector."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    values = np.rint(unit / scale)
    return values.astype(np.int8), scale[:, 0], np.linalg.norm(unit - values * scale, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; single precision holds the sums of a slab without loss."""
    return sum((a[:, k : k + _SLAB].astype(np.float32) @ b[:, k : k + _SLAB].astype(np.float32).T).astype(np.float64) for k in range(0, a.shape[1], _SLAB))


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors in double precision) have a cosine of ``threshold`` or more."""
    (qa, sa, ea), (qb, sb, eb) = _rounded(a), _rounded(b)
    near = _products(qa, qb) * sa[:, None] * sb
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|.
    error = ea[:, None] + (1 + ea[:, None]) * eb + _MARGIN
    linked = near - error >= threshold
    rows, columns = np.nonzero(~linked & (near + error >= threshold))
    for k in range(0, len(rows), 100_000):
        i, j = rows[k : k + 100_000], columns[k : k + 100_000]
        linked[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return linked


def _tile(threshold: float):
    """For each vector of a tile: how many vectors it links to there, and one link towards its component."""

    def run(table: pa.Table) -> pa.Table:
        side = np.array(table.column("side").to_pylist())
        order = np.argsort(side, kind="stable")
        table = table.take(pa.array(order))
        ids = np.array(table.column("node").to_pylist())
        weights = np.array(table.column("copies").to_pylist())
        vectors = np.array(table.column("embedding").to_pylist(), np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        cut = int(np.sum(side == 0))
        # A tile of one block against itself has one side only.
        own = cut == len(ids)
        left, right = slice(0, cut), slice(0, cut) if own else slice(cut, None)
        linked = linked_pairs(vectors[left], vectors[right], threshold)
        if own:
            linked |= linked.T
            np.fill_diagonal(linked, False)
        counts = np.zeros(len(ids), np.int64)
        counts[left] += linked @ weights[right]
        if not own:
            counts[right] += linked.T @ weights[left]
        lowest = ids.copy()
        changed = True
        while changed:  # spread the lowest id over links
            before = lowest.copy()
            for i in np.flatnonzero(linked.any(axis=1)):
                there = np.flatnonzero(linked[i]) + right.start
                low = min(lowest[i], lowest[there].min())
                lowest[i] = low
                lowest[there] = low
            changed = bool((before != lowest).any())
        some = counts > 0
        return pa.table({"node": pa.array(ids[some]), "links": pa.array(counts[some]), "low": pa.array(lowest[some])})

    return run


def embedding_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id) for each row with vec_id, embedding and label.

    Rows link when their labels are equal and the cosine of their vectors is ``threshold`` or more.
    n_links counts other rows linked directly; component_id is the lowest vec_id reachable.
    A null, zero or non-finite vector, one with a null component, and a null label link with nothing.
    Rows that repeat an id are rows of their own. Vectors of different lengths never link.
    """
    work = Workspace(vectors.sparkSession, "embeddings")
    values = F.col("embedding")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = work.save(vectors.select("vec_id", "label", "embedding", F.coalesce(finite & F.col("label").isNotNull(), F.lit(False)).alias("whole")))
    # Equal vectors are one node that counts as often as it occurs.
    copies = rows.filter("whole").groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("low_id"))
    nodes = work.save(copies.withColumn("node", F.monotonically_increasing_id()).withColumn("size", F.size("embedding")))
    blocks = work.save(nodes.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")))
    placed = nodes.join(blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    # Every block meets each block of its label, itself included, in one tile.
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = meets.select("label", "size", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "copies", "embedding")
    found = work.save(tiles.groupBy("label", "size", "first", "second").applyInArrow(_tile(threshold), "node long, links long, low long"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")), work)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = work.save(known.select("label", "embedding", "component", "low_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    lowest = work.save(known.groupBy("component").agg(F.min("low_id").alias("component_id")))
    known = work.save(known.join(lowest, "component").select(F.col("label").alias("l"), F.col("embedding").alias("e"), "links", "component_id", F.lit(True).alias("w")))
    out = rows.join(known, (rows.label == known.l) & (rows.embedding == known.e) & (rows.whole == known.w), "left")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
