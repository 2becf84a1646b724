"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

A score is the inner product of two whole-numbered vectors. Every row stores its angle to the
nearest of a few reference directions. With the anchor's angle to the same direction, the
triangle inequality bounds the angle between the two, and their norms turn that into bounds of the
score. In a block sorted by angle, the rows whose bounds meet the scores wanted are a run of
neighbours; only those are multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.tables import Workspace, narrow_side, with_row_ids

SCALE = 256
# Reference directions are this many vectors of the table, in order of a hash of their ids.
DIRECTIONS = 8
BLOCK, CHUNK = 16_384, 16_384
# Norms below this keep every sum of a score exact in double precision.
LARGEST = 2.0**26
# Angles are computed to about 1e-8; windows are wider by this much.
_SLACK = 1e-6
_FOUND = "anchor long, positive long, other long, other_id long, score long"


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def _directions(sample: list[np.ndarray], size: int) -> np.ndarray:
    """The reference directions for vectors of a size: sampled ones of that size, or else the first axis."""
    fitting = [v for v in sample if len(v) == size and np.any(v)]
    return _unit(np.array(fitting or [np.eye(1, size)[0]], np.float64))


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles between vectors and unit directions; those of a zero vector don't matter."""
    return np.arccos(np.clip(_unit(vectors) @ directions.T, -1, 1))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = b"".join(column.to_pylist())
    return np.frombuffer(values, np.int32).reshape(len(column), -1).astype(np.float64)


def _with_angles(sample: list[np.ndarray]):
    """Scale each vector to whole numbers and find its nearest direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch.column("embedding"):
                values = np.floor(SCALE * np.array(vector.values, np.float64))
                norm = np.linalg.norm(values)
                if norm < LARGEST:
                    near = angles(values, _directions(sample, len(values)))
                    out.append((values.astype(np.int32).tobytes(), norm, int(np.argmin(near)), float(near.min())))
                else:
                    out.append((None, None, None, None))
            columns = zip(*out) if out else [[]] * 4
            types = [pa.binary(), pa.float64(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("row", "vec_id", "label", "size")] + list(map(pa.array, columns, types)), names=["row", "vec_id", "label", "size", "numbers", "norm", "direction", "angle"])

    return run


def reachable(low: float, high: float, norm: float, angle: float, sorted_angles: np.ndarray, norms: tuple[float, float]) -> slice:
    """The run of rows, sorted by angle to a direction, whose scores can lie between ``low`` and ``high``.

    ``norm`` and ``angle`` are the anchor's; ``norms`` are the least and greatest of the rows.
    """
    begin, end = 0.0, np.pi
    if low > 0:
        # A score of low needs an angle of at most this between the two, and angles differ by no more.
        most = np.arccos(min(1.0, low / max(norm * norms[1], low)))
        begin, end = angle - most, angle + most
    if 0 <= high < norm * norms[0]:
        # Rows so near the direction that their angle to the anchor is too small.
        begin = max(begin, np.arccos(high / (norm * norms[0])) - angle)
    return slice(*np.searchsorted(sorted_angles, [begin - _SLACK, end + _SLACK]))


def _best(scores: np.ndarray, order: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` of the chosen places by score, then by order."""
    if len(chosen) > n:
        least = np.partition(scores[chosen], len(chosen) - n)[len(chosen) - n]
        chosen = chosen[scores[chosen] >= least]
    return chosen[np.lexsort((order[chosen], -scores[chosen]))[:n]]


def _search(sample: list[np.ndarray], n: int, pick: Callable):
    """Run ``pick`` for each anchor of a chunk over one block of rows."""

    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(rows):
            rows = rows.sort_by("angle")
            ids = rows.column("vec_id")
            # Ties go to the lower id, null last, then to the lower row.
            order = np.argsort(np.lexsort((rows.column("row").to_numpy(), ids.fill_null(2**63 - 1).to_numpy())))
            block = {"angles": rows.column("angle").to_numpy(), "rows": rows.column("row").to_numpy(), "order": order, "numbers": _matrix(rows.column("numbers"))}
            norms = rows.column("norm").to_numpy()
            block["norms"] = (norms.min(), norms.max())
            direction = _directions(sample, block["numbers"].shape[1])[rows.column("direction")[0].as_py()]
            vectors = _matrix(asked.column("numbers"))
            near = angles(vectors, direction[None])[:, 0]
            ids = ids.to_pylist()
            for anchor, vector, angle in zip(asked.drop(["numbers"]).to_pylist(), vectors, near):
                for positive, places, scores in pick(anchor, vector, angle, block, n):
                    found += [(anchor["row"], positive, int(block["rows"][k]), ids[k], int(s)) for k, s in zip(places, scores)]
        columns = zip(*found) if found else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "positive", "other", "other_id", "score"])

    return run


def _pick_positives(anchor: dict, vector: np.ndarray, angle: float, block: dict, n: int) -> Iterator[tuple]:
    """The rows of the block that score highest, without the anchor itself."""
    numbers, size = block["numbers"], len(block["angles"])
    # The rows around the anchor's own angle give a score that the others have to reach.
    middle = int(np.searchsorted(block["angles"], angle))
    begin = max(0, min(middle - n, size - 2 * n))
    known = (numbers[begin : begin + 2 * n] @ vector)[block["rows"][begin : begin + 2 * n] != anchor["row"]]
    low = np.sort(known)[-n] if len(known) >= n else -np.inf
    run = reachable(low, np.inf, anchor["norm"], angle, block["angles"], block["norms"])
    scores = numbers[run] @ vector
    best = _best(scores, block["order"][run], np.flatnonzero(block["rows"][run] != anchor["row"]), n)
    yield None, best + run.start, scores[best]


def _pick_negatives(percent: int) -> Callable:
    def pick(anchor: dict, vector: np.ndarray, angle: float, block: dict, n: int) -> Iterator[tuple]:
        """For each positive, the rows that score highest between a share of its score and the score itself."""
        wanted = [(p["score"], p["other"]) for p in anchor["positives"] if p["score"] >= 0]
        if not wanted:
            return
        run = reachable(percent * min(wanted)[0] / 100, max(wanted)[0], anchor["norm"], angle, block["angles"], block["norms"])
        scores = block["numbers"][run] @ vector
        for score, positive in wanted:
            best = _best(scores, block["order"][run], np.flatnonzero((100 * scores >= percent * score) & (scores <= score)), n)
            yield positive, best + run.start, scores[best]

    return pick


def _numbers(vectors: Column) -> Column:
    """Whether a vector has values, all of them finite."""
    return F.coalesce((F.size(vectors) > 0) & F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` marks.

    ``vectors`` has vec_id, label and embedding, whose values become ``floor(256 * x)``. An anchor's
    positives are the other rows of its label with the highest scores. For each of them, the
    negatives are the highest scores among rows of other labels that reach ``percent`` of the
    positive's score but not more than all of it. Ties go to the lower vec_id.

    Rows without a label, and vectors that are null, empty or hold a null or non-finite value,
    take no part; nor do norms of 262,144 or more, whose scores a double can't hold. Vectors of
    different lengths have no score. Repeated rows and ids are rows of their own.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    usable = vectors.filter(F.col("label").isNotNull() & _numbers(F.col("embedding")))
    rows = work.save(with_row_ids(usable.select("vec_id", "label", "embedding", F.size("embedding").alias("size"), F.coalesce(anchors, F.lit(False)).alias("asks")), "row"))
    # DIRECTIONS vectors at most come to the driver.
    sample = [np.array(r[0], np.float64) for r in rows.orderBy(F.xxhash64("vec_id"), "row").limit(DIRECTIONS).select("embedding").collect()]
    label = rows.schema["label"].dataType.simpleString()
    placed = rows.select("row", "vec_id", "label", "size", "embedding").mapInArrow(_with_angles(sample), f"row long, vec_id long, label {label}, size int, numbers binary, norm double, direction int, angle double")
    placed = work.save(placed.filter("numbers is not null"))

    kinds = ["label", "size", "direction"]
    parts = narrow_side(work.save(placed.groupBy(*kinds).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))))
    blocked = work.save(placed.join(parts, kinds).withColumn("block", F.concat_ws("/", *kinds, F.pmod(F.xxhash64("row"), "parts"))).drop("parts"))
    blocks = narrow_side(work.save(blocked.select("block", "size", F.col("label").alias("block_label")).distinct()))
    asking = work.save(blocked.join(rows.filter("asks").select("row"), "row", "left_semi").select("row", "vec_id", "label", "size", "numbers", "norm"))
    chunks = -(-asking.count() // CHUNK) or 1
    # Every block meets every chunk of anchors in a task of its own.
    dealt = blocked.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    def search(asked: DataFrame, same: bool, n: int, pick: Callable) -> DataFrame:
        meets = (F.col("label") == F.col("block_label")) == F.lit(same)
        asked = asked.join(blocks, "size").filter(meets).drop("label", "block_label", "vec_id").withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)).cast("int"))
        found = asked.groupBy("block", "chunk").cogroup(dealt.groupBy("block", "chunk")).applyInArrow(_search(sample, n, pick), _FOUND)
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), F.asc_nulls_last("other_id"), "other")
        return work.save(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n))

    best = search(asking, True, positives, _pick_positives)
    known = best.groupBy("anchor").agg(F.collect_list(F.struct("other", "score")).alias("positives"))
    found = search(asking.join(known.withColumnRenamed("anchor", "row"), "row"), False, negatives, _pick_negatives(percent))
    pairs = best.select("anchor", F.col("other").alias("positive"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = found.join(pairs, ["anchor", "positive"]).join(asking.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return named.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
