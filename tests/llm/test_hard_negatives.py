"""Hard negatives against scoring every pair. All vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import hard_negatives


def _vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(k, int(draw.integers(4)), (centres[draw.integers(6)] + 0.2 * draw.normal(size=8)).tolist()) for k in range(400)]
    # Ties, a repeated id, rows that take no part, a zero vector and others of their own length.
    rows += [(k, 1, rows[7][2]) for k in (400, 401, 402, 402)] + [(410, 2, rows[7][2]), (420, 2, [0.0] * 8), (430, 3, [-1.0] * 8)]
    rows += [(440, None, [1.0] * 8), (450, 1, None), (460, 1, [1.0, None] * 4), (470, 1, [float("nan")] * 8), (480, 1, [float("inf")] * 8), (485, 1, [])]
    return rows + [(490 + k, k % 2, [1.0, 0.1 * k]) for k in range(6)] + [(500, 0, [1e30] * 8), (None, 2, rows[7][2])]


def _plain(rows, every):
    rows = [(i, label, np.floor(256 * np.array(v, float)).tolist()) for i, label, v in rows if label is not None and v and None not in v and np.isfinite(v).all()]
    rows = [r for r in rows if np.linalg.norm(r[2]) < 2**26]
    found = []
    for anchor in rows:
        if anchor[0] is None or anchor[0] % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], r[2])), r[0] is None, r[0] or 0, r[1]) for r in rows if r is not anchor and len(r[2]) == len(anchor[2]))
        for score, none, positive, _ in [r for r in scored if r[3] == anchor[1]][:5]:
            close = [r for r in scored if r[3] != anchor[1] and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            found += [(anchor[0], None if none else positive, k + 1, None if r[1] else r[2], -score, -r[0]) for k, r in enumerate(close)]
    return found


@pytest.mark.parametrize("block, chunk", [(16_384, 16_384), (20, 30)])
def test_negatives_equal_those_among_all_pairs(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "CHUNK", chunk)
    rows = _vectors()
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<double>, row int, size string")
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 6 == 0).collect()]
    assert sorted(got, key=repr) == sorted(_plain(rows, 6), key=repr)
    assert len(got) > 500


def test_empty_table_and_no_anchors(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(False)).collect() == []


def test_only_rows_that_can_reach_a_score_are_read():
    angles = np.linspace(0, np.pi / 2, 1001)
    run = hard_negatives.reachable(90.0, np.inf, 10.0, 0.8, angles, (9.0, 10.0))
    assert 0 < run.start < run.stop < 1001 and run.stop - run.start < 600
    # At right angles to the direction, nothing near it scores as little as 0.
    run = hard_negatives.reachable(-np.inf, 50.0, 10.0, 0.1, angles, (10.0, 10.0))
    assert run.start > 500 and run.stop == 1001
