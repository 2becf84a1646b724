"""Dealing documents to shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone. With one shard more,
the only documents that move are those that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.tables import Workspace, narrow_side


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key: the last jump of its own random walk below ``shards``."""
    state, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    while (moving := ahead < shards).any():
        shard = np.where(moving, ahead, shard)
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        jump = (shard + 1) * (float(1 << 31) / ((state >> np.uint64(33)) + np.uint64(1)).astype(float))
        ahead = np.where(moving, jump.astype(np.int64), ahead)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, of any key column; nulls all go to one shard."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for each row with doc_id and text.

    size is the text's UTF-8 bytes plus one, a null text having none. slot numbers a shard's
    rows from 0 without gaps. grown_shard is the row's shard if there were one more. Rows that
    share a doc_id share a shard. A null doc_id is a key like any other.
    """
    work = Workspace(docs.sparkSession, "shards")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    # Number rows within each task as they are stored; a shard's rows in a task then start where those of earlier tasks end.
    placed = work.save(rows.sortWithinPartitions("shard").withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()))
    runs = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    # One row for each task and shard, so a window over a shard's tasks stays small.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = narrow_side(work.save(runs.select("shard", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))))
    slots = placed.join(bases, ["shard", "part"])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("base") + F.col("row") - F.col("first")).alias("slot"), "grown_shard")
