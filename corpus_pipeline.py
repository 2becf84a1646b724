"""From raw documents to token ids: five stages, each stored before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.byte_bpe import encode_documents
from repopulse.llm.line_duplicates import drop_repeated_lines
from repopulse.llm.mixing import mix_sources
from repopulse.llm.near_duplicates import drop_near_duplicates
from repopulse.llm.quality import keep_good
from repopulse.llm.tables import Workspace
from repopulse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the surface counts and resemble trusted text."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that stand in an earlier one."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, with the pass and block they are dealt to.

    Those two columns take the place of any that the documents have under their names.
    """
    columns = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() not in ("pass", "block_order")]
    return mix_sources(docs).select(*columns, "pass", "block_order")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids, pass by pass and block by block."""
    # Sorted here, in the last stage, since reading a stored table doesn't keep the order of its files.
    dealt = docs.orderBy("pass", "block_order", F.xxhash64(*docs.columns)).drop("pass", "block_order")
    return encode_documents(dealt, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near dedup", near_dedup), ("mix sources", mix), ("encode", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the folder's documents."""
    work, docs = Workspace(spark, "corpus"), read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, folder))
    return docs
