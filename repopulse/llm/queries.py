"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import byte_bpe, chat, embedding_duplicates, line_duplicates, mixing, near_duplicates, quality, sharding, token_counts, token_files, url_filter
from repopulse.session import new_run_dir
from repopulse.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files and read back each one's place and checksum."""
    out = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), out, end_id=2)
    found = token_files.read_token_files(spark, out)
    return found.select("doc_id", "start", F.octet_length("ids").cast("long").alias("x"), F.crc32("ids").alias("ids_crc32")).select("doc_id", "start", (F.col("x") / 4).cast("long").alias("n_tokens"), "ids_crc32")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; the lowest id of each is kept."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards, and its shard if there were nine."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), shards=8)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts of every document, its likeness to trusted text, and whether it is kept."""
    judged = quality.judge(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat turn with its repaired role and its part of the rendered conversation."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.98 or more; the lowest id of each is kept."""
    found = embedding_duplicates.embedding_groups(read_table(spark, folder, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 50 words or more that an earlier one has."""
    rows = line_duplicates.without_repeated_lines(read_table(spark, folder, "documents"))
    return rows.select("doc.doc_id", "deleted_lines", "doc.text")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of each pass over the mixed sources, by block."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("doc.doc_id", "doc.source", "pass", "block_order")


# Sites whose pages are wanted or not, whatever their words.
SITE_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules or else by its words."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)
