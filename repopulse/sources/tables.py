"""Reading the input tables of a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.schema import EVENT_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event table as a previous load left it, with the fifteen event columns."""
    return read_table(spark, folder, "stored_events").select(*EVENT_COLUMNS)


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed archive lines: (file_name, line_no, line).

    Every use parses them, which takes far longer than reading. A table in fewer pieces than there are
    cores is dealt out to all of them; a large one comes in enough pieces and isn't shuffled.
    """
    lines = read_table(spark, folder, "archive_lines").select("file_name", "line_no", "line")
    cores = spark.sparkContext.defaultParallelism
    return lines.repartition(cores) if lines.rdd.getNumPartitions() < cores else lines
