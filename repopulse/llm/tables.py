"""Reading tables, row numbers and working tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.session import materialize, new_run_dir

# At most this many narrow rows are broadcast; larger sides are shuffled.
BROADCAST_ROWS = 500_000


class Workspace:
    """A new folder under the cluster's shared folder, holding one run's working tables."""

    def __init__(self, spark: SparkSession, kind: str):
        self.spark = spark
        self.path = new_run_dir(spark, kind)
        self._saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and read it back: later steps survive lost executors."""
        self._saved += 1
        return materialize(df, f"{self.path}/{self._saved:04d}")


def with_row_ids(docs: DataFrame, name: str = "_row") -> DataFrame:
    """Number the rows; ids are unique, but another evaluation of ``docs`` can give others.

    They depend on how files are split, and so on the cores that are live. To join rows by
    number, store them with it and take both sides from what was stored.
    """
    return docs.withColumn(name, F.monotonically_increasing_id())


def numbered(docs: DataFrame, work: Workspace) -> DataFrame:
    """The rows of ``docs`` as column ``doc``, with a number, ``_row``, that is the same in every read.

    Rows of a Parquet table are numbered by their file and their place in it, whatever cluster
    reads them. They may be selected and filtered, not joined or repeated. Other rows are stored first.
    """
    doc = F.struct(*docs.columns).alias("doc")
    try:
        placed = docs.select(doc, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        return work.save(docs.select(doc, F.monotonically_increasing_id().alias("_row")))
    # One row for each file.
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))
    return placed.join(narrow_side(work.save(files)), "_file").select("doc", (F.shiftleft("_number", 36) + F.col("_place")).alias("_row"))


def narrow_side(df: DataFrame) -> DataFrame:
    """Mark a stored narrow table for broadcast if its counted rows are few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
