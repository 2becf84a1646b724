"""Structured Streaming poll of repository feed pages that reports each event id once.

Pages arrive as JSON files (one object per page, with repo_name, page, fetched_at,
status_code and body). A streaming aggregation keyed by event id keeps, in Spark's
checkpointed state store, the first fetch (earliest fetched_at, then smallest repo_name,
then page) and how many elements carried the id. In update mode each batch writes the ids
whose state changed; the latest write per id is its current row, so a restart from the
checkpoint continues without losing or repeating an id.

A batch takes pages up to a size, not a number: pages are small, and every batch has a fixed cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.session import configure
from repopulse.sources.feed import page_elements
from repopulse.streaming.archive_stream import StreamTables, trigger_limit

PAGE_SCHEMA = "repo_name string, page int, fetched_at timestamp_ntz, status_code int, body string"
SEEN_SCHEMA = "event_id string, first_fetched_at timestamp_ntz, repo_name string, times_seen long, batch long"


def feed_events(pages: DataFrame) -> DataFrame:
    """Object elements with a non-null id of successful array pages: (event_id, fetched_at, repo_name, page)."""
    el = page_elements(pages)
    ev = el.filter(F.schema_of_variant("element").startswith("OBJECT"))
    eid = F.try_variant_get("element", "$.id", "string")
    return ev.select(eid.alias("event_id"), "fetched_at", "repo_name", "page").filter(F.col("event_id").isNotNull())


def first_seen(events: DataFrame) -> DataFrame:
    first = F.min(F.struct("fetched_at", "repo_name", "page"))
    return events.groupBy("event_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("times_seen")).select(
        "event_id", F.col("_f.fetched_at").alias("first_fetched_at"), F.col("_f.repo_name").alias("repo_name"), "times_seen"
    )


class FeedDedupStream:
    def __init__(self, spark: SparkSession, pages_dir: str, root: str, max_files_per_trigger: int | None = None):
        configure(spark)
        self.spark = spark
        self.pages_dir = pages_dir
        self.tables = StreamTables(root)
        self.max_files_per_trigger = max_files_per_trigger

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.write(batch.withColumn("batch", F.lit(batch_id).cast("long")), "seen", batch_id)

    def run(self, max_batches: int | None = None) -> None:
        pages = (
            self.spark.readStream.schema(PAGE_SCHEMA)
            .options(**trigger_limit(self.max_files_per_trigger))
            .json(self.pages_dir)
        )
        agg = first_seen(feed_events(pages))
        writer = agg.writeStream.outputMode("update").option("checkpointLocation", self.tables.path("checkpoint"))
        writer = writer.trigger(availableNow=True) if max_batches is None else writer.trigger(processingTime="0 seconds")
        query = writer.foreachBatch(self._write).start()
        if max_batches is None:
            query.awaitTermination()
            return
        import time

        while query.isActive and len(self.tables.batches(self.spark, "seen")) < max_batches:
            time.sleep(0.2)
        query.stop()

    def result(self) -> DataFrame:
        seen = self.tables.read(self.spark, "seen", SEEN_SCHEMA)
        w = Window.partitionBy("event_id").orderBy(F.desc("batch"))
        latest = seen.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        return latest.select("event_id", "first_fetched_at", "repo_name", "times_seen")
