"""Daily aggregates kept as a table, which each load brings up to date for the dates it touched.

Layout under the table folder: ``version=<event table version>/part-*.parquet``. A version's
folder holds only the dates that its load touched, and the newest rows of a date count. Nothing is
written again or removed, so a refresh that stops half-way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators.reports import daily_aggregates
from repopulse.sources import fs
from repopulse.sources.store import EventStore, UpsertResult

COLUMNS = ["date", "event_type", "event_count", "unique_repos", "unique_actors"]


class DailyAggregates:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _write(self, rows: DataFrame, version: int) -> None:
        folder = f"{self.path}/version={version}"
        if not fs.exists(self.spark, f"{folder}/_SUCCESS"):
            # Few rows: one for each date and type.
            rows.select(*COLUMNS).coalesce(1).write.mode("append").parquet(folder)

    def create(self, store: EventStore) -> DailyAggregates:
        """Aggregate the whole event table as it is now."""
        self._write(daily_aggregates(store.read(), view_name=None), max(store.versions(), default=0))
        return self

    def refresh(self, store: EventStore, load: UpsertResult) -> None:
        """Aggregate anew the dates of all rows that ``load`` wrote, and those that replaced rows had before."""
        # Both lie in months that the load rewrote; other months aren't read.
        before = load.before.filter(F.col("month").isin(load.months_rewritten))
        after = store.read(load.version, load.months_rewritten)
        date = F.to_date("created_at").alias("date")
        versions = before.select("event_id", date).unionByName(after.select("event_id", date))
        touched = versions.join(load.batch.select("event_id"), "event_id", "left_semi").select("date").distinct()
        fresh = daily_aggregates(after.withColumn("date", date).join(touched, "date", "left_semi"), view_name=None)
        # A date that lost all its events keeps a row without counts, which hides its older ones.
        self._write(touched.join(fresh, "date", "left"), load.version)

    def read(self, version: int | None = None) -> DataFrame:
        """One row for each date and event type; ``refreshed`` marks dates that the load of ``version`` touched."""
        rows = self.spark.read.parquet(self.path)
        newest = rows.withColumn("newest", F.max("version").over(Window.partitionBy("date")))
        current = newest.filter((F.col("version") == F.col("newest")) & F.col("event_count").isNotNull())
        return current.select(*COLUMNS, F.coalesce(F.col("version") == F.lit(version), F.lit(False)).alias("refreshed"))
