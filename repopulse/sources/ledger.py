"""The load ledger: one row per attempt to load one archive file, appended, never rewritten."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.schema import LEDGER_SCHEMA
from repopulse.session import run_time
from repopulse.sources import fs

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def _status_rank():
    # On equal attempt and start time, a finished record outranks the running one it closes.
    return F.when(F.col("status") == "running", 0).otherwise(1)


def latest_attempts(ledger: DataFrame) -> DataFrame:
    """The latest attempt per file: highest attempt, then latest start, then finished over running."""
    w = Window.partitionBy("file_name").orderBy(F.desc("attempt"), F.desc("started_at"), _status_rank().desc())
    return ledger.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


class LoadLedger:
    """Append-only ledger under ``path``; each write adds one Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """One row for each attempt; its end, once written, stands for its start."""
        if not fs.list_names(self.spark, self.path, True):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.path}/*")
        latest = F.max_by(F.struct(*LEDGER_COLUMNS), _status_rank()).alias("_r")
        return rows.groupBy("file_name", "run_id", "attempt").agg(latest).select("_r.*")

    def append(self, rows: DataFrame) -> None:
        rows.select(*LEDGER_COLUMNS).write.parquet(f"{self.path}/{run_time().strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}")

    def start(self, files: DataFrame, run_id: int) -> int:
        """Record a running attempt for each file; returns how many files it covers."""
        prev = self.read().groupBy("file_name").agg(F.max("attempt").alias("_last"))
        now = F.lit(run_time().strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        rows = (
            files.join(prev, "file_name", "left")
            .select(
                "file_name",
                F.lit(run_id).cast("long").alias("run_id"),
                (F.coalesce("_last", F.lit(0)) + 1).cast("int").alias("attempt"),
                now.alias("started_at"),
                F.lit(None).cast("timestamp_ntz").alias("finished_at"),
                F.lit(None).cast("long").alias("lines_read"),
                F.lit("running").alias("status"),
            )
            .checkpoint()
        )
        n = rows.count()
        if n:
            self.append(rows)
        return n

    def finish(self, lines_read: DataFrame, run_id: int) -> None:
        """Close this run's running attempts of the files in ``lines_read`` as done."""
        running = self.read().filter((F.col("run_id") == run_id) & (F.col("status") == "running")).drop("lines_read")
        now = F.lit(run_time().strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        done = running.join(lines_read, "file_name").select(
            "file_name", "run_id", "attempt", "started_at", now.alias("finished_at"), F.col("lines_read").cast("long"), F.lit("done").alias("status")
        )
        self.append(done.checkpoint())


def load_progress(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file in the archive or the ledger: lines landed, attempts, latest state, whether it needs a load."""
    landed = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("landed_lines"))
    tries = ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "failed").alias("failed_attempts")
    )
    latest = latest_attempts(ledger).select(
        "file_name", F.col("status").alias("latest_status"), F.col("finished_at").alias("last_finished_at"), "lines_read"
    )
    files = landed.select("file_name").union(ledger.select("file_name")).distinct()
    out = files.join(landed, "file_name", "left").join(tries, "file_name", "left").join(latest, "file_name", "left")
    status = F.coalesce("latest_status", F.lit("never"))
    return out.select(
        "file_name",
        F.coalesce("landed_lines", F.lit(0)).cast("long").alias("landed_lines"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("failed_attempts", F.lit(0)).cast("long").alias("failed_attempts"),
        status.alias("latest_status"),
        "last_finished_at",
        F.col("lines_read").cast("long").alias("lines_read"),
        (status != "done").alias("needs_load"),
    )


# DuckDB statement of the load progress report, over views ``archive_lines`` and ``load_ledger``.
LOAD_PROGRESS_REPORT_SQL = """
WITH landed AS (SELECT file_name, count(*) AS n FROM archive_lines GROUP BY 1),
tries AS (SELECT file_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failed FROM load_ledger GROUP BY 1),
latest AS (
  SELECT file_name, status, finished_at, lines_read FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY attempt DESC, started_at DESC) AS r FROM load_ledger)
  WHERE r = 1),
files AS (SELECT file_name FROM landed UNION SELECT file_name FROM load_ledger)
SELECT files.file_name, coalesce(landed.n, 0) AS landed_lines, coalesce(tries.attempts, 0) AS attempts,
       coalesce(tries.failed, 0) AS failed_attempts, coalesce(latest.status, 'never') AS latest_status,
       latest.finished_at AS last_finished_at, latest.lines_read, coalesce(latest.status, 'never') <> 'done' AS needs_load
FROM files LEFT JOIN landed USING (file_name) LEFT JOIN tries USING (file_name) LEFT JOIN latest USING (file_name)
"""
