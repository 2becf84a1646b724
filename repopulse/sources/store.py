"""The event table: month-partitioned Parquet with an upsert keyed by ``event_id``.

Layout under the table folder::

    run=<run_id>/month=<YYYY-MM>/part-*.parquet   data written by one load
    _commits/<version>.json                        which run holds each live month

A table that exists already can be adopted where it lies: its rows are read in place, until a load
rewrites their month. Each row carries the number of the load that wrote it, 0 if none did.

A load rewrites only the months it touches: months that gain rows and months whose rows
are replaced by versions in another month. Files are never changed or removed, so a
failed load leaves the last committed version intact, readers always see whole loads,
and earlier versions stay readable.

Many small loads in a row, such as a stream's, append their rows instead: readers take the newest row of
each event_id, and the months are rewritten once, when the appended rows are folded into them.

A commit file is created with overwrite off, so of two loads racing for the same version
one fails to commit instead of hiding the other's rows; loads are meant to run one at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from repopulse.session import materialize, run_time
from repopulse.sources import fs

LOAD_NO = "load_no"
# At most this many keys of replaced rows are broadcast.
REPLACED_ROWS = 1_000_000
_READ_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField(LOAD_NO, T.IntegerType()), T.StructField("run", T.StringType())])


@dataclass
class UpsertResult:
    """What one load did: the version it committed, (event_id, month) of the rows it wrote and the table before it."""

    version: int
    run_id: str
    batch: DataFrame
    before: DataFrame
    months_rewritten: list[str]


class EventStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- commits ---------------------------------------------------------------
    def _commit_dir(self) -> str:
        return f"{self.path}/_commits"

    def versions(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in fs.list_names(self.spark, self._commit_dir(), False) if n.endswith(".json"))

    def _commit(self, version: int | None = None) -> dict:
        versions = self.versions()
        if not versions:
            return {"version": 0, "months": {}}
        v = versions[-1] if version is None else version
        return json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{v:010d}.json"))

    def exists(self) -> bool:
        return bool(self.versions())

    # -- reading ---------------------------------------------------------------
    def read(self, version: int | None = None, months: list[str] | None = None, load_no: bool = False) -> DataFrame:
        """The table as of ``version`` (default: latest), optionally only some months.

        With ``load_no``, that column tells which load wrote each row.
        """
        head, columns = self._commit(version), [*EVENT_COLUMNS, LOAD_NO] if load_no else EVENT_COLUMNS
        rows = self._settled(head, months)
        if appended := head.get("appended"):
            new, ids = self._newest(appended)
            rows = rows.join(ids, "event_id", "left_anti").unionByName(new if months is None else new.filter(F.col("month").isin(months)))
        return rows.select(*columns)

    def _settled(self, head: dict, months: list[str] | None = None) -> DataFrame:
        """The rows of a commit's months, without those appended since, with load_no."""
        columns, parts = [*EVENT_COLUMNS, LOAD_NO], []
        live = {m: r for m, r in head["months"].items() if months is None or m in months}
        if live:
            paths = [f"{self.path}/run={run}/month={month}" for month, run in sorted(live.items())]
            parts.append(self.spark.read.schema(_READ_SCHEMA).option("basePath", self.path).parquet(*paths).select(*columns))
        if adopted := head.get("adopted"):
            rows = self.spark.read.parquet(adopted["path"]).withColumn(LOAD_NO, F.lit(0)).select(*columns)
            if adopted["rewritten"]:
                rows = rows.filter(~F.col("month").isin(adopted["rewritten"]))
            parts.append(rows if months is None else rows.filter(F.col("month").isin(months)))
        if not parts:
            return self.spark.createDataFrame([], EVENT_SCHEMA).withColumn(LOAD_NO, F.lit(0))
        return reduce(DataFrame.union, parts)

    def _appended(self, runs: list[str]) -> DataFrame:
        rows = self.spark.read.schema(_READ_SCHEMA).option("basePath", self.path).parquet(*[f"{self.path}/run={run}" for run in runs])
        return rows.select(*EVENT_COLUMNS, LOAD_NO)

    def _newest(self, runs: list[str]) -> tuple[DataFrame, DataFrame]:
        """(rows, ids): the newest appended row of each event_id, and those event_ids."""
        rows = self._appended(runs)
        newest = rows.groupBy("event_id").agg(F.max(LOAD_NO).alias(LOAD_NO))
        return (rows.join(newest, ["event_id", LOAD_NO], "left_semi") if len(runs) > 1 else rows), newest.select("event_id")

    # -- writing ---------------------------------------------------------------
    def create(self, initial: DataFrame | None = None) -> "EventStore":
        """Create the table if absent, empty or holding ``initial`` (rows with the event columns)."""
        if self.exists():
            return self
        if initial is None:
            self._write_commit(1, "empty", {})
            return self
        run_id = self._new_run_id()
        self._write_rows(initial.select(*EVENT_COLUMNS, F.lit(0).alias(LOAD_NO)), run_id)
        months = {m: run_id for m in self._months_of_run(run_id)}
        self._write_commit(1, run_id, months)
        return self

    def adopt(self, table: str) -> "EventStore":
        """Create the table, if absent, from the Parquet event table at ``table``, which stays where it is."""
        if not self.exists():
            self._write_commit(1, "adopted", {}, adopted={"path": table, "rewritten": []})
        return self

    def upsert(self, batch: DataFrame, ids: DataFrame | None = None) -> UpsertResult:
        """Insert ``batch`` rows and replace whole stored rows that share their ``event_id``.

        ``batch`` must hold one row per event_id with the event columns. Months to rewrite are the
        batch's months plus the months of replaced rows. Give ``ids``, the stored (event_id, month)
        of the batch, if it is read from stored tables; else the batch itself is stored first.
        """
        self.fold()
        head, run_id = self._commit(), self._new_run_id()
        before = self.read(head["version"])
        if ids is None:
            ids = batch = materialize(batch.select(*EVENT_COLUMNS), f"{self.path}/_staging/run={run_id}")
        load_no = head.get("loads", 0) + 1
        months = self._replace(head, batch.select(*EVENT_COLUMNS, F.lit(load_no).alias(LOAD_NO)), ids, run_id, load_no)
        return UpsertResult(head["version"] + 1, run_id, ids, before, months)

    def append(self, batch: DataFrame) -> None:
        """Like :meth:`upsert`, but write only the rows of ``batch``; :meth:`fold` rewrites the months later."""
        head, run_id = self._commit(), self._new_run_id()
        load_no = head.get("loads", 0) + 1
        rows = batch.select(*EVENT_COLUMNS, F.lit(load_no).alias(LOAD_NO))
        rows.write.partitionBy("month").option("compression", "zstd").parquet(f"{self.path}/run={run_id}")
        self._write_commit(head["version"] + 1, run_id, head["months"], head.get("adopted"), load_no, [*head.get("appended", []), run_id])

    def fold(self) -> None:
        """Put appended rows, if there are any, in place of the rows that they replace."""
        head = self._commit()
        if appended := head.get("appended"):
            run_id, rows = self._new_run_id(), self._appended(appended)
            newest = rows.groupBy("event_id").agg(F.max(LOAD_NO).alias("newest"), F.min(LOAD_NO).alias("oldest")).filter("oldest < newest")
            older = rows.select("event_id", LOAD_NO).join(newest, "event_id").filter(F.col(LOAD_NO) < F.col("newest")).select("event_id", LOAD_NO)
            rows = self._without(rows, materialize(older, f"{self.path}/_staging/older={run_id}"))
            self._replace(head, rows, rows.select("event_id", "month"), run_id, head["loads"])

    @staticmethod
    def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
        """``rows`` without those that have the keys of ``gone``, which is stored and small as a rule; then wide rows aren't shuffled."""
        return rows.join(F.broadcast(gone) if gone.count() <= REPLACED_ROWS else gone, gone.columns, "left_anti")

    def _replace(self, head: dict, batch: DataFrame, ids: DataFrame, run_id: str, loads: int) -> list[str]:
        """Rewrite and commit the months that ``batch`` touches, and return them."""
        new_ids = ids.select("event_id")
        lo, hi = ids.agg(F.min("event_id"), F.max("event_id")).first()
        # Files are sorted by (month, event_id), so this range test lets Parquet statistics
        # skip row groups that cannot hold a batch id; the semi join still decides exactly.
        stored_ids = self._settled(head).select("event_id", "month").filter(F.col("event_id").between(lo, hi))
        replaced = materialize(stored_ids.join(new_ids, "event_id", "left_semi"), f"{self.path}/_staging/replaced={run_id}")
        touched = ids.select("month").union(replaced.select("month")).distinct()
        months = sorted(r["month"] for r in touched.collect())
        if months:
            self._write_rows(batch, run_id, self._without(self._settled(head, months), replaced.select("event_id")))
        self._commit_months(head, run_id, months, loads)
        return months

    def rewrite(self, rows: DataFrame) -> None:
        """Put ``rows``, with the event columns and load_no, in place of the whole table."""
        head, run_id = self._commit(), self._new_run_id()
        self._write_rows(rows.select(*EVENT_COLUMNS, LOAD_NO), run_id)
        self._write_commit(head["version"] + 1, run_id, dict.fromkeys(self._months_of_run(run_id), run_id), loads=head.get("loads", 0))

    def _commit_months(self, head: dict, run_id: str, months: list[str], loads: int) -> None:
        """Commit a version in which ``run_id`` holds the rewritten months; those it left empty are gone."""
        live = {m: r for m, r in head["months"].items() if m not in months} | dict.fromkeys(self._months_of_run(run_id), run_id)
        adopted = head.get("adopted")
        if adopted:
            adopted = adopted | {"rewritten": sorted({*adopted["rewritten"], *months})}
        self._write_commit(head["version"] + 1, run_id, live, adopted=adopted, loads=loads)

    def _new_run_id(self) -> str:
        return run_time().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def _write_rows(self, rows: DataFrame, run_id: str, stored: DataFrame | None = None) -> None:
        """Write ``rows``, and beside them rows that are ``stored`` already."""
        # Range partitioning by (month, event_id) balances files even when one month holds
        # most rows, and keeps each task's output inside few months. Stored rows lie like that.
        laid_out = rows.repartitionByRange("month", "event_id")
        if stored is not None:
            laid_out = stored.unionByName(laid_out)
        laid_out = laid_out.sortWithinPartitions("month", "event_id")
        laid_out.write.partitionBy("month").option("compression", "zstd").parquet(f"{self.path}/run={run_id}")

    def _months_of_run(self, run_id: str) -> list[str]:
        names = fs.list_names(self.spark, f"{self.path}/run={run_id}", True)
        return [n.split("=", 1)[1] for n in names if n.startswith("month=")]

    def _write_commit(self, version: int, run_id: str, months: dict, adopted: dict | None = None, loads: int = 0, appended: list[str] | None = None) -> None:
        body = {"version": version, "run": run_id, "committed_at": run_time().isoformat(), "months": months, "loads": loads, "adopted": adopted, "appended": appended or []}
        fs.write_text(self.spark, f"{self._commit_dir()}/{version:010d}.json", json.dumps(body, sort_keys=True))


def change_summary(before: DataFrame, batch: DataFrame) -> DataFrame:
    """What a load did to the table: inserted, replaced, kept and moved rows (moved also count as replaced)."""
    old = before.select("event_id", F.col("month").alias("old_month"))
    new = batch.select("event_id", F.col("month").alias("new_month"))
    j = old.join(new, "event_id", "full_outer")
    both = F.col("old_month").isNotNull() & F.col("new_month").isNotNull()
    counts = j.agg(
        F.count_if(F.col("old_month").isNull()).alias("inserted"),
        F.count_if(both).alias("replaced"),
        F.count_if(F.col("new_month").isNull()).alias("kept"),
        F.count_if(both & (F.col("old_month") != F.col("new_month"))).alias("moved"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(k).alias("outcome"), F.col(k).cast("long").alias("row_count")) for k in ("inserted", "replaced", "kept", "moved")]
            )
        ).alias("o")
    ).select("o.*")


# DuckDB statement of opening the table: the stored rows, unchanged.
EVENTS_TABLE_READ_SQL = "SELECT * FROM stored_events"
