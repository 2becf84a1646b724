"""Landed hourly archive files: reading them as lines, choosing hours and capping files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.expressions import _as_date, file_date, file_hour, file_hour_of_day
from repopulse.operators.events import complete_json
from repopulse.session import materialize
from repopulse.sources.fs import file_store


def _scan(spark: SparkSession, base: str, folders: str, names: str) -> DataFrame:
    # Folders are listed and file names filtered, rather than a glob expanded over every
    # file, which Spark would list with one task per file.
    return spark.read.option("pathGlobFilter", names).text(f"{base}/{folders}")


def landed_name(path: Column, levels: int) -> Column:
    """A file's path from the landing folder's own name on; it lies ``levels`` folders below that folder."""
    # File paths come URL-encoded, with a plus sign as it is.
    name = F.substring_index(path, "/", -(levels + 2))
    return F.when(name.contains("%"), F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))).otherwise(name)


def landed_files(spark: SparkSession, root: str, folders: str = "*", names: str = "*.json.gz") -> DataFrame:
    """(file_name) of each file in the collector folders under ``root``; the files aren't opened."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", names).load(f"{root.rstrip('/')}/{folders}")
    return listed.select(landed_name(F.col("_metadata.file_path"), folders.count("/") + 1).alias("file_name"))


def read_landed_files(spark: SparkSession, root: str, folders: str = "*", names: str = "*.json.gz", only: list[str] | None = None) -> DataFrame:
    """Read gzip JSON-line hour files in the collector folders under ``root`` as
    (file_name, line_no, line).

    ``file_name`` is the path below ``root``'s parent, e.g. ``landing/c000/2024-02-01-7.json.gz``
    for root ``.../landing``. With ``only``, other files are skipped without being opened.
    """
    base, levels = root.rstrip("/"), folders.count("/") + 1
    scan = _scan(spark, base, folders, names)
    if only is not None:
        scan = scan.filter(landed_name(F.col("_metadata.file_path"), levels).isin(only))
    return lines_from_scan(scan.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path")), levels)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each file; those of one file follow each other."""
    last, count = None, 0
    for batch in batches:
        names = batch.column("file_name")
        if not len(names):
            continue
        starts = np.flatnonzero(np.concatenate([[True], pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)]))
        lengths = np.diff([*starts, len(names)])
        line_no = np.arange(1, len(names) + 1) - np.repeat(starts, lengths)
        if names[0].as_py() == last:
            line_no[: lengths[0]] += count
        last, count = names[-1].as_py(), int(line_no[-1])
        yield pa.RecordBatch.from_arrays([names, pa.array(line_no), batch.column("line")], names=["file_name", "line_no", "line"])


def lines_from_scan(raw: DataFrame, levels: int = 1) -> DataFrame:
    """Number the scanned lines (``line`` and ``_path``) of files ``levels`` folders below the landing folder.

    Gzip files are never split, so one task reads a file in order and can count its lines; the text isn't shuffled.
    """
    return raw.select(landed_name(F.col("_path"), levels).alias("file_name"), "line").mapInArrow(_numbered, "file_name string, line_no long, line string")


def _write_files(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_store(root)
        name = out = hidden = None
        counts: dict[str, int] = {}

        def close() -> None:
            # A file gets its name when it is whole, so a task that is run again leaves no half of one.
            if out:
                out.close()
                store.move(hidden, f"{base}/{name}")

        for batch in batches:
            names, lines = batch.column("file_name").to_pylist(), batch.column("line").to_pylist()
            for file_name, run_ in groupby(zip(names, lines), itemgetter(0)):
                if file_name != name:
                    close()
                    name, folder = file_name, f"{base}/{file_name}".rsplit("/", 1)[0]
                    store.create_dir(folder)
                    hidden = f"{folder}/_{uuid.uuid4().hex}"
                    out = store.open_output_stream(hidden, compression="gzip")
                texts = [(line or "") + "\n" for _, line in run_]
                out.write("".join(texts).encode())
                counts[name] = counts.get(name, 0) + len(texts)
        close()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["file_name", "lines"])

    return run


def write_landed_files(lines: DataFrame, root: str) -> DataFrame:
    """Write (file_name, line_no, line) as gzip files under ``root``, one for each file_name, in order of line_no.

    Tasks write the files, for which ``root`` must be a folder that all of them share. Returns
    (file_name, lines) of the files written, which is kept in ``root/_written``, too.
    """
    by_file = lines.select("file_name", "line_no", "line").repartition("file_name").sortWithinPartitions("file_name", "line_no")
    return materialize(by_file.mapInArrow(_write_files(root), "file_name string, lines long"), f"{root}/_written/{uuid.uuid4().hex}")


def scan_events(lines: DataFrame) -> DataFrame:
    """Lines that hold one complete JSON value of any kind, with the hour their file carries."""
    parsed = lines.filter(complete_json(F.col("line")) & F.try_parse_json("line").isNotNull())
    return parsed.select("file_name", "line_no", file_hour("file_name").alias("file_hour"), F.col("line").alias("event"))


def hour_chosen(name, as_of, days: int = 3, hours=(12, 15, 18)):
    """True for file names whose date lies in the ``days`` days ending at ``as_of`` and whose
    unpadded hour of day is in ``hours`` (compared as numbers)."""
    end = _as_date(as_of)
    start = end - timedelta(days=days - 1)
    day = file_date(name)
    return day.between(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date")) & file_hour_of_day(name).isin(
        list(hours)
    )


def select_hours(lines: DataFrame, as_of, days: int = 3, hours=(12, 15, 18)) -> DataFrame:
    """Lines of the chosen hour files (see :func:`hour_chosen`); missing hours add nothing."""
    return lines.filter(hour_chosen(F.col("file_name"), as_of, days, hours)).select("file_name", "line_no", "line")


# Hour choices the collectors use: (days ending at the reference date, hours of day, days
# the window ends before the reference date).
HOUR_PRESETS = {
    "three_days_peak": (3, (12, 15, 18), 0),
    "today_midday": (1, (10, 11, 13, 14), 0),
    "yesterday_afternoon": (1, (15,), 1),
    "three_days_early_afternoon": (3, (13,), 0),
}


def preset_window(name: str, as_of) -> tuple:
    """(as_of, days, hours) of a named preset, ready for :func:`select_hours`."""
    days, hours, back = HOUR_PRESETS[name]
    return _as_date(as_of) - timedelta(days=back), days, hours


def read_landed_hours(
    spark: SparkSession, root: str, as_of, days: int = 3, hours=(12, 15, 18), folders: str = "*", names: str = "*.json.gz"
) -> DataFrame:
    """Read only the chosen hour files under ``root`` as (file_name, line_no, line).

    The choice is a filter on the file path applied before lines are numbered, so Spark
    skips the other files entirely instead of reading and discarding them.
    """
    scan = _scan(spark, root.rstrip("/"), folders, names)
    chosen = scan.filter(hour_chosen(F.col("_metadata.file_path"), as_of, days, hours))
    return lines_from_scan(chosen.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path")), folders.count("/") + 1)


def cap_lines(lines: DataFrame, n: int = 50_000) -> DataFrame:
    """The ``n`` first lines (smallest line_no) of each file, whatever their content."""
    w = Window.partitionBy("file_name").orderBy("line_no")
    ranked = lines.select("file_name", "line_no", "line").withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") <= n).drop("_rank")


def cap_events(lines: DataFrame, n: int = 50_000) -> DataFrame:
    """The ``n`` first lines of each file that parse as JSON; other lines are skipped."""
    parsed = lines.filter(complete_json(F.col("line")) & F.try_parse_json("line").isNotNull())
    return cap_lines(parsed, n)


def hour_coverage(lines: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last file date: hours with files, files and lines."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    dated = per_file.select(
        file_date("file_name").alias("date"), file_hour_of_day("file_name").alias("hour"), "file_name", "lines"
    ).filter(F.col("date").isNotNull())
    per_day = dated.groupBy("date").agg(
        F.count_distinct("hour").cast("int").alias("hours_present"),
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("long").alias("lines"),
    )
    bounds = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return (
        days.join(per_day, "date", "left")
        .select(
            "date",
            F.coalesce("hours_present", F.lit(0)).cast("int").alias("hours_present"),
            (24 - F.coalesce("hours_present", F.lit(0))).cast("int").alias("hours_missing"),
            F.coalesce("files", F.lit(0)).cast("long").alias("files"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        )
        .orderBy("date")
    )


# DuckDB statements of the archive queries, over a view named ``archive_lines``.
_SQL_HOUR = r"'(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$'"

ARCHIVE_SELECT_SQL = f"""
SELECT file_name, line_no, line FROM archive_lines
WHERE CAST(regexp_extract(file_name, {_SQL_HOUR}, 1) AS DATE) BETWEEN DATE '2024-04-28' AND DATE '2024-04-30'
  AND CAST(regexp_extract(file_name, {_SQL_HOUR}, 2) AS INTEGER) IN (12, 15, 18)
"""

ARCHIVE_CAP_LINES_SQL = """
SELECT file_name, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS r FROM archive_lines)
WHERE r <= 100
"""

ARCHIVE_HOUR_COVERAGE_SQL = f"""
WITH f AS (
  SELECT file_name, CAST(regexp_extract(file_name, {_SQL_HOUR}, 1) AS DATE) AS d,
         CAST(regexp_extract(file_name, {_SQL_HOUR}, 2) AS INTEGER) AS h, count(*) AS n
  FROM archive_lines GROUP BY file_name),
g AS (SELECT d, CAST(count(DISTINCT h) AS INTEGER) AS hp, count(*) AS files, sum(n) AS lines FROM f GROUP BY d),
days AS (SELECT CAST(unnest(range(min(d), max(d) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM f)
SELECT date, CAST(coalesce(hp, 0) AS INTEGER) AS hours_present, CAST(24 - coalesce(hp, 0) AS INTEGER) AS hours_missing,
       coalesce(files, 0) AS files, CAST(coalesce(lines, 0) AS BIGINT) AS lines
FROM days LEFT JOIN g ON g.d = days.date
"""
