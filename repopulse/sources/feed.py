"""Repository feed pages: one fetched page of up to 100 events per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.operators.events import complete_json, event_time


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per element of every successful page whose body is a JSON array.

    Columns: repo_name, page, fetched_at, position (0-based) and element (VARIANT).
    Pages with an error status (rate limit, unknown repository) or a body that is not an
    array give no rows.
    """
    ok = pages.filter(F.col("status_code") == 200)
    arr = F.when(complete_json(F.col("body")), F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>"))
    return ok.select("repo_name", "page", "fetched_at", F.posexplode(arr).alias("position", "element"))


def watched(pages: DataFrame, watch: DataFrame) -> DataFrame:
    """Rows of ``pages`` whose repo_name is exactly a watched name (case and white space count)."""
    names = watch.select("repo_name").distinct()
    return pages.join(names, "repo_name", "left_semi")


def fetch_audit(pages: DataFrame, watch: DataFrame) -> DataFrame:
    """Per repository in the feed or the watch list: fetches by outcome and the events delivered."""
    per_page = pages.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status_code") == 200).alias("ok_pages"),
        F.count_if(F.col("status_code") == 403).alias("rate_limited_pages"),
        F.count_if(F.col("status_code") == 404).alias("not_found_pages"),
    )
    el = page_elements(pages).filter(F.schema_of_variant("element").startswith("OBJECT"))
    per_event = el.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_distinct(F.try_variant_get("element", "$.id", "string")).alias("distinct_events"),
        F.max(event_time(F.col("element"))).alias("newest_created_at"),
    )
    names = watch.select("repo_name").distinct().withColumn("watched", F.lit(True))
    every = pages.select("repo_name").union(watch.select("repo_name")).distinct()
    return (
        every.join(names, "repo_name", "left")
        .join(per_page, "repo_name", "left")
        .join(per_event, "repo_name", "left")
        .select(
            "repo_name",
            F.coalesce("watched", F.lit(False)).alias("watched"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("fetches", "ok_pages", "rate_limited_pages", "not_found_pages", "elements", "distinct_events")],
            "newest_created_at",
        )
    )


def newest_stored(events: DataFrame, watch: DataFrame, limit: int = 500) -> DataFrame:
    """Stored events of watched repositories: the newest ``limit`` per repository, ranked from 1.

    The per-repository limit is applied inside each task before the shuffle, so a busy
    repository sends at most ``limit`` rows per task.
    """
    rows = watched(events.select("event_id", "repo_name", "created_at"), watch)
    w = Window.partitionBy("repo_name").orderBy(F.desc("created_at"), F.asc("event_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= limit).select("event_id", "repo_name", "created_at", "rank")


# DuckDB statement of the watched-repository selection, over ``stored_events`` and ``watch_repos``.
REPO_FEED_SELECT_SQL = """
SELECT event_id, repo_name, created_at, rank FROM (
  SELECT event_id, repo_name, created_at,
         CAST(row_number() OVER (PARTITION BY repo_name ORDER BY created_at DESC, event_id) AS INTEGER) AS rank
  FROM stored_events WHERE repo_name IN (SELECT repo_name FROM watch_repos))
WHERE rank <= 500
"""
