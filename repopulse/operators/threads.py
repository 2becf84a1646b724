"""How issues and pull requests move on: their state, response times, cycle times and the daily backlog.

A thread is a (repo_name, number). Rows whose payload holds no integer number belong to none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.expressions import json_integer, parsed_payload
from repopulse.schema import PULL_REQUEST

ISSUE, COMMENT, REVIEW = "IssuesEvent", "IssueCommentEvent", "PullRequestReviewEvent"
THREAD = ["repo_name", "number"]


def _rows(events: DataFrame, types: list[str], number: Column, *others: Column) -> DataFrame:
    """The numbered rows of some event types, with what the reports read from their payloads (``_p``)."""
    merged = F.try_variant_get("_p", "$.pull_request.merged", "variant")
    is_merged = (F.schema_of_variant(merged) == "BOOLEAN") & F.try_variant_get(merged, "$", "boolean")
    parsed = events.filter(F.col("event_type").isin(types)).withColumn("_p", parsed_payload())
    return parsed.select(
        "event_id",
        "event_type",
        "repo_name",
        "created_at",
        number.alias("number"),
        F.try_variant_get("_p", "$.action", "string").alias("action"),
        F.coalesce(is_merged, F.lit(False)).alias("merged"),
        *others,
    ).filter(F.col("number").isNotNull())


def _issue_number() -> Column:
    return json_integer(F.col("_p"), "$.issue.number")


def _pull_number() -> Column:
    return F.coalesce(json_integer(F.col("_p"), "$.number"), json_integer(F.col("_p"), "$.pull_request.number"))


def issue_steps(events: DataFrame) -> DataFrame:
    """The openings of issues and the comments on them; ``opens`` tells which."""
    rows = _rows(events, [ISSUE, COMMENT], _issue_number(), F.col("actor_login"))
    opens = F.col("event_type") == ISSUE
    return rows.filter(~opens | (F.col("action") == "opened")).withColumn("opens", opens)


def thread_states(events: DataFrame) -> DataFrame:
    """The current state of every issue and pull request, with its times, comments, reviews and participants.

    The latest opening, closing or reopening decides; of those at one instant, the one with the
    greatest event_id. Threads known only from comments or reviews have no state.
    """
    kind = F.col("event_type")
    review = json_integer(F.col("_p"), "$.pull_request.number")
    number = F.when(kind == PULL_REQUEST, _pull_number()).when(kind == REVIEW, review).otherwise(_issue_number())
    on_pull = F.schema_of_variant(F.try_variant_get("_p", "$.issue.pull_request", "variant")).startswith("OBJECT")
    of_pull = kind.isin(PULL_REQUEST, REVIEW) | ((kind == COMMENT) & F.coalesce(on_pull, F.lit(False)))
    rows = _rows(events, [ISSUE, COMMENT, PULL_REQUEST, REVIEW], number, F.col("actor_login"), of_pull.alias("of_pull"))
    turns = kind.isin(ISSUE, PULL_REQUEST) & F.col("action").isin("opened", "closed", "reopened")
    folded = rows.groupBy(*THREAD).agg(
        F.when(F.bool_or("of_pull"), "pull_request").otherwise("issue").alias("kind"),
        F.max(F.when(turns, F.struct("created_at", "event_id", "action", "merged"))).alias("last"),
        F.min(F.when(turns & (F.col("action") == "opened"), F.col("created_at"))).alias("opened_at"),
        F.count_if(kind == COMMENT).alias("comments"),
        F.count_if(kind == REVIEW).alias("reviews"),
        F.count_distinct(F.when(F.col("actor_login") != "", F.col("actor_login"))).alias("participants"),
        F.max("created_at").alias("last_event_at"),
    )
    closed = F.col("last.action") == "closed"
    state = F.when(closed & F.col("last.merged"), "merged").when(closed, "closed").when(F.col("last").isNotNull(), "open")
    closed_at = F.when(closed, F.col("last.created_at"))
    return folded.select(*THREAD, "kind", state.alias("state"), "opened_at", closed_at.alias("closed_at"), "comments", "reviews", "participants", "last_event_at")


def _opened(rows: DataFrame, event_type: str) -> DataFrame:
    """Each thread's earliest opening."""
    return rows.filter((F.col("event_type") == event_type) & (F.col("action") == "opened")).groupBy(*THREAD).agg(F.min("created_at").alias("opened_at"))


def _since_opening(opened: DataFrame, rows: DataFrame, **steps: Column) -> DataFrame:
    """Each opened thread with the hours from its opening to the first later row of every step, NULL without one."""
    # Openings are aggregated first, so a thread with very many rows only meets one row in the join.
    kinds = F.coalesce(*[F.when(is_step, name) for name, is_step in steps.items()])
    later = rows.select(*THREAD, "created_at", kinds.alias("step")).filter("step is not null").join(opened, THREAD).filter("created_at >= opened_at")
    hours = (F.unix_micros(F.col("created_at").cast("timestamp")) - F.unix_micros(F.col("opened_at").cast("timestamp"))) / 3.6e9
    first = later.groupBy(*THREAD).agg(*[F.min(F.when(F.col("step") == name, hours)).alias(name) for name in steps])
    return opened.join(first, THREAD, "left")


def issue_response_times(events: DataFrame) -> DataFrame:
    """Per repository: issues, those with a comment after their opening, and the median and mean hours to the first."""
    rows = _rows(events, [ISSUE, COMMENT], _issue_number())
    waits = _since_opening(_opened(rows, ISSUE), rows, hours=F.col("event_type") == COMMENT)
    return waits.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("issues_opened"),
        F.count("hours").alias("issues_answered"),
        F.median("hours").alias("median_response_hours"),
        F.avg("hours").alias("avg_response_hours"),
    )


def pull_request_cycle_times(events: DataFrame) -> DataFrame:
    """Per repository: pull requests opened, reviewed and merged, and the median hours from opening to each."""
    rows = _rows(events, [PULL_REQUEST, REVIEW], _pull_number())
    merge = (F.col("event_type") == PULL_REQUEST) & (F.col("action") == "closed") & F.col("merged")
    waits = _since_opening(_opened(rows, PULL_REQUEST), rows, review=F.col("event_type") == REVIEW, merge=merge)
    return waits.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count("review").alias("reviewed"),
        F.count("merge").alias("merged"),
        F.median("review").alias("median_review_hours"),
        F.median("merge").alias("median_merge_hours"),
    )


def issue_backlog_daily(events: DataFrame) -> DataFrame:
    """Issues open at the end of every day, per repository from its first change to the last day of all.

    The last change of an issue on a day decides its state; of changes at one instant, the one
    with the greatest event_id. Only days on which an issue's state turns count, and the
    backlog is their running sum.
    """
    rows = _rows(events, [ISSUE], _issue_number()).filter(F.col("action").isin("opened", "closed", "reopened"))
    date, closes = F.to_date("created_at").alias("date"), F.col("action") == "closed"
    days = rows.groupBy(*THREAD, date).agg(
        F.count_if(~closes).alias("opened"),
        F.count_if(closes).alias("closed"),
        F.max(F.struct("created_at", "event_id", (~closes).cast("int").alias("open")))["open"].alias("open"),
    )
    before = F.lag("open", 1, 0).over(Window.partitionBy(*THREAD).orderBy("date"))
    changes = days.withColumn("turn", F.col("open") - before).groupBy("repo_name", "date").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("turn").alias("turn"))
    last = rows.agg(F.max(F.to_date("created_at"))).scalar()
    calendar = rows.groupBy("repo_name").agg(F.min(F.to_date("created_at")).alias("first")).select("repo_name", F.explode(F.sequence("first", last)).alias("date"))
    filled = calendar.join(changes, ["repo_name", "date"], "left").fillna(0, ["opened", "closed", "turn"])
    running = F.sum("turn").over(Window.partitionBy("repo_name").orderBy("date"))
    return filled.select("repo_name", "date", "opened", "closed", running.alias("open_issues"))


# DuckDB statements of the same reports, over a view named ``thread_events``.
_ISSUES = """
WITH r AS (
  SELECT *, json_extract_string(payload, '$.action') AS action,
         CASE WHEN json_type(payload, '$.issue.number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.issue.number') AS BIGINT) END AS n
  FROM thread_events WHERE json_valid(payload))"""

ISSUE_RESPONSE_TIMES_SQL = f"""{_ISSUES},
o AS (SELECT repo_name, n, min(created_at) AS t FROM r WHERE event_type = 'IssuesEvent' AND action = 'opened' AND n IS NOT NULL GROUP BY ALL),
w AS (SELECT o.repo_name, o.n, (SELECT min(c.created_at) FROM r c WHERE c.event_type = 'IssueCommentEvent'
        AND c.repo_name = o.repo_name AND c.n = o.n AND c.created_at >= o.t) - o.t AS wait FROM o)
SELECT repo_name, count(*) AS issues_opened, count(wait) AS issues_answered,
       median(epoch(wait) / 3600) AS median_response_hours, avg(epoch(wait) / 3600) AS avg_response_hours
FROM w GROUP BY repo_name
"""

ISSUE_BACKLOG_DAILY_SQL = f"""{_ISSUES},
s AS (SELECT repo_name, n, event_id, action, created_at, CAST(created_at AS DATE) AS d FROM r
      WHERE event_type = 'IssuesEvent' AND action IN ('opened', 'closed', 'reopened') AND n IS NOT NULL),
days AS (SELECT repo_name, CAST(unnest(range(min(d), (SELECT max(d) FROM s) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM s GROUP BY repo_name),
e AS (SELECT days.repo_name, days.date, s.n, arg_max(s.action, (s.created_at, s.event_id)) AS state
      FROM days JOIN s ON s.repo_name = days.repo_name AND s.d <= days.date GROUP BY ALL),
b AS (SELECT repo_name, date, count(*) FILTER (WHERE state <> 'closed') AS open_issues FROM e GROUP BY ALL)
SELECT b.repo_name, b.date, count(s.n) FILTER (WHERE s.action <> 'closed') AS opened,
       count(s.n) FILTER (WHERE s.action = 'closed') AS closed, any_value(open_issues) AS open_issues
FROM b LEFT JOIN s ON s.repo_name = b.repo_name AND s.d = b.date GROUP BY b.repo_name, b.date
"""

PULL_REQUEST_CYCLE_TIMES_SQL = """
WITH r AS (
  SELECT *, json_extract_string(payload, '$.action') AS action, json_extract(payload, '$.pull_request.merged') = 'true' AS merged,
         CASE WHEN json_type(payload, '$.number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.number') AS BIGINT)
              WHEN json_type(payload, '$.pull_request.number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.pull_request.number') AS BIGINT) END AS n
  FROM thread_events WHERE json_valid(payload)),
o AS (SELECT repo_name, n, min(created_at) AS t FROM r WHERE event_type = 'PullRequestEvent' AND action = 'opened' AND n IS NOT NULL GROUP BY ALL),
w AS (SELECT o.repo_name,
        (SELECT min(c.created_at) FROM r c WHERE c.event_type = 'PullRequestReviewEvent' AND c.repo_name = o.repo_name AND c.n = o.n AND c.created_at >= o.t) - o.t AS review,
        (SELECT min(c.created_at) FROM r c WHERE c.event_type = 'PullRequestEvent' AND c.action = 'closed' AND c.merged
           AND c.repo_name = o.repo_name AND c.n = o.n AND c.created_at >= o.t) - o.t AS merge FROM o)
SELECT repo_name, count(*) AS opened, count(review) AS reviewed, count(merge) AS merged,
       median(epoch(review) / 3600) AS median_review_hours, median(epoch(merge) / 3600) AS median_merge_hours
FROM w GROUP BY repo_name
"""

THREAD_STATES_SQL = """
WITH p AS (
  SELECT *, json_extract_string(payload, '$.action') AS action, json_extract(payload, '$.pull_request.merged') = 'true' AS merged,
         json_type(payload, '$.issue.pull_request') = 'OBJECT' AS on_pull,
         CASE WHEN json_type(payload, '$.issue.number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.issue.number') AS BIGINT) END AS issue_no,
         CASE WHEN json_type(payload, '$.pull_request.number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.pull_request.number') AS BIGINT) END AS pull_no,
         CASE WHEN json_type(payload, '$.number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.number') AS BIGINT) END AS top_no
  FROM thread_events WHERE json_valid(payload)),
r AS (SELECT *, CASE event_type WHEN 'IssuesEvent' THEN issue_no WHEN 'IssueCommentEvent' THEN issue_no
                WHEN 'PullRequestReviewEvent' THEN pull_no WHEN 'PullRequestEvent' THEN coalesce(top_no, pull_no) END AS number,
             event_type IN ('IssuesEvent', 'PullRequestEvent') AND action IN ('opened', 'closed', 'reopened') AS turns FROM p),
g AS (
  SELECT repo_name, number,
         bool_or(event_type LIKE 'PullRequest%' OR (event_type = 'IssueCommentEvent' AND coalesce(on_pull, false))) AS is_pull,
         arg_max({'action': action, 'merged': coalesce(merged, false), 'at': created_at}, (created_at, event_id)) FILTER (WHERE turns) AS last,
         min(created_at) FILTER (WHERE turns AND action = 'opened') AS opened_at,
         count(*) FILTER (WHERE event_type = 'IssueCommentEvent') AS comments,
         count(*) FILTER (WHERE event_type = 'PullRequestReviewEvent') AS reviews,
         count(DISTINCT nullif(actor_login, '')) AS participants, max(created_at) AS last_event_at
  FROM r WHERE number IS NOT NULL GROUP BY ALL)
SELECT repo_name, number, CASE WHEN is_pull THEN 'pull_request' ELSE 'issue' END AS kind,
       CASE WHEN last.action = 'closed' AND last.merged THEN 'merged' WHEN last.action = 'closed' THEN 'closed' WHEN last IS NOT NULL THEN 'open' END AS state,
       opened_at, CASE WHEN last.action = 'closed' THEN last.at END AS closed_at, comments, reviews, participants, last_event_at
FROM g
"""
