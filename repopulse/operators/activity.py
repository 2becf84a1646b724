"""Reports that look into event payloads, owners, bots and naming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.expressions import is_bot, json_integer, parsed_payload, pct
from repopulse.functions.text import is_ascii, nfc, words
from repopulse.schema import PULL_REQUEST, PUSH


def _named(login: str) -> Column:
    return F.col(login).isNotNull() & (F.col(login) != "")


def push_commit_volume(events: DataFrame) -> DataFrame:
    """Commits pushed per repository (sum of integer payload sizes), pushes and distinct pushers."""
    pushes = events.filter(F.col("event_type") == PUSH).select("repo_name", "actor_login", json_integer(parsed_payload(), "$.size").alias("_size"))
    return pushes.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("push_events"),
        F.coalesce(F.sum("_size"), F.lit(0)).cast("long").alias("commits"),
        F.count_distinct(F.when(_named("actor_login"), F.col("actor_login"))).alias("distinct_pushers"),
    )


PUSH_COMMIT_VOLUME_SQL = """
SELECT repo_name, count(*) AS push_events,
       CAST(coalesce(sum(CASE WHEN json_valid(payload) AND json_type(payload, '$.size') IN ('BIGINT', 'UBIGINT')
                              THEN CAST(json_extract(payload, '$.size') AS BIGINT) END), 0) AS BIGINT) AS commits,
       count(DISTINCT CASE WHEN actor_login <> '' THEN actor_login END) AS distinct_pushers
FROM stored_events WHERE event_type = 'PushEvent' GROUP BY repo_name
"""


def owner_activity(events: DataFrame) -> DataFrame:
    """Events, repositories, contributors and organisations per repository owner."""
    return events.groupBy("repo_owner").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_name").alias("repositories"),
        F.count_distinct(F.when(_named("actor_login"), F.col("actor_login"))).alias("contributors"),
        F.count_distinct(F.when(_named("org_login"), F.col("org_login"))).alias("orgs"),
    )


OWNER_ACTIVITY_SQL = """
SELECT repo_owner, count(*) AS events, count(DISTINCT repo_name) AS repositories,
       count(DISTINCT CASE WHEN actor_login <> '' THEN actor_login END) AS contributors,
       count(DISTINCT CASE WHEN org_login <> '' THEN org_login END) AS orgs
FROM stored_events GROUP BY repo_owner
"""


def bot_activity_share(events: DataFrame) -> DataFrame:
    """Share of each repository's events that come from accounts ending in ``[bot]``."""
    bot = is_bot("actor_login")
    grouped = events.filter(F.col("repo_name").isNotNull()).groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(bot).alias("bot_events"),
        F.count_distinct(F.when(bot, F.col("actor_login"))).alias("bot_accounts"),
    )
    return grouped.select("repo_name", "events", "bot_events", pct("bot_events", "events").alias("bot_percentage"), "bot_accounts")


BOT_ACTIVITY_SHARE_SQL = """
SELECT repo_name, count(*) AS events, count(*) FILTER (WHERE suffix(actor_login, '[bot]')) AS bot_events,
       CASE WHEN count(*) <> 0 THEN CAST(sign(count(*) FILTER (WHERE suffix(actor_login, '[bot]')))
            * ((abs(count(*) FILTER (WHERE suffix(actor_login, '[bot]'))) * 20000 + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END
         AS bot_percentage,
       count(DISTINCT CASE WHEN suffix(actor_login, '[bot]') THEN actor_login END) AS bot_accounts
FROM stored_events WHERE repo_name IS NOT NULL GROUP BY repo_name
"""


def repo_name_case_conflicts(events: DataFrame) -> DataFrame:
    """Spellings of repository names that differ only by letter case, with events per spelling."""
    per = (
        events.filter(F.col("repo_name").isNotNull())
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("folded_name", F.lower("repo_name"))
    )
    groups = per.groupBy("folded_name").agg(F.count(F.lit(1)).alias("spellings")).filter(F.col("spellings") >= 2)
    return per.join(groups, "folded_name").select("folded_name", "repo_name", "events", "spellings")


REPO_NAME_CASE_CONFLICTS_SQL = """
WITH p AS (SELECT repo_name, lower(repo_name) AS folded_name, count(*) AS events
           FROM stored_events WHERE repo_name IS NOT NULL GROUP BY repo_name),
g AS (SELECT folded_name, count(*) AS spellings FROM p GROUP BY folded_name HAVING count(*) >= 2)
SELECT folded_name, repo_name, events, spellings FROM p JOIN g USING (folded_name)
"""


def pull_request_outcomes(events: DataFrame) -> DataFrame:
    """Pull requests opened, closed, merged and reopened per repository, read from payloads."""
    prs = events.filter(F.col("event_type") == PULL_REQUEST).withColumn("_p", parsed_payload())
    p = F.col("_p")
    action = F.try_variant_get(p, "$.action", "string")
    merged_v = F.try_variant_get(p, "$.pull_request.merged", "variant")
    merged = (F.schema_of_variant(merged_v) == "BOOLEAN") & F.try_variant_get(merged_v, "$", "boolean")
    number = F.coalesce(json_integer(p, "$.number"), json_integer(p, "$.pull_request.number"))
    shaped = prs.select("repo_name", action.alias("_action"), F.coalesce(merged, F.lit(False)).alias("_merged"), number.alias("_number"))
    a = F.col("_action")
    grouped = shaped.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("pr_events"),
        F.count_if(a == "opened").alias("opened"),
        F.count_if(a == "closed").alias("closed"),
        F.count_if(a == "reopened").alias("reopened"),
        F.count_if((a == "closed") & F.col("_merged")).alias("merged"),
        F.count_distinct("_number").alias("distinct_prs"),
    )
    return grouped.withColumn("merge_percentage", pct("merged", "closed"))


def commit_message_terms(events: DataFrame, top_n: int = 100) -> DataFrame:
    """The most frequent words of pushed commit messages, with pushes and repositories using each."""
    pushes = events.filter(F.col("event_type") == PUSH).select("event_id", "repo_name", parsed_payload().alias("_p"))
    commits = pushes.select(
        "event_id", "repo_name", F.explode(F.try_variant_get("_p", "$.commits", "array<variant>")).alias("_c")
    )
    m = F.try_variant_get("_c", "$.message", "variant")
    messages = commits.filter(F.schema_of_variant(m) == "STRING").select(
        "event_id", "repo_name", F.try_variant_get(m, "$", "string").alias("message")
    )
    # Only messages outside ASCII need normalising, which is the one step Spark lacks.
    plain = messages.filter(is_ascii(F.col("message")))
    other = messages.filter(~is_ascii(F.col("message"))).withColumn("message", nfc(F.col("message")))
    text = plain.unionByName(other)
    terms = text.select("event_id", "repo_name", F.explode(words(F.col("message"))).alias("word"))
    per_word = terms.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("event_id").alias("pushes"),
        F.count_distinct("repo_name").alias("repositories"),
    )
    top = per_word.orderBy(F.desc("occurrences"), F.asc("word")).limit(top_n)
    # At most top_n rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "occurrences", "pushes", "repositories")
