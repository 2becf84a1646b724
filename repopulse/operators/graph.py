"""The shared-contributor graph of repositories: overlaps, communities and influence.

Two repositories are linked by each human contributor (not NULL, not '' and not a
``[bot]`` account) with events in both. Pairs are produced only where a pair is the
answer (overlap); communities and ranks work on the bipartite repository-contributor
edges, so a contributor active in many repositories costs edges, not pairs.
Iterations checkpoint their state to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.expressions import is_person
from repopulse.session import materialize, new_run_dir

DAMPING = 0.85


def contributor_edges(events: DataFrame) -> DataFrame:
    """Distinct (repo_name, actor_login) of named repositories and human contributors."""
    named = F.col("repo_name").isNotNull() & (F.col("repo_name") != "")
    return events.filter(named & is_person("actor_login")).select("repo_name", "actor_login").distinct()


def pairs_within(members: DataFrame, group: str, item: str, chunk: int = 2000) -> DataFrame:
    """Every unordered pair (a < b) of ``item`` values sharing a ``group`` value, once per group.

    A group of n items is cut into ceil(n / chunk) chunks by a hash of the item, and chunk
    pairs meet on (group, chunk_a, chunk_b); no task builds more than chunk^2 pairs of one
    group, however large the group is.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    tagged = members.join(sizes, group).select(
        group, item, F.ceil(F.col("_n") / chunk).cast("int").alias("_k")
    ).withColumn("_c", F.pmod(F.xxhash64(item), F.col("_k")).cast("int"))
    left = tagged.select(group, F.col("_c").alias("_ca"), F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_cb"), F.col(item).alias("a"))
    right = tagged.select(group, F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_ca"), F.col("_c").alias("_cb"), F.col(item).alias("b"))
    joined = left.join(right, [group, "_ca", "_cb"])
    return joined.filter(F.col("a") < F.col("b")).select(group, "a", "b")


def contributor_overlap(events: DataFrame, min_shared: int = 5) -> DataFrame:
    """Repository pairs with at least ``min_shared`` common human contributors, with Jaccard overlap."""
    edges = contributor_edges(events)
    sizes = edges.groupBy("repo_name").agg(F.count(F.lit(1)).alias("_size"))
    shared = (
        pairs_within(edges, "actor_login", "repo_name")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared_contributors"))
        .filter(F.col("shared_contributors") >= min_shared)
    )
    sa = sizes.select(F.col("repo_name").alias("a"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col("repo_name").alias("b"), F.col("_size").alias("_sb"))
    out = shared.join(sa, "a").join(sb, "b")
    jaccard = F.col("shared_contributors") / (F.col("_sa") + F.col("_sb") - F.col("shared_contributors"))
    return out.select(F.col("a").alias("repo_a"), F.col("b").alias("repo_b"), "shared_contributors", jaccard.alias("jaccard"))


REPO_CONTRIBUTOR_OVERLAP_SQL = """
WITH e AS (
  SELECT DISTINCT repo_name, actor_login FROM stored_events
  WHERE repo_name IS NOT NULL AND repo_name <> '' AND actor_login IS NOT NULL AND actor_login <> ''
    AND NOT suffix(actor_login, '[bot]')),
s AS (SELECT repo_name, count(*) AS n FROM e GROUP BY 1),
p AS (SELECT x.repo_name AS repo_a, y.repo_name AS repo_b, count(*) AS shared_contributors
      FROM e x JOIN e y ON x.actor_login = y.actor_login AND x.repo_name < y.repo_name
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT repo_a, repo_b, shared_contributors,
       shared_contributors / (sa.n + sb.n - shared_contributors) AS jaccard
FROM p JOIN s sa ON sa.repo_name = repo_a JOIN s sb ON sb.repo_name = repo_b
"""


def _repositories(events: DataFrame) -> DataFrame:
    named = F.col("repo_name").isNotNull() & (F.col("repo_name") != "")
    return events.filter(named).select("repo_name").distinct()


def _partitioned_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two checkpointed copies of the edges, hash-partitioned by repository and by login, so
    each iteration's joins shuffle only the small per-node side, never the edges again."""
    n = edges.sparkSession.sparkContext.defaultParallelism
    by_repo = edges.repartition(n, "repo_name").checkpoint()
    by_login = edges.repartition(n, "actor_login").checkpoint()
    return by_repo, by_login


def contributor_components(events: DataFrame) -> DataFrame:
    """Connected communities of repositories; each labelled by its smallest name (byte order).

    Minimum-label propagation over the bipartite graph: a contributor takes the smallest
    label of its repositories, a repository the smallest label of its contributors, until
    no label changes. A label is a repository too, so each round also takes its label's
    label, which shortens long chains by half.
    """
    by_repo, by_login = _partitioned_edges(contributor_edges(events))
    labels = _repositories(events).select("repo_name", F.col("repo_name").alias("label")).checkpoint()
    # Stored tables, unlike checkpoints, have a known size; estimates of joined ones would explode.
    folder, rounds, changed = new_run_dir(events.sparkSession, "communities"), 0, True
    while changed:
        rounds += 1
        per_login = by_repo.join(labels, "repo_name").groupBy("actor_login").agg(F.min("label").alias("label"))
        per_repo = by_login.join(per_login, "actor_login").groupBy("repo_name").agg(F.min("label").alias("_new"))
        lower = labels.join(per_repo, "repo_name", "left").withColumn("_low", F.least("label", "_new"))
        updated = materialize(lower.select("repo_name", F.col("_low").alias("label"), (F.col("_low") < F.col("label")).alias("_changed")), f"{folder}/{rounds}-near")
        changed = not updated.filter("_changed").isEmpty()
        further = updated.select(F.col("repo_name").alias("label"), F.col("label").alias("_further"))
        labels = materialize(updated.join(further, "label").select("repo_name", F.col("_further").alias("label")), f"{folder}/{rounds}-far")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("repo_name", F.col("label").alias("component"), "component_size")


def repo_rank(events: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Damped random-walk scores over repositories weighted by shared human contributors.

    With C(a) the contributors of a, R(l) the repositories of l and w(a, b) = |C(a) & C(b)|,
    the walk's inflow to b is sum over l in C(b) of T(l), less b's own share, where
    T(l) = sum over a in R(l) of s(a) / W(a) and W(a) = sum over l in C(a) of (|R(l)| - 1).
    So each step is two aggregations over the edges and never builds repository pairs.
    Repositories with W = 0 spread their score evenly. Stops when scores change by less
    than ``tolerance`` in total.
    """
    spark = events.sparkSession
    nodes = _repositories(events).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "repo_name string, score double")
    edges = contributor_edges(events)
    degree = edges.groupBy("actor_login").agg(F.count(F.lit(1)).alias("_deg"))
    e_by_repo, e_by_login = _partitioned_edges(edges.join(degree, "actor_login"))
    weight = e_by_repo.groupBy("repo_name").agg((F.sum(F.col("_deg") - 1)).alias("_w"), F.count(F.lit(1)).alias("_c"))
    base = nodes.join(weight, "repo_name", "left").select(
        "repo_name", F.coalesce("_w", F.lit(0)).cast("double").alias("_w"), F.coalesce("_c", F.lit(0)).cast("double").alias("_c")
    ).checkpoint()
    scores = base.withColumn("score", F.lit(1.0 / n)).checkpoint()
    delta = None
    while delta is None or delta >= tolerance:
        out_share = scores.select("repo_name", F.when(F.col("_w") > 0, F.col("score") / F.col("_w")).alias("_q"))
        per_login = e_by_repo.join(out_share, "repo_name").groupBy("actor_login").agg(F.sum("_q").alias("_t"))
        inflow = e_by_login.join(per_login, "actor_login").groupBy("repo_name").agg(F.sum("_t").alias("_in"))
        dangling = scores.agg(F.sum(F.when(F.col("_w") == 0, F.col("score")))).scalar()
        own = F.when(F.col("_w") > 0, F.col("_c") * F.col("score") / F.col("_w")).otherwise(F.lit(0.0))
        nxt = (
            scores.join(inflow, "repo_name", "left")
            .select(
                "repo_name",
                "_w",
                "_c",
                F.col("score").alias("_old"),
                (
                    F.lit((1 - DAMPING) / n)
                    + DAMPING * (F.coalesce("_in", F.lit(0.0)) - own + F.coalesce(dangling, F.lit(0.0)) / n)
                ).alias("score"),
            )
            .checkpoint()
        )
        delta = nxt.agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0]
        scores = nxt.drop("_old")
    return scores.select("repo_name", "score")
