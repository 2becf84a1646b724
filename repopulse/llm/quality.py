"""Quality rules for documents: surface counts, and likeness to trusted text.

Likeness is the log-likelihood ratio of a document's hashed n-grams between two multinomials,
one of trusted documents and one of the whole corpus, divided by the number of n-grams. All of it
is Spark SQL on the rows themselves; only counts by hash bucket are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.tables import Workspace, narrow_side, with_row_ids

BLANKS = " \t\n\x0b\f\r"
WINDOW = 8
BUCKETS = 1 << 14
# The share of trusted documents that the threshold may reject.
TOLERANCE = 0.005
SMOOTHING = 1.0


def words(text: Column) -> Column:
    """The runs of characters other than ASCII blanks; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def with_surface_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed to (text, words).

    n_repeat_words counts the words in runs of eight that the text holds twice or more.
    """
    filled = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    counted = docs.withColumn("lines", filled).withColumn("runs", F.when(F.size("words") >= WINDOW, runs))
    # Runs in order of their hash stand beside their copies.
    places = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
    counted = counted.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), places))
    following = F.concat(F.slice("placed", 2, F.size("placed")), F.array(F.lit(None).cast("struct<run:bigint,i:int>")))
    counted = counted.withColumn("same", F.zip_with("placed", following, lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))))
    before = F.concat(F.array(F.lit(False)), "same")
    marked = F.zip_with("placed", F.zip_with("same", F.slice(before, 1, F.size("same")), lambda a, b: a | b), lambda p, twice: F.when(twice, p["i"]))
    counted = counted.withColumn("starts", F.sort_array(F.filter(marked, lambda i: i.isNotNull())))
    # Of each run, count what the one before it doesn't cover.
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW).alias("last")), lambda a, i: F.struct((a["sum"] + F.least(F.lit(WINDOW), i - a["last"])).alias("sum"), i.alias("last")), lambda a: a["sum"])
    counted = counted.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    return counted.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))


def _grams() -> Column:
    """The hash buckets of a text's words and word pairs."""
    single = F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    double = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int")))
    return F.concat(single, double)


def _likeness(weights: list[float]) -> Column:
    """The mean weight of a text's n-grams, to four decimals; 0 without words."""
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda sum_, g: sum_ + F.coalesce(F.get(table, g), F.lit(0.0)))
    return F.round(total / F.greatest(2 * F.size("words") - 1, F.lit(1)), 4)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` as the column ``doc``, with the surface counts, ``likeness`` and ``kept``.

    ``docs`` has doc_id and text, ``labels`` doc_id, quality and toxic. Trusted are documents with
    quality 1 that are not toxic. All of them make the trusted counts, and all of them the threshold: the
    likeness that all but TOLERANCE of them reach, each half by the counts of the other, which don't
    know its words. Likeness counts to four decimals. Every document at or above the threshold
    that the surface counts don't fail is kept. Without trusted documents, only those counts decide.
    A null or empty text has no words and fails. Repeated rows are judged alike.
    """
    work = Workspace(docs.sparkSession, "quality")
    good = labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    trusted = narrow_side(work.save(good.withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))))
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    grams = texts.join(trusted, "doc_id", "left").select("half", F.explode(_grams()).alias("bucket")).filter("bucket is not null")
    # One row for each bucket, whatever the corpus holds.
    halves = [F.count_if(F.col("half") == half).alias(name) for half, name in enumerate(("even", "odd"))]
    counts = {r["bucket"]: r.asDict() for r in grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("all"), F.count("half").alias("good"), *halves).collect()}
    sums = {name: sum(r[name] for r in counts.values()) for name in ("all", "good", "even", "odd")}
    share = lambda name, k: ((counts[k][name] if k in counts else 0) + SMOOTHING) / (sums[name] + SMOOTHING * BUCKETS)
    weights = {name: [math.log(share(name, k) / share("all", k)) for k in range(BUCKETS)] for name in ("good", "even", "odd")}
    least = None
    if sums["even"] and sums["odd"]:
        held = docs.select("doc_id", "text").join(trusted, "doc_id").select("half", words(F.col("text")).alias("words"))
        likeness = F.when(F.col("half") == 0, _likeness(weights["odd"])).otherwise(_likeness(weights["even"]))
        # Rounded, they have few distinct values, however many documents there are.
        least = held.withColumn("grams", _grams()).filter("size(words) >= 20").agg(F.percentile(likeness, F.lit(TOLERANCE))).first()[0]
    rows = docs.select(F.struct("*").alias("doc"), F.col("text"), words(F.col("text")).alias("words"))
    scored = with_surface_counts(rows).withColumn("grams", _grams()).withColumn("likeness", _likeness(weights["good"]))
    return scored.drop("text", "words", "grams").withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= F.lit(float("-inf") if least is None else least)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their columns."""
    # A filter beside a row number stays where it is; elsewhere the optimiser would copy all
    # the counts into it, once for each use.
    return with_row_ids(judge(docs, labels)).filter("kept and _row >= 0").select("doc.*")
