"""Removing later copies of runs of lines that repeat across a corpus.

Each distinct line that occurs twice or more gets a rank, and a document is a sequence of
ranks. Prefix doubling sorts the suffixes of all documents: once they are ranked by their first n
lines, the ranks at a place and n lines on rank them by 2n. Suffixes that share a rank at
some depth are an interval of the suffix array whose common prefix is that long.

A run counts if it has enough words. Every line of a repeated run lies in a shortest run of
that many words, from it or up to it, that is repeated as well. So those shortest
runs, at most one from and one up to each line, are looked up among the intervals, and all but the
first place of each interval are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.quality import BLANKS, words
from repopulse.llm.tables import Workspace, narrow_side, numbered

MIN_WORDS = 50


def _ranked(keys: DataFrame, work: Workspace) -> DataFrame:
    """Number keys in their order. Ids grow with a row's task and place, so sorted rows get rising ranks."""
    return work.save(keys.orderBy(*keys.columns).withColumn("rank", F.monotonically_increasing_id()))


def _repeated(rows: DataFrame, keys: list[str], work: Workspace) -> DataFrame:
    """The rows whose keys occur more than once, with the rank of their keys."""
    often = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*keys)
    return rows.join(_ranked(often, work), keys).drop(*keys)


def _shortest(near: Column, min_words: int) -> Column:
    """How many neighbouring lines, from the first on, make up ``min_words`` words; null if they end before."""
    first = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("n"))

    def add(state: Column, line: Column) -> Column:
        more = (state["sum"] < min_words) & (F.abs(line["at"] - near[0]["at"]) == state["n"])
        return F.struct((state["sum"] + F.when(more, line["words"]).otherwise(0)).alias("sum"), (state["n"] + more.cast("int")).alias("n"))

    return F.aggregate(near, first, add, lambda state: F.when(state["sum"] >= min_words, state["n"]))


def repeated_lines(docs: DataFrame, work: Workspace, min_words: int = MIN_WORDS) -> DataFrame:
    """(_row, spans) for the rows that hold later copies: their line numbers from 0, as spans.

    ``docs`` has doc_id, text and lasting row numbers as ``_row``.
    """
    split = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    filled = F.filter(split, lambda x: F.btrim(x["line"], F.lit(BLANKS)) != "")
    lines = docs.select("_row", "doc_id", F.posexplode(filled).alias("at", "x"))
    keyed = lines.select("_row", "doc_id", "at", "x.line_no", F.size(words(F.col("x.line"))).cast("long").alias("words"), F.xxhash64("x.line").alias("h"), F.octet_length("x.line").alias("size"))
    active = work.save(_repeated(work.save(keyed), ["h", "size"], work))

    # The shortest runs with enough words; each line has one word at least.
    span = Window.partitionBy("_row").orderBy("at")
    near = F.collect_list(F.struct("at", "words"))
    ahead = near.over(span.rowsBetween(0, min_words - 1))
    behind = F.reverse(near.over(span.rowsBetween(1 - min_words, 0)))
    both = active.select("_row", "doc_id", "at", ahead.alias("ahead"), behind.alias("behind"))
    both = both.select("_row", "doc_id", "at", _shortest(F.col("ahead"), min_words).alias("from"), _shortest(F.col("behind"), min_words).alias("to"))
    runs = both.select("_row", "doc_id", F.explode(F.array(F.struct("at", F.col("from").alias("n")), F.struct((F.col("at") - F.col("to") + 1).alias("at"), F.col("to").alias("n")))).alias("r"))
    runs = work.save(runs.filter("r.n is not null").select("_row", "doc_id", "r.at", "r.n").distinct())

    # Ranks by the first 1, 2, 4, ... lines, as deep as the longest of these runs needs.
    longest = runs.agg(F.max("n")).first()[0] or 0
    ranks, depth = active.select("_row", "at", "rank"), 1
    levels = ranks.withColumn("depth", F.lit(1))
    while 2 * depth <= longest:
        later = ranks.select("_row", (F.col("at") - depth).alias("at"), F.col("rank").alias("next"))
        pairs = work.save(ranks.withColumnRenamed("rank", "first").join(later, ["_row", "at"]))
        ranks, depth = work.save(_repeated(pairs, ["first", "next"], work)), 2 * depth
        levels = levels.union(ranks.select("_row", "at", "rank", F.lit(depth)))

    # A run of n lines is told by the ranks, at the greatest depth within n, of its first and last lines.
    runs = runs.withColumn("depth", F.expr("shiftleft(1, length(bin(n)) - 1)"))
    runs = runs.join(levels.withColumnRenamed("rank", "first"), ["_row", "at", "depth"])
    ends = levels.select("_row", F.col("at").alias("end"), "depth", F.col("rank").alias("last"))
    runs = work.save(runs.withColumn("end", (F.col("at") + F.col("n") - F.col("depth")).cast("int")).join(ends, ["_row", "end", "depth"]))
    place = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "_row", "at")
    firsts = work.save(runs.groupBy("n", "first", "last").agg(F.min(place).alias("place")))
    copies = work.save(runs.join(firsts, ["n", "first", "last"]).filter(place != F.col("place")).select("_row", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at")).distinct())

    # Neighbouring lines become one span of a document.
    gone = copies.join(active.select("_row", "at", "line_no"), ["_row", "at"])
    island = gone.withColumn("island", F.col("line_no") - F.row_number().over(Window.partitionBy("_row").orderBy("line_no")))
    spans = island.groupBy("_row", "island").agg(F.min("line_no").alias("low"), F.max("line_no").alias("high"))
    return work.save(spans.groupBy("_row").agg(F.collect_list(F.struct("low", "high")).alias("spans")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` as column ``doc``, their text without later copies, and ``deleted_lines``.

    A run of lines goes if it has ``min_words`` words or more and occurs before: in a document of
    lower doc_id (nulls first), an earlier row, or higher up. Lines without a word neither make nor
    break a run and stay. Where a run overlaps its own copy, what follows its first line may go.
    A null text stays null. Repeated rows are copies like any others.
    """
    work = Workspace(docs.sparkSession, "line-duplicates")
    rows = numbered(docs, work)
    spans = narrow_side(repeated_lines(rows.select("_row", "doc.doc_id", "doc.text"), work, min_words))
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.exists("spans", lambda s: i.between(s["low"], s["high"])))
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    deleted = F.aggregate("spans", F.lit(0), lambda n, s: n + s["high"] - s["low"] + 1)
    return rows.join(spans, "_row", "left").select(F.col("doc").withField("text", text).alias("doc"), F.coalesce(deleted, F.lit(0)).alias("deleted_lines"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated runs; a document of which no word is left goes too."""
    rows = without_repeated_lines(docs, min_words)
    return rows.filter((F.col("deleted_lines") == 0) | (F.btrim("doc.text", F.lit(BLANKS)) != "")).select("doc.*")
