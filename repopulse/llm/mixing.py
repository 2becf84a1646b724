"""Mixing sources by temperature, without losing a document.

Each source's share of all tokens is raised to an exponent between 0 (all alike) and 1 (as they
are) and normalised. Bisection finds the lowest exponent at which neither the entropy of the
weights nor the number of times a source is repeated exceeds its limit.

The token budget is the least that uses every document once. Sources that need more are repeated:
whole passes first, then blocks in a random order until the budget of the source is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.quality import words
from repopulse.llm.tables import Workspace, narrow_side, numbered

MAX_REPEATS = 2.0
# Of the entropy that equal weights would have.
MAX_ENTROPY = 0.98
BLOCK_ROWS = 10_000
STEPS = 20


def fit_exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float = MAX_ENTROPY) -> float:
    """The lowest exponent within both limits, to a millionth; ``sources`` has a row with ``tokens`` for each source."""
    top = sources.agg(F.max("tokens").cast("double").alias("tokens"), F.count(F.lit(1)).alias("n")).first()
    low, high = 0.0, 1.0
    if top["n"] < 2:
        return high
    relative = F.col("tokens") / top["tokens"]
    for _ in range(STEPS):
        middle = (low + high) / 2
        weight = F.pow(relative, F.lit(middle))
        repeats = F.max(F.pow(relative, F.lit(middle - 1)))
        found = sources.agg(F.sum(weight).alias("sum"), F.sum(weight * F.log(weight)).alias("logs"), repeats.alias("repeats")).first()
        entropy = math.log(found["sum"]) - found["logs"] / found["sum"]
        fits = found["repeats"] <= max_repeats and entropy <= max_entropy * math.log(top["n"])
        low, high = (low, middle) if fits else (middle, high)
    return high


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float = MAX_ENTROPY, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as column ``doc``, once for each ``pass`` they are in, with their ``block``.

    ``docs`` has source and text; a text's tokens are its words, one at least. Reading pass by pass,
    and each pass by ``block_order``, gives blocks in random order. Null is a source like any other.
    Repeated rows count as often as they occur. The same stored table and seed give the same passes on any cluster.
    """
    work = Workspace(docs.sparkSession, "mixing")
    placed = numbered(docs, work)
    tokens = F.greatest(F.size(words(F.col("doc.text"))), F.lit(1)).cast("long").alias("tokens")
    rows = work.save(placed.select("doc.source", tokens, F.xxhash64("_row", F.lit(seed)).alias("draw")))
    sources = work.save(rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")))
    exponent = fit_exponent(sources, max_repeats, max_entropy)
    top = sources.agg(F.max("tokens").alias("tokens"), F.max("rows").alias("rows")).first()
    blocks = -(-(top["rows"] or 1) // BLOCK_ROWS) + 63
    block = F.pmod("draw", F.lit(blocks))

    passes = F.pow(F.col("tokens") / F.lit(float(top["tokens"] or 1)), F.lit(exponent - 1))
    plan = sources.select(F.col("source").alias("s"), F.floor(passes + 1e-9).alias("whole"), ((passes - F.floor(passes + 1e-9)) * F.col("tokens")).alias("rest"))
    order = Window.partitionBy("s").orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")
    sizes = rows.groupBy(F.col("source").alias("s"), block.alias("block")).agg(F.sum("tokens").alias("tokens"))
    spent = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.withColumn("spent", spent).withColumn("block_order", F.row_number().over(order))
    named = plan.withColumnRenamed("s", "p")
    dealt = sizes.join(named, F.col("s").eqNullSafe(F.col("p"))).drop("p")
    dealt = work.save(dealt.withColumn("left", F.greatest(F.col("rest") - F.col("spent"), F.lit(0.0))))
    # In the one block where a source's budget ends, rows are taken in the order of their draw.
    last = narrow_side(dealt.filter("left > 0 and left < tokens").select(F.col("s"), F.col("block").alias("b"), "left"))
    inside = rows.join(last, F.col("source").eqNullSafe(F.col("s")) & (block == F.col("b")))
    running = F.sum("tokens").over(Window.partitionBy("s", "b").orderBy("draw"))
    cut = inside.withColumn("sum", running).filter("sum <= left").groupBy(F.col("s").alias("c"), "b").agg(F.max("draw").alias("cut"))
    lowest = F.lit(-(2**63))
    dealt = dealt.join(cut, F.col("s").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")), "left")
    dealt = narrow_side(work.save(dealt.select("s", "block", "block_order", "whole", F.when(F.col("left") >= F.col("tokens"), F.lit(2**63 - 1)).otherwise(F.coalesce("cut", lowest)).alias("cut"))))

    out = placed.select("doc", F.xxhash64("_row", F.lit(seed)).alias("draw"))
    out = out.join(dealt, F.col("doc.source").eqNullSafe(F.col("s")) & (F.pmod("draw", F.lit(blocks)) == F.col("block")))
    extra = ((F.col("draw") <= F.col("cut")) & (F.col("cut") > lowest)).cast("long")
    return out.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("whole") + extra)).alias("pass"), "block_order")
