"""Numbering rows 1, 2, 3, ... in a total order without gathering or sorting them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_in_groups(df: DataFrame, group: list[str], order: list[str], n: int | None, name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``group`` and then ``order`` (all rows when ``n`` is None), numbered from 1.

    ``group`` must split the rows into many groups of bounded size, such as files. Their counts tell
    where each begins and which ones the first ``n`` rows reach into; only those are sorted,
    each on its own.
    """
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    # One row for each group.
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    starts = starts.select(*[F.col(g).alias(f"_{g}") for g in group], "_start")
    if n is not None:
        starts = starts.filter(F.col("_start") < n)
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ranked = df.join(starts, same).withColumn(name, (F.col("_start") + place).cast("long")).select(*df.columns, name)
    return ranked if n is None else ranked.filter(F.col(name) <= n)
