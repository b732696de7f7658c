"""Exact order statistics that scale with hot groups.

``smallest value v such that at least p of the group's rows are <= v``
(the discrete percentile) is computed from a histogram: rows are first counted
per (group, value) with map-side partial aggregation, then a running count over
the distinct values of each group finds the first value whose cumulative share
reaches p. Only the histogram, not the raw rows, is ever ordered, so a group
holding a third of all rows costs one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def discrete_percentiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per group: ``n`` (non-NULL values), each named percentile, ``min`` and ``max``.

    Groups without non-NULL values give no row.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*groups)
    cum = hist.select(
        *groups, value,
        F.sum("_c").over(w).alias("_cum"),
        F.sum("_c").over(total).alias("_n"),
    )
    aggs = [F.first("_n").alias("n"), F.min(value).alias("min"), F.max(value).alias("max")]
    for name, p in probs.items():
        # cumulative share >= p, tested in integers: cum >= p * n  <=>  cum * D >= P * n
        num, den = _fraction(p)
        reached = F.col("_cum") * F.lit(den) >= F.lit(num) * F.col("_n")
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(*groups).agg(*aggs)


def _fraction(p: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(p))
    return f.numerator, f.denominator


def top_k_per_group(
    df: DataFrame, groups: list[str], order: list, k: int, rank_col: str = "rank", spread: int = 64,
    spread_key: str | None = None,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a list of sort Columns).

    Two stages keep a large group from being sorted in one task: rows are
    first ranked within (group, hash bucket of ``spread_key``) and only each
    bucket's top k survive; the final ranking sorts at most ``k * spread``
    candidates per group. ``order`` must be a total order for ranks to be
    deterministic.
    """
    if spread_key is not None and spread > 1:
        bucket = F.pmod(F.xxhash64(F.col(spread_key)), F.lit(spread))
        pre = Window.partitionBy(*groups, bucket).orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(pre)).where(F.col("_pre") <= k).drop("_pre")
    final = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
