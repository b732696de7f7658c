"""Approximate and sampled variants for cheap previews over very large windows.

All use Spark's mergeable sketches (DataSketches HLL, the Greenwald-Khanna
quantile summary) or a hash-based Bernoulli sample, so they aggregate with
partial combining like any other aggregate and never gather a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.windows import ReportWindow
from pitchpulse.operators.facts import join_facts, tweets_in_windows
from pitchpulse.operators.rollup import ROLLUP_COLUMNS
from pitchpulse.operators.segments import segment_membership
from pitchpulse.sources.tables import Tables


def _hll(c: F.Column, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_entity_rollup(tables: Tables, segments: DataFrame, window: ReportWindow, lg_k: int = 16) -> DataFrame:
    """The entity rollup with HLL sketch distinct counts; sums and mean confidence exact.

    It skips the per-label pre-aggregation of the exact rollup: facts go
    straight into one map-side-combined aggregation per entity. The sketches
    (Apache DataSketches HLL, 2^lg_k buckets, about 0.4% relative error at
    lg_k = 16) stay in compact list/set modes for small counts, so most
    per-entity buffers are small.
    """
    facts = join_facts(tweets_in_windows(tables, [window]), tables)
    s = F.col("sentiment")
    per_entity = facts.groupBy("entity_id").agg(
        _hll(F.col("label_id"), lg_k).alias("total_mentions"),
        *[
            _hll(F.when(s == F.lit(c), F.col("label_id")), lg_k).alias(f"{c}_mentions")
            for c in ("positive", "negative", "neutral")
        ],
        F.avg("confidence").alias("avg_confidence"),
        F.sum(F.coalesce("retweet_count", F.lit(0))).alias("total_retweets"),
        F.sum(F.coalesce("like_count", F.lit(0))).alias("total_likes"),
        F.sum(F.coalesce("reply_count", F.lit(0))).alias("total_replies"),
        _hll(F.col("tweet_id"), lg_k).alias("tweet_count"),
    )
    members = segment_membership(tables.entities, segments)
    return per_entity.join(members, "entity_id", "inner").select(*ROLLUP_COLUMNS)


def heavy_hitters(links: DataFrame, phi: float = 0.01) -> DataFrame:
    """Entities with at least ``phi`` of all link rows, with their link counts.

    Counting per entity aggregates map-side, so even an entity holding a third
    of the links costs one row per task; the result is exact, which satisfies
    any approximation bound. The threshold needs the total link count, one
    scalar computed up front.
    """
    total = links.count()
    counts = links.groupBy("entity_id").agg(F.count(F.lit(1)).alias("links"))
    return counts.where(F.col("links") >= F.lit(phi * total)).select("entity_id", "links")


def bernoulli_keep(key: str, fraction: float, seed: int) -> F.Column:
    """Keep a row with probability ``fraction``, decided by a hash of (key, seed).

    Unlike ``rand(seed)``, the decision depends only on the row's key, so the
    same seed gives the same sample under any partitioning or retry.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def sampled_sentiment_share(
    tables: Tables, window: ReportWindow, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Per league: a Bernoulli sample of its counted labels and the sample's positive/negative shares."""
    facts = join_facts(tweets_in_windows(tables, [window]), tables)
    labels = facts.select("label_id", "entity_id", "sentiment").where(bernoulli_keep("label_id", fraction, seed))
    per_label = labels.groupBy("label_id", "entity_id", "sentiment").agg(F.lit(1).alias("_o"))
    members = segment_membership(tables.entities, tables.leagues).select("league", "entity_id")
    s = F.col("sentiment")
    out = per_label.join(members, "entity_id").groupBy("league").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count_if(s == F.lit("positive")).alias("_pos"),
        F.count_if(s == F.lit("negative")).alias("_neg"),
    )
    return out.select(
        "league", "sampled",
        (F.col("_pos") / F.col("sampled")).alias("positive_share"),
        (F.col("_neg") / F.col("sampled")).alias("negative_share"),
    )
