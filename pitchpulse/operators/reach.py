"""Who talks about an entity: author concentration, distinct reach, co-mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.sources.tables import Tables


def entity_tweet_authors(tables: Tables) -> DataFrame:
    """Distinct (entity_id, tweet_id) of links whose tweet exists, with the tweet's author."""
    authors = tables.tweets.groupBy(F.col("id").alias("tweet_id")).agg(F.any_value("author_id").alias("author_id"))
    pairs = tables.links.select("entity_id", "tweet_id").distinct()
    return pairs.join(authors, "tweet_id", "inner")


def author_concentration(tables: Tables) -> DataFrame:
    """Per entity: tweets, its most active author (ties to the smaller id) and that author's share.

    Counting per (entity, author) first keeps an automated account that writes
    a tenth of all tweets from becoming one huge group.
    """
    per_author = entity_tweet_authors(tables).groupBy("entity_id", "author_id").agg(F.count(F.lit(1)).alias("n"))
    per_entity = per_author.groupBy("entity_id").agg(
        F.sum("n").alias("tweets"),
        F.max_by(F.struct("author_id", "n"), F.struct(F.col("n"), -F.col("author_id"))).alias("_top"),
    )
    return per_entity.select(
        "entity_id", F.col("tweets").cast("bigint").alias("tweets"),
        F.col("_top.author_id").alias("top_author_id"),
        F.col("_top.n").cast("bigint").alias("top_author_tweets"),
        (F.col("_top.n") / F.col("tweets")).alias("top_share"),
    )


def approx_unique_authors(tables: Tables, lg_k: int = 16) -> DataFrame:
    """Per entity: HLL sketch estimate of distinct authors of its tweets (about 0.4% error at lg_k 16)."""
    return entity_tweet_authors(tables).groupBy("entity_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)).alias("authors")
    )


def comention_pairs(tables: Tables) -> DataFrame:
    """Unordered pairs of known entities linked from a common tweet, with their tweet count.

    Links are first reduced to distinct (tweet, entity); the self-join on
    tweet id then emits exactly the pairs named together in some tweet.
    """
    known = tables.entities.select(F.col("id").alias("entity_id"))
    te = tables.links.select("tweet_id", "entity_id").distinct().join(known, "entity_id", "left_semi")
    a = te.select("tweet_id", F.col("entity_id").alias("entity_a"))
    b = te.select("tweet_id", F.col("entity_id").alias("entity_b"))
    pairs = a.join(b, "tweet_id").where(F.col("entity_a") < F.col("entity_b"))
    return pairs.groupBy("entity_a", "entity_b").agg(F.count(F.lit(1)).alias("tweets"))
