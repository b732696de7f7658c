"""Activity of watchlisted entities over the 24 hours before every full hour.

A fact enters the count at the next full hour and leaves it 24 hours later. Each
is stored as these two changes, and running sums over an entity's changes give
its activity at every hour, so facts are never copied to the hours they count in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.operators.facts import join_facts, tweet_rows
from pitchpulse.sources.tables import Tables

HOURS = 24
_COUNTS = ("mentions", "posts", "engagement", "balance", "latest")


def _change(hour: Column, **amounts: Column) -> Column:
    """By how much the named counts change at an hour; the others don't."""
    zero = F.lit(0)
    values = [F.coalesce(amounts.get(c, zero), zero).cast("long").alias(c) for c in _COUNTS]
    return F.struct(hour.alias("hour"), *values)


def _once_each_hour(rows: DataFrame, *key: str, **amounts: Column) -> DataFrame:
    """Changes as the rows of a key enter and leave; an hour that several of them cover counts once."""
    following = F.lead("hour").over(Window.partitionBy(*key).orderBy("hour"))
    leaves = F.least(F.col("hour") + HOURS, following)
    back = {name: -amount for name, amount in amounts.items()}
    return rows.withColumn("leaves", leaves).select(
        "entity_id", F.inline(F.array(_change(F.col("hour"), **amounts), _change(F.col("leaves"), **back)))
    )


def watchlist_activity_history(tables: Tables) -> DataFrame:
    """One row per watchlisted entity and full UTC hour that has a fact in the 24 hours before it.

    ``mentions_count`` and ``posts_count`` are distinct labels and tweets,
    ``engagement_total`` sums over facts, ``avg_sentiment`` is the share of positive
    less that of negative labels, and ``hour_mentions`` the labels with a fact in the
    last hour. Hours are counted from the epoch, whatever the session's time zone.
    """
    listed = tables.watchlist.select("entity_id").distinct()
    known = listed.join(tables.entities.select(F.col("id").alias("entity_id")), "entity_id", "left_semi")
    facts = join_facts(tweet_rows(tables).where(F.col("tweet_date").isNotNull()), tables, known)
    hour = F.floor(F.unix_seconds("tweet_date") / 3600) + 1  # the first full hour after the tweet
    engagement = sum(F.coalesce(c, F.lit(0)) for c in ("retweet_count", "like_count", "reply_count"))
    labels = facts.groupBy("link_id", "label_id", hour.alias("hour")).agg(
        *[F.any_value(c).alias(c) for c in ("entity_id", "tweet_id", "sentiment")], F.sum(engagement).alias("engagement")
    )
    tweets = labels.select("entity_id", "tweet_id", "hour").distinct()
    balance = F.when(F.col("sentiment") == "positive", 1).when(F.col("sentiment") == "negative", -1)
    amounts = labels.groupBy("entity_id", "hour").agg(F.sum("engagement").alias("engagement"), F.count("*").alias("latest"))
    hour, engagement, latest = F.col("hour"), F.col("engagement"), F.col("latest")
    sums = amounts.select("entity_id", F.inline(F.array(
        _change(hour, engagement=engagement, latest=latest), _change(hour + 1, latest=-latest), _change(hour + HOURS, engagement=-engagement)
    )))
    changes = (
        _once_each_hour(labels, "link_id", "label_id", mentions=F.lit(1), balance=balance)
        .unionByName(_once_each_hour(tweets, "entity_id", "tweet_id", posts=F.lit(1)))
        .unionByName(sums)
        .groupBy("entity_id", "hour").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    )
    in_order = Window.partitionBy("entity_id").orderBy("hour")  # at most one row for each hour of the history
    running = changes.select(
        "entity_id", "hour", F.lead("hour").over(in_order).alias("until"), *[F.sum(c).over(in_order).alias(c) for c in _COUNTS]
    ).where(F.col("mentions") > 0)
    return running.select("entity_id", F.explode(F.sequence("hour", F.col("until") - 1)).alias("hour"), *_COUNTS).select(
        "entity_id",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        F.col("mentions").cast("int").alias("mentions_count"),
        F.col("posts").cast("int").alias("posts_count"),
        F.col("engagement").alias("engagement_total"),
        (F.col("balance") / F.col("mentions")).alias("avg_sentiment"),
        F.col("latest").cast("int").alias("hour_mentions"),
    )


#: The same history in DuckDB's dialect, with every fact copied to its 24 hours.
WATCHLIST_HISTORY_SQL = """
WITH facts AS (
    SELECT entity_id, label.id AS label_id, sentiment, tweet.id AS tweet_id, date_trunc('hour', tweet_date) AS h,
           coalesce(retweet_count, 0) + coalesce(like_count, 0) + coalesce(reply_count, 0) AS engagement
    FROM twitter_sentiments label
    JOIN tweet_about_entities link ON tweet_about_entity_id = link.id
    JOIN vw_tweets tweet ON tweet_id = tweet.id
    WHERE tweet_date IS NOT NULL AND entity_id IN (SELECT entity_id FROM watchlist) AND entity_id IN (SELECT id FROM entities)
),
copies AS (SELECT *, h + k * INTERVAL 1 HOUR AS hour, k = 1 AS latest FROM facts, range(1, 25) r(k))
SELECT entity_id, hour, count(DISTINCT label_id)::INT, count(DISTINCT tweet_id)::INT, sum(engagement)::BIGINT,
       (count(DISTINCT label_id) FILTER (sentiment = 'positive') - count(DISTINCT label_id) FILTER (sentiment = 'negative')) / count(DISTINCT label_id),
       (count(DISTINCT label_id) FILTER (latest))::INT
FROM copies GROUP BY entity_id, hour
"""
