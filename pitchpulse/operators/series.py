"""Attention over time: per-entity and per-league series over the whole history.

Facts are reduced per (time bucket, label) first, which removes repeated
tweet snapshots while keeping the link-id partitioning of the join; the
per-entity or per-league counts then aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.rounding import py_round
from pitchpulse.operators.facts import join_facts, tweet_rows
from pitchpulse.operators.segments import segment_membership
from pitchpulse.sources.tables import Tables

CLASSES = ("positive", "negative", "neutral")


def label_bucket_facts(tables: Tables, bucket: Column, entity_ids: DataFrame | None = None) -> DataFrame:
    """One row per (bucket, label) over all facts with a tweet_date, or those of ``entity_ids``; ``eng`` sums snapshots."""
    tweets = tweet_rows(tables).where(F.col("tweet_date").isNotNull()).withColumn("bucket", bucket)
    facts = join_facts(tweets, tables, entity_ids)
    eng = (
        F.coalesce(F.col("retweet_count"), F.lit(0))
        + F.coalesce(F.col("like_count"), F.lit(0))
        + F.coalesce(F.col("reply_count"), F.lit(0))
    )
    return facts.groupBy("link_id", "label_id", "bucket", "entity_id", "tweet_id", "sentiment").agg(
        F.sum(eng).alias("eng")
    )


def _class_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment") == F.lit(c)).alias(c) for c in CLASSES]


def entity_daily_series(tables: Tables) -> DataFrame:
    """Per entity id (present in entities) and UTC day: mention classes, tweets, engagement."""
    per_label = label_bucket_facts(tables, F.to_date("tweet_date"))
    daily = per_label.groupBy("entity_id", "bucket").agg(
        F.count(F.lit(1)).alias("mentions"),
        *_class_counts(),
        F.count_distinct("tweet_id").alias("tweets"),
        F.sum("eng").cast("bigint").alias("engagement"),
    )
    known = tables.entities.select(F.col("id").alias("entity_id"))
    return daily.join(known, "entity_id", "left_semi").select(
        "entity_id", F.col("bucket").alias("day"), "mentions", "positive", "negative", "neutral", "tweets",
        "engagement",
    )


def _league_labels(tables: Tables, bucket: Column) -> DataFrame:
    members = segment_membership(tables.entities, tables.leagues).select("league", "entity_id")
    per_label = label_bucket_facts(tables, bucket, members)  # facts of other entities are never held
    return per_label.join(members, "entity_id", "inner")


def league_daily_sentiment(tables: Tables) -> DataFrame:
    """Per league segment and UTC day: mention classes and the rounded sentiment balance."""
    daily = _league_labels(tables, F.to_date("tweet_date")).groupBy("league", "bucket").agg(
        F.count(F.lit(1)).alias("mentions"), *_class_counts()
    )
    staged = daily.withColumn(
        "_raw", (F.col("positive") - F.col("negative")).cast("double") / F.col("mentions").cast("double")
    )
    return staged.select(
        "league", F.col("bucket").alias("day"), "mentions", "positive", "negative", "neutral",
        py_round("_raw", 3).alias("sentiment_score"),
    )


def hour_of_week_profile(tables: Tables) -> DataFrame:
    """Per league, ISO weekday (1 = Monday) and hour (UTC): distinct labels and their share of the league."""
    slot = F.struct(
        (F.weekday("tweet_date") + F.lit(1)).cast("int").alias("weekday"),
        F.hour("tweet_date").cast("int").alias("hour"),
    )
    labels = _league_labels(tables, slot)
    by_slot = labels.groupBy("league", "bucket").agg(F.count(F.lit(1)).alias("mentions"))
    totals = labels.groupBy("league", "label_id").agg(F.lit(1).alias("_o")).groupBy("league").agg(
        F.count(F.lit(1)).alias("_league_labels")
    )
    return by_slot.join(totals, "league", "inner").select(
        "league", F.col("bucket.weekday").alias("weekday"), F.col("bucket.hour").alias("hour"),
        "mentions", (F.col("mentions") / F.col("_league_labels")).alias("share"),
    )


def sentiment_shift(tables: Tables, days: int = 7) -> DataFrame:
    """Per entity: sentiment balance of the latest ``days`` fact days against the ``days`` before.

    balance = (positive - negative) / mentions over distinct labels of the
    period; shift = balance_now - balance_before. Entities need mentions in
    both periods. The period days (at most 2 x ``days`` dates) reach the driver.
    """
    daily = entity_daily_series(tables)
    recent = [r[0] for r in daily.select("day").distinct().orderBy(F.desc("day")).limit(2 * days).collect()]
    now_days, before_days = recent[:days], recent[days:]
    if not before_days:
        return daily.select(
            "entity_id", F.lit(0).cast("bigint").alias("mentions_now"), F.lit(0.0).alias("balance_now"),
            F.lit(0).cast("bigint").alias("mentions_before"), F.lit(0.0).alias("balance_before"),
            F.lit(0.0).alias("shift"),
        ).limit(0)
    period = F.when(F.col("day").isin(*now_days), F.lit("now")).when(F.col("day").isin(*before_days), F.lit("before"))
    per = (
        label_bucket_facts(tables, F.to_date("tweet_date"))
        .withColumnRenamed("bucket", "day")
        .withColumn("period", period)
        .where(F.col("period").isNotNull())
        .groupBy("entity_id", "period", "label_id", "sentiment")
        .agg(F.lit(1).alias("_o"))
        .groupBy("entity_id")
        .agg(
            *[
                F.count_if(F.col("period") == F.lit(p)).alias(f"n_{p}") for p in ("now", "before")
            ],
            *[
                (F.count_if((F.col("period") == F.lit(p)) & (F.col("sentiment") == F.lit("positive")))
                 - F.count_if((F.col("period") == F.lit(p)) & (F.col("sentiment") == F.lit("negative"))))
                .alias(f"b_{p}")
                for p in ("now", "before")
            ],
        )
    )
    known = tables.entities.select(F.col("id").alias("entity_id"))
    both = per.where((F.col("n_now") > 0) & (F.col("n_before") > 0)).join(known, "entity_id", "left_semi")
    bn = F.col("b_now").cast("double") / F.col("n_now").cast("double")
    bb = F.col("b_before").cast("double") / F.col("n_before").cast("double")
    return both.select(
        "entity_id", F.col("n_now").alias("mentions_now"), bn.alias("balance_now"),
        F.col("n_before").alias("mentions_before"), bb.alias("balance_before"), (bn - bb).alias("shift"),
    )
