"""Watchlist snapshots: entity attributes (and activity) for hand-picked entity ids.

A watchlist row joins its entity by id (inner join): unknown ids vanish and an
id listed twice gives two rows. There is no activity or tag filter.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.windows import ReportWindow, as_utc
from pitchpulse.operators.metrics import add_hype_score, add_interest_metrics
from pitchpulse.operators.rollup import entity_window_totals
from pitchpulse.sources.tables import Tables

PREGAME_COLUMNS = [
    "entity_id", "entity_name", "entity_type", "entity_sport", "geo_country", "geo_state", "geo_city", "tag",
    "demo_generated_at",
]
LIVE_POST_COLUMNS = [
    "entity_id", "entity_name", "entity_type", "entity_sport", "geo_country", "tag",
    "mentions_count", "posts_count", "engagement_total", "avg_sentiment", "demo_generated_at",
]


def _ts(t: datetime) -> Column:
    return F.lit(as_utc(t)).cast("timestamp")


def watched_entities(tables: Tables, list_name: str) -> DataFrame:
    """Watchlist rows of one list joined to their entities (repeats kept)."""
    return described(tables, tables.watchlist.where(F.col("list_name") == F.lit(list_name)))


def described(tables: Tables, ids: DataFrame) -> DataFrame:
    """Descriptive columns of the entity of each ``entity_id``; repeats are kept, unknown ids drop out."""
    ents = tables.entities.select(
        F.col("id").alias("entity_id"),
        F.col("name").alias("entity_name"),
        "entity_type", "entity_sport", "geo_country", "geo_state", "geo_city", "tag",
    )
    return ids.select("entity_id").join(ents, "entity_id", "inner")


def order_snapshot(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("entity_type"), F.asc_nulls_last("entity_name"), "entity_id")


def pregame_snapshot(tables: Tables, as_of: datetime, list_name: str = "pregame") -> DataFrame:
    """Attribute snapshot of a watchlist, stamped with the generation time."""
    snap = watched_entities(tables, list_name).withColumn("demo_generated_at", _ts(as_of))
    return order_snapshot(snap.select(*PREGAME_COLUMNS))


def live_post_snapshot(tables: Tables, as_of: datetime, list_name: str = "live_post") -> DataFrame:
    """Snapshot with the four activity columns as typed zero placeholders."""
    snap = watched_entities(tables, list_name).select(
        "entity_id", "entity_name", "entity_type", "entity_sport", "geo_country", "tag",
        F.lit(0).cast("int").alias("mentions_count"),
        F.lit(0).cast("int").alias("posts_count"),
        F.lit(0).cast("bigint").alias("engagement_total"),
        F.lit(0.0).cast("double").alias("avg_sentiment"),
        _ts(as_of).alias("demo_generated_at"),
    )
    return order_snapshot(snap)


def live_watchlist_metrics(tables: Tables, as_of: datetime, list_name: str = "live_post") -> DataFrame:
    """The live snapshot with real activity over ``[as_of - 24 h, as_of)``.

    mentions_count = distinct labels, posts_count = distinct tweets,
    engagement_total = engagement summed over facts, avg_sentiment =
    (positive - negative) / mentions (0.0 without mentions). Only the
    watchlisted entities' links are aggregated.
    """
    end = as_utc(as_of)
    window = ReportWindow(end, "live_24h", end - timedelta(hours=24), end)
    base = watched_entities(tables, list_name)
    totals = entity_window_totals(tables, [window], base.select("entity_id").distinct()).select(
        "entity_id",
        "total_mentions",
        "tweet_count",
        (F.col("total_retweets") + F.col("total_likes") + F.col("total_replies")).alias("engagement"),
        "positive_mentions",
        "negative_mentions",
    )
    j = base.join(totals, "entity_id", "left")
    n = F.coalesce(F.col("total_mentions"), F.lit(0))
    snap = j.select(
        "entity_id", "entity_name", "entity_type", "entity_sport", "geo_country", "tag",
        n.cast("int").alias("mentions_count"),
        F.coalesce(F.col("tweet_count"), F.lit(0)).cast("int").alias("posts_count"),
        F.coalesce(F.col("engagement"), F.lit(0)).cast("bigint").alias("engagement_total"),
        F.when(
            n > 0, (F.col("positive_mentions") - F.col("negative_mentions")).cast("double") / n.cast("double")
        ).otherwise(F.lit(0.0)).alias("avg_sentiment"),
        _ts(as_of).alias("demo_generated_at"),
    )
    return order_snapshot(snap)


def match_briefing(tables: Tables, ids: DataFrame, as_of: datetime) -> DataFrame:
    """Pre-match snapshot of the entities in ``ids``, with mentions, interest and hype of the 24 hours before ``as_of``.

    One row per row of ``ids`` (column entity_id), so an id listed twice gives two. An
    entity without mentions has the scores that the formulas give for zero counts.
    """
    end = as_utc(as_of)
    window = ReportWindow(end, "briefing", end - timedelta(hours=24), end)
    known = described(tables, ids)
    distinct = known.select("entity_id").distinct()
    totals = distinct.join(entity_window_totals(tables, [window], distinct), "entity_id", "left")
    scores = add_hype_score(add_interest_metrics(totals)).select("entity_id", "total_mentions", "interest_rate", "hype_score")
    out = known.join(scores, "entity_id").withColumn("demo_generated_at", _ts(as_of))
    return order_snapshot(out.select(*PREGAME_COLUMNS[:-1], "total_mentions", "interest_rate", "hype_score", PREGAME_COLUMNS[-1]))


HOURLY_COLUMNS = [
    "job", "tick", "entity_id", "entity_name", "entity_type", "entity_sport", "geo_country", "geo_state",
    "geo_city", "tag", "mentions_count", "posts_count", "engagement_total", "avg_sentiment", "demo_generated_at",
]


def hourly_snapshots(tables: Tables, ticks: list[datetime]) -> DataFrame:
    """Pregame and live_post snapshots for every tick, unioned with job and tick.

    Each snapshot row is repeated per tick with ``explode`` over the tick list,
    a run parameter; columns a job lacks are NULL.
    """
    tick_array = F.array(*[_ts(t) for t in ticks])
    pre = watched_entities(tables, "pregame").select(
        F.lit("pregame").alias("job"),
        F.explode(tick_array).alias("tick"),
        "entity_id", "entity_name", "entity_type", "entity_sport", "geo_country", "geo_state", "geo_city", "tag",
        F.lit(None).cast("int").alias("mentions_count"),
        F.lit(None).cast("int").alias("posts_count"),
        F.lit(None).cast("bigint").alias("engagement_total"),
        F.lit(None).cast("double").alias("avg_sentiment"),
    )
    live = watched_entities(tables, "live_post").select(
        F.lit("live_post").alias("job"),
        F.explode(tick_array).alias("tick"),
        "entity_id", "entity_name", "entity_type", "entity_sport", "geo_country",
        F.lit(None).cast("string").alias("geo_state"),
        F.lit(None).cast("string").alias("geo_city"),
        "tag",
        F.lit(0).cast("int").alias("mentions_count"),
        F.lit(0).cast("int").alias("posts_count"),
        F.lit(0).cast("bigint").alias("engagement_total"),
        F.lit(0.0).cast("double").alias("avg_sentiment"),
    )
    return pre.unionByName(live).withColumn("demo_generated_at", F.col("tick")).select(*HOURLY_COLUMNS)
