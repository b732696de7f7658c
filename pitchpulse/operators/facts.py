"""The mention fact relation: one row per label, its link and a snapshot of the tweet.

Facts are the inner join label -> link -> tweet row. A label without a link,
a link without a tweet row and a tweet without labels all drop out. A tweet
crawled twice contributes two facts per label, which is why engagement sums
count snapshots while mention counts use distinct label ids.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchpulse.functions.windows import ReportWindow
from pitchpulse.sources.tables import Tables

FACT_COLUMNS = [
    "label_id",
    "link_id",
    "tweet_id",
    "entity_id",
    "sentiment",
    "confidence",
    "tweet_date",
    "retweet_count",
    "like_count",
    "reply_count",
    "ingested_at",
    "tweet_day",
]


def _links(tables: Tables) -> DataFrame:
    return tables.links.select(F.col("id").alias("link_id"), "tweet_id", "entity_id")


def _labels(tables: Tables) -> DataFrame:
    return tables.labels.select(
        F.col("id").alias("label_id"),
        F.col("tweet_about_entity_id").alias("label_link_id"),
        "sentiment",
        "confidence",
    )


def tweet_rows(tables: Tables) -> DataFrame:
    return tables.tweets.select(
        F.col("id").alias("tweet_id"),
        "tweet_date",
        "retweet_count",
        "like_count",
        "reply_count",
        "ingested_at",
    )


def join_facts(tweets: DataFrame, tables: Tables, entity_ids: DataFrame | None = None) -> DataFrame:
    """Join (already filtered) tweet rows to links and then to labels.

    Tweets come first because the time filter makes them the most selective
    side; the result is partitioned by link id, which later per-label
    aggregations reuse without another shuffle. ``entity_ids`` (a frame with an
    ``entity_id`` column) optionally restricts the links by a semi join.
    """
    links = _links(tables)
    if entity_ids is not None:
        links = links.join(entity_ids.select("entity_id"), "entity_id", "left_semi")
    with_links = tweets.join(links, "tweet_id", "inner")
    labels = _labels(tables)
    return with_links.join(labels, with_links["link_id"] == labels["label_link_id"], "inner").drop(
        "label_link_id"
    )


def mention_facts(tables: Tables) -> DataFrame:
    """All facts with the UTC posting day, no entity filter and no window."""
    facts = join_facts(tweet_rows(tables), tables)
    return facts.select(
        *FACT_COLUMNS[:-1], F.to_date(F.col("tweet_date")).alias("tweet_day")
    )


def window_literal(windows: list[ReportWindow]) -> Column:
    """The windows as an ``array<struct<wid,start,mid,end>>`` literal."""
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("wid"),
                F.lit(w.start).cast("timestamp").alias("start"),
                F.lit(w.mid).cast("timestamp").alias("mid"),
                F.lit(w.end).cast("timestamp").alias("end"),
            )
            for i, w in enumerate(windows)
        ]
    )


def tweets_in_range(tables: Tables, windows: list[ReportWindow]) -> DataFrame:
    """Tweet rows inside ``[min start, max end)`` of the windows (a literal filter that reaches the scan)."""
    if not windows:
        raise ValueError("at least one window is required")
    lo = min(w.start for w in windows)
    hi = max(w.end for w in windows)
    return tweet_rows(tables).where(
        (F.col("tweet_date") >= F.lit(lo).cast("timestamp")) & (F.col("tweet_date") < F.lit(hi).cast("timestamp"))
    )


# Up to this many windows are matched with a literal array; more go through a day join.
FEW_WINDOWS = 4

_WINDOW_DAYS = T.StructType(
    [
        T.StructField("_day", T.DateType(), False),
        T.StructField("wid", T.IntegerType(), False),
        T.StructField("_start", T.TimestampType(), False),
        T.StructField("_mid", T.TimestampType(), False),
        T.StructField("_end", T.TimestampType(), False),
    ]
)


def _assign_windows_by_day(df: DataFrame, windows: list[ReportWindow]) -> DataFrame:
    """Many windows: equi-join on the UTC day against (day, window) pairs, then a range check.

    The pairs table has one row per window and day it covers -- a run parameter
    of known size (windows x at most 14 days), broadcast to every task. Each row
    meets only the windows of its own day, and the whole step stays in
    generated code.
    """
    rows = []
    for i, w in enumerate(windows):
        d = w.start.date()
        while d <= (w.end - timedelta(microseconds=1)).date():
            rows.append((d, i, w.start, w.mid, w.end))
            d += timedelta(days=1)
    pairs = F.broadcast(df.sparkSession.createDataFrame(rows, _WINDOW_DAYS))
    cols = df.columns
    j = df.withColumn("_day", F.to_date("tweet_date")).join(pairs, "_day", "inner")
    j = j.where((F.col("tweet_date") >= F.col("_start")) & (F.col("tweet_date") < F.col("_end")))
    return j.select(*cols, "wid", (F.col("tweet_date") >= F.col("_mid")).alias("is_recent"))


def assign_windows(df: DataFrame, windows: list[ReportWindow]) -> DataFrame:
    """Tag rows with every window (by index ``wid``) covering their ``tweet_date``.

    ``is_recent`` marks the later half of that window. The window list is a run
    parameter, so its size is known on the driver.
    """
    cols = df.columns
    if len(windows) > FEW_WINDOWS:
        return _assign_windows_by_day(df, windows)
    if len(windows) == 1:
        w = windows[0]
        return df.select(
            *cols,
            F.lit(0).alias("wid"),
            (F.col("tweet_date") >= F.lit(w.mid).cast("timestamp")).alias("is_recent"),
        )
    covering = F.filter(
        window_literal(windows),
        lambda w: (F.col("tweet_date") >= w["start"]) & (F.col("tweet_date") < w["end"]),
    )
    return df.select(*cols, F.explode(covering).alias("w")).select(
        *cols, F.col("w.wid").alias("wid"), (F.col("tweet_date") >= F.col("w.mid")).alias("is_recent")
    )


def tweets_in_windows(tables: Tables, windows: list[ReportWindow]) -> DataFrame:
    """Tweet rows tagged with every window that covers their ``tweet_date``."""
    return assign_windows(tweets_in_range(tables, windows), windows)


def stored_facts_in_range(facts: DataFrame, windows: list[ReportWindow]) -> DataFrame:
    """Rows of a stored fact table (partitioned by ``tweet_day``) inside the windows' covering range.

    The literal day range prunes partitions, so a run reads only the days its
    windows cover instead of joining the full link and label tables.
    """
    if not windows:
        raise ValueError("at least one window is required")
    lo = min(w.start for w in windows)
    hi = max(w.end for w in windows)
    f = facts.where(
        (F.col("tweet_day") >= F.lit(lo.date())) & (F.col("tweet_day") <= F.lit(hi.date()))
        & (F.col("tweet_date") >= F.lit(lo).cast("timestamp")) & (F.col("tweet_date") < F.lit(hi).cast("timestamp"))
    ).select(*FACT_COLUMNS[:-1])
    return f
