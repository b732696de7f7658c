"""Per-entity attention totals over reporting windows.

The rollup of one segment and window counts, per qualifying entity:

* ``total_mentions``: distinct label ids; ``positive/negative/neutral_mentions``:
  distinct label ids whose sentiment is exactly that word (other spellings and
  NULL count only in the total);
* ``avg_confidence``: mean of non-NULL confidence over facts;
* ``total_retweets/likes/replies``: sums over facts, NULL as 0;
* ``tweet_count``: distinct tweet ids;

and, for the momentum score, the same mention counts in the historic half
``[start, mid)`` and the recent half ``[mid, end)``.

Plan shape (one scan of each source for any number of windows and segments):

1. tweet rows filtered to the covering time range (pushed to the scan);
2. joined to links and labels (see :mod:`pitchpulse.operators.facts`), then
   fanned out to the windows that cover each row;
3. aggregated per (window, label): removes tweet-snapshot repeats and keeps the
   link-id partitioning of the previous join, so no extra shuffle;
4. aggregated per (window, entity) with ``count_if`` and a single distinct
   count of tweet ids. Map-side partial aggregation means a hot entity sends
   one row per task, not its raw facts, through the shuffle;
5. joined to segment membership, which is one row per entity and segment.

Counting label ids with ``count_if`` after step 3 is exact because a label id
names exactly one link, hence one entity and one tweet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from pitchpulse.functions.windows import ReportWindow
from pitchpulse.operators.facts import (
    FEW_WINDOWS,
    assign_windows,
    join_facts,
    stored_facts_in_range,
    tweets_in_range,
)
from pitchpulse.operators.segments import segment_membership
from pitchpulse.sources.tables import Tables

ROLLUP_COLUMNS = [
    "team_name",
    "entity_id",
    "entity_name",
    "entity_type",
    "total_mentions",
    "positive_mentions",
    "negative_mentions",
    "neutral_mentions",
    "avg_confidence",
    "total_retweets",
    "total_likes",
    "total_replies",
    "tweet_count",
]

PERIOD_COLUMNS = [
    "recent_mentions",
    "historic_mentions",
    "recent_positive",
    "historic_positive",
    "recent_negative",
    "historic_negative",
]

CLASSES = ("positive", "negative", "neutral")

# Confidence is summed exactly as an integer number of 1e-9 units, so the mean
# does not depend on how rows are partitioned or how many windows share a plan,
# and the sum stays a fixed-width long that hash aggregation updates in place.
CONF_SCALE = 1_000_000_000


def _window_range_facts(tables: Tables, windows: list[ReportWindow], entity_ids: DataFrame | None) -> DataFrame:
    """Facts whose tweet_date falls in the covering range of the windows (not yet fanned out)."""
    if tables.stored_facts is not None:
        facts = stored_facts_in_range(tables.stored_facts, windows)
        if entity_ids is not None:
            facts = facts.join(entity_ids.select("entity_id"), "entity_id", "left_semi")
        return facts
    return join_facts(tweets_in_range(tables, windows), tables, entity_ids)


def _sums() -> list[F.Column]:
    return [
        F.sum(F.round(F.col("confidence") * F.lit(float(CONF_SCALE))).cast("long")).alias("conf_sum"),
        F.count("confidence").alias("conf_n"),
        F.sum(F.coalesce("retweet_count", F.lit(0))).alias("retweets"),
        F.sum(F.coalesce("like_count", F.lit(0))).alias("likes"),
        F.sum(F.coalesce("reply_count", F.lit(0))).alias("replies"),
    ]


def _merged_sums() -> list[F.Column]:
    return [F.sum(c).alias(c) for c in ("conf_sum", "conf_n", "retweets", "likes", "replies")]

LABEL_COLUMNS = [
    "link_id", "label_id", "wid", "entity_id", "tweet_id", "sentiment", "in_recent", "in_historic",
    "conf_sum", "conf_n", "retweets", "likes", "replies",
]


def label_window_facts(
    tables: Tables, windows: list[ReportWindow], entity_ids: DataFrame | None = None
) -> DataFrame:
    """One row per (window, label) with its per-fact sums and half-window flags.

    Facts come from ``tables.stored_facts`` (a fact table partitioned by tweet
    day) when one is attached, else from joining the source relations. For a
    run's few windows the facts fan out and are aggregated once per (window,
    label). For long window lists (backfills) they are first combined per
    (label, tweet_date) and per label, so the fan-out multiplies label rows,
    not fact rows. A label
    whose snapshots all share one tweet_date (the usual case) needs no further
    aggregation after the fan-out; the others are merged per (window, label).
    Every grouping starts with the link id, so on sort-merge plans they reuse
    the partitioning of the label join.
    """
    facts = _window_range_facts(tables, windows, entity_ids)
    # entity and tweet follow from the link, sentiment from the label: carried, not keyed.
    carried = [F.any_value(c).alias(c) for c in ("entity_id", "tweet_id", "sentiment")]
    if len(windows) <= FEW_WINDOWS:
        # A run's own windows multiply rows at most by their count: fan out, then one aggregation.
        return assign_windows(facts, windows).groupBy("link_id", "label_id", "wid").agg(
            *carried,
            F.max(F.col("is_recent")).alias("in_recent"),
            F.max(~F.col("is_recent")).alias("in_historic"),
            *_sums(),
        ).select(*LABEL_COLUMNS)
    by_date = facts.groupBy("link_id", "label_id", "tweet_date").agg(*carried, *_sums())
    per_label = by_date.groupBy("link_id", "label_id").agg(
        *carried,
        F.min("tweet_date").alias("_first"),
        F.max("tweet_date").alias("_last"),
        *_merged_sums(),
    )
    single = assign_windows(
        per_label.where(F.col("_first") == F.col("_last")).withColumn("tweet_date", F.col("_first")), windows
    ).select(
        *LABEL_COLUMNS[:6],
        F.col("is_recent").alias("in_recent"),
        (~F.col("is_recent")).alias("in_historic"),
        *LABEL_COLUMNS[8:],
    )
    several = per_label.where(F.col("_first") != F.col("_last")).select("link_id", "label_id")
    multi = (
        assign_windows(by_date.join(several, ["link_id", "label_id"], "left_semi"), windows)
        .groupBy("link_id", "label_id", "wid")
        .agg(
            *carried,
            F.max(F.col("is_recent")).alias("in_recent"),
            F.max(~F.col("is_recent")).alias("in_historic"),
            *_merged_sums(),
        )
    )
    return single.unionByName(multi.select(*LABEL_COLUMNS))


def entity_window_totals(
    tables: Tables, windows: list[ReportWindow], entity_ids: DataFrame | None = None
) -> DataFrame:
    """Totals and half-window counts per (window index, entity id).

    All entities with facts, or only those in ``entity_ids`` when given.
    """
    if len(windows) > FEW_WINDOWS:
        return _totals_by_slice(tables, windows, entity_ids)
    return totals_by(label_window_facts(tables, windows, entity_ids), "wid", "entity_id")


def _totals_by_slice(tables: Tables, windows: list[ReportWindow], entity_ids: DataFrame | None) -> DataFrame:
    """Totals of many windows, whose bounds cut the time into slices.

    A tweet whose facts share one slice, as nearly all do, is totalled with its
    entity's other tweets of the slice. These totals are dealt by entity and only
    then copied to the windows that cover the slice, so no shuffle grows with the
    number of windows. Tweets dated in several slices are counted per window.
    """
    bounds = sorted({b for w in windows for b in (w.start, w.mid, w.end)})
    slices = [ReportWindow(a, "slice", a, b) for a, b in zip(bounds, bounds[1:])]
    covered = [(i, wid, c.start >= w.mid) for wid, w in enumerate(windows) for i, c in enumerate(slices) if w.start <= c.start < w.end]
    covers = F.broadcast(tables.spark.createDataFrame(covered, "slice int, _wid int, recent boolean"))

    facts = assign_windows(_window_range_facts(tables, windows, entity_ids), slices).withColumnRenamed("wid", "slice")
    carried = [F.any_value(c).alias(c) for c in ("entity_id", "tweet_id", "sentiment")]
    labels = facts.groupBy("link_id", "label_id", "slice").agg(*carried, *_sums())
    sums = {"conf_sum": "conf_sum", "conf_n": "conf_n", "total_retweets": "retweets", "total_likes": "likes", "total_replies": "replies"}
    mentions = [f"{c}_mentions" for c in ("total", *CLASSES)]
    tweets = labels.groupBy("entity_id", "tweet_id").agg(
        F.min("slice").alias("slice"),
        F.max("slice").alias("_last"),
        F.count(F.lit(1)).alias("total_mentions"),
        *[F.count_if(F.col("sentiment") == F.lit(c)).alias(f"{c}_mentions") for c in CLASSES],
        *[F.sum(c).alias(name) for name, c in sums.items()],
    )
    steady = tweets.where(F.col("slice") == F.col("_last")).groupBy("entity_id", "slice").agg(
        *[F.sum(c).alias(c) for c in (*mentions, *sums)], F.count(F.lit(1)).alias("tweet_count")
    )
    several = tweets.where(F.col("slice") < F.col("_last")).select("entity_id", "tweet_id")
    redated = labels.join(several, ["entity_id", "tweet_id"], "left_semi").join(covers, "slice").groupBy(
        "link_id", "label_id", F.col("_wid").alias("wid")
    ).agg(*carried, F.max("recent").alias("in_recent"), F.max(~F.col("recent")).alias("in_historic"), *_merged_sums())
    parts = steady.unionByName(totals_by(redated, "wid", "entity_id"), allowMissingColumns=True).repartition("entity_id")
    halves = {
        f"{half}_{what}": F.coalesce(F.col(f"{half}_{what}"), F.when(recent, F.col(f"{count}_mentions")), F.lit(0))
        for half, recent in (("recent", F.col("recent")), ("historic", ~F.col("recent")))
        for what, count in (("mentions", "total"), ("positive", "positive"), ("negative", "negative"))
    }
    in_windows = parts.join(covers, "slice", "left").withColumns({"wid": F.coalesce("wid", "_wid"), **halves}).where(F.col("wid").isNotNull())
    return in_windows.groupBy("wid", "entity_id").agg(*[F.sum(c).alias(c) for c in (*mentions, *sums, "tweet_count", *halves)])


def totals_by(per_label: DataFrame, *keys: str, extra: tuple[F.Column, ...] = ()) -> DataFrame:
    """Totals and half-window counts of label rows by ``keys``, with ``extra`` aggregates."""
    s = F.col("sentiment")
    return per_label.groupBy(*keys).agg(
        *extra,
        F.count(F.lit(1)).alias("total_mentions"),
        *[F.count_if(s == F.lit(c)).alias(f"{c}_mentions") for c in CLASSES],
        F.sum("conf_sum").alias("conf_sum"),
        F.sum("conf_n").alias("conf_n"),
        F.sum("retweets").alias("total_retweets"),
        F.sum("likes").alias("total_likes"),
        F.sum("replies").alias("total_replies"),
        F.count_distinct("tweet_id").alias("tweet_count"),
        F.count_if("in_recent").alias("recent_mentions"),
        F.count_if("in_historic").alias("historic_mentions"),
        F.count_if(F.col("in_recent") & (s == F.lit("positive"))).alias("recent_positive"),
        F.count_if(F.col("in_historic") & (s == F.lit("positive"))).alias("historic_positive"),
        F.count_if(F.col("in_recent") & (s == F.lit("negative"))).alias("recent_negative"),
        F.count_if(F.col("in_historic") & (s == F.lit("negative"))).alias("historic_negative"),
    )


def segment_rollup(tables: Tables, segments: DataFrame, windows: list[ReportWindow], members: DataFrame | None = None) -> DataFrame:
    """Rollup rows for every segment and window, with the half-window counts.

    ``members`` replaces the membership of the segments, for example by its rostered part.

    Columns: as_of, window, window_start_utc, window_mid_utc, window_end_utc,
    league, then :data:`ROLLUP_COLUMNS` and :data:`PERIOD_COLUMNS`. One row per
    window, segment and qualifying entity that has facts in the window.
    """
    members = segment_membership(tables.entities, segments) if members is None else members
    # With many windows the totals outweigh the links, so other entities are left out from the start.
    only = members.select("entity_id").distinct() if len(windows) > FEW_WINDOWS else None
    totals = entity_window_totals(tables, windows, only)
    return rollup_rows(totals.join(members, "entity_id", "inner"), tables, windows)


def rollup_rows(totals: DataFrame, tables: Tables, windows: list[ReportWindow], *extra: str) -> DataFrame:
    """Rollup rows from totals that carry their entity's attributes; ``extra`` columns come first."""
    avg_conf = F.when(
        F.col("conf_n") > 0,
        F.col("conf_sum").cast("double") / F.lit(float(CONF_SCALE)) / F.col("conf_n").cast("double"),
    )
    return totals.join(_indexed_windows(tables, windows), "wid", "inner").select(
        *extra,
        "as_of",
        "window",
        "window_start_utc",
        "window_mid_utc",
        "window_end_utc",
        "league",
        *ROLLUP_COLUMNS[:8],
        avg_conf.alias("avg_confidence"),
        *ROLLUP_COLUMNS[9:],
        *PERIOD_COLUMNS,
    )


def _indexed_windows(tables: Tables, windows: list[ReportWindow]) -> DataFrame:
    rows = [(i, w.as_of, w.window, w.start, w.mid, w.end) for i, w in enumerate(windows)]
    schema = T.StructType(
        [
            T.StructField("wid", T.IntegerType(), False),
            T.StructField("as_of", T.TimestampType(), False),
            T.StructField("window", T.StringType(), False),
            T.StructField("window_start_utc", T.TimestampType(), False),
            T.StructField("window_mid_utc", T.TimestampType(), False),
            T.StructField("window_end_utc", T.TimestampType(), False),
        ]
    )
    # One row per requested window: a parameter-sized relation, safe to broadcast.
    return F.broadcast(tables.spark.createDataFrame(rows, schema))


def entity_rollup(tables: Tables, segments: DataFrame, window: ReportWindow) -> DataFrame:
    """The 13-column rollup of one window (all segments in ``segments`` together)."""
    return segment_rollup(tables, segments, [window]).select(*ROLLUP_COLUMNS)


def period_comparison(tables: Tables, segments: DataFrame, window: ReportWindow) -> DataFrame:
    """Historic and recent mention counts for the entities of one rollup."""
    return segment_rollup(tables, segments, [window]).select("entity_id", *PERIOD_COLUMNS)
