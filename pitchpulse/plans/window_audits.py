"""Audits of report windows: late data, engagement distribution, run-to-final differences."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchpulse.functions.windows import DEFAULT_CUTOFF_HOUR, ReportWindow, as_utc, report_windows
from pitchpulse.operators.audits import latest_tweets
from pitchpulse.operators.facts import tweets_in_windows
from pitchpulse.operators.segments import segment_membership
from pitchpulse.operators.stats import discrete_percentiles
from pitchpulse.plans.reports import REPORT_COLUMNS, daily_league_reports, reports_as_known_at
from pitchpulse.sources.tables import Tables


def _window_names(tables: Tables, windows: list[ReportWindow]) -> DataFrame:
    rows = [(i, w.window) for i, w in enumerate(windows)]
    schema = T.StructType([T.StructField("wid", T.IntegerType()), T.StructField("window", T.StringType())])
    # One row per requested window: a parameter-sized relation.
    return F.broadcast(tables.spark.createDataFrame(rows, schema))


def late_arrivals(tables: Tables, as_of: datetime, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> DataFrame:
    """Per league and window: counted labels, those known only after ``as_of``, and their entities.

    A label is known once its label row, its link and the first snapshot of its
    tweet have all arrived: known_at = greatest(scored_at, linked_at, first
    ingested_at of the tweet id).
    """
    windows = report_windows(as_of, cutoff_hour)
    tw = tweets_in_windows(tables, windows).select("tweet_id", "wid")
    first_seen = tables.tweets.groupBy(F.col("id").alias("tweet_id")).agg(
        F.min("ingested_at").alias("first_ingested")
    )
    links = tables.links.select(F.col("id").alias("link_id"), "tweet_id", "entity_id", "linked_at")
    labels = tables.labels.select(
        F.col("id").alias("label_id"), F.col("tweet_about_entity_id").alias("link_id"), "scored_at"
    )
    facts = tw.join(links, "tweet_id").join(labels, "link_id")
    per_label = facts.groupBy("wid", "label_id", "link_id", "entity_id", "tweet_id").agg(
        F.max(F.greatest("scored_at", "linked_at")).alias("known_parts")
    )
    known = per_label.join(first_seen, "tweet_id").select(
        "wid", "label_id", "entity_id", F.greatest("known_parts", "first_ingested").alias("known_at")
    )
    late = F.col("known_at") > F.lit(as_utc(as_of)).cast("timestamp")
    # A label names one entity, so per-entity counts add up exactly per league;
    # aggregating before the membership join keeps a hot entity to one row.
    per_entity = known.groupBy("wid", "entity_id").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(late).alias("late_labels")
    )
    members = segment_membership(tables.entities, tables.leagues).select("league", "entity_id")
    out = per_entity.join(members, "entity_id").groupBy("league", "wid").agg(
        F.sum("labels").cast("bigint").alias("labels"),
        F.sum("late_labels").cast("bigint").alias("late_labels"),
        F.count_if(F.col("late_labels") > 0).alias("late_entities"),
    )
    return out.join(_window_names(tables, windows), "wid").select(
        "league", "window", "labels", "late_labels", "late_entities"
    )


def engagement_tweets(tables: Tables, windows: list[ReportWindow]) -> DataFrame:
    """Distinct (league, window index, tweet id) of labelled segment mentions, with latest engagement."""
    tw = tweets_in_windows(tables, windows).select("tweet_id", "wid")
    links = tables.links.select(F.col("id").alias("link_id"), "tweet_id", "entity_id")
    labelled = tables.labels.select(F.col("tweet_about_entity_id").alias("link_id")).distinct()
    members = segment_membership(tables.entities, tables.leagues).select("league", "entity_id")
    mentions = (
        tw.join(links, "tweet_id").join(labelled, "link_id", "left_semi")
        .select("wid", "tweet_id", "entity_id")
        .join(members, "entity_id")
        .select("league", "wid", "tweet_id")
        .distinct()
    )
    latest = latest_tweets(tables.tweets).select(
        F.col("id").alias("tweet_id"),
        (
            F.coalesce(F.col("retweet_count"), F.lit(0))
            + F.coalesce(F.col("like_count"), F.lit(0))
            + F.coalesce(F.col("reply_count"), F.lit(0))
        ).alias("engagement"),
    )
    return mentions.join(latest, "tweet_id")


def engagement_percentiles(tables: Tables, as_of: datetime, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> DataFrame:
    """Exact discrete p50/p90/p99 and max of per-tweet engagement per league and window."""
    windows = report_windows(as_of, cutoff_hour)
    tweets = engagement_tweets(tables, windows)
    pct = discrete_percentiles(tweets, ["league", "wid"], "engagement", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return pct.join(_window_names(tables, windows), "wid").select(
        "league", "window", F.col("n").cast("bigint").alias("tweets"),
        F.col("p50").cast("bigint").alias("p50"), F.col("p90").cast("bigint").alias("p90"),
        F.col("p99").cast("bigint").alias("p99"), F.col("max").cast("bigint").alias("max"),
    )


def approx_engagement_percentiles(
    tables: Tables, as_of: datetime, cutoff_hour: int = DEFAULT_CUTOFF_HOUR, accuracy: int = 10000
) -> DataFrame:
    """p50/p90/p99 from Spark's quantile sketch (rank error about 1/accuracy); counts and max exact."""
    windows = report_windows(as_of, cutoff_hour)
    tweets = engagement_tweets(tables, windows)
    agg = tweets.groupBy("league", "wid").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.percentile_approx("engagement", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("engagement").alias("max"),
    )
    return agg.join(_window_names(tables, windows), "wid").select(
        "league", "window", "tweets",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"), F.col("max").cast("bigint").alias("max"),
    )


def report_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that differ between two sets of daily reports, keyed by (report, entity_id).

    change is 'added', 'removed' or 'changed'; changed_columns lists the report
    columns whose values differ (NULL equals NULL, floats exactly), in report order.
    """
    value_cols = [c for c in REPORT_COLUMNS if c != "entity_id"]
    o = old.select("report", "entity_id", F.struct(*value_cols).alias("o"))
    n = new.select("report", "entity_id", F.struct(*value_cols).alias("n"))
    j = o.join(n, ["report", "entity_id"], "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in value_cols]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    out = j.select(
        "report", "entity_id", change.alias("change"),
        F.when(F.col("o").isNotNull() & F.col("n").isNotNull(), diffs)
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where((F.col("change") != F.lit("changed")) | (F.size("changed_columns") > 0))


def run_diff(tables: Tables, as_of: datetime, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> DataFrame:
    """The reports a run at ``as_of`` produced versus the reports recomputed from final data."""
    return report_diff(reports_as_known_at(tables, as_of, cutoff_hour), daily_league_reports(tables, as_of, cutoff_hour))
