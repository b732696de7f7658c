"""Analyses of finished report rows: team rollups, shares, leaderboards, changes, overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.operators.stats import top_k_per_group


def team_attention(report: DataFrame) -> DataFrame:
    """One row per team (NULL its own group): entity count, summed attention, interest, top entity."""
    return report.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("total_mentions").cast("bigint").alias("mentions"),
        F.sum("positive_mentions").cast("bigint").alias("positive"),
        F.sum("negative_mentions").cast("bigint").alias("negative"),
        F.sum("total_engagement").cast("bigint").alias("engagement"),
        F.avg("interest_rate").alias("mean_interest"),
        F.max("interest_rate").alias("max_interest"),
        F.max_by("entity_id", F.struct(F.col("total_mentions"), -F.col("entity_id"))).alias("top_entity_id"),
    )


def player_share(report: DataFrame) -> DataFrame:
    """Each row's share of its team's mentions and its rank in the team (non-NULL teams only)."""
    rows = report.where(F.col("team_name").isNotNull())
    team_totals = rows.groupBy("team_name").agg(F.sum("total_mentions").alias("team_mentions"))
    rank = Window.partitionBy("team_name").orderBy(F.desc("total_mentions"), F.asc("entity_id"))
    return rows.join(team_totals, "team_name", "inner").select(
        "team_name", "entity_id", "total_mentions", F.col("team_mentions").cast("bigint").alias("team_mentions"),
        (F.col("total_mentions") / F.col("team_mentions")).alias("share"),
        F.row_number().over(rank).cast("int").alias("rank_in_team"),
    )


def top_interest(report: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-interest entities of each non-NULL team."""
    rows = report.where(F.col("team_name").isNotNull())
    order = [F.desc("interest_rate"), F.desc("total_mentions"), F.asc("entity_id")]
    ranked = top_k_per_group(rows, ["team_name"], order, k, spread_key="entity_id")
    return ranked.select("team_name", "rank", "entity_id", "entity_name", "interest_rate")


def leaderboard(reports: DataFrame, k: int = 20) -> DataFrame:
    """Top k entities by mentions (ties by id) of every report."""
    order = [F.desc("total_mentions"), F.asc("entity_id")]
    ranked = top_k_per_group(reports, ["report"], order, k, spread_key="entity_id")
    return ranked.select(
        "report", "rank", "entity_id", "entity_name", "team_name", "total_mentions", "interest_rate", "hype_score"
    )


def mention_change(now: DataFrame, prev: DataFrame) -> DataFrame:
    """Mentions now versus before per entity id, with absolute and percentage change."""
    n = now.select("entity_id", F.col("total_mentions").alias("mentions_now"))
    p = prev.select("entity_id", F.col("total_mentions").alias("mentions_prev"))
    j = n.join(p, "entity_id", "full")
    mn = F.coalesce(F.col("mentions_now"), F.lit(0)).cast("bigint")
    mp = F.coalesce(F.col("mentions_prev"), F.lit(0)).cast("bigint")
    return j.select(
        "entity_id", mn.alias("mentions_now"), mp.alias("mentions_prev"), (mn - mp).alias("change"),
        F.when(mp != 0, (mn - mp).cast("double") / mp.cast("double") * F.lit(100.0)).alias("pct_change"),
    )


def league_overlap(rows: DataFrame, first: str = "bundesliga", second: str = "champions_league") -> DataFrame:
    """Entities present in both leagues' reports of the same window."""
    a = rows.where(F.col("league") == F.lit(first)).select(
        "window", "entity_id", F.col("team_name").alias(f"{first}_team"), "total_mentions"
    )
    b = rows.where(F.col("league") == F.lit(second)).select(
        "window", "entity_id", F.col("team_name").alias(f"{second}_team")
    )
    return a.join(b, ["window", "entity_id"], "inner").select(
        "window", "entity_id", f"{first}_team", f"{second}_team", "total_mentions"
    )
