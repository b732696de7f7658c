"""Roster reconciliation: league line-ups matched to report rows by name.

Rosters are typed by hand, so names differ from the entity table in case and
padding. Both sides are reduced to a match key (edge white space stripped,
lower-cased; see :func:`pitchpulse.functions.keys.match_key`). Then:

1. a player listed in the roster moves to the roster's team (the listing with
   the highest ``row_order`` wins), whatever the entity type;
2. teams survive if their (possibly overridden) team name is a rostered team;
   everyone else survives if their name is a rostered player.

Rosters are small dimension tables; the joins are equi-joins on
(league, key) so Spark broadcasts them when they are small and shuffles
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.keys import match_key

#: What tells rosters apart: a league has one, unless they are also keyed by delivery.
BY_LEAGUE = ("league",)
ROSTER_COLUMNS = ["row_order", "team_name", "player_name", "team_key", "player_key"]


def clean_roster(lineups: DataFrame, by: tuple[str, ...] = BY_LEAGUE) -> DataFrame:
    """Roster rows with both names present, plus their match keys (all leagues).

    Columns: those of ``by``, row_order, team_name, player_name, team_key, player_key.
    """
    return lineups.where(F.col("team_name").isNotNull() & F.col("player_name").isNotNull()).select(
        *by,
        "row_order",
        "team_name",
        "player_name",
        match_key("team_name").alias("team_key"),
        match_key("player_name").alias("player_key"),
    )


def roster_load(lineups: DataFrame, league: str) -> DataFrame:
    """One league's cleaned roster: row_order, team_name, player_name, team_key, player_key."""
    return clean_roster(lineups.where(F.col("league") == F.lit(league))).select(*ROSTER_COLUMNS)


def player_lookup(roster: DataFrame, by: tuple[str, ...] = BY_LEAGUE) -> DataFrame:
    """(league, player_key) -> team_name of the player's latest listing."""
    return roster.groupBy(*by, "player_key").agg(
        F.max_by("team_name", "row_order").alias("_roster_team")
    )


def rostered_teams(roster: DataFrame, by: tuple[str, ...] = BY_LEAGUE) -> DataFrame:
    """(league, team_key) of every roster row, including listings that lose the lookup."""
    return roster.groupBy(*by, "team_key").agg(F.lit(True).alias("_team_hit"))


def roster_flags(df: DataFrame, roster: DataFrame, typed: bool = True, by: tuple[str, ...] = BY_LEAGUE) -> DataFrame:
    """Apply the team override and add ``_keep`` (and ``_is_team``) without filtering.

    ``df`` needs the columns of ``by``, team_name and entity_name (and entity_type
    when ``typed``); ``roster`` is :func:`clean_roster` output for the same rosters.
    """
    players = player_lookup(roster, by).select(
        *by, F.col("player_key").alias("_entity_key"), "_roster_team", F.lit(True).alias("_player_hit")
    )
    teams = rostered_teams(roster, by).select(*by, F.col("team_key").alias("_team_key"), "_team_hit")
    cols = df.columns
    x = df.withColumn("_entity_key", match_key("entity_name")).join(players, [*by, "_entity_key"], "left")
    x = x.withColumn(
        "team_name", F.when(F.col("_player_hit"), F.col("_roster_team")).otherwise(F.col("team_name"))
    )
    x = x.withColumn("_team_key", match_key("team_name")).join(teams, [*by, "_team_key"], "left")
    player_hit = F.coalesce(F.col("_player_hit"), F.lit(False))
    team_hit = F.coalesce(F.col("_team_hit"), F.lit(False))
    if typed:
        is_team = F.coalesce(F.lower(F.col("entity_type")) == F.lit("team"), F.lit(False))
        keep = F.when(is_team, team_hit).otherwise(player_hit)
    else:
        is_team = F.lit(None).cast("boolean")
        keep = player_hit | team_hit
    return x.select(*cols, keep.alias("_keep"), is_team.alias("_is_team"))


def roster_filter(df: DataFrame, roster: DataFrame, typed: bool = True) -> DataFrame:
    """Override teams from the roster and keep rostered rows; same columns as ``df``.

    With ``typed=False`` (rows without ``entity_type``) a row survives when its
    name is a rostered player or its team is a rostered team.
    """
    flagged = roster_flags(df, roster, typed)
    return flagged.where(F.col("_keep")).select(*df.columns)


def roster_dropped(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows the typed filter removes, with the team after the override and a reason."""
    flagged = roster_flags(df, roster, typed=True)
    return flagged.where(~F.col("_keep")).select(
        *df.columns,
        F.when(F.col("_is_team"), F.lit("team_not_rostered")).otherwise(F.lit("player_not_rostered")).alias("reason"),
    )


def transfer_conflicts(roster: DataFrame) -> DataFrame:
    """Players listed for two or more distinct teams (by team key) within a league.

    team_keys are ordered by each team's first listing; final_team is the team
    name, as written, of the latest listing; listings counts all rows.
    """
    per_team = roster.groupBy("league", "player_key", "team_key").agg(
        F.min("row_order").alias("first_order"),
        F.count(F.lit(1)).alias("n"),
        F.max_by("team_name", "row_order").alias("last_team"),
        F.max("row_order").alias("last_order"),
    )
    out = per_team.groupBy("league", "player_key").agg(
        F.array_sort(F.collect_list(F.struct("first_order", "team_key"))).alias("_teams"),
        F.max_by("last_team", "last_order").alias("final_team"),
        F.sum("n").alias("listings"),
    )
    return out.where(F.size("_teams") >= 2).select(
        "league",
        "player_key",
        F.transform("_teams", lambda s: s["team_key"]).alias("team_keys"),
        "final_team",
        "listings",
    )
