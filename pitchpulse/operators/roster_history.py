"""Successive roster files as dated periods: who played for which team, and since when.

A delivery is one league's whole roster. It holds until the league's next
delivery, so a player who is missing from a delivery has left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.operators.roster import clean_roster

BY_DELIVERY = ("league", "delivered_at")


def deliveries(rosters: DataFrame) -> DataFrame:
    """Every delivery with its number within the league and the time of the next one."""
    in_order = Window.partitionBy("league").orderBy("delivered_at")  # one row for each file
    return rosters.select(*BY_DELIVERY).distinct().select(
        *BY_DELIVERY, F.row_number().over(in_order).alias("number"), F.lead("delivered_at").over(in_order).alias("next_at")
    )


def delivered_rosters(rosters: DataFrame) -> DataFrame:
    """All deliveries' rows with match keys; a later row of a file wins over an earlier one."""
    return clean_roster(rosters.withColumnRenamed("id", "row_order"), BY_DELIVERY)


def with_roster_in_force(rows: DataFrame, rosters: DataFrame) -> DataFrame:
    """``rows`` (league, as_of, ...) with ``delivered_at`` of the league's latest delivery at or before as_of.

    Rows from before their league's first delivery drop out.
    """
    dates = rosters.groupBy("league").agg(F.collect_set("delivered_at").alias("_dates"))  # one entry for each file
    latest = F.array_max(F.filter("_dates", lambda d: d <= F.col("as_of")))
    return rows.join(dates, "league").withColumn("delivered_at", latest).drop("_dates").where(F.col("delivered_at").isNotNull())


def roster_history(rosters: DataFrame) -> DataFrame:
    """Periods in which a player stays listed for one team through successive deliveries.

    ``valid_to`` is the delivery that no longer lists the player for the team, and
    null while the latest delivery still does. Periods of a player in one league
    never overlap. Rows without a team or player name are ignored.
    """
    listed = delivered_rosters(rosters).groupBy(*BY_DELIVERY, "player_key").agg(
        F.max_by(F.struct("team_key", "team_name"), "row_order").alias("team")
    )
    listed = listed.join(deliveries(rosters), list(BY_DELIVERY))
    in_order = Window.partitionBy("league", "player_key").orderBy("number")
    before = F.lag(F.struct("number", "team.team_key")).over(in_order)
    goes_on = (before["number"] == F.col("number") - 1) & (before["team_key"] == F.col("team.team_key"))
    runs = listed.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(in_order))
    return runs.groupBy("league", "player_key", "_run").agg(
        F.min_by("team", "number").alias("team"),
        F.min("delivered_at").alias("valid_from"),
        F.max_by("next_at", "number").alias("valid_to"),
    ).select("league", "player_key", "team.team_key", "team.team_name", "valid_from", "valid_to")


#: The same periods in DuckDB's dialect; ``$strip`` matches white space at a name's ends.
ROSTER_HISTORY_SQL = r"""
WITH files AS (
    SELECT league, delivered_at, rank() OVER w AS k, lead(delivered_at) OVER w AS next_at
    FROM (SELECT DISTINCT league, delivered_at FROM roster_deliveries)
    WINDOW w AS (PARTITION BY league ORDER BY delivered_at)
),
named AS (
    SELECT *, lower(regexp_replace(team_name, '$strip', '', 'g')) AS team_key,
           lower(regexp_replace(player_name, '$strip', '', 'g')) AS player_key
    FROM roster_deliveries WHERE team_name IS NOT NULL AND player_name IS NOT NULL
),
listed AS (
    SELECT * FROM named JOIN files USING (league, delivered_at)
    QUALIFY row_number() OVER (PARTITION BY league, delivered_at, player_key ORDER BY id DESC) = 1
),
runs AS (
    SELECT *, k - row_number() OVER (PARTITION BY league, player_key, team_key ORDER BY k) AS run FROM listed
)
SELECT league, player_key, team_key, arg_min(team_name, k), min(delivered_at), arg_max(struct_pack(n := next_at), k).n
FROM runs GROUP BY league, player_key, team_key, run
"""
