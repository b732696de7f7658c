"""What a transfer did to a player's attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.functions.keys import match_key
from pitchpulse.functions.rounding import py_round
from pitchpulse.operators.facts import join_facts, tweet_rows
from pitchpulse.operators.roster_history import roster_history
from pitchpulse.sources.tables import Tables

DAYS = 7


def transfers(rosters: DataFrame) -> DataFrame:
    """Successive periods of one player in a league with different teams, at the start of the later."""
    in_order = Window.partitionBy("league", "player_key").orderBy("valid_from")
    before = F.lag(F.struct("team_key", "team_name")).over(in_order)
    moves = roster_history(rosters).withColumn("before", before).where(F.col("before.team_key") != F.col("team_key"))
    return moves.select(
        "league", "player_key", F.col("valid_from").alias("moved_at"), F.col("before.team_name").alias("from_team"), F.col("team_name").alias("to_team")
    )


def transfer_impact(tables: Tables) -> DataFrame:
    """Mentions and sentiment of every transferred player in the week before and the week after the move.

    A player's facts are those of all entities of that name that are not teams.
    Without mentions, counts and sentiment are 0.
    """
    moves = transfers(tables.roster_deliveries)
    is_team = F.coalesce(F.lower("entity_type") == "team", F.lit(False))
    people = tables.entities.where(~is_team).select(F.col("id").alias("entity_id"), match_key("name").alias("player_key"))
    named = moves.select("league", "player_key", "moved_at").join(people, "player_key")
    week = F.expr(f"INTERVAL '{24 * DAYS}' HOUR")
    facts = join_facts(tweet_rows(tables), tables, named.select("entity_id").distinct()).select("entity_id", "label_id", "sentiment", "tweet_date")
    near = facts.join(named, "entity_id").where((F.col("tweet_date") >= F.col("moved_at") - week) & (F.col("tweet_date") < F.col("moved_at") + week))
    key = ["league", "player_key", "moved_at"]
    # A label can have snapshots of its tweet on both sides of the move.
    labels = near.groupBy(*key, "label_id", (F.col("tweet_date") >= F.col("moved_at")).alias("after")).agg(F.any_value("sentiment").alias("sentiment"))
    sides = {"before": ~F.col("after"), "after": F.col("after")}
    counts = labels.groupBy(*key).agg(
        *[F.count_if(side).alias(f"n_{s}") for s, side in sides.items()],
        *[(F.count_if(side & (F.col("sentiment") == "positive")) - F.count_if(side & (F.col("sentiment") == "negative"))).alias(f"balance_{s}") for s, side in sides.items()],
    )
    ids = named.groupBy(*key).agg(F.array_sort(F.collect_set("entity_id")).alias("entity_ids"))
    joined = moves.join(ids, key, "left").join(counts, key, "left")
    shares = {f"share_{s}": F.coalesce(F.try_divide(F.col(f"balance_{s}"), F.col(f"n_{s}")), F.lit(0.0)) for s in sides}
    return joined.withColumns(shares).select(
        *key, "from_team", "to_team", F.coalesce("entity_ids", F.array().cast("array<bigint>")).alias("entity_ids"),
        *[F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias(f"mentions_{s}") for s in sides],
        *[py_round(f"share_{s}", 3).alias(f"sentiment_{s}") for s in sides],
    ).select(*key, "from_team", "to_team", "entity_ids", "mentions_before", "mentions_after", "sentiment_before", "sentiment_after")


#: The same table in DuckDB's dialect, from a view ``history`` of roster periods; ``$strip`` matches white space at a name's ends.
TRANSFER_IMPACT_SQL = r"""
WITH history(league, player_key, team_key, team_name, valid_from, valid_to) AS ($history),
periods AS (
    SELECT *, lag(team_key) OVER w AS old_key, lag(team_name) OVER w AS old_team FROM history
    WINDOW w AS (PARTITION BY league, player_key ORDER BY valid_from)
),
moves AS (SELECT league, player_key, valid_from AS moved_at, old_team, team_name FROM periods WHERE old_key != team_key),
people AS (
    SELECT id, lower(regexp_replace(name, '$strip', '', 'g')) AS player_key FROM entities WHERE coalesce(lower(entity_type), '') != 'team'
),
labels AS (
    SELECT entity_id, label.id, sentiment, tweet_date
    FROM twitter_sentiments label JOIN tweet_about_entities link ON tweet_about_entity_id = link.id JOIN vw_tweets t ON tweet_id = t.id
),
counted AS (
    SELECT league, m.player_key, moved_at, old_team, team_name,
           coalesce(list(DISTINCT p.id ORDER BY p.id) FILTER (p.id IS NOT NULL), []) AS ids,
           count(DISTINCT l.id) FILTER (tweet_date < moved_at) AS n1, count(DISTINCT l.id) FILTER (tweet_date >= moved_at) AS n2,
           count(DISTINCT l.id) FILTER (tweet_date < moved_at AND sentiment = 'positive') - count(DISTINCT l.id) FILTER (tweet_date < moved_at AND sentiment = 'negative') AS b1,
           count(DISTINCT l.id) FILTER (tweet_date >= moved_at AND sentiment = 'positive') - count(DISTINCT l.id) FILTER (tweet_date >= moved_at AND sentiment = 'negative') AS b2
    FROM moves m LEFT JOIN people p ON p.player_key = m.player_key
    LEFT JOIN labels l ON l.entity_id = p.id AND tweet_date >= moved_at - INTERVAL 168 HOUR AND tweet_date < moved_at + INTERVAL 168 HOUR
    GROUP BY ALL
)
SELECT league, player_key, moved_at, old_team, team_name, ids, n1, n2,
       CASE WHEN n1 > 0 THEN printf('%.3f', b1 / n1)::DOUBLE ELSE 0.0 END, CASE WHEN n2 > 0 THEN printf('%.3f', b2 / n2)::DOUBLE ELSE 0.0 END
FROM counted
"""
