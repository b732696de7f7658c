"""A hand-built data set with known report values: window edges, label fan-out,
unknown labels, substring patterns, rounding and roster conflicts.

All names and rows are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pitchpulse.operators.metrics import add_interest_metrics
from pitchpulse.plans.reports import league_report
from pitchpulse.sources.tables import SCHEMAS, from_frames

UTC = timezone.utc
AS_OF = datetime(2024, 1, 25, 12, tzinfo=UTC)


def _ts(s):
    return datetime.fromisoformat(s).replace(tzinfo=UTC)


def _frame(spark, name, rows, cols):
    schema = SCHEMAS[name]
    full = [tuple(dict(zip(cols, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def hand(spark):
    ents = [
        (1, "Alpha FC", "team", '["Alpha FC","Bundesliga"]', True),
        (2, "Ana Álvarez", "player", '["Old Club","Bundesliga"]', True),
        (3, "Ben Roe", "player", '["Alpha FC","2. Bundesliga"]', True),
        (4, "Null FC", "team", None, True),
        (5, "Cy Poe", "player", '["Alpha FC","Bundesliga"]', False),
        (6, "Di Low", "player", '["Beta FC","Bundesliga"]', True),
    ]
    tweets = [
        (101, _ts("2024-01-12 19:30:00"), 10, 100, 15),
        (102, _ts("2024-01-15 12:00:00"), None, 125, 0),
        (103, _ts("2024-01-24 09:00:00"), 25, 100, None),
        (104, _ts("2024-01-19 02:15:00"), 100, 1000, 0),
        (105, _ts("2024-01-25 08:00:00"), None, 300, None),
        (106, _ts("2024-01-14 00:00:00"), 0, 0, 0),
        (107, _ts("2024-01-25 09:00:00"), 9, 9, 9),
    ]
    links = [(11, 101, 1), (12, 102, 1), (13, 103, 1), (14, 107, 1), (21, 104, 2), (22, 105, 2), (23, 106, 2),
             (31, 102, 3), (32, 106, 3), (41, 102, 4), (51, 102, 5)]
    labels = [(1, 11, "positive", 0.75), (2, 12, "positive", 0.25), (3, 13, "negative", None), (4, 14, "positive", 1.0),
              (5, 21, "positive", 0.5), (6, 21, "negative", 0.25), (7, 22, "mixed", 0.75), (8, 31, "negative", 1.0),
              (9, 32, "neutral", 0.5), (10, 41, "positive", 1.0), (11, 51, "positive", 1.0)]
    lineups = [("bundesliga", "Alpha FC", "  ANA ÁLVAREZ", 1), ("bundesliga", "Beta FC", "Ana Álvarez", 2),
               ("bundesliga", "Beta FC", "Di Low", 3), ("bundesliga", "Gamma FC", None, 4)]
    leagues = spark.createDataFrame([("bundesliga", ["%Bundesliga%", "%Bundesliga%"])], SCHEMAS["leagues"])
    return from_frames(
        spark,
        entities=_frame(spark, "entities", ents, ["id", "name", "entity_type", "tags", "ingestion_active"]),
        vw_tweets=_frame(spark, "vw_tweets", tweets, ["id", "tweet_date", "retweet_count", "like_count", "reply_count"]),
        tweet_about_entities=_frame(spark, "tweet_about_entities", links, ["id", "tweet_id", "entity_id"]),
        twitter_sentiments=_frame(spark, "twitter_sentiments", labels,
                                  ["id", "tweet_about_entity_id", "sentiment", "confidence"]),
        lineups=_frame(spark, "lineups", lineups, ["league", "team_name", "player_name", "row_order"]),
        leagues=leagues,
    )


EXPECTED = {
    # id: team, N, pos, neg, neu, avg_conf, rt, likes, replies, T, sent, eng, avg_eng, eng_score, pos%, neg%, interest, hype
    1: ("Alpha FC", 3, 2, 1, 0, 0.5, 35, 325, 15, 3, 0.333, 375, 125.0, 0.125, 66.67, 33.33, 23.87, 1.79),
    2: ("Old Club", 3, 1, 1, 0, 0.5, 200, 2300, 0, 2, 0.0, 2500, 1250.0, 1.0, 33.33, 33.33, 45.12, 65.12),
    3: ("Alpha FC", 2, 0, 1, 1, 0.75, 0, 125, 0, 2, -0.5, 125, 62.5, 0.062, 0.0, 50.0, 9.44, 22.58),
}


def test_roster_reconciliation(hand):
    rows = {r.entity_id: r for r in league_report(hand, "bundesliga", "cumulative", AS_OF).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].team_name == "Alpha FC"
    assert rows[2].team_name == "Beta FC"
    assert rows[2].hype_score == 65.12


def test_empty_window_gives_empty_24_column_report(hand):
    df = league_report(hand, "bundesliga", "cumulative", datetime(2030, 6, 1, 12, tzinfo=UTC))
    assert df.count() == 0 and len(df.columns) == 24


def test_metric_edge_cases(spark):
    cols = ["total_mentions", "positive_mentions", "negative_mentions", "neutral_mentions",
            "total_retweets", "total_likes", "total_replies", "tweet_count"]
    df = spark.createDataFrame(
        [(0, 0, 0, 0, 0, 0, 0, 0), (2000, 2000, 0, 0, 1_000_000, 0, 0, 1)], ", ".join(f"{c} bigint" for c in cols)
    )
    rows = add_interest_metrics(df).collect()
    assert rows[0].interest_rate == 15.0 and rows[1].interest_rate == 100.0
    from pitchpulse.operators.metrics import add_hype_score

    h = spark.createDataFrame(
        [(0, 0, 0, 0, 0, 0, 0), (1000, 999, 1, 999, 0, 0, 1), (100, 1, 99, 0, 99, 1, 0)],
        "total_mentions bigint, recent_mentions bigint, historic_mentions bigint, recent_positive bigint, "
        "historic_positive bigint, recent_negative bigint, historic_negative bigint",
    )
    assert [r.hype_score for r in add_hype_score(h).collect()] == [15.0, 114.95, -10.5]


def test_numeric_coercion(spark):
    from pitchpulse.operators.metrics import numeric_coercion

    df = spark.createDataFrame([("x",), ("NaN",), (None,), ("1.5",)], "total_likes string")
    assert [r.total_likes for r in numeric_coercion(df).collect()] == [0.0, 0.0, 0.0, 1.5]
