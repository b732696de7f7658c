"""Totals, bursts and name suggestions. All names are made up for the tests."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from pitchpulse import queries as q
from pitchpulse.operators import cube, series
from pitchpulse.operators.name_suggestions import near_names, roster_name_suggestions
from tests.conftest import assert_same_rows, data_dir, duck_rows, spark_rows

SQL = {"attention_cube": cube.ATTENTION_CUBE_SQL}


@pytest.mark.parametrize("name", SQL)
def test_query_equals_its_sql(spark, duck, name):
    got = spark_rows(getattr(q, name)(spark, data_dir()))
    assert got
    assert_same_rows(got, duck_rows(duck, SQL[name]))


def test_subtotals_copy_no_tweet_author_or_entity(tables):
    plan = cube.attention_cube(tables)._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand [" in line]
    assert copied and not any("thing#" in line for line in copied)


def test_league_series_join_only_links_of_league_entities(tables):
    plan = series.league_daily_sentiment(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi, (entity_id" in plan


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_near_names_are_all_those_within_the_limit(spark, limit):
    rng = random.Random(limit)
    words = lambda: ["", *("".join(rng.choices("ab\U0001d11e", k=rng.randrange(1, 10))) for _ in range(250))]
    names, others = words(), words()
    got = near_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(n,) for n in others], "near_name string"), limit)
    want = {(a, b, d) for a in names for b in others if (d := _edits(a, b)) <= limit}
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_accents_hyphens_case_and_space_make_no_distance(spark, tables):
    people = [(1, "José  Ángel-Ruiz", "player"), (2, "Jose Angel Ruiz", None), (3, "Jose Angel Ruis", "Team"), (4, "Max Bauer", "player"), (5, None, "player")]
    entities = tables.entities.limit(1).drop("id", "name", "entity_type").crossJoin(spark.createDataFrame(people, "id long, name string, entity_type string"))
    players = [unicodedata.normalize("NFD", "JOSÉ ángel ruiz "), "Maks Bauer", "max bauer", "Nobody Near"]
    lineups = spark.createDataFrame([("x", n, "Reds", p) for n, p in enumerate(players)], "league string, row_order long, team_name string, player_name string")
    got = roster_name_suggestions(tables.replace(entities=entities.select(tables.entities.columns), lineups=lineups))
    found = {r.player_key: (r.distance, r.entity_ids) for r in got.collect()}
    assert found == {unicodedata.normalize("NFD", "josé ángel ruiz"): (0, [1, 2]), "maks bauer": (2, [4]), "nobody near": (None, [])}


def test_every_unmatched_player_of_the_rosters_has_one_row(tables):
    got = roster_name_suggestions(tables).cache()
    assert got.count() == got.select("league", "player_key").distinct().count() > 0
    assert got.where(F.col("distance").isNull() != (F.size("entity_ids") == 0)).isEmpty()
