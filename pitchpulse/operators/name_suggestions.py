"""Which entity a roster player with an unmatched spelling may be.

Names at most ``limit`` edits apart are found without comparing all pairs. A
candidate's name is cut into ``limit`` + 1 pieces. Edits change at most ``limit``
of them, so one piece occurs unchanged in any name that near, moved by at most
``limit`` places. Pieces are joined by equality, and only pairs that share one
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.keys import STRIP_CHARS, match_key
from pitchpulse.functions.names import without_marks
from pitchpulse.operators.roster import clean_roster
from pitchpulse.sources.tables import Tables


def loose_key(key: Column | str) -> Column:
    """A match key without accents, and with one space for white space and hyphens."""
    return F.regexp_replace(without_marks(key), f"[{STRIP_CHARS}-]+", " ")


def _pieces(names: DataFrame, name: str, limit: int, slack: int) -> DataFrame:
    """Every text of a name where a piece may lie that belongs to a name of up to ``slack`` more or fewer characters, moved by up to ``slack``."""
    near = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    sizes = names.select(name).distinct().select(name, near.alias("longer")).select(name, (F.char_length(name) + F.col("longer")).alias("size"))
    places = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(limit))).alias("piece")).select("*", near.alias("moved"))
    start, end = (F.floor(F.col("size") * (F.col("piece") + n) / (limit + 1)).cast("int") for n in (0, 1))
    cut = places.select("*", (start + F.col("moved")).alias("start"), (end - start).alias("length")).where((F.col("size") >= 0) & (F.col("start") >= 0))
    return cut.select(name, "size", "piece", F.substring(name, F.col("start") + 1, F.col("length")).alias("text")).distinct()


def near_names(names: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Pairs of a ``name`` and a ``near_name`` at most ``limit`` insertions, deletions or replacements apart."""
    pieces = _pieces(candidates, "near_name", limit, slack=0)
    pairs = _pieces(names, "name", limit, slack=limit).join(pieces, ["size", "piece", "text"]).select("name", "near_name").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "near_name")).where(F.col("distance") <= limit)


def roster_name_suggestions(tables: Tables, limit: int = 2) -> DataFrame:
    """One row per league and roster player whose key equals no entity's, with the entities of the nearest names.

    Teams are no candidates. Accents, hyphens and kinds of white space make no
    difference. Beyond ``limit`` edits the distance is NULL and no entity is named.
    """
    is_team = F.coalesce(F.lower("entity_type") == "team", F.lit(False))
    people = tables.entities.where(~is_team & F.col("name").isNotNull()).select("id", match_key("name").alias("player_key"))
    players = clean_roster(tables.lineups).select("league", "player_key").distinct()
    unmatched = players.join(people, "player_key", "left_anti").withColumn("name", loose_key("player_key"))
    candidates = people.select("id", loose_key("player_key").alias("near_name"))
    near = near_names(unmatched, candidates, limit)
    nearest = near.groupBy("name").agg(F.min("distance").alias("distance"))
    ids = near.join(nearest, ["name", "distance"]).join(candidates, "near_name").groupBy("name", "distance").agg(
        F.array_sort(F.collect_set("id")).alias("entity_ids")
    )
    return unmatched.join(ids, "name", "left").select(
        "league", "player_key", "distance", F.coalesce("entity_ids", F.array().cast("array<bigint>")).alias("entity_ids")
    )
