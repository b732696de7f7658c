"""League segments: which entities a league report covers and which team they count for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchpulse.functions.tags import matches_any_pattern, team_attribution

SEGMENTS_SCHEMA = T.StructType(
    [T.StructField("league", T.StringType()), T.StructField("patterns", T.ArrayType(T.StringType()))]
)


def segments_from_patterns(spark: SparkSession, patterns: list[str], league: str = "custom") -> DataFrame:
    """A one-row segments frame for an explicit list of LIKE patterns."""
    return spark.createDataFrame([(league, list(patterns))], SEGMENTS_SCHEMA)


def qualifying_entities(entities: DataFrame) -> DataFrame:
    """Entities a report may include: active, and either a team or carrying tags.

    A team with NULL tags passes this test but never matches a pattern, so it is
    dropped by :func:`segment_membership` anyway.
    """
    return entities.where(
        F.col("ingestion_active") & ((F.col("entity_type") == F.lit("team")) | F.col("tags").isNotNull())
    )


def segment_membership(entities: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per segment and qualifying entity whose raw tag text matches a pattern.

    The match is a case-sensitive LIKE on the tag text as stored, so
    ``%Bundesliga%`` also matches ``2. Bundesliga``. Segments are a small
    configuration relation; LIKE needs a theta join, whose form the optimizer
    picks from the segments' size.

    Columns: league, entity_id, entity_name, entity_type, team_name.
    """
    ents = qualifying_entities(entities).select(
        F.col("id").alias("entity_id"),
        F.col("name").alias("entity_name"),
        "entity_type",
        "tags",
    )
    segs = segments.select("league", "patterns")
    return ents.join(segs, matches_any_pattern(ents["tags"], segs["patterns"]), "inner").select(
        "league",
        "entity_id",
        "entity_name",
        "entity_type",
        team_attribution("entity_type", "entity_name", "tags").alias("team_name"),
    )
