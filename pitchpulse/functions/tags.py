"""Parsing of the entity ``tags`` JSON array (element 0 is the club)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tags_variant(tags: Column | str) -> Column:
    """Parse tag text into a variant; NULL when the text is not valid JSON."""
    return F.try_parse_json(_col(tags))


def tags_array(tags: Column | str) -> Column:
    """The tags as ``array<variant>``; NULL unless the text is a JSON array."""
    return F.try_variant_get(tags_variant(tags), "$", "array<variant>")


def first_tag(tags: Column | str) -> Column:
    """Element 0 as text with escapes decoded.

    NULL when the array is empty, element 0 is JSON null, the text is not a JSON
    array, or the column is NULL. Non-string scalars come back as their JSON text.
    """
    arr = tags_array(tags)
    return F.when(arr.isNotNull(), F.try_variant_get(tags_variant(tags), "$[0]", "string"))


def other_tags(tags: Column | str) -> Column:
    """String elements after element 0, decoded, in order; NULL if not an array."""
    arr = tags_array(tags)
    rest = F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))
    strings = F.filter(rest, lambda e: F.schema_of_variant(e) == F.lit("STRING"))
    return F.transform(strings, lambda e: F.variant_get(e, "$", "string"))


def team_attribution(entity_type: Column | str, name: Column | str, tags: Column | str) -> Column:
    """Team an entity reports under: its own name for type exactly 'team', else tag 0."""
    return F.when(_col(entity_type) == F.lit("team"), _col(name)).otherwise(first_tag(tags))


def matches_any_pattern(tags: Column | str, patterns: Column | str) -> Column:
    """Case-sensitive SQL LIKE of the raw tag text against any pattern of an array."""
    t = _col(tags)
    return F.exists(_col(patterns), lambda p: F.like(t, p))
