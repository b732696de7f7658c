"""Attention totals by league, country, language and day, with every subtotal.

An entity of two leagues belongs to both, so totals with and without the league
are built from separate copies of its facts: one for all leagues together and
one for each. Within a copy every label and tweet is counted once.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.operators.audits import latest_tweets
from pitchpulse.operators.facts import join_facts
from pitchpulse.operators.segments import segment_membership
from pitchpulse.sources.tables import Tables

#: Dimensions besides the league.
DIMENSIONS = ("geo_country", "lang", "day")
_SUMS = ("mentions", "positive", "negative")
#: Things counted once in each total.
_KINDS = {"tweets": "tweet_id", "authors": "author_id", "entities": "entity_id"}


def attention_cube(tables: Tables) -> DataFrame:
    """One row per subset of the four dimensions and occurring combination of their values.

    ``level`` names the subset; dimensions outside it are NULL, as is a missing
    value, which forms a group of its own. A tweet counts by its latest snapshot;
    without a date it is left out. ``engagement`` counts each tweet once.
    """
    engagement = sum(F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in ("retweet_count", "like_count", "reply_count"))
    tweets = latest_tweets(tables.tweets).where(F.col("tweet_date").isNotNull()).select(
        F.col("id").alias("tweet_id"), "author_id", "lang", F.to_date("tweet_date").alias("day"), engagement.alias("engagement")
    )
    leagues = segment_membership(tables.entities, tables.leagues).groupBy("entity_id").agg(F.collect_set("league").alias("leagues"))
    members = leagues.join(tables.entities.select(F.col("id").alias("entity_id"), "geo_country"), "entity_id")
    pairs = join_facts(tweets, tables, members).groupBy("entity_id", "tweet_id").agg(
        *[F.any_value(c).alias(c) for c in ("author_id", "lang", "day", "engagement")],
        F.count("*").alias("mentions"), *[F.count_if(F.col("sentiment") == c).alias(c) for c in ("positive", "negative")],
    )
    copies = F.concat(F.array(F.lit(None).cast("string")), "leagues")
    copied = pairs.join(members, "entity_id").select("*", F.posexplode(copies).alias("copy", "league")).withColumn("by_league", F.col("copy") > 0)

    scope = ["by_league", "league"]
    subsets = list(chain.from_iterable(combinations(DIMENSIONS, n) for n in range(len(DIMENSIONS) + 1)))
    names = [",".join(s) for s in subsets]

    # Every label belongs to one cell, so totals of labels add up from those of the cells.
    sums = copied.groupBy(*scope, *DIMENSIONS).agg(*[F.sum(s).alias(s) for s in _SUMS])
    within = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS]).alias("within")
    sums = sums.groupingSets([[F.col(c) for c in (*scope, *s)] for s in subsets], *scope, *DIMENSIONS).agg(within, *[F.sum(s).alias(s) for s in _SUMS])

    # A thing's cells meet in one place, where each subset's distinct values are found; only counts leave it.
    things = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(c).alias("thing"), (F.col("engagement") if kind == "tweets" else F.lit(0).cast("long")).alias("engagement"))
        for kind, c in _KINDS.items()
    ])
    cells = copied.select(*scope, *DIMENSIONS, F.inline(things)).distinct().repartition("kind", "thing")
    types = {f.name: f.dataType for f in cells.schema}
    values = [
        F.collect_set(F.struct(F.lit(name).alias("within"), *[F.col(d) if d in s else F.lit(None).cast(types[d]).alias(d) for d in DIMENSIONS]))
        for name, s in zip(names, subsets)
    ]
    per_thing = cells.groupBy(*scope, "kind", "thing", "engagement").agg(F.flatten(F.array(*values)).alias("values"))
    counts = per_thing.select(*scope, "kind", "thing", "engagement", F.inline("values")).groupBy(*scope, "within", *DIMENSIONS).agg(
        *[F.count(F.when(F.col("kind") == kind, F.col("thing"))).alias(kind) for kind in _KINDS], F.sum("engagement").alias("engagement")
    )

    totals = [*_SUMS, *_KINDS, "engagement"]
    level = F.concat_ws(",", F.when(F.col("by_league"), "league"), F.nullif("within", F.lit("")))
    return sums.unionByName(counts, allowMissingColumns=True).groupBy(level.alias("level"), "league", *DIMENSIONS).agg(*[F.sum(c).alias(c) for c in totals])


#: The same totals in DuckDB's dialect, with distinct counts over every copy of a fact.
ATTENTION_CUBE_SQL = """
WITH latest AS (SELECT DISTINCT ON (id) * FROM vw_tweets ORDER BY id, ingested_at DESC),
members AS (
    SELECT league, x.id AS entity_id, geo_country
    FROM entities x JOIN leagues ON list_bool_or([x.tags LIKE p FOR p IN patterns])
    WHERE ingestion_active AND (entity_type = 'team' OR tags IS NOT NULL)
),
facts AS (
    SELECT league, geo_country, lang, (tweet_date AT TIME ZONE 'UTC')::DATE AS day, sentiment, label.id AS label_id, t.id AS tweet_id, author_id, m.entity_id,
           coalesce(retweet_count, 0)::BIGINT + coalesce(like_count, 0) + coalesce(reply_count, 0) AS engagement
    FROM twitter_sentiments label
    JOIN tweet_about_entities link ON tweet_about_entity_id = link.id
    JOIN latest t ON tweet_id = t.id
    JOIN members m ON m.entity_id = link.entity_id
    WHERE tweet_date IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(league) = 0 THEN 'league' END, CASE WHEN grouping(geo_country) = 0 THEN 'geo_country' END,
                 CASE WHEN grouping(lang) = 0 THEN 'lang' END, CASE WHEN grouping(day) = 0 THEN 'day' END) AS level,
       league, geo_country, lang, day,
       count(DISTINCT label_id), count(DISTINCT label_id) FILTER (sentiment = 'positive'), count(DISTINCT label_id) FILTER (sentiment = 'negative'),
       count(DISTINCT tweet_id), count(DISTINCT author_id), count(DISTINCT entity_id),
       list_sum(list_transform(list(DISTINCT {'id': tweet_id, 'n': engagement}), lambda x: x.n))::BIGINT
FROM facts GROUP BY CUBE (league, geo_country, lang, day)
HAVING count(*) > 0
"""
