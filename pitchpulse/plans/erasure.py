"""Erasure of authors: their tweets, and all links, labels and stored facts that depend on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.sources.tables import Tables, from_frames

ERASED_TABLES = ("vw_tweets", "tweet_about_entities", "twitter_sentiments")


def most_active_authors(tables: Tables, n: int) -> DataFrame:
    """The ``n`` authors with the most tweets, ties to the smaller author_id."""
    tweets = tables.tweets.select("author_id", "id").distinct().groupBy("author_id").count()
    return tweets.orderBy(F.desc("count"), "author_id").limit(n).select("author_id")


def rows_to_erase(tables: Tables, authors: DataFrame) -> dict[str, DataFrame]:
    """Ids to remove from each table: the authors' tweets, then what refers to them.

    A tweet goes if any of its snapshots is by a listed author, and takes all its
    snapshots with it. Links and labels that pointed to nothing before stay.
    """
    tweets = tables.tweets.join(authors.select("author_id").distinct(), "author_id", "left_semi").select("id").distinct()
    links = tables.links.join(tweets.select(F.col("id").alias("tweet_id")), "tweet_id", "left_semi").select("id")
    labels = tables.labels.join(links.select(F.col("id").alias("tweet_about_entity_id")), "tweet_about_entity_id", "left_semi").select("id")
    return dict(zip(ERASED_TABLES, (tweets, links, labels)))


def erased_rows(tables: Tables, ids: dict[str, DataFrame]) -> DataFrame:
    """Stored rows under each id to remove: table, id, rows."""
    parts = [
        tables[name].join(gone, "id", "left_semi").groupBy("id").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "id", "rows")
        for name, gone in ids.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


class ErasureIncomplete(RuntimeError):
    """Rows that depend on an erased author are left in a written table."""


def erase_authors(tables: Tables, authors: DataFrame, out_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Write the tables without the authors' rows below ``out_dir`` and return what was removed.

    Outputs: ``<table>.parquet`` for tweets, links and labels, ``mention_facts``
    (by tweet_day) if stored ``facts`` are given, and ``erased``: table, id and
    number of rows. The source tables are left as they are; switch to the new ones
    once this returns. Raises :class:`ErasureIncomplete` if a written table still
    has a row under a removed id, or one that refers to it.
    """
    spark, out = tables.spark, out_dir.rstrip("/")
    erased_rows(tables, rows_to_erase(tables, authors)).write.parquet(f"{out}/erased")
    erased = spark.read.parquet(f"{out}/erased")
    gone = {name: erased.where(F.col("table") == name).select("id") for name in ERASED_TABLES}
    for name in ERASED_TABLES:
        tables[name].join(gone[name], "id", "left_anti").write.parquet(f"{out}/{name}.parquet")
    left = from_frames(spark, **{name: spark.read.parquet(f"{out}/{name}.parquet") for name in ERASED_TABLES})
    checks = {
        "tweets": (left.tweets, "id", "vw_tweets"),
        "links": (left.links, "tweet_id", "vw_tweets"),
        "labels": (left.labels, "tweet_about_entity_id", "tweet_about_entities"),
    }
    if facts is not None:
        tweets = gone["vw_tweets"].withColumnRenamed("id", "tweet_id")
        facts.join(tweets, "tweet_id", "left_anti").write.partitionBy("tweet_day").parquet(f"{out}/mention_facts")
        checks["facts"] = (spark.read.schema(facts.schema).parquet(f"{out}/mention_facts"), "tweet_id", "vw_tweets")
    for what, (rows, column, removed) in checks.items():
        if not rows.join(gone[removed].withColumnRenamed("id", column), column, "left_semi").isEmpty():
            raise ErasureIncomplete(f"{what} of erased authors are left below {out}")
    return erased


#: What goes for the ten most active authors, in DuckDB's dialect.
AUTHOR_ERASURE_SQL = """
WITH listed AS (SELECT author_id FROM vw_tweets GROUP BY 1 ORDER BY count(DISTINCT id) DESC, author_id LIMIT 10),
t AS (SELECT id, count(*) AS n FROM vw_tweets GROUP BY id HAVING bool_or(author_id IN (FROM listed))),
l AS (SELECT id FROM tweet_about_entities WHERE tweet_id IN (SELECT id FROM t))
SELECT 'vw_tweets', id, n FROM t
UNION ALL SELECT 'tweet_about_entities', id, 1 FROM l
UNION ALL SELECT 'twitter_sentiments', id, 1 FROM twitter_sentiments WHERE tweet_about_entity_id IN (FROM l)
"""
