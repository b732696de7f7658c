"""How sentiment labels on the same mentions differ between model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sentiment_model_comparison(labels: DataFrame) -> DataFrame:
    """For every two model versions, how often each pair of sentiments occurs on one link.

    Of a version's labels on a link the latest counts. ``share`` is the part of all
    links that both versions labelled; ``confidence_a`` and ``confidence_b`` are means.
    A missing sentiment is a value of its own.
    """
    latest = labels.groupBy("tweet_about_entity_id", "model_version").agg(
        F.max_by(F.struct("sentiment", "confidence"), F.struct("scored_at", "id")).alias("label")
    )
    # A link has one entry for each version that labelled it.
    versions = latest.groupBy("tweet_about_entity_id").agg(
        F.array_sort(F.collect_list(F.struct("model_version", "label.sentiment", "label.confidence"))).alias("v")
    ).where(F.size("v") > 1)
    later = F.expr("flatten(transform(v, (a, i) -> transform(slice(v, i + 2, size(v)), b -> struct(a, b))))")
    found = versions.select(F.inline(later).alias("a", "b")).groupBy(
        F.col("a.model_version").alias("model_a"), F.col("b.model_version").alias("model_b"),
        F.col("a.sentiment").alias("sentiment_a"), F.col("b.sentiment").alias("sentiment_b"),
    ).agg(F.count("*").alias("links"), F.avg("a.confidence").alias("confidence_a"), F.avg("b.confidence").alias("confidence_b"))
    share = F.col("links") / F.sum("links").over(Window.partitionBy("model_a", "model_b"))
    return found.select("model_a", "model_b", "sentiment_a", "sentiment_b", "links", share.alias("share"), "confidence_a", "confidence_b")


#: The same table in DuckDB's dialect.
MODEL_COMPARISON_SQL = """
WITH latest AS (
    SELECT tweet_about_entity_id AS link, model_version AS model, sentiment, confidence FROM twitter_sentiments
    QUALIFY row_number() OVER (PARTITION BY tweet_about_entity_id, model_version ORDER BY scored_at DESC, id DESC) = 1
)
SELECT a.model, b.model, a.sentiment, b.sentiment, count(*), count(*) / sum(count(*)) OVER (PARTITION BY a.model, b.model), avg(a.confidence), avg(b.confidence)
FROM latest a JOIN latest b ON a.link = b.link AND a.model < b.model
GROUP BY a.model, b.model, a.sentiment, b.sentiment
"""
