"""Derived report scores, as native Column arithmetic in the order each formula is defined.

Floating-point results depend on the order of operations, so each formula is
written in the order the report defines it and rounded with
:func:`pitchpulse.functions.rounding.py_round`. Later scores use the already
rounded earlier scores.

* ``sentiment_score`` = rnd((pos - neg) / N, 3)
* ``total_engagement`` = retweets + likes + replies
* ``avg_engagement_per_tweet`` = rnd(total_engagement / T, 2)
* ``engagement_score`` = rnd(min(avg_engagement_per_tweet / 1000, 1), 3)
* ``positive_sentiment_pct`` / ``negative_sentiment_pct`` = rnd(x / N * 100, 2)
* ``interest_rate`` = rnd(min(N/1000, 1)*40 + (sentiment_score+1)/2*30 + engagement_score*30, 2)
* ``hype_score`` = rnd(momentum + (trend+1)/2*30 + min(N/500, 1)*20, 2), where
  momentum = recent/N*50 and trend is the change of (pos-neg)/max(n,1) from the
  historic to the recent half. Not clamped: it lies in [-15, 115].

A ratio with a zero divisor is 0.0. The eight count columns are coerced to
numbers first (unparsable or missing become 0), so hand-made inputs work too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchpulse.functions.rounding import py_round

COUNT_COLUMNS = [
    "total_mentions",
    "positive_mentions",
    "negative_mentions",
    "neutral_mentions",
    "total_retweets",
    "total_likes",
    "total_replies",
    "tweet_count",
]

INTEREST_COLUMNS = [
    "sentiment_score",
    "total_engagement",
    "avg_engagement_per_tweet",
    "engagement_score",
    "positive_sentiment_pct",
    "negative_sentiment_pct",
    "interest_rate",
]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _d(v: float) -> Column:
    return F.lit(float(v))


def numeric_coercion(df: DataFrame) -> DataFrame:
    """Make the count columns that exist numeric: NULL, NaN and unparsable text become 0.

    Integral columns only need NULL filled; other types go through a
    ``try_cast`` to double. ``avg_confidence`` is left alone.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fixes = {}
    for c in COUNT_COLUMNS:
        if c not in types:
            continue
        if isinstance(types[c], _INTEGRAL):
            fixes[c] = F.coalesce(F.col(c), F.lit(0)).cast("bigint")
        else:
            as_double = F.col(c).cast("string").try_cast("double")
            fixes[c] = F.coalesce(F.nanvl(as_double, F.lit(None).cast("double")), _d(0.0))
    return df.withColumns(fixes) if fixes else df


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(_d(0.0))


def add_interest_metrics(df: DataFrame) -> DataFrame:
    """Append the seven interest columns to rollup rows; input columns are unchanged."""
    df = numeric_coercion(df)
    n = F.col("total_mentions")
    t = F.col("tweet_count")
    staged = df.withColumns(
        {
            "_sent_raw": _ratio(F.col("positive_mentions") - F.col("negative_mentions"), n),
            "total_engagement": F.col("total_retweets") + F.col("total_likes") + F.col("total_replies"),
            "_pos_raw": _ratio(F.col("positive_mentions"), n) * _d(100),
            "_neg_raw": _ratio(F.col("negative_mentions"), n) * _d(100),
        }
    )
    staged = staged.withColumns(
        {
            "sentiment_score": F.when(n > 0, py_round("_sent_raw", 3)).otherwise(_d(0.0)),
            "_avg_raw": _ratio(F.col("total_engagement"), t),
            "positive_sentiment_pct": F.when(n > 0, py_round("_pos_raw", 2)).otherwise(_d(0.0)),
            "negative_sentiment_pct": F.when(n > 0, py_round("_neg_raw", 2)).otherwise(_d(0.0)),
        }
    )
    staged = staged.withColumn(
        "avg_engagement_per_tweet", F.when(t > 0, py_round("_avg_raw", 2)).otherwise(_d(0.0))
    )
    staged = staged.withColumn(
        "_eng_raw", F.least(F.col("avg_engagement_per_tweet") / _d(1000), _d(1.0))
    )
    staged = staged.withColumn(
        "engagement_score", F.when(t > 0, py_round("_eng_raw", 3)).otherwise(_d(0.0))
    )
    staged = staged.withColumn(
        "_interest_raw",
        F.least(n.cast("double") / _d(1000), _d(1.0)) * _d(40)
        + (F.col("sentiment_score") + _d(1)) / _d(2) * _d(30)
        + F.col("engagement_score") * _d(30),
    )
    staged = staged.withColumn("interest_rate", py_round("_interest_raw", 2))
    return staged.select(*df.columns, *INTEREST_COLUMNS)


def hype_score(
    total: Column, recent: Column, historic: Column, rpos: Column, rneg: Column, hpos: Column, hneg: Column
) -> tuple[Column, Column]:
    """(trend, unrounded hype) expressions from the half-window counts."""
    recent_sent = (rpos - rneg).cast("double") / F.greatest(recent, F.lit(1)).cast("double")
    historic_sent = (hpos - hneg).cast("double") / F.greatest(historic, F.lit(1)).cast("double")
    trend = recent_sent - historic_sent
    momentum = F.when(total > 0, recent.cast("double") / total.cast("double") * _d(50)).otherwise(_d(0.0))
    raw = momentum + (trend + _d(1)) / _d(2) * _d(30) + F.least(total.cast("double") / _d(500), _d(1.0)) * _d(20)
    return trend, raw


def add_hype_score(df: DataFrame) -> DataFrame:
    """Append ``hype_score`` from ``total_mentions`` and the six half-window counts.

    Missing half-window counts (an entity absent from the comparison) count as 0.
    """
    c = {k: F.coalesce(F.col(k), F.lit(0)) for k in (
        "recent_mentions", "historic_mentions", "recent_positive",
        "historic_positive", "recent_negative", "historic_negative",
    )}
    total = F.coalesce(F.col("total_mentions"), F.lit(0))
    _, raw = hype_score(
        total,
        c["recent_mentions"],
        c["historic_mentions"],
        c["recent_positive"],
        c["recent_negative"],
        c["historic_positive"],
        c["historic_negative"],
    )
    return df.withColumn("_hype_raw", raw).withColumn("hype_score", py_round("_hype_raw", 2)).drop("_hype_raw")
