"""Mention forecasting and anomaly detection from the daily and hourly series.

Forecast: for each entity, predict its daily mentions on the last seven days
with facts from the earlier days only. Candidate predictors are seasonal
averages: the same weekday in the last K weeks (K = 1 is the naive seasonal
baseline) and a 28-day level scaled by the global weekday profile. The
candidate is chosen on a validation week -- the last training week predicted
from the weeks before it -- so no test-day data is used. Everything is
computed from the sparse series: days without facts count as 0 through sums,
never by materialising an entity-by-day grid beyond the rows being predicted.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.operators.series import entity_daily_series, label_bucket_facts
from pitchpulse.session import checkpoint_ready
from pitchpulse.sources.tables import Tables

SEASONAL_WEEKS = (1, 2, 3, 4, 6)


def _weekday(c: F.Column) -> F.Column:
    return F.weekday(c)


def _predict(daily: DataFrame, entities: DataFrame, target_days: list[date], history_end: date) -> DataFrame:
    """Candidate predictions for (entity, target day) from days strictly before ``history_end``."""
    hist = daily.where(F.col("day") < F.lit(history_end))
    grid = entities.select("entity_id", F.explode(F.array(*[F.lit(d) for d in target_days])).alias("day"))
    grid = grid.withColumn("wd", _weekday("day"))
    preds = grid
    for k in SEASONAL_WEEKS:
        start = history_end - timedelta(days=7 * k)
        s = hist.where(F.col("day") >= F.lit(start)).groupBy("entity_id", _weekday("day").alias("wd")).agg(
            F.sum("mentions").alias(f"_s{k}")
        )
        preds = preds.join(s, ["entity_id", "wd"], "left").withColumn(
            f"seasonal_{k}", F.coalesce(F.col(f"_s{k}"), F.lit(0)).cast("double") / F.lit(float(k))
        ).drop(f"_s{k}")
    start28 = history_end - timedelta(days=28)
    recent = hist.where(F.col("day") >= F.lit(start28))
    level = recent.groupBy("entity_id").agg((F.sum("mentions") / F.lit(28.0)).alias("_level"))
    by_wd = recent.groupBy(_weekday("day").alias("wd")).agg(F.sum("mentions").alias("_wd_sum"))
    overall = recent.agg(F.sum("mentions").alias("_all"))
    # Seven weekday totals and one grand total: a fixed-size broadcast.
    factors = by_wd.crossJoin(F.broadcast(overall)).select(
        "wd", (F.col("_wd_sum") * F.lit(7.0) / F.col("_all")).alias("_factor")
    )
    preds = preds.join(level, "entity_id", "left").join(F.broadcast(factors), "wd", "left").withColumn(
        "level_weekday", F.coalesce(F.col("_level") * F.col("_factor"), F.lit(0.0))
    ).drop("_level", "_factor")
    return preds


CANDIDATES = [f"seasonal_{k}" for k in SEASONAL_WEEKS] + ["level_weekday"]


def forecast_days(tables: Tables) -> tuple[list[date], list[date]]:
    """The last seven days with facts (test) and the seven days before them with facts (validation)."""
    daily = entity_daily_series(tables)
    days = [r[0] for r in daily.select("day").distinct().orderBy(F.desc("day")).limit(14).collect()]
    test = sorted(days[:7])
    valid = sorted(days[7:14])
    return test, valid


def mention_forecast(tables: Tables) -> DataFrame:
    """Predicted daily mentions for each entity with training mentions and each test day."""
    checkpoint_ready(tables.spark)
    daily = entity_daily_series(tables).select("entity_id", "day", "mentions").checkpoint()
    test_days, valid_days = forecast_days(tables)
    if not test_days:
        return daily.select("entity_id", "day", F.lit(0.0).alias("predicted")).limit(0)
    train_end = test_days[0]
    entities = daily.where(F.col("day") < F.lit(train_end)).select("entity_id").distinct()
    best = CANDIDATES[0]
    if valid_days:
        val_end = valid_days[0]
        v = _predict(daily, entities, valid_days, val_end).join(
            daily, ["entity_id", "day"], "left"
        ).withColumn("actual", F.coalesce(F.col("mentions"), F.lit(0)).cast("double"))
        errors = v.agg(*[F.sum(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in CANDIDATES]).first()
        best = min(CANDIDATES, key=lambda c: (errors[c], CANDIDATES.index(c)))
    preds = _predict(daily, entities, test_days, train_end)
    return preds.select("entity_id", "day", F.greatest(F.col(best), F.lit(0.0)).alias("predicted"))


def mention_anomalies(tables: Tables, z_threshold: float = 4.0, min_mentions: int = 5) -> DataFrame:
    """Entity-hours whose mentions stand far above that entity's usual count for the hour of week.

    The usual count is the mean over the other weeks of the history at the
    same hour of week (hours without facts count as 0, through sums of x and
    x^2), with a +1 variance floor so rare entities are not flagged for a
    single mention.
    """
    per_label = label_bucket_facts(tables, F.date_trunc("hour", "tweet_date"))
    hourly = per_label.groupBy("entity_id", F.col("bucket").alias("hour")).agg(F.count(F.lit(1)).alias("mentions"))
    known = tables.entities.select(F.col("id").alias("entity_id"))
    hourly = hourly.join(known, "entity_id", "left_semi")
    span = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    if span["lo"] is None:
        return hourly.select("entity_id", "hour", "mentions", F.lit(0.0).alias("expected"),
                             F.lit(0.0).alias("z_score")).limit(0)
    weeks = max(2.0, (span["hi"] - span["lo"]).total_seconds() / (7 * 24 * 3600.0))
    slot = [F.weekday("hour").alias("wd"), F.hour("hour").alias("hr")]
    profile = hourly.groupBy("entity_id", *slot).agg(
        F.sum("mentions").alias("_sx"), F.sum(F.col("mentions") * F.col("mentions")).alias("_sxx")
    )
    scored = hourly.select("entity_id", "hour", "mentions", *slot).join(profile, ["entity_id", "wd", "hr"])
    # Leave the scored hour out of its own profile, so one burst cannot hide in the spread it causes.
    x = F.col("mentions").cast("double")
    others = F.lit(weeks - 1.0)
    mean = (F.col("_sx") - x) / others
    var = F.greatest((F.col("_sxx") - x * x) / others - mean * mean, F.lit(0.0))
    scored = scored.select("entity_id", "hour", "mentions", mean.alias("expected"), var.alias("_var"))
    z = (F.col("mentions") - F.col("expected")) / F.sqrt(F.col("_var") + F.lit(1.0))
    return scored.select("entity_id", "hour", "mentions", "expected", z.alias("z_score")).where(
        (F.col("z_score") >= F.lit(z_threshold)) & (F.col("mentions") >= F.lit(min_mentions))
    )
