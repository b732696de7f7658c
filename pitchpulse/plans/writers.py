"""Jobs that persist source-derived tables: validated sources, mention facts, snapshots."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchpulse.functions.windows import as_utc
from pitchpulse.operators.audits import latest_tweets, valid_rows, validation_failures
from pitchpulse.operators.facts import mention_facts
from pitchpulse.operators.watchlist import HOURLY_COLUMNS, hourly_snapshots
from pitchpulse.plans.daily_run import save_trace
from pitchpulse.sources.stored import EXACT_CSV, read_stored
from pitchpulse.sources.tables import REPORT_SOURCES, Tables, conform


def write_validated_sources(tables: Tables, out_dir: str) -> DataFrame:
    """Write each fact source's passing rows and a quarantine of failing (table, id, reason) rows."""
    out = out_dir.rstrip("/")
    failures = validation_failures(tables)
    failures.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table").parquet(f"{out}/quarantine")
    stored = read_stored(tables.spark, f"{out}/quarantine", failures.schema)
    for name in REPORT_SOURCES:
        valid_rows(tables, stored, name).write.mode("overwrite").parquet(f"{out}/valid/{name}")
    return stored


def touched_days(tables: Tables, since: datetime) -> list:
    """UTC tweet days of facts with any part (tweet row, link, label) arriving after ``since``."""
    ts = F.lit(as_utc(since)).cast("timestamp")
    new_tweets = tables.tweets.where(F.col("ingested_at") > ts).select(F.to_date("tweet_date").alias("d"))
    new_links = tables.links.where(F.col("linked_at") > ts).select("tweet_id")
    new_labels = tables.labels.where(F.col("scored_at") > ts).select(F.col("tweet_about_entity_id").alias("id"))
    via_labels = tables.links.join(new_labels, "id", "left_semi").select("tweet_id")
    tweet_ids = new_links.unionByName(via_labels).distinct()
    via_links = tables.tweets.join(
        tweet_ids.withColumnRenamed("tweet_id", "id"), "id", "left_semi"
    ).select(F.to_date("tweet_date").alias("d"))
    days = new_tweets.unionByName(via_links).distinct()
    # One value per calendar day (None for undated tweets): bounded by the length of the history.
    return sorted((r[0] for r in days.collect()), key=lambda d: (d is None, d))


def write_mention_facts(tables: Tables, out_dir: str, since: datetime | None = None) -> list:
    """Write the fact table partitioned by tweet_day; with ``since``, rewrite only touched days.

    Returns the days written (None stands for facts of undated tweets, kept in
    the default partition). Dynamic partition overwrite replaces exactly the
    written days, so a rerun converges to the same table.
    """
    facts = mention_facts(tables)
    if since is None:
        facts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tweet_day").parquet(out_dir)
        return []
    days = touched_days(tables, since)
    if days:
        dated = [d for d in days if d is not None]
        keep = F.col("tweet_day").isin(*dated) if dated else F.lit(False)
        if None in days:
            keep = keep | F.col("tweet_day").isNull()
        facts.where(keep).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("tweet_day").parquet(out_dir)
    return days


def merge_tweet_snapshots(spark: SparkSession, current: DataFrame | None, new: DataFrame, out_path: str) -> DataFrame:
    """Merge new snapshots into the current-state tweet table, written to ``out_path``.

    The later ``ingested_at`` wins per id, so late-arriving older snapshots never
    replace newer ones and merging the same batch twice changes nothing.
    """
    new = conform(new, "vw_tweets")
    merged = latest_tweets(new if current is None else conform(current, "vw_tweets").unionByName(new))
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


SNAPSHOT_SCHEMA = (
    "tick timestamp, entity_id bigint, entity_name string, entity_type string, entity_sport string, geo_country string, "
    "geo_state string, geo_city string, tag string, mentions_count int, posts_count int, engagement_total bigint, "
    "avg_sentiment double, demo_generated_at timestamp, job string, tick_key string"
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("tick", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("output", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def run_hourly_snapshots(tables: Tables, ticks: list[datetime], out_dir: str) -> DataFrame:
    """Write one CSV output per job and tick and append one run-log row for each."""
    out = out_dir.rstrip("/")
    spark = tables.spark
    snaps = hourly_snapshots(tables, ticks).withColumn("tick_key", F.date_format("tick", "yyyyMMdd'T'HHmm'Z'"))
    status = "ok"
    try:
        snaps.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("job", "tick_key").options(**EXACT_CSV).csv(f"{out}/snapshots")
    except Exception as exc:  # logged per job and tick below
        status = "failed"
        save_trace(spark, exc, f"{out}/errors/snapshots_{as_utc(min(ticks)):%Y%m%dT%H%MZ}")
    counts = {}
    if status == "ok":
        # (job, tick) counts: at most 2 * len(ticks) rows.
        counts = {(r[0], r[1]): r[2] for r in snaps.groupBy("job", "tick_key").count().collect()}
    now = datetime.now(timezone.utc)
    log = []
    for job in ("pregame", "live_post"):
        for t in ticks:
            key = as_utc(t).strftime("%Y%m%dT%H%MZ")
            log.append((job, as_utc(t), status, int(counts.get((job, key), 0)),
                        f"{out}/snapshots/job={job}/tick_key={key}", now))
    spark.createDataFrame(log, RUN_LOG_SCHEMA).write.mode("append").parquet(f"{out}/run_log")
    return spark.read.parquet(f"{out}/run_log")


def read_hourly_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """All snapshots that :func:`run_hourly_snapshots` wrote below ``out_dir``."""
    return spark.read.schema(SNAPSHOT_SCHEMA).options(**EXACT_CSV).csv(f"{out_dir.rstrip('/')}/snapshots").select(*HOURLY_COLUMNS)
