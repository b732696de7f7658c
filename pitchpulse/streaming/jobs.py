"""Streaming jobs: fact assembly, hourly counts, trailing reports, spike alerts and
run-health alerts.

Exactly-once output without a transactional table format: every micro-batch
writes its own ``batch=<id>`` partition with dynamic partition overwrite, so
a batch replayed after a restart replaces its own earlier attempt and nothing
else. Derived tables (hourly counts, trailing reports, alerts) are recomputed
for the days a batch touched, from the accumulated facts, and written with
dynamic overwrite by day -- recomputation is idempotent and exact, including
distinct counts, which incremental streaming aggregation cannot keep.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchpulse.operators.facts import FACT_COLUMNS
from pitchpulse.operators.hourly import hourly_mention_counts, spike_alerts, trailing_24h_by_hour
from pitchpulse.operators.quality import run_health
from pitchpulse.sources.stored import is_complete
from pitchpulse.sources.stored import read_stored as _read

MAX_PART_GAP = "30 days"
#: Each partition of the join state is stored on its own in every micro-batch, however little it holds.
STATE_PARTITIONS = 24
#: The join state lies in one RocksDB store per partition, outside the heap, of which a micro-batch
#: saves the changes only. The default store keeps all state on the heap, in four stores per partition.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
}
ROWS_PER_FILE = 1_000_000
ALERT_BUCKETS = 16


def _write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch").parquet(path)


def _write_days(df: DataFrame, path: str) -> None:
    """Replace the days that ``df`` has rows for, in few files per day."""
    df.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


_L, _TS, _D = T.LongType(), T.TimestampType(), T.DateType()
BATCH = T.StructField("batch", T.IntegerType())
PROGRESS_SCHEMA = T.StructType([T.StructField("max_event", _TS), BATCH])
COUNTS_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in [("entity_id", _L), ("hour", _TS), ("mentions", _L), ("positive", _L),
                                       ("negative", _L), ("neutral", _L), ("tweets", _L), ("day", _D)]]
)
TRAILING_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in [("window_end_utc", _TS), ("entity_id", _L), ("total_mentions", _L),
                                       ("positive_mentions", _L), ("negative_mentions", _L), ("tweet_count", _L),
                                       ("total_engagement", _L), ("day", _D)]]
)
ALERT_FIELDS = [T.StructField(c, t) for c, t in [("entity_id", _L), ("hour", _TS), ("mentions", _L),
                                                  ("baseline", T.DoubleType())]]
ALERTS_SCHEMA = T.StructType([*ALERT_FIELDS, T.StructField("day", _D)])
SENT_SCHEMA = T.StructType([*ALERT_FIELDS, BATCH])


# ------------------------------------------------------------------ facts


def stream_mention_facts(tweets: DataFrame, links: DataFrame, labels: DataFrame,
                         max_gap: str = MAX_PART_GAP, delay: str = "1 hour") -> DataFrame:
    """Join the three arrival streams into facts (append-only).

    Each stream is watermarked on its arrival time. The join conditions bound
    how far apart the parts of a fact may arrive (``max_gap``), which lets Spark
    drop join state older than that.
    """
    t = tweets.withWatermark("ingested_at", delay).select(
        F.col("id").alias("tweet_id"), "tweet_date", "retweet_count", "like_count", "reply_count", "ingested_at"
    )
    lk = links.withWatermark("linked_at", delay).select(
        F.col("id").alias("link_id"), F.col("tweet_id").alias("l_tweet_id"), "entity_id", "linked_at"
    )
    lb = labels.withWatermark("scored_at", delay).select(
        F.col("id").alias("label_id"), F.col("tweet_about_entity_id").alias("label_link_id"),
        "sentiment", "confidence", "scored_at",
    )
    gap = F.expr(f"INTERVAL {max_gap}")
    tl = t.join(
        lk,
        (F.col("tweet_id") == F.col("l_tweet_id"))
        & (F.col("linked_at") >= F.col("ingested_at") - gap)
        & (F.col("linked_at") <= F.col("ingested_at") + gap),
        "inner",
    )
    # A joined stream may carry one event-time column: keep the tweet's arrival;
    # the link time stays a plain value (the derived column drops its watermark).
    tl = tl.withColumn("linked_at", F.col("linked_at") + F.expr("INTERVAL 0 SECONDS"))
    facts = tl.join(
        lb,
        (F.col("link_id") == F.col("label_link_id"))
        & (F.col("scored_at") >= F.col("linked_at") - gap)
        & (F.col("scored_at") <= F.col("linked_at") + gap)
        & (F.col("scored_at") >= F.col("ingested_at") - gap)
        & (F.col("scored_at") <= F.col("ingested_at") + gap),
        "inner",
    )
    return facts.select(
        "label_id", "link_id", "tweet_id", "entity_id", "sentiment", "confidence", "tweet_date",
        "retweet_count", "like_count", "reply_count", "ingested_at",
        F.to_date("tweet_date").alias("tweet_day"),
    )


@dataclass
class AttentionPaths:
    """Output tables of the streaming attention job (all below one folder)."""

    base: str

    @property
    def facts(self) -> str:
        return f"{self.base}/facts"

    @property
    def counts(self) -> str:
        return f"{self.base}/hourly_counts"

    @property
    def trailing(self) -> str:
        return f"{self.base}/trailing_24h"

    @property
    def alerts(self) -> str:
        return f"{self.base}/spike_alerts"

    @property
    def sent(self) -> str:
        return f"{self.base}/spike_alerts_sent"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/late_quarantine"

    @property
    def progress(self) -> str:
        return f"{self.base}/_event_time_progress"


def fact_table_schema(facts: DataFrame) -> T.StructType:
    """Schema of the stored fact table: the fact columns plus the batch partition."""
    return T.StructType([*facts.select(*FACT_COLUMNS).schema.fields, BATCH])


def attention_batch_writer(paths: AttentionPaths, entities: DataFrame, members: DataFrame,
                           lateness: timedelta = timedelta(days=30)):
    """The ``foreachBatch`` function of the attention stream.

    Per micro-batch: all facts are appended to the fact table; those whose tweet
    is older than the event-time watermark (latest tweet_date seen before this
    batch minus ``lateness``) are also copied to the quarantine; hourly counts,
    trailing reports and spike alerts are recomputed for the touched days;
    alerts not sent before are appended to the sent log once.

    Only the first step reads the micro-batch, whose plan is bound to the partitions
    of the join state. The others read the stored facts in the session of
    ``entities``, where adaptive execution fits the partitions to the data.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = entities.sparkSession
        _write_batch(batch.repartition("tweet_day"), paths.facts, batch_id, "tweet_day")
        facts = _read(spark, paths.facts, fact_table_schema(batch))
        arrived = facts.where(F.col("batch") == batch_id)

        progress = _read(spark, paths.progress, PROGRESS_SCHEMA).where(F.col("batch") < batch_id)
        latest = progress.agg(F.max("max_event")).first()[0]
        watermark = F.lit(latest and latest - lateness).cast("timestamp")
        is_late = F.col("tweet_date") < watermark
        # Touched days: one row per calendar day.
        days = arrived.groupBy("tweet_day").agg(F.max("tweet_date").alias("max_event"), F.count_if(is_late).alias("late")).collect()
        if any(r["late"] for r in days):
            late = arrived.where(is_late).select(*batch.columns, watermark.alias("watermark"))
            _write_batch(late.coalesce(1 + sum(r["late"] for r in days) // ROWS_PER_FILE), paths.quarantine, batch_id)
        dated = sorted(r["tweet_day"] for r in days if r["tweet_day"] is not None)
        if not dated:
            return
        max_event = max(r["max_event"] for r in days if r["max_event"] is not None)
        _write_batch(spark.range(1).select(F.lit(max_event).alias("max_event")), paths.progress, batch_id)

        nearby = sorted({d + timedelta(days=k) for d in dated for k in (-1, 0, 1)})
        ends = sorted({d + timedelta(days=k) for d in dated for k in (0, 1)})

        def write_trailing() -> None:
            trailing = trailing_24h_by_hour(facts.where(F.col("tweet_day").isin(*nearby)), members).withColumn(
                "day", F.to_date(F.col("window_end_utc") - F.expr("INTERVAL 1 HOUR"))
            )
            _write_days(trailing.where(F.col("day").isin(*ends)), paths.trailing)

        def write_counts_and_alerts() -> None:
            counts = hourly_mention_counts(facts.where(F.col("tweet_day").isin(*dated)), entities)
            _write_days(counts.withColumn("day", F.to_date("hour")), paths.counts)
            near_counts = _read(spark, paths.counts, COUNTS_SCHEMA).where(F.col("day").isin(*nearby)).drop("day")
            alerts = spike_alerts(near_counts).withColumn("day", F.to_date("hour")).where(F.col("day").isin(*ends)).persist()
            _write_days(alerts, paths.alerts)
            # Dynamic overwrite leaves a day alone that has no alerts any more.
            had = _read(spark, paths.alerts, ALERTS_SCHEMA).where(F.col("day").isin(*ends)).select("day").distinct()
            for (day,) in had.join(alerts.select("day").distinct(), "day", "left_anti").collect():
                empty = spark.createDataFrame([], T.StructType(ALERT_FIELDS))
                empty.write.mode("overwrite").parquet(f"{paths.alerts}/day={day}")
            sent = _read(spark, paths.sent, SENT_SCHEMA).where(F.col("batch") != F.lit(batch_id))
            fresh = alerts.drop("day").join(sent.select("entity_id", "hour"), ["entity_id", "hour"], "left_anti")
            _write_batch(fresh, paths.sent, batch_id)
            alerts.unpersist()

        # Neither reads what the other writes, so they share the cluster.
        with ThreadPoolExecutor(2) as pool:
            for written in [pool.submit(inheritable_thread_target(spark)(write)) for write in (write_trailing, write_counts_and_alerts)]:
                written.result()

    return process


def start_attention_stream(facts_stream: DataFrame, paths: AttentionPaths, entities: DataFrame, members: DataFrame,
                           checkpoint: str, available_now: bool = True, state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start the attention stream; a new one divides its join state into ``state_partitions``.

    A stream that resumes from ``checkpoint`` keeps the partitions and the kind of state store it began with.
    """
    writer = facts_stream.writeStream.foreachBatch(attention_batch_writer(paths, entities, members)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = facts_stream.sparkSession.conf
    during = {"spark.sql.shuffle.partitions": str(state_partitions), **STATE_CONF}
    before = {key: conf.get(key, None) for key in during}
    for key, value in during.items():
        conf.set(key, value)
    try:
        return writer.start()  # the stream runs in a copy of the session
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_facts(spark: SparkSession, paths: AttentionPaths, schema: T.StructType) -> DataFrame:
    return _read(spark, paths.facts, schema).select(*FACT_COLUMNS)


def read_counts(spark: SparkSession, paths: AttentionPaths) -> DataFrame:
    return _read(spark, paths.counts, COUNTS_SCHEMA).drop("day")


def read_trailing(spark: SparkSession, paths: AttentionPaths) -> DataFrame:
    return _read(spark, paths.trailing, TRAILING_SCHEMA).drop("day")


def read_alerts(spark: SparkSession, paths: AttentionPaths) -> DataFrame:
    """Spikes by the counts as they are now."""
    return _read(spark, paths.alerts, ALERTS_SCHEMA).drop("day")


def read_sent_alerts(spark: SparkSession, paths: AttentionPaths) -> DataFrame:
    """Each alert once, with the counts at the time it was sent."""
    return _read(spark, paths.sent, SENT_SCHEMA).drop("batch")


# ------------------------------------------------------------------ run health


def start_run_health_stream(steps: DataFrame, base: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the ledger and run classifications current; keep one alert for each run.

    Each batch appends its ledger rows and reclassifies the runs it touched from
    the whole ledger. A run without an alert gets one, and a run whose status got
    worse has its alert replaced. Alerts lie in buckets by run. A batch first saves
    the new content of the buckets it changes, then puts it in place, so a batch
    that stopped half-way is completed from what it saved.
    """
    ledger_path, alerts_path = f"{base}/ledger", f"{base}/alerts"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch, ledger_path, batch_id)
        ledger_schema = T.StructType([*batch.schema.fields, BATCH])
        ledger = _read(spark, ledger_path, ledger_schema)
        touched = ledger.where(F.col("batch") == batch_id).select("run_id").distinct()
        health = run_health(ledger.drop("batch").join(touched, "run_id", "left_semi"))
        schema = T.StructType([*health.schema.fields, T.StructField("bucket", T.IntegerType())])
        saved = f"{base}/alert_changes/batch={batch_id}"
        if not is_complete(spark, saved):
            alerts = _read(spark, alerts_path, schema)
            sent = alerts.select("run_id", F.col("status").alias("sent_status"))
            severity = lambda status: F.array_position(F.lit(["OK", "WARNING", "FAILED"]), F.col(status))
            same_or_worse = sent.join(health.select("run_id", "status"), "run_id").where(severity("sent_status") >= severity("status"))
            bucket = F.pmod(F.xxhash64("run_id"), F.lit(ALERT_BUCKETS)).cast("int")
            due = health.join(same_or_worse, "run_id", "left_anti").withColumn("bucket", bucket).persist()
            kept = alerts.join(due.select("bucket").distinct(), "bucket", "left_semi").join(due, "run_id", "left_anti")
            due.unionByName(kept).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(saved)
            due.unpersist()
        changed = spark.read.schema(schema).parquet(saved)
        changed.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(alerts_path)

    writer = steps.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_run_health(spark: SparkSession, base: str, ledger_schema: T.StructType) -> DataFrame:
    schema = T.StructType([*ledger_schema.fields, BATCH])
    return run_health(_read(spark, f"{base}/ledger", schema).drop("batch"))
