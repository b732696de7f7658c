"""Current-state tables that a stream keeps up to date: the newest row of every key.

A table is divided into buckets by a hash of its key. A micro-batch merges its
rows into the buckets they fall in, writes those anew under its own batch number
and then records them as the valid versions; all other buckets stay as they are.
A batch only reads versions of earlier batches, so one that is replayed after a
stop writes the same again, and one that stops half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchpulse.sources.stored import read_stored
from pitchpulse.sources.tables import SCHEMAS

#: Of each relation the key, and the columns whose greatest values mark the newest row.
NEWEST = {"vw_tweets": ("id", ("ingested_at",)), "twitter_sentiments": ("tweet_about_entity_id", ("scored_at", "id"))}
BUCKETS = 64
_PLACE = [T.StructField("batch", T.IntegerType()), T.StructField("bucket", T.IntegerType())]


def _newest(rows: DataFrame, name: str) -> DataFrame:
    key, order = NEWEST[name]
    columns = SCHEMAS[name].fieldNames()
    return rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")).select("_row.*")


def _versions(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The batch that wrote each bucket last, of those ``before`` a batch if given."""
    written = read_stored(spark, f"{path}/versions", T.StructType(_PLACE))
    if before is not None:
        written = written.where(F.col("batch") < before)
    return {r["bucket"]: r["batch"] for r in written.groupBy("bucket").agg(F.max("batch").alias("batch")).collect()}


def _read(spark: SparkSession, path: str, name: str, versions: dict[int, int]) -> DataFrame:
    """Rows of the given bucket versions; only their folders are read."""
    schema = T.StructType([*SCHEMAS[name].fields, *_PLACE])
    valid = F.lit(False)
    for batch in sorted(set(versions.values())):
        valid = valid | ((F.col("batch") == batch) & F.col("bucket").isin(*(b for b, v in versions.items() if v == batch)))
    return read_stored(spark, f"{path}/rows", schema).where(valid).drop("batch", "bucket")


def merge_batch(batch: DataFrame, batch_id: int, path: str, name: str) -> None:
    """Merge one micro-batch into the table at ``path``; merging it again changes nothing."""
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(NEWEST[name][0]), F.lit(BUCKETS)).cast("int")
    new = _newest(batch, name).persist()
    touched = [r["bucket"] for r in new.select(bucket.alias("bucket")).distinct().collect()]  # at most BUCKETS
    old = {b: v for b, v in _versions(spark, path, before=batch_id).items() if b in touched}
    merged = _newest(_read(spark, path, name, old).unionByName(new), name)
    merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "bucket"
    ).parquet(f"{path}/rows/batch={batch_id}")
    versions = spark.createDataFrame([(b,) for b in touched], T.StructType(_PLACE[1:]))
    versions.coalesce(1).write.mode("overwrite").parquet(f"{path}/versions/batch={batch_id}")
    new.unpersist()


def current_state(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The newest row of every key that has arrived, with the relation's columns."""
    return _read(spark, path, name, _versions(spark, path))


def start_upsert(stream: DataFrame, path: str, name: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current-state table of relation ``name`` at ``path`` up to date with its arrival stream."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, path, name)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
