"""One typed history of the report files that past runs left in a folder.

Runs name their files ``{report}_{yyyyMMdd_HHmmss}.csv`` after the report and
the run instant. Several runs may have reported the same cutoff; the latest run
counts, even if it found nothing to report. What a file is about shows in its
name, so superseded files are never read.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchpulse.functions.windows import DEFAULT_CUTOFF_HOUR, cutoff_of
from pitchpulse.plans.reports import REPORT_COLUMNS
from pitchpulse.sources.roster_csv import clean_header
from pitchpulse.sources.stored import EXACT_CSV, read_stored

#: A report file, or the folder that Spark makes of one, with the report's name and the run instant.
REPORT_FILE = r"([^/]+)_(\d{8}_\d{6})\.csv(?:/part-[^/]+)?$"

_TEXTS = ("report", "run_id", "team_name", "entity_name", "entity_type", "league")
_WHOLE_NUMBERS = (
    "entity_id", "total_mentions", "positive_mentions", "negative_mentions", "neutral_mentions", "total_retweets", "total_likes", "total_replies",
    "tweet_count", "total_engagement",
)


def _type(column: str) -> T.DataType:
    if column.endswith("_utc"):
        return T.TimestampType()
    return T.StringType() if column in _TEXTS else T.LongType() if column in _WHOLE_NUMBERS else T.DoubleType()


HISTORY_SCHEMA = T.StructType([T.StructField(c, _type(c)) for c in ("report", "run_id", *REPORT_COLUMNS)])
FILES_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("run_id", T.StringType()), T.StructField("cutoff", T.TimestampType())])


def report_files(spark: SparkSession, folder: str, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> DataFrame:
    """Path, report, run and cutoff of every report file below ``folder``; files named otherwise are left out."""
    # Only the listing is used: without its content column this source opens no file.
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    named = paths.select("path", *[F.regexp_extract("path", REPORT_FILE, n).alias(c) for n, c in ((1, "report"), (2, "run_id"))])
    instant = F.try_to_timestamp(F.concat("run_id", F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))
    return named.where(F.col("report") != "").withColumn("cutoff", cutoff_of(instant, cutoff_hour)).where(F.col("cutoff").isNotNull())


def latest_runs(files: DataFrame) -> DataFrame:
    """Report and run of the latest file for each report and cutoff."""
    return files.groupBy("report", "cutoff").agg(F.max("run_id").alias("run_id")).select("report", "run_id")


def _path_read() -> F.Column:
    """The path of the file that a row is from; Spark gives it with some characters percent-encoded."""
    return F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))


def _headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The files by their first line."""
    lines = spark.read.text(paths).select("value", _path_read().alias("file"), F.monotonically_increasing_id().alias("n"), "_metadata.file_block_start")
    first = lines.where(F.col("file_block_start") == 0).groupBy("file").agg(F.min_by("value", "n").alias("header"))
    return {r["header"]: r["files"] for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def _typed(name: str, kind: T.DataType) -> F.Column:
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    # Whole numbers may be written with a decimal point where their column had gaps.
    return (text.cast("decimal(38,6)") if kind == T.LongType() else text).cast(kind).alias(name)


def _records(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    """Rows of files with the same header, by column name. Absent columns and empty fields are NULL."""
    names = [clean_header(c) for c in next(csv.reader([header]))]
    columns = T.StructType([T.StructField(c, T.StringType()) for c in names])
    found = [_typed(f.name, f.dataType) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA[2:]]
    return spark.read.schema(columns).options(**EXACT_CSV).csv(files).select(
        *[F.regexp_extract(_path_read(), REPORT_FILE, n).alias(c) for n, c in ((1, "report"), (2, "run_id"))], *found
    )


def add_report_files(spark: SparkSession, folder: str, store: str, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> DataFrame:
    """Add the report files below ``folder`` to the history stored at ``store`` and return the whole history.

    The order in which folders are added makes no difference, nor does adding one
    again: each file's rows are a partition of their own, and a list of files
    tells which run is the latest. That list is written last, so an interrupted
    load leaves the history as it was. The driver holds the paths of the new files.
    """
    files = report_files(spark, folder, cutoff_hour)
    known = read_stored(spark, f"{store}/files", FILES_SCHEMA)
    new = files.select("path", *FILES_SCHEMA.names).join(known, FILES_SCHEMA.names, "left_anti")
    wanted = new.join(latest_runs(known.unionByName(new.select(*FILES_SCHEMA.names))), ["report", "run_id"], "left_semi")
    paths = [r["path"] for r in wanted.select("path").collect()]
    for header, same in (_headers(spark, paths) if paths else {}).items():
        _records(spark, header, same).repartition("report", "run_id").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("report", "run_id").parquet(f"{store}/rows")
    new.select(*FILES_SCHEMA.names).distinct().coalesce(1).write.mode("append").parquet(f"{store}/files")
    return report_history(spark, store)


def report_history(spark: SparkSession, store: str) -> DataFrame:
    """The stored rows of the latest run for each report and cutoff."""
    rows = read_stored(spark, f"{store}/rows", HISTORY_SCHEMA)
    latest = latest_runs(read_stored(spark, f"{store}/files", FILES_SCHEMA))
    return rows.join(latest, ["report", "run_id"], "left_semi").select(*HISTORY_SCHEMA.names)
