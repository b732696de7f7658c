"""Restartable backfill of the daily reports over many run instants.

Reports are written to ``{out}/reports/as_of_key=...`` with dynamic partition
overwrite, so re-running an instant replaces whatever a stopped attempt left.
An instant counts as finished only after its marker row is appended to
``{out}/_completed``; on restart finished instants are skipped. Instants run in
batches: each batch is one plan (one scan of the facts for all its windows).
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchpulse.functions.windows import DEFAULT_CUTOFF_HOUR, WINDOW_NAMES, as_utc
from pitchpulse.plans.daily_run import LEDGER_SCHEMA, _league_names
from pitchpulse.plans.reports import backfill_reports
from pitchpulse.sources.stored import read_stored
from pitchpulse.sources.tables import Tables

COMPLETED_SCHEMA = T.StructType(
    [T.StructField("as_of", T.TimestampType()), T.StructField("finished_at", T.TimestampType())]
)


def as_of_key(ts: datetime) -> str:
    return as_utc(ts).strftime("%Y%m%dT%H%M%SZ")


def completed_instants(spark: SparkSession, out: str) -> set[datetime]:
    """Instants whose reports were fully written (one marker row each)."""
    rows = read_stored(spark, f"{out}/_completed", COMPLETED_SCHEMA).select("as_of").distinct().collect()
    return {as_utc(r[0]) for r in rows}


def run_backfill(
    spark: SparkSession,
    tables: Tables,
    as_of_values: list[datetime],
    out_dir: str,
    batch_size: int = 7,
    cutoff_hour: int = DEFAULT_CUTOFF_HOUR,
    run_id: str = "backfill",
) -> DataFrame:
    """Write the reports of every pending instant; return all written report rows."""
    out = out_dir.rstrip("/")
    done = completed_instants(spark, out)
    pending = sorted({as_utc(a) for a in as_of_values} - done)
    leagues = _league_names(tables)
    reports = [f"{lg}_{w}" for lg in leagues for w in WINDOW_NAMES]
    step = 0
    for i in range(0, len(pending), batch_size):
        batch = pending[i : i + batch_size]
        t0 = time.perf_counter()
        rows = backfill_reports(tables, batch, cutoff_hour)
        keyed = rows.withColumn("as_of_key", F.date_format("as_of", "yyyyMMdd'T'HHmmss'Z'"))
        keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of_key").parquet(f"{out}/reports")
        written = read_stored(spark, f"{out}/reports", keyed.schema).where(
            F.col("as_of_key").isin(*[as_of_key(a) for a in batch])
        )
        # (instant, report) counts: at most len(batch) * number of reports rows.
        counts = {(as_utc(r[0]), r[1]): r[2] for r in written.groupBy("as_of", "report").count().collect()}
        secs = round((time.perf_counter() - t0) / max(len(batch) * len(reports), 1), 3)
        now = datetime.now(timezone.utc)
        ledger = []
        for a in batch:
            for name in reports:
                step += 1
                ledger.append((f"{run_id}:{as_of_key(a)}", now, True, step, name, True, secs,
                               int(counts.get((a, name), 0)), ""))
        spark.createDataFrame(ledger, LEDGER_SCHEMA).write.mode("append").parquet(f"{out}/run_steps")
        spark.createDataFrame([(a, now) for a in batch], COMPLETED_SCHEMA).write.mode("append").parquet(
            f"{out}/_completed"
        )
    row_schema = backfill_reports(tables, sorted(done | set(pending))[:1], cutoff_hour).schema
    schema = T.StructType([*row_schema.fields, T.StructField("as_of_key", T.StringType())])
    return read_stored(spark, f"{out}/reports", schema).drop("as_of_key")
