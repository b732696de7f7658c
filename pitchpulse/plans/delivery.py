"""Which due reports the run ledger shows as delivered, and which cutoffs to run again."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchpulse.functions.windows import DEFAULT_CUTOFF_HOUR, WINDOW_NAMES, cutoff_of

DELIVERED, EMPTY, FAILED, MISSING = "delivered", "empty", "failed", "missing"


def report_delivery_gaps(run_steps: DataFrame, leagues: DataFrame, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> DataFrame:
    """Every report due at each daily cutoff between the first and last run, with what the runs made of it.

    ``delivered``: a run wrote it with rows. ``empty``: only without rows.
    ``failed``: runs tried, none succeeded. ``missing``: no run for the cutoff.
    ``run_id`` names the latest run that gave the status, for the first two.
    """
    steps = run_steps.withColumn("cutoff", cutoff_of(F.col("run_ts"), cutoff_hour))
    day = F.expr("INTERVAL '24' HOUR")
    calendar = steps.agg(F.min("cutoff").alias("a"), F.max("cutoff").alias("b")).where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", day)).alias("cutoff")
    )
    windows = F.explode(F.array(*map(F.lit, WINDOW_NAMES)))
    reports = leagues.select("league", windows.alias("w")).select(F.concat_ws("_", "league", "w").alias("report")).distinct()
    due = calendar.join(F.broadcast(reports))  # a handful of reports for each day
    attempts = steps.groupBy("cutoff").agg(F.count_distinct("run_id").alias("attempts"))
    run = F.struct("run_ts", "run_id")
    made = steps.where("ok").groupBy("cutoff", F.col("name").alias("report")).agg(
        F.max(F.when(F.col("rows") > 0, run)).alias("full"), F.max(run).alias("any")
    )
    status = (
        F.when(F.col("full").isNotNull(), DELIVERED).when(F.col("any").isNotNull(), EMPTY)
        .when(F.col("attempts") > 0, FAILED).otherwise(MISSING)
    )
    return due.join(attempts, "cutoff", "left").join(made, ["cutoff", "report"], "left").select(
        "cutoff", "report", status.alias("status"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("full", "any")["run_id"].alias("run_id"),
    )


def write_redo_list(gaps: DataFrame, path: str) -> None:
    """Store the cutoffs with a report that is not delivered, as run instants for a backfill."""
    gaps.where(F.col("status") != DELIVERED).select(F.col("cutoff").alias("as_of")).distinct().write.mode("overwrite").parquet(path)


def redo_instants(spark: SparkSession, path: str) -> list[datetime]:
    """The stored run instants, at most one a day, for :func:`pitchpulse.plans.backfill.run_backfill`."""
    seconds = spark.read.parquet(path).select(F.unix_seconds("as_of").alias("s")).collect()
    return sorted(datetime.fromtimestamp(r["s"], timezone.utc) for r in seconds)


#: Windows of every run in the ledger (cutoff 09:00 UTC), in DuckDB's dialect.
REPORT_WINDOWS_SQL = """
WITH ends AS (
    SELECT DISTINCT run_ts AS as_of, date_trunc('day', run_ts AT TIME ZONE 'UTC' - INTERVAL 9 HOUR) + INTERVAL 9 HOUR AS e FROM run_steps
),
w AS (
    SELECT as_of, 'trailing_24h' AS name, e - INTERVAL 24 HOUR AS s, e FROM ends
    UNION ALL
    SELECT as_of, 'cumulative', e::DATE - ((isodow(e) + 2) % 7 + 7)::INTEGER + INTERVAL '19 hours 30 minutes', e FROM ends
)
SELECT as_of, name, s AT TIME ZONE 'UTC', (s + (e - s) / 2) AT TIME ZONE 'UTC', e AT TIME ZONE 'UTC' FROM w
"""

#: Delivery status of every due report, in DuckDB's dialect.
DELIVERY_GAPS_SQL = """
WITH steps AS (
    SELECT *, (date_trunc('day', run_ts AT TIME ZONE 'UTC' - INTERVAL 9 HOUR) + INTERVAL 9 HOUR) AT TIME ZONE 'UTC' AS cutoff FROM run_steps
),
due AS (
    SELECT unnest(generate_series(min(cutoff), max(cutoff), INTERVAL 24 HOUR)) AS cutoff, league || '_' || w AS report
    FROM steps, leagues, (VALUES ('cumulative'), ('trailing_24h')) v(w) GROUP BY league, w
),
joined AS (
    SELECT d.cutoff, d.report, s.run_id, s.run_ts, s.name = d.report AND s.ok AS made, s.rows > 0 AS filled
    FROM due d LEFT JOIN steps s ON s.cutoff = d.cutoff
)
SELECT cutoff, report,
       CASE WHEN bool_or(made AND filled) THEN 'delivered' WHEN bool_or(made) THEN 'empty' WHEN count(run_id) > 0 THEN 'failed' ELSE 'missing' END,
       count(DISTINCT run_id),
       coalesce(max((run_ts, run_id)) FILTER (made AND filled), max((run_ts, run_id)) FILTER (made))[2]
FROM joined GROUP BY cutoff, report
"""
