"""Run ledger health and report audits.

The step ledger has one row per step of a report run (run_id, step_order,
name, ok, seconds, rows, error, db_connected). Identical repeated rows are
copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.functions.windows import WINDOW_NAMES
from pitchpulse.operators.metrics import COUNT_COLUMNS
from pitchpulse.operators.stats import discrete_percentiles

HEALTH_COLUMNS = ["run_id", "run_ts", "status", "failed_steps", "empty_steps", "step_count", "total_rows"]


def distinct_steps(run_steps: DataFrame) -> DataFrame:
    """One row per (run_id, step_order): repeated ledger rows are identical copies."""
    cols = [c for c in run_steps.columns if c not in ("run_id", "step_order")]
    return run_steps.groupBy("run_id", "step_order").agg(*[F.any_value(c).alias(c) for c in cols])


def run_health(run_steps: DataFrame) -> DataFrame:
    """Classify each run: FAILED (not connected, or a failed step), WARNING (an empty step) or OK."""
    steps = distinct_steps(run_steps)
    step = F.struct("step_order", "name")
    per_run = steps.groupBy("run_id").agg(
        F.max("run_ts").alias("run_ts"),
        F.bool_and("db_connected").alias("_connected"),
        F.array_sort(F.collect_list(F.when(~F.col("ok"), step))).alias("_failed"),
        F.array_sort(F.collect_list(F.when(F.col("ok") & (F.col("rows") == 0), step))).alias("_empty"),
        F.count(F.lit(1)).cast("int").alias("step_count"),
        F.sum("rows").cast("bigint").alias("total_rows"),
    )
    failed = F.transform("_failed", lambda s: s["name"])
    empty = F.transform("_empty", lambda s: s["name"])
    status = (
        F.when(~F.col("_connected"), F.lit("FAILED"))
        .when(F.size("_failed") > 0, F.lit("FAILED"))
        .when(F.size("_empty") > 0, F.lit("WARNING"))
        .otherwise(F.lit("OK"))
    )
    return per_run.select(
        "run_id", "run_ts", status.alias("status"), failed.alias("failed_steps"), empty.alias("empty_steps"),
        "step_count", "total_rows",
    )


def step_duration_profile(run_steps: DataFrame) -> DataFrame:
    """Per step name: outcome counts and the mean, 95th percentile and maximum duration of ok steps."""
    steps = distinct_steps(run_steps)
    counts = steps.groupBy("name").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok") & (F.col("rows") == 0)).alias("empty"),
        F.avg(F.when(F.col("ok"), F.col("seconds"))).alias("mean_seconds"),
    )
    ok = steps.where(F.col("ok")).select("name", "seconds")
    pct = discrete_percentiles(ok, ["name"], "seconds", {"p95_seconds": 0.95}).select(
        "name", "p95_seconds", F.col("max").alias("max_seconds")
    )
    return counts.join(pct, "name", "left").select(
        "name", "steps", "failed", "empty", "mean_seconds", "p95_seconds", "max_seconds"
    )


def zero_activity_flag(df: DataFrame) -> F.Column:
    """True when the count columns present sum to 0 (NULL as 0); never true if none exist."""
    present = [c for c in COUNT_COLUMNS if c in df.columns]
    if not present:
        return F.lit(False)
    total = F.lit(0).cast("bigint")
    for c in present:
        total = total + F.coalesce(F.col(c).cast("bigint"), F.lit(0))
    return total == 0


def expected_reports(leagues: DataFrame) -> DataFrame:
    """One row per report of a run: every league crossed with both windows."""
    return leagues.select(
        F.explode(F.array(*[F.concat(F.col("league"), F.lit("_" + w)) for w in WINDOW_NAMES])).alias("report")
    )


def report_audit(reports: DataFrame, leagues: DataFrame, sample: int = 10) -> DataFrame:
    """Per report: rows, zero-activity rows, the first ``sample`` distinct teams of those rows, truncation.

    Report order is team ascending (NULL last), so the first distinct teams
    are the smallest team names.
    """
    flagged = reports.withColumn("_zero", zero_activity_flag(reports))
    sizes = flagged.groupBy("report").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_zero").alias("zero_rows")
    )
    zero_teams = (
        flagged.where(F.col("_zero") & F.col("team_name").isNotNull())
        .groupBy("report", "team_name")
        .agg(F.lit(1).alias("_one"))
    )
    ranked = zero_teams.withColumn("_r", F.row_number().over(Window.partitionBy("report").orderBy("team_name")))
    sampled = ranked.where(F.col("_r") <= sample).groupBy("report").agg(
        F.array_sort(F.collect_list("team_name")).alias("zero_teams")
    )
    out = expected_reports(leagues).join(sizes, "report", "left").join(sampled, "report", "left")
    teams = F.coalesce(F.col("zero_teams"), F.array().cast("array<string>"))
    zero = F.coalesce(F.col("zero_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "report",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        zero.alias("zero_rows"),
        teams.alias("zero_teams"),
        ((zero > F.size(teams)) & (F.size(teams) > 0)).alias("truncated"),
    )


def report_profile(reports: DataFrame, leagues: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL team names of each report (0 for empty reports)."""
    sizes = reports.groupBy("report").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("team_name").alias("teams")
    )
    out = expected_reports(leagues).join(sizes, "report", "left")
    return out.select(
        "report",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("teams"), F.lit(0)).cast("bigint").alias("teams"),
    )
