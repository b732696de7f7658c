"""The daily report run: compute, write, record, audit and classify.

1. Load the sources with schema checks. A failure here is recorded as one
   failed ``load_sources`` step (not connected) and the run stops. With roster
   files, each league's file is read and stored first; a league whose file is
   missing or rejected fails in its own reports only.
2. Compute every league x window report in one plan and write it once as a
   Parquet table partitioned by report -- the run's durable result, which also
   cuts lineage so later steps never recompute the fact joins.
3. Per report: write a header CSV output named ``{report}_{run_id}`` and
   append a ledger step (ok, seconds, rows, error). A report with no rows still
   gets a step. If the combined plan fails, each report is recomputed on its
   own so one failing report does not stop the others. Every failure's full trace
   is kept as text, ``errors/{report}_{run_id}``.
4. Audit the reports and classify the run from its ledger rows.
"""

from __future__ import annotations

import time
import traceback
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchpulse.functions.windows import DEFAULT_CUTOFF_HOUR, WINDOW_NAMES, as_utc, report_windows
from pitchpulse.operators.quality import report_audit, run_health
from pitchpulse.plans.reports import REPORT_COLUMNS, report_rows
from pitchpulse.sources.stored import EXACT_CSV
from pitchpulse.sources.roster_csv import RosterFileError, read_roster_csv
from pitchpulse.sources.tables import SCHEMAS, Tables, load_tables

LEDGER_SCHEMA = SCHEMAS["run_steps"]
REPORT_SOURCES = ("entities", "tweet_about_entities", "twitter_sentiments", "vw_tweets", "leagues", "lineups")


@dataclass
class RunOutcome:
    run_id: str
    reports: DataFrame | None
    reports_path: str | None
    csv_paths: dict[str, str]
    ledger: DataFrame
    audit: DataFrame | None
    health: DataFrame


def new_run_id(now: datetime | None = None) -> str:
    now = as_utc(now or datetime.now(timezone.utc))
    return now.strftime("%Y%m%d_%H%M%S-") + uuid.uuid4().hex[:10]


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV with values written exactly (no trimming), quotes doubled."""
    df.write.mode("overwrite").options(**EXACT_CSV).csv(path)


def save_trace(spark: SparkSession, exc: Exception, path: str) -> str:
    """Store an error's full trace as text and return its one-line summary for the ledger."""
    trace = "".join(traceback.format_exception(exc))
    spark.createDataFrame([(trace,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return f"{type(exc).__name__}: {exc}"


def store_rosters(spark: SparkSession, leagues: list[str], files: dict[str, str], folder: str) -> tuple[DataFrame, dict[str, Exception]]:
    """Read each league's roster file once and store its rows below ``folder``.

    Returns all rows that could be read, and the error of each league without
    a usable file.
    """
    rows, failed = spark.createDataFrame([], SCHEMAS["lineups"]), {}
    for league in leagues:
        try:
            if league not in files:
                raise RosterFileError(f"{league}: no roster file given")
            read_roster_csv(spark, files[league], league).write.mode("overwrite").parquet(f"{folder}/{league}")
            rows = rows.unionByName(spark.read.parquet(f"{folder}/{league}").select(rows.columns))
        except Exception as exc:  # the caller records it for this league and goes on with the others
            failed[league] = exc
    return rows, failed


def _league_names(tables: Tables) -> list[str]:
    return sorted(r[0] for r in tables.leagues.select("league").distinct().collect())


def _ledger(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def run_daily(
    spark: SparkSession,
    source: str | Tables,
    out_dir: str,
    as_of: datetime,
    run_id: str | None = None,
    cutoff_hour: int = DEFAULT_CUTOFF_HOUR,
    facts_path: str | None = None,
    roster_files: dict[str, str] | None = None,
) -> RunOutcome:
    """Run the daily reports for ``as_of`` and write everything below ``out_dir``.

    With ``facts_path`` (a fact table partitioned by tweet_day, see
    :func:`pitchpulse.plans.writers.write_mention_facts`) the reports read only
    the days their windows cover instead of joining the full source tables.

    ``roster_files`` (league to path of its CSV file) replaces the line-ups table.

    Outputs: ``reports/run_id=...`` (Parquet, by report), ``csv/{report}_{run_id}``
    (one CSV output per report), ``errors/{report}_{run_id}`` (traces of failed
    reports), ``run_steps`` (ledger, appended), ``audit/run_id=...`` and
    ``health/run_id=...``.
    """
    run_ts = datetime.now(timezone.utc)
    run_id = run_id or new_run_id(run_ts)
    out = out_dir.rstrip("/")
    steps: list[tuple] = []

    def step(name: str, ok: bool, seconds: float, rows: int, error: str, connected: bool = True) -> None:
        steps.append((run_id, run_ts, connected, len(steps) + 1, name, ok, round(seconds, 3), rows, error))

    t0 = time.perf_counter()
    try:
        tables = source if isinstance(source, Tables) else load_tables(spark, source)
        for name in REPORT_SOURCES if roster_files is None else REPORT_SOURCES[:-1]:
            tables[name]  # reads the file footers and checks the schema
        leagues, failed = _league_names(tables), {}
        if roster_files is not None:
            rosters, failed = store_rosters(spark, leagues, roster_files, f"{out}/rosters/run_id={run_id}")
            tables = tables.replace(lineups=rosters)
        if facts_path:
            tables = tables.with_stored_facts(spark.read.parquet(facts_path))
        windows = report_windows(as_of, cutoff_hour)
        schema = _report_schema(tables, windows)
    except Exception as exc:  # a setup failure ends the run as one failed step
        step("load_sources", False, time.perf_counter() - t0, 0, save_trace(spark, exc, f"{out}/errors/load_sources_{run_id}"), connected=False)
        return _finish(spark, out, run_id, steps, None, {}, None, None)

    names = [f"{lg}_{w}" for lg in leagues for w in WINDOW_NAMES]
    reports_path = f"{out}/reports/run_id={run_id}"
    combined_ok = True
    t_all = time.perf_counter()
    try:
        usable = tables.leagues.where(~F.col("league").isin(*failed)) if failed else tables.leagues
        report_rows(tables, windows, usable).select("report", *REPORT_COLUMNS).write.mode("overwrite").partitionBy(
            "report"
        ).parquet(reports_path)
    except Exception as exc:  # fall back to one plan per report so failures stay isolated
        combined_ok = False
        save_trace(spark, exc, f"{out}/errors/all_reports_{run_id}")
    shared = (time.perf_counter() - t_all) / max(len(names), 1)

    csv_paths: dict[str, str] = {}
    for name in names:
        t1 = time.perf_counter()
        path = f"{out}/csv/{name}_{run_id}"
        league, window = _split_report(name, leagues)
        try:
            if league in failed:
                raise failed[league]
            if combined_ok:
                df = spark.read.schema(schema).parquet(reports_path).where(
                    F.col("report") == F.lit(name)
                )
                extra = shared
            else:
                segs = tables.leagues.where(F.col("league") == F.lit(league))
                wins = [w for w in windows if w.window == window]
                df = report_rows(tables, wins, segs).select("report", *REPORT_COLUMNS)
                df.write.mode("overwrite").parquet(f"{reports_path}/report={name}")
                df = spark.read.parquet(f"{reports_path}/report={name}").withColumn("report", F.lit(name))
                extra = 0.0
            ordered = df.orderBy(F.asc_nulls_last("team_name"), F.desc("total_mentions"), "entity_id")
            write_csv(ordered.select(*REPORT_COLUMNS), path)
            n = df.count()
            csv_paths[name] = path
            step(name, True, time.perf_counter() - t1 + extra, n, "")
        except Exception as exc:  # record and continue with the next report
            step(name, False, time.perf_counter() - t1, 0, save_trace(spark, exc, f"{out}/errors/{name}_{run_id}"))

    reports = None
    if csv_paths:
        reports = spark.read.schema(schema).parquet(reports_path)
    return _finish(spark, out, run_id, steps, reports, csv_paths, reports_path, tables)


def _split_report(name: str, leagues: list[str]) -> tuple[str, str]:
    for w in WINDOW_NAMES:
        if name.endswith("_" + w) and name[: -len(w) - 1] in leagues:
            return name[: -len(w) - 1], w
    raise ValueError(f"not a report name: {name}")


def _report_schema(tables: Tables, windows) -> T.StructType:
    schema = report_rows(tables, windows).select(*REPORT_COLUMNS).schema
    return T.StructType([*schema.fields, T.StructField("report", T.StringType())])


def _finish(spark, out, run_id, steps, reports, csv_paths, reports_path, tables) -> RunOutcome:
    ledger = _ledger(spark, steps)
    ledger.write.mode("append").parquet(f"{out}/run_steps")
    audit = None
    if reports is not None and tables is not None:
        audit = report_audit(reports, tables.leagues)
        audit.write.mode("overwrite").parquet(f"{out}/audit/run_id={run_id}")
        audit = spark.read.parquet(f"{out}/audit/run_id={run_id}")
    health = run_health(ledger)
    health.write.mode("overwrite").parquet(f"{out}/health/run_id={run_id}")
    return RunOutcome(run_id, reports, reports_path, csv_paths, ledger, audit, spark.read.parquet(f"{out}/health/run_id={run_id}"))
