"""Batch jobs with side effects: the daily run, the restartable backfill, fact rewrites."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from pitchpulse.plans.backfill import completed_instants, run_backfill
from pitchpulse.plans.daily_run import run_daily
from pitchpulse.plans.reports import REPORT_COLUMNS, backfill_reports, daily_league_reports
from pitchpulse.plans.writers import write_mention_facts
from pitchpulse.operators.facts import mention_facts
from tests.conftest import AS_OF

UTC = timezone.utc


def test_daily_run_writes_reports_ledger_audit_and_health(spark, tables, tmp_path):
    out = str(tmp_path)
    r = run_daily(spark, tables, out, AS_OF, run_id="r1")
    steps = r.ledger.orderBy("step_order").collect()
    assert [s.name for s in steps] == [
        "bundesliga_cumulative", "bundesliga_trailing_24h", "champions_league_cumulative",
        "champions_league_trailing_24h",
    ]
    assert all(s.ok for s in steps)
    expected = daily_league_reports(tables, AS_OF)
    counts = {r.report: r["count"] for r in expected.groupBy("report").count().collect()}
    assert {s.name: s.rows for s in steps} == {k: counts.get(k, 0) for k in (s.name for s in steps)}
    # CSV round trip: values come back exactly, header first
    csv_path = r.csv_paths["bundesliga_cumulative"]
    back = spark.read.option("header", True).option("escape", '"').schema(
        expected.select(*REPORT_COLUMNS).schema
    ).csv(csv_path)
    want = expected.where(F.col("report") == "bundesliga_cumulative").select(*REPORT_COLUMNS)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert [x.status for x in r.health.collect()] == ["OK"]
    assert {a.report for a in r.audit.collect()} == set(counts) | {s.name for s in steps}


def test_daily_run_setup_failure_is_one_failed_step(spark, tmp_path):
    r = run_daily(spark, os.path.join(str(tmp_path), "missing"), str(tmp_path), AS_OF, run_id="bad")
    steps = r.ledger.collect()
    assert len(steps) == 1 and not steps[0].ok and not steps[0].db_connected
    assert r.health.first().status == "FAILED"


def test_backfill_resumes_and_replaces_partial_output(spark, tables, tmp_path):
    out = str(tmp_path)
    days = [datetime(2025, 10, d, 12, tzinfo=UTC) for d in (20, 21, 22)]
    run_backfill(spark, tables, days[:1], out, batch_size=1)
    assert completed_instants(spark, out) == {days[0]}
    # a stopped attempt left partial rows for the second instant, with no completion marker
    partial = backfill_reports(tables, days[1:2]).limit(3).withColumn(
        "as_of_key", F.date_format("as_of", "yyyyMMdd'T'HHmmss'Z'")
    )
    partial.write.mode("overwrite").partitionBy("as_of_key").parquet(f"{out}/reports")
    got = run_backfill(spark, tables, days, out, batch_size=2)
    want = backfill_reports(tables, days)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    ledger = spark.read.parquet(f"{out}/run_steps")
    assert ledger.count() == 3 * 4
    again = run_backfill(spark, tables, days, out)
    assert again.count() == want.count()
    assert spark.read.parquet(f"{out}/run_steps").count() == 12


def test_fact_rewrite_touches_only_new_days(spark, tables, tmp_path):
    out = os.path.join(str(tmp_path), "facts")
    write_mention_facts(tables, out)
    before = {os.path.basename(p): os.path.getmtime(p) for p in glob.glob(os.path.join(out, "tweet_day=*"))}
    days = write_mention_facts(tables, out, since=datetime(2025, 11, 5, tzinfo=UTC))
    assert days and len(days) < len(before)
    stored = spark.read.parquet(out).select(*mention_facts(tables).columns)
    assert stored.exceptAll(mention_facts(tables)).count() == 0
    assert mention_facts(tables).exceptAll(stored).count() == 0


def test_reports_from_stored_facts_equal_joined_sources(spark, tables, tmp_path):
    out = os.path.join(str(tmp_path), "facts")
    write_mention_facts(tables, out)
    stored = tables.with_stored_facts(spark.read.parquet(out))
    a = daily_league_reports(stored, AS_OF)
    b = daily_league_reports(tables, AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = a._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "tweet_day" in plan


def test_command_line_daily_run(spark, tmp_path):
    from pitchpulse.cli import main
    from tests.conftest import data_dir

    out = str(tmp_path)
    code = main(["daily", "--source", data_dir("sf0.001"), "--out", out, "--as-of", "2025-10-30T12:00:00",
                 "--run-id", "cli"])
    assert code == 0
    ledger = spark.read.parquet(os.path.join(out, "run_steps")).collect()
    assert len(ledger) == 4 and all(r.ok for r in ledger)


def test_hourly_snapshots_write_files_and_log(spark, tables, tmp_path):
    from pitchpulse.operators.watchlist import hourly_snapshots
    from pitchpulse.plans.writers import run_hourly_snapshots

    out = str(tmp_path)
    ticks = [datetime(2025, 10, 30, h, tzinfo=UTC) for h in range(3)]
    log = run_hourly_snapshots(tables, ticks, out).collect()
    assert len(log) == 6 and all(r.status == "ok" for r in log)
    counts = {(r.job, r.tick): r[2] for r in hourly_snapshots(tables, ticks).groupBy("job", "tick").count().collect()}
    for r in log:
        assert r.rows == counts.get((r.job, r.tick.replace(tzinfo=None)), counts.get((r.job, r.tick), 0))
        written = spark.read.option("header", True).csv(r.output)
        assert written.count() == r.rows
