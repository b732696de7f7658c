"""Run health classification and report audits on small made-up ledgers and reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pitchpulse.operators.quality import report_audit, report_profile, run_health, step_duration_profile
from pitchpulse.sources.tables import SCHEMAS

TS = datetime(2025, 10, 1, 9, tzinfo=timezone.utc)


def test_health_priorities(spark):
    rows = [
        # run a: not connected -> FAILED even though its one step is ok
        ("a", TS, False, 1, "db_connect", True, 0.1, 5, ""),
        # run b: a failed step and an empty one -> FAILED, both named
        ("b", TS, True, 1, "r1", False, 1.0, 0, "boom"),
        ("b", TS, True, 2, "r2", True, 1.0, 0, ""),
        # run c: an empty ok step -> WARNING; the repeated row counts once
        ("c", TS, True, 2, "r2", True, 1.0, 0, ""),
        ("c", TS, True, 1, "r1", True, 1.0, 7, ""),
        ("c", TS, True, 1, "r1", True, 1.0, 7, ""),
        # run d: all fine -> OK
        ("d", TS, True, 1, "r1", True, 2.0, 3, ""),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["run_steps"])
    out = {r.run_id: r for r in run_health(df).collect()}
    assert out["a"].status == "FAILED"
    assert (out["b"].status, out["b"].failed_steps, out["b"].empty_steps) == ("FAILED", ["r1"], ["r2"])
    assert (out["c"].status, out["c"].step_count, out["c"].total_rows) == ("WARNING", 2, 7)
    assert (out["d"].status, out["d"].failed_steps, out["d"].empty_steps) == ("OK", [], [])
    prof = {r.name: r for r in step_duration_profile(df).collect()}
    assert prof["r1"].failed == 1 and prof["r2"].empty == 2


def _report_rows(spark, report, teams):
    cols = ("report string, team_name string, entity_id bigint, total_mentions bigint, positive_mentions bigint, "
            "negative_mentions bigint, neutral_mentions bigint, total_retweets bigint, total_likes bigint, "
            "total_replies bigint, tweet_count bigint")
    return spark.createDataFrame([(report, t, i, 0, 0, 0, 0, 0, 0, None, 0) for i, t in enumerate(teams)], cols)


def test_audit_truncation(spark):
    leagues = spark.createDataFrame([("x", ["%x%"]), ("y", ["%y%"])], SCHEMAS["leagues"])
    twelve = _report_rows(spark, "x_cumulative", [f"Team {i:02d}" for i in range(12)])
    two = _report_rows(spark, "y_cumulative", ["Solo", "Solo"])
    audit = {r.report: r for r in report_audit(twelve.unionByName(two), leagues).collect()}
    x = audit["x_cumulative"]
    assert (x.rows, x.zero_rows, len(x.zero_teams), x.truncated) == (12, 12, 10, True)
    assert x.zero_teams == [f"Team {i:02d}" for i in range(10)]
    y = audit["y_cumulative"]
    assert (y.zero_rows, y.zero_teams, y.truncated) == (2, ["Solo"], True)
    assert (audit["x_trailing_24h"].rows, audit["x_trailing_24h"].truncated) == (0, False)
    prof = {r.report: (r.rows, r.teams) for r in report_profile(twelve.unionByName(two), leagues).collect()}
    assert prof == {"x_cumulative": (12, 12), "y_cumulative": (2, 1), "x_trailing_24h": (0, 0),
                    "y_trailing_24h": (0, 0)}
