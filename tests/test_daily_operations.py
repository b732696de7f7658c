"""Daily runs from roster files, deliveries to run again, erasure and briefings. All inputs are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pitchpulse.operators.facts import mention_facts
from pitchpulse.operators.watchlist import live_watchlist_metrics, match_briefing, pregame_snapshot
from pitchpulse.plans.daily_run import run_daily
from pitchpulse.plans.delivery import redo_instants, report_delivery_gaps, write_redo_list
from pitchpulse.plans.erasure import ErasureIncomplete, erase_authors, most_active_authors
from pitchpulse.plans.reports import REPORT_COLUMNS, daily_league_reports
from pitchpulse.sources.tables import SCHEMAS, conform
from tests.conftest import AS_OF, assert_same_rows, spark_rows


def test_one_bad_roster_file_fails_only_its_league(spark, tables, tmp_path):
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    names = tables.lineups.where("league = 'bundesliga'").orderBy("row_order").collect()
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    good.write_text("\n".join(["﻿Team, PLAYER ", *(f"{quoted(r.team_name)},{quoted(r.player_name)}" for r in names)]), encoding="utf-8")
    bad.write_text("Team;Shirt\nReds;7\n")
    outcome = run_daily(spark, tables, str(tmp_path / "run"), AS_OF, "r1", roster_files={"bundesliga": str(good), "champions_league": str(bad)})
    want = daily_league_reports(tables, AS_OF).where("league = 'bundesliga'")
    assert_same_rows(spark_rows(outcome.reports.select("report", *REPORT_COLUMNS)), spark_rows(want))
    assert {r.name: r.ok for r in outcome.ledger.collect()} == {
        "bundesliga_cumulative": True, "bundesliga_trailing_24h": True, "champions_league_cumulative": False, "champions_league_trailing_24h": False,
    }
    trace = "\n".join(r.value for r in spark.read.text(f"{tmp_path}/run/errors/champions_league_cumulative_r1").collect())
    assert "Traceback" in trace and "lacks player_name" in trace


def test_tags_may_be_a_list_of_texts(spark):
    texts = spark.createDataFrame([(1, ["FC Übermut", "Bundesliga"]), (2, None), (3, [])], "id long, tags array<string>")
    columns = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["entities"].fields[1:] if f.name != "tags"}
    got = {r.id: r.tags for r in conform(texts.withColumns(columns), "entities").collect()}
    assert got == {1: '["FC Übermut","Bundesliga"]', 2: None, 3: "[]"}


def test_undelivered_cutoffs_become_run_instants(spark, tmp_path):
    at = lambda day: datetime(2025, 10, day, 12, tzinfo=timezone.utc)
    step = lambda run, day, name, ok, rows: (run, at(day), True, 1, name, ok, 1.0, rows, "")
    steps = [
        step("a", 1, "x_cumulative", True, 5), step("a", 1, "x_trailing_24h", True, 2), step("b", 2, "x_cumulative", False, 0),
        step("c", 2, "x_cumulative", True, 0), step("c", 2, "x_cumulative", True, 0), step("d", 4, "db_connect", False, 0),
    ]
    schema = "run_id string, run_ts timestamp, db_connected boolean, step_order int, name string, ok boolean, seconds double, rows long, error string"
    gaps = report_delivery_gaps(spark.createDataFrame(steps, schema), spark.createDataFrame([("x",)], "league string"))
    got = {(r.cutoff.day, r.report[2:]): (r.status, r.attempts, r.run_id) for r in gaps.collect()}
    assert got == {
        (1, "cumulative"): ("delivered", 1, "a"), (1, "trailing_24h"): ("delivered", 1, "a"),
        (2, "cumulative"): ("empty", 2, "c"), (2, "trailing_24h"): ("failed", 2, None),
        (3, "cumulative"): ("missing", 0, None), (3, "trailing_24h"): ("missing", 0, None),
        (4, "cumulative"): ("failed", 1, None), (4, "trailing_24h"): ("failed", 1, None),
    }
    write_redo_list(gaps, str(tmp_path / "redo"))
    assert redo_instants(spark, str(tmp_path / "redo")) == [datetime(2025, 10, d, 9, tzinfo=timezone.utc) for d in (2, 3, 4)]


def test_erasure_leaves_nothing_of_an_author(spark, tables, tmp_path):
    authors = most_active_authors(tables, 3)
    erased = erase_authors(tables, authors, str(tmp_path / "once"), mention_facts(tables))
    removed = {r["table"]: r["n"] for r in erased.groupBy("table").agg(F.sum("rows").alias("n")).collect()}
    rest = {name: spark.read.parquet(f"{tmp_path}/once/{name}.parquet") for name in removed}
    assert all(removed[name] + rest[name].count() == tables[name].count() for name in removed)
    remaining = tables.replace(**rest)
    assert_same_rows(spark_rows(mention_facts(remaining)), spark_rows(spark.read.parquet(f"{tmp_path}/once/mention_facts").select(mention_facts(tables).columns)))
    assert erase_authors(remaining, authors, str(tmp_path / "twice")).count() == 0


def test_erasure_fails_if_a_stored_fact_stays(spark, tables, tmp_path, monkeypatch):
    facts = mention_facts(tables)
    monkeypatch.setattr(type(facts), "join", lambda self, *a, _join=type(facts).join: self if a[-1] == "left_anti" and "tweet_day" in self.columns else _join(self, *a))
    with pytest.raises(ErasureIncomplete):
        erase_authors(tables, most_active_authors(tables, 1), str(tmp_path / "left"), facts)


def test_briefing_extends_the_pregame_snapshot(tables):
    ids = tables.watchlist.where("list_name = 'pregame'")
    briefing = match_briefing(tables, ids, AS_OF)
    snapshot = pregame_snapshot(tables, AS_OF)
    assert_same_rows(spark_rows(briefing.select(snapshot.columns)), spark_rows(snapshot))
    live = live_watchlist_metrics(tables, AS_OF, "pregame").select("entity_id", F.col("mentions_count").cast("long"))
    assert_same_rows(spark_rows(briefing.select("entity_id", "total_mentions")), spark_rows(live))
    quiet = briefing.where("total_mentions = 0").select("interest_rate", "hype_score").distinct().collect()
    assert quiet in ([], [(15.0, 15.0)])
