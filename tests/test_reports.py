"""The report family against its plain-form DuckDB SQL at sf0.01."""

from __future__ import annotations

from pyspark.sql import functions as F
from pitchpulse.plans.reports import (
    daily_league_reports,
    reports_as_known_at,
)
from tests.conftest import AS_OF


def _bundesliga(tables):
    return tables.leagues.where(F.col("league") == "bundesliga")


def test_known_at_after_all_ingestion_equals_final(tables):
    from datetime import datetime, timezone

    late = datetime(2030, 1, 1, tzinfo=timezone.utc)
    final = daily_league_reports(tables, AS_OF)
    # windows follow as_of, so compare the restricted sources at the same windows
    from pitchpulse.plans.reports import as_known_at

    known = daily_league_reports(as_known_at(tables, late), AS_OF)
    assert final.exceptAll(known).count() == 0 and known.exceptAll(final).count() == 0
    assert reports_as_known_at(tables, AS_OF).count() <= final.count() + 1000


def test_report_diff_names_changes(tables):
    from pitchpulse.plans.window_audits import report_diff

    new = daily_league_reports(tables, AS_OF).cache()
    first, second = [(r.report, r.entity_id) for r in new.orderBy("report", "entity_id").limit(2).collect()]
    is_first = (F.col("report") == first[0]) & (F.col("entity_id") == first[1])
    is_second = (F.col("report") == second[0]) & (F.col("entity_id") == second[1])
    old = (
        new.where(~is_second)
        .withColumn("total_likes", F.when(is_first, F.col("total_likes") + 1).otherwise(F.col("total_likes")))
        .withColumn("team_name", F.when(is_first, F.lit(None)).otherwise(F.col("team_name")))
    )
    extra = new.where(is_first).withColumn("entity_id", F.lit(-1).cast("bigint"))
    old = old.unionByName(extra)
    diff = {(r.report, r.entity_id): (r.change, r.changed_columns) for r in report_diff(old, new).collect()}
    assert diff == {
        first: ("changed", ["team_name", "total_likes"]),
        second: ("added", []),
        (first[0], -1): ("removed", []),
    }
