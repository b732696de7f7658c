"""League attention reports.

A report is the entity rollup of one league segment over one window, scored
with the interest metrics and the hype score, stamped with league and window
bounds, and reconciled against the league roster. All reports of a run (every
league crossed with both windows) come from one plan: the facts are scanned and
joined once and the league and window are grouping keys, not a job loop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.functions.windows import (
    DEFAULT_CUTOFF_HOUR,
    ReportWindow,
    as_utc,
    report_windows,
    window_by_name,
)
from pitchpulse.operators.metrics import INTEREST_COLUMNS, add_hype_score, add_interest_metrics
from pitchpulse.operators.rollup import ROLLUP_COLUMNS, segment_rollup
from pitchpulse.operators.roster import clean_roster, roster_flags
from pitchpulse.operators.roster_history import BY_DELIVERY, delivered_rosters, with_roster_in_force
from pitchpulse.operators.segments import segment_membership
from pitchpulse.sources.tables import Tables

REPORT_COLUMNS = [*ROLLUP_COLUMNS, *INTEREST_COLUMNS, "hype_score", "league", "window_start_utc", "window_end_utc"]


def report_name(league: F.Column, window: F.Column) -> F.Column:
    return F.concat(league, F.lit("_"), window)


def scored_rollup(
    tables: Tables, windows: list[ReportWindow], segments: DataFrame | None = None, members: DataFrame | None = None
) -> DataFrame:
    """Rollup rows of every segment and window with interest and hype scores."""
    segments = tables.leagues if segments is None else segments
    return add_hype_score(add_interest_metrics(segment_rollup(tables, segments, windows, members)))


def reconciled(rows: DataFrame, tables: Tables) -> DataFrame:
    """Apply each league's roster to rollup rows or segment members (team override, then filter)."""
    flagged = roster_flags(rows, clean_roster(tables.lineups), typed=True)
    return flagged.where(F.col("_keep")).drop("_keep", "_is_team")


def report_rows(tables: Tables, windows: list[ReportWindow], segments: DataFrame | None = None) -> DataFrame:
    """Final report rows for all segments and windows, with as_of, window and report name.

    The roster depends on the entity alone, so it is applied to the members, before their totals.
    """
    members = reconciled(segment_membership(tables.entities, tables.leagues if segments is None else segments), tables)
    rows = scored_rollup(tables, windows, segments, members)
    return rows.withColumn("report", report_name(F.col("league"), F.col("window")))


def order_report(df: DataFrame) -> DataFrame:
    """Team ascending with NULL last, mentions descending, entity id for ties."""
    return df.orderBy(F.asc_nulls_last("team_name"), F.desc("total_mentions"), F.asc("entity_id"))


def league_report(
    tables: Tables,
    league: str,
    window: str,
    as_of: datetime,
    cutoff_hour: int = DEFAULT_CUTOFF_HOUR,
) -> DataFrame:
    """One league's 24-column report for one window, ordered as published."""
    w = window_by_name(as_of, window, cutoff_hour)
    segments = tables.leagues.where(F.col("league") == F.lit(league))
    return order_report(report_rows(tables, [w], segments).select(*REPORT_COLUMNS))


def daily_league_reports(
    tables: Tables, as_of: datetime, cutoff_hour: int = DEFAULT_CUTOFF_HOUR
) -> DataFrame:
    """Every league crossed with both windows of one run, with the report name first."""
    rows = report_rows(tables, report_windows(as_of, cutoff_hour))
    return rows.select("report", *REPORT_COLUMNS)


def backfill_reports(
    tables: Tables, as_of_values: list[datetime], cutoff_hour: int = DEFAULT_CUTOFF_HOUR
) -> DataFrame:
    """The daily reports of many run instants in one plan, keyed by as_of.

    Each as_of is computed on its own terms: a tweet counts in every window
    that covers it, whichever run the window belongs to.
    """
    windows = [w for a in sorted({as_utc(a) for a in as_of_values}) for w in report_windows(a, cutoff_hour)]
    rows = report_rows(tables, windows)
    return rows.select("as_of", "report", *REPORT_COLUMNS)


def dated_roster_reports(
    tables: Tables, as_of_values: list[datetime], cutoff_hour: int = DEFAULT_CUTOFF_HOUR
) -> DataFrame:
    """The daily reports of many run instants, each with the roster in force at the time.

    That is the league's latest delivery at or before as_of, so a later delivery
    never changes an earlier report. Before a league's first delivery its reports
    have no rows.
    """
    windows = [w for a in sorted({as_utc(a) for a in as_of_values}) for w in report_windows(a, cutoff_hour)]
    scored = with_roster_in_force(scored_rollup(tables, windows), tables.roster_deliveries)
    rows = roster_flags(scored, delivered_rosters(tables.roster_deliveries), by=BY_DELIVERY).where("_keep")
    return rows.withColumn("report", report_name(F.col("league"), F.col("window"))).select("as_of", "report", *REPORT_COLUMNS)


def as_known_at(tables: Tables, as_of: datetime) -> Tables:
    """The fact sources restricted to what had arrived by ``as_of``.

    Tweet rows by ``ingested_at``, links by ``linked_at`` and labels by
    ``scored_at``; entities, leagues and line-ups are used whole.
    """
    ts = F.lit(as_utc(as_of)).cast("timestamp")
    return tables.replace(
        vw_tweets=tables.tweets.where(F.col("ingested_at") <= ts),
        tweet_about_entities=tables.links.where(F.col("linked_at") <= ts),
        twitter_sentiments=tables.labels.where(F.col("scored_at") <= ts),
    )


def reports_as_known_at(
    tables: Tables, as_of: datetime, cutoff_hour: int = DEFAULT_CUTOFF_HOUR
) -> DataFrame:
    """The daily reports exactly as a run at ``as_of`` could have computed them."""
    return daily_league_reports(as_known_at(tables, as_of), as_of, cutoff_hour)


def zero_activity_rows(tables: Tables, as_of: datetime, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> DataFrame:
    """Qualifying segment members without any activity in a window of the run.

    Every member of every segment is paired with both windows; its rollup
    counts (0 when it has no facts) must all be zero. Reports built from inner
    joins never contain such rows, which is what this audit shows.
    """
    from pitchpulse.operators.quality import zero_activity_flag
    from pitchpulse.operators.rollup import entity_window_totals

    windows = report_windows(as_of, cutoff_hour)
    members = segment_membership(tables.entities, tables.leagues)
    names = F.array(*[F.struct(F.lit(i).alias("wid"), F.lit(w.window).alias("window")) for i, w in enumerate(windows)])
    paired = members.select("league", "entity_id", "team_name", F.explode(names).alias("w")).select(
        "league", "entity_id", "team_name", "w.wid", "w.window"
    )
    totals = entity_window_totals(tables, windows, members.select("entity_id").distinct())
    j = paired.join(totals, ["wid", "entity_id"], "left")
    return j.where(zero_activity_flag(j)).select("league", "window", "entity_id", "team_name")


def roster_coverage(tables: Tables, as_of: datetime, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> DataFrame:
    """Each rostered player key: the entity ids carrying that name and their cumulative-report mentions."""
    from pitchpulse.functions.keys import match_key

    keys = clean_roster(tables.lineups).select("league", "player_key").distinct()
    ents = tables.entities.select(F.col("id").alias("entity_id"), match_key("name").alias("player_key")).where(
        F.col("player_key").isNotNull()
    )
    cum = [w for w in report_windows(as_of, cutoff_hour) if w.window == "cumulative"]
    reported = report_rows(tables, cum).select("league", "entity_id", "total_mentions")
    j = keys.join(ents, "player_key", "left").join(reported, ["league", "entity_id"], "left")
    return j.groupBy("league", "player_key").agg(
        F.array_sort(F.collect_list("entity_id")).alias("entity_ids"),
        F.coalesce(F.sum("total_mentions"), F.lit(0)).cast("bigint").alias("reported_mentions"),
    )
