"""Named queries over a folder of source tables, with default run parameters.

Every function takes ``(spark, base)`` where ``base`` is a folder holding
``entities.parquet``, ``vw_tweets.parquet`` and the other relations, and returns
a lazy DataFrame. Parameters such as the run instant, league and window have
defaults so each query can be run as is; the underlying operators take them
explicitly.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pitchpulse.operators.metrics import add_interest_metrics
from pitchpulse.operators.rollup import ROLLUP_COLUMNS, entity_rollup as _entity_rollup
from pitchpulse.operators.rollup import period_comparison as _period_comparison
from pitchpulse.operators.segments import segments_from_patterns
from pitchpulse.plans import reports as rp
from pitchpulse.session import checkpoint_ready
from pitchpulse.sources.tables import Tables, load_tables

# Run instant used when none is given: a Thursday noon, so the cumulative
# window is the longest one (Friday 19:30 twelve days earlier to 09:00).
DEFAULT_AS_OF = datetime(2025, 10, 30, 12, 0, tzinfo=timezone.utc)
DEFAULT_LEAGUE = "bundesliga"
DEFAULT_PATTERN = "%Bundesliga%"


def _tables(spark: SparkSession, base: str) -> Tables:
    return load_tables(spark, base)


def _new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own on shared storage for what one run of a job writes."""
    return f"{checkpoint_ready(spark)}/{job}-{uuid4().hex}"


def _league_segments(t: Tables, league: str) -> DataFrame:
    return t.leagues.where(F.col("league") == F.lit(league))


# ---------------------------------------------------------------- reports


def daily_league_reports(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The reports that a daily run writes: all leagues and both windows, with the report name."""
    from pitchpulse.plans.daily_run import run_daily

    return run_daily(spark, _tables(spark, base), _new_folder(spark, "daily"), as_of).reports.select("report", *rp.REPORT_COLUMNS)


def backfill_days(t: Tables) -> list[datetime]:
    """12:00 UTC of every day covered by the tweet view (two scalars reach the driver)."""
    lo, hi = t.tweets.agg(F.min(F.to_date("tweet_date")), F.max(F.to_date("tweet_date"))).first()
    if lo is None:
        return []
    return [
        datetime(d.year, d.month, d.day, 12, tzinfo=timezone.utc)
        for d in (lo + timedelta(days=i) for i in range((hi - lo).days + 1))
    ]


def report_backfill(spark: SparkSession, base: str, as_of_values: list[datetime] | None = None) -> DataFrame:
    """The daily reports that a backfill writes for every day of the data (or the given run instants)."""
    from pitchpulse.plans.backfill import run_backfill

    t = _tables(spark, base)
    values = backfill_days(t) if as_of_values is None else as_of_values
    return run_backfill(spark, t, values, _new_folder(spark, "backfill"), batch_size=max(len(values), 1))


def report_as_known_at(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily reports as a run at ``as_of`` saw the data."""
    return rp.reports_as_known_at(_tables(spark, base), as_of)


# ---------------------------------------------------------------- rosters


def roster_load(spark: SparkSession, base: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """One league's cleaned roster rows with match keys."""
    from pitchpulse.operators.roster import roster_load as _load

    return _load(_tables(spark, base).lineups, league)


def roster_transfer_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Players listed for more than one team, with the winning team."""
    from pitchpulse.operators.roster import clean_roster, transfer_conflicts

    return transfer_conflicts(clean_roster(_tables(spark, base).lineups))


def roster_coverage(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rostered players against entity ids and the league's cumulative report."""
    return rp.roster_coverage(_tables(spark, base), as_of)


# ---------------------------------------------------------------- watchlists


def pregame_snapshot(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Attributes of the entities on the pregame watchlist, stamped with the run instant."""
    from pitchpulse.operators.watchlist import pregame_snapshot as _snap

    return _snap(_tables(spark, base), as_of)


def live_post_snapshot(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live/post-match watchlist snapshot with zero placeholder activity columns."""
    from pitchpulse.operators.watchlist import live_post_snapshot as _snap

    return _snap(_tables(spark, base), as_of)


def live_watchlist_metrics(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live/post-match watchlist snapshot with the last 24 hours' real activity."""
    from pitchpulse.operators.watchlist import live_watchlist_metrics as _snap

    return _snap(_tables(spark, base), as_of)


def day_ticks(day_start: datetime) -> list[datetime]:
    """The 24 whole hours of one UTC day."""
    return [day_start + timedelta(hours=h) for h in range(24)]


def hourly_watchlist_snapshots(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The pregame and live_post snapshots that the hourly runner writes for the run's day."""
    from pitchpulse.plans.writers import read_hourly_snapshots, run_hourly_snapshots

    day = as_of.astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    out = _new_folder(spark, "snapshots")
    run_hourly_snapshots(_tables(spark, base), day_ticks(day), out)
    return read_hourly_snapshots(spark, out)


# ---------------------------------------------------------------- run health and audits


def run_health_alerts(spark: SparkSession, base: str) -> DataFrame:
    """FAILED, WARNING or OK per run of the step ledger, with the steps behind it."""
    from pitchpulse.operators.quality import run_health

    return run_health(_tables(spark, base).run_steps)


def step_duration_profile(spark: SparkSession, base: str) -> DataFrame:
    """Outcome counts and duration statistics per step name of the ledger."""
    from pitchpulse.operators.quality import step_duration_profile as _profile

    return _profile(_tables(spark, base).run_steps)


def report_audit_summary(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per report of a run: rows, zero-activity rows and a sample of their teams."""
    from pitchpulse.operators.quality import report_audit

    t = _tables(spark, base)
    return report_audit(rp.daily_league_reports(t, as_of), t.leagues)


def report_profile(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per report of a run: rows and distinct teams after the roster filter."""
    from pitchpulse.operators.quality import report_profile as _profile

    t = _tables(spark, base)
    return _profile(rp.daily_league_reports(t, as_of), t.leagues)


def zero_activity_rows(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Qualifying segment members without any activity in a window of the run."""
    return rp.zero_activity_rows(_tables(spark, base), as_of)


# ---------------------------------------------------------------- source audits


def source_load_validated(spark: SparkSession, base: str) -> DataFrame:
    """Source rows that a validated load sets aside, with their reasons."""
    from pitchpulse.plans.writers import write_validated_sources

    return write_validated_sources(_tables(spark, base), _new_folder(spark, "validated")).select("table", "id", "reason")


def mention_facts(spark: SparkSession, base: str) -> DataFrame:
    """The stored fact table, one row per label and tweet snapshot."""
    from pitchpulse.operators.facts import FACT_COLUMNS
    from pitchpulse.plans.writers import write_mention_facts

    out = _new_folder(spark, "facts")
    write_mention_facts(_tables(spark, base), out)
    return spark.read.parquet(out).select(*FACT_COLUMNS)


def tweet_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The latest crawl of every tweet, as merged into the stored current-state table."""
    from pitchpulse.plans.writers import merge_tweet_snapshots

    return merge_tweet_snapshots(spark, None, _tables(spark, base).tweets, _new_folder(spark, "tweets"))


def segment_membership(spark: SparkSession, base: str) -> DataFrame:
    """Which entities each league segment covers and the team each counts for."""
    from pitchpulse.operators.segments import segment_membership as _members

    t = _tables(spark, base)
    return _members(t.entities, t.leagues)


def late_arrival_audit(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per league and window: counted labels that arrived after the run instant."""
    from pitchpulse.plans.window_audits import late_arrivals

    return late_arrivals(_tables(spark, base), as_of)


def report_run_diff(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows a run reported that differ from the reports recomputed from final data."""
    from pitchpulse.plans.window_audits import run_diff

    return run_diff(_tables(spark, base), as_of)


# ---------------------------------------------------------------- analyses


def league_leaderboard(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The k most mentioned entities of every report of a run."""
    from pitchpulse.operators.analytics import leaderboard

    return leaderboard(daily_league_reports(spark, base, as_of), k)


def entity_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily mentions by class, tweets and engagement per entity over all history."""
    from pitchpulse.operators.series import entity_daily_series as _series

    return _series(_tables(spark, base))


def league_daily_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Daily mentions and sentiment balance of each league segment."""
    from pitchpulse.operators.series import league_daily_sentiment as _series

    return _series(_tables(spark, base))


def hour_of_week_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mentions per league by UTC weekday and hour, with their share of the league."""
    from pitchpulse.operators.series import hour_of_week_profile as _profile

    return _profile(_tables(spark, base))


def engagement_percentiles(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Exact per-tweet engagement percentiles per league and window."""
    from pitchpulse.plans.window_audits import engagement_percentiles as _pct

    return _pct(_tables(spark, base), as_of)


def author_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Each entity's most active author and that author's share of its tweets."""
    from pitchpulse.operators.reach import author_concentration as _conc

    return _conc(_tables(spark, base))


def comention_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Entity pairs named in the same tweets, with the number of such tweets."""
    from pitchpulse.operators.reach import comention_pairs as _pairs

    return _pairs(_tables(spark, base))


# ---------------------------------------------------------------- approximate, graph, forecasting


def approx_unique_authors(spark: SparkSession, base: str) -> DataFrame:
    """Sketch estimate of the distinct authors writing about each entity."""
    from pitchpulse.operators.reach import approx_unique_authors as _authors

    return _authors(_tables(spark, base))


def approx_engagement_quantiles(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sketch-based engagement percentiles per league and window."""
    from pitchpulse.plans.window_audits import approx_engagement_percentiles

    return approx_engagement_percentiles(_tables(spark, base), as_of)


def approx_heavy_hitters(spark: SparkSession, base: str, phi: float = 0.01) -> DataFrame:
    """Entities holding at least a given share of all links, with link counts."""
    from pitchpulse.operators.approx import heavy_hitters

    return heavy_hitters(_tables(spark, base).links, phi)


def comention_components(spark: SparkSession, base: str, min_tweets: int = 25) -> DataFrame:
    """Clusters of entities connected by strong co-mention ties."""
    from pitchpulse.operators.graph import comention_components as _cc

    return _cc(_tables(spark, base), min_tweets)


def comention_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of entities in the weighted co-mention graph."""
    from pitchpulse.operators.graph import comention_rank as _rank

    return _rank(_tables(spark, base))


def mention_volume_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Predicted daily mentions per entity for the last seven fact days."""
    from pitchpulse.operators.forecast import mention_forecast

    return mention_forecast(_tables(spark, base))


def mention_anomaly_detection(spark: SparkSession, base: str) -> DataFrame:
    """Entity-hours whose mentions stand far above that hour of week's usual count."""
    from pitchpulse.operators.forecast import mention_anomalies

    return mention_anomalies(_tables(spark, base))


def entity_sentiment_shift(spark: SparkSession, base: str) -> DataFrame:
    """Change of each entity's sentiment balance between its latest two fact weeks."""
    from pitchpulse.operators.series import sentiment_shift

    return sentiment_shift(_tables(spark, base))


# ---------------------------------------------------------------- rosters over time, deliveries and erasure


def roster_history(spark: SparkSession, base: str) -> DataFrame:
    """Dated periods of who played for which team, from successive roster files."""
    from pitchpulse.operators.roster_history import roster_history as _history

    return _history(_tables(spark, base).roster_deliveries)


def dated_roster_reports(spark: SparkSession, base: str, as_of_values: list[datetime] | None = None) -> DataFrame:
    """The daily reports of every day of the data, each with the roster in force on that day."""
    t = _tables(spark, base)
    return rp.dated_roster_reports(t, backfill_days(t) if as_of_values is None else as_of_values)


def merged_entity_reports(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The daily reports with one row per person or team, whatever number of ids it has."""
    from pitchpulse.plans.merged_reports import merged_entity_reports as _merged

    return _merged(_tables(spark, base), as_of)


def author_erasure(spark: SparkSession, base: str, authors: int = 10) -> DataFrame:
    """Rows removed with the most active authors; the remaining tables and facts are written to a new folder."""
    from pitchpulse.operators.facts import mention_facts as _facts
    from pitchpulse.plans.erasure import erase_authors, most_active_authors

    t = _tables(spark, base)
    return erase_authors(t, most_active_authors(t, authors), _new_folder(spark, "erasure"), _facts(t))


def report_delivery_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Delivery status of every due report; the cutoffs to run again are stored for the backfill."""
    from pitchpulse.plans.delivery import report_delivery_gaps as _gaps, write_redo_list

    t = _tables(spark, base)
    gaps = _gaps(t.run_steps, t.leagues)
    write_redo_list(gaps, f"{_new_folder(spark, 'redo')}/instants")
    return gaps


def match_briefing(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pre-match snapshot with current scores for a list of entity ids, here those of the pregame list."""
    from pitchpulse.operators.watchlist import match_briefing as _briefing

    t = _tables(spark, base)
    return _briefing(t, t.watchlist.where(F.col("list_name") == "pregame").select("entity_id"), as_of)


def watchlist_activity_history(spark: SparkSession, base: str) -> DataFrame:
    """Activity of every watchlisted entity over the 24 hours before each full hour."""
    from pitchpulse.operators.activity_history import watchlist_activity_history as _history

    return _history(_tables(spark, base))


def sentiment_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """How labels on the same mentions move from one sentiment model version to another."""
    from pitchpulse.operators.label_versions import sentiment_model_comparison as _comparison

    return _comparison(_tables(spark, base).labels)


def transfer_impact(spark: SparkSession, base: str) -> DataFrame:
    """Mentions and sentiment of every transferred player in the week before and after the move."""
    from pitchpulse.operators.transfers import transfer_impact as _impact

    return _impact(_tables(spark, base))


def attention_cube(spark: SparkSession, base: str) -> DataFrame:
    """Mentions, reach and engagement by league, country, language and day, with all subtotals."""
    from pitchpulse.operators.cube import attention_cube as _cube

    return _cube(_tables(spark, base))


def roster_name_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """The entities that roster players with unmatched spellings may be."""
    from pitchpulse.operators.name_suggestions import roster_name_suggestions as _suggestions

    return _suggestions(_tables(spark, base))
