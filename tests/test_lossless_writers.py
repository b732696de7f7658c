"""Writers keep finished output, accept empty results and leave nothing stale behind."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pitchpulse.operators.segments import segment_membership
from pitchpulse.plans.backfill import run_backfill
from pitchpulse.plans.writers import write_mention_facts, write_validated_sources
from pitchpulse.sources.tables import from_frames, load_tables
from tests.conftest import data_dir

MODE = "spark.sql.sources.partitionOverwriteMode"
NOON = datetime(2025, 10, 28, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def small(spark):
    return load_tables(spark, data_dir("sf0.001"))


@pytest.fixture
def default_session(spark):
    before = spark.conf.get(MODE)
    spark.conf.set(MODE, "static")
    yield spark
    spark.conf.set(MODE, before)


def _with(tables, **frames):
    names = ("entities", "vw_tweets", "tweet_about_entities", "twitter_sentiments", "lineups", "leagues", "watchlist", "run_steps")
    return from_frames(tables.spark, **{n: frames.get(n, tables[n]) for n in names})


def test_backfill_keeps_finished_instants(default_session, small, tmp_path):
    instants = [NOON + timedelta(days=i) for i in range(2)]
    rows = run_backfill(default_session, small, instants, str(tmp_path), batch_size=1)
    assert rows.select("as_of").distinct().count() == 2
    assert run_backfill(default_session, small, instants, str(tmp_path)).count() == rows.count()


def test_backfill_without_rows(default_session, small, tmp_path):
    assert run_backfill(default_session, small, [datetime(2001, 1, 1, tzinfo=timezone.utc)], str(tmp_path)).count() == 0


def test_clean_sources_leave_no_quarantine(default_session, small, tmp_path):
    assert write_validated_sources(small, str(tmp_path)).count() > 0
    links = small.links.join(small.tweets.select(F.col("id").alias("tweet_id")).distinct(), "tweet_id", "left_semi")
    links = links.join(small.entities.select(F.col("id").alias("entity_id")), "entity_id", "left_semi")
    labels = small.labels.join(links.select(F.col("id").alias("tweet_about_entity_id")), "tweet_about_entity_id", "left_semi")
    clean = _with(small, vw_tweets=small.tweets.where("tweet_date IS NOT NULL"), tweet_about_entities=links, twitter_sentiments=labels)
    links_left = write_validated_sources(clean, str(tmp_path)).where("table <> 'tweet_about_entities'")
    assert links_left.count() == 0


def test_full_fact_write_drops_days_without_facts(spark, small, tmp_path):
    write_mention_facts(small, str(tmp_path))
    cut = F.lit("2025-10-15").cast("timestamp")
    write_mention_facts(_with(small, vw_tweets=small.tweets.where(F.col("tweet_date") < cut)), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).where(F.col("tweet_date") >= cut).count() == 0


def spark_rows(df):
    return sorted(tuple(r) for r in df.select("entity_id", "hour", "mentions", "baseline").collect())
