"""Roster files over time, dated and merged reports. All names are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pitchpulse.operators.roster_history import roster_history
from pitchpulse.plans.merged_reports import merged_entity_reports
from pitchpulse.plans.reports import REPORT_COLUMNS, backfill_reports, daily_league_reports, dated_roster_reports
from tests.conftest import AS_OF, assert_same_rows, spark_rows

DELIVERY = "id long, league string, delivered_at timestamp, team_name string, player_name string"


def _day(n):
    return datetime(2025, 9, 1, tzinfo=timezone.utc) + timedelta(days=n)


def test_a_player_who_leaves_and_returns_has_two_periods(spark):
    files = [
        [("Reds", "Ann"), ("Blues", "Bo")],
        [(" reds", "ANN "), ("Blues", None)],
        [("Greens", "Cy")],
        [("Reds", "Ann"), ("Greens", "Cy"), ("Reds", "Cy")],
        [("Blues", "Ann"), (None, "Cy")],
    ]
    rows = [(10 * d + i, "x", _day(d), *r) for d, f in enumerate(files) for i, r in enumerate(f)]
    got = roster_history(spark.createDataFrame(rows, DELIVERY))
    day = lambda n: None if n is None else _day(n).replace(tzinfo=None)
    want = [
        ("x", "ann", "reds", "Reds", day(0), day(2)), ("x", "ann", "reds", "Reds", day(3), day(4)), ("x", "ann", "blues", "Blues", day(4), None),
        ("x", "bo", "blues", "Blues", day(0), day(1)), ("x", "cy", "greens", "Greens", day(2), day(3)), ("x", "cy", "reds", "Reds", day(3), day(4)),
    ]
    assert_same_rows(spark_rows(got), want)
    assert roster_history(spark.createDataFrame([], DELIVERY)).count() == 0


def test_each_report_uses_the_latest_roster_before_it(tables):
    instants = [datetime(2025, 8, 1, 12, tzinfo=timezone.utc), *(AS_OF - timedelta(days=14 * n) for n in range(3))]
    got = dated_roster_reports(tables, instants).cache()
    for instant in instants:
        known = tables.roster_deliveries.where(F.col("delivered_at") <= F.lit(instant))
        last = known.groupBy("league").agg(F.max("delivered_at").alias("delivered_at"))
        roster = known.join(last, ["league", "delivered_at"]).withColumnRenamed("id", "row_order")
        want = backfill_reports(tables.replace(lineups=roster), [instant])
        assert_same_rows(spark_rows(got.where(F.col("as_of") == F.lit(instant))), spark_rows(want))
    assert got.select("as_of").distinct().count() == 3


def test_a_later_delivery_changes_no_earlier_report(tables):
    instants = [AS_OF - timedelta(days=14), AS_OF]
    later = tables.roster_deliveries.where("id % 2 = 0").withColumns(
        {"id": F.col("id") + 10**9, "delivered_at": F.lit(AS_OF - timedelta(days=1)).cast("timestamp")}
    )
    changed = tables.replace(roster_deliveries=tables.roster_deliveries.unionByName(later))
    before, after = (dated_roster_reports(t, instants).where(F.col("as_of") < F.lit(AS_OF)) for t in (tables, changed))
    assert_same_rows(spark_rows(after), spark_rows(before))


def test_merged_reports_keep_all_mentions(tables):
    daily = daily_league_reports(tables, AS_OF).cache()
    merged = merged_entity_reports(tables, AS_OF).cache()
    total = lambda df: spark_rows(df.groupBy("report").agg(F.sum("total_mentions"), F.sum("total_likes")))
    assert_same_rows(total(merged), total(daily))
    alone = merged.where(F.size("entity_ids") == 1).select("report", *REPORT_COLUMNS)
    ids = merged.where(F.size("entity_ids") == 1).select("report", "entity_id")
    assert_same_rows(spark_rows(alone), spark_rows(daily.join(ids, ["report", "entity_id"]).select(alone.columns)))


def test_a_tweet_linked_to_two_ids_of_a_person_counts_once(tables):
    daily = daily_league_reports(tables, AS_OF).where("lower(entity_type) != 'team'")
    person = daily.orderBy(F.desc("tweet_count"), "report").first()
    twin = tables.entities.where(F.col("id") == person.entity_id).withColumns({"id": F.lit(10**12), "name": F.upper("name")})
    links = tables.links.where(F.col("entity_id") == person.entity_id).withColumns({"id": F.col("id") + 10**12, "entity_id": F.lit(10**12)})
    labels = tables.labels.withColumns({"id": F.col("id") + 10**12, "tweet_about_entity_id": F.col("tweet_about_entity_id") + 10**12})
    doubled = tables.replace(
        entities=tables.entities.unionByName(twin), tweet_about_entities=tables.links.unionByName(links), twitter_sentiments=tables.labels.unionByName(labels)
    )
    rows = merged_entity_reports(doubled, AS_OF).where((F.col("report") == person.report) & F.array_contains("entity_ids", person.entity_id)).collect()
    assert len(rows) == 1 and 10**12 in rows[0].entity_ids
    single = merged_entity_reports(tables, AS_OF).where((F.col("report") == person.report) & F.array_contains("entity_ids", person.entity_id)).first()
    assert rows[0].tweet_count == single.tweet_count
    assert rows[0].total_mentions == single.total_mentions + person.total_mentions
