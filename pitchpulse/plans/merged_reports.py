"""League reports in which a person or team stored under several ids appears once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.functions.names import person_key
from pitchpulse.functions.windows import DEFAULT_CUTOFF_HOUR, report_windows
from pitchpulse.operators.metrics import add_hype_score, add_interest_metrics
from pitchpulse.operators.rollup import label_window_facts, rollup_rows, totals_by
from pitchpulse.operators.roster import clean_roster, roster_flags
from pitchpulse.operators.segments import segment_membership
from pitchpulse.plans.reports import REPORT_COLUMNS, report_name
from pitchpulse.sources.tables import Tables

MERGED_COLUMNS = ["report", *REPORT_COLUMNS[:2], "entity_ids", *REPORT_COLUMNS[2:]]


def reported_entities(tables: Tables) -> DataFrame:
    """Entities that each league's roster lets into its reports, with ``group_id``: the smallest id of the same name.

    Teams and other entities never share a group, and an entity without a name is alone.
    """
    members = roster_flags(segment_membership(tables.entities, tables.leagues), clean_roster(tables.lineups))
    kept = members.where("_keep").withColumn("_name", person_key("entity_name"))
    same = Window.partitionBy("league", "_name", "_is_team", F.when(F.col("_name").isNull(), F.col("entity_id")))
    return kept.withColumn("group_id", F.min("entity_id").over(same)).drop("_keep", "_is_team", "_name")


def merged_entity_reports(tables: Tables, as_of: datetime, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> DataFrame:
    """The daily reports with one row for each group of ids that name the same person or team.

    Counts and scores are those of all the group's facts together, so a tweet linked
    to two of its ids counts once. ``entity_ids`` has the ids with facts in the
    window; the smallest lends the row its id, name, type and team.
    """
    windows = report_windows(as_of, cutoff_hour)
    entities = reported_entities(tables)
    facts = label_window_facts(tables, windows).join(entities.select("league", "entity_id", "group_id"), "entity_id")
    ids = F.array_sort(F.collect_set("entity_id")).alias("entity_ids")
    totals = totals_by(facts, "wid", "league", "group_id", extra=(ids,)).drop("group_id")
    named = totals.withColumn("entity_id", F.col("entity_ids")[0]).join(entities.drop("group_id"), ["league", "entity_id"])
    scored = add_hype_score(add_interest_metrics(rollup_rows(named, tables, windows, "entity_ids")))
    return scored.withColumn("report", report_name(F.col("league"), F.col("window"))).select(*MERGED_COLUMNS)
