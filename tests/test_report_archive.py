"""The history of report files. All files are made up for the tests."""

from __future__ import annotations

import pytest

from pitchpulse.cli import main
from pitchpulse.plans.archive import HISTORY_SCHEMA, add_report_files, report_history

MORNING, NOON, LATE = "20251030_100000", "20251030_120000", "20251031_085959"
ODD = ' Ann "The, Fox"\nLee '


@pytest.fixture
def folder(tmp_path):
    def write(name, text, day="a"):
        path = tmp_path / "in" / day / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        return path.parent.parent

    quoted = '"' + ODD.replace('"', '""') + '"'
    write(f"süper lig+1_week_{MORNING}.csv", f"entity_name,entity_id,total_mentions\n{quoted},7,3\nBo,8,\n")
    write(f"süper lig+1_week_{NOON}.csv", f"﻿Total_Mentions,entity_id,hype_score,note,entity_name\r\n5.0,9007199254740993,1.5,x,{quoted}\r\n,8,,,\"\"\r\n", "b")
    write(f"cup_{MORNING}.csv", "entity_id\n1\n")
    write(f"cup_{LATE}.csv", "entity_id\n", "b")
    write(f"cup_{NOON}_error.txt", "entity_id\n5\n", "b")
    write("cup_20259999_100000.csv", "entity_id\n6\n", "b")
    write("notes.csv", "entity_id\n7\n", "b")
    return tmp_path


def _rows(df):
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in HISTORY_SCHEMA]
    return sorted((r.report, r.run_id, r.entity_id, r.entity_name, r.total_mentions, r.hype_score) for r in df.collect())


NEWEST = [("süper lig+1_week", NOON, 8, None, None, None), ("süper lig+1_week", NOON, 9007199254740993, ODD, 5, 1.5)]


def test_the_latest_run_counts_even_without_rows(spark, folder):
    assert _rows(add_report_files(spark, f"{folder}/in", f"{folder}/store")) == NEWEST


@pytest.mark.parametrize("order", ["ab", "ba", "abab"])
def test_order_and_repetition_make_no_difference(spark, folder, order):
    for day in order:
        history = add_report_files(spark, f"{folder}/in/{day}", f"{folder}/store")
    assert _rows(history) == NEWEST


def test_earlier_run_counts_until_a_later_one_arrives(spark, folder):
    got = _rows(add_report_files(spark, f"{folder}/in/a", f"{folder}/store"))
    assert got == [("cup", MORNING, 1, None, None, None), ("süper lig+1_week", MORNING, 7, ODD, 3, None), ("süper lig+1_week", MORNING, 8, "Bo", None, None)]


def test_the_command_adds_a_folder(spark, folder):
    assert main(["archive", "--source", f"{folder}/in", "--out", f"{folder}/store"]) == 0
    assert _rows(report_history(spark, f"{folder}/store")) == NEWEST
