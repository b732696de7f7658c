"""Roster CSV files with messy headers, missing-value tokens and bad inputs.

The files and names are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from pitchpulse.sources.roster_csv import RosterFileError, read_roster_csv

SEMI = "﻿ Team ;PLAYER\nAlpha FC;  ANA ÁLVAREZ\nBeta FC;Ana Álvarez\nBeta FC;Di Low\nGamma FC;\nNA;Ed Kay\n"


def _write(tmp_path, name, text):
    p = os.path.join(tmp_path, name)
    with open(p, "w", encoding="utf-8") as f:
        f.write(text)
    return p


def test_semicolon_file_with_bom(spark, tmp_path):
    p = _write(str(tmp_path), "cl.csv", SEMI)
    rows = read_roster_csv(spark, p, "champions_league").orderBy("row_order").collect()
    assert [(r.row_order, r.team_name, r.player_name) for r in rows] == [
        (1, "Alpha FC", "  ANA ÁLVAREZ"), (2, "Beta FC", "Ana Álvarez"), (3, "Beta FC", "Di Low"),
    ]
    assert rows[0].player_key == "ana álvarez"


def test_comma_file_aliases_and_quotes(spark, tmp_path):
    text = 'teamname,Player\n"Club, United",Max Mo\n"Say ""Hi"" FC",N/A\n'
    p = _write(str(tmp_path), "bl.csv", text)
    rows = read_roster_csv(spark, p, "bundesliga").collect()
    assert [(r.row_order, r.team_name, r.player_name) for r in rows] == [(1, "Club, United", "Max Mo")]


def test_rejections(spark, tmp_path):
    p = _write(str(tmp_path), "x.csv", "club,player\nA,B\n")
    with pytest.raises(RosterFileError, match="bundesliga"):
        read_roster_csv(spark, p, "bundesliga")
    with pytest.raises(RosterFileError, match="premier"):
        read_roster_csv(spark, p, "premier")
