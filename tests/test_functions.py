"""Scalar builders: Python-compatible rounding, windows, match keys and tag parsing."""

from __future__ import annotations

import random
from datetime import timezone

from pyspark.sql import functions as F

from pitchpulse.functions.keys import match_key
from pitchpulse.functions.rounding import py_round
from pitchpulse.functions.tags import first_tag, other_tags, tags_array

UTC = timezone.utc


def test_rounding_known_cases(spark):
    df = spark.createDataFrame([(2.675, 2), (0.0625, 3), (0.0125, 3), (0.125, 2), (-2.675, 2)], "x double, d int")
    out = {}
    for d in (2, 3):
        rows = df.where(F.col("d") == d).select("x", py_round("x", d).alias("r")).collect()
        out.update({(r.x, d): r.r for r in rows})
    assert out[(2.675, 2)] == 2.67
    assert out[(0.0625, 3)] == 0.062
    assert out[(0.0125, 3)] == 0.013
    assert out[(0.125, 2)] == 0.12
    assert out[(-2.675, 2)] == -2.67


def test_rounding_matches_python_on_ratios(spark):
    rng = random.Random(11)
    ratios = [a / b for a, b in ((rng.randint(-5000, 5000), rng.randint(1, 4000)) for _ in range(20000))]
    decimals = [rng.randint(0, 10**6) / 10**rng.randint(1, 6) for _ in range(5000)]
    values = ratios + decimals + [x / 1000 for x in range(0, 3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for d in (2, 3):
        rows = df.select("x", py_round("x", d).alias("r")).collect()
        bad = [(r.x, r.r) for r in rows if r.r != round(r.x, d)]
        assert not bad, bad[:5]


def test_match_key_strips_unicode_space_only_at_edges(spark):
    # made-up names for the test: NBSP, tab, U+001F separator, NFD accent
    names = ["  Ana  Álvarez\t", "\x1fBEN ROE　", "Ana Álvarez", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(match_key("n").alias("k")).collect()
    keys = [r.k for r in rows]
    assert keys[0] == "ana  álvarez"
    assert keys[1] == "ben roe"
    assert keys[2] == "ana álvarez" and keys[2] != keys[0].replace("  ", " ")
    assert keys[3] is None
    assert keys == [None if n is None else n.strip().lower() for n in names]


def test_tag_parsing(spark):
    tags = ["[]", "[null]", "[7]", '{"a":1}', '["Caf\\u00e9 FC", 3, "Bundesliga", null]', "oops", None]
    df = spark.createDataFrame([(t,) for t in tags], "tags string")
    rows = df.select(first_tag("tags").alias("f"), tags_array("tags").isNotNull().alias("p"),
                     other_tags("tags").alias("o")).collect()
    assert [r.f for r in rows] == [None, None, "7", None, "Café FC", None, None]
    assert [r.p for r in rows] == [True, True, True, False, True, False, False]
    assert rows[4].o == ["Bundesliga"]
    assert rows[0].o == []
