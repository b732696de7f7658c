"""Graph jobs against brute force, and approximate jobs against the exact answers."""

from __future__ import annotations

import math


import numpy as np
from pyspark.sql import functions as F
from pitchpulse.operators.approx import heavy_hitters
from pitchpulse.operators.graph import connected_components, pagerank

EDGES = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (4, 5, 7), (6, 7, 1), (7, 8, 2), (8, 9, 5), (1, 9, 1)]


def _edges(spark):
    return spark.createDataFrame(EDGES, "entity_a bigint, entity_b bigint, tweets bigint")


def test_components_match_union_find(spark):
    got = {r.entity_id: (r.component_id, r.component_size) for r in connected_components(_edges(spark)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in EDGES:
        parent[find(a)] = find(b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    got = {r.entity_id: r.rank for r in pagerank(_edges(spark), tol=1e-13).collect()}
    nodes = sorted({a for a, _, _ in EDGES} | {b for _, b, _ in EDGES})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, t in EDGES:
        w[idx[a], idx[b]] += t
        w[idx[b], idx[a]] += t
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * (p.T @ r)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for n in nodes:
        assert math.isclose(got[n], r[idx[n]], rel_tol=1e-6)


def test_pagerank_needs_few_iterations(spark, monkeypatch):
    # A star passes its ranks to and fro: plain iterations shrink the error by the damping only.
    star = spark.createDataFrame([(1, leaf, 1) for leaf in range(2, 12)], ["entity_a", "entity_b", "tweets"])
    saved, checkpoint = [], type(star).checkpoint
    monkeypatch.setattr(type(star), "checkpoint", lambda df, *args: saved.append(1) or checkpoint(df, *args))
    ranks = {r.entity_id: r.rank for r in pagerank(star, check_every=4, checkpoint_every=4).collect()}
    hub = (0.15 / 11 + 0.85 * 10 * 0.15 / 11) / (1 - 0.85**2)
    assert math.isclose(ranks[1], hub, rel_tol=1e-5)
    assert 4 * (len(saved) - 2) <= 32  # besides the edges and the first ranks, every fourth iteration is saved


def test_heavy_hitters_bounds(tables):
    links = tables.links
    total = links.count()
    exact = {r.entity_id: r[1] for r in links.groupBy("entity_id").count().collect()}
    got = {r.entity_id: r.links for r in heavy_hitters(links, 0.01).collect()}
    for e, n in exact.items():
        if n >= 0.01 * total:
            assert e in got
        if n < 0.009 * total:
            assert e not in got
    assert all(abs(got[e] - exact[e]) <= 0.001 * total for e in got)


def test_forecast_beats_seasonal_baseline(tables):
    from pitchpulse.operators.forecast import forecast_days, mention_forecast
    from pitchpulse.operators.series import entity_daily_series

    test_days, _ = forecast_days(tables)
    daily = {(r.entity_id, r.day): r.mentions for r in entity_daily_series(tables).collect()}
    preds = mention_forecast(tables).collect()
    assert preds and all(r.predicted >= 0 for r in preds)
    assert {r.day for r in preds} == set(test_days)
    from datetime import timedelta

    err = base = 0.0
    for r in preds:
        actual = daily.get((r.entity_id, r.day), 0)
        last_week = r.day - timedelta(days=7 * math.ceil(((r.day - test_days[0]).days + 1) / 7))
        err += abs(r.predicted - actual)
        base += abs(daily.get((r.entity_id, last_week), 0) - actual)
    assert err <= base


def test_unique_authors_within_five_percent(tables):
    from pitchpulse.operators.reach import approx_unique_authors, entity_tweet_authors

    exact = {r.entity_id: r[1] for r in entity_tweet_authors(tables).groupBy("entity_id").agg(
        F.count_distinct("author_id")).collect()}
    got = {r.entity_id: r.authors for r in approx_unique_authors(tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_sentiment_shift_matches_brute_force(spark):
    from pitchpulse.operators.facts import mention_facts
    from pitchpulse.operators.series import sentiment_shift
    from pitchpulse.sources.tables import load_tables
    from tests.conftest import data_dir

    small = load_tables(spark, data_dir("sf0.001"))
    known = {r.id for r in small.entities.select("id").collect()}
    facts = [r for r in mention_facts(small).collect() if r.tweet_date is not None and r.entity_id in known]
    days = sorted({r.tweet_day for r in facts}, reverse=True)
    now, before = set(days[:7]), set(days[7:14])
    labels = {}
    for r in facts:
        p = "now" if r.tweet_day in now else "before" if r.tweet_day in before else None
        if p:
            labels.setdefault((r.entity_id, p), {})[r.label_id] = r.sentiment
    want = {}
    for e in {k[0] for k in labels}:
        if (e, "now") in labels and (e, "before") in labels:
            bal = {p: (sum(s == "positive" for s in labels[(e, p)].values())
                       - sum(s == "negative" for s in labels[(e, p)].values())) / len(labels[(e, p)])
                   for p in ("now", "before")}
            want[e] = (len(labels[(e, "now")]), len(labels[(e, "before")]), bal["now"] - bal["before"])
    got = {r.entity_id: (r.mentions_now, r.mentions_before, r.shift) for r in sentiment_shift(small).collect()}
    assert got.keys() == want.keys()
    for e, (a, b, s) in want.items():
        assert got[e][:2] == (a, b) and math.isclose(got[e][2], s, abs_tol=1e-12)


def test_anomalies_match_brute_force_and_catch_a_spike(spark):
    from collections import defaultdict
    from datetime import timedelta

    from pitchpulse.operators.facts import mention_facts
    from pitchpulse.operators.forecast import mention_anomalies
    from pitchpulse.sources.tables import SCHEMAS, load_tables
    from tests.conftest import data_dir

    small = load_tables(spark, data_dir("sf0.001"))
    # made-up burst: 40 extra labelled mentions of one entity within one hour
    ent = small.entities.agg(F.min("id")).first()[0]
    t0 = small.tweets.agg(F.max("tweet_date")).first()[0].replace(minute=0, second=0, microsecond=0)
    t0 = t0 - timedelta(days=3)
    base_id = 10**12
    tw = [(base_id + i, t0 + timedelta(minutes=i), 0, 0, 0, 1, "en", t0) for i in range(40)]
    ln = [(base_id + i, base_id + i, ent, t0) for i in range(40)]
    lb = [(base_id + i, base_id + i, "positive", 0.5, "m", t0) for i in range(40)]
    spiked = small.replace(
        vw_tweets=small.tweets.unionByName(spark.createDataFrame(tw, SCHEMAS["vw_tweets"])),
        tweet_about_entities=small.links.unionByName(spark.createDataFrame(ln, SCHEMAS["tweet_about_entities"])),
        twitter_sentiments=small.labels.unionByName(spark.createDataFrame(lb, SCHEMAS["twitter_sentiments"])),
    )
    got = {(r.entity_id, r.hour): (r.mentions, r.expected, r.z_score) for r in mention_anomalies(spiked).collect()}
    assert (ent, t0) in got

    known = {r.id for r in spiked.entities.select("id").collect()}
    labels = defaultdict(set)
    for r in mention_facts(spiked).collect():
        if r.tweet_date is not None and r.entity_id in known:
            labels[(r.entity_id, r.tweet_date.replace(minute=0, second=0, microsecond=0))].add(r.label_id)
    counts = {k: len(v) for k, v in labels.items()}
    hours = [h for _, h in counts]
    weeks = max(2.0, (max(hours) - min(hours)).total_seconds() / (7 * 24 * 3600.0))
    sx, sxx = defaultdict(float), defaultdict(float)
    for (e, h), m in counts.items():
        sx[(e, h.weekday(), h.hour)] += m
        sxx[(e, h.weekday(), h.hour)] += m * m
    want = {}
    for (e, h), m in counts.items():
        key = (e, h.weekday(), h.hour)
        mean = (sx[key] - m) / (weeks - 1)
        z = (m - mean) / math.sqrt(max((sxx[key] - m * m) / (weeks - 1) - mean * mean, 0.0) + 1.0)
        if z >= 4.0 and m >= 5:
            want[(e, h)] = (m, mean, z)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][2], want[k][2], rel_tol=1e-9)
