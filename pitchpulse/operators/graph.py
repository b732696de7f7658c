"""Co-mention graph analyses: connected components and PageRank, as iterative DataFrame jobs.

Each iteration is one join of the edge list with the current node values and
one aggregation by node; a node of very high degree is spread over many tasks
by the join and combined map-side by the aggregation. Every few iterations the
state is checkpointed to the cluster's checkpoint folder, which cuts lineage
and lets a lost executor be recovered from the checkpoint rather than from the
first iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.operators.reach import comention_pairs
from pitchpulse.session import checkpoint_ready


def _both_directions(edges: DataFrame) -> DataFrame:
    a = edges.select(F.col("entity_a").alias("src"), F.col("entity_b").alias("dst"), "tweets")
    b = edges.select(F.col("entity_b").alias("src"), F.col("entity_a").alias("dst"), "tweets")
    return a.unionByName(b)


def component_labels(edges: DataFrame) -> DataFrame:
    """For every node of the undirected ``edges`` (src, dst), the smallest node that it reaches, as ``label``.

    Each round gives a node the smallest label among its own and its
    neighbours', and then the label of the node so named. The second step
    doubles the distance that labels travel, so a long chain needs few rounds.
    Rounds go on until no label changes.
    """
    checkpoint_ready(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least("src", F.min("dst")).alias("label")).checkpoint()
    while True:
        offers = both.join(labels, F.col("dst") == F.col("node")).groupBy("src").agg(F.min("label").alias("offer"))
        nearer = labels.join(offers, F.col("node") == F.col("src")).select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("near")
        )
        named = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        moved = nearer.join(named, "near").select("node", "old", F.least("near", "far").alias("label")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where(F.col("label") < F.col("old")).isEmpty():
            return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node on an edge: the smallest node id reachable from it, and the component size."""
    labels = component_labels(edges.select(F.col("entity_a").alias("src"), F.col("entity_b").alias("dst")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("entity_id"), F.col("label").alias("component_id"), "component_size"
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    check_every: int = 4,
    checkpoint_every: int = 20,
) -> DataFrame:
    """PageRank of the undirected weighted graph; ranks sum to 1.

    rank(v) = (1 - d)/n + d * sum_u rank(u) * w(u, v) / W(u), iterated from the
    nodes' shares of all weight until no rank changes by more than ``tol`` of itself.
    As the graph is undirected, the step has real eigenvalues between -d and d, so each
    iteration can go further in the direction of the last ones (Chebyshev acceleration):
    less than a third of the plain iterations reach the same ranks. A few iterations
    are chained lazily, then cached and checked; every ``checkpoint_every``
    iterations the ranks are checkpointed to cut lineage.
    """
    checkpoint_ready(edges.sparkSession)
    directed = _both_directions(edges)
    out_w = directed.groupBy("src").agg(F.sum("tweets").alias("_w"))
    links = directed.join(out_w, "src").select("src", "dst", (F.col("tweets") / F.col("_w")).alias("p"))
    # A row without p hands a node's own ranks on, so an iteration stays one join and one aggregation.
    norm = links.unionByName(out_w.select("src", F.col("src").alias("dst"), F.lit(None).cast("double").alias("p"))).checkpoint()
    n, total = out_w.agg(F.count(F.lit(1)), F.sum("_w")).first()
    if n == 0:
        return out_w.select(F.col("src").alias("entity_id"), F.lit(0.0).alias("rank"))
    share = F.col("_w") / F.lit(total)
    ranks = out_w.select(F.col("src").alias("node"), share.alias("rank"), share.alias("before")).checkpoint()
    base = (1.0 - damping) / n
    weight = 1.0
    cached: DataFrame | None = None
    for i in count(1):
        own = F.col("p").isNull()
        received = norm.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in"),
            F.max(F.when(own, F.col("rank"))).alias("_rank"),
            F.max(F.when(own, F.col("before"))).alias("_before"),
        )
        plain = F.lit(base) + F.lit(damping) * F.col("_in")
        new = received.select(
            "node", (F.lit(weight) * (plain - F.col("_before")) + F.col("_before")).alias("rank"), F.col("_rank").alias("before")
        )
        weight = 1.0 / (1.0 - damping**2 * weight / (2.0 if i == 1 else 4.0))
        ranks = new.checkpoint() if i % checkpoint_every == 0 else new.persist() if i % check_every == 0 else new
        if i % check_every == 0 or i % checkpoint_every == 0:
            delta = ranks.agg(F.max(F.abs((F.col("rank") - F.col("before")) / F.col("rank")))).first()[0]
            if cached is not None:
                cached.unpersist()
            cached = ranks if i % checkpoint_every else None
            if delta is not None and delta < tol:
                break
    return ranks.select(F.col("node").alias("entity_id"), "rank")


def strong_ties(edges: DataFrame, min_tweets: int) -> DataFrame:
    return edges.where(F.col("tweets") >= F.lit(min_tweets))


def comention_components(tables, min_tweets: int = 25) -> DataFrame:
    return connected_components(strong_ties(comention_pairs(tables), min_tweets))


def comention_rank(tables) -> DataFrame:
    return pagerank(comention_pairs(tables))
