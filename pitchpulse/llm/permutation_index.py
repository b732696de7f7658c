"""Nearest neighbours by inner product, found with a permutation index.

A vector is represented by the pivots whose directions are nearest to its own, in
order, and is posted in the inverted file of the first of them. A query visits the
files of its own nearest pivots. It ranks what it finds there by the footrule
distance between the two orders of pivots, weighed with the vector's length, and
computes the inner product only for the best of these.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.session import checkpoint_ready

#: Pivots come from a sample of at most so many vectors, picked by a hash of their id.
PIVOT_SAMPLE = 2048
PIVOTS = 128
#: A query visits files until they hold this share of all vectors, and some more for each neighbour wanted.
VISITED_SHARE, VISITED_PER_NEIGHBOUR = 0.8, 50
#: Of what it finds in a file, this share gets its inner product, and some more for each neighbour wanted.
RERANKED_SHARE, RERANKED_PER_NEIGHBOUR = 0.08, 1
#: Vectors of a file, and queries, that one task brings together.
FILE_BLOCK, QUERY_BLOCK = 4096, 4096
_QUERIES_AT_ONCE = 32


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, its pivots from the nearest direction to the farthest."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")


def pivot_ranks(order: np.ndarray) -> np.ndarray:
    """For each vector, the place of every pivot in its order."""
    return np.argsort(order, axis=1).astype(np.uint8)


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def choose_pivots(vectors: DataFrame) -> np.ndarray | None:
    """Directions of vectors drawn at random from a sample, all of the size that most vectors have."""
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return None
    fitting = vectors.where(F.size("vector") == sizes["size"])
    sample = fitting.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    x = np.array([r["vector"] for r in sample], dtype=np.float64)
    x = np.unique(x / np.abs(x).max(axis=1, keepdims=True), axis=0)  # scaled first, so that no square overflows
    x = x[np.random.default_rng(5).permutation(len(x))[:PIVOTS]]
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size).astype(np.float64)


def search(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query its ``k`` nearest other vectors: query_id, rank from 1, vec_id and score.

    ``vectors`` has vec_id and ``vector``, an array of numbers; ``is_query`` says
    which rows are queries. Every row is a candidate. The score is the inner
    product in double precision; ties go to the smaller vec_id. Vectors that are
    null, zero, not finite or of another length than the rest take no part.
    """
    spark = vectors.sparkSession
    checkpoint_ready(spark)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), is_query.alias("query")).where(usable(F.col("vector")))
    pivots = choose_pivots(vectors)
    result = "query_id long, vec_id long, score double"
    if pivots is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = pivots.shape[1]
    vectors = vectors.where(F.size("vector") == size)

    def post(batches):
        for batch in batches:
            x = _matrix(batch.column(1), size)
            order = pivot_order(x, pivots)
            ranks = pivot_ranks(order)
            yield pa.RecordBatch.from_arrays(
                [pa.array(order[:, 0].astype(np.int32)), batch.column(0), pa.array([r.tobytes() for r in ranks], pa.binary()), pa.array([r.tobytes() for r in x], pa.binary())],
                ["pivot", "vec_id", "ranks", "x"],
            )

    posted = vectors.select("vec_id", "vector").mapInArrow(post, "pivot int, vec_id long, ranks binary, x binary").checkpoint()
    held = np.zeros(len(pivots), np.int64)
    for row in posted.groupBy("pivot").count().collect():
        held[row["pivot"]] = row["count"]
    blocks = -(-held // FILE_BLOCK)
    wanted = VISITED_SHARE * held.sum() + VISITED_PER_NEIGHBOUR * k
    parts = max(-(-vectors.where("query").count() // QUERY_BLOCK), 1)
    block_count = F.element_at(F.array(*(F.lit(max(int(b), 1)) for b in blocks)), F.col("pivot") + 1)
    files = posted.withColumn("block", F.pmod(F.xxhash64("vec_id"), block_count).cast("int"))
    files = files.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def visit(batches):
        for batch in batches:
            x = _matrix(batch.column(1), size)
            order = pivot_order(x, pivots)
            before = np.cumsum(held[order], axis=1) - held[order]
            rows = [(int(p), b, i) for i in range(len(x)) for p in order[i][(before[i] < wanted) & (held[order[i]] > 0)] for b in range(blocks[p])]
            pivot, block, row = (pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64()))) if rows else (pa.array([], t) for t in (pa.int32(), pa.int32(), pa.int64()))
            ranks = pa.array([r.tobytes() for r in pivot_ranks(order)], pa.binary())
            xs = pa.array([r.tobytes() for r in x], pa.binary())
            yield pa.RecordBatch.from_arrays([pivot, block, batch.column(0).take(row), ranks.take(row), xs.take(row)], ["pivot", "block", "query_id", "ranks", "q"])

    queries = vectors.where("query").select("vec_id", "vector").mapInArrow(visit, "pivot int, block int, query_id long, ranks binary, q binary")
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))

    def look_up(file: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(file) and len(visitors):
            file = file.sort_values("vec_id", kind="stable")
            ids, n = file["vec_id"].to_numpy(), len(file)
            ranks = np.frombuffer(b"".join(file["ranks"]), np.uint8).reshape(n, -1).T.copy()
            x = np.frombuffer(b"".join(file["x"])).reshape(n, size)
            length = np.linalg.norm(x, axis=1).astype(np.float32)
            unrelated = (ranks.shape[0] ** 2 - 1) / 3 + 1  # footrule distance of two random orders
            reranked = min(n, int(RERANKED_SHARE * n) + RERANKED_PER_NEIGHBOUR * k + 1)
            for at in range(0, len(visitors), _QUERIES_AT_ONCE):
                some = visitors.iloc[at : at + _QUERIES_AT_ONCE]
                own = np.frombuffer(b"".join(some["ranks"]), np.uint8).reshape(len(some), -1, 1)
                footrule = (np.maximum(ranks, own) - np.minimum(ranks, own)).sum(axis=1, dtype=np.int32)
                expected = length * (1 - footrule / np.float32(unrelated))
                keys = (expected * (-(2.0**30) / length.max())).astype(np.int64) * n + np.arange(n)  # ties go to the smaller id
                best = np.sort(np.partition(keys, reranked - 1, axis=1)[:, :reranked] % n, axis=1)
                scores = (x[best] * np.frombuffer(b"".join(some["q"])).reshape(len(some), 1, size)).sum(axis=2)
                queries = some["query_id"].to_numpy()[:, None]
                scores[ids[best] == queries] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                rows = {"query_id": np.broadcast_to(queries, top.shape), "vec_id": ids[np.take_along_axis(best, top, 1)], "score": np.take_along_axis(scores, top, 1)}
                found.append(pd.DataFrame({name: v.ravel() for name, v in rows.items()}).query("score > -inf"))
        return pd.concat(found)

    near = files.groupBy("pivot", "block", "part").cogroup(queries.groupBy("pivot", "block", "part")).applyInPandas(look_up, result)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
