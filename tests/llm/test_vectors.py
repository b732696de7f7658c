import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchpulse.llm import permutation_index

SCHEMA = "vec_id long, vector array<double>"


def _made_up_vectors(rng, kind, n=20000, size=64):
    x = rng.normal(size=(n, size))
    if kind.startswith("clustered"):
        centres = rng.normal(size=(100, size))
        x = centres[np.where(rng.random(n) < 1 / 3, 0, rng.integers(0, 100, n))] + 0.5 * x  # one cluster holds a third
    return x * np.exp(0.5 * rng.normal(size=(n, 1))) if kind.endswith("unequal") else x


@pytest.mark.parametrize("kind", ["clustered", "spread", "clustered unequal", "spread unequal"])
def test_recall_against_all_products(spark, kind):
    x = _made_up_vectors(np.random.default_rng(6), kind)
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "vector": pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))}))
    found = permutation_index.search(vectors, F.col("vec_id") % 100 == 0).toPandas()
    queries = np.arange(0, len(x), 100)
    scores = x[queries] @ x.T
    scores[np.arange(len(queries)), queries] = -np.inf
    best = {int(q): set(np.argsort(-s)[:20].tolist()) for q, s in zip(queries, scores)}
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == len(queries)
    assert np.mean([v in best[q] for q, v in zip(found["query_id"], found["vec_id"])]) >= 0.9


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [0.0, 2.0]), (9, [1.0]), (12, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("other"))
    got = permutation_index.search(vectors, F.col("vec_id") % 4 == 0).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in got] == [(0, 1, 1.0), (0, 2, 1.0), (0, 8, 0.0), (8, 0, 0.0), (8, 1, 0.0), (8, 2, 0.0)]
    assert permutation_index.search(vectors.limit(0), F.lit(True)).count() == 0
