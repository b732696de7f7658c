import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from pitchpulse.llm import importance

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lower)
    return [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _drawn(docs, target, percent=25):
    """The whole computation in plain Python."""
    corpus = Counter(b for _, t in docs for b in _buckets(t))
    aims = Counter(b for t in target for b in _buckets(t))
    s_all, t_all = sum(corpus.values()) + 10000, sum(aims.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((aims[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    rows = []
    for doc_id, text in docs:
        found = _buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted(((*r, rank.get(r[0])) for r in rows), key=str)


def _made_up_corpus(rng):
    common, rare = ["The", "of", "and", "x"], [f"w{i}" for i in range(500)] + ["Été", "naïve", "2024"]
    texts = [None, "", "one", "... !!", "A b-C d", "long " * 30000, "é" * 200]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choice(common if rng.random() < 0.6 else rare) for _ in range(n)) for n in range(10, 150)]
    return list(enumerate(texts))


def test_draw_matches_plain_python(documents, spark):
    docs = _made_up_corpus(random.Random(4))
    target = ["w1 w2 w3 the of", "W1 w2, naïve", None]
    table = documents(docs).withColumn("rank", F.lit("other")).repartition(5)
    got = importance.draw(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(map(tuple, got), key=str) == _drawn(docs, target)


def test_features_do_not_depend_on_the_head(documents):
    texts = [WORDS.findall((t or "").lower().replace("É", "é")) for _, t in _made_up_corpus(random.Random(5))]
    as_bytes = [[w.encode() for w in t] for t in texts]
    table = documents([(i, " ".join(t)) for i, t in enumerate(texts)])
    heads = [importance.find_head(table, words, pairs) for words, pairs in ((1, 1), (5, 20), (4000, 100000))]
    want = [crc32(f) for t in as_bytes for i, w in enumerate(t) for f in ([w, w + b" " + t[i + 1]] if i + 1 < len(t) else [w])]
    for head in heads:
        hashes, bounds = importance.feature_hashes(as_bytes, head)
        assert hashes.tolist() == want
        assert [b - a for a, b in zip(bounds, bounds[1:])] == [max(2 * len(t) - 1, 0) for t in texts]


def test_documents_like_the_target_are_drawn_more_often(documents, spark):
    rng = random.Random(7)
    prose = lambda words: " ".join(rng.choices(words, k=60))
    sport, money = [f"goal{i}" for i in range(40)], [f"bank{i}" for i in range(40)]
    docs = documents([(i, prose(sport if i % 4 == 0 else money)) for i in range(800)])
    kept = importance.resample(docs, spark.createDataFrame([(prose(sport),) for _ in range(20)], "text string"))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert len(ids) == 200 and sum(i % 4 == 0 for i in ids) > 100


def test_no_documents(documents, spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert importance.draw(documents([]), target).count() == 0
    same = documents([(1, "a b c " * 10)] * 4 + [(None, None)])
    got = importance.draw(same, target.limit(0)).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 0, 0, 0, 1]


def test_summary_keeps_every_frequent_key():
    rng = random.Random(2)
    keys = [rng.choice([1, 2, 3]) if rng.random() < 0.3 else rng.randrange(10, 10**6) for _ in range(20000)]
    summary = importance.Summary(20)
    for at in range(0, len(keys), 100):
        summary.add(np.array(keys[at : at + 100]))
    found, counts = summary.result()
    assert {1, 2, 3} <= set(found.tolist()) and len(found) <= 20
    assert all(n <= keys.count(k) for k, n in zip(found.tolist(), counts.tolist()))


def test_tasks_keep_few_words_and_every_frequent_one():
    rare = iter(range(10**6))
    chunks = [[[b"the", b"of", b"w%d" % next(rare)] for _ in range(50)] for _ in range(40)]
    parts = [batch.to_pylist() for batch in importance._frequent(iter(chunks), 20, 20, known=100)]
    assert len(parts) == 20  # two chunks have more than 100 different words
    total = Counter()
    for part in parts:
        assert len(part) <= 40
        total.update({(r["a"], r["b"]): r["n"] for r in part})
    assert total[b"the", None] > 1500 and total[b"of", None] > 1500 and total[b"the", b"of"] > 1500
