import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pitchpulse.llm import near_duplicates, repeated_passages
from pitchpulse.llm.text_hash import word_blocks

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def _similarity(a, b):
    bags = [Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) for w in (a.split(), b.split())]
    return sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())


def _classes(texts):
    """Smallest id of each document's class, from all pairs."""
    label = {i: i for i, _ in texts}
    worded = [(i, t) for i, t in texts if t and t.split()]
    for x, (i, a) in enumerate(worded):
        for j, b in worded[:x]:
            if label[i] != label[j] and (a == b or _similarity(a, b) >= 0.8):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_groups_match_all_pairs(documents):
    rng = random.Random(3)
    texts = [(1000, None), (1001, ""), (1002, " \n"), (1003, "two words"), (1004, "two words"), (1005, "long " * 5000)]
    for base in range(12):
        words = _prose(rng, 120)
        texts.append((base * 10, " ".join(words)))
        for copy in range(1, 5):
            words = list(words)
            for _ in range(copy % 3):
                words[rng.randrange(len(words))] = f"changed{rng.random()}"
            texts.append((base * 10 + copy, " ".join(words)))
    docs = documents(texts).withColumn("group_id", F.lit("other"))
    assert {r["doc_id"]: r["group_id"] for r in near_duplicates.group(docs).collect()} == _classes(texts)


def test_joining_links_connect_what_all_close_pairs_connect():
    rng = random.Random(12)
    bags, labels = [], []
    for family in range(6):
        base = rng.sample(range(10**6), 60)
        for _ in range(30):
            own = set(base) - set(rng.sample(base, rng.randrange(9)))
            bags.append(np.array(sorted(own), "<u4").tobytes())
            labels.append(rng.choice([family * 100, 1000 + len(labels)]))

    def connected(links):
        label = dict(enumerate(labels))
        for i, j in links:
            old, new = label[i], label[j]
            label = {k: new if v == old else v for k, v in label.items()}
        return {frozenset(k for k in label if label[k] == v) for v in label.values()}

    everyone = np.arange(len(bags))
    close = [(i, j) for i in range(len(bags)) for j in range(i) if near_duplicates.overlap(bags[i], bags[j]) >= 0.8]
    links = near_duplicates.joining_links(bags, np.array(labels), everyone, everyone)
    assert len(links) < len(set(labels)) < len(close)
    assert connected(links) == connected(close)


def test_a_large_group_of_near_copies(documents):
    rng = random.Random(31)
    base = _prose(rng, 100)
    texts = []
    for i in range(3000):
        words = list(base)
        for _ in range(rng.randrange(6)):  # each change affects up to five shingles of 96
            words[rng.randrange(100)] = f"changed{rng.randrange(10**6)}"
        texts.append((i, " ".join(words)))
    bags = [near_duplicates.multiset(*near_duplicates.shingles(b)) for b in word_blocks(pa.array([t for _, t in texts]), 1 << 24)]
    rows, hashes, _ = (np.concatenate(x) for x in zip(*bags))
    assert len(bags) == 1
    _, element = np.unique(hashes, return_inverse=True)
    has = np.zeros((len(texts), element.max() + 1), np.float32)
    has[rows, element] = 1
    shared = has @ has.T
    sizes = has.sum(axis=1)
    close = shared >= 0.8 * (sizes[:, None] + sizes - shared)
    label = np.arange(len(texts))
    while True:  # the smallest label among a text's close ones, until none changes
        smaller = np.where(close, label, len(texts)).min(axis=1)
        if (smaller == label).all():
            break
        label = smaller
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.group(documents(texts).repartition(7)).collect()}
    assert [got[i] for i in range(len(texts))] == label.tolist()


def test_one_of_each_stays(documents):
    docs = documents([(5, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (9, "other words than those before"), (10, None)])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 9, 10]
    assert near_duplicates.group(documents([])).count() == 0


def _without_repeats(rows, window):
    """Words of each row that no repeated window covers, by counting every window."""
    words = [WORDS.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append([x for i, x in enumerate(w) if i not in gone])
    return words, out


def test_repeats_match_a_count_of_all_windows(documents):
    rng = random.Random(8)
    shared = [_prose(rng, n) for n in (34, 35, 36, 90)]
    rows = [(1, None), (2, ""), (3, "same " * 200), (4, "a b " * 40), (None, " ".join(shared[3])), (5, " ".join("xyz"))]
    for i in range(10, 50):
        parts = [_prose(rng, rng.randrange(60)), rng.choice(shared), _prose(rng, rng.randrange(60)), rng.choice(shared)[rng.randrange(20) :]]
        rows.append((i, " \n".join(w for p in parts for w in p)))
    rows += [rows[-1]] * 2
    words, kept = _without_repeats(rows, 35)
    want = sorted(
        (str(i), len(w), len(w) - len(k), hashlib.sha256(" ".join(k).encode()).hexdigest()) for (i, _), w, k in zip(rows, words, kept)
    )
    assert sorted((str(r[0]), *r[1:]) for r in repeated_passages.digests(documents(rows)).collect()) == want


def test_no_list_grows_with_the_copies_of_a_passage(documents):
    passage = " ".join(f"p{i}" for i in range(60))
    own = lambda i, side: " ".join(f"{side}{i}-{k}" for k in range(50))
    docs = documents([(i, f"{own(i, 'before')} {passage} {own(i, 'after')}") for i in range(300)])
    assert {(r["n_words"], r["n_removed"]) for r in repeated_passages.digests(docs).collect()} == {(160, 60)}
    plan = repeated_passages.repeated_windows(docs)._jdf.queryExecution().optimizedPlan().toString()
    lists = re.findall(r"Aggregate \[([^]]*)\].*collect_(?:list|set)", plan)
    assert lists and all("_key" in keys for keys in lists)


def test_text_without_repeats(documents):
    passage = " ".join(f"p{i}" for i in range(35))
    docs = documents([(1, f"before\t{passage} after"), (2, passage), (3, None)])
    assert {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeats(docs).collect()} == {1: "before\tafter", 2: "", 3: None}
    assert repeated_passages.digests(documents([])).count() == 0
