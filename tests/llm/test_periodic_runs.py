import hashlib
import random

from pyspark.sql import functions as F

from pitchpulse.llm import periodic_runs


def _runs(words):
    """All runs by comparing the text with itself at every distance."""
    smallest = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                smallest.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in smallest.items())


def _made_up_texts(rng):
    yield from (None, "", " \n\t", "one", "x " * 700, "a b " * 6, "a b c " * 4 + "a")
    turns = [0]
    for _ in range(8):  # a sequence rich in squares, none of which goes on
        turns += [1 - t for t in turns]
    yield " ".join(map(str, turns))
    for size in range(300):
        words = rng.choices("abcdefghijklmnopqrst"[: rng.choice([1, 2, 3, 5, 20])], k=size % 130)
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 30)
        loop = words[at : at + period] * rng.randrange(4)
        yield rng.choice([" ", "\n", " \t"]).join(words[:at] + loop + words[at:])


def test_runs_match_a_comparison_at_every_distance(documents):
    texts = dict(enumerate(_made_up_texts(random.Random(5))))
    docs = documents([*texts.items(), (0, None)]).withColumn("runs", F.lit("other")).repartition(3)
    got = periodic_runs.with_runs(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert [tuple(x) for x in r["runs"]] == _runs((texts[r["doc_id"]] or "").split()), texts[r["doc_id"]]


def test_digests_and_collapsed_texts_agree_with_the_runs(documents):
    texts = dict(enumerate(_made_up_texts(random.Random(6))))
    docs = documents([*texts.items()])
    collapsed = {r["doc_id"]: r["text"] for r in periodic_runs.collapse(docs).collect()}
    for r in periodic_runs.digests(docs).collect():
        words = (texts[r["doc_id"]] or "").split()
        runs = _runs(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert " ".join((collapsed[r["doc_id"]] or "").split()) == kept
        assert r["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        assert r["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
    assert collapsed[0] is None and collapsed[4] == "x "


def test_empty_tables(documents):
    empty = documents([])
    assert periodic_runs.with_runs(empty).count() == periodic_runs.collapse(empty).count() == periodic_runs.digests(empty).count() == 0
