"""Documents resampled towards a target distribution by importance weights of hashed words and word pairs.

Each word and each pair of neighbouring words falls into a bucket by its CRC-32.
A document's weight is the mean log ratio of its buckets' shares in the target
texts and in the corpus; adding Gumbel noise to the weights and keeping the
largest sums draws documents without replacement in proportion to their weight.

Few words make up most of a corpus. A summary over all documents finds this head;
the CRC states of its words and the buckets of its pairs are broadcast and looked up
for whole batches. The tail is hashed directly. Both give the same bucket as
hashing would, so the head decides the speed and never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchpulse.llm.text_hash import utf8
from pitchpulse.session import checkpoint_ready

#: Lower-cases A to Z and blanks all other ASCII characters but digits and letters.
_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BUCKETS = 10_000
#: Words and pairs of the head, which bound what is broadcast; a longer word stays in the tail.
HEAD_WORDS, HEAD_PAIRS, HEAD_WORD_BYTES = 1 << 15, 1 << 17, 64
CHUNK_BYTES = 1 << 20
#: Different words a task keeps before it hands on its counts and starts anew.
KNOWN_WORDS = 1 << 19
_TAIL = -1


@dataclass
class Head:
    words: dict[bytes, int]  # place of each word in the arrays
    crc: np.ndarray  # of the word
    state: np.ndarray  # of the word and a space, from which a pair's CRC goes on
    pairs: np.ndarray  # sorted: place of the first word * number of words + place of the second
    pair_crc: np.ndarray


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of each text, in chunks of about ``CHUNK_BYTES``."""
    data, offsets = utf8(texts)
    chunk, size = [], 0
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        chunk.append(data[a:b].tobytes().translate(_WORD_BYTES).split())
        size += b - a
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    yield chunk


class Summary:
    """Counts of the most frequent keys in bounded memory.

    Beyond ``keep`` keys the count of the next one is taken from all, so every key
    with more than 1 in ``keep`` of all occurrences survives.
    """

    def __init__(self, keep: int):
        self.keep, self.keys, self.counts = keep, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add(self, keys: np.ndarray) -> None:
        found, counts = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(counts)
        if sum(map(len, self.keys)) > 8 * self.keep:
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate(self.counts), minlength=len(keys)).astype(np.int64)
        if len(keys) > self.keep:
            counts -= np.partition(counts, len(keys) - self.keep - 1)[len(keys) - self.keep - 1]
        self.keys, self.counts = [keys[counts > 0]], [counts[counts > 0]]
        return self.keys[0], self.counts[0]


def _frequent(chunks: Iterator[list[list[bytes]]], words: int, pairs: int, known: int) -> Iterator[pa.RecordBatch]:
    """Counts of the frequent words and pairs of ``chunks``, whenever more than ``known`` different words were met."""
    number: dict[bytes, int] = {}
    for chunk in chunks:
        if not number:
            number = defaultdict(count().__next__)  # a new word gets the next number
            single, double = Summary(words), Summary(pairs)
        ids = np.fromiter(map(number.__getitem__, chain.from_iterable(chunk)), np.int64)
        ends = np.cumsum([len(t) for t in chunk])
        within = np.ones(len(ids), bool)
        within[ends[ends > 0] - 1] = False
        single.add(ids)
        double.add((ids[:-1] << 32 | ids[1:])[within[:-1]])
        if len(number) > known:
            yield _counted(list(number), single, double)
            number = {}
    if number:
        yield _counted(list(number), single, double)


def _counted(seen: list[bytes], single: Summary, double: Summary) -> pa.RecordBatch:
    rows = [(seen[i], None, n) for i, n in zip(*map(np.ndarray.tolist, single.result()))]
    rows += [(seen[i >> 32], seen[i & 0xFFFFFFFF], n) for i, n in zip(*map(np.ndarray.tolist, double.result()))]
    columns = list(zip(*rows)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int64()))], ["a", "b", "n"])


def find_head(docs: DataFrame, words: int = HEAD_WORDS, pairs: int = HEAD_PAIRS) -> Head:
    """Words of ``text`` that are more than 1 in ``words`` of all, and pairs of them that are more than 1 in ``pairs``."""

    def run(batches):
        return _frequent((chunk for batch in batches for chunk in _chunks(batch.column(0))), words, pairs, KNOWN_WORDS)

    short = (F.length("a") <= HEAD_WORD_BYTES) & (F.coalesce(F.length("b"), F.lit(0)) <= HEAD_WORD_BYTES)
    counted = docs.select("text").mapInArrow(run, "a binary, b binary, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint()
    all_words, all_pairs = counted.agg(F.sum(F.when(F.col("b").isNull(), F.col("n"))), F.sum(F.when(F.col("b").isNotNull(), F.col("n")))).first()
    # At most as many can each hold such a share, so the size of the head has a bound.
    least = F.when(F.col("b").isNull(), F.lit((all_words or 0) / words)).otherwise(F.lit((all_pairs or 0) / pairs))
    head = counted.where((F.col("n") > least) & short).select("a", "b").collect()
    singles = sorted(bytes(r["a"]) for r in head if r["b"] is None)
    place = {w: i for i, w in enumerate(singles)}
    doubles = {}
    for a, b in ((bytes(r["a"]), bytes(r["b"])) for r in head if r["b"] is not None):
        if a in place and b in place:
            doubles[place[a] * len(place) + place[b]] = crc32(a + b" " + b)
    keys = np.array(sorted(doubles), np.int64)
    of = lambda values: np.array(list(values), np.uint32)
    return Head(place, of(map(crc32, singles)), of(crc32(w + b" ") for w in singles), keys, of(doubles[k] for k in keys.tolist()))


def feature_hashes(texts: list[list[bytes]], head: Head) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every feature of all texts, and the bounds between texts.

    A text of n words has n words and n - 1 pairs, in turn.
    """
    words = [w for text in texts for w in text]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    n = len(words)
    place = np.fromiter(map(head.words.get, words, repeat(_TAIL)), np.int64, n)
    out = np.zeros((n, 2), np.uint32)
    if not n:
        return out.ravel(), bounds
    known = place != _TAIL
    state = np.zeros(n, np.uint32)
    out[known, 0], state[known] = head.crc[place[known]], head.state[place[known]]
    for i in np.flatnonzero(~known).tolist():
        out[i, 0] = crc = crc32(words[i])
        state[i] = crc32(b" ", crc)
    pair = np.where(known[:-1] & known[1:], place[:-1] * len(head.words) + place[1:], _TAIL)
    at = np.minimum(np.searchsorted(head.pairs, pair), max(len(head.pairs) - 1, 0))
    found = head.pairs[at] == pair if len(head.pairs) else np.zeros(n - 1, bool)
    out[:-1, 1][found] = head.pair_crc[at[found]]
    rest = np.flatnonzero(~found)
    following = map(words.__getitem__, (rest + 1).tolist())
    out[rest, 1] = np.fromiter(map(crc32, following, state[rest].tolist()), np.uint32, len(rest))
    inside = np.ones(2 * n, bool)
    inside[2 * bounds[1:][np.diff(bounds) > 0] - 1] = False  # pairs across texts
    return out.ravel()[inside], 2 * bounds - np.cumsum(np.append(0, np.diff(bounds) > 0))


def _features(docs: DataFrame, head: Head, buckets: int) -> DataFrame:
    """Per row: its number of words and the bucket of each feature, as two-byte numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def run(batches):
        for batch in batches:
            at = 0
            for chunk in _chunks(batch.column(1)):
                hashes, bounds = feature_hashes(chunk, shared.value)
                raw = (hashes % np.uint32(buckets)).astype("<u2").tobytes()
                rows = [raw[2 * a : 2 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(chunk)), pa.array([len(t) for t in chunk], pa.int64()), pa.array(rows, pa.binary())],
                    ["doc_id", "n_words", "buckets"],
                )
                at += len(chunk)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, buckets binary")


def _totals(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket over all rows; one row for each task and bucket is shuffled."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in features.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, with one more feature in each."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = [np.frombuffer(row.as_buffer(), "<u2") for row in batch.column(2)]
            count = [len(f) for f in found]
            weight = [int(gain[f].sum()) // max(n, 1) for f, n in zip(found, count)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(count, pa.int64()), pa.array(weight, pa.int64())], ["doc_id", "n_words", "n_features", "weight"]
            )

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def draw(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Importance of each row of ``docs`` for the texts of ``target``, and its rank if it is drawn.

    Of the rows with at least ``least_words`` words, ``percent`` of a hundred are
    drawn, rounded down: those with the highest score, ties to the smaller
    doc_id. The noise in a score depends on ``seed`` and doc_id alone. Null texts
    have no words, weight 0 and are never drawn; rows with the same doc_id count
    one by one; a null doc_id reads as an empty one. ``buckets`` may be up to 65,536.
    """
    checkpoint_ready(docs.sparkSession)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    head = find_head(texts)
    features = _features(texts, head, buckets).checkpoint()
    aims = _features(target.select(F.lit(None).cast("long").alias("doc_id"), target["text"]), head, buckets)
    gain = gains(_totals(features, buckets), _totals(aims, buckets))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = _weighed(features, gain).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("_may")
    )
    # A row's place in the whole order is its place in its own sorted partition after all earlier partitions.
    order = [F.desc("_may"), F.desc("score"), F.asc("doc_id")]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("n"), F.count_if("_may").alias("may"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    starts = sizes.select(
        "_part",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"),
        F.floor(F.sum("may").over(everything) * percent / 100).alias("_drawn"),
    )
    rank = F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), "_part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("_drawn"), rank).alias("rank")
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, **options: int) -> DataFrame:
    """The rows of ``docs`` that :func:`draw` draws; doc_id must be unique and not null."""
    drawn = draw(docs, target, percent, **options).where(F.col("rank").isNotNull()).select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
