"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Texts that are equal count once. BagMinHash signatures stand for a text's
multiset of shingles: a hierarchy of Poisson processes over the weight of each
shingle yields points in rising order, and each place of the signature keeps its
first point. A heavier shingle only adds processes to those of a lighter one, so
two signatures agree in a place with the probability of the multiset overlap.
Bands of the signature bring texts together in buckets and the multisets decide.

Most texts of a large group are close to the first of their bucket, which takes one
comparison each. Buckets that then still hold several groups are compared in full,
but only across groups, and a task returns no more links than it takes to join them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.text_hash import WordBlock, mix, run_hashes, word_blocks
from pitchpulse.operators.graph import component_labels
from pitchpulse.session import checkpoint_ready

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares none of the bands in fewer than 3 of 100,000 cases.
BANDS, BAND_ROWS = 20, 4
#: Multisets of a bucket that one task compares with as many others.
BLOCK_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; a text of fewer words than a shingle has one of all its words."""
    n = np.diff(block.bounds)
    runs = run_hashes(block.hashes, SHINGLE_WORDS)
    count = np.maximum(n - SHINGLE_WORDS + 1, 0)
    row = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + block.bounds[:-1][row]
    rows, hashes = [row], [runs[at]]
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            there = n[short] > k
            total[there] = mix(total[there] * _STEP + block.hashes[block.bounds[:-1][short[there]] + k])
        rows.append(short)
        hashes.append(total)
    return np.concatenate(rows), np.concatenate(hashes)


def multiset(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight (number of copies) of each distinct shingle of a row."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1])])[: len(rows)])
    return rows[first], hashes[first], np.diff(np.append(first, len(rows)))


def signatures(n_rows: int, rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """BagMinHash signature of each row; a row without shingles has infinite values.

    The weight axis is cut at 1, 2, 4, 8, ...; each part has a Poisson process
    of its own with a rate of its width. A point also has a place within its
    part, whose binary digits are the turns down the hierarchy of halves; it
    counts if it lies below the weight.
    """
    size = BANDS * BAND_ROWS
    first = np.full(n_rows * size, np.inf)
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1 if len(weights) else weights
    each = np.repeat(np.arange(len(rows)), levels)
    level = np.arange(len(each)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    state, row, weight = mix(hashes[each] + level.astype(np.uint64) * _STEP), rows[each], weights[each].astype(np.float64)
    time = np.zeros(len(each))
    while len(state):
        state = state + _STEP
        random = mix(state)
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        other = mix(random)
        slot = (other & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)
        place = low + width * ((other >> np.uint64(32)).astype(np.float64) * 2.0**-32)
        counts = place < weight
        np.minimum.at(first, row[counts] * size + slot[counts].astype(np.int64), time[counts])
        latest = first.reshape(n_rows, size).max(axis=1)
        live = time < latest[row]
        state, row, weight, time, low, width = (x[live] for x in (state, row, weight, time, low, width))
    return first.reshape(n_rows, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each row; equal only if the whole band is."""
    values = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS))
    for i in range(BAND_ROWS):
        keys = mix(keys * _STEP + values[:, :, i])
    return keys


def _bag(hashes: np.ndarray, weights: np.ndarray) -> bytes:
    """A multiset as a sorted set, in which the copies of a shingle are told apart by their number."""
    each = np.repeat(np.arange(len(hashes)), weights)
    copy = np.arange(len(each)) - np.repeat(np.cumsum(weights) - weights, weights)
    return np.unique((mix(hashes[each] + copy.astype(np.uint64) * _STEP) >> np.uint64(32)).astype("<u4")).tobytes()


def overlap(a: bytes, b: bytes) -> float:
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared) if len(both) else 0.0


def _identity(docs: DataFrame) -> Column:
    """doc_id, or a hash of the text where it is null."""
    return F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))


def _banded(texts: DataFrame) -> DataFrame:
    """Band keys of every text, with its id and digest; texts without words are left out."""

    def run(batches):
        for batch in batches:
            for block in word_blocks(batch.column(2)):
                n = block.last - block.first
                keys = band_keys(signatures(n, *multiset(*shingles(block))))
                has_words = pa.array(np.flatnonzero(np.diff(block.bounds)))
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).take(has_words)
                own = [batch.column(i).slice(block.first, n).take(has_words) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, keys.cast(pa.list_(pa.int64()))], ["id", "digest", "keys"])

    return texts.mapInArrow(run, "id long, digest string, keys array<long>")


def _bags(texts: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                n = block.last - block.first
                rows, hashes, weights = multiset(*shingles(block))
                at = np.searchsorted(rows, np.arange(n + 1))
                bags = [_bag(hashes[a:b], weights[a:b]) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, n), pa.array(bags, pa.binary())], ["id", "bag"])

    return texts.mapInArrow(run, "id long, bag binary")


def _verified(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) whose multisets overlap enough."""

    def run(batches):
        for batch in batches:
            close = [overlap(x.as_py(), y.as_py()) >= SIMILARITY for x, y in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["src", "dst"]).filter(pa.array(close, pa.bool_()))

    a = bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a"))
    b = bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "bag_a", "bag_b").mapInArrow(run, "src long, dst long")


def joining_links(bags: list[bytes], labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of close multisets, one of ``left`` and one of ``right``, that join groups not joined before.

    ``labels`` has the group of each multiset. With all pairs returned, groups
    that any close pair connects are connected; there are fewer than groups.
    """
    _, group_of = np.unique(labels, return_inverse=True)
    sizes = np.array([len(bags[i]) // 4 for i in right.tolist()])
    _, element = np.unique(np.frombuffer(b"".join([bags[i] for i in [*right.tolist(), *left.tolist()]]), "<u4"), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    others, own_at = element[: bounds[-1]], bounds[-1]
    marked = np.zeros(len(element), np.int32)
    out = []
    for i in left.tolist():
        own = element[own_at : own_at + len(bags[i]) // 4]
        own_at += len(own)
        if (group_of[right] == group_of[i]).all():
            continue
        marked[own] = 1
        shared = np.add.reduceat(marked[others], bounds[:-1])
        marked[own] = 0
        close = shared >= SIMILARITY * (len(own) + sizes - shared)
        for j in right[close & (group_of[right] != group_of[i])].tolist():
            if group_of[j] != group_of[i]:
                group_of[group_of == group_of[j]] = group_of[i]
                out.append((i, j))
    return out


def _rest_of_buckets(rows: DataFrame, bags: DataFrame) -> DataFrame:
    """Links (src, dst) that join the groups left in each bucket.

    ``rows`` has key, id and ``label`` (the group so far). Of every bucket, all
    texts outside its largest group are compared with all texts. Both sides are
    dealt out as blocks, so no list grows with its bucket.
    """
    sized = rows.join(bags.select("id", F.length("bag").alias("size")), "id")
    groups = sized.groupBy("key", "label").agg(F.sum("size").alias("size"))
    blocks = lambda size: F.ceil(size / BLOCK_BYTES).cast("int")
    mixed = groups.groupBy("key").agg(
        F.count("*").alias("groups"), F.max_by("label", "size").alias("largest"), F.sum("size").alias("all"), F.max("size").alias("most")
    ).where(F.col("groups") > 1).select("key", "largest", blocks(F.col("all")).alias("rights"), blocks(F.col("all") - F.col("most")).alias("lefts"))
    found = rows.join(mixed, "key")
    place = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    right = found.select("key", "id", "label", F.lit(False).alias("is_left"), place("rights").alias("i"), each("lefts").alias("j"))
    left = found.where(F.col("label") != F.col("largest")).select(
        "key", "id", "label", F.lit(True).alias("is_left"), each("rights").alias("i"), place("lefts").alias("j")
    )
    lists = right.unionByName(left).join(bags, "id").groupBy("key", "i", "j").agg(F.collect_list(F.struct("id", "label", "is_left", "bag")).alias("r"))

    def run(batches):
        for batch in batches:
            for r in batch.column(0):
                ids, labels, is_left = (r.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
                if len(left) and len(right):
                    links = joining_links(r.values.field(3).to_pylist(), labels, left, right)
                    src, dst = (ids[[link[k] for link in links]] if links else ids[:0] for k in (0, 1))
                    yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    return lists.select("r").mapInArrow(run, "src long, dst long").distinct()


def group(docs: DataFrame) -> DataFrame:
    """Near-duplicate classes: for each document its ``group_id``, the smallest doc_id in its class.

    Two texts are linked if their multisets of five-word shingles overlap by 0.8
    or more, and classes are the connected components of the links. Equal texts
    share a class. Null texts and texts without words are alone. Rows with the
    same doc_id count as one document; for a null doc_id a hash of the text
    stands in.
    """
    checkpoint_ready(docs.sparkSession)
    texts = docs.select(_identity(docs).alias("id"), F.md5(docs["text"].cast("binary")).alias("digest"), docs["text"].alias("text"))
    banded = _banded(texts).checkpoint()
    distinct = banded.groupBy("digest").agg(F.min("id").alias("id"), F.first("keys").alias("keys"))
    placed = distinct.select("id", F.explode("keys").alias("key"))
    leaders = placed.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where(F.col("n") > 1).select("key", "leader")
    shared = placed.join(leaders, "key").checkpoint()
    bags = _bags(texts.select("id", "text").join(shared.select("id").distinct(), "id").dropDuplicates(["id"])).checkpoint()
    to_leader = shared.where(F.col("id") != F.col("leader")).select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    links = _verified(to_leader, bags).checkpoint()

    labels = component_labels(links)
    known = shared.select("key", "id").join(labels, F.col("id") == F.col("node"), "left")
    rest = _rest_of_buckets(known.select("key", "id", F.coalesce("label", "id").alias("label")).checkpoint(), bags).checkpoint()
    if not rest.isEmpty():
        labels = component_labels(links.unionByName(rest))

    classes = distinct.select("digest", "id").join(labels, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("label", "id").alias("group_id"))
    grouped = banded.select("id", "digest").join(classes, "digest").groupBy("id").agg(F.min("group_id").alias("group_id"))
    alone = texts.select("id").distinct().join(grouped, "id", "left")
    return alone.select(F.col("id").alias("doc_id"), F.coalesce("group_id", "id").alias("group_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each near-duplicate class."""
    kept = group(docs).where(F.col("doc_id") == F.col("group_id")).select(F.col("doc_id").alias("_id"))
    return docs.withColumn("_id", _identity(docs)).join(kept, "_id", "left_semi").dropDuplicates(["_id"]).drop("_id")
