"""Removal of passages that occur more than once in a corpus.

Every window of ``window`` consecutive words has a Rabin-Karp hash, and windows
whose hash Spark counts twice or more are repeats; those that touch or overlap
merge into maximal intervals of words to remove.

To count few rows, the windows of a text are first gathered into runs that share
an anchor, the smallest hash among the shorter word runs inside a window. Equal
windows have equal anchors, so a window whose anchor occurs once is unique and
needs no counting of its own, and runs that are equal as a whole count at once.
Only runs that share an anchor and yet differ are counted window by window.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pitchpulse.llm.text_hash import WordBlock, block_texts, mix, powers, run_hashes, running_sum, texts_without, word_blocks
from pitchpulse.session import checkpoint_ready

WINDOW = 35
ANCHOR_WORDS = 8


def _signed(h: np.ndarray) -> pa.Array:
    return pa.array(h.view(np.int64))


def anchor_runs(block: WordBlock, window: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor hash and content hash of every run of a block.

    A run's windows share one occurrence of their anchor, the leftmost smallest.
    """
    anchors = min(ANCHOR_WORDS, window)
    smallest = run_hashes(block.hashes, anchors)
    place = np.arange(len(smallest))
    width, wanted = 1, window - anchors + 1
    while width < wanted and len(smallest):
        step = min(width, wanted - width)
        right = smallest[step:] < smallest[:-step]
        place = np.where(right, place[step:], place[:-step])
        smallest = np.where(right, smallest[step:], smallest[:-step])
        width += step
    row_words = np.diff(block.bounds)
    count = np.maximum(row_words - window + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + block.bounds[:-1][row]
    if not len(at):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    new = np.concatenate([[True], (np.diff(place[at]) != 0) | (np.diff(row) != 0)])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(at)))
    begin = at[first]
    end = begin + n + window - 1
    power, inverse = powers(len(block.hashes))
    total = running_sum(block.hashes * power[: len(block.hashes)])
    content = mix((total[end] - total[begin]) * inverse[begin] + n.astype(np.uint64))
    return row[first], begin - block.bounds[:-1][row[first]], n, smallest[begin], content


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts under a key that also tells apart rows that share a doc_id."""
    return docs.select(F.xxhash64("doc_id", "text").alias("_key"), docs["doc_id"].cast("long").alias("_doc"), docs["text"].alias("_text"))


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return (a["_key"] == b["_key"]) & a["_doc"].eqNullSafe(b["_doc"])


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row of ``docs`` with repeats: its key, and where runs of repeated windows start and how many windows they have.

    A window repeats if the same words also start elsewhere, in this or another
    row. Null texts have no words.
    """
    checkpoint_ready(docs.sparkSession)
    texts = _keyed(docs)

    def find_runs(batches):
        for batch in batches:
            for block in word_blocks(batch.column(2)):
                row, start, n, anchor, content = anchor_runs(block, window)
                rows = pa.array(row + block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), _signed(anchor), _signed(content), pa.array(start), pa.array(n)],
                    ["_key", "_doc", "anchor", "content", "start", "n"],
                )

    runs = texts.mapInArrow(find_runs, "_key long, _doc long, anchor long, content long, start long, n long")
    shared = runs.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    shared_runs = runs.join(shared, "anchor").checkpoint()
    place = F.struct("_key", "_doc", "start", "n")
    contents = shared_runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("one"))
    copied = shared_runs.join(contents.where(F.col("copies") > 1).select("anchor", "content"), ["anchor", "content"])

    mixed = contents.groupBy("anchor").agg(F.min("copies").alias("fewest")).where(F.col("fewest") == 1).select("anchor")
    doubtful = contents.join(mixed, "anchor").select("one.*", "anchor", (F.col("copies") == 1).alias("single"))
    by_text = doubtful.groupBy("_key", "_doc").agg(F.collect_list(F.struct("start", "n", "anchor", "single")).alias("runs"))
    by_text = by_text.select("_key", "_doc", *(F.col(f"runs.{c}").alias(f"_{c}") for c in ("start", "n", "anchor", "single")))
    unique_texts = texts.join(by_text, _same_row(texts, by_text)).select(texts["_key"], texts["_doc"], "_text", "_start", "_n", "_anchor", "_single")

    def hash_windows(batches):
        for batch in batches:
            for block in word_blocks(batch.column(2)):
                hashes = run_hashes(block.hashes, window)
                lists = [batch.column(i).slice(block.first, block.last - block.first) for i in range(3, 7)]
                row = np.repeat(np.arange(len(lists[0])), lists[0].value_lengths().to_numpy())
                start, n = (x.flatten().to_numpy() for x in lists[:2])
                run = np.repeat(np.arange(len(n)), n)
                at = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
                rows, run_rows = pa.array(row[run] + block.first), pa.array(run)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), lists[2].flatten().take(run_rows),
                     _signed(hashes[block.bounds[row[run]] + at]), pa.array(at), lists[3].flatten().take(run_rows)],
                    ["_key", "_doc", "anchor", "hash", "start", "single"],
                )

    windows = unique_texts.mapInArrow(hash_windows, "_key long, _doc long, anchor long, hash long, start long, single boolean")
    # Only runs without copies need their windows' places. These are joined to the counts,
    # as a list of places would grow with the number of copies.
    met = windows.groupBy("anchor", "hash").count().where(F.col("count") > 1).select("anchor", "hash")
    partly = windows.where("single").join(met, ["anchor", "hash"], "left_semi").select("_key", "_doc", "start", F.lit(1).cast("long").alias("n"))
    found = copied.select("_key", "_doc", "start", "n").unionByName(partly)
    return found.groupBy("_key", "_doc").agg(F.collect_set(F.struct("start", "n")).alias("_r")).select(
        "_key", "_doc", F.col("_r.start").alias("_start"), F.col("_r.n").alias("_n")
    )


def _covered(block: WordBlock, starts: pa.ListArray, counts: pa.ListArray, window: int) -> np.ndarray:
    """For each word of a block, whether a repeated window covers it."""
    lengths = np.nan_to_num(starts.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    first = np.repeat(block.bounds[:-1], lengths) + starts.flatten().to_numpy()
    change = np.zeros(len(block.hashes) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + counts.flatten().to_numpy() + window - 1, -1)
    return np.cumsum(change)[:-1] > 0


def _with_repeats(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with the runs of repeated windows of each row; every row stays."""
    repeats = repeated_windows(docs, window)
    keyed = docs.withColumns({"_key": F.xxhash64("doc_id", "text"), "_doc": F.col("doc_id").cast("long")})
    return keyed.join(repeats, _same_row(keyed, repeats), "left").select(*(keyed[f"`{c}`"] for c in docs.columns), "_start", "_n")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every word cut from ``text`` that a repeated window covers.

    White space between the words that stay is kept, a null text stays null, and
    other columns pass through. A row may end with an empty text.
    """
    names = docs.columns
    text_at = names.index("text")

    def run(batches):
        for batch in batches:
            texts = []
            for block in word_blocks(batch.column(text_at)):
                lists = [batch.column(len(names) + i).slice(block.first, block.last - block.first) for i in (0, 1)]
                gone = _covered(block, *lists, window)
                texts += texts_without(block, gone)
            valid = batch.column(text_at).is_valid().to_pylist()
            columns = list(batch.columns[: len(names)])
            columns[text_at] = pa.array([t if ok else None for t, ok in zip(texts, valid)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return _with_repeats(docs, window).mapInArrow(run, docs.schema)


def digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row: its words, the words removed, and a digest of the words kept, joined by one space."""

    def run(batches):
        for batch in batches:
            n, removed, sha = [], [], []
            for block in word_blocks(batch.column(1)):
                lists = [batch.column(2 + i).slice(block.first, block.last - block.first) for i in (0, 1)]
                kept = ~_covered(block, *lists, window)
                sums = np.concatenate([[0], np.cumsum(kept)])[block.bounds]
                n.append(np.diff(block.bounds))
                removed.append(n[-1] - np.diff(sums))
                for text, a, b in zip(block_texts(block), block.bounds, block.bounds[1:]):
                    sha.append(hashlib.sha256(b" ".join(compress(text.split(), kept[a:b].tolist()))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(n)), pa.array(np.concatenate(removed)), pa.array(sha, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    rows = _with_repeats(docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]), window)
    return rows.mapInArrow(run, StructType([
        StructField("doc_id", LongType()), StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_sha256", StringType()),
    ]))
