"""Periodic runs of words: stretches in which the same few words follow each other again and again.

A run is a stretch of at least ``MIN_WORDS`` words that holds its smallest period
twice or more and that no neighbouring word extends. Runs come from looped
output, broken templates and pasted lists.

Squares (a stretch directly followed by itself) are caught as a text grows. Every
completed block of 1, 2, 4, 8, ... words is a catcher: the last words of the text,
as many as the block has, are compared with it after each appended word, while
the text lies two to four blocks past its start. A square whose period is at least
two blocks long holds a whole block in its first half, so some catcher meets the
copy. Catches of neighbouring blocks at one distance belong to the same run; they
merge, and only the words around them remain to be compared. All appended words
of a batch advance together as arrays, in about log(n) steps for n words.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pitchpulse.llm.text_hash import WordBlock, block_texts, mix, texts_without, word_blocks

MIN_WORDS = 12
_STEP = np.uint64(0x9E3779B97F4A7C15)
RUN = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])
DIGEST_SCHEMA = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
)


def _suffix_names(words: np.ndarray, room: int, level: int, shorter: np.ndarray | None) -> np.ndarray:
    """A name for the ``2**level`` words from each place on: equal words, equal name; 0 where the text ends before."""
    names = np.zeros(len(words) + room, np.uint64)
    if shorter is None:
        names[: len(words)] = words | np.uint64(1)
    else:
        n, half = len(words) - (1 << level) + 1, 1 << (level - 1)
        if n > 0:
            names[:n] = mix(shorter[:n] * _STEP + mix(shorter[half : half + n])) | np.uint64(1)
    return names


def _catches(names: np.ndarray, n: int, size: int, blocks_on: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merged catches at distances of ``blocks_on`` to ``blocks_on + 1`` blocks: first place, end and distance.

    Place i of a catch has the same word as the place i + distance.
    """
    blocks = n // size
    later = names[blocks_on * size : (blocks_on + blocks) * size].reshape(blocks, size)
    caught = later == names[: blocks * size : size, None]
    first, last = caught.copy(), caught.copy()
    first[1:] &= ~caught[:-1]
    last[:-1] &= ~caught[1:]

    def by_distance(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        block, more = np.divmod(np.flatnonzero(which), size)
        order = np.lexsort((block, more))
        return block[order], more[order]

    begin, more = by_distance(first)
    end, _ = by_distance(last)
    return begin * size, (end + 1) * size, blocks_on * size + more


def _extended(names: list[np.ndarray], begin: np.ndarray, end: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Catches with the equal words on both sides, fewer than a block each; ``names`` has the shorter lengths."""
    for level in range(len(names) - 1, -1, -1):
        step, known = 1 << level, names[level]
        right = known[end + distance]
        end = end + step * ((known[end] == right) & (right != 0))
        before = np.maximum(begin - step, 0)
        begin = begin - step * ((begin >= step) & (known[before] == known[before + distance]))
    return begin, end


def find(block: WordBlock, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, number of words and period of every run, by row, first word and period."""
    rows = len(block.bounds) - 1
    sizes = np.diff(block.bounds)
    # A word of its own ends each text, so that nothing repeats across texts.
    words = np.insert(block.hashes, block.bounds[1:], mix(np.arange(rows, dtype=np.uint64) + _STEP))
    longest = int(sizes.max(initial=0))
    top = max((longest // 4).bit_length() - 1, 0)
    room = (4 << top) + 1
    names: list[np.ndarray] = []
    found = []
    for level in range(top + 1 if longest > 1 else 0):
        names.append(_suffix_names(words, room, level, names[-1] if names else None))
        for blocks_on in (1, 2, 3) if level == 0 else (2, 3):
            begin, end, period = _catches(names[-1], len(words), 1 << level, blocks_on)
            begin, end = _extended(names[:-1], begin, end, period)
            long_enough = end - begin >= np.maximum(period, min_words - period)
            found.append(np.stack([begin, end - begin + period, period])[:, long_enough])
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    # Multiples of a run's period catch the same stretch; the smallest is its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text_starts = block.bounds[:-1] + np.arange(rows)
    row = np.searchsorted(text_starts, start, side="right") - 1
    return row, start - text_starts[row], length, period


def repeated_words(block: WordBlock, row: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """For each word of a block, whether a run holds it after the run's first period."""
    change = np.zeros(len(block.hashes) + 1, np.int64)
    first = block.bounds[:-1][row] + start
    np.add.at(change, first + period, 1)
    np.add.at(change, first + length, -1)
    return np.cumsum(change)[:-1] > 0


def with_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``runs``: start, length and period of every run in ``text``, in words.

    Runs are ordered by start, then period. A null or empty text has none.
    Repeated rows each get theirs, and a column named ``runs`` is replaced.
    """
    rest = docs.drop("runs")
    names = rest.columns

    def run(batches):
        for batch in batches:
            lists = []
            for block in word_blocks(batch.column(names.index("text"))):
                row, *values = find(block, min_words)
                bounds = np.searchsorted(row, np.arange(block.last - block.first + 1))
                entries = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], ["start", "length", "period"])
                lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries))
            if lists:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays(lists)], [*names, "runs"])

    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField("runs", ArrayType(RUN))]))


def collapse(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every run in ``text`` cut down to its first period.

    White space between the words that stay is kept, a null text stays null, and
    all other columns pass through.
    """
    names = docs.columns
    text_at = names.index("text")

    def run(batches):
        for batch in batches:
            texts: list[str] = []
            for block in word_blocks(batch.column(text_at)):
                texts += texts_without(block, repeated_words(block, *find(block, min_words)))
            valid = batch.column(text_at).is_valid().to_pylist()
            columns = list(batch.columns)
            columns[text_at] = pa.array([t if ok else None for t, ok in zip(texts, valid)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, docs.schema)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def digests(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per row: its number of runs, the longest of them, and digests of all runs and of the collapsed text.

    ``runs_sha256`` covers a line ``start,length,period`` for each run, and
    ``collapsed_sha256`` the words that :func:`collapse` keeps, joined by one
    space. Among runs of one length the first, then the one of smaller period,
    counts as longest; its fields are null where there is no run.
    """

    def run(batches):
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                n = block.last - block.first
                row, start, length, period = find(block, min_words)
                kept = ~repeated_words(block, row, start, length, period)
                bounds = np.searchsorted(row, np.arange(n + 1))
                runs = list(zip(start.tolist(), length.tolist(), period.tolist()))
                out = []
                for text, a, b, i, j in zip(block_texts(block), block.bounds, block.bounds[1:], bounds, bounds[1:]):
                    words = text.split()
                    best = min(runs[i:j], key=lambda r: (-r[1], r[0], r[2]), default=None)
                    longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
                    listed = "".join(f"{s},{l},{p}\n" for s, l, p in runs[i:j]).encode()
                    collapsed = b" ".join(compress(words, kept[a:b].tolist()) if best else words)
                    out.append((int(j - i), *longest, _sha256(listed), _sha256(collapsed)))
                types = [pa.int64()] * 5 + [pa.string()] * 2
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), *columns],
                    ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"],
                )

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(run, DIGEST_SCHEMA)
