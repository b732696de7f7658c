"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
dealt over partitions and packed there by best-fit decreasing. Dual-feasible
functions give a lower bound on the sequences that a partition needs: one that
meets its bound is certified and final. In the others the sequences that are not
full are opened again, and their pieces are exchanged between partitions and
packed anew, until fewer sequences no longer come of it.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.byte_bpe import text_chunks
from pitchpulse.session import checkpoint_ready

_WORDS = re.compile(r"[^\t-\r ]+")
_MARK = "\x01"
_END = " "  # stands for the end id; no word is white space
_TAIL = ".,;:!?"
_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to str.split, but not to a tokenizer
CACHED_WORDS = 600_000
PIECES_PER_PARTITION = 50_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Numbers(dict):
    """Numbers words in the order they are first looked up, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Ids of texts for a tokenizer that drops white space, keeping the ids of recent words.

    Such a tokenizer never joins characters across white space, so a text's ids
    are those of its words in turn.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [
            i for w in "ab" for i in self.tokenizer.encode(w, add_special_tokens=False).ids
        ]:
            raise ValueError("the tokenizer keeps white space")
        if self.tokenizer.encode("Ab.", add_special_tokens=False).ids != [
            i for w in ("ab", ".") for i in self.tokenizer.encode(w, add_special_tokens=False).ids
        ]:
            raise ValueError("the tokenizer keeps capitals, or joins letters and punctuation")
        (self.mark,) = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.parts: dict[str, bytes] = {_END: np.uint32(self.end_id).tobytes()}
        self.numbers = _Numbers()
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # of word i: ids[first[i] : first[i + 1]]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, in one call for many words with a mark between them."""
        out: list[bytes] = []
        for at in range(0, len(words), 5000):
            some = words[at : at + 5000]
            ids = np.array(self.tokenizer.encode_batch_fast([f" {_MARK} ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            marks = np.flatnonzero(ids == self.mark).tolist()
            if len(marks) == len(some) - 1:
                out += [ids[a + 1 : b].tobytes() for a, b in zip([-1, *marks], [*marks, len(ids)])]
            else:  # a word holds the mark itself
                out += [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in some]
        return out

    def _learn(self, words: list[str]) -> None:
        """Append the ids of words that have just been numbered."""
        split = [_letters_and_marks(w) for w in words]
        unseen = list({p for parts in split for p in parts} - self.parts.keys())
        self.parts.update(zip(unseen, self._encode_words(unseen)))
        found = [b"".join(map(self.parts.__getitem__, parts)) for parts in split]
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(i) // 4 for i in found], dtype=np.int64)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the bounds between texts."""
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        words = [_WORDS.findall(t) if _SEPARATORS.search(t) else t.split() for t in texts]
        for text in words:
            text.append(_END)
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []
        lengths = np.diff(self.first)[number]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[number] - ends + lengths, lengths)
        return self.ids[at], np.concatenate([[0], ends[np.cumsum([len(t) for t in words], dtype=np.int64) - 1]])


def _letters_and_marks(word: str) -> tuple[str, ...]:
    """A word and the stops or commas after its last letter, which a tokenizer always parts."""
    core = word.rstrip(_TAIL)
    if core and len(core) < len(word) and core[-1].lower()[-1].isalpha():
        return (core.lower() if core.isascii() and "<" not in core else core), word[len(core) :]
    return (word,)


@lru_cache(maxsize=2)
def _encoder(path: str, end_id: int) -> WordEncoder:
    return WordEncoder(path, end_id)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's tokens and its end id, cut into pieces of at most ``capacity`` tokens."""

    def run(batches):
        encoder = _encoder(tokenizer, end_id)
        for batch in batches:
            rows, docs_left = [], iter(batch.column(0).to_pylist())
            for chunk in text_chunks(t.as_py() for t in batch.column(1)):
                ids, bounds = encoder.encode(chunk)
                raw = memoryview(ids.astype("<u4")).cast("B")
                for a, b, doc in zip(bounds.tolist(), bounds[1:].tolist(), docs_left):
                    for k, at in enumerate(range(a, b, capacity)):
                        to = min(at + capacity, b)
                        rows.append((doc, k, at - a, to - at, zlib.crc32(raw[4 * at : 4 * to])))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(run, PIECE_SCHEMA)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: longest first, each into the fullest bin that still takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms: some bin has r tokens of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b, n = capacity, n, n + 1
        bins[i], offsets[i] = b, capacity - room
        left = room - size
        if left:
            with_room[left].append(b)
            rooms |= 1 << left
    return bins, offsets


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins below which no packing can go.

    Each dual-feasible function rounds lengths so that whatever shares a bin
    still sums to at most one bin. With threshold t, pieces over capacity - t
    count as a whole bin and pieces under t as nothing; the other family rounds
    multiples of 1 / k down, and keeps exact multiples.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    total = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    number = np.concatenate([[0], np.cumsum(count)])
    t = np.arange(0, capacity // 2 + 1)
    whole = number[-1] - number[capacity - t + 1]
    between = total[capacity - t + 1] - total[t]
    best = int(np.max(whole + -(-between // capacity)))
    sizes = np.arange(capacity + 1)
    for k in range(1, 33):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, sizes * k, (scaled // capacity) * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def _pack_partition(capacity: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], kind="stable").reset_index(drop=True)
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, weights=lengths).astype(np.int64)
        certified = len(used) <= bins_needed(lengths, capacity)
        return group.assign(bin=bins, offset=offsets, final=certified | (used[bins] == capacity))

    return run


def pack(items: DataFrame, capacity: int, pieces_per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: where each piece lies.

    Needs doc_id, piece and length (1 to ``capacity``). A sequence's pieces lie
    gapless from offset 0. An empty table gives an empty one. Pieces per
    partition bound a task's memory; every piece is packed. Sequences of one full
    piece count from 0 up; the others have negative ids, made of the step, the
    partition and the bin.
    """
    checkpoint_ready(items.sparkSession)
    columns = items.columns
    full = items.where(F.col("length") == capacity).select(
        *columns, F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    done, rest, last_bins, step = [full], items.where(F.col("length") < capacity), None, 0
    while True:
        n = rest.count()
        if n == 0:
            break
        partitions = -(-n // pieces_per_partition)
        packed = (
            rest.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(step)), F.lit(partitions)))
            .groupBy("_part")
            .applyInPandas(_pack_partition(capacity), f"{schema}, _part long, bin long, offset long, final boolean")
            .withColumn("sequence_id", F.bitwise_not(F.lit(step << 52) + F.col("_part") * (1 << 24) + F.col("bin")))
            .checkpoint()
        )
        is_open = ~F.col("final")
        bins = packed.where(is_open & (F.col("offset") == 0)).count()
        ends = partitions == 1 or (last_bins is not None and bins >= last_bins)
        done.append((packed if ends else packed.where("final")).select(*columns, "sequence_id", "offset"))
        if ends:
            break
        rest, last_bins, step = packed.where(is_open).select(*columns), bins, step + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``tokenizer`` is the path of a ``tokenizers`` file that every worker can
    read. A null or empty text is its end id alone. Each row of ``docs`` is a
    document; ``doc_id`` should be unique. Columns other than doc_id and text
    are not read.
    """
    checkpoint_ready(docs.sparkSession)
    return pack(pieces(docs, tokenizer, capacity, end_id).checkpoint(), capacity)
