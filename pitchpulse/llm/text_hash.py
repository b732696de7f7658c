"""Hashes of words and of runs of consecutive words, computed for many texts at once.

A word is a run of bytes other than ASCII white space. Word and run hashes are
Rabin-Karp polynomials modulo 2**64, taken from running sums, so a text costs a
few array operations however many runs of words it has. Equal word sequences
have equal hashes whatever white space lies between the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class WordBlock:
    """Words of the texts in rows [first, last) of a batch.

    Row ``first + i`` has the bytes from ``offsets[i]`` and the words from ``bounds[i]`` on.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        values = np.full(size, base, dtype=np.uint64)
        values[0] = 1
        return np.cumprod(values, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 2**64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(2 * BLOCK_BYTES, 1 << int(n + 1).bit_length()))


def running_sum(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets between them; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Words and word hashes, in blocks of about ``block_bytes`` that never cut a text."""
    if not len(texts):
        return
    data, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _block(first: int, last: int, data: np.ndarray, offsets: np.ndarray) -> WordBlock:
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    power, inverse = powers(n)
    total = running_sum(_BYTE_VALUE[data] * power[:n])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return WordBlock(first, last, data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` consecutive word hashes, ``len(words) - k + 1`` of them."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = powers(len(words))
    total = running_sum(words * power[: len(words)])
    return mix((total[k:] - total[:n]) * inverse[:n])


def row_of_word(bounds: np.ndarray) -> np.ndarray:
    """For each word of a block, its text's row within the block."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def block_texts(block: WordBlock) -> list[bytes]:
    """The texts of a block in UTF-8."""
    data = block.data.tobytes()
    return [data[a:b] for a, b in zip(block.offsets.tolist(), block.offsets[1:].tolist())]


def texts_without(block: WordBlock, gone: np.ndarray) -> list[str]:
    """Each text without the words that are ``gone`` and the white space after them."""
    out = []
    for text, base, a, b in zip(block_texts(block), block.offsets.tolist(), block.bounds, block.bounds[1:]):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]))).reshape(-1, 2)
        starts = np.append(block.starts[a:b] - base, len(text))
        at, kept = 0, []
        for first, last in edges.tolist():
            kept.append(text[at : starts[first]])
            at = starts[last]
        out.append(b"".join([*kept, text[at:]]).decode())
    return out
