"""Byte-level BPE encoding and decoding, from the vocabulary file of the ``tokenizers`` library.

The words of a partition are encoded together. An index maps each pair of
neighbouring symbols to all its positions; the lowest merge rank that still has
positions is applied to all of them at once, and only the lists of the pairs
beside a merge change. No word is scanned again for its next merge.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Cuts a text only where ``WORD`` cuts it too: before a word's leading space, and around other white space.
PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
CACHED_PIECES = 400_000
CHUNK_CHARS = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, as character to byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """Encoder and decoder of one vocabulary file; keeps the encodings of recent words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.token_bytes = {i: b for b, i in vocab.items()}
        self.byte_ids = [vocab[bytes([b])] for b in range(256)]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merges: list[tuple[int, int, int]] = []
        made_at: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (as_bytes(t) for t in (merge if isinstance(merge, list) else merge.split(" ")))
            a, b, ab = vocab[left], vocab[right], vocab[left + right]
            if max(made_at.get(a, -1), made_at.get(b, -1)) >= rank:
                raise ValueError(f"merge {rank} uses a symbol that a later merge makes")
            made_at.setdefault(ab, rank)
            self.ranks.setdefault((a, b), rank)
            self.merges.append((a, b, ab))
        self.special: dict[str, bytes] = {}
        for token in spec.get("added_tokens") or []:
            if token["lstrip"] or token["rstrip"] or token["single_word"]:
                raise ValueError(f"added token {token['content']!r} has unsupported flags")
            self.special[token["content"]] = np.uint32(token["id"]).tobytes()
            self.token_bytes[token["id"]] = token["content"].encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: Iterable[bytes]) -> list[np.ndarray]:
        """Ids of each word, found with one pair index over all of them."""
        symbols: list[int] = []
        bounds = [0]
        for w in words:
            symbols.extend(map(self.byte_ids.__getitem__, w))
            symbols.append(-1)
            bounds.append(len(symbols))
        symbols.append(-1)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        rank_of = self.ranks.get
        positions: dict[int, list[int]] = {}
        for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))):
            if rank is not None:
                positions.setdefault(rank, []).append(i)
        active = list(positions)
        heapq.heapify(active)

        def add(rank: int, i: int) -> None:
            if rank in positions:
                positions[rank].append(i)
            else:
                positions[rank] = [i]
                heapq.heappush(active, rank)

        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            found = positions.pop(rank)
            if left == right:
                found.sort()
            for i in found:
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue
                k = after[j]
                symbols[i], symbols[j] = merged, -2
                after[i], before[k] = k, i
                new = rank_of((merged, symbols[k]))
                if new is not None:
                    add(new, i)
                h = before[i]
                new = rank_of((symbols[h], merged))
                if new is not None:
                    add(new, h)
        ids = np.array(symbols, dtype=np.int64)
        kept = ids >= 0
        ends = np.concatenate([[0], np.cumsum(kept)])[bounds].tolist()
        ids = ids[kept].astype("<u4")
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = self.special_pattern.split if self.special_pattern else lambda t: [t]
        parts = [[p if p in self.special else PIECE.findall(p) for p in split(t)] for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        pieces: set[str] = set()
        for text in parts:
            pieces.update(*(p for p in text if not isinstance(p, str)))
        new = list(pieces - self.known.keys())
        words = [WORD.findall(p) for p in new]
        unseen = list({w for ws in words for w in ws} - self.known.keys())
        for word, ids in zip(unseen, self.encode_words(w.encode() for w in unseen)):
            self.known[word] = ids.tobytes()
        look_up = self.known.__getitem__
        for piece, ws in zip(new, words):
            if len(ws) > 1:
                self.known[piece] = b"".join(map(look_up, ws))
        return [b"".join(self.special[p] if isinstance(p, str) else b"".join(map(look_up, p)) for p in text) for text in parts]

    def decode(self, ids: bytes) -> str:
        tokens = map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def text_chunks(texts: Iterable[str | None], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Whole texts in lists of about ``chars`` characters; a null text is empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the token ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a byte-level BPE file that every worker can
    read. The strings of special tokens count as those tokens. Null and empty
    texts have no ids; other columns are not read, repeated rows stay.
    """

    def run(batches):
        bpe = load(vocabulary)
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            ids = [x for chunk in text_chunks(texts) for x in bpe.encode_texts(chunk)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(run, "id long, ids binary").withColumnRenamed("id", id_column)


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count, digest of its ids, and digest of the text decoded from them."""

    def run(batches):
        bpe = load(vocabulary)
        for batch in batches:
            n, ids_sha, text_sha = [], [], []
            for chunk in text_chunks(t.as_py() for t in batch.column(1)):
                for ids in bpe.encode_texts(chunk):
                    n.append(len(ids) // 4)
                    ids_sha.append(hashlib.sha256(ids).hexdigest())
                    text_sha.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
