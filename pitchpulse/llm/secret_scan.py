"""Secrets in texts: passwords and tokens that are assigned, access keys, and random strings.

A random string has no words or common letter groups, so a tokenizer needs far more
tokens for it than for other text of its length. A string of letters and digits
with few characters per token counts as random, unless it is a known kind of digest or
identifier: a checksum of a usual length, a UUID, or a name with numbers at the
ends of its parts.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pitchpulse.llm.byte_bpe import WORD, text_chunks

#: What each kind looks like, and the fewest characters of its value (the last group, or all of it).
KINDS = {
    "assign": (
        re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}
#: Texts without a match of these have no match of the kind, which is quick to tell for a whole batch.
NEEDED = {"assign": r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}
RANDOM = "random"
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_NEEDED_STRING = "[A-Za-z0-9+/_=-]{16}"
#: Random letters and digits take a token for 1.1 to 1.7 characters, words and names for over 1.75.
MOST_CHARS_PER_TOKEN = 1.7
_UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal digits.
_DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_SEPARATORS = re.compile(r"[+/_=-]+")
_NAME_PART = re.compile(r"[A-Za-z]*[0-9]*")
SECRET = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
Span = tuple[int, int, str]


@lru_cache(maxsize=2)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens={})


def is_random(text: str, ranks_file: str) -> bool:
    """Whether a string is no known digest or identifier and takes many tokens for its length."""
    if _UUID.fullmatch(text) or (len(text) in DIGEST_LENGTHS and _DIGEST.fullmatch(text)):
        return False
    if all(_NAME_PART.fullmatch(part) for part in _SEPARATORS.split(text)):
        return False
    return len(text) <= MOST_CHARS_PER_TOKEN * len(_encoding(ranks_file).encode_ordinary(text))


def known_kinds(text: str, kinds: list[str]) -> list[Span]:
    """Spans (start, end, kind) of the given kinds, leftmost first and without overlap within a kind."""
    out = []
    for kind in kinds:
        pattern, least = KINDS[kind]
        out += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m[1]) >= least]
    return out


def random_strings(text: str, ranks_file: str, known: list[Span]) -> list[Span]:
    """Spans of random strings that none of the ``known`` spans touches."""
    known = sorted(known)
    starts = [s[0] for s in known]
    reach = [0, *accumulate((s[1] for s in known), max)]  # the furthest end among the first i spans
    return [
        (m.start(), m.end(), RANDOM)
        for m in _STRING.finditer(text)
        if reach[bisect_left(starts, m.end())] <= m.start() and is_random(m[0], ranks_file)
    ]


def _spans(texts: pa.Array, ranks_file: str) -> Iterator[list[Span]]:
    """All spans of each text, by start and then by kind in the order of ``KINDS``."""
    texts = pc.fill_null(texts, "")
    rank = {kind: i for i, kind in enumerate([*KINDS, RANDOM])}
    possible = [pc.match_substring_regex(texts, p).to_pylist() for p in [*NEEDED.values(), _NEEDED_STRING]]
    values = (text for chunk in text_chunks(t.as_py() for t in texts) for text in chunk)
    for text, *may_have, may_be_random in zip(values, *possible):
        found = known_kinds(text, [k for k, may in zip(KINDS, may_have) if may])
        if may_be_random:
            found += random_strings(text, ranks_file, found)
        yield sorted(found, key=lambda s: (s[0], rank[s[2]]))


def with_secrets(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive) of each, in code points of ``text``.

    ``ranks_file`` is a ``tiktoken`` vocabulary that every worker can read. A null
    or empty text has none, repeated rows each get theirs, and a column named
    ``secrets`` is replaced.
    """
    rest = docs.drop("secrets")
    names = rest.columns
    entry = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in _spans(batch.column(names.index("text")), ranks_file)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, entry)], [*names, "secrets"])

    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField("secrets", ArrayType(SECRET))]))


def digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per row: the secrets of each known kind, a digest of their spans, and all spans as text.

    A span reads ``kind:start:end``; spans are joined by commas in text order.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for spans in _spans(batch.column(1), ranks_file):
                listed = [(kind, f"{kind}:{start}:{end}") for start, end, kind in spans]
                known = ",".join(s for kind, s in listed if kind != RANDOM)
                counts = [sum(kind == k for k, _ in listed) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(known.encode()).hexdigest(), ",".join(s for _, s in listed)))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(run, schema)
