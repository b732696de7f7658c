import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchpulse.llm import byte_bpe, packing

TEXTS = [None, "", " ", "Hello  world\n\n it's 12345 ", "naïve café \U0001f600　x", "aaaa" * 3000, "<|endoftext|> a <s>",
         "a\x1cb \x01 c", "Don't STOP... İstanbul ß.", "word, " * 9000, "word, " * 9000]


def _load(path):
    t = Tokenizer.from_file(path)
    t.no_padding()
    t.no_truncation()
    return t


def test_byte_bpe_round_trip(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = _load(path)
    got = {r["doc_id"]: r for r in byte_bpe.round_trip_digests(documents(enumerate(TEXTS)), path).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


#: Letters that change their length in lower case, combining marks, stops and white space.
ODD_LETTERS = st.text(st.sampled_from("aZİıßẞΣς\u0307\u0301éÉ.,;:!?<>' \n"), max_size=12)


@settings(max_examples=1200, deadline=None)
@given(st.text(max_size=40) | ODD_LETTERS)
def test_encoders_agree_with_the_library(tokenizer_dir, text):
    for name, encode in (
        ("byte_bpe_50k.json", lambda p: byte_bpe.load(p).encode_texts([text])[0]),
        ("word_bpe_49k.json", lambda p: packing._encoder(p, 1).encode([text])[0][:-1].astype("<u4").tobytes()),
    ):
        path = os.path.join(tokenizer_dir, name)
        assert np.frombuffer(encode(path), "<u4").tolist() == _library(path).encode(text, add_special_tokens=False).ids


_libraries = {}


def _library(path):
    if path not in _libraries:
        _libraries[path] = _load(path)
    return _libraries[path]


def _check_layout(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_packed_documents(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = packing.packed_documents(documents(enumerate(TEXTS)), path).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*_library(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(k, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i) == want
    _check_layout(rows, 4096)


@pytest.mark.parametrize("per_partition", [50, 50_000])
def test_packing_keeps_every_piece_and_stays_near_the_bound(spark, per_partition):
    rng = np.random.default_rng(2)
    lengths = [int(x) for x in rng.integers(1, 101, 400)] + [100] * 5
    rows = [(i, 0, n) for i, n in enumerate(lengths)] + [(7, 0, 100)] * 3 + [(None, None, 100), (None, None, 100), (None, None, 30)]
    items = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = packing.pack(items, 100, per_partition).collect()
    assert len(packed) == len(rows)
    sequences = _check_layout(packed, 100)
    assert sequences <= 1.06 * packing.bins_needed(np.array([r[2] for r in rows]), 100) + 1


def test_no_pieces(documents, tokenizer_dir):
    assert packing.packed_documents(documents([]), os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0
