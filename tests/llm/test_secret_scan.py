"""All passwords, tokens and keys in this file are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from pitchpulse.llm import secret_scan

ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _found(rows):
    return {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in rows}


def test_known_kinds(documents, ranks):
    hexes = "0123456789abcdef" * 2
    texts = {
        1: None, 2: "", 3: 'é password = "hunter22" and on', 4: "token: token: abcdef", 5: "API_KEY='abc12'", 6: "apikey=abcdef",
        7: "AKIA" + "A1" * 8, 8: "AKIAAKIA0123456789", 9: f"x{hexes[:24]}g {"abcdef" * 3}abcde", 10: f"Token={hexes}", 11: "ſecret=abcdefgh",
        12: "word " * 30000 + "passwd:abcdef",
    }
    got = _found(secret_scan.with_secrets(documents([*texts.items()]).withColumn("secrets", F.lit(1)), ranks).collect())
    assert got == {
        1: [], 2: [], 3: [("assign", 2, 22)], 4: [], 5: [], 6: [("assign", 0, 13)], 7: [("access", 0, 20)], 8: [], 9: [("hex", 1, 25)],
        10: [("assign", 0, 38), ("hex", 6, 38)], 11: [], 12: [("assign", 150000, 150013)],
    }
    assert secret_scan.with_secrets(documents([]), ranks).count() == 0


def test_random_strings_stand_out_from_names_and_digests(documents, ranks):
    rng = random.Random(3)
    random_ones = ["".join(rng.choices(string.ascii_letters + string.digits, k=n)) for n in range(20, 60)]
    random_ones += [base64.urlsafe_b64encode(rng.randbytes(n)).decode() for n in range(18, 40)]
    plain = [
        "x86_64-pc-linux-gnu2", "photo_2021-03-04_12-33", "IMG20210304123355", "MozillaFirefox102Release", "Donaudampfschifffahrtsgesellschaft",
        "f81d4fae-7dec-11d0-a765-00a0c91e6bf6", hashlib.sha1(b"x").hexdigest().upper(), "4915100405443890", "https-www-example-com-2021", "-" * 4000,
    ]
    rows = [(i, f"Look at {s} here") for i, s in enumerate(random_ones + plain)]
    got = _found(secret_scan.with_secrets(documents(rows), ranks).collect())
    caught = [got[i] == [("random", 8, 8 + len(s))] for i, s in enumerate(random_ones)]
    assert sum(caught) >= 0.95 * len(caught)
    assert not any(got[len(random_ones) + i] for i in range(len(plain)))


def test_digests_list_all_spans(documents, ranks):
    secret = "q7Zp1Xk9Vb3Tn5Rw8Lm2"
    text = f"token=abcdef {secret} password: 0123456789abcdef01234567"
    rows = secret_scan.digests(documents([(1, text), (1, text), (2, None)]), ranks).collect()
    at = text.index("password")
    known = f"assign:0:12,assign:{at}:{len(text)},hex:{at + 10}:{len(text)}"
    spans = f"assign:0:12,random:13:33,assign:{at}:{len(text)},hex:{at + 10}:{len(text)}"
    want = (1, 2, 0, 1, hashlib.sha256(known.encode()).hexdigest(), spans)
    assert sorted(map(tuple, rows)) == [want, want, (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")]


def test_assignments_match_a_plain_search(documents, ranks):
    rng = random.Random(9)
    parts = ["token", "Password", "api_key", "apiKEY", "=", ":", " ", '"', "'", "abc", "x1/9", "é", "\n"]
    texts = {i: "".join(rng.choices(parts, k=30)) for i in range(400)}
    got = _found(secret_scan.with_secrets(documents([*texts.items()]), ranks).collect())
    for i, text in texts.items():
        assert [s[1:] for s in got[i] if s[0] == "assign"] == [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
