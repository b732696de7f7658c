"""Helpers to build small document tables with odd rows."""

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, lang) rows."""

    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "made-up", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS)

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
