from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder with the vocabulary files of public tokenizers."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Build a documents table, with two more columns whose names results also use."""
    def build(rows):
        return spark.createDataFrame(
            [(i, text, "en", source, None if text is None else len(text), "x", "y")
             for i, text, source in (row if len(row) == 3 else (*row, "web") for row in rows)], DOCUMENTS)
    return build


@pytest.fixture
def odd_docs(docs):
    """Null ids, texts and sources, empty and white-space texts, repeated rows and a very long text."""
    long = " ".join(f"word{i}" for i in range(60_000))
    return docs([
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One", None), (6, "a b c d e f g"), (6, "a b c d e f g"),
        (None, "a b c d e f g"), (None, None, None), (7, long), (8, long + " end"), (9, "x" * 300_000), (10, "déjà  vu ﬁ 漢字 \U0001d11e\x00")])
