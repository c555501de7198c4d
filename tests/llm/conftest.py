"""Small document tables with odd rows."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table (doc_id, text, and a column whose name clashes with operators' own)."""

    def build(texts: dict | list):
        rows = list(texts.items()) if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, length int")

    return build


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Texts that are null, blank, very long, repeated, or hold control strings and rare characters.
ODD_TEXTS = {
    1: None, 2: "", 3: " ", 4: "  two  blanks ", 5: "a\n\n b\tc\r\nd", 6: "▁ ▁▁x ▁", 7: "ﬁ ﬀ Å é İ ſ K x́ ́y H̱",
    8: "日本 語　x", 9: "\x00 a\x1cb !\x1c!", 10: "<s> </s>a</s>b <|endoftext|> c<|startoftext|>d <|ENDOFTEXT|>",
    11: "don't 'tis 12't &'t ...'s it's", 12: "word " * 30_000, 13: "x" * 5_000, 14: "same text", 15: "same text",
}
