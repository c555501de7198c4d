"""Alignment of two tokenizers against a plain comparison of all byte ranges."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from campaignkit.llm.token_alignment import TextAligner, align_tokenizers, ranks_of
from tests.llm.conftest import ODD_TEXTS

TEXTS = {k: text for k, text in ODD_TEXTS.items() if len(text or "") < 10_000} | {
    20: "a\n  b \n c", 21: " <0x41> <|endoftext|>", 22: "naïve 😀日本 naïve", 23: "x" * 3000 + " " + "日本" * 900}


@pytest.fixture(scope="module")
def files(vocabulary):
    return vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")


def plain(aligner: TextAligner, text: str | None) -> tuple[list[int], str, list[tuple[int, int]]]:
    """Counts, groups and links of one text from the ranges of all its tokens."""
    if not text:
        return [0] * 4, "", []
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    tokens_a, tokens_b = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if not b"".join(tokens_a) == b"".join(tokens_b) == (" " + text).encode():
        return [0] * 4, "", []
    ends_a, ends_b = [0, *accumulate(map(len, tokens_a))], [0, *accumulate(map(len, tokens_b))]
    places_a, places_b = ({end: k for k, end in enumerate(ends)} for ends in (ends_a, ends_b))
    common = sorted(places_a.keys() & places_b.keys())
    groups = [",".join(map(str, a[places_a[i] : places_a[j]])) + "|" + ",".join(map(str, b[places_b[i] : places_b[j]]))
              for i, j in zip(common, common[1:])]
    owner_a, owner_b = (np.repeat(np.arange(len(ends) - 1), np.diff(ends)) for ends in (ends_a, ends_b))
    links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a.tolist(), owner_b.tolist())))]
    return [len(a), len(b), len(groups), len(links)], hashlib.sha256(";".join(groups).encode()).hexdigest(), links


def test_alignment_equals_a_plain_comparison(documents, files):
    aligner = TextAligner(*files)
    expected = {k: plain(aligner, text) for k, text in TEXTS.items()}
    counts = Counter(pair for _, _, links in expected.values() for pair in set(links))
    best: Counter = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for block_characters in (1, 10_000_000):
        rows = align_tokenizers(documents(TEXTS), *files, block_characters=block_characters).collect()
        assert len(rows) == len(TEXTS)
        for row in rows:
            sizes, digest, links = expected[row.doc_id]
            assert [row.n_a, row.n_b, row.n_groups, row.n_links] == sizes and row.groups_sha256 == digest
            assert row.count_sum == sum(counts[pair] for pair in links)
            assert row.n_best == sum(counts[pair] == best[pair[0]] for pair in links)
    assert any(row.n_links == 0 and "▁" in (TEXTS[row.doc_id] or "") for row in rows)


def test_repeated_rows_and_empty_tables(documents, files):
    rows = align_tokenizers(documents([(1, "same text"), (1, "same text"), (None, "same text")]), *files).collect()
    assert [row.count_sum for row in rows] == [3 * rows[0].n_links] * 3
    assert align_tokenizers(documents([]), *files).count() == 0


def test_galloping_search_finds_first_entries_not_smaller():
    rng = np.random.default_rng(3)
    for _ in range(200):
        longer = np.unique(rng.integers(1, 500, rng.integers(1, 200)))
        ends = np.sort(rng.integers(1, longer[-1] + 1, 40))
        wanted = np.searchsorted(longer, ends)
        starts = rng.integers(0, wanted + 1)
        assert (ranks_of(ends, longer, starts) == wanted).all()
