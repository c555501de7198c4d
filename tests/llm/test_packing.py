"""Packing, against ids from the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from campaignkit.llm.packing import ChunkEncoder, non_negative_least_squares, pack_documents, plan_sequences
from tests.llm.conftest import ODD_TEXTS


def test_chunks_give_the_tokenizers_ids(vocabulary):
    file = vocabulary("word_bpe_49k.json")
    rng = random.Random(1)
    letters = "aEé ▁\n'.,1<|s>/ABΣ  ́\U0001f642"
    texts = [t or "" for t in ODD_TEXTS.values()]
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)]
    whole = Tokenizer.from_file(file)
    for text, ids in zip(texts, ChunkEncoder(file).encode(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text[:50])


def test_vocabularies_that_tell_case_apart_are_refused(vocabulary):
    with pytest.raises(ValueError, match="case"):
        ChunkEncoder(vocabulary("byte_bpe_50k.json"))


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(documents, vocabulary):
    file, window = vocabulary("word_bpe_49k.json"), 256
    rng = random.Random(2)
    texts = ODD_TEXTS | {100 + k: "one two three " * rng.randint(0, 120) for k in range(300)}
    rows = pack_documents(documents(texts), file, window=window, keep_ids=True).collect()
    whole, documents_seen, sequences = Tokenizer.from_file(file), defaultdict(list), defaultdict(list)
    for row in rows:
        documents_seen[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes()) and len(row.ids) == row.length
    for doc_id, text in texts.items():
        pieces = sorted(documents_seen[doc_id], key=lambda r: r.start)
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for piece in pieces for i in piece.ids] == ids
        assert {piece.doc_tokens for piece in pieces} == {len(ids)}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= window
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(r.length for r in rows) / (window * len(sequences)) > 0.95


def test_repeated_rows_and_null_ids_are_packed(documents, vocabulary):
    docs = documents([(None, "a"), (None, "a"), (1, "b"), (1, "b")])
    rows = pack_documents(docs, vocabulary("word_bpe_49k.json")).collect()
    assert [r.length for r in rows] == [2] * 4 and {r.sequence_id for r in rows} == {0}
    assert pack_documents(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_plan_uses_every_piece_once_and_fills_windows():
    rng = np.random.default_rng(3)
    counts = Counter((rng.gamma(1.5, 60, 200_000).astype(int) % 255 + 1).tolist())
    plan = plan_sequences(counts)
    used = Counter()
    for combination, repeats in plan:
        assert sum(combination) <= 256
        used.update({k: n * repeats for k, n in Counter(combination).items()})
    assert used == counts
    assert sum(k * n for k, n in counts.items()) / (256 * sum(n for _, n in plan)) > 0.995


def test_least_squares_finds_a_known_non_negative_solution():
    rng = np.random.default_rng(4)
    matrix, wanted = rng.random((30, 12)), np.maximum(0, rng.standard_normal(12))
    assert np.allclose(non_negative_least_squares(matrix, matrix @ wanted, 50), wanted, atol=1e-4)
