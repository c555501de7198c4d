"""SentencePiece ids from distinct words, against the library on whole texts."""

from __future__ import annotations

import random
from array import array

from sentencepiece import SentencePieceProcessor

from campaignkit.llm.pieces import MarkedWordEncoder, encode_texts, piece_report
from tests.llm.conftest import ODD_TEXTS


def test_words_give_the_librarys_ids(vocabulary):
    file = vocabulary("piece_bpe_32k.model")
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS.values()]
    texts += ["".join(rng.choices("aé ▁\n'.1<s>/Σ  ́\U0001f642", k=rng.randint(0, 40))) for _ in range(3000)]
    whole = SentencePieceProcessor(model_file=file)
    for text, ids in zip(texts, MarkedWordEncoder(file).encode(texts)):
        assert array("I", ids).tolist() == whole.encode(text, add_bos=True, add_eos=True), repr(text[:50])


def test_texts_come_back(documents, vocabulary):
    file = vocabulary("piece_bpe_32k.model")
    rows = {r.doc_id: r for r in encode_texts(documents(ODD_TEXTS), file).collect()}
    assert rows[1].ids == [1, 2] == rows[2].ids
    for doc_id, text in ODD_TEXTS.items():
        assert rows[doc_id].decoded == (text or "").replace("▁", " ")
    report = {r.doc_id: r for r in piece_report(documents(ODD_TEXTS), file).collect()}
    assert all(report[i].n_tokens == len(rows[i].ids) for i in ODD_TEXTS)
    assert report[14].ids_sha256 == report[15].ids_sha256
    assert piece_report(documents([]), file).count() == 0
