"""The whole pipeline over a small made-up table: what goes, what changes and what is packed."""

from __future__ import annotations

import random
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline


def test_clean_documents_are_packed_whole_and_others_go(spark, tmp_path, vocabulary):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(2_000)]
    clean = {k: " ".join(rng.choices(words, k=rng.randint(20, 3_000))) for k in range(20)}
    texts = clean | {
        100: clean[3], 101: clean[3],  # exact copies
        102: clean[4] + " more",
        103: None, 104: "", 105: "123 !? 456",
        # The credential is made up for this test.
        106: " ".join(rng.choices(words, k=300)) + " password = hunter2hunter2 " + words[0],
    }
    spark.createDataFrame([(k, text, None, "web", len(text or "")) for k, text in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[row.doc_id].append((row.start, row.ids))
    assert pieces.keys() == clean.keys() | {106}
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    packed = {k: [i for _, ids in sorted(found) for i in ids] for k, found in pieces.items()}
    for k, text in clean.items():
        assert packed[k] == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    masked = "".join(tokenizer.id_to_token(i) for i in packed[106]).replace("</w>", "")
    assert "hunter" not in masked and words[0] in masked
