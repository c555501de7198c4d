"""SimHash groups, against comparing all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
from xxhash import xxh64_intdigest

from campaignkit.llm.components import connected_components
from campaignkit.llm.simhash import drop_near_duplicates, fuzzy_keys, near_duplicates, spanning_links, text_fingerprint
from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_all_errors_of_up_to_three_bits_share_a_key():
    word = np.uint64(0x0123456789ABCDEF)
    patterns = np.array(
        [sum(1 << b for b in bits) for n in range(4) for bits in itertools.combinations(range(64), n)], dtype=np.uint64
    )
    position, keys = fuzzy_keys(patterns ^ word)
    assert len(np.unique(position[np.isin(keys, fuzzy_keys(np.array([word]))[1])])) == len(patterns)


def test_groups_equal_those_of_all_pairs(documents):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = dict(ODD_TEXTS)
    for k in range(25):
        base = rng.choices(words, k=300)
        for copy in range(8):  # near copies: a few words differ
            changed = list(base)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(300)] = rng.choice(words)
            texts[1000 + 8 * k + copy] = " ".join(changed)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert all(text_fingerprint(t or "") == prints[i] for i, t in texts.items())
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(texts, 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    docs = documents(texts)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", find(i)) for i in texts}
    assert len({c for _, c in found.values()}) < len(texts) - 50
    kept = drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({find(i) for i in texts})
    assert kept.columns == docs.columns


def test_rows_without_ids_and_empty_tables(documents):
    docs = documents([(None, "a b c"), (None, "a b c"), (3, "a b c"), (2, "a b c"), (None, "x y z w")])
    rows = near_duplicates(docs).collect()
    assert sorted((r.component_id or 0) for r in rows) == [0, 2, 2, 2, 2]
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(docs).collect()) == [0, 2]
    assert near_duplicates(documents([])).count() == 0 == drop_near_duplicates(documents([])).count()


def test_repeated_ids_lose_no_unrelated_text(documents):
    docs = documents([(5, "one two three four"), (5, "five six seven eight"), (3, "five six seven eight")])
    kept = sorted((r.doc_id, r.text) for r in drop_near_duplicates(docs).collect())
    assert kept == [(3, "five six seven eight"), (5, "one two three four")]


def test_spanning_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(6)
    prints = np.unique(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 24, (400, 2), dtype=np.uint64), axis=1))
    ones, others = spanning_links(prints, 2)
    assert (np.bitwise_count(ones ^ others) <= 2).all() and len(ones) == len(prints) - 1


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    random.Random(7).shuffle(chain)
    links = spark.createDataFrame(chain + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
