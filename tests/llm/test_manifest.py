"""Dataset manifests against a plain construction of the same trees."""

from __future__ import annotations

import hashlib

from campaignkit.llm.manifest import FIELDS, build_manifest, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[: len(FIELDS)]))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's siblings, left and right, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = k // 8 * 8
            path.append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 8])))
        nodes, at = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], paths


def rows_of(sizes: dict[str | None, int]) -> list[tuple]:
    rows = [(lang, k) for lang, size in sizes.items() for k in range(size)]
    return [(7 * i, None if i % 5 == 0 else "é", lang, k, None if i % 11 == 0 else f"Text {k}", "clash")
            for i, (lang, k) in enumerate(rows)]


def test_proofs_equal_those_of_a_plain_tree(spark):
    for sizes in ({"en": 1}, {"en": 9, None: 1}, {"en": 600, "de": 64, "é": 65, None: 8, "fr": 1}):
        rows = rows_of(sizes)
        changed = [(*row[:4], row[4] and row[4].lower(), row[5]) if k % 3 == 0 else row for k, row in enumerate(rows)]
        langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
        of_lang = {lang: tree([leaf(row) for row in rows if row[2] == lang]) for lang in langs}
        root, above = tree([of_lang[lang][0] for lang in langs])
        manifest = build_manifest(spark.createDataFrame(rows[::-1], SCHEMA))
        found = {row.doc_id: row for row in verify_documents(manifest, spark.createDataFrame(changed, SCHEMA)).collect()}
        assert len(found) == len(rows) and manifest.root == root
        for lang, upper in zip(langs, above):
            own = [(row, now) for row, now in zip(rows, changed) if row[2] == lang]
            for (row, now), path in zip(own, of_lang[lang][1]):
                folded = leaf(now)
                for left, right in path + upper:
                    folded = digest(left + folded + right)
                proof = digest("".join(left + right for left, right in path + upper))
                expected = (row[0], leaf(row), of_lang[lang][0], root, proof, folded, row == now)
                assert tuple(found[row[0]]) == expected


def test_missing_unknown_and_repeated_documents(spark):
    rows = [(1, "a", "en", 1, "x", ""), (1, "a", "en", 1, "x", ""), (1, "a", "en", 1, "y", ""), (None, "a", "en", 1, "z", ""),
            (2, "a", "en", 1, "gone", "")]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    now = spark.createDataFrame([*rows[:4], (3, "a", "en", 1, "new", "")], SCHEMA)
    found = sorted((row.doc_id or 0, row.verified, row.folded_root is None) for row in verify_documents(manifest, now).collect())
    assert found == [(0, True, False), (1, True, False), (1, True, False), (1, True, False), (2, False, True)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(empty)
    assert manifest.root is None and verify_documents(manifest, empty).count() == 0
