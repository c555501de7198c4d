"""Secrets, personal data and winnowed fingerprints, against plain searches of whole texts."""

from __future__ import annotations

import hashlib
import random
import re

from campaignkit.llm.personal_data import KINDS, personal_data_report
from campaignkit.llm.secret_scan import find_secrets, mask, mask_secrets, secret_report, token_checksum
from campaignkit.llm.winnowing import GRAM, WINDOW, compare_fingerprints, gram_hashes, winnow
from tests.llm.conftest import ODD_TEXTS

#: Made-up credentials and personal data for these tests.
FRAGMENTS = [
    "password=hunter22", "Token : 'abc.def-12'", "api_key=x", "APIKEY=\"0123456789\"", "secret", "AKIA", "AKIA" + "B7" * 9,
    "0a" * 12, "deadbeef" * 5, "a@b.example", "x_y@c.d@e.f", "a@b", "user@host-1.example.org", "1.2.3.4", "999.1.1.1",
    "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (784) 555-8120", "+12", "5 5 5", "+", "é", "🙂", "\n",
    " ", ".", "-", "_", "tokentoken=abcdefg", "%", "007.02.03.004",
]


def random_texts(seed: int, count: int) -> dict[int, str]:
    rng = random.Random(seed)
    return {1000 + k: "".join(rng.choice(FRAGMENTS) + rng.choice(["", " ", "", "x"]) for _ in range(rng.randint(0, 25))) for k in range(count)}


def listed(spans: list[tuple[int, int, int]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kinds[place]}:{start}:{end}" for start, place, end in sorted(spans))


def test_secrets_equal_a_plain_search(documents):
    rules = [
        (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
         lambda m: len(m[2]) >= 6),
        (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    texts = ODD_TEXTS | random_texts(1, 300)
    for row in secret_report(documents(texts)).collect():
        spans = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in p.finditer(texts[row.doc_id] or "") if ok(m)]
        expected = listed(spans, ("assign", "access", "hex"))
        assert row.spans == expected and row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
    assert secret_report(documents([])).count() == 0


def test_checksummed_tokens_need_the_right_checksum():
    body = "Ab1" * 10
    good = f"ghp_{body}{token_checksum(body)}"
    assert [s.kind for s in find_secrets(f"see {good}, ok")] == ["signed"]
    assert not find_secrets(f"see {good[:-1]}{'a' if good[-1] != 'a' else 'b'}, ok")


def test_masking_changes_only_texts_with_secrets(spark):
    rows = [(1, "é password=hunter22 end", 23), (2, "clean", 99), (3, None, None)]
    masked = mask_secrets(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()
    assert [tuple(r) for r in masked] == [(1, "é [SECRET] end", 14), (2, "clean", 99), (3, None, None)]
    assert mask(f"token = \"{'0a' * 20}\"") == '[SECRET]"'


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_a_plain_search(documents):
    count = lambda m: len(re.sub("[^0-9]", "", m[0]))
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15),
    ]
    texts = ODD_TEXTS | random_texts(2, 300) | {5000: "1" * 30_000, 5001: "1.2.3.4 " * 500}
    for row in personal_data_report(documents(texts)).collect():
        spans = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, texts[row.doc_id] or "") if ok(m)]
        expected = listed(spans, KINDS)
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), (texts[row.doc_id][:200], expected, row.spans)
        assert tuple(row[f"n_{kind}"] for kind in KINDS) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(4))
        assert set(filter(None, expected.split(","))) <= set(row.spans.split(","))
    assert personal_data_report(documents([])).count() == 0


def test_contexts_of_known_identifiers_reveal_mistyped_ones(documents):
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881"]
    texts = {k: f"Order paid by card {card} today" for k, card in enumerate(cards)}
    texts |= {10: "Paid by card 4111-1111-1111-1112, thanks", 11: "Room 4111-1111-1111-1112 is free", 12: "Paid by card 12"}
    rows = {r.doc_id: r for r in personal_data_report(documents(texts)).collect()}
    assert rows[10].spans == "card:13:32" and rows[10].n_card == 0
    assert rows[11].spans == "" == rows[12].spans


def numbers(seed: int, valid: int, invalid: int) -> list[str]:
    """Made-up 16-digit numbers, of which so many pass the card checksum."""
    rng, found = random.Random(seed), {True: [], False: []}
    while len(found[True]) < valid or len(found[False]) < invalid:
        number = str(rng.randrange(10**15, 10**16))
        found[luhn(number)].append(number)
    return found[True][:valid] + found[False][:invalid]


def test_many_mistyped_cards_are_found_but_not_arbitrary_numbers(documents):
    texts = {k: f"Paid by card {n} today" for k, n in enumerate(numbers(4, 40, 60))}
    texts |= {1000 + k: f"See order number {n} today" for k, n in enumerate(numbers(5, 10, 90))}
    rows = {r.doc_id: r for r in personal_data_report(documents(texts)).collect()}
    assert all(rows[k].spans == "card:13:29" for k in range(100))
    assert all(rows[1000 + k].spans == ("card:17:33" if k < 10 else "") for k in range(100))


def test_found_values_teach_further_patterns(documents):
    cards = numbers(6, 10, 12)
    texts = {k: f"Paid by card {n} today" for k, n in enumerate(cards[:16])}
    texts |= {100 + k: f"Please charge account {n} today" for k, n in enumerate(cards[10:])}
    rows = {r.doc_id: r for r in personal_data_report(documents(texts)).collect()}
    assert all(rows[100 + k].spans == "card:22:38" for k in range(12))


def test_learned_patterns_find_grouped_and_wrapped_values_whole(documents):
    # All numbers and addresses are made up.
    texts = {k: f"Paid by card {n}" for k, n in enumerate(numbers(7, 6, 0))}
    texts |= {10 + k: f"Please call us: +49 30 123 45{k}0" for k in range(6)}
    texts |= {20 + k: f"From: John <john{k}@mail.example> wrote" for k in range(6)}
    wanted = {
        30: ("Paid by card 4111 1111 1111 1112 12/27", "card", "4111 1111 1111 1112"),
        31: ("Paid by card (4111.1111.1111.1112).", "card", "4111.1111.1111.1112"),
        32: ("Please call us: (030) 123 4567. 5 people", "phone", "(030) 123 4567"),
        33: ("Please call us 030-123 4567, or", "phone", "030-123 4567"),
        34: ("From: John <john@localhost> wrote", "email", "john@localhost"),
        35: ("From: John john@localhost.", "email", "john@localhost"),
    }
    rows = {r.doc_id: r for r in personal_data_report(documents(texts | {k: t for k, (t, _, _) in wanted.items()})).collect()}
    for k, (text, kind, value) in wanted.items():
        at = text.index(value)
        assert rows[k].spans == f"{kind}:{at}:{at + len(value)}", text


def test_winnowing_keeps_its_guarantee():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    for _ in range(50):
        shared = text(GRAM + WINDOW - 1)
        one, other = (set(winnow(text(rng.randint(0, 300)) + shared + text(rng.randint(0, 300)))[0].tolist()) for _ in "ab")
        assert one & other


def test_short_texts_stay_related_when_half_of_them_changes():
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    for size in range(80, 158):
        half = text(size - size // 2)
        one, other = (set(winnow(half + text(size // 2))[0].tolist()) for _ in "ab")
        assert one & other


def test_the_rightmost_smallest_hash_of_each_window_is_chosen():
    for text in ("abcab" * 40, "short", "a" * 200, "x" * 17):
        hashes = gram_hashes(text).tolist()
        width = min(WINDOW, len(hashes))
        expected = sorted({
            max((i for i in range(at, at + width)), key=lambda i: (-hashes[i], i)) for at in range(len(hashes) - width + 1)
        })
        assert winnow(text)[1].tolist() == expected


def test_equal_texts_have_equal_fingerprints(documents):
    docs = documents(ODD_TEXTS).selectExpr("doc_id", "text", "text as copy", "'something else entirely' as other")
    rows = {r.doc_id: r for r in compare_fingerprints(docs, ["copy", "other"]).collect()}
    assert all(r.fingerprint == r.copy_fingerprint and r.near_copy == 1.0 for r in rows.values())
    assert all(r.near_other == 0.0 for r in rows.values())
    assert rows[1].fingerprint == "" == rows[2].fingerprint and rows[14].fingerprint == rows[15].fingerprint


def test_results_take_the_place_of_columns_with_their_names(spark):
    texts = spark.createDataFrame([(1, "a" * 40, "b", "old", -1.0)], "doc_id long, text string, other string, fingerprint string, near_other double")
    row = compare_fingerprints(texts, ["other"]).first()
    assert row.asDict().keys() == {"doc_id", "fingerprint", "other_fingerprint", "near_other"}
    assert row.fingerprint not in ("", "old") and row.near_other == 0.0
