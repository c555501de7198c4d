"""Credentials in texts: keyword search, anchored patterns near the hits, checksums.

An Aho-Corasick automaton finds every keyword of every rule in one pass.  A
rule's regular expression then runs only where one of its keywords begins.
Tokens that carry a checksum of themselves count only if it is right.  Long
hexadecimal runs have no keyword and are found by their own pattern.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "signed")

_SECRET_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Access tokens of code hosts and package registries: 30 random characters and 6 of checksum.
_SIGNED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
_SIGNED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


class Span(NamedTuple):
    """A finding; ``start`` and ``end`` (exclusive) count code points."""

    kind: str
    start: int
    end: int


def token_checksum(body: str) -> str:
    """The CRC-32 of a token's random part, as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


@functools.cache
def _automaton():
    from ahocorasick import Automaton

    automaton = Automaton()
    for kind, keywords in (("assign", _SECRET_NAMES), ("access", ("akia",)), ("signed", _SIGNED_PREFIXES)):
        for keyword in keywords:
            automaton.add_word(keyword, (kind, len(keyword)))
    automaton.make_automaton()
    return automaton


_RULES = {
    "assign": (_ASSIGN, lambda match: len(match[1]) >= 6),
    "access": (_ACCESS, lambda match: len(match[0]) >= 20),
    "signed": (_SIGNED, lambda match: match[2] == token_checksum(match[1])),
}


def find_secrets(text: str | None) -> list[Span]:
    """All findings in a whole text by start, then kind; within a kind none overlap.

    A match that fails its rule's length or checksum is dropped, and the search
    for its kind goes on behind it.
    """
    if not text:
        return []
    spans = [Span("hex", *match.span()) for match in _HEX.finditer(text)]
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
    free = dict.fromkeys(_RULES, 0)
    starts = sorted((last - length + 1, kind) for last, (kind, length) in _automaton().iter(lowered))
    for start, kind in starts:
        pattern, valid = _RULES[kind]
        if start >= free[kind] and (match := pattern.match(text, start)):
            free[kind] = match.end()
            if valid(match):
                spans.append(Span(kind, *match.span()))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def secret_report(docs: DataFrame) -> DataFrame:
    """Findings in every whole text of ``docs``, one row per document.

    ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``; ``spans`` (all findings
    as ``kind:start:end``, joined by commas) and ``base_sha256`` (digest of the
    same list without checksummed tokens).  Null texts count as empty, repeated
    rows give repeated results, other columns are ignored, and an empty table
    gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py()) for text in batch.column(1)]
            base = [_joined([s for s in spans if s.kind != "signed"]) for spans in found]
            counts = {f"n_{k}": [sum(s.kind == k for s in spans) for spans in found] for k in KINDS[:3]}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                **{name: pa.array(values, pa.int64()) for name, values in counts.items()},
                "base_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in base], pa.string()),
                "spans": pa.array([_joined(spans) for spans in found], pa.string()),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def mask(text: str | None, replacement: str = "[SECRET]") -> str | None:
    """The text with every finding replaced; overlapping findings are replaced as one."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], replacement]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars`` counted again where they were.

    Texts without findings, null ones included, and all other columns stay as they are.
    """

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column("text").to_pylist()
            new = [mask(text) for text in old]
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))
            if (at := batch.schema.get_field_index("n_chars")) >= 0:
                counts = batch.column(at).to_pylist()
                counts = [n if a == b else len(b) for n, a, b in zip(counts, old, new)]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(counts, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(masked, docs.schema)
