"""Alignment of two tokenizers over the same texts.

Both token sequences of a text are reduced to the byte offsets where tokens end.
The shorter list of ends drives a galloping search into the longer one: where an
end is common to both, a group of tokens closes, and the ranks found on the way
say which tokens of one side overlap which of the other.  Neither tokenizer
joins anything across a blank that follows a word, so each distinct
blank-separated unit is tokenized once per worker process, and every unit's ends
are searched from where the unit starts.

How many documents of the whole corpus link a pair of ids is counted from one row
per pair and block of documents.  A block then gets the counts of its own pairs
back, so no table of all pairs is ever sent to every executor.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.llm.pieces import MARK
from campaignkit.sources.staging import stage

#: Distinct units whose ids a worker process remembers (about 0.3 KB each), and their greatest length.
REMEMBERED_UNITS, REMEMBERED_LENGTH = 300_000, 64
#: A block of documents closes after so many characters.
BLOCK_CHARACTERS = 4_000_000
#: Documents aligned at a time.
STEP = 64

_SHIFT = 32
_BLANK_AFTER_BLANK = re.compile(r"\s ")
_WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]{0,8})")
_UNIT_START = re.compile(r"(?<=\S) ")


def ranks_of(ends: np.ndarray, longer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each of the ``ends`` the index of the first entry of ``longer`` that is not smaller.

    All searches gallop together.  Each begins at its own place in ``starts``, doubles
    its step until it has passed the wanted end, and finishes with a binary search.
    The last entry of ``longer`` must not be smaller than any end.
    """
    low, high, step = starts.copy(), starts.copy(), 1
    moving = np.flatnonzero(longer[high] < ends)
    while len(moving):
        low[moving] = high[moving] + 1
        high[moving] = np.minimum(high[moving] + step, len(longer) - 1)
        step *= 2
        moving = moving[longer[high[moving]] < ends[moving]]
    unsure = np.flatnonzero(low < high)
    while len(unsure):
        middle = (low[unsure] + high[unsure]) // 2
        smaller = longer[middle] < ends[unsure]
        low[unsure[smaller]] = middle[smaller] + 1
        high[unsure[~smaller]] = middle[~smaller]
        unsure = unsure[low[unsure] < high[unsure]]
    return low


def _groups(closes: np.ndarray) -> np.ndarray:
    """Per token the number of its group, from marks on the tokens that close one."""
    return np.cumsum(closes) - closes


def align(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Align two tokenizations of the same bytes, given where each token ends.

    ``starts_a`` holds for each token of B a token of A that doesn't end after it begins
    (0 will do), ``starts_b`` the reverse.  Returns, per token of A and per token of B,
    whether it closes a group, and the overlapping tokens as two lists of indices.
    """
    if len(ends_a) > len(ends_b):
        closes_b, closes_a, of_b, of_a = align(ends_b, ends_a, starts_b, starts_a)
        return closes_a, closes_b, of_a, of_b
    last = ranks_of(ends_a, ends_b, starts_b)
    closes_a = ends_b[last] == ends_a
    closes_b = np.zeros(len(ends_b), bool)
    closes_b[last[closes_a]] = True
    first = np.concatenate([[0], (last + closes_a)[:-1]])
    overlaps = last - first + 1
    of_a = np.repeat(np.arange(len(ends_a)), overlaps)
    of_b = np.arange(len(of_a)) + np.repeat(first - (np.cumsum(overlaps) - overlaps), overlaps)
    return closes_a, closes_b, of_a, of_b


def _byte_letters() -> str:
    """How a byte-level vocabulary writes each byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are
    written as the characters from U+0100 on.
    """
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return "".join(chr(0x100 + hidden.index(b)) if b in hidden else chr(b) for b in range(256))


BYTE_LETTERS = _byte_letters()


def byte_level_tokens(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes behind each entry of a byte-level vocabulary."""
    byte_of = {letter: b for b, letter in enumerate(BYTE_LETTERS)}
    return {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if all(c in byte_of for c in token)}


class TextAligner:
    """Tokenizes texts with both vocabularies and aligns the results.

    Each distinct unit is tokenized once.  A unit starts at a blank after a character
    that isn't white space; texts are read with one blank in front.  ``None`` stands for
    a unit that one of the vocabularies can't reproduce byte by byte.
    """

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True  # their strings inside texts are plain text
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.bytes_a = byte_level_tokens(self.a.get_vocab(with_added_tokens=False))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("pieces of this vocabulary cross white-space markers")
        self.bytes_b = dict(enumerate(
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()
            for i, piece in enumerate(pieces)))
        self.lone_mark = [self.b.piece_to_id(MARK)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.marks: dict[str, list[int]] = {"": []}
        self.size_a, self.size_b = max(self.bytes_a) + 1, max(self.bytes_b) + 1
        self.length_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(self.size_a)])
        self.length_b = np.array([len(self.bytes_b.get(i, b"")) for i in range(self.size_b)])
        #: How a token is written inside its group and at the end of its part: A's ids first, then B's.
        self.written = [b"%d%c" % (i, c) for size, marks in ((self.size_a, b",|"), (self.size_b, b",;"))
                        for i in range(size) for c in marks]

    @staticmethod
    def units(text: str) -> list[str]:
        """The units of a text, each without the blank that starts it."""
        if _BLANK_AFTER_BLANK.search(text) or text[0] == " ":
            text = " " + text
            starts = [0, *(m.start() for m in _UNIT_START.finditer(text)), len(text)]
            return [text[one + 1 : other] for one, other in zip(starts, starts[1:])]
        return text.split(" ")

    def _ids_a(self, unit: str) -> list[int]:
        """The byte-level ids of a blank and a unit; a word with marks behind it needs no further splitting."""
        plain = _WORD_AND_MARKS.fullmatch(unit)
        if not plain:
            return self.a.encode(" " + unit, add_special_tokens=False).ids
        word, marks = plain.groups()
        if marks not in self.marks:
            self.marks[marks] = [token.id for token in self.a.model.tokenize(marks)]
        written = word if word.isascii() else "".join(map(BYTE_LETTERS.__getitem__, word.encode()))
        return [token.id for token in self.a.model.tokenize(BYTE_LETTERS[32] + written)] + self.marks[marks]

    def _tokenize(self, units: list[str]) -> None:
        bytes_a, bytes_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        for unit, ids_b in zip(units, self.b.encode(units, num_threads=1)):
            ids_a, ids_b = self._ids_a(unit), ids_b if unit else self.lone_mark
            whole = b" " + unit.encode()
            same = b"".join(map(bytes_a, ids_a)) == whole == b"".join(map(bytes_b, ids_b))
            self.known[unit] = (array("i", ids_a).tobytes(), array("i", ids_b).tobytes()) if same else None

    def align_texts(self, texts: list[str | None]) -> Iterator[tuple[list[int], str, np.ndarray]]:
        """Per text its four counts, the digest of its groups and its links as pairs of ids."""
        if len(self.known) > REMEMBERED_UNITS:
            self.known = {}
        split = [self.units(text) if text else [] for text in texts]
        new = list(set().union(*split).difference(self.known))
        self._tokenize(new)
        found = [[self.known[unit] for unit in units] for units in split]
        for unit in new:
            if len(unit) > REMEMBERED_LENGTH:
                del self.known[unit]
        whole = [bool(units) and None not in units for units in found]
        aligned = self._aligned([units for units, good in zip(found, whole) if good]) if any(whole) else iter(())
        for good in whole:
            yield next(aligned) if good else ([0, 0, 0, 0], "", np.empty(0, np.int64))

    def _aligned(self, texts: list[list[tuple[bytes, bytes]]]) -> Iterator[tuple[list[int], str, np.ndarray]]:
        """Align the texts as one: all of them end at common bytes."""
        parts_a, parts_b = zip(*chain.from_iterable(texts))
        ids_a, ids_b = (np.frombuffer(b"".join(parts), np.int32) for parts in (parts_a, parts_b))
        per_a, per_b = (np.fromiter(map(len, parts), np.int64, len(parts)) // 4 for parts in (parts_a, parts_b))
        to_a, to_b = np.cumsum(per_a), np.cumsum(per_b)
        closes_a, closes_b, of_a, of_b = align(
            np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b]),
            np.repeat(to_a - per_a, per_b), np.repeat(to_b - per_b, per_a))
        pairs = ids_a[of_a].astype(np.int64) << _SHIFT | ids_b[of_b]
        # Each group is written with A's tokens first: a token goes behind its own side's earlier tokens and those
        # of the other side's earlier groups (for B, of its own group too).
        group_a, group_b = _groups(closes_a), _groups(closes_b)
        upto_a, upto_b = (np.concatenate([[0], np.flatnonzero(closes) + 1]) for closes in (closes_a, closes_b))
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + upto_b[group_a]] = 2 * ids_a + closes_a
        order[np.arange(len(ids_b)) + upto_a[group_b + 1]] = 2 * (self.size_a + ids_b) + closes_b
        units = np.cumsum([len(units) for units in texts]) - 1
        ends_a, ends_b = to_a[units], to_b[units]
        ends = np.stack([ends_a, ends_b, group_a[ends_a - 1] + 1, np.searchsorted(of_a, ends_a)], axis=1)
        before = np.zeros(4, np.int64)
        for upto in ends:
            tokens = order[before[0] + before[1] : upto[0] + upto[1]].tolist()
            written = b"".join(map(self.written.__getitem__, tokens))
            yield (upto - before).tolist(), hashlib.sha256(written[:-1]).hexdigest(), pairs[before[3] : upto[3]]
            before = upto


@functools.lru_cache(maxsize=1)
def _aligner(byte_level_file: str, piece_file: str) -> TextAligner:
    """One aligner per worker process, kept from task to task."""
    return TextAligner(byte_level_file, piece_file)


_TEXT_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: Rows of documents have ``places`` and ``times``; rows of pairs have ``place``, ``pair`` and ``held``.
_BLOCK_ROWS = f"block long, {_TEXT_COLUMNS}, places array<int>, times array<int>, place int, pair long, held long"


class _Block:
    """Rows of documents of one block; their links are places in the block's list of pairs."""

    def __init__(self, number: int):
        self.number, self.characters, self.rows, self.pairs, self.times = number, 0, [], [], []

    def add(self, doc_id: int | None, text: str | None, counts: list[int], digest: str, links: np.ndarray) -> None:
        pairs, times = np.unique(links, return_counts=True)
        self.rows.append((doc_id, *counts, digest))
        self.pairs.append(pairs)
        self.times.append(times.astype(np.int32))
        self.characters += len(text or "")

    def batches(self) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("block", pa.int64()), *((c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
            ("groups_sha256", pa.string()), ("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
            ("place", pa.int32()), ("pair", pa.int64()), ("held", pa.int64()),
        ])
        listed, places, held = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        ends = pa.array(np.cumsum([0, *map(len, self.pairs)], dtype=np.int32))
        made = {name: list(column) for name, column in zip(schema.names[1:7], zip(*self.rows))}
        made["places"] = pa.ListArray.from_arrays(ends, pa.array(places.astype(np.int32)))
        made["times"] = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(self.times)))
        of_pairs = {"place": np.arange(len(listed), dtype=np.int32), "pair": listed, "held": held}
        for columns, rows in ((made, len(self.rows)), (of_pairs, len(listed))):
            columns["block"] = np.full(rows, self.number)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema],
                schema=schema)


def _aligned_blocks(docs: DataFrame, byte_level_file: str, piece_file: str, characters: int) -> DataFrame:
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, piece_file)
        number = TaskContext.get().partitionId() << _SHIFT
        block = _Block(number)
        for batch in batches:
            for at in range(0, len(batch), STEP):
                ids, texts = (column.to_pylist() for column in batch.slice(at, STEP).columns)
                for doc_id, text, found in zip(ids, texts, aligner.align_texts(texts)):
                    block.add(doc_id, text, *found)
                    if block.characters >= characters:
                        yield from block.batches()
                        number += 1
                        block = _Block(number)
        if block.rows:
            yield from block.batches()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, _BLOCK_ROWS)


def _sum_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Join a block's documents with the corpus-wide counts of its pairs."""
    by_place = np.argsort(counts["place"].to_numpy())
    documents, best = (counts[c].to_numpy(zero_copy_only=False)[by_place] for c in ("documents", "best"))
    sums = []
    for chunk_places, chunk_times in zip(texts["places"].chunks, texts["times"].chunks):
        places, times = chunk_places.flatten().to_numpy(), chunk_times.flatten().to_numpy().astype(np.int64)
        ends = np.cumsum([0, *chunk_places.value_lengths().to_pylist()])
        of_best, of_all = (np.concatenate([[0], np.cumsum(times * values[places])]) for values in (best, documents))
        sums.append(np.stack([np.diff(of_best[ends]), np.diff(of_all[ends])]))
    n_best, count_sum = np.concatenate(sums, axis=1).astype(np.int64)
    kept = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (kept.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))
            .append_column("groups_sha256", texts["groups_sha256"]))


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, piece_file: str, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Compare how a byte-level vocabulary (A) and a SentencePiece vocabulary (B) cut every text.

    Both read the text with one blank in front.  One row per document:

    - ``n_a`` and ``n_b``: tokens; ``n_groups``: shortest stretches that both sides cut at the same bytes;
      ``n_links``: pairs of overlapping tokens;
    - ``n_best``: links whose pair of ids is found in as many documents as any pair of that A id;
    - ``count_sum``: over all links, the number of documents that hold their pair;
    - ``groups_sha256``: digest of the groups' ids, written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that a vocabulary can't reproduce byte by byte
    (it may write a rare blank as a plain one), have zeros and an empty digest.
    Repeated rows count as documents of their own, other columns are ignored, and
    an empty table gives an empty result.
    """
    blocks = stage(_aligned_blocks(docs, byte_level_file, piece_file, block_characters), "aligned_texts")
    texts = blocks.where(F.col("pair").isNull()).select("block", *_TEXT_COLUMNS.replace(" long", "").replace(
        " string", "").split(", "), "places", "times")
    pairs = blocks.where(F.col("pair").isNotNull()).select("block", "place", "pair", "held")
    of_a = Window.partitionBy(F.shiftright("pair", _SHIFT))  # at most one row per id of B
    counts = pairs.groupBy("pair").agg(F.sum("held").alias("documents"))
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(of_a))
    counted = pairs.join(counts, "pair").select(F.col("block").alias("of_block"), "place", "documents", "best")
    schema = _TEXT_COLUMNS.replace("n_links long", "n_links long, n_best long, count_sum long")
    return texts.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(_sum_counts, schema)
