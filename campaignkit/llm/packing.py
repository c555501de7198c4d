"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut into full windows and one tail.  The tails are packed by
non-negative least squares: shallow combinations of tail lengths that fill a
window are enumerated, the number of times each should be used is solved
against the histogram of lengths, rounded down, and what remains is packed
greedily.  Only the histogram (at most one row per possible length) reaches
Spark's driver; every piece finds its place from its rank among the pieces of
its length class.
"""

from __future__ import annotations

import functools
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.sources.staging import stage

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Lengths are grouped into so many classes when combinations are enumerated.
CLASSES = 256
#: Ranks within a class are counted in so many independent parts.
PARTS = 256
#: Distinct chunks whose ids a worker process remembers (about 0.2 KB each).
REMEMBERED_CHUNKS = 600_000
#: A word cut off before ASCII punctuation, or else a whole blank-separated chunk.
CHUNK = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\t\n\r -@\[-`{-~]|\Z)|[^ \t\n\r]+")

_CASED = "Hello Übung"
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
WORD = re.compile(r"[a-zß-öø-ÿ]+")
#: Byte-level vocabularies write bytes without a printable Latin-1 character from U+0100 on.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = {byte: 0x100 + k for k, byte in enumerate(_HIDDEN_BYTES)}


def _byte_letters(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)


class ChunkEncoder:
    """Token ids of whole texts; each distinct chunk is segmented once.

    The vocabulary ignores case, drops white space, and joins nothing across
    white space or from a word into the punctuation after it, so the ids of a
    text are the ids of its chunks in order.  Raises ``ValueError`` for a vocabulary
    that isn't so.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        for text, same in ((_CASED, _CASED.lower()), (f"{_CASED}  .\n{_CASED}", f"{_CASED} . {_CASED}")):
            if self._ids(text) != self._ids(same):
                raise ValueError("this vocabulary tells case or white space apart, so chunks can't be looked up")
        if self._ids(f"{_CASED} x{_CASED}.") != self._ids(_CASED) + self._ids(f"x{_CASED}") + self._ids("."):
            raise ValueError("this vocabulary joins tokens across words")
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @staticmethod
    def _chunks(text: str) -> list[str]:
        if "<|" in text:  # may hold a special token, which is one chunk and keeps its case
            return re.split("[ \t\n\r]", text)
        try:
            text.encode("latin-1")
            text = text.lower()  # one character each and no accents to compose: fewer distinct chunks
        except UnicodeEncodeError:
            pass
        return CHUNK.findall(text)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {"": b""}
        chunked = [self._chunks(text) for text in texts]
        new = list(set().union(*chunked).difference(self.known))
        words = [chunk for chunk in new if WORD.fullmatch(chunk)]
        segment = self.tokenizer.model.tokenize  # a lone word needs no normalizing and no splitting
        for word in words:
            self.known[word] = array("I", [t.id for t in segment(_byte_letters(word))]).tobytes()
        rest = [chunk for chunk in new if chunk not in self.known]
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update((chunk, array("I", e.ids).tobytes()) for chunk, e in zip(rest, encoded))
        find = self.known.__getitem__
        for chunks in chunked:
            yield b"".join(map(find, chunks))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> ChunkEncoder:
    """One encoder per worker process, kept from task to task."""
    return ChunkEncoder(tokenizer_file)


def cut_documents(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT, keep_ids: bool = False
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut each into full windows and a tail.

    Null texts count as empty; every document ends with ``end_id``, so each has
    at least one piece.  ``keep_ids`` adds the pieces' token ids as an array.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rows: list[tuple] = []
                pieces: list[np.ndarray] = []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, body in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids = memoryview(body + end)
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
                        if keep_ids:
                            pieces.append(np.frombuffer(piece, dtype=np.int32))
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                if keep_ids:
                    ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces))))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    schema = _PIECE + (", ids array<int>" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def fill_combinations(classes: int) -> list[tuple[int, ...]]:
    """Combinations of up to three length classes that add up to a full window."""
    pairs = [(a, classes - a) for a in range(1, classes // 2 + 1)]
    triples = [
        (a, b, classes - a - b) for a in range(1, classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)
    ]
    return [(classes,), *pairs, *triples]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, rounds: int) -> np.ndarray:
    """x >= 0 with a small ``|matrix @ x - target|``, by the active-set method.

    Each round admits the column that reduces the error most, solves for the
    admitted columns and drops those that turn negative.
    """
    x = np.zeros(matrix.shape[1])
    active: list[int] = []
    for _ in range(rounds):
        slope = matrix.T @ (target - matrix[:, active] @ x[active])
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= 1e-9 * max(1.0, target.max()):
            break
        active.append(best)
        while active:
            columns = matrix[:, active]
            ridge = 1e-9 * np.eye(len(active))
            solved = np.linalg.solve(columns.T @ columns + ridge, columns.T @ target)
            if solved.min() > 0:
                x[active] = solved
                break
            now = x[active]
            falling = solved <= 0
            step = np.min(now[falling] / np.maximum(now[falling] - solved[falling], 1e-300))
            x[active] = now + step * (solved - now)
            gone = [k for k, low in zip(active, falling) if low and x[k] <= 1e-12]
            gone = gone or [min((k for k, low in zip(active, falling) if low), key=lambda k: x[k])]
            x[gone] = 0
            active = [k for k in active if k not in gone]
    return x


def plan_sequences(counts: dict[int, int], classes: int = CLASSES) -> list[tuple[tuple[int, ...], int]]:
    """Which length classes share a sequence, and how often: [(combination, repeats)].

    ``counts`` maps a length class (1 to ``classes``) to its number of pieces.
    Every piece is used exactly once.
    """
    left = Counter({k: n for k, n in counts.items() if n > 0})
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(combination: tuple[int, ...], most: float = np.inf) -> None:
        repeats = int(min(most, *(left[k] // n for k, n in Counter(combination).items())))
        if repeats > 0:
            plan.append((combination, repeats))
            left.subtract({k: n * repeats for k, n in Counter(combination).items()})

    use((classes,))
    present = [c for c in fill_combinations(classes)[1:] if all(left[k] > 0 for k in c)]
    if present:
        matrix = np.zeros((classes, len(present)))
        for column, combination in enumerate(present):
            for k in combination:
                matrix[k - 1, column] += 1
        target = np.array([float(left[k]) for k in range(1, classes + 1)])
        solved = non_negative_least_squares(matrix, target, 2 * classes)
        for column in np.argsort(-solved, kind="stable"):
            use(present[column], np.floor(solved[column] + 1e-6))
    while sizes := sorted((k for k, n in left.items() if n > 0), reverse=True):
        combination: list[int] = []
        room, taken = classes, Counter()
        for k in sizes:
            while k <= room and taken[k] < left[k]:
                combination.append(k)
                taken[k] += 1
                room -= k
        use(tuple(combination))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (class, first rank, end rank, first sequence, slot, ...) telling where ranks of a class go."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for combination, repeats in plan:
        for slot, k in enumerate(combination):
            rows.append((k, used[k], used[k] + repeats, sequence, slot))
            used[k] += repeats
        sequence += repeats
    return rows


def pack_pieces(pieces: DataFrame, window: int = WINDOW, classes: int = CLASSES, parts: int = PARTS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` that have a unique ``piece`` and a ``length``."""
    spark = pieces.sparkSession
    sized = pieces.withColumns({
        "size_class": F.ceil(F.col("length") * classes / F.lit(window)).cast("int"),
        "part": F.pmod(F.xxhash64("piece"), F.lit(parts)).cast("int"),
    })
    counted = stage(sized.groupBy("size_class", "part").agg(F.count("*").alias("n")), "piece_counts")
    histogram = {r["size_class"]: r["n"] for r in counted.groupBy("size_class").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(plan_sequences(histogram, classes)),
        "size_class int, first_rank long, end_rank long, first_sequence long, slot int",
    )
    before = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("size_class", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))
    within = Window.partitionBy("size_class", "part").orderBy("piece")
    ranked = (
        sized.withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["size_class", "part"])
        .withColumn("rank", F.col("rank") + F.col("ranks_before"))
    )
    # At most a few rows per length class, whatever the number of documents.
    placed = ranked.join(F.broadcast(places), "size_class").where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    )
    placed = placed.withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT, keep_ids: bool = False
) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and,
    with ``keep_ids``, the token ids themselves.

    - A null or empty text has one piece, its end id.
    - Repeated rows and repeated or null ids are packed like any other row.
    - An empty table gives an empty result; other columns are ignored.
    """
    cut = cut_documents(docs, tokenizer_file, window, end_id, keep_ids)
    pieces = stage(cut.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    packed = pack_pieces(pieces.drop("ids"), window)
    if keep_ids:
        packed = packed.join(pieces.select("piece", "ids"), "piece")
    return packed.drop("piece")
