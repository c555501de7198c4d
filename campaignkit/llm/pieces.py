"""SentencePiece encoding and decoding through a table of distinct chunks.

The vocabulary's pieces never continue past a white-space marker, so a text
falls into marked words that are segmented independently.  Every worker process keeps a
table of the distinct marked words it has met, has the library segment each
once, and joins the ids back by position.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Distinct marked words whose ids a worker process remembers (about 0.2 KB each).
REMEMBERED_WORDS = 600_000


class MarkedWordEncoder:
    """Encodes and decodes whole texts with begin and end ids, as the sentencepiece library does.

    Raises ``ValueError`` for a vocabulary with pieces that cross a marker or
    with settings (text normalization, removal of extra blanks) under which
    words are not independent.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("pieces of this vocabulary cross white-space markers")
        if self.model.decode(self.model.encode(" a  ﬁ ")) != " a  ﬁ ":
            raise ValueError("this vocabulary normalizes texts, so words are not independent")
        self.lone_mark = array("I", [self.model.piece_to_id(MARK)]).tobytes()
        self.begin = array("I", [self.model.bos_id()]).tobytes()
        self.end = array("I", [self.model.eos_id()]).tobytes()
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _words(text: str) -> list[str]:
        """The text's marked words without their first marker."""
        if not text:
            return []
        text = text.replace(MARK, " ")
        if "  " not in text:
            return text.split(" ") if text[0] != " " else [" " + text[1:].split(" ")[0], *text[1:].split(" ")[1:]]
        return [word[1:] for word in re.findall(r" +[^ ]*", " " + text)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        worded = [self._words(text) for text in texts]
        new = [word for word in set().union(*worded).difference(self.known) if word]
        self.known[""] = self.lone_mark
        encoded = self.model.encode(new, num_threads=1)
        self.known.update((word, array("I", ids).tobytes()) for word, ids in zip(new, encoded))
        find = self.known.__getitem__
        for words in worded:
            yield b"".join((self.begin, *map(find, words), self.end))

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.model.decode([array("I", one).tolist() for one in ids], num_threads=1)


@functools.lru_cache(maxsize=1)
def _encoder(model_file: str) -> MarkedWordEncoder:
    """One encoder per worker process, kept from task to task."""
    return MarkedWordEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` (with begin and end id) and ``decoded``.

    Null texts count as empty and have the begin and end id only.  Repeated
    rows give repeated results, other columns are ignored, and an empty table
    gives an empty result.
    """
    return _encode(docs, model_file, digests=False)


def piece_report(docs: DataFrame, model_file: str) -> DataFrame:
    """Counts and digests of the encoded and decoded texts, made where the ids are.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (UTF-8).
    """
    return _encode(docs, model_file, digests=True)


def _encode(docs: DataFrame, model_file: str, digests: bool) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = list(encoder.encode([text or "" for text in part.column(1).to_pylist()]))
                decoded = encoder.decode(ids)
                if digests:
                    columns = {
                        "n_tokens": pa.array([len(one) // 4 for one in ids], pa.int64()),
                        "ids_sha256": pa.array([hashlib.sha256(one).hexdigest() for one in ids], pa.string()),
                        "decoded_sha256": pa.array(
                            [hashlib.sha256(text.encode()).hexdigest() for text in decoded], pa.string()
                        ),
                    }
                else:
                    columns = {
                        "ids": pa.array([array("i", one) for one in ids], pa.list_(pa.int32())),
                        "decoded": pa.array(decoded, pa.string()),
                    }
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), **columns})

    made = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, f"doc_id long, {made}")
