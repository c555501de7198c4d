"""Document fingerprints by winnowing.

A rolling hash is taken of every run of ``GRAM`` characters.  Of every
``WINDOW`` hashes in a row the smallest is chosen, the rightmost if there are
several, and kept with its position.  Any passage of ``GRAM + WINDOW - 1``
characters that two texts share therefore leaves a common hash in both.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GRAM = 16
WINDOW = 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """32-bit hashes of all runs of ``gram`` characters; a shorter text is one run."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(points):
        return np.empty(0, dtype=np.uint32)
    gram = min(gram, len(points))
    # Polynomial hashes of 1, 2, 4, ... characters are joined to hashes of ``gram`` characters.
    done, length, hashes, power, span = np.zeros(len(points) + 1, np.uint64), 0, points, _BASE, 1
    while True:
        if gram & span:
            count = len(points) - length - span + 1
            done = done[:count] * power + hashes[length : length + count]
            length += span
        if length == gram:
            break
        hashes = hashes[:-span] * power + hashes[span:]
        power, span = np.uint64(int(power) ** 2 % 2**64), span * 2
    done = (done ^ done >> np.uint64(31)) * _MIX
    return (done >> np.uint64(32)).astype(np.uint32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) chosen from a whole text, by position."""
    hashes = gram_hashes(text, gram)
    if not len(hashes):
        return hashes, hashes.astype(np.int64)
    window = min(window, len(hashes))
    # Smallest hash first, then the greatest position.
    least = hashes.astype(np.uint64) << np.uint64(32) | np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    chosen = least[np.r_[True, least[1:] != least[:-1]]]
    return (chosen >> np.uint64(32)).astype(np.uint32), (0xFFFFFFFF - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64))


def written(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: ``hash@position`` in hexadecimal, separated by blanks."""
    return ("%08x@%x " * len(hashes) % tuple(np.column_stack((hashes, positions)).ravel().tolist()))[:-1]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of distinct hashes that two fingerprints have in common, from 0 to 1.

    Two empty fingerprints are equal (1).
    """
    one, other = np.unique(one), np.unique(other)
    if not len(one) + len(other):
        return 1.0
    return 2.0 * len(np.intersect1d(one, other, assume_unique=True)) / (len(one) + len(other))


def compare_fingerprints(texts: DataFrame, others: list[str]) -> DataFrame:
    """Fingerprints of ``text`` and of the text columns ``others``, and their likeness to the first.

    All texts are replaced by ``fingerprint`` and, for each other column ``c``,
    ``c_fingerprint`` and ``near_c``; the remaining columns stay, unless a result has
    their name.  Null texts count as empty and have an empty fingerprint; equal texts
    have equal ones.  Repeated rows give repeated results, and an empty table gives an
    empty result.
    """
    replaced = {"text", "fingerprint", *others, *[name for c in others for name in (f"{c}_fingerprint", f"near_{c}")]}
    kept = [name for name in texts.columns if name not in replaced]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @functools.lru_cache(maxsize=4)  # a text often returns in the next row
        def fingerprint(text: str) -> tuple[np.ndarray, str]:
            hashes, positions = winnow(text)
            return hashes, written(hashes, positions)

        for batch in batches:
            made: dict[str, list] = {"fingerprint": []}
            made |= {name: [] for other in others for name in (f"{other}_fingerprint", f"near_{other}")}
            for text, *rest in zip(*(batch.column(name) for name in ("text", *others))):
                own, own_written = fingerprint(text.as_py() or "")
                made["fingerprint"].append(own_written)
                for name, other in zip(others, rest):
                    found, found_written = fingerprint(other.as_py() or "")
                    made[f"{name}_fingerprint"].append(found_written)
                    made[f"near_{name}"].append(likeness(own, found))
            columns = {
                name: pa.array(values, pa.float64() if name.startswith("near_") else pa.string())
                for name, values in made.items()
            }
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in kept} | columns)

    schema = texts.select(*kept).schema.add("fingerprint", "string")
    for name in others:
        schema = schema.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")
    return texts.mapInArrow(compare, schema)
