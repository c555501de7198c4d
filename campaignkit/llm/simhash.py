"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two 64-bit fingerprints that differ in at most three bits agree entirely in at
least two of five segments.  For each pair of segments that may agree, the key
of a fingerprint holds both segments and a 12-bit index of the perfect binary
Golay code for 23 of the other bits.  Decoding a 23-bit word together with all
words one bit away gives up to six indices, and words at most two bits apart
always share one.  So every pair of close fingerprints meets under some key,
where the distance is verified.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.llm.components import connected_components
from campaignkit.sources.staging import stage

SHINGLE_WORDS = 3
MOST_BITS_APART = 3
HASH_SEED = 42

#: First bit and width of the five segments of a fingerprint.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011


def text_fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """The SimHash of all word shingles of a whole text, repeats included."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()  # both act on ASCII only
    if not words:
        return 0
    if len(words) < words_each:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    ones, total = np.zeros(64, dtype=np.int64), len(words) - words_each + 1
    join = b" ".join
    for at in range(0, total, 65_536):
        part = words[at : min(at + 65_536, total) + words_each - 1]
        shingles = zip(*(part[k:] for k in range(words_each)))
        hashes = np.array([xxh64_intdigest(join(s), HASH_SEED) for s in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """All columns but ``text``, and the signed 64-bit ``fingerprint`` of every document (null text: empty)."""
    types = [(name, kind) for name, kind in docs.dtypes if name != "text"]
    kept = [name for name, _ in types]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([text_fingerprint(t.as_py() or "", words_each) for t in batch.column("text")], dtype=np.uint64)
            columns = [batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(made.view(np.int64))], [*kept, "fingerprint"])

    return docs.mapInArrow(fingerprint, ", ".join(f"{name} {kind}" for name, kind in [*types, ("fingerprint", "long")]))


@functools.cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """(parity of each 12-bit message, index changes per syndrome).

    A word is 12 message bits and 11 parity bits.  Row ``s`` of the second table
    lists what to XOR to the message bits of a word with syndrome ``s`` to get the
    indices of all code words found by decoding it and its one-bit neighbours;
    unused places are -1.
    """
    remainder = np.arange(1 << 23, dtype=np.uint32)
    for bit in range(22, 10, -1):
        remainder ^= np.where(remainder >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0).astype(np.uint32)
    syndromes = remainder  # of every 23-bit word
    changes: list[set[int]] = [set() for _ in range(2048)]
    for errors in range(5):
        for bits in itertools.combinations(range(23), errors):
            pattern = sum(1 << b for b in bits)
            changes[syndromes[pattern]].add(pattern >> 11)
    table = np.full((2048, max(map(len, changes))), -1, dtype=np.int64)
    for syndrome, found in enumerate(changes):
        table[syndrome, : len(found)] = sorted(found)
    return syndromes[np.arange(4096) << 11].astype(np.int64), table


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) for all keys of unsigned 64-bit fingerprints.

    Fingerprints at most three bits apart share at least one key.
    """
    parity, changes = golay_tables()
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    positions, keys = [], []
    for number, (i, step) in enumerate(itertools.product(range(5), (1, 2))):
        j = (i + step) % 5
        # Of the three other segments, the one after j is left out of the fuzzy part. Whatever
        # two or three segments hold the errors, some choice of i and j leaves two errors at most.
        left_out = (j + 1) % 5
        a, b = (k for k in range(5) if k not in (i, j, left_out))
        word = (parts[a] << 13 | parts[b]) & 0x7FFFFF
        message = word >> 11
        change = changes[parity[message] ^ (word & 0x7FF)]
        position, column = np.nonzero(change >= 0)
        exact = (number << 26 | parts[i] << 13 | parts[j])[position]
        positions.append(position)
        keys.append(exact << 12 | (message[position] ^ change[position, column]))
    return np.concatenate(positions), np.concatenate(keys)


def spanning_links(prints: np.ndarray, most: int = MOST_BITS_APART) -> tuple[np.ndarray, np.ndarray]:
    """Links (one end, other end) that connect just what all pairs at most ``most`` bits apart connect.

    Each fingerprint is compared with those not yet reached, so a group of close
    copies costs little more than one comparison each.
    """
    ones, others, waiting = [prints[:0]], [prints[:0]], prints
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            near = np.bitwise_count(waiting ^ one) <= most
            if near.any():
                others.append(waiting[near])
                ones.append(np.full(len(others[-1]), one))
                reached.extend(others[-1])
                waiting = waiting[~near]
    return np.concatenate(ones), np.concatenate(others)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 4096):
            prints = batch.column(0).slice(at, 4096).to_numpy(zero_copy_only=False)
            position, keys = fuzzy_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[position])], ["key", "fingerprint"])


def _links_by_key(most: int):
    """Links among the fingerprints of each key; the rows must arrive ordered by key."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        held: list[np.ndarray] = []  # earlier batches that hold only rows of the key still open

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            prints = prints.view(np.uint64)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(keys)])
            first = starts[sizes == 2]
            close = first[np.bitwise_count(prints[first] ^ prints[first + 1]) <= most]
            ends = [(prints[close], prints[close + 1])]
            ends += [spanning_links(prints[at : at + n], most) for at, n in zip(starts[sizes > 2], sizes[sizes > 2])]
            columns = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*ends)]
            return pa.RecordBatch.from_arrays(columns, ["a", "b"])

        for batch in batches:
            new_keys, new_prints = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            if not len(new_keys):
                continue
            if len(keys) and keys[0] == new_keys[-1]:
                held.append(new_prints)
                continue
            prints = np.concatenate([prints, *held, new_prints])
            keys = np.concatenate([keys, np.repeat(keys[:1], sum(map(len, held))), new_keys])
            held = []
            done = int(np.searchsorted(keys, keys[-1]))
            yield links(keys[:done], prints[:done])
            keys, prints = keys[done:], prints[done:]
        yield links(np.repeat(keys[:1], len(keys) + sum(map(len, held))), np.concatenate([prints, *held]))

    return link


def _grouped(printed: DataFrame, smallest: Column, most_bits_apart: int) -> DataFrame:
    """``fingerprint``, the aggregate ``smallest`` of its rows, and the ``root`` that its group shares."""
    distinct = stage(printed.groupBy("fingerprint").agg(smallest.alias("smallest")), "distinct_fingerprints")
    keyed = distinct.select("fingerprint").mapInArrow(_key_rows, "key long, fingerprint long")
    links = (
        keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
        .mapInArrow(_links_by_key(most_bits_apart), "a long, b long").distinct()
    )
    roots = connected_components(links)
    return distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(
    docs: DataFrame, words_each: int = SHINGLE_WORDS, most_bits_apart: int = MOST_BITS_APART
) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Fingerprints link at ``most_bits_apart`` (up to 3) or fewer differing bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``fingerprint`` is written as 16 hexadecimal digits.

    - A null, empty or blank text has fingerprint zero, linked like any other.
    - Equal texts and repeated rows have equal fingerprints and one component.
    - Null ids never name a component; one made of null ids only has a null id.
    - Other columns are ignored, and an empty table gives an empty result.
    """
    if not 0 <= most_bits_apart <= MOST_BITS_APART:
        raise ValueError("the keys find fingerprints at most 3 bits apart")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    printed = stage(fingerprints(texts, words_each), "fingerprints")
    grouped = _grouped(printed, F.min("doc_id"), most_bits_apart)
    named = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_print = grouped.select("fingerprint", "root").join(named, "root").select("fingerprint", "component_id")
    return printed.join(by_print, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows are stored with a number of their own, so ids may repeat or be null.  A
    row without an id is kept only if no row of its group has one.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "documents")
    texts = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").alias("text"))
    printed = stage(fingerprints(texts), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = _grouped(printed, first, MOST_BITS_APART).groupBy("root").agg(F.min("smallest").alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")
