"""Shards of nearly equal size that keep equal texts together.

Texts are ordered by a hash, so equal ones are neighbours, and the order is cut
into shards.  The cuts come from the minimax contiguous partition: a binary
search finds the smallest capacity with which a greedy pass over the group
sizes needs no more than the wanted number of shards.
"""

from __future__ import annotations

import functools
import operator
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.sources.staging import stage

SHARDS = 40
#: Bits of the text hash that make an atomic group; the group sizes go to Spark's driver.
GROUP_BITS = 16
#: Slots within a shard are numbered in so many independent parts.
PARTS = 256
#: Bytes counted for every document beside its text.
ROW_BYTES = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``sizes``, in order, fit into ``shards`` contiguous shards."""
    sums = [0, *accumulate(sizes)]
    low, high = max(max(sizes, default=0), -(-sums[-1] // shards)), sums[-1]
    while low < high:
        middle = (low + high) // 2
        at, used = 0, 0
        while at < len(sizes) and used <= shards:
            at, used = bisect_right(sums, sums[at] + middle) - 1, used + 1
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Where each shard after the first begins, with no shard above the smallest capacity.

    Among the cuts that this allows, each shard ends as near as possible to an
    equal share of what is left, so that the last shards aren't left empty.
    """
    capacity, sums = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    needed = [0] * (len(sizes) + 1)  # shards for the groups from a position on
    for at in range(len(sizes) - 1, -1, -1):
        needed[at] = needed[bisect_right(sums, sums[at] + capacity) - 1] + 1
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        fair = sums[at] + (sums[-1] - sums[at]) / (left + 1)
        last = bisect_right(sums, sums[at] + capacity) - 1
        end = min(bisect_right(sums, fair) - 1, last)
        if end < last and sums[end + 1] - fair < fair - sums[end]:
            end += 1
        end = min(max(end, at + 1), len(sizes))  # a large group next must not leave the shard empty
        while needed[end] > left:  # the rest would not fit
            end += 1
        cuts.append(at := end)
    return cuts


def shard_documents(docs: DataFrame, shards: int = SHARDS, parts: int = PARTS) -> DataFrame:
    """Put all ``docs`` (doc_id, text) into shards 0 to ``shards`` - 1 with nearly equal bytes.

    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``law`` (``bytes``: sizes are near equal), ``shard``, ``slot`` (gapless from
    0 in each shard) and ``grown_shard``, which is null under this law.

    - A null text has no bytes and goes with empty texts.
    - Equal texts share a shard, however many they are; repeated rows each get a slot.
    - Other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).alias("text_group"),
            F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"),
        ),
        "sized_documents",
    )
    groups = sorted(rows.groupBy("text_group").agg(F.sum("size")).collect())  # at most 2 ** GROUP_BITS
    firsts = [groups[at][0] if at < len(groups) else 1 << GROUP_BITS for at in cut_points([n for _, n in groups], shards)]
    shard = functools.reduce(operator.add, [(F.col("text_group") >= first).cast("int") for first in firsts], F.lit(0))
    placed = rows.withColumn("shard", shard)
    counted = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("row", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "part"])  # at most shards * parts rows
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("first_slot") + F.col("row")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
