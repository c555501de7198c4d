"""Items that customers buy together: pairs, and sets of three or more."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.sources.staging import stage

#: Items of one order that a task pairs with all others of that order.
BUCKET_ITEMS = 500
#: Different orders that one task searches for sets at a time.
GROUP_BASKETS = 5_000


def items_bought_together(order_items: DataFrame, bucket_items: int = BUCKET_ITEMS) -> DataFrame:
    """Pairs of items in one order, and how far they exceed chance (``lift``).

    Orders are joined with themselves, row by row.  An order with very many items is
    dealt into buckets, so that several tasks share its pairs.  Pairs are counted before
    they meet the counts of their items.
    """
    lines = stage(order_items.where(F.col("order_id").isNotNull()).select("order_id", "item_id").distinct(), "baskets")
    per_item = stage(lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")), "item_orders")
    total = lines.select(F.count_distinct("order_id")).scalar()

    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1).select(
        "order_id", F.ceil(F.col("size") / bucket_items).cast("int").alias("buckets"))
    sized = lines.join(sizes, "order_id")
    own = F.pmod(F.xxhash64("item_id"), "buckets").cast("int")
    first = sized.select("order_id", F.col("item_id").alias("item_a"), own.alias("bucket"))
    second = sized.select("order_id", F.col("item_id").alias("item_b"), F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))
    pairs = (first.join(second, ["order_id", "bucket"]).where(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")))
    a = per_item.select(F.col("item_id").alias("item_a"), F.col("n").alias("orders_a"))
    b = per_item.select(F.col("item_id").alias("item_b"), F.col("n").alias("orders_b"))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "orders", "orders_a", "orders_b",
        (F.col("orders").cast("double") * total / expected).alias("lift"))


def closed_sets(baskets: list[tuple[frozenset, int]], min_orders: int) -> Iterator[tuple[frozenset, list[int]]]:
    """Sets of items that share at least ``min_orders`` orders and that no further item of all those orders could join.

    ``baskets`` holds distinct sets of items with their numbers of orders.  Yields each set
    once, with the places of its baskets.  A set grows by one item at a time and then takes
    in all items that its remaining baskets have in common; growth that would take in an
    earlier item is left out, because that set is reached from the earlier item.
    """
    holding: dict[int, set[int]] = {}
    for place, (items, _) in enumerate(baskets):
        for item in items:
            holding.setdefault(item, set()).add(place)

    def orders(places: set[int]) -> int:
        return sum(baskets[place][1] for place in places)

    order = sorted(item for item, places in holding.items() if orders(places) >= min_orders)
    everything = set(range(len(baskets)))
    if orders(everything) < min_orders:
        return
    common = frozenset.intersection(*(items for items, _ in baskets))
    yield common, sorted(everything)
    waiting = [(common, everything, 0)]
    while waiting:
        known, places, start = waiting.pop()
        for k in range(start, len(order)):
            if order[k] in known:
                continue
            fewer = places & holding[order[k]]
            if orders(fewer) < min_orders:
                continue
            grown = frozenset.intersection(*(baskets[place][0] for place in fewer))
            if any(item < order[k] for item in grown - known):
                continue
            yield grown, sorted(fewer)
            waiting.append((grown, fewer, k + 1))


def _common_sets(gathered: DataFrame, min_orders: int) -> DataFrame:
    """Sets of three or more items within each group of orders that share the items in ``shared``."""
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {"items": [], "orders": [], "one": [], "two": []}
            for shared, rows in zip(*(column.to_pylist() for column in batch.columns)):
                for items, places in closed_sets([(frozenset(row["before"]), row["orders"]) for row in rows], min_orders):
                    if len(items) + len(shared) >= 3:
                        one = two = 0
                        for place in places:
                            one, two = one ^ rows[place]["one"], two ^ rows[place]["two"]
                        for name, value in zip(found, (sorted([*items, *shared]), sum(rows[place]["orders"] for place in places), one, two)):
                            found[name].append(value)
            yield pa.RecordBatch.from_pydict(found, pa.schema(
                [("items", pa.list_(pa.int64())), ("orders", pa.int64()), ("one", pa.int64()), ("two", pa.int64())]))

    return gathered.where(F.col("orders") >= min_orders).select("shared", "baskets").mapInArrow(
        mine, "items array<long>, orders long, one long, two long")


def item_bundles(order_items: DataFrame, min_orders: int = 2, group_baskets: int = GROUP_BASKETS) -> DataFrame:
    """Sets of three or more items bought together in at least ``min_orders`` orders.

    A set is listed unless some further item is in all of its orders too.

    Each order's items are sorted from the most frequent on.  A set belongs to its least
    frequent item, whose group holds only what stands before that item.  So frequent items
    have small groups, and equal orders count as one row.  A group with more than
    ``group_baskets`` different rows is split by the next item before, as often as it
    takes, so no task gathers more.  Sets found in different groups but in exactly the same
    orders are one bundle, the largest of them; a signature of the orders tells.
    """
    lines = order_items.where(F.col("order_id").isNotNull()).select("order_id", "item_id").distinct()
    frequent = lines.groupBy("item_id").agg((-F.count(F.lit(1))).alias("rank")).where(F.col("rank") <= -min_orders)
    baskets = lines.join(frequent, "item_id").groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id"))).getField("item_id").alias("before")).where(F.size("before") >= 3)
    groups = baskets.select(
        F.array().cast("array<bigint>").alias("shared"), "before", F.lit(1).cast("bigint").alias("orders"),
        F.xxhash64("order_id").alias("one"), F.xxhash64("order_id", F.lit(1)).alias("two"))
    signature = [F.sum("orders").alias("orders"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")]
    found = []
    for length in itertools.count(1):  # of the shared items
        ends = groups.where(F.size("before") > 0).withColumn("end", F.explode(F.sequence(F.lit(1), F.size("before"))))
        ends = ends.where(F.col("end") >= 4 - length)  # fewer items before can't make a set of three
        groups = stage(ends.select(
            F.array_prepend("shared", F.element_at("before", F.col("end"))).alias("shared"),
            F.slice("before", F.lit(1), F.col("end") - 1).alias("before"), "orders", "one", "two",
        ).groupBy("shared", "before").agg(*signature), "basket_groups")
        large = stage(groups.groupBy("shared").agg(F.count(F.lit(1)).alias("rows"), *signature).where(
            F.col("rows") > group_baskets), "large_groups")
        gathered = groups.join(large, "shared", "left_anti").groupBy("shared").agg(
            F.sum("orders").alias("orders"), F.collect_list(F.struct("before", "orders", "one", "two")).alias("baskets"))
        found.append(_common_sets(gathered, min_orders))
        if large.isEmpty():
            break
        if length >= 3:  # the shared items are a set themselves
            found.append(large.where(F.col("orders") >= min_orders).select(F.array_sort("shared").alias("items"), "orders", "one", "two"))
        groups = groups.join(large, "shared", "left_semi")
    sets = functools.reduce(DataFrame.unionByName, found)
    return sets.groupBy("orders", "one", "two").agg(F.max_by("items", F.size("items")).alias("items")).select("items", "orders")
