"""Look-alike listings in other shops, by an exact similarity join over the words of their names."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.sources.staging import stage
from campaignkit.sources.tables import snapshot_on

#: Names look alike when they share at least 4 of 5 of the distinct words of both together.
SHARED, OF = 4, 5
#: A group of names is split by a further word when its names would meet more others than this on average.
MOST_MET = 50


def _named_listings(model_snapshots: DataFrame, day: dt.date) -> DataFrame:
    """Active listings with their lowest price and the distinct words of their names."""
    active = snapshot_on(model_snapshots, day).where(F.col("model_status") == 1)
    words = F.filter(F.split(F.lower("item_name"), r"[ \t\r\n]+"), lambda word: word != "")
    return active.groupBy("shop_id", "item_id").agg(
        F.min(F.col("price") + F.col("rebate_amount")).alias("offer"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(words)))).alias("words"),
    ).where(F.col("offer").isNotNull() & (F.size("words") > 0))


def _possible_sizes(names: DataFrame) -> DataFrame:
    """Each name once per pair of sizes in which it can have look-alikes, as the shorter and as the longer of two.

    ``needed`` is how many words two names of these sizes must share.
    """
    size = F.col("size")
    up = F.transform(F.sequence(size, F.floor(size * OF / SHARED).cast("int")), lambda other: F.struct(
        size.alias("shorter"), other.alias("longer"), F.lit(False).alias("is_longer")))
    down = F.transform(F.sequence(F.ceil(size * SHARED / OF).cast("int"), size), lambda other: F.struct(
        other.alias("shorter"), size.alias("longer"), F.lit(True).alias("is_longer")))
    rows = names.select("name", "words", "size", F.explode(F.concat(up, down)).alias("sizes")).select("name", "words", "size", "sizes.*")
    rows = rows.withColumn("needed", F.ceil((F.col("shorter") + F.col("longer")) * SHARED / (SHARED + OF)).cast("int"))
    return rows.where((F.col("shorter") < F.col("longer")) | (F.col("needed") < size))  # equal names are one


def candidates(names: DataFrame) -> DataFrame:
    """Pairs of ``names`` (name, words from the rarest on, size) that may look alike, each pair once.

    Names that share ``needed`` words have the first of these among their first few
    words, the second among one more, and so on.  So names are grouped by the first word
    that they may share.  Where names would meet too many others, their group is split by
    the next word that they may share, until groups are small or share all needed words.
    """
    group = ["shorter", "longer", "shared"]
    rows = _possible_sizes(names).withColumns({"place": F.lit(0), "shared": F.lit("")})
    found, count = [], 0
    while not found or not rows.isEmpty():
        count += 1
        places = F.sequence(F.col("place") + 1, F.col("size") - F.col("needed") + count)
        rows = rows.withColumn("place", F.explode(places)).withColumn(
            "shared", F.concat("shared", F.lit(" "), F.element_at("words", F.col("place"))))
        ones, others = F.count_if(~F.col("is_longer")), F.count_if("is_longer")
        small = (F.first("needed") == count) | (ones * others <= MOST_MET * (ones + others))
        groups = rows.groupBy(*group).agg(small.alias("small"), (ones * others > 0).alias("meet")).where("meet").drop("meet")
        rows = stage(rows.join(groups, group), "names_by_shared_words")
        ready, rows = rows.where("small"), rows.where(~F.col("small")).drop("small")
        a = ready.where(~F.col("is_longer")).select(*group, "needed", F.col("name").alias("a"), F.col("words").alias("words_a"))
        b = ready.where("is_longer").select(*group, F.col("name").alias("b"), F.col("words").alias("words_b"))
        pairs = a.join(b, group).where((F.col("shorter") < F.col("longer")) | (F.col("a") < F.col("b")))
        pairs = pairs.withColumn("common", F.array_intersect("words_a", "words_b"))
        first = F.concat(F.lit(" "), F.array_join(F.slice("common", 1, count), " "))  # a pair meets in other groups, too
        found.append(pairs.where(first == F.col("shared")).select("a", "b", "needed", F.size("common").alias("common")))
    return functools.reduce(DataFrame.unionByName, found)


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of ``names`` (name, words) that look alike, in both directions, each with itself."""
    frequency = names.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = names.select("name", F.explode("words").alias("word")).join(frequency, "word").groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).getField("word").alias("words")).withColumn("size", F.size("words"))
    pairs = candidates(stage(ordered, "ordered_names"))
    alike = stage(pairs.where(F.col("common") >= F.col("needed")).select("a", "b"), "similar_names")
    own = names.select(F.col("name").alias("a"), F.col("name").alias("b"))
    return alike.unionByName(alike.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(own)


def _two_cheapest(offers: DataFrame, key: str) -> DataFrame:
    """The cheapest offer per ``key`` and the cheapest of any other shop; ``offers`` has one row per key and shop."""
    order = Window.partitionBy(key).orderBy("cheapest")
    return offers.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2).drop("place")


def cheapest_lookalikes(model_snapshots: DataFrame, day: dt.date) -> DataFrame:
    """Per listing with look-alikes in other shops: how many there are, and the cheapest.

    Listings of one name are counted and compared as one, however many there are, so
    popular names don't multiply into pairs of listings.
    """
    listings = stage(_named_listings(model_snapshots, day), "listings")
    names = stage(listings.select("words").distinct().withColumn("name", F.monotonically_increasing_id()), "names")
    listings = stage(listings.join(names, "words").drop("words"), "named_listings")
    by_shop = stage(listings.groupBy("name", "shop_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("offer", "item_id", "shop_id")).alias("cheapest")), "offers_by_shop")
    pairs = stage(similar_names(names), "name_pairs")

    per_name = by_shop.groupBy("name").agg(F.sum("n").alias("n"))
    everywhere = pairs.join(per_name, pairs["b"] == per_name["name"]).groupBy("a").agg(F.sum("n").alias("everywhere"))
    shops = by_shop.select(F.col("name").alias("a"), F.col("shop_id").alias("own_shop"))
    same_shop = by_shop.select(F.col("name").alias("b"), F.col("shop_id").alias("own_shop"), "n")
    at_home = shops.join(pairs, "a").join(same_shop, ["b", "own_shop"]).groupBy("a", "own_shop").agg(F.sum("n").alias("at_home"))

    near = pairs.join(_two_cheapest(by_shop, "name").withColumnRenamed("name", "b"), "b")
    near = _two_cheapest(near.groupBy("a", "shop_id").agg(F.min("cheapest").alias("cheapest")), "a")
    others = near.groupBy("a").agg(F.array_sort(F.collect_list("cheapest")).alias("two"))  # of different shops
    rows = (listings.join(everywhere, listings["name"] == everywhere["a"]).drop("a")
            .join(at_home, (F.col("name") == at_home["a"]) & (F.col("shop_id") == at_home["own_shop"])).drop("a")
            .join(others, F.col("name") == others["a"]))
    other = F.when(F.col("two")[0]["shop_id"] != F.col("shop_id"), F.col("two")[0]).otherwise(F.try_element_at("two", F.lit(2)))
    rows = rows.withColumn("other", other).where(F.col("everywhere") > F.col("at_home"))
    return rows.select(
        "shop_id", "item_id", "offer", (F.col("everywhere") - F.col("at_home")).alias("lookalikes"),
        F.col("other.shop_id").alias("other_shop_id"), F.col("other.item_id").alias("other_item_id"),
        F.col("other.offer").alias("other_offer"), (F.try_divide("offer", "other.offer") - 1).alias("gap"))
