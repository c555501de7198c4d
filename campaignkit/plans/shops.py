"""Shop standing: official or managed sellers, and shops under penalty."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.functions.columns import digits_key, iso_date, local_date
from campaignkit.operators.relational import mark
from campaignkit.operators.temporal import blocks_around, day_blocks, mark_days_in_periods, merged_periods
from campaignkit.sources.staging import stage
from campaignkit.sources.tables import snapshot_on


def official_shops(shop_snapshots: DataFrame, day: dt.date) -> DataFrame:
    """Shops that were official and in normal status on ``day``."""
    return (snapshot_on(shop_snapshots, day)
            .where((F.col("is_official_shop") == 1) & (F.col("status") == 1))
            .select("shop_id").distinct())


def flag_official_or_managed(df: DataFrame, shop_col: str, category_col: str,
                             managed_keys: DataFrame, officials: DataFrame,
                             pair_keys: bool = False) -> DataFrame:
    """Add is_os_or_ms: 1 when (shop, category) is managed or the shop is official.

    The managed test matches the shop id's digits followed directly by the
    category text against the managed keys (case and blanks matter), or the
    pair itself with ``pair_keys``.  Both tests are existence joins, so rows
    are never multiplied.
    """
    if pair_keys:
        out = mark(df, [shop_col, category_col], managed_keys, ["shop_id", "main_category"], "__managed")
    else:
        out = mark(df, [digits_key(shop_col, category_col)], managed_keys, ["match_key"], "__managed")
    out = mark(out, [shop_col], officials, ["shop_id"], "__official")
    out = out.withColumn("is_os_or_ms", F.when(F.col("__managed") | F.col("__official"), 1).otherwise(0))
    return out.drop("__managed", "__official")


def official_or_managed(catalog: DataFrame, managed_keys: DataFrame, shop_snapshots: DataFrame,
                        shop_day: dt.date, pair_keys: bool = False) -> DataFrame:
    """The is_os_or_ms flag for each distinct (shop, main category) of the catalogue."""
    pairs = catalog.select("shop_id", "main_category").distinct()
    return flag_official_or_managed(pairs, "shop_id", "main_category", managed_keys,
                                    official_shops(shop_snapshots, shop_day), pair_keys)


def range_penalties(shop_penalties: DataFrame, today: dt.date) -> DataFrame:
    """Shops whose latest-ending multi-day penalty covers ``today``.

    Only a shop's rows with the greatest end_date text count, so a later period
    masks an active one; reversed bounds still cover the days between them.
    One aggregation with a struct maximum picks, per shop, the greatest end
    text and whether any row with that end qualifies, with map-side partial
    aggregation even when one shop holds most rows.
    """
    start, end = iso_date("start_date"), iso_date("end_date")
    day = F.lit(today)
    covers = (start.isNotNull() & end.isNotNull() & (start != end)
              & (day >= F.least(start, end)) & (day <= F.greatest(start, end)))
    latest = (shop_penalties.where(F.col("end_date").isNotNull() & F.col("shop_id").isNotNull())
              .groupBy("shop_id")
              .agg(F.max(F.struct(F.col("end_date"), covers.alias("covers"))).alias("latest")))
    return latest.where(F.col("latest.covers")).select("shop_id")


def single_day_penalties(shop_penalties: DataFrame, cutoff_day: dt.date) -> DataFrame:
    """Shops with a one-day penalty on the cut-off day; every row of a shop counts."""
    start, end = iso_date("start_date"), iso_date("end_date")
    return (shop_penalties
            .where(start.isNotNull() & (start == end) & (start == F.lit(cutoff_day)))
            .select("shop_id").distinct())


def penalized_shops(shop_penalties: DataFrame, today: dt.date, cutoff_day: dt.date) -> DataFrame:
    """Shops in shop-negative status: range penalties together with one-day penalties."""
    return (range_penalties(shop_penalties, today)
            .unionByName(single_day_penalties(shop_penalties, cutoff_day))
            .distinct())


def sales_under_penalty(order_items: DataFrame, shop_penalties: DataFrame) -> DataFrame:
    """Per shop with a penalty period: its share of all orders on days under penalty and on its other days.

    Shares compare the shop with all shops on the same days, so that busy days don't
    distort them.  Periods count from the first to the last day with an order line; both
    bounds count, in either order, and overlapping periods count once.
    """
    by_day = stage(order_items.groupBy("shop_id", local_date("create_timestamp").alias("day")).agg(
        F.sum("order_fraction").alias("orders"), F.sum("gmv_usd").alias("gmv_usd")), "shop_days")
    first, last = by_day.agg(F.min("day"), F.max("day")).first()
    start, end = iso_date("start_date"), iso_date("end_date")
    periods = shop_penalties.select("shop_id", F.least(start, end).alias("start"), F.greatest(start, end).alias("end"))
    periods = periods.where(start.isNotNull() & end.isNotNull())
    shops = periods.select("shop_id").distinct()
    inside = periods.select("shop_id", F.greatest("start", F.lit(first)).alias("start"), F.least("end", F.lit(last)).alias("end"))
    inside = inside.where(F.col("start") <= F.col("end")) if first else inside.where(F.lit(False))
    merged = stage(merged_periods(inside, "shop_id", "start", "end"), "penalty_periods")

    # What lies between the periods of a shop, with a bound before the first and after the last day.
    bounds = [shops.select("shop_id", *[F.date_add(F.lit(day), off).alias(c) for c in ("start", "end")])
              for day, off in ((first, -1), (last, 1))] if first else []
    bounded = functools.reduce(DataFrame.unionByName, bounds, merged)
    gap = F.date_add(F.lag("end").over(Window.partitionBy("shop_id").orderBy("start")), 1)
    gaps = bounded.select("shop_id", gap.alias("start"), F.date_sub("start", 1).alias("end")).where(F.col("start") <= F.col("end"))

    of_blocks = by_day.groupBy("day").agg(F.sum("orders").alias("orders")).select(
        F.explode(blocks_around(F.col("day"))).alias("block"), "orders").groupBy("block").agg(F.sum("orders").alias("orders"))

    def all_orders(days: DataFrame, name: str) -> DataFrame:
        """Orders of all shops within each shop's periods, added up from blocks of days."""
        blocks = days.select("shop_id", F.explode(day_blocks(F.col("start"), F.col("end"))).alias("block"))
        return blocks.join(of_blocks, "block").groupBy("shop_id").agg(F.sum("orders").alias(name))

    marked = mark_days_in_periods(by_day.join(shops, "shop_id", "left_semi"), merged, "shop_id", "day", "start", "end", "penalised")
    sums = marked.groupBy("shop_id").agg(*[
        F.sum(F.when(F.col("penalised") == under, F.col(measure))).alias(f"{when}_{measure}")
        for measure in ("orders", "gmv_usd") for when, under in (("penalty", True), ("other", False))])
    covered = merged.groupBy("shop_id").agg(F.sum(F.datediff("end", "start") + 1).cast("bigint").alias("penalty_days"))
    rows = functools.reduce(lambda left, right: left.join(right, "shop_id", "left"), (
        covered, sums, all_orders(merged, "all_penalty"), all_orders(gaps, "all_other")), shops).na.fill(0)
    return rows.select(
        "shop_id", "penalty_days", "penalty_orders", "other_orders", "penalty_gmv_usd", "other_gmv_usd",
        F.try_divide("penalty_orders", "all_penalty").alias("penalty_share"),
        F.try_divide("other_orders", "all_other").alias("other_share"))


def penalties_at_once(shop_penalties: DataFrame, shop_categories: DataFrame) -> DataFrame:
    """Per main category: the most of its shops under penalty on one day, and the first days with that many.

    ``shop_categories`` are (shop_id, main_category) pairs; a shop counts in each of its
    categories.  Only days on which the number changes are added up, so long periods cost
    no more than short ones, and a category never has more rows than there are days.
    """
    start, end = iso_date("start_date"), iso_date("end_date")
    periods = shop_penalties.where(start.isNotNull() & end.isNotNull()).select(
        "shop_id", F.least(start, end).alias("start"), F.greatest(start, end).alias("end"))
    of_category = merged_periods(periods, "shop_id", "start", "end").join(shop_categories.distinct(), "shop_id")
    change = F.explode(F.array(
        F.struct(F.col("start").alias("from_day"), F.lit(1).alias("more")),
        F.struct(F.date_add("end", 1).alias("from_day"), F.lit(-1).alias("more"))))
    changes = of_category.select("main_category", change.alias("c")).groupBy("main_category", "c.from_day").agg(
        F.sum("c.more").alias("more")).where(F.col("more") != 0)
    by_day = Window.partitionBy("main_category").orderBy("from_day")
    levels = changes.select("main_category", "from_day", F.sum("more").over(by_day).alias("shops"),
                            F.date_sub(F.lead("from_day").over(by_day), 1).alias("to_day"))
    most = F.max_by(F.struct("shops", "from_day", "to_day"), F.struct("shops", -F.unix_date("from_day")))
    return levels.groupBy("main_category").agg(most.alias("most")).select("main_category", "most.*")
