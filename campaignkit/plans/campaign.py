"""Analyses of one campaign built on the report's intermediate relations.

Most read the pre-aggregated fact cells or the model measures rather than
the order lines, so they cost a model-grain aggregation, not another scan.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaignkit.functions.columns import iso_date, local_date, local_day_bounds, offer_price, strip_blanks, text_date_part
from campaignkit.params import ReportParams
from campaignkit.plans.facts import exclusion_test, window_lines
from campaignkit.plans.lookups import Calendar
from campaignkit.sources.staging import stage
from campaignkit.sources.tables import snapshot_on


def _zero(c: str, kind: str = "double") -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(kind)).alias(c)


def excluded_dates(calendar_rows: DataFrame, calendar: Calendar) -> DataFrame:
    """The calendar's exclusion entries that are real dates inside the window."""
    entries = calendar_rows.select(F.explode(F.split("exclude_dates", ",")).alias("entry"))
    days = entries.select(iso_date(strip_blanks("entry")).alias("excluded_date")).distinct()
    return days.where(F.col("excluded_date").between(F.lit(calendar.window_start), F.lit(calendar.window_end)))


def excluded_date_volume(order_items: DataFrame, calendar_rows: DataFrame, calendar: Calendar | None) -> DataFrame:
    """Lines, order shares and USD GMV on each excluded date of the window (0 when none)."""
    spark = order_items.sparkSession
    if calendar is None or calendar.window_start is None or calendar.window_end is None:
        return spark.createDataFrame([], "excluded_date date, lines bigint, orders double, gmv_usd double")
    days = excluded_dates(calendar_rows, calendar)
    lo, hi = local_day_bounds(calendar.window_start, calendar.window_end)
    lines = (order_items.where(F.col("create_timestamp").between(lo, hi))
             .where(F.col("bundle_deal_id").isNull() & (F.col("is_add_on_sub_item") == 0))
             .withColumn("__day", local_date("create_timestamp")))
    hit = lines.join(F.broadcast(days), lines["__day"] == days["excluded_date"], "left_semi")
    per_day = hit.groupBy(F.col("__day").alias("__d")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_fraction").alias("orders"),
        F.sum("gmv_usd").alias("gmv_usd"))
    out = days.join(per_day, days["excluded_date"] == per_day["__d"], "left")
    return out.select("excluded_date", _zero("lines", "bigint"), _zero("orders"), _zero("gmv_usd"))


def promotion_exclusion_impact(order_items: DataFrame, calendar: Calendar | None, blocklist: DataFrame,
                               params: ReportParams) -> DataFrame:
    """Per blocked promotion: campaign-window lines and GMV the block list removes."""
    blocked = blocklist.where(F.col("promotion_id").isNotNull()).distinct()
    lines = (window_lines(order_items, calendar, params)
             .where(F.col("bundle_deal_id").isNull() & (F.col("is_add_on_sub_item") == 0)))
    per_promo = (lines.join(blocked.withColumnRenamed("promotion_id", "__p"),
                            F.col("promotion_id") == F.col("__p"), "left_semi")
                 .groupBy(F.col("promotion_id").alias("__p"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("order_fraction").alias("orders"),
                      F.sum("gmv").alias("gmv"), F.sum("gmv_usd").alias("gmv_usd")))
    out = blocked.join(per_promo, blocked["promotion_id"] == per_promo["__p"], "left")
    return out.select("promotion_id", _zero("lines", "bigint"), _zero("orders"), _zero("gmv"), _zero("gmv_usd"))


def missing_catalog_models(sold: DataFrame, cells: DataFrame, model_snapshots: DataFrame,
                           catalogue_day: dt.date) -> DataFrame:
    """Sold models the report drops because the catalogue of the report day lacks them."""
    on_day = snapshot_on(model_snapshots, catalogue_day).select(
        F.col("item_id").alias("__i"), F.col("model_id").alias("__m"))
    keys = sold.groupBy("itemid", "modelid").agg(F.max("shopid").alias("shopid"))
    missing = keys.join(on_day, (keys["itemid"] == on_day["__i"]) & (keys["modelid"] == on_day["__m"]), "left_anti")
    volume = cells.groupBy(F.col("item_id").alias("__vi"), F.col("model_id").alias("__vm")).agg(
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"))
    last = model_snapshots.groupBy(F.col("model_id").alias("__lm")).agg(F.max("snapshot_date").alias("last_seen"))
    out = (missing.join(volume, (missing["itemid"] == volume["__vi"]) & (missing["modelid"] == volume["__vm"]), "left")
           .join(last, F.col("modelid") == F.col("__lm"), "left"))
    return out.select("itemid", "modelid", "shopid", _zero("lines", "bigint"), "orders", "last_seen")


def segment_reconciliation(measures: DataFrame) -> DataFrame:
    """Peak-day + shop-event + ordinary-day orders against each model's total orders."""
    parts = ["dday_cfs_order", "dday_non_cfs_order", "sbd_order", "bau_cfs_order", "bau_non_cfs_order"]
    seg = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in parts[1:]), F.coalesce(F.col(parts[0]), F.lit(0.0)))
    total = F.coalesce(F.col("total_order"), F.lit(0.0))
    return measures.select(F.col("item_id").alias("itemid"), F.col("model_id").alias("modelid"),
                           total.alias("total_order"), seg.alias("segment_order"),
                           (total - seg).alias("gap"))


def peak_day_uplift(measures: DataFrame, calendar: Calendar | None) -> DataFrame:
    """Peak-day orders against mean ordinary-day orders (peak day left out of the divisor)."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    days = calendar.num_days if calendar is not None else None
    divisor = F.lit(days - 1 if days is not None else None).cast("double")
    peak = z("dday_cfs_order") + z("dday_non_cfs_order")
    bau = z("bau_cfs_order") + z("bau_non_cfs_order")
    bau_daily = F.try_divide(bau, divisor)
    return measures.select("item_id", "model_id", peak.alias("peak_orders"), bau.alias("bau_orders"),
                           bau_daily.alias("bau_daily"),
                           F.try_divide(peak, bau_daily).alias("uplift"))


def seller_type_summary(cells: DataFrame) -> DataFrame:
    """Per seller type: shops, lines, order shares, USD GMV and its flash-sale part."""
    flash = F.sum(F.when(F.col("is_flash") == 1, F.col("gmv_usd")))
    return cells.groupBy("seller_type").agg(
        F.countDistinct("shop_id").alias("shops"), F.sum("lines").alias("lines"),
        F.sum("orders").alias("orders"), F.sum("gmv_usd").alias("gmv_usd"),
        F.coalesce(flash, F.lit(0.0)).alias("flash_gmv_usd"))


def flash_sale_share_by_shop(cells: DataFrame) -> DataFrame:
    """Per shop: USD GMV, its flash-sale part and the flash-sale share."""
    flash = F.coalesce(F.sum(F.when(F.col("is_flash") == 1, F.col("gmv_usd"))), F.lit(0.0))
    per_shop = cells.groupBy("shop_id").agg(F.sum("lines").alias("lines"), F.sum("gmv_usd").alias("gmv_usd"),
                                            flash.alias("flash_gmv_usd"))
    return per_shop.withColumn("flash_share", F.try_divide(F.col("flash_gmv_usd"), F.col("gmv_usd")))


def shop_event_day_sales(facts_with_text: DataFrame, event_calendar: DataFrame) -> DataFrame:
    """Per shop event day: the shop's eligible lines, orders, USD GMV and units that day."""
    pairs = event_calendar.where(F.col("shop_id").isNotNull() & F.col("event_date").isNotNull()).distinct()
    hits = (facts_with_text.where(F.col("is_sbd") == 1)
            .withColumn("__day", text_date_part("create_datetime"))
            .groupBy(F.col("shop_id").alias("__s"), "__day")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("order_fraction").alias("orders"),
                 F.sum("gmv_usd").alias("gmv_usd"), F.sum("quantity").alias("qty")))
    out = pairs.join(hits, (pairs["shop_id"] == hits["__s"]) & (pairs["event_date"] == hits["__day"]), "left")
    return out.select("shop_id", "event_date", _zero("lines", "bigint"), _zero("orders"),
                      _zero("gmv_usd"), _zero("qty", "bigint"))


def _priced(facts: DataFrame) -> DataFrame:
    offer = offer_price("unit_price", "rebate_amount", "quantity")
    return (facts.where((F.col("offer_id") == 0) & (F.col("is_wholesale") == 0) & (F.col("is_sbd") == 0))
            .withColumn("offer", offer).where(F.col("offer").isNotNull()))


def daily_lowest_offer(facts: DataFrame) -> DataFrame:
    """Per model and local day: lines and the lowest and highest price-eligible offer."""
    return (_priced(facts)
            .groupBy("item_id", "model_id", local_date("create_timestamp").alias("local_date"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("offer").alias("lowest_offer"),
                 F.max("offer").alias("highest_offer")))


def covering_calendar(calendars: Sequence[Calendar]) -> Calendar | None:
    """A window that holds those of all ``calendars``, without excluded dates."""
    dated = [c for c in calendars if c.window_start is not None and c.window_end is not None]
    if not dated:
        return None
    start, end = min(c.window_start for c in dated), max(c.window_end for c in dated)
    return Calendar(None, start, end, "", None, None, None)


def offer_price_trend(daily: DataFrame, calendars: Sequence[Calendar], exact_dates: bool = False) -> DataFrame:
    """Each model's lowest offer per campaign, beside that of the campaign before.

    ``daily`` holds the lowest offer per model and local day over all windows, so
    order lines are read once however many campaigns there are; a day counts for
    every campaign whose window holds it.
    """
    def campaign_on_day(c: Calendar) -> Column:
        held = F.col("local_date").between(F.lit(c.window_start).cast("date"), F.lit(c.window_end).cast("date"))
        return F.when(held & exclusion_test(F.col("local_date"), c, exact_dates), F.lit(c.campaign_date))

    campaigns = F.array_compact(F.array(*map(campaign_on_day, calendars)).cast("array<date>"))
    offers = (daily.select("item_id", "model_id", "lowest_offer", F.explode(campaigns).alias("campaign_date"))
              .groupBy("item_id", "model_id", "campaign_date").agg(F.min("lowest_offer").alias("lowest_offer")))
    order = Window.partitionBy("item_id", "model_id").orderBy("campaign_date")
    before = F.lag("lowest_offer").over(order)
    return offers.select(
        F.col("item_id").alias("itemid"), F.col("model_id").alias("modelid"), "campaign_date", "lowest_offer",
        F.lag("campaign_date").over(order).alias("previous_campaign_date"), before.alias("previous_lowest_offer"),
        (F.try_divide(F.col("lowest_offer"), before) - 1).alias("change"))


def top_models_by_peak_gmv(measures: DataFrame, categories: DataFrame, top: int = 10,
                           buckets: int = 64) -> DataFrame:
    """Per main category, the ``top`` models with the highest peak-day USD GMV.

    Ranking runs in two steps so that one huge category is not sorted by a
    single task: first within (category, hash bucket of the model), keeping
    ``top`` per bucket, then across the at most ``top`` x ``buckets`` survivors.
    Ties go to the smaller model id.
    """
    peak = F.coalesce(F.col("dday_cfs_gmv_usd"), F.lit(0.0)) + F.coalesce(F.col("dday_non_cfs_gmv_usd"), F.lit(0.0))
    models = measures.select("item_id", "model_id", peak.alias("peak_gmv_usd")).where("peak_gmv_usd > 0")
    cats = categories.select(F.col("model_id").alias("__m"), "main_category").distinct()
    rows = models.join(cats, models["model_id"] == cats["__m"], "left").drop("__m")
    order = [F.col("peak_gmv_usd").desc(), F.col("model_id").asc()]
    bucket = F.pmod(F.xxhash64("model_id"), F.lit(buckets))
    first = Window.partitionBy("main_category", "__b").orderBy(*order)
    kept = (rows.withColumn("__b", bucket).withColumn("__r", F.row_number().over(first))
            .where(F.col("__r") <= top).drop("__b", "__r"))
    final = Window.partitionBy("main_category").orderBy(*order)
    ranked = kept.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= top)
    return ranked.select("main_category", "rank", "item_id", "model_id", "peak_gmv_usd")


def unsold_active_by_shop(catalog: DataFrame, unsold: DataFrame) -> DataFrame:
    """Per shop: active catalogue models against those that got zero-filled rows."""
    active = (catalog.where(F.col("model_status") == 1)
              .groupBy("shop_id").agg(F.countDistinct("model_id").alias("active_models")))
    zero = unsold.groupBy(F.col("shopid").alias("__s")).agg(F.countDistinct("modelid").alias("zero_filled_models"))
    out = active.join(zero, active["shop_id"] == zero["__s"], "left")
    zf = F.coalesce("zero_filled_models", F.lit(0).cast("bigint"))
    return out.select("shop_id", "active_models", zf.alias("zero_filled_models"),
                      (zf / F.col("active_models")).alias("unsold_share"))


def grant_reach(grants: DataFrame, catalog: DataFrame, seller_types: DataFrame) -> DataFrame:
    """Per grant of the newest load: catalogue rows it opens by category and by tier group."""
    from campaignkit.functions.columns import tier_group
    from campaignkit.params import WILDCARD_GRANT

    total = catalog.select(F.count(F.lit(1))).scalar()
    per_cat = catalog.groupBy(F.col("main_category").alias("__c")).agg(F.count(F.lit(1)).alias("__n"))
    per_shop = catalog.groupBy(F.col("shop_id").alias("__s")).agg(F.count(F.lit(1)).alias("__rows"))
    groups = seller_types.select(F.col("shop_id").alias("__s2"), tier_group("seller_tier_lv2").alias("__g")).distinct()
    per_group = (per_shop.join(groups, per_shop["__s"] == groups["__s2"])
                 .groupBy("__g").agg(F.sum("__rows").alias("__t")))
    g = grants.select("email", "category").distinct()
    out = (g.join(per_cat, g["category"] == per_cat["__c"], "left")
           .join(per_group, g["category"] == per_group["__g"], "left"))
    category_rows = F.when(F.col("category") == WILDCARD_GRANT, total).otherwise(F.coalesce("__n", F.lit(0)))
    return out.select("email", "category", category_rows.cast("bigint").alias("category_rows"),
                      F.coalesce("__t", F.lit(0)).cast("bigint").alias("tier_rows"))


def shop_event_uplift(facts_with_text: DataFrame, event_calendar: DataFrame, calendar: Calendar | None) -> DataFrame:
    """Per shop event day: that day's orders against the shop's mean ordinary-day orders.

    A shop's ordinary days are the days of the window that are not excluded, not
    the peak day and not its own event days.  An event day outside the window or
    on an excluded date has no measured orders, so its event_orders and uplift
    are NULL; uplift is also NULL when the shop had no ordinary-day orders.
    The lines are aggregated once, by shop and day.
    """
    measured = measured_days(event_calendar.sparkSession, calendar)
    peak = calendar.peak_date if calendar is not None else None
    by_day = stage(
        facts_with_text.groupBy("shop_id", "is_sbd", "is_dday", text_date_part("create_datetime").alias("day"))
        .agg(F.sum("order_fraction").alias("orders")), "shop_days")
    pairs = event_calendar.where(F.col("shop_id").isNotNull() & F.col("event_date").isNotNull()).distinct()
    counted = F.col("event_date").isin(measured)
    own = pairs.where(counted & (F.col("event_date") != F.lit(peak)) if peak else counted)
    own = own.groupBy("shop_id").agg(F.count(F.lit(1)).alias("own_days"))
    ordinary = (by_day.where((F.col("is_sbd") == 0) & (F.col("is_dday") == 0))
                .groupBy("shop_id").agg(F.sum("orders").alias("ordinary_orders")))
    event = (by_day.where(F.col("is_sbd") == 1)
             .groupBy("shop_id", F.col("day").alias("event_date")).agg(F.sum("orders").alias("orders")))
    rows = pairs.join(event, ["shop_id", "event_date"], "left").join(ordinary, "shop_id", "left").join(own, "shop_id", "left")
    days = F.lit(len([d for d in measured if d != peak])) - F.coalesce("own_days", F.lit(0))
    bau_daily = F.try_divide(F.coalesce("ordinary_orders", F.lit(0.0)), days.cast("double"))
    event_orders = F.when(counted, F.coalesce("orders", F.lit(0.0)))
    return rows.select("shop_id", "event_date", event_orders.alias("event_orders"), bau_daily.alias("bau_daily"),
                       F.try_divide(event_orders, bau_daily).alias("uplift"))


def measured_days(spark: SparkSession, calendar: Calendar | None) -> list[dt.date]:
    """Days of the campaign window that are not excluded, by the test that order lines go through."""
    if calendar is None or calendar.window_start is None or calendar.window_end is None:
        return []
    if calendar.window_start > calendar.window_end:
        return []
    days = F.sequence(F.lit(calendar.window_start), F.lit(calendar.window_end))
    return spark.range(1).select(F.filter(days, lambda d: exclusion_test(d, calendar, exact_dates=False))).first()[0]


def flash_sale_effect(measures: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Peak-day orders of each item sold in a flash sale against similar items sold without one.

    Similar items share the main category and the band of ordinary-day orders; a band ends
    where orders have doubled.  A promotion without a sale leaves no order line, so only
    items that sold on the peak day are compared, on both sides.  ``item_categories`` has
    one (item_id, main_category) row per item.  ``similar_items`` is 0, and ``effect``
    NULL, for an item without a match.
    """
    def total(*columns: str) -> Column:
        return functools.reduce(Column.__add__, [F.coalesce(F.sum(c), F.lit(0.0)) for c in columns])

    items = measures.groupBy("item_id").agg(
        total("dday_cfs_order").alias("flash_orders"), total("dday_cfs_order", "dday_non_cfs_order").alias("peak_orders"),
        total("bau_cfs_order", "bau_non_cfs_order").alias("ordinary_orders")).where(F.col("peak_orders") > 0)
    # Shares of an order are rounded, so sums miss whole numbers by a little.
    banded = items.join(item_categories, "item_id", "left").withColumn(
        "band", F.floor(F.log2(F.round("ordinary_orders", 3) + 1)))
    banded = stage(banded, "peak_items")
    similar = banded.where(F.col("flash_orders") == 0).groupBy(F.col("main_category").alias("__category"), F.col("band").alias("__band")).agg(
        F.count(F.lit(1)).alias("similar_items"), F.avg("peak_orders").alias("similar_peak_orders"))
    same = banded["main_category"].eqNullSafe(similar["__category"]) & (banded["band"] == similar["__band"])
    return banded.where(F.col("flash_orders") > 0).join(similar, same, "left").select(
        "item_id", "main_category", "ordinary_orders", "peak_orders", F.coalesce("similar_items", F.lit(0)).alias("similar_items"),
        "similar_peak_orders", (F.col("peak_orders") - F.col("similar_peak_orders")).alias("effect"))
