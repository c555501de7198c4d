"""Offer statistics, segment measures, totals and the model universe.

All model measures come from one pre-aggregation of the order facts
(:func:`fact_cells`): lines are combined map-side per shop, seller type,
model, offer price and day flags before the only shuffle of fact-sized data.
Every later aggregate reads those cells, and Spark reuses the one exchange
for all of them within a query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit import schemas
from campaignkit.functions.columns import offer_price
from campaignkit.operators.relational import missing_from, optional_in, union_distinct
from campaignkit.params import ReportParams
from campaignkit.plans.lookups import Calendar

CELL_KEYS = ("shop_id", "seller_type", "item_id", "model_id", "price_eligible", "offer",
             "is_flash", "is_sbd", "is_dday", "is_midmonth_dday")


def fact_cells(facts: DataFrame) -> DataFrame:
    """Order facts summed per (shop, seller type, model, offer, flags).

    price_eligible marks regular, non-wholesale lines; the offer is kept only
    for them.  Sums over cells equal sums over lines, NULL when a cell has no
    non-NULL value.  Facts without a seller type give cells without one.
    """
    keys = [key for key in CELL_KEYS if key != "seller_type" or key in facts.columns]
    eligible = F.coalesce((F.col("offer_id") == 0) & (F.col("is_wholesale") == 0), F.lit(False))
    cells = facts.select(
        *keys[:keys.index("price_eligible")],
        eligible.alias("price_eligible"),
        F.when(eligible, offer_price("unit_price", "rebate_amount", "quantity")).alias("offer"),
        "is_flash", "is_sbd", "is_dday", "is_midmonth_dday",
        "order_fraction", "gmv_usd", "gmv", "quantity",
    )
    return cells.groupBy(*keys).agg(
        F.sum("order_fraction").alias("orders"),
        F.sum("gmv_usd").alias("gmv_usd"),
        F.sum("gmv").alias("gmv"),
        F.sum("quantity").alias("qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def offer_price_stats(cells: DataFrame) -> DataFrame:
    """Lowest and distinct-mean offer per (shop, seller type, item, model).

    Only regular, non-wholesale lines count; shop-event lines are ignored by
    all four measures and flash lines also by the *_excl_cfs pair.  The mean is
    over distinct offer values: grouping by offer first and then averaging the
    groups gives exactly ``avg(DISTINCT offer)`` with two plain aggregations
    instead of an expanded distinct aggregate.
    """
    per_offer = (cells.where("price_eligible")
                 .groupBy("shop_id", "seller_type", "item_id", "model_id", "offer")
                 .agg(F.max(F.col("is_sbd") == 0).alias("incl"),
                      F.max((F.col("is_sbd") == 0) & (F.col("is_flash") == 0)).alias("excl")))
    incl = F.when(F.col("incl"), F.col("offer"))
    excl = F.when(F.col("excl"), F.col("offer"))
    return per_offer.groupBy("shop_id", "seller_type", "item_id", "model_id").agg(
        F.avg(incl).alias("avg_offer_incl_cfs"),
        F.avg(excl).alias("avg_offer_excl_cfs"),
        F.min(incl).alias("lowest_offer_incl_cfs"),
        F.min(excl).alias("lowest_offer_excl_cfs"),
    ).select(
        F.col("shop_id").alias("shopid"), "seller_type",
        F.col("item_id").alias("itemid"), F.col("model_id").alias("modelid"),
        *schemas.OFFER_COLUMNS,
    )


def segment_sums() -> list[Column]:
    """The 18 conditional sums over rows carrying orders, gmv_usd, qty and the day flags."""
    c = F.col
    flash, sbd, dday, mid = c("is_flash") == 1, c("is_sbd") == 1, c("is_dday") == 1, c("is_midmonth_dday") == 1
    not_flash, not_sbd, not_dday = ~flash, ~sbd, ~dday

    def s(cond: Column, measure: str, name: str) -> Column:
        return F.sum(F.when(cond, c(measure))).alias(name)

    return [
        s(dday & flash & not_sbd, "orders", "dday_cfs_order"),
        s(dday & not_flash & not_sbd, "orders", "dday_non_cfs_order"),
        s(dday & flash & not_sbd, "gmv_usd", "dday_cfs_gmv_usd"),
        s(dday & not_flash & not_sbd, "gmv_usd", "dday_non_cfs_gmv_usd"),
        s(dday & not_sbd, "qty", "dday_qty_sold"),
        s(mid & flash & not_sbd, "orders", "midmonth_dday_cfs_order"),
        s(mid & not_flash & not_sbd, "orders", "midmonth_dday_non_cfs_order"),
        s(mid & flash & not_sbd, "gmv_usd", "midmonth_dday_cfs_gmv_usd"),
        s(mid & not_flash & not_sbd, "gmv_usd", "midmonth_dday_non_cfs_gmv_usd"),
        s(mid & not_sbd, "qty", "midmonth_dday_qty_sold"),
        s(sbd, "orders", "sbd_order"),
        s(sbd, "gmv_usd", "sbd_gmv_usd"),
        s(sbd, "qty", "sbd_qty_sold"),
        s(not_sbd & not_dday & flash, "orders", "bau_cfs_order"),
        s(not_sbd & not_dday & not_flash, "orders", "bau_non_cfs_order"),
        s(not_sbd & not_dday & flash, "gmv_usd", "bau_cfs_gmv_usd"),
        s(not_sbd & not_dday & not_flash, "gmv_usd", "bau_non_cfs_gmv_usd"),
        s(not_sbd & not_dday & not_flash, "qty", "bau_qty_sold"),
    ]


def model_measures(cells: DataFrame) -> DataFrame:
    """Per (item, model): the 18 segment measures and the three totals, in one pass."""
    return cells.groupBy("item_id", "model_id").agg(
        *segment_sums(),
        F.sum("orders").alias("total_order"),
        F.sum("gmv_usd").alias("total_gmv_usd"),
        F.sum("gmv").alias("total_gmv_thb"),
    )


def segment_performance(measures: DataFrame) -> DataFrame:
    """Orders, USD GMV and units per (item, model) by kind of day and flash sale.

    Segments overlap: mid-month lines also count as ordinary (bau) days, and
    bau_qty_sold leaves flash sales out.
    """
    return measures.select("item_id", "model_id", *schemas.SEGMENT_COLUMNS)


def model_totals(measures: DataFrame) -> DataFrame:
    """Orders, USD GMV and local GMV per (item, model) over all eligible lines."""
    return measures.select(F.col("item_id").alias("itemid"), F.col("model_id").alias("modelid"),
                           *schemas.TOTAL_COLUMNS)


def item_daily_rates(measures: DataFrame, calendar: Calendar | None) -> DataFrame:
    """Per item: orders and USD GMV, and daily means over the whole window.

    Excluded days stay in the divisor.  A zero or unknown day count gives NULL.
    """
    days = calendar.num_days if calendar is not None else None
    per_item = measures.groupBy("item_id").agg(
        F.sum("total_order").alias("order_item_level"),
        F.sum("total_gmv_usd").alias("gmv_usd_item_level"),
        F.sum("total_gmv_thb").alias("gmv_item_level"),
    )
    divisor = F.lit(days).cast("double")
    return per_item.select(
        F.col("item_id").alias("itemid"),
        "order_item_level", "gmv_usd_item_level",
        F.try_divide(F.col("order_item_level"), divisor).alias("ado_item"),
        F.try_divide(F.col("gmv_item_level"), divisor).alias("adg_thb_item"),
        F.try_divide(F.col("gmv_usd_item_level"), divisor).alias("adg_usd_item"),
    )


def sold_models(prices: DataFrame, measures: DataFrame) -> DataFrame:
    """Every offer-statistics row with its model's segment measures (NULL if none)."""
    seg = measures.select(F.col("item_id").alias("__item"), F.col("model_id").alias("__model"),
                          *schemas.SEGMENT_COLUMNS)
    joined = prices.join(seg, (prices["itemid"] == seg["__item"]) & (prices["modelid"] == seg["__model"]),
                         "left")
    return joined.select(*schemas.UNIVERSE_COLUMNS)


def sold_keys(cells: DataFrame) -> DataFrame:
    """(itemid, modelid) of every model with a price-eligible line: the keys of sold_models.

    Read from the fact cells, so guarding the anti join does not re-run the
    offer statistics.
    """
    return cells.where("price_eligible").select(F.col("item_id").alias("itemid"), F.col("model_id").alias("modelid"))


def _zero(column: str) -> Column:
    kind = "bigint" if schemas.is_quantity(column) else "double"
    return F.lit(0).cast(kind).alias(column)


def unsold_models(catalog: DataFrame, sold: DataFrame, params: ReportParams) -> DataFrame:
    """Active catalogue models without price-eligible sales, with 22 zero measures.

    Models are matched on the text of item id followed by model id unless the
    pair-key correction is on.  None with ``sold_only``.
    """
    active = catalog.where(F.col("model_status") == 1)
    active = optional_in(active, "item_id", params.item_ids)
    active = optional_in(active, "shop_id", params.shop_ids)
    if params.sold_only:
        active = active.where(F.lit(False))
    rest = missing_from(active, ["item_id", "model_id"], sold, ["itemid", "modelid"],
                        concat_keys=not params.corrections.pair_keys)
    return rest.select(
        F.col("shop_id").alias("shopid"), "seller_type",
        F.col("item_id").alias("itemid"), F.col("model_id").alias("modelid"),
        *[_zero(c) for c in schemas.OFFER_COLUMNS + schemas.SEGMENT_COLUMNS],
    ).distinct()


def model_universe(sold: DataFrame, unsold: DataFrame) -> DataFrame:
    """Sold and zero-filled models together; identical rows kept once."""
    return union_distinct(sold, unsold)
