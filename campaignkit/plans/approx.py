"""Approximate aggregates: sketches where an exact answer costs a full shuffle.

* distinct orders per shop: HyperLogLog sketches;
* offer price quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy models: a frequent-items sketch;
* models sold again in the next week: theta sketches, which can be intersected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.columns import local_date, offer_price


def approx_distinct_orders_by_shop(order_items: DataFrame) -> DataFrame:
    """Estimated number of distinct orders per shop (under 1% relative standard error).

    A sketch starts as a short list of hashes, so shops with few orders stay small.
    """
    return order_items.groupBy("shop_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", F.lit(14))).alias("distinct_orders"))


def approx_offer_price_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model: count of price-eligible offers, approximate median and 90th percentile.

    Rows are order facts of regular, non-wholesale, non-shop-event lines with a
    known offer; the rank error is at most 1/accuracy of the model's offers.
    """
    offer = offer_price("unit_price", "rebate_amount", "quantity")
    rows = (facts.where((F.col("offer_id") == 0) & (F.col("is_wholesale") == 0) & (F.col("is_sbd") == 0))
            .select("item_id", "model_id", offer.alias("offer"))
            .where(F.col("offer").isNotNull()))
    return rows.groupBy("item_id", "model_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.percentile_approx("offer", 0.5, accuracy).alias("p50"),
        F.percentile_approx("offer", 0.9, accuracy).alias("p90"),
    )


def approx_heavy_models(order_items: DataFrame, report_share: float = 0.0045, tracked: int = 16_384,
                        most: int = 1_000) -> DataFrame:
    """Models holding the largest shares of all order lines, in one pass.

    A frequent-items sketch with ``tracked`` counters estimates a model's lines
    within 0.03% of all lines.  Listing estimates of at least 0.45% therefore
    lists every model with a true share of 0.5% or more and none under 0.4%;
    there can be no more than 250 of those.
    """
    heavy = F.expr(f"approx_top_k(model_id, {most}, {tracked})")
    found = order_items.agg(F.count(F.lit(1)).alias("total"), heavy.alias("heavy"))
    rows = found.select("total", F.inline("heavy").alias("model_id", "lines"))
    return rows.where(F.col("lines") >= report_share * F.col("total")).select(
        "model_id", "lines", (F.col("lines") / F.col("total")).alias("share"))


def daily_model_sketches(order_items: DataFrame, log_size: int = 16) -> DataFrame:
    """One theta sketch per local order date of the models sold on it; sketches of any days can be merged."""
    return order_items.groupBy(local_date("create_timestamp").alias("local_date")).agg(
        F.theta_sketch_agg("model_id", log_size).alias("models"))


def approx_models_sold_again(sketches: DataFrame, log_size: int = 16) -> DataFrame:
    """Per week from Monday: models sold, those of them also sold the week before, and those of that week sold no more.

    Takes the daily sketches, so order lines aren't read again.  With ``log_size`` 16 the
    standard error is under 0.4% of the models of both weeks together, and counts up to
    65,000 models are exact.
    """
    weeks = sketches.groupBy(F.trunc("local_date", "week").alias("week")).agg(F.theta_union_agg("models", log_size).alias("models"))
    before = weeks.select(F.date_add("week", 7).alias("week"), F.col("models").alias("earlier"))
    pairs = weeks.join(before, "week", "left")
    return pairs.select(
        "week", F.theta_sketch_estimate("models").alias("models"),
        F.theta_sketch_estimate(F.theta_intersection("models", "earlier")).alias("sold_again"),
        F.theta_sketch_estimate(F.theta_difference("earlier", "models")).alias("sold_no_more"))
