"""Data checks on the order-line table.

Each check scans the order lines once, computes per-row conditions with
built-in expressions and aggregates with map-side partial aggregation, so a
date or shop holding most of the lines does not concentrate raw rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.columns import is_flash, local_date, local_datetime_text, text_date_part

ORDER_LINE_COLUMNS = (
    "order_id", "shop_id", "item_id", "model_id", "unit_price", "rebate_amount", "quantity",
    "flash_sale_type_id", "create_timestamp", "create_datetime", "order_fraction", "gmv", "gmv_usd",
    "offer_id", "is_wholesale", "bundle_deal_id", "is_add_on_sub_item", "promotion_id",
    "ingest_timestamp",
)

MICROS_PER_DAY = 86_400_000_000


def _delay_micros() -> Column:
    return F.unix_micros("ingest_timestamp") - F.col("create_timestamp") * F.lit(1_000_000)


def daily_sales_by_local_date(order_items: DataFrame) -> DataFrame:
    """Per local order date: lines, distinct orders, order shares, GMV, units, flash lines."""
    return (order_items.withColumn("local_date", local_date("create_timestamp"))
            .groupBy("local_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders"),
                 F.sum("order_fraction").alias("order_sum"),
                 F.sum("gmv").alias("gmv"),
                 F.sum("gmv_usd").alias("gmv_usd"),
                 F.sum("quantity").alias("qty"),
                 F.sum(is_flash("flash_sale_type_id")).cast("bigint").alias("flash_lines")))


def order_date_disagreement(order_items: DataFrame) -> DataFrame:
    """Per local date: lines whose written date is missing or differs from the epoch date."""
    d1 = local_date("create_timestamp")
    d2 = text_date_part("create_datetime")
    rows = order_items.select(d1.alias("local_date"), d2.alias("text_date"))
    null_text = F.col("text_date").isNull()
    differing = F.col("text_date").isNotNull() & (F.col("text_date") != F.col("local_date"))
    return (rows.where(null_text | differing)
            .groupBy("local_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(null_text, 1)).alias("null_text"),
                 F.count(F.when(differing, 1)).alias("differing")))


def repeated_order_lines(order_items: DataFrame) -> DataFrame:
    """Per local date: surplus copies of exactly repeated rows and how many rows repeat."""
    copies = order_items.groupBy(*ORDER_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.where(F.col("copies") > 1)
            .groupBy(local_date("create_timestamp").alias("local_date"))
            .agg(F.sum(F.col("copies") - 1).alias("surplus_rows"),
                 F.count(F.lit(1)).alias("repeated_distinct")))


def late_order_lines(order_items: DataFrame) -> DataFrame:
    """Per local date: lines landing more than a day after the order, and the longest delay."""
    delay = _delay_micros()
    return (order_items.groupBy(local_date("create_timestamp").alias("local_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(delay > MICROS_PER_DAY, 1)).alias("late_lines"),
                 (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours")))


def order_fraction_consistency(order_items: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Orders whose line shares do not add up to one or whose lines span several shops.

    Exact repeats are collapsed first.
    """
    per_order = (order_items.distinct()
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("order_fraction").alias("fraction_sum"),
                      F.countDistinct("shop_id").alias("shops")))
    off = (F.abs(F.col("fraction_sum") - 1) > tolerance) | F.col("fraction_sum").isNull() | (F.col("shops") > 1)
    return per_order.where(off)


# Validation rules for order lines, in reporting order.
VALIDATION_RULES = (
    "key_null", "quantity_not_positive", "price_not_positive", "gmv_mismatch",
    "datetime_mismatch", "flash_type_unknown", "gmv_usd_null",
)


def validation_conditions() -> dict[str, Column]:
    c = F.col
    return {
        "key_null": (c("order_id").isNull() | c("shop_id").isNull() | c("item_id").isNull()
                     | c("model_id").isNull() | c("create_timestamp").isNull()),
        "quantity_not_positive": c("quantity").isNull() | (c("quantity") <= 0),
        "price_not_positive": c("unit_price").isNull() | (c("unit_price") <= 0),
        "gmv_mismatch": (c("gmv").isNotNull() & c("unit_price").isNotNull() & c("quantity").isNotNull()
                         & (F.abs(c("gmv") - c("unit_price") * c("quantity")) > 0.01)),
        "datetime_mismatch": (c("create_datetime").isNotNull()
                              & (c("create_datetime") != local_datetime_text("create_timestamp"))),
        "flash_type_unknown": c("flash_sale_type_id").isNotNull() & ~c("flash_sale_type_id").between(0, 5),
        "gmv_usd_null": c("gmv_usd").isNull(),
    }


def failed_rules(order_items: DataFrame) -> DataFrame:
    """Order lines with the array of rules each breaks (empty when valid)."""
    conds = validation_conditions()
    rules = F.filter(F.array(*[F.when(conds[r], F.lit(r)) for r in VALIDATION_RULES]),
                     lambda r: r.isNotNull())
    return order_items.withColumn("failed_rules", rules)


def quarantined_lines(order_items: DataFrame) -> DataFrame:
    """Only the failing lines, with their rules: the rows to set aside."""
    return failed_rules(order_items).where(F.size("failed_rules") > 0)


def rule_counts() -> list[Column]:
    """Per rule an aggregate that counts the lines breaking it."""
    conds = validation_conditions()
    return [F.count(F.when(conds[r], 1)).alias(r) for r in VALIDATION_RULES]


def validation_counts(order_items: DataFrame) -> DataFrame:
    """One row per rule with the number of lines breaking it (0 included)."""
    stacked = ", ".join(f"'{r}', `{r}`" for r in VALIDATION_RULES)
    return order_items.agg(*rule_counts()).selectExpr(
        f"stack({len(VALIDATION_RULES)}, {stacked}) AS (rule, failing_rows)")


def untiered_order_shops(order_items: DataFrame, newest_tiers: DataFrame) -> DataFrame:
    """Shops with order lines but no row in the newest seller-tier load.

    Lines are aggregated per shop before the anti join, so only one row per
    shop meets the tier list.
    """
    per_shop = order_items.groupBy("shop_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("gmv").alias("gmv"))
    tiered = newest_tiers.select(F.col("shop_id").alias("__tiered")).distinct()
    return per_shop.join(tiered, per_shop["shop_id"] == tiered["__tiered"], "left_anti")
