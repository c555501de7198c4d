"""Roll-ups of finished campaign-report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum_of(*cols: str) -> Column:
    expr = F.col(cols[0])
    for c in cols[1:]:
        expr = expr + F.col(c)
    return F.sum(expr)


def shop_campaign_summary(report: DataFrame) -> DataFrame:
    """Per shop and seller type: models and summed segment and total measures."""
    return report.groupBy("shopid", "seller_type").agg(
        F.countDistinct("itemid", "modelid").alias("models"),
        _sum_of("dday_cfs_order", "dday_non_cfs_order").alias("dday_orders"),
        F.sum("sbd_order").alias("sbd_orders"),
        _sum_of("bau_cfs_order", "bau_non_cfs_order").alias("bau_orders"),
        F.sum("total_order").alias("total_order"),
        F.sum("total_gmv_usd").alias("total_gmv_usd"),
    )


def category_campaign_summary(report: DataFrame) -> DataFrame:
    """Per main category: shops, models, peak-day USD GMV and total orders and GMV."""
    return report.groupBy("main_category").agg(
        F.countDistinct("shopid").alias("shops"),
        F.countDistinct("itemid", "modelid").alias("models"),
        _sum_of("dday_cfs_gmv_usd", "dday_non_cfs_gmv_usd").alias("dday_gmv_usd"),
        F.sum("total_order").alias("total_order"),
        F.sum("total_gmv_usd").alias("total_gmv_usd"),
    )


def stockout_sold_models(report: DataFrame) -> DataFrame:
    """Report models with campaign orders but no model stock left."""
    return (report.where((F.col("model_stock") == 0) & (F.col("total_order") > 0))
            .select("shopid", "itemid", "modelid", "total_order", "item_stock", "model_status")
            .distinct())


def offer_vs_current_price(report: DataFrame) -> DataFrame:
    """Lowest campaign offer against today's seller offer price, as a discount depth."""
    rows = (report.where(F.col("lowest_offer_incl_cfs") > 0)
            .select("shopid", "seller_type", "itemid", "modelid", "lowest_offer_incl_cfs",
                    "current_seller_offer_price")
            .distinct())
    depth = 1 - F.try_divide(F.col("lowest_offer_incl_cfs"), F.col("current_seller_offer_price"))
    return rows.withColumn("depth", depth)
