"""The catalogue over time: periods without a change, and listings that return as new ones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.functions.columns import local_date

WATCHED_COLUMNS = ("shop_id", "item_id", "price", "price_before_discount", "rebate_amount", "item_status",
                   "model_status")


def model_change_history(history: DataFrame | None, snapshots: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Periods in which a model's price, rebate and status stayed the same.

    ``history`` is an earlier result (or None) and ``snapshots`` holds the rows to
    add to it; ``days`` are all snapshot days, in order, and new ones come last.  Periods and single days are
    merged alike: one continues the period before it if it has the same values
    and starts on that period's last day or the next snapshot day.  Days that the
    history has already thus change nothing.  Of several rows for one model and
    day the smallest counts.
    """
    spark = snapshots.sparkSession
    values = F.struct(*WATCHED_COLUMNS)
    periods = (snapshots.groupBy("model_id", F.col("snapshot_date").alias("valid_from"))
               .agg(F.min(values).alias("v")).withColumn("valid_to", F.col("valid_from")))
    if history is not None:
        periods = periods.unionByName(history.select("model_id", "valid_from", values.alias("v"), "valid_to"))
    # One row per snapshot day, however large the catalogue is.
    before = spark.createDataFrame(list(zip(days, [None, *days])), "valid_from date, day_before date")
    periods = periods.join(F.broadcast(before), "valid_from")
    order = Window.partitionBy("model_id").orderBy("valid_from", F.desc("valid_to"), "v")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("valid_to").over(earlier)
    repeated = F.coalesce(F.col("valid_to") <= reached, F.lit(False))
    continues = F.lag("v").over(order).eqNullSafe(F.col("v")) & (F.lag("valid_to").over(order) >= F.col("day_before"))
    runs = (periods.withColumn("repeated", repeated).where(~F.col("repeated"))
            .withColumn("starts", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(order)))
    merged = runs.groupBy("model_id", "run").agg(
        F.min("v").alias("v"), F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
    latest = F.lit(days[-1] if days else None).cast("date")
    return merged.select("model_id", "v.*", "valid_from", "valid_to", (F.col("valid_to") == latest).alias("is_current"))


def _plain_name(name: str) -> Column:
    """A name in lower case with single blanks, none at either end."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def relisted_models(new_models: DataFrame, snapshots: DataFrame, window_end: dt.date | None,
                    prices: DataFrame) -> DataFrame:
    """New models that repeat the names of an older listing in the same shop.

    ``new_models`` are catalogue rows created after the campaign window; every
    other model of ``snapshots`` counts as old.  The older listing's lowest
    campaign offer comes from ``prices``.
    """
    def named(rows: DataFrame, *columns: Column) -> DataFrame:
        names = _plain_name("item_name").alias("item"), F.coalesce(_plain_name("model_name"), F.lit("")).alias("model")
        return rows.select("shop_id", *names, *columns).where("item <> ''")

    if window_end is not None:
        snapshots = snapshots.where(~F.coalesce(local_date("create_timestamp") > F.lit(window_end), F.lit(False)))
    old = named(snapshots, F.col("item_id").alias("old_item_id"), F.col("model_id").alias("old_model_id")).distinct()
    new = named(new_models, "item_id", "model_id", "seller_offer_price").distinct()
    pairs = new.join(old, ["shop_id", "item", "model"]).where("model_id <> old_model_id")
    lowest = prices.groupBy(F.col("itemid").alias("old_item_id"), F.col("modelid").alias("old_model_id")).agg(
        F.min("lowest_offer_incl_cfs").alias("old_lowest_offer"))
    return pairs.join(lowest, ["old_item_id", "old_model_id"], "left").select(
        "shop_id", "item_id", "model_id", "seller_offer_price", "old_item_id", "old_model_id", "old_lowest_offer"
    ).distinct()
