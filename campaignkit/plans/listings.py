"""What order lines meant when they were placed: listed prices, shop standing and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.functions.columns import local_date
from campaignkit.operators.temporal import join_last_state
from campaignkit.sources.staging import stage

LINE_COLUMNS = ("order_id", "shop_id", "item_id", "model_id", "create_timestamp", "local_date", "unit_price", "quantity")


def order_lines_as_listed(order_items: DataFrame, model_snapshots: DataFrame, shop_snapshots: DataFrame) -> DataFrame:
    """Every order line with the catalogue price, status and shop standing in force on its local date.

    ``discount`` compares the price paid with that day's listed price; it is negative
    when the line cost more.
    """
    lines = order_items.withColumn("local_date", local_date("create_timestamp")).select(*LINE_COLUMNS)
    models = model_snapshots.select(
        "model_id", F.col("snapshot_date").alias("listed_date"), F.col("price").alias("listed_price"),
        F.col("rebate_amount").alias("listed_rebate"), "item_status", "model_status")
    shops = shop_snapshots.select(
        "shop_id", F.col("snapshot_date").alias("shop_date"), "is_official_shop", F.col("status").alias("shop_status"))
    lines = join_last_state(lines, models, "model_id", "local_date", "listed_date",
                            ["listed_price", "listed_rebate", "item_status", "model_status"])
    lines = join_last_state(lines, shops, "shop_id", "local_date", "shop_date", ["is_official_shop", "shop_status"])
    paid = F.try_divide("unit_price", "listed_price")
    return lines.drop("shop_date").withColumn("discount", F.lit(1.0) - paid)


def depleted_stock(order_lines: DataFrame, model_snapshots: DataFrame) -> DataFrame:
    """Models whose orders since a catalogue snapshot have used up the stock it shows, and when.

    ``order_lines`` holds each line once.  A line draws on its model's last snapshot
    before the line's own local date.  The hour in which the stock ran out is found
    from hourly sums; only that hour is then followed by the second.
    """
    lines = order_lines.where(F.col("quantity") >= 1).select(
        "model_id", "quantity", "create_timestamp", local_date("create_timestamp").alias("local_date"))
    stock = model_snapshots.select("model_id", "snapshot_date", "shop_id", "item_id", "model_stock")
    drawn = join_last_state(lines, stock, "model_id", "local_date", "snapshot_date", ["shop_id", "item_id", "model_stock"], before=True)
    keys = ["model_id", "snapshot_date"]
    hour = F.floor(F.col("create_timestamp") / 3600)
    seconds = stage(drawn.where(F.col("model_stock").isNotNull()).groupBy(
        *keys, "shop_id", "item_id", "model_stock", hour.alias("hour"), "create_timestamp").agg(F.sum("quantity").alias("units")), "drawn_stock")
    hours = seconds.groupBy(*keys, "shop_id", "item_id", "model_stock", "hour").agg(F.sum("units").alias("in_hour"))
    upto = Window.partitionBy(*keys).orderBy("hour")
    hours = hours.withColumns({"upto": F.sum("in_hour").over(upto), "units": F.sum("in_hour").over(Window.partitionBy(*keys))})
    earlier = F.col("upto") - F.col("in_hour")
    first_hour = F.row_number().over(Window.partitionBy(*keys).orderBy("hour"))
    gone = hours.where(F.col("upto") >= F.col("model_stock")).withColumn("__first", first_hour).where("__first = 1").select(
        *keys, "hour", "shop_id", "item_id", "model_stock", F.col("units").alias("all_units"), earlier.alias("earlier"))
    within = Window.partitionBy(*keys).orderBy("create_timestamp")
    last_hour = seconds.select(*keys, "hour", "create_timestamp", "units").join(gone, [*keys, "hour"])
    reached = last_hour.withColumn("reached", F.col("earlier") + F.sum("units").over(within)).where(F.col("reached") >= F.col("model_stock"))
    return reached.groupBy(*keys, "shop_id", "item_id", "model_stock", F.col("all_units").alias("units")).agg(
        F.min("create_timestamp").alias("sold_out_at"))
