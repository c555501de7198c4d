"""How long stock will last at the sales expected after the look-back window."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.columns import local_date, local_day_bounds
from campaignkit.plans.lookups import Calendar
from campaignkit.sources.staging import stage
from campaignkit.sources.tables import snapshot_on

#: Days at the end of the window on which the weights are learned, and days that count as recent.
LEARNED_DAYS, RECENT_DAYS = 4, 7
_SIGNS = ("mean", "recent", "of_item", "one")


def _signs(models: DataFrame, prefix: str) -> DataFrame:
    """What a model's expected sales are built from: its own mean, its recent mean and its item's mean."""
    of_item = models.groupBy("item_id").agg(F.avg(f"{prefix}_mean").alias(f"{prefix}_of_item"))
    return models.join(of_item, "item_id").withColumn(f"{prefix}_one", F.lit(1.0))


def expected_units(order_items: DataFrame, models: DataFrame, calendar: Calendar | None) -> DataFrame:
    """``models`` (item_id, model_id, ...) with ``daily_units``, expected per day just after the window.

    A model's mean overrates those that had a lucky month and says nothing of trends.  So
    the last days of the window are predicted from the days before, by least squares over
    all models, and the weights found are applied to the whole window.  Only sums of
    products reach Spark's driver.
    """
    if calendar is None or not calendar.num_days or calendar.num_days <= 0:
        return models.withColumn("daily_units", F.lit(0.0))
    first, last = calendar.window_start, calendar.window_end
    low, high = local_day_bounds(first, last)
    lines = order_items.where(F.col("create_timestamp").between(low, high)).withColumn("day", local_date("create_timestamp"))
    learned_from = last - dt.timedelta(days=LEARNED_DAYS)

    def mean(start: dt.date, end: dt.date):
        days = (end - start).days + 1
        units = F.sum(F.when(F.col("day").between(F.lit(start), F.lit(end)), F.col("quantity")))
        return F.coalesce(units, F.lit(0)) / F.lit(float(max(days, 1)))

    recent = dt.timedelta(days=RECENT_DAYS - 1)
    sold = lines.groupBy("model_id").agg(
        mean(first, last).alias("now_mean"), mean(max(first, last - recent), last).alias("now_recent"),
        mean(first, learned_from).alias("then_mean"), mean(max(first, learned_from - recent), learned_from).alias("then_recent"),
        mean(learned_from + dt.timedelta(days=1), last).alias("target"))
    known = models.join(sold, "model_id", "left").na.fill(0.0, ["now_mean", "now_recent", "then_mean", "then_recent", "target"])
    known = stage(_signs(_signs(known, "then"), "now"), "model_sales")
    weights = np.array([1.0, 0.0, 0.0, 0.0])
    if calendar.num_days > LEARNED_DAYS + RECENT_DAYS:
        signs = [F.col(f"then_{sign}") for sign in _SIGNS]
        products = known.agg(*[F.sum(a * b) for a in signs for b in [*signs, F.col("target")]]).first()
        if products[0]:
            table = np.array(products, dtype=float).reshape(len(signs), -1)
            # Too little to learn from leaves the plain mean as it is.
            little = 1e-3 * np.diag(np.maximum(np.diag(table), 1e-12))
            weights = np.linalg.solve(table[:, :-1] + little, table[:, -1] + little @ weights)
    expected = sum(F.col(f"now_{sign}") * float(weight) for sign, weight in zip(_SIGNS, weights))
    return known.select(*models.columns, F.greatest(F.lit(0.0), expected).alias("daily_units"))


def restock_before_campaign(order_items: DataFrame, model_snapshots: DataFrame, day: dt.date, calendar: Calendar | None) -> DataFrame:
    """Per catalogue model: the units it is expected to sell per day, and how many days its stock will last."""
    models = snapshot_on(model_snapshots, day).select("model_id", "shop_id", "item_id", "model_stock")
    return expected_units(order_items, models, calendar).select(
        "model_id", "shop_id", "item_id", "model_stock", "daily_units",
        F.try_divide("model_stock", "daily_units").alias("days_left"))
