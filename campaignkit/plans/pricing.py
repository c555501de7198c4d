"""Lasting price levels, and which campaign offers were real deals."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a further period costs, in squared natural logarithms of price.
PERIOD_COST = 0.05
_TIE = 1e-9


def cut_levels(values: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """Where to cut ``values`` into periods of one level each; returns the end of every period.

    The squared distances to each period's mean, plus ``period_cost`` per period, are
    smallest.  Of equal totals the one with fewer periods wins, then the one whose
    first differing period is longer.

    Solved from the back: the best cuts of what follows are known.  An end that is worse
    than cutting right here, even without paying for a period, can't be best for any
    earlier start and is dropped.
    """
    n = len(values)
    values = values - values.mean() if n else values
    sums, squares = np.concatenate([[0.0], np.cumsum(values)]), np.concatenate([[0.0], np.cumsum(values**2)])
    total, periods, cut = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        without = np.maximum(apart, 0.0) + total[ends]
        equal = np.flatnonzero(without <= without.min() + _TIE)
        best = min(equal, key=lambda k: (periods[ends[k]], -ends[k]))
        total[start], periods[start], cut[start] = without[best] + period_cost, periods[ends[best]] + 1, ends[best]
        ends = np.append(ends[without <= total[start] + _TIE], start)
    found, start = [], 0
    while start < n:
        start = int(cut[start])
        found.append(start)
    return found


def price_level_shifts(daily_offers: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """One row per model and period in which its lowest daily offer kept its level.

    ``daily_offers`` has one row per model and day.  Days without an offer, or with one
    that isn't positive, neither count nor end a period.  A model's days are gathered in
    one row; there are at most as many as the table covers.
    """
    priced = daily_offers.where(F.col("lowest_offer") > 0)
    days = priced.groupBy("item_id", "model_id").agg(
        F.array_sort(F.collect_list(F.struct("local_date", F.ln("lowest_offer").alias("x")))).alias("days"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, model, dates, logs in zip(*(column.to_pylist() for column in batch.columns)):
                start, before, values = 0, None, np.array(logs)
                for end in cut_levels(values, period_cost):
                    level = math.exp(values[start:end].mean())
                    change = None if before is None else level / before - 1
                    rows.append((item, model, dates[start], dates[end - 1], end - start, level, change))
                    start, before = end, level
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) if rows else (
                pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names))

    names = ["item_id", "model_id", "from_date", "to_date", "days", "level", "change"]
    types = [pa.int64(), pa.int64(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64()]
    return days.select("item_id", "model_id", "days.local_date", "days.x").mapInArrow(
        cut, "item_id long, model_id long, from_date date, to_date date, days long, level double, change double")


def campaign_result_review(day_prices: DataFrame, day_totals: DataFrame, prices: DataFrame, totals: DataFrame,
                           num_days: int) -> DataFrame:
    """Each model's lowest offer and orders on the campaign day beside those of the look-back window.

    ``depth`` says how far the campaign offer went below the look-back one; it is negative
    when the campaign day was dearer.
    """
    def offers(stats: DataFrame, name: str) -> DataFrame:
        return stats.groupBy("itemid", "modelid").agg(F.min("lowest_offer_incl_cfs").alias(name)).where(F.col(name).isNotNull())

    def orders(of: DataFrame, name: str) -> DataFrame:
        return of.select("itemid", "modelid", F.col("total_order").alias(name))

    keys = ["itemid", "modelid"]
    rows = (offers(day_prices, "day_offer").join(offers(prices, "lookback_offer"), keys, "left")
            .join(orders(day_totals, "day_orders"), keys, "left").join(orders(totals, "lookback_orders"), keys, "left"))
    return rows.select(
        *keys, "day_offer", "lookback_offer", (F.lit(1.0) - F.try_divide("day_offer", "lookback_offer")).alias("depth"),
        F.coalesce("day_orders", F.lit(0.0)).alias("day_orders"),
        (F.coalesce("lookback_orders", F.lit(0.0)) / F.lit(float(num_days))).alias("lookback_daily_orders"))
