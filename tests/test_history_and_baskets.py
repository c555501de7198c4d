"""Catalogue history, relisted models, baskets and price trends over rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from campaignkit.plans import baskets, campaign, history
from campaignkit.plans.lookups import Calendar
from tests.conftest import table

DAYS = [dt.date(2026, 11, d) for d in (2, 3, 5)]


def _epoch(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, 5, tzinfo=dt.timezone.utc).timestamp())


def _snapshots(spark):
    """Model 1 changes its price and returns to it; 2 is away on the second day; 3 never changes."""
    seen = [(1, 0, 5.0), (1, 1, 6.0), (1, 2, 5.0), (2, 0, None), (2, 2, None), (3, 0, 1.0), (3, 1, 1.0), (3, 2, 1.0)]
    return table(spark, "model_snapshots", [{"model_id": m, "snapshot_date": DAYS[d], "price": p} for m, d, p in seen])


def _periods(rows):
    return {(r["model_id"], DAYS.index(r["valid_from"]), DAYS.index(r["valid_to"]), r["is_current"]) for r in rows.collect()}


EXPECTED = {(1, 0, 0, False), (1, 1, 1, False), (1, 2, 2, True), (2, 0, 0, False), (2, 2, 2, True), (3, 0, 2, True)}


def test_periods_end_at_changes_and_absences(spark):
    assert _periods(history.model_change_history(None, _snapshots(spark), DAYS)) == EXPECTED


def test_history_grows_day_by_day_and_ignores_days_it_has(spark):
    rows, kept = _snapshots(spark), None
    for known, day in ((1, 0), (2, 1), (2, 1), (3, 2), (3, 0)):
        kept = history.model_change_history(kept, rows.where(rows["snapshot_date"] == DAYS[day]), DAYS[:known])
    assert _periods(kept) == EXPECTED


def test_relisted_models_match_by_shop_and_plain_names(spark):
    end = dt.date(2026, 10, 31)
    old = {"snapshot_date": DAYS[0], "create_timestamp": _epoch(dt.date(2026, 9, 1)), "item_id": 7}
    snapshots = table(spark, "model_snapshots", [
        old | {"shop_id": 1, "model_id": 70, "item_name": " Red\t Cup", "model_name": None},
        old | {"shop_id": 1, "model_id": 71, "item_name": "red cup", "model_name": "XL"},
        old | {"shop_id": 2, "model_id": 72, "item_name": "red cup"},
        old | {"shop_id": 1, "model_id": 73, "item_name": " "},
        old | {"shop_id": 1, "model_id": 74, "item_name": "red cup", "create_timestamp": _epoch(dt.date(2026, 11, 1))},
    ])
    new = spark.createDataFrame(
        [(1, 8, 80, "RED CUP", "", 3.0), (1, 8, 80, "RED CUP", "", 3.0), (1, 8, 81, "", None, 3.0)],
        "shop_id long, item_id long, model_id long, item_name string, model_name string, seller_offer_price double")
    prices = spark.createDataFrame([(7, 70, 2.5), (7, 70, 2.0)], "itemid long, modelid long, lowest_offer_incl_cfs double")
    assert [tuple(r) for r in history.relisted_models(new, snapshots, end, prices).collect()] == [(1, 8, 80, 3.0, 7, 70, 2.0)]


def test_items_bought_together(spark):
    orders = {1: [10, 20, 20], 2: [20, 10], 3: [10], 4: [30, 20, 10]}
    lines = table(spark, "order_items", [{"order_id": o, "item_id": i} for o, items in orders.items() for i in items])
    rows = {tuple(r)[:5]: r["lift"] for r in baskets.items_bought_together(lines).collect()}
    assert rows == {(10, 20, 3, 4, 3): 1.0, (10, 30, 1, 4, 1): 1.0, (20, 30, 1, 3, 1): 4 / 3}


def _baskets(spark, seed: int, orders: int, items: int):
    """Made-up orders of up to 7 items, some repeated, and their lines."""
    rng = random.Random(seed)
    baskets = {n: set(rng.choices(range(items), k=rng.randint(1, 7))) for n in range(orders)}
    baskets |= {orders + n: set(baskets[n]) for n in range(0, orders, 5)}
    return baskets, table(spark, "order_items", [{"order_id": o, "item_id": i} for o, held in baskets.items() for i in [*held, min(held)]])


def test_pairs_of_large_orders_are_shared_by_buckets(spark):
    held, lines = _baskets(spark, 1, 40, 12)
    counts = Counter(pair for items in held.values() for pair in itertools.combinations(sorted(items), 2))
    for bucket_items in (1, 3, 500):
        rows = baskets.items_bought_together(lines, bucket_items).collect()
        assert len(rows) == len(counts) and all(counts[r["item_a"], r["item_b"]] == r["orders"] for r in rows)


def test_bundles_equal_intersections_of_orders(spark):
    for seed, min_orders in ((1, 2), (2, 3), (3, 2)):
        held, lines = _baskets(spark, seed, 60, 9)
        # A closed set is what the orders that hold it have in common, so intersections give all of them.
        closed = {frozenset(items) for items in held.values()}
        while len(more := closed | {a & b for a in closed for b in closed}) > len(closed):
            closed = more
        orders = {items: sum(items <= other for other in held.values()) for items in closed if len(items) >= 3}
        for group_baskets in (5_000, 2):  # small groups are split several times
            rows = baskets.item_bundles(lines, min_orders, group_baskets).collect()
            assert {frozenset(r["items"]): r["orders"] for r in rows} == {i: n for i, n in orders.items() if n >= min_orders}
            assert len({tuple(r["items"]) for r in rows}) == len(rows) > 10 and all(r["items"] == sorted(r["items"]) for r in rows)


def test_long_equal_orders_are_one_bundle(spark):
    lines = table(spark, "order_items", [{"order_id": o, "item_id": i} for o in (1, 2) for i in range(60)] + [{"order_id": 3, "item_id": 1}])
    assert [tuple(r) for r in baskets.item_bundles(lines).collect()] == [(list(range(60)), 2)]
    assert baskets.item_bundles(lines.limit(0)).count() == 0


def test_price_trend_over_overlapping_windows(spark):
    def october(day):
        return dt.date(2026, 10, day)

    first = Calendar(october(10), october(1), october(6), "2026-10-02", None, None, 6)
    second = Calendar(october(20), october(5), october(15), "", None, None, 11)
    undated = Calendar(october(30), None, october(15), "", None, None, None)
    calendars = [first, second, undated]
    daily = spark.createDataFrame([(1, 1, october(2), 1.0), (1, 1, october(5), 8.0), (1, 1, october(9), 6.0), (1, 2, october(9), 0.0)],
                                  "item_id long, model_id long, local_date date, lowest_offer double")
    rows = {tuple(r) for r in campaign.offer_price_trend(daily, calendars).collect()}
    assert rows == {(1, 1, october(10), 8.0, None, None, None), (1, 1, october(20), 6.0, october(10), 8.0, -0.25),
                    (1, 2, october(20), 0.0, None, None, None)}
    covering = campaign.covering_calendar(calendars)
    assert (covering.window_start, covering.window_end) == (october(1), october(15))
    assert campaign.covering_calendar([undated]) is None
