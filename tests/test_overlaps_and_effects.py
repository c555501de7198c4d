"""Penalties at once, flash-sale effects, spare grants and weekly sketches, against plain versions over made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from campaignkit.plans import access, approx, campaign, shops
from tests.conftest import table

DAY = dt.date(2026, 10, 1)


def test_most_penalties_at_once_equal_a_count_per_day(spark):
    rng = random.Random(3)
    periods = [(rng.randint(1, 9), rng.randint(0, 40), rng.randint(-3, 12)) for _ in range(40)]
    periods = [(s, DAY + dt.timedelta(days=a), DAY + dt.timedelta(days=a + n)) for s, a, n in periods]
    categories = [(s, c) for s in range(1, 10) for c in ("toys", "books", None) if rng.random() < 0.6]
    penalties = table(spark, "shop_penalties", [
        {"shop_id": s, "start_date": a and a.isoformat(), "end_date": b.isoformat()} for s, a, b in [*periods, (1, None, DAY)]])
    found = {r[0]: tuple(r)[1:] for r in shops.penalties_at_once(
        penalties, spark.createDataFrame(categories * 2, "shop_id long, main_category string")).collect()}

    held = defaultdict(set)
    for shop, a, b in periods:
        for n in range((max(a, b) - min(a, b)).days + 1):
            held[min(a, b) + dt.timedelta(days=n)].add(shop)
    expected = {}
    for category in {c for _, c in categories}:
        members = {s for s, c in categories if c == category}
        counts = {DAY + dt.timedelta(days=n): len(held[DAY + dt.timedelta(days=n)] & members) for n in range(-5, 60)}
        most = max(counts.values())
        first = last = min(d for d, n in counts.items() if n == most)
        while counts[last + dt.timedelta(days=1)] == most:
            last += dt.timedelta(days=1)
        expected[category] = (most, first, last)
    assert found == expected and len(found) == 3
    assert shops.penalties_at_once(penalties.limit(0), spark.createDataFrame(categories, "shop_id long, main_category string")).isEmpty()


def test_flash_sales_are_compared_with_similar_items(spark):
    # item: category, flash and other orders on the peak day, ordinary orders
    items = {1: ("toys", 5.0, 1.0, 4.0), 2: ("toys", None, 2.0, 3.0), 3: ("toys", None, 4.0, 5.999999), 4: ("toys", None, None, 4.0),
             5: ("toys", None, 9.0, 7.0), 6: (None, 1.0, None, None), 7: (None, None, 3.0, None), 8: ("books", 2.0, None, 4.0)}
    measures = [(i, m, flash, other, None, ordinary) for i, (_, flash, other, ordinary) in items.items() for m in (1,)]
    measures.append((1, 2, 1.0, None, None, None))  # a second model of item 1
    rows = campaign.flash_sale_effect(
        spark.createDataFrame(measures, "item_id long, model_id long, dday_cfs_order double, dday_non_cfs_order double, "
                                        "bau_cfs_order double, bau_non_cfs_order double"),
        spark.createDataFrame([(i, c) for i, (c, *_) in items.items()], "item_id long, main_category string"))
    assert {tuple(r) for r in rows.collect()} == {
        (1, "toys", 4.0, 7.0, 2, 3.0, 4.0), (6, None, 0.0, 1.0, 1, 3.0, -2.0), (8, "books", 4.0, 2.0, 0, None, None)}


def test_needed_grants_open_the_same_rows_as_all(spark):
    rng = random.Random(5)
    categories, tiers = ["toys", "books", "tea", None], {1: ["KA", "CB-LT"], 2: ["MT-1"], 3: ["MT-2", "KA"], 4: []}
    catalog = [(rng.randint(1, 5), rng.choice(categories)) for _ in range(60)]
    names = ["toys", "books", "tea", "KA", "CB", "MT", "nothing"]
    users = {f"user{n}": set(rng.sample(names, rng.randint(1, 6))) for n in range(12)} | {"lead": {"Overall Platform", "toys", "KA"}}
    rows = access.spare_grants(
        spark.createDataFrame(catalog, "shop_id long, main_category string"),
        table(spark, "staff_grants", [{"email": u, "category": g} for u, held in users.items() for g in held] * 2 + [{"email": "lead"}]),
        spark.createDataFrame([(s, t) for s, held in tiers.items() for t in held], "shop_id long, seller_tier_lv2 string")).collect()

    group = {"KA": "KA", "CB-LT": "CB", "MT-1": "MT", "MT-2": "MT"}

    def opened(grant: str) -> set[int]:
        return {n for n, (shop, category) in enumerate(catalog)
                if grant in ("Overall Platform", category) or grant in {group[t] for t in tiers.get(shop, [])}}

    assert Counter(r["email"] for r in rows) == {u: len(held) for u, held in users.items()}
    assert all(r["rows"] == len(opened(r["category"])) for r in rows)
    for user, held in users.items():
        needed = {r["category"] for r in rows if r["email"] == user and r["needed"]}
        everything = set().union(*map(opened, held))
        assert set().union(*map(opened, needed)) == everything
        fewest = next(n for n in range(len(held) + 1) for some in itertools.combinations(held, n) if set().union(*map(opened, some)) == everything)
        assert len(needed) <= fewest * (1 + math.log(max(len(everything), 1)))  # the bound of the greedy choice
    assert {r["category"] for r in rows if r["email"] == "lead" and r["needed"]} == {"Overall Platform"}


def test_weekly_sketches_count_models_of_both_weeks(spark):
    rng = random.Random(7)
    monday = dt.datetime(2026, 9, 28, 5, tzinfo=dt.timezone.utc)
    sold = [(week, rng.randint(0, 6), rng.randint(1, 3000)) for week in (0, 1, 3) for _ in range(4000)]
    lines = table(spark, "order_items", [{"model_id": m, "create_timestamp": int(monday.timestamp()) + 86400 * (7 * w + d)} for w, d, m in sold])
    models = {week: {m for w, _, m in sold if w == week} for week in (0, 1, 3)}
    expected = {0: (len(models[0]), None, None), 1: (len(models[1]), len(models[0] & models[1]), len(models[0] - models[1])), 3: (len(models[3]), None, None)}
    for log_size, error in ((16, 0), (8, 0.25)):
        sketches = approx.daily_model_sketches(lines, log_size)
        rows = {(r["week"] - monday.date()).days // 7: tuple(r)[1:] for r in approx.approx_models_sold_again(sketches, log_size).collect()}
        assert rows.keys() == expected.keys()
        for week, counts in expected.items():
            assert rows[week] == tuple(n if n is None else pytest.approx(n, abs=error * 3000) for n in counts)
