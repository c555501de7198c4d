"""Joins over time and the jobs built on them, against plain versions over small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from campaignkit import jobs
from campaignkit.operators.temporal import blocks_around, day_blocks, join_last_state
from campaignkit.plans import listings, lookalikes, pricing, restock, shops
from campaignkit.plans.lookups import Calendar
from campaignkit.streaming import jobs as streams
from tests.conftest import table

DAY = dt.date(2026, 10, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def epoch(n: int, second: int = 0) -> int:
    """Seconds of local noon on day ``n``, and some more."""
    return int(dt.datetime(2026, 10, 1, 5, tzinfo=dt.timezone.utc).timestamp()) + 86400 * n + second


def test_blocks_hold_each_day_of_a_period_once(spark):
    rng = random.Random(1)
    periods = [(dt.date(1969, 12, 1) + dt.timedelta(days=(s := rng.randint(0, 90))), s, rng.randint(0, 40)) for _ in range(80)]
    periods = [(start, start + dt.timedelta(days=length)) for start, _, length in periods]
    ten_years = (dt.date(2016, 1, 5), dt.date(2026, 1, 7))
    blocks = {(r.s, r.e): [tuple(b) for b in r.blocks] for r in spark.createDataFrame([*periods, ten_years], "s date, e date").select(
        "s", "e", day_blocks(F.col("s"), F.col("e")).alias("blocks")).collect()}
    assert len(blocks[ten_years]) <= 24
    days = [dt.date(1969, 11, 20) + dt.timedelta(days=n) for n in range(150)]
    around = {r.d: {tuple(b) for b in r.blocks} for r in spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", blocks_around(F.col("d")).alias("blocks")).collect()}
    for start, end in periods:
        assert [sum(b in around[d] for b in blocks[start, end]) for d in days] == [int(start <= d <= end) for d in days]


def test_sales_under_penalty(spark):
    # Shop 1: periods that overlap, repeat and are reversed; 2: only outside the table's days; 3: not penalised; 4: no orders.
    sales = [(1, 0, 1.0), (1, 1, 2.0), (1, 3, 4.0), (1, 3, 4.0), (2, 2, 1.0), (3, 1, 2.0), (3, 4, 5.0), (1, 2, None)]
    lines = table(spark, "order_items", [{"shop_id": s, "create_timestamp": epoch(d), "order_fraction": o, "gmv_usd": o} for s, d, o in sales])
    periods = [(1, day(1), day(3)), (1, day(3), day(2)), (1, day(1), day(3)), (1, day(-9), day(-5)), (2, day(9), day(12)), (4, day(-3), day(0))]
    texts = [(s, a.isoformat(), b.isoformat()) for s, a, b in periods] + [(3, "2026/10/01", "2026-10-09"), (3, None, "2026-10-09")]
    penalties = table(spark, "shop_penalties", [{"shop_id": s, "start_date": a, "end_date": b} for s, a, b in texts])
    rows = {r[0]: tuple(r)[1:] for r in shops.sales_under_penalty(lines, penalties).collect()}
    assert rows == {1: (3, 10.0, 1.0, 10.0, 1.0, 10 / 13, 1 / 6), 2: (0, 0.0, 1.0, 0.0, 1.0, None, 1 / 19),
                    4: (1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)}
    assert shops.sales_under_penalty(lines.limit(0), penalties).count() == 3


def test_last_state_is_never_a_later_one(spark):
    rng = random.Random(2)
    states = {(k, n): None if rng.random() < 0.2 else rng.random() for k in range(4) for n in range(12) if rng.random() < 0.4}
    rows = [(i, rng.randint(0, 5), rng.randint(-2, 14)) for i in range(300)]
    left = spark.createDataFrame([(i, k, day(n)) for i, k, n in rows] + [(-1, 1, None)], "i int, k int, d date")
    right = spark.createDataFrame([(k, day(n), v) for (k, n), v in states.items()], "sk int, sd date, v double").withColumnRenamed("sk", "k")
    for before in (False, True):
        found = {r.i: (r.sd, r.v) for r in join_last_state(left, right, "k", "d", "sd", ["v"], before).collect()}
        for i, k, n in rows:
            known = [m for (key, m) in states if key == k and (m < n if before else m <= n)]
            assert found[i] == ((day(max(known)), states[k, max(known)]) if known else (None, None))
        assert found[-1] == (None, None) and len(found) == len(rows) + 1


def test_order_lines_as_listed(spark):
    lines = table(spark, "order_items", [{"order_id": n, "shop_id": 1, "model_id": 7, "create_timestamp": epoch(n), "unit_price": 8.0} for n in (0, 1, 2)] * 2)
    models = table(spark, "model_snapshots", [{"snapshot_date": day(1), "model_id": 7, "price": 10.0, "item_status": 1},
                                              {"snapshot_date": day(2), "model_id": 7, "price": 0.0}])
    states = table(spark, "shop_snapshots", [{"snapshot_date": day(1), "shop_id": 1, "is_official_shop": 1, "status": 2}])
    rows = sorted(tuple(r[c] for c in ("order_id", "listed_date", "listed_price", "is_official_shop", "shop_status", "discount"))
                  for r in listings.order_lines_as_listed(lines, models, states).collect())
    assert rows[::2] == rows[1::2] == [(0, None, None, None, None, None), (1, day(1), 10.0, 1, 2, pytest.approx(0.2)), (2, day(2), 0.0, 1, 2, None)]


def test_stock_runs_out_in_a_stream_that_restarts(spark, tmp_path):
    sold = [(7, 2, 0, 3), (7, 2, 5, 1), (7, 2, 5, 1), (7, 2, 9, 9), (7, 1, 0, 99), (8, 2, 0, 4), (8, 2, 1, 0), (9, 2, 0, 1), (7, 3, 0, 2)]
    lines = [{"order_id": n, "model_id": m, "create_timestamp": epoch(d, s), "quantity": q} for n, (m, d, s, q) in enumerate(sold)]
    models = [{"snapshot_date": day(1), "model_id": m, "model_stock": s, "shop_id": 1, "item_id": 2} for m, s in ((7, 5), (8, 5), (9, None))]
    snapshots = table(spark, "model_snapshots", [*models, {"snapshot_date": day(2), "model_id": 7, "model_stock": 2}])
    inbox = str(tmp_path / "order_items.parquet")
    for part in (lines[:4], lines[2:], lines[:1]):  # rows come again after each restart
        table(spark, "order_items", part).coalesce(1).write.mode("append").parquet(inbox)
        streams.collect_distinct_lines(streams.order_line_stream(spark, str(tmp_path)), str(tmp_path / "lines"), str(tmp_path / "checkpoint"))
    kept = jobs.merge.read_clean_lines(spark, str(tmp_path / "lines"))
    assert kept.count() == len(lines)
    rows = {tuple(r) for r in listings.depleted_stock(kept, snapshots).collect()}
    assert rows == {(7, day(1), 1, 2, 5, 14, epoch(2, 5)), (7, day(2), None, None, 2, 2, epoch(3))}


def test_price_levels_are_the_best_of_all_cuts():
    def total(values, ends):
        parts = [values[a:b] for a, b in zip((0, *ends), ends)]
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 0.05 * len(ends)

    rng = np.random.default_rng(4)
    for _ in range(120):
        n = int(rng.integers(1, 10))
        values = np.log(rng.choice([1.0, 1.2, 1.5, 4.0], n) * 10)
        every = [(*cuts, n) for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
        least = min(total(values, ends) for ends in every)
        tied = [ends for ends in every if total(values, ends) <= least + 1e-9]
        assert pricing.cut_levels(values) == list(min(tied, key=lambda ends: (len(ends), [-e for e in ends])))


def test_price_level_shifts_skip_days_without_an_offer(spark):
    offers = [(1, 0, 10.0), (1, 1, None), (1, 4, 10.0), (1, 5, 20.0), (1, 9, 20.0), (2, 3, 0.0), (3, 3, 5.0)]
    daily = spark.createDataFrame([(1, m, day(d), o) for m, d, o in offers], "item_id long, model_id long, local_date date, lowest_offer double")
    rows = sorted((r[1], r[2], r[3], r[4], round(r[5], 9), r[6] and round(r[6], 9)) for r in pricing.price_level_shifts(daily).collect())
    assert rows == [(1, day(0), day(4), 2, 10.0, None), (1, day(5), day(9), 2, 20.0, 1.0), (3, day(3), day(3), 1, 5.0, None)]
    assert pricing.price_level_shifts(daily.limit(0)).count() == 0


def test_campaign_results_beside_the_look_back(spark):
    prices, totals = "itemid long, modelid long, lowest_offer_incl_cfs double", "itemid long, modelid long, total_order double"
    of_day = spark.createDataFrame([(1, 1, 8.0), (1, 1, 9.0), (1, 2, 5.0), (1, 3, None)], prices)
    before = spark.createDataFrame([(1, 1, 10.0), (1, 2, 0.0), (1, 4, 1.0)], prices)
    rows = pricing.campaign_result_review(of_day, spark.createDataFrame([(1, 1, 3.0)], totals), before, spark.createDataFrame([(1, 1, 5.0)], totals), 10)
    assert {tuple(r) for r in rows.collect()} == {(1, 1, 8.0, 10.0, 1 - 8.0 / 10.0, 3.0, 0.5), (1, 2, 5.0, 0.0, None, 0.0, 0.0)}


def test_lookalikes_equal_a_comparison_of_all_listings(spark):
    rng = random.Random(6)
    words = ["Red", "cup", "XL", "blue", "new", "tea", "ÉTÉ"]
    rows = [{"snapshot_date": DAY, "model_status": rng.choice([1, 1, 1, 0]), "shop_id": rng.randint(1, 5), "item_id": rng.randint(1, 60),
             "model_id": n, "price": rng.choice([None, 1.0, 2.0, 3.0]), "rebate_amount": rng.choice([0.0, 1.0, -1.0]),
             "item_name": rng.choice([None, " ", " \t".join(rng.choices(words, k=rng.randint(1, 7)))])} for n in range(400)]
    listed: dict = {}
    for r in rows:
        if r["model_status"] == 1:
            offers, names = listed.setdefault((r["shop_id"], r["item_id"]), ([], set()))
            offers += [r["price"] + r["rebate_amount"]] if r["price"] is not None else []
            names |= set((r["item_name"] or "").lower().split())
    listed = {key: (min(offers), names) for key, (offers, names) in listed.items() if offers}
    expected = set()
    for (shop, item), (offer, names) in listed.items():
        alike = [(o, i, s) for (s, i), (o, other) in listed.items() if s != shop and names and len(names & other) * 5 >= 4 * len(names | other)]
        if alike:
            o, i, s = min(alike)
            expected.add((shop, item, offer, len(alike), s, i, o, offer / o - 1 if o else None))
    found = {tuple(r) for r in lookalikes.cheapest_lookalikes(table(spark, "model_snapshots", rows), DAY).collect()}
    assert found == expected and len(found) > 30


def test_names_made_of_few_words_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(8)
    texts = {frozenset(rng.sample("abcdefghijklmn", k)) for k in (4, 5, 6, 9, 10, 11, 12) for _ in range(250)}
    named = dict(enumerate(sorted(map(sorted, texts))))
    expected = {(a, b) for a, one in named.items() for b, other in named.items()
                if len(set(one) & set(other)) * 5 >= 4 * len(set(one) | set(other))}
    names = spark.createDataFrame(list(named.items()), "name long, words array<string>")
    for most in (0, 5, 10 ** 6):
        monkeypatch.setattr(lookalikes, "MOST_MET", most)
        short = lookalikes.candidates(names.withColumn("size", F.size("words")).where("size <= 6")).select("a", "b").collect()
        assert len(short) == len(set(short)) and (most > 5 or len(short) < 5 * len(named))
        found = [tuple(r) for r in lookalikes.similar_names(names).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_expected_sales_are_nearer_than_the_plain_mean(spark, data_dir):
    expected = {r.model_id: r.daily_units for r in jobs.restock_before_campaign(spark, f"{data_dir}/sf0.01").collect()}
    lines = jobs.Inputs.load(spark, f"{data_dir}/sf0.01").order_items.withColumn("day", jobs.merge.local_date("create_timestamp"))

    def mean(first, last):
        units = lines.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("model_id").agg(F.sum("quantity").alias("n")).collect()
        return {r.model_id: (r.n or 0) / ((last - first).days + 1) for r in units}

    plain, actual = mean(dt.date(2026, 10, 1), dt.date(2026, 10, 31)), mean(dt.date(2026, 11, 1), dt.date(2026, 11, 4))
    apart = [sum((of.get(m, 0.0) - actual.get(m, 0.0)) ** 2 for m in expected) for of in (expected, plain)]
    assert apart[0] < apart[1] and all(units >= 0 and math.isfinite(units) for units in expected.values())


def test_stock_lasts_without_sales_or_calendar(spark):
    models = table(spark, "model_snapshots", [{"snapshot_date": DAY, "model_id": 1, "item_id": 1, "model_stock": 5}])
    lines = table(spark, "order_items", [{"model_id": 1, "create_timestamp": epoch(n), "quantity": 2} for n in range(4)])
    calendar = Calendar(day(9), day(0), day(3), "", None, None, 4)
    for order_lines, known, expected in ((lines, calendar, (2.0, 2.5)), (lines, None, (0.0, None)), (lines.limit(0), calendar, (0.0, None))):
        row = restock.restock_before_campaign(order_lines, models, DAY, known).first()
        assert (row.daily_units, row.days_left) == expected
