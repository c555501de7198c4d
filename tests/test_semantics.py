"""Edge cases of the report's NULL, duplicate, date and parsing rules on small tables.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaignkit.functions import columns as C
from campaignkit.operators.relational import missing_from, not_in, optional_in
from campaignkit.params import Corrections, ReportParams
from campaignkit.plans import access, facts, lookups, metrics, shops
from campaignkit.plans.lookups import Calendar
from tests.conftest import table

LOAD = dt.datetime(2026, 11, 4, 2, 40, 11)
OLD = dt.datetime(2026, 10, 28, 2, 15)
PARAMS = ReportParams(as_of=dt.datetime(2026, 11, 5, 9, 0), campaign_date=dt.date(2026, 11, 11),
                      user_email="u@example.com")


def _vals(df, col):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


def test_not_in_follows_sql_null_rules(spark):
    lines = spark.createDataFrame([(1, 7), (2, None), (3, 8)], "id int, promo bigint")
    with_null = spark.createDataFrame([(7,), (None,)], "promo bigint")
    plain = spark.createDataFrame([(7,)], "promo bigint")
    empty = spark.createDataFrame([], "promo bigint")
    assert not_in(lines, "promo", with_null, "promo").count() == 0
    assert _vals(not_in(lines, "promo", plain, "promo"), "id") == [3]
    assert _vals(not_in(lines, "promo", empty, "promo"), "id") == [1, 2, 3]
    assert _vals(not_in(lines, "promo", with_null, "promo", null_aware=False), "id") == [2, 3]


def test_optional_filter_off_empty_and_on(spark):
    df = spark.range(5)
    assert optional_in(df, "id", None).count() == 5
    assert optional_in(df, "id", []).count() == 0
    assert optional_in(df, "id", [1, 3]).count() == 2


def test_concatenated_keys_collide_and_pairs_do_not(spark):
    catalog = spark.createDataFrame([(12, 3), (4, 5)], "item_id bigint, model_id bigint")
    sold = spark.createDataFrame([(1, 23)], "itemid bigint, modelid bigint")
    text = missing_from(catalog, ["item_id", "model_id"], sold, ["itemid", "modelid"], concat_keys=True)
    pairs = missing_from(catalog, ["item_id", "model_id"], sold, ["itemid", "modelid"], concat_keys=False)
    assert _vals(text, "item_id") == [4]
    assert _vals(pairs, "item_id") == [4, 12]
    sold_null = spark.createDataFrame([(1, None)], "itemid bigint, modelid bigint")
    assert missing_from(catalog, ["item_id", "model_id"], sold_null, ["itemid", "modelid"]).count() == 0


def _calendar(pattern, text=None):
    return Calendar(dt.date(2026, 11, 11), dt.date(2026, 10, 1), dt.date(2026, 10, 31), pattern,
                    dt.date(2026, 10, 10), dt.date(2026, 10, 15), 31, text)


def _epoch(day: dt.date, seconds: int = 3 * 3600) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86400 - 7 * 3600 + seconds


@pytest.mark.parametrize("pattern,text,kept", [
    ("", "", 3),
    (None, None, 0),
    ("2026-10-10|", "2026-10-10,", 0),
    ("2026-10-10| 2026-10-20", "2026-10-10, 2026-10-20", 2),
])
def test_exclusion_text_as_regular_expression(spark, pattern, text, kept):
    days = [dt.date(2026, 10, 10), dt.date(2026, 10, 20), dt.date(2026, 10, 21)]
    lines = table(spark, "order_items", [{"create_timestamp": _epoch(d)} for d in days])
    assert facts.window_lines(lines, _calendar(pattern, text), PARAMS).count() == kept


def test_exact_exclusion_dates_correction(spark):
    days = [dt.date(2026, 10, 10), dt.date(2026, 10, 20), dt.date(2026, 10, 21)]
    lines = table(spark, "order_items", [{"create_timestamp": _epoch(d)} for d in days])
    fixed = PARAMS.replace(corrections=Corrections(exact_exclusion_dates=True))
    assert facts.window_lines(lines, _calendar("2026-10-10| 2026-10-20", "2026-10-10, 2026-10-20"), fixed).count() == 1
    assert facts.window_lines(lines, _calendar(None, None), fixed).count() == 3


def test_local_day_boundary(spark):
    df = spark.createDataFrame([(_epoch(dt.date(2026, 10, 2), -1),), (_epoch(dt.date(2026, 10, 2), 0),)], "t bigint")
    assert _vals(df.select(C.local_date("t").alias("d")), "d") == [dt.date(2026, 10, 1), dt.date(2026, 10, 2)]


@pytest.mark.parametrize("clock,lag", [((11, 29), 2), ((11, 30), 1), ((23, 29), 1), ((23, 30), 2)])
def test_penalty_cutoff_day(clock, lag):
    p = PARAMS.replace(as_of=dt.datetime(2026, 11, 5, *clock))
    assert p.penalty_cutoff_day == dt.date(2026, 11, 5) - dt.timedelta(days=lag)


def test_category_names(spark):
    rows = [([["7:A:B", "8:C"]],), ([["7"]],), ([[]],), (None,), ([],)]
    df = spark.createDataFrame(rows, "p array<array<string>>")
    out = df.select(C.path_level_name("p", 1).alias("a"), C.path_level_name("p", 2).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in out] == [("A", "C"), (None, None), (None, None), (None, None), (None, None)]


def test_id_parsing(spark):
    df = spark.createDataFrame([(" 12.0 ",), ("1.2E3",), ("x",), (" 0123\t",), ("",), (None,)], "s string")
    out = df.select(C.decimal_id("s").alias("d"), C.strict_integer("s").alias("i")).collect()
    assert [r["d"] for r in out] == [12, 1200, None, 123, None, None]
    assert [r["i"] for r in out] == [None, None, None, 123, None, None]


def test_unparsable_managed_shop_fails_the_job(spark):
    managed = table(spark, "managed_sellers", [{"shop_id": " 12 ", "main_category": "A", "ingestion_timestamp": LOAD},
                                               {"shop_id": "n/a", "main_category": "B", "ingestion_timestamp": LOAD}])
    with pytest.raises(Exception, match="unparsable"):
        lookups.managed_seller_keys(managed).collect()


def test_dates_only_as_full_iso_text(spark):
    df = spark.createDataFrame([("2026-10-01",), ("2026/10/01",), ("2026-02-30",), ("2026",), ("01/10/2026",)], "s string")
    assert [r["d"] for r in df.select(C.iso_date("s").alias("d")).collect()] == [dt.date(2026, 10, 1), None, None, None, None]


def test_calendar_conflict_and_missing_calendar(spark):
    rows = [{"campaign_date": "2026-11-11", "window_start": "2026-10-01", "window_end": "2026-10-31",
             "exclude_dates": "", "peak_date": "2026-10-10", "midmonth_date": "2026-10-15", "ingestion_timestamp": LOAD},
            {"campaign_date": "2026-11-11", "window_start": "2026-10-02", "window_end": "2026-10-31",
             "exclude_dates": "", "peak_date": "2026-10-10", "midmonth_date": "2026-10-15", "ingestion_timestamp": LOAD}]
    with pytest.raises(lookups.CalendarConflict):
        lookups.resolve_calendar(table(spark, "campaigns", rows), dt.date(2026, 11, 11))
    assert lookups.resolve_calendar(table(spark, "campaigns", rows[:1] * 2), dt.date(2026, 11, 11)) is not None
    assert lookups.resolve_calendar(table(spark, "campaigns", rows[:1]), dt.date(2026, 12, 12)) is None


def _cells(spark, rows):
    """Fact rows: (offer inputs, flags) for one model."""
    lines = [dict(shop_id=1, seller_type="LT", item_id=10, model_id=100, unit_price=u, rebate_amount=0.0,
                  quantity=q, is_flash=f, is_sbd=s, is_dday=0, is_midmonth_dday=m, create_timestamp=0,
                  order_fraction=1.0, gmv_usd=1.0, gmv=1.0, offer_id=0, is_wholesale=w)
             for (u, q, f, s, m, w) in rows]
    schema = ("shop_id bigint, seller_type string, item_id bigint, model_id bigint, unit_price double, "
              "rebate_amount double, quantity bigint, is_flash int, is_sbd int, is_dday int, is_midmonth_dday int, "
              "create_timestamp bigint, order_fraction double, gmv_usd double, gmv double, offer_id bigint, "
              "is_wholesale int")
    return metrics.fact_cells(spark.createDataFrame([tuple(r.values()) for r in lines], schema))


def test_distinct_mean_and_lowest_offer(spark):
    cells = _cells(spark, [(10.0, 1, 0, 0, 0, 0), (10.0, 1, 0, 0, 0, 0), (40.0, 1, 0, 0, 0, 0), (5.0, 1, 0, 1, 0, 0),
                           (99.0, 0, 0, 0, 0, 0)])
    row = metrics.offer_price_stats(cells).first()
    assert row["avg_offer_incl_cfs"] == 25.0 and row["lowest_offer_incl_cfs"] == 10.0


def test_segments_overlap_and_bau_quantity_skips_flash(spark):
    cells = _cells(spark, [(10.0, 3, 1, 0, 0, 0), (10.0, 2, 0, 0, 1, 0)])
    m = metrics.model_measures(cells).first()
    assert m["bau_cfs_order"] == 1.0 and m["bau_qty_sold"] == 2
    assert m["midmonth_dday_non_cfs_order"] == 1.0 and m["bau_non_cfs_order"] == 1.0


def test_wholesale_only_model_is_unsold_with_totals(spark):
    cells = _cells(spark, [(10.0, 1, 0, 0, 0, 1)])
    assert metrics.offer_price_stats(cells).count() == 0
    assert metrics.model_totals(metrics.model_measures(cells)).first()["total_order"] == 1.0


def test_daily_rate_keeps_excluded_days_in_divisor(spark):
    cells = _cells(spark, [(10.0, 1, 0, 0, 0, 0)] * 52)
    rates = metrics.item_daily_rates(metrics.model_measures(cells), _calendar("").__class__(
        dt.date(2026, 11, 11), dt.date(2026, 10, 1), dt.date(2026, 10, 26), "", None, None, 26)).first()
    assert rates["ado_item"] == 2.0
    none = metrics.item_daily_rates(metrics.model_measures(cells), None).first()
    assert none["ado_item"] is None


def _tiers(spark, rows):
    return lookups.seller_types(table(spark, "seller_tiers", [
        {"shop_id": s, "tier_lv1": "LOCAL", "tier_lv2": t, "ingestion_timestamp": LOAD} for s, t in rows]))


def test_overlapping_grants_repeat_rows_and_correction_keeps_one(spark):
    rows = spark.createDataFrame([(1, "Pets")], "shopid bigint, main_category string")
    grants = spark.createDataFrame([("u", "Overall Platform"), ("u", "Pets"), ("u", None)], "email string, category string")
    types = _tiers(spark, [(1, "MT-1")])
    assert access.grant_combinations(rows, "shopid", "main_category", grants, types).count() == 2
    assert access.visible_once(rows, "shopid", "main_category", grants, types).count() == 1
    tier_only = spark.createDataFrame([("u", "MT")], "email string, category string")
    assert access.grant_combinations(rows, "shopid", "main_category", tier_only, types).count() == 1
    nothing = spark.createDataFrame([], "email string, category string")
    assert access.grant_combinations(rows, "shopid", "main_category", nothing, types).count() == 0


def test_two_tier_shop_multiplies_lines(spark):
    types = _tiers(spark, [(1, "ST"), (1, "KA")])
    lines = table(spark, "order_items", [{"shop_id": 1, "item_id": 10, "model_id": 100, "quantity": 1,
                                          "create_timestamp": _epoch(dt.date(2026, 10, 3)), "is_add_on_sub_item": 0,
                                          "create_datetime": "2026-10-03 03:00:00"}])
    empty = spark.createDataFrame([], "promotion_id bigint")
    events = spark.createDataFrame([], "shop_id bigint, event_date date")
    out = facts.order_facts(lines, _calendar(""), types, events, empty, PARAMS)
    assert sorted(r["seller_type"] for r in out.collect()) == ["KA", "ST"]
    untiered = facts.order_facts(lines, _calendar(""), _tiers(spark, [(2, "ST")]), events, empty, PARAMS)
    assert [r["seller_type"] for r in untiered.collect()] == ["LT"]


def test_penalties_latest_end_masks_and_reversed_bounds_count(spark):
    pens = table(spark, "shop_penalties", [
        {"shop_id": 1, "start_date": "2026-11-01", "end_date": "2026-11-09"},
        {"shop_id": 2, "start_date": "2026-11-01", "end_date": "2026-11-09"},
        {"shop_id": 2, "start_date": "2026-12-01", "end_date": "2026-12-05"},
        {"shop_id": 3, "start_date": "2026-11-09", "end_date": "2026-11-01"},
        {"shop_id": 4, "start_date": "2026-11-03", "end_date": "2026-11-03"},
        {"shop_id": 5, "start_date": "n/a", "end_date": "2026-11-09"},
    ])
    assert _vals(shops.range_penalties(pens, dt.date(2026, 11, 5)), "shop_id") == [1, 3]
    assert _vals(shops.single_day_penalties(pens, dt.date(2026, 11, 3)), "shop_id") == [4]
    assert _vals(shops.penalized_shops(pens, dt.date(2026, 11, 5), dt.date(2026, 11, 3)), "shop_id") == [1, 3, 4]


def test_latest_load_is_table_wide(spark):
    grants = table(spark, "staff_grants", [{"email": "a@x", "category": "Pets", "ingestion_timestamp": OLD},
                                           {"email": "b@x", "category": "Pets", "ingestion_timestamp": LOAD}])
    assert lookups.user_grants(grants, "a@x").count() == 0
    assert lookups.user_grants(grants, "b@x").count() == 1
    assert lookups.user_grants(grants, "B@x").count() == 0
