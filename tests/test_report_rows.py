"""Whole reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from campaignkit import jobs, schemas
from campaignkit.params import Corrections, ReportParams
from campaignkit.plans import report
from campaignkit.sources.tables import Inputs
from tests.conftest import table

LOAD = dt.datetime(2026, 11, 4, 2, 40, 11)
RUN = ReportParams(as_of=dt.datetime(2026, 11, 5, 9, 0), campaign_date=dt.date(2026, 11, 11), user_email="all@example.com")


def _epoch(day: int) -> int:
    """Noon local time (UTC+7) of a day in October 2026."""
    return int(dt.datetime(2026, 10, day, 5, tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Shop 1 (tier KA, toys) sold model 10; its model 11 and shop 2's model 20 (MT-1, books) sold nothing."""
    line = {"shop_id": 1, "item_id": 100, "model_id": 10, "rebate_amount": 0.0, "offer_id": 0, "is_wholesale": 0,
            "is_add_on_sub_item": 0, "promotion_id": 5, "ingest_timestamp": LOAD, "order_fraction": 1.0}
    model = {"snapshot_date": dt.date(2026, 11, 3), "price": 9.0, "rebate_amount": 1.0, "create_timestamp": _epoch(1),
             "item_status": 1, "model_status": 1, "model_stock": 4, "item_stock": 4}
    rows = {
        "order_items": [
            line | {"order_id": 1, "unit_price": 8.0, "quantity": 1, "gmv": 8.0, "gmv_usd": 2.0, "create_timestamp": _epoch(10)},
            line | {"order_id": 2, "unit_price": 6.0, "quantity": 2, "gmv": 12.0, "gmv_usd": 3.0, "create_timestamp": _epoch(12)},
            line | {"order_id": 3, "unit_price": 1.0, "quantity": 1, "gmv": 1.0, "gmv_usd": 1.0, "create_timestamp": _epoch(13)},
        ],
        "model_snapshots": [
            model | {"shop_id": 1, "item_id": 100, "model_id": 10, "kpi_categories": [["1:Toys"]]},
            model | {"shop_id": 1, "item_id": 101, "model_id": 11, "kpi_categories": [["1:Toys"]]},
            model | {"shop_id": 2, "item_id": 200, "model_id": 20, "kpi_categories": [["2:Books"]]},
        ],
        "shop_snapshots": [{"snapshot_date": dt.date(2026, 11, d), "shop_id": 1, "is_official_shop": 1, "status": 1} for d in (3, 4)],
        "seller_tiers": [{"shop_id": 1, "tier_lv1": "LOCAL", "tier_lv2": "KA", "ingestion_timestamp": LOAD},
                         {"shop_id": 2, "tier_lv1": "LOCAL", "tier_lv2": "MT-1", "ingestion_timestamp": LOAD}],
        "campaigns": [{"campaign_date": "2026-11-11", "window_start": "2026-10-01", "window_end": "2026-10-20",
                       "exclude_dates": "2026-10-13", "peak_date": "2026-10-10", "midmonth_date": "2026-10-15",
                       "ingestion_timestamp": LOAD}],
        "excluded_promotions": [{"promotion_id": "77", "ingestion_timestamp": LOAD}],
        "shop_event_days": [{"shop_id": "2", "event_date": "2026-10-05", "ingestion_timestamp": LOAD}],
        "managed_sellers": [{"shop_id": "2", "main_category": "Games", "ingestion_timestamp": LOAD}],
        "shop_penalties": [{"shop_id": 2, "start_date": "2026-11-04", "end_date": "2026-11-04"}],
        "staff_grants": [{"email": f"{who}@example.com", "category": what, "ingestion_timestamp": LOAD}
                         for who, what in (("all", "Overall Platform"), ("toys", "Toys"), ("medium", "MT"))],
    }
    folder = str(tmp_path_factory.mktemp("inputs"))
    for name in schemas.INPUTS:
        table(spark, name, rows[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _models(spark, root, **changes):
    return {r["modelid"]: r for r in report.campaign_report(Inputs.load(spark, root), RUN.replace(**changes)).collect()}


def test_measures_of_a_sold_and_an_unsold_model(spark, root):
    rows = _models(spark, root)
    assert set(rows) == {10, 11, 20}
    sold = rows[10]
    assert (sold["lowest_offer_incl_cfs"], sold["avg_offer_incl_cfs"]) == (6.0, 7.0)
    assert sold["total_order"] == 2.0  # the line on the excluded date doesn't count
    assert (sold["is_os_or_ms"], rows[20]["is_os_or_ms"]) == (1, 0)
    assert rows[11]["lowest_offer_incl_cfs"] == 0.0 and rows[11]["current_seller_offer_price"] == 10.0


@pytest.mark.parametrize("user,seen", [("toys", {10, 11}), ("medium", {20}), ("nobody", set()), ("all", {10, 11, 20})])
def test_users_see_what_their_grants_open(spark, root, user, seen):
    assert set(_models(spark, root, user_email=f"{user}@example.com")) == seen


def test_item_filter_keeps_only_those_items(spark, root):
    assert set(_models(spark, root, item_ids=[101, 200])) == {11, 20}


def test_shop_and_seller_type_filters_hold_for_the_whole_report(spark, root):
    rows = _models(spark, root, shop_ids=[1], seller_types=["KA"])
    assert rows == {model: row for model, row in _models(spark, root).items() if model in (10, 11)}
    assert _models(spark, root, shop_ids=[1], seller_types=["MT-1"]) == {}


def test_corrected_report_with_a_null_promotion_and_two_matching_grants(spark, root):
    inputs = Inputs.load(spark, root)
    inputs = inputs.replace(
        excluded_promotions=table(spark, "excluded_promotions", [{"promotion_id": p, "ingestion_timestamp": LOAD} for p in ("77", None)]),
        staff_grants=table(spark, "staff_grants", [
            {"email": RUN.user_email, "category": c, "ingestion_timestamp": LOAD} for c in ("Overall Platform", "Toys")]))
    found = {corrections: sorted((r["modelid"], r["total_order"]) for r in report.campaign_report(
        inputs, RUN.replace(corrections=corrections)).collect()) for corrections in (Corrections(), Corrections.all())}
    # The NULL leaves no order line, and the second grant repeats the toys.
    assert found == {Corrections(): [(10, 0.0), (10, 0.0), (11, 0.0), (11, 0.0), (20, 0.0)],
                     Corrections.all(): [(10, 2.0), (11, 0.0), (20, 0.0)]}


def test_catalogue_jobs_never_read_order_lines(spark, root, monkeypatch):
    def fail(self):
        raise AssertionError("order lines were read")

    monkeypatch.setattr(report.ReportParts, "cells", property(fail))
    monkeypatch.setattr(report.ReportParts, "facts", property(fail))
    for job in (jobs.model_catalog, jobs.grant_reach, jobs.row_access_filter, jobs.official_or_managed,
                jobs.managed_pair_misses, jobs.new_sku_models):
        job(spark, root).collect()


def test_uplift_divides_by_the_shops_own_ordinary_days(spark):
    """Window of 1 to 10 October, the 2nd excluded, peak on the 3rd, event on the 4th: seven ordinary days."""
    from campaignkit.plans.campaign import shop_event_uplift
    from campaignkit.plans.lookups import Calendar

    day = lambda d: dt.date(2026, 10, d)
    calendar = Calendar(day(11), day(1), day(10), "2026-10-02", day(3), None, 10)
    lines = [(1, 1, 0, "2026-10-04 10:00:00", 6.0), (1, 0, 1, "2026-10-03 10:00:00", 99.0), (1, 0, 0, "2026-10-05 10:00:00", 14.0)]
    facts = spark.createDataFrame(lines, "shop_id long, is_sbd int, is_dday int, create_datetime string, order_fraction double")
    events = spark.createDataFrame([(1, day(4)), (1, day(2)), (1, day(20))], "shop_id long, event_date date")
    rows = {r["event_date"].day: (r["event_orders"], r["bau_daily"], r["uplift"]) for r in shop_event_uplift(facts, events, calendar).collect()}
    assert rows == {4: (6.0, 2.0, 3.0), 2: (None, 2.0, None), 20: (None, 2.0, None)}


def test_dates_with_a_line_break_are_not_dates(spark):
    from campaignkit.functions.columns import iso_date

    rows = spark.createDataFrame([("2026-11-11\n",), ("2026-11-11",)], "t string").select(iso_date("t")).collect()
    assert [r[0] for r in rows] == [None, dt.date(2026, 11, 11)]


def test_every_user_is_delivered_what_their_own_report_shows(spark, root):
    rows = jobs.report_delivery_by_user(spark, root).collect()
    seen = {(r["email"], r["modelid"]) for r in rows}
    assert seen == {("all@example.com", 10), ("all@example.com", 11), ("all@example.com", 20),
                    ("toys@example.com", 10), ("toys@example.com", 11), ("medium@example.com", 20)}
    assert len(rows) == len(seen)


def test_difference_between_runs(spark):
    from campaignkit.plans.runs import report_diff

    schema = report.report_table_schema().add("run", "string")

    def row(run, model, **values):
        values |= {"run": run, "itemid": 1, "modelid": model, "seller_type": None}
        return tuple(values.get(f.name) for f in schema)

    rows = spark.createDataFrame([
        row("a", 1, total_order=1.0), row("a", 1, total_order=1.0), row("b", 1, total_order=1.0 + 1e-12),
        row("a", 2, total_order=1.0, item_name="x"), row("b", 2, total_order=None, item_name="y"),
        row("a", 3), row("b", 4), row("c", 5),
    ], schema)
    found = {r["modelid"]: (r["change"], r["changed_columns"]) for r in report_diff(rows, "a", "b").collect()}
    assert found == {2: ("changed", ["item_name", "total_order"]), 3: ("removed", []), 4: ("added", [])}
    assert {r["change"] for r in report_diff(rows, "b", "a").where("modelid = 3").collect()} == {"added"}
    assert report_diff(rows, "a", "a").isEmpty()


def test_inputs_as_they_were_leave_out_what_landed_later(spark, root):
    from campaignkit.plans.runs import landed_by

    inputs = Inputs.load(spark, root)  # everything landed at 09:40:11 local time
    assert landed_by(inputs, dt.datetime(2026, 11, 4, 9, 40, 10)).order_items.isEmpty()
    assert landed_by(inputs, dt.datetime(2026, 11, 4, 9, 40, 11)).campaigns.count() == 1
