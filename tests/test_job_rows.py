"""Every row of the checks, analyses and roll-ups over a few made-up inputs, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from campaignkit import jobs, schemas
from tests.conftest import table

LOAD = dt.datetime(2026, 11, 4, 2, 40, 11)


def _oct(day: int) -> dt.date:
    return dt.date(2026, 10, day)


def _nov(day: int) -> dt.date:
    return dt.date(2026, 11, day)


def _line(order: int, day: int, hours_late: int = 1, **values) -> dict:
    """An eligible order line of shop 1's model 10, placed at noon local time (UTC+7)."""
    placed = dt.datetime(2026, 10, day, 5)
    return {"order_id": order, "shop_id": 1, "item_id": 100, "model_id": 10, "rebate_amount": 0.0, "offer_id": 0,
            "is_wholesale": 0, "is_add_on_sub_item": 0, "promotion_id": 5, "order_fraction": 1.0, "quantity": 1,
            "create_timestamp": int(placed.replace(tzinfo=dt.timezone.utc).timestamp()),
            "create_datetime": f"2026-10-{day:02d} 12:00:00",
            "ingest_timestamp": placed + dt.timedelta(hours=hours_late)} | values


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Window 1 to 20 October without the 13th, peak on the 10th, shop 1's own event on the 5th.

    Shop 1 (KA, toys) sold model 10, now out of stock, and not model 11.  Shop 2 (MT-1, books) sold model 30,
    gone from the catalogue since, and not model 20.
    """
    ordinary = _line(2, 12, unit_price=6.0, quantity=2, gmv=12.0, gmv_usd=3.0)
    model = {"snapshot_date": _nov(3), "shop_id": 1, "price": 9.0, "rebate_amount": 1.0, "item_status": 1,
             "create_timestamp": _line(0, 1)["create_timestamp"], "model_status": 1, "model_stock": 4, "item_stock": 4}
    calendar = {"campaign_date": "2026-11-11", "window_start": "2026-10-01", "window_end": "2026-10-20",
                "exclude_dates": "2026-10-13", "peak_date": "2026-10-10", "midmonth_date": "2026-10-15"}
    rows = {
        "order_items": [
            _line(1, 10, hours_late=36, unit_price=8.0, gmv=8.0, gmv_usd=2.0, flash_sale_type_id=1),
            ordinary, ordinary,
            _line(3, 13, unit_price=1.0, gmv=1.0, gmv_usd=1.0, order_fraction=0.5),
            _line(4, 12, unit_price=7.0, gmv=7.0, gmv_usd=5.0, promotion_id=77, create_datetime="2026-10-11 23:59:59"),
            _line(5, 12, unit_price=9.0, gmv=9.0, gmv_usd=9.0, bundle_deal_id=9),
            _line(6, 5, unit_price=2.0, quantity=3, gmv=6.0, gmv_usd=4.0),
            _line(7, 14, shop_id=2, item_id=300, model_id=30, unit_price=5.0, gmv=5.0, gmv_usd=6.0, create_datetime=None),
        ],
        "model_snapshots": [
            model | {"item_id": 100, "model_id": 10, "model_stock": 0, "kpi_categories": [["1:Toys"]]},
            model | {"item_id": 101, "model_id": 11, "kpi_categories": [["1:Toys"]]},
            model | {"shop_id": 2, "item_id": 200, "model_id": 20, "kpi_categories": [["2:Books"]]},
            model | {"shop_id": 2, "item_id": 200, "model_id": 21, "item_status": 99, "model_status": 0},
            model | {"shop_id": 2, "item_id": 300, "model_id": 30, "snapshot_date": _nov(2)},
            model | {"item_id": 100, "model_id": 10, "price": 8.0, "snapshot_date": _nov(2)},
        ],
        "shop_snapshots": [],
        "seller_tiers": [{"shop_id": 1, "tier_lv1": "LOCAL", "tier_lv2": "KA"}, {"shop_id": 2, "tier_lv1": "LOCAL", "tier_lv2": "MT-1"}],
        "campaigns": [calendar, calendar, calendar | {"campaign_date": "2026-12-12"},
                      calendar | {"campaign_date": "2026-12-12", "peak_date": "2026-10-09"}],
        "excluded_promotions": [{"promotion_id": " 077\t"}, {"promotion_id": "77"}, {"promotion_id": "78"}],
        "shop_event_days": [{"shop_id": " 1.0", "event_date": "2026-10-05"}, {"shop_id": "2", "event_date": "2026-10-06"},
                            {"shop_id": "unknown", "event_date": "2026-10-05"}],
        "managed_sellers": [{"shop_id": "2", "main_category": "Games"}],
        "shop_penalties": [{"shop_id": 2, "start_date": "2026-11-04", "end_date": "2026-11-02"},
                           {"shop_id": 2, "start_date": "2026-11-03", "end_date": "2026-11-03"},
                           {"shop_id": 1, "start_date": "2026-11-03", "end_date": "n/a"}],
        "staff_grants": [{"email": f"{who}@example.com", "category": what} for who, what in (
            ("ops.lead", "Overall Platform"), ("toys", "Toys"), ("medium", "MT"), ("nobody", None))],
    }
    folder = str(tmp_path_factory.mktemp("inputs"))
    for name in schemas.INPUTS:
        loaded = [{"ingestion_timestamp": LOAD} | row for row in rows[name]]
        table(spark, name, loaded).write.parquet(f"{folder}/{name}.parquet")
    return folder


#: Peak day, mid-month day (no sales), own event days, ordinary days.
SEGMENTS = [(100, 10, 1.0, None, 2.0, None, 1, *[None] * 5, 1.0, 4.0, 3, None, 2.0, None, 6.0, 4),
            (300, 30, *[None] * 13, None, 1.0, None, 6.0, 1)]

EXPECTED = {
    # Order lines
    "daily_sales_by_local_date": [
        (_oct(5), 1, 1, 1.0, 6.0, 4.0, 3, 0), (_oct(10), 1, 1, 1.0, 8.0, 2.0, 1, 1), (_oct(12), 4, 3, 4.0, 40.0, 20.0, 6, 0),
        (_oct(13), 1, 1, 0.5, 1.0, 1.0, 1, 0), (_oct(14), 1, 1, 1.0, 5.0, 6.0, 1, 0)],
    "late_order_lines": [(_oct(5), 1, 0, 1.0), (_oct(10), 1, 1, 36.0), (_oct(12), 4, 0, 1.0), (_oct(13), 1, 0, 1.0), (_oct(14), 1, 0, 1.0)],
    "order_date_disagreement": [(_oct(12), 1, 0, 1), (_oct(14), 1, 1, 0)],
    # Lookups
    "campaign_calendar": [(_nov(11), _oct(1), _oct(20), "2026-10-13", _oct(10), _oct(15), 20)],
    "campaign_calendar_conflicts": [(dt.date(2026, 12, 12), 2)],
    "promotion_blocklist": [(77,), (78,)],
    "shop_event_calendar": [(1, _oct(5)), (2, _oct(6)), (None, _oct(5))],
    "lookup_quarantine": [("shop_event_days", "shop_id", "unknown", 1), ("shop_penalties", "end_date", "n/a", 1)],
    "penalty_days": [(2, _nov(2), 1), (2, _nov(3), 2), (2, _nov(4), 1)],
    # Campaign analyses
    "seller_type_summary": [("KA", 1, 4, 4.0, 12.0, 2.0), ("MT-1", 1, 1, 1.0, 6.0, 0.0)],
    "flash_sale_share_by_shop": [(1, 4, 12.0, 2.0, 2 / 12), (2, 1, 6.0, 0.0, 0.0)],
    "excluded_date_volume": [(_oct(13), 1, 0.5, 1.0)],
    "promotion_exclusion_impact": [(77, 1, 1.0, 7.0, 5.0), (78, 0, 0.0, 0.0, 0.0)],
    "missing_catalog_models": [(300, 30, 2, 1, 1.0, _nov(2))],
    "peak_day_uplift": [(100, 10, 1.0, 2.0, 2 / 19, 9.5), (300, 30, 0.0, 1.0, 1 / 19, 0.0)],
    "segment_reconciliation": [(100, 10, 4.0, 4.0, 0.0), (300, 30, 1.0, 1.0, 0.0)],
    "daily_lowest_offer": [(100, 10, _oct(10), 1, 8.0, 8.0), (100, 10, _oct(12), 2, 6.0, 6.0), (300, 30, _oct(14), 1, 5.0, 5.0)],
    "shop_event_day_sales": [(1, _oct(5), 1, 1.0, 4.0, 3), (2, _oct(6), 0, 0.0, 0.0, 0)],
    "top_models_by_peak_gmv": [("Toys", 1, 100, 10, 2.0)],
    "unsold_active_by_shop": [(1, 2, 1, 0.5), (2, 1, 1, 1.0)],
    "flash_sale_effect": [(100, "Toys", 2.0, 1.0, 0, None, None)],
    "penalties_at_once": [("Books", 1, _nov(2), _nov(4)), (None, 1, _nov(2), _nov(4))],
    "spare_grants": [("medium@example.com", "MT", 2, True), ("ops.lead@example.com", "Overall Platform", 4, True),
                     ("toys@example.com", "Toys", 2, True)],
    "approx_models_sold_again": [(_oct(5), 1, None, None), (_oct(12), 2, 1, 0)],
    # Catalogue and streams
    "item_status_label_counts": [("normal", 3, 3, 3), (None, 1, 1, 0)],
    "streaming_flash_sale_monitor": [(_oct(5), 12, 0, 1, 4.0), (_oct(10), 12, 1, 1, 2.0), (_oct(12), 12, 0, 4, 20.0),
                                     (_oct(13), 12, 0, 1, 1.0), (_oct(14), 12, 0, 1, 6.0)],
    "segment_performance": SEGMENTS,
    "streaming_segment_performance": SEGMENTS,
    # Report roll-ups: model 30 is not in the catalogue, so not in the report
    "shop_campaign_summary": [(1, "KA", 2, 1.0, 1.0, 2.0, 4.0, 12.0), (2, "MT-1", 1, 0.0, 0.0, 0.0, 0.0, 0.0)],
    "category_campaign_summary": [("Books", 1, 1, 0.0, 0.0, 0.0), ("Toys", 1, 2, 2.0, 4.0, 12.0)],
    "stockout_sold_models": [(1, 100, 10, 4.0, 4, 1)],
    "offer_vs_current_price": [(1, "KA", 100, 10, 6.0, 10.0, 0.4)],
    "report_access_by_user": [("medium@example.com", 1, 1), ("nobody@example.com", 0, 0), ("ops.lead@example.com", 3, 3), ("toys@example.com", 2, 2)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_rows_worked_out_by_hand(spark, root, job):
    found = sorted((tuple(row) for row in getattr(jobs, job)(spark, root).collect()),
                   key=lambda row: [(value is None, value) for value in row])
    assert len(found) == len(EXPECTED[job]), found
    for row, expected in zip(found, EXPECTED[job]):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in expected)


def test_repriced_items_come_with_all_their_report_values(spark, root):
    repriced = [tuple(row) for row in jobs.repriced_items_report(spark, root).collect()]
    assert repriced == [tuple(row) for row in jobs.campaign_report(spark, root).where("itemid = 100").collect()]
    assert len(repriced) == 1


def test_difference_to_the_run_of_the_day_before(spark, root):
    """That run's catalogue day is 2 November: models 11 and 20 are new since, and model 10 has another price."""
    rows = {row["modelid"]: (row["change"], row["changed_columns"]) for row in jobs.report_partition_diff(spark, root).collect()}
    assert rows.pop(10)[0] == "changed"
    assert rows == {11: ("added", []), 20: ("added", []), 30: ("removed", [])}
