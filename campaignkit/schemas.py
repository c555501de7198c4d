"""Declared schemas of the ten inputs and the column order of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DATE = T.TimestampType(), T.DateType()
_PATHS = T.ArrayType(T.ArrayType(_S))


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_ITEMS = _struct(
    ("order_id", _L), ("shop_id", _L), ("item_id", _L), ("model_id", _L),
    ("unit_price", _D), ("rebate_amount", _D), ("quantity", _L),
    ("flash_sale_type_id", _I), ("create_timestamp", _L), ("create_datetime", _S),
    ("order_fraction", _D), ("gmv", _D), ("gmv_usd", _D), ("offer_id", _L),
    ("is_wholesale", _I), ("bundle_deal_id", _L), ("is_add_on_sub_item", _I),
    ("promotion_id", _L), ("ingest_timestamp", _TS),
)

MODEL_SNAPSHOTS = _struct(
    ("snapshot_date", _DATE), ("shop_id", _L), ("item_id", _L), ("model_id", _L),
    ("price", _D), ("price_before_discount", _D), ("rebate_amount", _D),
    ("create_timestamp", _L), ("item_status", _I), ("model_status", _I),
    ("item_name", _S), ("model_name", _S), ("model_stock", _L), ("item_stock", _L),
    ("shop_name", _S), ("kpi_categories", _PATHS), ("display_categories", _PATHS),
)

SHOP_SNAPSHOTS = _struct(
    ("snapshot_date", _DATE), ("shop_id", _L), ("is_official_shop", _I), ("status", _I),
)

SELLER_TIERS = _struct(
    ("shop_id", _L), ("tier_lv1", _S), ("tier_lv2", _S), ("ingestion_timestamp", _TS),
)

SHOP_EVENT_DAYS = _struct(
    ("shop_id", _S), ("event_date", _S), ("ingestion_timestamp", _TS),
)

MANAGED_SELLERS = _struct(
    ("shop_id", _S), ("main_category", _S), ("ingestion_timestamp", _TS),
)

SHOP_PENALTIES = _struct(("shop_id", _L), ("start_date", _S), ("end_date", _S))

CAMPAIGNS = _struct(
    ("campaign_date", _S), ("window_start", _S), ("window_end", _S),
    ("exclude_dates", _S), ("peak_date", _S), ("midmonth_date", _S),
    ("ingestion_timestamp", _TS),
)

EXCLUDED_PROMOTIONS = _struct(("promotion_id", _S), ("ingestion_timestamp", _TS))

STAFF_GRANTS = _struct(("email", _S), ("category", _S), ("ingestion_timestamp", _TS))

INPUTS: dict[str, T.StructType] = {
    "order_items": ORDER_ITEMS,
    "model_snapshots": MODEL_SNAPSHOTS,
    "shop_snapshots": SHOP_SNAPSHOTS,
    "seller_tiers": SELLER_TIERS,
    "shop_event_days": SHOP_EVENT_DAYS,
    "managed_sellers": MANAGED_SELLERS,
    "shop_penalties": SHOP_PENALTIES,
    "campaigns": CAMPAIGNS,
    "excluded_promotions": EXCLUDED_PROMOTIONS,
    "staff_grants": STAFF_GRANTS,
}

# The four offer statistics, in report order.
OFFER_COLUMNS = (
    "avg_offer_incl_cfs", "avg_offer_excl_cfs",
    "lowest_offer_incl_cfs", "lowest_offer_excl_cfs",
)

# The 18 segment measures, in report order; *_qty_sold are bigint, the rest double.
SEGMENT_COLUMNS = (
    "dday_cfs_order", "dday_non_cfs_order", "dday_cfs_gmv_usd", "dday_non_cfs_gmv_usd",
    "dday_qty_sold",
    "midmonth_dday_cfs_order", "midmonth_dday_non_cfs_order",
    "midmonth_dday_cfs_gmv_usd", "midmonth_dday_non_cfs_gmv_usd", "midmonth_dday_qty_sold",
    "sbd_order", "sbd_gmv_usd", "sbd_qty_sold",
    "bau_cfs_order", "bau_non_cfs_order", "bau_cfs_gmv_usd", "bau_non_cfs_gmv_usd",
    "bau_qty_sold",
)

MODEL_KEY_COLUMNS = ("shopid", "seller_type", "itemid", "modelid")

# Columns of sold, unsold and universe rows.
UNIVERSE_COLUMNS = MODEL_KEY_COLUMNS + OFFER_COLUMNS + SEGMENT_COLUMNS

ITEM_RATE_COLUMNS = (
    "order_item_level", "gmv_usd_item_level", "ado_item", "adg_thb_item", "adg_usd_item",
)

TOTAL_COLUMNS = ("total_order", "total_gmv_usd", "total_gmv_thb")

# The 51 report columns in their published order.
REPORT_COLUMNS = (
    ("username", "item_name", "model_name", "shopid", "seller_type",
     "main_category", "sub_category", "itemid", "modelid")
    + OFFER_COLUMNS + SEGMENT_COLUMNS
    + ("is_new_sku", "current_seller_offer_price", "item_stock", "model_stock",
       "item_status", "model_status", "is_os_or_ms", "is_in_shop_negative")
    + ITEM_RATE_COLUMNS + TOTAL_COLUMNS
    + ("fe_main_category", "fe_sub_category", "fe_l3_category", "campaign_date")
)


def is_quantity(column: str) -> bool:
    return column.endswith("_qty_sold")
