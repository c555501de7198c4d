"""Eligible order lines and the catalogue of the report day."""

from __future__ import annotations

import datetime as dt
import functools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.columns import (
    flag,
    is_flash,
    item_status_label,
    local_date,
    local_day_bounds,
    path_level_name,
)
from campaignkit.operators.relational import not_in, optional_in
from campaignkit.params import DEFAULT_SELLER_TYPE, ReportParams
from campaignkit.plans.lookups import Calendar
from campaignkit.sources.tables import snapshot_on

ORDER_FACT_COLUMNS = (
    "shop_id", "seller_type", "item_id", "model_id", "unit_price", "rebate_amount", "quantity",
    "is_flash", "is_sbd", "is_dday", "is_midmonth_dday", "create_timestamp", "order_fraction",
    "gmv_usd", "gmv", "offer_id", "is_wholesale",
)


def exclusion_test(day: Column, calendar: Calendar, exact_dates: bool) -> Column:
    """Condition keeping lines whose local date is not excluded by the calendar."""
    if exact_dates:
        text = calendar.exclude_text
        if not text:
            return F.lit(True)
        days = []
        for entry in text.split(","):
            entry = entry.strip(" \t")
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", entry):
                try:
                    days.append(dt.date.fromisoformat(entry))
                except ValueError:
                    pass
        return ~day.isin(days) if days else F.lit(True)
    pattern = calendar.exclude_pattern
    if pattern is None:
        return F.lit(False)
    if pattern == "":
        return F.lit(True)
    return ~F.regexp_like(day.cast("string"), F.lit(pattern))


def window_lines(order_items: DataFrame, calendar: Calendar | None, params: ReportParams) -> DataFrame:
    """Order lines whose local date is in the campaign window and not excluded.

    The window becomes an epoch range on the raw column, which Spark pushes
    into the Parquet scan; the exact local-date test follows it.  The calendar's
    exclusion pattern is matched once per day of the window, not per line.
    """
    if calendar is None or calendar.window_start is None or calendar.window_end is None:
        return order_items.where(F.lit(False))
    lo, hi = local_day_bounds(calendar.window_start, calendar.window_end)
    lines = order_items.where(F.col("create_timestamp").between(lo, hi))
    day = local_date("create_timestamp")
    lines = lines.where(day.between(F.lit(calendar.window_start), F.lit(calendar.window_end)))
    test = functools.partial(exclusion_test, calendar=calendar, exact_dates=params.corrections.exact_exclusion_dates)
    if calendar.window_start > calendar.window_end or not calendar.exclude_pattern:
        return lines.where(test(day))
    days = F.sequence(F.lit(calendar.window_start), F.lit(calendar.window_end))
    excluded = lines.sparkSession.range(1).select(F.filter(days, lambda d: ~test(d))).first()[0]
    return lines.where(~day.isin(excluded)) if excluded else lines


def with_seller_types(rows: DataFrame, seller_types: DataFrame, params: ReportParams) -> DataFrame:
    """Each row once per seller type of its shop ('LT' when none), under the seller-type filter."""
    types = seller_types.select(F.col("shop_id").alias("__type_shop"), "seller_type")
    rows = rows.join(types, rows["shop_id"] == types["__type_shop"], "left").drop("__type_shop")
    rows = rows.withColumn("seller_type", F.coalesce("seller_type", F.lit(DEFAULT_SELLER_TYPE)))
    return optional_in(rows, "seller_type", params.seller_types)


def order_facts(order_items: DataFrame, calendar: Calendar | None, seller_types: DataFrame | None,
                event_calendar: DataFrame, blocklist: DataFrame, params: ReportParams,
                extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Order lines eligible for the campaign, with seller type and four 0/1 flags.

    A line qualifies when its local date lies in the look-back window and is
    not excluded, it passes the switched-on filters, it is not part of a bundle
    or an add-on, and its promotion is NOT IN the block list under SQL rules.
    It repeats once per seller type of its shop ('LT' when none); with
    ``seller_types`` None it doesn't, and has no type yet.

    Plan: the window reaches the Parquet scan as a pushed-down range; the
    lookups are stored beforehand, so Spark knows their size and broadcasts
    those that are small.
    """
    fix = params.corrections
    lines = window_lines(order_items, calendar, params)
    day = local_date("create_timestamp")
    peak = calendar.peak_date if calendar is not None else None
    mid = calendar.midmonth_date if calendar is not None else None
    lines = optional_in(lines, "item_id", params.item_ids)
    lines = optional_in(lines, "shop_id", params.shop_ids)
    lines = lines.where(F.col("bundle_deal_id").isNull() & (F.col("is_add_on_sub_item") == 0))
    lines = not_in(lines, "promotion_id", blocklist, "promotion_id",
                   null_aware=not fix.null_safe_blocklist)

    if seller_types is not None:
        lines = with_seller_types(lines, seller_types, params)

    # The written date matches an event day exactly when its text equals the day's
    # canonical yyyy-MM-dd form, so the join compares text and skips parsing per line.
    events = (event_calendar
              .where(F.col("shop_id").isNotNull() & F.col("event_date").isNotNull())
              .select(F.col("shop_id").alias("__event_shop"),
                      F.date_format("event_date", "yyyy-MM-dd").alias("__event_day"),
                      F.lit(1).alias("__event"))
              .distinct())
    lines = lines.join(
        events,
        (lines["shop_id"] == events["__event_shop"])
        & (F.substring_index("create_datetime", " ", 1) == events["__event_day"]),
        "left")

    def on_day(d: dt.date | None) -> Column:
        return flag(day == F.lit(d)) if d is not None else F.lit(0)

    return lines.select(
        "shop_id", *(["seller_type"] if seller_types is not None else []), "item_id", "model_id", "unit_price", "rebate_amount", "quantity",
        is_flash("flash_sale_type_id").alias("is_flash"),
        F.coalesce("__event", F.lit(0)).alias("is_sbd"),
        on_day(peak).alias("is_dday"),
        on_day(mid).alias("is_midmonth_dday"),
        "create_timestamp", "order_fraction", "gmv_usd", "gmv", "offer_id", "is_wholesale",
        *extra_columns,
    )


CATALOG_COLUMNS = (
    "shop_id", "seller_type", "item_id", "model_id", "price", "price_before_discount",
    "rebate_amount", "seller_offer_price", "is_new_sku", "create_timestamp", "item_status_kw",
    "item_status", "model_status", "item_name", "model_name", "model_stock", "item_stock",
    "username", "main_category", "sub_category", "fe_main_category", "fe_sub_category",
    "fe_l3_category",
)


def category_columns() -> list[Column]:
    """Reporting levels from the first KPI path, display levels from the first display path."""
    return [
        path_level_name("kpi_categories", 1).alias("main_category"),
        path_level_name("kpi_categories", 2).alias("sub_category"),
        path_level_name("display_categories", 1).alias("fe_main_category"),
        path_level_name("display_categories", 2).alias("fe_sub_category"),
        path_level_name("display_categories", 3).alias("fe_l3_category"),
    ]


def category_levels(model_snapshots: DataFrame, day: dt.date) -> DataFrame:
    """Category names of each catalogue row of ``day``."""
    return snapshot_on(model_snapshots, day).select("model_id", *category_columns())


def model_catalog(model_snapshots: DataFrame, seller_types: DataFrame, calendar: Calendar | None,
                  params: ReportParams, facts: DataFrame | None = None) -> DataFrame:
    """Catalogue of the report day (today - 2) with seller type and derived columns.

    Each snapshot row repeats per seller type of its shop (NULL when none).
    With ``sold_only`` only models whose id occurs among ``facts`` stay (a semi
    join, so rows are not multiplied).
    """
    rows = snapshot_on(model_snapshots, params.catalogue_day)
    rows = optional_in(rows, "item_id", params.item_ids)
    rows = optional_in(rows, "shop_id", params.shop_ids)
    types = seller_types.select(F.col("shop_id").alias("__type_shop"), "seller_type")
    rows = rows.join(types, rows["shop_id"] == types["__type_shop"], "left")
    if params.seller_types is not None:
        rows = optional_in(rows, F.coalesce("seller_type", F.lit(DEFAULT_SELLER_TYPE)),
                           params.seller_types)
    if params.sold_only:
        if facts is None:
            raise ValueError("sold_only needs the order facts")
        sold_ids = facts.select(F.col("model_id").alias("__sold_model")).distinct()
        rows = rows.join(sold_ids, rows["model_id"] == sold_ids["__sold_model"], "left_semi")
    window_end = calendar.window_end if calendar is not None else None
    if window_end is None:
        new_sku = F.lit("No")
    else:
        new_sku = F.when(local_date("create_timestamp") > F.lit(window_end), "Yes").otherwise("No")
    return rows.select(
        "shop_id", "seller_type", "item_id", "model_id", "price", "price_before_discount",
        "rebate_amount",
        (F.col("price") + F.col("rebate_amount")).alias("seller_offer_price"),
        new_sku.alias("is_new_sku"),
        "create_timestamp",
        item_status_label("item_status").alias("item_status_kw"),
        "item_status", "model_status", "item_name", "model_name", "model_stock", "item_stock",
        F.col("shop_name").alias("username"),
        *category_columns(),
    )
