"""Cleaned views of the small versioned lookup tables.

Each reads only the newest load of its table and turns the text-typed
columns into typed values with strict parsing.  These relations are small
(they grow with the number of shops at most) and feed broadcast joins.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.columns import (
    decimal_id,
    digits_key,
    iso_date,
    required_integer,
    strict_integer,
)
from campaignkit.sources.tables import latest_load


def user_grants(staff_grants: DataFrame, user_email: str, pinned: int | None = None) -> DataFrame:
    """Distinct (email, category) grants of one user in the newest load.

    The e-mail compares exactly as stored; an unknown user has no grants.
    """
    return (latest_load(staff_grants, pinned)
            .where(F.col("email") == F.lit(user_email))
            .select("email", "category")
            .distinct())


def campaign_calendar(campaigns: DataFrame, campaign_date: dt.date | None = None,
                      pinned: int | None = None, keep_text: bool = False) -> DataFrame:
    """Cleaned calendar rows of the newest load, for one campaign date or all.

    The exclusion list becomes a regular expression by turning each ',' into
    '|'.  num_days counts both window ends.  Several different rows for one
    date are returned as they are; consumers reject them.
    """
    extra = [F.col("exclude_dates")] if keep_text else []
    cal = latest_load(campaigns, pinned).select(
        iso_date("campaign_date").alias("campaign_date"),
        iso_date("window_start").alias("window_start"),
        iso_date("window_end").alias("window_end"),
        F.replace(F.col("exclude_dates"), F.lit(","), F.lit("|")).alias("exclude_pattern"),
        iso_date("peak_date").alias("peak_date"),
        iso_date("midmonth_date").alias("midmonth_date"),
        *extra,
    )
    cal = cal.withColumn("num_days", (F.datediff("window_end", "window_start") + 1).cast("int"))
    if campaign_date is not None:
        cal = cal.where(F.col("campaign_date") == F.lit(campaign_date))
    return cal.distinct()


CALENDAR_COLUMNS = ("campaign_date", "window_start", "window_end", "exclude_pattern", "peak_date",
                    "midmonth_date", "num_days")


class CalendarConflict(ValueError):
    """A campaign date has several different calendar rows."""


@dataclasses.dataclass(frozen=True)
class Calendar:
    """One campaign's calendar as plain values, bound into the plans as literals."""

    campaign_date: dt.date
    window_start: dt.date | None
    window_end: dt.date | None
    exclude_pattern: str | None
    peak_date: dt.date | None
    midmonth_date: dt.date | None
    num_days: int | None
    exclude_text: str | None = None


def resolve_calendar(campaigns: DataFrame, campaign_date: dt.date,
                     pinned: int | None = None) -> Calendar | None:
    """Fetch the one calendar row of ``campaign_date``.

    The row is a handful of scalars from a table that does not grow with the
    data, so it is fetched to the driver once and bound as literals: the window
    then reaches the order scan as a pushed-down range.  No row gives None (no
    order line qualifies); several different rows raise CalendarConflict.
    """
    rows = campaign_calendar(campaigns, campaign_date, pinned, keep_text=True).collect()
    cleaned = {tuple(r[c] for c in CALENDAR_COLUMNS) for r in rows}
    if len(cleaned) > 1:
        raise CalendarConflict(f"campaign {campaign_date} has {len(cleaned)} different calendar rows")
    if not rows:
        return None
    r = rows[0]
    texts = sorted({row["exclude_dates"] for row in rows if row["exclude_dates"] is not None})
    return Calendar(r["campaign_date"], r["window_start"], r["window_end"], r["exclude_pattern"],
                    r["peak_date"], r["midmonth_date"], r["num_days"],
                    ",".join(texts) if texts else None)


def seller_types(seller_tiers: DataFrame, pinned: int | None = None) -> DataFrame:
    """Distinct (shop, seller type) pairs of the newest load; the type is the level-2 tier."""
    return (latest_load(seller_tiers, pinned)
            .select("shop_id",
                    F.col("tier_lv2").alias("seller_type"),
                    F.col("tier_lv2").alias("seller_tier_lv2"))
            .distinct())


def promotion_blocklist(excluded_promotions: DataFrame, pinned: int | None = None) -> DataFrame:
    """Distinct promotion ids to leave out; text that is not an integer gives NULL."""
    return (latest_load(excluded_promotions, pinned)
            .select(strict_integer("promotion_id").alias("promotion_id"))
            .distinct())


def shop_event_calendar(shop_event_days: DataFrame, pinned: int | None = None) -> DataFrame:
    """Distinct cleaned (shop, event day) pairs; unparsable values become NULL."""
    return (latest_load(shop_event_days, pinned)
            .select(decimal_id("shop_id").alias("shop_id"), iso_date("event_date").alias("event_date"))
            .distinct())


def managed_seller_keys(managed_sellers: DataFrame, pinned: int | None = None) -> DataFrame:
    """Managed (shop, main category) pairs with the text key the report matches on.

    A shop id that is not an integer fails the job rather than being skipped.
    """
    parsed = latest_load(managed_sellers, pinned).select(
        required_integer("shop_id", "managed seller shop_id").alias("shop_id"), "main_category")
    return parsed.distinct().withColumn("match_key", digits_key("shop_id", "main_category"))
