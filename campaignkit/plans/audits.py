"""Audits of the versioned lookup tables and the penalty table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.columns import decimal_id, digits_key, iso_date, strict_integer
from campaignkit.plans.lookups import CALENDAR_COLUMNS, campaign_calendar
from campaignkit.sources.tables import latest_load, previous_load


def lookup_load_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows per load of each versioned table, marking the newest load."""
    out = None
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_load = copies.groupBy("ingestion_timestamp").agg(
            F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        newest = df.select(F.max("ingestion_timestamp")).scalar()
        per_load = per_load.select(
            F.lit(name).alias("table_name"), "ingestion_timestamp", "rows", "distinct_rows",
            F.when(F.col("ingestion_timestamp") == newest, 1).otherwise(0).alias("is_newest"))
        out = per_load if out is None else out.unionByName(per_load)
    return out


def _bad(df: DataFrame, table: str, column: str, parsed) -> DataFrame:
    raw = F.col(column)
    return (df.where(raw.isNotNull() & parsed.isNull())
            .groupBy(raw.alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("bad_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "raw_value", "bad_rows"))


def lookup_quarantine(campaigns: DataFrame, excluded_promotions: DataFrame, shop_event_days: DataFrame,
                      managed_sellers: DataFrame, shop_penalties: DataFrame,
                      pinned: dict[str, int | None] | None = None) -> DataFrame:
    """Values that fail to parse, per table, column and raw text, with their row counts.

    Newest loads of the versioned tables are checked; the penalty table whole.
    """
    pinned = pinned or {}
    cal = latest_load(campaigns, pinned.get("campaigns"))
    promos = latest_load(excluded_promotions, pinned.get("excluded_promotions"))
    events = latest_load(shop_event_days, pinned.get("shop_event_days"))
    managed = latest_load(managed_sellers, pinned.get("managed_sellers"))
    parts = [_bad(cal, "campaigns", c, iso_date(c))
             for c in ("campaign_date", "window_start", "window_end", "peak_date", "midmonth_date")]
    parts.append(_bad(promos, "excluded_promotions", "promotion_id", strict_integer("promotion_id")))
    parts.append(_bad(events, "shop_event_days", "shop_id", decimal_id("shop_id")))
    parts.append(_bad(events, "shop_event_days", "event_date", iso_date("event_date")))
    parts.append(_bad(managed, "managed_sellers", "shop_id", strict_integer("shop_id")))
    parts += [_bad(shop_penalties, "shop_penalties", c, iso_date(c)) for c in ("start_date", "end_date")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def campaign_calendar_conflicts(campaigns: DataFrame, pinned: int | None = None) -> DataFrame:
    """Campaign dates whose newest calendar load holds several different cleaned rows."""
    cal = campaign_calendar(campaigns, None, pinned).where(F.col("campaign_date").isNotNull())
    return (cal.select(*CALENDAR_COLUMNS).distinct()
            .groupBy("campaign_date").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def _tier_lists(rows: DataFrame, name: str) -> DataFrame:
    return (rows.groupBy("shop_id")
            .agg(F.array_sort(F.collect_set("tier_lv2")).alias(name)))


def multi_tier_shops(seller_tiers: DataFrame, pinned: int | None = None) -> DataFrame:
    """Shops with two or more distinct level-2 tiers in the newest load."""
    lists = _tier_lists(latest_load(seller_tiers, pinned), "tier_list")
    return (lists.select("shop_id", F.size("tier_list").cast("bigint").alias("tiers"), "tier_list")
            .where(F.col("tiers") >= 2))


def seller_tier_changes(seller_tiers: DataFrame) -> DataFrame:
    """Shops whose sorted tier lists differ between the previous and the newest load."""
    new = _tier_lists(latest_load(seller_tiers), "new_tiers")
    old = _tier_lists(previous_load(seller_tiers), "old_tiers").withColumnRenamed("shop_id", "__s")
    both = new.join(old, new["shop_id"] == old["__s"], "full_outer")
    empty = F.array().cast("array<string>")
    change = (F.when(F.col("__s").isNull(), "added")
              .when(F.col("shop_id").isNull(), "removed")
              .otherwise("changed"))
    out = both.select(F.coalesce("shop_id", "__s").alias("shop_id"),
                      F.coalesce("old_tiers", empty).alias("old_tiers"),
                      F.coalesce("new_tiers", empty).alias("new_tiers"),
                      change.alias("change"))
    return out.where((F.col("change") != "changed") | (F.col("old_tiers") != F.col("new_tiers")))


def managed_pair_misses(managed_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Managed pairs whose key matches no catalogue (shop digits + main category) text."""
    cat_keys = catalog.select(digits_key("shop_id", "main_category").alias("__k")).distinct()
    cat_shops = catalog.select(F.col("shop_id").alias("__shop")).distinct()
    misses = managed_keys.join(cat_keys, managed_keys["match_key"] == cat_keys["__k"], "left_anti")
    marked = misses.join(cat_shops, misses["shop_id"] == cat_shops["__shop"], "left")
    return marked.select("shop_id", "main_category",
                         F.when(F.col("__shop").isNull(), "shop").otherwise("category").alias("reason"))
