"""Catalogue and shop snapshot checks and current-state tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.columns import category_id, category_name, item_status_label, iso_date
from campaignkit.sources.tables import snapshot_on


def catalogue_snapshot_gaps(model_snapshots: DataFrame) -> DataFrame:
    """Models present on a snapshot day and absent the next day, when both days exist."""
    rows = model_snapshots.select("model_id", "snapshot_date", "shop_id", "item_id")
    days = F.broadcast(model_snapshots.select(F.col("snapshot_date").alias("__day")).distinct())
    with_next = rows.join(days, F.date_add(rows["snapshot_date"], 1) == days["__day"], "left_semi")
    next_day = model_snapshots.select(F.col("model_id").alias("__m"), F.col("snapshot_date").alias("__d"))
    gone = with_next.join(next_day, (with_next["model_id"] == next_day["__m"])
                          & (F.date_add(with_next["snapshot_date"], 1) == next_day["__d"]), "left_anti")
    return gone.select("model_id", F.date_add("snapshot_date", 1).alias("missing_day"), "shop_id", "item_id")


def price_change_between_snapshots(model_snapshots: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """Models whose price differs between two snapshot days (NULL prices left out)."""
    old = snapshot_on(model_snapshots, earlier).select(F.col("model_id").alias("__m"), F.col("price").alias("old_price"))
    new = snapshot_on(model_snapshots, later).select("model_id", "shop_id", "item_id", F.col("price").alias("new_price"))
    both = new.join(old, new["model_id"] == old["__m"], "inner")
    changed = both.where(F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
                         & (F.col("old_price") != F.col("new_price")))
    return changed.select("model_id", "shop_id", "item_id", "old_price", "new_price",
                          (F.col("new_price") - F.col("old_price")).alias("change"))


def item_status_label_counts(model_snapshots: DataFrame, day: dt.date) -> DataFrame:
    """Models, items and active models per item-status label on ``day`` (NULL label included)."""
    rows = snapshot_on(model_snapshots, day).withColumn("item_status_label", item_status_label("item_status"))
    return rows.groupBy("item_status_label").agg(
        F.countDistinct("model_id").alias("models"),
        F.countDistinct("item_id").alias("items"),
        F.countDistinct(F.when(F.col("model_status") == 1, F.col("model_id"))).alias("active_models"),
    )


def category_path_unnest(model_snapshots: DataFrame, day: dt.date) -> DataFrame:
    """One row per entry of every category path, with 1-based path and entry positions."""
    rows = snapshot_on(model_snapshots, day)

    def unnest(column: str, source: str) -> DataFrame:
        paths = rows.select("model_id", F.posexplode(column).alias("p", "path"))
        entries = paths.select("model_id", "p", F.posexplode("path").alias("e", "raw"))
        return entries.select(
            "model_id", F.lit(source).alias("source"),
            (F.col("p") + 1).cast("int").alias("path_pos"), (F.col("e") + 1).cast("int").alias("level"),
            "raw", category_id(F.col("raw")).alias("category_id"), category_name(F.col("raw")).alias("category_name"))

    return unnest("kpi_categories", "kpi").unionByName(unnest("display_categories", "display"))


def new_sku_models(catalog: DataFrame) -> DataFrame:
    """Per shop: catalogue models created after the campaign window."""
    new = catalog.where(F.col("is_new_sku") == "Yes")
    return new.groupBy("shop_id").agg(
        F.countDistinct("model_id").alias("new_models"),
        F.countDistinct(F.when(F.col("model_status") == 1, F.col("model_id"))).alias("active_new_models"),
        F.min("create_timestamp").alias("first_created"),
        F.max("create_timestamp").alias("last_created"),
    )


def shop_official_changes(shop_snapshots: DataFrame) -> DataFrame:
    """Shops whose official flag or status changed between consecutive snapshot days."""
    cur = shop_snapshots.select("shop_id", "snapshot_date", "is_official_shop", "status")
    prev = shop_snapshots.select(F.col("shop_id").alias("__s"), F.col("snapshot_date").alias("__d"),
                                 F.col("is_official_shop").alias("old_official"), F.col("status").alias("old_status"))
    pairs = cur.join(prev, (cur["shop_id"] == prev["__s"]) & (F.date_sub(cur["snapshot_date"], 1) == prev["__d"]))
    changed = ~F.col("old_official").eqNullSafe(F.col("is_official_shop")) | ~F.col("old_status").eqNullSafe(F.col("status"))
    return pairs.where(changed).select(
        "shop_id", F.col("snapshot_date").alias("day"), "old_official",
        F.col("is_official_shop").alias("new_official"), "old_status", F.col("status").alias("new_status"))


def penalty_days(shop_penalties: DataFrame) -> DataFrame:
    """Penalty periods expanded to one row per shop and covered day, with overlap counts."""
    start, end = iso_date("start_date"), iso_date("end_date")
    days = (shop_penalties.where(start.isNotNull() & end.isNotNull())
            .select("shop_id", F.explode(F.sequence(F.least(start, end), F.greatest(start, end))).alias("day")))
    return days.groupBy("shop_id", "day").agg(F.count(F.lit(1)).alias("periods"))


MODEL_STATE_COLUMNS = (
    "model_id", "shop_id", "item_id", "price", "price_before_discount", "rebate_amount",
    "create_timestamp", "item_status", "model_status", "item_name", "model_name", "model_stock",
    "item_stock", "shop_name", "kpi_categories", "display_categories",
)


def _upsert_latest(state: DataFrame | None, updates: DataFrame, key: str, columns) -> DataFrame:
    """Merge ``updates`` into ``state`` keeping per key the row of the latest day.

    Both sides carry first_seen and last_seen; the merge is a grouped max_by,
    so applying the same day again leaves the result unchanged and days may
    arrive in any order.
    """
    both = updates if state is None else state.unionByName(updates)
    values = [c for c in columns if c != key]
    latest = F.max_by(F.struct(*values), "last_seen")
    merged = both.groupBy(key).agg(latest.alias("__v"), F.min("first_seen").alias("first_seen"),
                                   F.max("last_seen").alias("last_seen"))
    return merged.select(key, *[F.col(f"__v.{c}").alias(c) for c in values], "first_seen", "last_seen")


def model_day_rows(model_snapshots: DataFrame) -> DataFrame:
    return model_snapshots.select(*MODEL_STATE_COLUMNS, F.col("snapshot_date").alias("first_seen"),
                                  F.col("snapshot_date").alias("last_seen"))


def upsert_model_day(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Apply one catalogue snapshot day to the model state table."""
    return _upsert_latest(state, model_day_rows(day_rows), "model_id", MODEL_STATE_COLUMNS)


def model_current_state(model_snapshots: DataFrame) -> DataFrame:
    """One current row per model from all snapshot days, with first and last day seen."""
    return upsert_model_day(None, model_snapshots)


SHOP_STATE_COLUMNS = ("shop_id", "is_official_shop", "status")


def upsert_shop_day(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Apply one shop snapshot day to the shop state table."""
    rows = day_rows.select(*SHOP_STATE_COLUMNS, F.col("snapshot_date").alias("first_seen"),
                           F.col("snapshot_date").alias("last_seen"))
    return _upsert_latest(state, rows, "shop_id", SHOP_STATE_COLUMNS)


def with_tiers(shop_state: DataFrame, newest_tiers: DataFrame) -> DataFrame:
    """Attach each shop's sorted distinct level-2 tiers of the newest load (empty when none)."""
    tiers = (newest_tiers.where(F.col("tier_lv2").isNotNull())
             .groupBy(F.col("shop_id").alias("__s"))
             .agg(F.array_sort(F.collect_set("tier_lv2")).alias("__tiers")))
    out = shop_state.join(tiers, shop_state["shop_id"] == tiers["__s"], "left")
    return out.select(*SHOP_STATE_COLUMNS, "first_seen", "last_seen",
                      F.coalesce("__tiers", F.array().cast("array<string>")).alias("tiers"))


def shop_current_state(shop_snapshots: DataFrame, newest_tiers: DataFrame) -> DataFrame:
    """One current row per shop with first and last day seen and its newest tiers."""
    return with_tiers(upsert_shop_day(None, shop_snapshots), newest_tiers)
