"""Row-level access: which report rows a staff user may see.

A row opens through a category grant (the wildcard or the row's main
category) or through a tier grant matching the access group of one of the
shop's seller tiers.  By default the row repeats once
per combination of category grant, seller-tier row and tier grant, and a
row with neither kind of grant is dropped.  The user's grants are a few rows
and are broadcast after a size check.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.columns import tier_group
from campaignkit.params import WILDCARD_GRANT


def grant_combinations(df: DataFrame, shop_col: str, category_col: str, grants: DataFrame,
                       seller_types: DataFrame) -> DataFrame:
    """Repeat each row per (category grant, seller-tier row, tier grant) combination.

    Adds category_grant and tier_grant (NULL when that side has none) and drops
    rows without any grant.  ``grants`` are one user's distinct grants, so the
    wildcard occurs at most once: it becomes a scalar flag, and the category
    grants join by equality.  No join needs a nested loop.
    """
    user = grants.select(F.col("category").alias("__grant")).where("__grant IS NOT NULL")
    has_wildcard = user.select(F.max(F.col("__grant") == F.lit(WILDCARD_GRANT))).scalar()
    named = user.where(F.col("__grant") != F.lit(WILDCARD_GRANT)).distinct()
    out = df.join(named, F.col(category_col) == named["__grant"], "left")
    wildcard, named_grant = F.lit(WILDCARD_GRANT), F.col("__grant")
    matched = named_grant.isNotNull()
    category_grants = (
        F.when(F.coalesce(has_wildcard, F.lit(False)),
               F.when(matched, F.array(wildcard, named_grant)).otherwise(F.array(wildcard)))
        .otherwise(F.when(matched, F.array(named_grant)).otherwise(F.array().cast("array<string>"))))
    out = out.withColumn("category_grant", F.explode_outer(category_grants)).drop("__grant")
    tiers = seller_types.select(F.col("shop_id").alias("__tier_shop"),
                                                 tier_group("seller_tier_lv2").alias("__tier_group"))
    out = out.join(tiers, out[shop_col] == tiers["__tier_shop"], "left")
    g2 = user.distinct().withColumnRenamed("__grant", "tier_grant")
    out = out.join(g2, out["__tier_group"] == g2["tier_grant"], "left")
    out = out.where(F.coalesce("category_grant", "tier_grant").isNotNull())
    return out.drop("__tier_shop", "__tier_group")


def visible_once(df: DataFrame, shop_col: str, category_col: str, grants: DataFrame,
                 seller_types: DataFrame) -> DataFrame:
    """Rows visible to the user, each kept once however many grants open it.

    Visibility depends only on (shop, main category), so the combinations are
    formed for the distinct pairs and the rows semi-joined to the visible ones
    (NULL-safe on the category, which the wildcard opens).
    """
    pairs = df.select(F.col(shop_col).alias("__s"), F.col(category_col).alias("__c")).distinct()
    visible = grant_combinations(pairs, "__s", "__c", grants, seller_types).select("__s", "__c").distinct()
    cond = (df[shop_col].eqNullSafe(visible["__s"])) & (df[category_col].eqNullSafe(visible["__c"]))
    return df.join(visible, cond, "left_semi")


def row_access_filter(catalog: DataFrame, grants: DataFrame, seller_types: DataFrame) -> DataFrame:
    """Catalogue rows the user may see, one row per matching grant combination."""
    rows = catalog.select("shop_id", "item_id", "model_id", "main_category")
    out = grant_combinations(rows, "shop_id", "main_category", grants, seller_types)
    return out.select("shop_id", "item_id", "model_id", "main_category", "category_grant", "tier_grant")


def rows_for_every_user(rows: DataFrame, all_grants: DataFrame, seller_types: DataFrame) -> DataFrame:
    """Report rows of every user of the grants load, with ``email`` in front.

    Each user gets what :func:`grant_combinations` gives that user alone, repeats
    included.  What opens a row depends on its shop and main category only: each
    such pair lists the grants that would open it, these meet the users by
    equality, and the rows are then repeated for the users found.
    """
    grants = all_grants.where(F.col("category").isNotNull() & F.col("email").isNotNull()).select("email", "category").distinct()
    tiers = (seller_types.groupBy(F.col("shop_id").alias("__shop"))
             .agg(F.collect_list(F.struct(tier_group("seller_tier_lv2").alias("group"))).alias("__tiers")))
    pairs = rows.select("shopid", "main_category").distinct()
    pairs = pairs.join(tiers, pairs["shopid"] == tiers["__shop"], "left")
    groups = F.coalesce(F.col("__tiers.group"), F.array().cast("array<string>"))
    tier_rows = F.greatest(F.size(groups), F.lit(1))

    def opener(grant: Column, by_category: int, times: Column) -> Column:
        return F.struct(grant.alias("grant"), F.lit(by_category).alias("by_category"), times.alias("times"))

    by_tier = F.transform(groups, lambda group: opener(group, 0, F.lit(1)))
    named = F.when(F.col("main_category") != WILDCARD_GRANT, F.col("main_category"))
    openers = F.concat(F.array(opener(F.lit(WILDCARD_GRANT), 1, tier_rows), opener(named, 1, tier_rows)), by_tier)
    opened = pairs.select("shopid", "main_category", F.explode(openers).alias("o"))
    found = opened.join(grants, opened["o.grant"] == grants["category"]).groupBy("email", "shopid", "main_category").agg(
        F.sum(F.col("o.times") * F.col("o.by_category")).alias("by_category"),
        F.sum(F.col("o.times") * (1 - F.col("o.by_category"))).alias("by_tier"))
    times = F.when(F.col("by_category") > 0, F.col("by_category")).otherwise(F.col("by_tier"))
    users = found.select("email", F.col("shopid").alias("__s"), F.col("main_category").alias("__c"), times.alias("__times"))
    same = rows["shopid"].eqNullSafe(users["__s"]) & rows["main_category"].eqNullSafe(users["__c"])
    return (rows.join(users, same).withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "__times")))
            .select("email", *rows.columns))


def report_access_by_user(rows: DataFrame, all_grants: DataFrame, seller_types: DataFrame) -> DataFrame:
    """Per user of the grants load: report rows and distinct models the user would see.

    ``rows`` are report rows before the access step (shopid, main_category,
    itemid, modelid).  Pairing every row with every user is avoided: with
    a = the user's category grants opening a row (the wildcard and/or the
    row's category), n = the shop's seller-tier rows (at least 1) and k = those
    whose access group the user holds, a row repeats a * n times when a > 0,
    else k times.  Summing that per (shop, category) group needs only equi-joins
    of group totals with the small grants table.
    """
    grants = all_grants.where(F.col("category").isNotNull()).select("email", "category").distinct()
    users = all_grants.select("email").distinct()
    wild = grants.where(F.col("category") == WILDCARD_GRANT).select("email").withColumn("__w", F.lit(1))
    named = grants.where(F.col("category") != WILDCARD_GRANT)
    tiers = seller_types.select(F.col("shop_id").alias("__ts"), tier_group("seller_tier_lv2").alias("__grp"))
    tier_rows = tiers.groupBy("__ts").agg(F.count(F.lit(1)).alias("__nt"))

    groups = rows.groupBy("shopid", "main_category").agg(F.count(F.lit(1)).alias("__c"))
    groups = (groups.join(tier_rows, groups["shopid"] == tier_rows["__ts"], "left")
              .withColumn("__cn", F.col("__c") * F.greatest(F.coalesce("__nt", F.lit(0)), F.lit(1)))
              .drop("__ts", "__nt"))
    all_cn = groups.select(F.sum("__cn")).scalar()

    def per_user(df: DataFrame, value: str, name: str) -> DataFrame:
        return df.groupBy("email").agg(F.sum(value).alias(name))

    by_cat = groups.groupBy("main_category").agg(F.sum("__cn").alias("__cn"), F.sum("__c").alias("__c"))
    cat_part = per_user(by_cat.join(named, by_cat["main_category"] == named["category"]), "__cn", "__cat")
    per_shop = groups.groupBy("shopid").agg(F.sum("__c").alias("__c"))
    shop_groups = per_shop.join(tiers, per_shop["shopid"] == tiers["__ts"]).groupBy("__grp").agg(
        F.sum("__c").alias("__c"))
    x1 = per_user(shop_groups.join(grants, shop_groups["__grp"] == grants["category"]), "__c", "__x1")
    cat_groups = (groups.join(tiers, groups["shopid"] == tiers["__ts"])
                  .groupBy("main_category", "__grp").agg(F.sum("__c").alias("__c")))
    both = (cat_groups.join(named, cat_groups["main_category"] == named["category"])
            .select("email", "__grp", "__c"))
    tier_grants = grants.select(F.col("email").alias("__e2"), F.col("category").alias("__g2"))
    both = both.join(tier_grants, (both["email"] == tier_grants["__e2"]) & (both["__grp"] == tier_grants["__g2"]))
    x2 = per_user(both, "__c", "__x2")

    models_all = rows.select(F.countDistinct("itemid", "modelid")).scalar()
    # Models are counted per set of grants that open them, and only these few sets meet the users.
    by_category = rows.select("itemid", "modelid", F.col("main_category").alias("__g"))
    by_tier = rows.join(tiers, rows["shopid"] == tiers["__ts"]).select("itemid", "modelid", F.col("__grp").alias("__g"))
    opened = by_category.unionByName(by_tier).groupBy("itemid", "modelid").agg(
        F.array_sort(F.collect_set("__g")).alias("__set"))
    sets = opened.groupBy("__set").agg(F.count(F.lit(1)).alias("__m"))
    entries = sets.select("__set", "__m", F.explode("__set").alias("__g"))
    m_named = (entries.join(named, entries["__g"] == named["category"]).select("email", "__set", "__m").distinct()
               .groupBy("email").agg(F.sum("__m").alias("__m")))

    out = users
    for part in (wild, cat_part, x1, x2, m_named):
        out = out.join(part, "email", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    is_wild = F.col("__w").isNotNull()
    report_rows = (F.when(is_wild, F.coalesce(all_cn, F.lit(0))).otherwise(0) + z("__cat")
                   + F.when(is_wild, 0).otherwise(z("__x1") - z("__x2")))
    models = F.when(is_wild, models_all).otherwise(z("__m"))
    return out.select("email", report_rows.cast("bigint").alias("report_rows"), models.cast("bigint").alias("models"))


def fewest_grants(opened: pd.DataFrame) -> pd.DataFrame:
    """Mark one user's grants that together open all the user's rows.

    ``opened`` has a row per grant and kind of row (``kind``, with its number of ``rows``)
    that it opens.  Again and again the grant that opens most rows not yet open is needed,
    ties going to the first name, until no grant opens more.
    """
    grants = {name: dict(zip(g["kind"], g["rows"])) for name, g in opened.sort_values("category").groupby("category", sort=True)}
    needed, closed = set(), {kind for kinds in grants.values() for kind in kinds if pd.notna(kind)}
    while closed:
        best = max(grants, key=lambda name: sum(rows for kind, rows in grants[name].items() if kind in closed))
        needed.add(best)
        closed.difference_update(grants[best])
    rows = [int(sum(n for kind, n in kinds.items() if pd.notna(kind))) for kinds in grants.values()]
    return pd.DataFrame({"email": opened["email"].iloc[0], "category": list(grants), "rows": rows, "needed": [g in needed for g in grants]})


def spare_grants(catalog: DataFrame, all_grants: DataFrame, seller_types: DataFrame) -> DataFrame:
    """Every grant with the catalogue rows it opens, and whether its user needs it.

    A user's needed grants open the same rows as all of the user's grants.  Rows that the
    same grants would open are one kind; there are only as many kinds as combinations of
    category and tiers, so a user's kinds fit into one task however large the catalogue is.
    """
    grants = all_grants.where(F.col("category").isNotNull() & F.col("email").isNotNull()).select("email", "category").distinct()
    tiers = seller_types.groupBy("shop_id").agg(F.collect_set(tier_group("seller_tier_lv2")).alias("__tiers"))
    pairs = catalog.groupBy("shop_id", "main_category").agg(F.count(F.lit(1)).alias("rows"))
    openers = F.array_compact(F.concat(F.array(F.lit(WILDCARD_GRANT), F.col("main_category")),
                                       F.coalesce("__tiers", F.array().cast("array<string>"))))
    kinds = pairs.join(tiers, "shop_id", "left").groupBy(F.array_sort(F.array_distinct(openers)).alias("kind")).agg(F.sum("rows").alias("rows"))
    opened = kinds.select(F.to_json("kind").alias("kind"), "rows", F.explode("kind").alias("category"))
    return grants.join(opened, "category", "left").select("email", "category", "kind", "rows").groupBy("email").applyInPandas(
        fewest_grants, "email string, category string, rows long, needed boolean")
