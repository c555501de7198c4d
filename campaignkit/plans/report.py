"""The campaign report: every piece joined into 51 columns per visible model row.

Plan shape: the order facts are read once and pre-aggregated into cells;
offer statistics, segment measures, model totals and item rates are all
derived from those cells.  Everything after that runs at model grain: the
model universe joins the catalogue, rates and totals by hash joins (adaptive
execution turns the small ones into broadcasts at run time), and the shop
flags and grants are existence or broadcast joins.
"""

from __future__ import annotations

import functools
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit import schemas
from campaignkit.params import ReportParams
from campaignkit.plans import access, facts, lookups, metrics, shops
from campaignkit.operators.relational import mark
from campaignkit.sources.staging import removing_stages, stage
from campaignkit.sources.tables import Inputs


class ReportParts:
    """The relations of one report run, each built when it is first asked for.

    A job that needs the catalogue alone thus never touches the order lines.
    Lookups that meet order lines are stored first, so that Spark knows their
    size; the fact cells, read by several measures, are stored when
    ``stage_cells``.  ``cells`` may supply fact cells aggregated elsewhere.
    """

    def __init__(self, inputs: Inputs, params: ReportParams, stage_cells: bool = True,
                 cells: DataFrame | None = None):
        self.inputs, self.params = inputs.pin_newest(), params
        self._stage_cells, self._cells = stage_cells, cells

    def _version(self, table: str):
        return self.inputs.versions.get(table)

    @cached_property
    def calendar(self) -> lookups.Calendar | None:
        return lookups.resolve_calendar(self.inputs.campaigns, self.params.campaign_date, self._version("campaigns"))

    @cached_property
    def seller_types(self) -> DataFrame:
        return stage(lookups.seller_types(self.inputs.seller_tiers, self._version("seller_tiers")), "seller_types")

    @cached_property
    def event_calendar(self) -> DataFrame:
        days = lookups.shop_event_calendar(self.inputs.shop_event_days, self._version("shop_event_days"))
        return stage(days, "shop_event_days")

    @cached_property
    def blocklist(self) -> DataFrame:
        blocked = lookups.promotion_blocklist(self.inputs.excluded_promotions, self._version("excluded_promotions"))
        return stage(blocked, "blocked_promotions")

    @cached_property
    def managed_keys(self) -> DataFrame:
        return lookups.managed_seller_keys(self.inputs.managed_sellers, self._version("managed_sellers"))

    @cached_property
    def grants(self) -> DataFrame:
        return lookups.user_grants(self.inputs.staff_grants, self.params.user_email, self._version("staff_grants"))

    @cached_property
    def officials(self) -> DataFrame:
        return shops.official_shops(self.inputs.shop_snapshots, self.params.shop_day)

    @cached_property
    def penalized(self) -> DataFrame:
        return shops.penalized_shops(self.inputs.shop_penalties, self.params.today, self.params.penalty_cutoff_day)

    def order_facts(self, extra_columns: tuple[str, ...] = ()) -> DataFrame:
        return facts.order_facts(self.inputs.order_items, self.calendar, self.seller_types, self.event_calendar,
                                 self.blocklist, self.params, extra_columns)

    @cached_property
    def facts(self) -> DataFrame:
        return self.order_facts()

    @cached_property
    def cells(self) -> DataFrame:
        if self._cells is not None:
            return self._cells
        # Seller types depend on the shop alone, so they join the cells, not the order lines.
        untyped = facts.order_facts(self.inputs.order_items, self.calendar, None, self.event_calendar, self.blocklist,
                                    self.params)
        cells = facts.with_seller_types(metrics.fact_cells(untyped), self.seller_types, self.params)
        return stage(cells, "fact_cells") if self._stage_cells else cells

    @cached_property
    def measures(self) -> DataFrame:
        return metrics.model_measures(self.cells)

    @cached_property
    def prices(self) -> DataFrame:
        return metrics.offer_price_stats(self.cells)

    @cached_property
    def catalog(self) -> DataFrame:
        return facts.model_catalog(self.inputs.model_snapshots, self.seller_types, self.calendar, self.params,
                                   facts=self.cells if self.params.sold_only else None)

    @cached_property
    def sold(self) -> DataFrame:
        return metrics.sold_models(self.prices, self.measures)

    @cached_property
    def unsold(self) -> DataFrame:
        return metrics.unsold_models(self.catalog, metrics.sold_keys(self.cells), self.params)

    @cached_property
    def universe(self) -> DataFrame:
        return metrics.model_universe(self.sold, self.unsold)

    @cached_property
    def item_rates(self) -> DataFrame:
        return metrics.item_daily_rates(self.measures, self.calendar)

    @cached_property
    def totals(self) -> DataFrame:
        return metrics.model_totals(self.measures)


def _measure(column: str) -> F.Column:
    zero = F.lit(0).cast("bigint" if schemas.is_quantity(column) else "double")
    return F.coalesce(F.col(column), zero).alias(column)


def assemble(parts: ReportParts, grants: DataFrame | None = None) -> DataFrame:
    """Join the parts into report rows, before the access and is_os_or_ms filters.

    ``grants`` None leaves out the access step (one row per universe x catalogue
    match); otherwise rows repeat per grant combination, or appear once with the
    single-row correction.
    """
    params = parts.params
    cat = parts.catalog.select(
        F.col("item_id").alias("__c_item"), F.col("model_id").alias("__c_model"),
        "username", "item_name", "model_name", "main_category", "sub_category",
        "is_new_sku", F.col("seller_offer_price").alias("current_seller_offer_price"),
        "item_stock", "model_stock", F.col("item_status_kw").alias("item_status"), "model_status",
        "fe_main_category", "fe_sub_category", "fe_l3_category",
    )
    u = parts.universe
    rows = u.join(cat, (u["itemid"] == cat["__c_item"]) & (u["modelid"] == cat["__c_model"]), "inner")
    # Totals come before rates: they have the keys of the join before, so the rows needn't be shuffled for them.
    totals = parts.totals.withColumnRenamed("itemid", "__t_item").withColumnRenamed("modelid", "__t_model")
    rows = rows.join(totals, (rows["itemid"] == totals["__t_item"]) & (rows["modelid"] == totals["__t_model"]),
                     "left")
    rates = parts.item_rates.withColumnRenamed("itemid", "__r_item")
    rows = rows.join(rates, rows["itemid"] == rates["__r_item"], "left")
    rows = shops.flag_official_or_managed(rows, "shopid", "main_category", parts.managed_keys,
                                          parts.officials, pair_keys=params.corrections.pair_keys)
    rows = mark(rows, ["shopid"], parts.penalized, ["shop_id"], "__negative")
    rows = rows.withColumn("is_in_shop_negative", F.when(F.col("__negative"), 1).otherwise(0))
    if grants is not None:
        if params.corrections.single_row_per_grant:
            rows = access.visible_once(rows, "shopid", "main_category", grants, parts.seller_types)
        else:
            rows = access.grant_combinations(rows, "shopid", "main_category", grants, parts.seller_types)
    out = []
    for c in schemas.REPORT_COLUMNS:
        if c in schemas.OFFER_COLUMNS or c in schemas.SEGMENT_COLUMNS or c in schemas.TOTAL_COLUMNS:
            out.append(_measure(c))
        elif c == "campaign_date":
            out.append(F.lit(params.campaign_date).alias("campaign_date"))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def campaign_report(inputs: Inputs, params: ReportParams, cells: DataFrame | None = None) -> DataFrame:
    """Campaign report rows the user may see, filtered on is_os_or_ms.

    Rows repeat per grant combination (unless corrected); order is free.
    ``cells`` may supply fact cells aggregated elsewhere (by a stream).
    """
    parts = ReportParts(inputs, params, cells=cells)
    rows = assemble(parts, parts.grants)
    return rows.where(F.col("is_os_or_ms").isin(list(params.official_or_managed)))


def reports_of_day(inputs: Inputs, runs: dict[str, ReportParams], cells: DataFrame | None = None) -> DataFrame:
    """Report rows that named runs of one date have in common, with the runs in which the shop is ``under_penalty``.

    The runs' parameters differ only in their time of day, which decides nothing but
    the day of the one-day penalties.  :func:`report_of_run` gives the rows of one run.
    """
    rows = campaign_report(inputs, next(iter(runs.values())), cells).drop("is_in_shop_negative")
    penalized = functools.reduce(DataFrame.unionByName, (
        shops.penalized_shops(inputs.shop_penalties, run.today, run.penalty_cutoff_day).withColumn("run", F.lit(name))
        for name, run in runs.items()))
    penalized = stage(penalized.groupBy("shop_id").agg(F.collect_set("run").alias("under_penalty")), "penalized_shops")
    return rows.join(penalized, rows["shopid"] == penalized["shop_id"], "left").drop("shop_id")


def report_of_run(rows: DataFrame, run: str) -> DataFrame:
    """The report of one of the runs that :func:`reports_of_day` was given."""
    negative = F.when(F.array_contains("under_penalty", run), 1).otherwise(0)
    return rows.withColumn("is_in_shop_negative", negative).select(*schemas.REPORT_COLUMNS)


def report_table_schema():
    """Schema of the report table, for reading it back with declared types."""
    from pyspark.sql import types as T

    ints = {"model_status", "is_os_or_ms", "is_in_shop_negative"}
    longs = {"shopid", "itemid", "modelid", "item_stock", "model_stock"}
    strings = {"username", "item_name", "model_name", "seller_type", "main_category", "sub_category",
               "is_new_sku", "item_status", "fe_main_category", "fe_sub_category", "fe_l3_category"}
    fields = []
    for c in schemas.REPORT_COLUMNS:
        if c == "campaign_date":
            t = T.DateType()
        elif c in ints:
            t = T.IntegerType()
        elif c in longs or schemas.is_quantity(c):
            t = T.LongType()
        elif c in strings:
            t = T.StringType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


def campaign_dates(inputs: Inputs) -> tuple[list, list]:
    """Campaign dates of the newest calendar load: (accepted, rejected).

    A date is rejected when its cleaned calendar holds several different rows.
    The calendar table is small and does not grow with the data.
    """
    inputs = inputs.pin_newest()
    cal = lookups.campaign_calendar(inputs.campaigns, None, inputs.versions.get("campaigns"))
    counts = (cal.where(F.col("campaign_date").isNotNull())
              .groupBy("campaign_date").agg(F.count(F.lit(1)).alias("n")).collect())
    accepted = sorted(r["campaign_date"] for r in counts if r["n"] == 1)
    rejected = sorted(r["campaign_date"] for r in counts if r["n"] > 1)
    return accepted, rejected


def write_all_campaigns(inputs: Inputs, params: ReportParams, table_path: str, inputs_version: str = "") -> list:
    """Write one report partition per accepted campaign date; return the rejected dates.

    A ledger beside the table notes with which parameters and which version of the
    inputs each partition was written.  A rerun writes those that are missing or differ
    in either.  So after a stop it completes the rest, changed inputs refresh all, and
    otherwise it writes nothing.
    """
    from campaignkit.sinks import last_written, note_written, write_report

    accepted, rejected = campaign_dates(inputs)
    spark = inputs.order_items.sparkSession
    done = last_written(spark, table_path)
    for day in accepted:
        own = params.replace(campaign_date=day)
        made_from = f"{own!r} {inputs_version}"
        if done.get(day) != made_from:
            with removing_stages(spark):
                write_report(campaign_report(inputs, own), table_path, day)
            note_written(spark, table_path, day, made_from)
    return rejected
