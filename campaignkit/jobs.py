"""Runnable jobs: each takes a SparkSession and the folder holding the inputs.

Every job reads the ten input tables from ``<root>/<table>.parquet`` and
returns a lazy DataFrame.  Jobs run with :data:`STANDARD_RUN`, the fixed
parameters of the published campaign run (as_of 2026-11-05 09:00 local time,
campaign 2026-11-11, user ops.lead@example.com); variants change one thing.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from campaignkit import schemas
from campaignkit.params import Corrections, ReportParams
from campaignkit.plans import (
    access,
    approx,
    audits,
    baskets,
    campaign,
    catalogue,
    checks,
    facts,
    history,
    listings,
    lookalikes,
    lookups,
    merge,
    metrics,
    pricing,
    report,
    restock,
    runs,
    shops,
    summaries,
)
from campaignkit.sinks import read_deliveries, read_report, read_runs, write_deliveries, write_report, write_run, write_stored_run
from campaignkit.sources.staging import is_folder, kept_folder, removing_stages, stage
from campaignkit.sources.tables import VERSIONED_TABLES, Inputs, contents_version, table_files
from campaignkit.streaming import jobs as streams

_log = logging.getLogger(__name__)

STANDARD_RUN = ReportParams(
    as_of=dt.datetime(2026, 11, 5, 9, 0),
    campaign_date=dt.date(2026, 11, 11),
    user_email="ops.lead@example.com",
)


def _parts(spark: SparkSession, root: str, params: ReportParams = STANDARD_RUN, stage_cells: bool = True):
    """Inputs and report parts; fact cells are staged only for jobs that read them repeatedly."""
    parts = report.ReportParts(Inputs.load(spark, root), params, stage_cells=stage_cells)
    return parts.inputs, parts


# Lookups -------------------------------------------------------------------

def user_grants(spark: SparkSession, root: str) -> DataFrame:
    return lookups.user_grants(Inputs.load(spark, root).staff_grants, STANDARD_RUN.user_email)


def campaign_calendar(spark: SparkSession, root: str) -> DataFrame:
    return lookups.campaign_calendar(Inputs.load(spark, root).campaigns, STANDARD_RUN.campaign_date)


def seller_types(spark: SparkSession, root: str) -> DataFrame:
    return lookups.seller_types(Inputs.load(spark, root).seller_tiers)


def promotion_blocklist(spark: SparkSession, root: str) -> DataFrame:
    return lookups.promotion_blocklist(Inputs.load(spark, root).excluded_promotions)


def shop_event_calendar(spark: SparkSession, root: str) -> DataFrame:
    return lookups.shop_event_calendar(Inputs.load(spark, root).shop_event_days)


def managed_seller_keys(spark: SparkSession, root: str) -> DataFrame:
    return lookups.managed_seller_keys(Inputs.load(spark, root).managed_sellers)


# Facts and catalogue -------------------------------------------------------

def order_facts(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root, stage_cells=False)[1].facts


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root)[1].catalog.select(*facts.CATALOG_COLUMNS)


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    return facts.category_levels(Inputs.load(spark, root).model_snapshots, STANDARD_RUN.catalogue_day)


# Measures ------------------------------------------------------------------

def offer_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root, stage_cells=False)[1].prices


def segment_performance(spark: SparkSession, root: str) -> DataFrame:
    return metrics.segment_performance(_parts(spark, root, stage_cells=False)[1].measures)


def sold_models(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root)[1].sold


def unsold_models(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root)[1].unsold


def model_universe(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root)[1].universe


def item_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root, stage_cells=False)[1].item_rates


def model_totals(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root, stage_cells=False)[1].totals


# Shop standing and access --------------------------------------------------

def official_or_managed(spark: SparkSession, root: str) -> DataFrame:
    inputs, parts = _parts(spark, root)
    return shops.official_or_managed(parts.catalog, parts.managed_keys, inputs.shop_snapshots,
                                     STANDARD_RUN.shop_day)


def range_penalties(spark: SparkSession, root: str) -> DataFrame:
    return shops.range_penalties(Inputs.load(spark, root).shop_penalties, STANDARD_RUN.today)


def single_day_penalties(spark: SparkSession, root: str) -> DataFrame:
    return shops.single_day_penalties(Inputs.load(spark, root).shop_penalties,
                                      STANDARD_RUN.penalty_cutoff_day)


def penalized_shops(spark: SparkSession, root: str) -> DataFrame:
    return shops.penalized_shops(Inputs.load(spark, root).shop_penalties, STANDARD_RUN.today,
                                 STANDARD_RUN.penalty_cutoff_day)


def row_access_filter(spark: SparkSession, root: str) -> DataFrame:
    inputs, parts = _parts(spark, root)
    return access.row_access_filter(parts.catalog, parts.grants, parts.seller_types)


# The report ----------------------------------------------------------------

def _report(spark: SparkSession, root: str, params: ReportParams) -> DataFrame:
    return report.campaign_report(Inputs.load(spark, root), params)


def campaign_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, STANDARD_RUN)


def campaign_report_sold_only(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, STANDARD_RUN.replace(sold_only=True))


def campaign_report_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, STANDARD_RUN.replace(shop_ids=[9000001], seller_types=["KA"]))


def campaign_report_corrected(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, STANDARD_RUN.replace(corrections=Corrections.all()))


def campaign_report_official_managed(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, STANDARD_RUN.replace(official_or_managed=(1,)))


def repriced_items_report(spark: SparkSession, root: str) -> DataFrame:
    """The report for items repriced since the previous catalogue day.

    The items stay a table: order lines and catalogue are reduced to them by semi
    joins before anything is measured.
    """
    inputs = Inputs.load(spark, root)
    items = stage(price_change_between_snapshots(spark, root).select("item_id").distinct(), "repriced_items")
    return report.campaign_report(inputs.replace(
        order_items=inputs.order_items.join(items, "item_id", "left_semi"),
        model_snapshots=inputs.model_snapshots.join(items, "item_id", "left_semi")), STANDARD_RUN)


#: Run times of the published schedule, local: noon and shortly before midnight, then morning and noon.
SCHEDULE = (dt.datetime(2026, 11, 4, 12, 0), dt.datetime(2026, 11, 4, 23, 45),
            dt.datetime(2026, 11, 5, 9, 0), dt.datetime(2026, 11, 5, 12, 0))


def run_scheduled_reports(spark: SparkSession, root: str, table_path: str,
                          run_times: Sequence[dt.datetime] | None = None) -> DataFrame:
    """Run the report for each local run time, keep each run's rows, and return those of these runs.

    A run time stands for the wall clock: catalogue day, shop day and penalty cut-off
    follow from it.  Without run times there is one run, dated by the wall clock.  The
    same run again replaces its own rows only.  Order lines don't depend on the run
    time, so all runs share one aggregation of them.  Runs of one date differ only in
    the shops under penalty, so they share the rest of the report, too.
    """
    now_local = dt.datetime.now(dt.timezone(dt.timedelta(hours=7))).replace(tzinfo=None)
    days: dict[dt.date, dict[str, ReportParams]] = {}
    for as_of in [now_local] if run_times is None else run_times:
        days.setdefault(as_of.date(), {})[f"{as_of:%Y-%m-%dT%H.%M}"] = STANDARD_RUN.replace(as_of=as_of)
    with removing_stages(spark):
        inputs, parts = _parts(spark, root)
        for day_runs in days.values():
            rows = stage(report.reports_of_day(parts.inputs, day_runs, parts.cells), "day_report")
            for name in day_runs:
                write_stored_run(report.report_of_run(rows, name), table_path, name)
    kept = read_runs(spark, table_path).where(F.col("run").isin([name for day_runs in days.values() for name in day_runs]))
    return kept.select(F.translate("run", "T.", " :").alias("run_time"), *report.report_table_schema().fieldNames())


def campaign_report_scheduled(spark: SparkSession, root: str) -> DataFrame:
    """The report of every run of the published schedule."""
    return run_scheduled_reports(spark, root, kept_folder(spark, root, "scheduled_reports"), SCHEDULE)


def campaign_report_table(spark: SparkSession, root: str, table_path: str,
                          params: ReportParams = STANDARD_RUN) -> DataFrame:
    """Write the report into its table partition for the campaign date and read it back."""
    with removing_stages(spark):
        write_report(report.campaign_report(Inputs.load(spark, root), params), table_path, params.campaign_date)
    return read_report(spark, table_path, params.campaign_date)


def campaign_report_all_campaigns_table(spark: SparkSession, root: str, table_path: str,
                                        params: ReportParams = STANDARD_RUN) -> tuple[DataFrame, list]:
    """Write one report partition per campaign date; return the table and rejected dates."""
    version = contents_version(spark, root)
    rejected = report.write_all_campaigns(Inputs.load(spark, root), params, table_path, version)
    return read_report(spark, table_path), rejected


# Order-line checks ---------------------------------------------------------

def daily_sales_by_local_date(spark: SparkSession, root: str) -> DataFrame:
    return checks.daily_sales_by_local_date(Inputs.load(spark, root).order_items)


def order_date_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return checks.order_date_disagreement(Inputs.load(spark, root).order_items)


def repeated_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return checks.repeated_order_lines(Inputs.load(spark, root).order_items)


def late_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return checks.late_order_lines(Inputs.load(spark, root).order_items)


def order_fraction_consistency(spark: SparkSession, root: str) -> DataFrame:
    return checks.order_fraction_consistency(Inputs.load(spark, root).order_items)


def order_items_validation(spark: SparkSession, root: str) -> DataFrame:
    return checks.validation_counts(Inputs.load(spark, root).order_items)


def validated_order_items(spark: SparkSession, root: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """(all lines unchanged, lines per failed rule), with failing lines set aside in a table.

    One pass over the lines writes the quarantine and counts the rules.
    """
    lines, counted = Inputs.load(spark, root).order_items, Observation()
    watched = lines.observe(counted, *checks.rule_counts())
    checks.quarantined_lines(watched).write.mode("overwrite").parquet(quarantine_path)
    rows = [(rule, counted.get[rule]) for rule in checks.VALIDATION_RULES]
    return lines, spark.createDataFrame(rows, "rule string, failing_rows bigint")


def untiered_order_shops(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.load(spark, root)
    return checks.untiered_order_shops(inputs.order_items, inputs.newest("seller_tiers"))


def approx_distinct_orders_by_shop(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_orders_by_shop(Inputs.load(spark, root).order_items)


def approx_heavy_models(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_models(Inputs.load(spark, root).order_items)


def approx_models_sold_again(spark: SparkSession, root: str) -> DataFrame:
    """Per week, how many models were also sold the week before."""
    return approx.approx_models_sold_again(stage(approx.daily_model_sketches(Inputs.load(spark, root).order_items), "model_sketches"))


def approx_offer_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_offer_price_quantiles(_parts(spark, root, stage_cells=False)[1].facts)


# Lookup audits ---------------------------------------------------------------

def lookup_load_history(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.load(spark, root)
    return audits.lookup_load_history({n: getattr(inputs, n) for n in VERSIONED_TABLES})


def lookup_quarantine(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.load(spark, root)
    return audits.lookup_quarantine(inputs.campaigns, inputs.excluded_promotions, inputs.shop_event_days,
                                    inputs.managed_sellers, inputs.shop_penalties)


def campaign_calendar_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.campaign_calendar_conflicts(Inputs.load(spark, root).campaigns)


def multi_tier_shops(spark: SparkSession, root: str) -> DataFrame:
    return audits.multi_tier_shops(Inputs.load(spark, root).seller_tiers)


def seller_tier_changes(spark: SparkSession, root: str) -> DataFrame:
    return audits.seller_tier_changes(Inputs.load(spark, root).seller_tiers)


def managed_pair_misses(spark: SparkSession, root: str) -> DataFrame:
    inputs, parts = _parts(spark, root)
    return audits.managed_pair_misses(parts.managed_keys, parts.catalog)


# Catalogue and shops ---------------------------------------------------------

def catalogue_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.catalogue_snapshot_gaps(Inputs.load(spark, root).model_snapshots)


def price_change_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    day = STANDARD_RUN.catalogue_day
    return catalogue.price_change_between_snapshots(Inputs.load(spark, root).model_snapshots,
                                                    day - dt.timedelta(days=1), day)


def item_status_label_counts(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.item_status_label_counts(Inputs.load(spark, root).model_snapshots,
                                              STANDARD_RUN.catalogue_day)


def category_path_unnest(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.category_path_unnest(Inputs.load(spark, root).model_snapshots,
                                          STANDARD_RUN.catalogue_day)


def new_sku_models(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.new_sku_models(_parts(spark, root)[1].catalog)


def shop_official_changes(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.shop_official_changes(Inputs.load(spark, root).shop_snapshots)


def penalty_days(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.penalty_days(Inputs.load(spark, root).shop_penalties)


def model_current_state(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.model_current_state(Inputs.load(spark, root).model_snapshots)


def shop_current_state(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.load(spark, root)
    return catalogue.shop_current_state(inputs.shop_snapshots, inputs.newest("seller_tiers"))


# Campaign analyses -----------------------------------------------------------

def excluded_date_volume(spark: SparkSession, root: str) -> DataFrame:
    inputs, parts = _parts(spark, root)
    rows = lookups.campaign_calendar(inputs.campaigns, STANDARD_RUN.campaign_date,
                                     inputs.versions.get("campaigns"), keep_text=True)
    return campaign.excluded_date_volume(inputs.order_items, rows, parts.calendar)


def promotion_exclusion_impact(spark: SparkSession, root: str) -> DataFrame:
    inputs, parts = _parts(spark, root)
    return campaign.promotion_exclusion_impact(inputs.order_items, parts.calendar, parts.blocklist,
                                               STANDARD_RUN)


def missing_catalog_models(spark: SparkSession, root: str) -> DataFrame:
    inputs, parts = _parts(spark, root)
    return campaign.missing_catalog_models(parts.sold, parts.cells, inputs.model_snapshots,
                                           STANDARD_RUN.catalogue_day)


def segment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return campaign.segment_reconciliation(_parts(spark, root, stage_cells=False)[1].measures)


def peak_day_uplift(spark: SparkSession, root: str) -> DataFrame:
    parts = _parts(spark, root)[1]
    return campaign.peak_day_uplift(parts.measures, parts.calendar)


def seller_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return campaign.seller_type_summary(_parts(spark, root, stage_cells=False)[1].cells)


def flash_sale_share_by_shop(spark: SparkSession, root: str) -> DataFrame:
    return campaign.flash_sale_share_by_shop(_parts(spark, root, stage_cells=False)[1].cells)


def shop_event_day_sales(spark: SparkSession, root: str) -> DataFrame:
    inputs, parts = _parts(spark, root)
    lines = parts.order_facts(extra_columns=("create_datetime",))
    return campaign.shop_event_day_sales(lines, parts.event_calendar)


def daily_lowest_offer(spark: SparkSession, root: str) -> DataFrame:
    return campaign.daily_lowest_offer(_parts(spark, root, stage_cells=False)[1].facts)


def top_models_by_peak_gmv(spark: SparkSession, root: str) -> DataFrame:
    inputs, parts = _parts(spark, root)
    cats = facts.category_levels(inputs.model_snapshots, STANDARD_RUN.catalogue_day)
    return campaign.top_models_by_peak_gmv(parts.measures, cats)


def unsold_active_by_shop(spark: SparkSession, root: str) -> DataFrame:
    parts = _parts(spark, root)[1]
    return campaign.unsold_active_by_shop(parts.catalog, parts.unsold)


def grant_reach(spark: SparkSession, root: str) -> DataFrame:
    inputs, parts = _parts(spark, root)
    return campaign.grant_reach(inputs.newest("staff_grants"), parts.catalog, parts.seller_types)


def offer_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each model's lowest offer per campaign beside that of its campaign before."""
    inputs = Inputs.load(spark, root).pin_newest()
    version = inputs.versions.get("campaigns")
    calendars = [lookups.resolve_calendar(inputs.campaigns, day, version) for day in report.campaign_dates(inputs)[0]]
    parts = report.ReportParts(inputs, STANDARD_RUN)
    parts.calendar = campaign.covering_calendar(calendars)
    return campaign.offer_price_trend(campaign.daily_lowest_offer(parts.facts), calendars)


def relisted_models(spark: SparkSession, root: str) -> DataFrame:
    """New models that repeat an older listing of their shop, with its lowest campaign offer."""
    inputs, parts = _parts(spark, root, stage_cells=False)
    snapshots = inputs.model_snapshots.where(F.col("snapshot_date") <= F.lit(STANDARD_RUN.catalogue_day))
    new = parts.catalog.where(F.col("is_new_sku") == "Yes")
    return history.relisted_models(new, snapshots, parts.calendar and parts.calendar.window_end, parts.prices)


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.items_bought_together(Inputs.load(spark, root).order_items)


def sales_under_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Each penalised shop's share of orders on days under penalty and on other days."""
    inputs = Inputs.load(spark, root)
    return shops.sales_under_penalty(inputs.order_items, inputs.shop_penalties)


def penalties_at_once(spark: SparkSession, root: str) -> DataFrame:
    """Per main category: the most of its shops under penalty on one day."""
    inputs, parts = _parts(spark, root)
    return shops.penalties_at_once(inputs.shop_penalties, parts.catalog.select("shop_id", "main_category"))


def flash_sale_effect(spark: SparkSession, root: str) -> DataFrame:
    """Peak-day orders of each item sold in a flash sale against similar items sold without one."""
    parts = _parts(spark, root)[1]
    categories = parts.catalog.groupBy("item_id").agg(F.min("main_category").alias("main_category"))
    return campaign.flash_sale_effect(parts.measures, categories)


def spare_grants(spark: SparkSession, root: str) -> DataFrame:
    """Every grant of the newest load, and whether its user would lose rows without it."""
    inputs, parts = _parts(spark, root)
    return access.spare_grants(parts.catalog, inputs.newest("staff_grants"), parts.seller_types)


def order_lines_as_listed(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the catalogue price and shop standing of its day."""
    inputs = Inputs.load(spark, root)
    return listings.order_lines_as_listed(inputs.order_items, inputs.model_snapshots, inputs.shop_snapshots)


def _all_days(calendar_day: dt.date) -> lookups.Calendar:
    """A calendar whose window holds every day and excludes none."""
    return lookups.Calendar(calendar_day, dt.date(1970, 1, 1), dt.date(9999, 12, 30), "", None, None, None)


def price_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each model's offer price moved to a new lasting level, over all order lines."""
    parts = _parts(spark, root, stage_cells=False)[1]
    parts.calendar = _all_days(STANDARD_RUN.campaign_date)
    return pricing.price_level_shifts(campaign.daily_lowest_offer(parts.facts))


def campaign_result_review(spark: SparkSession, root: str, campaign_date: dt.date = dt.date(2026, 10, 10)) -> DataFrame:
    """Offers and orders of a past campaign day beside its look-back window."""
    params = STANDARD_RUN.replace(campaign_date=campaign_date)
    lookback = _parts(spark, root, params)[1]
    day = report.ReportParts(lookback.inputs, params)
    if (calendar := lookback.calendar) is not None:
        day.calendar = dataclasses.replace(
            calendar, window_start=campaign_date, window_end=campaign_date, exclude_pattern="", exclude_text=None, num_days=1)
    else:
        day.calendar = None  # no order line qualifies
    return pricing.campaign_result_review(day.prices, day.totals, lookback.prices, lookback.totals,
                                          calendar.num_days if calendar and calendar.num_days else 1)


def restock_before_campaign(spark: SparkSession, root: str) -> DataFrame:
    """How many days the stock of each catalogue model will last at its expected sales."""
    inputs, parts = _parts(spark, root)
    return restock.restock_before_campaign(inputs.order_items, inputs.model_snapshots, STANDARD_RUN.catalogue_day, parts.calendar)


def cheapest_lookalikes(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest look-alike of each listing in another shop."""
    return lookalikes.cheapest_lookalikes(Inputs.load(spark, root).model_snapshots, STANDARD_RUN.catalogue_day)


def item_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Sets of three or more items that at least two orders hold."""
    return baskets.item_bundles(Inputs.load(spark, root).order_items)


# Report roll-ups -------------------------------------------------------------

def shop_campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.shop_campaign_summary(campaign_report(spark, root))


def category_campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.category_campaign_summary(campaign_report(spark, root))


def stockout_sold_models(spark: SparkSession, root: str) -> DataFrame:
    return summaries.stockout_sold_models(campaign_report(spark, root))


def offer_vs_current_price(spark: SparkSession, root: str) -> DataFrame:
    return summaries.offer_vs_current_price(campaign_report(spark, root))


# Tables, merges and streams ------------------------------------------------------

def campaign_report_published(spark: SparkSession, root: str) -> DataFrame:
    """The standard report written to its table partition, read back from the table."""
    return campaign_report_table(spark, root, kept_folder(spark, root, "campaign_report"))


def campaign_report_sold_only_published(spark: SparkSession, root: str) -> DataFrame:
    return campaign_report_table(spark, root, kept_folder(spark, root, "campaign_report_sold_only"),
                                 STANDARD_RUN.replace(sold_only=True))


def campaign_report_all_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Every campaign of the newest calendar load, one report partition each.

    Campaign dates with conflicting calendar rows are left out, logged and
    written to a ``rejected_campaigns`` table beside the report.
    """
    folder = kept_folder(spark, root, "all_campaigns")
    table, rejected = campaign_report_all_campaigns_table(spark, root, f"{folder}/campaign_report")
    if rejected:
        _log.warning("campaign dates rejected for conflicting calendar rows: %s", rejected)
    spark.createDataFrame([(d,) for d in rejected], "campaign_date date").write.mode("overwrite").parquet(
        f"{folder}/rejected_campaigns")
    return table


def report_delivery_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Every staff user's own report, one partition per user, read back from the table."""
    path = kept_folder(spark, root, "report_deliveries")
    with removing_stages(spark):
        inputs, parts = _parts(spark, root)
        rows = stage(report.assemble(parts, grants=None).where(
            F.col("is_os_or_ms").isin(list(STANDARD_RUN.official_or_managed))), "report")
        write_deliveries(access.rows_for_every_user(rows, inputs.newest("staff_grants"), parts.seller_types), path)
    return read_deliveries(spark, path)


def report_partition_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the report from the morning before the standard run to that run."""
    path = kept_folder(spark, root, "report_runs")
    names = []
    for as_of in (dt.datetime(2026, 11, 4, 10, 0), STANDARD_RUN.as_of):
        names.append(f"{as_of:%Y-%m-%dT%H.%M}")
        inputs = runs.landed_by(Inputs.load(spark, root), as_of)
        with removing_stages(spark):
            write_run(report.campaign_report(inputs, STANDARD_RUN.replace(as_of=as_of)), path, names[-1])
    return runs.report_diff(read_runs(spark, path), *names)


def order_items_validation_published(spark: SparkSession, root: str) -> DataFrame:
    return validated_order_items(spark, root, kept_folder(spark, root, "order_line_quarantine"))[1]


def lookup_quarantine_published(spark: SparkSession, root: str) -> DataFrame:
    """Write unparsable lookup values to a quarantine table and return it."""
    path = kept_folder(spark, root, "lookup_quarantine")
    lookup_quarantine(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("table_name", "column_name", "raw_value", "bad_rows")


def _order_line_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where a job keeps what it made of order lines.

    A table of many files only gains files, so what was made of earlier ones stays valid.
    A single file that changes was rewritten: it starts anew, in a folder of its own.
    """
    folder = kept_folder(spark, root, name)
    if is_folder(spark, f"{root.rstrip('/')}/{streams.ORDER_LINES}"):
        return folder
    return f"{folder}/{contents_version(spark, root, ['order_items']).replace(':', '_')}"


def order_lines_dedup_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge all order lines into a clean table (exact repeats removed) and read it back."""
    path = _order_line_folder(spark, root, "clean_order_lines")
    merge.merge_new_lines(Inputs.load(spark, root).order_items, path)
    return merge.read_clean_lines(spark, path)


def _row_sums(snapshots: DataFrame, *keys) -> DataFrame:
    """Per ``keys`` the number of rows and a digest of them in any order."""
    # A hash passes over nulls and the bounds of arrays, so where nulls are is hashed too, and arrays as JSON.
    values = [F.to_json(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name) for f in snapshots.schema]
    row = F.xxhash64(*values, *[F.col(c).isNull() for c in snapshots.columns]).cast("decimal(38,0)")
    return snapshots.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest"))


def _day_contents(sums: DataFrame) -> list[tuple[dt.date, str]]:
    """Every snapshot day, in order, with its row count and digest."""
    return sorted((day, f"{rows}:{digest}") for day, rows, digest in sums.collect())


def _known_day_contents(spark: SparkSession, root: str, name: str, folder: str) -> list[tuple[dt.date, str]]:
    """The same for a snapshot table of which only new or rewritten files are read.

    What each file held per day is kept in ``folder``.  Files are told apart by name,
    length and time, as Spark gives them names of their own.
    """
    keys = ["file", "length", "modified"]
    files = table_files(spark, root, name).select(
        "path", F.regexp_extract("path", "[^/]+$", 0).alias("file"), "length", F.col("modificationTime").alias("modified"))
    ledger = f"{folder}/files"
    schema = "file string, length long, modified timestamp, snapshot_date date, rows long, digest decimal(38,0)"
    try:
        known = spark.read.schema(schema).parquet(ledger)
        new = [row["path"] for row in files.join(known, keys, "left_anti").select("path").collect()]
    except AnalysisException:
        new = None
    if new is None or new:
        table = f"{root.rstrip('/')}/{name}.parquet"
        reader = spark.read.schema(schemas.INPUTS[name])
        reader = reader.option("basePath", table) if is_folder(spark, table) else reader
        own = [F.col(f"_metadata.file_{part}").alias(key) for part, key in zip(("name", "size", "modification_time"), keys)]
        _row_sums(reader.parquet(*(new or [table])), *own, "snapshot_date").write.mode("append").parquet(ledger)
    kept = spark.read.schema(schema).parquet(ledger).join(files.select(*keys), keys, "left_semi").distinct()
    return _day_contents(kept.groupBy("snapshot_date").agg(F.sum("rows"), F.sum("digest")))


def _kept_state(snapshots: DataFrame, folder: str, upsert, contents: list[tuple[dt.date, str]] | None = None) -> DataFrame:
    """The state table in ``folder`` as all rows of ``snapshots`` make it.

    ``contents`` lists the days with digests of their rows; without it all rows are read.

    A ledger names the days, with their contents, that each stored version
    covers.  The longest version whose days all come first and are unchanged is
    carried on with the days after it.  So new days are applied alone, while rows
    that were added to a covered day, replaced or removed, and days filled in
    before it, are applied with all days from there on.  A version enters the
    ledger when it is complete, so a stopped run leaves earlier ones intact.
    """
    spark = snapshots.sparkSession
    if contents is None:
        contents = _day_contents(_row_sums(snapshots, "snapshot_date"))
    if not contents:
        return upsert(None, snapshots)
    try:
        ledger = dict(spark.read.schema("covers string, version string").parquet(f"{folder}/ledger").collect())
    except AnalysisException:
        ledger = {}
    covers = [hashlib.sha256(repr(contents[:n]).encode()).hexdigest() for n in range(1, len(contents) + 1)]
    known = max((n for n, key in enumerate(covers, 1) if key in ledger), default=0)
    state = spark.read.parquet(f"{folder}/{ledger[covers[known - 1]]}") if known else None
    if known == len(contents):
        return state
    fresh = snapshots.where(F.col("snapshot_date") > F.lit(contents[known - 1][0])) if known else snapshots
    version = f"version={uuid.uuid4().hex}"
    upsert(state, fresh).write.parquet(f"{folder}/{version}")
    spark.createDataFrame([(covers[-1], version)], "covers string, version string").coalesce(1).write.mode(
        "append").parquet(f"{folder}/ledger")
    return spark.read.parquet(f"{folder}/{version}")


def model_current_state_upserted(spark: SparkSession, root: str) -> DataFrame:
    """The kept model state table, brought up to date with all catalogue snapshots."""
    folder = kept_folder(spark, root, "model_state")
    contents = _known_day_contents(spark, root, "model_snapshots", folder)
    return _kept_state(Inputs.load(spark, root).model_snapshots, folder, catalogue.upsert_model_day, contents)


def model_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The kept history of price, rebate and status periods, brought up to date with all catalogue snapshots."""
    folder = kept_folder(spark, root, "model_history")
    contents = _known_day_contents(spark, root, "model_snapshots", folder)

    def add(kept: DataFrame | None, fresh: DataFrame) -> DataFrame:
        return history.model_change_history(kept, fresh, [day for day, _ in contents])

    return _kept_state(Inputs.load(spark, root).model_snapshots, folder, add, contents)


def shop_current_state_upserted(spark: SparkSession, root: str) -> DataFrame:
    """The kept shop state table, brought up to date, with the newest tiers attached."""
    inputs = Inputs.load(spark, root)
    folder = kept_folder(spark, root, "shop_state")
    contents = _known_day_contents(spark, root, "shop_snapshots", folder)
    state = _kept_state(inputs.shop_snapshots, folder, catalogue.upsert_shop_day, contents)
    return catalogue.with_tiers(state, inputs.newest("seller_tiers"))


def order_lines_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    folder = _order_line_folder(spark, root, "order_line_ingest")
    lines = streams.order_line_stream(spark, root)
    streams.ingest_order_lines(lines, f"{folder}/table", f"{folder}/checkpoint")
    return streams.read_ingested(spark, f"{folder}/table")


def _stream_aggregate(spark: SparkSession, root: str, name: str, build, keys, columns) -> DataFrame:
    folder = _order_line_folder(spark, root, name)
    agg = build(streams.order_line_stream(spark, root))
    streams._aggregate_to_changelog(agg, f"{folder}/table", f"{folder}/checkpoint", name, keys)
    return streams.current_state(spark, f"{folder}/table", keys, columns)


def streaming_shop_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return _stream_aggregate(spark, root, "shop_daily_sales", streams.shop_daily_sales,
                             ["shop_id", "local_date"], streams.SHOP_DAILY_COLUMNS)


def streaming_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _stream_aggregate(spark, root, "late_arrivals", streams.late_arrivals,
                             ["ingest_hour"], streams.LATE_ARRIVAL_COLUMNS)


def streaming_flash_sale_monitor(spark: SparkSession, root: str) -> DataFrame:
    return _stream_aggregate(spark, root, "flash_sale_monitor", streams.flash_sale_monitor,
                             ["local_date", "local_hour", "is_flash"], streams.FLASH_MONITOR_COLUMNS)


def streaming_segment_performance(spark: SparkSession, root: str) -> DataFrame:
    folder = _order_line_folder(spark, root, "segment_performance")
    streams.streaming_segment_performance(streams.order_line_stream(spark, root), Inputs.load(spark, root),
                                          STANDARD_RUN, f"{folder}/table", f"{folder}/checkpoint")
    return streams.current_state(spark, f"{folder}/table", ["item_id", "model_id"], streams.SEGMENT_COLUMNS)


def streaming_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    folder = _order_line_folder(spark, root, "streaming_report")
    streams.streaming_campaign_report(streams.order_line_stream(spark, root), Inputs.load(spark, root),
                                      STANDARD_RUN, f"{folder}/cells", f"{folder}/report",
                                      f"{folder}/checkpoint")
    return read_report(spark, f"{folder}/report", STANDARD_RUN.campaign_date)


def streaming_stock_depletion(spark: SparkSession, root: str) -> DataFrame:
    """Models sold out since their last catalogue snapshot, kept current while order lines stream in."""
    folder = _order_line_folder(spark, root, "stock_depletion")
    streams.collect_distinct_lines(streams.order_line_stream(spark, root), f"{folder}/lines", f"{folder}/checkpoint")
    return listings.depleted_stock(merge.read_clean_lines(spark, f"{folder}/lines"), Inputs.load(spark, root).model_snapshots)


def report_access_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per staff user of the newest grants load: report rows and models they would see."""
    inputs, parts = _parts(spark, root)
    rows = report.assemble(parts, grants=None).where(
        F.col("is_os_or_ms").isin(list(STANDARD_RUN.official_or_managed)))
    return access.report_access_by_user(rows.select("shopid", "main_category", "itemid", "modelid"),
                                        inputs.newest("staff_grants"), parts.seller_types)


def shop_event_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per shop event day: the day's eligible orders against the shop's mean ordinary-day orders."""
    parts = _parts(spark, root)[1]
    return campaign.shop_event_uplift(parts.order_facts(extra_columns=("create_datetime",)), parts.event_calendar,
                                      parts.calendar)
