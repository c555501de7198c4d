"""Streaming versions of the order-line jobs.

Order lines are read as a file stream with the declared schema (never
inferred).  Each job runs with an available-now trigger: it processes what
has arrived, commits, and stops; started again with the same checkpoint it
picks up only new files.  Lateness never drops a line: the aggregations
keep their state without a watermark, which is bounded by the number of
keys (shops x days, hours, models), not by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit import schemas
from campaignkit.functions.columns import is_flash, local_date, local_hour
from campaignkit.params import ReportParams
from campaignkit.plans import facts, lookups, metrics, report
from campaignkit.plans.merge import merge_new_lines
from campaignkit.sinks import read_report, write_report
from campaignkit.sources.staging import is_folder, removing_stages, stage
from campaignkit.sources.tables import Inputs
from campaignkit.streaming.changelog import changelog_writer, current_state, run_to_completion

ORDER_LINES = "order_items.parquet"


def order_line_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The order-line table in ``root`` as a stream of its files, oldest first.

    A table kept as a folder is streamed file by file as files arrive.  A single
    file can't be a stream's path, so its folder is, with just that file's name.
    """
    reader = spark.readStream.schema(schemas.ORDER_ITEMS).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = f"{root.rstrip('/')}/{ORDER_LINES}"
    return reader.parquet(table) if is_folder(spark, table) else reader.option("pathGlobFilter", ORDER_LINES).parquet(root)


def _run(stream: DataFrame, checkpoint: str, name: str, **writer) -> None:
    w = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    for k, v in writer.items():
        w = getattr(w, k)(*v) if isinstance(v, tuple) else getattr(w, k)(v)
    run_to_completion(w.start())


# Ingestion ------------------------------------------------------------------

def ingest_order_lines(lines: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append every streamed line once, with its local date, to a date-partitioned table.

    The file sink's commit log and the checkpointed offsets make each line land
    exactly once across stops and restarts; late lines go to their own date.
    """
    out = lines.withColumn("local_date", local_date("create_timestamp"))
    _run(out, checkpoint, "order_line_ingest", format="parquet", partitionBy="local_date",
         outputMode="append", option=("path", table_path))


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(schemas.ORDER_ITEMS.fields + [T.StructField("local_date", T.DateType())])
    return spark.read.schema(schema).parquet(table_path)


def collect_distinct_lines(lines: DataFrame, table_path: str, checkpoint: str) -> None:
    """Add every streamed line that the table lacks; repeated rows count once.

    A micro-batch that is replayed after a stop finds its lines in the table and adds nothing.
    """
    def merge(batch: DataFrame, _: int) -> None:
        merge_new_lines(batch, table_path)

    _run(lines, checkpoint, "distinct_lines", foreachBatch=merge)


# Running aggregates ------------------------------------------------------------

def _aggregate_to_changelog(agg: DataFrame, table_path: str, checkpoint: str, name: str, keys) -> None:
    _run(agg, checkpoint, name, outputMode="update", foreachBatch=changelog_writer(table_path, keys))


SHOP_DAILY_COLUMNS = ("shop_id", "local_date", "lines", "orders", "gmv", "gmv_usd", "qty")


def shop_daily_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy("shop_id", local_date("create_timestamp").alias("local_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_fraction").alias("orders"),
        F.sum("gmv").alias("gmv"), F.sum("gmv_usd").alias("gmv_usd"), F.sum("quantity").alias("qty"))


LATE_ARRIVAL_COLUMNS = ("ingest_hour", "lines", "late_lines", "max_delay_hours")


def late_arrivals(lines: DataFrame) -> DataFrame:
    delay = F.unix_micros("ingest_timestamp") - F.col("create_timestamp") * F.lit(1_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("ingest_timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return lines.groupBy(hour.alias("ingest_hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay > F.lit(86_400_000_000), 1)).alias("late_lines"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


FLASH_MONITOR_COLUMNS = ("local_date", "local_hour", "is_flash", "lines", "gmv_usd")


def flash_sale_monitor(lines: DataFrame) -> DataFrame:
    return lines.groupBy(local_date("create_timestamp").alias("local_date"),
                         local_hour("create_timestamp").alias("local_hour"),
                         is_flash("flash_sale_type_id").alias("is_flash")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gmv_usd").alias("gmv_usd"))


SEGMENT_COLUMNS = ("item_id", "model_id") + schemas.SEGMENT_COLUMNS


def segment_measures(order_facts: DataFrame) -> DataFrame:
    """Per-model segment sums straight from fact rows (one stateful aggregation)."""
    rows = order_facts.withColumnRenamed("order_fraction", "orders").withColumnRenamed("quantity", "qty")
    return rows.groupBy("item_id", "model_id").agg(*metrics.segment_sums())


class _StaticLookups:
    """Lookups read once as static tables for a streaming run."""

    def __init__(self, inputs: Inputs, params: ReportParams):
        inputs = inputs.pin_newest()
        v = inputs.versions
        self.inputs = inputs
        self.calendar = lookups.resolve_calendar(inputs.campaigns, params.campaign_date, v.get("campaigns"))
        self.types = lookups.seller_types(inputs.seller_tiers, v.get("seller_tiers"))
        self.events = lookups.shop_event_calendar(inputs.shop_event_days, v.get("shop_event_days"))
        self.blocklist = lookups.promotion_blocklist(inputs.excluded_promotions, v.get("excluded_promotions"))

    def facts(self, lines: DataFrame, params: ReportParams) -> DataFrame:
        return facts.order_facts(lines, self.calendar, self.types, self.events, self.blocklist, params)


def streaming_segment_performance(lines: DataFrame, inputs: Inputs, params: ReportParams,
                                  table_path: str, checkpoint: str) -> None:
    """Keep per-model segment measures current in an upserted table."""
    static = _StaticLookups(inputs, params)
    _aggregate_to_changelog(segment_measures(static.facts(lines, params)), table_path, checkpoint,
                            "segment_performance", ["item_id", "model_id"])


def streaming_campaign_report(lines: DataFrame, inputs: Inputs, params: ReportParams,
                              cells_path: str, report_path: str, checkpoint: str) -> None:
    """Keep the campaign report's partition current while order lines stream in.

    Streamed facts are aggregated into the report's fact cells (stateful, update
    mode).  After each micro-batch the changed cells are upserted and the report
    is rebuilt from the current cells, a model-grain job, replacing the
    campaign's partition of the report table.
    """
    static = _StaticLookups(inputs, params)
    cells = metrics.fact_cells(static.facts(lines, params))
    columns = list(metrics.CELL_KEYS) + ["orders", "gmv_usd", "gmv", "qty", "lines"]
    log = changelog_writer(cells_path, metrics.CELL_KEYS)
    spark = lines.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        log(batch, batch_id)
        with removing_stages(spark):
            current = stage(current_state(spark, cells_path, list(metrics.CELL_KEYS), columns), "current_cells")
            write_report(report.campaign_report(static.inputs, params, cells=current), report_path,
                         params.campaign_date)

    _run(cells, checkpoint, "campaign_report", outputMode="update", foreachBatch=refresh)


__all__ = [
    "collect_distinct_lines", "current_state", "flash_sale_monitor", "ingest_order_lines", "late_arrivals", "order_line_stream",
    "read_ingested", "read_report", "shop_daily_sales", "streaming_campaign_report",
    "streaming_segment_performance",
]
