"""What changed between two runs of the campaign report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignkit import schemas
from campaignkit.params import LOCAL_OFFSET_SECONDS
from campaignkit.sources.tables import VERSIONED_TABLES, Inputs

ROW_KEYS = ("shopid", "seller_type", "itemid", "modelid")
#: Doubles that differ by a smaller share than this are equal: sums depend on the order of their terms.
TOLERANCE = 1e-9


def landed_by(inputs: Inputs, as_of: dt.datetime) -> Inputs:
    """The inputs as they were at ``as_of`` (local time): rows and loads that had landed."""
    utc = as_of.replace(tzinfo=dt.timezone(dt.timedelta(seconds=LOCAL_OFFSET_SECONDS)))
    moment = F.timestamp_seconds(F.lit(int(utc.timestamp())))
    lines = inputs.order_items.where(F.col("ingest_timestamp") <= moment)
    loads = {name: getattr(inputs, name).where(F.col("ingestion_timestamp") <= moment) for name in VERSIONED_TABLES}
    return inputs.replace(order_items=lines, versions={}, **loads)


def _differs(field: T.StructField, old: Column, new: Column) -> Column:
    if isinstance(field.dataType, T.DoubleType):
        apart = F.abs(old - new) > TOLERANCE * F.greatest(F.abs(old), F.abs(new))
        return F.coalesce(apart, old.isNull() != new.isNull())
    return ~old.eqNullSafe(new)


def report_diff(runs: DataFrame, before: str, after: str) -> DataFrame:
    """Rows added, removed and changed from run ``before`` to run ``after``.

    ``runs`` holds report rows with the name of their ``run``.  Both runs are
    grouped by key together, so they are shuffled once and NULL keys are equal;
    rows of one run with the same key count once.
    """
    runs = runs.where(F.col("run").isin(before, after))
    fields = [f for f in runs.select(*schemas.REPORT_COLUMNS).schema if f.name not in ROW_KEYS]
    values = F.struct(*[f.name for f in fields])
    sides = runs.groupBy(*ROW_KEYS).agg(
        F.min(F.when(F.col("run") == before, values)).alias("old"), F.min(F.when(F.col("run") == after, values)).alias("new"))
    changed = F.array_compact(F.array(*[
        F.when(_differs(f, F.col(f"old.{f.name}"), F.col(f"new.{f.name}")), F.lit(f.name)) for f in fields]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    return (sides.where(F.col("old").isNotNull() | F.col("new").isNotNull())
            .select(*ROW_KEYS, change.alias("change"), F.when(change == "changed", changed).otherwise(none).alias("changed_columns"))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
