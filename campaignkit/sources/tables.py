"""Table access with declared schemas.

Each input is read from ``<root>/<name>.parquet`` with its schema declared
rather than inferred, so a drifting file fails loudly instead of silently
changing types.  Versioned lookups keep only their newest load, and daily
snapshots are read for one day; both filters compare a column with a value,
which Spark pushes into the Parquet scan (and uses for partition pruning when
the table is partitioned by that column).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Path, length and modification time of a table's files; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{name}.parquet")
    return files.select("path", "length", "modificationTime")


def contents_version(spark: SparkSession, root: str, names: Iterable[str] = tuple(schemas.INPUTS)) -> str:
    """A text that changes whenever a file of the named tables is added, removed or rewritten."""
    files = functools.reduce(DataFrame.unionByName, (table_files(spark, root, name) for name in names))
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "{}:{}".format(*files.agg(F.count(F.lit(1)), F.coalesce(F.sum(digest), F.lit(0))).first())


VERSIONED_TABLES = ("seller_tiers", "shop_event_days", "managed_sellers", "campaigns",
                    "excluded_promotions", "staff_grants")


def latest_load(df: DataFrame, pinned: int | None = None,
                version: str = "ingestion_timestamp") -> DataFrame:
    """Rows of the newest load: those whose version equals the table-wide maximum.

    The maximum is taken over the whole table before any other filter.  When
    ``pinned`` (the newest version in epoch microseconds, fetched once per run
    by :func:`newest_versions`) is given it is compared as a literal; otherwise
    it is an uncorrelated scalar subquery.  Either way the test is an equality
    Spark pushes into the scan or uses to prune partitions.
    """
    if pinned is not None:
        return df.where(F.col(version) == F.timestamp_micros(F.lit(pinned)))
    newest = df.select(F.max(version)).scalar()
    return df.where(F.col(version) == newest)


def newest_versions(tables: dict[str, DataFrame],
                    version: str = "ingestion_timestamp") -> dict[str, int | None]:
    """Newest load of each versioned table, in epoch microseconds, from one Spark job.

    These are a handful of scalars; binding them as literals keeps the later
    plans free of repeated subqueries.
    """
    tagged = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("t"), F.unix_micros(F.col(version)).alias("v"))
        tagged = part if tagged is None else tagged.unionByName(part)
    found = {r["t"]: r["v"] for r in tagged.groupBy("t").agg(F.max("v").alias("v")).collect()}
    return {name: found.get(name) for name in tables}


def previous_load(df: DataFrame, version: str = "ingestion_timestamp") -> DataFrame:
    """Rows of the load just before the newest one (none when there is one load)."""
    newest = df.select(F.max(version)).scalar()
    before = df.where(F.col(version) < newest).select(F.max(version)).scalar()
    return df.where(F.col(version) == before)


def snapshot_on(df: DataFrame, day: dt.date, column: str = "snapshot_date") -> DataFrame:
    """Rows of a daily snapshot taken on ``day``; empty when that day is missing."""
    return df.where(F.col(column) == F.lit(day))


def day_literal(day: dt.date | None) -> Column:
    return F.lit(day).cast("date")


@dataclasses.dataclass(frozen=True)
class Inputs:
    """The ten input DataFrames of the campaign report."""

    order_items: DataFrame
    model_snapshots: DataFrame
    shop_snapshots: DataFrame
    seller_tiers: DataFrame
    shop_event_days: DataFrame
    managed_sellers: DataFrame
    shop_penalties: DataFrame
    campaigns: DataFrame
    excluded_promotions: DataFrame
    staff_grants: DataFrame

    versions: dict[str, int | None] = dataclasses.field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Inputs:
        return cls(**{name: read_table(spark, root, name) for name in schemas.INPUTS})

    def pin_newest(self) -> Inputs:
        """The same inputs with the newest version of every versioned table fetched."""
        if self.versions:
            return self
        versions = newest_versions({n: getattr(self, n) for n in VERSIONED_TABLES})
        return dataclasses.replace(self, versions=versions)

    def newest(self, name: str) -> DataFrame:
        """Rows of the newest load of a versioned table."""
        return latest_load(getattr(self, name), self.versions.get(name))

    def replace(self, **changes: DataFrame) -> Inputs:
        return dataclasses.replace(self, **changes)
