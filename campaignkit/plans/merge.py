"""Insert-only merge of order-line batches into a clean, date-partitioned fact table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignkit import schemas
from campaignkit.functions.columns import local_date

CLEAN_LINES_SCHEMA = T.StructType(schemas.ORDER_ITEMS.fields + [T.StructField("local_date", T.DateType())])


def with_local_date(lines: DataFrame) -> DataFrame:
    return lines.select(*schemas.ORDER_ITEMS.fieldNames(), local_date("create_timestamp").alias("local_date"))


def merge_new_lines(batch: DataFrame, table_path: str) -> None:
    """Add the batch's distinct rows that the table does not hold yet.

    Rows equal in every column (NULLs equal) count once.  Existing rows are
    matched by a null-safe anti join within the batch's local dates; only those
    partitions of the table are read.  Merging the same batch
    again adds nothing, and batches may come in any split and order.
    """
    spark = batch.sparkSession
    rows = with_local_date(batch).distinct()
    try:
        existing = spark.read.schema(CLEAN_LINES_SCHEMA).parquet(table_path)
    except AnalysisException:
        existing = None
    if existing is not None:
        days = [r[0] for r in batch.select(local_date("create_timestamp")).distinct().collect()]
        dated = F.col("local_date").isin([day for day in days if day is not None])
        existing = existing.where(dated | F.col("local_date").isNull() if None in days else dated)
        old = existing.select(*[F.col(c).alias(f"__{c}") for c in CLEAN_LINES_SCHEMA.fieldNames()])
        same = [rows[c].eqNullSafe(old[f"__{c}"]) for c in CLEAN_LINES_SCHEMA.fieldNames()]
        cond = same[0]
        for s in same[1:]:
            cond = cond & s
        rows = rows.join(old, cond, "left_anti")
    rows.write.mode("append").partitionBy("local_date").parquet(table_path)


def read_clean_lines(spark, table_path: str) -> DataFrame:
    return spark.read.schema(CLEAN_LINES_SCHEMA).parquet(table_path).select(*CLEAN_LINES_SCHEMA.fieldNames())
