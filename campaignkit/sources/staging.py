"""Intermediate tables in the cluster's shared checkpoint folder.

A relation read by several later steps is written once as Parquet under the
folder named by ``spark.checkpoint.dir`` and read back.  That cuts its
lineage: a lost executor costs a task retry on the small staged table, not a
recomputation from the raw inputs.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Folders stored since the innermost open :func:`removing_stages` block began.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or its warehouse folder if none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def kept_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where the tables and checkpoints of job ``name`` over the inputs in ``root`` stay from run to run."""
    inputs = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/campaignkit-tables/{inputs}/{name}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame reading the stored copy."""
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/campaignkit-stage/{uuid.uuid4().hex}"
    if (stored := _stored.get()) is not None:
        stored.append(folder)
    df.write.parquet(f"{folder}/{name}")
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


@contextmanager
def removing_stages(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`stage` stores inside this block when the block ends, also after a failure.

    For jobs that finish by writing a table.  DataFrames built inside the block
    may read stored copies, so none of them may be used after it.
    """
    stored: list[str] = []
    token = _stored.set(stored)
    try:
        yield
    finally:
        _stored.reset(token)
        for folder in stored:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
