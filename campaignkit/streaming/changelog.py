"""Exactly-once upserts from a streaming aggregation into a Parquet table.

A stateful aggregation in update mode emits, per micro-batch, the keys whose
value changed.  :func:`changelog_writer` stores each batch's rows under
``batch_id=<n>``, overwriting that folder, so a batch replayed after a
failure replaces its own output instead of adding to it; the source offsets
and the aggregation state live in the query's checkpoint, so a restart
neither loses nor double counts lines.  :func:`current_state` reads the
table as the latest row per key, which is the upserted table.

Now and then the current state is also stored whole, under ``through=<n>`` in
a folder beside the log.  Readers start from the newest such state and read
only the batches after it, however long the stream has been running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches after which the current state is stored whole again.
BATCHES_PER_STATE = 20


def _states(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_states"


def _newest_state(spark: SparkSession, table_path: str, before: int | None = None) -> int | None:
    """The last batch held by the newest completely written state (below ``before``), if any."""
    finished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_states(table_path)}/through=*/_SUCCESS")
    found = finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(finished) or []
    held = [int(status.getPath().getParent().getName().removeprefix("through=")) for status in found]
    return max((n for n in held if before is None or n < before), default=None)


def changelog_writer(table_path: str, keys: Sequence[str],
                     batches_per_state: int = BATCHES_PER_STATE) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs changed rows of a table with the given ``keys``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")
        if (batch_id + 1) % batches_per_state == 0:
            state = current_state(batch.sparkSession, table_path, keys, batch.columns, before=batch_id)
            state.write.mode("overwrite").parquet(f"{_states(table_path)}/through={batch_id}")

    return write


def current_state(spark: SparkSession, table_path: str, keys: Sequence[str], columns: Sequence[str],
                  before: int | None = None) -> DataFrame:
    """The latest row of every key across all committed batches.

    With ``before``, no whole state from that batch on is used: a batch that is
    replayed makes its state anew.
    """
    log = spark.read.parquet(table_path)
    known = _newest_state(spark, table_path, before)
    if known is not None:
        state = spark.read.parquet(f"{_states(table_path)}/through={known}").withColumn("batch_id", F.lit(known))
        log = log.where(F.col("batch_id") > known).unionByName(state)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values]).select(*columns)


def run_to_completion(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
