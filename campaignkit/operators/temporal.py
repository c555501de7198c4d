"""Joins over time: the period that holds a day, and the last state known on a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of up to 2**15 days: no period of up to 89 years needs more than two blocks per length.
BLOCK_LENGTHS = 16


def day_blocks(start: Column, end: Column, lengths: int = BLOCK_LENGTHS) -> Column:
    """Cut the days from ``start`` to ``end`` into aligned blocks of 1, 2, 4, ... days.

    Each day lies in exactly one block, and a period has at most two of each length
    below the greatest.  A block is a struct of its ``length`` (as a power of two) and
    its ``number``.
    """
    def of_length(k: int, numbers: Column) -> Column:
        return F.transform(numbers, lambda n: F.struct(F.lit(k).alias("length"), n.alias("number")))

    first, after = F.unix_date(start), F.unix_date(end) + 1
    blocks = []
    for k in range(lengths):
        low, high = F.ceil(first / 2**k), F.floor(after / 2**k)  # of the blocks of this length inside the period
        if k == lengths - 1:
            blocks.append(F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>")))
            continue
        left = F.when((low < high) & (F.pmod(low, F.lit(2)) == 1), low)
        right = F.when((low < high) & (F.pmod(high, F.lit(2)) == 1), high - 1)
        blocks.append(F.array_compact(F.array(left, right)))
    return F.flatten(F.array(*[of_length(k, numbers) for k, numbers in enumerate(blocks)]))


def blocks_around(day: Column, lengths: int = BLOCK_LENGTHS) -> Column:
    """The block of each length that holds ``day``."""
    return F.array(*[
        F.struct(F.lit(k).alias("length"), F.floor(F.unix_date(day) / 2**k).alias("number")) for k in range(lengths)])


def merged_periods(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Periods per ``key`` without overlaps: those that overlap or touch become one."""
    earlier = Window.partitionBy(key).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    upto_here = Window.partitionBy(key).orderBy(start, end).rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col(start) > F.date_add(F.max(end).over(earlier), 1), F.lit(True))
    numbered = periods.select(key, start, end).distinct().withColumn("__apart", apart.cast("int"))
    numbered = numbered.withColumn("__run", F.sum("__apart").over(upto_here))
    return numbered.groupBy(key, "__run").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("__run")


def mark_days_in_periods(days: DataFrame, periods: DataFrame, key: str, day: str, start: str, end: str, name: str) -> DataFrame:
    """Add the condition ``name``: whether a period of the row's ``key`` holds its ``day``.

    ``days`` must have each (key, day) once.  Days and periods meet on equal blocks, so
    neither a long period nor a key with many rows multiplies into one row per day.
    """
    blocks = merged_periods(periods, key, start, end).select(
        F.col(key).alias("__key"), F.explode(day_blocks(F.col(start), F.col(end))).alias("__block"))
    held = days.select(F.col(key).alias("__key"), F.col(day).alias("__day"), F.explode(blocks_around(F.col(day))).alias("__block"))
    held = held.join(blocks, ["__key", "__block"], "left_semi").select("__key", "__day").withColumn(name, F.lit(True))
    same = (days[key] == held["__key"]) & (days[day] == held["__day"])
    return days.join(held, same, "left").drop("__key", "__day").withColumn(name, F.coalesce(name, F.lit(False)))


def join_last_state(rows: DataFrame, states: DataFrame, key: str, day: str, state_day: str, columns: Sequence[str],
                    before: bool = False) -> DataFrame:
    """Add to ``rows`` the ``columns`` of their key's last state on or before (or only ``before``) their day.

    ``states`` has one row per key and ``state_day``; other names of the two tables must
    differ.  Rows without such a state get NULLs, and a later state is never used.

    The last state is looked up once for each key and day that occurs, so a key with most
    of the rows takes no longer than others; the rows then join by equality, which Spark
    can split.
    """
    state = F.struct(state_day, *columns)
    wanted = rows.select(F.col(key).alias("__key"), F.col(day).alias("__day")).where(F.col(day).isNotNull()).distinct()
    known = states.select(F.col(key).alias("__key"), F.col(state_day).alias("__day"), state.alias("__state"))
    line = wanted.withColumn("__state", F.lit(None).cast(known.schema["__state"].dataType)).unionByName(known)
    last = Window.partitionBy("__key").orderBy("__day").rangeBetween(Window.unboundedPreceding, -1 if before else 0)
    # Dates can't be the order of such a frame, their numbers can.
    line = line.withColumn("__day", F.unix_date("__day"))
    found = (line.withColumn("__last", F.last("__state", ignorenulls=True).over(last)).where(F.col("__state").isNull())
             .select("__key", F.date_from_unix_date("__day").alias("__day"), "__last"))
    joined = rows.join(found, (rows[key] == found["__key"]) & (rows[day] == found["__day"]), "left")
    return joined.select(*[rows[c] for c in rows.columns], *[F.col(f"__last.{c}").alias(c) for c in (state_day, *columns)])
