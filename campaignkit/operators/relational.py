"""Joins and filters with the NULL and duplicate rules of SQL.

Spark's natural spelling of several SQL constructs returns different rows
(``NOT IN`` against ``left_anti``, ``IN`` under ``OR``, theta joins).  The
helpers here keep the SQL meaning while choosing plans that scale: hash joins
on equality keys, and existence marks that never multiply rows.  Spark picks
broadcast or shuffle from the measured size of each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def optional_in(df: DataFrame, column: str | Column, values: Sequence | None) -> DataFrame:
    """Apply a list filter only when switched on; an empty list keeps nothing."""
    if values is None:
        return df
    c = F.col(column) if isinstance(column, str) else column
    if len(values) == 0:
        return df.where(F.lit(False))
    return df.where(c.isin(list(values)))


def not_in(df: DataFrame, column: str, other: DataFrame, other_column: str,
           null_aware: bool = True) -> DataFrame:
    """Rows whose ``column`` is NOT IN ``other.other_column``.

    With ``null_aware`` (SQL semantics): an empty list keeps every row; a NULL in
    the list keeps no row; otherwise a NULL probe is dropped and the rest are
    anti-joined.  Without it, NULLs in the list are ignored and NULL probes kept.
    """
    listed = other.agg(F.count(F.lit(1)).alias("entries"), F.count(other_column).alias("known")).first()
    if listed["entries"] == 0:
        return df
    if null_aware and listed["known"] < listed["entries"]:
        return df.where(F.lit(False))
    keys = (other.where(F.col(other_column).isNotNull())
            .select(F.col(other_column).alias("__key")).distinct())
    probe = df if not null_aware else df.where(F.col(column).isNotNull())
    joined = probe.join(keys, probe[column] == keys["__key"], "left_anti")
    return joined


def missing_from(df: DataFrame, keys: Sequence[str], other: DataFrame,
                 other_keys: Sequence[str], concat_keys: bool = True) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other``.

    ``concat_keys`` reproduces ``concat(a, b) NOT IN (SELECT concat(c, d) ...)``:
    the key columns are compared as their decimal texts joined without separator,
    and a NULL among ``other``'s keys removes every row.  Otherwise the columns
    are compared as a tuple by a plain anti join.  Both run as a shuffled (or
    adaptively broadcast) hash anti join rather than a nested loop.
    """
    if not concat_keys:
        renamed = other.select(*[F.col(o).alias(f"__k{i}") for i, o in enumerate(other_keys)]).distinct()
        cond = [df[k] == renamed[f"__k{i}"] for i, k in enumerate(keys)]
        return df.join(renamed, cond, "left_anti")
    from campaignkit.functions.columns import digits_key

    other_text = other.select(digits_key(*other_keys).alias("__key"))
    stats = other_text.select(
        F.struct(F.count(F.lit(1)).alias("n"), F.count("__key").alias("nn"))).scalar()
    list_empty = stats.getField("n") == 0
    list_has_null = stats.getField("nn") < stats.getField("n")
    probe = df.withColumn("__probe", digits_key(*keys))
    kept = probe.join(other_text.distinct(), probe["__probe"] == F.col("__key"), "left_anti")
    kept = kept.where(list_empty | (~list_has_null & F.col("__probe").isNotNull()))
    return kept.drop("__probe")


def mark(df: DataFrame, on: Sequence[Column | str], members: DataFrame, member_cols: Sequence[str],
         name: str) -> DataFrame:
    """Add ``name`` = True where the row's key occurs among ``members``.

    An existence test that never multiplies rows, and a NULL key is simply not
    a member.  A single key is written as ``key.isin(members)``, which Spark
    plans as an existence join (no distinct of the members needed); several
    keys use a left join against the distinct member tuples.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in on]
    if len(keys) == 1:
        hit = keys[0].isin(members.select(F.col(member_cols[0])))
        return df.withColumn(name, F.coalesce(hit, F.lit(False)))
    renamed = members.select(*[F.col(c).alias(f"__m{i}") for i, c in enumerate(member_cols)]).distinct()
    renamed = renamed.withColumn(f"__hit_{name}", F.lit(True))
    exprs = [k == renamed[f"__m{i}"] for i, k in enumerate(keys)]
    out = df.join(renamed, exprs, "left")
    out = out.withColumn(name, F.coalesce(F.col(f"__hit_{name}"), F.lit(False)))
    return out.drop(*[f"__m{i}" for i in range(len(member_cols))], f"__hit_{name}")


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """SQL UNION: columns matched by position, names from the left, duplicates removed."""
    right = right.select(*[right[c].cast(left.schema[i].dataType).alias(left.columns[i])
                           for i, c in enumerate(right.columns)])
    return left.unionByName(right).distinct()
