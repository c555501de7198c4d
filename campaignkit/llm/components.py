"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.sources.staging import stage


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """For (u, v) rows: u's smallest v, or u itself if smaller, as ``m`` beside each row."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with (``root``), for nodes with links.

    ``links`` has two columns of comparable nodes.  Each round joins every
    node's larger neighbours, then its smaller ones, to the smallest node among
    them; links turn into stars in a number of rounds that grows with the
    logarithm of the graph.  Rounds are stored, so a lost executor repeats one
    round's task at most, and no group of links has to fit into one task.
    """
    a, b = links.columns
    edges = stage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = _hang_on_smallest(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        after = stage(hung.where("u <> v").distinct(), "links")
        # Stars only: no smaller end has a link to something smaller still, and no node has two roots.
        ends = after.groupBy("u").count().where("count > 1").select("u")
        chains = after.select("v").join(after.select(F.col("u").alias("v")), "v", "left_semi")
        if ends.isEmpty() and chains.isEmpty():
            return after.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = after
