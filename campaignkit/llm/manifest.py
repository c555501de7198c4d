"""Merkle manifests: prove for each document that a dataset still holds it unchanged.

Documents are the leaves, in order of their ids, of one hash tree per language; the
trees' tops are the leaves of one more tree, whose top stands for the whole dataset.
Every node hashes up to eight nodes below it.

Only every third level of a tree is stored.  A stored node thus covers an aligned
subtree of at most 512 stored nodes.  To extract proofs, the missing levels of each
subtree are computed again from the stored nodes, the siblings on every path are
emitted, and the levels are forgotten.  Paths start from the top, so each subtree
gets the siblings above it once, not once per document.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.sources.staging import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes hashed together, and levels from one stored level to the next.
FANOUT, STORED_EVERY = 8, 3
_SUBTREE = FANOUT**STORED_EVERY


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and its value, or ``-`` if null."""

    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return _digest(F.concat(*map(written, fields)))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Stored ``leaves`` (lang, doc_id, digest) as numbered nodes of one tree per language.

    No language is gathered in one task: the leaves are sorted over many partitions and
    stored with their row numbers; then only the sizes of partitions are added up.
    Rows with equal ids follow each other by digest, so the same rows always give the
    same tree.
    """
    order = ("lang", "doc_id", "digest")
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stage(ordered.withColumn("row", F.monotonically_increasing_id()), "sorted_leaves")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("lang", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    of_language = Window.partitionBy("lang")
    earlier = of_language.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("lang").alias("tree"), F.col("part").alias("__part"), F.sum("n").over(of_language).alias("in_tree"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    same = F.col("lang").eqNullSafe(F.col("tree")) & (F.col("part") == F.col("__part"))
    return rows.join(runs, same).select("tree", (F.col("row") + F.col("shift")).alias("place"), "digest", "in_tree", "doc_id")


def _runs(nodes: Column) -> Column:
    """The next level: one digest for every run of up to eight ``nodes``."""
    starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(starts, lambda run: _digest(F.array_join(F.slice(nodes, run * FANOUT + 1, F.lit(FANOUT)), "")))


def _with_levels(subtrees: DataFrame) -> DataFrame:
    """Compute the levels above ``level0`` again, up to the next stored one.

    A subtree that is a whole tree ends as soon as one node remains; levels beyond
    that repeat it.
    """
    for k in range(STORED_EVERY):
        nodes = F.col(f"level{k}")
        subtrees = subtrees.withColumn(f"level{k + 1}", F.when(F.col("alone") & (F.size(nodes) == 1), nodes).otherwise(_runs(nodes)))
    return subtrees


def _subtrees(nodes: DataFrame, *carried: str) -> DataFrame:
    """Gather stored ``nodes`` (tree, place, digest, in_tree) by aligned subtree, at most 512 in each."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *carried)))
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / _SUBTREE).alias("subtree"), "in_tree").agg(members.alias("members"))
    return grouped.withColumns({"level0": F.col("members.digest"), "alone": F.col("in_tree") <= _SUBTREE})


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """All stored levels of the trees, from the given nodes to the tops, which are one more level."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where(F.col("in_tree") > 1).isEmpty():
        above = _with_levels(_subtrees(levels[-1])).select(
            "tree", F.col("subtree").alias("place"), F.col(f"level{STORED_EVERY}")[0].alias("digest"),
            F.ceil(F.col("in_tree") / _SUBTREE).alias("in_tree"))
        levels.append(stage(above, "stored_level"))
    return levels


def _siblings(place: Column) -> Column:
    """Siblings left and right of the node at ``place`` in its subtree and of the nodes above it, level by level."""
    steps = []
    for k in range(STORED_EVERY):
        nodes, at = F.col(f"level{k}"), F.floor(place / FANOUT**k).cast("int")
        run = F.floor(at / FANOUT).cast("int") * FANOUT
        left = F.array_join(F.slice(nodes, run + 1, at - run), "")
        right = F.array_join(F.slice(nodes, at + 2, run + FANOUT - at - 1), "")
        is_top = F.col("alone") & (F.size(nodes) == 1)
        steps.append(F.when(~is_top, F.struct(left.alias("left"), right.alias("right"))))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def _descend(levels: list[DataFrame], tops: DataFrame, carried: tuple[str, ...], inherited: tuple[str, ...] = ()) -> DataFrame:
    """The ``path`` of siblings from every node of the lowest level, with its ``carried`` columns, to the root.

    ``tops`` (tree, place, path) continues the paths of each tree's last node; its
    ``inherited`` columns are handed down to all nodes of the tree.
    """
    above = tops
    for level in range(len(levels) - 2, -1, -1):
        kept = ("digest", *carried) if level == 0 else ()
        above = above.select(F.col("tree").alias("__tree"), F.col("place").alias("__place"), F.col("path").alias("above"), *inherited)
        same = F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("subtree") == F.col("__place"))
        nodes = F.transform("members", lambda node: F.struct(
            node["place"].alias("place"), *[node[c].alias(c) for c in kept], _siblings(node["place"] % _SUBTREE).alias("own")))
        above = _with_levels(_subtrees(levels[level], *carried if level == 0 else ())).join(above, same).select(
            "tree", "above", *inherited, F.explode(nodes).alias("node")).select(
            "tree", "node.place", *[f"node.{c}" for c in kept], *inherited, F.concat("node.own", "above").alias("path"))
    return above


@dataclasses.dataclass(frozen=True)
class Manifest:
    """Stored levels of the languages' trees (``languages``) and of the tree above them (``dataset``)."""

    languages: list[DataFrame]
    dataset: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset; None for an empty one."""
        return next((row["digest"] for row in self.dataset[-1].collect()), None)


def _leaves(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    return docs.select("lang", F.col("doc_id").cast("long").alias("doc_id"), row_digest(fields).alias("digest"))


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """Hash all ``docs`` into one tree per ``lang`` and one tree over the languages.

    Languages are ordered null first, then by their UTF-8 bytes.  Rows that are
    repeated or share an id are leaves of their own, null values have a mark of
    their own, columns outside ``fields`` are left out, and an empty table gives a
    manifest without rows.
    """
    languages = _climb(_ranked(stage(_leaves(docs, fields), "leaves")))
    by_name = Window.partitionBy(F.lit("")).orderBy(F.col("lang").asc_nulls_first())  # one row per language
    tops = languages[-1].select(F.col("tree").alias("lang"), "digest").select(
        F.lit("").alias("tree"), (F.row_number().over(by_name) - 1).cast("long").alias("place"), "digest",
        F.count("*").over(Window.partitionBy(F.lit(""))).alias("in_tree"), "lang")
    return Manifest(languages, _climb(stage(tops, "languages")))


def verify_documents(manifest: Manifest, docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check ``docs`` as they are now against the ``manifest`` of what they were.

    One row per document of the manifest: its ``leaf``, the top of its language's
    tree (``subroot``), the dataset's ``root``, the digest of all siblings on its
    path (``proof_sha256``), the root that follows from the present document and
    those siblings (``folded_root``), and whether that is the root (``verified``).

    A document that is gone has no folded root and isn't verified; one that the
    manifest doesn't know is left out.  Rows that share an id are compared in the
    order of their digests.
    """
    copies = Window.partitionBy("doc_id").orderBy("digest")
    present = _leaves(docs, fields).withColumn("copy", F.row_number().over(copies)).select(
        F.col("doc_id").alias("__id"), F.col("copy").alias("__copy"), F.col("digest").alias("present"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("copy") == F.col("__copy"))
    nodes, *upper = manifest.languages
    nodes = nodes.withColumn("copy", F.row_number().over(copies)).join(present, same, "left")

    no_siblings = F.array().cast("array<struct<left:string,right:string>>")
    root = manifest.dataset[-1].select("tree", "place", no_siblings.alias("path"))
    tops = _descend(manifest.dataset, root, ("lang",)).select(
        F.col("lang").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path")
    paths = _descend([nodes, *upper], tops, ("doc_id", "present"), ("subroot",))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    folded = F.aggregate("path", F.col("present"), lambda node, step: _digest(F.concat(step["left"], node, step["right"])))
    checked = paths.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).cast("string").alias("root"),
        _digest(siblings).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
