"""Nearest neighbours by inner product, through stable projections and kd-trees.

Vectors are lengthened by one coordinate so that the largest inner product is
the smallest distance, and projected onto a few random normal directions.  The
squared projected distance, divided by the squared true one, then follows a
chi-square distribution.  A kd-tree over the projections yields candidates by
rising projected distance; each is verified on the original vectors, until a
vector near enough to matter would, with the wanted confidence, have been seen.

A coarse kd-tree, fitted on a bounded sample, deals all rows into cells.  A
query is first searched in its own cell.  The distances found there tell which
other cells the stopping test leaves open, and only those are searched.

A task holds a bounded number of rows and queries: a cell with more rows than that is
searched in parts, and its queries come in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.sources.staging import stage

NEAREST = 20
PROJECTIONS = 24
CONFIDENCE = 0.9
#: Rows wanted per cell, and cells at most: beyond them cells have several parts.
CELL_ROWS = 10_000
MOST_CELLS = 1_000
#: Rows the coarse tree is fitted on.
SAMPLE_ROWS = 20_000
#: Rows and queries that one task holds at most, up to the evenness of a hash.
PART_ROWS, BLOCK_QUERIES = 20_000, 5_000
LEAF_ROWS = 512

_FOUND = "query_id long, vec_id long, score double"


class Boxes(NamedTuple):
    """Boxes in the projected space."""

    low: np.ndarray
    high: np.ndarray

    def apart(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to each box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


class Cells(NamedTuple):
    """The leaves of a coarse kd-tree; every point lies in exactly one.

    ``nodes`` has a row per node: the direction that is cut and the nodes below and above
    the cut, or -1 and the leaf's number.
    """

    boxes: Boxes
    nodes: np.ndarray
    cuts: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        """Each point's cell, found by walking down the tree."""
        at = np.zeros(len(points), dtype=np.int64)
        inner = np.flatnonzero(self.nodes[at, 0] >= 0)
        while len(inner):
            axis, below, above = self.nodes[at[inner]].T
            at[inner] = np.where(points[inner, axis] >= self.cuts[at[inner]], above, below)
            inner = inner[self.nodes[at[inner], 0] >= 0]
        return self.nodes[at, 1]


def chi_square_quantile(probability: float, freedom: int) -> float:
    """By the cube-root approximation of Wilson and Hilferty."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(probability) * math.sqrt(spread)) ** 3


def split_cells(points: np.ndarray, cells: int) -> Cells:
    """Cells with nearly equal numbers of ``points``, halved along their widest direction.

    Equal points can't be parted, so a direction without spread is never cut.
    """
    free = np.full(points.shape[1], np.inf)
    nodes, cuts = [[-1, 0, 0]], [0.0]
    waiting = [(-len(points), 0, points, -free, free)]
    leaves = []
    while waiting:
        _, node, inside, low, high = heapq.heappop(waiting)
        axis = int(np.argmax(inside.var(axis=0))) if len(inside) > 1 else 0
        cut = float(np.median(inside[:, axis])) if len(inside) > 1 else 0.0
        right = inside[:, axis] >= cut
        if len(waiting) + len(leaves) + 1 >= cells or right.all() or not right.any():
            nodes[node] = [-1, len(leaves), 0]
            leaves.append((low, high))
            continue
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = cut
        nodes[node], cuts[node] = [axis, len(nodes), len(nodes) + 1], cut
        for part, *box in ((inside[~right], low, left_high), (inside[right], right_low, high)):
            heapq.heappush(waiting, (-len(part), len(nodes), part, *box))
            nodes.append([-1, 0, 0])
            cuts.append(0.0)
    return Cells(Boxes(*map(np.array, zip(*leaves))), np.array(nodes), np.array(cuts))


class ProjectedTree:
    """The kd-tree of one cell: leaves of neighbouring points with their bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray):
        order, self.bounds, waiting = [], [0], [np.arange(len(ids))]
        while waiting:
            rows = waiting.pop()
            if len(rows) > LEAF_ROWS:
                values = points[rows, int(np.argmax(points[rows].var(axis=0)))]
                rows = rows[np.argsort(values, kind="stable")]
                waiting += [rows[len(rows) // 2 :], rows[: len(rows) // 2]]
                continue
            order.append(rows)
            self.bounds.append(self.bounds[-1] + len(rows))
        rows = np.concatenate(order)
        self.ids, self.vectors, self.points = ids[rows], np.ascontiguousarray(vectors[rows]), points[rows]
        leaves = [self.points[a:b] for a, b in zip(self.bounds, self.bounds[1:])]
        self.boxes = Boxes(np.array([leaf.min(axis=0) for leaf in leaves]), np.array([leaf.max(axis=0) for leaf in leaves]))
        self.squares = (self.points * self.points).sum(axis=1)

    def search(
        self, query_id: int, query: np.ndarray, point: np.ndarray, nearest: int, limit: float, far: float, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``nearest`` verified rows, best first, ties by id.

        ``far`` turns a score into the squared distance far - reach * score, and
        ``limit`` is the quantile that the projected squared distance may reach.
        """
        ids, scores, radius, worst = self.ids[:0], np.empty(0), np.inf, -np.inf
        apart, square = self.boxes.apart(point), point @ point
        for leaf in np.argsort(apart, kind="stable"):
            if apart[leaf] > limit * radius:
                break
            part = slice(self.bounds[leaf], self.bounds[leaf + 1])
            projected = self.squares[part] - 2 * (self.points[part] @ point) + square
            close = self.bounds[leaf] + np.flatnonzero(projected <= limit * radius + 1e-9)
            close = close[self.vectors[close] @ query >= worst - 1e-9]
            close = close[self.ids[close] != query_id]
            if not len(close):
                continue
            # Summed row by row, so that equal vectors have equal scores.
            ids = np.concatenate([ids, self.ids[close]])
            scores = np.concatenate([scores, (self.vectors[close] * query).sum(axis=1)])
            best = np.lexsort((ids, -scores))[:nearest]
            ids, scores = ids[best], scores[best]
            if len(ids) == nearest:
                worst = scores[-1]
                radius = max(0.0, far - reach * worst) + 1e-9
        return ids, scores


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows that can be compared.

    Left out are null vectors, vectors of zeros or with a null or non-finite
    component, rows without an id, and vectors whose length isn't the most
    common one.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where("vec_id is not null and embedding is not null")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    return rows.where(F.size("embedding") == (sizes[0]["size"] if sizes else 0))


def nearest_neighbours(vectors: DataFrame, is_query, nearest: int = NEAREST, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``nearest`` other rows with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  The result has ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the inner product of the original vectors in double precision;
    ties go to the smaller ``vec_id``.

    - Rows that ``usable_vectors`` leaves out take no part.
    - Fewer candidates than ``nearest`` are all returned; one row alone finds none.
    - Equal vectors are candidates of their own; rows that repeat an id count once.
    - Other columns are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = stage(usable_vectors(vectors), "vectors")
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    facts = rows.agg(F.count("*").alias("n"), F.max(norm).alias("longest"), F.max(F.size("embedding")).alias("size")).first()
    total, longest, size = facts["n"], facts["longest"] or 1.0, facts["size"] or 1
    directions = np.random.default_rng(0).standard_normal((size + 1, PROJECTIONS))
    limit = chi_square_quantile(confidence, PROJECTIONS)

    def project(batch: np.ndarray, query: bool) -> np.ndarray:
        squares = (batch * batch).sum(axis=1)
        if query:
            return (batch * np.sqrt(longest / squares)[:, None]) @ directions[:-1]
        return np.column_stack([batch, np.sqrt(np.maximum(0, longest - squares))]) @ directions

    sampled = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1e6 * min(1.0, SAMPLE_ROWS / max(total, 1)))
    sample = np.array([row[0] for row in sampled.select("embedding").collect()] or np.ones((1, size)))
    cells = split_cells(project(sample, False), min(MOST_CELLS, max(1, math.ceil(total / CELL_ROWS))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = project(np.stack(batch.column(1).to_numpy(zero_copy_only=False)), False) if len(batch) else []
            inside = cells.of(points) if len(batch) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(inside)], ["vec_id", "embedding", "cell"])

    dealt = rows.mapInArrow(deal, "vec_id long, embedding array<double>, cell long")
    dealt = stage(dealt, "dealt_vectors")
    # One row per cell: in how many parts it is searched.
    parts = stage(dealt.groupBy("cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")), "cell_parts")

    def search(key: tuple, own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            own = own.drop_duplicates("vec_id")
            base, queries = np.stack(own["embedding"]), np.stack(asked["query"])
            tree = ProjectedTree(own["vec_id"].to_numpy(), base, project(base, False))
            for query_id, query, point in zip(asked["query_id"], queries, project(queries, True)):
                reach = 2 * math.sqrt(longest / (query * query).sum())
                ids, scores = tree.search(query_id, query, point, nearest, limit, 2 * longest, reach)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def searched(asked: DataFrame) -> DataFrame:
        """Results of ``asked`` (vec_id, embedding, cell): each block of queries meets each part of its cell."""
        blocks = asked.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
        sizes = parts.join(blocks, "cell")
        rows = dealt.join(sizes, "cell").select(
            "vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        queries = asked.join(sizes, "cell").select(
            F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.col("cell").alias("of_cell"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_part"),
            F.pmod(F.xxhash64("vec_id", F.lit(1)), "blocks").cast("int").alias("of_block"))
        return rows.groupBy("cell", "part", "block").cogroup(queries.groupBy("of_cell", "of_part", "of_block")).applyInPandas(search, _FOUND)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)

    queries = dealt.where(is_query).select("vec_id", "embedding", "cell")
    near = stage(searched(queries), "near_home")
    reached = best(near).groupBy("query_id").agg(F.min("score").alias("worst"), F.count("*").alias("n"))

    def open_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"vec_id": [], "embedding": [], "cell": []}
            for query_id, embedding, home, worst, n in zip(*(column.to_pylist() for column in batch.columns)):
                query = np.array([embedding])
                reach = 2 * math.sqrt(longest / (query * query).sum())
                radius = max(0.0, 2 * longest - reach * worst) + 1e-9 if n == nearest else np.inf
                for cell in np.flatnonzero(cells.boxes.apart(project(query, True)[0]) <= limit * radius).tolist():
                    if cell != home:
                        rows["vec_id"].append(query_id)
                        rows["embedding"].append(embedding)
                        rows["cell"].append(cell)
            yield pa.RecordBatch.from_pydict(
                rows, pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64())), ("cell", pa.int64())])
            )

    known = queries.join(reached.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    further = stage(known.mapInArrow(open_cells, "vec_id long, embedding array<double>, cell long"), "open_cells")
    return best(near.unionByName(searched(further))).select("query_id", "rank", "vec_id", "score")


def neighbour_report(vectors: DataFrame) -> DataFrame:
    """The 20 nearest others of every row whose ``vec_id`` is divisible by 20."""
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
