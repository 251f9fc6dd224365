"""Nearest vectors by cosine, found through a few stable projections.

Vectors are projected on a few random Gaussian directions. The squared length
of a projected difference, over that of the difference itself, then follows a
chi-square distribution (Sun et al., "SRS", 2014). Projected points are
indexed by a kd-tree. For each query they are taken in the order of their
projected distance and verified on the original vectors, until the
distribution says that a nearer one is unlikely to follow.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from carledger.llm.common import staged
from carledger.session import ship_package

PROJECTIONS = 8
LEAF_ROWS = 64
CELL_ROWS = 20_000
RESULT = "query_id long, rank int, vec_id long, score double"


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, confidence: float = 0.98,
            sample_rows: int = 50_000) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, but for the query itself.

    Both tables have ``vec_id`` and ``embedding``; the queries are rows of
    ``vectors``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the cosine of the original vectors in double precision; equal
    scores go by the smaller ``vec_id``. Vectors that are null, zero or hold a
    null or non-finite component take no part, nor do those of another length
    than most. A query has fewer rows only if there are fewer candidates.

    ``confidence`` is the chance that a vector nearer than the ``k`` found
    would have been seen. The space is cut into cells by a kd-tree fitted on
    about ``sample_rows`` vectors; every vector is indexed in its cell. A query
    is first answered in its own cell, which bounds how far it must look, and
    then in the cells that reach into that bound. Of equal vectors only the
    ``k`` + 1 with the smallest ids can be results, so no more are indexed, and
    equal queries are answered once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = _usable(vectors)
    size = usable.agg(F.mode(F.size("embedding"))).first()[0]
    usable = usable.where(F.size("embedding") == size)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = staged(usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1), "neighbour-points")
    count = points.count()
    if not count:
        return spark.createDataFrame([], RESULT)

    first = points.where("copy = 1").select("embedding", F.col("vec_id").alias("group_id"))
    asked = usable.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").join(first, "embedding")
    asked = staged(asked.select("vec_id", "group_id", "embedding"), "neighbour-queries")
    groups = asked.dropDuplicates(["group_id"]).select("group_id", "embedding")

    sample = points.select("embedding").sample(min(1.0, sample_rows / count), seed=1).toArrow().column(0)
    depth = max(0, math.ceil(math.log2(count / CELL_ROWS)))
    tree = spark.sparkContext.broadcast(Tree(project(unit(matrix(sample.combine_chunks(), size))), depth))
    reach = chi_square_quantile(confidence)

    cells = _assign(points.select("vec_id", "embedding", F.lit(None).cast("double").alias("bound")), tree, size)
    home = staged(_search(cells, _assign(groups.withColumn("bound", F.lit(4.0)), tree, size), k, reach, size), "neighbour-home")
    near = home.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("best"))
    bound = F.when(F.size("best") > k, 2 - 2 * F.col("best")[k]).otherwise(4.0)
    wider = groups.join(near, groups.group_id == near.query_id, "left").select(
        "group_id", "embedding", F.coalesce(bound, F.lit(4.0)).alias("bound"))
    found = home.union(_search(cells, _assign(wider, tree, size, reach), k, reach, size))
    ranked = found.groupBy("query_id").agg(
        F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("asked_id")), 1, k)
    return (asked.select(F.col("vec_id").alias("asked_id"), "group_id").join(ranked, F.col("group_id") == F.col("query_id"))
            .select(F.col("asked_id").alias("query_id"), F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")))


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def project(rows: np.ndarray) -> np.ndarray:
    """Coordinates along the same random Gaussian directions for vectors of one length."""
    return rows @ np.random.default_rng(0).standard_normal((rows.shape[1], PROJECTIONS))


def chi_square_quantile(confidence: float) -> float:
    """Where the chi-square distribution with an even number of degrees reaches ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(PROJECTIONS // 2))
        low, high = (x, high) if below < confidence else (low, x)
    return high


class Tree:
    """A kd-tree of equal depth. Node i has the children 2i + 1 and 2i + 2; its lowest nodes are cells."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis, self.cut = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1)
        members = [points]
        for node in range(2 ** depth - 1):
            rows = members[node]
            members[node] = None
            if len(rows):
                self.axis[node] = np.ptp(rows, axis=0).argmax()
                self.cut[node] = np.median(rows[:, self.axis[node]])
            right = rows[:, self.axis[node]] > self.cut[node]
            members += [rows[~right], rows[right]]

    def cell(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def cells_within(self, points: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of point and cell whose squared distance is at most the point's limit."""
        pairs, todo = [], [(0, np.arange(len(points)), np.zeros(points.shape))]
        while todo:
            node, rows, gaps = todo.pop()
            if not len(rows):
                continue
            if node >= len(self.axis):
                pairs.append((rows, np.full(len(rows), node - len(self.axis))))
                continue
            axis = self.axis[node]
            beyond = points[rows, axis] - self.cut[node]
            for child, outside in ((2 * node + 1, beyond > 0), (2 * node + 2, beyond <= 0)):
                gap = gaps.copy()
                gap[outside, axis] = np.maximum(gap[outside, axis], np.abs(beyond[outside]))
                reached = (gap * gap).sum(axis=1) <= limit[rows]
                todo.append((child, rows[reached], gap[reached]))
        rows, cells = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        return rows, cells


def _assign(rows: DataFrame, tree, size: int, reach: float | None = None) -> DataFrame:
    """Each row with its cell, or, given ``reach``, with every other cell it must be compared with."""
    def run(batches):
        for batch in batches:
            points = project(unit(matrix(batch.column(1), size)))
            home = tree.value.cell(points)
            if reach is None:
                yield pa.RecordBatch.from_arrays([pa.array(home), *batch.columns], names)
                continue
            row, cell = tree.value.cells_within(points, reach * batch.column(2).to_numpy() + 1e-9)
            away = cell != home[row]
            part = batch.take(pa.array(row[away]))
            yield pa.RecordBatch.from_arrays([pa.array(cell[away]), *part.columns], names)

    names = ["cell", "id", "embedding", "bound"]
    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.mapInArrow(run, f"cell long, id long, embedding {kind}, bound double")


def _search(points: DataFrame, queries: DataFrame, k: int, reach: float, size: int) -> DataFrame:
    """The ``k`` + 1 nearest of the points in each query's cell, as ``query_id``, ``vec_id`` and ``score``.

    A task holds the points of one cell at a time; queries stream past them.
    """
    def run(batches):
        cell, parts, index = None, [], None
        for batch in batches:
            cells, ids, bounds = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 3))
            vectors, asked = unit(matrix(batch.column(2), size)), ~np.isnan(bounds.astype(float))
            edges = np.flatnonzero((np.diff(cells) != 0) | (np.diff(asked.astype(int)) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(cells)]):
                if a == b:
                    continue
                if cells[a] != cell:
                    cell, parts, index = cells[a], [], None
                if not asked[a]:
                    parts.append((ids[a:b], vectors[a:b]))
                elif parts:
                    index = index or Cell(*map(np.concatenate, zip(*parts)))
                    hits = [index.nearest(v, limit, k + 1, reach) for v, limit in zip(vectors[a:b], bounds[a:b])]
                    found, scores = (np.concatenate(x) for x in zip(*hits))
                    query = np.repeat(ids[a:b], [len(h[0]) for h in hits])
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(scores)], names)

    names = ["query_id", "vec_id", "score"]
    rows = points.union(queries).repartition("cell").sortWithinPartitions("cell", F.col("bound").isNotNull())
    return rows.mapInArrow(run, "query_id long, vec_id long, score double")


class Cell:
    """The points of one cell, in the order of a kd-tree's leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = project(vectors)
        leaf = Tree(points, max(0, math.ceil(math.log2(len(ids) / LEAF_ROWS)))).cell(points)
        order = np.argsort(leaf, kind="stable")
        self.ids, self.vectors, points = ids[order], vectors[order], points[order]
        self.first = np.flatnonzero(np.diff(leaf[order], prepend=-1))
        self.last = np.append(self.first[1:], len(ids))
        self.low, self.high = np.minimum.reduceat(points, self.first), np.maximum.reduceat(points, self.first)

    def nearest(self, query: np.ndarray, bound: float, wanted: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Verify leaves by projected distance, twice as many each time, until the test holds.

        ``bound`` is a squared distance within which enough points are known.
        """
        at = project(query[None])[0]
        gap = np.maximum(0, np.maximum(self.low - at, at - self.high))
        gap = (gap * gap).sum(axis=1)
        order = np.argsort(gap)
        rows, scores, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 2
        while done < len(order) and gap[order[done]] <= reach * bound + 1e-9:
            leaves = order[done:done + step]
            new = np.concatenate([np.arange(self.first[i], self.last[i]) for i in leaves])
            rows, scores = np.append(rows, new), np.append(scores, self.vectors[new] @ query)
            done, step = done + step, 2 * step
            if len(rows) > wanted:
                least = np.partition(scores, -wanted)[-wanted]
                keep = scores >= least - 1e-12
                rows, scores = rows[keep], scores[keep]
                bound = min(bound, 2 - 2 * least)
        scores = (self.vectors[rows] * query).sum(axis=1)
        best = np.lexsort((self.ids[rows], -scores))[:wanted]
        return self.ids[rows[best]], scores[best]
