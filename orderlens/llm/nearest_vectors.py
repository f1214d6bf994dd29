"""Approximate nearest neighbours by inner product: few random projections, a kd-tree over them, and a
stopping test that says when enough neighbours were verified.

1. Vectors are scaled to length one at most and get one more component that makes their length one.
   The largest inner product with a query is then the smallest distance to it.
2. ``PROJECTIONS`` Gaussian (2-stable) projections: the squared distance of two projected vectors over
   that of the vectors themselves follows a chi-square distribution.
3. The upper levels of a kd-tree, fitted to a sample, cut the projected vectors into parts, each
   with a lower tree of its own. A query visits buckets of these in the order of their projected
   distance and verifies the vectors in them, until a vector as near as the worst it keeps would lie
   beyond the next bucket with a chance of less than ``1 - FOUND_CHANCE``.

A query first searches the part it falls into; what it finds there says which other parts it has to
visit. Of equal vectors only as many are indexed as a result can hold, so copies cost nothing more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import staged

# Even, so that the chi-square distribution has a closed form.
PROJECTIONS = 8
# Chance that a neighbour just as near as the last one kept is not lost by stopping. Nearer ones, and those
# that share a bucket with others, are lost more rarely: of 20 neighbours among vectors without any
# clusters, the hardest case, 99 in 100 are found.
FOUND_CHANCE = 0.5
# Vectors and queries that meet in one task, about; parts of the upper tree are sized by the first.
PART_VECTORS = 8192
PART_QUERIES = 4096
# The upper tree is fitted to this many vectors for each part, and has at most so many parts; larger
# parts are searched in several tasks.
SAMPLE_PER_PART = 64
MOST_PARTS = 4096
BUCKET_VECTORS = 64
# Buckets that a query visits between two tests, at first.
FIRST_BUCKETS = 4


def chi_square_bound(chance: float, degrees: int = PROJECTIONS) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with ``chance``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(degrees // 2))
        low, high = (x, high) if above > 1 - chance else (low, x)
    return high


@dataclass
class Space:
    """Projections of scaled vectors."""

    scale: float
    waves: np.ndarray

    def of_vectors(self, x: np.ndarray) -> np.ndarray:
        scaled = x / self.scale
        filled = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return scaled @ self.waves[:-1] + filled[:, None] * self.waves[-1]

    def of_queries(self, q: np.ndarray) -> np.ndarray:
        return unit_rows(q) @ self.waves[:-1]


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class UpperTree:
    """Median cuts in heap order: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    axes: np.ndarray
    values: np.ndarray

    @staticmethod
    def fit(points: np.ndarray, levels: int) -> UpperTree:
        axes, values, held = [], [], [points]
        for _ in range(levels):
            halves = []
            for part in held:
                axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
                value = float(np.median(part[:, axis])) if len(part) else 0.0
                axes.append(axis)
                values.append(value)
                halves += [part[part[:, axis] <= value], part[part[:, axis] > value]]
            held = halves
        return UpperTree(np.array(axes, np.int64), np.array(values))

    def part_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range((len(self.axes) + 1).bit_length() - 1):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.values[node])
        return node - len(self.axes)

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """The lower and upper bounds of every part on every axis."""
        low, high = np.full((1, PROJECTIONS), -np.inf), np.full((1, PROJECTIONS), np.inf)
        start = 0
        while start < len(self.axes):
            nodes = np.arange(len(low))
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            axes, values = self.axes[start + nodes], self.values[start + nodes]
            high[2 * nodes, axes] = values
            low[2 * nodes + 1, axes] = values
            start += len(nodes)
        return low, high


def gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The squared distance of each point to each box."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - p, p - high[:, axis]), 0) ** 2
    return total


def _buckets(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the points in a kd-tree and where its buckets begin (one entry more)."""
    waiting, order, begins = [np.arange(len(points))], [], [0]
    while waiting:
        part = waiting.pop()
        if len(part) <= BUCKET_VECTORS:
            order.append(part)
            begins.append(begins[-1] + len(part))
            continue
        axis = int(np.ptp(points[part], axis=0).argmax())
        part = part[np.argpartition(points[part, axis], len(part) // 2)]
        waiting += [part[len(part) // 2 :], part[: len(part) // 2]]
    return np.concatenate(order), np.array(begins)


def search(space: Space, ids: np.ndarray, x: np.ndarray, q: np.ndarray, worst: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries (by position), ids and inner products of the nearest vectors found for each query,
    ``most`` at most. ``worst`` has the lowest inner product that is of use to each query."""
    points = space.of_vectors(x)
    order, begins = _buckets(points)
    ids, x, points = ids[order], x[order], points[order]
    gap = gaps(space.of_queries(q), np.minimum.reduceat(points, begins[:-1]), np.maximum.reduceat(points, begins[:-1]))
    near = np.argsort(gap, axis=1, kind="stable")
    lengths = np.linalg.norm(q, axis=1) * space.scale
    bound, worst = chi_square_bound(FOUND_CHANCE), worst.copy()
    found_query, found_at, found_score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    at, width = 0, FIRST_BUCKETS
    while at < near.shape[1]:
        ahead = near[:, at : at + width]
        distance = np.maximum(2 - 2 * worst / lengths, 0)
        query, column = np.nonzero(np.take_along_axis(gap, ahead, axis=1) <= bound * distance[:, None] + 1e-9)
        if not len(query):
            break
        bucket = ahead[query, column]
        by_bucket = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[by_bucket], prepend=-1, append=-1))
        pairs = [(found_query, found_at)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            own, first, last = query[by_bucket[a:b]], begins[bucket[by_bucket[a]]], begins[bucket[by_bucket[a]] + 1]
            # A little below the limit: a product's last digits depend on the shape of the matrices.
            i, j = np.nonzero(q[own] @ x[first:last].T >= (worst[own] - 1e-12 * np.abs(lengths[own]))[:, None])
            pairs.append((own[i], first + j))
        new_query, new_at = (np.concatenate(p) for p in zip(*pairs[1:]))
        found_query, found_at = np.concatenate([found_query, new_query]), np.concatenate([found_at, new_at])
        found_score = np.concatenate([found_score, (q[new_query] * x[new_at]).sum(axis=1)])
        ranked = np.lexsort((ids[found_at], -found_score, found_query))
        first = np.searchsorted(found_query[ranked], np.arange(len(q)))
        ranked = ranked[np.arange(len(ranked)) - first[found_query[ranked]] < most]
        found_query, found_at, found_score = found_query[ranked], found_at[ranked], found_score[ranked]
        full = np.flatnonzero(np.diff(np.searchsorted(found_query, np.arange(len(q) + 1))) == most)
        worst[full] = np.maximum(worst[full], found_score[np.searchsorted(found_query, full, "right") - 1])
        at, width = at + width, 2 * width
    return found_query, ids[found_at], found_score


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _search_group(space: Space, most: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        is_query = group.column("is_query").to_numpy()
        rows, queries = group.filter(pa.array(~is_query)), group.filter(pa.array(is_query))
        if not rows.num_rows or not queries.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query, ids, score = search(space, rows.column("id").to_numpy(), _matrix(rows.column("v")), _matrix(queries.column("v")), queries.column("worst").to_numpy(), most)
        return pa.table({"query": queries.column("id").to_numpy()[query], "id": ids, "score": score})

    return run


def _best(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _of_length(points: DataFrame, queries: DataFrame, n: int, length: int, most: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of the vectors found for each distinct query vector."""
    largest = points.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c))), F.max(F.array_max(F.transform("v", lambda c: F.abs(c).cast("double"))))).first()
    # A norm whose square overflows is bounded by the largest component.
    scale = float(largest[0]) if math.isfinite(largest[0]) and largest[0] > 0 else float(largest[1]) * math.sqrt(length)
    space = Space(scale * (1 + 1e-9), np.random.default_rng(19).normal(size=(length + 1, PROJECTIONS)))
    levels = min(math.ceil(math.log2(max(1, n / PART_VECTORS))), int(math.log2(MOST_PARTS)))
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE_PER_PART << levels).select("v").toArrow() if levels else None
    tree = UpperTree.fit(space.of_vectors(_matrix(sample.column("v"))), levels) if levels else UpperTree(np.zeros(0, np.int64), np.zeros(0))
    low, high = tree.boxes()
    bound = chi_square_bound(FOUND_CHANCE)

    def vector_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([*batch.columns, pa.array(tree.part_of(space.of_vectors(_matrix(batch.column("v")))))], [*batch.schema.names, "part"])

    def query_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The part that holds each query, or those beside it that can hold a nearer vector than ``worst``."""
        for batch in batches:
            if not batch.num_rows:
                continue
            q, worst = _matrix(batch.column("v")), batch.column("worst").to_numpy()
            home, projected = tree.part_of(space.of_queries(q)), space.of_queries(q)
            searched = batch.column("searched").to_numpy(zero_copy_only=False)
            distance = np.maximum(2 - 2 * worst / (np.linalg.norm(q, axis=1) * space.scale), 0)
            wanted = searched[:, None] & (gaps(projected, low, high) <= bound * distance[:, None] + 1e-9)
            wanted[np.arange(len(q)), home] = ~searched
            parts = pa.array([np.flatnonzero(row).tolist() for row in wanted], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("id"), batch.column("v"), batch.column("worst"), parts], ["id", "v", "worst", "parts"])

    kind = points.schema["v"].dataType.simpleString()
    indexed = staged(points.mapInArrow(vector_parts, f"id long, v {kind}, part long"), "nearest_vectors")
    slices = F.greatest(F.lit(1), F.ceil(F.col("n") / PART_VECTORS)).alias("slices")
    sizes = indexed.groupBy("part").agg(F.count("*").alias("n")).select("part", slices)

    def searched(asked: DataFrame) -> DataFrame:
        """Search vectors and queries part by part, in groups of bounded size."""
        sent = staged(asked.mapInArrow(query_parts, f"id long, v {kind}, worst double, parts array<long>"), "nearest_vectors")
        sent = sent.select("id", "v", "worst", F.explode("parts").alias("part"))
        blocks = sent.groupBy("part").agg(F.ceil(F.count("*") / PART_QUERIES).alias("blocks"))
        plan = F.broadcast(sizes.join(blocks, "part"))

        def numbers(count: str) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

        def block_of(count: str) -> Column:
            return F.pmod(F.xxhash64("id"), F.col(count))

        rows = indexed.join(plan, "part").select("id", "v", F.lit(0.0).alias("worst"), F.lit(False).alias("is_query"), "part", block_of("slices").alias("slice"), numbers("blocks").alias("block"))
        asking = sent.join(plan, "part").select("id", "v", "worst", F.lit(True).alias("is_query"), "part", numbers("slices").alias("slice"), block_of("blocks").alias("block"))
        return rows.unionAll(asking).groupBy("part", "slice", "block").applyInArrow(_search_group(space, most), "query long, id long, score double")

    nothing = F.lit(float("-inf"))
    at_home = staged(searched(queries.select("id", "v", nothing.alias("worst"), F.lit(False).alias("searched"))), "nearest_vectors")
    if not levels:
        return at_home
    reached = _best(at_home, most).where(F.col("rank") == most).select(F.col("query").alias("id"), F.col("score").alias("worst"))
    again = queries.join(reached, "id", "left").select("id", "v", F.coalesce("worst", nothing).alias("worst"), F.lit(True).alias("searched"))
    return at_home.unionAll(searched(again))


def nearest_vectors(vectors: DataFrame, is_query: Column, most: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``most`` rows nearest to each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Queries are the rows for which ``is_query``, a condition on ``id_col``, holds; candidates are all
    other rows, queries included. ``score`` is the inner product in double precision; of equal ones
    the smaller id comes first. Rows that share no length with a query are no candidates for it. A
    vector that is null, empty, zero or has a null or non-finite component, and a row without an id,
    take no part.
    """
    element = F.col(vector_col)
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    v = element.cast(kind)
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.when(usable, v).alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = staged(rows.where("id is not null and v is not null"), "nearest_vectors")
    # A result holds at most ``most`` copies of a vector, and one more may be the query itself.
    copies = Window.partitionBy("v").orderBy("id")
    points = staged(rows.select("id", "v", F.row_number().over(copies).alias("copy")).where(F.col("copy") <= most + 1).drop("copy"), "nearest_vectors")
    asked = rows.where("is_query").groupBy("v").agg(F.min("id").alias("id"))
    asked = staged(asked.select("id", "v"), "nearest_vectors")

    found = None
    for length, n in points.groupBy(F.size("v")).count().orderBy("count").collect():
        same = F.size("v") == length
        part = _of_length(points.where(same), asked.where(same), n, length, most + 1)
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = rows.select(F.col("id").alias("query"), "id", F.lit(0.0).alias("score")).limit(0)
    best = _best(found, most + 1).select(F.col("query").alias("asked"), F.col("id").alias("found"), "score")
    members = rows.where("is_query").select(F.col("id").alias("query"), "v").join(asked.select(F.col("id").alias("asked"), F.col("v").alias("w")), F.col("v") == F.col("w"))
    result = members.select("query", "asked").join(best, "asked").where("found <> query").select("query", F.col("found").alias("id"), "score")
    return _best(result, most).select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
