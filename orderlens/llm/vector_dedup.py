"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within them.

Every vector has the cell of its nearest centroid as its home and is a guest in cells it lies close
to. Two unit vectors with cosine ``t`` are at most ``sqrt(2 - 2t)`` apart, so of two such vectors on
either side of the plane between two cells, one lies within half that distance of the plane. Guests
from that close make the search complete: no link is missed, whatever the centroids are.

Equal vectors are compared once. The home vectors and the guests of a cell are cut into blocks, and a
group compares two of them: home with home, or home with guests. So its memory is bounded, however many
vectors one cell has. A group returns for each vector the number of its links and the
least id that links within the group reach, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.session import staged

THRESHOLD = 0.95
# Vectors for each cell, about, and the most cells (centroids are sent to every task).
CELL_VECTORS = 1000
MOST_CELLS = 1024
# The centroids are fitted on this many vectors for each cell, at most.
SAMPLE_PER_CELL = 50
ITERATIONS = 10
# Vectors in each of the two blocks that a group compares, about.
BLOCK_VECTORS = 4000
PRODUCT_ROWS = 256


def unit_rows(vectors: list | np.ndarray) -> np.ndarray:
    x = np.array(vectors, np.float64)
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int) -> np.ndarray:
    """Unit centroids of unit vectors; a cell that loses its vectors keeps its centroid."""
    centroids = x[np.random.default_rng(3).choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (x @ centroids.T).argmax(axis=1), x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def cells_near(x: np.ndarray, centroids: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and whether it lies within ``reach`` of each other cell."""
    products = x @ centroids.T
    home = products.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    near = products[np.arange(len(x)), home][:, None] - products <= reach * apart[home] + 1e-9
    near[np.arange(len(x)), home] = False
    return home, near


def least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the least one that the links (``a``, ``b``) reach."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if np.array_equal(least, before):
            return least


def _compare(threshold: float, centroids: np.ndarray, reach: float):
    def run(group: pa.Table) -> pa.Table:
        cell, first, second = (group.column(c)[0].as_py() for c in ("cell", "first", "second"))
        group = group.sort_by("id")
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        homes, blocks = group.column("home").to_numpy(), group.column("block").to_numpy()
        x = unit_rows(group.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        own, others = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
        links, least = np.zeros(len(x), np.int64), np.arange(len(x))
        for start in range(0, len(own), PRODUCT_ROWS):
            mine = own[start : start + PRODUCT_ROWS]
            linked = x[mine] @ x[others].T >= threshold
            if first == second:
                linked &= mine[:, None] < others
            else:
                # A pair of two cells counts in the lower one's, unless only the other has a guest.
                _, near = cells_near(x[mine], centroids, reach)
                linked &= (homes[others] == cell) | (cell < homes[others]) | ~near[:, homes[others]]
            links[mine] += linked @ copies[others]
            links[others] += copies[mine] @ linked
            i, j = np.nonzero(linked)
            if len(i):
                least = least_reachable(len(x), np.concatenate([mine[i], np.arange(len(x))]), np.concatenate([others[j], least]))
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "least": ids[least[found]]})

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD, reach: float | None = None) -> DataFrame:
    """Per row: ``id_col``, ``n_links`` (rows linked to it), ``component_id`` and ``kept``.

    Vectors of equal length are linked when their cosine in double precision is ``threshold`` or
    more. The component is the smallest id that links reach, the row's own included, and that row
    is kept. A vector that is null, empty, zero or has a null or non-finite component has no links,
    nor has a row without an id, which has no component and is kept. By default no link is missed;
    a smaller ``reach`` (distance from a cell's border at which vectors are its guests) compares
    fewer vectors of very large tables and may miss links across borders.
    """
    reach = math.sqrt(2 - 2 * threshold) / 2 if reach is None else reach
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.when(finite, v).alias("v"))
    classes = rows.where("id is not null and v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = staged(classes, "vector_dedup")

    edges, links = [], []
    for length, n in classes.groupBy(F.size("v")).count().orderBy("count").collect():
        same = classes.where(F.size("v") == length)
        cells = max(1, min(MOST_CELLS, n // CELL_VECTORS))
        sample = same.orderBy(F.xxhash64("id")).limit(cells * SAMPLE_PER_CELL).select("v").collect()
        centroids = spherical_kmeans(unit_rows([r.v for r in sample]), cells)

        def place(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    home, near = cells_near(unit_rows(batch.column("v").to_pylist()), centroids, reach)
                    guest_in = pa.array([np.flatnonzero(r).tolist() for r in near], pa.list_(pa.int64()))
                    yield pa.record_batch(
                        [batch.column("id"), batch.column("copies"), batch.column("v"), pa.array(home), guest_in], ["id", "copies", "v", "home", "guest_in"]
                    )

        placed = staged(same.select("id", "copies", "v").mapInArrow(place, "id long, copies long, v array<double>, home long, guest_in array<long>"), "vector_dedup")

        def blocks_of(vectors_in: DataFrame) -> list[int]:
            counts = dict(vectors_in.groupBy("cell").count().collect())
            return [math.ceil(counts.get(c, 0) / BLOCK_VECTORS) for c in range(cells)]

        home_blocks = blocks_of(placed.select(F.col("home").alias("cell")))
        guest_blocks = blocks_of(placed.select(F.explode("guest_in").alias("cell")))
        at_home = placed.select("id", "copies", "v", "home", F.col("home").alias("cell"), F.lit(False).alias("guest"))
        as_guest = placed.select("id", "copies", "v", "home", F.explode("guest_in").alias("cell"), F.lit(True).alias("guest"))
        n_home, n_guest = (F.array(*(F.lit(n).cast("bigint") for n in counts))[F.col("cell").cast("int")] for counts in (home_blocks, guest_blocks))
        # The blocks of guests are numbered after those of the home vectors.
        block = F.when(F.col("guest"), n_home + F.pmod(F.xxhash64("id"), n_guest)).otherwise(F.pmod(F.xxhash64("id"), n_home))
        # A home block meets all blocks of the cell, one of guests only the home blocks.
        last = F.when(F.col("guest"), n_home).otherwise(n_home + n_guest) - 1
        meeting = at_home.unionAll(as_guest).where(n_home > 0).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
        meeting = meeting.select("id", "copies", "v", "home", "cell", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
        found = staged(meeting.groupBy("cell", "first", "second").applyInArrow(_compare(threshold, centroids, reach), "id long, links long, least long"), "vector_dedup")
        links.append(found.groupBy("id").agg(F.sum("links").alias("links")))
        edges.append(found.select(F.col("id").alias("a"), F.col("least").alias("b")))

    if not edges:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    all_edges, all_links = edges[0], links[0]
    for more_edges, more_links in zip(edges[1:], links[1:]):
        all_edges, all_links = all_edges.unionAll(more_edges), all_links.unionAll(more_links)
    groups = connected_components(all_edges)
    classes = classes.join(all_links, "id", "left").join(groups, "id", "left")
    classes = classes.select(F.col("v").alias("w"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("found"))
    result = rows.join(classes, (F.col("v") == F.col("w")) & F.col("id").isNotNull(), "left")
    component = F.coalesce("found", "id")
    return result.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
