"""Connected components of a distributed graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderlens.session import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest node among it and its neighbours.

    Edges run from the larger node ``u`` to the smaller ``v``, so only a ``v`` that has a smaller
    neighbour itself changes anything; the edges of a hub that is its component's smallest node
    stay as they are.
    """
    least = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
    return edges.join(least, "v", "left").select("u", F.coalesce("m", "v").alias("v"), F.col("m").isNotNull().alias("moved"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them, and drop repeated edges.

    The neighbours pass by in order, so no group of them is held in memory.
    """
    near = Window.partitionBy("u").orderBy("v", F.col("moved").desc())
    seen = edges.select("u", "v", "moved", F.first("v").over(near).alias("m"), F.lag("v").over(near).alias("before"))
    first = F.col("v") == F.col("m")
    return seen.where("before is null or before <> v").select(
        F.when(first, F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"), (~first | F.col("moved")).alias("moved")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (columns ``a``, ``b``) that are not the smallest of their component,
    each with that smallest node: columns ``id`` and ``component``.

    A node joined to nothing smaller is not returned; it is its own component. Links with a null
    end and links of a node to itself are ignored. Every pair of steps is written to the shared
    folder, which cuts the lineage; only the number of changed edges comes to the driver.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    moved = True
    while moved:
        changes = Observation()
        edges = _small_star(_large_star(edges)).observe(changes, F.count_if("moved").alias("moved"))
        edges = staged(edges, "components").select("u", "v")
        moved = changes.get["moved"]
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
