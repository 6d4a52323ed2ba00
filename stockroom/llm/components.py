"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.staging import discard, saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of `edges` (a long, b long) with the smallest vertex it reaches.

    Returns (id, component) for every vertex that has an edge to another one. Each round first hangs
    every vertex's larger neighbours on its smallest one, then does the same among the smaller
    neighbours, until each component is a star around its smallest vertex. Rows never outnumber the
    edges, whatever a component's size. Null ends and loops are ignored; repeated edges count once.
    """
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _is_stars(links):
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        before, links = links, saved(small.union(lowest).distinct())
        discard(before)
    centres = links.select(F.col("b").alias("id")).distinct()
    return links.toDF("id", "component").union(centres.select("id", F.col("id").alias("component")))


def _is_stars(links: DataFrame) -> bool:
    ends = links.select(F.col("a").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def hook(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the trees of positions i[k] and j[k] in the forest `root`; the lower position stays root."""
    while len(i):
        i, j = find(root, i), find(root, j)
        apart = i != j
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))


def find(root: np.ndarray, i: np.ndarray) -> np.ndarray:
    while True:
        up = root[i]
        if np.array_equal(up, i):
            return i
        i = up
