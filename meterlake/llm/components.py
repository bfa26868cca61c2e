"""Connected components, both distributed over an edge DataFrame and in memory for a single task's subgraph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has ``node`` and a smaller ``parent``. Each iteration links a node's other parents to its smallest one
    and points the node at its grandparent, halving path lengths. High-degree nodes are only pre-aggregated or joined
    from materialized tables, which lets adaptive query execution split the skewed partitions.
    """
    edges = stored(edges.select("node", "parent").distinct(), "edges")
    is_min_parent = F.col("parent") == F.col("root")
    while True:
        min_parents = stored(
            edges.groupBy("node").agg(F.min("parent").alias("root")), "parents"
        )
        ancestors = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        updated_edges = ancestors.select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.when(is_min_parent, F.coalesce("grandparent", "root"))
            .otherwise(F.col("root"))
            .alias("parent"),
            (~is_min_parent | F.col("grandparent").isNotNull()).alias("changed"),
        )
        edges = stored(updated_edges, "edges")
        if edges.filter("changed").isEmpty():
            return min_parents


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(n_nodes)``, given edges ``src`` to ``dst``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
