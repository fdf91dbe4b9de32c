"""Cluster near duplicates into connected components without enumerating all pairs in a component."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.components import connected_components
from hirelake.operators.joins import join_groups


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with one edge from its minimum node to each of its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    is_leaf = parents != np.arange(len(nodes))
    return nodes[parents[is_leaf]], nodes[is_leaf]


def with_component_id(
    nodes: DataFrame, node_col: str, id_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component_id`` to distinct nodes: the minimum ``id_col`` among nodes connected by ``edges`` ``(a, b)``."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    min_ids = (
        nodes.join(components, node_col)
        .groupBy("component")
        .agg(F.min(id_col).alias("component_id"))
    )
    labels = join_groups(components, min_ids, ["component"]).drop("component")
    return nodes.join(labels, node_col, "left").withColumn(
        "component_id", F.coalesce("component_id", id_col)
    )


def explode_range(count: Column | str) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``."""
    return F.explode(
        F.sequence(F.lit(0), (F.col(count) if isinstance(count, str) else count) - 1)
    )
