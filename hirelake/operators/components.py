"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.joins import join_groups
from hirelake.operators.sizing import limit_output_files
from hirelake.sources.scratch import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected by edges ``(a, b)``, with its ``component`` label.

    Each iteration merges every node into its minimum neighbour under some ordering and keeps the edges between the
    merged nodes. A new hash ordering shrinks any graph by a constant factor on average, so a path of n nodes needs
    about log n iterations, each cheaper than the last. Every ordering is used twice, so hubs formed in one iteration
    absorb their neighbours in the next. The first ordering is by node ID, which contracts a star centred on its
    lowest node in one iteration. Neighbours are only aggregated, never collected into adjacency lists.
    """
    mappings = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    while edge_count:
        mapping = _find_min_neighbours(edges, seed=len(mappings) // 2)
        mappings.append(mapping)
        edges, edge_count = materialize_with_count(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    components = mappings.pop() if mappings else _find_min_neighbours(edges, seed=0)
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return materialize(limit_output_files(components))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return limit_output_files(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, ordered by seeded hash (or by ID for seed 0)."""
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
            for endpoint in "ab"
        )
    )
    min_neighbour = F.min(min_endpoint)["id"] if seed else F.min("a")
    return (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(min_neighbour.alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    new_labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_into")
    )
    return (
        join_groups(df, new_labels, [column], "left")
        .withColumn(column, F.coalesce("_into", column))
        .drop("_into")
    )
