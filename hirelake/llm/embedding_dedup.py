"""Near-duplicate detection for embeddings, using an inverted file index with product quantisation (IVF-PQ).

Every distinct vector is *indexed* in its nearest inverted list and acts as a *query* against the few nearest lists
that it probes. The search has two passes:

1. Candidate selection: indexed vectors are shuffled to their list in full, queries only as PQ codes. Distances are
   approximated with lookup tables, and any vector that might have a match in the list becomes a candidate.
2. Reranking: only the candidates are shuffled to the list in full and compared by exact cosine similarity.

Each code carries its quantisation error, so the first pass never prunes a true match. A match is missed only if
neither vector probes the other's list; :func:`measure_recall` measures how often that happens.

Large lists are split into tiles to spread them across tasks. A tile returns its candidates, or a match count per
vector and a spanning forest, but never the full set of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hirelake.llm import ragged
from hirelake.llm.batches import (
    Columns,
    bounded_sample,
    map_arrow_partitions,
    to_matrix,
    prepare_session,
)
from hirelake.llm.groups import explode_range, to_star_edges, with_component_id
from hirelake.llm.product_quantiser import ProductQuantiser
from hirelake.operators.frames import empty_frame, union_all
from hirelake.operators.joins import join_groups
from hirelake.operators.sizing import limit_output_files
from hirelake.sources.scratch import materialize

_MATCHES_SCHEMA = "node BIGINT, partners BIGINT, reaches BIGINT"
_CANDIDATES_SCHEMA = "list INT, node BIGINT, is_visitor BOOLEAN"
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_RESIDENTS_AT_ONCE, _VISITORS_AT_ONCE = 256, 2048
_SAMPLE_PER_LIST, _LEAST_SAMPLE = 16, 8192
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the IVF-PQ index.

    An index of n vectors has about ``lists_per_root * sqrt(n)`` lists, capped to allow 16 sample vectors per list.
    The quantiser is fitted on a sample of at most ``max_sample_values`` components, which also bounds its size.
    A tile holds about ``lookup_tile_size`` indexed vectors during candidate selection and ``tile_size`` during
    reranking. Neither tile size affects the result.
    """

    probes: int = 16
    lists_per_root: float = 1.0
    subspace_width: int = 4
    max_sample_values: int = 1 << 25
    lookup_tile_size: int = 8192
    tile_size: int = 512


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster rows whose ``embedding`` values have a double-precision cosine similarity of at least ``threshold``.

    Returns each row's integer ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has that id).

    Vectors that are null, empty or zero, or have a null or non-finite component, never match. Rows without an id
    never match and are not kept. Only vectors of the same dimension are compared. Identical vectors, including
    duplicate rows, are searched once and match each other. Other columns are ignored, and empty input gives an
    empty result.
    """
    vectors = _with_valid_vectors(embeddings)
    distinct_vectors = _deduplicate_vectors(vectors)
    matches = materialize(_search_neighbours(distinct_vectors, threshold, settings))

    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    edges = matches.filter(F.col("reaches").isNotNull()).selectExpr(
        "node AS a", "reaches AS b"
    )
    groups = with_component_id(distinct_vectors, "node", "least_id", edges).join(
        match_counts, "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    groups = groups.select(*_DIGEST_COLUMNS, "component_id", n_links.alias("n_links"))
    result = join_groups(
        _with_digest(vectors).drop("vector"), groups, _DIGEST_COLUMNS, "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = 0.95,
    query_modulus: int = 50,
    tile_size: int = 2048,
) -> float:
    """Return the fraction of true matches found in ``groups``, for rows whose id is divisible by ``query_modulus``.

    The ground truth is a tiled brute-force comparison of those rows with all rows. Recall is 1 if there are no true
    matches.
    """
    prepare_session(embeddings)
    vectors = (
        _with_valid_vectors(embeddings)
        .dropna()
        .select("vec_id", "vector", F.size("vector").alias("list"))
    )
    is_query = F.col("vec_id") % query_modulus == 0

    def count_matches(tile: pa.Table) -> pa.Table:
        indexed, queries = _split_indexed_and_queries(tile)
        if not (indexed.num_rows and queries.num_rows):
            return pa.table({"links": [0]})
        ids_differ = (
            indexed["vec_id"].to_numpy()[:, None] != queries["vec_id"].to_numpy()
        )
        return pa.table(
            {
                "links": [
                    np.sum(
                        ids_differ
                        & (
                            _cosine_similarities(
                                _to_scaled_matrix(indexed), _to_scaled_matrix(queries)
                            )
                            >= threshold
                        )
                    )
                ]
            }
        )

    tiles = _group_into_tiles(
        _union_indexed_and_queries(vectors, vectors.filter(is_query)),
        "vec_id",
        tile_size,
        2 * tile_size,
    )
    n_true_matches = (
        tiles.applyInArrow(count_matches, "links BIGINT").agg(F.sum("links")).first()[0]
    )
    return (
        groups.filter(is_query).agg(F.sum("n_links")).first()[0] / n_true_matches
        if n_true_matches
        else 1.0
    )


def _with_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector``, setting the vector to null if it is invalid or the id is missing."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.select(
        F.col("vec_id").cast("bigint"), F.when(is_valid, vector).alias("vector")
    )


def _with_digest(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of ``vector`` as a join key, to avoid shuffling full vectors in the join."""
    return df.withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS}
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors and assign each a ``node`` id, materialized so that ids are stable across task retries."""
    distinct_vectors = (
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    )
    return materialize(
        _with_digest(distinct_vectors).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _search_neighbours(
    distinct_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return, per tile and node, the number of matching rows and the node's spanning-forest edge, if any."""
    spark = distinct_vectors.sparkSession
    matches = [empty_frame(spark, _MATCHES_SCHEMA)]
    for dim, n_vectors in (
        distinct_vectors.groupBy(F.size("vector")).count().filter("count > 1").collect()
    ):
        vectors = distinct_vectors.filter(F.size("vector") == dim).select(
            "node", "copies", "vector"
        )
        quantiser = spark.sparkContext.broadcast(
            _fit_quantiser(vectors, dim, n_vectors, settings)
        )
        index = materialize(_build_index(vectors, quantiser, settings.probes))
        candidates = materialize(
            limit_output_files(
                _select_candidates(index, quantiser, threshold, settings)
            )
        )
        matches.append(_rerank(index, candidates, threshold, settings.tile_size))
    return union_all(matches)


def _fit_quantiser(
    vectors: DataFrame, dim: int, n_vectors: int, settings: IndexSettings
) -> ProductQuantiser:
    max_sample_size = max(settings.max_sample_values // dim, _SAMPLE_PER_LIST)
    n_lists = min(
        math.ceil(settings.lists_per_root * math.sqrt(n_vectors)),
        max_sample_size // _SAMPLE_PER_LIST,
    )
    sample_size = min(max(n_lists * _SAMPLE_PER_LIST, _LEAST_SAMPLE), max_sample_size)
    sample = bounded_sample(vectors.select("vector"), sample_size, "vector").toArrow()
    return ProductQuantiser.fit(
        _l2_normalise(_to_scaled_matrix(sample)), n_lists, settings.subspace_width
    )


def _build_index(vectors: DataFrame, quantiser: Broadcast, n_probes: int) -> DataFrame:
    """Add each vector's ``probes`` (list ids, assigned list first), PQ ``code`` and quantisation ``error``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            unit_vectors = _l2_normalise(_to_scaled_matrix(batch))
            list_ids = quantiser.value.nearest_lists(unit_vectors, n_probes)
            codes, errors = quantiser.value.encode(unit_vectors, list_ids[:, 0])
            yield [
                *batch.columns,
                _to_list_array(list_ids),
                _to_list_array(codes.view(np.int8)),
                errors,
            ]

    schema = vectors.schema.toDDL()
    return map_arrow_partitions(
        vectors,
        encode,
        f"{schema}, probes ARRAY<INT>, code ARRAY<TINYINT>, error FLOAT",
    )


def _select_candidates(
    index: DataFrame, quantiser: Broadcast, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return the indexed and query vectors of each list whose PQ distances do not rule out a match in that list."""
    radius = math.sqrt(max(2 - 2 * threshold, 0)) + _ROUNDING_TOLERANCE

    def find_candidate_pairs(
        indexed: pa.Table, queries: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        codes = to_matrix(queries["code"], len(quantiser.value.codebooks)).view(
            np.uint8
        )
        squared_distances = quantiser.value.squared_distances(
            codes, queries["home"].to_numpy(), _l2_normalise(_to_scaled_matrix(indexed))
        )
        max_squared_distances = (
            np.square(radius + queries["error"].to_numpy()) + _ROUNDING_TOLERANCE
        )
        return _deduplicate_pairs(
            indexed, queries, squared_distances.T <= max_squared_distances
        )

    def filter_tile(tile: pa.Table) -> pa.Table:
        indexed, queries = _split_indexed_and_queries(tile)
        is_candidate = np.zeros(tile.num_rows, bool)
        block_starts = range(0, indexed.num_rows, _RESIDENTS_AT_ONCE), range(
            0, queries.num_rows, _VISITORS_AT_ONCE
        )
        for indexed_start, query_start in product(*block_starts):
            indexed_pos, query_pos = find_candidate_pairs(
                indexed.slice(indexed_start, _RESIDENTS_AT_ONCE),
                queries.slice(query_start, _VISITORS_AT_ONCE),
            )
            is_candidate[indexed_start + indexed_pos] = is_candidate[
                indexed.num_rows + query_start + query_pos
            ] = True
        return (
            pa.concat_tables([indexed, queries])
            .select(["list", "node", "is_visitor"])
            .filter(is_candidate)
        )

    list_entries = _union_indexed_and_queries(
        index.select("node", "vector", "probes", _assigned_list().alias("list")),
        index.select(
            "node",
            "code",
            "error",
            _assigned_list().alias("home"),
            F.explode("probes").alias("list"),
        ),
    )
    tiles = _group_into_tiles(
        list_entries,
        "node",
        settings.lookup_tile_size,
        settings.lookup_tile_size * settings.probes,
    )
    return tiles.applyInArrow(filter_tile, _CANDIDATES_SCHEMA).distinct()


def _rerank(
    index: DataFrame, candidates: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Compute the matches for :func:`_search_neighbours` by exact cosine similarity among each list's candidates."""

    def rerank_tile(tile: pa.Table) -> pa.Table:
        indexed, queries = _split_indexed_and_queries(tile)
        indexed_pos = query_pos = np.empty(0, int)
        if indexed.num_rows and queries.num_rows:
            is_match = (
                _cosine_similarities(
                    _to_scaled_matrix(indexed), _to_scaled_matrix(queries)
                )
                >= threshold
            )
            indexed_pos, query_pos = _deduplicate_pairs(indexed, queries, is_match)
        endpoints = np.concatenate(
            [
                indexed["node"].to_numpy()[indexed_pos],
                queries["node"].to_numpy()[query_pos],
            ]
        )
        neighbour_copies = np.concatenate(
            [
                queries["copies"].to_numpy()[query_pos],
                indexed["copies"].to_numpy()[indexed_pos],
            ]
        )
        counts = pa.table({"node": endpoints, "copies": neighbour_copies}).group_by(
            "node", use_threads=False
        )
        counts = counts.aggregate([("copies", "sum")]).rename_columns(
            {"copies_sum": "partners"}
        )
        roots, nodes = to_star_edges(
            endpoints[: len(indexed_pos)], endpoints[len(indexed_pos) :]
        )
        return counts.append_column(
            "reaches",
            pa.array(roots).take(pc.index_in(counts["node"], pa.array(nodes))),
        )

    candidate_vectors = index.select(
        "node", "copies", "vector", "probes", _assigned_list().alias("home")
    ).join(candidates, "node")
    return _group_into_tiles(
        materialize(candidate_vectors), "node", tile_size, 2 * tile_size
    ).applyInArrow(rerank_tile, _MATCHES_SCHEMA)


def _deduplicate_pairs(
    indexed: pa.Table, queries: pa.Table, is_match: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of matching indexed vectors (rows) and queries (columns), deduplicated across lists.

    If two vectors probe each other's list, only the pair whose query has the lower node id is kept.
    """
    indexed_pos, query_pos = np.nonzero(is_match)
    probes = to_matrix(indexed["probes"], len(indexed["probes"][0]))
    is_mutual = (
        probes[indexed_pos] == queries["home"].to_numpy()[query_pos, None]
    ).any(axis=1)
    keep_mask = ~is_mutual | (
        queries["node"].to_numpy()[query_pos] < indexed["node"].to_numpy()[indexed_pos]
    )
    return indexed_pos[keep_mask], query_pos[keep_mask]


def _group_into_tiles(
    df: DataFrame, key_col: str, indexed_per_tile: int, queries_per_tile: int
) -> GroupedData:
    """Split each ``list`` into tiles so that every pair of an indexed vector and a query occurs in exactly one.

    Rows are assigned by hash, so a tile may slightly exceed the given sizes.
    """

    def count_blocks(condition: Column, block_size: int) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / block_size), F.lit(1))

    is_query = F.col("is_visitor")
    height = F.col("height")
    width = F.col("width")
    grid_shapes = df.groupBy("list").agg(
        count_blocks(~is_query, indexed_per_tile).alias("height"),
        count_blocks(is_query, queries_per_tile).alias("width"),
    )
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    df = df.join(F.broadcast(grid_shapes), "list")
    df = df.withColumn(
        "other", explode_range(F.when(is_query, height).otherwise(width))
    )
    own_block = F.pmod(F.xxhash64(key_col), F.when(is_query, width).otherwise(height))
    other_block = F.col("other")
    tile_id = F.when(is_query, other_block * width + own_block).otherwise(
        own_block * width + other_block
    )
    return (
        df.withColumn("tile", tile_id)
        .drop("other", "height", "width")
        .groupBy("list", "tile")
    )


def _assigned_list() -> Column:
    return F.col("probes")[0]


def _union_indexed_and_queries(indexed: DataFrame, queries: DataFrame) -> DataFrame:
    return union_all(
        [
            indexed.withColumn("is_visitor", F.lit(False)),
            queries.withColumn("is_visitor", F.lit(True)),
        ]
    )


def _split_indexed_and_queries(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(pc.invert(tile["is_visitor"])), tile.filter(tile["is_visitor"])


def _to_scaled_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two to avoid overflow and underflow when squared."""
    vectors = to_matrix(table["vector"], len(table["vector"][0])).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    return ragged.to_list_array(
        values.ravel(), np.arange(len(values) + 1) * values.shape[1]
    )
