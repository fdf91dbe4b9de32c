"""Near-duplicate detection with SimHash (Charikar, 2002) and the pigeonring principle (Qin and Xiao, 2018).

The 64 bits are split into a ring of m segments. If two fingerprints differ in at most t bits, there is a starting
segment from which *every* chain of l consecutive segments differs in at most l * t / m bits. This is used twice:

* Candidate generation: a short chain has at most one differing bit, so all but one of its segments match. The
  matching segments form the key by which Spark buckets candidates; for t = 3 there are 24 keys of 32 bits.
* Pruning: a candidate pair is checked along its chain and dropped as soon as it exceeds the distance threshold.
  The full Hamming distance is computed only for the remaining pairs.

Fingerprints are deduplicated before the search. A large bucket is split into tiles across many tasks, and each task
returns a spanning forest instead of every edge it finds. If tiling would replicate each member too many times, the
bucket is first split into sub-buckets by its unmasked bits. For t = 3 that leaves 12 bits, so at most 4,096 members:
the work per fingerprint is bounded regardless of the number of near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm import ragged
from hirelake.llm.batches import Columns, annotate, map_arrow_partitions
from hirelake.llm.groups import explode_range, to_star_edges, with_component_id
from hirelake.operators.joins import join_groups
from hirelake.operators.sizing import limit_output_files
from hirelake.sources.scratch import materialize

_BITS = 64
_SUB_BUCKET_PARTS = 8
_BUCKET_KEYS = ["table", "mask", "key"]
_HASH_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. ``tile_size`` limits how much of a bucket a task handles and never affects the result."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    tile_size: int = 1024

    def fingerprint(self, text: bytes) -> int:
        """Return a signed integer with the bits that are set in over half of the text's XXH64 shingle hashes.

        Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts.
        A text with too few words forms a single shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)
        )
        bit_counts = np.zeros(_BITS, np.int64)
        n_hashes = 0
        while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), ">u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, _BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            n_hashes += len(batch)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_hashes).tobytes(), "big", signed=True
        )


class Ring:
    """Pigeonring filter holding the segment masks and the distance threshold for each chain length."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < _BITS // 2:
            raise ValueError(f"max_distance must lie between 0 and {_BITS // 2 - 1}")
        self.max_distance = max_distance
        self._size = 2 * (max_distance + 1)
        bounds = [_BITS * segment // self._size for segment in range(self._size + 1)]
        masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
        self._masks = np.array(masks * 2, np.uint64)
        self._budgets = [
            length * max_distance // self._size for length in range(1, self._size)
        ]

    def keys(self) -> list[tuple[int, int]]:
        """Return (chain start segment, signed mask) pairs. Near duplicates match under at least one mask."""
        steps = [step for step, threshold in enumerate(self._budgets) if threshold <= 1]
        excludable_steps = [step for step in steps if self._budgets[step]] or [None]
        return [
            (
                start,
                int(
                    self._masks[[start + step for step in steps if step != excluded]]
                    .sum()
                    .view(np.int64)
                ),
            )
            for start in range(self._size)
            for excluded in excludable_steps
        ]

    def finer_masks(self, mask: int) -> list[int]:
        """Return wider masks such that near duplicates matching under ``mask`` match under at least one of them."""
        unmasked_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
        parts = np.array(
            [
                sum(unmasked_bits[part::_SUB_BUCKET_PARTS])
                for part in range(_SUB_BUCKET_PARTS)
            ],
            np.uint64,
        ).view(np.int64)
        return [
            int(~sum(excluded))
            for excluded in combinations(
                parts, min(self.max_distance, _SUB_BUCKET_PARTS)
            )
        ]

    def survivors(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chain from its start segment is within the threshold at every length."""
        indices = np.arange(len(diff_bits))
        distances = np.zeros(len(diff_bits), np.uint8)
        for step, threshold in enumerate(self._budgets):
            distances += np.bitwise_count(
                diff_bits[indices] & self._masks[starts[indices] + step]
            )
            indices = indices[distances <= threshold]
            distances = distances[distances <= threshold]
        return indices


def find_near_duplicate_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits; no such pair is missed. Null, empty
    and blank texts share fingerprint 0. Duplicate rows are preserved. ``component_id`` is null only if every id in
    the group is null. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = _compute_fingerprints(documents.select("doc_id", "text"), simhash)
    return join_groups(
        fingerprints,
        _classes(fingerprints, "doc_id", simhash).drop("doc_id"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row with the minimum id from each :func:`find_near_duplicate_groups` group, with all columns.

    This also holds for duplicate rows, duplicate ids and null ids. The texts are shuffled at most once.
    """
    identity = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = _compute_fingerprints(
        documents.select(identity.alias("identity"), "text"), simhash
    )
    components = _classes(fingerprints, "identity", simhash)
    # Use the same string key for both steps so that deduplication reuses the join's partitioning.
    canonical_keys = components.filter(
        F.col("identity") == F.col("component_id")
    ).select(F.to_json("identity").alias("key"))
    keyed_rows = documents.select(
        F.to_json(identity).alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_rows.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def build_fingerprint_edges(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Build edges ``(a, b)`` between distinct fingerprints, with the same connectivity as all near-duplicate pairs."""
    ring = Ring(simhash.max_distance)
    starts, masks = zip(*ring.keys())

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in batches:
            forest = np.empty(0, np.int64), np.empty(0, np.int64)
            for first, second, table_ids in _iter_candidate_pairs(tiles):
                diff_bits = (first ^ second).view(np.uint64)
                matches = ring.survivors(diff_bits, np.take(starts, table_ids))
                matches = matches[
                    np.bitwise_count(diff_bits[matches]) <= ring.max_distance
                ]
                forest = to_star_edges(
                    np.append(forest[0], first[matches]),
                    np.append(forest[1], second[matches]),
                )
            yield forest

    exploded_masks = F.posexplode(F.expr(_masks_to_sql(list(masks)))).alias(
        "table", "mask"
    )
    members, largest_bucket_size = _find_bucket_collisions(
        fingerprints.select("fingerprint", exploded_masks)
    )
    sub_bucket_masks = [ring.finer_masks(mask) for mask in masks]
    if largest_bucket_size > (
        skew_threshold := simhash.tile_size * len(sub_bucket_masks[0])
    ):
        skewed = members.filter(F.col("count") > skew_threshold).withColumn(
            "mask", F.explode(F.expr(f"{_masks_to_sql(sub_bucket_masks)}[table]"))
        )
        members = members.filter(F.col("count") <= skew_threshold).union(
            _find_bucket_collisions(skewed)[0]
        )
    return map_arrow_partitions(
        _split_into_tiles(members, simhash.tile_size), find_edges, "a BIGINT, b BIGINT"
    )


def _compute_fingerprints(texts: DataFrame, simhash: SimHash) -> DataFrame:
    def fingerprint_batch(batch: pa.StringArray) -> Columns:
        return [
            [simhash.fingerprint(text) for text in batch.cast(pa.binary()).to_pylist()]
        ]

    return materialize(
        annotate(texts, fingerprint_batch, "fingerprint BIGINT").drop("text")
    )


def _classes(fingerprints: DataFrame, id_column: str, simhash: SimHash) -> DataFrame:
    """Return each distinct fingerprint with its minimum id and the minimum id of its connected component."""
    distinct = materialize(
        limit_output_files(
            fingerprints.groupBy("fingerprint").agg(F.min(id_column).alias(id_column))
        )
    )
    return with_component_id(
        distinct, "fingerprint", id_column, build_fingerprint_edges(distinct, simhash)
    )


def _masks_to_sql(masks: list | int) -> str:
    return (
        f"array({', '.join(map(_masks_to_sql, masks))})"
        if isinstance(masks, list)
        else f"{masks}L"
    )


def _find_bucket_collisions(fingerprints: DataFrame) -> tuple[DataFrame, int]:
    """Return fingerprints sharing a bucket under their ``mask``, with the bucket's ``count``, and the maximum count."""
    keyed = fingerprints.select(
        "table",
        "mask",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
        "fingerprint",
    )
    bucket_counts = materialize(
        limit_output_files(
            keyed.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > 1)
        )
    )
    return (
        keyed.join(bucket_counts, _BUCKET_KEYS),
        bucket_counts.agg(F.max("count")).first()[0] or 0,
    )


def _split_into_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each bucket into blocks. A tile holds two blocks, or one block and an empty ``second``."""
    members = members.withColumn("blocks", F.ceil(F.col("count") / tile_size))
    members = members.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    members = members.withColumn("other", explode_range("blocks"))
    is_first = F.col("own") <= F.col("other")
    tiles = members.groupBy(
        *_BUCKET_KEYS, F.least("own", "other"), F.greatest("own", "other")
    ).agg(
        F.collect_list(F.when(is_first, F.col("fingerprint"))).alias("first"),
        F.collect_list(F.when(~is_first, F.col("fingerprint"))).alias("second"),
    )
    return tiles.select("table", "first", "second")


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the tiles' candidate pairs and the table id of each pair, in batches of bounded size."""
    first_values, second_values = (
        tiles[side].flatten().to_numpy() for side in ("first", "second")
    )
    first_offsets, second_offsets = (
        ragged.offsets_from_sizes(tiles[side].value_lengths().to_numpy())
        for side in ("first", "second")
    )
    values = np.concatenate([first_values, second_values])
    tile_ids = ragged.segment_ids(first_offsets)
    table_ids = tiles["table"].to_numpy()[tile_ids]
    # Pair each member with the whole second block or, if that is empty, with the later members of its own block.
    is_self_join = (np.diff(second_offsets) == 0)[tile_ids]
    starts = np.where(
        is_self_join,
        np.arange(len(first_values)) + 1,
        len(first_values) + second_offsets[tile_ids],
    )
    pair_counts = (
        np.where(
            is_self_join,
            first_offsets[tile_ids + 1],
            len(first_values) + second_offsets[tile_ids + 1],
        )
        - starts
    )
    for batch in ragged.bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
        candidates = values[ragged.concat_ranges(starts[batch], pair_counts[batch])]
        yield first_values[batch].repeat(pair_counts[batch]), candidates, table_ids[
            batch
        ].repeat(pair_counts[batch])
