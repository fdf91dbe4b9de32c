"""Key lookups on large tables that avoid a full table scan."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.joins import join_groups
from hirelake.operators.sizing import is_small

_MAX_BUCKETS = 4096
_MAX_RANGES = 32
_SIEVE_WORDS = 1 << 19


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose integer ``key`` occurs in ``keys_df``, which is read twice. Matching is null-safe.

    A few range predicates covering the keys are pushed down to the scan. IDs increase over time and merged files are
    sorted, so Parquet statistics skip nearly all other files, even if one key is years older than the rest.
    """
    return join_groups(
        df.filter(_build_range_predicate(keys_df, key)),
        keys_df.select(key).distinct(),
        [key],
        "semi",
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of :func:`filter_by_keys` plus some false positives, without shuffling ``df``."""
    df = df.filter(_build_range_predicate(keys_df, key))
    return df if is_small(df) else _apply_bloom_filter(df, keys_df, [key], "semi")


def exclude_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose ``keys`` are not in ``excluded_df``, shuffling only possible matches. Matching is null-safe."""
    if is_small(df):
        return join_groups(df, excluded_df, keys, "anti")
    unmatched, candidates = (
        _apply_bloom_filter(df, excluded_df, keys, how) for how in ("anti", "semi")
    )
    return unmatched.unionByName(join_groups(candidates, excluded_df, keys, "anti"))


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Return rows whose keys may occur in ``keys_df`` (``semi``), or definitely do not (``anti``).

    Each key sets two bits in one word of a Bloom filter. Unlike the keys, the filter is always small enough to broadcast.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = key_hash.bitwiseAND(_SIEVE_WORDS - 1)
    first_bit, second_bit = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    )
    one = F.lit(1).cast("long")
    mask = F.call_function("shiftleft", one, first_bit).bitwiseOR(
        F.call_function("shiftleft", one, second_bit)
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _build_range_predicate(keys_df: DataFrame, key: str) -> str:
    """Build a SQL predicate that covers all keys and excludes the widest gaps between them."""
    for shift in range(8, 64, 8):
        bucket_bounds = keys_df.groupBy(
            F.shiftright(F.col(key).cast("long"), shift)
        ).agg(F.min(key), F.max(key))
        if (
            len(buckets := bucket_bounds.limit(_MAX_BUCKETS + 1).collect())
            <= _MAX_BUCKETS
        ):
            break
    ranges = sorted((low, high) for _, low, high in buckets if low is not None)
    gaps = sorted(
        ((prev_range[1], next_range[0]) for prev_range, next_range in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    inner_bounds = [bound for gap in sorted(gaps[: _MAX_RANGES - 1]) for bound in gap]
    bounds = [ranges[0][0], *inner_bounds, ranges[-1][1]] if ranges else []
    predicates = [
        f"`{key}` >= {low}L AND `{key}` <= {high}L"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return " OR ".join(
        [*predicates, f"`{key}` IS NULL" if len(ranges) < len(buckets) else "false"]
    )
