"""Skew-resistant joins that distribute hot keys across tasks.

* :func:`balanced_left_join` and :func:`balanced_join` are for two large inputs that may both have duplicate keys.
* :func:`join_groups` joins a per-key aggregate back to its detail rows.
* :func:`salted_inner_join` is for joins whose output is much larger than their input.

An inner join with duplicate keys on only one side needs none of these: adaptive query execution (AQE) handles that skew.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.digests import row_hash
from hirelake.operators.frames import filter_not_null
from hirelake.operators.sizing import is_small

HotKeys = Mapping[int | None, int]

ROWS_PER_SLICE_SETTING = "spark.hirelake.join.rowsPerSlice"

_DEFAULT_ROWS_PER_SLICE = 200_000
_SAMPLED_ROWS_PER_CANDIDATE = 16
_MAX_CANDIDATE_KEYS = 4096
_MAX_SALTED_KEYS = 256


def left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join without triggering any Spark jobs. Duplicate keys multiply rows and null keys never match.

    AQE can split a hot key on the left side of a left join, but not on the right side.
    """
    return left.join(right, key, "left")


def balanced_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on an integer key, detecting and salting hot keys. Returns the same rows as :func:`left_join`."""
    return salted_left_join(left, right, key, *find_hot_keys(left, right, key))


def balanced_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join with the same skew handling as :func:`balanced_left_join`."""
    return (
        balanced_left_join(left, right.withColumn("_found", F.lit(True)), key)
        .filter("_found")
        .drop("_found")
    )


def find_hot_keys(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[HotKeys, HotKeys]:
    """Find keys whose join output is too large for one task, and return their slice (salt bucket) counts per side.

    The product of two row counts exceeds the slice size only if one exceeds its square root. Sampling finds these
    candidates, and only they are counted exactly. Only the hottest are returned; the rest cause negligible skew.
    """
    if is_small(left) and is_small(right):
        return {}, {}
    conf = left.sparkSession.conf
    rows_per_slice = int(conf.get(ROWS_PER_SLICE_SETTING, str(_DEFAULT_ROWS_PER_SLICE)))
    max_slices = 8 * int(conf.get("spark.sql.shuffle.partitions"))
    keys_df = left.select(key, F.lit(True).alias("is_left")).union(
        filter_not_null(right, key).select(key, F.lit(False))
    )

    sample_fraction = min(_SAMPLED_ROWS_PER_CANDIDATE / math.sqrt(rows_per_slice), 1.0)
    sample_counts = keys_df.sample(sample_fraction, seed=0).groupBy(key).count()
    candidates = sample_counts.filter(
        F.col("count") > sample_fraction * math.sqrt(rows_per_slice) / 2
    ).orderBy(F.desc("count"))
    if not (candidates := [value for value, _ in candidates.take(_MAX_CANDIDATE_KEYS)]):
        return {}, {}
    counts = (
        keys_df.filter(_is_in(key, candidates))
        .groupBy(key)
        .agg(F.count_if("is_left"), F.count("*"))
        .collect()
    )
    # A small right side is broadcast, so a key causes skew only if it has multiple matches.
    min_matches = 2 if is_small(right) else 0
    key_stats = [
        (value, left_count, max(total - left_count, 1))
        for value, left_count, total in counts
        if total - left_count >= min_matches
    ]

    left_hot_keys, right_hot_keys = {}, {}
    for value, left_count, right_count in sorted(
        key_stats, key=lambda stats: -stats[1] * stats[2]
    )[:_MAX_SALTED_KEYS]:
        if (
            num_slices := min(
                math.ceil(max(left_count, 1) * right_count / rows_per_slice), max_slices
            )
        ) > 1:
            right_hot_keys[value] = min(
                max(round(math.sqrt(num_slices * right_count / max(left_count, 1))), 1),
                num_slices,
                right_count,
            )
            left_hot_keys[value] = math.ceil(num_slices / right_hot_keys[value])
    return left_hot_keys, right_hot_keys


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Left join, salting each side's hot keys into slices and replicating the other side's rows for each slice.

    The hot keys affect only partitioning, never the result, provided every key salted on the right exists there.
    """
    right = filter_not_null(right, key)
    right_hot_keys = {
        value: num_slices
        for value, num_slices in right_hot_keys.items()
        if value is not None
    }
    if not left_hot_keys and not right_hot_keys:
        return left_join(left, right, key)

    is_hot = _is_in(key, [*left_hot_keys, *right_hot_keys])
    join_keys = [key, "_left_slice", "_right_slice"]
    left_slices = _slice_count(key, left_hot_keys)
    right_slices = _slice_count(key, right_hot_keys)
    salted_left = _add_salt(
        left.filter(is_hot), "_left_slice", left_slices, "_right_slice", right_slices
    )
    salted_right = _add_salt(
        right.filter(is_hot), "_right_slice", right_slices, "_left_slice", left_slices
    )
    # An explicit partition count stops AQE from coalescing the slices because of their small input size.
    salted_left = salted_left.repartition(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), *join_keys
    )
    joined = salted_left.join(
        salted_right.withColumn("_matched", F.lit(True)), join_keys, "left"
    )
    # A key salted on the right always has matches, so a replica joined to an empty slice is not an unmatched row.
    joined = joined.filter(F.col("_matched") | (right_slices == 1)).drop(
        "_left_slice", "_right_slice", "_matched"
    )
    return left_join(left.filter(~is_hot), right.filter(~is_hot), key).unionByName(
        joined
    )


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one or a few rows per key, using null-safe equality.

    AQE splits a hot key only if both sides of the join come directly from a shuffle, and a plain join would
    reuse the partitioning of the aggregation that produced ``groups``. Null-safe keys hash differently, so this
    join stays eligible for skew optimization. Spark still broadcasts ``groups`` if it is small.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id_col: str,
    rows_per_slice: int = 256,
) -> DataFrame:
    """Inner join, salting every key's left rows into small slices by the hash of ``left_id_col``.

    A key with few bytes on each side can still produce billions of rows, which AQE cannot detect.
    """
    slice_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_slice).alias("_slices")
    )
    left = join_groups(left, slice_counts, keys).withColumn(
        "_slice", F.pmod(F.xxhash64(left_id_col), "_slices")
    )
    right = join_groups(right, slice_counts, keys).withColumn(
        "_slice", _explode_salts(F.col("_slices"))
    )
    return (
        left.drop("_slices")
        .join(right.drop("_slices"), [*keys, "_slice"])
        .drop("_slice")
    )


def _slice_count(key: str, hot_keys: HotKeys) -> Column:
    map_entries = ", ".join(
        f"{value}L, {num_slices}"
        for value, num_slices in hot_keys.items()
        if value is not None
    )
    lookup_sql = (
        f"coalesce(try_element_at(map({map_entries}), bigint(`{key}`)), 1)"
        if map_entries
        else "1"
    )
    return F.expr(f"if(`{key}` IS NULL, {hot_keys.get(None, 1)}, {lookup_sql})")


def _is_in(key: str, values: Sequence[int | None]) -> Column:
    literals = ", ".join(f"{value}L" for value in values if value is not None)
    return F.expr(
        f"if(`{key}` IS NULL, {None in values}, {f'`{key}` IN ({literals})' if literals else 'false'})"
    )


def _add_salt(
    df: DataFrame,
    salt_col: str,
    num_slices: Column,
    other_salt_col: str,
    other_num_slices: Column,
) -> DataFrame:
    """Assign salts round-robin in row-hash order within each partition, then replicate rows for the other side's salts.

    Unlike hash-based salting, this separates exact duplicates. Unlike random salting, it is deterministic when a
    task is retried, regardless of input row order.
    """
    row_index = F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()
    df = df.sortWithinPartitions(row_hash(df.columns)).withColumn(
        salt_col, (row_index % num_slices).cast("int")
    )
    return df.withColumn(other_salt_col, _explode_salts(other_num_slices))


def _explode_salts(num_slices: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_slices - 1))
