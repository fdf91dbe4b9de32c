"""An exact set similarity self-join (Jaccard) that avoids comparing every pair of sets with an item in common.

Items are ordered by ascending frequency. Two sets that share at least t items have their first k shared items
among the first ``size - t + k`` items of each (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006, as
extended by Wang, Li and Feng, 2012).

* Small sets are joined on signatures of several prefix items, so one frequent item alone generates no
  candidates. Identical sets are deduplicated before comparison.
* Large sets have too many such combinations and may not fit in a row. They are kept as one row per item and
  joined to sets of similar size on single prefix items.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.joins import join_groups, salted_inner_join
from hirelake.session import run_in_parallel
from hirelake.sources.scratch import materialize

# Number of hash buckets used to break frequency ties, which is granular enough to choose a prefix cutoff.
_TIERS = 64


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    min_similarity: Fraction,
    min_overlap: int,
    max_small_size: int = 16,
) -> DataFrame:
    """Return all pairs ``owner_a`` < ``owner_b`` that meet both thresholds, with ``shared`` and ``similarity``.

    ``df`` must contain distinct, non-null (owner, item) rows.
    """
    df = df.select(F.col(owner_col).alias("owner"), F.col(item_col).alias("item"))
    set_sizes = (
        df.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_overlap)
    )
    frequency_rank = F.col("count") * _TIERS + F.pmod(F.xxhash64("item"), F.lit(_TIERS))
    # An item with a single owner counts towards its set's size but can never be shared.
    item_ranks = (
        df.groupBy("item")
        .count()
        .filter("count > 1")
        .select("item", frequency_rank.alias("rank"))
    )
    ranked = materialize(
        join_groups(join_groups(df, set_sizes, ["owner"]), item_ranks, ["item"])
    )

    thresholds = _Thresholds(min_similarity, min_overlap)
    small_pairs, large_pairs = run_in_parallel(
        df.sparkSession,
        lambda: _find_small_set_pairs(
            ranked.filter(F.col("size") <= max_small_size), thresholds
        ),
        lambda: _find_large_set_pairs(ranked, max_small_size, thresholds),
    )
    return small_pairs.unionByName(large_pairs).select(
        F.least("owner_a", "owner_b").alias("owner_a"),
        F.greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        (F.col("shared") / F.col("united")).alias("similarity"),
    )


class _Thresholds:
    """Similarity and overlap thresholds, checked with integer arithmetic to avoid rounding errors at the boundary."""

    def __init__(self, min_similarity: Fraction, min_overlap: int):
        self.similarity = min_similarity
        self.shared = min_overlap

    def needed(self) -> Column:
        """Return the minimum overlap that a set of ``size`` items needs to match any other set."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return F.expr(
            f"greatest({self.shared}, (size * {numerator} + {denominator - 1}) DIV {denominator})"
        )

    def reached_by(self, overlap: Column) -> Column:
        numerator, denominator = self.similarity.as_integer_ratio()
        union_size = F.col("size_a") + F.col("size_b") - overlap
        return (overlap >= self.shared) & (
            overlap * denominator >= union_size * numerator
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
        matches = pairs.filter(self.reached_by(F.col("shared")))
        return matches.select(
            "owner_a",
            "owner_b",
            F.col("shared").cast("long"),
            union_size.alias("united"),
        )


def _suffix_columns(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({column: f"{column}_{suffix}" for column in columns})


def _find_small_set_pairs(ranked: DataFrame, thresholds: _Thresholds) -> DataFrame:
    sorted_items = F.sort_array(F.collect_list(F.struct("rank", "item")))["item"]
    sets = ranked.groupBy("owner", "size").agg(sorted_items.alias("items"))
    sets = sets.filter(F.size("items") >= thresholds.needed())
    representatives = sets.groupBy("size", "items").agg(F.min("owner").alias("leader"))
    sets = materialize(join_groups(sets, representatives, ["size", "items"]))
    distinct_sets = sets.filter(F.col("owner") == F.col("leader")).drop("leader")

    signatures = _build_signatures(distinct_sets, thresholds)
    signatures_a, signatures_b = (
        _suffix_columns(signatures, side, "owner", "size", "most_shared")
        for side in "ab"
    )
    candidates = (
        salted_inner_join(signatures_a, signatures_b, ["signature"], "owner_a")
        .filter(F.col("owner_a") <= F.col("owner_b"))
        .filter(thresholds.reached_by(F.least("most_shared_a", "most_shared_b")))
        .select("owner_a", "owner_b")
        .distinct()
    )
    for side in "ab":
        candidates = candidates.join(
            _suffix_columns(distinct_sets, side, "owner", "size", "items"),
            f"owner_{side}",
        )
    matches = thresholds.verified(
        candidates.withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
    )
    return _expand_to_owner_pairs(materialize(matches), sets.select("leader", "owner"))


def _build_signatures(sets: DataFrame, thresholds: _Thresholds) -> DataFrame:
    """Hash every combination of up to three prefix items that could be the first items shared with a matching set.

    ``most_shared`` is the upper bound on the total overlap in that case.
    """
    signature_length = min(thresholds.shared, 3)
    max_skipped = (F.size("items") - thresholds.needed()).cast("int")
    signatures = sets.withColumns(
        {"signature": F.lit(0).cast("long"), "place": F.lit(-1)}
    )
    for step in range(signature_length):
        signatures = signatures.withColumn(
            "place", F.explode(F.sequence(F.col("place") + 1, max_skipped + step))
        )
        signatures = signatures.withColumn(
            "signature", F.xxhash64("signature", F.get("items", "place"))
        )
    max_overlap = signature_length + F.size("items") - 1 - F.col("place")
    return signatures.select(
        "owner", "size", "signature", max_overlap.alias("most_shared")
    )


def _expand_to_owner_pairs(matches: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand matches between representatives of deduplicated sets, including self-matches, into owner pairs."""
    pairs = matches.withColumnsRenamed({"owner_a": "leader_a", "owner_b": "leader_b"})
    for side in "ab":
        pairs = salted_inner_join(
            _suffix_columns(owners, side, "leader", "owner"),
            pairs,
            [f"leader_{side}"],
            f"owner_{side}",
        )
    is_unique_pair = (F.col("leader_a") != F.col("leader_b")) | (
        F.col("owner_a") < F.col("owner_b")
    )
    return pairs.filter(is_unique_pair).drop("leader_a", "leader_b")


def _find_large_set_pairs(
    ranked: DataFrame, max_small_size: int, thresholds: _Thresholds
) -> DataFrame:
    """Find matching pairs whose larger set, ``owner_a``, has more than ``max_small_size`` items."""
    ranked = ranked.filter(
        F.col("size") > math.floor(max_small_size * thresholds.similarity)
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("owner").orderBy(F.desc("rank"))
    )
    prefix_cutoffs = (
        ranked.groupBy("owner", "size", "rank")
        .count()
        .withColumn("from_here_on", suffix_size)
        .filter(F.col("from_here_on") >= thresholds.needed())
        .groupBy("owner")
        .agg(F.max("rank").alias("last_rank"))
    )
    prefixes = materialize(
        join_groups(ranked, prefix_cutoffs, ["owner"])
        .filter(F.col("rank") <= F.col("last_rank"))
        .select("owner", "size", "item", F.length(F.bin("size")).alias("size_class"))
    )

    candidate_size_classes = F.sequence(
        F.length(F.bin(thresholds.needed())), "size_class"
    )
    prefixes_a = prefixes.filter(F.col("size") > max_small_size).withColumn(
        "size_class", F.explode(candidate_size_classes)
    )
    prefixes_a = _suffix_columns(prefixes_a, "a", "owner", "size")
    prefixes_b = _suffix_columns(prefixes, "b", "owner", "size")
    pair_columns = ["owner_a", "size_a", "owner_b", "size_b"]
    candidates = (
        salted_inner_join(prefixes_a, prefixes_b, ["item", "size_class"], "owner_a")
        .filter("size_a > size_b OR size_a = size_b AND owner_a < owner_b")
        .filter(thresholds.reached_by(F.col("size_b")))
        .select(*pair_columns)
        .distinct()
    )
    items_a, items_b = (
        _suffix_columns(ranked.select("owner", "item"), side, "owner") for side in "ab"
    )
    shared_items = candidates.join(items_b, "owner_b").join(
        items_a, ["owner_a", "item"]
    )
    return thresholds.verified(
        shared_items.groupBy(*pair_columns).agg(F.count("*").alias("shared"))
    )
