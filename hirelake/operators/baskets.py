"""Market basket analysis. The input is non-null ``(owner, item)`` rows; duplicates are ignored."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import empty_frame
from hirelake.operators.joins import join_groups
from hirelake.sources.scratch import materialize, materialize_with_count

_FIRST_ITEMS_PER_BLOCK = 64


def build_weighted_baskets(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Return each distinct basket as sorted ``items``, with the number of ``owners`` that have exactly that basket."""
    baskets = df.groupBy(owner_col).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )
    return baskets.groupBy("items").agg(F.count("*").alias("owners"))


def count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Count the ``owners`` of each co-occurring pair ``item_a`` < ``item_b`` in weighted baskets.

    Cost scales with the number of distinct baskets, not owners or rows. Every generated pair appears in the
    output, so basket length is bounded by roughly the square root of twice the output row count. Long baskets
    are still split into blocks and distributed across tasks.
    """
    block_starts = F.sequence(F.lit(1), F.size("items"), F.lit(_FIRST_ITEMS_PER_BLOCK))
    blocks = baskets.withColumn("start", F.explode(block_starts))
    blocks = blocks.repartition(
        baskets.sparkSession.sparkContext.defaultParallelism, "items", "start"
    )
    first_items = F.slice("items", "start", _FIRST_ITEMS_PER_BLOCK)
    later_items = F.slice(
        "items", F.col("start") + F.col("offset") + 1, F.size("items")
    )
    return (
        blocks.select("*", F.posexplode(first_items).alias("offset", "item_a"))
        .withColumn("item_b", F.explode(later_items))
        .groupBy("item_a", "item_b")
        .agg(F.sum("owners").alias("owners"))
    )


def find_frequent_itemsets(
    df: DataFrame, owner_col: str, item_col: str, min_support: Fraction
) -> DataFrame:
    """Use FP-Growth to find all sets of string items whose support among owners is at least ``min_support``.

    Returns sorted ``items``, their ``owners`` count and their ``support``. Infrequent items cannot be in a frequent
    itemset and are pruned before baskets are collected, so basket size is bounded by the number of frequent items.
    """
    df = materialize(df.select(owner_col, item_col).distinct())
    owner_count = df.select(owner_col).distinct().count()
    min_owners = max(math.ceil(min_support * owner_count), 1)
    frequent_items = df.groupBy(item_col).count().filter(F.col("count") >= min_owners)
    baskets, basket_count = materialize_with_count(
        join_groups(df, frequent_items, [item_col], "semi")
        .groupBy(owner_col)
        .agg(F.collect_list(item_col).alias("items"))
    )
    if not basket_count:
        return empty_frame(
            df.sparkSession, "items ARRAY<STRING>, owners BIGINT, support DOUBLE"
        )

    # Subtract 0.5 so floating-point error cannot shift the threshold when FPGrowth converts it back to a count.
    fp_growth = FPGrowth(minSupport=(min_owners - 0.5) / basket_count)
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("items"),
        F.col("freq").alias("owners"),
        (F.col("freq") / owner_count).alias("support"),
    )
