"""Exact quantiles per group. Spark's built-in ``percentile`` holds all of a group's values in one task's memory."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import join_groups
from hirelake.operators.weights import count_copies

# Log-scale buckets, each with a relative width of about 0.01%.
_BUCKETS_PER_LOG_UNIT = 10_000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``row_count`` and the named quantiles per group of weighted or unweighted rows, ignoring null values.

    Quantile q lies at zero-based position q(n - 1), interpolated linearly. A fine-grained histogram of each group
    identifies the buckets containing those positions, and only their distinct values are sorted. A task therefore
    processes a group's histogram or a single bucket, never all of the group's rows.
    """
    value_counts = count_copies(
        filter_not_null(df, value_col), *keys, value_col
    ).withColumnRenamed("copies", "_rows")
    signed_log = F.signum(value_col) * F.log1p(F.abs(value_col))
    value_counts = value_counts.withColumn(
        "_bucket", F.floor(signed_log * _BUCKETS_PER_LOG_UNIT)
    )

    group_window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("row_count", F.sum("_rows").over(group_window))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_bucket")) - F.col("_rows"),
        )
    )
    positions = {
        name: (F.col("row_count") - 1) * float(quantile)
        for name, quantile in quantiles.items()
    }
    is_target_bucket = reduce(
        or_,
        (
            _contains_position(F.floor(pos)) | _contains_position(F.ceil(pos))
            for pos in positions.values()
        ),
    )
    candidates = join_groups(
        value_counts,
        histogram.filter(is_target_bucket).drop("_rows"),
        [*keys, "_bucket"],
    )

    offset_in_bucket = F.sum("_rows").over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    ) - F.col("_rows")
    ranked = candidates.withColumn("_before", F.col("_before") + offset_in_bucket)
    return ranked.groupBy(*keys, "row_count").agg(
        *(
            _interpolate_at(pos, value_col).alias(name)
            for name, pos in positions.items()
        )
    )


def _contains_position(position: Column) -> Column:
    return (F.col("_before") <= position) & (
        position < F.col("_before") + F.col("_rows")
    )


def _interpolate_at(position: Column, value_col: str) -> Column:
    low = F.max(F.when(_contains_position(F.floor(position)), F.col(value_col)))
    high = F.max(F.when(_contains_position(F.ceil(position)), F.col(value_col)))
    weight = position - F.floor(position)
    return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)
