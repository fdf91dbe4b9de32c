"""Operators on weighted rows, where each row represents ``copies`` identical rows.

Joining on duplicate keys multiplies rows. Joining pre-aggregated counts only multiplies weights, so aggregating
over a join costs the same whether a key occurs twice or a billion times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.frames import filter_not_null, sum_or_zero
from hirelake.operators.joins import join_groups


def count_copies(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group weighted or unweighted rows by ``columns`` and sum their weights as ``copies``."""
    return df.groupBy(*columns).agg(F.sum(_row_weight(df)).alias("copies"))


def weighted_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join weighted or unweighted rows, returning weighted rows with a ``matched`` flag.

    Null keys never match. The right side is pre-aggregated; pre-aggregate the left too if it has many duplicates.
    """
    right_counts = count_copies(
        filter_not_null(right, key), *right.drop("copies").columns
    ).withColumnRenamed("copies", "_partners")
    derived_columns = {
        "matched": F.isnotnull("_partners"),
        "copies": _row_weight(left) * F.coalesce("_partners", F.lit(1)),
    }
    return (
        join_groups(left, right_counts, [key], "left")
        .withColumns(derived_columns)
        .drop("_partners")
    )


def weighted_count_if(condition: Column) -> Column:
    """Return an aggregate expression for the weighted count of rows that satisfy ``condition``."""
    return sum_or_zero(F.when(condition, F.col("copies")))


def weighted_mean(column: str) -> Column:
    """Return an aggregate expression for the weighted mean of ``column``, ignoring nulls."""
    return F.try_divide(
        F.sum(F.col(column) * F.col("copies")), weighted_count_if(F.isnotnull(column))
    )


def _row_weight(df: DataFrame) -> Column:
    return F.col("copies") if "copies" in df.columns else F.lit(1)
