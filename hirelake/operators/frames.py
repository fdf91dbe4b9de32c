"""Helpers for creating, combining and filtering DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*columns).limit(0)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Unlike ``dropna``, this matches the filter that Spark infers for a join, so a DataFrame that is both joined
    and aggregated has the same plan in both branches, and Spark reuses its shuffle.
    """
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def distinct_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` that contain no nulls."""
    return filter_not_null(df, *columns).select(*columns).distinct()


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
