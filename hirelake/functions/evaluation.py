"""Prevent the optimizer from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that a projection evaluates it once per row, or not at all if it is unused.

    Predicate pushdown inlines a projection's expressions into filters, and every join adds a not-null filter.
    For parsing expressions, this multiplies the cost of a scan. The second ``coalesce`` argument is always null,
    but Spark treats it as non-deterministic and does not push filters through the projection.
    """
    return F.coalesce(value, F.expr("if(spark_partition_id() < 0, NULL, NULL)"))
