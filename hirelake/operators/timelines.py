"""Time series operators. Each key's rows are bucketed by time, so a hot key is distributed across many tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import day_of, epoch, seconds_between
from hirelake.operators.frames import union_all
from hirelake.operators.joins import join_groups


def asof_join(
    left: DataFrame, right: DataFrame, key: str, left_time_col: str, right_time_col: str
) -> DataFrame:
    """Left join each row to the latest ``right`` row with the same key at or before ``left_time_col``.

    Timestamp ties are broken by the remaining right columns in order, greatest first. To avoid a range join,
    the distinct timestamps of both sides are sorted within each key and day, and the latest right row from
    earlier days is carried forward to the start of each day.
    """
    value_columns = [
        right_time_col,
        *(column for column in right.columns if column not in (key, right_time_col)),
    ]
    left_times = left.select(key, left_time_col)
    right_values = right.select(
        key,
        F.col(right_time_col).alias(left_time_col),
        F.struct(*value_columns).alias("_reading"),
    )
    timeline = (
        union_all([left_times, right_values])
        .filter(F.col(key).isNotNull() & F.col(left_time_col).isNotNull())
        .groupBy(key, left_time_col)
        .agg(F.max("_reading").alias("_reading"))
        .withColumn("_day", day_of(left_time_col))
    )

    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_start_values = (
        timeline.groupBy(key, "_day")
        .agg(F.max("_reading").alias("_reading"))
        .withColumn("_reading", F.max("_reading").over(prior_days_window))
    )
    intraday_window = Window.partitionBy(key, "_day").orderBy(
        F.asc_nulls_first(left_time_col)
    )
    forward_filled = (
        union_all([timeline, day_start_values])
        .select(
            key,
            left_time_col,
            F.max("_reading").over(intraday_window).alias("_reading"),
        )
        .filter(F.col(left_time_col).isNotNull() & F.col("_reading").isNotNull())
    )
    return join_groups(left, forward_filled, [key, left_time_col], "left").select(
        *left.columns, "_reading.*"
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Group each key's events into sessions in which consecutive events are at most ``max_gap`` apart.

    Returns the keys, ``first_time``, ``last_time``, ``events`` and ``first_id`` (the lowest ID on ties). Events in
    the same time bucket of length ``max_gap`` always share a session, so they are pre-aggregated and only the
    buckets are sorted.
    """
    max_gap_seconds = int(max_gap.total_seconds())
    time_bucket = F.floor(
        F.floor(seconds_between(epoch(), F.col(time_col))) / max_gap_seconds
    )
    buckets = events.groupBy(*keys, time_bucket.alias("_period")).agg(
        F.min(F.struct(time_col, event_id_col)).alias("_first"),
        F.max(time_col).alias("_last"),
        F.count("*").alias("_events"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_period")
    gap_seconds = seconds_between(
        F.lag("_last").over(key_window), F.col("_first")[time_col]
    )
    return (
        buckets.withColumn("_breaks", gap_seconds > max_gap_seconds)
        .withColumn("_chain", F.count_if("_breaks").over(key_window))
        .groupBy(*keys, "_chain")
        .agg(
            F.min("_first")[time_col].alias("first_time"),
            F.max("_last").alias("last_time"),
            F.sum("_events").alias("events"),
            F.min("_first")[event_id_col].alias("first_id"),
        )
        .drop("_chain")
    )
