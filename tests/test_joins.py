"""Test that skew-aware joins return the same rows as a plain join for any hot key configuration."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake.operators.joins import (
    ROWS_PER_SLICE_SETTING,
    balanced_join,
    balanced_left_join,
    find_hot_keys,
    join_groups,
    salted_left_join,
    salted_inner_join,
)
from hirelake.operators.sizing import SMALL_INPUT_SETTING, is_small
from hirelake.operators.weights import count_copies, weighted_left_join
from tests.comparing import assert_same_rows, make_df, get_physical_plan, collect_tuples

LEFT_ROWS = [(1, "a")] * 9 + [
    (1, "b"),
    (2, "c"),
    (3, "d"),
    (None, "e"),
    (None, "e"),
    (2**40, "f"),
]
RIGHT_ROWS = [
    (1, "x"),
    (1, "x"),
    (1, "y"),
    (2, "z"),
    (None, "n"),
    (None, "n"),
    (4, "w"),
    (2**40, "v"),
]


def reference_left_join(left: list[tuple], right: list[tuple]) -> list[tuple]:
    def lookup_labels(key: int | None) -> list:
        return [
            label for right_key, label in right if key is not None and right_key == key
        ] or [None]

    return [(key, name, label) for key, name in left for label in lookup_labels(key)]


@pytest.fixture
def left(spark):
    return make_df(spark, LEFT_ROWS, "key BIGINT, name STRING")


@pytest.fixture
def right(spark):
    return make_df(spark, RIGHT_ROWS, "key BIGINT, label STRING")


@pytest.mark.parametrize(
    "left_hot, right_hot",
    [
        ({}, {}),
        ({1: 4, 3: 2, None: 3, 99: 2}, {}),
        ({}, {1: 5, 2**40: 2}),
        ({1: 3}, {1: 2, 4: 2}),
        ({}, {None: 3}),
        ({None: 2}, {None: 3, 2: 2}),
    ],
)
def test_salted_left_join_matches_plain_join(left, right, left_hot, right_hot):
    assert_same_rows(
        salted_left_join(left, right, "key", left_hot, right_hot),
        reference_left_join(LEFT_ROWS, RIGHT_ROWS),
    )


def test_hot_key_is_detected_and_split_across_tasks(spark, set_conf):
    set_conf(ROWS_PER_SLICE_SETTING, 300)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 7L, id) AS key"
    )
    labels = spark.range(30_000).selectExpr("id AS key", "string(id) AS label")

    hot_keys, _ = find_hot_keys(df, labels, "key")
    partition_counts = (
        salted_left_join(df, labels, "key", hot_keys, {})
        .groupBy(F.spark_partition_id())
        .agg(F.count("label"))
    )
    sizes = [size for _, size in collect_tuples(partition_counts)]

    assert list(hot_keys) == [7]
    assert sum(sizes) == 30_000
    assert max(sizes) < 6_000


def test_small_files_are_not_sampled(spark, tmp_path, set_conf):
    set_conf(ROWS_PER_SLICE_SETTING, 10)
    spark.range(100).selectExpr("1L AS key").write.parquet(str(tmp_path / "with space"))
    df = spark.read.parquet(str(tmp_path / "with space"))
    assert is_small(df) and find_hot_keys(df, df, "key") == ({}, {})

    set_conf(SMALL_INPUT_SETTING, 0)
    assert not is_small(df) and find_hot_keys(df, df, "key") == ({1: 8}, {1: 8})


@pytest.mark.parametrize("join", [balanced_left_join, balanced_join])
@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_many_to_many_key_in_single_file_is_split_across_tasks(
    spark, tmp_path, set_conf, join, broadcast_bytes
):
    set_conf(SMALL_INPUT_SETTING, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    spark.range(4000, numPartitions=1).selectExpr(
        "if(id < 2000, 7L, id) AS key"
    ).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    joined = join(df, df.withColumn("label", F.lit("x")), "key")
    sizes = [
        size
        for _, size in collect_tuples(
            joined.groupBy(F.spark_partition_id()).agg(F.count("label"))
        )
    ]
    assert sum(sizes) == 2000**2 + 2000 and max(sizes) < sum(sizes) / 2


def test_join_groups_is_null_safe(left):
    sizes = Counter(key for key, _ in LEFT_ROWS)
    expected = [(key, name, sizes[key]) for key, name in LEFT_ROWS]
    assert_same_rows(join_groups(left, left.groupBy("key").count(), ["key"]), expected)


def test_join_groups_allows_aqe_skew_join_optimization(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7L, id) AS key", "md5(string(id)) AS text"
    )
    joined = join_groups(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("text"), F.max("count")
    )

    assert joined.collect()[0][1] == 20_001
    assert "skew=true" in get_physical_plan(joined)


def test_salted_inner_join_matches_plain_join(left, right):
    expected = [
        row for row in reference_left_join(LEFT_ROWS, RIGHT_ROWS) if row[2] is not None
    ]
    assert_same_rows(
        salted_inner_join(left, right, ["key"], "name", rows_per_slice=2), expected
    )


def test_weights_match_plain_join_row_counts(left, right):
    expected = [
        (*row, row[2] is not None, copies)
        for row, copies in Counter(reference_left_join(LEFT_ROWS, RIGHT_ROWS)).items()
    ]
    joined = weighted_left_join(count_copies(left, "key", "name"), right, "key")
    assert_same_rows(
        joined.select("key", "name", "label", "matched", "copies"), expected
    )
