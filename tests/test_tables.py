"""Table writes are atomic, and scratch data is written to storage shared by all executors."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from hirelake.sources import filesystem
from hirelake.sources.scratch import (
    materialize_with_count,
    materialized,
    create_scratch_folder,
)
from hirelake.sources.tables import FULL, ConcurrentWriteError, KeyedTable, Table
from tests.comparing import assert_same_rows, make_df

SCHEMA = "key INT, value STRING"


def test_earlier_revisions_remain_readable(spark, tmp_path):
    table = Table(spark, tmp_path / "odd [name] {x}")
    table.replace(make_df(spark, [(1, "a")], SCHEMA), step=1)
    table.append(make_df(spark, [(1, "a"), (2, "b")], SCHEMA), step=2)
    table.replace(make_df(spark, [], SCHEMA), step=3)

    assert_same_rows(table.read(as_of=2), [(1, "a"), (1, "a"), (2, "b")])
    assert_same_rows(table.read(), [])
    assert table.notes()["step"] == 3
    assert [Path(folder).name for folder in table.superseded()] == [
        "revision=1",
        "revision=2",
    ]
    assert table.superseded(keep=2) == []


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    failing_df = spark.range(80).select(
        F.col("id").cast("int"), F.when(F.col("id") == 79, F.raise_error("disk full"))
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df.toDF("key", "value").to(table.read().schema))
    assert_same_rows(table.read(), [(1, "a")])

    table.append(make_df(spark, [(2, "b")], SCHEMA))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    assert [Path(folder).name for folder in table.superseded()] == ["revision=2"]


def test_earlier_concurrent_write_fails_after_later_write_commits(spark, tmp_path):
    table = Table(spark, tmp_path)
    pending_write = table.begin(FULL)
    table.append(make_df(spark, [(1, "a")], SCHEMA))
    with pytest.raises(ConcurrentWriteError):
        table.finish(pending_write)
    assert [revision.number for revision in table.live()] == [2]


def test_upsert_replaces_all_rows_with_matching_keys_before_and_after_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], max_deltas=3)
    for rows in (
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
        [(1, "e"), (3, "f")],
        [(1, "g"), (None, "h")],
    ):
        table.upsert(make_df(spark, rows, SCHEMA))
    assert_same_rows(table.read(), [(1, "g"), (2, "c"), (3, "f"), (None, "h")])

    table.upsert(make_df(spark, [(2, "i"), (2, "i")], SCHEMA), batch=4)
    assert_same_rows(
        table.read(), [(1, "g"), (2, "i"), (2, "i"), (3, "f"), (None, "h")]
    )
    assert len(table.live()) == 1 and table.notes()["batch"] == 4


def test_small_appends_are_compacted_without_rewriting_large_base_revision(
    spark, tmp_path
):
    table = Table(spark, tmp_path)
    table.replace(spark.range(100_000))
    for number in range(1, 6):
        previous_version = table.version()
        table.append(spark.range(-number, 1 - number, numPartitions=1))
        table.keep_few_revisions(3)
        assert_same_rows(table.read_after(previous_version), [(-number,)])
    assert len(table.live()) <= 3 and table.live()[0].number == 1
    assert table.only_grew_since(1) and table.read().count() == 100_005


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, count = materialize_with_count(spark.range(5))
    assert count == materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cleanup_removes_only_folders_created_by_current_run(spark, tmp_path):
    with materialized(spark.range(5)) as materialized_df:
        (folder,) = {file.rpartition("/")[0] for file in materialized_df.inputFiles()}
    assert not filesystem.exists(spark, folder)
    assert not filesystem.claim_folder(spark, str(tmp_path))
    assert not filesystem.release_folder(spark, str(tmp_path)) and tmp_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "step")
