"""Test that retrying tasks after a mid-run failure, such as executor loss, does not change results."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hirelake.feeds import JOB_SKILLS
from hirelake.layers import bronze
from hirelake.sources.replay import restore_files
from hirelake.sources.scratch import materialize_with_count
from hirelake.sources.stage import read_files
from hirelake.warehouse import Warehouse
from tests.comparing import assert_same_rows, make_df, collect_tuples
from tests.exports import deliver


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make every task fail on its first attempt after emitting them."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_materialize_stores_and_counts_each_row_once(spark):
    materialized_df, count = materialize_with_count(
        fail_first_attempt(spark.range(100, numPartitions=2))
    )
    assert count == 100
    assert_same_rows(materialized_df, [(number,) for number in range(100)])


def test_bronze_load_logs_each_record_once(spark, tmp_path, monkeypatch):
    deliver(
        tmp_path / "stage",
        "a",
        JOB_SKILLS,
        [("1", "IT")] * 9 + [("too", "many", "fields")],
    )
    monkeypatch.setattr(
        bronze, "read_files", lambda *args: fail_first_attempt(read_files(*args))
    )
    table = Warehouse(spark, str(tmp_path)).bronze(JOB_SKILLS)
    table.load(str(tmp_path / "stage"))
    assert collect_tuples(table.files()) == [
        ("a/job_skills.csv", datetime(2024, 7, 1), 9, 1, None)
    ]
    assert table.rows().count() == 9


def test_restored_files_are_complete_and_not_duplicated(spark, tmp_path):
    archived = [("a/notes.txt", datetime(2024, 7, 1), "é\n")]
    files = make_df(
        spark, archived, "file_path STRING, modified_at TIMESTAMP_NTZ, file_text STRING"
    )
    restore_files(fail_first_attempt(files), str(tmp_path))
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        "é\n".encode()
    ]
