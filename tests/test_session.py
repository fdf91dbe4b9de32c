"""Session settings and parallel job execution."""

import zipfile

import pytest
from pyspark import SparkFiles

from hirelake.session import QUERY_SETTINGS, apply_query_settings, map_in_parallel
from hirelake.sources.shipping import ship_library


def test_query_settings_apply_only_to_unset_keys_of_external_session(spark):
    external_session = spark.newSession()
    external_session.conf.set("spark.sql.files.openCostInBytes", "12345")
    apply_query_settings(external_session)
    expected = QUERY_SETTINGS | {"spark.sql.files.openCostInBytes": "12345"}
    assert {key: external_session.conf.get(key) for key in QUERY_SETTINGS} == expected


def test_parallel_jobs_preserve_order_and_propagate_errors(spark):
    assert map_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(spark, lambda divisor: 1 / divisor, [1, 0])


def test_library_is_shipped_to_executors_once(spark):
    ship_library(spark)
    ship_library(spark)
    (archive_name,) = [file.rpartition("/")[2] for file in spark.sparkContext.listFiles]
    with zipfile.ZipFile(SparkFiles.get(archive_name)) as archive:
        assert "hirelake/sources/cutting.py" in archive.namelist()
