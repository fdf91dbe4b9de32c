"""Partitioning and materialization heuristics based on the size of a DataFrame's input files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from hirelake.sources import filesystem
from hirelake.sources.scratch import materialize

SMALL_INPUT_SETTING = "spark.hirelake.smallInputBytes"

_DEFAULT_SMALL_INPUT_BYTES = 10 << 20
_MEDIUM_INPUT_BYTES = 64 << 20
_SMALL_INPUT_FILES = 256


def is_small(rows: DataFrame, default_bytes: int = _DEFAULT_SMALL_INPUT_BYTES) -> bool:
    """Return whether ``rows`` is file-backed and within the small-input limits on file count and total size."""
    spark = rows.sparkSession
    # The public inputFiles() copies paths from the JVM one by one, and a large table can have a million files.
    files = rows._jdf.inputFiles()
    if not 0 < len(files) <= _SMALL_INPUT_FILES:
        return False
    threshold_bytes = int(spark.conf.get(SMALL_INPUT_SETTING, str(default_bytes)))
    return (
        sum(filesystem.get_file_size(spark, unquote(file)) for file in files)
        < threshold_bytes
    )


def stored_if_large(rows: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame for reuse, unless it is small enough that recomputing is faster than writing."""
    return rows if is_small(rows) else materialize(rows)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work. Large inputs have enough partitions and are not shuffled."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if is_small(rows)
        else rows
    )


def limit_output_files(rows: DataFrame) -> DataFrame:
    """Repartition the result of a small or medium input to avoid writing one tiny file per shuffle partition."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    is_overpartitioned = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > 4 * parallelism
    )
    return (
        rows.repartition(parallelism)
        if is_overpartitioned and is_small(rows, _MEDIUM_INPUT_BYTES)
        else rows
    )
