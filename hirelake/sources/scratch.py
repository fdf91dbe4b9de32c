"""Scratch space shared by all executors, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelake.sources import filesystem


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. It lasts until the application ends."""
    folder = f"{_shared_root(spark)}/hirelake_{purpose}_{uuid.uuid4().hex[:16]}"
    filesystem.make_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, computing them once and truncating their lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so that streams do not fill the scratch space."""
    folder = create_scratch_folder(rows.sparkSession, "step")
    try:
        yield _stored(rows, folder)
    finally:
        filesystem.release_folder(rows.sparkSession, folder)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.literal(folder)
    )


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
