"""Replay an export, unchanged, as incoming files so that it runs through the live ingestion code."""

import os
import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.feeds import Feed
from hirelake.functions.dates import epoch, seconds_between
from hirelake.session import map_in_parallel
from hirelake.sources import filesystem
from hirelake.sources.export import (
    has_archive,
    read_archive,
    read_feed_text,
    stream_feed,
)
from hirelake.sources.scratch import create_scratch_folder
from hirelake.sources.stage import target_table


def staging_folder(spark: SparkSession, source: str, feed: Feed | None = None) -> str:
    """Restore an export's archived files to a scratch folder and return it, or ``source`` if it has no archive.

    If ``feed`` is given, only that feed's files are restored.
    """
    if not has_archive(spark, source):
        return str(source)
    files = read_archive(spark, source)
    stage = create_scratch_folder(spark, "stage")
    restore_files(
        files.filter(target_table("file_path") == feed.name) if feed else files, stage
    )
    return stage


def restore_files(files: DataFrame, stage: str) -> None:
    """Write archived files to ``stage`` from the executors. Each write is atomic, and tasks are safe to retry.

    Modification times are restored on mounted file systems. Object stores use the write time instead.
    """
    spark = files.sparkSession
    fs, root = filesystem.get_arrow_filesystem(spark, stage)
    _, temp_folder = filesystem.get_arrow_filesystem(
        spark, create_scratch_folder(spark, "restore")
    )

    def restore_file(file_path: str, modified_micros: int, text: str) -> None:
        destination = posixpath.normpath(posixpath.join(root, file_path))
        if not destination.startswith(f"{root}/"):
            raise ValueError(
                f"archived path {file_path!r} leads out of the staging folder"
            )
        temp_path = f"{temp_folder}/{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(text.encode())
        if isinstance(fs, arrow_fs.LocalFileSystem):
            os.utime(temp_path, ns=(modified_micros * 1000, modified_micros * 1000))
        fs.create_dir(posixpath.dirname(destination))
        fs.move(temp_path, destination)

    def restore_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, modified_at, text in zip(
                batch["file_path"], batch["modified_at"], batch["file_text"]
            ):
                restore_file(path.as_py(), modified_at.value, text.as_py())
            yield batch.select(["file_path"])

    files.mapInArrow(restore_partition, "file_path STRING").write.format("noop").mode(
        "append"
    ).save()


def replay_stage(
    spark: SparkSession, export: str, num_batches: int = 2
) -> Iterator[str]:
    """Restore the archived files in batches by arrival time, yielding the staging folder after each batch."""
    stage = create_scratch_folder(spark, "stage")
    arrival_seconds = seconds_between(epoch(), F.col("modified_at")).cast("double")
    files = read_archive(spark, export).withColumn("arrival", arrival_seconds)
    cutoffs = files.approxQuantile(
        "arrival", [batch_id / num_batches for batch_id in range(1, num_batches)], 0.01
    )
    file_batch_id = sum(
        ((F.col("arrival") > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    for batch_id in range(num_batches):
        restore_files(files.filter(file_batch_id == batch_id), stage)
        yield stage


def replay_feeds(
    spark: SparkSession, export: str, feeds: Sequence[Feed], num_batches: int = 3
) -> Iterator[list[DataFrame]]:
    """Replay all exported rows into one stream per feed, yielding the streams after each batch.

    Rows are assigned to batches round-robin, so they arrive out of time and ID order, with duplicates spread
    across batches.
    """
    folders = {feed: create_scratch_folder(spark, "replay") for feed in feeds}

    def write_pending_batches(feed: Feed) -> None:
        raw_df = read_feed_text(spark, export, feed)
        batched_df = raw_df.withColumn(
            "wave", F.col("_metadata.row_index") % num_batches
        )
        batched_df.write.parquet(f"{folders[feed]}/pending", partitionBy="wave")
        # Write an empty file so that the stream creates its tables even if the feed has no rows.
        raw_df.limit(0).write.parquet(f"{folders[feed]}/inbox")

    map_in_parallel(spark, write_pending_batches, feeds)
    streams = [stream_feed(spark, f"{folders[feed]}/inbox", feed) for feed in feeds]
    for batch_id in range(num_batches):
        for folder in folders.values():
            for pending_path in filesystem.glob_paths(
                spark, folder, f"pending/wave={batch_id}"
            ):
                filesystem.rename(spark, pending_path, f"{folder}/inbox/{batch_id}")
        yield streams
