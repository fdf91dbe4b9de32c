"""List the files in the staging folder and parse them into records."""

import math
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hirelake.feeds import FEEDS, Feed
from hirelake.functions.dates import from_epoch_micros
from hirelake.functions.variants import with_array_elements
from hirelake.operators.frames import union_all
from hirelake.session import apply_query_settings
from hirelake.sources import filesystem
from hirelake.sources.cutting import split_json_files, find_oversized_files
from hirelake.sources.scratch import materialize

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "columnNameOfCorruptRecord": "rejected_text",
    # A record with more fields than this would fail the load instead of being quarantined.
    "maxColumns": str(1 << 18),
    # By default the reader infers the whole file's line separator from the first record and rewrites line
    # breaks inside quotes. With the separator set to LF, an empty CRLF line is skipped as a comment, and the
    # trailing CR on a record's last field is stripped afterwards.
    "lineSep": "\n",
    "comment": "\r",
}

STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default, files more than a week older than the latest file are silently skipped.
    "maxFileAge": "36500d",
    "maxBytesPerTrigger": str(256 << 30),
}

# Quarantine placeholder for a malformed JSON file, which may be far too large to store as a single value.
BROKEN_FILE = "(not one valid JSON array; see the staged file)"

# Maximum number of folders a task lists in each step before the remainder is redistributed across tasks.
_FOLDERS_PER_LISTING_STEP = (16, 256, math.inf)
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_ENTRY_SCHEMA = (
    "path STRING, is_folder BOOLEAN, size_bytes BIGINT, modified_micros BIGINT"
)


def target_table(path_col: str) -> Column:
    """Look up a file's target table by exact file name, returning null if there is no match."""
    table_by_file_name = F.create_map(
        *(F.lit(name) for feed in FEEDS for name in (feed.file_name, feed.name))
    )
    return F.try_element_at(table_by_file_name, F.substring_index(path_col, "/", -1))


def list_files(spark: SparkSession, stage: str) -> DataFrame:
    """Recursively list all staged files with their relative path, size, modification time and target table.

    Spark's file sources skip empty files and names that start with a dot or an underscore, but audits need
    them. Executors therefore traverse the folders directly, repartitioning between steps to balance the work.
    """
    fs, root = filesystem.get_arrow_filesystem(spark, stage)
    root = root.rstrip("/")
    entries = spark.range(1, numPartitions=1).select(
        F.lit(root).alias("path"), F.lit(True).alias("is_folder")
    )
    for step, max_folders in enumerate(_FOLDERS_PER_LISTING_STEP):
        if step:
            entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
        entries = entries.mapInArrow(_make_listing_task(fs, max_folders), _ENTRY_SCHEMA)
    return entries.select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_path"),
        "size_bytes",
        from_epoch_micros(F.col("modified_micros")).alias("modified_at"),
    ).withColumn("target_table", target_table("file_path"))


def read_files(
    spark: SparkSession, stage: str, feed: Feed, file_sizes: Mapping[str, int]
) -> DataFrame:
    """Read the files in ``file_sizes`` into records with ``file_path`` and ``rejected_text`` columns.

    ``rejected_text`` is null for a valid record. It holds a CSV record with the wrong number of fields, or
    :data:`BROKEN_FILE` for a JSON file that is not a single valid array. Spark reads each CSV file in one task, record
    by record. JSON files that might not fit in a task's memory are split across tasks, with the same result.
    """
    apply_query_settings(spark)
    large_files = find_oversized_files(spark, file_sizes) if feed.is_json else {}
    dfs = (
        [_parse_split_json_records(*split_json_files(spark, stage, large_files))]
        if large_files
        else []
    )
    if unsplit_paths := [
        filesystem.literal(f"{stage}/{path}")
        for path in file_sizes
        if path not in large_files
    ]:
        if feed.is_json:
            dfs.append(
                _parse_json_records(
                    _with_relative_path(
                        spark.read.text(unsplit_paths, wholetext=True), stage
                    )
                )
            )
        else:
            dfs.append(
                _csv_records(
                    _csv_reader(spark.read, feed).load(unsplit_paths), stage, feed
                )
            )
    return union_all(dfs).select("file_path", *feed.bronze_columns, "rejected_text")


def stream_listing(spark: SparkSession, stage: str) -> DataFrame:
    """Streaming version of :func:`list_files`, limited to files visible to Spark's file source. Reads metadata only."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**STREAM_OPTIONS)
    )
    return _with_relative_path(reader.load(filesystem.literal(stage)), stage).select(
        "file_path",
        F.col("length").alias("size_bytes"),
        from_epoch_micros(F.unix_micros("modificationTime")).alias("modified_at"),
        target_table("file_path").alias("target_table"),
    )


def stream_csv_records(spark: SparkSession, stage: str, feed: Feed) -> DataFrame:
    """Streaming version of :func:`read_files` for a CSV feed."""
    reader = _csv_reader(spark.readStream, feed).options(
        pathGlobFilter=feed.file_name, **STREAM_OPTIONS
    )
    return _csv_records(reader.load(filesystem.literal(stage)), stage, feed)


def _with_relative_path(df: DataFrame, stage: str) -> DataFrame:
    root = filesystem.strip_scheme(df.sparkSession, stage).rstrip("/")
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return df.withColumn("file_path", F.substr(path, F.lit(len(root) + 2)))


def _csv_reader(
    reader: DataFrameReader | DataStreamReader, feed: Feed
) -> DataFrameReader | DataStreamReader:
    return (
        reader.format("csv")
        .schema(f"{feed.text_schema}, rejected_text STRING")
        .options(**CSV_OPTIONS)
    )


def _csv_records(df: DataFrame, stage: str, feed: Feed) -> DataFrame:
    last_field = feed.columns[-1]
    without_trailing_cr = F.nullif(F.regexp_replace(last_field, r"\r\z", ""), F.lit(""))
    return _with_relative_path(df, stage).withColumn(last_field, without_trailing_cr)


def _parse_json_records(files: DataFrame) -> DataFrame:
    rejected_text = F.when(F.col("elements").isNull(), BROKEN_FILE).alias(
        "rejected_text"
    )
    records = with_array_elements(files, "value").select(
        "file_path", rejected_text, F.posexplode_outer("elements")
    )
    return records.filter("pos IS NOT NULL OR rejected_text IS NOT NULL").select(
        "file_path", "col.*", "rejected_text"
    )


def _parse_split_json_records(
    chunks: DataFrame, unsplittable_paths: Sequence[str]
) -> DataFrame:
    """Parse JSON chunks into records, rejecting files that are unsplittable or have any invalid chunk.

    An empty chunk in a multi-chunk file indicates an extra comma, so that file is rejected too.
    """
    parsed = with_array_elements(chunks, "text").withColumn(
        "size", F.array_size("elements")
    )
    records = materialize(
        parsed.select("file_path", "size", F.inline_outer("elements"))
    )
    validation_df = records.groupBy("file_path").agg(
        F.expr("bool_or(size IS NULL) OR min(size) = 0 AND count(*) > 1").alias(
            "is_broken"
        )
    )
    invalid_paths = [
        *unsplittable_paths,
        *validation_df.filter("is_broken").toArrow()["file_path"].to_pylist(),
    ]
    valid_df = records.filter(
        (F.col("size") > 0) & ~F.col("file_path").isin(invalid_paths)
    )
    rejected_df = chunks.sparkSession.createDataFrame(
        pa.table({"file_path": pa.array(invalid_paths, pa.string())})
    )
    return union_all(
        [valid_df, rejected_df.withColumn("rejected_text", F.lit(BROKEN_FILE))]
    )


def _make_listing_task(fs: arrow_fs.FileSystem, max_folders: float) -> Callable:
    """Build a ``mapInArrow`` function that lists up to ``max_folders`` folders breadth-first.

    Any remaining folders are emitted for the next step to list.
    """
    schema = pa.schema(
        {
            "path": pa.string(),
            "is_folder": pa.bool_(),
            "size_bytes": pa.int64(),
            "modified_micros": pa.int64(),
        }
    )

    def list_folder(folder: dict) -> list[dict]:
        return [
            {
                "path": info.path,
                "is_folder": info.type == arrow_fs.FileType.Directory,
                "size_bytes": info.size,
                "modified_micros": (info.mtime_ns or 0) // 1000,
            }
            for info in fs.get_file_info(arrow_fs.FileSelector(folder["path"]))
        ]

    def traverse_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder_queue = deque()

        def enqueue_folders_and_get_files(entries: list[dict]) -> pa.RecordBatch:
            folder_queue.extend(entry for entry in entries if entry["is_folder"])
            return pa.RecordBatch.from_pylist(
                [entry for entry in entries if not entry["is_folder"]], schema
            )

        for batch in batches:
            yield enqueue_folders_and_get_files(batch.to_pylist())
        folders_listed = 0
        while folder_queue and folders_listed < max_folders:
            yield enqueue_folders_and_get_files(list_folder(folder_queue.popleft()))
            folders_listed += 1
        yield pa.RecordBatch.from_pylist(list(folder_queue), schema)

    return traverse_folders
