"""Split a large JSON array into chunks that can be parsed in parallel.

Spark reads such a file in a single task, because a comma delimits elements only outside strings and nested values,
and the parser state is unknown at an arbitrary offset. The file is therefore read twice, in byte ranges. The first
pass counts each range's quotes and brackets. Prefix sums give each range's initial parser state, which the second
pass uses to split it (the two-pass scheme of Ge, Li, Eilebrecht, Chandramouli and Kossmann, SIGMOD 2019).
"""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.sources import filesystem
from hirelake.sources.scratch import materialize
from hirelake.sources.shipping import ship_library

LARGE_FILE_SETTING = "spark.hirelake.load.largeFileBytes"

_DEFAULT_LARGE_FILE_BYTES = 64 << 20
_RANGES_PER_TASK = 8

_SUMMARY_SCHEMA = "file_path STRING, start BIGINT, length BIGINT, quotes BIGINT, depth_changes ARRAY<BIGINT>"


class _StructuralIndex(NamedTuple):
    """The structural characters (quotes, brackets and commas) of a byte range, in order.

    ``places`` holds their offsets within the range. ``parity`` is the number of preceding quotes modulo 2.
    ``steps`` is the change in nesting depth that each character causes if it is outside a string.
    """

    places: np.ndarray
    characters: np.ndarray
    parity: np.ndarray
    steps: np.ndarray


def find_oversized_files(
    spark: SparkSession, file_sizes: Mapping[str, int]
) -> dict[str, int]:
    """Return the paths and sizes of files too large for a single task to hold in memory."""
    max_bytes = _max_task_bytes(spark)
    return {path: size for path, size in file_sizes.items() if size > max_bytes}


def split_json_files(
    spark: SparkSession, stage: str, file_sizes: Mapping[str, int]
) -> tuple[DataFrame, list[str]]:
    """Split JSON files and return the chunks (``file_path``, ``text``) and the paths of unsplittable files.

    Each chunk is a JSON array of some of a file's elements. Files with unbalanced quotes or brackets yield no chunks.
    """
    ship_library(spark)
    task_bytes = _max_task_bytes(spark)
    range_bytes = math.ceil(task_bytes / _RANGES_PER_TASK)
    num_partitions = max(
        math.ceil(sum(file_sizes.values()) / task_bytes),
        spark.sparkContext.defaultParallelism,
    )
    fs, root = filesystem.get_arrow_filesystem(spark, stage)

    def map_ranges(ranges: DataFrame, func: Callable, schema: str) -> DataFrame:
        def process_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for span in batch.itertuples():
                    with fs.open_input_file(f"{root}/{span.file_path}") as file:
                        yield func(file, span)

        return ranges.repartition(num_partitions, "file_path", "start").mapInPandas(
            process_partition, schema
        )

    files = spark.createDataFrame(
        pa.table({"file_path": list(file_sizes), "size": list(file_sizes.values())})
    )
    start_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges = files.select(
        "file_path",
        F.explode(start_offsets).alias("start"),
        F.lit(range_bytes).alias("length"),
    )
    ranges = materialize(
        _with_initial_parser_state(
            map_ranges(ranges, _summarize_range, _SUMMARY_SCHEMA)
        )
    )
    invalid_paths = (
        ranges.where("start = 0 AND NOT is_paired")
        .select("file_path")
        .toArrow()["file_path"]
        .to_pylist()
    )
    chunks = map_ranges(
        ranges.where("is_paired"), _read_chunks, "file_path STRING, text BINARY"
    )
    return chunks.withColumn("text", F.col("text").cast("string")), invalid_paths


def _max_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(LARGE_FILE_SETTING, str(_DEFAULT_LARGE_FILE_BYTES)))


def _with_initial_parser_state(summaries: DataFrame) -> DataFrame:
    """Add each range's initial parser state (``quoted``, ``depth``) and flag balanced files with ``is_paired``."""
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("start")
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum("change").over(file_window) == 0
    )
    return (
        summaries.withColumn(
            "quoted",
            ((F.sum("quotes").over(running_window) - F.col("quotes")) % 2).cast("int"),
        )
        .withColumn("change", F.get("depth_changes", "quoted"))
        .withColumns(
            {
                "depth": F.sum("change").over(running_window) - F.col("change"),
                "is_paired": is_balanced,
            }
        )
        .select("file_path", "start", "length", "quoted", "depth", "is_paired")
    )


def _summarize_range(file: pa.NativeFile, span: NamedTuple) -> pd.DataFrame:
    """Return a range's quote count and its net depth change for both initial states: outside and inside a string."""
    index = _build_structural_index(
        file, span.start, file.read_at(span.length, span.start)
    )
    quote_count = np.count_nonzero(_is_in(index.characters, b'"'))
    depth_changes = [
        int(index.steps[index.parity == quoted].sum()) for quoted in (0, 1)
    ]
    return pd.DataFrame(
        [(span.file_path, span.start, span.length, quote_count, depth_changes)]
    )


def _read_chunks(file: pa.NativeFile, span: NamedTuple) -> pd.DataFrame:
    """Return the chunk that starts in a range, if any, reading past the range to complete its last element."""
    # A chunk starts after a delimiter, so the file's first chunk needs a sentinel delimiter at offset -1.
    start_sentinel = [-1] if span.start == 0 else []
    lookahead_bytes = span.length // 64 + 1
    while True:
        data = file.read_at(span.length + lookahead_bytes, span.start)
        index = _build_structural_index(file, span.start, data)
        is_unquoted = index.parity == span.quoted
        is_top_level = span.depth + np.cumsum(index.steps * is_unquoted) == 1
        delimiter_offsets = index.places[
            _is_in(index.characters, b",") & is_unquoted & is_top_level
        ]
        offsets_in_range = (
            start_sentinel + delimiter_offsets[delimiter_offsets < span.length].tolist()
        )
        end = int(
            delimiter_offsets[delimiter_offsets >= span.length].min(initial=len(data))
        )
        is_last = span.start + end == file.size()
        if not offsets_in_range or end < len(data) or is_last:
            break
        lookahead_bytes *= 4

    prefix = b"" if start_sentinel else b"["
    suffix = b"" if is_last else b"]"
    chunks = (
        [prefix + data[offsets_in_range[0] + 1 : end] + suffix]
        if offsets_in_range
        else []
    )
    return pd.DataFrame(
        {"file_path": span.file_path, "text": pd.Series(chunks, dtype=object)}
    )


def _build_structural_index(
    file: pa.NativeFile, start: int, data: bytes
) -> _StructuralIndex:
    data = _mask_escaped_quotes(file, start, data)
    offsets = np.flatnonzero(_is_in(np.frombuffer(data, np.uint8), b'",[]{}'))
    characters = np.frombuffer(data, np.uint8)[offsets]
    is_quote = _is_in(characters, b'"')
    depth_changes = _is_in(characters, b"[{").astype(int) - _is_in(characters, b"]}")
    return _StructuralIndex(
        offsets, characters, (np.cumsum(is_quote) - is_quote) % 2, depth_changes
    )


def _mask_escaped_quotes(file: pa.NativeFile, start: int, data: bytes) -> bytes:
    """Replace escaped quotes in JSON text with spaces, even if the escape sequence begins before ``start``."""
    backslash_count = 0
    while (
        backslash_count < start
        and file.read_at(1, start - backslash_count - 1) == b"\\"
    ):
        backslash_count += 1
    return (
        (b"\\" * backslash_count + data)
        .replace(b"\\\\", b"  ")
        .replace(b'\\"', b"  ")[backslash_count:]
    )


def _is_in(characters: np.ndarray, charset: bytes) -> np.ndarray:
    lookup_table = np.zeros(256, bool)
    lookup_table[list(charset)] = True
    return lookup_table[characters]
