"""Read and write token files stored as compressed byte planes.

The token ids of all documents form one stream, sorted by ascending ``doc_id``. The output folder has three parts:

``planes/``
    One file per shard of the stream, made up of chunks. A chunk is a fixed-size block of ids (a shard's last may be
    shorter), transposed into four byte planes: all lowest bytes, then all second bytes, and so on. Each plane is a
    zstandard frame, so planes that the vocabulary never uses take only a few bytes. The frames follow a header of
    six little-endian 32-bit integers: the number of ids, their CRC-32, and the size of each frame.
``chunks/``
    The chunk index, in Parquet: the location of each chunk and the documents that start in it.
``shards/``
    A Parquet table with each shard's offset in the stream. It is written last and serves as the completion marker.

Each task attempt writes its own file, and files are referenced only by the index that Spark commits. Orphaned files
from a lost executor are therefore never read.
"""

import math
import operator
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm import ragged, tokens
from hirelake.llm.batches import Columns, map_arrow_partitions, iter_text_batches
from hirelake.sources import filesystem

_HEADER = struct.Struct("<6I")
_IDS_PER_READ_TASK = 1 << 25
_CHUNK_INDEX_SCHEMA = """shard INT, file STRING, byte_offset BIGINT, n_bytes BIGINT, position BIGINT, n_ids BIGINT,
    first_start BIGINT, doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>"""
_SHARDS_SCHEMA = "shard INT, shard_start BIGINT, shard_ids BIGINT"


class _Block(NamedTuple):
    """Token ids at offset ``position`` in a shard, with the id, start and length of each document starting in them."""

    position: int
    ids: np.ndarray
    documents: list[tuple[int | None, int, int]]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 17,
    level: int = 3,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the ids to ``folder``, which must be new or empty.

    Shards are range-partitioned by the integer ``doc_id``. If the input files already hold non-overlapping ranges,
    no text is shuffled; otherwise each text is shuffled once. The stream is the same either way.

    A null or empty text is stored as just ``end_id``, and a long text spans several chunks. Null ids sort first.
    Rows with duplicate ids are all stored, in an order determined by their texts. Other columns are ignored. Empty
    input produces a valid folder with no chunks.
    """
    spark = documents.sparkSession
    if filesystem.glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    definition = tokens.broadcast_tokenizer(spark, tokenizer_path)
    filesystem.make_folder(spark, f"{folder}/planes")
    fs, planes_path = filesystem.get_arrow_filesystem(spark, f"{folder}/planes")

    def write_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_batches = (
            (
                batch["doc_id"].to_pylist(),
                *tokens.library_encoder(definition.value)(texts, end_id),
            )
            for batch, texts in iter_text_batches(batches, tokens.BATCH_BYTES)
        )
        file_name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.bin"
        byte_offset = 0
        with fs.open_output_stream(f"{planes_path}/{file_name}") as output:
            for position, ids, block_docs in _iter_blocks(encoded_batches, block_ids):
                n_bytes = output.write(encode_chunk(ids, level))
                doc_ids, starts, lengths = (
                    zip(*block_docs) if block_docs else ((), (None,), ())
                )
                entry = (
                    shard,
                    file_name,
                    byte_offset,
                    n_bytes,
                    position,
                    len(ids),
                    starts[0],
                    doc_ids,
                    lengths,
                )
                yield [[value] for value in entry]
                byte_offset += n_bytes

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (
            batch.filter(pc.equal(batch["shard"], shard))
            for batch in batches
            for shard in batch["shard"].unique()
        )
        for shard, shard_batches in groupby(
            parts, lambda part: part["shard"][0].as_py()
        ):
            yield from write_shard(shard, shard_batches)

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sorted_texts = (
        _shard_by_input_split(texts) or _shard_by_quantiles(texts)
    ).sortWithinPartitions("doc_id", "text")
    map_arrow_partitions(sorted_texts, write_shards, _CHUNK_INDEX_SCHEMA).write.parquet(
        f"{folder}/chunks"
    )

    shard_size = F.when(F.min("file") == F.max("file"), F.sum("n_ids")).otherwise(
        F.raise_error("the input changed")
    )
    shard_sizes = (
        read_chunk_index(spark, folder)
        .groupBy("shard")
        .agg(shard_size.alias("shard_ids"))
    )
    shard_start = F.sum("shard_ids").over(Window.orderBy("shard")) - F.col("shard_ids")
    shard_sizes.select(
        "shard", shard_start.alias("shard_start"), "shard_ids"
    ).write.parquet(f"{folder}/shards")


def read_chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CHUNK_INDEX_SCHEMA).parquet(
        filesystem.literal(f"{folder}/chunks")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset in the full stream, ``n_tokens`` and ``ids``.

    The index is used to distribute chunks across tasks, regardless of shard size. A corrupt chunk fails the read.
    """
    fs, planes_path = filesystem.get_arrow_filesystem(spark, f"{folder}/planes")

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # A chunk's last document usually ends in the next chunk, so cache that chunk to avoid reading it twice.
        @lru_cache(maxsize=1)
        def read_chunk(file_name: str, byte_offset: int) -> tuple[np.ndarray, int]:
            with fs.open_input_file(f"{planes_path}/{file_name}") as source:
                source.seek(byte_offset)
                return decode_chunk(source), source.tell()

        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            offsets = ragged.offsets_from_sizes(entry["doc_lengths"])
            n_skipped = entry["first_start"] - entry["position"]
            parts, n_remaining, byte_offset = (
                [],
                n_skipped + offsets[-1],
                entry["byte_offset"],
            )
            while n_remaining > 0:
                ids, byte_offset = read_chunk(entry["file"], byte_offset)
                parts.append(ids[:n_remaining])
                n_remaining -= len(ids)
            starts = entry["shard_start"] + entry["first_start"] + offsets[:-1]
            yield entry["doc_ids"], starts, np.diff(offsets), tokens.serialise_ids(
                np.concatenate(parts)[n_skipped:], offsets
            )

    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(
        filesystem.literal(f"{folder}/shards")
    )
    total_ids = shards.agg(F.sum("shard_ids")).first()[0] or 0
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_ids / _IDS_PER_READ_TASK)
    )
    entries = (
        read_chunk_index(spark, folder)
        .filter(F.col("first_start").isNotNull())
        .join(shards, "shard")
    )
    sorted_entries = entries.repartitionByRange(
        n_tasks, "shard", "position"
    ).sortWithinPartitions("shard", "position")
    return map_arrow_partitions(
        sorted_entries,
        read_documents,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def encode_chunk(ids: np.ndarray, level: int) -> bytes:
    ids = np.ascontiguousarray(ids, tokens.ID_DTYPE)
    compressor = zstandard.ZstdCompressor(level=level)
    frames = [
        compressor.compress(plane.tobytes())
        for plane in ids.view(np.uint8).reshape(len(ids), -1).T
    ]
    return b"".join(
        [_HEADER.pack(len(ids), zlib.crc32(ids), *map(len, frames)), *frames]
    )


def decode_chunk(source: pa.NativeFile) -> np.ndarray:
    """Decode the chunk at the file's current position and return its token ids."""
    n_ids, checksum, *frame_sizes = _HEADER.unpack(source.read(_HEADER.size))
    planes = [
        np.frombuffer(zstandard.decompress(source.read(size)), np.uint8)
        for size in frame_sizes
    ]
    ids = np.stack(planes, axis=1).view(tokens.ID_DTYPE).ravel()
    if len(ids) != n_ids or zlib.crc32(ids) != checksum:
        raise ValueError("a chunk of token ids does not match its checksum")
    return ids


def _shard_by_input_split(texts: DataFrame) -> DataFrame | None:
    """Assign one ``shard`` per (task, input file) pair, provided their id ranges do not overlap."""
    try:
        ids_with_split = texts.select(
            "doc_id",
            F.spark_partition_id().alias("task"),
            F.input_file_name().alias("file"),
        )
    except AnalysisException:
        # Rows joined from multiple tables have no input file name.
        return None
    splits = (
        ids_with_split.groupBy("task", "file")
        .agg(F.min(_sort_key()).alias("first"), F.max(_sort_key()).alias("last"))
        .collect()
    )
    splits.sort(key=lambda split: split.first)
    if not all(split.file for split in splits) or any(
        prev.last >= curr.first for prev, curr in pairwise(splits)
    ):
        return None
    return texts.withColumn(
        "shard", _count_preceding_bounds([split.last for split in splits], operator.lt)
    )


def _shard_by_quantiles(texts: DataFrame) -> DataFrame:
    """Range-partition into one ``shard`` per task. Unlike ``orderBy``, this does not rescan texts to pick bounds."""
    n_shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = F.expr(
        f"array({', '.join(f'{shard / n_shards}D' for shard in range(1, n_shards + 1))})"
    )
    bounds = (
        texts.agg(F.percentile_approx(_sort_key(), quantiles, 20 * n_shards)).first()[0]
        or []
    )[:-1]
    # An id equal to a bound can go on either side of it, which spreads a skewed id across shards.
    min_shard = _count_preceding_bounds(bounds, operator.lt)
    max_shard = _count_preceding_bounds(bounds, operator.le)
    shard = min_shard + F.when(
        min_shard < max_shard, F.pmod(F.hash("text"), max_shard - min_shard + 1)
    ).otherwise(0)
    return texts.withColumn("shard", shard).repartitionById(n_shards, "shard")


def _sort_key() -> Column:
    return F.coalesce("doc_id", F.lit(np.iinfo(np.int64).min))


def _count_preceding_bounds(
    bounds: list[int], precedes: Callable[[Column, Column], Column]
) -> Column:
    """Count the sorted bounds that precede each row's id, using binary search."""
    bounds_array = F.expr(
        f"CAST(array({', '.join(f'{bound}L' for bound in bounds)}) AS ARRAY<BIGINT>)"
    )

    def advance(count: Column, step: Column) -> Column:
        return count + F.when(
            precedes(F.try_element_at(bounds_array, count + step), _sort_key()), step
        ).otherwise(0)

    return F.aggregate(
        F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)]),
        F.lit(0),
        advance,
    )


def _iter_blocks(
    encoded_batches: Iterable[tuple[list, np.ndarray, np.ndarray]], block_size: int
) -> Iterator[_Block]:
    """Regroup ``(doc_ids, ids, offsets)`` batches into blocks of ``block_size`` ids. The last may be shorter."""
    position, pending_ids, pending_docs = 0, np.empty(0, tokens.ID_DTYPE), []
    for doc_ids, ids, offsets in encoded_batches:
        pending_docs += zip(
            doc_ids,
            (position + len(pending_ids) + offsets).tolist(),
            np.diff(offsets).tolist(),
        )
        pending_ids = np.concatenate([pending_ids, ids])
        while len(pending_ids) >= block_size:
            block_docs = [
                document
                for document in pending_docs
                if document[1] < position + block_size
            ]
            yield _Block(position, pending_ids[:block_size], block_docs)
            position, pending_ids, pending_docs = (
                position + block_size,
                pending_ids[block_size:],
                pending_docs[len(block_docs) :],
            )
    if len(pending_ids):
        yield _Block(position, pending_ids, pending_docs)
