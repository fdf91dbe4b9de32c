import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import queries, token_files
from hirelake.llm.queries import BYTE_TOKENIZER
from tests.comparing import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_prose,
    collect_records,
    read_sample_table,
    tokenizer_path,
)


def write(df, output_dir, **options):
    token_files.write_token_files(
        df, str(output_dir), tokenizer_path(BYTE_TOKENIZER), 0, **options
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1))
def test_chunk_round_trips_any_uint32_ids(ids):
    chunk = token_files.encode_chunk(np.array(ids, np.uint32), level=3)
    assert token_files.decode_chunk(pa.BufferReader(chunk)).tolist() == ids


def test_unused_byte_planes_add_negligible_size():
    ids = np.random.default_rng(0).integers(0, 1 << 16, 100_000)
    assert len(token_files.encode_chunk(ids, level=3)) < 2.01 * len(ids)


def test_corrupt_chunk_fails_checksum():
    chunk = bytearray(
        token_files.encode_chunk(
            np.random.default_rng(0).integers(0, 1 << 16, 1000), level=3
        )
    )
    chunk[500] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_chunk(pa.BufferReader(chunk))


@pytest.mark.parametrize("block_ids", [7, 1 << 17])
def test_round_trip_preserves_document_order_across_chunks_and_shards(
    spark, tmp_path, block_ids
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 2000), *EDGE_CASE_TEXTS]
    write(
        make_documents_df(spark, texts).orderBy("text"), tmp_path, block_ids=block_ids
    )

    expected = [[*ids, 0] for ids in reference_token_ids(BYTE_TOKENIZER, texts)]
    rows = collect_records(token_files.read_token_files(spark, str(tmp_path)))
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == expected
    assert [row["start"] for row in rows] == list(
        accumulate(map(len, expected), initial=0)
    )[:-1]
    index = token_files.read_chunk_index(spark, str(tmp_path))
    assert (
        1
        < index.select("file").distinct().count()
        >= index.filter(f"n_ids != {block_ids}").count()
    )


@pytest.mark.parametrize(
    ("file_of", "shards"), [("doc_id div 10", 3), ("doc_id % 3", 8)]
)
def test_range_partitioned_files_become_shards_without_shuffle(
    spark, tmp_path, set_conf, file_of, shards
):
    set_conf("spark.sql.files.minPartitionNum", 1)
    texts = [generate_prose(seed, 20) for seed in range(30)]
    df = (
        make_documents_df(spark, texts)
        .selectExpr("*", f"{file_of} AS part")
        .orderBy("text")
        .coalesce(1)
    )
    df.write.parquet(str(tmp_path / "input"), partitionBy="part")
    write(spark.read.parquet(str(tmp_path / "input")), tmp_path / "tokens")

    stored = collect_records(
        token_files.read_token_files(spark, str(tmp_path / "tokens")), "start"
    )
    assert [
        np.frombuffer(row["ids"], "<u4")[:-1].tolist() for row in stored
    ] == reference_token_ids(BYTE_TOKENIZER, texts)
    assert len(list((tmp_path / "tokens" / "planes").iterdir())) == shards


def test_stores_rows_with_null_and_duplicate_doc_ids(spark, tmp_path):
    rows = [(5, "a", 1), (None, "b c", 1), (5, "a", 1), (-3, None, 1)]
    write(make_df(spark, rows, "doc_id INT, text STRING, start INT"), tmp_path)
    stored = collect_records(
        token_files.read_token_files(spark, str(tmp_path)), "start"
    )
    assert [(row["doc_id"], row["start"]) for row in stored] == [
        (None, 0),
        (-3, 3),
        (5, 4),
        (5, 6),
    ]


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write(make_documents_df(spark, []), tmp_path)
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, ["a"]), tmp_path)


def test_ignores_orphaned_file_from_failed_attempt(spark, tmp_path):
    write(make_documents_df(spark, ["a b"]), tmp_path)
    (tmp_path / "planes" / "shard-000000-abandoned.bin").write_bytes(b"half a chunk")
    assert [
        row["n_tokens"]
        for row in collect_records(token_files.read_token_files(spark, str(tmp_path)))
    ] == [3]


def test_report_covers_entire_token_stream(spark, small_export):
    texts = [row["text"] for row in read_sample_table(small_export, "documents")]
    expected = [
        np.array([*ids, 0], "<u4") for ids in reference_token_ids(BYTE_TOKENIZER, texts)
    ]
    starts = accumulate(map(len, expected), initial=0)
    assert [
        tuple(row.values())
        for row in collect_records(queries.token_file_round_trip(spark, small_export))
    ] == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, (ids, start) in enumerate(zip(expected, starts))
    ]
