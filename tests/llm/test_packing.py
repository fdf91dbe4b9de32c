import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import queries
from hirelake.llm.packing import (
    HarmonicPacker,
    Piece,
    pack_documents,
    pack_sequences,
    compute_piece_lengths,
)
from hirelake.llm.queries import BYTE_TOKENIZER
from tests.comparing import make_df, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    collect_records,
    read_sample_table,
    tokenizer_path,
    very_long_text,
)


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def test_size_class_emits_sequence_at_fixed_piece_count():
    packer = HarmonicPacker(capacity=12, classes=4)
    emitted = [
        packer.add(Piece(0, 0, length, length, b""))
        for length in (5, 4, 7, 4, 3, 6, 3, 3, 2, 4, 2, 5)
    ]
    lengths = [
        [piece.length for piece in pieces]
        for pieces in (*filter(None, emitted), *packer.finish())
    ]
    assert lengths == [[7], [5, 6], [4, 4, 4], [3, 3, 3, 2], [5, 2]]


@settings(database=None)
@given(st.integers(1, 20_000))
def test_splitting_preserves_token_count_and_bounds_padding(n_tokens):
    lengths = compute_piece_lengths(n_tokens, 2048, 12, 0.02)
    assert sum(lengths) == n_tokens and min(lengths) > 0
    assert (
        sum(
            2048 // (2048 // length) - length
            for length in lengths
            if 2048 // length < 12
        )
        <= 0.02 * n_tokens
    )
    assert len(compute_piece_lengths(n_tokens, 2048, 12, 1.0)) == -(-n_tokens // 2048)


def test_packs_each_token_exactly_once_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, very_long_text()]
    pieces = collect_records(
        pack_documents(
            make_documents_df(spark, texts),
            tokenizer_path(BYTE_TOKENIZER),
            7,
            capacity=100,
        ),
        "start",
    )
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert (piece["start"], 4 * piece["length"]) == (
            len(ids_by_doc[piece["doc_id"]]),
            len(piece["ids"]),
        )
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert ids_by_doc == {
        doc_id: [*ids, 7]
        for doc_id, ids in enumerate(reference_token_ids(BYTE_TOKENIZER, texts))
    }
    assert max(sequence_lengths(pieces)) == 100


def test_duplicate_rows_and_null_doc_ids_are_packed_as_separate_documents(spark):
    docs_df = make_df(
        spark,
        [(1, "a", 9), (1, "a", 9), (None, None, 9)],
        "doc_id BIGINT, text STRING, offset INT",
    )
    packed_df = pack_documents(docs_df.coalesce(1), tokenizer_path(BYTE_TOKENIZER), 1)
    assert [
        (row["doc_id"], row["offset"]) for row in collect_records(packed_df, "offset")
    ] == [(1, 0), (1, 2), (None, 4)]
    assert "Exchange" not in get_physical_plan(packed_df)


def test_sequence_ids_are_unique_across_coalesced_partitions(spark):
    packed_df = pack_documents(
        make_documents_df(spark, ["a b c"] * 8),
        tokenizer_path(BYTE_TOKENIZER),
        1,
        capacity=4,
    )
    assert sequence_lengths(collect_records(packed_df.coalesce(1))) == [4] * 8


def test_pack_sequences_concatenates_pieces_in_order(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS * 2)
    path = tokenizer_path(BYTE_TOKENIZER)
    expected = defaultdict(list)
    for piece in collect_records(
        pack_documents(docs_df, path, 1, capacity=64), "offset"
    ):
        expected[piece["sequence_id"]].append(
            (piece["doc_id"], piece["length"], piece["ids"])
        )
    sequences_df = pack_sequences(docs_df, path, 1, pad_id=0, capacity=64)
    for row in collect_records(sequences_df, "sequence_id"):
        doc_ids, lengths, ids = map(list, zip(*expected.pop(row["sequence_id"])))
        assert (row["doc_ids"], row["lengths"], row["ids"][: 4 * row["n_tokens"]]) == (
            doc_ids,
            lengths,
            b"".join(ids),
        )
    assert not expected and "Exchange" not in get_physical_plan(sequences_df)
    assert pack_sequences(docs_df.limit(0), path, 1, pad_id=0).isEmpty()


@pytest.mark.parametrize(
    ("text", "padding"), [(None, 0), ("a", 0), ("a b", 5), ("a b c", 0), ("a b c d", 3)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, padding):
    sequences_df = pack_sequences(
        make_documents_df(spark, [text]),
        tokenizer_path(BYTE_TOKENIZER),
        1,
        pad_id=9,
        capacity=8,
    )
    (row,), (ids,) = collect_records(sequences_df, "sequence_id"), reference_token_ids(
        BYTE_TOKENIZER, [text]
    )
    assert np.frombuffer(row["ids"], "<u4").tolist() == [*ids, 1] + [9] * padding


def test_packs_corpus_with_low_padding_overhead(spark, medium_export):
    ids = reference_token_ids(
        BYTE_TOKENIZER,
        [row["text"] for row in read_sample_table(medium_export, "documents")],
    )
    pieces = collect_records(queries.packed_pieces(spark, medium_export))
    for piece in pieces:
        doc_token_ids = np.array([*ids[piece["doc_id"]], 1], "<u4")
        assert piece["doc_tokens"] == len(doc_token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            doc_token_ids[piece["start"] : piece["start"] + piece["length"]]
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids)) + len(ids)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.96 * 2048
