import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm import bpe, queries, ragged, tokens
from hirelake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.comparing import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_prose,
    collect_records,
    read_sample_table,
    tokenizer_path,
    very_long_text,
)

MERGES = [
    ["a", "a"],
    ["a", "b"],
    ["aa", "aa"],
    ["b", "a"],
    ["ab", "ab"],
    ["aa", "b"],
    ["ba", "a"],
]
VOCABULARY = {
    token: token_id for token_id, token in enumerate(["a", "b", *map("".join, MERGES)])
}
FRAGMENTS = [
    *" \n\t\r.,'aZé1!\u00a0\u0301\u2028\x85",
    "  ",
    "\n\n",
    "'s",
    "ing",
    "<|endoftext|>",
    "語",
]


def merged_one_by_one(word: str) -> list[int]:
    parts = list(word)
    while candidates := [
        (MERGES.index(parts[i : i + 2]), i)
        for i in range(len(parts))
        if parts[i : i + 2] in MERGES
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [VOCABULARY[part] for part in parts]


@cache
def loaded(name: str) -> tuple[Tokenizer, dict]:
    return Tokenizer.from_file(tokenizer_path(name)), json.loads(
        Path(tokenizer_path(name)).read_text("utf-8")
    )


@cache
def remembering_encoder(name: str) -> tokens.TextEncoder:
    return tokens.library_encoder(json.dumps(loaded(name)[1]))


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", min_size=1, max_size=20), max_size=8))
def test_pair_index_matches_naive_lowest_rank_merging(words):
    symbols = np.array([VOCABULARY[letter] for letter in "".join(words)], int)
    index = bpe.PairIndex(
        bpe.MergeTable(VOCABULARY, MERGES),
        symbols,
        ragged.offsets_from_sizes(list(map(len, words))),
    )
    assert ragged.to_list_array(*index.merge_all()).to_pylist() == list(
        map(merged_one_by_one, words)
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunking_and_caching_preserve_token_ids(name, texts):
    expected = [loaded(name)[0].encode(text).ids for text in texts]
    assert (
        ragged.to_list_array(*remembering_encoder(name)(pa.array(texts))).to_pylist()
        == expected
    )


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokens, "_POOLED_IDS", 500)
    encode = tokens.library_encoder.__wrapped__(json.dumps(loaded(BYTE_TOKENIZER)[1]))
    texts = [generate_prose(seed % 3) for seed in range(9)]
    assert [
        encode(pa.array([text]))[0].tolist() for text in texts
    ] == reference_token_ids(BYTE_TOKENIZER, texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, very_long_text()]
    path = tokenizer_path(name)
    rows = collect_records(
        bpe.decode_ids(bpe.encode_texts(make_documents_df(spark, texts), path), path)
    )
    expected = reference_token_ids(name, texts)
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == expected
    assert [row["n_tokens"] for row in rows] == list(map(len, expected))
    assert [row["decoded"] for row in rows] == loaded(name)[0].decode_batch(
        expected, skip_special_tokens=False
    )


def test_round_trip_query_hashes_every_document(spark, small_export):
    expected = reference_token_ids(
        WORD_TOKENIZER,
        [row["text"] for row in read_sample_table(small_export, "documents")],
    )
    for row, ids in zip(
        collect_records(queries.bpe_round_trip(spark, small_export)),
        expected,
        strict=True,
    ):
        decoded = loaded(WORD_TOKENIZER)[0].decode(ids, skip_special_tokens=False)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_decode_ignores_null_and_unknown_ids(spark):
    rows = [
        (0, None, "old"),
        (1, np.array([64, 4_000_000_000, 65], "<u4").tobytes(), "old"),
    ]
    df = make_df(spark, rows, "doc_id INT, ids BINARY, decoded STRING")
    assert [
        row["decoded"]
        for row in collect_records(bpe.decode_ids(df, tokenizer_path(WORD_TOKENIZER)))
    ] == ["", "a b"]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="must come after"):
        bpe.MergeTable(VOCABULARY, MERGES[::-1])


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    config = loaded(WORD_TOKENIZER)[1]
    (tmp_path / "noisy.json").write_text(
        json.dumps(config | {"model": config["model"] | {"dropout": 0.1}})
    )
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode_texts(make_documents_df(spark, []), str(tmp_path / "noisy.json"))
