import pytest

import corpus_pipeline
from hirelake.llm import queries
from hirelake.sources.scratch import materialize
from tests.comparing import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    collect_records,
    read_sample_table,
)

CONFLICTING_COLUMNS = (
    "score",
    "rejected",
    "kept",
    "content",
    "quality",
    "fingerprint",
    "identity",
    "row",
    "start",
)


def collect_doc_ids(df) -> list:
    return [row["doc_id"] for row in collect_records(df.select("doc_id"))]


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, medium_export):
    good_ids = {
        row["doc_id"]
        for row in read_sample_table(medium_export, "labels")
        if row["quality"] == 1
    }
    originals = read_sample_table(medium_export, "documents")
    clean_texts = {
        row["doc_id"]: row["text"]
        for row in originals
        if row["doc_id"] in good_ids and len(row["text"]) > 1000
    }
    longest_text = max(clean_texts.values(), key=len)
    # Synthetic cases: an unknown language, a navigation menu, a near-duplicate and a duplicate row.
    injected_texts = {
        -1: " ".join(f"слово{number} и" for number in range(99)),
        -2: " | ".join(dict.fromkeys(longest_text.split())),
        10_000: longest_text + " the",
    }
    rows = [
        *injected_texts.items(),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, start=20_000),
        min(clean_texts.items()),
    ]
    docs_df = queries.read_table(spark, medium_export, "documents")
    docs_df = docs_df.unionByName(
        make_df(spark, rows, "doc_id BIGINT, text STRING"), allowMissingColumns=True
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, medium_export))
        assert (
            docs_df.dtypes == input_df.dtypes and docs_df.exceptAll(input_df).isEmpty()
        )
        ids_by_stage.append(collect_doc_ids(docs_df))
    known_language_ids, content_ids, deduped_ids = ids_by_stage
    assert (
        injected_texts.keys() - set(known_language_ids) == {-1}
        and None not in known_language_ids
    )
    assert injected_texts.keys() & set(content_ids) == {
        10_000
    } and clean_texts.keys() <= set(content_ids)
    assert max(deduped_ids) < 10_000 and len(
        {originals[doc_id]["text"] for doc_id in deduped_ids}
    ) == len(deduped_ids)
    assert set(
        collect_doc_ids(corpus_pipeline.pack(spark, docs_df, medium_export))
    ) == set(deduped_ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, small_export, name, stage):
    assert stage(
        spark,
        queries.read_table(spark, small_export, "documents").limit(0),
        small_export,
    ).isEmpty()


def test_pipeline_packs_documents_without_truncation(spark, small_export):
    token_ids = reference_token_ids(
        queries.BYTE_TOKENIZER,
        [row["text"] for row in read_sample_table(small_export, "documents")],
    )
    packed_lengths = dict(
        corpus_pipeline.run(spark, small_export)
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert 0.6 * len(token_ids) < len(packed_lengths) < len(token_ids)
    assert all(
        length == len(token_ids[doc_id]) + 1
        for doc_id, length in packed_lengths.items()
    )
