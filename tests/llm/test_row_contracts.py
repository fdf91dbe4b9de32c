"""Contract tests shared by all row-annotating operators."""

import pytest
from pyspark import TaskContext

from hirelake.llm import (
    bpe,
    language,
    licences,
    line_labelling,
    packing,
    quality_ranking,
    simhash,
    token_files,
)
from hirelake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.comparing import assert_same_rows, make_df, get_physical_plan, collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    collect_records,
    tokenizer_path,
)

OPERATORS = {
    "features": quality_ranking.text_features,
    "kept": line_labelling.label_lines,
    "licences": licences.scan_licences,
    "n_tokens": lambda df: bpe.encode_texts(df, tokenizer_path(WORD_TOKENIZER)),
    "score": lambda df: language.identify_languages(df, language.LanguageModels({})),
}


def fail_first_attempt(df):
    """Make every task fail on its first attempt, after emitting all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_rows_and_overwrites_only_conflicting_columns(spark, added):
    rows = [
        (1, "Some text.", "old", 5),
        (1, "Some text.", "old", 5),
        (None, None, None, None),
    ]
    result = OPERATORS[added](
        make_df(
            spark, rows, f"doc_id INT, text STRING, {added.upper()} STRING, `a.b` INT"
        )
    )
    first, second, null_row = collect_records(result)
    assert first == second and first["a.b"] == 5 and first[added] != "old"
    assert (
        null_row["text"] is None
        and null_row[added] is not None
        and added.upper() not in null_row
    )
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_no_rows(spark, added):
    assert OPERATORS[added](make_documents_df(spark, [])).select(added).collect() == []


def test_task_retries_do_not_change_results(spark, tmp_path):
    docs = make_documents_df(spark, [generate_prose(seed % 7) for seed in range(20)])
    path = tokenizer_path(BYTE_TOKENIZER)
    packed_df = packing.pack_documents(docs, path, 1, capacity=128)
    assert_same_rows(fail_first_attempt(packed_df), collect_tuples(packed_df))
    assert simhash.drop_near_duplicates(fail_first_attempt(docs)).count() == 7
    token_files.write_token_files(fail_first_attempt(docs), str(tmp_path), path, 0)
    assert (
        fail_first_attempt(token_files.read_token_files(spark, str(tmp_path))).count()
        == 20
    )
