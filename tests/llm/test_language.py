import random
import zlib
from collections import Counter

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.kneser_ney import KneserNey, ngram_hashes
from hirelake.llm.language import (
    identify_languages,
    keep_known_languages,
    train_language_models,
)
from tests.comparing import make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_records,
    read_sample_table,
)

LABELLED_SCHEMA = "text STRING, lang STRING"
SENTENCE = "the cat sat on the mat and then the cat ate the rat that sat there"


def hash_text_ngrams(text: str) -> np.ndarray:
    return ngram_hashes(
        np.array(list(map(ord, text)), np.uint16), np.array([0, len(text)]), ord(" ")
    )


def reference_ngram_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 2.0**-16
    backoff_prob = reference_ngram_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not successor_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def learned(spark, medium_export):
    return train_language_models(queries.read_table(spark, medium_export, "documents"))


def test_kneser_ney_matches_reference_implementation():
    model = KneserNey(*np.unique(hash_text_ngrams(SENTENCE), return_counts=True))
    counts = Counter(
        f"   {SENTENCE}"[start : start + 4] for start in range(len(SENTENCE))
    )
    text = "that zebra sat on the cat"
    expected = [
        reference_ngram_probability(f"   {text}"[start : start + 4], counts)
        for start in range(len(text))
    ]
    assert np.exp2(-model.bits(hash_text_ngrams(text))) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("context", ["the", "xhe", "zzz"])
def test_conditional_probabilities_sum_to_one(context):
    model = KneserNey(*np.unique(hash_text_ngrams(SENTENCE), return_counts=True))
    ngrams = hash_text_ngrams(context)[-1] << np.uint64(16) | np.arange(
        1 << 16, dtype=np.uint64
    )
    assert np.exp2(-model.bits(ngrams)).sum() == pytest.approx(1, rel=1e-5)


def test_held_out_documents_are_identified_and_not_rejected(spark, medium_export):
    true_labels = [row["lang"] for row in read_sample_table(medium_export, "documents")]
    rows = collect_records(queries.document_languages(spark, medium_export))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(len(true_labels))
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.005
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_unknown_scripts_and_noise_are_rejected_but_get_a_prediction(spark, learned):
    # Synthetic inputs: a Russian sentence and random letters.
    texts = [
        "Это предложение написано по-русски.",
        "".join(random.Random(0).choices("bcdfgjkqvwxz ", k=400)),
    ]
    for row in collect_records(
        identify_languages(make_documents_df(spark, texts), learned)
    ):
        assert (
            row["rejected"]
            and row["score"] < 0.1
            and row["lang_pred"] in learned.models
        )


def test_only_texts_without_letters_are_undetermined(spark, learned):
    for row in collect_records(
        identify_languages(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, "\u0301"]), learned
        )
    ):
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in learned.models and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_long_text_is_scored_without_truncation(spark, learned, medium_export):
    rows = read_sample_table(medium_export, "documents")
    french, english = (
        " ".join(row["text"] for row in rows if row["lang"] == lang)
        for lang in ("fr", "en")
    )
    (row,) = collect_records(
        identify_languages(
            make_documents_df(spark, [french + 2 * english]), learned
        ).drop("text")
    )
    assert row["lang_pred"] == "en"


def test_breaks_ties_by_name_and_ignores_invalid_training_rows(spark):
    rows = [("ab ab", "y"), ("ab ab", "x"), ("cd", None), (None, "v"), ("42", "w")]
    models = train_language_models(make_df(spark, rows, LABELLED_SCHEMA))
    assert list(models.models) == ["x", "y"]
    assert (
        collect_records(identify_languages(make_documents_df(spark, ["ab"]), models))[
            0
        ]["lang_pred"]
        == "x"
    )


def test_untrained_filter_drops_only_texts_without_letters(spark):
    models = train_language_models(make_df(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        keep_known_languages(make_documents_df(spark, ["abc", "123", None]), models)
    ) == [(0, "abc")]


def test_pruned_models_remain_accurate(spark, medium_export):
    docs_df = queries.read_table(spark, medium_export, "documents")
    predictions_df = identify_languages(
        docs_df, train_language_models(docs_df, max_ngrams=2000)
    )
    assert predictions_df.filter("lang != lang_pred").count() < 20
    with pytest.raises(ValueError, match="max_languages"):
        train_language_models(docs_df, max_languages=2)


def test_models_too_large_to_broadcast_give_the_same_result(spark, small_export):
    train_df = queries.read_table(spark, small_export, "documents")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_table(small_export, "documents")[:40]),
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "'old' AS SCORE", "1 AS key", "2 AS `a.b`"
    )
    broadcast_models = train_language_models(train_df)
    distributed_models = train_language_models(train_df, max_broadcast_ngrams=500)
    assert (
        0 < len(distributed_models.common) <= 500
        and distributed_models.calibrations.keys()
        == broadcast_models.calibrations.keys()
        != set()
    )
    expected, actual = (
        collect_records(identify_languages(docs_df, models))
        for models in (broadcast_models, distributed_models)
    )
    for column in ("score", "cross_entropy"):
        column_values = (
            np.array([row.pop(column) for row in result], float)
            for result in (actual, expected)
        )
        np.testing.assert_allclose(*column_values, rtol=1e-4, atol=1e-6)
    assert actual == expected
