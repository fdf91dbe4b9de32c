import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import line_labelling, queries
from hirelake.llm.characters import CharClass
from hirelake.llm.line_labelling import (
    PRIOR_MODEL,
    ChainLikelihood,
    label_lines,
    viterbi,
)
from hirelake.llm.measures import compute_line_stats
from tests.comparing import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    collect_records,
    read_sample_table,
    very_long_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def score_labelling(labels, scores, cohesion: float) -> float:
    return np.dot(labels, scores) + cohesion * sum(
        prev == curr for prev, curr in pairwise(labels)
    )


def make_menu_line(seed: int, n_words: int) -> str:
    return " | ".join(generate_prose(seed, n_words).replace(".", "").split())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aé#😀 \n\t\r\u00a0", "a ", "a b "])).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_line_stats_match_reference_counts(texts):
    counts, _, offsets = compute_line_stats(pa.array(texts))
    total = counts.summed(offsets)
    columns = total.words, total.word_characters, total.characters[:, CharClass.SYMBOL]
    assert list(zip(*columns, total.duplicate_lines, total.repeat_words)) == list(
        map(plain_counts, texts)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=7), st.integers(-3, 3))
def test_viterbi_finds_optimal_labelling(scores, cohesion):
    best_score = max(
        score_labelling(labels, scores, cohesion)
        for labels in product((0, 1), repeat=len(scores))
    )
    assert score_labelling(viterbi(scores, cohesion), scores, cohesion) == best_score


def test_viterbi_smooths_low_confidence_lines_and_labels_ties_as_content():
    assert viterbi([3, -1, 3, -9, 1, -9], cohesion=1) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert viterbi([0, 0], cohesion=1) == [True, True]


def test_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 2))
    labels = rng.random(9) < 0.5
    weights = rng.normal(size=4)
    offsets = np.array([0, 1, 4, 9])

    def compute_reference_loss(weights: np.ndarray) -> float:
        loss = 0.0
        for start, stop in pairwise(offsets):
            scores = features[start:stop] @ weights[:2] + weights[2]
            path_scores = [
                score_labelling(path, scores, weights[3])
                for path in product((0, 1), repeat=stop - start)
            ]
            loss += np.logaddexp.reduce(path_scores) - score_labelling(
                labels[start:stop], scores, weights[3]
            )
        return loss

    loss, gradient = ChainLikelihood(features, labels, offsets)(weights)
    numerical_gradient = [
        (
            compute_reference_loss(weights + step)
            - compute_reference_loss(weights - step)
        )
        / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert loss == pytest.approx(compute_reference_loss(weights))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, very_long_text()]
    rows = collect_records(label_lines(make_documents_df(spark, texts)))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert [row["kept"] for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [True]


def test_filters_documents_by_content_ratio_and_word_count(spark):
    body = generate_prose(1, 80)
    texts = [
        f"{make_menu_line(2, 10)}\n\n{body}\n{make_menu_line(3, 10)}",
        f"{body}\n{make_menu_line(2, 200)}",
        generate_prose(4, 49),
        generate_prose(4, 50),
    ]
    mostly_content, mostly_boilerplate, too_short, long_enough = collect_records(
        label_lines(make_documents_df(spark, texts))
    )
    assert mostly_content["line_is_content"] == [False, False, True, True, False]
    assert mostly_content["content"] == body and mostly_content["kept"]
    assert (mostly_boilerplate["base_failed"], mostly_boilerplate["kept"]) == (
        False,
        False,
    )
    assert (too_short["base_failed"], too_short["kept"], long_enough["kept"]) == (
        True,
        False,
        True,
    )


def test_fit_returns_prior_model_without_valid_labels(spark):
    labels_df = make_df(
        spark, [(0, None), (None, 1), (7, 0)], "doc_id BIGINT, quality INT"
    )
    lines = line_labelling.weakly_labelled_lines(
        make_documents_df(spark, [generate_prose(1)]), labels_df
    )
    assert line_labelling.fit_line_model(lines) == PRIOR_MODEL


def test_trained_model_predicts_held_out_labels(spark, medium_export):
    docs_df, labels_df = (
        queries.read_table(spark, medium_export, name)
        for name in ("documents", "labels")
    )
    model = line_labelling.fit_line_model(
        line_labelling.weakly_labelled_lines(
            docs_df, labels_df.filter("doc_id % 2 = 0")
        )
    )
    predictions_df = label_lines(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rates = dict(
        predictions_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert model.cohesion > 0 and keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_content_filter_query_reports_counts_for_every_document(spark, small_export):
    rows = collect_records(queries.content_filter_results(spark, small_export))
    for row, document in zip(
        rows, read_sample_table(small_export, "documents"), strict=True
    ):
        n_words, *_, n_repeat_words = expected = plain_counts(document["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected
        assert row["base_failed"] == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert not (row["base_failed"] and row["kept"])
