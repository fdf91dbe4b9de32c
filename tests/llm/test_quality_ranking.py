import zlib

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.measures import FEATURES
from hirelake.llm.quality_ranking import (
    classify_quality,
    fit_strengths,
    sample_preference_pairs,
    rank_corpus,
)
from tests.comparing import make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    collect_records,
    read_sample_table,
    very_long_text,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, len(FEATURES)))
    true_weights = rng.normal(size=len(FEATURES)) / 2
    left_ids, right_ids = rng.integers(0, 300, (2, 8000))
    left_wins = (
        rng.logistic(size=8000)
        < (features[left_ids] - features[right_ids]) @ true_weights
    )
    pairs = np.where(left_wins, [left_ids, right_ids], [right_ids, left_ids]).T.tolist()
    fitted_weights = fit_strengths(
        make_df(
            spark,
            list(enumerate(features.tolist())),
            "doc_id BIGINT, features ARRAY<DOUBLE>",
        ),
        make_df(spark, pairs, "winner BIGINT, loser BIGINT"),
        max_pairs=8000,
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_sampled_pairs_respect_limit_and_prefer_higher_label(spark):
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(40)], LABELS_SCHEMA
    )
    pairs = collect_tuples(sample_preference_pairs(labels_df, max_pairs=30))
    assert len(set(pairs)) == 30 and all(
        winner % 2 > loser % 2 for winner, loser in pairs
    )


def test_explicit_quantile_is_computed_over_all_documents(spark):
    strengths_df = spark.range(1000).selectExpr("id / 10 AS strength")
    ranking = rank_corpus(
        strengths_df,
        strengths_df.selectExpr("strength", "1 AS quality").limit(3),
        quantile=0.25,
    )
    assert (
        ranking.quantiles[ranking.cut] == 0.25
        and 24.9 < ranking.strengths[ranking.cut] <= 25
    )
    assert collect_tuples(
        strengths_df.select(ranking.quantile_of(strengths_df.strength))
    ) == [(n / 1000,) for n in range(1000)]


def test_predicts_held_out_labels(spark, medium_export):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(medium_export, "labels")
    }
    rows = collect_records(queries.quality_scores(spark, medium_export))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in range(len(rows))
    ]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    rejected_quantiles = [row["quantile"] for row in rows if not row["predicted"]]
    assert (
        max(rejected_quantiles)
        < len(rejected_quantiles) / len(rows)
        == min(row["quantile"] for row in rows if row["predicted"])
    )
    for quality in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == quality
        ]
        assert np.mean([row["predicted"] == quality for row in held_out_rows]) > 0.9


def test_edge_cases_are_scored_and_identical_texts_score_equally(spark):
    texts = [
        generate_prose(1),
        generate_prose(2).upper().replace(" ", "!! "),
        *EDGE_CASE_TEXTS,
        very_long_text(),
        generate_prose(1),
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "'x' AS features", "'y' AS quality"
    )
    labels_df = make_df(
        spark, [(0, 1), (0, 1), (1, 0), (2, None), (None, 0), (999, 0)], LABELS_SCHEMA
    )
    good, duplicate, bad, null, empty, *other_rows = collect_records(
        classify_quality(docs_df.union(docs_df.filter("doc_id = 0")), labels_df)
    )
    assert (good["predicted"], bad["predicted"]) == (1, 0)
    assert (
        good == duplicate
        and good["score"] == other_rows[-1]["score"]
        and null["score"] == empty["score"]
    )
    assert len(other_rows) == len(texts) - 4 and all(
        0 <= row["score"] <= 1 for row in other_rows
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_predicts_constant_label_without_preference_pairs(spark, labels, predicted):
    rows = collect_records(
        classify_quality(
            make_documents_df(spark, ["a", "b c"]),
            make_df(spark, labels, LABELS_SCHEMA),
        )
    )
    assert [row["predicted"] for row in rows] == [predicted] * 2


def test_empty_input_returns_empty_result(spark):
    assert (
        classify_quality(
            make_documents_df(spark, []), make_df(spark, [(0, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )
