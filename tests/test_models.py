"""Tests that models beat naive baselines on holdout data, score every row, and handle malformed or missing input."""

import math
from collections import Counter
from datetime import date, timedelta
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from hirelake.models import common
from hirelake.models.common import predict_top_labels
from hirelake.models.employers import company_size_inference, employer_segments
from hirelake.models.forecast import posting_volume_forecast
from hirelake.models.occupations import title_occupation_groups
from hirelake.models.postings import (
    experience_level_inference,
    pay_estimates,
    skill_suggestions,
)
from hirelake.session import map_in_parallel
from hirelake.sources.scratch import materialize
from tests.comparing import (
    assert_same_rows,
    run_definition,
    make_df,
    get_physical_plan,
    query_definition,
    collect_tuples,
)
from tests.exports import to_epoch_millis, make_posting, write_export

# Maps each model to its output column and expected row count for a single unlabelled posting and company.
MODELS = {
    pay_estimates: ("estimated_pay", 1),
    experience_level_inference: ("predicted_level", 1),
    skill_suggestions: ("skill_abr", 0),
    company_size_inference: ("predicted_size", 1),
    employer_segments: ("segment", 1),
    posting_volume_forecast: ("forecast_postings", 56),
    title_occupation_groups: ("occupation_postings", 1),
}


def split_train_test(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return pdf[pdf.data_split == "train"], pdf[pdf.data_split == "test"]


@pytest.mark.parametrize("model", MODELS)
def test_model_handles_edge_case_unlabelled_and_empty_input(
    spark, tmp_path, awkward_export, empty_export, model
):
    posting = make_posting(1, original_listed_time=to_epoch_millis("2024-01-01"))
    unlabelled_export = write_export(
        tmp_path, job_postings=[posting], companies=[{"company_id": 1}]
    )
    exports = [awkward_export, unlabelled_export, empty_export]
    edge_case, single, empty = map_in_parallel(
        spark, lambda export: model(spark, export).toArrow(), exports
    )

    output_col, expected_single_count = MODELS[model]
    assert edge_case.num_rows > 0 and edge_case[output_col].null_count == 0
    assert (single.num_rows, empty.num_rows) == (expected_single_count, 0)
    assert edge_case.schema.types == single.schema.types == empty.schema.types


def test_pay_estimates_beat_median_baseline(spark, medium_export):
    pdf = pay_estimates(spark, medium_export).toPandas()
    train, test = split_train_test(pdf)

    def median_abs_log_error(estimate) -> float:
        return np.log(estimate / test.stated_pay).abs().median()

    assert [(len(pdf),)] == query_definition(
        "keyed_postings", medium_export, "SELECT count(job_key) FROM keyed_postings"
    )
    assert pdf.estimated_pay.between(0, math.inf, inclusive="neither").all()
    assert len(test) >= 200 and (test.job_id % 5 == 0).all()
    assert median_abs_log_error(test.estimated_pay) <= 0.7 * median_abs_log_error(
        train.stated_pay.median()
    )


def test_pay_estimates_are_scaled_per_currency(spark, tmp_path):
    salaries = [(None, "40000")] * 20 + [("JPY", "6000000"), ("jpy", None)]
    postings = [
        make_posting(5 * n + 1, currency=currency, med_salary=pay, pay_period="YEARLY")
        for n, (currency, pay) in enumerate(salaries)
    ]
    estimates_df = pay_estimates(
        spark, write_export(tmp_path, job_postings=postings)
    ).select("currency", "estimated_pay")
    assert dict(collect_tuples(estimates_df)) == pytest.approx(
        {"USD": 40_000, "JPY": 6_000_000, "jpy": 6_000_000}
    )


def test_identical_employers_get_same_size_and_segment(spark, tmp_path):
    export = write_export(
        tmp_path,
        companies=[
            {"company_id": company_id, "company_size": 0} for company_id in range(8)
        ],
        job_postings=[
            make_posting(1, company_name=str(company_id)) for company_id in range(8)
        ]
        * 3,
    )
    assert {
        row.predicted_size for row in company_size_inference(spark, export).collect()
    } == {0}
    assert {row.segment for row in employer_segments(spark, export).collect()} == {0}


def test_experience_level_inference_beats_majority_class_baseline(spark, medium_export):
    train, test = split_train_test(
        experience_level_inference(spark, medium_export).toPandas()
    )
    baseline = (test.stated_level == train.stated_level.mode()[0]).mean()
    assert len(test) >= 200
    assert (test.predicted_level == test.stated_level).mean() >= baseline + 0.2


def test_company_size_inference_beats_majority_class_baseline(spark, medium_export):
    pdf = company_size_inference(spark, medium_export).toPandas()
    train, test = split_train_test(pdf)
    baseline = (test.stated_size == train.stated_size.mode()[0]).mean()
    assert pdf.company_id.is_unique and pdf.predicted_size.between(0, 7).all()
    assert len(test) >= 100
    assert (test.predicted_size == test.stated_size).mean() >= baseline + 0.2


def test_skill_suggestions_beat_popularity_baseline(spark, medium_export):
    pdf = skill_suggestions(spark, medium_export).toPandas()
    job_skills = (
        run_definition("skills_of_jobs", medium_export)
        .to_pandas()
        .rename(columns={"job_key": "job_id"})
    )
    train, test = split_train_test(
        job_skills.merge(pdf[["job_id", "data_split"]].drop_duplicates())
    )
    baseline = test.skill_abr.isin(train.skill_abr.value_counts().index[:3]).mean()

    ((job_count,),) = query_definition(
        "keyed_postings",
        medium_export,
        "SELECT count(DISTINCT job_key) FROM keyed_postings",
    )
    assert pdf.position.value_counts().to_dict() == {
        1: job_count,
        2: job_count,
        3: job_count,
    }
    assert not pdf.duplicated(["job_id", "skill_abr"]).any()
    assert len(test.merge(pdf)) / len(test) >= baseline + 0.25


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path):
    def make_labelled_posting(job_id: int, title: str, pay: str, level: str) -> dict:
        return make_posting(
            job_id,
            title=title,
            med_salary=pay,
            pay_period="YEARLY",
            formatted_experience_level=level,
        )

    train_postings = [
        make_labelled_posting(job_id, "Cook", "30000", "Entry") for job_id in (1, 2, 3)
    ]
    holdout_postings = [
        make_labelled_posting(job_id, "Pilot", "90000", "Director")
        for job_id in (5, 10)
    ]
    export = write_export(
        tmp_path,
        job_postings=train_postings + holdout_postings,
        job_skills=[("1", "FOOD"), ("5", "AIR")],
    )

    assert all(
        math.isclose(row.estimated_pay, 30_000)
        for row in pay_estimates(spark, export).collect()
    )
    assert {
        row.predicted_level
        for row in experience_level_inference(spark, export).collect()
    } == {"Entry"}
    assert {row.skill_abr for row in skill_suggestions(spark, export).collect()} == {
        "FOOD"
    }


def test_materialization_count_is_independent_of_label_count(spark, monkeypatch):
    def count_materializations(num_labels: int) -> int:
        rows = [
            (n, f"class {n}", [f"own {n}", f"shared {n % 7}"], 1.0 + (n == 1))
            for n in range(num_labels)
        ]
        texts_df = make_df(spark, [*rows, (-1, None, ["unseen"], 0.0)], schema)
        monkeypatch.setattr(
            common, "materialize", materialize_spy := Mock(wraps=materialize)
        )
        predictions_df = predict_top_labels(texts_df, texts_df.dropna(), 1).select(
            "text_id", "label"
        )
        assert_same_rows(predictions_df, [(-1, "class 1"), *(row[:2] for row in rows)])
        return materialize_spy.call_count

    schema = "text_id BIGINT, label STRING, tokens ARRAY<STRING>, weight DOUBLE"
    assert count_materializations(1000) == count_materializations(2)


def test_common_tokens_are_scored_without_join_or_explode(spark):
    rows = [(n, f"class {n % 9}", [f"own {n % 9}", "shared"], 1.0) for n in range(27)]
    texts_df = make_df(
        spark, rows, "text_id BIGINT, label STRING, tokens ARRAY<STRING>, weight DOUBLE"
    )
    predictions_df = predict_top_labels(texts_df, texts_df, 1).select(
        "text_id", "label"
    )
    assert "Join" not in get_physical_plan(
        predictions_df
    ) and "Generate" not in get_physical_plan(predictions_df)
    assert_same_rows(predictions_df, [row[:2] for row in rows])


@pytest.mark.parametrize("labels, tokens", [(7, 40), (7, 5), (3, 5)])
def test_top_labels_are_independent_of_per_task_model_size_limits(
    spark, monkeypatch, labels, tokens
):
    rng = np.random.default_rng(0)
    rows = [
        (
            n,
            f"class {n % 7}",
            [f"word {word}" for word in rng.integers(40, size=n % 11)],
            1 / (1 + n % 3),
        )
        for n in range(90)
    ]
    counts = Counter()
    label_totals = Counter()
    token_totals = Counter()
    priors = Counter()
    for _, label, words, weight in rows:
        priors[label] += weight
        for word in words:
            counts[word, label] += weight
            label_totals[label] += weight
            token_totals[word] += weight

    def get_top_labels(words: list[str]) -> list[str]:
        def score(label: str) -> float:
            shares = (
                counts[word, label] / token_totals[word]
                for word in words
                if word in token_totals
            )
            token_scores = (
                math.log1p(9 * share * label_totals.total() / label_totals[label])
                for share in shares
            )
            return round(math.log(priors[label]) + sum(token_scores), 9)

        return sorted(priors, key=lambda label: (-score(label), label))[:3]

    rows.append((-1, None, ["unseen"], 0.0))
    texts_df = make_df(
        spark, rows, "text_id BIGINT, label STRING, tokens ARRAY<STRING>, weight DOUBLE"
    )
    monkeypatch.setattr(common, "_MOST_SHARED_LABELS", labels)
    monkeypatch.setattr(common, "_MOST_SHARED_TOKENS", tokens)
    expected = [
        (n, label, rank)
        for n, _, words, _ in rows
        for rank, label in enumerate(get_top_labels(words), 1)
    ]
    assert_same_rows(predict_top_labels(texts_df, texts_df.dropna(), 3), expected)


def test_pay_estimates_fit_high_salaries_but_ignore_single_outlier(spark, tmp_path):
    salaries = (
        [("Cook", "30000")] * 300
        + [("Surgeon", "600000")] * 200
        + [("Cook", "62400000")]
    )
    postings = [
        make_posting(5 * n + 1, title=title, med_salary=pay, pay_period="YEARLY")
        for n, (title, pay) in enumerate(salaries)
    ]
    estimates_df = pay_estimates(
        spark, write_export(tmp_path, job_postings=postings), max_features=1 << 10
    )
    expected = {30_000: 30_000, 600_000: 600_000, 62_400_000: 30_000}
    assert dict(
        collect_tuples(estimates_df.select("stated_pay", "estimated_pay"))
    ) == pytest.approx(expected, rel=0.05)


@pytest.fixture
def solver_sizes(monkeypatch) -> list[int]:
    """Record the coefficient count of each fit, since Spark's solver holds all coefficients in one process."""
    sizes, original_fit = [], LinearRegression.fit

    def fit_and_record_size(estimator, train_df):
        model = original_fit(estimator, train_df)
        sizes.append(model.numFeatures)
        return model

    monkeypatch.setattr(LinearRegression, "fit", fit_and_record_size)
    return sizes


@pytest.fixture
def sixty_employers(tmp_path) -> str:
    """Write an export of 60 employers with varying pay levels and three postings each, the last without a salary."""
    postings = [
        make_posting(
            15 * employer + index + 1,
            company_name=str(employer),
            title=title,
            med_salary=pay and str(pay * (1 + employer % 5 / 4)),
            pay_period="YEARLY",
        )
        for employer in range(60)
        for index, (title, pay) in enumerate(
            [("Cook", 30_000), ("Pilot", 90_000), ("Cook", None)]
        )
    ]
    return write_export(tmp_path, job_postings=postings)


def test_pay_solver_size_is_bounded_by_feature_count(
    spark, sixty_employers, solver_sizes
):
    assert pay_estimates(spark, sixty_employers).count() == 180
    assert 0 < max(solver_sizes) <= 60 + 2 + 5


def test_pay_estimates_are_consistent_when_features_exceed_solver_limit(
    spark, sixty_employers, solver_sizes, monkeypatch
):
    def compute_estimates() -> dict[int, float]:
        return dict(
            collect_tuples(
                pay_estimates(spark, sixty_employers).select("job_id", "estimated_pay")
            )
        )

    baseline = compute_estimates()
    solver_sizes.clear()
    monkeypatch.setattr("hirelake.models.ridge._MOST_SOLVER_SLOTS", 16)
    assert compute_estimates() == pytest.approx(baseline, rel=0.005)
    assert set(solver_sizes) == {16}
    assert baseline[15 * 4 + 3] > 1.2 * baseline[3]


def test_forecast_uses_full_history(spark, tmp_path):
    listings = [("2020-01-06", "Contract"), ("2024-01-01", "Other")]
    postings = [
        make_posting(
            1, original_listed_time=to_epoch_millis(day), formatted_work_type=work_type
        )
        for day, work_type in listings
    ]
    forecast_df = posting_volume_forecast(
        spark, write_export(tmp_path, job_postings=postings)
    )
    assert (
        forecast_df.where(
            "formatted_work_type = 'Contract' AND forecast_postings > 0"
        ).count()
        == 8
    )


def test_employer_segments_explain_feature_variance(spark, medium_export):
    segments_df = employer_segments(spark, medium_export)
    features_sql = """
        SELECT company_id, count(*), avg((remote_allowed IS TRUE)::INT), avg((sponsored IS TRUE)::INT),
            avg(((formatted_work_type = 'Full-time') IS TRUE)::INT),
            count(coalesce(min_salary, med_salary, max_salary)) / count(*)
        FROM keyed_postings WHERE company_id IS NOT NULL GROUP BY company_id"""
    assert_same_rows(
        segments_df.drop("segment"),
        query_definition("keyed_postings", medium_export, features_sql),
    )

    pdf = segments_df.toPandas()
    features = pdf.filter(like="_share").assign(volume=np.log(pdf.postings))
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == set(range(6))
    assert (residuals**2).to_numpy().sum() <= 0.65 * (scaled**2).to_numpy().sum()


def test_forecast_beats_mean_baseline_in_backtest(spark, medium_export):
    pdf = (
        posting_volume_forecast(spark, medium_export)
        .fillna({"formatted_work_type": "?"})
        .toPandas()
    )
    counts = (
        run_definition("stream_daily_postings", medium_export)
        .to_pandas()
        .fillna({"formatted_work_type": "?"})
    )
    age_days = counts.listing_day.map(lambda day: (counts.listing_day.max() - day).days)
    means = (
        counts[age_days.between(28, 55)].groupby("formatted_work_type").postings.sum()
        / 28
    )
    backtest = pdf[pdf.phase == "backtest"]

    def sum_abs_error(forecast: pd.Series) -> float:
        return (forecast - backtest.actual_postings).abs().sum()

    assert len(pdf) == 2 * len(backtest) == 56 * counts.formatted_work_type.nunique()
    assert backtest.actual_postings.sum() == counts[age_days < 28].postings.sum() >= 300
    assert sum_abs_error(backtest.forecast_postings) <= 0.9 * sum_abs_error(
        backtest.formatted_work_type.map(means).fillna(0)
    )


def test_backtest_learns_weekly_seasonality_without_leakage(spark, tmp_path):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(12)]
    spike = [mondays[-1] + timedelta(days=6)] * 80
    postings = [
        make_posting(n, original_listed_time=to_epoch_millis(str(day)))
        for n, day in enumerate(mondays * 2 + spike)
    ]
    rows = posting_volume_forecast(
        spark, write_export(tmp_path, job_postings=postings)
    ).collect()

    for row in rows:
        if row.phase == "backtest":
            assert row.forecast_postings == pytest.approx(
                2 if row.listing_day in mondays else 0
            )
        else:
            assert row.actual_postings is None


def test_occupations_match_manually_labelled_titles(spark, tmp_path, medium_export):
    labelled = pd.read_parquet(f"{medium_export}/title_labels.parquet").dropna()
    export = write_export(
        tmp_path,
        job_postings=[
            make_posting(n, title=title) for n, title in enumerate(labelled.title)
        ],
    )
    pdf = labelled.merge(
        title_occupation_groups(spark, export).toPandas(),
        left_on="title",
        right_on="job_title",
    )

    def count_pairs(*keys: str) -> int:
        return sum(math.comb(size, 2) for size in pdf.groupby(list(keys)).size())

    true_positives = count_pairs("occupation", "occupation_code")
    assert (
        true_positives / count_pairs("occupation") > 0.95
        and true_positives / count_pairs("occupation_code") > 0.95
    )


def test_title_variants_map_to_same_occupation(spark, tmp_path):
    long_title = "regional coordinator for the maintenance of rolling stock and signalling equipment"
    variants = {
        "data analyst": ["Data Analyst"] * 9
        + [
            "Senior Data Analyst",
            " DATA  ANALYST ",
            "Data Analyst - Ashby",
            "Data Analyst, Brill",
            "Data Analsyt",
        ],
        "cafe host": [
            "Café Host",
            "Café Host (Night Shift)",
            "Part-time Cafe Host II",
        ],
        "baker": ["Baker"] * 9,
        "banker": ["Banker"],
        "team lead": ["Team Lead"],
        "nurse": ["Night Shift - Nurse"],
        "welder": ["Night Shift - Welder", "Ashby: Welder", "New Site, Welder"],
        "accountant": ["Remote | Accountant"],
        "engineer": ["Senior (m/f) Engineer"],
        "cashier": ["Cashier"] * 3 + ["Casheir"],
        "head of sales": [
            "Head of Sales",
            "Vice President, Sales",
            "Director of Sales",
        ],
        long_title: [long_title] * 3 + [long_title.replace("regional", "reginal")],
    }
    titles = [
        (title, occupation)
        for occupation, spellings in variants.items()
        for title in spellings
    ]
    export = write_export(
        tmp_path,
        job_postings=[
            make_posting(n, title=title) for n, (title, _) in enumerate(titles)
        ],
    )
    rows = {
        row.job_title: row for row in title_occupation_groups(spark, export).collect()
    }

    assert {title: row.occupation for title, row in rows.items()} == dict(titles)
    assert (
        rows["Senior Data Analyst"].seniority,
        rows["Senior Data Analyst"].occupation_postings,
    ) == ("senior", 14)


def test_similar_titles_with_different_skills_are_not_merged(spark, tmp_path):
    jobs = [("Lift Engineer", "MECH")] * 40 + [("Life Engineer", "BIO")] * 10
    export = write_export(
        tmp_path,
        job_postings=[
            make_posting(n, title=title) for n, (title, _) in enumerate(jobs)
        ],
        job_skills=[(str(n), skill) for n, (_, skill) in enumerate(jobs)],
    )
    occupations_df = title_occupation_groups(spark, export).select(
        "occupation", "leading_skill"
    )
    assert_same_rows(
        occupations_df, [("lift engineer", "MECH"), ("life engineer", "BIO")]
    )
