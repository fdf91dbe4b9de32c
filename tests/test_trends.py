"""Edge cases for trend and drift reports: first months, gaps, disappearing skills, and malformed deliveries."""

from datetime import date

import pytest

from hirelake.feeds import JOB_POSTINGS
from hirelake.quality.drift import posting_delivery_drift
from hirelake.reports.skills import skill_demand_trend
from hirelake.reports.trends import employer_hiring_cohorts
from tests.comparing import assert_same_rows, collect_tuples
from tests.exports import deliver, to_epoch_millis, make_posting, write_export

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


@pytest.mark.parametrize(
    ("change", "drifted"),
    [
        ({}, set()),
        ({"company_name": ""}, {"company_name", "(kept row)"}),
        ({"min_salary": "45,000"}, {"min_salary", "(kept row)"}),
        ({"remote_allowed": "1.0"}, {"remote_allowed"}),
        ({"a_new_column": "x"}, {"(whole record)"}),
    ],
)
def test_drift_is_detected_even_if_all_delivered_rows_are_rejected(
    spark, tmp_path, change, drifted
):
    baseline = [
        make_posting(job_id, min_salary="45000", remote_allowed="1")
        for job_id in range(30)
    ]
    export = write_export(tmp_path / "export", job_postings=baseline)
    deliver(
        tmp_path / "stage", "july", JOB_POSTINGS, [row | change for row in baseline]
    )
    report = posting_delivery_drift(spark, export, str(tmp_path / "stage"))
    assert {
        name
        for (name,) in collect_tuples(report.filter("drifted").select("column_name"))
    } == drifted


def test_absent_skill_drops_to_zero_and_change_is_null_without_prior_month(
    spark, tmp_path
):
    jobs = [
        (JANUARY, "FOOD"),
        (JANUARY, "SALE"),
        (FEBRUARY, "FOOD"),
        (FEBRUARY, "CARE"),
        (APRIL, "FOOD"),
    ]
    export = write_export(
        tmp_path,
        job_postings=[
            make_posting(job_id, original_listed_time=to_epoch_millis(str(month)))
            for job_id, (month, _) in enumerate(jobs)
        ],
        job_skills=[(str(job_id), skill) for job_id, (_, skill) in enumerate(jobs)],
    )
    assert_same_rows(
        skill_demand_trend(spark, export),
        [
            (JANUARY, "FOOD", 1, 0.5, None),
            (JANUARY, "SALE", 1, 0.5, None),
            (FEBRUARY, "FOOD", 1, 0.5, 0.0),
            (FEBRUARY, "SALE", 0, 0.0, -0.5),
            (FEBRUARY, "CARE", 1, 0.5, 0.5),
            (APRIL, "FOOD", 1, 1.0, None),
        ],
    )


def test_epoch_seconds_do_not_create_cohorts_and_inactive_months_are_included(
    spark, tmp_path
):
    epoch_seconds = to_epoch_millis("2024-01-05")[:-3]
    listings = [
        (1, epoch_seconds),
        (1, to_epoch_millis("2024-01-31")),
        (1, to_epoch_millis("2024-03-01")),
    ]
    listings += [
        (2, to_epoch_millis("2024-01-02")),
        (3, to_epoch_millis("2024-02-10")),
        (4, epoch_seconds),
        (5, None),
    ]
    postings = [
        make_posting(1, company_name=str(company), original_listed_time=listed_time)
        for company, listed_time in listings
    ]
    assert_same_rows(
        employer_hiring_cohorts(spark, write_export(tmp_path, job_postings=postings)),
        [
            *[(JANUARY, 0, 2, 1.0), (JANUARY, 1, 0, 0.0), (JANUARY, 2, 1, 0.5)],
            *[(FEBRUARY, 0, 1, 1.0), (FEBRUARY, 1, 0, 0.0)],
            (None, None, 1, None),
        ],
    )
