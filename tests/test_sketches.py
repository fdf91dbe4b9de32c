"""Sketch estimates stay within their documented error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest

from hirelake.reports.sketches import (
    approx_distinct_employers,
    approx_frequent_titles,
    approx_pay_quantiles,
)
from hirelake.warehouse import Warehouse
from tests.comparing import run_definition, query_definition, collect_tuples
from tests.exports import to_epoch_millis, make_posting, write_export


@pytest.fixture(params=["medium_export", "awkward_export", "empty_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_employers(spark, export):
    industries_by_job = {}
    for job, industry in collect_tuples(
        run_definition("industries_of_jobs", export).select(["job_key", "industry_id"])
    ):
        industries_by_job.setdefault(job, []).append(industry)
    postings_sql = """SELECT job_key, company_id, date_trunc('month', original_listed_time)::DATE FROM keyed_postings
        WHERE company_id IS NOT NULL AND original_listed_time IS NOT NULL"""
    exact = {("all", None, None): set()}
    for job, company, month in query_definition("keyed_postings", export, postings_sql):
        for industry in industries_by_job.get(job, ()):
            grains = {
                "industry_month": (industry, month),
                "industry": (industry, None),
                "month": (None, month),
            }
            for grain, group in (grains | {"all": (None, None)}).items():
                exact.setdefault((grain, *group), set()).add(company)

    estimates = collect_tuples(approx_distinct_employers(spark, export))
    assert Counter(row[:3] for row in estimates) == Counter(exact.keys())
    for *group, employer_count in estimates:
        assert employer_count == pytest.approx(
            len(exact[tuple(group)]), rel=0.05, abs=1
        )


def test_stored_employer_sketch_size_is_bounded_at_high_cardinality(spark, tmp_path):
    postings = [
        make_posting(
            1, company_name=str(n), original_listed_time=to_epoch_millis("2024-01-01")
        )
        for n in range(40_000)
    ]
    export = write_export(
        tmp_path / "export",
        job_postings=postings,
        job_industries=[{"job_id": 1, "industry_id": 4}],
    )
    target = str(tmp_path / "target")

    estimates = [
        row.employers
        for row in approx_distinct_employers(spark, export, target).collect()
    ]
    (summary,) = (
        Warehouse(spark, target)
        .table("summaries", "employers_by_industry_month")
        .read()
        .collect()
    )
    assert estimates == pytest.approx([40_000] * 4, rel=0.05)
    assert len(summary.sketch) < 9_000


def test_pay_quantiles(spark, export):
    pay_sql = "SELECT currency, formatted_work_type, list(annual_pay) FROM paid_postings GROUP BY ALL"
    exact = {
        (currency, work_type): np.array(pay)
        for currency, work_type, pay in query_definition(
            "paid_postings", export, pay_sql
        )
    }
    estimates = collect_tuples(approx_pay_quantiles(spark, export))

    assert Counter(row[:2] for row in estimates) == dict.fromkeys(exact, 6)
    for currency, work_type, percentile, posting_count, estimate in estimates:
        pay = exact[currency, work_type]
        assert posting_count == len(pay) and pay.min() <= estimate <= pay.max()
        assert (pay < estimate).sum() <= (percentile + 1) / 100 * posting_count + 1
        assert (pay <= estimate).sum() >= (percentile - 1) / 100 * posting_count - 1


def assert_finds_frequent_titles(spark, export: str) -> None:
    titles_sql = (
        "SELECT lower(trim(title, ' ')), count(*) FROM silver_job_postings GROUP BY ALL"
    )
    exact = Counter(dict(query_definition("silver_job_postings", export, titles_sql)))
    estimates = dict(collect_tuples(approx_frequent_titles(spark, export)))

    assert estimates.keys() >= {
        title for title, count in exact.items() if count >= 0.005 * exact.total()
    }
    for title, estimate in estimates.items():
        assert exact[title] >= 0.0025 * exact.total()
        assert abs(estimate - exact[title]) <= max(0.0025 * exact.total(), 1)


def test_frequent_titles(spark, export):
    assert_finds_frequent_titles(spark, export)


def test_finds_frequent_titles_when_long_tail_exceeds_sketch_capacity(spark, tmp_path):
    titles = [
        "Cook" if n % 200 == 0 else " nurse" if n % 450 == 1 else f"Role {n}"
        for n in range(10_000)
    ]
    postings = [make_posting(n, title=title) for n, title in enumerate(titles)]
    assert_finds_frequent_titles(spark, write_export(tmp_path, job_postings=postings))
