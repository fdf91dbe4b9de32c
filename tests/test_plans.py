"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

import re

import pytest

from hirelake.jobs import JOBS
from hirelake.reports import dashboard
from tests.comparing import get_physical_plan, collect_tuples
from tests.exports import make_posting, write_export


@pytest.mark.parametrize(
    "name",
    [
        "top_titles",
        "postings_by_company_industry",
        "pay_benchmarks",
        "postings_with_headcount",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_description_scans(
    spark, small_export, name
):
    plan = get_physical_plan(JOBS[name](spark, small_export))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert not re.search("ReadSchema: .*description", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_export):
    plan = get_physical_plan(dashboard.postings_by_work_type(spark, small_export))
    scanned_cols = set(
        re.findall(r"(\w+):string", re.search("ReadSchema: .*", plan)[0])
    )
    assert scanned_cols == {
        "job_id",
        "company_name",
        "title",
        "min_salary",
        "max_salary",
        "formatted_work_type",
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(job_id\)", plan)


def test_each_json_feed_is_parsed_once(spark, small_export):
    plan = get_physical_plan(dashboard.top_titles(spark, small_export))
    assert len([line for line in plan.splitlines() if "parseJson" in line]) == 2


def test_top_n_limit_is_applied_before_shuffle(spark, small_export):
    assert "TakeOrderedAndProject" in get_physical_plan(
        dashboard.top_titles(spark, small_export)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        dashboard.top_titles_per_industry(spark, small_export)
    )


def test_no_broadcast_when_auto_broadcast_is_disabled(spark, small_export, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in get_physical_plan(
        dashboard.top_paid_titles(spark, small_export)
    )


def test_duplicates_are_counted_without_join_fanout(spark, tmp_path):
    copies = 10_000
    export = write_export(
        tmp_path,
        job_postings=[make_posting(1)] * copies,
        companies=[{"company_id": 1}] * copies,
        job_industries=[{"job_id": 1, "industry_id": 4}] * copies,
    )
    assert collect_tuples(dashboard.top_titles(spark, export)) == [
        (4, "Cook", copies**3)
    ]
