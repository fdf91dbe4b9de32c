"""Report behavior not covered by row set comparisons: ordering, previews, and reading a built warehouse."""

import json
import re
from collections import Counter

import pytest

from hirelake import entities
from hirelake.feeds import FEEDS, JOB_POSTINGS
from hirelake.jobs import JOBS
from hirelake.lake import open_lake
from hirelake.plans.refresh import refresh
from hirelake.quality.drift import posting_delivery_drift
from hirelake.quality.previews import table_previews
from hirelake.reports import dashboard
from hirelake.warehouse import OBJECTS, Warehouse
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    run_definition,
    get_physical_plan,
    collect_tuples,
)
from tests.exports import deliver, to_epoch_millis, make_posting, write_export


@pytest.fixture(scope="module")
def built_warehouse(spark, tmp_path_factory, awkward_export) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    refresh(warehouse, export=awkward_export)
    return warehouse.path


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_refresh",
        "fact_row_totals",
        "json_field_profile",
        "time_to_close",
        "repost_chains",
    ],
)
def test_warehouse_results_match_source_export(
    spark, built_warehouse, awkward_export, name
):
    assert_matches_definition(JOBS[name](spark, built_warehouse), name, awkward_export)


def test_stored_silver_pushes_down_filters_and_skips_id_parsing(spark, built_warehouse):
    postings = entities.postings(open_lake(spark, built_warehouse))
    plan = get_physical_plan(
        postings.filter(
            "original_listed_time >= TIMESTAMP_NTZ '2024-01-01' AND company_id = 7"
        )
    )
    assert re.search(
        r"PushedFilters: .*original_listed_time.*EqualTo\(company_key,7\)", plan
    )
    for name in ("repost_chains", "postings_with_headcount", "join_match_profile"):
        assert "RLIKE" not in plan + get_physical_plan(
            JOBS[name](spark, built_warehouse)
        )


def test_counts_are_sorted_descending_then_by_name_with_nulls_last(spark, tmp_path):
    work_types = ["Other", None, "contract", "Contract", "Full-time", "Full-time"]
    export = write_export(
        tmp_path,
        job_postings=[
            make_posting(1, formatted_work_type=work_type) for work_type in work_types
        ],
    )
    expected = [
        ("Full-time", 2),
        ("Contract", 1),
        ("Other", 1),
        ("contract", 1),
        (None, 1),
    ]
    assert collect_tuples(dashboard.postings_by_work_type(spark, export)) == expected


def test_mean_salary_includes_duplicates_and_accepts_column_alias(spark, tmp_path):
    postings = [
        make_posting(1, med_salary=salary) for salary in ("10", "10", "40", None)
    ]
    export = write_export(
        tmp_path, job_postings=postings, job_industries=[{"job_id": 1}]
    )
    (top_row,) = dashboard.top_paid_titles(spark, export, mean_name="mean").collect()
    assert top_row.asDict() == {"industry_id": None, "job_title": "Cook", "mean": 20}


def test_dashboard_frames_returns_one_ordered_frame_per_panel(spark, built_warehouse):
    frames = dashboard.dashboard_frames(spark, built_warehouse)
    assert list(frames) == list(dashboard.PANELS)
    standalone_rows = dashboard.top_titles(spark, built_warehouse).collect()
    assert list(frames["top_titles"].job_title) == [
        row.job_title for row in standalone_rows
    ]
    assert (
        frames["postings_by_company_size"].nb_offres.sum()
        == spark.table("fact_job_postings").count()
    )


def test_previews_contain_actual_rows_of_every_object(spark, awkward_export):
    previews = collect_tuples(table_previews(spark, awkward_export))
    assert [row[:3] for row in previews] == [
        (*object_key, position) for object_key in OBJECTS for position in range(1, 11)
    ]

    preview_counts = Counter(
        tuple(json.loads(row).values())
        for _, name, _, row in previews
        if name == "fact_job_industries"
    )
    assert preview_counts <= Counter(
        collect_tuples(run_definition("fact_job_industries", awkward_export))
    )


@pytest.mark.parametrize("feed", [feed.name for feed in FEEDS if feed.is_json])
def test_loaded_json_elements_match_staged_elements(spark, awkward_export, feed):
    def normalize_json(data: str) -> list:
        return sorted(json.loads(data, parse_int=float).items())

    staged = [
        row
        for row in run_definition("staged_json_elements", awkward_export).to_pylist()
        if row["target_table"] == feed
    ]
    elements = [(row["file_path"], normalize_json(row["data"])) for row in staged]
    expected = [
        (*row, ",".join(name for name, value in row[1] if value is not None))
        for row in elements
    ]
    loaded = collect_tuples(
        JOBS[f"bronze_{feed}"](spark, awkward_export).select(
            "file_path", "data", "field_names"
        )
    )
    assert_same_rows(
        [(path, normalize_json(data), names) for path, data, names in loaded], expected
    )


def test_new_date_format_is_reported_as_drift(spark, tmp_path):
    def make_postings(listed_time: str) -> list[dict]:
        return [
            make_posting(job_id, original_listed_time=listed_time)
            for job_id in range(30)
        ]

    stage = tmp_path / "stage"
    warehouse = str(tmp_path / "warehouse")
    deliver(stage, "june", JOB_POSTINGS, make_postings(to_epoch_millis("2024-06-01")))
    JOBS["bronze_job_postings"](spark, str(stage), warehouse)
    JOBS["silver_job_postings"](spark, warehouse, warehouse)
    deliver(
        stage,
        "july",
        JOB_POSTINGS,
        make_postings("2024-07-01") + [make_posting(31, views="4")],
    )

    drifted = posting_delivery_drift(spark, warehouse, str(stage)).filter("drifted")
    assert collect_tuples(
        drifted.select("column_name", "loaded_rows", "staged_rows")
    ) == [("original_listed_time", 30, 31)]
