"""Tests for the cleaning rules and star schema, using datasets small enough to verify by hand."""

from datetime import datetime

import pytest

from hirelake.feeds import BENEFITS, COMPANIES, JOB_POSTINGS
from hirelake.lake import ExportLake
from hirelake.layers import silver
from hirelake.operators.joins import ROWS_PER_SLICE_SETTING
from hirelake.operators.sizing import SMALL_INPUT_SETTING
from hirelake.plans import publish
from hirelake.warehouse import Warehouse
from tests.comparing import assert_matches_definition, assert_same_rows, collect_tuples
from tests.exports import make_posting, write_export


@pytest.fixture
def lake_of(spark, tmp_path_factory):
    return lambda **tables: ExportLake(
        spark, write_export(tmp_path_factory.mktemp("export"), **tables)
    )


def test_dropped_postings_report_first_failed_rule(lake_of):
    cases = [
        (make_posting(None, title=None), "no_job_id"),
        (make_posting(2, title="  ", company_name=None), "no_title"),
        (make_posting(3, company_name=None), "no_company"),
        (make_posting(4, min_salary="0", max_salary="0"), "bad_min_salary"),
        (make_posting(5, min_salary="NaN"), "bad_min_salary"),
        (make_posting(6, max_salary="45,000"), "bad_max_salary"),
        (make_posting(7, min_salary="0.5", med_salary="-1"), "kept"),
        (make_posting("draft", title="\t", med_salary="n/a"), "kept"),
    ]
    lake = lake_of(job_postings=[row for row, _ in cases])
    assert collect_tuples(
        silver.get_row_outcomes(JOB_POSTINGS, lake.bronze(JOB_POSTINGS))
    ) == [(outcome,) for _, outcome in cases]
    valid_df = lake.silver(JOB_POSTINGS).select("job_id", "min_salary", "med_salary")
    assert_same_rows(valid_df, [("7", 0.5, -1.0), ("draft", None, None)])


def test_quarantines_unparseable_cells_from_kept_and_dropped_rows(
    spark, tmp_path, lake_of
):
    rows = [
        make_posting(
            "1.0", views="many", remote_allowed="1.0", original_listed_time="5"
        ),
        make_posting(2, min_salary=""),
    ]
    silver_df = publish.silver_job_postings(
        spark, lake_of(job_postings=rows).export, str(tmp_path)
    )
    assert collect_tuples(silver_df.select("views", "original_listed_time")) == [
        (None, datetime(1970, 1, 1, 0, 0, 0, 5000))
    ]
    assert_same_rows(
        Warehouse(spark, str(tmp_path))
        .table("quarantine", "job_postings")
        .read()
        .drop("table_name"),
        [
            ("views", 1, "many", True),
            ("remote_allowed", 1, "1.0", True),
            ("min_salary", 2, "", False),
        ],
    )


def test_silver_table_is_replaced_unless_keep_existing_or_strict_check_fails(
    spark, tmp_path, lake_of
):
    valid_export, invalid_export = (
        lake_of(benefits=[row]).export
        for row in [("1", "yes", "Gym"), ("2", "maybe", "Meals")]
    )
    target = str(tmp_path)
    publish.silver_benefits(spark, valid_export, target, strict=True)
    assert_same_rows(
        publish.silver_benefits(spark, invalid_export, target, keep_existing=True),
        [("1", True, "Gym")],
    )

    with pytest.raises(
        publish.UnreadableCellError, match="benefits.inferred of record 2 holds 'maybe'"
    ):
        publish.silver_benefits(spark, invalid_export, target, strict=True)
    with pytest.raises(publish.UnreadableCellError):
        publish.silver_cell_rejects(spark, invalid_export, strict=True)
    assert_same_rows(
        Warehouse(spark, target).silver(BENEFITS.name).read(), [("1", True, "Gym")]
    )

    assert_same_rows(
        publish.silver_benefits(spark, invalid_export, target), [("2", None, "Meals")]
    )


def test_size_label_distinguishes_unmatched_company_from_unknown_size(lake_of):
    companies = [
        {"company_id": 7342, "company_size": 7},
        {"company_id": "2.0"},
        {"company_id": 2, "company_size": 9},
    ]
    company_names = ["7342.0", "2", "3.0", "Acme"]
    lake = lake_of(
        companies=companies,
        job_postings=[make_posting(1, company_name=name) for name in company_names],
    )
    assert_same_rows(
        lake.gold("fact_job_postings").select("company_name", "company_size_label"),
        [
            ("7342.0", "Géant (> 10000)"),
            ("2", "Non renseigné"),
            ("2", "Non renseigné"),
            ("3.0", None),
            ("Acme", None),
        ],
    )


def test_dimension_view_reflects_silver_table_updates(spark, tmp_path, lake_of):
    before, after = (
        lake_of(companies=[{"company_id": 1, "name": name}]).export
        for name in (None, "Acme")
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        publish.dim_companies(spark, before, warehouse.path).first().company_name
        == "Unknown"
    )

    publish.silver_companies(spark, after, warehouse.path)
    assert (
        spark.table(warehouse.sql_name("silver", COMPANIES.name)).first().company_name
        == "Acme"
    )
    assert (
        spark.table(warehouse.sql_name("gold", "dim_companies")).first().company_name
        == "Acme"
    )


def test_dimension_reflects_source_changes_unless_keep_existing(
    spark, tmp_path, lake_of
):
    before, after = (
        lake_of(companies=[{"company_id": company_id} for company_id in ids]).export
        for ids in ([1], [2, 3])
    )
    target = str(tmp_path / "followed")
    publish.dim_companies(spark, before, target)
    assert_same_rows(
        publish.dim_companies(spark, after, target, keep_existing=True).select(
            "company_id"
        ),
        [(1,)],
    )
    assert_same_rows(
        publish.dim_companies(spark, after, target).select("company_id"), [(2,), (3,)]
    )


def test_quarantine_preserves_raw_json_number_text(spark, lake_of):
    sizes = ["2.50", "1e400", "-0.10E1000", "30000000000.0"]
    companies = [
        f'{{"company_id": 9.007199254740993e15, "company_size": {size}}}'
        for size in sizes
    ]
    rejects = publish.silver_cell_rejects(spark, lake_of(companies=companies).export)
    assert_same_rows(
        rejects.select("record_id", "raw_value"), [(2**53 + 1, size) for size in sizes]
    )


@pytest.mark.parametrize("fact", ["fact_job_postings", "fact_job_industries"])
def test_facts_match_definition_when_every_duplicate_key_is_hot(
    spark, set_conf, awkward_export, fact
):
    set_conf(SMALL_INPUT_SETTING, 0)
    set_conf(ROWS_PER_SLICE_SETTING, 1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_definition(
        ExportLake(spark, awkward_export).derive(fact), fact, awkward_export
    )
