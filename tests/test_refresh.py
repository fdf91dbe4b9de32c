"""Tests for incremental loads and refreshes: reruns, new files, failures and restarts."""

from pathlib import Path

import pytest

from hirelake.catalog import WarehouseCatalog
from hirelake.feeds import BENEFITS, COMPANIES, JOB_INDUSTRIES, JOB_POSTINGS
from hirelake.layers import bronze
from hirelake.plans.load import bronze_benefits, bronze_companies
from hirelake.plans.refresh import build_inventory, refresh
from hirelake.quality.integrity import silver_row_reconciliation
from hirelake.reports.dashboard import postings_by_work_type
from hirelake.sources.export import read_feed
from hirelake.sources.stage import BROKEN_FILE
from hirelake.sources.tables import ConcurrentWriteError, RevisionFolder
from hirelake.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_tuples
from tests.exports import deliver, make_posting, stage_file, write_export
from tests.failures import SimulatedCrash, crash_on_commit, get_file_mtimes


def test_rerun_loads_only_new_files_and_quarantines_bad_records(spark, tmp_path):
    stage = tmp_path / "stage"
    target = str(tmp_path / "target")
    stage_file(stage, "a/benefits.csv", "h\n1,0,Gym\ntoo,short\n")
    bronze_benefits(spark, str(stage), target)
    stage_file(stage, "copy/benefits.csv", "h\n1,0,Gym\n", arrived="2020-01-01")
    bronze_benefits(spark, str(stage), target)

    expected = [
        ("a/benefits.csv", "1", "0", "Gym"),
        ("copy/benefits.csv", "1", "0", "Gym"),
    ]
    assert_same_rows(bronze_benefits(spark, str(stage), target), expected)
    assert collect_tuples(Warehouse(spark, target).bronze(BENEFITS).rejects()) == [
        ("a/benefits.csv", "too,short")
    ]


def test_history_is_seeded_once_even_after_files_are_loaded(spark, tmp_path):
    deliver(tmp_path / "stage", "a", BENEFITS, [("2", "0", "Gym")])
    history_df = read_feed(
        spark, write_export(tmp_path / "export", benefits=[("1", "0", "Gym")]), BENEFITS
    )
    table = Warehouse(spark, str(tmp_path / "target")).bronze(BENEFITS)
    table.load(str(tmp_path / "stage"))
    table.seed(history_df)
    table.seed(history_df)
    assert_same_rows(
        table.rows().select("file_path", "job_id"),
        [(None, "1"), ("a/benefits.csv", "2")],
    )


def test_json_load_preserves_elements_and_quarantines_corrupt_files(spark, tmp_path):
    stage = tmp_path / "stage"
    target = str(tmp_path / "target")
    deliver(
        stage, "a", COMPANIES, [{"name": None, "company_id": "7.0", "more": {"x": [1]}}]
    )
    # Simulate a truncated file.
    stage_file(stage, "b/companies.json", '[{"company_id": 8}, {"comp')

    expected_json = '{"company_id":"7.0","more":{"x":[1]},"name":null}'
    loaded_df = bronze_companies(spark, str(stage), target)
    assert collect_tuples(loaded_df) == [
        ("a/companies.json", expected_json, 7, None, "company_id,more")
    ]
    rejects_df = Warehouse(spark, target).bronze(COMPANIES).rejects()
    assert collect_tuples(rejects_df) == [("b/companies.json", BROKEN_FILE)]


def test_backlog_loads_in_batches_and_resumes_after_crash(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bronze, "FILES_PER_LOAD", 2)
    stage = tmp_path / "stage"
    for job_id in "12345":
        deliver(stage, job_id, BENEFITS, [(job_id, "0", "Gym")])
    table = Warehouse(spark, str(tmp_path / "target")).bronze(BENEFITS)

    with crash_on_commit("benefits/revision=3"), pytest.raises(SimulatedCrash):
        table.load(str(stage))
    assert_same_rows(table.rows().select("job_id"), [("1",), ("2",)])
    table.load(str(stage))
    assert_same_rows(table.rows().select("job_id"), [(job_id,) for job_id in "12345"])


def test_load_fails_when_concurrent_load_commits_same_files(
    spark, tmp_path, monkeypatch
):
    stage = tmp_path / "stage"
    warehouse = Warehouse(spark, str(tmp_path / "target"))
    deliver(stage, "a", BENEFITS, [("1", "0", "Gym")])

    def read_after_concurrent_load(*args):
        monkeypatch.undo()
        warehouse.bronze(BENEFITS).load(str(stage))
        return bronze.read_files(*args)

    monkeypatch.setattr(bronze, "read_files", read_after_concurrent_load)
    with pytest.raises(ConcurrentWriteError):
        warehouse.bronze(BENEFITS).load(str(stage))
    assert warehouse.bronze(BENEFITS).rows().count() == 1


def test_refresh_rebuilds_only_changed_tables_and_does_not_expose_partial_runs(
    spark, tmp_path
):
    stage = tmp_path / "stage"
    folder = tmp_path / "nightly"
    warehouse = Warehouse(spark, str(folder))
    deliver(
        stage, "monday", JOB_POSTINGS, [make_posting(1, formatted_work_type="Contract")]
    )
    deliver(stage, "monday", COMPANIES, [{"company_id": 1}])
    deliver(stage, "monday", JOB_INDUSTRIES, [{"job_id": 2, "industry_id": 4}])
    refresh(warehouse, str(stage))

    deliver(
        stage,
        "tuesday",
        JOB_POSTINGS,
        [make_posting(2, formatted_work_type="Contract")] * 2 + [make_posting(None)],
    )
    with crash_on_commit("gold/fact_job_industries"), pytest.raises(SimulatedCrash):
        refresh(warehouse, str(stage))
    assert collect_tuples(postings_by_work_type(spark, str(folder))) == [
        ("Contract", 1)
    ]
    assert not [
        path
        for path in warehouse.superseded_folders()
        if "/silver/" in path or "/gold/" in path
    ]

    committed_mtimes = get_file_mtimes(
        folder / "bronze", folder / "silver", folder / "gold/fact_job_postings"
    )
    refresh(Warehouse(spark, str(folder)), str(stage))
    assert (
        get_file_mtimes(
            folder / "bronze", folder / "silver", folder / "gold/fact_job_postings"
        )
        == committed_mtimes
    )
    assert collect_tuples(postings_by_work_type(spark, str(folder))) == [
        ("Contract", 3)
    ]
    assert_same_rows(
        build_inventory(warehouse).filter("finished_in_run > 1"),
        [
            ("bronze", "job_postings", 4, 2),
            ("silver", "job_postings", 3, 2),
            ("gold", "fact_job_postings", 3, 2),
            ("gold", "fact_job_industries", 2, 3),
            ("gold", "dim_jobs", 3, 3),
        ],
    )
    superseded = {
        "/".join(Path(path).parts[-3:]) for path in warehouse.superseded_folders()
    }
    assert {
        path for path in superseded if not path.startswith(("audit", "quarantine"))
    } == {
        "silver/job_postings/revision=1",
        "gold/dim_jobs/revision=1",
        "gold/fact_job_postings/revision=1",
        "gold/fact_job_industries/revision=1",
        "gold/fact_job_industries/revision=2",
    }

    refresh(warehouse, str(stage), rebuild=True)
    runs = {
        layer: RevisionFolder(spark, folder / layer / "companies").notes()["run"]
        for layer in ("bronze", "silver")
    }
    assert runs == {"bronze": 1, "silver": 4}


def test_append_cleans_only_new_rows_and_matches_full_rebuild(spark, tmp_path):
    stage = tmp_path / "stage"
    folder = tmp_path / "appended"
    warehouse = Warehouse(spark, str(folder))
    deliver(stage, "monday", COMPANIES, [{"company_id": 1, "company_size": "large"}])
    refresh(warehouse, str(stage), append=True)
    initial_mtimes = get_file_mtimes(folder / "silver")

    deliver(stage, "tuesday", COMPANIES, [{"company_id": 2, "company_size": "small"}])
    with crash_on_commit("silver/companies"), pytest.raises(SimulatedCrash):
        refresh(warehouse, str(stage), append=True)
    refresh(warehouse, append=True)

    assert initial_mtimes.items() < get_file_mtimes(folder / "silver").items()
    assert_same_rows(
        warehouse.silver("companies").read_last().select("company_id"), [(2,)]
    )
    assert_same_rows(
        spark.sql("SELECT company_id FROM appended_gold.dim_companies"), [(1,), (2,)]
    )
    quarantine_df = warehouse.table("quarantine", "companies").read()
    assert_same_rows(
        quarantine_df.select("record_id", "raw_value"), [(1, "large"), (2, "small")]
    )


def test_reconciliation_fails_when_silver_lags_behind_bronze(spark, tmp_path):
    stage = tmp_path / "stage"
    folder = str(tmp_path / "lagging")
    deliver(stage, "monday", BENEFITS, [("1", "0", "Gym")])
    refresh(Warehouse(spark, folder), str(stage), stop_after="silver")
    deliver(stage, "tuesday", BENEFITS, [("2", "0", "Gym")])
    bronze_benefits(spark, str(stage), folder)
    with pytest.raises(Exception, match="benefits differ from its silver rows by 1"):
        silver_row_reconciliation(spark, folder).collect()


def test_duplicate_warehouse_name_is_rejected(spark, tmp_path):
    WarehouseCatalog(Warehouse(spark, str(tmp_path / "a/market"))).create_namespaces()
    with pytest.raises(ValueError, match="another name"):
        WarehouseCatalog(
            Warehouse(spark, str(tmp_path / "b/market"))
        ).create_namespaces()
