"""Tests for incrementally loaded tables across multiple runs."""

from datetime import date, datetime

import pytest

from hirelake.feeds import COMPANIES, JOB_POSTINGS
from hirelake.plans.incremental import (
    company_history,
    fact_postings_incremental_refresh,
    job_postings_upsert,
)
from hirelake.plans.load import bronze_job_postings
from hirelake.sources.tables import ConcurrentWriteError, Table
from tests.comparing import assert_same_rows
from tests.exports import deliver, to_epoch_millis, make_posting, write_export
from tests.failures import SimulatedCrash, crash_on_commit, get_file_mtimes


def test_upsert_keeps_latest_version_and_table_stays_readable_on_failure(
    spark, tmp_path
):
    def make_version(job_id: int | str, day: int, title: str) -> dict:
        return make_posting(
            job_id, listed_time=to_epoch_millis(f"2024-06-{day}"), title=title
        )

    export = write_export(
        tmp_path / "export",
        job_postings=[make_version(1, 15, "first"), make_version(2, 15, "first")],
    )
    stage = tmp_path / "stage"
    target = tmp_path / "target"

    def run_upsert():
        return job_postings_upsert(spark, export, str(stage), str(target)).select(
            "job_id", "title"
        )

    deliver(
        stage,
        "a",
        JOB_POSTINGS,
        [
            make_version("1.0", 20, "newer"),
            make_version(2, 10, "stale"),
            make_version(3, 10, "new"),
        ],
    )
    snapshot_df = run_upsert()
    deliver(
        stage,
        "b",
        JOB_POSTINGS,
        [
            make_version(1, 18, "stale"),
            make_version(3, 11, "newer"),
            make_version("draft", 11, "x"),
        ],
    )
    with crash_on_commit("current_postings"), pytest.raises(SimulatedCrash):
        run_upsert()
    assert_same_rows(snapshot_df, [(1, "newer"), (2, "first"), (3, "new")])
    assert_same_rows(run_upsert(), [(1, "newer"), (2, "first"), (3, "newer")])

    mtimes = get_file_mtimes(target)
    run_upsert()
    assert get_file_mtimes(target) == mtimes


def test_upsert_picks_up_new_bronze_loads_from_warehouse(spark, tmp_path):
    stage = tmp_path / "stage"
    warehouse = str(tmp_path / "warehouse")
    for views in ("5", "9"):
        deliver(stage, views, JOB_POSTINGS, [make_posting(1, views=views)])
        bronze_job_postings(spark, str(stage), warehouse)
        assert_same_rows(
            job_postings_upsert(spark, warehouse, target=warehouse).select("views"),
            [(int(views),)],
        )


def test_company_history_orders_late_arriving_file_chronologically(spark, tmp_path):
    def make_company(city: str | None) -> dict:
        return {"company_id": 1, "city": city}

    export = write_export(
        tmp_path / "export", companies=[make_company("Ashby"), {"company_id": 2}]
    )
    stage = tmp_path / "stage"
    target = str(tmp_path / "target")
    deliver(stage, "a", COMPANIES, [make_company("Ashby")], arrived="2024-07-05")
    deliver(stage, "b", COMPANIES, [make_company(None)], arrived="2024-07-09")
    company_history(spark, export, str(stage), target)
    deliver(stage, "late", COMPANIES, [make_company("Brill")], arrived="2024-07-02")

    july = {day: datetime(2024, 7, day) for day in (2, 5, 9)}
    history = company_history(spark, export, str(stage), target)
    assert_same_rows(
        history.select("company_id", "version", "city", "valid_from", "valid_to"),
        [
            (1, 1, "Ashby", datetime(1970, 1, 1), july[2]),
            (1, 2, "Brill", july[2], july[5]),
            (1, 3, "Ashby", july[5], july[9]),
            (1, 4, None, july[9], None),
            (2, 1, None, datetime(1970, 1, 1), None),
        ],
    )


def test_refresh_appends_new_postings_once_without_rewriting_partitions(
    spark, tmp_path
):
    def make_dated_posting(day: str | None) -> dict:
        return make_posting(
            1, original_listed_time=day and to_epoch_millis(day), views="5"
        )

    export = write_export(
        tmp_path / "export",
        job_postings=[
            make_dated_posting("2024-01-31"),
            make_dated_posting("2024-02-01"),
        ],
    )
    stage = tmp_path / "stage"
    target = tmp_path / "target"

    def run_refresh():
        return fact_postings_incremental_refresh(spark, export, str(stage), str(target))

    stage.mkdir()
    run_refresh()
    before = get_file_mtimes(target / "incremental")
    deliver(
        stage,
        "a",
        JOB_POSTINGS,
        [make_dated_posting("2024-02-29"), make_dated_posting(None)],
    )

    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_same_rows(
        run_refresh(),
        [(january, 1, 0, 1, 5), (february, 1, 1, 2, 10), (None, 0, 1, 1, 5)],
    )
    assert_same_rows(
        run_refresh(),
        [(january, 1, 0, 1, 5), (february, 2, 0, 2, 10), (None, 1, 0, 1, 5)],
    )
    after = get_file_mtimes(target / "incremental")
    assert before.items() < after.items()
    assert not [
        path
        for path in after.keys() - before.keys()
        if "listing_month=2024-01" in str(path)
    ]


def test_one_of_two_concurrent_appends_fails(spark, tmp_path, monkeypatch):
    export = write_export(tmp_path / "export")
    stage = tmp_path / "stage"
    target = str(tmp_path / "target")
    deliver(stage, "a", JOB_POSTINGS, [make_posting(1)])

    def append_after_concurrent_write(table, *args, **kwargs):
        monkeypatch.undo()
        fact_postings_incremental_refresh(spark, export, str(stage), target)
        table.append(*args, **kwargs)

    monkeypatch.setattr(Table, "append", append_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        fact_postings_incremental_refresh(spark, export, str(stage), target)
    assert_same_rows(
        fact_postings_incremental_refresh(spark, export, str(stage), target),
        [(None, 1, 0, 1, 0)],
    )
