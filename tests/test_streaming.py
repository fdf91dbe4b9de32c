"""Streams that fail during a micro-batch neither lose nor duplicate rows on restart."""

import time
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pytest

from hirelake.feeds import BENEFITS, EMPLOYEE_COUNTS, JOB_INDUSTRIES, JOB_POSTINGS, Feed
from hirelake.lake import ExportLake
from hirelake.operators.lookups import filter_by_keys
from hirelake.session import run_in_parallel
from hirelake.sources.export import stream_feed
from hirelake.streaming import headcounts, postings
from hirelake.streaming.bronze import start_bronze_load
from hirelake.streaming.common import await_all
from hirelake.warehouse import Warehouse
from tests.comparing import assert_same_rows, count_scanned_rows
from tests.exports import (
    deliver,
    to_epoch_millis,
    make_posting,
    write_export,
    write_feed,
)
from tests.failures import crash_on_commit


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "target"))


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that streams a feed's rows written by :func:`write_feed_batch`."""
    return lambda feed: stream_feed(spark, str(tmp_path / feed.name), feed)


def write_feed_batch(folder: Path, batch_number: int, feed: Feed, rows: list) -> None:
    write_feed(folder / feed.name / f"{batch_number}.parquet", feed, rows)


def crash_then_restart(run_stream: Callable[[], None], table: str) -> None:
    with crash_on_commit(table), pytest.raises(Exception, match=f"crashed in {table}"):
        run_stream()
    run_stream()


def test_alternating_stream_and_batch_bronze_loads_ingest_each_file_once(
    warehouse, tmp_path
):
    stage = tmp_path / "stage"
    table = warehouse.bronze(BENEFITS)
    deliver(stage, "a", BENEFITS, [("1", "0", "Gym")])
    table.load(str(stage))
    deliver(
        stage,
        "b",
        BENEFITS,
        [("2", "0", "Gym"), ("too", "short")],
        arrived="2019-01-01",
    )

    with crash_on_commit("bronze/benefits"), pytest.raises(
        Exception, match="crashed in"
    ):
        await_all(*start_bronze_load(warehouse, str(stage), every="1 second"))
    assert not warehouse.spark.streams.active
    await_all(*start_bronze_load(warehouse, str(stage)))
    table.load(str(stage))

    assert_same_rows(
        table.rows().select("file_path", "job_id"),
        [("a/benefits.csv", "1"), ("b/benefits.csv", "2")],
    )
    assert_same_rows(table.rejects(), [("b/benefits.csv", "too,short")])


def test_running_stream_loads_new_files_in_hidden_folders(warehouse, tmp_path):
    stage = tmp_path / "stage"
    table = warehouse.bronze(BENEFITS)
    stage.mkdir()
    queries = start_bronze_load(warehouse, str(stage), every="1 second")
    try:
        initial_revision = table.latest()
        deadline = time.monotonic() + 120
        deliver(tmp_path, "_late", BENEFITS, [("1", "0", "Gym")])
        (tmp_path / "_late").rename(stage / "_late")
        while table.latest() == initial_revision and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(table.rows().select("file_path"), [("_late/benefits.csv",)])


def test_redelivered_posting_is_counted_once(warehouse, inbox, tmp_path):
    def make_listed_posting(job_id: int | str, listed_time: str) -> dict:
        return make_posting(job_id, original_listed_time=to_epoch_millis(listed_time))

    def run_stream() -> None:
        await_all(postings.start_daily_postings(warehouse, inbox(JOB_POSTINGS)))

    write_feed_batch(
        tmp_path,
        1,
        JOB_POSTINGS,
        [
            make_listed_posting(1, "2024-06-01"),
            make_listed_posting(1, "2024-06-01T12:00"),
        ],
    )
    run_stream()
    late_postings = [
        make_listed_posting("1.0", "2024-06-01"),
        make_listed_posting(2, "2024-06-01"),
        make_listed_posting(1, "2001-01-01"),
    ]
    write_feed_batch(tmp_path, 2, JOB_POSTINGS, late_postings)
    crash_then_restart(run_stream, "live/daily_postings")

    expected = [(date(2024, 6, 1), None, 2), (date(2001, 1, 1), None, 1)]
    assert_same_rows(postings.daily_postings_table(warehouse).read(), expected)


def test_postings_join_industry_links_regardless_of_arrival_order(
    warehouse, inbox, tmp_path
):
    def write_posting_and_link(
        batch_number: int, posting_job_id: int, link_job_id: int
    ) -> None:
        write_feed_batch(
            tmp_path, batch_number, JOB_POSTINGS, [make_posting(posting_job_id)]
        )
        write_feed_batch(
            tmp_path,
            batch_number,
            JOB_INDUSTRIES,
            [{"job_id": link_job_id, "industry_id": batch_number}],
        )

    def run_stream() -> None:
        await_all(
            postings.start_posting_industry_links(
                warehouse, inbox(JOB_POSTINGS), inbox(JOB_INDUSTRIES)
            )
        )

    write_posting_and_link(1, posting_job_id=10, link_job_id=20)
    run_stream()
    write_posting_and_link(2, posting_job_id=20, link_job_id=10)
    crash_then_restart(run_stream, "live/posting_industry_links")

    joined_df = warehouse.table("live", "posting_industry_links").read()
    assert_same_rows(joined_df.select("job_id", "industry_id"), [(10, 2), (20, 1)])


def test_batch_with_one_late_job_avoids_full_state_scan(spark, warehouse, set_conf):
    set_conf("parquet.page.row.count.limit", 200)
    num_batches, batch_size, late_job_id = 20, 1000, 5

    def make_job_ids(batch_id: int):
        new_ids = spark.range(
            batch_id * batch_size, (batch_id + 1) * batch_size, numPartitions=1
        )
        return new_ids.union(spark.range(late_job_id, late_job_id + 1, numPartitions=1))

    def run_daily_count_batches() -> None:
        for batch_id in range(num_batches):
            columns = (
                "DATE '2024-06-01' AS listing_day",
                "'Other' AS formatted_work_type",
                "id AS job_key",
            )
            postings.update_daily_counts(
                warehouse, make_job_ids(batch_id).selectExpr(*columns), batch_id
            )

    def run_industry_link_batches() -> None:
        for batch_id in range(num_batches):
            constant_columns = (
                "1 AS " + name
                for name in (
                    "industry_id",
                    "job_title",
                    "med_salary",
                    "original_listed_time",
                )
            )
            batch = make_job_ids(batch_id).selectExpr(
                "id AS job_id", *constant_columns, f"{batch_id} = 0 AS is_posting"
            )
            postings.append_industry_links(warehouse, batch, batch_id)

    run_in_parallel(spark, run_daily_count_batches, run_industry_link_batches)
    assert_same_rows(
        postings.daily_postings_table(warehouse).read().select("postings"),
        [(num_batches * batch_size,)],
    )
    assert warehouse.table("live", "posting_industry_links").read().count() == 2 * (
        num_batches - 1
    )
    for name, key in [
        ("seen_postings", "job_key"),
        ("posting_industry_arrivals", "job_id"),
    ]:
        state = warehouse.table("live", name)
        assert len(state.live()) <= 8 and not state.superseded()
        assert (
            count_scanned_rows(
                filter_by_keys(state.read(), make_job_ids(num_batches).toDF(key), key)
            )
            < batch_size
        )


def test_older_headcount_does_not_overwrite_newer_headcount(warehouse, inbox, tmp_path):
    def run_stream() -> None:
        await_all(headcounts.start_latest_headcount(warehouse, inbox(EMPLOYEE_COUNTS)))

    write_feed_batch(
        tmp_path, 1, EMPLOYEE_COUNTS, [("1", "10", "5", to_epoch_millis("2024-06-01"))]
    )
    run_stream()
    write_feed_batch(
        tmp_path,
        2,
        EMPLOYEE_COUNTS,
        [("1.0", "99", "5", to_epoch_millis("2020-01-01"))],
    )
    crash_then_restart(run_stream, "live/latest_headcount")

    assert_same_rows(
        headcounts.latest_headcount_table(warehouse).read(),
        [(1, datetime(2024, 6, 1), 10, 5, 2)],
    )


def test_fact_stream_quarantines_unparseable_cells_once(
    spark, warehouse, inbox, tmp_path
):
    export = write_export(tmp_path / "export", companies=[{"company_id": 1}])
    companies = ExportLake(spark, export).gold("dim_companies")
    write_feed_batch(tmp_path, 1, JOB_POSTINGS, [make_posting(4, views="many")])
    for _ in range(2):
        await_all(
            postings.start_fact_job_postings(warehouse, inbox(JOB_POSTINGS), companies)
        )

    tables = ("fact_job_postings", "rejected_cells")
    facts, rejects = (warehouse.table("live", name).read() for name in tables)
    assert_same_rows(facts.select("job_id", "views", "company_id"), [("4", None, 1)])
    assert_same_rows(rejects, [("job_postings", "views", 4, "many", True)])
