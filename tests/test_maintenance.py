"""Tests for warehouse maintenance: late-arriving data, file withdrawal, compaction and the SQL catalog."""

from pathlib import Path

import pytest

from hirelake.catalog import query_warehouse
from hirelake.feeds import BENEFITS, COMPANIES, FEEDS, JOB_INDUSTRIES, JOB_POSTINGS
from hirelake.lake import open_lake
from hirelake.layers import bronze, gold
from hirelake.plans.incremental import (
    fact_postings_incremental_refresh,
    job_postings_upsert,
)
from hirelake.plans.maintenance import (
    compact,
    warehouse_compaction,
    warehouse_sql_catalog,
    withdraw,
)
from hirelake.plans.refresh import refresh
from hirelake.sources import filesystem
from hirelake.warehouse import Warehouse
from tests.comparing import (
    assert_same_rows,
    run_definition,
    make_df,
    query_definition,
    collect_tuples,
)
from tests.exports import deliver, make_posting
from tests.failures import SimulatedCrash, crash_on_commit, get_file_mtimes


@pytest.fixture
def stage(tmp_path) -> Path:
    return tmp_path / "stage"


@pytest.fixture
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("maintained")


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, str(folder))


def test_late_arriving_data_updates_fact_tables_incrementally(
    spark, warehouse, folder, stage
):
    def make_job_industries(*pairs: tuple) -> list[dict]:
        return [
            {"job_id": job_id, "industry_id": industry_id}
            for job_id, industry_id in pairs
        ]

    postings = [
        make_posting(1),
        make_posting("1.0", company_name="2"),
        make_posting("draft"),
        make_posting(3, company_name="3"),
    ]
    deliver(stage, "monday", JOB_POSTINGS, postings)
    deliver(stage, "monday", COMPANIES, [{"company_id": 2}, {"company_id": 3}])
    deliver(
        stage,
        "monday",
        JOB_INDUSTRIES,
        make_job_industries((1, 4), (2, 4), (3, 4), (None, 4)),
    )
    refresh(warehouse, str(stage), append=True)
    initial_mtimes = get_file_mtimes(folder / "silver", folder / "gold")

    deliver(
        stage,
        "tuesday",
        COMPANIES,
        [{"company_id": 1, "company_size": 0}, {"company_id": 2}],
    )
    deliver(stage, "tuesday", JOB_POSTINGS, [make_posting(2, company_name="Acme")])
    deliver(stage, "tuesday", JOB_INDUSTRIES, make_job_industries((1, 5), (None, 5)))
    with crash_on_commit("gold/fact_job_industries"), pytest.raises(SimulatedCrash):
        refresh(warehouse, str(stage), append=True)
    refresh(warehouse, append=True)

    for fact in gold.FACTS:
        rebuilt_rows = collect_tuples(open_lake(spark, warehouse.path).derive(fact))
        assert_same_rows(warehouse.fact(fact).read(), rebuilt_rows)
        assert_same_rows(spark.table(warehouse.sql_name("gold", fact)), rebuilt_rows)
        assert warehouse.fact(fact).read_last().filter("string(job_id) = '3'").isEmpty()
    updated_mtimes = get_file_mtimes(folder / "silver", folder / "gold")
    refresh(warehouse, append=True)
    assert (
        initial_mtimes.items()
        < updated_mtimes.items()
        == get_file_mtimes(folder / "silver", folder / "gold").items()
    )


def test_withdrawn_files_are_removed_from_all_layers_and_not_reloaded(
    spark, warehouse, folder, stage
):
    def upsert_and_get_job_ids() -> list[tuple]:
        return collect_tuples(
            job_postings_upsert(spark, warehouse.path, target=warehouse.path).select(
                "job_id"
            )
        )

    deliver(stage, "good", JOB_POSTINGS, [make_posting(1)])
    deliver(
        stage,
        "bad",
        JOB_POSTINGS,
        [make_posting(1), make_posting(2, views="many"), ("too", "short")],
    )
    deliver(stage, "bad", COMPANIES, [{"company_id": 1}])
    refresh(warehouse, str(stage))
    assert_same_rows(upsert_and_get_job_ids(), [(1,), (2,)])

    bad_paths = [
        "bad/job_postings.csv",
        "bad/companies.json",
        "bad/benefits.csv",
        "bad/notes.txt",
    ]
    withdraw(warehouse, bad_paths)
    mtimes = get_file_mtimes(folder / "bronze", folder / "silver", folder / "gold")
    deliver(stage, "bad", BENEFITS, [("1", "0", "Gym")])
    withdraw(warehouse, bad_paths)
    refresh(warehouse, str(stage), append=True)
    assert (
        get_file_mtimes(folder / "bronze", folder / "silver", folder / "gold") == mtimes
    )

    def select_rows(columns: str, layer: str, table_name: str) -> list[tuple]:
        return collect_tuples(
            spark.sql(f"SELECT {columns} FROM {warehouse.sql_name(layer, table_name)}")
        )

    assert select_rows("job_id, company_id", "gold", "fact_job_postings") == [
        ("1", None)
    ]
    assert (
        select_rows("*", "audit", "rejected_records")
        == select_rows("*", "audit", "rejected_cells")
        == []
    )
    assert select_rows("count_if(status = 'withdrawn')", "audit", "load_history") == [
        (3,)
    ]
    assert (
        upsert_and_get_job_ids() == [(1,)] and (stage / "bad/job_postings.csv").exists()
    )


@pytest.mark.parametrize("broadcast_paths", [100, 0])
def test_withdrawal_distributes_rewrite_across_tasks(
    spark, warehouse, stage, set_conf, monkeypatch, broadcast_paths
):
    table = warehouse.bronze(BENEFITS)
    for batch in range(12):
        deliver(stage, str(batch), BENEFITS, [(str(batch), "0", "Gym")] * 10)
    set_conf("spark.sql.files.minPartitionNum", 12)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(bronze, "_MOST_BROADCAST_PATHS", broadcast_paths, raising=False)
    table.load(str(stage))
    table.withdraw(make_df(spark, [("0/benefits.csv",)], "file_path STRING"))

    assert_same_rows(
        table.rows().select("job_id"), [(str(batch),) for batch in range(1, 12)] * 10
    )
    rows_per_file_df = (
        spark.read.parquet(*table.part_folders("rows"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(row_count for _, row_count in collect_tuples(rows_per_file_df)) <= 50


def test_compaction_preserves_rows_and_load_order_after_crash(warehouse, folder, stage):
    table, versions = warehouse.bronze(BENEFITS), []
    for job_id in "123":
        deliver(stage, job_id, BENEFITS, [(job_id, "0", "Gym"), ("too", "short")])
        table.load(str(stage))
        versions.append(table.version())
    rows = collect_tuples(table.rows())

    with crash_on_commit("bronze/benefits"), pytest.raises(SimulatedCrash):
        compact(warehouse)
    assert_same_rows(table.rows(), rows)
    assert compact(warehouse) == []
    mtimes = get_file_mtimes(folder)
    table.load(str(stage))
    compact(warehouse)

    assert get_file_mtimes(folder) == mtimes and table.data_files()[0] == 1
    assert_same_rows(table.rows(), rows)
    assert collect_tuples(
        table.rows(after=versions[0], as_of=versions[1]).select("job_id")
    ) == [("2",)]
    assert (table.rejects().count(), table.version()) == (3, versions[-1])


def test_compaction_does_not_delete_folders_from_other_runs(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("live", "numbers")
    for _ in range(2):
        table.append(spark.range(5))
    monkeypatch.setattr(filesystem, "_claimed_folders", set())
    retained_paths = compact(warehouse)
    assert len(retained_paths) == 2 and all(
        filesystem.exists(spark, path) for path in retained_paths
    )
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 10)


def test_month_partitioned_table_is_registered_in_catalog(
    spark, warehouse, small_export
):
    months_df = fact_postings_incremental_refresh(
        spark, small_export, target=warehouse.path
    )
    statement = f"SELECT listing_month, count(*) FROM {warehouse.name}_incremental.fact_job_postings GROUP BY 1"
    expected = collect_tuples(months_df.select("listing_month", "rows_after"))
    assert_same_rows(query_warehouse(spark, warehouse.path, statement), expected)
    compact(warehouse)
    assert_same_rows(spark.sql(statement), expected)


def test_compaction_job_produces_one_file_per_table(spark, awkward_export):
    loads_sql = "SELECT target_table, sum(row_count), count(*), 1 FROM stream_bronze_load_once GROUP BY target_table"
    report_df = warehouse_compaction(spark, awkward_export)
    assert report_df.filter("files_before > 1 AND bytes_before > 0").count() == len(
        FEEDS
    )
    expected = query_definition("stream_bronze_load_once", awkward_export, loads_sql)
    assert_same_rows(report_df.drop("files_before", "bytes_before"), expected)


def test_catalog_lists_every_object_with_unique_name_and_row_count(
    spark, awkward_export
):
    entries = collect_tuples(warehouse_sql_catalog(spark, awkward_export))
    counts = {(layer, name): row_count for layer, name, _, row_count in entries}
    expected = {
        (layer, name): row_count
        for layer, name, row_count in collect_tuples(
            run_definition("warehouse_full_refresh", awkward_export)
        )
    }
    for table_key, definition in {
        ("audit", "load_history"): "bronze_load_audit",
        ("incremental", "current_postings"): "job_postings_upsert",
        ("incremental", "company_history"): "company_history",
        ("live", "latest_headcount"): "stream_latest_headcount",
    }.items():
        expected[table_key] = run_definition(definition, awkward_export).num_rows
    expected["audit", "rejected_records"] = sum(
        run_definition("bronze_load_audit", awkward_export)["rows_rejected"].to_pylist()
    )

    assert len({sql_name for _, _, sql_name, _ in entries}) == len(entries) == 26
    assert (
        counts.pop(("audit", "rejected_cells"))
        > run_definition("silver_cell_rejects", awkward_export).num_rows
    )
    assert counts == expected
