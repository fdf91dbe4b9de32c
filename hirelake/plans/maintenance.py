"""Warehouse maintenance: rolling back bad deliveries, compacting small files, and listing catalog objects."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.catalog import WarehouseCatalog
from hirelake.feeds import FEEDS, Feed
from hirelake.operators.frames import union_all
from hirelake.plans.incremental import company_history, job_postings_upsert
from hirelake.plans.load import load_stage, write_load_history
from hirelake.plans.refresh import refresh, row_counts
from hirelake.session import map_in_parallel, run_in_parallel
from hirelake.sources.replay import replay_stage, staging_folder
from hirelake.sources.scratch import materialize
from hirelake.sources.stage import target_table
from hirelake.sources.tables import FILE_BYTES
from hirelake.streaming.headcounts import stream_latest_headcount
from hirelake.warehouse import Warehouse

# Intermediate tables that are registered in the catalog but only used to build other tables.
_WORKING_TABLES = ("company_observations", "posting_industry_arrivals", "seen_postings")


def withdraw(warehouse: Warehouse, files: DataFrame | Iterable[str]) -> None:
    """Remove the given files' rows from bronze, silver and gold, and exclude the files from future loads.

    ``files`` are paths within the staging folder, or a DataFrame with those paths in ``file_path``. Files that have
    not arrived yet are blocked in advance. Only the affected feeds are reprocessed, and the staging folder is not
    modified. If the job fails, rerunning it completes the rollback. Tables under ``incremental`` catch up on their
    next run; streaming tables keep the rows.
    """
    spark = warehouse.spark
    if not isinstance(files, DataFrame):
        files = spark.createDataFrame(
            pa.table({"file_path": pa.array(list(files), pa.string())})
        )
    files = materialize(files.select("file_path").distinct())

    def withdraw_from_feed(feed: Feed) -> None:
        warehouse.bronze(feed).withdraw(
            files.filter(target_table("file_path") == feed.name)
        )

    map_in_parallel(spark, withdraw_from_feed, FEEDS)
    run_in_parallel(
        spark, lambda: refresh(warehouse), lambda: write_load_history(warehouse)
    )
    _sync_catalog(warehouse)


def compact(
    warehouse: Warehouse,
    tables: Iterable[tuple[str, str]] | None = None,
    file_bytes: int = FILE_BYTES,
) -> list[str]:
    """Compact small files to about ``file_bytes`` each, in the given ``(layer, name)`` tables or in all tables.

    Rows and load tracking are preserved. Each table switches to its new files atomically, so a failure leaves it
    intact. Replaced files are deleted if the current run wrote them and the last completed refresh does not need
    them. Obsolete folders from other runs are returned for the owner to delete.
    """
    tables, published = (
        list(warehouse.stored_tables() if tables is None else tables),
        warehouse.runs.notes(),
    )
    map_in_parallel(
        warehouse.spark, lambda ref: warehouse.table(*ref).compact(file_bytes), tables
    )
    _sync_catalog(warehouse)
    return [
        folder
        for ref in tables
        for folder in warehouse.table(*ref).free(keep=published.get(".".join(ref)))
    ]


def warehouse_delivery_rollback(spark: SparkSession, source: str) -> DataFrame:
    """Simulate a rollback: refresh, withdraw each folder containing a partially loaded file, and refresh again.

    Returns every object's row count before the rollback, after it, and after the second refresh.
    """
    warehouse = Warehouse(spark)
    stage = staging_folder(spark, source)

    def snapshot_counts(alias: str) -> DataFrame:
        return materialize(
            row_counts(warehouse).select(
                "layer", "object_name", F.col("row_count").alias(alias)
            )
        )

    refresh(warehouse, stage, export=source)
    before = snapshot_counts("rows_before")
    history = warehouse.table("audit", "load_history").read()
    history = history.withColumn(
        "folder", F.regexp_replace("file_path", r"[^/]*\z", "")
    )
    withdraw(
        warehouse, history.join(history.filter("status = 'partial'"), "folder", "semi")
    )
    after = snapshot_counts("rows_after")
    refresh(warehouse, stage)
    return before.join(after, ["layer", "object_name"]).join(
        snapshot_counts("rows_after_refresh"), ["layer", "object_name"]
    )


def warehouse_compaction(
    spark: SparkSession, source: str, waves: int = 3, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Simulate a compaction cycle: load an export's archived files in batches, compact, and rerun the last load.

    Returns each bronze table's final row and source file counts, and its data file stats before and after.
    """
    warehouse = Warehouse(spark)
    for stage in replay_stage(spark, source, waves):
        load_stage(warehouse, stage)
    stats_before = {feed: warehouse.bronze(feed).data_files() for feed in FEEDS}
    compact(warehouse, file_bytes=file_bytes)
    load_stage(warehouse, stage)

    def summarize_feed(feed: Feed) -> DataFrame:
        table = warehouse.bronze(feed)
        stats = dict(
            zip(
                ("files_before", "bytes_before", "files_after"),
                (*stats_before[feed], table.data_files()[0]),
            )
        )
        return table.rows().select(
            F.lit(feed.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("file_path").alias("source_files"),
            *(F.lit(value).cast("long").alias(name) for name, value in stats.items()),
        )

    return union_all(map_in_parallel(spark, summarize_feed, FEEDS))


def warehouse_sql_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Build batch, incremental and streaming tables, reopen the warehouse, and count each object's rows via SQL."""
    warehouse = Warehouse(spark)

    def run_batch_jobs() -> None:
        refresh(warehouse, staging_folder(spark, source), export=source)
        merge_jobs = (job_postings_upsert, company_history)
        map_in_parallel(
            spark,
            lambda job: job(spark, warehouse.path, target=warehouse.path),
            merge_jobs,
        )

    run_in_parallel(
        spark,
        run_batch_jobs,
        lambda: stream_latest_headcount(spark, source, warehouse.path),
    )
    reopened = Warehouse(spark, warehouse.path)
    registered = WarehouseCatalog(reopened).register_all()
    # Per-feed quarantine tables are counted together under ``audit``.
    return row_counts(
        reopened,
        [
            ref
            for ref in registered
            if ref[0] != "quarantine" and ref[1] not in _WORKING_TABLES
        ],
    )


def _sync_catalog(warehouse: Warehouse) -> None:
    catalog = WarehouseCatalog(warehouse)
    if any(catalog.knows(*ref) for ref in warehouse.stored_tables()):
        catalog.register_all()
