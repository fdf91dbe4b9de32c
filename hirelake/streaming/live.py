"""Live tables, updated as files arrive, for consumers that need fresh data between refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirelake.feeds import EMPLOYEE_COUNTS, JOB_INDUSTRIES, JOB_POSTINGS, Feed
from hirelake.lake import WarehouseLake
from hirelake.session import run_in_parallel
from hirelake.sources.stage import stream_csv_records
from hirelake.sources.tables import FULL, RevisionFolder
from hirelake.streaming import postings
from hirelake.streaming.bronze import start_bronze_load
from hirelake.streaming.headcounts import start_latest_headcount
from hirelake.warehouse import Warehouse


def start_live_tables(
    warehouse: Warehouse, stage: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start loading bronze and updating ``<warehouse>/live``. Company data comes from the last completed refresh."""
    readings = stream_csv_records(warehouse.spark, stage, EMPLOYEE_COUNTS).filter(
        "rejected_text IS NULL"
    )
    propagate_bronze_loads(warehouse)
    return [
        *start_bronze_load(
            warehouse,
            stage,
            every,
            after_load=lambda: propagate_bronze_loads(warehouse),
        ),
        start_latest_headcount(warehouse, readings, every),
    ]


def propagate_bronze_loads(warehouse: Warehouse) -> None:
    """Apply new bronze loads to the live posting tables, which avoids parsing the source files again.

    Each batch's bronze version range is recorded in a write-ahead log. After a failure the same batch is retried,
    and tables that have already committed it skip it.
    """
    batch_log = RevisionFolder(
        warehouse.spark, warehouse.folder("checkpoints", "live_batches")
    )
    if batch_log.exists():
        _apply_latest_batch(warehouse, batch_log)
    current_versions = {
        feed.name: warehouse.bronze(feed).version()
        for feed in (JOB_POSTINGS, JOB_INDUSTRIES)
    }
    if (applied_versions := batch_log.notes().get("until", {})) != current_versions:
        batch_log.finish(
            batch_log.begin(FULL), after=applied_versions, until=current_versions
        )
        _apply_latest_batch(warehouse, batch_log)
        batch_log.free()


def _apply_latest_batch(warehouse: Warehouse, batch_log: RevisionFolder) -> None:
    batch_id = batch_log.latest()
    offsets = batch_log.notes()

    def read_new_rows(feed: Feed) -> DataFrame:
        return warehouse.bronze(feed).delivered_rows(
            offsets["after"].get(feed.name, 0), offsets["until"][feed.name]
        )

    raw = read_new_rows(JOB_POSTINGS)
    companies = WarehouseLake(warehouse, warehouse.runs.notes()).gold("dim_companies")
    run_in_parallel(
        warehouse.spark,
        lambda: postings.append_facts(
            warehouse, postings.typed(raw), companies, batch_id
        ),
        lambda: postings.update_daily_counts(
            warehouse, postings.prepare_listings(raw), batch_id
        ),
        lambda: postings.append_industry_links(
            warehouse,
            postings.union_postings_and_links(raw, read_new_rows(JOB_INDUSTRIES)),
            batch_id,
        ),
    )
