"""Streaming pipelines for job postings.

Each ``start_`` function takes streams of raw rows from any source. The matching ``stream_`` job replays an export
through it in several batches, restarting from the checkpoint each time, and returns the resulting table.

Arbitrarily late rows must be processed, so no watermark could ever evict state. Per-posting state is therefore
kept in Parquet tables rather than the executors' state stores. The tables are sorted by job so that a micro-batch
reads only the key ranges around its own jobs, and small revisions are compacted as they accumulate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake import entities
from hirelake.feeds import JOB_INDUSTRIES, JOB_POSTINGS
from hirelake.functions.readings import parse_id
from hirelake.lake import ExportLake
from hirelake.layers import gold, silver
from hirelake.operators.frames import union_all
from hirelake.operators.joins import balanced_join, join_groups
from hirelake.operators.lookups import filter_by_keys
from hirelake.operators.sizing import stored_if_large
from hirelake.sources.replay import replay_feeds
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import Table
from hirelake.streaming.common import append_once, await_all, is_new_batch, start
from hirelake.warehouse import Warehouse

_DAY_AND_TYPE = ["listing_day", "formatted_work_type"]
_LINKED_COLUMNS = ["job_title", "med_salary", "original_listed_time"]


def typed(raw: DataFrame) -> DataFrame:
    """Convert raw postings, static or streaming, to the typed input of :func:`append_facts`."""
    return silver.with_audit_columns(JOB_POSTINGS, raw).drop("description")


def append_facts(
    warehouse: Warehouse, batch: DataFrame, dim_companies: DataFrame, batch_id: int
) -> None:
    """Append a batch of postings to ``live/fact_job_postings`` and its unreadable cells to ``live/rejected_cells``."""
    facts, rejects = (
        warehouse.table("live", name)
        for name in ("fact_job_postings", "rejected_cells")
    )
    append_once(
        facts,
        batch_id,
        lambda: gold.build_posting_facts(batch.filter("row_kept"), dim_companies),
    )
    append_once(
        rejects,
        batch_id,
        lambda: silver.rejected_cells_from_audit(JOB_POSTINGS, batch).hint("rebalance"),
    )


def start_fact_job_postings(
    warehouse: Warehouse,
    raw: DataFrame,
    dim_companies: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        append_facts(warehouse, batch, dim_companies, batch_id)

    return start(
        typed(raw).writeStream.foreachBatch(append_batch),
        warehouse,
        "posting_facts",
        every,
    )


def stream_fact_job_postings(spark: SparkSession, source: str) -> DataFrame:
    """Clean and enrich postings as they arrive. The result matches the batch-built fact table."""
    warehouse = Warehouse(spark)
    companies = materialize(
        ExportLake(spark, source).gold("dim_companies").select(*gold.EMPLOYER_COLUMNS)
    )
    for (raw,) in replay_feeds(spark, source, [JOB_POSTINGS]):
        await_all(start_fact_job_postings(warehouse, raw, companies))
    return warehouse.table("live", "fact_job_postings").read()


def union_postings_and_links(
    raw_postings: DataFrame, raw_links: DataFrame
) -> DataFrame:
    """Union both feeds, static or streaming, for :func:`append_industry_links`, dropping rows without a job id."""
    postings = silver.clean_feed(JOB_POSTINGS, raw_postings).withColumnRenamed(
        "title", "job_title"
    )
    postings = postings.select(
        parse_id("job_id").alias("job_id"),
        *_LINKED_COLUMNS,
        F.lit(True).alias("is_posting")
    )
    links = silver.clean_feed(JOB_INDUSTRIES, raw_links)
    return union_all([postings, links.withColumn("is_posting", F.lit(False))]).dropna(
        subset="job_id"
    )


def append_industry_links(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Append each pair of a posting and one of its industry links to ``live/posting_industry_links`` once.

    A pair is written by the batch that brings the later of its two rows.
    """
    join_state = Table(
        warehouse.spark,
        warehouse.folder("live", "posting_industry_arrivals"),
        sorted_by="job_id",
    )

    def join_new_rows() -> DataFrame:
        new = join_state.read_last()
        existing = (
            join_state.read_with_revision()
            .filter(F.col("revision") < join_state.version())
            .drop("revision")
        )
        existing = stored_if_large(filter_by_keys(existing, new, "job_id"))
        return _join_links_to_postings(new, new.union(existing)).union(
            _join_links_to_postings(existing, new)
        )

    append_once(join_state, batch_id, lambda: batch)
    append_once(
        warehouse.table("live", "posting_industry_links"), batch_id, join_new_rows
    )
    join_state.free()


def start_posting_industry_links(
    warehouse: Warehouse,
    raw_postings: DataFrame,
    raw_links: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    writer = union_postings_and_links(raw_postings, raw_links).writeStream.foreachBatch(
        lambda *batch: append_industry_links(warehouse, *batch)
    )
    return start(writer, warehouse, "posting_industry_links", every)


def stream_posting_industry_links(spark: SparkSession, source: str) -> DataFrame:
    """Join postings to their industry links as the two feeds arrive independently, with no limit on lateness."""
    warehouse = Warehouse(spark)
    for raw_postings, raw_links in replay_feeds(
        spark, source, [JOB_POSTINGS, JOB_INDUSTRIES]
    ):
        await_all(start_posting_industry_links(warehouse, raw_postings, raw_links))
    return warehouse.table("live", "posting_industry_links").read()


def daily_postings_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live", "daily_postings")


def prepare_listings(raw: DataFrame) -> DataFrame:
    """Convert raw postings, static or streaming, to the input of :func:`update_daily_counts`."""
    return entities.listings(silver.clean_feed(JOB_POSTINGS, raw))


def update_daily_counts(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Update the distinct job counts per listing day and work type in :func:`daily_postings_table`."""
    dedup_state = Table(
        warehouse.spark, warehouse.folder("live", "seen_postings"), sorted_by="job_key"
    )
    counts = daily_postings_table(warehouse)

    def deduplicate_batch() -> DataFrame:
        new = batch.distinct()
        if not dedup_state.exists():
            return new
        return join_groups(
            new, filter_by_keys(dedup_state.read(), new, "job_key"), new.columns, "anti"
        )

    append_once(dedup_state, batch_id, deduplicate_batch)
    if is_new_batch(counts, batch_id):
        increments = dedup_state.read_last().select(
            *_DAY_AND_TYPE, F.lit(1).alias("postings")
        )
        totals = (
            increments.unionByName(counts.read()) if counts.exists() else increments
        )
        counts.replace(
            totals.groupBy(*_DAY_AND_TYPE).agg(F.sum("postings").alias("postings")),
            batch=batch_id,
        )
    dedup_state.free()


def start_daily_postings(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    writer = prepare_listings(raw).writeStream.foreachBatch(
        lambda *batch: update_daily_counts(warehouse, *batch)
    )
    return start(writer, warehouse, "daily_postings", every)


def stream_daily_postings(spark: SparkSession, source: str) -> DataFrame:
    """Maintain live posting counts per listing day and work type, deduplicating redelivered postings."""
    warehouse = Warehouse(spark)
    for (raw,) in replay_feeds(spark, source, [JOB_POSTINGS]):
        await_all(start_daily_postings(warehouse, raw))
    return daily_postings_table(warehouse).read()


def _join_links_to_postings(
    link_source: DataFrame, posting_source: DataFrame
) -> DataFrame:
    links = link_source.filter("NOT is_posting").select("job_id", "industry_id")
    return balanced_join(
        links,
        posting_source.filter("is_posting").select("job_id", *_LINKED_COLUMNS),
        "job_id",
    )
