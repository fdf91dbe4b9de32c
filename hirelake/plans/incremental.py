"""Incrementally maintained tables.

On its first run a job builds its table under ``target`` from the seed rows (those not loaded from a staged file).
Every run then applies the pending bronze loads. The last applied load is recorded in the same commit as the rows,
so reruns are idempotent, and if two runs overlap one of them fails. The table is rebuilt after files are withdrawn
from bronze.

If ``source`` is a warehouse, its own bronze tables are used. If it is an export, they are created under ``target``.
Either way, the new files in ``stage`` (by default an export's archived files) are loaded first.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.feeds import COMPANIES, JOB_POSTINGS, Feed
from hirelake.functions.dates import epoch, month_of
from hirelake.functions.digests import row_hash
from hirelake.functions.readings import parse_id
from hirelake.lake import WarehouseLake, open_lake
from hirelake.layers import gold, silver
from hirelake.operators.frames import distinct_not_null, sum_or_zero, union_all
from hirelake.operators.lookups import filter_by_keys
from hirelake.operators.ranking import top_per_group
from hirelake.operators.sizing import stored_if_large
from hirelake.session import run_in_parallel
from hirelake.sources.replay import staging_folder
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import KeyedTable, Table
from hirelake.warehouse import Warehouse

# Versions are ranked by these columns in descending order. The row hash is the final tiebreaker.
_VERSION_ORDER = (
    "listed_time",
    "views",
    "applies",
    "title",
    "company_name",
    "version_hash",
)

_COMPANY_STATE = ("company_name", "company_size", "country", "city")


def job_postings_upsert(
    spark: SparkSession,
    source: str,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each posting. A late-arriving stale version never overwrites a newer one.

    A merge reads only the ranking columns of the stored table, and writes only the postings that changed.
    """
    feed = _IncrementalFeed(spark, source, stage, target, JOB_POSTINGS)
    table = KeyedTable(spark, feed.folder("current_postings"), ["job_id"])
    feed.prepare(
        table, lambda history: _get_latest_versions(_build_posting_versions(history))
    )

    for batch, commit_args in feed.unapplied(table):
        incoming = materialize(_get_latest_versions(_build_posting_versions(batch)))
        rank = F.struct(*_VERSION_ORDER)
        existing = filter_by_keys(
            table.read().select("job_id", rank.alias("held")), incoming, "job_id"
        )
        changes = incoming.join(existing, "job_id", "left").filter(
            F.col("held").isNull() | (rank > F.col("held"))
        )
        table.upsert(changes.drop("held"), **commit_args)
    return table.read().select(
        "job_id", "listed_time", "views", "applies", "title", "company_name"
    )


def company_history(
    spark: SparkSession,
    source: str,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each company's name, size and location.

    Exported records are valid from 1970 and staged records from their file's arrival time. Only the companies in a
    new batch are rewritten, from all their observations, so late-arriving files are ordered correctly. The
    observations are stored typed and sorted by company, so earlier batches are never cleaned again.
    """
    feed = _IncrementalFeed(spark, source, stage, target, COMPANIES)
    table = KeyedTable(spark, feed.folder("company_history"), ["company_id"])
    feed.prepare(
        table,
        lambda history: _build_scd2_periods(
            silver.clean_feed(COMPANIES, history, epoch().alias("valid_from"))
        ),
    )

    observations = Table(
        spark, feed.folder("company_observations"), sorted_by="company_id"
    )
    columns = ["company_id", "valid_from", *_COMPANY_STATE]
    if feed.must_start_over(observations):
        observations.replace(table.read().select(*columns).limit(0))
    for batch, commit_args in feed.unapplied(observations):
        arrival_times = feed.bronze.files().select(
            "file_path", F.col("modified_at").alias("valid_from")
        )
        new_observations = silver.clean_feed(COMPANIES, batch, "file_path").join(
            arrival_times, "file_path"
        )
        observations.append(new_observations.select(*columns), **commit_args)

    for batch, commit_args in feed.unapplied(
        table, until=observations.notes().get("load", 0)
    ):
        affected_ids = materialize(
            distinct_not_null(silver.clean_feed(COMPANIES, batch), "company_id")
        )
        all_observations = union_all([table.read(), observations.read()])
        table.upsert(
            _build_scd2_periods(
                filter_by_keys(all_observations, affected_ids, "company_id")
            ),
            **commit_args
        )
    observations.keep_few_revisions()
    return table.read()


def fact_postings_incremental_refresh(
    spark: SparkSession,
    source: str,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append new postings to the fact table partitioned by listing month, and return row counts per month.

    New rows are written to new files in their month's partition, without reading or rewriting existing files.
    """
    feed = _IncrementalFeed(spark, source, stage, target, JOB_POSTINGS)
    employers = stored_if_large(
        feed.lake.gold("dim_companies").select(*gold.EMPLOYER_COLUMNS)
    )

    def build_facts(raw: DataFrame) -> DataFrame:
        return _rebalance_by_month(
            gold.build_posting_facts(silver.clean_feed(JOB_POSTINGS, raw), employers)
        )

    table = Table(
        spark, feed.folder("fact_job_postings"), partition_by=["listing_month"]
    )
    feed.prepare(table, build_facts)
    is_added = F.col("revision") > table.latest()
    for batch, commit_args in feed.unapplied(table):
        table.append(build_facts(batch), **commit_args)
    return (
        table.read_with_revision()
        .groupBy("listing_month")
        .agg(
            F.count_if(~is_added).alias("rows_before"),
            F.count_if(is_added).alias("rows_added"),
            F.count("*").alias("rows_after"),
            sum_or_zero("views").alias("total_views"),
        )
    )


class _IncrementalFeed:
    """Incremental reader for one feed: its seed rows and subsequent bronze loads."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        stage: str | None,
        target: str | None,
        feed: Feed,
    ):
        self.spark = spark
        self.lake = open_lake(spark, source)
        self.target = Warehouse(spark, target)
        if isinstance(self.lake, WarehouseLake):
            self.bronze = self.lake.warehouse.bronze(feed)
            self.history = self.bronze.seeded_rows()
            self.stage = stage
        else:
            self.bronze = self.target.bronze(feed)
            self.history = self.lake.bronze(feed)
            self.stage = stage or source

    def folder(self, name: str) -> str:
        return self.target.folder("incremental", name)

    def prepare(
        self, table: Table, build_initial_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Load new files and, in parallel, build ``table`` from the seed rows if it needs a full rebuild."""

        def rebuild_if_needed() -> None:
            base_revision = table.latest()
            if self.must_start_over(table):
                table.replace(build_initial_rows(self.history), base_revision)

        def load_new_files() -> None:
            if self.stage:
                self.bronze.load(
                    staging_folder(self.spark, self.stage, self.bronze.feed)
                )

        run_in_parallel(self.spark, rebuild_if_needed, load_new_files)

    def must_start_over(self, table: Table) -> bool:
        """Return whether ``table`` is missing or may contain rows that have since been removed from bronze."""
        last_load = table.notes().get("load")
        return not (
            self.bronze.only_grew_since(last_load) if last_load else table.exists()
        )

    def unapplied(
        self, table: Table, until: int | None = None
    ) -> Iterator[tuple[DataFrame, dict[str, int]]]:
        """Yield the batch of loaded rows not yet applied to ``table``, if any, with its commit arguments."""
        base_revision = table.latest()
        start = table.notes(base_revision).get("load", 0)
        end = self.bronze.version() if until is None else until
        if end > start:
            yield self.bronze.delivered_rows(after=start, as_of=end), {
                "seen": base_revision,
                "load": end,
            }


def _build_posting_versions(bronze: DataFrame) -> DataFrame:
    postings = silver.postings_with_lifetime(bronze).drop("expiry", "closed_time")
    keyed_postings = postings.withColumn("job_id", parse_id("job_id")).dropna(
        subset="job_id"
    )
    return keyed_postings.withColumn("version_hash", row_hash(keyed_postings.columns))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return top_per_group(
        versions, ["job_id"], [F.desc(column) for column in _VERSION_ORDER], 1
    ).drop("position")


def _build_scd2_periods(observations: DataFrame) -> DataFrame:
    """Collapse consecutive identical states. Each company's window has one row per arrival time, not per record."""
    company_window = Window.partitionBy("company_id").orderBy("valid_from")
    return (
        observations.filter(F.col("company_id").isNotNull())
        .groupBy("company_id", "valid_from")
        .agg(F.max(F.struct(*_COMPANY_STATE)).alias("state"))
        .withColumn(
            "is_repeat", F.col("state").eqNullSafe(F.lag("state").over(company_window))
        )
        .filter(~F.col("is_repeat"))
        .select(
            "company_id",
            F.row_number().over(company_window).alias("version"),
            "state.*",
            "valid_from",
            F.lead("valid_from").over(company_window).alias("valid_to"),
        )
    )


def _rebalance_by_month(facts: DataFrame) -> DataFrame:
    """Add ``listing_month`` and rebalance on it, so small months get one file and large months span many tasks."""
    return facts.withColumn("listing_month", month_of("original_listed_time")).hint(
        "rebalance", "listing_month"
    )
