"""Jobs that build a single silver or gold object.

Each job reads ``source`` (a warehouse or an export), writes its object under ``target`` (scratch space if
omitted) and returns the stored rows. The silver and dimension jobs take two options: ``strict`` fails on an
unparseable cell instead of only quarantining it, and ``keep_existing`` leaves an existing silver table unchanged.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hirelake import feeds
from hirelake.catalog import WarehouseCatalog
from hirelake.feeds import Feed
from hirelake.lake import open_lake
from hirelake.layers import gold, silver
from hirelake.operators.frames import union_all
from hirelake.sources.tables import DELTA, FULL, Table
from hirelake.warehouse import Warehouse

_MAX_SILVER_REVISIONS = 32


class UnreadableCellError(ValueError):
    """Raised in strict mode when a raw value cannot be cast to its target type."""


def write_silver(
    warehouse: Warehouse,
    feed: Feed,
    bronze: DataFrame,
    *,
    strict: bool = False,
    append: bool = False,
    **metadata: Any,
) -> None:
    """Overwrite or append to a feed's silver table and quarantine unparseable cells, parsing the feed only once.

    With ``strict``, an unparseable cell fails the job and the silver table is left unchanged.
    """
    table = warehouse.silver(feed.name)
    quarantine = warehouse.table("quarantine", feed.name)
    typed_df = silver.with_audit_columns(feed, bronze)
    inputs = metadata.get("inputs")
    public_schema = (
        silver.drop_audit_columns(feed, typed_df)
        .drop(*silver.TABLE_SPECS[feed].keys.values())
        .schema
    )
    with table.writing(
        typed_df, DELTA if append else FULL, public_schema, **metadata
    ) as written_df:
        if feed in silver.TYPED_FEEDS:
            # After a failed write the quarantine is ahead of its silver table and must be rebuilt.
            in_sync = (
                append and quarantine.notes().get("inputs") == table.notes()["inputs"]
            )
            audit_df = (
                written_df.unionByName(table.read_everything())
                if append and not in_sync
                else written_df
            )
            _quarantine(
                quarantine,
                silver.rejected_cells_from_audit(feed, audit_df),
                strict,
                in_sync,
                inputs=inputs,
            )
    if append:
        table.keep_few_revisions(_MAX_SILVER_REVISIONS)
        quarantine.keep_few_revisions()


def silver_job_postings(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Parse the postings, dropping those with a missing id, title or company, or an invalid salary bound."""
    return _publish_silver(
        Warehouse(spark, target), source, feeds.JOB_POSTINGS, **options
    )


def silver_benefits(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Parse each benefit's inferred flag, dropping benefits without a type."""
    return _publish_silver(Warehouse(spark, target), source, feeds.BENEFITS, **options)


def silver_employee_counts(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Parse the employee and follower counts, dropping rows with a missing or negative count."""
    return _publish_silver(
        Warehouse(spark, target), source, feeds.EMPLOYEE_COUNTS, **options
    )


def silver_job_skills(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Publish the job skills unchanged."""
    return _publish_silver(
        Warehouse(spark, target), source, feeds.JOB_SKILLS, **options
    )


def silver_companies(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Flatten the company objects into ten typed columns."""
    return _publish_silver(Warehouse(spark, target), source, feeds.COMPANIES, **options)


def silver_company_industries(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Flatten the company industry objects into company id and industry name."""
    return _publish_silver(
        Warehouse(spark, target), source, feeds.COMPANY_INDUSTRIES, **options
    )


def silver_company_specialities(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Flatten the company speciality objects into company id and speciality."""
    return _publish_silver(
        Warehouse(spark, target), source, feeds.COMPANY_SPECIALITIES, **options
    )


def silver_job_industries(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Flatten the posting industry objects into job id and industry id."""
    return _publish_silver(
        Warehouse(spark, target), source, feeds.JOB_INDUSTRIES, **options
    )


def silver_cell_rejects(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Quarantine raw values from all feeds that silver cannot parse; with ``strict``, fail if there are any."""
    lake = open_lake(spark, source, latest=True)
    rejects = union_all(
        silver.rejected_cells(feed, lake.bronze(feed)) for feed in silver.TYPED_FEEDS
    )
    table = Warehouse(spark, target).table("quarantine", "all_cells")
    _quarantine(table, rejects, strict)
    return table.read()


def dim_companies(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Publish the company dimension (name, location and size label) as a view over the silver table."""
    return _publish_dimension(
        Warehouse(spark, target), source, "dim_companies", **options
    )


def dim_jobs(
    spark: SparkSession, source: str, target: str | None = None, **options: bool
) -> DataFrame:
    """Publish the job dimension (title, work type, level, location and pay) as a view over the silver table."""
    return _publish_dimension(Warehouse(spark, target), source, "dim_jobs", **options)


def fact_job_postings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the central fact table: every cleaned posting with its company's id, size label and location."""
    return _publish_fact(spark, source, target, "fact_job_postings")


def fact_job_industries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the fact table linking jobs to industries, with title, salaries and company size label."""
    return _publish_fact(spark, source, target, "fact_job_industries")


def _publish_silver(
    warehouse: Warehouse,
    source: str,
    feed: Feed,
    strict: bool = False,
    keep_existing: bool = False,
) -> DataFrame:
    table = warehouse.silver(feed.name)
    if not (keep_existing and table.exists()):
        write_silver(
            warehouse,
            feed,
            open_lake(warehouse.spark, source, latest=True).bronze(feed),
            strict=strict,
        )
        WarehouseCatalog(warehouse).update_registration("silver", feed.name)
    return table.read()


def _publish_dimension(
    warehouse: Warehouse, source: str, name: str, **options: bool
) -> DataFrame:
    catalog = WarehouseCatalog(warehouse)
    feed = gold.DIMENSIONS[name].source
    _publish_silver(warehouse, source, feed, **options)
    catalog.create_namespaces()
    catalog.register_table("silver", feed.name)
    catalog.register_dimension(name)
    return warehouse.spark.table(warehouse.sql_name("gold", name))


def _publish_fact(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    table = warehouse.table("gold", name)
    table.replace(open_lake(spark, source, latest=True).derive(name))
    WarehouseCatalog(warehouse).update_registration("gold", name)
    return table.read()


def _quarantine(
    table: Table,
    rejects: DataFrame,
    strict: bool,
    append: bool = False,
    **metadata: Any,
) -> None:
    # Without rebalancing, every task with a rejected cell would write its own small file.
    (table.append if append else table.replace)(rejects.hint("rebalance"), **metadata)
    if strict and (cell := table.read().first()):
        raise UnreadableCellError(
            f"{cell.table_name}.{cell.column_name} of record {cell.record_id} holds {cell.raw_value!r}; "
            f"all unreadable cells are listed in {table.path}"
        )
