"""Jobs that load staged files into bronze.

``source`` is a staging folder, or an export whose archived files are used as one. ``target`` is the warehouse
folder and defaults to scratch space. Rerunning a job loads only new files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import feeds
from hirelake.feeds import FEEDS, Feed
from hirelake.functions.readings import whole_number
from hirelake.functions.variants import raw_field_text, non_null_field_names
from hirelake.operators.frames import union_all
from hirelake.session import map_in_parallel
from hirelake.sources.replay import staging_folder
from hirelake.sources.scratch import materialize
from hirelake.sources.stage import list_files
from hirelake.sources.tables import Table
from hirelake.warehouse import Warehouse


def stage_file_listing(spark: SparkSession, source: str) -> DataFrame:
    """List the files in the staging folder with their size, arrival time and target table."""
    return list_files(spark, staging_folder(spark, source))


def bronze_job_postings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the staged CSV files of postings as strings, quarantining malformed records."""
    return _load_feed(spark, source, target, feeds.JOB_POSTINGS)


def bronze_benefits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the staged CSV files of benefits as strings, quarantining malformed records."""
    return _load_feed(spark, source, target, feeds.BENEFITS)


def bronze_employee_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the staged CSV files of employee and follower counts as strings, quarantining malformed records."""
    return _load_feed(spark, source, target, feeds.EMPLOYEE_COUNTS)


def bronze_job_skills(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the staged CSV files of skills as strings, quarantining malformed records."""
    return _load_feed(spark, source, target, feeds.JOB_SKILLS)


def bronze_companies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the staged JSON arrays of companies, one whole element per row, quarantining malformed files."""
    return _summarize_json_elements(
        _load_feed(spark, source, target, feeds.COMPANIES),
        ids=["company_id"],
        texts=["name"],
    )


def bronze_company_industries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the staged JSON arrays of company industries, one element per row, quarantining malformed files."""
    df = _load_feed(spark, source, target, feeds.COMPANY_INDUSTRIES)
    return _summarize_json_elements(df, ids=["company_id"], texts=["industry"])


def bronze_company_specialities(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the staged JSON arrays of company specialities, one element per row, quarantining malformed files."""
    df = _load_feed(spark, source, target, feeds.COMPANY_SPECIALITIES)
    return _summarize_json_elements(df, ids=["company_id"], texts=["speciality"])


def bronze_job_industries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the staged JSON arrays of posting industries, one element per row, quarantining malformed files."""
    df = _load_feed(spark, source, target, feeds.JOB_INDUSTRIES)
    return _summarize_json_elements(df, ids=["job_id", "industry_id"], texts=[])


def bronze_load_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all feeds and report the loaded and rejected record counts for each staged file."""
    return load_stage(Warehouse(spark, target), staging_folder(spark, source)).read()


def load_stage(warehouse: Warehouse, stage: str, **metadata: int) -> Table:
    """Load new files for all feeds from a single file listing, and update the load history table."""
    listing = materialize_listing(warehouse.spark, stage)
    map_in_parallel(
        warehouse.spark,
        lambda feed: warehouse.bronze(feed).load(stage, listing, **metadata),
        FEEDS,
    )
    return write_load_history(warehouse, listing)


def materialize_listing(spark: SparkSession, stage: str) -> DataFrame:
    return materialize(list_files(spark, stage).hint("rebalance"))


def write_load_history(warehouse: Warehouse, listing: DataFrame | None = None) -> Table:
    """Write each file's load status. Files with no target table come from ``listing``, or else the existing history."""
    history = warehouse.table("audit", "load_history")
    status_dfs = [
        union_all(warehouse.bronze(feed).files() for feed in FEEDS).withColumn(
            "status", _load_status()
        )
    ]
    if listing is not None:
        status_dfs.append(
            listing.filter("target_table IS NULL").select(
                "file_path", F.lit("ignored").alias("status")
            )
        )
    elif history.exists():
        status_dfs.append(history.read().filter("status = 'ignored'"))
    entries = union_all(status_dfs).select(
        "file_path", "status", "rows_loaded", "rows_rejected"
    )
    history.replace(entries.fillna(0).hint("rebalance"))
    return history


def _load_status() -> Column:
    loaded = F.col("rows_loaded") > 0
    rejected = F.col("rows_rejected") > 0
    status = (
        F.when(loaded & rejected, "partial")
        .when(loaded, "loaded")
        .when(rejected, "failed")
        .otherwise("empty")
    )
    return F.when(F.col("withdrawn"), "withdrawn").otherwise(status)


def _load_feed(
    spark: SparkSession, source: str, target: str | None, feed: Feed
) -> DataFrame:
    table = Warehouse(spark, target).bronze(feed)
    table.load(staging_folder(spark, source, feed))
    return table.delivered_rows()


def _summarize_json_elements(
    elements: DataFrame, ids: list[str], texts: list[str]
) -> DataFrame:
    """Return each element as a JSON string, with its main fields and the names of its non-null fields."""
    return elements.withColumns(
        {name: raw_field_text(name) for name in ids + texts}
    ).select(
        "file_path",
        F.to_json("data").alias("data"),
        *(whole_number(name).alias(name) for name in ids),
        *texts,
        non_null_field_names("data").alias("field_names"),
    )
