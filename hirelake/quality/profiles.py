"""Data profiling: distinct values, missing values and JSON fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.feeds import COMPANIES, FEEDS, JOB_INDUSTRIES, JOB_POSTINGS, Feed
from hirelake.functions.variants import fields_as_map, json_type
from hirelake.lake import open_lake
from hirelake.layers import silver
from hirelake.operators.frames import union_all
from hirelake.sources.scratch import materialize


def distinct_value_probes(spark: SparkSession, source: str) -> DataFrame:
    """List the smallest distinct values of five key columns. All-null size labels indicate a failed company join.

    The industry facts retain every job-industry row, so industry ids are read from silver to avoid a join.
    """
    lake = open_lake(spark, source)
    category_columns = ["formatted_work_type", "company_size_label"]
    postings = materialize(
        lake.weighted("fact_job_postings", *category_columns)
        .select(*category_columns)
        .distinct()
    )
    probes = [
        ("fact_job_postings", postings, "formatted_work_type", 20),
        ("fact_job_postings", postings, "company_size_label", 20),
        ("fact_job_industries", lake.silver(JOB_INDUSTRIES), "industry_id", 20),
        ("silver_job_postings", lake.silver(JOB_POSTINGS), "company_name", 10),
        ("silver_companies", lake.silver(COMPANIES), "company_name", 10),
    ]
    return union_all(
        smallest_values(df, column, limit).select(
            F.lit(f"{table_name}.{column}").alias("probe"), "*"
        )
        for table_name, df, column, limit in probes
    )


def smallest_values(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` smallest distinct values of a column as strings, nulls first, with 1-based positions."""
    smallest = (
        rows.select(F.col(column).alias("value"))
        .distinct()
        .orderBy("value")
        .limit(limit)
    )
    sorted_values = smallest.agg(
        F.sort_array(F.collect_list(F.struct("value"))).alias("values")
    )
    numbered = sorted_values.select(
        F.posexplode("values.value").alias("place", "value")
    )
    return numbered.select(
        (F.col("place") + 1).alias("position"), F.col("value").cast("string")
    )


def companies_without_size(spark: SparkSession, source: str) -> DataFrame:
    """Count company records whose size is missing or unparseable."""
    companies = open_lake(spark, source).silver(COMPANIES)
    counts = companies.agg(
        F.count("*").alias("total"),
        F.count_if(F.isnull("company_size")).alias("without_size"),
    )
    return counts.withColumn("missing_share", F.try_divide("without_size", "total"))


def missing_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count null and blank values in every column of the silver layer."""
    lake = open_lake(spark, source)
    return union_all(
        count_missing_values(lake.silver(feed)).select(
            F.lit(feed.name).alias("table_name"), "*"
        )
        for feed in FEEDS
    )


def count_missing_values(rows: DataFrame) -> DataFrame:
    """Return one row per column with its null and blank counts, computed in a single scan."""

    def build_counts_sql(column: str, data_type: str) -> str:
        blank_count_sql = (
            f"count_if(trim(`{column}`) = '')" if data_type == "string" else "0L"
        )
        return f"""struct('{column}' AS column_name, count(*) AS row_count,
            count_if(`{column}` IS NULL) AS null_count, {blank_count_sql} AS blank_count)"""

    column_stats = F.array(
        *(
            F.expr(build_counts_sql(column, data_type))
            for column, data_type in rows.dtypes
        )
    )
    return rows.agg(column_stats.alias("columns")).select(F.inline("columns"))


def json_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the fields and value types observed in the JSON feeds, and flag whether silver uses each field."""
    lake = open_lake(spark, source)
    return union_all(
        _count_json_fields(feed, lake.bronze(feed)) for feed in FEEDS if feed.is_json
    )


def _count_json_fields(feed: Feed, bronze_rows: DataFrame) -> DataFrame:
    fields = bronze_rows.select(fields_as_map("data").alias("fields")).select(
        F.isnotnull("fields").alias("is_object"),
        F.explode_outer("fields").alias("field_name", "value"),
    )
    value_type = F.when(F.col("is_object"), json_type(F.col("value"))).otherwise(
        "not_object"
    )
    is_used = F.col("field_name").isin(*silver.TABLE_SPECS[feed].columns)
    return (
        fields.filter("field_name IS NOT NULL OR NOT is_object")
        .groupBy(
            F.lit(feed.name).alias("table_name"),
            "field_name",
            value_type.alias("json_type"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("used_in_silver", is_used.eqNullSafe(True))
    )
