"""Company reports: headcount growth, hiring activity, similarity and duplicate detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.feeds import EMPLOYEE_COUNTS
from hirelake.functions.dates import month_of
from hirelake.functions.text import folded_key
from hirelake.lake import open_lake
from hirelake.operators.components import connected_components
from hirelake.operators.frames import distinct_not_null, sum_or_zero, union_all
from hirelake.operators.joins import join_groups
from hirelake.operators.ranking import most_frequent
from hirelake.operators.similarity import find_similar_sets
from hirelake.operators.sizing import stored_if_large
from hirelake.operators.timelines import asof_join
from hirelake.session import map_in_parallel
from hirelake.sources.scratch import materialize


def company_headcount_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compare each company's latest employee and follower counts per month to its previous month with data."""
    headcounts = entities.valid_headcounts(
        open_lake(spark, source).keyed(EMPLOYEE_COUNTS)
    )
    headcounts = headcounts.withColumn("reading_month", month_of("time_recorded"))
    columns = ["reading_month", "employee_count", "follower_count"]
    previous = F.lag(F.struct(*columns)).over(
        Window.partitionBy("company_id").orderBy("reading_month")
    )
    monthly = entities.latest_headcounts(
        headcounts, "company_id", "reading_month"
    ).withColumn("previous", previous)
    employee_change = F.col("employee_count") - F.col("previous.employee_count")
    return monthly.select(
        "company_id",
        *columns,
        F.col("previous.reading_month").alias("previous_month"),
        employee_change.alias("employee_change"),
        (F.col("follower_count") - F.col("previous.follower_count")).alias(
            "follower_change"
        ),
        F.try_divide(employee_change, "previous.employee_count").alias(
            "employee_growth"
        ),
    )


def postings_with_headcount(spark: SparkSession, source: str) -> DataFrame:
    """Join each posting to its company's headcount as of the original listing time, never a later snapshot."""
    lake = open_lake(spark, source)
    postings = entities.postings(lake).select(
        "job_id", "company_id", "original_listed_time"
    )
    headcounts = entities.valid_headcounts(lake.keyed(EMPLOYEE_COUNTS))
    postings, headcounts = map_in_parallel(
        spark, stored_if_large, [postings, headcounts]
    )
    return asof_join(
        postings, headcounts, "company_id", "original_listed_time", "time_recorded"
    )


def company_hiring_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each company's postings, job titles and posting rate relative to its latest headcount."""
    lake = open_lake(spark, source)
    hiring_stats = (
        entities.postings(lake)
        .groupBy("company_id", "title")
        .agg(
            F.count("*").alias("rows"),
            F.min("original_listed_time").alias("first_listed"),
            F.max("original_listed_time").alias("last_listed"),
        )
        .groupBy("company_id")
        .agg(
            F.sum("rows").alias("postings"),
            F.count("*").alias("titles"),
            most_frequent("title", "rows").alias("top_title"),
            F.min("first_listed").alias("first_listed"),
            F.max("last_listed").alias("last_listed"),
        )
    )
    headcounts = entities.latest_headcounts(
        entities.valid_headcounts(lake.keyed(EMPLOYEE_COUNTS)), "company_id"
    )
    return (
        entities.companies_with_id(lake)
        .select("company_id")
        .distinct()
        .join(hiring_stats, "company_id", "left")
        .join(headcounts.select("company_id", "employee_count"), "company_id", "left")
        .fillna(0, ["postings", "titles"])
        .withColumn(
            "postings_per_100_employees",
            F.try_divide(100 * F.col("postings"), "employee_count"),
        )
    )


def speciality_demand(spark: SparkSession, source: str) -> DataFrame:
    """Count companies, hiring companies and their postings for each speciality."""
    lake = open_lake(spark, source)
    posting_counts = (
        entities.postings(lake)
        .groupBy("company_id")
        .agg(F.count("*").alias("postings"))
    )
    return (
        join_groups(
            entities.company_specialities(lake), posting_counts, ["company_id"], "left"
        )
        .groupBy("speciality")
        .agg(
            F.count("*").alias("companies"),
            F.count("postings").alias("hiring_companies"),
            sum_or_zero("postings").alias("postings"),
        )
    )


def similar_companies(
    spark: SparkSession,
    source: str,
    min_similarity: Fraction = Fraction(1, 2),
    min_shared: int = 3,
) -> DataFrame:
    """Find likely competitors: all company pairs whose specialities have a high Jaccard similarity."""
    specialities = entities.company_specialities(open_lake(spark, source))
    pairs = find_similar_sets(
        specialities, "company_id", "speciality", min_similarity, min_shared
    )
    return pairs.toDF("company_a", "company_b", "shared_specialities", "similarity")


def company_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group duplicate company ids into connected components, matching on URL or on name and city.

    Ids sharing a match key are linked to their minimum id rather than pairwise, so the edge count stays linear
    even when a million companies share a placeholder URL.
    """
    companies = materialize(
        entities.companies_with_id(open_lake(spark, source)).select(
            "company_id",
            *(
                folded_key(column).alias(column)
                for column in ("url", "company_name", "city")
            ),
        )
    )
    edges = union_all(
        _build_edges_to_min_id(companies, match_keys)
        for match_keys in (["url"], ["company_name", "city"])
    )
    components = connected_components(edges).withColumnRenamed("node", "company_id")
    members = (
        companies.select("company_id")
        .distinct()
        .join(components, "company_id", "left")
        .withColumn("component", F.coalesce("component", "company_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("company_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_groups(members, groups, ["component"]).drop("component")


def _build_edges_to_min_id(companies: DataFrame, match_keys: list[str]) -> DataFrame:
    company_keys = distinct_not_null(companies, "company_id", *match_keys)
    min_ids = company_keys.groupBy(*match_keys).agg(F.min("company_id").alias("a"))
    return join_groups(company_keys, min_ids, match_keys).select(
        "a", F.col("company_id").alias("b")
    )
