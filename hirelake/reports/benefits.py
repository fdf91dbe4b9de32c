"""Reports on the benefits employers offer."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.functions.readings import parse_id
from hirelake.lake import open_lake
from hirelake.operators.baskets import find_frequent_itemsets
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import join_groups


def benefits_by_company_size(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of jobs offering each benefit by company size class, and how many list it explicitly."""
    lake = open_lake(spark, source)
    facts = lake.weighted("fact_job_postings", "company_size_label", "job_id")
    jobs_by_size = filter_not_null(
        facts.select("company_size_label", parse_id("job_id").alias("job_key")),
        "job_key",
    ).distinct()
    totals = jobs_by_size.groupBy("company_size_label").agg(
        F.count("*").alias("all_jobs")
    )
    benefit_counts = (
        join_groups(jobs_by_size, entities.job_benefits(lake), ["job_key"])
        .groupBy("company_size_label", "benefit_type")
        .agg(F.count("*").alias("jobs"), F.count_if("stated").alias("stated_jobs"))
    )
    return join_groups(benefit_counts, totals, ["company_size_label"]).select(
        *benefit_counts.columns, (F.col("jobs") / F.col("all_jobs")).alias("job_share")
    )


def benefit_bundles(
    spark: SparkSession, source: str, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find frequent itemsets of two or more benefits. Support is relative to jobs with at least one benefit."""
    job_benefits = entities.job_benefits(open_lake(spark, source))
    bundles = find_frequent_itemsets(
        job_benefits, "job_key", "benefit_type", min_support
    ).filter(F.size("items") >= 2)
    return bundles.select(
        F.array_join("items", "|").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("owners").alias("jobs"),
        "support",
    )
