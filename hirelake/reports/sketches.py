"""Approximate reports that use mergeable sketches where an exact result would need a large shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.feeds import JOB_POSTINGS
from hirelake.functions.dates import month_of
from hirelake.functions.text import normalise_text
from hirelake.lake import open_lake
from hirelake.operators.frames import distinct_not_null, union_all
from hirelake.warehouse import Warehouse

# 2^13 registers: at most 8 KB per sketch, with a standard error near 1%.
_EMPLOYER_SKETCH_BITS = 13
_GRAINS = {
    "industry_month": ["industry_id", "listing_month"],
    "industry": ["industry_id"],
    "month": ["listing_month"],
    "all": [],
}

_PERCENTILES = (10, 25, 50, 75, 90, 99)
_RANK_ACCURACY = 1000

_MERGE_TASKS = 256


def approx_distinct_employers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct hiring employers per industry and month, per industry, per month and overall.

    One HyperLogLog sketch per industry and month is stored under ``target``; all rollups merge these sketches.
    """
    lake = open_lake(spark, source)
    postings = entities.postings(lake).withColumn(
        "listing_month", month_of("original_listed_time")
    )
    table = Warehouse(spark, target).table("summaries", "employers_by_industry_month")
    table.replace(
        distinct_not_null(postings, "job_key", "company_id", "listing_month")
        .join(entities.job_industries(lake), "job_key")
        .groupBy("industry_id", "listing_month")
        .agg(F.hll_sketch_agg("company_id", _EMPLOYER_SKETCH_BITS).alias("sketch"))
    )
    sketches = table.read()
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("employers")
    rollups = (
        sketches.groupBy(*keys).agg(F.lit(grain).alias("grain"), estimate)
        for grain, keys in _GRAINS.items()
    )
    return union_all(rollups).select(
        "grain", "industry_id", "listing_month", "employers"
    )


def approx_pay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate six percentiles of annual pay per currency and work type in one pass, within 0.1% rank error."""
    estimates = F.percentile_approx(
        "annual_pay", [percentile / 100 for percentile in _PERCENTILES], _RANK_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(_PERCENTILES)), "estimates")
    return (
        entities.paid_postings(open_lake(spark, source))
        .groupBy("currency", "formatted_work_type")
        .agg(F.count("*").alias("postings"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile", "annual_pay"))
        .select(
            "currency", "formatted_work_type", "percentile", "postings", "annual_pay"
        )
    )


def approx_frequent_titles(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate counts of the most frequent normalised titles (heavy hitters) without shuffling the long tail.

    Every title with at least ``min_share`` of the postings is reported, and none with less than half of that. Each
    task keeps a fixed-size sketch with an error under a quarter of that share; sketches are merged in two stages.
    """
    max_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        open_lake(spark, source)
        .silver(JOB_POSTINGS)
        .select(
            normalise_text("title").alias("title"),
            (F.spark_partition_id() % _MERGE_TASKS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(title, {max_tracked})").alias("sketch"),
        )
        # Grouping by a constant returns no rows for an empty table, where a global aggregate would fail.
        .groupBy(F.lit(True))
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .selectExpr(
            "rows",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (job_title, postings)",
        )
        .filter(F.col("postings") >= F.col("rows") * min_share * 0.75)
        .drop("rows")
    )
