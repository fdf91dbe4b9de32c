"""Skill reports: demand by industry, monthly trends, co-occurrence and pay premiums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.functions.dates import month_of
from hirelake.lake import open_lake
from hirelake.operators.baskets import count_item_pairs, build_weighted_baskets
from hirelake.operators.frames import distinct_not_null, filter_not_null, union_all
from hirelake.operators.joins import join_groups
from hirelake.operators.quantiles import exact_quantiles
from hirelake.operators.ranking import number_rows
from hirelake.operators.weights import count_copies
from hirelake.sources.scratch import materialize


def skill_demand_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Return each skill's job count, job share and rank within each industry."""
    lake = open_lake(spark, source)
    jobs = distinct_not_null(entities.postings(lake), "job_key")
    industry_jobs = join_groups(
        entities.job_industries(lake), jobs, ["job_key"], "semi"
    )
    totals = industry_jobs.groupBy("industry_id").agg(F.count("*").alias("all_jobs"))
    demand = (
        industry_jobs.join(entities.job_skills(lake), "job_key")
        .groupBy("industry_id", "skill_abr")
        .agg(F.count("*").alias("jobs"))
    )
    shares = join_groups(demand, totals, ["industry_id"]).select(
        *demand.columns, (F.col("jobs") / F.col("all_jobs")).alias("job_share")
    )
    return number_rows(shares, ["industry_id"], [F.desc("jobs"), F.asc("skill_abr")])


def skill_demand_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each skill's monthly share of skill-tagged jobs and its change from the previous calendar month.

    A skill present in the previous month but not the current one gets a row with zero jobs. Months without
    tagged jobs have no rows, and the following month's change is null.
    """
    lake = open_lake(spark, source)
    postings = entities.postings(lake).withColumn(
        "listing_month", month_of("original_listed_time")
    )
    job_skills = distinct_not_null(postings, "job_key", "listing_month").join(
        entities.job_skills(lake), "job_key"
    )
    totals = materialize(
        job_skills.groupBy("listing_month").agg(
            F.count_distinct("job_key").alias("tagged_jobs")
        )
    )
    demand = job_skills.groupBy("listing_month", "skill_abr").agg(
        F.count("*").alias("jobs")
    )
    share = F.col("jobs") / F.col("tagged_jobs")
    next_month = F.add_months("listing_month", 1).alias("listing_month")
    current_row = F.struct("listing_month", "jobs", F.lit(0.0).alias("earlier_share"))
    lagged_row = F.struct(
        next_month, F.lit(0).alias("jobs"), share.alias("earlier_share")
    )
    with_lag = (
        join_groups(demand, totals, ["listing_month"])
        .select("skill_abr", F.inline(F.array(current_row, lagged_row)))
        .groupBy("listing_month", "skill_abr")
        .agg(F.sum("jobs").alias("jobs"), F.sum("earlier_share").alias("earlier_share"))
    )
    months = totals.join(
        totals.select(next_month, F.lit(True).alias("follows_one")),
        "listing_month",
        "left",
    )
    change = F.when(F.col("follows_one"), share - F.col("earlier_share")).alias(
        "share_change"
    )
    return join_groups(with_lag, months, ["listing_month"]).select(
        *demand.columns, share.alias("job_share"), change
    )


def skill_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Count co-occurring skill pairs and compute their lift, the ratio of observed to chance co-occurrence."""
    baskets = materialize(
        build_weighted_baskets(
            entities.job_skills(open_lake(spark, source)), "job_key", "skill_abr"
        )
    )
    tagged_job_count = baskets.select(F.sum("owners")).scalar()
    jobs_per_skill = (
        baskets.select(F.explode("items").alias("skill"), "owners")
        .groupBy("skill")
        .sum("owners")
    )
    pairs = count_item_pairs(baskets).toDF("skill_a", "skill_b", "jobs_both")
    for suffix in "ab":
        pairs = join_groups(
            pairs,
            jobs_per_skill.toDF(f"skill_{suffix}", f"jobs_{suffix}"),
            [f"skill_{suffix}"],
        )
    return pairs.withColumn(
        "lift",
        F.col("jobs_both") / F.col("jobs_a") * tagged_job_count / F.col("jobs_b"),
    )


def skill_pay_premium(spark: SparkSession, source: str) -> DataFrame:
    """Compare the median annual pay of postings requiring each skill to the market median in the same currency."""
    lake = open_lake(spark, source)
    job_pay = materialize(
        count_copies(entities.paid_postings(lake), "job_key", "currency", "annual_pay")
    )
    skill_pay = job_pay.join(entities.job_skills(lake), "job_key")
    # Add the overall market as an extra group with a null skill.
    combined = union_all([skill_pay, job_pay])
    medians = materialize(
        exact_quantiles(
            combined, ["skill_abr", "currency"], "annual_pay", {"median_pay": 0.5}
        )
    )
    skill_medians = filter_not_null(medians, "skill_abr")
    market_medians = medians.filter("skill_abr IS NULL").select(
        "currency", F.col("median_pay").alias("market_median")
    )
    joined = join_groups(
        skill_medians.withColumnRenamed("row_count", "postings"),
        market_medians,
        ["currency"],
    )
    return joined.withColumn("pay_ratio", F.col("median_pay") / F.col("market_median"))
