"""Silver tables prepared for reports and models, with ids parsed into integer join keys.

``job_key`` is the job id and ``company_id`` the company id, so ``81`` and ``81.0`` identify the same job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import feeds
from hirelake.functions.dates import day_of
from hirelake.functions.text import normalise_text, folded_key
from hirelake.lake import Lake
from hirelake.layers.silver import with_join_keys
from hirelake.operators.frames import distinct_not_null, filter_not_null

# Pay periods per year, assuming a 40-hour week.
PERIODS_PER_YEAR = {"hourly": 2080, "weekly": 52, "monthly": 12, "yearly": 1}


def postings(lake: Lake) -> DataFrame:
    """Return all silver postings. ``job_key`` and ``company_id`` are null if they cannot be parsed."""
    return lake.keyed(feeds.JOB_POSTINGS).withColumnRenamed("company_key", "company_id")


def with_annual_pay(df: DataFrame) -> DataFrame:
    """Add ``annual_pay`` to postings by annualising the median salary if positive, otherwise the range midpoint.

    ``pay_basis`` records which was used. Pay is null if the amount is missing or the pay period is unknown.
    """
    period_map = F.create_map(
        *(F.lit(item) for entry in PERIODS_PER_YEAR.items() for item in entry)
    )
    has_median = F.col("med_salary") > 0
    amount = F.when(has_median, F.col("med_salary")).otherwise(
        (F.col("min_salary") + F.col("max_salary")) / 2
    )
    return df.withColumns(
        {
            "pay_basis": F.when(has_median, "median").otherwise("range"),
            "annual_pay": amount
            * F.try_element_at(period_map, normalise_text("pay_period")),
        }
    )


def paid_postings(lake: Lake) -> DataFrame:
    """Return the postings with a non-null ``annual_pay``."""
    return filter_not_null(with_annual_pay(postings(lake)), "annual_pay")


def listings(silver_postings: DataFrame) -> DataFrame:
    """Select first listing date, work type and job key from batch or streaming postings with a date and a key."""
    listing_day = day_of("original_listed_time").alias("listing_day")
    df = with_join_keys(feeds.JOB_POSTINGS, silver_postings).select(
        listing_day, "formatted_work_type", "job_key"
    )
    return filter_not_null(df, "listing_day", "job_key")


def job_companies(lake: Lake) -> DataFrame:
    return distinct_not_null(postings(lake), "job_key", "company_id")


def job_industries(lake: Lake) -> DataFrame:
    industries_df = lake.silver(feeds.JOB_INDUSTRIES).withColumnRenamed(
        "job_id", "job_key"
    )
    return distinct_not_null(industries_df, "job_key", "industry_id")


def job_skills(lake: Lake) -> DataFrame:
    return distinct_not_null(lake.keyed(feeds.JOB_SKILLS), "job_key", "skill_abr")


def job_benefits(lake: Lake) -> DataFrame:
    """Return each job's distinct benefits, flagged ``stated`` if the employer listed them at least once."""
    benefits_df = filter_not_null(lake.keyed(feeds.BENEFITS), "job_key")
    return benefits_df.groupBy("job_key", "benefit_type").agg(
        F.bool_or(~F.col("inferred")).alias("stated")
    )


def company_specialities(lake: Lake) -> DataFrame:
    """Return each company's distinct specialities, trimmed and lower-cased."""
    df = lake.silver(feeds.COMPANY_SPECIALITIES).withColumn(
        "speciality", folded_key("speciality")
    )
    return distinct_not_null(df, "company_id", "speciality")


def companies_with_id(lake: Lake) -> DataFrame:
    """Return the silver company records with a non-null id. Ids are not necessarily unique."""
    return filter_not_null(lake.silver(feeds.COMPANIES), "company_id")


def valid_headcounts(employee_counts: DataFrame) -> DataFrame:
    """Filter batch or streaming silver employee counts to rows with a valid company id and timestamp."""
    keyed_df = with_join_keys(feeds.EMPLOYEE_COUNTS, employee_counts).withColumn(
        "company_id", F.col("company_key")
    )
    return filter_not_null(keyed_df.drop("company_key"), "company_id", "time_recorded")


def latest_headcounts(headcounts: DataFrame, *keys: str) -> DataFrame:
    """Return each group's latest record and its row count as ``readings``. Ties go to the higher counts."""
    latest = F.max(F.struct("time_recorded", "employee_count", "follower_count")).alias(
        "latest"
    )
    return (
        headcounts.groupBy(*keys)
        .agg(latest, F.count("*").alias("readings"))
        .select(*keys, "latest.*", "readings")
    )
