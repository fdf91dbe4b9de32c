"""Job market trend reports. Postings are aggregated by period first, so windows run over periods, not raw rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.feeds import JOB_POSTINGS
from hirelake.functions.dates import day_of, month_of, seconds_between, week_of
from hirelake.functions.text import normalise_text
from hirelake.lake import Lake, open_lake
from hirelake.layers import silver
from hirelake.operators.frames import distinct_not_null, filter_not_null
from hirelake.operators.joins import join_groups
from hirelake.operators.timelines import sessionize
from hirelake.sources.scratch import materialize

_SECONDS_PER_DAY = 24 * 60 * 60


def weekly_industry_trend(spark: SparkSession, source: str) -> DataFrame:
    """Count new jobs per industry and calendar week, with week-over-week growth and a four-week moving average."""
    lake = open_lake(spark, source)
    postings = entities.postings(lake).withColumn(
        "week_start", week_of("original_listed_time")
    )
    date_window = Window.partitionBy("industry_id").orderBy(F.unix_date("week_start"))
    return (
        distinct_not_null(postings, "job_key", "week_start")
        .join(entities.job_industries(lake), "job_key")
        .groupBy("industry_id", "week_start")
        .agg(F.count("*").alias("jobs"))
        .withColumn(
            "previous_jobs",
            F.coalesce(F.sum("jobs").over(date_window.rangeBetween(-7, -7)), F.lit(0)),
        )
        .withColumn(
            "growth",
            F.try_divide(F.col("jobs") - F.col("previous_jobs"), "previous_jobs"),
        )
        .withColumn(
            "four_week_mean", F.sum("jobs").over(date_window.rangeBetween(-21, 0)) / 4
        )
    )


def open_postings_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return the running count of open postings per work type, for each day on which a posting opened or ended."""
    events = F.array(
        F.struct(
            day_of("listed_time").alias("calendar_day"), F.lit(True).alias("opens")
        ),
        F.struct(day_of("end_time").alias("calendar_day"), F.lit(False).alias("opens")),
    )
    running_window = Window.partitionBy("formatted_work_type").orderBy("calendar_day")
    return (
        _posting_lifetimes(open_lake(spark, source))
        .select("formatted_work_type", F.inline(events))
        .dropna(subset="calendar_day")
        .groupBy("formatted_work_type", "calendar_day")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("ended"),
        )
        .withColumn(
            "open_at_day_end",
            F.sum(F.col("opened") - F.col("ended")).over(running_window),
        )
    )


def time_to_close(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the share of postings still open after each number of days, by experience level (Kaplan-Meier).

    Postings that expire without closing are right-censored at their expiry time.
    """
    seconds_open = F.floor(seconds_between(F.col("listed_time"), F.col("end_time")))
    level_window = Window.partitionBy("formatted_experience_level")
    at_risk = F.sum(F.col("closed") + F.col("expired")).over(
        level_window.orderBy(F.desc("days_open"))
    )
    survival_rate = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        level_window.orderBy("days_open")
    )
    return (
        _posting_lifetimes(open_lake(spark, source))
        .dropna(subset="end_time")
        .groupBy(
            "formatted_experience_level",
            (seconds_open / _SECONDS_PER_DAY).cast("int").alias("days_open"),
        )
        .agg(
            F.count("closed_time").alias("closed"),
            F.count_if(F.col("closed_time").isNull()).alias("expired"),
        )
        .select(
            "formatted_experience_level",
            "days_open",
            at_risk.alias("at_risk"),
            "closed",
            "expired",
        )
        .withColumn("still_open_share", survival_rate)
    )


def repost_chains(
    spark: SparkSession, source: str, max_gap_days: int = 30
) -> DataFrame:
    """Find jobs reposted under new IDs: same employer, title and location, with gaps within ``max_gap_days``."""
    keys = ["company_id", "job_title", "location"]
    jobs = (
        entities.postings(open_lake(spark, source))
        .dropna(subset=["job_key", "company_id", "original_listed_time"])
        .withColumn("job_title", normalise_text("title"))
        .groupBy(*keys, "job_key")
        .agg(F.min("original_listed_time").alias("listed"))
    )
    chains = sessionize(
        jobs, keys, "listed", "job_key", timedelta(days=max_gap_days)
    ).filter(F.col("events") >= 2)
    return chains.toDF(*keys, "first_listed", "last_listed", "jobs", "first_job_id")


def employer_hiring_cohorts(
    spark: SparkSession, source: str, first_year: int = 1990, last_year: int = 2099
) -> DataFrame:
    """Compute monthly employer retention, with cohorts defined by the month of each employer's first posting.

    Every month up to the latest gets a row, even if retention is zero. Listings outside ``first_year`` to
    ``last_year`` are excluded as invalid (e.g. a timestamp given in seconds). Employers with only invalid
    listings are reported in a separate row with a null cohort month.
    """
    postings = filter_not_null(
        entities.postings(open_lake(spark, source)),
        "company_id",
        "original_listed_time",
    )
    is_valid_year = F.year("original_listed_time").between(first_year, last_year)
    activity = materialize(
        postings.select(
            "company_id",
            F.when(is_valid_year, month_of("original_listed_time")).alias(
                "listing_month"
            ),
        )
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("listing_month").over(Window.partitionBy("company_id")),
        )
        .groupBy("cohort_month", "listing_month")
        .agg(F.count("*").alias("employers"))
    )
    cohorts = activity.filter("cohort_month <=> listing_month").selectExpr(
        "cohort_month", "employers AS members"
    )
    cohorts = cohorts.withColumn(
        "last_month", activity.select(F.max("listing_month")).scalar()
    )
    max_month_offset = F.months_between("last_month", "cohort_month").cast("int")
    grid = cohorts.withColumn(
        "months_later", F.explode_outer(F.sequence(F.lit(0), max_month_offset))
    )
    grid = grid.withColumn(
        "listing_month", F.add_months("cohort_month", "months_later")
    )
    retention = F.when(
        F.isnotnull("cohort_month"), F.col("employers") / F.col("members")
    ).alias("retention")
    grid = join_groups(
        grid, activity, ["cohort_month", "listing_month"], "left"
    ).fillna(0, ["employers"])
    return grid.select("cohort_month", "months_later", "employers", retention)


def _posting_lifetimes(lake: Lake) -> DataFrame:
    """Return cleaned postings with an ``end_time`` column: ``closed_time``, else ``expiry``, else null.

    Postings that have no ``listed_time`` or end before it are dropped.
    """
    postings = silver.postings_with_lifetime(lake.bronze(JOB_POSTINGS))
    lifetimes = postings.withColumn("end_time", F.coalesce("closed_time", "expiry"))
    return lifetimes.filter(
        F.col("listed_time") <= F.coalesce("end_time", "listed_time")
    )
