"""Reports on annualised pay. Currencies are never converted or mixed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.functions.dates import month_of
from hirelake.functions.text import normalise_text
from hirelake.lake import open_lake
from hirelake.operators.frames import filter_not_null
from hirelake.operators.joins import join_groups
from hirelake.operators.quantiles import exact_quantiles
from hirelake.operators.ranking import top_per_group
from hirelake.operators.weights import weighted_count_if
from hirelake.sources.scratch import materialize

_PASSES_PER_PLAN = 2


def posting_annual_pay(spark: SparkSession, source: str) -> DataFrame:
    """Convert hourly, weekly, monthly and yearly salaries to annual pay for each posting with a salary."""
    with_pay = entities.paid_postings(open_lake(spark, source))
    return with_pay.select("job_id", "title", "currency", "pay_basis", "annual_pay")


def top_paid_titles_per_industry(
    spark: SparkSession, source: str, limit: int = 10
) -> DataFrame:
    """Return the job titles with the highest mean annual pay within each industry and currency."""
    lake = open_lake(spark, source)
    mean_pay = (
        entities.paid_postings(lake)
        .groupBy("job_key", "currency", F.col("title").alias("job_title"))
        .agg(F.count("*").alias("rows"), F.sum("annual_pay").alias("pay"))
        .join(entities.job_industries(lake), "job_key")
        .groupBy("industry_id", "currency", "job_title")
        .agg(
            F.sum("rows").alias("postings"),
            (F.sum("pay") / F.sum("rows")).alias("avg_annual_pay"),
        )
    )
    sort_order = [F.round("avg_annual_pay", 4).desc(), F.asc("job_title")]
    return top_per_group(mean_pay, ["industry_id", "currency"], sort_order, limit)


def pay_benchmarks(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact quartiles of annual pay for each normalised job title and currency."""
    with_pay = entities.paid_postings(open_lake(spark, source)).withColumn(
        "job_title", normalise_text("title")
    )
    quartiles = {"p25_pay": 0.25, "median_pay": 0.5, "p75_pay": 0.75}
    benchmarks = exact_quantiles(
        with_pay, ["job_title", "currency"], "annual_pay", quartiles
    )
    return benchmarks.withColumnRenamed("row_count", "postings")


def remote_pay_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compare the median annual pay of remote and all other postings, for each title and currency that has both.

    Comparing within a title controls for well-paid jobs being remote more often.
    """
    role_keys = ["job_title", "currency"]
    with_pay = entities.paid_postings(open_lake(spark, source)).withColumns(
        {
            "job_title": normalise_text("title"),
            "place": F.when(F.col("remote_allowed"), "remote").otherwise("other"),
        }
    )
    pivoted_medians = (
        exact_quantiles(with_pay, [*role_keys, "place"], "annual_pay", {"median": 0.5})
        .groupBy(*role_keys)
        .pivot("place", ["remote", "other"])
        .agg(F.max("row_count").alias("postings"), F.max("median").alias("median"))
    )
    ratio = F.try_divide("remote_median", "other_median")
    return filter_not_null(pivoted_medians, "remote_median", "other_median").withColumn(
        "pay_ratio", ratio
    )


def pay_transparency(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of postings whose annual pay can be derived, by listing month and company size class."""
    columns = (
        "company_size_label",
        "original_listed_time",
        "min_salary",
        "med_salary",
        "max_salary",
        "pay_period",
    )
    return (
        entities.with_annual_pay(
            open_lake(spark, source).weighted("fact_job_postings", *columns)
        )
        .groupBy(
            month_of("original_listed_time").alias("listing_month"),
            "company_size_label",
        )
        .agg(
            F.sum("copies").alias("postings"),
            weighted_count_if(F.isnotnull("annual_pay")).alias("with_pay"),
        )
        .withColumn("pay_share", F.col("with_pay") / F.col("postings"))
    )


def pay_outliers(spark: SparkSession, source: str, factor: float = 5) -> DataFrame:
    """Find postings paying far from their currency and experience level's median, e.g. annual pay marked hourly."""
    peer_keys = ["currency", "formatted_experience_level"]
    with_pay = entities.paid_postings(open_lake(spark, source)).select(
        "job_id", "title", *peer_keys, "annual_pay"
    )
    medians = exact_quantiles(
        with_pay, peer_keys, "annual_pay", {"peer_median": 0.5}
    ).drop("row_count")
    pay = F.col("annual_pay")
    median = F.col("peer_median")
    direction = F.when(pay > median * factor, "high").when(pay * factor < median, "low")
    # Materialising gives the medians a known size, so Spark can broadcast them and avoid shuffling the postings.
    with_medians = join_groups(with_pay, materialize(medians), peer_keys)
    return with_medians.withColumn("direction", direction).dropna(subset="direction")


def employer_pay_index(
    spark: SparkSession, source: str, passes: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Estimate each employer's pay relative to others for the same titles; an index of 1 is the market rate.

    Log pay is modelled as a role effect plus a company effect, each fitted in turn to the other's residuals.
    ``shrinkage`` adds that many market-rate pseudo-postings per company to limit any single posting's influence.
    Each pass runs on data pre-aggregated to one row per company and role, regardless of the posting count.
    """
    with_pay = entities.paid_postings(open_lake(spark, source)).dropna(
        subset="company_id"
    )
    role_keys = ["job_title", "currency"]
    pay_totals = materialize(
        with_pay.groupBy(
            "company_id", normalise_text("title").alias("job_title"), "currency"
        ).agg(F.count("*").alias("rows"), F.sum(F.log("annual_pay")).alias("log_pay"))
    )
    residual_sum = F.sum(F.col("log_pay") - F.col("rows") * F.col("effect"))
    role_effect = (residual_sum / F.sum("rows")).alias("effect")
    company_effect = (residual_sum / (F.sum("rows") + shrinkage)).alias("effect")
    posting_count = F.sum("rows").alias("postings")

    companies = pay_totals.groupBy("company_id").agg(
        posting_count, F.lit(0.0).alias("effect")
    )
    for iteration in range(1, passes + 1):
        roles = (
            join_groups(pay_totals, companies, ["company_id"])
            .groupBy(*role_keys)
            .agg(role_effect)
        )
        companies = (
            join_groups(pay_totals, roles, role_keys)
            .groupBy("company_id")
            .agg(posting_count, company_effect)
        )
        if iteration % _PASSES_PER_PLAN == 0:
            companies = materialize(companies)
    return companies.select(
        "company_id", "postings", F.exp("effect").alias("pay_index")
    )
