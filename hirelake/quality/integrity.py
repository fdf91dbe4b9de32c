"""Integrity checks: row reconciliation, referential integrity, duplicate keys and posting validation rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake import feeds
from hirelake.feeds import COMPANIES, FEEDS, JOB_INDUSTRIES, JOB_POSTINGS, Feed
from hirelake.functions.digests import row_hash
from hirelake.lake import Lake, open_lake
from hirelake.layers import silver
from hirelake.operators.frames import sum_or_zero, union_all
from hirelake.operators.joins import join_groups
from hirelake.operators.weights import weighted_count_if, count_copies

# Work types supported by the job board.
WORK_TYPES = (
    "Full-time",
    "Part-time",
    "Contract",
    "Temporary",
    "Internship",
    "Volunteer",
    "Other",
)

# Rule name -> SQL predicate that is true when a silver posting violates the rule.
POSTING_RULES = {
    "min_above_max": "min_salary > max_salary",
    "median_outside_range": "med_salary < min_salary OR med_salary > max_salary",
    "median_not_positive": "med_salary <= 0",
    "negative_count": "views < 0 OR applies < 0",
    "applies_above_views": "applies > views",
    "pay_without_unit": (
        "coalesce(min_salary, med_salary, max_salary) IS NOT NULL AND (pay_period IS NULL OR currency IS NULL)"
    ),
    "unknown_work_type": f"formatted_work_type IS NULL OR formatted_work_type NOT IN {WORK_TYPES}",
}

# Parent table -> {child table: foreign key column}.
_FOREIGN_KEYS = {
    COMPANIES: {
        JOB_POSTINGS: "company_name",
        feeds.EMPLOYEE_COUNTS: "company_id",
        feeds.COMPANY_INDUSTRIES: "company_id",
        feeds.COMPANY_SPECIALITIES: "company_id",
    },
    JOB_POSTINGS: {
        feeds.BENEFITS: "job_id",
        feeds.JOB_SKILLS: "job_id",
        JOB_INDUSTRIES: "job_id",
    },
}


def silver_row_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count bronze rows kept and dropped by each rule. Fails if the kept count differs from the silver row count."""
    lake = open_lake(spark, source)

    def get_feed_outcomes(feed: Feed) -> DataFrame:
        silver_rows = lake.silver(feed).select(
            F.lit(None).cast("string").alias("outcome")
        )
        outcomes = silver.get_row_outcomes(feed, lake.bronze(feed)).unionByName(
            silver_rows
        )
        return outcomes.select(F.lit(feed.name).alias("table_name"), "outcome")

    outcome = F.col("outcome")
    row_count = F.col("row_count")
    signed_count = (
        F.when(outcome == silver.KEPT, row_count)
        .when(outcome.isNull(), -row_count)
        .otherwise(0)
    )
    error_message = F.format_string(
        "the kept bronze rows of %s differ from its silver rows by %d",
        "table_name",
        "gap",
    )
    return (
        union_all(map(get_feed_outcomes, FEEDS))
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("row_count"))
        .withColumn("gap", F.sum(signed_count).over(Window.partitionBy("table_name")))
        .filter(
            F.when(F.col("gap") == 0, outcome.isNotNull()).otherwise(
                F.raise_error(error_message)
            )
        )
        .drop("gap")
    )


def fact_row_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count total rows, extra rows from duplicate join keys, and unmatched rows in both fact tables."""
    lake = open_lake(spark, source)
    lake.will_reread(JOB_POSTINGS, "job_id", "company_name")

    def count_fact_rows(fact_name: str, source_feed: Feed) -> DataFrame:
        source_row_count = lake.silver(source_feed).select(F.count("*")).scalar()
        counts = lake.weighted(fact_name).agg(
            sum_or_zero("copies").alias("total"),
            weighted_count_if(~F.col("matched")).alias("unmatched_rows"),
        )
        return counts.withColumn("source_rows", source_row_count).select(
            F.lit(fact_name).alias("fact_name"),
            "total",
            "source_rows",
            (F.col("total") - F.col("source_rows")).alias("extra_rows"),
            "unmatched_rows",
        )

    return count_fact_rows("fact_job_postings", JOB_POSTINGS).unionByName(
        count_fact_rows("fact_job_industries", JOB_INDUSTRIES)
    )


def join_match_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile foreign key match rates between feeds to expose unmatched keys and join fan-out.

    Both sides are aggregated by key before the join, so duplicate keys cause no fan-out in this check.
    """
    lake = open_lake(spark, source)
    profile = union_all(_profile_foreign_keys(lake, parent) for parent in _FOREIGN_KEYS)
    return profile.withColumn("match_rate", F.try_divide("matched_rows", "child_rows"))


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate posting and company ids with the number of distinct row versions of each.

    Versions are compared by a 128-bit hash of the whole row to avoid shuffling long descriptions.
    """
    lake = open_lake(spark, source)

    def hash_rows(feed: Feed) -> DataFrame:
        columns = lake.silver(feed).columns
        return lake.keyed(feed).select(
            F.lit(feed.name).alias("table_name"),
            _silver_key_column(feed, silver.TABLE_SPECS[feed].record_id).alias(
                "record_id"
            ),
            row_hash(columns, seed=1).alias("high"),
            row_hash(columns, seed=2).alias("low"),
        )

    return (
        union_all(map(hash_rows, (JOB_POSTINGS, COMPANIES)))
        .dropna(subset="record_id")
        .groupBy("table_name", "record_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("high", "low").alias("version_count"),
        )
        .filter(F.col("row_count") > 1)
    )


def posting_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return silver postings with inconsistent values or an unknown work type, one row per violated rule."""
    rule_checks = (
        F.when(F.expr(condition), name) for name, condition in POSTING_RULES.items()
    )
    postings = open_lake(spark, source).silver(JOB_POSTINGS)
    rule_results = postings.select(
        "job_id", "title", F.explode(F.array(*rule_checks)).alias("rule_name")
    )
    return rule_results.dropna(subset="rule_name")


def _silver_key_column(feed: Feed, column: str) -> Column:
    return F.col(silver.TABLE_SPECS[feed].keys.get(column, column))


def _profile_foreign_keys(lake: Lake, parent: Feed) -> DataFrame:
    def select_keys(feed: Feed, column: str) -> DataFrame:
        return lake.keyed(feed).select(
            _silver_key_column(feed, column).alias("id"),
            F.lit(feed.name).alias("child_table"),
        )

    parent_counts = (
        select_keys(parent, silver.TABLE_SPECS[parent].record_id)
        .dropna()
        .groupBy("id")
        .agg(F.count("*").alias("parents"))
    )
    child_keys = union_all(
        select_keys(child, column) for child, column in _FOREIGN_KEYS[parent].items()
    )
    matches = join_groups(
        count_copies(child_keys, "child_table", "id"), parent_counts, ["id"], "left"
    )
    child_names = F.lit([child.name for child in _FOREIGN_KEYS[parent]])
    all_child_tables = lake.spark.range(1, numPartitions=1).select(
        F.explode(child_names).alias("child_table")
    )
    return (
        union_all([matches, all_child_tables])
        .groupBy("child_table", F.lit(parent.name).alias("parent_table"))
        .agg(
            sum_or_zero("copies").alias("child_rows"),
            weighted_count_if(F.isnull("id")).alias("no_id_rows"),
            weighted_count_if(F.isnotnull("id") & F.isnull("parents")).alias(
                "unmatched_rows"
            ),
            weighted_count_if(F.col("parents") > 0).alias("matched_rows"),
            weighted_count_if(F.col("parents") > 1).alias("multiplied_rows"),
        )
    )
