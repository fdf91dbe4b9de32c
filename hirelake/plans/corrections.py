"""Incremental recomputation of the fact rows affected by newly loaded data.

A job's fact rows depend on its postings, their companies and its industry links. Each affected job is therefore
recomputed in full, and the result replaces its existing rows. This is idempotent and handles new jobs as well as
late-arriving companies and postings.

Only the affected jobs' rows are shuffled. They are materialized because a balanced join reads its inputs several times.
"""

from pyspark.sql import DataFrame

from hirelake.feeds import JOB_INDUSTRIES, JOB_POSTINGS
from hirelake.functions.readings import whole_number
from hirelake.lake import Lake
from hirelake.layers import gold
from hirelake.operators.frames import distinct_not_null, filter_not_null
from hirelake.operators.joins import join_groups
from hirelake.operators.lookups import prefilter_by_keys
from hirelake.operators.sizing import stored_if_large
from hirelake.session import run_in_parallel
from hirelake.sources.scratch import materialize

# The two upstream tables of each fact table. Fact tables are listed in build order.
INPUTS = {
    "fact_job_postings": ("silver.job_postings", "silver.companies"),
    "fact_job_industries": ("silver.job_industries", "gold.fact_job_postings"),
}


def recompute_affected_facts(
    lake: Lake, fact_table: str, *increments: DataFrame
) -> DataFrame:
    """Recompute all fact rows of the jobs affected by ``increments``, the new rows in each upstream table."""
    return (
        _recompute_posting_facts(lake, *increments)
        if fact_table == "fact_job_postings"
        else _recompute_industry_facts(lake, *increments)
    )


def _recompute_posting_facts(
    lake: Lake, new_postings: DataFrame, new_companies: DataFrame
) -> DataFrame:
    postings = lake.keyed(JOB_POSTINGS)
    company_keys = distinct_not_null(
        new_companies.withColumnRenamed("company_id", "company_key"), "company_key"
    )
    company_postings = _semi_join_keys(postings, company_keys, "company_key")
    affected_jobs = (
        new_postings.select("job_id")
        .union(company_postings.select("job_id"))
        .distinct()
    )
    affected_jobs = materialize(
        affected_jobs.withColumn("job_key", whole_number("job_id"))
    )
    affected_postings = join_groups(
        prefilter_by_keys(postings, affected_jobs, "job_key"),
        affected_jobs,
        ["job_id"],
        "semi",
    )
    return gold.build_posting_facts(
        stored_if_large(gold.select_posting_inputs(affected_postings)),
        lake.gold("dim_companies"),
    )


def _recompute_industry_facts(
    lake: Lake, new_links: DataFrame, new_posting_facts: DataFrame
) -> DataFrame:
    affected_jobs = materialize(
        new_links.select("job_id")
        .union(new_posting_facts.select(whole_number("job_id")))
        .distinct()
    )
    postings = _semi_join_keys(
        lake.keyed(JOB_POSTINGS),
        filter_not_null(affected_jobs.toDF("job_key"), "job_key"),
        "job_key",
    )
    industry_links, posting_facts = run_in_parallel(
        lake.spark,
        lambda: stored_if_large(
            _semi_join_keys(lake.silver(JOB_INDUSTRIES), affected_jobs, "job_id")
        ),
        lambda: materialize(
            gold.build_industry_fact_inputs(postings, lake.gold("dim_companies"))
        ),
    )
    return gold.build_industry_facts(industry_links, posting_facts)


def _semi_join_keys(df: DataFrame, distinct_keys: DataFrame, key: str) -> DataFrame:
    return join_groups(
        prefilter_by_keys(df, distinct_keys, key), distinct_keys, [key], "semi"
    )
