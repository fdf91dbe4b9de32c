"""Headline job-market metrics and the dashboard that displays five of them.

The dashboard's audience reads French: ``nb_offres`` is the posting count and ``secteur_activite`` the industry.
Ties are broken by the grouping columns, so rankings are deterministic.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.feeds import COMPANY_INDUSTRIES
from hirelake.lake import Lake, open_lake
from hirelake.operators.frames import filter_not_null, union_all
from hirelake.operators.ranking import number_rows, top_per_group
from hirelake.operators.weights import count_copies, weighted_left_join, weighted_mean
from hirelake.session import map_in_parallel
from hirelake.sources.scratch import materialize

# Panel name -> (label column, value column) of its bar chart.
PANELS = {
    "top_titles": ("job_title", "nb_offres"),
    "top_paid_titles": ("job_title", "avg_salary"),
    "postings_by_company_size": ("company_size_label", "nb_offres"),
    "postings_by_company_industry": ("secteur_activite", "nb_offres"),
    "postings_by_work_type": ("formatted_work_type", "nb_offres"),
}


def top_titles(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Return the (industry, job title) pairs with the most postings."""
    return _top_titles_by_postings(_summarize_titles(open_lake(spark, source)), limit)


def top_titles_per_industry(
    spark: SparkSession, source: str, limit: int = 10
) -> DataFrame:
    """Return the job titles with the most postings within each industry."""
    titles = _summarize_titles(open_lake(spark, source))
    return top_per_group(
        titles, ["industry_id"], _ranking_order("nb_offres", "job_title"), limit
    )


def top_paid_titles(
    spark: SparkSession, source: str, limit: int = 10, mean_name: str = "avg_salary"
) -> DataFrame:
    """Return the (industry, job title) pairs with the highest mean ``med_salary``, ignoring period and currency."""
    facts = open_lake(spark, source).weighted(
        "fact_job_industries", "industry_id", "job_title", "med_salary"
    )
    mean_salaries = (
        filter_not_null(facts, "med_salary")
        .groupBy("industry_id", "job_title")
        .agg(_mean_salary())
    )
    return _top_titles_by_salary(mean_salaries, limit).withColumnRenamed(
        "avg_salary", mean_name
    )


def postings_by_company_size(spark: SparkSession, source: str) -> DataFrame:
    """Count postings per company size class. Postings with an unknown company have a null class."""
    return _count_postings_by(
        open_lake(spark, source).weighted("fact_job_postings", "company_size_label"),
        "company_size_label",
    )


def postings_by_industry_id(spark: SparkSession, source: str) -> DataFrame:
    """Count postings per industry id. A posting with several industry ids is counted under each."""
    return _count_postings_by(
        open_lake(spark, source).weighted("fact_job_industries", "industry_id"),
        "industry_id",
    )


def postings_by_company_industry(spark: SparkSession, source: str) -> DataFrame:
    """Count postings by the hiring company's industry name. A company in several industries counts under each."""
    lake = open_lake(spark, source)
    return _count_by_company_industry(
        lake, lake.weighted("fact_job_postings", "company_id")
    )


def postings_by_work_type(spark: SparkSession, source: str) -> DataFrame:
    """Count postings per work type, such as full-time or internship."""
    return _count_postings_by(
        open_lake(spark, source).gold("dim_jobs"), "formatted_work_type"
    )


def dashboard_refresh(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Compute the rows of all five dashboard panels from a single warehouse snapshot.

    Each fact table is aggregated once for the two panels that depend on it. The snapshot's silver and gold
    objects stay registered as SQL views for drill-down queries.
    """
    lake = open_lake(spark, source)
    lake.create_views(("silver", "gold"))
    employer_keys = ["company_id", "company_size_label"]
    summaries = [
        _summarize_titles(lake, with_pay=True),
        count_copies(
            lake.weighted("fact_job_postings", *employer_keys), *employer_keys
        ),
    ]
    titles, employers = map_in_parallel(spark, materialize, summaries)
    panels = {
        "top_titles": _top_titles_by_postings(titles, limit),
        "top_paid_titles": _top_titles_by_salary(
            filter_not_null(titles, "avg_salary"), limit
        ),
        "postings_by_company_size": _count_postings_by(employers, "company_size_label"),
        "postings_by_company_industry": _count_by_company_industry(lake, employers),
        "postings_by_work_type": _count_postings_by(
            lake.gold("dim_jobs"), "formatted_work_type"
        ),
    }
    panel_rows = union_all(_to_panel_rows(name, df) for name, df in panels.items())
    ranked = number_rows(
        panel_rows,
        ["panel"],
        _ranking_order(F.round("value", 4), "industry_id", "label"),
    )
    return ranked.select("panel", "position", "industry_id", "label", "value")


def dashboard_frames(spark: SparkSession, source: str) -> dict[str, pd.DataFrame]:
    """Return the panels as pandas DataFrames for charting. Only aggregated rows are collected to the driver."""
    panel_rows = (
        dashboard_refresh(spark, source).toArrow().to_pandas(types_mapper=pd.ArrowDtype)
    )
    panel_rows = panel_rows.set_index("position").sort_index()
    return {
        name: panel_rows[panel_rows["panel"] == name]
        .drop(columns="panel")
        .rename(columns={"label": label, "value": value})
        for name, (label, value) in PANELS.items()
    }


def _ranking_order(measure: Column | str, *tiebreakers: str) -> list[Column]:
    return [F.desc(measure), *map(F.asc_nulls_last, tiebreakers)]


def _count_postings_by(rows: DataFrame, column: str) -> DataFrame:
    return (
        count_copies(rows, column)
        .withColumnRenamed("copies", "nb_offres")
        .orderBy(_ranking_order("nb_offres", column))
    )


def _mean_salary() -> Column:
    return weighted_mean("med_salary").alias("avg_salary")


def _summarize_titles(lake: Lake, with_pay: bool = False) -> DataFrame:
    """Count postings per industry and title, adding the mean salary if ``with_pay`` is set."""
    pay_columns, pay_aggregates = (
        (["med_salary"], [_mean_salary()]) if with_pay else ([], [])
    )
    facts = filter_not_null(
        lake.weighted("fact_job_industries", "industry_id", "job_title", *pay_columns),
        "job_title",
    )
    return facts.groupBy("industry_id", "job_title").agg(
        F.sum("copies").alias("nb_offres"), *pay_aggregates
    )


def _top_titles_by_postings(titles: DataFrame, limit: int) -> DataFrame:
    return titles.orderBy(
        _ranking_order("nb_offres", "industry_id", "job_title")
    ).limit(limit)


def _top_titles_by_salary(titles: DataFrame, limit: int) -> DataFrame:
    # Round so that floating-point summation order cannot break ties between equal means.
    return titles.orderBy(
        _ranking_order(F.round("avg_salary", 4), "industry_id", "job_title")
    ).limit(limit)


def _count_by_company_industry(lake: Lake, facts: DataFrame) -> DataFrame:
    industries = filter_not_null(
        lake.silver(COMPANY_INDUSTRIES), "industry"
    ).withColumnRenamed("industry", "secteur_activite")
    joined = weighted_left_join(
        industries, facts.select("company_id", "copies"), "company_id"
    )
    return _count_postings_by(joined.where("matched"), "secteur_activite")


def _to_panel_rows(panel: str, rows: DataFrame) -> DataFrame:
    label, value = PANELS[panel]
    return rows.withColumns(
        {
            "panel": F.lit(panel),
            "label": F.col(label),
            "value": F.col(value).cast("double"),
        }
    )
