"""Extracts for downstream systems, written under ``target`` or to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.feeds import JOB_POSTINGS
from hirelake.functions.readings import whole_number
from hirelake.functions.text import folded_key
from hirelake.lake import open_lake
from hirelake.operators.frames import union_all
from hirelake.operators.joins import join_groups
from hirelake.sources.tables import Table
from hirelake.warehouse import Warehouse

_DOCUMENT_LISTS = {
    "skills": "skill_abr",
    "benefits": "benefit_type",
    "industry_ids": "industry_id",
}


def posting_company_resolution(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Resolve each distinct ``company_name`` in the postings to a company, by ID or by an unambiguous name match."""
    lake = open_lake(spark, source)
    name_variants = (
        lake.silver(JOB_POSTINGS)
        .groupBy("company_name")
        .agg(F.count("*").alias("postings"))
        .withColumn("by_id", whole_number("company_name"))
        .withColumn(
            "by_name", F.when(F.col("by_id").isNull(), folded_key("company_name"))
        )
    )
    candidates = (
        entities.companies_with_id(lake)
        .withColumns(
            {"by_id": F.col("company_id"), "by_name": folded_key("company_name")}
        )
        .groupingSets([["by_id"], ["by_name"]], "by_id", "by_name")
        .agg(
            F.min("company_id").alias("least_id"),
            F.max("company_id").alias("greatest_id"),
        )
        .dropna("all", subset=["by_id", "by_name"])
    )
    is_unique = F.col("least_id") == F.col("greatest_id")
    match_method = (
        F.when(F.col("least_id").isNull(), "none")
        .when(F.col("by_id").isNotNull(), "id")
        .when(is_unique, "name")
        .otherwise("ambiguous")
    )
    mapping = join_groups(
        name_variants, candidates, ["by_id", "by_name"], "left"
    ).select(
        "company_name",
        F.when(is_unique, F.col("least_id")).alias("company_id"),
        match_method.alias("match_method"),
        "postings",
    )
    table = Warehouse(spark, target).table("extracts", "company_mapping")
    table.replace(mapping)
    return table.read()


def posting_documents_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export each cleaned posting as a JSON document with its skills, benefits and industries, and return a summary.

    The three arrays are collected in one aggregation first, so the text-heavy postings are shuffled only once.
    """
    lake = open_lake(spark, source)
    job_attributes = union_all(
        [
            entities.job_skills(lake),
            entities.job_benefits(lake),
            entities.job_industries(lake),
        ]
    )
    attribute_arrays = job_attributes.groupBy("job_key").agg(
        *(
            F.sort_array(F.collect_list(column)).alias(name)
            for name, column in _DOCUMENT_LISTS.items()
        )
    )
    documents = join_groups(
        entities.postings(lake), attribute_arrays, ["job_key"], "left"
    ).select(
        *lake.silver(JOB_POSTINGS).columns,
        *(F.coalesce(name, F.array()).alias(name) for name in _DOCUMENT_LISTS)
    )
    table = Table(
        spark,
        Warehouse(spark, target).folder("extracts", "posting_documents"),
        file_format="json",
    )
    table.replace(documents)
    delimited_columns = (
        F.array_join(F.col(name).cast("array<string>"), "|").alias(name)
        for name in _DOCUMENT_LISTS
    )
    return table.read().select("job_id", "title", "location", *delimited_columns)
