"""Employer models: company size inference and segmentation by hiring behaviour."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.feeds import EMPLOYEE_COUNTS
from hirelake.lake import open_lake
from hirelake.layers.gold import SIZE_LABELS
from hirelake.models.common import data_split, is_train
from hirelake.sources.scratch import materialize, materialize_with_count

# Sentinel for the log counts of a company with no readings; real values are never negative.
_MISSING_READING_VALUE = -1.0


def company_size_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer every company's size code from its employee and follower counts.

    Size classes are headcount ranges, which a shallow decision tree can learn. Counts are averaged on a
    log scale to reduce the effect of outliers.
    """
    lake = open_lake(spark, source)
    valid_size = F.when(
        F.col("company_size").between(0, len(SIZE_LABELS) - 1), F.col("company_size")
    )
    sizes = (
        entities.companies_with_id(lake)
        .groupBy("company_id")
        .agg(F.max(valid_size).alias("stated_size"))
    )
    feature_exprs = {
        "typical_employees": F.avg(F.log("employee_count")),
        "most_employees": F.log1p(F.max("employee_count")),
        "typical_followers": F.avg(F.log1p("follower_count")),
    }
    stats = (
        lake.keyed(EMPLOYEE_COUNTS)
        .groupBy(F.col("company_key").alias("company_id"))
        .agg(*(expr.alias(name) for name, expr in feature_exprs.items()))
    )
    companies = materialize(
        sizes.join(stats, "company_id", "left").fillna(
            _MISSING_READING_VALUE, list(feature_exprs)
        )
    )
    companies = companies.select(
        "company_id",
        data_split("company_id", "stated_size").alias("data_split"),
        "stated_size",
        array_to_vector(F.array(*feature_exprs)).alias("features"),
    )
    examples = companies.filter(is_train())
    if examples.isEmpty():
        return companies.drop("features").withColumn("predicted_size", F.lit(0))

    tree = DecisionTreeClassifier(
        labelCol="stated_size",
        impurity="entropy",
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    )
    predictions = tree.fit(examples).transform(companies)
    return predictions.selectExpr(
        "company_id", "data_split", "stated_size", "int(prediction) AS predicted_size"
    )


def employer_segments(spark: SparkSession, source: str, segments: int = 6) -> DataFrame:
    """Cluster employers by hiring behaviour, using k-means on standardised log posting volume and four shares."""
    shares = {
        "remote_share": F.col("remote_allowed"),
        "sponsored_share": F.col("sponsored"),
        "full_time_share": F.col("formatted_work_type") == "Full-time",
        "pay_share": F.coalesce("min_salary", "med_salary", "max_salary").isNotNull(),
    }
    employers, count = materialize_with_count(
        entities.postings(open_lake(spark, source))
        .dropna(subset="company_id")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("postings"),
            *(_share(condition).alias(name) for name, condition in shares.items())
        )
    )
    if count < 2:
        return employers.withColumn("segment", F.lit(0))

    features = employers.withColumn(
        "habits", array_to_vector(F.array(F.log("postings"), *shares))
    )
    scaled = (
        StandardScaler(inputCol="habits", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=20, tol=0.01, seed=0
    ).fit(scaled)
    return model.transform(scaled).select(*employers.columns, "segment")


def _share(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")
