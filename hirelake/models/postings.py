"""Predict missing posting attributes. Each result marks its held-out ``test`` rows, so accuracy can be tracked."""

import math
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import entities
from hirelake.functions.text import normalise_text, words
from hirelake.lake import Lake, open_lake
from hirelake.models.common import (
    categorical_tokens,
    data_split,
    is_train,
    predict_top_labels,
    prefixed_word_tokens,
)
from hirelake.models.ridge import Ridge, hash_features
from hirelake.operators.joins import join_groups
from hirelake.operators.ranking import top_per_group
from hirelake.operators.sizing import repartition_if_small
from hirelake.sources.scratch import materialize

DEFAULT_CURRENCY = "USD"
# Fallback estimate when there are no training rows with stated pay.
DEFAULT_ANNUAL_PAY = 50_000.0

# Weight of a title word relative to a description word.
_TITLE_WEIGHT = 3
# Cauchy scale for each fit: the log-pay residual at which a row's weight halves. Residuals are measured against the
# currency median first, then against the previous fit.
_HALVING_ERRORS = (1.0, 0.3)


def pay_estimates(
    spark: SparkSession, source: str, max_features: int = 1 << 24
) -> DataFrame:
    """Estimate every posting's annual pay from its title, level, work type, location, employer and currency.

    Fit a ridge regression on log pay relative to the currency's median. Each feature thus acts as a pay multiplier,
    rare features stay close to 1, and effects transfer across currencies. All training rows are used, reweighted for
    a Cauchy loss to limit the influence of outliers such as annual pay labelled hourly. The hash space has at least
    eight buckets per distinct token, capped at ``max_features`` in total. Only non-empty buckets use memory.
    """
    postings = entities.with_annual_pay(
        _postings_with_job_key(open_lake(spark, source))
    )
    postings = postings.fillna({"currency": DEFAULT_CURRENCY}).withColumn(
        "money", normalise_text("currency")
    )
    category_tokens = categorical_tokens(
        "money",
        "formatted_experience_level",
        "formatted_work_type",
        "remote_allowed",
        "location",
        "company_id",
    )
    df = materialize(
        postings.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col("job_key").alias("job_id"),
            "currency",
            data_split("job_key", "annual_pay").alias("data_split"),
            F.col("annual_pay").alias("stated_pay"),
            "money",
            F.concat(prefixed_word_tokens("title"), category_tokens).alias("tokens"),
        )
    )
    output_cols = ["job_id", "currency", "data_split", "stated_pay"]
    log_pay = F.log(_clamp_positive_finite(F.col("stated_pay")))
    median_log_pay = F.percentile_approx(log_pay, 0.5).alias("level")
    global_median, n_examples = (
        df.filter(is_train()).agg(median_log_pay, F.count("*")).first()
    )
    if not n_examples:
        return df.select(*output_cols, F.lit(DEFAULT_ANNUAL_PAY).alias("estimated_pay"))

    (vocab_size,) = (
        df.select(F.explode("tokens")).agg(F.approx_count_distinct("col")).first()
    )
    n_features = min(2 ** math.ceil(math.log2(8 * vocab_size)), max_features)
    currency_medians = materialize(
        df.filter(is_train()).groupBy("money").agg(median_log_pay)
    )
    df = join_groups(df, currency_medians, ["money"], "left").fillna(
        global_median, ["level"]
    )
    label = (log_pay - F.col("level")).alias("label")
    train = materialize(
        hash_features(
            df.filter(is_train()).select("row_id", "tokens", label), n_features
        )
    )

    ridge = Ridge(train, penalty=2 / n_examples)
    train = materialize(ridge.encoded(train))
    fitted = train.withColumn("prediction", F.lit(0.0))
    for scale in _HALVING_ERRORS:
        weight = 1 / (1 + F.pow((F.col("label") - F.col("prediction")) / scale, 2))
        predict = ridge.fit(fitted.withColumn("weight", weight).drop("prediction"))
        fitted = predict(train)
    df = ridge.encoded(hash_features(df.drop("money"), n_features))
    estimate = _clamp_positive_finite(F.exp(F.col("level") + F.col("prediction")))
    return predict(df).select(*output_cols, estimate.alias("estimated_pay"))


def experience_level_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer every posting's experience level from its title, description and work type."""
    texts = _materialize_features(
        open_lake(spark, source),
        F.concat(_text_tokens(), categorical_tokens("formatted_work_type")),
        data_split("job_key", "formatted_experience_level").alias("data_split"),
        F.col("formatted_experience_level").alias("stated_level"),
    )
    examples = texts.filter(is_train()).withColumns(
        {"label": F.col("stated_level"), "weight": F.lit(1.0)}
    )
    return texts.join(predict_top_labels(texts, examples, 1), "text_id", "left").select(
        F.col("job_key").alias("job_id"),
        "data_split",
        "stated_level",
        F.col("label").alias("predicted_level"),
    )


def skill_suggestions(spark: SparkSession, source: str, limit: int = 3) -> DataFrame:
    """Suggest the most likely skills for every job from its titles and descriptions, so untagged jobs can be tagged.

    The top skills of a job's versions are combined by Borda count. In training, a job's version weights sum to 1.
    """
    lake = open_lake(spark, source)
    versions = _materialize_features(lake, _text_tokens())
    weights = versions.groupBy("job_key").agg((1 / F.count("*")).alias("weight"))
    tags = materialize(join_groups(entities.job_skills(lake), weights, ["job_key"]))
    train_tags = tags.withColumn(
        "data_split", data_split("job_key", "skill_abr")
    ).filter(is_train())

    examples = versions.join(
        train_tags.withColumnRenamed("skill_abr", "label"), "job_key"
    )
    skill_scores = (
        predict_top_labels(versions, examples, limit, "job_key")
        .groupBy("job_key", F.col("label").alias("skill_abr"))
        .agg(F.sum(limit + 1 - F.col("position")).alias("points"))
    )
    split = data_split("job_key", "tags").alias("data_split")
    return (
        top_per_group(
            skill_scores, ["job_key"], [F.desc("points"), F.asc("skill_abr")], limit
        )
        .join(
            tags.groupBy("job_key").agg(F.count("*").alias("tags")), "job_key", "left"
        )
        .select(F.col("job_key").alias("job_id"), "position", split, "skill_abr")
    )


def _clamp_positive_finite(amount: Column) -> Column:
    """Clamp to the range of positive finite doubles. Only amounts that overflowed or underflowed are changed."""
    return F.least(
        F.greatest(amount, F.lit(sys.float_info.min)), F.lit(sys.float_info.max)
    )


def _materialize_features(lake: Lake, tokens: Column, *columns: Column) -> DataFrame:
    """Materialize each posting's hashed tokens with a ``text_id``, so that ids stay stable across task retries."""
    text_id = F.monotonically_increasing_id().alias("text_id")
    hashes = F.transform(tokens, lambda token: F.xxhash64(token)).alias("tokens")
    return materialize(
        _postings_with_job_key(lake).select(text_id, "job_key", hashes, *columns)
    )


def _postings_with_job_key(lake: Lake) -> DataFrame:
    return repartition_if_small(entities.postings(lake).dropna(subset="job_key"))


def _text_tokens() -> Column:
    return F.concat(
        F.flatten(F.array_repeat(prefixed_word_tokens("title"), _TITLE_WEIGHT)),
        words("description"),
    )
