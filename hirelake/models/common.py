"""Shared model utilities: the train/test split, text features and a multiclass classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import words
from hirelake.models.scoring import score_top_labels
from hirelake.operators.joins import join_groups
from hirelake.operators.ranking import top_per_group
from hirelake.sources.scratch import materialize

# Interpolation weight of the overall token distribution in each class's token probabilities.
_SMOOTHING = 0.1
# Size limits for the gain matrix broadcast to every task. The rest of the model is joined.
_MAX_BROADCAST_GAINS = 1 << 21
_MOST_SHARED_LABELS = 1 << 10
_MOST_SHARED_TOKENS = 1 << 16


def data_split(key: str, label: str) -> Column:
    """Hold out labelled ids divisible by five. Splitting by id keeps all duplicates of a record in the same split."""
    return (
        F.when(F.col(label).isNull(), "unlabelled")
        .when(F.col(key) % 5 == 0, "test")
        .otherwise("train")
    )


def is_train() -> Column:
    return F.col("data_split") == "train"


def prefixed_word_tokens(column: str) -> Column:
    """Prefix each word with its column name, so that title and description words are distinct features."""
    return F.transform(words(column), lambda word: F.concat(F.lit(f"{column}:"), word))


def categorical_tokens(*columns: str) -> Column:
    """Encode each column's value as a single token, treating null as its own category."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(column), F.col(column).cast("string"))
            for column in columns
        )
    )


def predict_top_labels(
    texts: DataFrame, examples: DataFrame, limit: int, *columns: str
) -> DataFrame:
    """Predict the top ``limit`` labels per ``text_id`` from ``tokens``, with ``columns``, ``label`` and ``position``.

    ``examples`` must have ``tokens``, ``label`` and ``weight`` columns. Naive Bayes needs only one count per token and
    label, so the model is a table of any size. With linear smoothing, a token never seen with a label adds nothing to
    its score. Among labels that share no token with a text, only the most frequent can therefore be selected.

    A plain join would produce a row per text, token and label. Instead, gains for the most frequent labels and tokens
    are summed from a broadcast matrix within each task, and only the sparse remainder of the model is joined.
    """
    labels, model = _train_naive_bayes(examples)
    common_labels = labels.orderBy(F.desc("prior"), "label").limit(
        max(_MOST_SHARED_LABELS, limit)
    )
    priors = common_labels.toArrow().sort_by("label")
    common_labels = F.broadcast(common_labels.select("label"))
    max_tokens = min(
        _MAX_BROADCAST_GAINS // max(priors.num_rows, 1), _MOST_SHARED_TOKENS
    )
    tokens = (
        model.join(common_labels, "label", "semi")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    common_tokens = F.broadcast(
        materialize(tokens.orderBy(F.desc("count"), "token").limit(max_tokens)).drop(
            "count"
        )
    )
    model = model.drop("count")
    common_gains = (
        model.join(common_labels, "label", "semi")
        .join(common_tokens, "token", "semi")
        .toArrow()
    )

    keys = ["text_id", *columns]
    texts = texts.select(*keys, "tokens")
    if common_gains.num_rows == model.count():
        return score_top_labels(texts, priors, common_gains, limit).drop("score")

    def sum_gains(
        token_rows: DataFrame, gains: DataFrame, *group_cols: str
    ) -> DataFrame:
        return (
            token_rows.join(gains, "token")
            .groupBy(*group_cols, "label")
            .agg(F.sum("gain").alias("gain"))
        )

    exploded = texts.select(*keys, F.explode("tokens").alias("token"))
    rare_gains = model.join(common_labels, "label", "semi").join(
        common_tokens, "token", "anti"
    )
    extra_gains = sum_gains(
        exploded.join(common_tokens, "token", "anti"), rare_gains, "text_id"
    )
    extra_gains = extra_gains.groupBy("text_id").agg(
        F.collect_list(F.struct("label", "gain")).alias("further")
    )
    top_labels = score_top_labels(
        texts.join(extra_gains, "text_id", "left"), priors, common_gains, limit
    )
    if priors.num_rows == labels.count():
        return top_labels.drop("score")

    rare_labels = join_groups(
        sum_gains(exploded, model.join(common_labels, "label", "anti"), *keys),
        labels,
        ["label"],
    )
    rare_labels = rare_labels.select(
        *keys, "label", F.round(F.col("prior") + F.col("gain"), 9).alias("score")
    )
    scores = top_labels.drop("position").unionByName(rare_labels)
    return top_per_group(
        scores, ["text_id"], [F.desc("score"), F.asc("label")], limit
    ).drop("score")


def _train_naive_bayes(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each label's ``prior``, and the ``count`` and ``gain`` of each observed token-label pair."""
    # Prepend a null sentinel token to count the documents themselves.
    token = F.explode(F.concat(F.array(F.lit(None)), "tokens")).alias("token")
    counts = (
        examples.select("label", "weight", token)
        .groupBy("token", "label")
        .agg(F.sum("weight").alias("count"))
    )
    counts = materialize(counts)
    is_sentinel = F.col("token").isNull()
    labels = counts.groupBy("label").agg(
        F.log(F.sum(F.when(is_sentinel, F.col("count")))).alias("prior"),
        F.sum(F.when(~is_sentinel, F.col("count"))).alias("label_total"),
    )
    labels = materialize(labels)
    tokens = counts.groupBy("token").agg(F.sum("count").alias("token_total"))
    lift = (
        F.col("count")
        / F.col("label_total")
        / F.col("token_total")
        * labels.select(F.sum("label_total")).scalar()
    )
    gain = F.log1p(lift * (1 - _SMOOTHING) / _SMOOTHING).alias("gain")
    gains = join_groups(
        join_groups(counts.filter(~is_sentinel), tokens, ["token"]), labels, ["label"]
    )
    return labels.select("label", "prior"), materialize(
        gains.select("token", "label", "count", gain)
    )
