"""Classify URLs by rules, falling back to a model of their similarity to allowed and blocked URLs.

Each class has a variable-order character Markov model: a context is used only if it is frequent enough, and is
interpolated with the next shorter context by Witten-Bell smoothing. The per-character log-likelihood ratio is
calibrated into the probability that a URL would be blocked. Everything uses built-in Spark functions; no Python
runs on the executors.

Model size grows with the training data. N-grams of a given length are broadcast if there are few enough of them;
otherwise, each distinct character window is scored once using joins. Both strategies give the same result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.joins import join_groups
from hirelake.operators.sizing import limit_output_files
from hirelake.session import apply_query_settings
from hirelake.sources.scratch import materialize

ALLOW, BLOCK = SIDES = ("allow", "block")

_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_HOLDOUT_MODULUS = 5
_MIN_VARIANCE = 1e-4
_SEGMENT_LENGTH = 256
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "log_ratio", "block_chance")


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram counts (``grams``) and the linear calibration from log-likelihood ratio to log odds.

    ``large_lengths`` holds the lengths that have too many n-grams to broadcast.
    """

    grams: DataFrame
    order: int
    large_lengths: frozenset[int]
    slope: float = 0.0
    intercept: float = 0.0


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], max_block_probability: float = 0.5
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule``, and a ``verdict``.

    The longest matching rule applies, with ties broken by list order. URLs that match a rule train the models; any
    other URL is blocked if its ``block_chance`` exceeds ``max_block_probability``. Both ``block_chance`` and
    ``log_ratio`` are null when a rule matches.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. Long URLs are not truncated.
    Duplicate URLs get the same verdict and count once in training; duplicate rows are preserved. If either class has
    no training examples, all unmatched URLs are allowed. Input columns are preserved unless their names collide with
    the added columns. Empty input produces empty output.
    """
    apply_query_settings(pages.sparkSession)
    url = F.coalesce("url", F.lit(""))
    with_rules = apply_rules(
        pages.drop(*_ADDED_COLUMNS).select(
            F.struct("*").alias("page"), url.alias("url")
        ),
        rules,
    )
    model = fit_url_model(with_rules.filter(F.col("rule").isNotNull()))
    scores = score_urls(
        with_rules.filter(F.col("rule").isNull()).select("url").distinct(), model
    )
    prediction = F.when(F.col("block_chance") > max_block_probability, BLOCK).otherwise(
        ALLOW
    )
    result = join_groups(with_rules, scores, ["url"], "left").withColumn(
        "verdict", F.coalesce("verdict", prediction)
    )
    return result.select("page.*", *_ADDED_COLUMNS)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none matches)."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {
            "host": F.translate(host, _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower()),
            "path": path,
        }
    )
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))

    def first_match(values: list[str]) -> Column:
        cases = (
            F.when(_matches_rule(rule), value)
            for rule, value in zip(longest_first, values)
        )
        return F.coalesce(*cases, F.lit(None).cast("string"))

    names = [rule.host + rule.path for rule in longest_first]
    verdicts = [rule.verdict for rule in longest_first]
    return parsed.withColumns(
        {"rule": first_match(names), "verdict": first_match(verdicts)}
    )


def fit_url_model(
    examples: DataFrame,
    order: int = 5,
    min_count: int = 3,
    max_grams: int | None = None,
    max_broadcast_grams: int = 200_000,
) -> UrlModel:
    """Fit a model on all ``url`` and ``verdict`` rows, holding out one URL in five for calibration.

    N-grams of up to ``order`` characters are kept if they occur at least ``min_count`` times; the rest back off to
    shorter contexts. ``max_broadcast_grams`` only affects the join strategy for each n-gram length. Set ``max_grams``
    to limit the model to the most frequent n-grams.
    """
    examples = materialize(examples.select("url", "verdict").dropna().distinct())
    is_holdout = F.pmod(F.xxhash64("url"), _HOLDOUT_MODULUS) == 0
    windows = _explode_char_windows(examples.filter(~is_holdout), order).groupBy(
        "window"
    )
    counts = windows.agg(
        *(F.count_if(F.col("verdict") == label).alias(label) for label in SIDES)
    )
    suffixes = F.explode(
        F.array(*(F.right("window", F.lit(length)) for length in range(1, order + 1)))
    )
    grams = (
        counts.withColumn("gram", suffixes)
        .groupBy("gram")
        .agg(*(F.sum(label).alias(label) for label in SIDES))
    )
    total = F.col(ALLOW) + F.col(BLOCK)
    grams = grams.filter(total >= min_count)
    if max_grams is not None:
        grams = grams.orderBy(total.desc(), F.length("gram"), "gram").limit(max_grams)
    grams = materialize(limit_output_files(grams))
    large_lengths = (
        grams.groupBy(F.length("gram"))
        .count()
        .filter(F.col("count") > max_broadcast_grams)
    )

    model = UrlModel(
        grams, order, frozenset(length for length, _ in large_lengths.collect())
    )
    calibration = _fit_calibration(
        examples.filter(is_holdout), model
    ) or _fit_calibration(examples, model)
    return (
        replace(model, slope=calibration[0], intercept=calibration[1])
        if calibration
        else model
    )


def score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``log_ratio`` and the calibrated ``block_chance`` to distinct rows with a ``url``.

    The log-likelihood ratio is averaged per character, and is positive if the URL is more similar to blocked URLs.
    """
    keyed = urls.withColumn("url_key", F.unhex(F.md5(F.to_json(F.struct("*")))))
    windows = _explode_char_windows(keyed.select("url_key", "url"), model.order)
    if model.large_lengths:
        windows = join_groups(
            windows,
            _with_log_ratio(windows.select("window").distinct(), model),
            ["window"],
        )
    else:
        windows = _with_log_ratio(windows, model)
    log_ratio = F.avg("log_ratio").alias("log_ratio")
    scored = keyed.join(windows.groupBy("url_key").agg(log_ratio), "url_key").drop(
        "url_key"
    )
    return scored.withColumn(
        "block_chance",
        1 / (1 + F.exp(-model.slope * F.col("log_ratio") - model.intercept)),
    )


def _matches_rule(rule: Rule) -> Column:
    in_domain = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
    return in_domain & F.col("path").startswith(rule.path)


def _explode_char_windows(urls: DataFrame, order: int) -> DataFrame:
    """Explode ``url`` into sliding windows, with one ``window`` ending at each character and at the end marker.

    Character access is linear in the offset, so each URL is first split into overlapping segments.
    """
    other_cols = [name for name in urls.columns if name != "url"]
    padded = F.concat(F.lit(_START * (order - 1)), "url", F.lit(_END))
    pattern = (
        f"(?s)(?=(.{{{order},{_SEGMENT_LENGTH + order - 1}}})).{{1,{_SEGMENT_LENGTH}}}"
    )
    segments = urls.select(
        *other_cols,
        F.explode(F.regexp_extract_all(padded, F.lit(pattern))).alias("stretch"),
    )
    starts = segments.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("stretch") - order + 1))
    )
    return starts.select(
        *other_cols, F.substring("stretch", F.col("start"), order).alias("window")
    )


def _with_log_ratio(windows: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``log_ratio``, the block-to-allow log-likelihood ratio of the last character of each ``window``."""
    df = windows.withColumns(
        {f"{label}_chance": F.lit(1 / _ALPHABET_SIZE) for label in SIDES}
    )
    for length in range(1, model.order + 1):
        # All broadcastable lengths use the same pair of tables, so Spark broadcasts them only once.
        is_large = length in model.large_lengths
        gram_length = F.length("gram")
        grams = model.grams.filter(
            gram_length == length
            if is_large
            else ~gram_length.isin(*model.large_lengths)
        )
        contexts = grams.groupBy(F.left("gram", gram_length - 1).alias("context")).agg(
            *(F.sum(label).alias(f"{label}_total") for label in SIDES),
            *(
                F.count_if(F.col(label) > 0).alias(f"{label}_followers")
                for label in SIDES
            ),
        )
        if not is_large:
            grams = F.broadcast(grams)
            contexts = F.broadcast(contexts)
        df = df.join(grams, F.right("window", F.lit(length)) == F.col("gram"), "left")
        df = df.join(
            contexts,
            F.substring("window", -length, length - 1) == F.col("context"),
            "left",
        )
        df = df.select(
            *windows.columns,
            *(
                _witten_bell_probability(label).alias(f"{label}_chance")
                for label in SIDES
            ),
        )
    return df.select(
        *windows.columns,
        F.log(F.col("block_chance") / F.col("allow_chance")).alias("log_ratio"),
    )


def _witten_bell_probability(label: str) -> Column:
    """Apply Witten-Bell smoothing: contexts with more distinct successors weight the lower-order estimate more."""
    lower_order, total, successors = (
        F.col(f"{label}_{name}") for name in ("chance", "total", "followers")
    )
    gram_count = F.coalesce(label, F.lit(0))
    return F.when(
        total > 0, (gram_count + successors * lower_order) / (total + successors)
    ).otherwise(lower_order)


def _fit_calibration(
    examples: DataFrame, model: UrlModel
) -> tuple[float, float] | None:
    """Fit the log-odds slope and intercept, assuming both classes' log ratios are normal with equal variance."""
    moments = F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio")
    stats = {
        verdict: rest
        for verdict, *rest in score_urls(examples, model)
        .groupBy("verdict")
        .agg(*moments)
        .collect()
    }
    if not all(label in stats for label in SIDES):
        return None
    (n_allow, allow_mean, allow_variance), (n_block, block_mean, block_variance) = (
        stats[label] for label in SIDES
    )
    variance = max(
        (n_allow * allow_variance + n_block * block_variance) / (n_allow + n_block),
        _MIN_VARIANCE,
    )
    slope = max(block_mean - allow_mean, 0) / variance
    return slope, math.log(n_block / n_allow) - slope * (allow_mean + block_mean) / 2
