"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's Bradley-Terry strength is a weighted sum of its text features, and the probability that one document is
preferred to another is the sigmoid of the difference in their strengths. Preferences only determine a ranking, so
the classification threshold is chosen afterwards, as a quantile of the strengths across the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import Columns, annotate, bounded_sample, to_matrix
from hirelake.llm.fitting import minimize, sigmoid
from hirelake.llm.measures import FEATURES, compute_line_stats
from hirelake.sources.scratch import materialize

_L2_PENALTY = 1e-4
_BINS_PER_UNIT = 64


@dataclass(frozen=True)
class Ranking:
    """Empirical CDF of the corpus at evenly spaced ``strengths``. ``cut`` is the index of the decision threshold."""

    strengths: np.ndarray
    quantiles: np.ndarray
    cut: int

    def quantile_of(self, strength: Column) -> Column:
        quantile_array = F.expr(
            f"array({', '.join(f'{quantile!r}D' for quantile in self.quantiles.tolist())})"
        )
        bin_index = F.floor(strength * _BINS_PER_UNIT) - round(
            self.strengths[0] * _BINS_PER_UNIT
        )
        return F.get(quantile_array, bin_index.cast("int"))


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_pairs: int = 50_000,
    quantile: float | None = None,
    cut_score: float = 0.5,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) to rank quality 1 above 0, then score every document.

    Returns ``doc_id``, ``strength``, its ``quantile`` in the corpus, ``score`` (0 to 1) and ``predicted`` for each
    row. The weights are fitted on at most ``max_pairs`` pairs. Documents below the ``quantile`` threshold are
    predicted 0; the default threshold minimises misclassified labels. Scores are scaled so that the threshold maps
    to ``cut_score``.

    Null text is scored as empty text. Identical texts get the same score and prediction, and duplicate rows are
    preserved. Labels that are null or match no document are ignored. If no pairs can be formed, all strengths are 0
    and every row gets the only observed label, or 1 if there is none. Other columns are ignored, and empty input
    gives empty output.
    """
    features = materialize(
        text_features(documents.select("doc_id", "text")).drop("text")
    )
    labels = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    labelled = features.join(labels, "doc_id")
    weights = fit_strengths(
        features, sample_preference_pairs(labelled, max_pairs), max_pairs
    )
    strength = compute_strength(weights).alias("strength")
    ranking = rank_corpus(
        features.select(strength), labelled.select(strength, "quality"), quantile
    )

    odds = (
        F.exp(F.col("strength") - float(ranking.strengths[ranking.cut]))
        * cut_score
        / (1 - cut_score)
    )
    score_columns = {
        "quantile": ranking.quantile_of(F.col("strength")),
        "score": odds / (1 + odds),
    }
    scored = features.select("doc_id", strength).withColumns(score_columns)
    return scored.withColumn("predicted", (F.col("score") >= cut_score).cast("int"))


def text_features(documents: DataFrame) -> DataFrame:
    """Add a ``features`` column with :data:`hirelake.llm.measures.FEATURES` computed over the full ``text``."""

    def extract_features(texts: pa.StringArray) -> Columns:
        counts, _, offsets = compute_line_stats(texts)
        return [list(counts.summed(offsets).features())]

    return annotate(documents, extract_features, "features ARRAY<DOUBLE>")


def sample_preference_pairs(labels: DataFrame, max_pairs: int) -> DataFrame:
    """Sample at most ``max_pairs`` random pairs of a ``winner`` (quality 1) and a ``loser`` (quality 0)."""
    winners, losers = (
        bounded_sample(
            labels.filter(F.col("quality") == quality).select("doc_id"),
            max_pairs,
            "doc_id",
        ).toArrow()[0]
        for quality in (1, 0)
    )
    n_candidates = len(winners) * len(losers)
    pair_indices = np.random.default_rng(0).choice(
        n_candidates, min(n_candidates, max_pairs), replace=False
    )
    winner_indices, loser_indices = np.divmod(pair_indices, max(len(losers), 1))
    return labels.sparkSession.createDataFrame(
        pa.table(
            {
                "winner": winners.take(winner_indices),
                "loser": losers.take(loser_indices),
            }
        )
    )


def fit_strengths(features: DataFrame, pairs: DataFrame, max_pairs: int) -> np.ndarray:
    """Fit feature weights by minimising logistic loss on at most ``max_pairs`` ``(winner, loser)`` pairs."""
    pairs = bounded_sample(
        pairs.select("winner", "loser"), max_pairs, "winner", "loser"
    )
    for side in ("winner", "loser"):
        side_features = features.select(
            F.col("doc_id").alias(side), F.col("features").alias(f"{side}_features")
        )
        pairs = side_features.join(F.broadcast(pairs.limit(max_pairs)), side)
    table = pairs.orderBy("winner", "loser").limit(max_pairs).toArrow()
    feature_diffs = to_matrix(table["winner_features"], len(FEATURES)) - to_matrix(
        table["loser_features"], len(FEATURES)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = feature_diffs @ weights
        n_pairs = max(len(feature_diffs), 1)
        loss = (
            np.logaddexp(0, -margins).sum() / n_pairs
            + _L2_PENALTY * (weights @ weights) / 2
        )
        return loss, _L2_PENALTY * weights - sigmoid(-margins) @ feature_diffs / n_pairs

    return minimize(objective, np.zeros(len(FEATURES)))


def compute_strength(weights: np.ndarray) -> Column:
    return sum(
        F.col("features")[index] * float(weight) for index, weight in enumerate(weights)
    )


def rank_corpus(
    strengths: DataFrame, labelled: DataFrame, quantile: float | None
) -> Ranking:
    """Estimate ``strength`` quantiles from a histogram with bin width 1/64, and select the decision threshold.

    Features and weights are bounded, so the histogram size is too. If ``quantile`` is None, the threshold minimises
    errors on the labelled rows, smoothed over neighbouring bins to leave a margin from both classes.
    """
    combined = strengths.withColumn("quality", F.lit(None)).unionByName(labelled)
    counts = (
        F.count_if(F.col("quality").eqNullSafe(quality)) for quality in (None, 0, 1)
    )
    histogram = (
        combined.groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT))
        .agg(*counts)
        .collect()
    )
    if not histogram:
        return Ranking(np.zeros(1), np.zeros(1), 0)
    bins, *counts = np.array(sorted(histogram)).T
    edges = np.arange(bins[0] - _BINS_PER_UNIT, bins[-1] + _BINS_PER_UNIT)
    cum_total, cum_negatives, cum_positives = (
        np.append(0, bin_counts.cumsum())[bins.searchsorted(edges)]
        for bin_counts in counts
    )
    if quantile is None:
        padded = np.pad(cum_positives - cum_negatives, _BINS_PER_UNIT, "edge")
        costs = np.convolve(padded, np.ones(2 * _BINS_PER_UNIT + 1, int), "valid")
    else:
        costs = np.abs(cum_total - quantile * cum_total[-1])
    best_indices = np.flatnonzero(costs == costs.min())
    return Ranking(
        edges / _BINS_PER_UNIT,
        cum_total / cum_total[-1],
        cut=best_indices[(len(best_indices) - 1) // 2],
    )
