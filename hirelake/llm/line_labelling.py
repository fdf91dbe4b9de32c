"""Classify lines as content or boilerplate with a linear-chain conditional random field (CRF).

Each line gets an emission score from its features, and a transition score encourages adjacent lines to share a label.
Viterbi decoding finds the highest-scoring label sequence for each text. Documents are then filtered on the fraction
of their word characters that fall in content lines.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm import ragged
from hirelake.llm.batches import (
    Columns,
    annotate,
    bounded_sample,
    filter_rows,
    to_matrix,
)
from hirelake.llm.characters import CharClass
from hirelake.llm.fitting import minimize, sigmoid
from hirelake.llm.measures import FEATURES, compute_line_stats
from hirelake.operators.joins import join_groups
from hirelake.sources.scratch import materialize

_MAX_CHAIN_LINES = 32
_L2_PENALTY = 2.0
_TEMPLATE_MIN_DOCUMENTS = 3

_LABELLED_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, content_share DOUBLE, line_is_content ARRAY<BOOLEAN>, content STRING"""


@dataclass(frozen=True)
class LineModel:
    """Linear-chain CRF parameters.

    The emission score of a content line is ``bias`` plus the weighted sum of its features. ``cohesion`` is the
    transition score for adjacent lines with the same label.
    """

    weights: tuple[float, ...]
    bias: float
    cohesion: float

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on each text and return a boolean mask of content lines."""
        scores = ((features * self.weights).sum(axis=1) + self.bias).tolist()
        paths = (
            viterbi(scores[start:stop], self.cohesion)
            for start, stop in pairwise(offsets.tolist())
        )
        return np.array([label for path in paths for label in path], bool)


@dataclass(frozen=True)
class RetentionThresholds:
    """Word count, repetition and content share thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


# Prior weights favour long, complete lines and penalise signs of boilerplate: menus, all-caps text and repetition.
_PRIOR_WEIGHTS = dict(
    shortness=-6,
    capitals=-6,
    symbols=-12,
    repeat_words=-3,
    duplicate_lines=-4,
    finished_lines=1,
)
PRIOR_MODEL = LineModel(
    tuple(float(_PRIOR_WEIGHTS.get(name, 0)) for name in FEATURES),
    bias=4.5,
    cohesion=0.5,
)


def label_lines(
    documents: DataFrame,
    model: LineModel = PRIOR_MODEL,
    retention: RetentionThresholds = RetentionThresholds(),
) -> DataFrame:
    """Label every line of ``text`` and flag the documents that meet the retention thresholds as ``kept``.

    Adds the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (see
    :func:`hirelake.llm.measures.compute_line_stats`), ``base_failed``, ``kept``, ``content_share``, the per-line
    labels in ``line_is_content``, and the newline-joined content lines in ``content``.

    Blank lines are labelled non-content and skipped during decoding, so the lines around them count as adjacent.
    A null or empty text has no words and is not kept. Ties are broken in favour of content. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Input columns are passed through
    unless their names collide with the added columns.
    """

    def label_batch(texts: pa.StringArray) -> Columns:
        line_stats, lines, offsets = compute_line_stats(texts)
        doc_stats = line_stats.summed(offsets)
        is_nonblank = line_stats.filled_lines
        is_content = np.zeros(len(lines), bool)
        is_content[is_nonblank] = model.decode(
            line_stats.features()[is_nonblank],
            ragged.offsets_from_sizes(doc_stats.filled_lines),
        )

        content_share = ragged.segment_sums(
            line_stats.word_characters * is_content, offsets
        ) / np.maximum(doc_stats.word_characters, 1)
        too_repetitive = (
            100 * doc_stats.repeat_words
            > retention.max_repeat_percent * doc_stats.words
        )
        base_failed = (doc_stats.words < retention.min_words) | too_repetitive
        content_lines = ragged.to_list_array(
            lines.filter(is_content), ragged.offsets_from_sizes(is_content)[offsets]
        )
        return (
            *(
                doc_stats.words,
                doc_stats.word_characters,
                doc_stats.characters[:, CharClass.SYMBOL],
            ),
            *(doc_stats.duplicate_lines, doc_stats.repeat_words),
            *(
                base_failed,
                ~base_failed & (content_share >= retention.min_content_share),
                content_share,
            ),
            *(
                ragged.to_list_array(is_content, offsets),
                pc.binary_join(content_lines, "\n"),
            ),
        )

    return annotate(documents, label_batch, _LABELLED_SCHEMA)


def keep_content_documents(
    documents: DataFrame,
    model: LineModel,
    retention: RetentionThresholds = RetentionThresholds(),
) -> DataFrame:
    """Return the rows that :func:`label_lines` flags as ``kept``, preserving all input columns regardless of name."""
    return filter_rows(
        documents, lambda df: label_lines(df, model, retention).filter("kept")
    )


def viterbi(scores: list[float], cohesion: float) -> list[bool]:
    """Return the highest-scoring label sequence for a chain, where ``True`` means content.

    With two labels, it is enough to track the score margin between the best path ending in content and the best path
    ending in boilerplate.
    """
    margins, margin = [], 0.0
    for score in scores:
        margin = score + max(margin + cohesion, 0.0) - max(margin, cohesion)
        margins.append(margin)
    path, transition_margin = [], 0.0
    for margin in reversed(margins):
        path.append(margin + transition_margin >= 0)
        transition_margin = cohesion if path[-1] else -cohesion
    return path[::-1]


def weakly_labelled_lines(
    documents: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> DataFrame:
    """Build training data for :func:`fit_line_model` from at most ``max_documents`` documents with a ``quality`` label.

    A line is labelled boilerplate if its document has quality 0, if it is a duplicate within its document, or if it
    is a template line, one that makes up a small share of several distinct texts. All other lines are labelled content.
    """

    def extract_line_features(texts: pa.StringArray) -> Columns:
        line_stats, lines, offsets = compute_line_stats(texts)
        is_nonblank = line_stats.filled_lines
        word_share = (
            line_stats.words
            / np.maximum(line_stats.summed(offsets).words, 1)[
                ragged.segment_ids(offsets)
            ]
        )
        features = pa.array(list(line_stats.features()), pa.list_(pa.float64()))
        line_structs = pa.StructArray.from_arrays(
            [lines, features, word_share, line_stats.duplicate_lines],
            ["line", "features", "share", "is_duplicate"],
        )
        return [
            ragged.to_list_array(
                line_structs.filter(is_nonblank),
                ragged.offsets_from_sizes(is_nonblank)[offsets],
            )
        ]

    valid_labels_df = labels.filter(F.col("quality").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = bounded_sample(
        valid_labels_df.groupBy("doc_id").agg(F.min("quality").alias("quality")),
        max_documents,
        "doc_id",
    )
    texts_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    schema = "lines ARRAY<STRUCT<line STRING, features ARRAY<DOUBLE>, share DOUBLE, is_duplicate BOOLEAN>>"
    lines_df = annotate(texts_df, extract_line_features, schema).select(
        F.xxhash64("text").alias("chain"),
        "quality",
        F.posexplode("lines").alias("position", "line"),
    )
    lines_df = materialize(
        lines_df.select("chain", "quality", "position", "line.*").withColumn(
            "line", F.xxhash64("line")
        )
    )

    document_frequency = F.count_distinct(F.when(F.col("share") < 0.1, F.col("chain")))
    template_flags_df = lines_df.groupBy("line").agg(
        (document_frequency >= _TEMPLATE_MIN_DOCUMENTS).alias("is_template")
    )
    is_content = (
        (F.col("quality") == 1) & ~F.col("is_duplicate") & ~F.col("is_template")
    )
    lines_df = join_groups(lines_df, template_flags_df, ["line"])
    return lines_df.select(
        "chain", "position", "features", is_content.alias("is_content")
    )


def fit_line_model(lines: DataFrame, max_chains: int = 4000) -> LineModel:
    """Fit the CRF by maximum likelihood, initialised from and L2-regularised towards :data:`PRIOR_MODEL`.

    ``lines`` has a ``chain`` key for each text, and each line's ``position``, ``features`` and ``is_content``. Long
    texts are split into chains of up to 32 lines, and at most ``max_chains`` chains are sampled for training. Returns
    :data:`PRIOR_MODEL` if ``lines`` is empty.
    """
    deduplicated_df = lines.groupBy("chain", "position").agg(
        F.min(F.struct("is_content", "features")).alias("line")
    )
    chains_df = deduplicated_df.groupBy(
        "chain", F.floor(F.col("position") / _MAX_CHAIN_LINES).alias("part")
    ).agg(
        F.array_sort(F.collect_list(F.struct("position", "line")))
        .getField("line")
        .alias("lines")
    )
    table = (
        bounded_sample(chains_df, max_chains, "chain", "part")
        .select("lines.features", "lines.is_content")
        .toArrow()
    )
    if not table.num_rows:
        return PRIOR_MODEL
    features = to_matrix(pc.list_flatten(table["features"]), len(FEATURES))
    labels = pc.list_flatten(table["is_content"]).to_numpy()
    likelihood = ChainLikelihood(
        features,
        labels,
        ragged.offsets_from_sizes(pc.list_value_length(table["is_content"])),
    )
    prior = np.array([*PRIOR_MODEL.weights, PRIOR_MODEL.bias, PRIOR_MODEL.cohesion])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        (loss, gradient), delta = likelihood(weights), weights - prior
        return (loss + _L2_PENALTY * (delta @ delta) / 2) / len(labels), (
            gradient + _L2_PENALTY * delta
        ) / len(labels)

    *weights, bias, cohesion = minimize(objective, prior, tolerance=1e-5).tolist()
    return LineModel(tuple(weights), bias, cohesion)


class ChainLikelihood:
    """Compute the negative log-likelihood of labelled chains and its gradient with the forward-backward algorithm."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray):
        self._features = np.column_stack([features, np.ones(len(features))])
        self._labels = labels
        positions = np.arange(len(labels)) - offsets[ragged.segment_ids(offsets)]
        self._steps = [
            np.flatnonzero(positions == position)
            for position in range(1, positions.max() + 1)
        ]
        self._later = np.flatnonzero(positions)
        self._lasts = offsets[1:] - 1
        self._agreements = np.sum(labels[self._later] == labels[self._later - 1])

    def __call__(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and gradient at ``weights``, ordered as feature weights, bias, then cohesion."""
        scores = self._features @ weights[:-1]
        cohesion = weights[-1]

        def compute_message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + cohesion, 0) - np.logaddexp(
                log_odds, cohesion
            )

        # Log odds of content for each line, given that line and those before it (forward) or after it (backward).
        forward, backward = scores.copy(), scores.copy()
        for line_indices in self._steps:
            forward[line_indices] += compute_message(forward[line_indices - 1])
        for line_indices in reversed(self._steps):
            backward[line_indices - 1] += compute_message(backward[line_indices])

        left = forward[self._later - 1]
        right = backward[self._later]
        log_partition = (
            np.logaddexp(left, cohesion).sum()
            + np.logaddexp(forward[self._lasts], 0).sum()
        )
        content_marginals = sigmoid(forward + backward - scores)
        expected_agreements = sigmoid(
            cohesion + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        ).sum()
        loss = log_partition - scores @ self._labels - cohesion * self._agreements
        return loss, np.append(
            (content_marginals - self._labels) @ self._features,
            expected_agreements - self._agreements,
        )
