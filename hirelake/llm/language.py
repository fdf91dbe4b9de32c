"""Language identification: predict the language whose character model has the lowest cross-entropy on a text.

Spark counts the character n-grams of all labelled texts to train a Kneser-Ney model per language. A text is rejected
if its cross-entropy under the best model exceeds a threshold calibrated on a holdout set.

The models grow with the corpus. Up to a size limit they are broadcast in full. Above it, only the surprisals of the
most frequent n-grams are broadcast, and rare n-grams are looked up with a join. The result is the same either way.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.llm import ragged
from hirelake.llm.batches import (
    BATCH_BYTES,
    Columns,
    annotate,
    filter_rows,
    map_arrow_partitions,
    to_matrix,
    iter_text_batches,
)
from hirelake.llm.characters import CharClass, code_points, kinds
from hirelake.llm.fitting import sigmoid
from hirelake.llm.kneser_ney import KneserNey, ngram_hashes
from hirelake.llm.kneser_ney_tables import KneserNeyTables
from hirelake.operators.joins import join_groups
from hirelake.operators.sizing import limit_output_files
from hirelake.sources.scratch import materialize, materialize_with_count

# Builds output columns from the bits per character by text and language, and each text's character count.
ResultBuilder = Callable[[np.ndarray, np.ndarray], Columns]

UNDETERMINED = "und"

_MAX_BROADCAST_SURPRISALS = 1 << 24
_HOLDOUT_MODULUS = 8
_SPACE = ord(" ")
# Code points wider than 16 bits are hashed into the surrogate range, which never occurs in valid text.
_FIRST_SURROGATE, _SURROGATES = 0xD800, 0x800
_PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, rejected BOOLEAN"
)


@dataclass(frozen=True)
class Calibration:
    """A language's typical cross-entropy on its own texts and its rejection threshold, in bits per character."""

    typical: float
    limit: float

    def confidence(self, cross_entropy: np.ndarray) -> np.ndarray:
        """Map cross-entropy to a confidence score: 0.99 at ``typical`` and 0.5 at ``limit``."""
        return sigmoid(
            math.log(99) * (self.limit - cross_entropy) / (self.limit - self.typical)
        )


@dataclass(frozen=True)
class LanguageModels:
    """One in-memory model per language, sorted by name. Uncalibrated languages never reject a text."""

    models: dict[str, KneserNey]
    calibrations: dict[str, Calibration] = field(default_factory=dict)

    def cross_entropies(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and each text's character count (0 if it has no letters)."""
        hashes, offsets = _extract_ngrams(texts)
        indices, unique_hashes = ragged.factorize(hashes)
        sort_order = unique_hashes.to_numpy().argsort()
        unique_hashes = unique_hashes.to_numpy()[sort_order]
        indices = sort_order.argsort()[indices]
        bits = np.empty((len(texts), len(self.models)))
        for lang_index, model in enumerate(self.models.values()):
            bits[:, lang_index] = ragged.segment_sums(
                model.bits(unique_hashes)[indices], offsets
            )
        return bits / np.maximum(np.diff(offsets), 1)[:, None], np.diff(offsets)

    @property
    def names(self) -> list[str]:
        return list(self.models)

    def annotate(
        self, documents: DataFrame, build_result: ResultBuilder, schema: str
    ) -> DataFrame:
        """Add the columns in ``schema``, computed by ``build_result`` from the cross-entropies of each ``text``."""
        broadcast_models = documents.sparkSession.sparkContext.broadcast(self)
        return annotate(
            documents,
            lambda texts: build_result(*broadcast_models.value.cross_entropies(texts)),
            schema,
        )


@dataclass(frozen=True)
class LargeLanguageModels:
    """Models stored in ``tables``, plus the sorted hashes of ``common`` n-grams and their ``bits`` per language."""

    tables: KneserNeyTables
    common: np.ndarray
    bits: np.ndarray
    calibrations: dict[str, Calibration] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return self.tables.names

    def annotate(
        self, documents: DataFrame, build_result: ResultBuilder, schema: str
    ) -> DataFrame:
        """Like :meth:`LanguageModels.annotate`. Texts are deduplicated before their rare n-grams are looked up."""
        output_cols = StructType.fromDDL(schema).names
        n_languages = len(self.names)

        def build_result_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in batches:
                lengths = batch["length"].to_numpy()
                yield batch["key"], *build_result(
                    to_matrix(batch["bits"], n_languages)
                    / np.maximum(lengths, 1)[:, None],
                    lengths,
                )

        join_key = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("key")
        texts = materialize(
            self._with_common_bits(documents.select(join_key, "text"))
            .drop("text")
            .dropDuplicates(["key"])
        )
        rare_ngrams = texts.select("key", F.explode("rare").alias("ngram"))
        rare_ngrams = join_groups(
            rare_ngrams,
            self.tables.bits(rare_ngrams.select("ngram").distinct()),
            ["ngram"],
        )
        partial_sums = texts.select("key", "length", "bits").union(
            rare_ngrams.select("key", F.lit(0), "bits")
        )
        total_bits = F.array(
            *(F.sum(F.col("bits")[lang_index]) for lang_index in range(n_languages))
        )
        totals = partial_sums.groupBy("key").agg(
            F.sum("length").alias("length"), total_bits.alias("bits")
        )

        keyed_rows = documents.drop(*output_cols).select(
            join_key, F.struct("*").alias("row")
        )
        return join_groups(
            keyed_rows,
            map_arrow_partitions(totals, build_result_batches, f"key BINARY, {schema}"),
            ["key"],
        ).select("row.*", *output_cols)

    def _with_common_bits(self, documents: DataFrame) -> DataFrame:
        """Add each text's ``length``, the summed ``bits`` of its common n-grams, and its ``rare`` n-grams."""
        broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
            (self.common, self.bits)
        )

        def score_common_ngrams(texts: pa.StringArray) -> Columns:
            (common_hashes, bits), (hashes, offsets) = (
                broadcast_lookup.value,
                _extract_ngrams(texts),
            )
            indices = common_hashes.searchsorted(hashes)
            is_common = common_hashes.searchsorted(hashes, "right") > indices
            indices, common_offsets = (
                indices[is_common],
                ragged.offsets_from_sizes(is_common)[offsets],
            )
            sums = np.column_stack(
                [
                    ragged.segment_sums(lang_bits[indices], common_offsets)
                    for lang_bits in bits.T
                ]
            )
            rare_ngrams = ragged.to_list_array(
                hashes[~is_common].view(np.int64), offsets - common_offsets
            )
            return np.diff(offsets), list(sums), rare_ngrams

        return annotate(
            documents,
            score_common_ngrams,
            "length BIGINT, bits ARRAY<DOUBLE>, rare ARRAY<BIGINT>",
        )


Languages = LanguageModels | LargeLanguageModels


def train_language_models(
    documents: DataFrame,
    max_ngrams: int | None = None,
    max_languages: int = 1000,
    false_rejection_rate: float = 0.001,
    max_broadcast_ngrams: int = 2_000_000,
) -> Languages:
    """Train a model per ``lang`` on the ``text`` column, ignoring rows with no label or no letters.

    By default all texts are counted and all n-grams kept. ``max_broadcast_ngrams`` only controls whether the models
    are broadcast or stored as tables. For smaller models, set ``max_ngrams``: the budget is split evenly across
    languages, and each keeps its most frequent n-grams. More than ``max_languages`` labels raise a ``ValueError``.

    One text in eight is held out from a set of trial models for calibration. A language's rejection threshold is the
    midpoint between the cross-entropy of its own texts and that of other languages' texts, raised if it would
    otherwise reject more than ``false_rejection_rate`` of its own.
    """
    is_holdout = (F.pmod(F.xxhash64("text"), _HOLDOUT_MODULUS) == 0).alias("held_back")
    labelled = documents.select(
        F.col("lang").cast("string"), "text", is_holdout
    ).dropna()
    counts = materialize(limit_output_files(_count_ngrams(labelled)))
    n_languages, n_ngrams = counts.agg(F.count_distinct("lang"), F.count("*")).first()
    if n_languages > max_languages:
        raise ValueError(
            f"lang has {n_languages} values, but max_languages is {max_languages}"
        )
    if max_ngrams is not None and n_ngrams > max_ngrams:
        counts, n_ngrams = materialize_with_count(
            _select_top_ngrams(counts, max_ngrams // n_languages)
        )

    if n_ngrams <= max_broadcast_ngrams:
        table = counts.toArrow()
        trial_models, final_models = (
            LanguageModels(_build_models(table, count_col))
            for count_col in ("trial_count", "count")
        )
    else:
        max_common_ngrams = min(
            max_broadcast_ngrams, _MAX_BROADCAST_SURPRISALS // n_languages
        )
        trial_models, final_models = (
            _build_large_models(counts, count_col, max_common_ngrams)
            for count_col in ("trial_count", "count")
        )
    return replace(
        final_models,
        calibrations=_calibrate_thresholds(
            labelled.filter("held_back"), trial_models, false_rejection_rate
        ),
    )


def identify_languages(documents: DataFrame, models: Languages) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy`` in bits per character, a ``score`` from 0 to 1, and ``rejected``.

    The full ``text`` is scored, lowercased and with each run of non-letters collapsed to one space. The score is high
    if the language both fits much better than the others and is well below its rejection threshold. Rejected texts
    still report their best language. Texts that are null or have no letters are ``und``, score 0 and are rejected.
    If there are no trained models, every text is ``und`` and only those texts are rejected. Ties are broken by
    language name. Duplicate rows are preserved, empty input gives an empty result, and other columns are kept unless
    an output column has the same name.
    """
    language_names = models.names
    calibrations = models.calibrations

    def predict(cross_entropies: np.ndarray, lengths: np.ndarray) -> Columns:
        is_rejected = has_no_letters = lengths == 0
        if not language_names:
            return (
                [UNDETERMINED] * len(cross_entropies),
                np.zeros(len(cross_entropies)),
                [None] * len(cross_entropies),
                is_rejected,
            )
        best_index = cross_entropies.argmin(axis=1)
        min_cross_entropy = cross_entropies.min(axis=1)
        # Neighbouring characters are strongly correlated, so scale the evidence by the square root of the length.
        score = 1 / np.exp2(
            (min_cross_entropy[:, None] - cross_entropies) * np.sqrt(lengths)[:, None]
        ).sum(axis=1)
        for lang, calibration in calibrations.items():
            is_predicted = best_index == language_names.index(lang)
            score[is_predicted] *= calibration.confidence(
                min_cross_entropy[is_predicted]
            )
            is_rejected = is_rejected | (
                is_predicted & (min_cross_entropy > calibration.limit)
            )
        predictions = pa.array([*language_names, UNDETERMINED]).take(
            np.where(has_no_letters, len(language_names), best_index)
        )
        return (
            predictions,
            np.where(has_no_letters, 0.0, score),
            pa.array(min_cross_entropy, mask=has_no_letters),
            is_rejected,
        )

    return models.annotate(documents, predict, _PREDICTION_SCHEMA)


def keep_known_languages(documents: DataFrame, models: Languages) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the input columns unchanged."""
    return filter_rows(
        documents, lambda df: identify_languages(df, models).filter(~F.col("rejected"))
    )


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count n-grams per language, over all texts (``count``) and excluding the holdout set (``trial_count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_batches(batches, BATCH_BYTES):
            lang_indices, languages = ragged.factorize(batch["lang"])
            group_ids = 2 * lang_indices + batch["held_back"].to_numpy(
                zero_copy_only=False
            )
            for group_id in np.unique(group_ids).tolist():
                hashes, counts = np.unique(
                    _extract_ngrams(texts.filter(group_ids == group_id))[0],
                    return_counts=True,
                )
                labels = pa.repeat(languages[group_id // 2], len(hashes))
                yield labels, hashes.view(np.int64), counts, counts * (1 - group_id % 2)

    partial_counts = map_arrow_partitions(
        labelled,
        count_partition,
        "lang STRING, ngram BIGINT, count BIGINT, trial_count BIGINT",
    )
    return partial_counts.groupBy("lang", "ngram").agg(
        *(F.sum(count_col).alias(count_col) for count_col in ("count", "trial_count"))
    )


def _select_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Keep up to ``limit`` top n-grams per language, using a histogram to avoid sorting a whole language in one task.

    Counts within 5% of each other share a log-scale bucket, which is split into 256 sub-buckets by hash.
    """
    bucketed = counts.withColumn(
        "grade", F.floor(16 * F.log2("count")) * 256 + F.pmod(F.xxhash64("ngram"), 256)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    top_buckets = (
        bucketed.groupBy("lang", "grade")
        .count()
        .withColumn("kept", cumulative_count)
        .filter(F.col("kept") <= limit)
    )
    cutoffs = top_buckets.groupBy("lang").agg(F.min("grade").alias("lowest"))
    # Safe to broadcast: there is one row per language, and the number of languages has been validated.
    return (
        bucketed.join(F.broadcast(cutoffs), "lang")
        .filter("grade >= lowest")
        .select(*counts.columns)
    )


def _build_models(table: pa.Table, count_col: str) -> dict[str, KneserNey]:
    table = table.filter(pc.field(count_col) > 0)
    counts_by_lang = {
        lang: table.filter(pc.field("lang") == lang)
        for lang in sorted(table["lang"].unique().to_pylist())
    }
    return {
        lang: KneserNey(
            lang_counts["ngram"].to_numpy().view(np.uint64),
            lang_counts[count_col].to_numpy(),
        )
        for lang, lang_counts in counts_by_lang.items()
    }


def _build_large_models(
    counts: DataFrame, count_col: str, max_common_ngrams: int
) -> Languages:
    counts = counts.select("lang", "ngram", F.col(count_col).alias("count")).filter(
        "count > 0"
    )
    if counts.isEmpty():
        return LanguageModels({})
    tables = KneserNeyTables(counts)
    pooled_counts = counts.groupBy(F.lit("").alias("lang"), "ngram").agg(
        F.sum("count").alias("count")
    )
    common_ngrams = (
        tables.bits(_select_top_ngrams(pooled_counts, max_common_ngrams))
        .select("ngram", F.col("bits").cast("array<float>"))
        .toArrow()
    )
    hashes = common_ngrams["ngram"].to_numpy().view(np.uint64)
    return LargeLanguageModels(
        tables,
        np.sort(hashes),
        to_matrix(common_ngrams["bits"], len(tables.names))[hashes.argsort()],
    )


def _calibrate_thresholds(
    holdout: DataFrame, trial_models: Languages, false_rejection_rate: float
) -> dict[str, Calibration]:
    if not trial_models.names:
        return {}
    schema = "all_bits ARRAY<DOUBLE>, length BIGINT"
    scored = trial_models.annotate(
        holdout,
        lambda cross_entropies, lengths: (list(cross_entropies), lengths),
        schema,
    ).filter("length > 0")
    bits_by_model = F.explode(
        F.map_from_arrays(F.lit(trial_models.names), "all_bits")
    ).alias("model", "bits")
    model_scores = scored.select(
        "lang", F.array_min("all_bits").alias("least"), bits_by_model
    )
    is_same_lang = F.col("lang") == F.col("model")
    # Exclude texts that another model fits better: they are mixed-language or mislabelled, so not representative.
    same_lang_bits = F.when(
        is_same_lang & (F.col("bits") == F.col("least")), F.col("bits")
    )
    summary = model_scores.groupBy("model").agg(
        F.percentile_approx(same_lang_bits, [0.5, 1 - false_rejection_rate]),
        F.percentile_approx(F.when(~is_same_lang, F.col("bits")), 0.5),
    )
    return {
        lang: Calibration(
            quantiles[0],
            limit=max(
                quantiles[1],
                quantiles[0] + 1,
                (quantiles[0] + (other_lang_median or 3 * quantiles[0])) / 2,
            ),
        )
        for lang, quantiles, other_lang_median in summary.collect()
        if quantiles
    }


def _extract_ngrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts and the offsets of each text. Texts without letters have no n-grams."""
    codepoints, offsets = code_points(texts)
    symbols = _symbols()[codepoints]
    char_classes = kinds()[codepoints]
    has_letter = (
        ragged.segment_sums(
            (char_classes == CharClass.LETTER) | (char_classes == CharClass.CAPITAL),
            offsets,
        )
        > 0
    )
    follows_word = np.append(False, symbols != _SPACE)
    follows_word[offsets] = False
    keep_mask = ((symbols != _SPACE) | follows_word[:-1]) & has_letter.repeat(
        np.diff(offsets)
    )
    offsets = ragged.offsets_from_sizes(ragged.segment_sums(keep_mask, offsets))
    return ngram_hashes(symbols[keep_mask], offsets, _SPACE), offsets


@cache
def _symbols() -> np.ndarray:
    """Map each code point to a 16-bit symbol: letters and marks are lowercased, and everything else becomes a space."""
    char_classes = kinds()
    codepoints = np.where(
        np.isin(char_classes, [CharClass.LETTER, CharClass.CAPITAL, CharClass.MARK]),
        np.arange(len(char_classes)),
        _SPACE,
    )
    codepoints[char_classes == CharClass.CAPITAL] = [
        ord(chr(codepoint).lower()[0])
        for codepoint in codepoints[char_classes == CharClass.CAPITAL]
    ]
    return np.where(
        codepoints >> 16, _FIRST_SURROGATE + codepoints % _SURROGATES, codepoints
    ).astype(np.uint16)
