"""Per-line word, character class and repetition statistics for batches of texts.

Lines are split on line feeds, and words on ASCII whitespace.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm import ragged
from hirelake.llm.characters import PATTERNS, CharClass, code_points, kinds

REPEAT_WINDOW = 3

_SENTENCE_END = rf"""{PATTERNS[CharClass.STOP]}["')\]»”’]*\s*$"""


@dataclass(frozen=True)
class Counts:
    """Text statistics, stored as arrays with one entry per line or per document."""

    characters: np.ndarray
    words: np.ndarray
    new_words: np.ndarray
    repeat_words: np.ndarray
    filled_lines: np.ndarray
    duplicate_lines: np.ndarray
    finished_lines: np.ndarray

    @property
    def word_characters(self) -> np.ndarray:
        return self.characters.sum(axis=1) - self.characters[:, CharClass.SPACE]

    def summed(self, offsets: np.ndarray) -> "Counts":
        """Aggregate per-line counts into per-document totals."""
        return Counts(
            *(ragged.segment_sums(counts, offsets) for counts in vars(self).values())
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with columns in ``FEATURES`` order and values between 0 and about 2."""

        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        def compute_char_feature(char_class: CharClass) -> np.ndarray:
            return np.sqrt(
                safe_divide(self.characters[:, char_class], self.word_characters)
            )

        return np.column_stack(
            [
                np.log1p(self.words) / 8,
                1 / np.sqrt(1 + self.words),
                np.log1p(safe_divide(self.word_characters, self.words)) / 4,
                *map(
                    compute_char_feature,
                    (
                        CharClass.CAPITAL,
                        CharClass.DIGIT,
                        CharClass.SYMBOL,
                        CharClass.STOP,
                        CharClass.OTHER,
                    ),
                ),
                safe_divide(self.new_words, self.words),
                safe_divide(self.repeat_words, self.words),
                safe_divide(self.duplicate_lines, self.filled_lines),
                safe_divide(self.finished_lines, self.filled_lines),
            ]
        )


FEATURES = (
    *("length", "shortness", "word_length"),
    *("capitals", "digits", "symbols", "stops", "punctuation"),
    *("new_words", "repeat_words", "duplicate_lines", "finished_lines"),
)


def compute_line_stats(
    texts: pa.StringArray,
) -> tuple[Counts, pa.StringArray, np.ndarray]:
    """Return the per-line counts, the flattened lines, and each document's line offsets.

    ``new_words`` counts first occurrences of a word within a document. ``repeat_words`` counts words in a trigram
    that occurs more than once in the document; trigrams may span lines. ``filled_lines`` flags non-blank lines,
    ``duplicate_lines`` flags non-blank lines equal to an earlier line in the document, and ``finished_lines`` flags
    lines that end with terminal punctuation.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_offsets = ragged.offsets_from_sizes(lines_by_text.value_lengths().to_numpy())
    line_to_text = ragged.segment_ids(line_offsets)

    words_by_line = pc.ascii_split_whitespace(lines)
    is_word = pc.binary_length(words_by_line.flatten()).to_numpy() > 0
    word_to_line = words_by_line.value_parent_indices().to_numpy()[is_word]
    is_new, is_repeat = _flag_new_and_repeated_words(
        words_by_line.flatten().filter(is_word), line_to_text[word_to_line]
    )

    def count_per_line(line_indices: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, minlength=len(lines))

    char_codes, char_offsets = code_points(lines)
    bin_indices = (
        ragged.segment_ids(char_offsets) * len(CharClass) + kinds()[char_codes]
    )
    word_counts = count_per_line(word_to_line)
    counts = Counts(
        characters=np.bincount(
            bin_indices, minlength=len(lines) * len(CharClass)
        ).reshape(-1, len(CharClass)),
        words=word_counts,
        new_words=count_per_line(word_to_line[is_new]),
        repeat_words=count_per_line(word_to_line[is_repeat]),
        filled_lines=word_counts > 0,
        duplicate_lines=(word_counts > 0)
        & ~_is_first_occurrence(
            _factorize_pairs(line_to_text, ragged.factorize(lines)[0])
        ),
        finished_lines=pc.match_substring_regex(lines, _SENTENCE_END).to_numpy(
            zero_copy_only=False
        ),
    )
    return counts, lines, line_offsets


def _flag_new_and_repeated_words(
    words: pa.StringArray, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for first occurrences of words and for words in repeated n-grams, within each document."""
    word_ids, _ = ragged.factorize(words)
    ngram_ids = unigram_ids = _factorize_pairs(word_to_text, word_ids)
    for shift in range(1, REPEAT_WINDOW):
        ngram_ids = _factorize_pairs(ngram_ids[:-1], unigram_ids[shift:])
    # Unigram ids are never shared between documents, so an n-gram that crosses a document boundary is unique.
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeat = np.zeros(len(words), bool)
    is_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return _is_first_occurrence(unigram_ids), is_repeat


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair, in order of first appearance."""
    return ragged.factorize(first << 32 | second)[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of first occurrences. ``codes`` must be assigned in order of first appearance."""
    return codes > np.maximum.accumulate(np.append(-1, codes))[:-1]
