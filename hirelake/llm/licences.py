"""Sentence-based licence detection (German, Manabe and Inoue, 2010).

Text is split into sentences, each sentence is normalised and mapped to the identifier of a known licence sentence,
and the sequence of identifiers is matched against ordered rules. Merely mentioning a licence therefore does not
produce a match, and licences that share sentences are distinguished by their additional sentences.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hirelake.llm.batches import Columns, annotate
from hirelake.llm.licence_catalogue import (
    CATEGORIES,
    DEFAULT_CATALOGUE,
    Catalogue,
    LicenceRule,
)

NO_LICENCE = "none"

# Sentence boundaries: terminal punctuation (except after an initial or a common abbreviation), a colon that
# introduces a list, or a blank line.
_SENTENCE_END = re.compile(
    r"(?i)[.!?](?<!\b(?-i:[A-Zv])\.)(?<!\b(?:inc|ltd|ver)\.)[\"')]*(?=\s|$)"
    r"|:(?:(?=[ \t]*\r?\n)|(?<=conditions:)|(?<= met:))"
    r"|\n[ \t#*/;>-]*\r?(?=\n)"
)
_LINE = re.compile(r"\S(?:[^\n]*\S)?")
_WORD = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
_MAX_WRAPPED_LINES = 12
_SCAN_RESULT_SCHEMA = """licences ARRAY<STRING>, licence_category STRING, licence_sentences ARRAY<STRING>,
    licence_spans ARRAY<STRUCT<licence STRING, category STRING, start BIGINT, end BIGINT>>"""


class Sentence(NamedTuple):
    """A sentence span. ``identifier`` is None if the sentence is not in the catalogue."""

    identifier: str | None
    start: int
    end: int


class LicenceMatch(NamedTuple):
    licence: str
    category: str
    start: int
    end: int


def scan_licences(
    documents: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE, max_gap: int = 1
) -> DataFrame:
    """Annotate each document with the licences detected in its full ``text``.

    ``licences`` lists the licence names, ``licence_spans`` gives their locations as zero-based, end-exclusive code
    point offsets, and ``licence_sentences`` lists the recognised sentences in order, even if they match no rule.
    ``licence_category`` is the most restrictive category found, or ``none``. Up to ``max_gap`` unknown sentences are
    allowed between consecutive sentences of a rule. If several rules match at a sentence, the first in the catalogue
    takes precedence.

    Null or empty text yields no matches. Rows are scanned independently, so duplicates are preserved and empty input
    gives empty output. Existing columns are preserved unless an output column has the same name.
    """
    scanner = LicenceScanner(catalogue, max_gap)

    def scan_text(text: str) -> tuple:
        sentences = list(scanner.sentences(text))
        matches = scanner.findings(sentences)
        category = max(
            (match.category for match in matches),
            key=CATEGORIES.index,
            default=NO_LICENCE,
        )
        sentence_ids = [
            sentence.identifier for sentence in sentences if sentence.identifier
        ]
        return (
            sorted({match.licence for match in matches}),
            category,
            sentence_ids,
            matches,
        )

    def scan_batch(texts: pa.StringArray) -> Columns:
        candidate_texts = pc.if_else(
            pc.match_substring_regex(texts, scanner.keyword.pattern), texts, ""
        )
        return [
            list(column) for column in zip(*map(scan_text, candidate_texts.to_pylist()))
        ]

    return annotate(documents, scan_batch, _SCAN_RESULT_SCHEMA)


def normalise_sentence(sentence: str) -> str:
    """Lowercase a sentence, normalise "licence" to US spelling, and strip punctuation and comment markers."""
    normalised = (
        unicodedata.normalize("NFC", sentence)
        .lower()
        .replace("©", " copyright ")
        .replace("licenc", "licens")
    )
    return " ".join(_WORD.findall(re.sub(r"(?<=\d)\+", " or later", normalised)))


class LicenceScanner:
    def __init__(self, catalogue: Catalogue, max_gap: int):
        self.keyword = re.compile(
            rf"(?i)(?:^|[^a-z])(?:{'|'.join(map(re.escape, catalogue.keywords))})"
        )
        self._identifiers = list(catalogue.sentences)
        self._patterns = "|".join(
            f"(?:{pattern})()" for pattern in catalogue.sentences.values()
        )
        self._max_gap = max_gap
        self._rules: dict[str, list[LicenceRule]] = {}
        for rule in catalogue.rules:
            self._rules.setdefault(rule.sentences[0], []).append(rule)

    def sentences(self, text: str) -> Iterator[Sentence]:
        """Split text into sentences, skipping fragments without letters, such as list numbers."""
        start = 0
        for end in (
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ):
            if self.keyword.search(text[start:end]):
                yield from self._sentences_in_lines(
                    text, [line.span() for line in _LINE.finditer(text, start, end)]
                )
            elif any(map(str.isalpha, text[start:end])):
                yield Sentence(None, start, end)
            start = end

    def findings(self, sentences: list[Sentence]) -> list[LicenceMatch]:
        """Return non-overlapping rule matches, scanning from left to right."""
        matches, index = [], 0
        while index < len(sentences):
            for rule in self._rules.get(sentences[index].identifier, ()):
                if (last := self._last_sentence(rule, sentences, index)) is not None:
                    matches.append(
                        LicenceMatch(
                            rule.licence,
                            rule.category,
                            sentences[index].start,
                            sentences[last].end,
                        )
                    )
                    index = last
                    break
            index += 1
        return matches

    def _sentences_in_lines(
        self, text: str, line_spans: list[tuple[int, int]]
    ) -> Iterator[Sentence]:
        """Group lines into sentences, where a line break may either wrap a sentence or end an unpunctuated one.

        Prefer the longest catalogue match, unless it yields the same identifier without its first line.
        """
        normalised = [normalise_sentence(text[start:end]) for start, end in line_spans]
        has_keyword = [
            bool(self.keyword.search(text[start:end])) for start, end in line_spans
        ]
        first = 0
        while first < len(line_spans):
            stops = range(min(first + _MAX_WRAPPED_LINES, len(line_spans)), first, -1)
            if first == 0 and len(line_spans) > _MAX_WRAPPED_LINES:
                stops = [len(line_spans), *stops]
            candidates = (
                (self._identify(normalised[first:stop]), stop)
                for stop in stops
                if any(has_keyword[first:stop])
            )
            identifier, stop = next(
                (candidate for candidate in candidates if candidate[0]),
                (None, first + 1),
            )
            if (
                identifier
                and self._identify(normalised[first + 1 : stop]) == identifier
            ):
                identifier, stop = (
                    self._identify(normalised[first : first + 1]),
                    first + 1,
                )
            if any(normalised[first:stop]):
                yield Sentence(
                    identifier, line_spans[first][0], line_spans[stop - 1][1]
                )
            first = stop

    def _identify(self, lines: list[str]) -> str | None:
        match = _compile_patterns(self._patterns).fullmatch(
            " ".join(filter(None, lines))
        )
        return self._identifiers[match.lastindex - 1] if match else None

    def _last_sentence(
        self, rule: LicenceRule, sentences: list[Sentence], index: int
    ) -> int | None:
        """Return the index of the last sentence of a rule match starting at ``index``, or None if there is no match."""
        for expected_id in rule.sentences[1:]:
            lookahead = range(index + 1, min(index + self._max_gap + 2, len(sentences)))
            index = next((i for i in lookahead if sentences[i].identifier), None)
            if index is None or sentences[index].identifier != expected_id:
                return None
        return index


@lru_cache(maxsize=1)
def _compile_patterns(patterns: str) -> re.Pattern:
    return re.compile(patterns)
