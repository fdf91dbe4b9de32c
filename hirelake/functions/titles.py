"""Parse free-text job titles into candidate occupation phrases."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title keywords for each seniority level.
SENIORITY_WORDS = {
    "intern": "intern|internship|trainee|apprentice",
    "lead": "lead|principal",
    "senior": "senior|sr|snr|iii|iv",
    "mid": "ii",
    "junior": "junior|jr|jnr|graduate|entry level",
}

# Keywords for working hours, contract type, work location, urgency and gender.
_WORK_CONDITIONS_PATTERN = (
    "(?:day|night|evening|weekend|early|late|1st|2nd|3rd) shifts?|days|nights|evenings|weekends|overnight"
    "|full time|part time|fixed term|temporary|seasonal|remote|hybrid|on site|urgent|start now|m [fw](?: [dx])?"
)

# Variants of "head of", including the comma or "of" before the department.
_HEAD_OF_PATTERN = (
    r"(?U)\b(?:(?:vice\s+president|[se]?vp|director)(?:\s*,|\s+of\b)|head\s+of\b)"
)

# Bracketed or quoted text, and phrase separators: a spaced dash or slash, other punctuation, or a vacancy number.
_BRACKETED_OR_QUOTED_PATTERN = r"""\([^()]*\)|\[[^\[\]]*\]|"[^"]*"|“[^”]*”"""
_SEPARATOR_PATTERN = r"""(?U)\s[-/]\s|[–—|,:;()\[\]"“”]|#\d+"""

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def extract_title_phrases(title: Column | str) -> Column:
    """Split a full title into distinct normalised phrases, removing seniority and work-condition keywords.

    Bracketed phrases come last. A title made up only of such keywords, like "Intern", is kept as a single phrase.
    """
    text = F.regexp_replace(F.lower(title), _HEAD_OF_PATTERN, "head of ")
    bracketed = F.regexp_extract_all(text, F.lit(_BRACKETED_OR_QUOTED_PATTERN), 0)
    phrases = F.split(
        F.concat_ws(
            "|", F.regexp_replace(text, _BRACKETED_OR_QUOTED_PATTERN, " "), bracketed
        ),
        _SEPARATOR_PATTERN,
    )
    # At the end of a phrase, "lead" and "principal" are the occupation itself, e.g. team lead or school principal.
    seniority_pattern = (
        rf"(?!(?:{SENIORITY_WORDS['lead']})$)(?:{'|'.join(SENIORITY_WORDS.values())})"
    )

    def clean_phrase(phrase: Column) -> Column:
        return _collapse_spaces(
            F.regexp_replace(
                _strip_accents_and_punctuation(phrase),
                rf"(?U)\b(?:{seniority_pattern}|{_WORK_CONDITIONS_PATTERN})\b",
                " ",
            )
        )

    cleaned_phrases = F.array_distinct(
        F.array_remove(F.transform(phrases, clean_phrase), "")
    )
    return F.when(F.size(cleaned_phrases) > 0, cleaned_phrases).otherwise(
        F.array(_strip_accents_and_punctuation(text))
    )


def seniority(title: Column | str) -> Column:
    """Extract the seniority level from a title, or null if it has none."""
    levels = SENIORITY_WORDS.items()
    return F.coalesce(
        *(
            F.when(F.regexp_like(title, F.lit(rf"(?iU)\b(?:{pattern})\b")), level)
            for level, pattern in levels
        )
    )


def _strip_accents_and_punctuation(lowercase_text: Column) -> Column:
    unaccented = F.regexp_replace(
        F.translate(lowercase_text, _ACCENTED, _UNACCENTED), r"[\x{300}-\x{36f}]", ""
    )
    return _collapse_spaces(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}+#&]", " "))


def _collapse_spaces(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, " +", " "))
