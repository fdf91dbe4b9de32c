"""Text normalisation and tokenisation. Only U+0020 counts as a space; tabs and no-break spaces are content."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_text(text: Column | str) -> Column:
    """Trim and lower-case text."""
    return F.lower(F.trim(text))


def folded_key(text: Column | str) -> Column:
    """Normalise text for use as a join key. Blank values become null so that they never match."""
    return F.when(~is_blank(text), normalise_text(text))


def is_blank(text: Column | str) -> Column:
    """Return whether text is empty or only spaces, or null for null input."""
    return F.trim(text) == ""


def words(text: Column | str) -> Column:
    """Tokenise the full text, in any script, into distinct lower-case words. Null yields an empty array."""
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercase_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
