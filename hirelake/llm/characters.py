"""Unicode code point conversion and character classification."""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hirelake.llm import ragged


class CharClass(IntEnum):
    OTHER = 0
    SPACE = 1
    LETTER = 2
    CAPITAL = 3
    MARK = 4
    DIGIT = 5
    SYMBOL = 6
    STOP = 7


# Later patterns override earlier ones.
PATTERNS = {
    CharClass.SPACE: r"[\x20\x09-\x0D]",
    CharClass.LETTER: r"\p{L}",
    CharClass.CAPITAL: r"\p{Lu}",
    CharClass.MARK: r"\p{M}",
    CharClass.DIGIT: r"\p{N}",
    CharClass.SYMBOL: r"[#*$%&|<>]",
    CharClass.STOP: r"[.!?…。！？।؟]",
}


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the code points in ``texts`` and the offsets of each text."""
    utf8_data, _ = ragged.utf8_bytes(texts)
    codepoints = np.frombuffer(str(utf8_data.data, "utf-8").encode("utf-32-le"), "<u4")
    return codepoints, ragged.offsets_from_sizes(pc.utf8_length(texts).to_numpy())


@cache
def kinds() -> np.ndarray:
    """Return a lookup table from code point to :class:`CharClass`."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    lookup = np.full(len(all_chars), CharClass.OTHER, np.uint8)
    for char_class, pattern in PATTERNS.items():
        for match in regex.finditer(f"{pattern}+", all_chars):
            lookup[match.start() : match.end()] = char_class
    return lookup
