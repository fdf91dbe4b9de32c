"""Parsers from raw strings to typed values. Each takes a column name and returns null for invalid input.

A plain cast is not enough: it accepts ``NaN``, ``1d`` and ``0x1p3`` as numbers, rejects ``812.0`` as an id, and
fails or truncates depending on ANSI mode. These parsers validate the format first and are independent of both
ANSI mode and the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.evaluation import evaluate_once

_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_PLAIN_INTEGER_PATTERN = r"^ *[+-]?\d+(?:\.0*)? *\z"
_TRUE_PATTERN = r"(?i)^ *(1|true|t|yes|y) *\z"
_FALSE_PATTERN = r"(?i)^ *(0|false|f|no|n) *\z"

# The first and last millisecond of the years 1 to 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def number(column: str) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent, ignoring surrounding spaces."""
    value = f"try_cast(`{column}` AS DOUBLE)"
    is_finite = (
        f"`{column}` RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('infinity')"
    )
    # Adding zero normalises -0.0 to 0.0, so that equal numbers have equal hashes.
    return F.expr(f"CASE WHEN {is_finite} THEN {value} + 0D END")


def whole_number(column: str) -> Column:
    """Parse a 64-bit integer. Accepts ``812``, ``812.0`` and ``8.12E2``, but not ``7.5``."""
    return F.expr(_parse_integer_sql(column))


def parse_id(column: str) -> Column:
    """Parse an integer id once per row, for use in a projection that is later filtered or joined on."""
    return evaluate_once(whole_number(column))


def small_whole_number(column: str) -> Column:
    """Parse a 32-bit integer."""
    return whole_number(column).try_cast("int")


def instant(column: str) -> Column:
    """Parse integer epoch milliseconds as a TIMESTAMP_NTZ in UTC, limited to the years 1 to 9999."""
    millis = _parse_integer_sql(column)
    return F.expr(
        f"""CASE WHEN {millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}
            THEN TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.001' SECOND * {millis} END"""
    )


def flag(column: str) -> Column:
    """Parse ``1 true t yes y`` or ``0 false f no n`` as a boolean, ignoring case and surrounding spaces."""
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{_FALSE_PATTERN}' THEN false WHEN `{column}` RLIKE r'{_TRUE_PATTERN}' THEN true END"
    )


def bit(column: str) -> Column:
    """Parse exactly ``1`` or ``0`` as a boolean."""
    return F.expr(f"CASE WHEN `{column}` IN ('0', '1') THEN `{column}` = '1' END")


def _parse_integer_sql(column: str) -> str:
    """Build SQL that parses a BIGINT. Nearly all values take the fast path of one regex match and one cast.

    The fallback avoids floating point, which would make ids above 2^53 collide. A number is an integer if its
    last non-zero digit precedes the decimal point after applying the exponent.
    """
    col_ref = f"`{column}`"
    last_nonzero_pos = (
        rf"length(trim(TRAILING '0' FROM regexp_replace({col_ref}, r'[eE].*|\D', '')))"
    )
    decimal_pos = rf"length(regexp_extract({col_ref}, r'^[ +-]*(\d*)'))"
    exponent = f"coalesce(try_cast(regexp_extract({col_ref}, '[eE](.+)') AS INT), 0L)"
    return f"""CASE
        WHEN {col_ref} RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN try_cast(substring_index({col_ref}, '.', 1) AS BIGINT)
        WHEN {col_ref} RLIKE r'{_NUMBER_PATTERN}' AND {last_nonzero_pos} <= greatest({decimal_pos} + {exponent}, 0)
        THEN try_cast(try_cast({col_ref} AS DECIMAL(19, 0)) AS BIGINT) END"""
