"""Tests for parsing and normalizing raw strings. The malformed values are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelake.functions.readings import (
    bit,
    flag,
    instant,
    number,
    small_whole_number,
    whole_number,
)
from hirelake.functions.text import folded_key, words
from hirelake.functions.variants import (
    field_text,
    non_null_field_names,
    parse_json_variant,
)
from tests.comparing import make_df, collect_tuples

UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "45,000",
    "1d",
    "0x1p3",
    "1\n",
    "\t1",
    ".",
    "1e",
    "١",
]

PARSER_CASES = {
    number: {
        "0.5": 0.5,
        " 18.5 ": 18.5,
        "1.7E+12": 1.7e12,
        "-.5": -0.5,
        "+3.": 3.0,
        "1e999": None,
        "1e-999": 0.0,
    },
    whole_number: {
        "812": 812,
        " 812.0 ": 812,
        "8.12E2": 812,
        "81200e-2": 812,
        "-0.0": 0,
        ".0": 0,
        "0e30": 0,
        "007": 7,
        "7.5": None,
        "1.000000000000000000000000000000000000000001": None,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e19": None,
        "1e-400": None,
        "1e99999999999": None,
    },
    small_whole_number: {"3.0": 3, "2147483647": 2**31 - 1, "2147483648": None},
    instant: {
        "1692750000123": datetime(2023, 8, 23, 0, 20, 0, 123_000),
        "1.69275E12": datetime(2023, 8, 23, 0, 20),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "-62135596800000": datetime(1, 1, 1),
        "-62135596800001": None,
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999_000),
        "253402300800000": None,
        "9223372036854775807": None,
        "0.5": None,
    },
    flag: {
        "1": True,
        " YES ": True,
        "t": True,
        "0": False,
        "No": False,
        "1.0": None,
        "maybe": None,
    },
    bit: {"1": True, "0": False, "1.0": None, " 1": None, "true": None},
}


def parse_all(spark, parser, texts) -> dict:
    return dict(
        collect_tuples(
            make_df(spark, [(text,) for text in texts], "text STRING").select(
                "text", parser("text")
            )
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reading", PARSER_CASES)
def test_parsers_return_typed_value_or_null(spark, set_conf, reading, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    expected = dict.fromkeys(UNPARSEABLE_VALUES) | PARSER_CASES[reading]
    assert parse_all(spark, reading, expected) == expected


def test_integer_parsing_matches_exact_arithmetic(spark):
    rng = random.Random(0)

    def random_digits() -> str:
        return "".join(rng.choices("0000159", k=rng.choice([1, 2, 3, 10, 19])))

    def parse_exact(text: str) -> int | None:
        numerator, denominator = Decimal(text).as_integer_ratio()
        return numerator if denominator == 1 and -(2**63) <= numerator < 2**63 else None

    texts = [
        f"{rng.choice('+- ')}{random_digits()}.{random_digits()}E{rng.randint(-20, 20)}"
        for _ in range(2000)
    ]
    assert parse_all(spark, whole_number, texts) == {
        text: parse_exact(text) for text in texts
    }


def test_key_normalization_trims_only_ascii_spaces(spark):
    expected = {" ÉTUDES ": "études", "\tA": "\ta", " ": " ", "  ": None, None: None}
    assert parse_all(spark, folded_key, expected) == expected


def test_tokenization_does_not_truncate_long_text(spark):
    expected = {
        "filler " * 20_000 + "Finale, 日本": ["filler", "finale", "日本"],
        None: [],
    }
    assert parse_all(spark, words, expected) == expected


def test_json_fields_are_extracted_as_strings(spark):
    expected = {
        '{"a": " x\\u00e9\\n"}': " xé\n",
        '{"a": ""}': "",
        '{"a": 3757940104}': "3757940104",
        '{"a": true}': "true",
        '{"b": {"a": 1}, "a": [1, 2]}\n': "[1,2]",
        '{"a": null}': None,
        '{"A": 1}': None,
        '{"a": 1} trailing': None,
        '{"a": 1}{"a": 2}': None,
        '{"a": 1': None,
        '[{"a": 1}]': None,
        "{'a': 1}": None,
    }
    df = make_df(spark, [(text,) for text in expected], "text STRING").withColumn(
        "data", parse_json_variant("text")
    )
    assert dict(collect_tuples(df.select("text", field_text("data", "a")))) == expected


def test_non_null_field_names_excludes_null_fields(spark):
    df = spark.range(1).select(
        F.parse_json(F.lit('{"b": 1, "a": "", "Z": [], "gone": null}')).alias("data")
    )
    assert collect_tuples(df.select(non_null_field_names("data"))) == [("Z,a,b",)]
