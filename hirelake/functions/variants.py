"""Strict JSON parsing into VARIANT values, and accessors for their top-level fields.

Spark's parsers stop after the first complete value and ignore trailing text. To detect it, the input is wrapped
in an array with a sentinel appended, and is valid only if the sentinel is parsed as the next element.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.evaluation import evaluate_once

_END_SENTINEL = "hirelake:end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches numeric fields that lose their original format in a VARIANT: an exponent, too many digits, or a trailing
# fractional zero. Short integers like 7.0 are excluded because every parser accepts them.
_REFORMATTED_NUMBER_PATTERN = (
    r":\s*+-?(?!\d{1,9}\.0\b)(?:[\d.]++[eE]|\d++\.\d*0\b|[\d.]{39})"
)
_NEXT_NUMBER_PATTERN = (
    r"""(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)"""
)


def parse_json_variant(column: str) -> Column:
    """Parse JSON text into a VARIANT. Malformed input is preserved in full as a VARIANT string."""
    col_ref = f"`{column}`"
    # Fast path for most rows: an object whose only closing brace is the last character has no trailing text.
    is_flat_object = f"startswith({col_ref}, '{{') AND substring_index({col_ref}, '}}', 1) || '}}' = {col_ref}"
    no_trailing_text = f"""get_json_object(concat('[', {col_ref}, ',"{_END_SENTINEL}"]'), '$[1]') = '{_END_SENTINEL}'"""
    parsed = f"CASE WHEN {is_flat_object} OR {no_trailing_text} THEN try_parse_json({col_ref}) END"
    return F.expr(f"coalesce({parsed}, cast({col_ref} AS VARIANT))")


def quote_json_numbers(column: str) -> Column:
    """Quote every number in the JSON text if a VARIANT would reformat any of them; otherwise return null."""
    return F.when(
        F.col(column).rlike(_REFORMATTED_NUMBER_PATTERN),
        F.regexp_replace(column, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    )


def with_array_elements(df: DataFrame, column: str) -> DataFrame:
    """Parse the JSON array in ``column`` into ``elements``, which is null if the input is not a valid array.

    Each element is a separate VARIANT, so the VARIANT size limit does not apply to the whole array. Elements are
    structs of the parsed value (``data``) and the matching element from :func:`quote_json_numbers` (``spelled``).
    """

    def parse_wrapped(text: Column | str) -> Column:
        wrapped = F.concat(F.lit("["), text, F.lit(f',["{_END_SENTINEL}"]]'))
        return F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)

    is_valid = F.expr(
        f"try_cast(get(get(_enclosed, 1), 0) AS STRING) = '{_END_SENTINEL}'"
    )
    quoted_elements = F.coalesce(
        F.get(parse_wrapped(quote_json_numbers(column)), 0), F.array()
    )
    elements = F.when(
        is_valid,
        F.arrays_zip(
            F.get("_enclosed", 0).alias("data"), quoted_elements.alias("spelled")
        ),
    )
    return (
        df.withColumn("_enclosed", evaluate_once(parse_wrapped(column)))
        .withColumn("elements", elements)
        .drop("_enclosed")
    )


def field_text(column: str, name: str) -> Column:
    """Extract a field as a string, serialising non-strings as JSON. Return null if it is missing or JSON null."""
    return F.try_variant_get(column, f"$.{name}", "string")


def raw_field_text(name: str) -> Column:
    """Like :func:`field_text` on a bronze row's ``data``, but preserve the source formatting of numbers."""
    raw_text = field_text("spelled", name)
    return F.coalesce(
        F.when(raw_text.rlike(r"^-?\d"), raw_text), field_text("data", name)
    )


def fields_as_map(column: str) -> Column:
    """Convert a VARIANT object to a map of its fields. Return null for any other value."""
    return F.try_variant_get(column, "$", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: string, number, boolean, null, array or object."""
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    type_map = F.expr(
        "map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def non_null_field_names(column: str) -> Column:
    """Return the sorted, comma-separated names of the fields that are not JSON null."""
    non_null = F.map_filter(
        fields_as_map(column),
        lambda _, value: value.isNotNull() & ~F.is_variant_null(value),
    )
    return F.concat_ws(",", F.sort_array(F.map_keys(non_null)))
