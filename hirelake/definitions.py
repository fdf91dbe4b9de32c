"""Reference SQL for validating job results against a second engine (DuckDB).

Statements live in the ``sql`` folders next to the jobs, one file per result, and favour clarity over scalability.
A statement can query the raw tables and, by file name, any other statement. Placeholders like ``{whole_number x}``
expand to the macros below, and ``{include name}`` inlines another statement.
"""

import re
from functools import cache
from pathlib import Path

_IS_NUMBER = r"regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
_DECIMAL = "TRY_CAST(trim(@, ' ') AS DECIMAL(38, 18))"
_INTEGER = f"CASE WHEN {_IS_NUMBER} AND {_DECIMAL} % 1 = 0 THEN TRY_CAST({_DECIMAL} AS BIGINT) END"
_NORMALISED_TEXT = "lower(trim(@, ' '))"
_JSON_FIELD = "json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.@')"

_SQL_MACROS = {
    "number": f"CASE WHEN {_IS_NUMBER} AND isfinite(TRY_CAST(@ AS DOUBLE)) THEN TRY_CAST(@ AS DOUBLE) END",
    "whole_number": _INTEGER,
    "instant": f"""epoch_ms(
        CASE WHEN {_INTEGER} BETWEEN -62135596800000 AND 253402300799999 THEN {_INTEGER} END)""",
    "flag": f"""CASE WHEN {_NORMALISED_TEXT} IN ('1', 'true', 't', 'yes', 'y') THEN true
        WHEN {_NORMALISED_TEXT} IN ('0', 'false', 'f', 'no', 'n') THEN false END""",
    "folded": _NORMALISED_TEXT,
    "field": _JSON_FIELD,
    "whole_field": _INTEGER.replace("@", _JSON_FIELD),
    "null_counts": "[count(*), count(@), count(CASE WHEN trim(@::VARCHAR, ' ') = '' THEN 1 END)]",
}


def names() -> set[str]:
    return set(_load_statements())


def build_sql(name: str) -> str:
    """Build a self-contained query over the raw tables, with the statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_expand_macros(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _expand_macros(name: str) -> str:
    def expand_match(match: re.Match) -> str:
        macro, argument = match.groups()
        return (
            _expand_macros(argument)
            if macro == "include"
            else _SQL_MACROS[macro].replace("@", argument)
        )

    return re.sub(r"\{(\w+) ([^{}]+)\}", expand_match, _load_statements()[name])


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by its own name."""
    source_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _expand_macros(name))
    deps = [
        dep
        for table in source_tables
        if table in _load_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*deps, name]))
