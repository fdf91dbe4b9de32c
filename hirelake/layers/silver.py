"""Silver layer: type parsing, row validation and quarantine of unparseable cells.

Each table is defined once in ``TABLE_SPECS``. Its rows, rejected cells and row outcomes are all derived from that
spec using row-level transformations with no shuffle, so they work on both streaming and batch DataFrames.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import feeds
from hirelake.feeds import Feed
from hirelake.functions.evaluation import evaluate_once
from hirelake.functions.readings import (
    bit,
    flag,
    parse_id,
    instant,
    number,
    small_whole_number,
    whole_number,
)
from hirelake.functions.variants import raw_field_text

ColumnParser = Callable[[str], Column]

KEPT = "kept"
REJECTED_CELLS_SCHEMA = "table_name STRING, column_name STRING, record_id BIGINT, raw_value STRING, row_kept BOOLEAN"


@dataclass(frozen=True)
class TableSpec:
    """Bronze-to-silver transformation spec for a feed. All fields except ``renamed`` use source column names.

    Each rule maps a rejection reason to the SQL predicate a row must satisfy to be kept. ``text_rules`` apply to
    columns that remain strings and are pushed down to the scan. In ``value_rules``, ``x`` is a column's parsed value
    and ``raw_x`` is its raw string. ``keys`` maps each id that silver exposes as a string to its integer join key.
    """

    columns: Sequence[str]
    record_id: str
    readings: Mapping[str, ColumnParser] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)
    keys: Mapping[str, str] = field(default_factory=dict)
    text_rules: Mapping[str, str] = field(default_factory=dict)
    value_rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def rules(self) -> dict[str, str]:
        return {**self.text_rules, **self.value_rules}


_LIFETIME_COLUMNS = ("listed_time", "expiry", "closed_time")
_APPLICATION_COLUMNS = (
    "job_posting_url",
    "application_url",
    "application_type",
    "posting_domain",
    "skills_desc",
)

TABLE_SPECS = {
    feeds.JOB_POSTINGS: TableSpec(
        columns=[
            name
            for name in feeds.JOB_POSTINGS.columns
            if name not in _LIFETIME_COLUMNS + _APPLICATION_COLUMNS
        ],
        record_id="job_id",
        keys={"job_id": "job_key", "company_name": "company_key"},
        readings={
            "min_salary": number,
            "med_salary": number,
            "max_salary": number,
            "applies": whole_number,
            "views": whole_number,
            "original_listed_time": instant,
            "remote_allowed": bit,
            "sponsored": flag,
        },
        text_rules={
            "no_job_id": "job_id IS NOT NULL",
            "no_title": "title IS NOT NULL AND trim(title) != ''",
            "no_company": "company_name IS NOT NULL",
        },
        value_rules={
            "bad_min_salary": "raw_min_salary IS NULL OR min_salary > 0",
            "bad_max_salary": "raw_max_salary IS NULL OR max_salary > 0",
        },
    ),
    feeds.BENEFITS: TableSpec(
        columns=feeds.BENEFITS.columns,
        record_id="job_id",
        keys={"job_id": "job_key"},
        readings={"inferred": flag},
        renamed={"type": "benefit_type"},
        text_rules={"no_type": "type IS NOT NULL"},
    ),
    feeds.EMPLOYEE_COUNTS: TableSpec(
        columns=feeds.EMPLOYEE_COUNTS.columns,
        record_id="company_id",
        keys={"company_id": "company_key"},
        readings={
            "employee_count": whole_number,
            "follower_count": whole_number,
            "time_recorded": instant,
        },
        value_rules={
            "bad_employee_count": "employee_count >= 0",
            "bad_follower_count": "follower_count >= 0",
        },
    ),
    feeds.JOB_SKILLS: TableSpec(
        columns=feeds.JOB_SKILLS.columns, record_id="job_id", keys={"job_id": "job_key"}
    ),
    feeds.COMPANIES: TableSpec(
        columns="company_id name description company_size state country city zip_code address url".split(),
        record_id="company_id",
        readings={"company_id": whole_number, "company_size": small_whole_number},
        renamed={"name": "company_name"},
    ),
    feeds.COMPANY_INDUSTRIES: TableSpec(
        columns=["company_id", "industry"],
        record_id="company_id",
        readings={"company_id": whole_number},
    ),
    feeds.COMPANY_SPECIALITIES: TableSpec(
        columns=["company_id", "speciality"],
        record_id="company_id",
        readings={"company_id": whole_number},
    ),
    feeds.JOB_INDUSTRIES: TableSpec(
        columns=["job_id", "industry_id"],
        record_id="job_id",
        readings={"job_id": whole_number, "industry_id": whole_number},
    ),
}

# Feeds with at least one parsed column. Only these can produce rejected cells.
TYPED_FEEDS = tuple(feed for feed, spec in TABLE_SPECS.items() if spec.readings)


def clean_feed(
    feed: Feed, bronze_df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return a feed's silver rows plus any ``extra_columns``. Duplicates are kept and unparseable cells become null."""
    spec = TABLE_SPECS[feed]
    valid_df = _parse_columns(
        feed, bronze_df.filter(_passes_rules(spec.text_rules))
    ).filter(_passes_rules(spec.value_rules))
    return valid_df.select(*spec.columns, *extra_columns).withColumnsRenamed(
        dict(spec.renamed)
    )


def with_join_keys(feed: Feed, df: DataFrame) -> DataFrame:
    """Add ``job_key`` and ``company_key`` to silver rows if the feed defines them and they are missing."""
    return df.withColumns(
        {
            key: parse_id(name)
            for name, key in TABLE_SPECS[feed].keys.items()
            if key not in df.columns
        }
    )


def postings_with_lifetime(bronze_df: DataFrame) -> DataFrame:
    """Return the silver postings with the ``listed_time``, ``expiry`` and ``closed_time`` timestamps."""
    return clean_feed(
        feeds.JOB_POSTINGS,
        bronze_df,
        *(evaluate_once(instant(name)).alias(name) for name in _LIFETIME_COLUMNS),
    )


def get_row_outcomes(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Return each bronze row's ``outcome``: the name of the first rule it fails, or ``kept``."""
    failures = (
        f"if({condition}, NULL, '{reason}')"
        for reason, condition in TABLE_SPECS[feed].rules.items()
    )
    return _parse_columns(feed, bronze_df).select(
        F.coalesce(*map(F.expr, failures), F.lit(KEPT)).alias("outcome")
    )


def rejected_cells(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell that failed to parse, whether or not its source row passes validation."""
    return rejected_cells_from_audit(feed, with_audit_columns(feed, bronze_df))


def with_audit_columns(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Return every bronze row with its silver columns, join keys, ``row_kept`` flag and unparseable raw values.

    Persisting the result lets callers derive both the silver table and its quarantine while parsing the feed once.
    """
    spec = TABLE_SPECS[feed]
    audit_exprs = (
        f"if({name} IS NULL, raw_{name}, NULL) AS unreadable_{name}"
        for name in spec.readings
    )
    row_kept = _passes_rules(spec.rules).eqNullSafe(True).alias("row_kept")
    audit_df = _parse_columns(feed, bronze_df).select(
        *spec.columns, *map(F.expr, audit_exprs), row_kept
    )
    return with_join_keys(feed, audit_df).withColumnsRenamed(dict(spec.renamed))


def drop_audit_columns(feed: Feed, audit_df: DataFrame) -> DataFrame:
    """Drop the audit columns, leaving the silver columns and join keys."""
    return audit_df.drop(
        "row_kept", *(f"unreadable_{name}" for name in TABLE_SPECS[feed].readings)
    )


def rejected_cells_from_audit(feed: Feed, audit_df: DataFrame) -> DataFrame:
    spec = TABLE_SPECS[feed]
    # Filter only after unpivoting: a predicate over all parsed columns at once takes seconds to plan.
    stack_args = ", ".join(f"'{name}', unreadable_{name}" for name in spec.readings)
    id_column = spec.keys.get(spec.record_id, spec.record_id)
    return (
        audit_df.selectExpr(
            id_column,
            "row_kept",
            f"stack({len(spec.readings)}, {stack_args}) AS (column_name, raw_value)",
        )
        .filter(F.col("raw_value").isNotNull())
        .withColumns({"table_name": F.lit(feed.name), "record_id": F.col(id_column)})
        .select("table_name", "column_name", "record_id", "raw_value", "row_kept")
    )


def _passes_rules(rules: Mapping[str, str]) -> Column:
    return F.expr(
        " AND ".join(f"({condition})" for condition in rules.values()) or "true"
    )


def _parse_columns(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    spec = TABLE_SPECS[feed]
    if feed.is_json:
        bronze_df = bronze_df.withColumns(
            {name: raw_field_text(name) for name in spec.columns}
        )
    raw_exprs = (
        f"{name} AS raw_{name}"
        for name in dict.fromkeys([spec.record_id, *spec.readings])
    )
    parsed_columns = {
        name: evaluate_once(parser(name)) for name, parser in spec.readings.items()
    }
    return bronze_df.selectExpr("*", *raw_exprs).withColumns(parsed_columns)
