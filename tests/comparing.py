"""Helpers for comparing Spark results with expected rows or with reference SQL run in DuckDB."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake import definitions


def connect(export: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table in an export."""
    conn = duckdb.connect()
    for table in Path(export).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        conn.execute(
            f"CREATE VIEW \"{table.stem}\" AS SELECT * FROM read_parquet('{files}')"
        )
    return conn


def run_definition(name: str, export: str | Path) -> pa.Table:
    """Run a named SQL definition and return the result as an Arrow table."""
    with connect(export) as conn:
        return pa.table(conn.sql(definitions.build_sql(name)).arrow())


def query_definition(name: str, export: str | Path, query: str) -> list[tuple]:
    """Run ``query`` with the named definition available as a CTE, and return its rows."""
    with connect(export) as conn:
        return conn.sql(
            f"WITH {name} AS ({definitions.build_sql(name)}) {query}"
        ).fetchall()


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one built from a list, it needs no Python workers to be read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. For a DataFrame that has been collected, this is the executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows output by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_definition(df: DataFrame, name: str, export: str | Path) -> None:
    actual = df.toArrow()
    expected = run_definition(name, export)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, wanted {expected_schema}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
