"""The ``hirelake`` command-line interface."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hirelake.catalog import WarehouseCatalog
from hirelake.jobs import JOBS, Job
from hirelake.lake import WarehouseLake, open_lake
from hirelake.plans.maintenance import compact, withdraw
from hirelake.plans.refresh import build_inventory, refresh
from hirelake.session import build_session
from hirelake.streaming.bronze import start_bronze_load
from hirelake.streaming.common import await_all
from hirelake.streaming.live import start_live_tables
from hirelake.warehouse import LAYERS, OBJECTS, Warehouse

_POSITIONAL_ARG_HELP = {
    "warehouse": "the folder of the warehouse",
    "source": "the folder of a warehouse or of an export",
    "job": "a name from 'hirelake list'",
    "query": "a Spark SQL statement",
}
_OPTION_PARSERS = {int: int, float: float, Fraction: Fraction, bool: json.loads}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(arguments: argparse.Namespace) -> None:
    """List the jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _refresh(arguments: argparse.Namespace) -> None:
    """Load new staged files, then rebuild what depends on them. Run it again to resume after a failure."""
    warehouse = Warehouse(_get_or_create_session(), arguments.warehouse)
    options = {
        name: getattr(arguments, name)
        for name in ("export", "strict", "append", "rebuild", "stop_after")
    }
    refresh(warehouse, arguments.stage, **options)
    if not arguments.stop_after:
        build_inventory(warehouse).show(truncate=False)


def _watch(arguments: argparse.Namespace) -> None:
    """Load staged files into bronze as they arrive."""
    start = start_live_tables if arguments.live else start_bronze_load
    await_all(
        *start(
            Warehouse(_get_or_create_session(), arguments.warehouse),
            arguments.stage,
            arguments.every,
        )
    )


def _withdraw(arguments: argparse.Namespace) -> None:
    """Take the rows of faulty files out of bronze, silver and gold, and never load those files again."""
    withdraw(Warehouse(_get_or_create_session(), arguments.warehouse), arguments.files)


def _compact(arguments: argparse.Namespace) -> None:
    """Merge small data files, and list the folders that are no longer needed."""
    tables = [tuple(name.split(".", 1)) for name in arguments.tables] or None
    for folder in compact(
        Warehouse(_get_or_create_session(), arguments.warehouse),
        tables,
        arguments.file_mb << 20,
    ):
        print(folder)


def _run(arguments: argparse.Namespace) -> None:
    """Run one job."""
    if arguments.job not in JOBS:
        raise SystemExit(f"there is no job named {arguments.job}; see 'hirelake list'")
    job = JOBS[arguments.job]
    options = dict(_parse_option(job, option) for option in arguments.options)
    _output_result(
        job(_get_or_create_session(), arguments.source, **options), arguments
    )


def _sql(arguments: argparse.Namespace) -> None:
    """Run SQL over bronze_<feed>, silver_<feed>, the gold objects, and a warehouse's <folder>_<layer>.<table>."""
    spark = _get_or_create_session()
    lake = open_lake(spark, arguments.source)
    available_objects = (
        WarehouseCatalog(lake.warehouse).register_all()
        if isinstance(lake, WarehouseLake)
        else OBJECTS
    )
    incomplete_layers = {
        layer for layer, name in OBJECTS if (layer, name) not in available_objects
    }
    lake.create_views(
        tuple(layer for layer in LAYERS if layer not in incomplete_layers)
    )
    _output_result(spark.sql(arguments.query), arguments)


def _superseded(arguments: argparse.Namespace) -> None:
    """List the folders of a warehouse that no table needs any more. Nothing is removed."""
    for folder in Warehouse(
        _get_or_create_session(), arguments.warehouse
    ).superseded_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hirelake", description="A job-market lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional, help=_POSITIONAL_ARG_HELP[positional])
        return subparser

    add_command("list", _list)

    refresh_cmd = add_command("refresh", _refresh, "warehouse")
    refresh_cmd.add_argument(
        "--stage",
        help="the folder into which files are delivered; omit it while 'watch' is running",
    )
    refresh_cmd.add_argument(
        "--export", help="an export with earlier rows, which bronze takes in once"
    )
    refresh_cmd.add_argument(
        "--strict", action="store_true", help="fail on an unreadable cell"
    )
    refresh_cmd.add_argument(
        "--append",
        action="store_true",
        help="clean only new rows and correct the facts they affect",
    )
    refresh_cmd.add_argument(
        "--rebuild",
        action="store_true",
        help="rewrite silver and gold even without new files",
    )
    refresh_cmd.add_argument(
        "--stop-after", choices=LAYERS, help="leave the run unfinished after this layer"
    )

    watch_cmd = add_command("watch", _watch, "warehouse")
    watch_cmd.add_argument(
        "--stage", required=True, help="the folder into which files are delivered"
    )
    watch_cmd.add_argument(
        "--every", help='such as "5 minutes"; without it, load what has come and stop'
    )
    watch_cmd.add_argument(
        "--live",
        action="store_true",
        help="also keep the live tables; needs an earlier refresh",
    )

    run_cmd = add_command("run", _run, "job", "source")
    sql_cmd = add_command("sql", _sql, "source", "query")
    run_cmd.add_argument(
        "options", nargs="*", metavar="name=value", help="further arguments of the job"
    )
    for subparser in (run_cmd, sql_cmd):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new folder instead"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )

    withdraw_cmd = add_command("withdraw", _withdraw, "warehouse")
    withdraw_cmd.add_argument(
        "files", nargs="+", help="paths within the staging folder"
    )

    compact_cmd = add_command("compact", _compact, "warehouse")
    compact_cmd.add_argument(
        "tables", nargs="*", metavar="layer.table", help="by default all tables"
    )
    compact_cmd.add_argument(
        "--file-mb", type=int, default=128, help="the size to aim for"
    )

    add_command("superseded", _superseded, "warehouse")
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _parse_option(job: Job, option: str) -> tuple[str, Any]:
    """Parse ``name=value``, converting the value to the annotated type of the job's parameter."""
    name, _, value = option.partition("=")
    parameters = inspect.signature(job).parameters
    parameter = parameters.get(name) or parameters.get("options")
    if parameter is None or not value:
        valid_options = ", ".join(list(parameters)[2:]) or "none"
        raise SystemExit(
            f"{job.__name__} takes no option {option!r}; it has: {valid_options}"
        )
    try:
        return name, _OPTION_PARSERS.get(parameter.annotation, str)(value)
    except ValueError:
        raise SystemExit(
            f"{value!r} is not a valid {parameter.annotation.__name__} for {name}"
        ) from None


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        csv_options = {
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.save(
            arguments.output, arguments.format, "errorifexists", **csv_options
        )
    else:
        df.show(arguments.rows, truncate=80)
