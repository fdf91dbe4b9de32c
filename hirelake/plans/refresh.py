"""Warehouse refresh: load staged files into bronze, then build silver and gold.

Every stored object records the run that wrote it and the revisions of its inputs. A run builds only the objects
whose inputs have changed, so rerunning an interrupted job resumes it. Feeds are processed independently, and gold
waits only for the three feeds it depends on.
"""

import logging
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.catalog import WarehouseCatalog
from hirelake.feeds import COMPANIES, FEEDS, JOB_INDUSTRIES, JOB_POSTINGS, Feed
from hirelake.functions.readings import whole_number
from hirelake.lake import WarehouseLake
from hirelake.layers import gold
from hirelake.operators.frames import union_all
from hirelake.plans.corrections import INPUTS, recompute_affected_facts
from hirelake.plans.load import materialize_listing, write_load_history
from hirelake.plans.publish import write_silver
from hirelake.session import map_in_parallel, run_in_parallel
from hirelake.sources.export import read_feed
from hirelake.sources.replay import replay_stage, staging_folder
from hirelake.sources.tables import FULL, Table
from hirelake.warehouse import LAYERS, OBJECTS, Warehouse

_GOLD_FEEDS = (JOB_POSTINGS, COMPANIES, JOB_INDUSTRIES)
_OUTPUT_FACT_COLUMNS = """
    fact_name job_id industry_id company_name job_title min_salary med_salary max_salary views original_listed_time
    company_id company_size_label country city
""".split()

_log = logging.getLogger(__name__)


def warehouse_full_refresh(
    spark: SparkSession,
    source: str,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load new staged files, rebuild silver and gold, and return the row count of every stored object.

    Bronze is seeded from the export in ``source``, whose archived files are loaded unless a ``stage`` is given.
    """
    warehouse = Warehouse(spark, target)
    refresh(warehouse, stage or staging_folder(spark, source), export=source)
    return row_counts(warehouse).drop("sql_name")


def warehouse_incremental_refresh(
    spark: SparkSession,
    source: str,
    stage: str | None = None,
    target: str | None = None,
    waves: int = 2,
) -> DataFrame:
    """Incrementally refresh both fact tables from new loads, and return the main columns of all their rows.

    The warehouse is seeded from the export in ``source``. Unless a ``stage`` is given, the export's archived files
    are then replayed in ``waves`` batches, each followed by a refresh that only appends and upserts.
    """
    warehouse = Warehouse(spark, target)
    refresh(warehouse, export=source, append=True)
    for folder in [stage] if stage else replay_stage(spark, source, waves):
        refresh(warehouse, folder, append=True)
    postings, links = (
        warehouse.fact(name).read().withColumn("fact_name", F.lit(name))
        for name in gold.FACTS
    )
    return union_all(
        [postings.withColumn("job_id", whole_number("job_id")), links]
    ).select(*_OUTPUT_FACT_COLUMNS)


def warehouse_resume_after_stop(
    spark: SparkSession,
    source: str,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Simulate a recovery: stop a refresh after silver, restart it, and report which run wrote each object."""
    stage = stage or staging_folder(spark, source)
    stopped = Warehouse(spark, target)
    refresh(stopped, stage, export=source, stop_after="silver")
    restarted = Warehouse(spark, stopped.path)
    refresh(restarted, stage, export=source)
    return build_inventory(restarted)


def refresh(
    warehouse: Warehouse,
    stage: str | None = None,
    *,
    export: str | None = None,
    strict: bool = False,
    append: bool = False,
    rebuild: bool = False,
    stop_after: str | None = None,
) -> None:
    """Load new files from ``stage`` and update silver and gold. Omit ``stage`` while a stream is loading bronze.

    ``export`` contains historical rows, used once to seed bronze. ``strict`` fails on an unparseable cell.
    ``append`` cleans only the new bronze rows, appends them to silver, and upserts only the affected facts.
    It rewrites no existing files and produces the same rows as a full refresh.
    ``rebuild`` rewrites silver and gold even if bronze is unchanged, as needed after transformation rules change.
    ``stop_after`` stops after the given layer, leaving the run incomplete.
    """
    if stop_after not in (None, *LAYERS):
        raise ValueError(f"stop_after must be one of {', '.join(LAYERS)}")
    run = _RefreshRun(warehouse, rebuild, append)
    listing = materialize_listing(warehouse.spark, stage) if stage else None

    def refresh_feed(feed: Feed) -> None:
        run.load_bronze(feed, export, stage, listing)
        if stop_after != "bronze":
            run.build_silver(feed, strict)

    def refresh_gold() -> None:
        map_in_parallel(warehouse.spark, refresh_feed, _GOLD_FEEDS)
        if stop_after in (None, "gold"):
            run.build_gold()

    other_feeds = [feed for feed in FEEDS if feed not in _GOLD_FEEDS]
    run_in_parallel(
        warehouse.spark,
        refresh_gold,
        lambda: map_in_parallel(warehouse.spark, refresh_feed, other_feeds),
    )
    if stage:
        write_load_history(warehouse, listing)
    if not stop_after:
        run.finish()


def row_counts(
    warehouse: Warehouse, objects: Iterable[tuple[str, str]] = OBJECTS
) -> DataFrame:
    """Return each object's ``sql_name`` and row count, queried through the catalog."""

    def build_count_query(layer: str, name: str) -> str:
        sql_name = warehouse.sql_name(layer, name)
        labels = (
            f"'{layer}' AS layer, '{name}' AS object_name, '{sql_name}' AS sql_name"
        )
        return f"SELECT {labels}, count(*) AS row_count FROM {sql_name}"

    return warehouse.spark.sql(
        " UNION ALL ".join(build_count_query(*ref) for ref in objects)
    )


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each object's row count, queried through the catalog, and the number of the run that last wrote it."""
    runs = {
        warehouse.sql_name(*ref): warehouse.table(*ref).notes().get("run")
        for ref in OBJECTS
    }
    run_map = F.create_map(*(F.lit(part) for entry in runs.items() for part in entry))
    return (
        row_counts(warehouse)
        .withColumn("finished_in_run", run_map[F.col("sql_name")].cast("int"))
        .drop("sql_name")
    )


class _RefreshRun:
    def __init__(self, warehouse: Warehouse, rebuild: bool, append: bool):
        self.warehouse = warehouse
        self.catalog = WarehouseCatalog(warehouse)
        self.catalog.create_namespaces()
        self.may_append = append and not rebuild
        # A rebuild reuses only output written since the last completed run, i.e. by its own earlier attempts.
        self.first_trusted_run = warehouse.runs.latest() + 1 if rebuild else 0
        self.revision = warehouse.runs.begin(FULL)

    def load_bronze(
        self,
        feed: Feed,
        export: str | None,
        stage: str | None,
        listing: DataFrame | None,
    ) -> None:
        table = self.warehouse.bronze(feed)
        run_number = self.revision.number
        if export:
            table.seed(read_feed(self.warehouse.spark, export, feed), run=run_number)
        if stage:
            table.load(stage, listing, run=run_number)
        else:
            table.create(run=run_number)

    def build_silver(self, feed: Feed, strict: bool) -> None:
        name = f"silver.{feed.name}"
        source = f"bronze.{feed.name}"
        base_revision = self._table(name).latest()
        if metadata := self._notes_if_stale(name, source):
            applied = self._inputs_to_build_on(name)
            df = self.warehouse.bronze(feed).rows(
                after=applied.get(source, 0), as_of=metadata["inputs"][source]
            )
            write_silver(
                self.warehouse,
                feed,
                df,
                strict=strict,
                append=bool(applied),
                seen=base_revision,
                **metadata,
            )

    def build_gold(self) -> None:
        for fact, inputs in INPUTS.items():
            table = self.warehouse.fact(fact)
            lake = WarehouseLake(self.warehouse, {})
            base_revision = table.latest()
            if metadata := self._notes_if_stale(f"gold.{fact}", *inputs):
                if applied := self._inputs_to_build_on(f"gold.{fact}"):
                    input_deltas = (
                        self._table(source).read_after(applied[source])
                        for source in inputs
                    )
                    table.upsert(
                        recompute_affected_facts(lake, fact, *input_deltas),
                        base_revision,
                        **metadata,
                    )
                else:
                    table.replace(lake.derive(fact), **metadata)
        for name, dimension in gold.DIMENSIONS.items():
            if metadata := self._notes_if_stale(
                f"gold.{name}", f"silver.{dimension.source.name}"
            ):
                view = self.warehouse.table("gold", name)
                view.finish(view.begin(FULL), **metadata)

    def finish(self) -> None:
        """Publish the new revisions to the SQL catalog and all other readers."""
        tables = [
            (layer, name) for layer, name in OBJECTS if name not in gold.DIMENSIONS
        ]
        map_in_parallel(
            self.warehouse.spark, lambda ref: self.catalog.register_table(*ref), tables
        )
        map_in_parallel(
            self.warehouse.spark, self.catalog.register_dimension, gold.DIMENSIONS
        )
        revisions = {
            f"{layer}.{name}": self.warehouse.table(layer, name).latest()
            for layer, name in OBJECTS
        }
        self.warehouse.runs.finish(self.revision, **revisions)

    def _inputs_to_build_on(self, name: str) -> dict[str, int]:
        """Return an object's applied input versions if it can be updated incrementally, otherwise an empty dict."""
        metadata = self._table(name).notes() if self.may_append else {}
        applied = metadata.get("inputs", {}) if "version" in metadata else {}
        is_append_only = all(
            self._table(source).only_grew_since(version)
            for source, version in applied.items()
        )
        return applied if is_append_only else {}

    def _notes_if_stale(self, name: str, *inputs: str) -> dict[str, Any] | None:
        """Return the commit metadata for a new build of an object, or None if it is up to date."""
        revisions = {source: self._table(source).version() for source in inputs}
        metadata = self._table(name).notes()
        if (
            metadata.get("inputs") == revisions
            and metadata["run"] >= self.first_trusted_run
        ):
            _log.info("%s is up to date", name)
            return None
        return {"run": self.revision.number, "inputs": revisions}

    def _table(self, name: str) -> Table:
        return self.warehouse.table(*name.split("."))
