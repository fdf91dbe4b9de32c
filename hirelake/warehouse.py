"""Storage locations and SQL names of warehouse tables."""

import re

from pyspark.sql import SparkSession

from hirelake.feeds import FEEDS_BY_NAME, FEEDS, Feed
from hirelake.layers import gold
from hirelake.layers.bronze import BronzeTable
from hirelake.session import apply_query_settings
from hirelake.sources import filesystem
from hirelake.sources.scratch import create_scratch_folder
from hirelake.sources.tables import (
    KeyedTable,
    RevisionFolder,
    TableWithRejects,
    Table,
    open_table,
)

LAYERS = ("bronze", "silver", "gold")
AUXILIARY_LAYERS = ("audit", "quarantine", "incremental", "live")

# (layer, name) of every object built by a refresh.
OBJECTS = (
    *(("bronze", feed.name) for feed in FEEDS),
    *(("silver", feed.name) for feed in FEEDS),
    *(("gold", name) for name in gold.OBJECTS),
)


class Warehouse:
    """A set of tables stored at ``<path>/<layer>/<name>``. ``path`` defaults to a scratch folder.

    Their SQL names are ``<name>_<layer>.<table>`` (see :mod:`hirelake.catalog`); ``name`` defaults to the folder name.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, name: str | None = None
    ):
        apply_query_settings(spark)
        self.spark = spark
        self.path = filesystem.qualify_path(
            spark, path or create_scratch_folder(spark, "warehouse")
        )
        self.name = re.sub(
            r"[^a-z0-9]", "_", (name or self.path.rpartition("/")[2]).lower()
        )
        self.runs = RevisionFolder(spark, f"{self.path}/runs")

    def folder(self, layer: str, name: str) -> str:
        return f"{self.path}/{layer}/{name}"

    def bronze(self, feed: Feed) -> BronzeTable:
        return BronzeTable(self.spark, self.folder("bronze", feed.name), feed)

    def silver(self, name: str) -> TableWithRejects:
        return TableWithRejects(self.spark, self.folder("silver", name))

    def fact(self, name: str) -> KeyedTable:
        """Return a fact table whose rows are upserted by ``job_id``."""
        return KeyedTable(self.spark, self.folder("gold", name), ["job_id"])

    def table(self, layer: str, name: str) -> Table | BronzeTable:
        if layer == "bronze":
            return self.bronze(FEEDS_BY_NAME[name])
        if layer == "silver":
            return self.silver(name)
        return (
            self.fact(name)
            if layer == "gold"
            else open_table(self.spark, self.folder(layer, name))
        )

    def stored_tables(self) -> list[tuple[str, str]]:
        """List the (layer, name) of every committed table. Dimensions are excluded because they are views."""
        folders = filesystem.glob_paths(
            self.spark, self.path, f"{{{','.join(LAYERS + AUXILIARY_LAYERS)}}}/*"
        )
        committed = (
            folder.split("/")[-2:]
            for folder in folders
            if RevisionFolder(self.spark, folder).exists()
        )
        return [
            (layer, name) for layer, name in committed if name not in gold.DIMENSIONS
        ]

    def superseded_folders(self) -> list[str]:
        """List folders that neither the tables nor the last completed refresh need. Deletion is left to the owner."""
        published_versions = self.runs.notes()
        folders = []
        for table_path in filesystem.glob_paths(self.spark, self.path, "*/*"):
            qualified_name = ".".join(table_path.split("/")[-2:])
            folders += RevisionFolder(self.spark, table_path).superseded(
                keep=published_versions.get(qualified_name)
            )
        return folders

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def sql_name(self, layer: str, name: str) -> str:
        return f"`{self.namespace(layer)}`.{name}"
