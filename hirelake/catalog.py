"""Register warehouse tables in the Spark catalog as ``<warehouse>_<layer>.<table>``.

Entries are views or external tables, so creating, replacing or dropping one never modifies the underlying data.
"""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hirelake.feeds import FEEDS_BY_NAME, FEEDS
from hirelake.layers import gold
from hirelake.layers.bronze import REJECTS_SCHEMA, BronzeTable
from hirelake.layers.silver import REJECTED_CELLS_SCHEMA
from hirelake.session import map_in_parallel
from hirelake.sources import filesystem
from hirelake.warehouse import LAYERS, Warehouse


def query_warehouse(spark: SparkSession, path: str, statement: str) -> DataFrame:
    """Register the warehouse at ``path`` in the session catalog and run a SQL statement against it."""
    WarehouseCatalog(Warehouse(spark, path)).register_all()
    return spark.sql(statement)


class WarehouseCatalog:
    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def create_namespaces(self, layers: Iterable[str] = LAYERS) -> None:
        for layer in layers:
            namespace = self.warehouse.namespace(layer)
            location = _quote_sql_string(f"{self.warehouse.path}/{layer}")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {location}"
            )
            if not self._owns_namespace(layer):
                raise ValueError(
                    f"namespace {namespace} lies elsewhere; give this warehouse another name"
                )

    def register_all(self) -> list[tuple[str, str]]:
        """Register every stored table at its latest revision and return the layer and name of each entry.

        Also registers the dimension views, plus ``audit.rejected_records`` and ``audit.rejected_cells``,
        which union the quarantined data of all feeds.
        """
        tables = self.warehouse.stored_tables()
        self.create_namespaces({*LAYERS, "audit", *(layer for layer, _ in tables)})
        map_in_parallel(
            self.spark, lambda table_key: self.register_table(*table_key), tables
        )
        dimensions = [
            name
            for name, view in gold.DIMENSIONS.items()
            if ("silver", view.source.name) in tables
        ]
        for name in dimensions:
            self.register_dimension(name)
        self._register_quarantines(
            [
                name
                for layer, name in tables
                if layer == "quarantine" and name in FEEDS_BY_NAME
            ]
        )
        views = [
            ("audit", "rejected_records"),
            ("audit", "rejected_cells"),
            *(("gold", name) for name in dimensions),
        ]
        return tables + views

    def register_table(self, layer: str, name: str) -> None:
        """Point the catalog entry at the committed revisions, switching all readers over at once."""
        table = self.warehouse.table(layer, name)
        sql_name = self.warehouse.sql_name(layer, name)
        if isinstance(table, BronzeTable):
            self._define_files(sql_name, table.schema, table.part_folders("rows"))
        elif query := table.query():
            self._define_view(sql_name, query)
        else:
            self._define_table(
                sql_name,
                table.read().schema.toDDL(),
                table.location(),
                table.file_format,
            )

    def update_registration(self, layer: str, name: str) -> None:
        """Update an existing catalog entry after a write, so that it and its dependent views see the new data."""
        if self.knows(layer, name):
            self.register_table(layer, name)

    def register_dimension(self, name: str) -> None:
        """Create a gold dimension view over its registered silver table."""
        dimension = gold.DIMENSIONS[name]
        sql_name = self.warehouse.sql_name
        query = f"SELECT {', '.join(dimension.columns)} FROM {sql_name('silver', dimension.source.name)}"
        self._define_view(sql_name("gold", name), query)

    def knows(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(
            self.warehouse.sql_name(layer, name)
        ) and self._owns_namespace(layer)

    def _register_quarantines(self, feed_names: list[str]) -> None:
        sql_name = self.warehouse.sql_name
        folders = [
            folder
            for feed in FEEDS
            for folder in self.warehouse.bronze(feed).part_folders("rejects")
        ]
        self._define_files(
            sql_name("audit", "rejected_records"), REJECTS_SCHEMA, folders
        )
        union_sql = " UNION ALL ".join(
            f"SELECT * FROM {sql_name('quarantine', name)}" for name in feed_names
        )
        self._define_view(
            sql_name("audit", "rejected_cells"),
            union_sql or _empty_relation_sql(REJECTED_CELLS_SCHEMA),
        )

    def _define_files(self, sql_name: str, schema: str, folders: list[str]) -> None:
        if folders:
            self._define_table(
                sql_name,
                schema,
                filesystem.build_folder_glob(self.warehouse.path, folders),
                "parquet",
            )
        else:
            self._define_view(sql_name, _empty_relation_sql(schema))

    def _define_table(
        self, sql_name: str, schema: str, location: str, file_format: str
    ) -> None:
        if (table_type := self._kind_of(sql_name)) == "EXTERNAL":
            self.spark.sql(
                f"ALTER TABLE {sql_name} SET LOCATION {_quote_sql_string(location)}"
            )
            return
        if table_type == "VIEW":
            self.spark.sql(f"DROP VIEW {sql_name}")
        self.spark.sql(
            f"CREATE TABLE {sql_name} ({schema}) USING {file_format} LOCATION {_quote_sql_string(location)}"
        )

    def _define_view(self, sql_name: str, query: str) -> None:
        if self._kind_of(sql_name) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {sql_name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {sql_name} AS {query}")

    def _kind_of(self, sql_name: str) -> str | None:
        return (
            self.spark.catalog.getTable(sql_name).tableType
            if self.spark.catalog.tableExists(sql_name)
            else None
        )

    def _owns_namespace(self, layer: str) -> bool:
        location = unquote(
            self.spark.catalog.getDatabase(self.warehouse.namespace(layer)).locationUri
        )
        return (
            filesystem.qualify_path(self.spark, location)
            == f"{self.warehouse.path}/{layer}"
        )


def _empty_relation_sql(schema: str) -> str:
    return f"SELECT * FROM inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
