"""A common read interface to the three layers, backed by either a built warehouse or a raw export."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.feeds import FEEDS_BY_NAME, JOB_INDUSTRIES, JOB_POSTINGS, Feed
from hirelake.layers import gold, silver
from hirelake.operators.joins import left_join
from hirelake.operators.sizing import stored_if_large
from hirelake.session import map_in_parallel
from hirelake.sources import filesystem
from hirelake.sources.export import read_feed
from hirelake.warehouse import LAYERS, OBJECTS, Warehouse


class Lake(ABC):
    """A snapshot of the bronze, silver and gold tables and views."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[tuple[str, str], DataFrame] = {}

    def bronze(self, feed: Feed) -> DataFrame:
        return self.get("bronze", feed.name)

    def silver(self, feed: Feed) -> DataFrame:
        return self.get("silver", feed.name)

    def keyed(self, feed: Feed) -> DataFrame:
        """Return a silver table with its integer join keys, ``job_key`` and ``company_key``."""
        return silver.with_join_keys(feed, self.silver(feed))

    def typed(self, feed: Feed) -> DataFrame:
        """Return the output of :func:`hirelake.layers.silver.with_audit_columns`, including rows that silver drops."""
        return silver.with_audit_columns(feed, self.bronze(feed))

    def gold(self, name: str) -> DataFrame:
        return self.get("gold", name)

    def get(self, layer: str, name: str) -> DataFrame:
        if (layer, name) not in OBJECTS:
            raise KeyError(f"there is no {layer} object named {name}")
        if (layer, name) not in self._opened:
            dimension = gold.DIMENSIONS.get(name)
            df = (
                dimension.of(self.silver(dimension.source))
                if dimension
                else self._open(layer, name)
            )
            self._opened[layer, name] = df
        return self._opened[layer, name]

    def create_views(self, layers: tuple[str, ...] = LAYERS) -> None:
        """Register temporary views for the layers: ``bronze_benefits``, ``silver_benefits``, ``dim_jobs``, ..."""
        for layer, name in OBJECTS:
            if layer in layers:
                self.get(layer, name).createOrReplaceTempView(
                    name if layer == "gold" else f"{layer}_{name}"
                )

    def will_reread(self, feed: Feed, *columns: str) -> None:
        """Hint that a silver table will be read several times and that only ``columns`` are needed."""

    @abstractmethod
    def derive(self, fact_name: str) -> DataFrame:
        """Build a fact table from its upstream tables, using skew-aware joins suited to a full write."""

    @abstractmethod
    def weighted(self, fact_name: str, *columns: str) -> DataFrame:
        """Return a weighted projection of a fact table, for reports that only aggregate it.

        Each row represents ``copies`` fact rows, and ``matched`` indicates whether they had a match in the join.
        """

    @abstractmethod
    def _open(self, layer: str, name: str) -> DataFrame:
        """Load a table as a DataFrame."""


class ExportLake(Lake):
    """Derives silver and gold at query time, reading only the raw columns that the query needs."""

    def __init__(self, spark: SparkSession, export: str):
        super().__init__(spark)
        self.export = export

    def will_reread(self, feed: Feed, *columns: str) -> None:
        self._opened["silver", feed.name] = stored_if_large(
            self.silver(feed).select(*columns)
        )

    def derive(self, fact_name: str) -> DataFrame:
        # Materialising a narrow join input avoids re-parsing it for sampling and tells Spark if it can be broadcast.
        employers = stored_if_large(
            self.gold("dim_companies").select(*gold.EMPLOYER_COLUMNS)
        )
        posting_facts = gold.build_posting_facts(self.silver(JOB_POSTINGS), employers)
        if fact_name == "fact_job_postings":
            return posting_facts
        join_inputs = [
            self.silver(JOB_INDUSTRIES),
            posting_facts.select("job_id", *gold.INDUSTRY_FACT_INPUT_COLUMNS),
        ]
        return gold.build_industry_facts(
            *map_in_parallel(self.spark, stored_if_large, join_inputs)
        )

    def weighted(self, fact_name: str, *columns: str) -> DataFrame:
        postings = self.silver(JOB_POSTINGS)
        companies = self.gold("dim_companies")
        if fact_name == "fact_job_postings":
            df = gold.build_weighted_posting_facts(postings, companies, columns)
        else:
            df = gold.build_weighted_industry_facts(
                self.silver(JOB_INDUSTRIES), postings, companies, columns
            )
        return df.select(*columns, "matched", "copies")

    def _open(self, layer: str, name: str) -> DataFrame:
        if layer == "bronze":
            return read_feed(self.spark, self.export, FEEDS_BY_NAME[name])
        if layer == "silver":
            return silver.clean_feed(FEEDS_BY_NAME[name], self.get("bronze", name))
        if name == "fact_job_postings":
            return gold.build_posting_facts(
                self.silver(JOB_POSTINGS), self.gold("dim_companies"), left_join
            )
        return gold.build_industry_facts(
            self.silver(JOB_INDUSTRIES), self.gold("fact_job_postings"), left_join
        )


class WarehouseLake(Lake):
    """Reads each stored table at the given revision, defaulting to the latest."""

    def __init__(self, warehouse: Warehouse, revisions: Mapping[str, int]):
        super().__init__(warehouse.spark)
        self.warehouse = warehouse
        self.revisions = revisions

    def keyed(self, feed: Feed) -> DataFrame:
        """Use the stored join keys, so ids are not re-parsed and all filters are pushed down to the scan."""
        return silver.drop_audit_columns(feed, self.typed(feed).filter("row_kept"))

    def typed(self, feed: Feed) -> DataFrame:
        table = self.warehouse.silver(feed.name)
        as_of = self.revisions.get(f"silver.{feed.name}")
        return (
            table.read_everything(as_of)
            if table.stored_columns(as_of)
            else super().typed(feed)
        )

    def derive(self, fact_name: str) -> DataFrame:
        if fact_name == "fact_job_postings":
            return gold.build_posting_facts(
                self.keyed(JOB_POSTINGS), self.gold("dim_companies")
            )
        return gold.build_industry_facts(
            self.silver(JOB_INDUSTRIES), self.gold("fact_job_postings")
        )

    def weighted(self, fact_name: str, *columns: str) -> DataFrame:
        matched = F.isnotnull(gold.FACTS[fact_name])
        return self.gold(fact_name).select(
            *columns, matched.alias("matched"), F.lit(1).cast("long").alias("copies")
        )

    def _open(self, layer: str, name: str) -> DataFrame:
        as_of = self.revisions.get(f"{layer}.{name}")
        if layer == "bronze":
            return (
                self.warehouse.bronze(FEEDS_BY_NAME[name])
                .rows(as_of=as_of)
                .drop("file_path")
            )
        return self.warehouse.table(layer, name).read(as_of)


def open_lake(spark: SparkSession, source: str, latest: bool = False) -> Lake:
    """Open a warehouse or export folder as a :class:`Lake`.

    A warehouse is read as of its last completed refresh, even while another is running. If ``latest`` is set or
    no refresh has completed yet, each table is read at its latest revision.
    """
    if not filesystem.glob_paths(spark, source, f"{{{','.join(LAYERS)}}}"):
        return ExportLake(spark, source)
    warehouse = Warehouse(spark, source)
    return WarehouseLake(warehouse, {} if latest else warehouse.runs.notes())
