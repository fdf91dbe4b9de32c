"""Bronze layer: raw records, with each source file ingested exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.feeds import Feed
from hirelake.operators.frames import empty_frame, union_all
from hirelake.sources import filesystem
from hirelake.sources.scratch import materialize
from hirelake.sources.stage import list_files, read_files
from hirelake.sources.tables import DELTA, FULL, ORIGIN, Compactable, Revision

FILES_PER_LOAD = 20_000
REJECTS_SCHEMA = "file_path STRING, rejected_text STRING"

_MOST_BROADCAST_PATHS = 200_000
_FILES_SCHEMA = "file_path STRING, modified_at TIMESTAMP_NTZ, rows_loaded BIGINT, rows_rejected BIGINT, withdrawn BOOLEAN"

_log = logging.getLogger(__name__)


class BronzeTable(Compactable):
    """Append-only bronze table for a single feed.

    Each load writes one revision with three partitions: ``rows``, ``rejects`` and the ``files`` ingestion log.
    They are committed atomically, so a file is never marked as loaded without its rows, or loaded twice.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        super().__init__(spark, path)
        self.feed = feed
        self.schema = f"file_path STRING, {feed.bronze_schema}"
        self._schemas = {
            "rows": self.schema,
            "rejects": REJECTS_SCHEMA,
            "files": _FILES_SCHEMA,
        }

    def create(self, **metadata: int) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            revision = self.begin(FULL)
            filesystem.make_folder(self.spark, f"{revision.path}/part=rows")
            self.finish(revision, **metadata)

    def seed(self, rows: DataFrame, **metadata: int) -> None:
        """Backfill historical rows that have no staged file, using a null ``file_path``. Later calls are no-ops."""
        if not any(self._notes_of(revision).get("is_seed") for revision in self.live()):
            revision = self.begin(DELTA)
            seed_df = rows.selectExpr(
                "string(NULL) AS file_path", *self.feed.bronze_columns
            )
            seed_df.write.parquet(f"{revision.path}/part=rows")
            self.finish(revision, is_seed=True, **metadata)

    def load(
        self, stage: str, listing_df: DataFrame | None = None, **metadata: int
    ) -> None:
        """Incrementally load the feed's new staged files, oldest first.

        A large backlog is committed in batches, which limits both the size of the path list and the work lost
        on failure. Pass ``listing_df`` to reuse one listing of the staging directory across feeds.
        """
        self.create(**metadata)
        listing_df = list_files(self.spark, stage) if listing_df is None else listing_df
        staged_df = listing_df.filter(F.col("target_table") == self.feed.name)
        while True:
            read_version = self.latest()
            batch = (
                self.not_loaded(staged_df)
                .orderBy("modified_at", "file_path")
                .limit(FILES_PER_LOAD)
                .toArrow()
            )
            if batch.num_rows:
                _log.info(
                    "loading %d new files into %s", batch.num_rows, self.feed.name
                )
                file_sizes = dict(
                    zip(batch["file_path"].to_pylist(), batch["size_bytes"].to_pylist())
                )
                files_df = self.spark.createDataFrame(batch, staged_df.schema).coalesce(
                    1
                )
                self._commit(
                    read_files(self.spark, stage, self.feed, file_sizes),
                    files_df,
                    read_version,
                    **metadata,
                )
            if batch.num_rows < FILES_PER_LOAD:
                return

    def not_loaded(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``file_path`` is not in the ingestion log."""
        return rows.join(self.files(), "file_path", "anti")

    def withdraw(self, files: DataFrame) -> None:
        """Delete the rows and rejects of the given files, and mark the files as withdrawn so future loads skip them.

        The ``file_path`` values must be distinct. Files that are already withdrawn are ignored. Only revisions from
        the earliest affected load onwards are rewritten. Each task filters and writes its own input split, so task
        size does not grow with the loads.
        """
        self.create()
        live_revisions = self.live()
        pending_df = files.join(
            self._scan("files", live_revisions), "file_path", "left"
        ).filter("withdrawn IS NOT TRUE")
        file_count, first_load = pending_df.agg(F.count("*"), F.min(ORIGIN)).first()
        if file_count:
            affected = [
                rev
                for rev in live_revisions
                if rev.number >= (first_load or live_revisions[-1].number)
            ]
            revision = self.begin(
                f"FROM{affected[0].replaces_from}", seen=live_revisions[-1].number
            )
            paths_df = materialize(pending_df.select("file_path"))
            excluded_df = (
                F.broadcast(paths_df)
                if file_count <= _MOST_BROADCAST_PATHS
                else paths_df
            )
            parts = {
                part: self._scan(part, affected).join(excluded_df, "file_path", "anti")
                for part in self._schemas
            }
            parts["files"] = union_all(
                [parts["files"], paths_df.withColumn("withdrawn", F.lit(True))]
            )
            for part, part_df in parts.items():
                self._write_part(part, part_df, revision)
            self.finish(
                revision,
                **self._joint_notes(affected)
                | {"version": revision.number, "base": revision.number},
            )

    def rows(self, after: int = 0, as_of: int | None = None) -> DataFrame:
        """Return rows with their ``file_path``, optionally only those loaded in revisions ``(after, as_of]``."""
        end_version = self.latest() if as_of is None else as_of
        revisions = [
            rev
            for rev in self.live()
            if rev.number > after and rev.replaces_from <= end_version
        ]
        df = self._scan("rows", revisions)
        if any(revision.is_merged for revision in revisions):
            df = df.filter(F.col(ORIGIN).between(after + 1, end_version))
        return df.drop(ORIGIN)

    def delivered_rows(self, after: int = 0, as_of: int | None = None) -> DataFrame:
        """Return the rows loaded from staged files, excluding seed data."""
        return self.rows(after, as_of).filter(F.col("file_path").isNotNull())

    def seeded_rows(self) -> DataFrame:
        return self.rows().filter(F.col("file_path").isNull()).drop("file_path")

    def rejects(self) -> DataFrame:
        """Return the quarantined data: malformed CSV records and invalid JSON files."""
        return self._scan("rejects", self.live()).drop(ORIGIN)

    def files(self) -> DataFrame:
        """Return the ingestion log: loaded files with arrival times and record counts, plus ``withdrawn`` files."""
        return self._scan("files", self.live()).drop(ORIGIN)

    def data_files(self) -> tuple[int, int]:
        """Return the count and total size of the ``rows`` data files in storage, including superseded ones."""
        folders = filesystem.glob_paths(self.spark, self.path, "*/part=rows")
        folder_stats = [filesystem.data_files(self.spark, folder) for folder in folders]
        return sum(file_count for file_count, _ in folder_stats), sum(
            size for _, size in folder_stats
        )

    def part_folders(
        self, part: str, revisions: list[Revision] | None = None
    ) -> list[str]:
        """Return the partition directories for ``part`` in the given revisions (default: all live revisions)."""
        dir_names = {
            path.split("/")[-2]
            for path in filesystem.glob_paths(self.spark, self.path, f"*/part={part}")
        }
        revisions = self.live() if revisions is None else revisions
        return [
            f"{revision.path}/part={part}"
            for revision in revisions
            if revision.path.split("/")[-1] in dir_names
        ]

    def _commit(
        self, records_df: DataFrame, files: DataFrame, seen: int, **metadata: int
    ) -> None:
        """Write the records in a single pass and log their source ``files``, which were new as of revision ``seen``."""
        revision = self.begin(DELTA, seen)
        tagged_df = records_df.withColumn(
            "part", F.expr("if(rejected_text IS NULL, 'rows', 'rejects')")
        )
        tagged_df.write.parquet(revision.path, mode="append", partitionBy="part")

        written_df = self.spark.read.schema(tagged_df.schema).parquet(
            filesystem.literal(revision.path)
        )
        ingestion_log_df = (
            union_all([written_df, files])
            .groupBy("file_path")
            .agg(
                F.max("modified_at").alias("modified_at"),
                F.count_if(F.col("part") == "rows").alias("rows_loaded"),
                F.count_if(F.col("part") == "rejects").alias("rows_rejected"),
            )
        )
        ingestion_log_df.write.parquet(f"{revision.path}/part=files")
        self.finish(revision, **metadata)

    def _write_merged(
        self, sources: list[Revision], target: Revision, file_bytes: int
    ) -> None:
        for part in self._schemas:
            if folders := self.part_folders(part, sources):
                self._write_part(
                    part,
                    self._scan(part, sources).coalesce(
                        self._files_for(folders, file_bytes)
                    ),
                    target,
                )

    def _write_part(self, part: str, rows: DataFrame, target: Revision) -> None:
        rows.withColumn("part", F.lit(part)).write.parquet(
            target.path, mode="append", partitionBy="part"
        )

    def _scan(self, part: str, revisions: list[Revision]) -> DataFrame:
        """Read one partition of the given revisions, tagging each row with the revision number that loaded it."""
        schema = f"{self._schemas[part]}, {ORIGIN} BIGINT"
        if not (folders := self.part_folders(part, revisions)):
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(
            f"{schema}, revision BIGINT, part STRING"
        ).option("basePath", self.path)
        df = reader.parquet(*map(filesystem.literal, folders))
        return df.withColumn(ORIGIN, F.coalesce(ORIGIN, "revision")).drop(
            "revision", "part"
        )
