"""Tables stored as folders of numbered, immutable revisions.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, every write goes to a new
``revision=N`` folder and becomes visible only once its commit marker is written. A partial write therefore
never affects readers, and no stored file is ever modified. Of two concurrent writes, the one that started later
commits and the other fails.
"""

import json
import logging
import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.operators.joins import join_groups
from hirelake.operators.lookups import exclude_keys
from hirelake.sources import filesystem

FULL = "FULL"
DELTA = "DELTA"
FILE_BYTES = 128 << 20

# Column in compacted revisions that records which revision originally wrote each row.
ORIGIN = "first_revision"

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table concurrently. Nothing was committed, so the job is safe to retry."""


@dataclass(frozen=True, order=True)
class Revision:
    """A table revision: a ``FULL`` snapshot, an incremental ``DELTA``, or ``FROM<n>``, a compaction of n onward."""

    number: int
    kind: str
    path: str

    @property
    def is_merged(self) -> bool:
        return self.kind not in (FULL, DELTA)

    @property
    def replaces_from(self) -> int:
        return (
            int(self.kind.removeprefix("FROM"))
            if self.is_merged
            else self.number if self.kind == DELTA else 0
        )


class RevisionFolder:
    """The revisions under one path. Commit markers store metadata (notes), such as which input has been applied."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def begin(self, kind: str, seen: int | None = None) -> Revision:
        """Reserve the next revision number. Pass the revision a write is based on as ``seen`` to detect conflicts."""
        revision = self._revision(1 + max(self._started(), default=0), kind)
        if not filesystem.claim_folder(self.spark, revision.path):
            raise ConcurrentWriteError(f"another job is writing to {self.path}")
        if seen is not None and self.latest() != seen:
            raise ConcurrentWriteError(
                f"another job has changed {self.path} since it was read"
            )
        return revision

    def finish(self, revision: Revision, **metadata: Any) -> None:
        base = (
            self.notes().get("base", 0) if revision.kind == DELTA else revision.number
        )
        if max(self._started()) > revision.number:
            raise ConcurrentWriteError(f"another job has begun to write to {self.path}")
        marker = json.dumps({"version": revision.number, "base": base} | metadata)
        filesystem.write_text_atomic(
            self.spark, f"{revision.path}/_{revision.kind}", marker
        )
        _log.info("finished %s", revision.path)

    def live(self, as_of: int | None = None) -> list[Revision]:
        """Return the committed revisions that make up the table, currently or as of an earlier revision number."""
        markers = filesystem.glob_paths(
            self.spark, self.path, f"revision=*/_{{{FULL},{DELTA},FROM*[0-9]}}"
        )
        matches = (re.search(r"=(\d+)/_(\w+)$", marker) for marker in markers)
        live: list[Revision] = []
        for revision in sorted(
            self._revision(int(match[1]), match[2]) for match in matches
        ):
            if as_of is None or revision.number <= as_of:
                while live and live[-1].number >= revision.replaces_from:
                    live.pop()
                live.append(revision)
        return live

    def latest(self) -> int:
        """Return the latest committed revision number, or 0 if there is none."""
        return max((revision.number for revision in self.live()), default=0)

    def version(self) -> int:
        """Return the number of the latest revision that changed the data, ignoring compactions."""
        return self.notes().get("version") or self.latest()

    def only_grew_since(self, version: int) -> bool:
        """Return whether every change after ``version`` was an append."""
        return 0 < version >= self.notes().get("base", math.inf)

    def exists(self) -> bool:
        return self.latest() > 0

    def notes(self, as_of: int | None = None) -> dict[str, Any]:
        """Return the metadata of the latest committed revision."""
        live = self.live(as_of)
        return self._notes_of(live[-1]) if live else {}

    def superseded(self, keep: int | None = None) -> list[str]:
        """List the folders of replaced and failed writes, except those needed to read the table as of ``keep``."""
        needed = {revision.number for revision in self.live() + self.live(keep)}
        obsolete = (
            number
            for number in self._started()
            if number < max(needed, default=0) and number not in needed
        )
        return [self._revision(number, FULL).path for number in sorted(obsolete)]

    def free(self, keep: int | None = None) -> list[str]:
        """Delete the superseded folders written by the current run, and return those left by other runs."""
        return [
            folder
            for folder in self.superseded(keep)
            if not filesystem.release_folder(self.spark, folder)
        ]

    def _started(self) -> list[int]:
        return [
            int(path.rpartition("=")[2])
            for path in filesystem.glob_paths(self.spark, self.path, "revision=*")
        ]

    def _notes_of(self, revision: Revision) -> dict[str, Any]:
        return json.loads(
            filesystem.read_text(self.spark, f"{revision.path}/_{revision.kind}")
        )

    def _revision(self, number: int, kind: str) -> Revision:
        return Revision(number, kind, f"{self.path}/revision={number}")


class Compactable(RevisionFolder):
    """Base class for tables whose latest revisions can be compacted into one without changing what readers see."""

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Compact small files to about ``file_bytes`` each. Leading revisions with large files are not rewritten."""
        live = self.live()
        file_stats = [
            filesystem.data_files(self.spark, revision.path) for revision in live
        ]
        is_small = [
            num_files == 0 or size < num_files * file_bytes / 2
            for num_files, size in file_stats
        ]
        tail = live[is_small.index(True) :] if any(is_small) else []
        if len(tail) > 1 or (tail and file_stats[-1][0] > 1 and not tail[0].is_merged):
            self._merge(tail, file_bytes)

    def keep_few_revisions(self, max_revisions: int = 8) -> None:
        """Run size-tiered compaction when there are more than ``max_revisions`` live revisions.

        Compaction reaches back to the first revision that is no larger than all later ones combined. This limits
        write amplification: a row is rewritten about once each time the table doubles, not every few writes.
        """
        if len(live := self.live()) > max_revisions:
            sizes = [
                filesystem.data_files(self.spark, revision.path)[1] for revision in live
            ]
            candidates = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self._merge(
                live[min(next(candidates, max_revisions), max_revisions - 1) :],
                FILE_BYTES,
            )

    def _merge(self, tail: list[Revision], file_bytes: int) -> None:
        revision = self.begin(f"FROM{tail[0].replaces_from}", seen=tail[-1].number)
        self._write_merged(tail, revision, file_bytes)
        self.finish(revision, **self._joint_notes(tail))

    def _joint_notes(self, revisions: list[Revision]) -> dict[str, Any]:
        return {
            key: value
            for revision in revisions
            for key, value in self._notes_of(revision).items()
        }

    def _write_merged(
        self, tail: list[Revision], revision: Revision, file_bytes: int
    ) -> None:
        raise NotImplementedError

    def _files_for(self, folders: Sequence[str], file_bytes: int) -> int:
        return max(
            math.ceil(
                sum(filesystem.data_files(self.spark, folder)[1] for folder in folders)
                / file_bytes
            ),
            1,
        )


class Table(Compactable):
    """A table with atomic overwrites and appends.

    If ``sorted_by`` is set, files are sorted by that column so that selective lookups can skip most of them.
    """

    # Data subfolder, relative to the revision folder.
    rows_folder = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.sorted_by = sorted_by

    def replace(
        self, rows: DataFrame, seen: int | None = None, **metadata: Any
    ) -> None:
        self._write(rows, self.begin(FULL, seen), metadata)

    def append(self, rows: DataFrame, seen: int | None = None, **metadata: Any) -> None:
        self._write(rows, self.begin(DELTA, seen), metadata)

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.read_with_revision(as_of).drop("revision")

    def read_with_revision(self, as_of: int | None = None) -> DataFrame:
        """Read the stored rows with a ``revision`` column identifying the revision that first wrote each one."""
        return self._scan(self.live(as_of))

    def read_after(self, version: int) -> DataFrame:
        """Read the rows added after ``version`` without scanning earlier folders."""
        live = self.live()
        rows = self._scan(
            [revision for revision in live if revision.number > version] or live[-1:]
        )
        return rows.filter(F.col("revision") > version).drop("revision")

    def read_last(self) -> DataFrame:
        """Read only the rows from the most recent write."""
        return self.read_after(self.version() - 1)

    def location(self) -> str:
        """Return a path or glob matching the folders that hold the current rows."""
        return filesystem.build_folder_glob(
            self.path, [revision.path + self.rows_folder for revision in self.live()]
        )

    def query(self) -> str | None:
        """Return SQL selecting the current rows, or None if the files at :meth:`location` can be read directly."""
        if self.rows_folder or not self.partition_by:
            return None
        return f"SELECT * EXCEPT (revision) FROM ({self._scan_sql(self.live())})"

    def _layout(self) -> dict[str, Any]:
        """Return the constructor arguments that :func:`open_table` needs to reopen the table."""
        return {
            "partition_by": self.partition_by,
            "file_format": self.file_format,
            "sorted_by": self.sorted_by,
        }

    def _write(
        self, rows: DataFrame, revision: Revision, metadata: dict[str, Any]
    ) -> None:
        self._save(rows, revision)
        self.finish(
            revision,
            **{**metadata, "schema": rows.schema.jsonValue(), "layout": self._layout()},
        )

    def _write_merged(
        self, tail: list[Revision], revision: Revision, file_bytes: int
    ) -> None:
        rows = self._stored(tail)
        num_files = self._files_for([old.path for old in tail], file_bytes)
        rows = (
            rows.repartitionByRange(num_files, self.sorted_by)
            if self.sorted_by
            else rows.coalesce(num_files)
        )
        self._save(rows.withColumnRenamed("revision", ORIGIN), revision)

    def _save(self, rows: DataFrame, revision: Revision) -> None:
        rows = rows.sortWithinPartitions(self.sorted_by) if self.sorted_by else rows
        rows.write.save(
            revision.path, self.file_format, "append", self.partition_by or None
        )
        filesystem.make_folder(self.spark, revision.path + self.rows_folder)

    def _stored(self, revisions: list[Revision]) -> DataFrame:
        """Read all data that a compacted revision must contain to replace ``revisions``."""
        return self._scan(revisions)

    def _schema(
        self, revisions: list[Revision], metadata_key: str = "schema"
    ) -> StructType:
        if not revisions:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return StructType.fromJson(self._notes_of(revisions[-1])[metadata_key])

    def _scan(self, revisions: list[Revision]) -> DataFrame:
        return self._load(
            [revision.path + self.rows_folder for revision in revisions],
            self._schema(revisions),
        )

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        read_schema = StructType([*schema]).add(ORIGIN, "long").add("revision", "long")
        rows = self.spark.read.load(
            [*map(filesystem.literal, folders)],
            self.file_format,
            read_schema,
            basePath=self.path,
        )
        return rows.select(
            *schema.names, F.coalesce(ORIGIN, "revision").alias("revision")
        )

    def _scan_sql(self, revisions: list[Revision]) -> str:
        types = {
            field.name: field.dataType.simpleString()
            for field in self._schema(revisions)
        }
        nulls = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in types.items()
        )
        columns = ", ".join(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in types.items()
        )
        selects = [f"SELECT {nulls}, 0 AS revision WHERE false"]
        for revision in revisions:
            if filesystem.data_files(self.spark, revision.path)[0]:
                folder = filesystem.literal(revision.path).replace("`", "``")
                selects.append(
                    f"SELECT {columns}, {revision.number} AS revision FROM {self.file_format}.`{folder}`"
                )
        return " UNION ALL ".join(selects)


class TableWithRejects(Table):
    """A table that also stores rejected rows and extra columns, both hidden from reads by default."""

    rows_folder = "/row_kept=true"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by=["row_kept"])

    @contextmanager
    def writing(
        self,
        rows: DataFrame,
        kind: str,
        visible_schema: StructType,
        seen: int | None = None,
        **metadata: Any,
    ) -> Iterator[DataFrame]:
        """Write rows partitioned by their ``row_kept`` flag, and yield them read back from storage.

        The revision is committed only if the ``with`` block exits without an error.
        """
        revision = self.begin(kind, seen)
        self._save(rows, revision)
        yield self._load([revision.path], rows.schema).drop("revision")
        self.finish(
            revision,
            **{
                **metadata,
                "schema": visible_schema.jsonValue(),
                "stored": rows.schema.jsonValue(),
            },
        )

    def stored_columns(self, as_of: int | None = None) -> list[str]:
        return [
            field["name"]
            for field in self.notes(as_of).get("stored", {}).get("fields", [])
        ]

    def read_everything(self, as_of: int | None = None) -> DataFrame:
        """Read all stored rows and columns. Filters on ``row_kept`` benefit from partition pruning."""
        return self._stored(self.live(as_of)).drop("revision")

    def _stored(self, revisions: list[Revision]) -> DataFrame:
        return self._load(
            [revision.path for revision in revisions], self._schema(revisions, "stored")
        )


class KeyedTable(Table):
    """A merge-on-read table where an upsert replaces all rows with matching keys. Key matching is null-safe.

    An upsert writes only the incoming rows, and readers filter out the superseded ones. The latest revisions are
    compacted when there are more than ``max_deltas``.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_deltas: int = 8
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_deltas = max_deltas

    def upsert(self, rows: DataFrame, seen: int | None = None, **metadata: Any) -> None:
        self.append(rows, seen, **metadata)
        self.keep_few_revisions(self.max_deltas)

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._stored(self.live(as_of)).drop("revision")

    def query(self) -> str | None:
        if len(live := self.live()) == 1:
            return None
        keys = ", ".join(self.keys)
        latest_sql = f"SELECT {keys}, max(revision) AS revision FROM ({self._scan_sql(live[1:])}) GROUP BY {keys}"
        join_condition = " AND ".join(
            f"stored.{key} <=> newest.{key}" for key in self.keys
        )
        return f"""SELECT * EXCEPT (revision) FROM ({self._scan_sql(live)}) AS stored
            ANTI JOIN ({latest_sql}) AS newest ON {join_condition} AND stored.revision < newest.revision"""

    def _layout(self) -> dict[str, Any]:
        return {"keys": self.keys}

    def _stored(self, revisions: list[Revision]) -> DataFrame:
        rows = self._scan(revisions[:1])
        if len(revisions) > 1:
            deltas = self._scan(revisions[1:])
            latest_per_key = deltas.groupBy(*self.keys).agg(
                F.max("revision").alias("revision")
            )
            unchanged = exclude_keys(rows, latest_per_key, self.keys)
            rows = unchanged.unionByName(
                join_groups(deltas, latest_per_key, [*self.keys, "revision"], "semi")
            )
        return rows


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at ``path`` with the layout recorded by its last write."""
    layout = RevisionFolder(spark, path).notes().get("layout", {})
    return (
        KeyedTable(spark, path, **layout)
        if "keys" in layout
        else Table(spark, path, **layout)
    )
