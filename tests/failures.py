"""Helpers for injecting failures at commit time and checking which files a job modified."""

from contextlib import AbstractContextManager
from pathlib import Path
from typing import Any
from unittest.mock import patch

from hirelake.sources.tables import Revision, RevisionFolder


class SimulatedCrash(Exception):
    pass


def crash_on_commit(path_part: str) -> AbstractContextManager:
    """Fail writes to matching paths after the data files are written but before the revision is committed."""
    original_finish = RevisionFolder.finish

    def finish_or_crash(
        table: RevisionFolder, revision: Revision, **metadata: Any
    ) -> None:
        if path_part in revision.path:
            raise SimulatedCrash(f"crashed in {path_part}")
        original_finish(table, revision, **metadata)

    return patch.object(RevisionFolder, "finish", finish_or_crash)


def get_file_mtimes(*directories: Path) -> dict[Path, int]:
    """Map each Parquet file under the directories to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for directory in directories
        for path in directory.rglob("*.parquet")
    }
