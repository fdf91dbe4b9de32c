"""Helpers for building small test exports and staging directories. All people, companies and addresses are fictional."""

import csv
import io
import json
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hirelake.feeds import FEEDS, JOB_POSTINGS, Feed

_ARCHIVE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_text": pa.string(),
    }
)


def to_epoch_millis(timestamp: str) -> str:
    """Convert an ISO timestamp in UTC to the epoch milliseconds string used by the feeds."""
    return str(
        round(
            datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc).timestamp()
            * 1000
        )
    )


def make_posting(
    job_id: int | str | None, **overrides: str | None
) -> dict[str, str | None]:
    """Build a raw posting that passes silver validation unless ``overrides`` make it invalid."""
    defaults = {
        "job_id": None if job_id is None else str(job_id),
        "company_name": "1.0",
        "title": "Cook",
    }
    return dict.fromkeys(JOB_POSTINGS.columns) | defaults | overrides


def write_feed(path: Path, feed: Feed, rows: Iterable) -> None:
    """Write raw rows to Parquet: dicts or tuples for a CSV feed, objects or serialized strings for a JSON feed."""
    if feed.is_json:
        records = [
            {"data": row if isinstance(row, str) else json.dumps(row)} for row in rows
        ]
    else:
        records = [
            row if isinstance(row, dict) else dict(zip(feed.columns, row))
            for row in rows
        ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, pa.schema(dict.fromkeys(feed.columns, pa.string()))
        ),
        path,
    )


def write_export(
    export_dir: Path, stage_files: Iterable[tuple] = (), **tables: Iterable
) -> str:
    """Write an export with the given rows per feed and return its path. Omitted feeds are written empty."""
    for feed in FEEDS:
        write_feed(export_dir / f"{feed.name}.parquet", feed, tables.pop(feed.name, ()))
    assert not tables, f"unknown feeds {list(tables)}"
    archive = [dict(zip(_ARCHIVE_SCHEMA.names, file)) for file in stage_files]
    pq.write_table(
        pa.Table.from_pylist(archive, _ARCHIVE_SCHEMA),
        export_dir / "stage_files.parquet",
    )
    return str(export_dir)


def file_text(feed: Feed, rows: Sequence, line_terminator: str = "\n") -> str:
    """Serialize rows in the feed's file format (JSON or CSV)."""
    if feed.is_json:
        return json.dumps(list(rows), indent=1)
    buffer = io.StringIO()
    records = (list(row.values()) if isinstance(row, dict) else row for row in rows)
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [feed.columns, *records]
    )
    return buffer.getvalue()


def stage_file(
    staging_dir: Path, file_path: str, text: str, arrived: str = "2024-07-01"
) -> None:
    path = staging_dir / file_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, ns=(int(to_epoch_millis(arrived)) * 1_000_000,) * 2)


def deliver(
    staging_dir: Path,
    batch: str,
    feed: Feed,
    rows: Sequence,
    arrived: str = "2024-07-01",
) -> None:
    stage_file(staging_dir, f"{batch}/{feed.file_name}", file_text(feed, rows), arrived)
