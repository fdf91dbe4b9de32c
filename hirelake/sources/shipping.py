"""Distribute this package so that Python tasks can import it on executors where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from hirelake.sources import filesystem
from hirelake.sources.scratch import create_scratch_folder

_PACKAGE = Path(__file__).resolve().parent.parent

_shipped_application_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors. Later calls in the same application are no-ops."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _shipped_application_ids:
            zip_uri = filesystem.qualify_path(
                spark,
                f"{create_scratch_folder(spark, 'code')}/{_PACKAGE.name}_tasks.zip",
            )
            filesystem.write_bytes_atomic(spark, zip_uri, _zipped_source())
            sc.addPyFile(zip_uri)
            _shipped_application_ids.add(sc.applicationId)


def _zipped_source() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
