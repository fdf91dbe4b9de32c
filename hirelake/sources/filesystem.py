"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_claimed_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def strip_scheme(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme and host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def build_folder_glob(root: str, folders: list[str]) -> str:
    """Build a glob pattern for Spark's readers that matches exactly the given folders under ``root``."""
    subpaths = [literal(folder.removeprefix(f"{root}/")) for folder in folders]
    return (
        f"{literal(root)}/{subpaths[0]}"
        if len(subpaths) == 1
        else f"{literal(root)}/{{{','.join(subpaths)}}}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{literal(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def data_files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the part files in a folder or its partitions."""
    fs, hadoop_path = _resolve(spark, f"{literal(folder)}/{{part-*,*=*/part-*}}")
    sizes = [status.getLen() for status in fs.globStatus(hadoop_path) or []]
    return len(sizes), sum(sizes)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Raise ``OSError`` if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path} as a new folder")
    fs.deleteOnExit(hadoop_path)
    _claimed_folders.add(path)


def claim_folder(spark: SparkSession, path: str) -> bool:
    """Create a folder with a marker file. Return False if it already exists or another job claims it first."""
    fs, marker_path = _resolve(spark, f"{path}/_STARTED")
    if fs.exists(marker_path.getParent()) or not fs.createNewFile(marker_path):
        return False
    _claimed_folders.add(path)
    return True


def release_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder created and claimed by this process. For any other folder, do nothing and return False."""
    if path not in _claimed_folders:
        return False
    _claimed_folders.remove(path)
    fs, hadoop_path = _resolve(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    return fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    (fs, source), (_, destination) = _resolve(spark, path), _resolve(spark, new_path)
    if not fs.rename(source, destination):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, temp_path = _resolve(spark, f"{path}.partial")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    rename(spark, f"{path}.partial", path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomic(spark, path, text.encode())


def get_arrow_filesystem(
    spark: SparkSession, folder: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Return a serializable PyArrow file system for use in Python tasks, and the folder's path on it."""
    scheme, _, rest = qualify_path(spark, folder).partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), strip_scheme(spark, folder)
    return arrow_fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
