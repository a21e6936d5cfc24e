"""Helpers for listing, renaming and small-file I/O on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create folder {path}")


def make_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder and return its path."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


class ManagedFolder:
    """A uniquely named folder under ``parent`` that this object creates and can safely delete.

    As a context manager, it returns its path and deletes the folder on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = make_unique_folder(spark, parent, prefix)
        self._system, self._location = _resolve_path(spark, self.path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion at application exit, unless it is removed earlier."""
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class ManagedFile:
    """A small file that this object writes atomically to a new path and can safely delete."""

    def __init__(self, spark: SparkSession, path: str, text: str):
        write_text_atomic(spark, path, text)
        self._system, self._location = _resolve_path(spark, path)

    def remove(self) -> None:
        """Delete the file."""
        self._system.delete(self._location, False)


def staging_folder(spark: SparkSession, parent: str) -> ManagedFolder:
    """Create a hidden folder for staging output before it is renamed into ``parent``."""
    return ManagedFolder(spark, parent or ".", "_draft")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"output path already exists: {target}")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file to a hidden temporary path, then rename it to prevent partial reads."""
    folder, slash, name = path.rpartition("/")
    temp_path = f"{folder}{slash}_{name}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)
