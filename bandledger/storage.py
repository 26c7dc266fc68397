"""File system operations for local, HDFS and object store paths.

This module handles only listings, control files and the state map. Spark reads and writes tables.
"""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *names: str) -> str:
    """Append names to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark lists it: with its scheme, but not URL-encoded."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that any executor can open."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _entries(spark: SparkSession, folder: str) -> list:
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath() for status in fs.listStatus(hadoop_path)]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    return sorted(entry.getName() for entry in _entries(spark, folder))


def list_uris(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's direct children as sorted, fully qualified URIs any executor can open."""
    return sorted(entry.toUri().toASCIIString() for entry in _entries(spark, folder))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small control file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small control file. Raise if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, pieces: Iterable[str]) -> int:
    """Write or replace a single output file via a temporary file. Return its size in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        with closing(stream):
            for piece in pieces:
                stream.write(piece.encode())
        if not fs.rename(temp_path, hadoop_path):
            # Not every file system lets a rename overwrite an existing file.
            copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
            copy(fs, temp_path, fs, hadoop_path, False, True, fs.getConf())
    finally:
        fs.delete(temp_path, False)
    return fs.getFileStatus(hadoop_path).getLen()


class ManagedFolder:
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._system, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        """Remove the folder now."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for removal when the application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


def resolve_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI or absolute path to a file system and path for use inside a Python task."""
    if uri.startswith("/"):
        return FileSystem.from_uri(uri)
    # Hadoop leaves non-ASCII characters unescaped and uses its own scheme (s3a) for S3.
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%/:@"))


def open_in_task(uri: str) -> NativeFile:
    """Open a file for seekable reading inside a Python task."""
    fs, path = resolve_task_file_system(uri)
    return fs.open_input_file(path)
