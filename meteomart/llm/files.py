"""Files that Python tasks write and read on the cluster's shared storage."""

from __future__ import annotations

from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


def new_file(folder: str, suffix: str, number: int = 0) -> str:
    """A path no other attempt of this or any task uses.

    Readers take paths from the rows that successful tasks return, so files left by a
    failed attempt are never read.
    """
    task = TaskContext.get()
    return f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}-{number}{suffix}"


def create(uri: str):
    """An output stream to a new file, making its folder first."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_ranges(uri: str):
    """A file for reading at any position."""
    system, path = locate(uri)
    return system.open_input_file(path)
