"""File and folder utilities for the cluster's shared storage, built on the Hadoop FileSystem API."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from firmatlas.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """List the names of a folder's direct children that match the glob ``pattern``; empty if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = _java_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the relative paths of all files in a folder, including hidden files."""
    for name in list_names(spark, path):
        if is_folder(spark, f"{path}/{name}"):
            yield from (
                f"{name}/{relative_path}"
                for relative_path in list_files_recursive(spark, f"{path}/{name}")
            )
        else:
            yield name


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fail if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not move {path} to {target}")


def move_all(
    spark: SparkSession,
    names: Collection[str],
    folder: str,
    target: str,
    prefix: str = "",
) -> None:
    """Move the named entries of ``folder`` into the ``target`` folder, prepending ``prefix`` to each name."""
    if names:
        make_folder(spark, target)
        fs = _get_filesystem_and_path(spark, folder)[0]
        path_class = _java_class(spark, "org.apache.hadoop.fs.Path")
        for name in names:
            if not fs.rename(
                path_class(f"{folder}/{name}"), path_class(f"{target}/{prefix}{name}")
            ):
                raise OSError(f"could not move {folder}/{name} to {target}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is rewritten, or files are added to or removed from a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return "absent"
    return f"{fs.getFileStatus(hadoop_path).getModificationTime()}:{get_size_bytes(spark, path)}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves to the same location on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which is accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="firmatlas-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{parent or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession,
    label: str,
    parent: str | None = None,
    is_needed: Callable[[str], bool] = lambda _: False,
) -> Iterator[str]:
    """Yield a temporary folder path and delete the folder on exit unless ``is_needed(path)`` is true."""
    path = new_folder_path(spark, label, parent)
    try:
        yield path
    finally:
        if not is_needed(path):
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)
