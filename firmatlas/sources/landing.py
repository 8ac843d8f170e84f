"""Streaming source for archives in a landing folder, with offsets tracked per month folder.

Spark's file stream source lists the whole tree on every run and tracks every path it has seen.
Here an offset stores one short version string per month folder. A run lists only the top level,
and a batch contains the files in the folders whose version changed, listed by one task per folder.

Like ``tasks``, this module is pickled by value, so it does not need to be installed on executors.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from firmatlas.sources import folders
from firmatlas.sources.tasks import resolve_filesystem

# Minimum age before a folder's mtime is trusted, to allow for coarse timestamps and clock skew.
SETTLING_SECONDS = 3600

# Matches a folder such as 2024-03, or the Spark partition form snapshot=2024-03.
_MONTH_FOLDER_PATTERN = re.compile(r"(?:[^_.][^=]*=)?([0-9]{4})-([0-9]{2})")


def parse_folder_period(name: str) -> int | None:
    match = _MONTH_FOLDER_PATTERN.fullmatch(name)
    return match and int(match[1] + match[2])


class _MonthFolderStreamReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self.landing = options["path"]
        self.revisit = json.loads(options["revisit"])
        self.visit = options["visit"]

    def _listing(self, folder: str = "") -> list[pyarrow.fs.FileInfo]:
        fs, path = resolve_filesystem(f"{self.landing}/{folder}")
        return fs.get_file_info(
            pyarrow.fs.FileSelector(path.rstrip("/"), allow_not_found=True)
        )

    def _archives(self, folder: str) -> list[pyarrow.fs.FileInfo]:
        visible_entries = (
            entry
            for entry in self._listing(folder)
            if not entry.base_name.startswith(("_", "."))
        )
        return [
            entry
            for entry in visible_entries
            if entry.is_file and entry.extension == "zip"
        ]

    def _version(self, folder: pyarrow.fs.FileInfo) -> str:
        """Return a version string used to detect changes to a folder.

        Adding or removing a file updates the folder's mtime. If the mtime is too recent to trust, or
        is unavailable as on object stores, a hash of the archive listing is used instead.
        """
        if parse_folder_period(folder.base_name) in self.revisit:
            return self.visit
        if folder.mtime_ns and folder.mtime_ns / 1e9 < time.time() - SETTLING_SECONDS:
            return str(folder.mtime_ns)
        file_metadata = sorted(
            (entry.base_name, entry.size, entry.mtime_ns)
            for entry in self._archives(folder.base_name)
        )
        return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:32]

    def initialOffset(self) -> dict:
        return {"folders": {}}

    def latestOffset(self) -> dict:
        month_folders = (
            entry
            for entry in self._listing()
            if not entry.is_file and parse_folder_period(entry.base_name)
        )
        return {
            "folders": dict(
                sorted(
                    (folder.base_name, self._version(folder))
                    for folder in month_folders
                )
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        changed_folders = end["folders"].items() - start["folders"].items()
        return [InputPartition(folder) for folder, _ in sorted(changed_folders)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        year, month = divmod(parse_folder_period(partition.value), 100)
        for archive in self._archives(partition.value):
            yield year, month, f"{self.landing}/{partition.value}/{archive.base_name}", archive.size


class _LandedArchivesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "landed_archives"

    def schema(self) -> str:
        return "year int, month int, source string, size_bytes bigint"

    def streamReader(self, schema) -> _MonthFolderStreamReader:
        return _MonthFolderStreamReader(self.options)


def stream_landed_files(
    spark: SparkSession, landing_path: str, rescan_periods: Sequence[int] = ()
) -> DataFrame:
    """Stream ``year``, ``month``, ``source`` and ``size_bytes`` for ZIP files in each changed ``<landing_path>/<yyyy>-<MM>``.

    A file is re-emitted whenever its folder changes, so the consumer must track what it has processed.
    Overwriting a file in place does not change its folder; months in ``rescan_periods`` are always emitted.
    """
    spark.dataSource.register(_LandedArchivesDataSource)
    options = {"revisit": json.dumps(list(rescan_periods)), "visit": uuid.uuid4().hex}
    return (
        spark.readStream.format(_LandedArchivesDataSource.name())
        .options(**options)
        .load(folders.qualify_path(spark, landing_path))
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
