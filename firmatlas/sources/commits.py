"""Atomically publish any set of partitions across a warehouse's tables, without writing a row twice.

A job writes its rows to a hidden *staging area* that mirrors the warehouse layout, and then a *commit
record* listing the partitions to publish. Readers see all of them as soon as the record exists, and
none before. The staged directories are then renamed into their tables, which therefore remain
plain Parquet for other tools. If the job is interrupted, readers locate the remaining partitions
through the record, and the next writer completes the renames. Only one writer may run at a time.

Replaced partitions are retained under ``_replaced``, and completed commit records under ``_commits``.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string
from pyspark.sql.types import StructType

from firmatlas.catalog import PARTITION_COLUMNS
from firmatlas.session import run_concurrently
from firmatlas.sources import folders
from firmatlas.sources.tables import month_folders, partition_path, read_table

STAGING_DIR = "_stages"
REPLACED_DIR = "_replaced"
_COMMITS_DIR = "_commits"
_PENDING_COMMIT_FILE = f"{_COMMITS_DIR}/unfinished.json"

# A table name, followed by the value of each partition column.
Partition = tuple


@dataclass(frozen=True)
class Commit:
    """A commit record of warehouse-relative partition paths to publish (``filled``) or drop (``emptied``)."""

    name: str
    stage: str
    levels: Sequence[str]
    filled: Sequence[str]
    emptied: Sequence[str]


def read_pending_commit(spark: SparkSession, warehouse: str) -> Commit | None:
    text = folders.read_text(spark, f"{warehouse}/{_PENDING_COMMIT_FILE}")
    return None if text is None else Commit(**json.loads(text))


def finish_commit(spark: SparkSession, warehouse: str) -> None:
    """Complete the pending commit, if any, by moving its partitions into place. Safe to retry if interrupted."""
    if (commit := read_pending_commit(spark, warehouse)) is None:
        return
    to_publish = defaultdict(set)
    to_drop = defaultdict(set)
    for by_parent, paths in ((to_publish, commit.filled), (to_drop, commit.emptied)):
        for parent, name in map(posixpath.split, paths):
            by_parent[parent].add(name)

    def move_partitions(parent: str) -> None:
        staged_dir = f"{warehouse}/{commit.stage}/{parent}"
        live_dir = f"{warehouse}/{parent}"
        staged_names = set(folders.list_names(spark, staged_dir))
        pending_names = staged_names & to_publish[parent]
        if (
            pending_names
            and pending_names == staged_names
            and not folders.exists(spark, live_dir)
        ):
            folders.make_folder(spark, posixpath.dirname(live_dir))
            folders.move(spark, staged_dir, live_dir)
            return
        replaced_names = (pending_names | to_drop[parent]) & set(
            folders.list_names(spark, live_dir)
        )
        folders.move_all(
            spark,
            replaced_names,
            live_dir,
            f"{warehouse}/{REPLACED_DIR}/{commit.name}/{parent}",
        )
        folders.move_all(spark, pending_names, staged_dir, live_dir)

    run_concurrently(spark, move_partitions, to_publish.keys() | to_drop.keys())
    folders.move(
        spark,
        f"{warehouse}/{_PENDING_COMMIT_FILE}",
        f"{warehouse}/{_COMMITS_DIR}/{commit.name}.json",
    )


def read_published(
    spark: SparkSession, warehouse: str, table: str, schema: str
) -> DataFrame:
    """Read the ``schema`` columns of a table as of the latest commit, even if that commit is still pending."""
    commit = read_pending_commit(spark, warehouse)
    if commit is None:
        return read_table(spark, f"{warehouse}/{table}", schema)
    output_cols = StructType.fromDDL(schema).names
    schema = ", ".join(
        [
            schema,
            *(
                f"{partition_col} string"
                for partition_col in commit.levels
                if partition_col not in output_cols
            ),
        ]
    )
    staging_root = f"{warehouse}/{commit.stage}"
    table_partitions = (path for path in commit.filled if path.startswith(f"{table}/"))
    pending_partitions = [
        path
        for path in table_partitions
        if folders.exists(spark, f"{staging_root}/{path}")
    ]
    partition_path_col = format_string(
        partition_path(table, dict.fromkeys(commit.levels, "%s")), *commit.levels
    )
    live_df = read_table(spark, f"{warehouse}/{table}", schema).filter(
        ~partition_path_col.isin([*pending_partitions, *commit.emptied])
    )
    staged_df = read_table(spark, f"{staging_root}/{table}", schema).filter(
        partition_path_col.isin(pending_partitions)
    )
    return live_df.unionByName(staged_df).select(*output_cols)


@dataclass(frozen=True)
class StagingArea:
    """The directory where one run writes tables before publishing them to ``warehouse``."""

    spark: SparkSession
    warehouse: str
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def periods(self, table: str) -> set[int]:
        """Return the periods for which ``table`` has staged rows."""
        return {period for period, _ in month_folders(self.spark, self.path(table))}

    def commit_months(self, tables: Iterable[str], periods: Collection[int]) -> None:
        """Overwrite ``periods`` in ``tables`` with the staged data, dropping partitions that have none."""
        to_publish, to_drop = [], []
        for table in tables:
            staged_periods = self.periods(table)
            for period in periods:
                (to_publish if period in staged_periods else to_drop).append(
                    (table, *divmod(period, 100))
                )
            # Another loader may have zero-padded the month, and that partition must be dropped too.
            live_partitions = month_folders(self.spark, f"{self.warehouse}/{table}")
            partition_values = (
                (period // 100, path.rpartition("=")[2])
                for period, path in live_partitions
                if period in periods
            )
            to_drop += [
                (table, year, month)
                for year, month in partition_values
                if month != str(int(month))
            ]
        self.commit(PARTITION_COLUMNS, to_publish, to_drop)

    def commit(
        self,
        partition_cols: Sequence[str],
        to_publish: Iterable[Partition],
        to_drop: Iterable[Partition] = (),
    ) -> None:
        """Atomically replace the ``to_publish`` partitions with their staged versions and remove ``to_drop``."""
        to_publish, to_drop = (
            sorted(
                {
                    partition_path(table, dict(zip(partition_cols, values)))
                    for table, *values in partitions
                }
            )
            for partitions in (to_publish, to_drop)
        )
        if not to_publish and not to_drop:
            return
        finish_commit(self.spark, self.warehouse)
        commit_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        commit = Commit(
            commit_id,
            f"{STAGING_DIR}/{posixpath.basename(self.root)}",
            partition_cols,
            to_publish,
            to_drop,
        )
        folders.write_text(
            self.spark,
            f"{self.root}/_{commit_id}.json",
            json.dumps(asdict(commit), indent=1),
        )
        folders.make_folder(self.spark, f"{self.warehouse}/{_COMMITS_DIR}")
        folders.move(
            self.spark,
            f"{self.root}/_{commit_id}.json",
            f"{self.warehouse}/{_PENDING_COMMIT_FILE}",
        )
        finish_commit(self.spark, self.warehouse)


@contextmanager
def staging(spark: SparkSession, warehouse: str) -> Iterator[StagingArea]:
    """Yield a new staging area. Uncommitted data is deleted on exit, unless a commit is still pending."""
    finish_commit(spark, warehouse)

    def has_pending_commit(_: str) -> bool:
        return read_pending_commit(spark, warehouse) is not None

    with folders.scratch_folder(
        spark, "stage", f"{warehouse}/{STAGING_DIR}", has_pending_commit
    ) as root:
        yield StagingArea(spark, warehouse, root)
