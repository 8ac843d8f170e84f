"""Monthly snapshots bucketed by company, so that joins on the company key avoid a shuffle.

A bucketed month has two subpartitions in each of the three tables joined on that key. One holds
Spark buckets, one sorted file each, which allow colocated joins. A bucket is read by a single task
and cannot be split, so hot keys (companies with very many rows) are stored in the other
subpartition and go through the usual skew-safe shuffle join.

Both use the loader's ``archive_name`` partition column, and their directory names are the only layout
metadata. If another subpartition is added or replaces them, the month is read as unbucketed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from firmatlas.catalog import COMPANIES, ESTABLISHMENTS, TAX_REGIMES, Dataset
from firmatlas.functions.parsing import sql_text
from firmatlas.functions.periods import period
from firmatlas.operators.joins import union_by_name
from firmatlas.sources import folders
from firmatlas.sources.commits import read_pending_commit
from firmatlas.sources.registry import Registry, snapshot_filter
from firmatlas.sources.site import ARCHIVE_KEY
from firmatlas.sources.tables import (
    month_folders,
    create_empty_df,
    read_table,
    with_period_columns,
    table_writer,
)

BUCKET_KEY = "cnpj_basico"
BUCKETED_DATASETS = (ESTABLISHMENTS, COMPANIES, TAX_REGIMES)
# Names of the two subpartitions; the first is suffixed with the number of buckets.
BUCKETS_FOLDER_PREFIX = "buckets"
HOT_KEYS_FOLDER = "crowded"

_BUCKETS_FOLDER_PATTERN = re.compile(f"archive_name={BUCKETS_FOLDER_PREFIX}([0-9]+)")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in its catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"firmatlas_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(rows: DataFrame, path: str, num_buckets: int) -> None:
    """Write a new bucketed table, subpartitioned by ``archive_name``. Each task should hold whole buckets."""
    with _temp_table_name(rows.sparkSession) as table_name:
        writer = (
            table_writer(rows, ARCHIVE_KEY)
            .bucketBy(num_buckets, BUCKET_KEY)
            .sortBy(BUCKET_KEY)
        )
        writer.saveAsTable(
            table_name, path=folders.qualify_path(rows.sparkSession, path)
        )


def _read_buckets(
    spark: SparkSession, path: str, dataset: Dataset, num_buckets: int
) -> DataFrame:
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in dataset.fields.items()
    )
    if not folders.exists(spark, path):
        return create_empty_df(spark, StructType.fromDDL(schema))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) "
            f"INTO {num_buckets} BUCKETS LOCATION {sql_text(folders.qualify_path(spark, path))}"
        )
        return spark.table(table_name)


@dataclass(frozen=True, kw_only=True)
class _BucketedRegistry(Registry):
    """A view of one month's bucketed companies, together with that month's code lists."""

    colocated = True

    period: int
    buckets: int

    def table(self, dataset: Dataset) -> DataFrame:
        year, month = divmod(self.period, 100)
        if dataset not in BUCKETED_DATASETS:
            return super().table(dataset).filter(snapshot_filter(year, month))
        path = f"{self.table_path(dataset)}/year={year}/month={month}/archive_name={BUCKETS_FOLDER_PREFIX}{self.buckets}"
        rows = _read_buckets(self.spark, path, dataset, self.buckets)
        return self._narrow(with_period_columns(rows, year, month), dataset)


@dataclass(frozen=True, kw_only=True)
class _UnbucketedRegistry(Registry):
    """A view of the remaining rows: the hot keys of the ``bucketed`` periods, and all rows of other periods."""

    bucketed: Sequence[int]

    def table(self, dataset: Dataset) -> DataFrame:
        if dataset not in BUCKETED_DATASETS:
            return super().table(dataset)
        rows = read_table(
            self.spark,
            self.table_path(dataset),
            f"{dataset.typed_schema}, archive_name string",
        )
        is_unbucketed = ~period().isin(list(self.bucketed)) | (
            col("archive_name") == HOT_KEYS_FOLDER
        )
        return self._narrow(rows.filter(is_unbucketed).drop("archive_name"), dataset)


def split_by_layout(registry: Registry) -> list[Registry]:
    """Split ``registry`` into views by storage layout, keeping each company's rows for a month in the same view."""
    spark = registry.spark
    if any(map(registry.is_raw, BUCKETED_DATASETS)) or read_pending_commit(
        spark, registry.root
    ):
        return [registry]
    entries_by_period: dict[int, set[str]] = {}
    for dataset in BUCKETED_DATASETS:
        for snapshot_period, path in month_folders(spark, registry.table_path(dataset)):
            if registry.periods is None or snapshot_period in registry.periods:
                visible_entries = (
                    name
                    for name in folders.list_names(spark, path)
                    if not name.startswith(("_", "."))
                )
                entries_by_period.setdefault(snapshot_period, set()).update(
                    visible_entries
                )

    views = []
    for snapshot_period, entries in sorted(entries_by_period.items()):
        candidate_entries = entries - {f"archive_name={HOT_KEYS_FOLDER}"}
        if len(candidate_entries) == 1 and (
            bucket_match := _BUCKETS_FOLDER_PATTERN.fullmatch(candidate_entries.pop())
        ):
            views.append(
                _BucketedRegistry(
                    **vars(registry),
                    period=snapshot_period,
                    buckets=int(bucket_match[1]),
                )
            )
    if not views:
        return [registry]
    if sum(map(len, entries_by_period.values())) == len(views):
        return views
    return [
        *views,
        _UnbucketedRegistry(**vars(registry), bucketed=[view.period for view in views]),
    ]


def apply_by_layout(
    registry: Registry, plan: Callable[[Registry], DataFrame]
) -> DataFrame:
    """Apply ``plan`` to each layout's view and union the results. It must join only within a company and month."""
    return union_by_name(plan(view) for view in split_by_layout(registry))
