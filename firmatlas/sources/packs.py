"""Partition folders shared by multiple small archives from the same month.

Creating, listing and opening a file and a folder costs more than parsing a small archive. Within a
*pack*, the ``source_archive`` column identifies each row's archive in place of the folder name, so
each archive can still be counted and replaced independently.
"""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from firmatlas.catalog import Dataset
from firmatlas.operators.joins import skew_safe_join
from firmatlas.sources import folders
from firmatlas.sources.commits import StagingArea
from firmatlas.sources.tables import partition_path, read_table, table_writer

PACK_PREFIX = "pack-"
SOURCE_ARCHIVE_COLUMN = "source_archive"


def list_archive_folders(
    spark: SparkSession, table_path: str, year: int, month: int
) -> set[str]:
    """Return the ``archive_name`` partition values for one month of a table."""
    names = folders.list_names(
        spark,
        partition_path(table_path, {"year": year, "month": month}),
        "archive_name=*",
    )
    return {name.removeprefix("archive_name=") for name in names}


def filter_pack_names(names: Collection[str]) -> list[str]:
    return [name for name in names if name.startswith(PACK_PREFIX)]


def stage_packs_without(
    staging_area: StagingArea,
    dataset: Dataset,
    year: int,
    month: int,
    packs: list[str],
    excluded_archives: Collection[str],
) -> list[str]:
    """Return the stored ``packs`` with rows from ``excluded_archives``, staging their other rows under the same names."""
    spark = staging_area.spark
    partition_spec = {"year": year, "month": month}
    fields_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in dataset.fields.items()
    )
    live_path = partition_path(
        f"{staging_area.warehouse}/{dataset.name}", partition_spec
    )
    existing = read_table(
        spark,
        live_path,
        f"{fields_ddl}, {SOURCE_ARCHIVE_COLUMN} string, archive_name string",
    )
    excluded_keys = spark.createDataFrame(
        pa.table(
            {SOURCE_ARCHIVE_COLUMN: pa.array(list(excluded_archives), pa.string())}
        )
    )

    pack_members = (
        existing.filter(col("archive_name").isin(packs))
        .select("archive_name", SOURCE_ARCHIVE_COLUMN)
        .distinct()
    )
    affected_packs = [
        pack
        for (pack,) in skew_safe_join(
            pack_members, excluded_keys, SOURCE_ARCHIVE_COLUMN, "semi"
        )
        .select("archive_name")
        .distinct()
        .collect()
    ]
    if affected_packs:
        retained = skew_safe_join(
            existing.filter(col("archive_name").isin(affected_packs)),
            excluded_keys,
            SOURCE_ARCHIVE_COLUMN,
            "anti",
        )
        retained = retained.repartition("archive_name").sortWithinPartitions(
            "archive_name", dataset.key
        )
        table_writer(retained, ["archive_name"]).save(
            partition_path(staging_area.path(dataset.name), partition_spec),
            mode="append",
        )
    return affected_packs
