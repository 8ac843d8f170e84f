"""Compact a table's small files into fewer files sorted by key, so that lookups can skip most of them."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, xxhash64

from firmatlas.catalog import ESTABLISHMENTS, PARTITION_COLUMNS, Dataset, get_dataset
from firmatlas.functions.identifiers import fingerprint
from firmatlas.operators.joins import skew_safe_join
from firmatlas.plans.storage.snapshots import is_stored_by_archive
from firmatlas.session import run_concurrently
from firmatlas.sources.commits import finish_commit, staging
from firmatlas.sources.load_log import LoadLog, archive_histories
from firmatlas.sources.registry import Registry, snapshot_filter
from firmatlas.sources.site import with_dataset
from firmatlas.sources.tables import MAX_ROWS_PER_FILE, partition_path, table_writer
from firmatlas.sources.workspace import leaves_only_its_result, save

logger = logging.getLogger(__name__)

# In tables created by the loader, this partition replaces all of a month's archive partitions.
COMPACTED_PARTITION = "archive_name=compacted"
# Each file's rows are sorted by a single task, so files are also limited by their in-memory size.
BYTES_PER_FILE = 256 << 20


def _read_with_file_positions(
    spark: SparkSession, table: str, schema: str
) -> DataFrame:
    """Read a Parquet table, adding each row's file path (``file``) and row index within that file (``position``)."""
    df = spark.read.schema(schema).parquet(table)
    return df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS position"
    )


def _compute_checksums(
    rows: DataFrame, columns: Sequence[str], *group_columns: str
) -> DataFrame:
    """Compute the row count, checksum and estimated size per group, to detect lost, duplicated or modified rows."""
    checksum = F.sum(fingerprint(columns).cast("decimal(20, 0)"))
    dtypes = dict(rows.dtypes)
    string_size_exprs = (
        f"coalesce(octet_length(`{name}`), 0)"
        for name in columns
        if dtypes[name] == "string"
    )
    size_bytes = F.sum(expr(" + ".join([f"{8 * len(columns)}L", *string_size_exprs])))
    return rows.groupBy(*group_columns).agg(
        count("*").alias("rows"), checksum.alias("checksum"), size_bytes.alias("bytes")
    )


def months_being_loaded(
    spark: SparkSession, warehouse: str, dataset: Dataset
) -> set[tuple[int, int]]:
    """Return the months with unfinished loads. Their archive partitions must be kept, as a resumed load overwrites them."""
    unfinished_df = archive_histories(LoadLog(spark, warehouse).state()).filter(
        "last_event = 'started' AND NOT loaded"
    )
    return {
        tuple(row)
        for row in with_dataset(unfinished_df, [dataset])
        .select(*PARTITION_COLUMNS)
        .distinct()
        .collect()
    }


@leaves_only_its_result
def compact_table(
    spark: SparkSession,
    warehouse: str,
    name: str = ESTABLISHMENTS.name,
    rows_per_file: int = MAX_ROWS_PER_FILE,
    bytes_per_file: int = BYTES_PER_FILE,
) -> DataFrame:
    """Compact each month of the table ``name`` and return per-month statistics of the result.

    A month's rows, across all its archives, are range-partitioned by key into a staged copy. The
    copy is verified against the live data by row count and checksum, then swapped in by an atomic
    commit: readers see either the old files or the new ones, even if the run is interrupted. A hash
    of each row's original file and position breaks ties, so a hot key is spread over adjacent files
    instead of skewing one task, even if its rows are identical. Each file targets ``rows_per_file`` rows or
    ``bytes_per_file`` uncompressed bytes, whichever is reached first, but a month's file count never increases.
    """
    dataset = get_dataset(name)
    table_path = Registry(spark, warehouse).table_path(dataset)
    finish_commit(spark, warehouse)
    partitioned_by_archive = is_stored_by_archive(spark, table_path)
    loading_months = (
        months_being_loaded(spark, warehouse, dataset)
        if partitioned_by_archive
        else set()
    )

    live_df = _read_with_file_positions(spark, table_path, dataset.typed_schema)
    file_stats_by_month = _compute_checksums(
        live_df, dataset.columns, *PARTITION_COLUMNS, "file"
    ).groupBy(*PARTITION_COLUMNS)
    sum_exprs = (
        F.sum(metric).alias(metric) for metric in ("rows", "checksum", "bytes")
    )
    before_stats_df = save(
        file_stats_by_month.agg(*sum_exprs, count("*").alias("files_before"))
    )

    def compact_month(stats: Row) -> None:
        staged_month_path = partition_path(
            stage.path(name), {"year": stats.year, "month": stats.month}
        )
        output_path = (
            f"{staged_month_path}/{COMPACTED_PARTITION}"
            if partitioned_by_archive
            else staged_month_path
        )
        num_files = min(
            math.ceil(max(stats.rows / rows_per_file, stats.bytes / bytes_per_file)),
            stats.files_before,
        )
        month_df = live_df.filter(snapshot_filter(stats.year, stats.month)).withColumn(
            "tie", xxhash64("file", "position")
        )
        repartitioned_df = (
            month_df.select(*dataset.columns, "tie")
            .repartitionByRange(num_files, dataset.key, "tie")
            .drop("tie")
        )
        table_writer(
            repartitioned_df.sortWithinPartitions(dataset.key), max_rows_per_file=0
        ).save(output_path)
        written_df = spark.read.schema(repartitioned_df.schema).parquet(output_path)
        if tuple(_compute_checksums(written_df, dataset.columns).first()) != (
            stats.rows,
            stats.checksum,
            stats.bytes,
        ):
            raise RuntimeError(
                f"compacting {table_path} would change {stats.year}-{stats.month}; it is left as it was"
            )

    if loading_months:
        logger.warning(
            "%s has unfinished loads in the months %s, which are left as they are",
            name,
            sorted(loading_months),
        )
    months_to_compact = [
        stats
        for stats in before_stats_df.collect()
        if (stats.year, stats.month) not in loading_months
    ]
    with staging(spark, warehouse) as stage:
        run_concurrently(spark, compact_month, months_to_compact)
        stage.commit_months(
            [name], [100 * stats.year + stats.month for stats in months_to_compact]
        )

    key = col(dataset.key)
    after_stats_df = (
        _read_with_file_positions(spark, table_path, dataset.typed_schema)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_if(key.isNull()).alias("null_keys"),
            count_distinct(key).alias("companies"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
            count_distinct("file").alias("files_after"),
        )
    )
    report_df = skew_safe_join(
        after_stats_df,
        before_stats_df.select(*PARTITION_COLUMNS, "files_before"),
        PARTITION_COLUMNS,
    )
    return report_df.select(*after_stats_df.columns[:-1], "files_before", "files_after")
