"""Migrate the Parquet store of a legacy single-machine loader without downloading the data again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    lit,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from firmatlas.catalog import DATASETS, PARTITION_COLUMNS, Dataset
from firmatlas.operators.joins import union_by_name
from firmatlas.session import run_concurrently
from firmatlas.sources import folders
from firmatlas.sources.commits import finish_commit
from firmatlas.sources.load_log import LoadLog, loaded_archives
from firmatlas.sources.site import ARCHIVE_KEY
from firmatlas.sources.tables import (
    create_empty_df,
    read_table,
    with_period_columns,
    write_partitions,
)
from firmatlas.sources.workspace import leaves_only_its_result, save

_MONTH_FOLDER_PATTERN = r"/year=([0-9]{4})/month=([0-9]{1,9})/[^/]*\z"


def _read_legacy_rows(spark: SparkSession, dataset: Dataset, *paths: str) -> DataFrame:
    """Read the dataset's fields from ``paths``, skipping the files' own year and month columns, which are empty."""
    schema = StructType(
        StructType.fromDDL(dataset.typed_schema).fields[: len(dataset.fields)]
    )
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _read_source_paths(spark: SparkSession, source: str, dataset: Dataset) -> DataFrame:
    """Return the ``dataset`` name and source file ``path`` for each of the dataset's rows in the legacy store."""
    path = f"{source}/{dataset.first_archive}"
    if not folders.exists(spark, path):
        return create_empty_df(spark, StructType.fromDDL("dataset string, path string"))
    return _read_legacy_rows(spark, dataset, path).select(
        lit(dataset.name).alias("dataset"), col("_metadata.file_path").alias("path")
    )


@leaves_only_its_result
def migrate_store(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Copy the legacy store ``<source>/<first archive>/year=Y/month=M`` into typed tables, and report on each month.

    The legacy loader does not normalise partition values, so ``month=1`` and ``month=01`` may both
    exist, one of them from an interrupted load. The partition with the most rows is copied in full and
    reported as ``source_month``; rows in the others are counted as ``rows_left_out``. Migrated months are
    logged as loaded, so the migration is idempotent and later loads fetch only the remaining shards.
    The legacy store is never modified.
    """
    files = union_by_name(
        run_concurrently(
            spark, lambda dataset: _read_source_paths(spark, source, dataset), DATASETS
        )
    )
    files = (
        files.groupBy("dataset", "path")
        .count()
        .filter(col("path").rlike(_MONTH_FOLDER_PATTERN))
    )
    year, raw_month = (
        regexp_extract("path", _MONTH_FOLDER_PATTERN, group) for group in (1, 2)
    )
    partition_counts = files.groupBy(
        "dataset", year.cast("int").alias("year"), raw_month.alias("spelled")
    ).agg(F.sum("count").alias("rows"))
    months = partition_counts.groupBy(
        "dataset", "year", col("spelled").cast("int").alias("month")
    ).agg(
        F.max(struct("rows", "spelled"))["spelled"].alias("source_month"),
        F.max("rows").alias("row_count"),
        (F.sum("rows") - F.max("rows")).alias("rows_left_out"),
    )
    archive_by_dataset = create_map(
        *(
            lit(name)
            for dataset in DATASETS
            for name in (dataset.name, dataset.first_archive)
        )
    )
    months = save(months.withColumn("archive_name", archive_by_dataset[col("dataset")]))

    finish_commit(spark, warehouse)
    load_log = LoadLog(spark, warehouse)
    pending_df = save(
        months.join(loaded_archives(load_log.state()), list(ARCHIVE_KEY), "anti")
    )
    pending_partitions = pending_df.collect()

    def migrate_dataset(dataset: Dataset) -> None:
        def read_partition(partition) -> DataFrame:
            path = f"{source}/{dataset.first_archive}/year={partition.year}/month={partition.source_month}"
            return with_period_columns(
                _read_legacy_rows(spark, dataset, path), partition.year, partition.month
            )

        rows = union_by_name(
            read_partition(partition)
            for partition in pending_partitions
            if partition.dataset == dataset.name
        )
        rows = rows.withColumn(
            "archive_name", lit(dataset.first_archive)
        ).sortWithinPartitions(*ARCHIVE_KEY, dataset.key)
        write_partitions(rows, f"{warehouse}/{dataset.name}", ARCHIVE_KEY)

    if pending_partitions:
        run_concurrently(
            spark,
            migrate_dataset,
            [
                dataset
                for dataset in DATASETS
                if any(row.dataset == dataset.name for row in pending_partitions)
            ],
        )
        load_log.append(pending_df, lit("loaded"))

    def read_keys(dataset: Dataset) -> DataFrame:
        table = read_table(spark, f"{warehouse}/{dataset.name}", dataset.typed_schema)
        return table.select(
            lit(dataset.name).alias("dataset"),
            *PARTITION_COLUMNS,
            col(dataset.key).alias("key"),
        )

    warehouse_stats = union_by_name(
        run_concurrently(spark, read_keys, DATASETS)
    ).groupBy("dataset", *PARTITION_COLUMNS)
    warehouse_stats = warehouse_stats.agg(
        count("*").alias("row_count"), count_distinct("key").alias("distinct_keys")
    )
    return months.drop("row_count", "archive_name").join(
        warehouse_stats, ["dataset", *PARTITION_COLUMNS]
    )
