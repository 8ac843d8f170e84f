"""Bucket monthly snapshots by company key, shuffling once on write instead of on every join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from firmatlas.catalog import CODE_LISTS, PARTITION_COLUMNS, Dataset
from firmatlas.functions.periods import period
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.plans.storage.compaction import months_being_loaded
from firmatlas.plans.storage.snapshots import is_stored_by_archive
from firmatlas.session import run_concurrently, parallelism
from firmatlas.sources import folders
from firmatlas.sources.buckets import (
    BUCKETED_DATASETS,
    HOT_KEYS_FOLDER,
    BUCKETS_FOLDER_PREFIX,
    BUCKET_KEY,
    write_buckets,
)
from firmatlas.sources.commits import read_published, staging
from firmatlas.sources.registry import Registry
from firmatlas.sources.site import ARCHIVE_KEY
from firmatlas.sources.tables import month_folders, table_writer
from firmatlas.sources.workspace import workspace

# Targets about 60 MB of establishments per bucket, with no single company exceeding 10% of a bucket.
ROWS_PER_BUCKET = 1_000_000
HOT_KEY_MIN_ROWS = 100_000


def _find_hot_company_keys(registry: Registry, min_rows: int) -> DataFrame:
    """Find the keys whose join yields at least ``min_rows`` rows in a month. Null keys count as one company.

    Returns the month and key as a ``company`` struct, plus one column per table with its number of salt values.
    """
    keys_df = union_by_name(
        registry.table(dataset).select(
            *PARTITION_COLUMNS, BUCKET_KEY, lit(dataset.name).alias("dataset")
        )
        for dataset in BUCKETED_DATASETS
    )
    tables = [dataset.name for dataset in BUCKETED_DATASETS]
    key_counts_df = keys_df.groupBy(*PARTITION_COLUMNS, BUCKET_KEY).agg(
        *(
            expr(f"greatest(count_if(dataset = '{table}'), 1D) AS {table}")
            for table in tables
        )
    )
    return key_counts_df.filter(expr(" * ".join(tables)) >= min_rows).select(
        struct(*PARTITION_COLUMNS, BUCKET_KEY).alias("company"),
        *(ceil(col(table) / min_rows).alias(table) for table in tables),
    )


def _repartition_by_bucket(
    df: DataFrame, salt_counts_df: DataFrame, periods: Sequence[int], buckets: int
) -> DataFrame:
    """Repartition by month and bucket, salting hot keys across partitions, and add the output folder as ``archive_name``."""
    company_key = struct(*PARTITION_COLUMNS, BUCKET_KEY)
    joined_df = skew_safe_join(
        df.withColumn("company", company_key), salt_counts_df, "company"
    )
    # Use the same hash that Spark uses to assign buckets.
    bucket_hash = F.hash(BUCKET_KEY).cast("long")
    salted_bucket = pmod(
        bucket_hash + coalesce(pmod(xxhash64(*df.columns), "pieces"), lit(0)),
        lit(buckets),
    )
    partition_id = (
        array_position(lit(list(periods)), period()) - 1
    ) * buckets + salted_bucket
    folder = when(
        col("pieces").isNull(), f"{BUCKETS_FOLDER_PREFIX}{buckets}"
    ).otherwise(HOT_KEYS_FOLDER)
    repartitioned_df = joined_df.repartitionById(
        len(periods) * buckets, partition_id.cast("int")
    )
    return repartitioned_df.select(*df.columns, folder.alias("archive_name"))


def _check_target(
    spark: SparkSession, warehouse: str, dataset: Dataset, periods: Sequence[int]
) -> None:
    table_path = f"{warehouse}/{dataset.name}"
    if not month_folders(spark, table_path):
        return
    if not is_stored_by_archive(spark, table_path):
        raise ValueError(
            f"{table_path} has no folders within its months; use a new warehouse or one that the loader made"
        )
    if loading_periods := {
        100 * year + month
        for year, month in months_being_loaded(spark, warehouse, dataset)
    } & set(periods):
        raise ValueError(
            f"{table_path} has an unfinished load in {sorted(loading_periods)}; resume it first"
        )


def bucket_months(
    registry: Registry,
    warehouse: str,
    buckets: int | None = None,
    crowded_rows: int = HOT_KEY_MIN_ROWS,
) -> None:
    """Write the months of ``registry`` to ``warehouse`` as bucketed tables, with their code lists, in a single commit."""
    spark = registry.spark
    row_counts = union_by_name(
        registry.table(dataset).groupBy(period().alias("period")).count()
        for dataset in BUCKETED_DATASETS
    )
    row_counts = dict(row_counts.groupBy("period").max("count").collect())
    periods = sorted(row_counts)
    folders.make_folder(spark, warehouse)
    if not periods:
        return
    buckets = buckets or max(
        math.ceil(max(row_counts.values()) / ROWS_PER_BUCKET), parallelism(spark)
    )
    in_place = folders.qualify_path(spark, warehouse) == folders.qualify_path(
        spark, registry.root
    )
    datasets = BUCKETED_DATASETS if in_place else BUCKETED_DATASETS + CODE_LISTS

    with workspace(spark, "bucketing") as work, staging(spark, warehouse) as stage:
        run_concurrently(
            spark,
            lambda dataset: _check_target(spark, warehouse, dataset, periods),
            datasets,
        )
        hot_keys_df = work.save(_find_hot_company_keys(registry, crowded_rows))

        def stage_dataset(dataset: Dataset) -> None:
            df = registry.during(periods).table(dataset)
            path = stage.path(dataset.name)
            if dataset in BUCKETED_DATASETS:
                df = _repartition_by_bucket(
                    df,
                    hot_keys_df.selectExpr("company", f"{dataset.name} AS pieces"),
                    periods,
                    buckets,
                )
                write_buckets(df, path, buckets)
            else:
                table_writer(
                    df.withColumn("archive_name", lit(dataset.first_archive)),
                    ARCHIVE_KEY,
                ).save(path)

        run_concurrently(spark, stage_dataset, datasets)
        stage.commit_months([dataset.name for dataset in datasets], periods)


def store_bucketed_months(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    periods: Sequence[int] | None = None,
    buckets: int | None = None,
    crowded_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Bucket establishments, companies and tax regimes by company key so they can be joined without a shuffle.

    Full-month enrichment jobs use the buckets when they read from ``warehouse``, which may be ``source``
    itself if the loader created it. By default all ``periods`` are processed and ``buckets`` is derived
    from their size. Hot keys (companies whose join yields at least ``crowded_rows`` rows) are stored outside
    the buckets to avoid task skew. Returns the total and hot-key row counts per table and month.
    """
    warehouse = warehouse or folders.new_folder_path(spark, "warehouse")
    registry = Registry(spark, source)
    bucket_months(
        registry if periods is None else registry.during(periods),
        warehouse,
        buckets,
        crowded_rows,
    )
    published_df = union_by_name(
        read_published(
            spark,
            warehouse,
            dataset.name,
            f"{dataset.typed_schema}, archive_name string",
        ).select(lit(dataset.name).alias("dataset"), *ARCHIVE_KEY)
        for dataset in BUCKETED_DATASETS
    )
    return published_df.groupBy("dataset", *PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count_if(col("archive_name") == HOT_KEYS_FOLDER).alias("crowded_rows"),
    )
