"""Cast raw extracts to their typed schemas and store them as monthly snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from firmatlas.catalog import COMPANIES, ESTABLISHMENTS, PARTITION_COLUMNS, Dataset
from firmatlas.functions.parsing import cast_to_schema, build_cast_failure_sql
from firmatlas.functions.periods import validate_year_month, period
from firmatlas.operators.joins import union_by_name
from firmatlas.sources import folders
from firmatlas.sources.commits import StagingArea, finish_commit
from firmatlas.sources.registry import Registry, list_snapshot_periods
from firmatlas.sources.tables import (
    partition_path,
    overwrite_table,
    table_writer,
    overwrite_month,
    write_partitions,
)
from firmatlas.sources.workspace import workspace

logger = logging.getLogger(__name__)


def check_schema(rows: DataFrame, expected_schema: str) -> None:
    """Raise ``ValueError`` unless ``rows`` has exactly the expected columns and types, in any order."""
    expected = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(expected_schema)
    }
    actual = set(rows.dtypes)
    if actual != expected:
        raise ValueError(
            f"missing columns: {sorted(expected - actual)}; unexpected: {sorted(actual - expected)}"
        )


def count_unparseable_numbers(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the non-missing values that fail a numeric cast, by month, column and raw value."""
    invalid_values = union_by_name(
        raw_df.filter(
            build_cast_failure_sql(
                f"`{name}`", dataset.fields[name], dataset.null_words
            )
        ).select(
            *PARTITION_COLUMNS,
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
        )
        for name in dataset.numeric_columns
    )
    return invalid_values.groupBy(*invalid_values.columns).agg(
        count("*").alias("row_count")
    )


def store_snapshots(raw_df: DataFrame, dataset: Dataset, warehouse: str) -> DataFrame:
    """Cast ``raw_df`` to the dataset's schema, overwrite the months it contains, and return the table.

    A month with an unparseable number is rejected in full before any snapshot is written. The invalid
    values are reported in ``<warehouse>/refused/<table>``, and the other months are stored.
    """
    check_schema(raw_df, dataset.raw_schema)
    registry = Registry(raw_df.sparkSession, warehouse)
    if dataset.numeric_columns:
        report_dir = f"{warehouse}/refused"
        rejected_periods = list_snapshot_periods(
            overwrite_table(
                count_unparseable_numbers(raw_df, dataset), report_dir, dataset.name
            )
        )
        if rejected_periods:
            logger.warning(
                "refused the months %s of %s; see %s",
                rejected_periods,
                dataset.name,
                report_dir,
            )
            raw_df = raw_df.filter(~period().isin(rejected_periods))
    finish_commit(raw_df.sparkSession, warehouse)
    sorted_df = cast_to_schema(raw_df, dataset).sortWithinPartitions(
        *PARTITION_COLUMNS, dataset.key
    )
    write_partitions(sorted_df, registry.table_path(dataset))
    return registry.table(dataset)


def _store_extract(
    spark: SparkSession, source: str, dataset: Dataset, warehouse: str | None
) -> DataFrame:
    # Infer the schema from the files: an explicit schema would silently fill a missing column with nulls.
    raw_df = spark.read.parquet(Registry(spark, source).extract_path(dataset))
    return store_snapshots(
        raw_df, dataset, warehouse or folders.new_folder_path(spark, "warehouse")
    )


def store_establishment_snapshots(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Cast all raw establishment rows, store them partitioned by month and return the table."""
    return _store_extract(spark, source, ESTABLISHMENTS, warehouse)


def store_company_snapshots(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Cast and store the raw company rows, rejecting months with an unparseable share capital."""
    return _store_extract(spark, source, COMPANIES, warehouse)


def is_stored_by_archive(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table uses the loader's layout, with each month subpartitioned by archive."""
    current_dir = table_path
    for partition_col in (*PARTITION_COLUMNS, "archive_name"):
        partition_dirs = [
            name
            for name in folders.list_names(spark, current_dir)
            if name.startswith(f"{partition_col}=")
        ]
        if not partition_dirs:
            return False
        current_dir = f"{current_dir}/{partition_dirs[0]}"
    return True


def stage_months(
    stage: StagingArea, dataset: Dataset, rows: DataFrame, archive_name: str
) -> None:
    """Stage typed rows in the target table's layout, all under ``archive_name`` if it is partitioned by archive."""
    partition_cols = [*PARTITION_COLUMNS]
    if is_stored_by_archive(stage.spark, f"{stage.warehouse}/{dataset.name}"):
        rows = rows.withColumn("archive_name", lit(archive_name))
        partition_cols = [*partition_cols, "archive_name"]
    table_writer(
        rows.sortWithinPartitions(*partition_cols, dataset.key), partition_cols
    ).save(stage.path(dataset.name))


def replace_month(
    replacement_df: DataFrame,
    dataset: Dataset,
    warehouse: str,
    year: int | str,
    month: int | str,
) -> DataFrame:
    """Overwrite one month's partition with the typed rows of ``replacement_df``, and return the table.

    No other month's files are touched. ``"01"`` and ``1`` refer to the same month.
    """
    spark = replacement_df.sparkSession
    registry = Registry(spark, warehouse)
    year, month = validate_year_month(year, month)
    rows = replacement_df.drop(*PARTITION_COLUMNS)
    check_schema(rows.selectExpr("*", "0 AS year", "0 AS month"), dataset.typed_schema)
    finish_commit(spark, warehouse)
    table_path = registry.table_path(dataset)
    if is_stored_by_archive(spark, table_path):
        # Materialise the replacement first, because the overwrite deletes all of the month's archive partitions.
        with workspace(spark, "correction") as scratch:
            corrected_df = scratch.save(
                rows.withColumn("archive_name", lit("correction"))
            )
            overwrite_table(
                corrected_df,
                partition_path(table_path, {"year": year}),
                f"month={month}",
                ["archive_name"],
            )
    else:
        overwrite_month(rows.sortWithinPartitions(dataset.key), table_path, year, month)
    return registry.table(dataset)
