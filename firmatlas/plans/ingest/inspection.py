"""Scan raw archive records and validate archives for loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, size, when

from firmatlas.catalog import DATASETS, Dataset
from firmatlas.functions.parsing import build_cast_failure_sql
from firmatlas.sources.feeds import SOURCE_ARCHIVES
from firmatlas.sources.records import (
    has_surplus,
    filter_record_rows,
    scan_records,
    scan_zip_files,
)
from firmatlas.sources.site import (
    ARCHIVE_KEY,
    dataset_name_column,
    downloads_from_landing,
    downloads_from_responses,
)

_ARCHIVE_COLUMNS = ("archive_id", *ARCHIVE_KEY, "dataset", "fetched")
_COUNT_COLUMNS = ("records", "short_records", "surplus_records", "bad_amounts")


def inspect_records(
    downloads: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    whole_in_tasks: int | None = None,
) -> DataFrame:
    """Scan ``downloads``, which must have a ``dataset`` column, and add validation flags to each record.

    An unreadable archive may still yield some records; use ``summarize_validation`` to find the valid archives.
    """
    field_count_cases = " ".join(
        f"WHEN '{dataset.name}' THEN {len(dataset.fields)}" for dataset in datasets
    )
    expected_field_count = expr(f"CASE dataset {field_count_cases} END")
    cast_failure_conditions = [
        f"dataset = '{dataset.name}' AND "
        + build_cast_failure_sql(
            f"get(fields, {dataset.columns.index(name)})",
            dataset.fields[name],
            dataset.null_words,
        )
        for dataset in datasets
        for name in dataset.numeric_columns
    ]
    archives = downloads.withColumn("fetched", col("error").isNull()).select(
        *_ARCHIVE_COLUMNS, "source", "error"
    )
    return scan_records(
        archives, check_first=False, whole_in_tasks=whole_in_tasks
    ).withColumns(
        {
            "is_record": col("fields").isNotNull(),
            "is_short": col("fields").isNotNull()
            & (size("fields") < expected_field_count),
            "has_surplus": has_surplus(expected_field_count),
            "has_bad_amount": expr(" OR ".join(cast_failure_conditions) or "false"),
        }
    )


def summarize_validation(records: DataFrame) -> DataFrame:
    """Aggregate ``inspect_records`` output per archive into counts, ``seconds``, ``verdict`` and any ``error``."""
    flags = ("is_record", "is_short", "has_surplus", "has_bad_amount")
    # Group by the error text first so that the pass over all records remains a hash aggregation.
    partial_counts = records.groupBy(*_ARCHIVE_COLUMNS, "error").agg(
        *(count_if(flag).alias(name) for flag, name in zip(flags, _COUNT_COLUMNS)),
        F.sum("seconds").alias("seconds"),
    )
    archives = partial_counts.groupBy(*_ARCHIVE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "seconds")),
        F.max("error").alias("error"),
    )
    validation_status = expr("""CASE WHEN dataset IS NULL THEN 'no_dataset'
                WHEN NOT fetched THEN 'not_fetched'
                WHEN error IS NOT NULL THEN 'unreadable'
                WHEN surplus_records > 0 THEN 'surplus_fields'
                WHEN bad_amounts > 0 THEN 'bad_amount'
                ELSE 'valid' END""")
    error_message = expr(
        """CASE WHEN error IS NOT NULL THEN error
                WHEN surplus_records > 0 THEN format_string('%d record(s) with surplus fields', surplus_records)
                WHEN bad_amounts > 0 THEN format_string('%d record(s) with a bad amount', bad_amounts) END"""
    )
    return archives.withColumns({"verdict": validation_status, "error": error_message})


def archive_validation_report(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run the load and return the validation status and record counts of every available archive.

    Counts are null for archives that match no dataset, were not fetched or are unreadable.
    """
    downloads = downloads_from_responses(
        SOURCE_ARCHIVES.read(spark, source)
    ).withColumn("dataset", dataset_name_column())
    downloads = downloads.withColumn(
        "source", when(col("dataset").isNotNull(), col("source"))
    )
    was_read = col("verdict").isin("valid", "surplus_fields", "bad_amount")
    return summarize_validation(inspect_records(downloads)).select(
        "archive_id",
        *ARCHIVE_KEY,
        "verdict",
        *(when(was_read, col(name)).alias(name) for name in _COUNT_COLUMNS),
    )


def archive_records_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return the numbered raw records of every readable archive, parsed from its bytes without applying a schema."""
    downloads = downloads_from_responses(SOURCE_ARCHIVES.read(spark, source))
    return filter_record_rows(scan_records(downloads.select("archive_id", "source")))


def landed_records_scan(
    spark: SparkSession, landing_dir: str, periods: Sequence[int] | None = None
) -> DataFrame:
    """Return the numbered raw records of every readable ZIP file in ``<landing_dir>/<yyyy>-<MM>/``.

    Filters on ``year``, ``month`` or ``archive_name`` are pushed down, so non-matching archives are
    never opened. If ``periods`` is given, only those months' directories are listed. Unlike a binary
    column, a file has no size limit: it is never fully loaded into memory and is parsed by multiple tasks.
    """
    return scan_zip_files(
        downloads_from_landing(spark, landing_dir, periods).select(
            *ARCHIVE_KEY, "source"
        )
    )
