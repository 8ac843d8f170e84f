"""The individual parsing steps from raw text to typed values, exposed so their output can be inspected."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit

from firmatlas.catalog import COMPANIES, DATASETS, LARGE_DATASETS, Dataset
from firmatlas.functions.parsing import (
    normalize_nulls,
    parse_amount,
    parse_date,
    split_fields_to_columns,
)
from firmatlas.operators.joins import union_by_name
from firmatlas.sources.feeds import SOURCE_ARCHIVES
from firmatlas.sources.records import filter_record_rows, scan_records
from firmatlas.sources.registry import Registry
from firmatlas.sources.site import ARCHIVE_KEY, downloads_from_responses, with_dataset
from firmatlas.sources.workspace import save


def _union_all_datasets(read_dataset: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union all nine tables by name, adding a ``dataset`` column and filling missing columns with null."""
    return union_by_name(
        read_dataset(dataset).select(lit(dataset.name).alias("dataset"), "*")
        for dataset in DATASETS
    )


def records_with_column_names(spark: SparkSession, source: str) -> DataFrame:
    """Split the records of all readable archives into named columns, without validation or type casting."""
    downloads = with_dataset(
        downloads_from_responses(SOURCE_ARCHIVES.read(spark, source))
    )
    records = save(
        filter_record_rows(
            scan_records(downloads.select("dataset", *ARCHIVE_KEY, "source"))
        )
    )
    key_columns = (*ARCHIVE_KEY, "record_number")
    return _union_all_datasets(
        lambda dataset: split_fields_to_columns(
            records.filter(col("dataset") == dataset.name), dataset, *key_columns
        )
    )


def normalize_null_values(spark: SparkSession, source: str) -> DataFrame:
    """Replace empty strings and null markers with null in all raw extracts, leaving every field a string."""
    return _union_all_datasets(
        lambda dataset: normalize_nulls(Registry(spark, source).raw(dataset), dataset)
    )


def typed_tables(spark: SparkSession, source: str) -> DataFrame:
    """Return all tables with their declared types, as downstream jobs read them."""
    return _union_all_datasets(Registry(spark, source).table)


def parsed_date_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw value in the date columns with its parsed ``day`` and occurrence count."""
    registry = Registry(spark, source)
    raw_values = union_by_name(
        registry.raw(dataset).select(explode(array(*date_columns)).alias("raw_value"))
        for dataset in LARGE_DATASETS
        if (
            date_columns := [
                name
                for name, field_type in dataset.fields.items()
                if field_type == "date"
            ]
        )
    )
    counts = raw_values.groupBy("raw_value").agg(count("*").alias("occurrences"))
    return counts.select(
        "raw_value", parse_date("raw_value").alias("day"), "occurrences"
    )


def parsed_amount_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw share capital value with its parsed ``amount`` and occurrence count."""
    grouped_values = (
        Registry(spark, source)
        .raw(COMPANIES)
        .groupBy(col("capital_social_da_empresa").alias("raw_value"))
    )
    counts = grouped_values.agg(count("*").alias("occurrences"))
    return counts.select(
        "raw_value", parse_amount("raw_value").alias("amount"), "occurrences"
    )
