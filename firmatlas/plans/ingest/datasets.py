"""Load selected datasets from all available archives and return the resulting tables.

Invalid archives produce no rows; the error is recorded in the warehouse's load log. Archives that
are already loaded are skipped, so reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmatlas import catalog
from firmatlas.catalog import Dataset
from firmatlas.functions.periods import validate_year_month
from firmatlas.operators.joins import union_by_name
from firmatlas.plans.ingest.loader import load_new_archives
from firmatlas.plans.lookup.enrichment import LOOKUP_DATASETS, RESULT_COLUMNS, enrich
from firmatlas.sources.feeds import SOURCE_ARCHIVES
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.registry import Registry, snapshot_filter
from firmatlas.sources.site import downloads_from_responses


def ingest_datasets(
    responses: DataFrame, datasets: Sequence[Dataset], warehouse: str | None = None
) -> Registry:
    """Load built-in or custom ``datasets`` from the download site's ``responses``."""
    warehouse = warehouse or new_folder_path(responses.sparkSession, "warehouse")
    load_new_archives(downloads_from_responses(responses), warehouse, datasets)
    return Registry(responses.sparkSession, warehouse)


def _ingest_dataset(
    spark: SparkSession, source: str, dataset: Dataset, warehouse: str | None
) -> DataFrame:
    return ingest_datasets(
        SOURCE_ARCHIVES.read(spark, source), [dataset], warehouse
    ).table(dataset)


def ingest_establishments(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the establishment archives for all months into a typed table."""
    return _ingest_dataset(spark, source, catalog.ESTABLISHMENTS, warehouse)


def ingest_companies(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the company archives for all months. An archive with any unparseable amount is rejected entirely."""
    return _ingest_dataset(spark, source, catalog.COMPANIES, warehouse)


def ingest_partners(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the partner archives for all months into a typed table."""
    return _ingest_dataset(spark, source, catalog.PARTNERS, warehouse)


def ingest_tax_regimes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the tax-regime archives for all months into a typed table."""
    return _ingest_dataset(spark, source, catalog.TAX_REGIMES, warehouse)


def ingest_code_tables(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the five code lists into separate tables and return their union."""
    registry = ingest_datasets(
        SOURCE_ARCHIVES.read(spark, source), catalog.CODE_LISTS, warehouse
    )
    return union_by_name(
        registry.table(dataset).select(lit(dataset.name).alias("dataset"), "*")
        for dataset in catalog.CODE_LISTS
    )


def ingest_then_enrich(
    spark: SparkSession,
    source: str,
    year: int | str = 2024,
    month: int | str = 3,
    warehouse: str | None = None,
) -> DataFrame:
    """Load one month's archives into the warehouse and return that month's enriched establishments."""
    responses = SOURCE_ARCHIVES.read(spark, source).filter(
        snapshot_filter(*validate_year_month(year, month))
    )
    registry = ingest_datasets(responses, LOOKUP_DATASETS, warehouse).at(year, month)
    return enrich(registry.table(catalog.ESTABLISHMENTS), registry).select(
        *RESULT_COLUMNS
    )
