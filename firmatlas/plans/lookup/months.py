"""Lookup enrichment for full monthly snapshots. Months written by ``store_bucketed_months`` need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, struct, to_json

from firmatlas import catalog, defaults
from firmatlas.catalog import Dataset
from firmatlas.functions.identifiers import cnpj
from firmatlas.functions.periods import validate_year_month, to_period
from firmatlas.operators.joins import skew_safe_join
from firmatlas.plans.lookup.enrichment import (
    RESULT_COLUMNS,
    SAME_MONTH_SCOPE,
    build_company_profiles,
    find_hot_company_keys,
    enrich,
)
from firmatlas.plans.lookup.requests import JSON_OPTIONS, json_record
from firmatlas.sources.buckets import apply_by_layout
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.registry import Registry
from firmatlas.sources.tables import MAX_ROWS_PER_FILE, partition_path, overwrite_month


def _enrich_month(
    spark: SparkSession, source: str, year: int | str, month: int | str
) -> DataFrame:
    registry = Registry(spark, source).at(*validate_year_month(year, month))
    return apply_by_layout(
        registry, lambda subset: enrich(subset.table(catalog.ESTABLISHMENTS), subset)
    ).select(*RESULT_COLUMNS)


def company_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return company profiles for every month. Rows with a null key are kept and numbered as one group."""

    def build_profiles(subset: Registry) -> DataFrame:
        companies = subset.table(catalog.COMPANIES)
        tax_regimes = subset.table(catalog.TAX_REGIMES)
        hot_keys = (
            None
            if subset.colocated
            else find_hot_company_keys(companies, tax_regimes, SAME_MONTH_SCOPE)
        )
        legal_forms = subset.table(catalog.LEGAL_FORMS)
        return build_company_profiles(
            companies,
            tax_regimes,
            legal_forms,
            SAME_MONTH_SCOPE,
            hot_keys,
            subset.colocated,
        )

    return apply_by_layout(Registry(spark, source), build_profiles)


def enrich_registry_month(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    output: str | None = None,
) -> DataFrame:
    """Enrich and write all establishments for a month. A rerun overwrites only that month's partition."""
    enriched = _enrich_month(spark, source, year, month)
    return overwrite_month(
        enriched, output or new_folder_path(spark, "enriched"), year, month
    )


def export_registry_json(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    output: str | None = None,
) -> DataFrame:
    """Write a month's enriched establishments as UTF-8 JSON Lines and return the lines written.

    Files are written to ``<output>/year=<year>/month=<month>``, overwriting any previous export.
    """
    year, month = validate_year_month(year, month)
    partition_dir = partition_path(
        output or new_folder_path(spark, "export"), {"year": year, "month": month}
    )
    json_lines = _enrich_month(spark, source, year, month).select(
        to_json(json_record(), JSON_OPTIONS)
    )
    json_lines.write.mode("overwrite").option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    ).text(partition_dir)
    return spark.read.text(partition_dir).select(
        get_json_object("value", "$.cnpj").alias("cnpj"), col("value").alias("record")
    )


def enrich_with_latest_available(
    spark: SparkSession, source: str, year: int | str = 2024, month: int | str = 2
) -> DataFrame:
    """Add company, municipality and activity names to establishments, falling back to earlier snapshots.

    Each name comes from the latest snapshot containing the key, as of the given month, and is
    returned with that snapshot's period. Establishment rows are neither duplicated nor dropped.
    """
    registry = Registry(spark, source)
    history = registry.until(to_period(year, month))

    def get_latest_values(
        dataset: Dataset, value_column: str, value_alias: str, period_alias: str
    ) -> DataFrame:
        latest_df = (
            history.keyed(dataset)
            .groupBy(dataset.key)
            .agg(F.max(struct("period", value_column)).alias("newest"))
        )
        return latest_df.selectExpr(
            dataset.key,
            f"newest.{value_column} AS {value_alias}",
            f"newest.period AS {period_alias}",
        )

    df = registry.at(year, month).table(catalog.ESTABLISHMENTS)
    df = df.select(
        cnpj().alias("cnpj"),
        "cnpj_basico",
        col("municipio").alias("place"),
        "cnae_fiscal_principal",
    )
    df = skew_safe_join(
        df,
        get_latest_values(
            catalog.COMPANIES, "razao_social", "razao_social", "company_period"
        ),
        "cnpj_basico",
    )
    df = skew_safe_join(
        df,
        get_latest_values(
            catalog.MUNICIPALITIES, "descricao", "municipio", "municipio_period"
        ),
        {"place": "codigo"},
    )
    df = skew_safe_join(
        df,
        get_latest_values(catalog.ACTIVITIES, "descricao", "cnae", "cnae_period"),
        {"cnae_fiscal_principal": "codigo"},
    )
    return df.drop("cnpj_basico", "place", "cnae_fiscal_principal")
