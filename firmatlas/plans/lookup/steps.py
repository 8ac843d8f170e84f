"""Individual lookup steps run over full tables, for tracing the origin of a value or a duplicate row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from firmatlas import defaults
from firmatlas.catalog import (
    ACTIVITIES,
    COMPANIES,
    ESTABLISHMENTS,
    LEGAL_FORMS,
    MUNICIPALITIES,
    TAX_REGIMES,
)
from firmatlas.functions.identifiers import cnpj
from firmatlas.functions.labels import size_label, status_label
from firmatlas.functions.text import address_line, phone_number
from firmatlas.operators.numbering import find_hot_keys, add_row_numbers
from firmatlas.plans.lookup import enrichment
from firmatlas.plans.storage.bucketing import bucket_months
from firmatlas.sources.buckets import apply_by_layout
from firmatlas.sources.registry import Registry


def _read_establishments(spark: SparkSession, source: str) -> DataFrame:
    return Registry(spark, source).table(ESTABLISHMENTS).withColumn("cnpj", cnpj())


def _get_bucketed_registry(
    spark: SparkSession, source: str, warehouse: str | None
) -> Registry:
    registry = Registry(spark, source)
    if not registry.is_raw(COMPANIES):
        return registry
    return registry.stored_once(
        enrichment.LOOKUP_DATASETS,
        partial(bucket_months, registry),
        "buckets",
        warehouse,
    )


def establishments_of_month(
    spark: SparkSession,
    source: str,
    year: int | str | None = defaults.YEAR,
    month: int | str | None = defaults.MONTH,
) -> DataFrame:
    """Return the typed establishment rows for one snapshot."""
    return Registry(spark, source).at(year, month).table(ESTABLISHMENTS)


def establishments_of_company(
    spark: SparkSession, source: str, cnpj_basico: str | None = defaults.COMPANY
) -> DataFrame:
    """Return the typed establishment rows for one company across all snapshots."""
    return Registry(spark, source).for_companies(cnpj_basico).table(ESTABLISHMENTS)


def companies_with_tax_regime(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Join each company row to the tax regime flags for the same month.

    Bucketed months are joined without a shuffle. Raw extracts are bucketed into ``warehouse``
    on first use and rewritten only if they change.
    """

    def join_tax_regime(subset: Registry) -> DataFrame:
        tables = (subset.table(COMPANIES), subset.table(TAX_REGIMES))
        scope = enrichment.SAME_MONTH_SCOPE
        has_hot_keys = (
            not subset.colocated
            and enrichment.find_hot_company_keys(*tables, scope) is not None
        )
        joined = enrichment.add_tax_regime(
            *tables, scope, has_hot_keys, subset.colocated
        )
        return joined.select(
            "year",
            "month",
            "cnpj_basico",
            "razao_social",
            "opcao_pelo_simples",
            "opcao_pelo_mei",
        )

    return apply_by_layout(
        _get_bucketed_registry(spark, source, warehouse), join_tax_regime
    )


def companies_with_legal_form(spark: SparkSession, source: str) -> DataFrame:
    """Join each company row to its legal form description for the same month."""
    registry = Registry(spark, source)
    joined = enrichment.add_legal_form(
        registry.table(COMPANIES), registry.table(LEGAL_FORMS)
    )
    return joined.select(
        "year", "month", "cnpj_basico", "natureza_juridica", "descricao"
    )


def establishments_with_municipality(spark: SparkSession, source: str) -> DataFrame:
    """Join each establishment row to its municipality name for the same month."""
    joined = enrichment.add_municipality(
        _read_establishments(spark, source),
        Registry(spark, source).table(MUNICIPALITIES),
    )
    return joined.select("year", "month", "cnpj", "municipio", "municipio_name")


def establishments_with_activity(spark: SparkSession, source: str) -> DataFrame:
    """Join each establishment row to its main activity description for the same month."""
    joined = enrichment.add_activity(
        _read_establishments(spark, source), Registry(spark, source).table(ACTIVITIES)
    )
    return joined.select("year", "month", "cnpj", "cnae_fiscal_principal", "cnae")


def establishments_with_profile(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Join each establishment row to every profile its company has in the same month.

    Uses the same bucketed tables as ``companies_with_tax_regime``. Only hot company keys are shuffled.
    """
    profile_columns = enrichment.RESULT_COLUMNS[
        enrichment.RESULT_COLUMNS.index("base_cnpj") :
    ]

    def join_profile(subset: Registry) -> DataFrame:
        joined = enrichment.add_company_profile(subset.table(ESTABLISHMENTS), subset)
        return joined.select("year", "month", cnpj().alias("cnpj"), *profile_columns)

    return apply_by_layout(
        _get_bucketed_registry(spark, source, warehouse), join_profile
    )


def numbered_company_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return each company row with ``num``, its row number within the same month and company key."""
    key_columns = ["year", "month", "cnpj_basico"]
    companies = (
        Registry(spark, source)
        .table(COMPANIES)
        .select(*key_columns, "razao_social", "natureza_juridica", "porte_da_empresa")
    )
    return add_row_numbers(
        companies,
        key_columns,
        "num",
        find_hot_keys(companies, key_columns, enrichment.HOT_KEY_MIN_ROWS),
    )


def enrich_all_months(spark: SparkSession, source: str) -> DataFrame:
    """Return the lookup result columns for every establishment row, enriched from its own month."""
    registry = Registry(spark, source)
    return enrichment.enrich(registry.table(ESTABLISHMENTS), registry).drop(
        "cnpj_basico"
    )


def size_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each company size code in use with its display label and row count."""
    code_counts = (
        Registry(spark, source)
        .table(COMPANIES)
        .groupBy("porte_da_empresa")
        .agg(count("*").alias("row_count"))
    )
    return code_counts.select(
        "porte_da_empresa", size_label().alias("porte"), "row_count"
    )


def status_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each registration status code in use with its display label and row count."""
    code_counts = (
        Registry(spark, source)
        .table(ESTABLISHMENTS)
        .groupBy("situacao_cadastral")
        .agg(count("*").alias("row_count"))
    )
    return code_counts.select(
        "situacao_cadastral", status_label().alias("situacao"), "row_count"
    )


def establishment_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Return the full CNPJ and its three components for each establishment row."""
    return _read_establishments(spark, source).select(
        "year", "month", "cnpj_basico", "cnpj_ordem", "cnpj_dv", "cnpj"
    )


def establishment_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Return each establishment row's address, formatted as in lookup results."""
    return _read_establishments(spark, source).select(
        "year", "month", "cnpj", address_line().alias("endereco")
    )


def establishment_phones(spark: SparkSession, source: str) -> DataFrame:
    """Return each establishment row's phone number, formatted as in lookup results."""
    return _read_establishments(spark, source).select(
        "year", "month", "cnpj", phone_number().alias("telefone")
    )
