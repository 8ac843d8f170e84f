"""Build one nested document per establishment for a search index or document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    lit,
    sort_array,
    struct,
)

from firmatlas import catalog, defaults
from firmatlas.functions.identifiers import activity_codes
from firmatlas.functions.labels import is_in_regime, status_label
from firmatlas.functions.periods import validate_year_month
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.registry import Registry
from firmatlas.sources.tables import overwrite_month

_DEDUP_ORDER_COLUMNS = (
    "cnpj_basico",
    "situacao_cadastral",
    "nome_fantasia",
    "municipio",
    "cnae_fiscal_principal",
    "cnae_fiscal_secundario",
)
_PARTNER_COLUMNS = ("nome_do_socio", "cpf_cnpj_do_socio", "role", "country")


def _with_activities(registry: Registry) -> DataFrame:
    """Deduplicate establishments, keeping the maximum row, and add activities with descriptions, main activity first."""
    establishments = (
        registry.establishments()
        .groupBy("cnpj")
        .agg(F.max(struct(*_DEDUP_ORDER_COLUMNS)).alias("row"))
        .select("cnpj", "row.*")
    )
    exploded = establishments.withColumn(
        "codigo", explode_outer(array_distinct(activity_codes()))
    )
    exploded = skew_safe_join(
        exploded,
        registry.descriptions(catalog.ACTIVITIES, "codigo", "descricao"),
        "codigo",
    )
    struct_sql = (
        "struct(NOT codigo <=> cnae_fiscal_principal AS other, codigo, descricao)"
    )
    sorted_sql = (
        f"sort_array(collect_list({struct_sql}) FILTER (WHERE codigo IS NOT NULL))"
    )
    activities_sql = f"transform({sorted_sql}, one -> struct(one.codigo, one.descricao, NOT one.other AS is_main))"
    return exploded.groupBy("cnpj", *_DEDUP_ORDER_COLUMNS[:4]).agg(
        expr(activities_sql).alias("activities")
    )


def _company_details(registry: Registry) -> DataFrame:
    """Aggregate each company's name, legal form, tax regime and partners in a single shuffle of all three tables."""
    partners = registry.keyed(catalog.PARTNERS)
    partners = skew_safe_join(
        partners,
        registry.descriptions(catalog.ROLES, "qualificacao_do_socio", "role"),
        "qualificacao_do_socio",
    )
    partners = skew_safe_join(
        partners, registry.descriptions(catalog.COUNTRIES, "pais", "country"), "pais"
    )
    company_attributes = union_by_name(
        [
            registry.keyed(catalog.COMPANIES).select(
                "cnpj_basico", "razao_social", "natureza_juridica"
            ),
            registry.keyed(catalog.TAX_REGIMES).select(
                "cnpj_basico", is_in_regime("simples").alias("in_simples")
            ),
            partners.select("cnpj_basico", struct(*_PARTNER_COLUMNS).alias("partner")),
        ]
    )
    companies = company_attributes.groupBy("cnpj_basico").agg(
        *(
            F.max(name).alias(name)
            for name in ("razao_social", "natureza_juridica", "in_simples")
        ),
        sort_array(collect_set("partner")).alias("partners"),
    )
    return skew_safe_join(
        companies,
        registry.descriptions(catalog.LEGAL_FORMS, "natureza_juridica", "legal_form"),
        "natureza_juridica",
    )


def establishment_documents(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    output: str | None = None,
) -> DataFrame:
    """Write and return a month's establishments as documents with company details, activities and partners.

    Duplicate rows and descriptions resolve to the maximum value. Arrays are sorted, deduplicated and
    never null. Each document embeds all of its company's partners, so they must fit in a single array value.
    """
    registry = Registry(spark, source).at(*validate_year_month(year, month))
    enriched = skew_safe_join(
        _with_activities(registry), _company_details(registry), "cnpj_basico"
    )
    enriched = skew_safe_join(
        enriched,
        registry.descriptions(catalog.MUNICIPALITIES, "municipio", "place"),
        "municipio",
    )
    documents = enriched.select(
        "cnpj",
        "nome_fantasia",
        status_label().alias("situacao"),
        col("place").alias("municipio"),
        "razao_social",
        "legal_form",
        coalesce("in_simples", lit(False)).alias("in_simples"),
        "activities",
        coalesce("partners", array()).alias("partners"),
    )
    return overwrite_month(
        documents, output or new_folder_path(spark, "documents"), year, month
    )
