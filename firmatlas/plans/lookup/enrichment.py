"""Joins shared by all lookups, enriching establishments with company, municipality and activity data.

All enrichment joins are left joins. Null keys never match, and duplicate keys fan out rows.
``scope`` lists additional join columns: ``SAME_MONTH_SCOPE`` restricts matches to the same
snapshot, while ``ANY_MONTH_SCOPE`` matches rows from every stored month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from firmatlas import catalog
from firmatlas.functions.identifiers import cnpj
from firmatlas.functions.labels import size_label, status_label
from firmatlas.functions.text import address_line, phone_number
from firmatlas.operators.joins import (
    skew_safe_join,
    two_sided_skew_join,
    bucketed_left_join,
    union_by_name,
)
from firmatlas.operators.numbering import (
    join_with_row_numbers,
    find_hot_keys,
    add_row_numbers_by_range,
    add_row_numbers,
)
from firmatlas.sources.registry import Registry

SAME_MONTH_SCOPE = catalog.PARTITION_COLUMNS
ANY_MONTH_SCOPE = ()

LOOKUP_DATASETS = (
    catalog.ESTABLISHMENTS,
    catalog.COMPANIES,
    catalog.TAX_REGIMES,
    catalog.LEGAL_FORMS,
    catalog.MUNICIPALITIES,
    catalog.ACTIVITIES,
)

# Lookup response columns, in the order clients receive them.
RESULT_COLUMNS = (
    "cnpj",
    "nome_fantasia",
    "situacao",
    "data_situacao_cadastral",
    "endereco",
    "cep",
    "uf",
    "telefone",
    "municipio",
    "cnae",
    "base_cnpj",
    "razao_social",
    "porte",
    "descricao",
    "opcao_pelo_simples",
    "opcao_pelo_mei",
    "num",
)

# Below this many company and tax regime rows, a key's join output easily fits in a single task.
HOT_KEY_MIN_ROWS = 1000


def _join_keys(scope: Sequence[str], left_key: str, right_key: str) -> dict[str, str]:
    return {left_key: right_key, **{name: name for name in scope}}


def _add_description(
    df: DataFrame,
    code_column: str,
    lookup_df: DataFrame,
    output_column: str,
    scope: Sequence[str],
) -> DataFrame:
    return skew_safe_join(
        df,
        lookup_df.selectExpr("codigo", *scope, f"descricao AS {output_column}"),
        _join_keys(scope, code_column, "codigo"),
    )


def add_legal_form(
    companies: DataFrame,
    legal_forms: DataFrame,
    scope: Sequence[str] = SAME_MONTH_SCOPE,
) -> DataFrame:
    return _add_description(
        companies, "natureza_juridica", legal_forms, "descricao", scope
    )


def add_municipality(
    establishments: DataFrame,
    municipalities: DataFrame,
    scope: Sequence[str] = SAME_MONTH_SCOPE,
) -> DataFrame:
    return _add_description(
        establishments, "municipio", municipalities, "municipio_name", scope
    )


def add_activity(
    establishments: DataFrame,
    activities: DataFrame,
    scope: Sequence[str] = SAME_MONTH_SCOPE,
) -> DataFrame:
    return _add_description(
        establishments, "cnae_fiscal_principal", activities, "cnae", scope
    )


def add_tax_regime(
    companies: DataFrame,
    tax_regimes: DataFrame,
    scope: Sequence[str] = SAME_MONTH_SCOPE,
    crowded: bool = False,
    colocated: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Add the tax flags. If there are no hot keys, set ``numbered`` to add row number ``num`` in the same shuffle."""
    tax_flags = tax_regimes.select(
        "cnpj_basico", *scope, "opcao_pelo_simples", "opcao_pelo_mei"
    )
    if numbered:
        # Put the highest-cardinality column first, since Spark's fast sort path only uses the first key.
        return join_with_row_numbers(
            companies, tax_flags, ["cnpj_basico", *scope], "num"
        )
    if colocated:
        return bucketed_left_join(companies, tax_flags.drop(*scope), "cnpj_basico")
    on = _join_keys(scope, "cnpj_basico", "cnpj_basico")
    return (
        two_sided_skew_join(companies, tax_flags, on, tax_flags.select(*on))
        if crowded
        else skew_safe_join(companies, tax_flags, on)
    )


def find_hot_company_keys(
    companies: DataFrame, tax_regimes: DataFrame, scope: Sequence[str]
) -> DataFrame | None:
    """Find company keys with so many rows that their profiles must be split across multiple tasks."""
    keys = union_by_name(
        df.selectExpr(*scope, "cnpj_basico AS base_cnpj")
        for df in (companies, tax_regimes.filter("cnpj_basico IS NOT NULL"))
    )
    return find_hot_keys(keys, keys.columns, HOT_KEY_MIN_ROWS)


def build_company_profiles(
    companies: DataFrame,
    tax_regimes: DataFrame,
    legal_forms: DataFrame,
    scope: Sequence[str] = SAME_MONTH_SCOPE,
    crowded: DataFrame | None = None,
    colocated: bool = False,
    skew_checked: bool = True,
) -> DataFrame:
    """Return each company's name, size label, legal form and tax flags, with ``num`` numbering its joined rows.

    Non-skewed keys are joined and numbered in a single shuffle. Only the hot keys in ``crowded``
    use the skew join and range-based row numbering. If ``skew_checked`` is false, any key
    may be hot, so rows are joined first and numbered in a separate step.
    """
    join_keys = [*scope, "cnpj_basico"]
    profile_keys = [*scope, "base_cnpj"]

    def join_company_details(
        companies_df: DataFrame, regimes_df: DataFrame, **join_options: bool
    ) -> DataFrame:
        with_legal_form = add_legal_form(companies_df, legal_forms, scope)
        with_legal_form = with_legal_form.select(
            *join_keys, "razao_social", size_label().alias("porte"), "descricao"
        )
        with_tax_flags = add_tax_regime(
            with_legal_form, regimes_df, scope, **join_options
        )
        return with_tax_flags.select(
            *scope,
            col("cnpj_basico").alias("base_cnpj"),
            *with_tax_flags.drop(*join_keys).columns,
        )

    def filter_by_hot_keys(join_type: str) -> list[DataFrame]:
        return [
            df.join(crowded, struct(*join_keys) == col("group"), join_type)
            for df in (companies, tax_regimes)
        ]

    if colocated or not skew_checked:
        return add_row_numbers(
            join_company_details(companies, tax_regimes, colocated=colocated),
            profile_keys,
            "num",
            crowded,
        )
    if crowded is None:
        return join_company_details(companies, tax_regimes, numbered=True)
    hot_key_profiles = add_row_numbers_by_range(
        join_company_details(*filter_by_hot_keys("semi"), crowded=True),
        profile_keys,
        "num",
    )
    return union_by_name(
        [
            join_company_details(*filter_by_hot_keys("anti"), numbered=True),
            hot_key_profiles,
        ]
    )


def add_company_profile(
    establishments: DataFrame,
    registry: Registry,
    scope: Sequence[str] = SAME_MONTH_SCOPE,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Join company profiles to establishments. If ``wanted`` is given, build profiles only for those keys."""
    companies = registry.table(catalog.COMPANIES).filter("cnpj_basico IS NOT NULL")
    tax_regimes = registry.table(catalog.TAX_REGIMES)
    if wanted is not None:
        companies, tax_regimes = (
            skew_safe_join(df, wanted, wanted.columns, "semi")
            for df in (companies, tax_regimes)
        )
    # Lookups of specific companies read few rows, so avoid the latency of an extra job to detect hot keys.
    check_skew = registry.company is None and not registry.colocated
    hot_keys = (
        find_hot_company_keys(companies, tax_regimes, scope) if check_skew else None
    )
    legal_forms = registry.table(catalog.LEGAL_FORMS)
    profiles = build_company_profiles(
        companies,
        tax_regimes,
        legal_forms,
        scope,
        hot_keys,
        registry.colocated,
        check_skew,
    )
    profiles = profiles.withColumn("cnpj_basico", col("base_cnpj"))
    if registry.colocated:
        return bucketed_left_join(establishments, profiles.drop(*scope), "cnpj_basico")
    on = _join_keys(scope, "cnpj_basico", "cnpj_basico")
    if hot_keys is None:
        return skew_safe_join(establishments, profiles, on)
    return two_sided_skew_join(establishments, profiles, on, companies.select(*on))


def select_result_columns(joined: DataFrame) -> DataFrame:
    """Select the request key (``year``, ``month``, ``cnpj_basico``) followed by ``RESULT_COLUMNS``."""
    derived_columns = {
        "cnpj": cnpj(),
        "situacao": status_label(),
        "endereco": address_line(),
        "telefone": phone_number(),
        "municipio": col("municipio_name"),
    }
    return joined.withColumns(derived_columns).selectExpr(
        "year", "month", "cnpj_basico", *RESULT_COLUMNS
    )


def enrich(
    establishments: DataFrame,
    registry: Registry,
    scope: Sequence[str] = SAME_MONTH_SCOPE,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Enrich typed establishment rows from the ``registry`` tables without dropping any rows.

    The lookup tables are joined last to keep their descriptions out of the shuffle.
    """
    joined = add_company_profile(establishments, registry, scope, wanted)
    joined = add_municipality(joined, registry.table(catalog.MUNICIPALITIES), scope)
    return select_result_columns(
        add_activity(joined, registry.table(catalog.ACTIVITIES), scope)
    )
