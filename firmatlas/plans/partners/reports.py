"""Reports on partners, their holdings, and the companies they link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    sort_array,
)

from firmatlas import defaults
from firmatlas.catalog import COMPANIES, COUNTRIES, PARTNERS, ROLES
from firmatlas.functions.labels import FOREIGN_PARTNER
from firmatlas.functions.periods import split_period
from firmatlas.functions.text import fold
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.plans.partners.ties import PERSON_KEY, individual_partners
from firmatlas.sources.registry import Registry, list_snapshot_periods

NOMINEE_LIMIT = 50


def _capital_by_company(registry: Registry, *group_columns: str) -> DataFrame:
    companies = registry.keyed(COMPANIES).groupBy("cnpj_basico", *group_columns)
    return companies.agg(F.max("capital_social_da_empresa").alias("capital"))


def partner_roster(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Return each of a month's partner rows exactly once, enriched with company, role and country names."""
    registry = Registry(spark, source).at(year, month)
    partners = skew_safe_join(
        registry.table(PARTNERS), registry.company_names(), "cnpj_basico"
    )
    for lookup_table, code_column, output_column in (
        (ROLES, "qualificacao_do_socio", "role"),
        (ROLES, "qualificacao_do_representante_legal", "representative_role"),
        (COUNTRIES, "pais", "country"),
    ):
        partners = skew_safe_join(
            partners,
            registry.descriptions(lookup_table, code_column, output_column),
            code_column,
        )
    return partners.selectExpr(
        "cnpj_basico",
        "razao_social",
        "identificador_socio",
        "nome_do_socio",
        "cpf_cnpj_do_socio",
        "role",
        "data_de_entrada_sociedade",
        "country",
        "nome_do_representante",
        "representative_role",
    )


def partner_portfolios(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Return each person's total and active company counts, those companies' capital, and earliest entry date."""
    registry = Registry(spark, source).at(year, month)
    holdings = (
        individual_partners(registry)
        .groupBy(*PERSON_KEY, "cnpj_basico")
        .agg(F.min("data_de_entrada_sociedade").alias("entry"))
    )
    attributes = union_by_name(
        [
            registry.keyed(COMPANIES).selectExpr(
                "cnpj_basico", "capital_social_da_empresa AS capital"
            ),
            registry.active_establishments().selectExpr(
                "cnpj_basico", "true AS active"
            ),
        ]
    )
    companies = attributes.groupBy("cnpj_basico").agg(
        F.max("capital").alias("capital"), bool_or("active").alias("active")
    )
    return (
        skew_safe_join(holdings, companies, "cnpj_basico")
        .groupBy(*PERSON_KEY)
        .agg(
            count("*").alias("companies"),
            count("active").alias("active_companies"),
            F.sum("capital").alias("total_capital"),
            F.min("entry").alias("first_entry"),
        )
    )


def foreign_partners_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate foreign partners, their companies and those companies' capital by month and country.

    Months missing from the country lookup table use the names from its latest earlier snapshot.
    """
    registry = Registry(spark, source)
    foreign_partners = registry.keyed(PARTNERS).filter(
        col("identificador_socio") == FOREIGN_PARTNER
    )
    partners = foreign_partners.select(
        "period", "pais", fold("nome_do_socio").alias("partner")
    ).distinct()
    companies = foreign_partners.select("period", "pais", "cnpj_basico").distinct()
    companies = skew_safe_join(
        companies, _capital_by_company(registry, "period"), ["cnpj_basico", "period"]
    )
    totals = (
        union_by_name([partners, companies])
        .groupBy("period", "pais")
        .agg(
            count("partner").alias("partners"),
            count("cnpj_basico").alias("companies"),
            F.sum("capital").alias("total_capital"),
        )
    )

    lookup_periods = lit(list_snapshot_periods(registry.table(COUNTRIES))).cast(
        "array<int>"
    )
    totals = totals.withColumn(
        "list_period",
        array_max(
            F.filter(
                lookup_periods, lambda lookup_period: lookup_period <= col("period")
            )
        ),
    )
    country_names = (
        registry.keyed(COUNTRIES)
        .groupBy("period", "codigo")
        .agg(F.max("descricao").alias("country"))
    )
    enriched = skew_safe_join(
        totals, country_names, {"list_period": "period", "pais": "codigo"}
    )
    return enriched.select(
        *split_period(), "pais", "country", "partners", "companies", "total_capital"
    )


def companies_sharing_partners(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    nominee_limit: int = NOMINEE_LIMIT,
) -> DataFrame:
    """Return pairs of companies that share individual partners, with the Jaccard similarity of their partner sets.

    A person in more than ``nominee_limit`` companies is treated as a professional nominee and
    excluded as uninformative. Nominees are filtered out by count before any company list is collected.
    """
    holdings = (
        individual_partners(Registry(spark, source).at(year, month))
        .select(*PERSON_KEY, "cnpj_basico")
        .distinct()
    )
    nominees = (
        holdings.groupBy(*PERSON_KEY)
        .count()
        .filter(col("count") > nominee_limit)
        .select(*PERSON_KEY)
    )
    holdings = skew_safe_join(holdings, nominees, PERSON_KEY, "anti")

    portfolios = holdings.groupBy(*PERSON_KEY).agg(
        sort_array(collect_list("cnpj_basico")).alias("held")
    )
    pairs = (
        portfolios.selectExpr("held", "posexplode(held) AS (position, company_a)")
        .selectExpr(
            "company_a", "explode(slice(held, position + 2, size(held))) AS company_b"
        )
        .groupBy("company_a", "company_b")
        .agg(count("*").alias("shared_partners"))
    )
    partner_counts = holdings.groupBy("cnpj_basico").count()
    for side in ("a", "b"):
        pairs = skew_safe_join(
            pairs,
            partner_counts.withColumnRenamed("count", f"persons_{side}"),
            {f"company_{side}": "cnpj_basico"},
        )
    jaccard_sql = (
        "shared_partners / (persons_a + persons_b - shared_partners) AS overlap"
    )
    return pairs.selectExpr("company_a", "company_b", "shared_partners", jaccard_sql)
