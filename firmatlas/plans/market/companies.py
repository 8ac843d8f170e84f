"""Company-level aggregates: share capital, branch networks and per-company summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    struct,
    when,
)

from firmatlas import defaults
from firmatlas.catalog import COMPANIES, LEGAL_FORMS, PARTNERS, TAX_REGIMES
from firmatlas.functions.labels import (
    is_in_regime,
    is_active,
    is_headquarters,
    size_label,
)
from firmatlas.functions.text import fold
from firmatlas.operators.changes import monthly_states
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.operators.quantiles import exact_medians
from firmatlas.sources.registry import Registry
from firmatlas.sources.tables import overwrite_table

CAPITAL_COLUMN = "capital_social_da_empresa"


def capital_by_legal_form(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Compute total, exact median and maximum share capital by legal form and size, counting each company once."""
    registry = Registry(spark, source).at(year, month)
    group_columns = ["natureza_juridica", "porte"]
    company_states = monthly_states(
        registry.keyed(COMPANIES),
        ["cnpj_basico"],
        [CAPITAL_COLUMN, "natureza_juridica", "porte_da_empresa"],
    )
    companies = company_states.select("state.*").select(
        "natureza_juridica",
        size_label().alias("porte"),
        col(CAPITAL_COLUMN).alias("capital"),
    )
    stats = companies.groupBy(struct(*group_columns).alias("group")).agg(
        count("*").alias("companies"),
        count("capital").alias("with_capital"),
        F.sum("capital").alias("total_capital"),
        F.max("capital").alias("max_capital"),
    )
    stats = skew_safe_join(
        stats, exact_medians(companies, group_columns, "capital"), "group"
    ).select("group.*", "*")
    stats = skew_safe_join(
        stats,
        registry.descriptions(LEGAL_FORMS, "natureza_juridica", "legal_form"),
        "natureza_juridica",
    )
    return stats.selectExpr(
        *group_columns,
        "legal_form",
        "companies",
        "with_capital",
        "total_capital",
        "median AS median_capital",
        "max_capital",
    )


def largest_branch_networks(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    top: int = 100,
) -> DataFrame:
    """Return the companies with the most active establishments, with their state and municipality counts."""
    registry = Registry(spark, source).at(year, month)
    active_establishments = registry.active_establishments()
    rank_order = (desc("establishments"), "cnpj_basico")
    top_companies = (
        active_establishments.groupBy("cnpj_basico")
        .agg(count_distinct("cnpj").alias("establishments"))
        .orderBy(*rank_order)
        .limit(top)
    )
    top_companies = top_companies.withColumn(
        "rank", row_number().over(Window.orderBy(*rank_order))
    )

    # The limit keeps top_companies small enough to broadcast, so other companies' rows are not shuffled again.
    def join_top_companies(df: DataFrame) -> DataFrame:
        return df.join(broadcast(top_companies), "cnpj_basico")

    branches = join_top_companies(active_establishments)
    group_columns = ("rank", "cnpj_basico", "establishments")
    state_counts = (
        branches.filter("uf IS NOT NULL")
        .groupBy(*group_columns, "uf")
        .agg(count_distinct("cnpj").alias("in_state"))
    )
    municipalities = branches.select(*group_columns, "municipio").distinct()
    names = join_top_companies(registry.keyed(COMPANIES)).select(
        *group_columns, "razao_social"
    )
    networks = (
        union_by_name([state_counts, municipalities, names])
        .groupBy(*group_columns)
        .agg(
            F.max("razao_social").alias("razao_social"),
            count("uf").alias("states"),
            count("municipio").alias("municipalities"),
            expr(
                "min(CASE WHEN uf IS NOT NULL THEN struct(-in_state, uf) END).uf AS main_uf"
            ),
        )
    )
    return networks.select(
        "rank",
        "cnpj_basico",
        "razao_social",
        "establishments",
        "states",
        "municipalities",
        "main_uf",
    )


def company_summary(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    output: str | None = None,
) -> DataFrame:
    """Write and return one row per company summarizing its establishments, partners and tax regime.

    The four tables are unioned and aggregated together, which avoids join skew from large chains.
    """
    registry = Registry(spark, source).at(year, month)
    establishments = (
        registry.establishments()
        .groupBy("cnpj_basico", "cnpj")
        .agg(
            bool_or(is_active()).alias("active"),
            F.min("data_inicio_atividade").alias("start"),
            F.min(when(is_headquarters(), col("uf"))).alias("seat"),
        )
    )
    partners = registry.keyed(PARTNERS).select(
        "cnpj_basico", fold("nome_do_socio").alias("partner"), "cpf_cnpj_do_socio"
    )
    combined = union_by_name(
        [
            registry.keyed(COMPANIES).selectExpr(
                "cnpj_basico", "true AS listed", "razao_social", CAPITAL_COLUMN
            ),
            establishments,
            partners.distinct().drop("cpf_cnpj_do_socio"),
            registry.keyed(TAX_REGIMES)
            .filter(is_in_regime("simples"))
            .selectExpr("cnpj_basico", "true AS simples"),
        ]
    )
    summary = combined.groupBy("cnpj_basico").agg(
        bool_or("listed").alias("listed"),
        F.max("razao_social").alias("razao_social"),
        F.max(CAPITAL_COLUMN).alias("capital"),
        count("cnpj").alias("establishments"),
        count_if("active").alias("active_establishments"),
        F.min("start").alias("first_start"),
        F.min("seat").alias("headquarters_uf"),
        count("partner").alias("partners"),
        (count("simples") > 0).alias("in_simples"),
    )
    return overwrite_table(
        summary.filter("listed").drop("listed"), output, "company_summary"
    )
