"""Change history for company attributes, partners, tax regimes and code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from firmatlas.catalog import CODE_LISTS, COMPANIES, PARTNERS, TAX_REGIMES
from firmatlas.functions.evaluation import evaluate_once
from firmatlas.functions.labels import REGIMES
from firmatlas.functions.periods import following, period, split_period
from firmatlas.functions.text import fold
from firmatlas.operators.changes import pair_consecutive_states, monthly_states
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.registry import Registry, list_snapshot_periods
from firmatlas.sources.tables import overwrite_table

VERSIONED_COLUMNS = (
    "razao_social",
    "natureza_juridica",
    "porte_da_empresa",
    "capital_social_da_empresa",
)


def company_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write an SCD Type 2 company history table from the monthly snapshots.

    A version is a maximal run of consecutive snapshots with identical values. It is valid from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the current version.
    """
    registry = Registry(spark, source)
    states = monthly_states(
        registry.keyed(COMPANIES), ["cnpj_basico"], VERSIONED_COLUMNS
    )
    states = states.withColumn(
        "next_period",
        following("period", list_snapshot_periods(registry.table(COMPANIES))),
    )

    company_window = Window.partitionBy("cnpj_basico").orderBy("period")
    is_same_version = (
        lag(struct("next_period", "state"))
        .over(company_window)
        .eqNullSafe(struct("period", "state"))
    )
    versioned_states = states.withColumn("starts", ~is_same_version).withColumn(
        "version", count_if("starts").over(company_window).cast("int")
    )
    versions = versioned_states.groupBy("cnpj_basico", "version").agg(
        F.min("period").alias("valid_from"),
        max_by("next_period", "period").alias("valid_to"),
        min_by("state", "period").alias("state"),
    )
    return overwrite_table(
        versions.select("cnpj_basico", "version", "valid_from", "valid_to", "state.*"),
        output,
        "company_history",
    )


def partner_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the partners who joined or left each company, ignoring changes in role or name formatting."""
    registry = Registry(spark, source)
    keys = ["cnpj_basico", "partner_name", "partner_number"]
    memberships = registry.keyed(PARTNERS).select(
        "cnpj_basico",
        evaluate_once(fold("nome_do_socio")).alias("partner_name"),
        coalesce("cpf_cnpj_do_socio", lit("")).alias("partner_number"),
        "period",
    )
    states = (
        memberships.filter("partner_name IS NOT NULL")
        .distinct()
        .withColumn("state", lit(True))
    )
    changes = pair_consecutive_states(
        states, keys, list_snapshot_periods(registry.table(PARTNERS))
    ).filter("NOT before <=> after")
    return changes.select(
        *split_period(), *keys, expr("if(after, 'joined', 'left') AS change")
    )


def tax_regime_switches(spark: SparkSession, source: str) -> DataFrame:
    """Return the months in which a company entered or left a tax regime, skipping months with no valid flag."""
    stack_args = ", ".join(f"'{regime}', opcao_pelo_{regime}" for regime in REGIMES)
    tax_regimes = Registry(spark, source).keyed(TAX_REGIMES)
    unpivoted = tax_regimes.selectExpr(
        "cnpj_basico",
        "period",
        f"stack({len(REGIMES)}, {stack_args}) AS (regime, flag)",
    )
    memberships = (
        unpivoted.filter("flag IN ('S', 'N')")
        .groupBy("cnpj_basico", "regime", "period")
        .agg(bool_or(col("flag") == "S").alias("member"))
    )
    regime_window = Window.partitionBy("cnpj_basico", "regime").orderBy("period")
    with_previous = memberships.withColumns(
        {
            "was_member": lag("member").over(regime_window),
            "previous_period": lag("period").over(regime_window),
        }
    )
    return with_previous.filter("member != was_member").select(
        "cnpj_basico",
        "regime",
        *split_period(),
        expr("if(member, 'entered', 'left') AS direction"),
        "previous_period",
    )


def code_table_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the codes added, retired or renamed between consecutive available versions of each code list."""
    registry = Registry(spark, source)
    all_codes = union_by_name(
        registry.table(dataset).select(lit(dataset.name).alias("dataset"), "*")
        for dataset in CODE_LISTS
    )
    all_codes = all_codes.withColumn("period", period())

    # Code lists are missing different months, so versions are numbered and compared per dataset.
    dataset_window = Window.partitionBy("dataset").orderBy("period")
    versions = (
        all_codes.select("dataset", "period")
        .distinct()
        .withColumn("version", row_number().over(dataset_window))
    )
    states = monthly_states(
        all_codes.filter("codigo IS NOT NULL"), ["dataset", "codigo"], ["descricao"]
    )
    states = skew_safe_join(states, versions, ["dataset", "period"])
    before = states.selectExpr(
        "dataset", "codigo", "version + 1 AS version", "state AS before"
    )
    after = states.selectExpr("dataset", "codigo", "version", "state AS after")
    changes = before.join(after, ["dataset", "codigo", "version"], "full").filter(
        "version > 1 AND NOT before <=> after"
    )
    return skew_safe_join(changes, versions, ["dataset", "version"], "inner").select(
        "dataset",
        *split_period(),
        "codigo",
        expr(
            "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'retired' ELSE 'renamed' END AS change"
        ),
        col("before.descricao").alias("old_description"),
        col("after.descricao").alias("new_description"),
    )
