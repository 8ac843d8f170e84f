"""Key uniqueness and referential integrity checks. The registry enforces neither, which affects lookup results."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from firmatlas import defaults
from firmatlas.catalog import (
    ACTIVITIES,
    CODE_LISTS,
    COMPANIES,
    COUNTRIES,
    ESTABLISHMENTS,
    LEGAL_FORMS,
    MUNICIPALITIES,
    PARTNERS,
    ROLES,
    TAX_REGIMES,
    Dataset,
)
from firmatlas.functions.evaluation import evaluate_once
from firmatlas.functions.identifiers import compute_check_digits, cnpj, fingerprint
from firmatlas.functions.labels import is_headquarters
from firmatlas.functions.periods import to_period
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.registry import Registry
from firmatlas.sources.tables import overwrite_table

# Each entry is (referencing table, foreign key column, referenced table).
FOREIGN_KEYS = (
    (ESTABLISHMENTS, "cnpj_basico", COMPANIES),
    (ESTABLISHMENTS, "municipio", MUNICIPALITIES),
    (ESTABLISHMENTS, "cnae_fiscal_principal", ACTIVITIES),
    (ESTABLISHMENTS, "pais", COUNTRIES),
    (COMPANIES, "natureza_juridica", LEGAL_FORMS),
    (COMPANIES, "qualificacao_do_responsavel", ROLES),
    (TAX_REGIMES, "cnpj_basico", COMPANIES),
    (PARTNERS, "cnpj_basico", COMPANIES),
    (PARTNERS, "pais", COUNTRIES),
    (PARTNERS, "qualificacao_do_socio", ROLES),
)


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys within each snapshot. One version means exact duplicates; more mean conflicting rows.

    Versions are compared by row fingerprint to avoid shuffling full rows.
    """
    registry = Registry(spark, source)
    fingerprints_df = union_by_name(
        registry.keyed(dataset).select(
            lit(dataset.name).alias("dataset"),
            "year",
            "month",
            (cnpj() if dataset is ESTABLISHMENTS else col(dataset.key)).alias(
                "key_value"
            ),
            fingerprint(dataset.fields).alias("version"),
        )
        for dataset in (ESTABLISHMENTS, COMPANIES, TAX_REGIMES, *CODE_LISTS)
    )
    key_counts_df = fingerprints_df.groupBy(
        "dataset", "year", "month", "key_value"
    ).agg(count("*").alias("row_count"), count_distinct("version").alias("versions"))
    return key_counts_df.filter("row_count > 1")


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign key values that are missing from the referenced table in the same month.

    Each table is scanned once for all of its foreign keys. Values are aggregated before the
    anti join, so it processes each distinct value of a column only once per month.
    """
    registry = Registry(spark, source)
    stack_args_by_dataset = defaultdict(list)
    for dataset, column, target in FOREIGN_KEYS:
        stack_args_by_dataset[dataset].append(f"'{column}', '{target.name}', {column}")
    references_df = union_by_name(
        registry.table(dataset).selectExpr(
            f"'{dataset.name}' AS dataset",
            "year",
            "month",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, target, orphan_value)",
        )
        for dataset, stack_args in stack_args_by_dataset.items()
    ).filter("orphan_value IS NOT NULL")
    counts_df = references_df.groupBy(*references_df.columns).agg(
        count("*").alias("row_count")
    )
    target_keys_df = union_by_name(
        registry.table(target).selectExpr(
            f"'{target.name}' AS target",
            "year",
            "month",
            f"{target.key} AS orphan_value",
        )
        for target in dict.fromkeys(target for _, _, target in FOREIGN_KEYS)
    ).distinct()
    orphans_df = skew_safe_join(
        counts_df, target_keys_df, target_keys_df.columns, "anti"
    )
    return orphans_df.select(
        "dataset", "column_name", "year", "month", "orphan_value", "row_count"
    )


def _with_validation_result(df: DataFrame) -> DataFrame:
    verdict_sql = """CASE WHEN expected_digits IS NULL THEN 'malformed'
                      WHEN endswith(cnpj, expected_digits) THEN 'valid'
                      ELSE 'wrong_digits' END AS verdict"""
    return df.withColumn(
        "expected_digits", evaluate_once(compute_check_digits("cnpj"))
    ).selectExpr("*", verdict_sql)


def validate_establishment_numbers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the format and check digits of every establishment's CNPJ, and quarantine invalid rows.

    Rows classified as ``malformed`` or ``wrong_digits`` are written to ``<output>/quarantine``
    with all their columns and their ``verdict``. Values are not padded or repaired.
    """
    establishments_df = (
        Registry(spark, source)
        .table(ESTABLISHMENTS)
        .withColumn("cnpj", evaluate_once(cnpj()))
    )
    invalid_df = _with_validation_result(establishments_df).filter("verdict != 'valid'")
    overwrite_table(
        invalid_df.hint("rebalance", "year", "month"),
        output,
        "quarantine",
        ["year", "month"],
    )
    cnpj_counts_df = establishments_df.groupBy("cnpj").agg(
        count("*").alias("row_count")
    )
    return _with_validation_result(cnpj_counts_df).select(
        "cnpj", "verdict", "expected_digits", "row_count"
    )


def headquarters_consistency(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Find companies with no company row, no establishment, or a headquarters count other than one."""
    registry = Registry(spark, source).at(year, month)
    establishments_df = (
        registry.establishments()
        .groupBy("cnpj_basico", "cnpj")
        .agg(bool_or(is_headquarters()).alias("is_head"))
    )
    companies_df = registry.keyed(COMPANIES).selectExpr("cnpj_basico", "true AS listed")
    counts_df = (
        union_by_name([establishments_df, companies_df])
        .groupBy("cnpj_basico")
        .agg(
            count("listed").alias("company_rows"),
            count("cnpj").alias("establishments"),
            count_if("is_head").alias("headquarters"),
        )
    )
    problem_sql = """CASE WHEN company_rows = 0 THEN 'no_company_row'
                      WHEN establishments = 0 THEN 'no_establishment'
                      WHEN headquarters = 0 THEN 'no_headquarters'
                      WHEN headquarters > 1 THEN 'several_headquarters' END AS problem"""
    return counts_df.selectExpr(
        "cnpj_basico", problem_sql, "establishments", "headquarters"
    ).filter("problem IS NOT NULL")


def lookup_fanout_audit(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Count the rows each company's lookup returns, within the month and across all months.

    Fan-out is computed by multiplying match counts, so the full join result is never materialised.
    """
    registry = Registry(spark, source)
    period_filter = f"period = {to_period(year, month)}"

    def with_match_counts(
        df: DataFrame, join_key: str, dataset: Dataset, prefix: str
    ) -> DataFrame:
        counts_df = (
            registry.keyed(dataset)
            .groupBy(dataset.key)
            .agg(
                expr(f"count_if({period_filter}) AS {prefix}_same"),
                expr(f"count(*) AS {prefix}_all"),
            )
        )
        return skew_safe_join(df, counts_df, {join_key: dataset.key})

    def build_fanout_sql(scope: str, *prefixes: str) -> str:
        # greatest() ignores nulls, so an unmatched key counts as one row, as it does in a left join.
        return " * ".join(f"greatest({prefix}_{scope}, 1)" for prefix in prefixes)

    companies_df = registry.keyed(COMPANIES).select(
        "cnpj_basico", "period", "natureza_juridica"
    )
    legal_form_fanout_df = (
        with_match_counts(companies_df, "natureza_juridica", LEGAL_FORMS, "form")
        .groupBy("cnpj_basico")
        .agg(
            expr(
                f"sum(if({period_filter}, {build_fanout_sql('same', 'form')}, 0)) AS forms_same"
            ),
            expr(f"sum({build_fanout_sql('all', 'form')}) AS forms_all"),
        )
    )
    profile_fanout_df = with_match_counts(
        legal_form_fanout_df, "cnpj_basico", TAX_REGIMES, "tax"
    ).selectExpr(
        "cnpj_basico",
        *(
            f"forms_{scope} * {build_fanout_sql(scope, 'tax')} AS profile_{scope}"
            for scope in ("same", "all")
        ),
    )

    establishments_df = (
        registry.at(year, month)
        .keyed(ESTABLISHMENTS)
        .select("cnpj_basico", "municipio", "cnae_fiscal_principal")
    )
    establishments_df = with_match_counts(
        with_match_counts(establishments_df, "municipio", MUNICIPALITIES, "place"),
        "cnae_fiscal_principal",
        ACTIVITIES,
        "activity",
    )
    totals_df = establishments_df.groupBy("cnpj_basico").agg(
        count("*").alias("establishment_rows"),
        *(
            expr(
                f"sum({build_fanout_sql(scope, 'place', 'activity')}) AS coded_{scope}"
            )
            for scope in ("same", "all")
        ),
    )
    return totals_df.join(profile_fanout_df, "cnpj_basico", "left").selectExpr(
        "cnpj_basico",
        "establishment_rows",
        f"coded_same * {build_fanout_sql('same', 'profile')} AS rows_same_month",
        f"coded_all * {build_fanout_sql('all', 'profile')} AS rows_all_months",
    )
