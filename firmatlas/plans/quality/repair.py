"""Normalise establishment codes and impute locations so that lookups and regional aggregations match correctly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    lpad,
    regexp_replace,
    replace,
    struct,
    substring,
    when,
)

from firmatlas.catalog import ESTABLISHMENTS, MUNICIPALITIES, PARTITION_COLUMNS
from firmatlas.functions.identifiers import cnpj
from firmatlas.functions.periods import validate_year_month
from firmatlas.functions.text import fold
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.plans.storage.snapshots import stage_months
from firmatlas.sources import folders
from firmatlas.sources.commits import read_published, staging
from firmatlas.sources.registry import Registry
from firmatlas.sources.tables import table_writer
from firmatlas.sources.workspace import Workspace, save, workspace

# Number of digits in each fixed-width code column.
CODE_WIDTHS = {
    "situacao_cadastral": 2,
    "cnae_fiscal_principal": 7,
    "cep": 8,
    "municipio": 4,
}
REPAIRED_COLUMNS = (*CODE_WIDTHS, "uf")

_POSTCODE_KEY = (*PARTITION_COLUMNS, "cep")
_MUNICIPALITY_KEY = (*PARTITION_COLUMNS, "municipio")
_REPAIRS_TABLE = "establishment_repairs"
_REPAIRS_SCHEMA = (
    "cnpj string, column_name string, before string, after string, year int, month int"
)


def zero_pad_code(column_name: str, width: int) -> Column:
    """Strip non-digits and left-pad with zeros to ``width``. Return null if the code is too long or all zeros."""
    # Pad to width + 1 so that an overlong code can be detected by its missing leading space.
    space_padded = lpad(regexp_replace(column_name, "[^0-9]", ""), width + 1, " ")
    zero_padded = replace(substring(space_padded, 2, width), lit(" "), lit("0"))
    return when(
        space_padded.startswith(" ") & (zero_padded != "0" * width), zero_padded
    )


def _most_frequent_value(
    df: DataFrame, group_column: str, value_column: str
) -> DataFrame:
    """Return as ``commonest`` the value most establishments have, per month and group. Ties resolve to the smallest."""
    counts_df = df.dropna(subset=[group_column, value_column]).groupBy(
        *PARTITION_COLUMNS, group_column, value_column
    )
    counts_df = counts_df.agg((-count_distinct("cnpj")).alias("rank"))
    return counts_df.groupBy(*PARTITION_COLUMNS, group_column).agg(
        F.min(struct("rank", value_column))[value_column].alias("commonest")
    )


def _normalise_establishments(
    establishments_df: DataFrame, valid_municipalities_df: DataFrame
) -> DataFrame:
    """Normalise codes and state, adding ``cnpj``, the original values (``delivered``) and a ``known`` municipality flag."""
    normalised_columns = {
        "uf": fold("uf"),
        **{name: zero_pad_code(name, width) for name, width in CODE_WIDTHS.items()},
    }
    df = establishments_df.withColumns(
        {"cnpj": cnpj(), "delivered": struct(*REPAIRED_COLUMNS)}
    )
    return skew_safe_join(
        df.withColumns(normalised_columns), valid_municipalities_df, _MUNICIPALITY_KEY
    )


def _impute_municipality(df: DataFrame, municipality_lookup_df: DataFrame) -> DataFrame:
    """Impute unknown municipalities from the postcode. Only those rows are joined, so the rest are never shuffled."""
    imputed_df = skew_safe_join(
        df.filter("known IS NULL"), municipality_lookup_df, _POSTCODE_KEY
    )
    imputed_df = imputed_df.withColumns(
        {
            "municipio": coalesce("commonest", "municipio"),
            "known": isnotnull("commonest"),
        }
    )
    return union_by_name([df.filter("known"), imputed_df.drop("commonest")])


def repair(
    establishments_df: DataFrame, municipalities_df: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the repaired typed rows and a narrow projection: month, ``cnpj``, ``REPAIRED_COLUMNS`` and ``delivered``.

    Imputation uses two materialised lookup tables built from the narrow projection: one with a row
    per postcode that occurs with an unknown municipality, and one with a row per municipality.
    """
    valid_municipalities_df = work.save(
        municipalities_df.selectExpr(
            *PARTITION_COLUMNS, "codigo AS municipio", "true AS known"
        ).distinct()
    )
    wide_df = _normalise_establishments(establishments_df, valid_municipalities_df)
    narrow_df = work.save(
        wide_df.select(
            *PARTITION_COLUMNS, "cnpj", *REPAIRED_COLUMNS, "delivered", "known"
        )
    )
    unmatched_postcodes_df = (
        narrow_df.filter("known IS NULL").select(*_POSTCODE_KEY).distinct()
    )
    municipality_lookup_df = work.save(
        skew_safe_join(
            _most_frequent_value(narrow_df.filter("known"), "cep", "municipio"),
            unmatched_postcodes_df,
            _POSTCODE_KEY,
            "semi",
        )
    )
    state_lookup_df = work.save(
        _most_frequent_value(
            _impute_municipality(narrow_df, municipality_lookup_df).filter("known"),
            "municipio",
            "uf",
        )
    )

    def impute_location(df: DataFrame) -> DataFrame:
        df = skew_safe_join(
            _impute_municipality(df, municipality_lookup_df),
            state_lookup_df,
            _MUNICIPALITY_KEY,
        )
        return df.withColumn("uf", coalesce("commonest", "uf")).drop(
            "commonest", "known"
        )

    return impute_location(wide_df).drop("cnpj", "delivered"), impute_location(
        narrow_df
    )


def establishment_repairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the repair audit log: one row per changed value, with its establishment, column, month, before and after."""
    return read_published(spark, warehouse, _REPAIRS_TABLE, _REPAIRS_SCHEMA)


def repair_establishment_records(
    spark: SparkSession,
    source: str,
    year: int | str | None = None,
    month: int | str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Repair the establishments of one month or all months, using only data from the same month.

    Status, activity, postcode and municipality codes are stripped of non-digits and zero-padded, and
    the state is normalised. A municipality missing from the code list is replaced by the most frequent
    valid one for its postcode. If the municipality is valid, the state is then set to its most frequent state.

    The repaired table and ``establishment_repairs`` are committed together in ``warehouse``; the source
    snapshots are not modified. Returns each row's ``REPAIRED_COLUMNS``, with the changed ones named in ``repaired``.
    """
    warehouse = warehouse or folders.new_folder_path(spark, "repaired")
    if folders.qualify_path(spark, warehouse) == folders.qualify_path(spark, source):
        raise ValueError(
            "the repaired table needs another warehouse than the delivered one"
        )
    registry = Registry(spark, source)
    if year is not None or month is not None:
        registry = registry.at(*validate_year_month(year, month))
    before_after_exprs = map(
        "struct('{0}' AS column_name, delivered.{0} AS before, {0} AS after)".format,
        REPAIRED_COLUMNS,
    )
    changes = expr(
        f"filter(array({', '.join(before_after_exprs)}), value -> NOT value.before <=> value.after)"
    )

    with workspace(spark, "repair") as work, staging(spark, warehouse) as stage:
        repaired_df, narrow_df = repair(
            registry.table(ESTABLISHMENTS), registry.table(MUNICIPALITIES), work
        )
        summary_df = save(narrow_df.withColumn("changes", changes).drop("delivered"))
        stage_months(stage, ESTABLISHMENTS, repaired_df, "repaired")
        audit_df = summary_df.select("cnpj", inline("changes"), *PARTITION_COLUMNS)
        table_writer(audit_df, PARTITION_COLUMNS).save(stage.path(_REPAIRS_TABLE))
        stage.commit_months(
            [ESTABLISHMENTS.name, _REPAIRS_TABLE], stage.periods(ESTABLISHMENTS.name)
        )
    return summary_df.withColumn("repaired", col("changes.column_name")).drop("changes")
