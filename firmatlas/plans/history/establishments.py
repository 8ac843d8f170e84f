"""Establishment history: change feed, current-state table, status transitions and relocations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from firmatlas.catalog import ESTABLISHMENTS
from firmatlas.functions.labels import status_label
from firmatlas.functions.periods import split_period
from firmatlas.operators.changes import pair_consecutive_states, monthly_states
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.merging import MergedTable
from firmatlas.sources.registry import Registry, snapshot_filter, list_snapshot_periods
from firmatlas.sources.tables import overwrite_table, read_table, overwrite_month

TRACKED_COLUMNS = (
    "situacao_cadastral",
    "nome_fantasia",
    "cnae_fiscal_principal",
    "municipio",
    "cep",
    "logradouro",
    "numero",
    "telefone_1",
)
CURRENT_COLUMNS = (
    "situacao_cadastral",
    "data_situacao_cadastral",
    "nome_fantasia",
    "cnae_fiscal_principal",
    "uf",
    "municipio",
)


def _pair_monthly_states(
    registry: Registry, value_columns: Sequence[str], condition: str = "true"
) -> DataFrame:
    states = monthly_states(
        registry.establishments().filter(condition), ["cnpj"], value_columns
    )
    return pair_consecutive_states(
        states, ["cnpj"], list_snapshot_periods(registry.table(ESTABLISHMENTS))
    )


def establishment_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    periods: Sequence[int] | None = None,
) -> DataFrame:
    """Write a change feed of establishments added, removed or changed in a tracked column, partitioned by month.

    If ``periods`` is given, only those months are recomputed and overwritten, each by diffing it with the previous snapshot.
    """
    registry = Registry(spark, source)
    if periods is not None:
        all_periods = list_snapshot_periods(registry.table(ESTABLISHMENTS))
        registry = registry.during(
            [
                p
                for pair in zip(all_periods, all_periods[1:])
                if pair[1] in periods
                for p in pair
            ]
        )
    pairs = _pair_monthly_states(registry, TRACKED_COLUMNS).filter(
        "NOT before <=> after"
    )
    if periods is not None:
        pairs = pairs.filter(col("period").isin(list(periods)))
    diff_sql = ", ".join(
        f"CASE WHEN NOT before.{name} <=> after.{name} THEN '{name}' END"
        for name in TRACKED_COLUMNS
    )
    changes = pairs.select(
        *split_period(),
        "cnpj",
        expr(
            "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change"
        ),
        expr(
            f"if(before IS NULL OR after IS NULL, array(), array_compact(array({diff_sql}))) AS changed_columns"
        ),
    )
    if periods is None or output is None:
        return overwrite_table(
            changes, output, "establishment_changes", ["year", "month"]
        )
    for period in periods:
        overwrite_month(
            changes.filter(snapshot_filter(*divmod(period, 100))),
            f"{output}/establishment_changes",
            *divmod(period, 100),
        )
    return read_table(spark, f"{output}/establishment_changes", changes.schema)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("cnpj").agg(
        F.max(struct("last_period", *CURRENT_COLUMNS)).alias("newest"),
        F.min("first_period").alias("first_period"),
    )
    return merged.select("cnpj", "newest.*", "first_period")


def open_current_table(
    spark: SparkSession, path: str, num_buckets: int = 16
) -> MergedTable:
    columns_ddl = ", ".join(
        f"{name} {ESTABLISHMENTS.fields[name]}" for name in CURRENT_COLUMNS
    )
    schema = f"cnpj string, {columns_ddl}, first_period int, last_period int"
    return MergedTable(spark, path, schema, "cnpj", _get_latest_records, num_buckets)


def merge_snapshot(table: MergedTable, establishments: DataFrame) -> None:
    """Upsert rows by ``cnpj``, keeping the values from the latest ``period`` regardless of arrival order."""
    table.merge(
        establishments.selectExpr(
            "cnpj", *CURRENT_COLUMNS, "period AS first_period", "period AS last_period"
        )
    )


def merge_current_establishments(
    spark: SparkSession,
    source: str,
    periods: Sequence[int] | None = None,
    output: str | None = None,
    num_buckets: int = 16,
) -> DataFrame:
    """Merge ``periods`` (default: all snapshots) into a table with one row per establishment ever seen.

    Merges are idempotent and order-independent. An establishment missing from the latest snapshot
    keeps its last known values, with ``in_latest`` set to false. Each merge writes only its own rows,
    which are periodically compacted into the table's ``num_buckets`` buckets.
    """
    registry = Registry(spark, source)
    table = open_current_table(
        spark, output or new_folder_path(spark, "current"), num_buckets
    )
    for period in (
        list_snapshot_periods(registry.table(ESTABLISHMENTS))
        if periods is None
        else periods
    ):
        merge_snapshot(table, registry.during([period]).establishments())
    latest_period = table.read().agg(F.max("last_period")).first()[0]
    return table.read().withColumn(
        "in_latest", col("last_period") == lit(latest_period)
    )


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count establishments per monthly status transition, with each transition's share of its origin status."""
    pairs = _pair_monthly_states(Registry(spark, source), ["situacao_cadastral"])

    def label_status(state_col: str) -> Column:
        return when(col(state_col).isNull(), "absent").otherwise(
            coalesce(status_label(f"{state_col}_code"), lit("unknown"))
        )

    with_codes = pairs.selectExpr(
        "*",
        "before.situacao_cadastral AS before_code",
        "after.situacao_cadastral AS after_code",
    )
    transitions = with_codes.select(
        *split_period(),
        label_status("before").alias("from_status"),
        label_status("after").alias("to_status"),
    )
    counts = transitions.groupBy(*transitions.columns).agg(
        count("*").alias("establishments")
    )
    origin_window = Window.partitionBy("year", "month", "from_status")
    return counts.withColumn(
        "share", col("establishments") / F.sum("establishments").over(origin_window)
    )


def relocation_flows(spark: SparkSession, source: str) -> DataFrame:
    """Count monthly relocations between each pair of municipalities, along with the net flow."""
    pairs = _pair_monthly_states(
        Registry(spark, source), ["municipio"], "municipio IS NOT NULL"
    )
    relocations = pairs.select(
        *split_period(),
        col("before.municipio").alias("from_municipio"),
        col("after.municipio").alias("to_municipio"),
    ).filter("from_municipio != to_municipio")
    flows = relocations.groupBy(*relocations.columns).agg(
        count("*").alias("establishments")
    )
    endpoints = ("from_municipio", "to_municipio")
    gross_flow = F.sum("establishments").over(
        Window.partitionBy("year", "month", least(*endpoints), greatest(*endpoints))
    )
    return flows.withColumn("net_flow", 2 * col("establishments") - gross_flow)
