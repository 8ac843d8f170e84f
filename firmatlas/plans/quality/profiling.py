"""Snapshot profiling: monthly row counts, column statistics, and values lost during type casting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    length,
    lit,
    struct,
    when,
)

from firmatlas.catalog import DATASETS, LARGE_DATASETS, Dataset
from firmatlas.functions.parsing import sql_text, build_cast_sql
from firmatlas.functions.periods import period
from firmatlas.operators.joins import union_by_name
from firmatlas.sources.registry import Registry


def _value_counts(
    df: DataFrame, dataset: Dataset, value_exprs: Iterable[str]
) -> DataFrame:
    """Count rows per month, column and value, given one SQL expression for each column.

    Columns are identified by position until after the aggregation to keep shuffle keys small.
    """
    exploded_df = df.selectExpr(
        "year",
        "month",
        f"posexplode(array({', '.join(value_exprs)})) AS (position, value)",
    )
    column_names_sql = ", ".join(map(sql_text, dataset.fields))
    return (
        exploded_df.groupBy(*exploded_df.columns)
        .count()
        .selectExpr(
            f"'{dataset.name}' AS dataset",
            "year",
            "month",
            f"array({column_names_sql})[position] AS column_name",
            "value",
            "count AS rows",
        )
    )


def snapshot_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows and distinct keys of every table for each month present in any table.

    ``row_change`` is the change since the previous snapshot. A month is complete if every table has rows for it.
    """
    registry = Registry(spark, source)
    keys_df = union_by_name(
        registry.table(dataset).selectExpr(
            f"'{dataset.name}' AS dataset", "year", "month", f"{dataset.key} AS key"
        )
        for dataset in DATASETS
    )
    counts_df = keys_df.groupBy("dataset", "year", "month").agg(
        struct(count("*").alias("rows"), count_distinct("key").alias("keys")).alias(
            "size"
        )
    )
    months_df = counts_df.groupBy("year", "month").agg(
        expr("map_from_entries(collect_list(struct(dataset, size))) AS sizes")
    )
    inventory_df = months_df.withColumn(
        "dataset", explode(lit([dataset.name for dataset in DATASETS]))
    ).selectExpr(
        "dataset",
        "year",
        "month",
        "coalesce(sizes[dataset].rows, 0) AS row_count",
        "coalesce(sizes[dataset].keys, 0) AS distinct_keys",
        f"size(sizes) = {len(DATASETS)} AS month_complete",
    )
    row_change = col("row_count") - lag("row_count").over(
        Window.partitionBy("dataset").orderBy("year", "month")
    )
    return inventory_df.select(
        *inventory_df.columns[:-1], row_change.alias("row_change"), "month_complete"
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report missing counts, distinct counts and value lengths for each raw column of the large tables, by month."""
    registry = Registry(spark, source)

    def count_values(dataset: Dataset) -> DataFrame:
        counts_df = _value_counts(registry.raw(dataset), dataset, dataset.fields)
        return counts_df.withColumn(
            "value", expr(build_cast_sql("value", "string", dataset.null_words))
        )

    return (
        union_by_name(map(count_values, LARGE_DATASETS))
        .groupBy("dataset", "year", "month", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(if(value IS NULL, rows, 0)) AS missing_count"),
            count("value").alias("distinct_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
        )
    )


def discarded_values_report(spark: SparkSession, source: str) -> DataFrame:
    """Report raw values that are cast to null, with the reason, row count, and first and last period."""
    registry = Registry(spark, source)

    def count_discarded_values(dataset: Dataset) -> DataFrame:
        null_tokens_sql = ", ".join(map(sql_text, dataset.null_words))
        discard_conditions = {
            name: (
                f"{name} IN ({null_tokens_sql})"
                if dtype == "string"
                else f"({name} != '' AND {build_cast_sql(name, dtype)} IS NULL)"
            )
            for name, dtype in dataset.fields.items()
        }
        # Most rows have no discarded values, so filter them out before exploding.
        affected_df = registry.raw(dataset).filter(
            " OR ".join(discard_conditions.values())
        )
        counts_df = _value_counts(
            affected_df,
            dataset,
            (
                f"CASE WHEN {condition} THEN {name} END"
                for name, condition in discard_conditions.items()
            ),
        )
        date_columns = [
            name for name, dtype in dataset.fields.items() if dtype == "date"
        ]
        reason = (
            when(expr(f"value IN ({null_tokens_sql})"), "null_word")
            .when(col("column_name").isin(date_columns), "bad_date")
            .otherwise("bad_amount")
        )
        return counts_df.filter("value IS NOT NULL").withColumn("reason", reason)

    discarded_df = union_by_name(
        map(count_discarded_values, LARGE_DATASETS)
    ).withColumnRenamed("value", "raw_value")
    return discarded_df.groupBy("dataset", "column_name", "raw_value", "reason").agg(
        F.sum("rows").alias("row_count"),
        F.min(period()).alias("first_period"),
        F.max(period()).alias("last_period"),
    )
