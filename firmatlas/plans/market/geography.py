"""Geographic distribution of businesses and their activities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, row_number

from firmatlas import defaults
from firmatlas.catalog import ACTIVITIES, MUNICIPALITIES
from firmatlas.functions.identifiers import division
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.registry import Registry


def count_active_by_municipality(registry: Registry, activity: Column) -> DataFrame:
    """Count distinct active ``establishments`` by ``municipio`` and the aliased ``activity`` column."""
    establishments = registry.active_establishments().filter(
        "municipio IS NOT NULL AND cnae_fiscal_principal IS NOT NULL"
    )
    return establishments.groupBy("municipio", activity).agg(
        count_distinct("cnpj").alias("establishments")
    )


def active_establishments_rollup(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Roll up active establishment and company counts by state, municipality and division, with a grand total.

    Both are exact distinct counts at every level. ``level`` distinguishes subtotals from null grouping values.
    """
    group_columns = ("uf", "municipio", "division")
    count_columns = ("establishments", "companies")
    establishments = (
        Registry(spark, source)
        .at(year, month)
        .active_establishments()
        .withColumn("division", division())
    )
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'division' WHEN 1 THEN 'municipality' WHEN 3 THEN 'state' ELSE 'total' END"
    )
    rollup = establishments.rollup(*group_columns).agg(
        level.alias("level"),
        count_distinct("cnpj").alias("establishments"),
        count_distinct("cnpj_basico").alias("companies"),
    )
    # A rollup over empty input has no grand total row, but a month without active establishments should show 0.
    zero_total = spark.range(1, numPartitions=1).selectExpr(
        "'total' AS level", *(f"0L AS {name}" for name in count_columns)
    )
    return (
        union_by_name([rollup, zero_total])
        .groupBy("level", *group_columns)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def top_activities_per_municipality(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    top: int = 5,
) -> DataFrame:
    """Return each municipality's most common main activities, with their share of its active establishments."""
    registry = Registry(spark, source).at(year, month)
    counts = count_active_by_municipality(
        registry, col("cnae_fiscal_principal").alias("cnae")
    )
    rank_window = Window.partitionBy("municipio").orderBy(
        desc("establishments"), "cnae"
    )
    top_activities = counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top
    )
    top_activities = skew_safe_join(
        top_activities,
        counts.groupBy("municipio").agg(F.sum("establishments").alias("total")),
        "municipio",
    )
    top_activities = skew_safe_join(
        top_activities,
        registry.descriptions(MUNICIPALITIES, "municipio", "municipio_name"),
        "municipio",
    )
    top_activities = skew_safe_join(
        top_activities, registry.descriptions(ACTIVITIES, "cnae", "cnae_name"), "cnae"
    )
    return top_activities.selectExpr(
        "municipio",
        "rank",
        "municipio_name",
        "cnae",
        "cnae_name",
        "establishments",
        "establishments / total AS share",
    )


def activity_concentration(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Compute location quotients: a division's share of a municipality divided by its national share.

    The window runs over aggregated counts, so each partition has at most one row per two-character division.
    """
    counts = count_active_by_municipality(
        Registry(spark, source).at(year, month), division().alias("division")
    )
    division_totals = counts.groupBy("division").agg(
        F.sum("establishments").alias("total")
    )
    national_shares = division_totals.select(
        "division",
        (col("total") / counts.agg(F.sum("establishments")).scalar()).alias(
            "national_share"
        ),
    )
    local_share = col("establishments") / F.sum("establishments").over(
        Window.partitionBy("municipio")
    )
    shares = skew_safe_join(
        counts.withColumn("local_share", local_share), national_shares, "division"
    )
    return shares.withColumn(
        "location_quotient", col("local_share") / col("national_share")
    )
