"""Main and secondary activities per establishment, and their co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    lit,
    sort_array,
)

from firmatlas import defaults
from firmatlas.catalog import ACTIVITIES
from firmatlas.functions.identifiers import activity_codes
from firmatlas.operators.joins import skew_safe_join
from firmatlas.sources.registry import Registry

_TILE_SIZE = 64


def establishment_activities(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Return one row per establishment and activity (main or secondary), with the activity description."""
    registry = Registry(spark, source).at(year, month)
    exploded = registry.establishments().select(
        "cnpj", "cnae_fiscal_principal", explode(activity_codes()).alias("cnae")
    )
    activities = exploded.groupBy("cnpj", "cnae").agg(
        expr("bool_or(cnae <=> cnae_fiscal_principal) AS is_main")
    )
    descriptions = registry.descriptions(ACTIVITIES, "cnae", "descricao").withColumn(
        "known", lit(True)
    )
    return skew_safe_join(activities, descriptions, "cnae").selectExpr(
        "cnpj", "cnae", "is_main", "known IS NOT NULL AS known", "descricao"
    )


def activity_pairs(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    min_together: int = 3,
) -> DataFrame:
    """Compute co-occurrence counts and lift for activity pairs among active establishments.

    Codes below the minimum support (``min_together``) are pruned first, which bounds basket size
    by the number of frequent codes. Baskets are then split into tiles, and identical tiles are
    aggregated before being exploded, so very large or very common baskets do not skew a single task.
    """
    establishments = Registry(spark, source).at(year, month).active_establishments()
    items = establishments.select(
        "cnpj", explode(activity_codes()).alias("code")
    ).distinct()
    basket_count = items.agg(count_distinct("cnpj")).scalar()
    frequent_codes = items.groupBy("code").count().filter(col("count") >= min_together)

    baskets = skew_safe_join(
        items, frequent_codes.select("code"), "code", "semi"
    ).groupBy("cnpj")
    baskets = baskets.agg(sort_array(collect_list("code")).alias("codes")).filter(
        "size(codes) > 1"
    )
    tiles = (
        baskets.selectExpr(
            "codes", f"explode(sequence(1, size(codes), {_TILE_SIZE})) AS i"
        )
        .selectExpr(
            "codes", "i", f"explode(sequence(i, size(codes), {_TILE_SIZE})) AS j"
        )
        .selectExpr(
            f"slice(codes, i, {_TILE_SIZE}) AS firsts",
            f"slice(codes, j, {_TILE_SIZE}) AS seconds",
        )
        .groupBy("firsts", "seconds")
        .count()
    )
    pairs = (
        tiles.selectExpr("explode(firsts) AS cnae_a", "seconds", "count")
        .selectExpr("cnae_a", "explode(seconds) AS cnae_b", "count")
        .filter("cnae_a < cnae_b")
        .groupBy("cnae_a", "cnae_b")
        .agg(F.sum("count").alias("together"))
        .filter(col("together") >= min_together)
    )
    for side in ("a", "b"):
        pairs = skew_safe_join(
            pairs,
            frequent_codes.withColumnRenamed("count", f"count_{side}"),
            {f"cnae_{side}": "code"},
        )
    return pairs.withColumn(
        "lift",
        expr("double(together)") * basket_count / expr("double(count_a) * count_b"),
    )
