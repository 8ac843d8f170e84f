"""Approximate distinct counts, quantiles and frequent keys using mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from firmatlas.catalog import COMPANIES
from firmatlas.functions.labels import size_label
from firmatlas.sources.feeds import LOOKUP_REQUESTS
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.registry import Registry
from firmatlas.sources.tables import read_table, write_partitions

# 2^14 registers give a standard error of 0.8% using at most 16 KB per state and month.
_HLL_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
ALL_MONTHS = 0


def approx_distinct_companies(
    spark: SparkSession,
    source: str,
    periods: Sequence[int] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct active companies per state, for each month and across all months (period 0).

    HLL sketches for ``periods`` (default: all) are written to ``output``, and all estimates come from
    the stored sketches. To add a month incrementally, pass only that period; older snapshots are not reread.
    """
    registry = (
        Registry(spark, source)
        if periods is None
        else Registry(spark, source).during(periods)
    )
    establishments = registry.active_establishments().filter("uf IS NOT NULL")
    sketches = establishments.groupBy("uf", "period").agg(
        hll_sketch_agg("cnpj_basico", _HLL_BITS).alias("sketch")
    )
    output = output or new_folder_path(spark, "sketches")
    write_partitions(sketches, output, ["period"])

    stored = read_table(spark, output, sketches.schema)
    exploded = stored.select(
        "uf", explode(array("period", lit(ALL_MONTHS))).alias("period"), "sketch"
    )
    return exploded.groupBy("uf", "period").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("companies")
    )


def approx_capital_quantiles(
    spark: SparkSession,
    source: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate share capital percentiles by month and company size. Values are observed, never interpolated."""
    capital_col = "capital_social_da_empresa"
    companies = (
        Registry(spark, source).table(COMPANIES).filter(col(capital_col).isNotNull())
    )
    quantiles = percentile_approx(
        capital_col,
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    grouped = companies.groupBy(
        "year", "month", coalesce(size_label(), lit("unknown")).alias("porte")
    ).agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
    pairs = arrays_zip(
        lit(list(percentiles)).alias("percentile"), col("quantiles").alias("capital")
    )
    return grouped.select("*", inline(pairs)).select(
        "year", "month", "porte", "percentile", "row_count", "capital"
    )


def approx_most_requested_companies(
    spark: SparkSession, source: str, share: float = 0.005
) -> DataFrame:
    """Return the keys that account for at least ``share`` of all lookups, as candidates for caching.

    The frequent-items sketch estimates each key's frequency to within ``0.1 * share``. Filtering at
    ``0.9 * share`` therefore returns every key at or above ``share`` and none below ``0.8 * share``.
    """
    requests = LOOKUP_REQUESTS.read(spark, source).filter("cnpj_basico IS NOT NULL")
    requests = requests.select("request_id", "cnpj_basico").distinct()
    # The sketch's error is at most 3.5 / max_items_tracked of the total request count.
    max_items_tracked = math.ceil(50 / share)
    top_k = math.ceil(1.25 / share)
    summary = requests.agg(
        expr(f"approx_top_k(cnpj_basico, {top_k}, {max_items_tracked}) AS frequent"),
        count("*").alias("total_requests"),
    )
    frequent_keys = summary.selectExpr(
        "inline(frequent) AS (cnpj_basico, requests)", "total_requests"
    )
    return frequent_keys.filter(col("requests") >= 0.9 * share * col("total_requests"))
