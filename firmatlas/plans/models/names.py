"""Near-duplicate detection for company legal names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from firmatlas import defaults
from firmatlas.catalog import COMPANIES
from firmatlas.functions.text import fold
from firmatlas.operators.joins import skew_safe_join
from firmatlas.operators.similarity import find_similar_pairs
from firmatlas.sources.registry import Registry
from firmatlas.sources.workspace import leaves_only_its_result, save


@leaves_only_its_result
def similar_company_names(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Return pairs of normalized legal names with at least 80% trigram similarity, and each name's company count.

    Similarities and counts are exact, but a pair close to the threshold may very rarely be missed.
    """
    companies = Registry(spark, source).at(year, month).keyed(COMPANIES)
    name_counts = companies.groupBy(fold("razao_social").alias("text")).agg(
        count_distinct("cnpj_basico").alias("count")
    )
    names = save(name_counts).filter("length(text) >= 3")
    pairs = find_similar_pairs(names.select("text"))
    for side in ("a", "b"):
        pairs = skew_safe_join(
            pairs, names.withColumnRenamed("count", f"companies_{side}"), {side: "text"}
        )
    return pairs.withColumnsRenamed({"a": "name_a", "b": "name_b"})
