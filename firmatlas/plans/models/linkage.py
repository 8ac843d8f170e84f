"""Record linkage between an external list of names and postcodes and the company registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    xxhash64,
)

from firmatlas import defaults
from firmatlas.catalog import COMPANIES, ESTABLISHMENTS
from firmatlas.functions.evaluation import evaluate_once
from firmatlas.functions.labels import is_headquarters
from firmatlas.functions.periods import validate_year_month
from firmatlas.functions.text import fold, deletion_variant_hashes
from firmatlas.operators.joins import skew_safe_join
from firmatlas.sources.registry import Registry
from firmatlas.sources.workspace import save, saving_for_now


def _letters(name: str) -> Column:
    return replace(fold(name), lit(" "))


def _name_keys(rows: DataFrame) -> DataFrame:
    """Explode ``rows`` into join keys hashed from ``letters`` and ``cep``.

    Each row yields one key for the exact name (``edits`` 0) and one per single-character deletion (``edits`` 1).
    """
    variants = rows.withColumn("whole", xxhash64("letters"))
    variants = variants.withColumn(
        "form", explode(array_distinct(deletion_variant_hashes("letters")))
    )
    keys = variants.withColumns(
        {"key": xxhash64("form", "cep"), "edits": expr("int(form != whole)")}
    )
    return keys.drop("letters", "cep", "whole", "form")


def _find_best_matches(queries: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each matching ``letters`` and ``cep`` in ``queries`` with its closest ``company``, or null on a tie.

    The min and max company keys are enough to detect a tie, so same-name companies never fan out the join.
    Both sides are deduplicated before being exploded into keys. Only names one character apart then
    share a key, so there are no hot keys, and one shuffle of numeric values and company keys serves
    both the aggregation and the join.
    """
    min_max_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    queries = save(
        queries.distinct().withColumn("entry", monotonically_increasing_id())
    )
    candidates = companies.selectExpr(
        "letters", "cep", "cnpj_basico AS first", "cnpj_basico AS last"
    )
    candidate_keys = _name_keys(
        save(candidates.groupBy("letters", "cep").agg(*min_max_aggs))
    ).repartition("key")
    candidate_keys = (
        candidate_keys.groupBy("key", "edits")
        .agg(*min_max_aggs)
        .withColumnRenamed("edits", "their_edits")
    )
    # Force a sort-merge join: Spark estimates the exploded keys from the size of the names and would broadcast too much.
    matches = _name_keys(queries).join(candidate_keys.hint("merge"), "key")
    matches_by_distance = matches.groupBy(
        "entry", expr("edits + their_edits AS doubt")
    ).agg(*min_max_aggs)
    best_matches = matches_by_distance.groupBy("entry").agg(
        F.min(struct("doubt", "first", "last")).alias("best")
    )
    return queries.join(best_matches, "entry").selectExpr(
        "letters", "cep", "if(best.first = best.last, best.first, NULL) AS company"
    )


def link_entries(
    entries: DataFrame,
    registry: Registry,
    name: str = "listed_name",
    postcode: str = "listed_cep",
) -> DataFrame:
    """Add ``matched_key`` to ``entries``: the key of the matching company in ``registry``, or null.

    Names match if, normalized and without spaces, they differ by at most one deletion, insertion or
    substitution. A match on the headquarters postcode outranks any name-only match, since companies
    can share a name; after that, the closer spelling wins. An entry is linked only if its best
    match is unique. Entries with the same name and postcode get the same result.
    """
    with saving_for_now(entries.sparkSession, "linkage") as result_storage:
        queries = entries.select(
            evaluate_once(_letters(name)).alias("letters"),
            coalesce(postcode, lit("")).alias("cep"),
        )
        queries = save(queries.filter("letters IS NOT NULL"))
        names = registry.keyed(COMPANIES).select(
            "cnpj_basico", evaluate_once(_letters("razao_social")).alias("letters")
        )
        names = save(names.dropna().distinct())
        hq_postcodes = (
            registry.keyed(ESTABLISHMENTS)
            .filter(is_headquarters())
            .select("cnpj_basico", "cep")
            .dropna()
        )
        postcode_matches = _find_best_matches(
            queries.filter("cep != ''"),
            skew_safe_join(hq_postcodes.distinct(), names, "cnpj_basico", "inner"),
        )
        postcode_matches = save(
            postcode_matches.withColumnRenamed("company", "_near").withColumn(
                "_is_near", lit(True)
            ),
            result_storage,
        )

        # Fall back to name-only matching only for entries with no candidate at their postcode.
        unmatched = skew_safe_join(
            queries, postcode_matches, ["letters", "cep"], "anti"
        )
        name_matches = _find_best_matches(
            unmatched.withColumn("cep", lit("")), names.withColumn("cep", lit(""))
        )
        name_matches = save(
            name_matches.selectExpr("letters", "company AS _far"), result_storage
        )
    join_columns = {
        "_letters": _letters(name),
        "_postcode": coalesce(postcode, lit("")),
    }
    linked = skew_safe_join(
        entries.drop("matched_key").withColumns(join_columns),
        postcode_matches,
        {"_letters": "letters", "_postcode": "cep"},
    )
    linked = skew_safe_join(linked, name_matches, {"_letters": "letters"}).withColumn(
        "matched_key", expr("if(_is_near, _near, _far)")
    )
    return linked.drop(*join_columns, "_near", "_is_near", "_far")


def link_customers(
    spark: SparkSession,
    source: str,
    customers: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    name: str = "listed_name",
    postcode: str = "listed_cep",
) -> DataFrame:
    """Read the Parquet table ``customers`` and add the key of the company matching each name and postcode."""
    registry = Registry(spark, source).at(*validate_year_month(year, month))
    return link_entries(spark.read.parquet(customers), registry, name, postcode)
