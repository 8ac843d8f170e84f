"""Predict a company's activity division from its names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    bool_or,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    log,
    log1p,
    right,
    struct,
)

from firmatlas import defaults
from firmatlas.catalog import COMPANIES, ESTABLISHMENTS
from firmatlas.functions.identifiers import division
from firmatlas.functions.labels import is_headquarters
from firmatlas.functions.text import words
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.plans.models.reporting import write_quality_metrics
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.registry import Registry
from firmatlas.sources.workspace import save_measured, workspace

HOLDOUT_KEY_SUFFIXES = ("0", "1")
# Pseudo-count added to each word, distributed across divisions in proportion to the class priors.
_SMOOTHING = 10


def _labelled_words(registry: Registry) -> DataFrame:
    """Return each named company's distinct words with its ``division`` label and ``held_out`` flag.

    Every company also gets one sentinel row with a null ``word`` that represents the company itself.
    """
    companies = registry.keyed(COMPANIES).filter("razao_social IS NOT NULL")
    headquarters = registry.keyed(ESTABLISHMENTS).filter(is_headquarters())
    names = union_by_name(
        [
            companies.selectExpr(
                "cnpj_basico", "razao_social AS name", "true AS listed"
            ),
            headquarters.select(
                "cnpj_basico",
                col("nome_fantasia").alias("name"),
                division().alias("division"),
            ),
        ]
    )
    labels = names.groupBy("cnpj_basico").agg(
        bool_or("listed").alias("listed"), F.min("division").alias("division")
    )
    labels = labels.filter("listed AND division IS NOT NULL").drop("listed")
    tokens = array_append(coalesce(words("name"), array()), None)
    company_words = names.select(
        "cnpj_basico", explode(tokens).alias("word")
    ).distinct()
    is_held_out = right("cnpj_basico", lit(1)).isin(*HOLDOUT_KEY_SUFFIXES)
    return skew_safe_join(company_words, labels, "cnpj_basico", "inner").withColumn(
        "held_out", is_held_out
    )


def _predict(
    train_df: DataFrame,
    test_df: DataFrame,
    class_counts: dict[str, int],
    majority_class: str | None,
) -> DataFrame:
    """Predict each test company's division with naive Bayes.

    A word contributes only to the divisions it occurred with in training. The majority class is always a candidate.
    """
    total = sum(class_counts.values())
    priors = create_map(
        *(
            lit(item)
            for label, count in class_counts.items()
            for item in (label, count / total)
        )
    )
    prior = priors.cast("map<string, double>")[col("division")]

    weights = train_df.groupBy("word", "division").count()
    weights = weights.select(
        "word", "division", log1p(col("count") / (_SMOOTHING * prior)).alias("weight")
    )
    fallback = {"division": lit(majority_class).cast("string"), "weight": lit(0.0)}
    contributions = union_by_name(
        [
            skew_safe_join(test_df, weights, "word", "inner"),
            test_df.filter("word IS NULL").withColumns(fallback),
        ]
    )

    company_columns = ("cnpj_basico", "actual_division")
    # Round so that floating-point summation order cannot decide a tie.
    scores = contributions.groupBy(*company_columns, "division").agg(
        F.round(F.sum("weight") + log(prior), 9).alias("score")
    )
    return scores.groupBy(*company_columns).agg(
        expr("min(struct(-score, division)).division AS predicted_division")
    )


def activity_from_name(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    output: str | None = None,
) -> DataFrame:
    """Predict the division of each held-out company from its legal name and headquarters trade name.

    The model is a distributed table of word and division weights, so it scales with the vocabulary
    and never has to fit on one machine. Companies whose key ends in 0 or 1 form the holdout set.
    Holdout accuracy and the majority-class baseline accuracy are written to ``<output>/quality``.
    """
    with workspace(spark, "words") as scratch:
        company_words = scratch.save(
            _labelled_words(Registry(spark, source).at(year, month))
        )
        train_df = company_words.filter("NOT held_out")
        test_df = company_words.filter("held_out").selectExpr(
            "cnpj_basico", "division AS actual_division", "word"
        )
        # Safe to collect: division codes have two characters, so their cardinality is low.
        class_counts = dict(
            train_df.filter("word IS NULL").groupBy("division").count().collect()
        )
        majority_class = min(
            class_counts, key=lambda label: (-class_counts[label], label), default=None
        )
        metric_exprs = struct(
            F.count("*").alias("held_out"),
            expr("avg(int(predicted_division <=> actual_division)) AS accuracy"),
            avg(col("actual_division").eqNullSafe(majority_class).cast("int")).alias(
                "commonest_accuracy"
            ),
        )
        predictions, metrics = save_measured(
            _predict(train_df, test_df, class_counts, majority_class), metric_exprs
        )
    write_quality_metrics(
        spark, output or new_folder_path(spark, "output"), **metrics.asDict()
    )
    return predictions
