"""Score document quality by perplexity under an n-gram model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from firmatlas.llm.corpus import (
    sample_bounded_ids,
    create_id_df,
    language_column,
    steps,
    select_texts,
)
from firmatlas.llm.kneser_ney import score_ngrams, train_ngram_model
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.workspace import save, workspace

# Quantiles use log-perplexity rounded up to bins of 0.001, which keeps the histogram small at any scale.
_BINS_PER_LOG_UNIT = 1000


def _perplexity_bin() -> Column:
    return ceil(log("perplexity") * _BINS_PER_LOG_UNIT)


def _compute_quantiles(scored: DataFrame, probabilities: dict[str, float]) -> DataFrame:
    """Return, per ``lang``, the ``documents`` count and the lowest perplexity bin that reaches each quantile."""
    histogram = scored.groupBy("lang", _perplexity_bin().alias("step")).count()
    lang_window = Window.partitionBy("lang")
    histogram = histogram.withColumns(
        {
            "so_far": F.sum("count").over(lang_window.orderBy("step")),
            "documents": F.sum("count").over(lang_window),
        }
    )
    conditions = {
        name: col("so_far") >= probability * col("documents")
        for name, probability in probabilities.items()
    }
    quantile_cols = (
        F.min(when(condition, col("step"))).alias(name)
        for name, condition in conditions.items()
    )
    return histogram.groupBy("lang", "documents").agg(*quantile_cols)


def _add_language_thresholds(
    languages: DataFrame,
    calibration: DataFrame,
    keep_share: float,
    prior_documents: float,
) -> DataFrame:
    """Add each language's ``limit``: the mean of its quantile and the pooled one, weighted by document count and prior."""
    pooled = _compute_quantiles(
        calibration.withColumn("lang", lit("")), {"own": keep_share}
    ).first()
    per_language = _compute_quantiles(calibration, {"own": keep_share})
    threshold = try_divide(
        col("documents") * col("own")
        + prior_documents * lit(pooled and pooled.own).cast("long"),
        col("documents") + prior_documents,
    )
    return (
        languages.join(per_language, "lang", "left")
        .fillna(0, ["documents", "own"])
        .withColumn("limit", ceil(threshold))
    )


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    keep_share: float = 0.99,
    prior_documents: float = 10,
    max_training_documents: int = 50_000,
    max_training_bytes: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``bucket``, ``threshold``, ``kept`` and ``fitted`` per document.

    ``trusted`` lists the ``doc_id`` of known-good documents. Texts are hashed into two folds, and each fold
    is scored by a model trained on the other fold's trusted documents, so no text is scored by a model
    trained on it. Training is distributed, so by default every trusted document is used and marked
    ``fitted``. If ``max_training_bytes`` is set, each model is instead trained on a seeded sample bounded
    by that limit and ``max_training_documents``.

    A language's ``threshold`` is the ``keep_share`` quantile of its trusted documents' perplexity, shrunk
    towards the pooled quantile with a prior weight of ``prior_documents``. It is null only if there are no
    trusted documents at all, in which case nothing is filtered by perplexity. ``bucket`` is the document's
    perplexity tercile within its language: ``head``, ``middle`` or ``tail``. Ties are treated identically.

    A null or wordless text has only the end token and is never kept. Long texts are not truncated. Rows
    with the same id are scored as parts of one document, under their greatest language value. A null
    language is treated as the empty string. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = select_texts(docs, language_column(docs)).withColumn(
        "fold", pmod(xxhash64("text"), lit(2))
    )
    trusted = trusted.select(col("doc_id").cast("long")).distinct()
    with steps(spark, "quality") as work:
        agg_cols = [
            F.sum(octet_length("text")).alias("bytes"),
            F.max("lang").alias("lang"),
            count("*").alias("rows"),
        ]
        doc_stats = work.save(texts.groupBy("doc_id", "fold").agg(*agg_cols))

        def train_and_score(train_fold: int) -> list[DataFrame]:
            train_ids = doc_stats.filter(col("fold") == train_fold).join(
                trusted, "doc_id"
            )
            if max_training_bytes is not None:
                train_ids = create_id_df(
                    spark,
                    sample_bounded_ids(
                        work.save(train_ids), max_training_documents, max_training_bytes
                    ),
                )
            train_ids = train_ids.select("doc_id", lit(True).alias("fitted"))
            with workspace(spark, "ngram-model") as scratch:
                model = train_ngram_model(
                    texts.join(train_ids, "doc_id").filter(col("fold") == train_fold),
                    order,
                    scratch,
                )
                return [
                    train_ids,
                    score_ngrams(texts.filter(col("fold") != train_fold), model, work),
                ]

        scored = (
            union_by_name([doc_stats, *train_and_score(0), *train_and_score(1)])
            .groupBy("doc_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("rows", "n_tokens", "log_probability")
                ),
                F.max("lang").alias("lang"),
                (count("fitted") > 0).alias("fitted"),
            )
        )
        scored = work.save(
            scored.withColumn(
                "perplexity", exp(-col("log_probability") / col("n_tokens"))
            )
        )
        has_words = col("n_tokens") > col("rows")
        terciles = _compute_quantiles(scored, {"head": 1 / 3, "middle": 2 / 3}).drop(
            "documents"
        )
        calibration = scored.filter(has_words).join(trusted, "doc_id")
        thresholds = work.save(
            _add_language_thresholds(terciles, calibration, keep_share, prior_documents)
        )

        bucket = (
            when(_perplexity_bin() <= col("head"), "head")
            .when(_perplexity_bin() <= col("middle"), "middle")
            .otherwise("tail")
        )
        return save(
            skew_safe_join(scored, thresholds, "lang").select(
                "doc_id",
                "lang",
                "n_tokens",
                "perplexity",
                bucket.alias("bucket"),
                exp(col("limit") / _BINS_PER_LOG_UNIT).alias("threshold"),
                (
                    has_words & coalesce(_perplexity_bin() <= col("limit"), lit(True))
                ).alias("kept"),
                "fitted",
            )
        )
