"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    lead,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from firmatlas.llm.arrays import column, slice_text_batches
from firmatlas.llm.corpus import (
    sample_bounded_ids,
    create_id_df,
    language_column,
    seeded_fraction,
    shared,
    steps,
    select_texts,
)
from firmatlas.llm.textcnn import TextCnnConfig, TextCnn, sigmoid
from firmatlas.operators.joins import skew_safe_join
from firmatlas.sources.workspace import Workspace, save

# Fraction of the labels held out from training for calibration, even when labels are scarce.
_CALIBRATION_FRACTION = 0.15
_MAX_LOGIT = 30
_LOGIT_STEPS = 20
_THRESHOLD_STEPS = 100


def _predict_logits(
    batches: Iterable[pa.RecordBatch], network: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 1 << 18):
        yield batch.drop_columns("text").append_column(
            "logit", pa.array(network.value.logits(batch["text"]))
        )


def _train_classifier(
    texts: DataFrame,
    labels: DataFrame,
    config: TextCnnConfig,
    max_documents: int,
    max_bytes: int,
    work: Workspace,
) -> tuple[TextCnn, list[int]]:
    """Train the network and return it with the training document IDs. Each class gets half of each limit."""
    sizes = texts.groupBy("doc_id").agg(F.sum(octet_length("text")).alias("bytes"))
    sizes = work.save(
        sizes.join(
            labels.filter(seeded_fraction("fit", "doc_id") >= _CALIBRATION_FRACTION),
            "doc_id",
        )
    )
    ids_by_class = [
        sample_bounded_ids(
            sizes.filter(col("label") == label), max_documents // 2, max_bytes // 2
        )
        for label in (0, 1)
    ]
    train_ids = ids_by_class[0] + ids_by_class[1]
    sample = texts.join(create_id_df(texts.sparkSession, train_ids), "doc_id")
    sample = sample.select("doc_id", xxhash64("text").alias("digest"), "text").toArrow()
    # Deduplicate the texts so that rare words in repeated documents are not overweighted.
    order = np.lexsort((column(sample, "digest"), column(sample, "doc_id")))
    first_indices = np.unique(column(sample, "digest")[order], return_index=True)[1]
    sample = sample.take(order[np.sort(first_indices)])
    network = TextCnn(config)
    network.fit(
        sample["text"].combine_chunks(),
        np.isin(column(sample, "doc_id"), ids_by_class[1]).astype(np.int64),
    )
    return network, train_ids


def _fit_platt_scaling(calibration: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on a histogram of the clipped logits.

    An L2 prior regularises both towards the identity transform, which is the result for empty input.
    """
    step = (
        F.round(
            greatest(least("logit", lit(_MAX_LOGIT)), lit(-_MAX_LOGIT)) * _LOGIT_STEPS
        )
        / _LOGIT_STEPS
    )
    histogram = (
        calibration.groupBy(step.alias("logit"))
        .agg(F.sum("label"), count("*"))
        .collect()
    )
    logits, positives, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.column_stack([logits, np.ones_like(logits)])
    prior_mean = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        scaled = features @ params
        return (counts * np.logaddexp(0, scaled) - positives * scaled).sum() + (
            (params - prior_mean) ** 2
        ).sum() / 2

    params = prior_mean
    for _ in range(50):
        probs = sigmoid(features @ params)
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * probs - positives) + params - prior_mean
        )
        params = min((params - step / 2**halvings for halvings in range(20)), key=loss)
    return max(float(params[0]), 1e-3), float(params[1])


def fit_language_thresholds(
    calibration: DataFrame, prior_weight: float = 20.0
) -> DataFrame:
    """Fit a ``threshold`` on ``score`` per ``lang``, maximising F1 against ``label`` regularised towards 0.5.

    The objective is F1 times the number of toxic examples, minus ``prior_weight`` times the squared
    distance from 0.5. This works for any sample size: languages with more evidence can deviate further.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    # Add an empty top bin so that thresholds above a language's highest score are also candidates.
    top_bin = calibration.selectExpr(
        "lang", f"{_THRESHOLD_STEPS - 1} AS bin", "NULL AS label"
    ).distinct()
    bins = (
        calibration.select("lang", score_bin.alias("bin"), "label")
        .union(top_bin)
        .groupBy("lang", "bin")
    )
    bins = bins.agg(
        count_if(col("label") == 1).alias("toxic"), count("label").alias("rows")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = Window.partitionBy("lang").orderBy(desc("bin"))
    total_toxic = F.sum("toxic").over(lang_window)
    f1 = (
        2
        * F.sum("toxic").over(desc_window)
        / greatest(F.sum("rows").over(desc_window) + total_toxic, lit(1))
    )
    # Every threshold above the next lower bin and up to this one rejects the same rows.
    lower_bound = lead("bin", 1, -1).over(desc_window) + 1
    threshold = (
        least(greatest(lit(_THRESHOLD_STEPS // 2), lower_bound), "bin")
        / _THRESHOLD_STEPS
    )
    objective = total_toxic * f1 - prior_weight * (threshold - 0.5) ** 2
    bins = bins.select(
        "lang",
        struct(objective.alias("merit"), threshold.alias("threshold")).alias("choice"),
    )
    return bins.groupBy("lang").agg(F.max("choice")["threshold"].alias("threshold"))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TextCnnConfig = TextCnnConfig(),
    max_training_documents: int = 20_000,
    max_training_bytes: int = 40 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (toxicity probability), language ``threshold`` and ``rejected`` flag.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). The network is trained on a seeded
    sample of untruncated labelled texts within the two limits, which also bound training memory. The
    remaining labelled documents calibrate the score and then the thresholds, which default to 0.5.
    A score depends only on the text, and the text column is never shuffled.

    Null texts are scored as empty strings, and duplicate rows are each scored. Long texts are scored
    in full, one megabyte of words at a time. Null labels are ignored, and conflicting labels resolve
    to toxic. If there are no labels, nothing is rejected. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    texts = select_texts(docs, language_column(docs))
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("int") != 0).cast("int").alias("label")
    )
    with steps(spark, "toxicity") as work:
        network, train_ids = _train_classifier(
            texts, doc_labels, config, max_training_documents, max_training_bytes, work
        )
        with shared(spark, network) as broadcast:
            logits = texts.mapInArrow(
                partial(_predict_logits, network=broadcast),
                "doc_id long, lang string, logit double",
            )
            logits = work.save(logits)

        calibration = work.save(
            logits.join(doc_labels, "doc_id").join(
                create_id_df(spark, train_ids), "doc_id", "anti"
            )
        )
        slope, intercept = _fit_platt_scaling(calibration)
        score = 1 / (1 + exp(-(slope * col("logit") + intercept)))
        thresholds = work.save(
            fit_language_thresholds(calibration.withColumn("score", score))
        )
        scored = skew_safe_join(logits, thresholds, "lang").select(
            "doc_id",
            score.alias("score"),
            coalesce("threshold", lit(0.5)).alias("threshold"),
        )
        return save(scored.withColumn("rejected", col("score") >= col("threshold")))
