"""Tests for toxicity scoring. The "toxic" words are made-up placeholders."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from firmatlas.llm.corpus import sample_bounded_ids, read
from firmatlas.llm.queries import toxicity_scores
from firmatlas.llm.textcnn import TextCnnConfig, TextCnn
from firmatlas.llm.toxicity import fit_language_thresholds, score_toxicity
from tests.llm.corpora import (
    collect_by_id,
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SMALL_SHAPE = TextCnnConfig(rows=1 << 16)
LABELS_SCHEMA = "doc_id long, toxic int"


def test_gradients_match_finite_differences():
    texts = ["a bb ccc dd e", "", "ff a gg"]
    labels = np.array([1, 0, 0])
    model = TextCnn(TextCnnConfig(rows=500))
    model.embeddings = (
        np.random.default_rng(0).normal(0, 0.3, model.embeddings.shape)
        * (np.arange(500) > 0)[:, None]
    )
    model.filters, model.biases = model.filters.astype(float), model.biases + 0.1
    (filter_grads, *_), rows, embedding_grads = model.gradients(pa.array(texts), labels)

    def estimate_gradient(params: np.ndarray, index: tuple) -> float:
        losses = []
        for delta in (1e-5, -2e-5):
            params[index] += delta
            logits = model.logits(pa.array(texts))
            losses.append((np.logaddexp(0, logits) - labels * logits).sum())
        params[index] += 1e-5
        return (losses[0] - losses[1]) / 2e-5

    for index in [(0, 0, 1), (7, 1, 2), (17, 2, 3)]:
        assert filter_grads[index] == pytest.approx(
            estimate_gradient(model.filters, index), abs=1e-5
        )
    for i in (0, 5, len(rows) - 1):
        assert embedding_grads[i, 2] == pytest.approx(
            estimate_gradient(model.embeddings, (rows[i], 2)), abs=1e-5
        )


@pytest.mark.parametrize("piece_bytes", [1, 7, 300])
def test_chunked_inference_does_not_change_logits(piece_bytes):
    texts = [
        None,
        "",
        " .. " * 200,
        "one",
        "a b " * 200,
        "x" * 999,
        "Ünï çödé,😀 İß " * 40,
        generate_text(1, 400),
    ]
    model = TextCnn(TextCnnConfig(rows=500))
    texts = pa.array(texts)
    model.embeddings[1:] = np.random.default_rng(0).normal(
        0, 0.3, (499, model.shape.dimensions)
    )
    assert model.logits(texts, piece_bytes) == pytest.approx(
        model.logits(texts), abs=1e-5
    )


def test_logits_match_reference_forward_pass():
    config = TextCnnConfig(rows=500)
    model = TextCnn(config)
    texts = ["", "one", "a b a b a b", generate_text(1, 60)]
    model.embeddings[1:] = np.random.default_rng(0).normal(
        0, 0.3, (499, config.dimensions)
    )
    model.biases += 0.1
    for text, logit in zip(texts, model.logits(pa.array(texts))):
        vectors = np.pad(
            model.embeddings[config.features(pa.array([text]))[0]].sum(axis=1),
            [(3, 2), (0, 0)],
        )
        expected = 0.0
        for filter_index, weights in enumerate(model.filters):
            responses = [
                (weights * vectors[i : i + 3]).sum() for i in range(len(vectors) - 2)
            ]
            for rank in range(config.peaks):
                peak = max(responses, default=-np.inf)
                expected += model.output[rank, filter_index] * max(peak + 0.1, 0)
                responses = [
                    response for response in responses if response < peak - 1e-4
                ]
        assert logit == pytest.approx(expected, abs=1e-4)


def test_wide_filters_learn_word_order():
    texts = [
        f"{generate_text(n, 4, 20)} {('blick zorp', 'zorp blick')[n % 2]} {generate_text(-n, 4, 20)}"
        for n in range(1, 501)
    ]
    labels = np.arange(1, 501) % 2
    model = TextCnn(TextCnnConfig(rows=1 << 12, least_steps=1500))
    model.fit(pa.array(texts[:400]), labels[:400])
    assert ((model.logits(pa.array(texts[400:])) > 0) == labels[400:]).mean() > 0.95


def test_distinguishes_distinct_trigger_words_from_one_repeated_word():
    def make_text(seed: int, trigger_ids: list[int]) -> str:
        return " ".join(
            f"{generate_text(10 * seed + i, 5, 20)} {word_id}zorp"
            for i, word_id in enumerate(trigger_ids)
        )

    rng = random.Random(0)
    labels = np.arange(500) % 2
    model = TextCnn(TextCnnConfig(rows=1 << 14, widths=(1,)))
    triggers_per_doc = [
        rng.sample(range(12), 4) if label else [rng.randrange(12)] * 4
        for label in labels
    ]
    texts = pa.array(
        [
            make_text(seed, trigger_ids)
            for seed, trigger_ids in enumerate(triggers_per_doc)
        ]
    )
    model.fit(texts[:400], labels[:400])
    assert ((model.logits(texts[400:]) > 0) == labels[400:]).mean() > 0.95


def test_detects_unseen_word_variants_at_any_position_and_scores_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {f'zorblik{rng.randrange(50)}' * (n % 5 == 0)} {generate_text(-n, 20)}",
        )
        for n in range(800)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(800)),
        (5, 0),
        (6, None),
        (None, 1),
        (10**6, 1),
    ]
    rows += [
        (900, generate_text(900, 20_000) + " ZORBLIKEST!"),
        (901, generate_text(901, 80), "xx", "other"),
        (902, generate_text(901, 80)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + build_edge_case_rows()))
    actual = collect_by_id(
        score_toxicity(
            docs_df,
            spark.createDataFrame(labels, LABELS_SCHEMA),
            SMALL_SHAPE,
            max_training_documents=400,
        )
    )
    assert {doc_id for doc_id, row in actual.items() if row.rejected} == {
        900,
        *range(0, 800, 5),
    }
    assert None not in actual and all(0 <= row.score <= 1 for row in actual.values())
    assert actual[901].score == pytest.approx(actual[902].score) and actual[
        9000
    ].score == pytest.approx(actual[9001].score)


def test_thresholds_are_fitted_per_language(spark):
    scores = {"low": (0.105, 0.305), "high": (0.805, 0.955), "plain": (0.105, 0.905)}
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 20 + [("rare", 0.2, 1)]
    rows += [("small", 0.05, 0), ("small", 0.355, 1)] * 3 + [("clean", 0.7, 0)]
    thresholds = fit_language_thresholds(
        spark.createDataFrame(rows, "lang string, score double, label int")
    ).collect()
    assert dict(thresholds) == {
        "low": 0.3,
        "high": 0.81,
        "plain": 0.5,
        "small": 0.35,
        "rare": 0.5,
        "clean": 0.5,
    }


def test_sampling_respects_document_and_byte_limits(spark):
    sizes_df = spark.range(1000).selectExpr(
        "id AS doc_id", "if(id = 0, 100000, 10) AS bytes"
    )
    assert (
        len(sample_bounded_ids(sizes_df, 50, 10**4)) == 50
        and len(sample_bounded_ids(sizes_df, 50, 205)) == 20
    )
    assert sorted(sample_bounded_ids(sizes_df, 1000, 10**6)) == list(range(1000))


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert [
        row.rejected
        for row in score_toxicity(
            documents(spark, [(1, "a")] * 2), labels_df, SMALL_SHAPE
        ).collect()
    ] == [False] * 2
    assert score_toxicity(documents(spark, []), labels_df, SMALL_SHAPE).isEmpty()


def test_held_out_precision_and_recall_on_sample_data(spark, large):
    held_out_df = (
        toxicity_scores(spark, large)
        .filter("held_out")
        .join(read(spark, large, "labels"), "doc_id")
    )
    true_positives, num_predicted, num_toxic = held_out_df.agg(
        F.sum(expr("predicted * toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert true_positives / num_predicted > 0.95 and true_positives / num_toxic > 0.85
