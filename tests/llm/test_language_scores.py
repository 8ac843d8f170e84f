from __future__ import annotations

import math
import random
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from firmatlas.llm.classtree import ClassTree
from firmatlas.llm.language_scores import score_language
from firmatlas.llm.maxent import AdaptiveOptimizer, ModelLayout, hash_tokens
from firmatlas.llm.queries import language_model_scores
from tests.llm.corpora import (
    ascii_lower,
    collect_by_id,
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), " end"]


@pytest.mark.parametrize("head_words", [0, 30, 1 << 19])
def test_counts_and_base_score_are_exact_for_any_broadcast_size(spark, head_words):
    rows = [
        *((n, generate_text(n, n % 50).title()) for n in range(120)),
        *build_edge_case_rows(),
        (3, "W1 another part"),
    ]
    train_rows = [row for row in rows if row[0] is not None and row[0] % 4]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = collect_by_id(
        score_language(
            docs_df, documents(spark, train_rows), batches=1, head_words=head_words
        )
    )
    counts = Counter(
        token for row in train_rows for token in reference_tokenize(row[1])
    )
    assert actual.keys() == {row[0] for row in rows} - {None}
    for doc_id, row in actual.items():
        tokens = [
            token
            for input_row in rows
            if input_row[0] == doc_id
            for token in reference_tokenize(input_row[1])
        ]
        expected_base_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        assert tuple(row)[1:4] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert (
            row.base_score == pytest.approx(expected_base_score, rel=1e-9)
            and -math.inf < row.score < 0
        )


def test_probabilities_sum_to_at_most_one(spark):
    """With four leaves and shorter training texts, texts of up to three words cover nearly all the probability mass."""
    train_df = documents(spark, list(enumerate(["aa", "aa bb", "", "cc", "bb"] * 300)))
    texts = [""]
    for text in texts:
        texts += [
            f"{text} {word}"
            for word in ("aa", "bb", "cc", "unknown")
            if len(text.split()) < 3
        ]
    layout = ModelLayout(branches=2, row_bits=8)
    scores_df = score_language(
        documents(spark, list(enumerate(texts))), train_df, layout
    )
    assert 0.95 < scores_df.agg(F.sum(F.pow(10, "score"))).first()[0] <= 1


def test_skip_gram_features_capture_context_beyond_previous_word(spark):
    def build_text(n: int) -> str:
        offsets = range(0, n % 5 * 9, n % 3 + 1)
        return " ".join(
            f"a{(n + k) % 7} {generate_text(n * 99 + k, 1, 9)} b{(n + k) % 7} ."
            for k in offsets
        )

    rows = [(n, build_text(n)) for n in range(600)]
    docs_df = documents(spark, rows)

    def compute_held_out_score(templates: tuple) -> float:
        layout = ModelLayout(templates=templates, initial_templates=(), row_bits=10)
        scores_df = score_language(
            docs_df.filter("doc_id >= 500"),
            docs_df.filter("doc_id < 500"),
            layout,
            batches=5,
        )
        return scores_df.agg(F.sum("score") / F.sum("n_tokens")).first()[0]

    assert compute_held_out_score(((1,), (2,))) > compute_held_out_score(((1,),)) + 0.1


@pytest.mark.parametrize("branches", [2, 4])
@pytest.mark.parametrize(
    "masses",
    [[0.1], [1.0] * 1000, [1e12, *[1.1] * 50, 1e12], [2.0**n for n in range(40)]],
)
def test_path_probability_equals_normalized_leaf_mass(branches, masses):
    tree = ClassTree(np.array(masses), branches)
    leaf_probs = np.zeros(len(masses))
    for leaves, classes, branch_indices in tree.ways(
        np.arange(len(masses)), max_choices=30
    ):
        leaf_probs[leaves] += np.exp(
            tree.log_shares[classes, branch_indices].sum(axis=0, dtype=float)
        )
    assert leaf_probs == pytest.approx(np.array(masses) / sum(masses), rel=1e-3, abs=0)


@pytest.mark.parametrize("least_count", [1, 2])
def test_scores_match_token_by_token_reference(spark, least_count):
    """Only words seen at least ``least_count`` times get a leaf. The reference reuses the library's hashes and tree."""
    rows = [*((n, generate_text(n, n % 25, 300)) for n in range(60)), (60, None)]
    layout = ModelLayout(row_bits=9)
    docs_df = documents(spark, rows)
    train_rows = [row for row in rows if row[0] % 4]
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    hashed_texts = {
        text: hash_tokens(pa.array([text], pa.string())) for _, text in rows
    }
    token_hashes = {
        token: int(token_hash)
        for text, hashed in hashed_texts.items()
        for token, token_hash in zip(reference_tokenize(text), hashed[1])
    }
    leaf_starts = sorted(
        [
            1,
            *(
                token_hashes[token]
                for token, count in counts.items()
                if count >= least_count
            ),
        ]
    )
    leaf_by_token = {
        token: bisect_right(leaf_starts, token_hash) - 1
        for token, token_hash in token_hashes.items()
    }
    masses = [
        0.1
        + sum(n + 0.1 for token, n in counts.items() if leaf_by_token[token] == leaf)
        for leaf in range(len(leaf_starts))
    ]
    tree, weights = ClassTree(np.array(masses), layout.branches), np.zeros(
        layout.weights_shape
    )

    def iter_branch_predictions(text: str | None):
        for token, features in zip(
            reference_tokenize(text), layout.features(*hashed_texts[text]).T
        ):
            edge = tree.leaf_edges[leaf_by_token[token]]
            while edge >= 0:
                parent, branch = divmod(edge, layout.branches)
                active_indices = list(
                    enumerate(layout.rows(features, np.int32([parent])))
                )
                exp_logits = np.exp(
                    tree.log_shares[parent]
                    + sum(weights[index] for index in active_indices)
                )
                yield active_indices, exp_logits / exp_logits.sum(), branch
                edge = tree.class_edges[parent]

    batch_by_doc_id = dict(
        docs_df.selectExpr("doc_id", "pmod(xxhash64(doc_id), 3)").collect()
    )
    update_counts = np.zeros_like(weights)
    for batch in range(3):
        gradient = np.zeros_like(weights)
        update_counts = AdaptiveOptimizer.MEMORY * update_counts
        for text in (
            text for doc_id, text in train_rows if batch_by_doc_id[doc_id] == batch
        ):
            for active_indices, probs, branch in iter_branch_predictions(text):
                for index in active_indices:
                    gradient[index] += probs - np.eye(layout.branches)[branch]
                    update_counts[index] += 1
        weights -= 0.9 * gradient / (update_counts + AdaptiveOptimizer.PRIOR_USES)

    actual = collect_by_id(
        score_language(
            docs_df,
            documents(spark, train_rows),
            layout,
            3,
            0.9,
            head_words=len(leaf_starts) - 1,
        )
    )
    for doc_id, text in rows:
        expected = sum(
            math.log10(probs[branch])
            for _, probs, branch in iter_branch_predictions(text)
        )
        expected += sum(
            math.log10((counts[token] + 0.1) / masses[leaf_by_token[token]])
            for token in reference_tokenize(text)
        )
        assert actual[doc_id].score == pytest.approx(expected, rel=1e-5)


def test_scores_match_within_tolerance_across_partition_counts(spark):
    docs_df = documents(spark, [(n, generate_text(n, 80)) for n in range(500)])
    few_partitions, many_partitions = (
        collect_by_id(
            score_language(docs_df, docs_df.repartition(num_partitions), batches=4)
        )
        for num_partitions in (4, 64)
    )
    assert {n: row.score for n, row in few_partitions.items()} == pytest.approx(
        {n: row.score for n, row in many_partitions.items()}
    )


def test_learns_next_word_among_many_with_shared_prefix(spark):
    successors = random.Random(1).sample(range(1000), 1000)

    def build_bigram_text(shift: int) -> str:
        return " ".join(
            f"cue{n} prefix{(successor + shift) % 1000}"
            for n, successor in enumerate(successors)
        )

    train_df = documents(spark, [(n, build_bigram_text(0)) for n in range(120)])
    actual = collect_by_id(
        score_language(
            documents(spark, [(0, build_bigram_text(0)), (1, build_bigram_text(1))]),
            train_df,
            batches=6,
        )
    )
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert (actual[0].score - actual[1].score) / 1000 > 3


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = documents(spark, [])
    row = score_language(documents(spark, [(1, "a")]), empty_df).first()
    assert tuple(row)[:5] == (1, 2, 0, 0, pytest.approx(0)) and row.score < 0
    assert score_language(empty_df, empty_df).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small):
    held_out_df = language_model_scores(spark, small).filter("held_out")
    assert (
        held_out_df.agg(F.sum(expr("score - base_score")) / F.sum("n_tokens")).first()[
            0
        ]
        > 0.1
    )
