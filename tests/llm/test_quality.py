from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, median

from firmatlas.llm import kneser_ney
from firmatlas.llm.corpus import read, steps
from firmatlas.llm.kneser_ney import discounts, score_ngrams, train_ngram_model
from firmatlas.llm.quality import score_quality
from firmatlas.llm.queries import quality_scores
from firmatlas.sources import folders
from tests.llm.corpora import (
    collect_by_id,
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            self.discounts[size] = discounts(
                [list(counts.values()).count(k) for k in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [" begin"] * (self.order - 1) + split_words(text) + [" end"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        counts = self.following.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(count, 3) - 1]
            for word, count in counts.items()
        }
        return (
            counts.get(ngram[-1], 0)
            - word_discounts.get(ngram[-1], 0)
            + sum(word_discounts.values()) * backoff_prob
        ) / sum(counts.values())


def test_discounts_are_derived_from_counts_of_counts():
    assert discounts([100, 50, 30, 20]) == pytest.approx((0.5, 1.1, 5 / 3))
    assert discounts([3, 0, 0, 0]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize(("order", "head"), [(1, 0), (3, 40), (4, 1 << 19)])
def test_ngram_scores_match_reference(spark, order, head):
    train_texts = [
        *(generate_text(n, n % 40, 60) for n in range(80)),
        "w1 w1 w1 w1 w1 w1",
    ]
    rows = [
        *enumerate(train_texts[:9]),
        *((100 + n, generate_text(-n, 30, 90)) for n in range(1, 20)),
        (200, None),
        (201, "W1 new"),
    ]
    reference = ReferenceKneserNey(train_texts, order)
    context = ("w1",) * (order - 1)
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.following[()], "?"]
    ) == pytest.approx(1)
    with steps(spark, "test") as workspace:
        model = train_ngram_model(
            documents(spark, list(enumerate(train_texts))), order, workspace
        )
        actual = collect_by_id(
            score_ngrams(documents(spark, rows), model, workspace, head)
        )
    for doc_id, text in rows:
        expected = [
            math.log(reference.probability(ngram)) for ngram in reference.grams(text)
        ]
        assert actual[doc_id].n_tokens == len(expected) and actual[
            doc_id
        ].log_probability == pytest.approx(sum(expected))


def test_multi_pass_training_matches_reference_and_cleans_up_intermediates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path))
    train_texts = [generate_text(n, 60, 200) for n in range(60)]
    rows = [
        (0, train_texts[0]),
        (1, None),
        *((n, generate_text(-n, 50, 250)) for n in range(2, 12)),
    ]
    reference = ReferenceKneserNey(train_texts, 3)
    with steps(spark, "test") as workspace:
        model = train_ngram_model(
            documents(spark, list(enumerate(train_texts))),
            3,
            workspace,
            pass_bytes=1000,
        )
        assert [str(path) for path in tmp_path.iterdir()] == [workspace.folder]
        # Expect one unigram table plus one table for each of the four passes.
        assert (
            len({path.rpartition("/")[0] for path in model.weights.inputFiles()}) == 5
        )
        actual = collect_by_id(
            score_ngrams(documents(spark, rows), model, workspace, 30, pass_bytes=1000)
        )
    for doc_id, text in rows:
        expected = [
            math.log(reference.probability(ngram)) for ngram in reference.grams(text)
        ]
        assert actual[doc_id].n_tokens == len(expected) and actual[
            doc_id
        ].log_probability == pytest.approx(sum(expected))


def test_model_uses_under_12_bytes_per_ngram_on_disk(spark):
    train_df = documents(spark, [(n, generate_text(n, 500, 2000)) for n in range(400)])
    with steps(spark, "test") as workspace:
        model = train_ngram_model(train_df, 3, workspace)
        assert (
            model.ngrams > 200_000
            and folders.get_size_bytes(spark, workspace.folder) < 12 * model.ngrams
        )


def test_scores_match_reference_with_saturated_bloom_filters_and_input_larger_than_model(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_MAX_FILTER_WORDS", 1)
    train_texts = [generate_text(n, 40, 100) for n in range(30)]
    rows = [
        (0, train_texts[0]),
        (1, None),
        *((n, generate_text(-n, 50, 150)) for n in range(2, 30)),
    ]
    reference = ReferenceKneserNey(train_texts, 3)
    with steps(spark, "test") as workspace:
        model = train_ngram_model(
            documents(spark, list(enumerate(train_texts))), 3, workspace
        )
        actual = collect_by_id(
            score_ngrams(documents(spark, rows), model, workspace, 10, pass_bytes=6000)
        )
    for doc_id, text in rows:
        expected = [
            math.log(reference.probability(ngram)) for ngram in reference.grams(text)
        ]
        assert actual[doc_id].n_tokens == len(expected) and actual[
            doc_id
        ].log_probability == pytest.approx(sum(expected))


def test_thresholds_are_per_language_and_edge_cases_are_scored(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(n, 80, *((30, "e"), (3000, "f"))[n % 2]),
            ("en", "fr")[n % 2],
            "s",
        )
        for n in range(400)
    ]
    noise = " ".join(f"{rng.random()}" for _ in range(80))
    rows += [
        (500, noise, "en", "s"),
        (501, generate_text(501, 80, 300, "f"), "en", "s"),
        (502, noise, "xx", "s"),
        rows[0],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + build_edge_case_rows()))
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(400), 3, None]], "doc_id long"
    )
    actual = collect_by_id(score_quality(docs_df, trusted_df, max_training_bytes=None))
    assert actual[0].threshold < actual[1].threshold and actual[0].n_tokens == 162
    assert (
        sum(actual[n].kept for n in range(400)) >= 396
        and not actual[500].kept
        and not actual[501].kept
    )
    assert (
        not actual[502].kept
        and actual[0].threshold < actual[502].threshold
        and actual[-5].lang == ""
    )
    assert (
        not any(actual[n].kept for n in (9000, 9001, 9002))
        and actual[9005][1:] == actual[9006][1:]
    )
    tercile_counts = Counter(row.bucket for row in actual.values() if row.lang == "fr")
    assert (
        len(tercile_counts) == 3
        and max(tercile_counts.values()) - min(tercile_counts.values()) < 8
    )


def test_trains_on_all_trusted_documents_regardless_of_size(spark):
    # Synthetic documents with one very long word each, 32 MB in total.
    docs_df = spark.range(64).selectExpr(
        "id AS doc_id", "concat('w ', id, ' ', repeat('x', 500000)) AS text"
    )
    assert (
        score_quality(docs_df, docs_df.select("doc_id")).filter("fitted").count() == 64
    )


def test_keeps_all_documents_without_trusted_data_and_handles_empty_input(spark):
    empty_trusted_df = spark.createDataFrame([], "doc_id long")
    assert score_quality(documents(spark, [(1, "a b")]), empty_trusted_df).first().kept
    assert score_quality(documents(spark, []), empty_trusted_df).isEmpty()


def test_keeps_high_quality_and_drops_most_low_quality_sample_documents(spark, large):
    scored_df = quality_scores(spark, large).join(
        read(spark, large, "labels"), "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.3


def test_filters_low_resource_languages_and_scores_training_documents_without_bias(
    spark, small
):
    scored_df = quality_scores(spark, small)
    assert scored_df.filter("threshold IS NULL").isEmpty()
    low_quality_df = scored_df.filter("lang != 'en'").join(
        read(spark, small, "labels").filter("quality = 0"), "doc_id"
    )
    assert low_quality_df.agg(avg(col("kept").cast("int"))).first()[0] < 0.5
    medians = dict(
        scored_df.filter("lang = 'en' AND kept")
        .groupBy("fitted")
        .agg(median("perplexity"))
        .collect()
    )
    assert 0.67 < medians[True] / medians[False] < 1.5
