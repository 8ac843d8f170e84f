from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from firmatlas.llm.arrays import mix
from firmatlas.llm.near_duplicates import near_duplicate_groups
from firmatlas.llm.queries import near_duplicate_documents
from firmatlas.llm.setsketch import SetSketch
from firmatlas.verification import read_job_sql
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    collect_by_id,
    documents,
    build_edge_case_rows,
    generate_text,
    query,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)


def reference_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_words(ascii_lower(text))
        if doc_id is not None:
            shingles[doc_id] = {
                tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
            }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 100 * len(x & y) >= 75 * (len(x) + len(y) - len(x & y))
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in reference_connected_components(shingles, edges).items()
    ]


def registers(sketch: SetSketch, *sets: range) -> np.ndarray:
    elements = mix(
        np.concatenate([np.array(values, np.uint64) for values in sets]) + np.uint64(1)
    )
    return sketch.registers(elements, np.array([len(values) for values in sets]))


def test_registers_are_mergeable_and_independent_of_batching():
    sketch = SetSketch()
    left, right, union, single = registers(
        sketch, range(300), range(200, 9000), range(9000), range(1)
    )
    assert (sketch.merge(left, right) == union).all()
    assert (registers(sketch, range(1))[0] == single).all() and single.min() > 0


@pytest.mark.parametrize(
    ("size", "start", "end"),
    [(1000, 0, 1000), (700, 100, 800), (900, 0, 1200), (600, 300, 900)],
)
def test_compare_estimates_jaccard_and_rejects_only_pairs_below_threshold(
    size, start, end
):
    sketch = SetSketch()
    true_jaccard = (size - start) / end
    estimates = []
    for shift in range(0, 100_000, 2000):
        left, right = registers(
            sketch, range(shift, shift + size), range(shift + start, shift + end)
        )
        estimate, test_statistic = sketch.compare(
            left, right[None], size, np.array([end - start]), 0.75
        )
        estimates.append(estimate[0])
        assert (test_statistic[0] < 16) == (true_jaccard >= 0.75)
    assert abs(np.mean(estimates) - true_jaccard) < 0.015


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    def make_text(start: int, num_shingles: int) -> str:
        return " ".join(f"t{i}" for i in range(start, start + num_shingles + 4))

    rows = [
        (1, make_text(0, 300)),
        (2, make_text(0, 400)),
        (3, make_text(1000, 299)),
        (4, make_text(1000, 400)),
    ]
    rows += [(10 + step, make_text(5000 + 10 * step, 100)) for step in range(30)]
    actual = collect_by_id(near_duplicate_groups(documents(spark, rows)))
    assert [actual[doc_id].component_id for doc_id in (1, 2, 3, 4, 39)] == [
        1,
        1,
        3,
        4,
        10,
    ]


@pytest.mark.parametrize("block_shingles", [8_000, 200_000])
def test_large_clusters_near_threshold_match_brute_force(spark, block_shingles):
    rng = random.Random(3)
    base_words = generate_text(1, 120).split()
    passage = generate_text(2, 150)

    def make_variant(num_edits: int) -> str:
        words = list(base_words)
        for i in rng.sample(range(len(words)), num_edits):
            words[i] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    texts = [make_variant(rng.randrange(1, 6)) for _ in range(200)]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randrange(15, 80))}" for n in range(100)
    ]
    texts += [generate_text(5, 60)] * 150 + [
        generate_text(n, 50) for n in range(500, 530)
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *build_edge_case_rows()]
    actual_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), block_shingles=block_shingles
    )
    assert_same_rows(actual_df, reference_near_duplicates(rows))


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [(1, "a b"), (1, "z z z"), (1, "z z z"), (2, "Z  z\nz"), (3, "a b")]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_data_matches_reference_sql(spark, small):
    expected = query(small, "documents", read_job_sql(near_duplicate_documents))
    assert_same_rows(near_duplicate_documents(spark, small), expected)
