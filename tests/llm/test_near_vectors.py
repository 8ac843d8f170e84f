from __future__ import annotations

import math

import numpy as np
import pytest

from firmatlas.llm.crosspolytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    max_signature_distance,
    padded_width,
)
from firmatlas.llm.near_vectors import near_duplicate_vectors
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    reference_connected_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors whose row-wise cosine similarity to ``vectors`` is exactly ``cosine``."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * normalized).sum(axis=1, keepdims=True) * normalized
    return cosine * normalized + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_hadamard_transform_of_identity_is_hadamard_matrix():
    values = np.eye(8)
    hadamard_transform(values)
    assert (
        values == [[(-1) ** (i & j).bit_count() for j in range(8)] for i in range(8)]
    ).all()


@pytest.mark.parametrize(
    ("dimensions", "vectors"), [(3, 100), (64, 50_000), (100, 10**9)]
)
def test_recall_at_threshold_holds_across_dataset_sizes(dimensions, vectors):
    rng = np.random.default_rng(1)
    hasher = CrossPolytopeLSH.tuned(padded_width(dimensions), vectors, 0.9, 0.99)
    base_vectors = rng.normal(size=(400, dimensions))
    left = hasher.buckets(base_vectors)
    right = hasher.buckets(rotate_vectors(base_vectors, 0.9, rng))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(left, right)]) > 0.96
    assert all(len(set(row)) == hasher.tables * hasher.probes for row in left)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_signature_filter_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    dimensions,
):
    rng = np.random.default_rng(3)
    hasher = CrossPolytopeLSH(padded_width(dimensions), 8, 1)
    base_vectors = rng.normal(size=(2000, dimensions))

    def compute_pass_rate(cosine: float) -> float:
        differing_bits = hasher.signatures(base_vectors) ^ hasher.signatures(
            rotate_vectors(base_vectors, cosine, rng)
        )
        return np.mean(
            np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1)
            <= max_signature_distance(0.9, 1e-5)
        )

    assert compute_pass_rate(0.9) == 1 and compute_pass_rate(0.2) < 0.01


def test_lsh_passes_cover_all_tables_with_disjoint_buckets():
    vectors = np.random.default_rng(4).normal(size=(500, 64))
    hashers = CrossPolytopeLSH(64, 8, 12).waves(5)
    keys = [set(hasher.buckets(vectors).ravel()) for hasher in hashers]
    assert [hasher.tables for hasher in hashers] == [5, 5, 2] and len(
        set.union(*keys)
    ) == sum(map(len, keys))


@pytest.mark.parametrize("block_vectors", [16, 512])
def test_counts_and_components_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 48))
    chain = [base[:1]]
    for _ in range(20):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    vectors = np.concatenate(
        [
            base,
            *chain[1:],
            rotate_vectors(base[1:40], 0.9001, rng) * 1e150,
            rotate_vectors(base[40:80], 0.8999, rng),
            rotate_vectors(base[[80] * 120], 0.95, rng),
            rotate_vectors(base[[81] * 60], 0.9999, rng),
            base[[81] * 200],
        ]
    )
    rng.shuffle(vectors)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.9
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )
    actual_df = near_duplicate_vectors(
        vectors_df, recall=1 - 1e-9, block_vectors=block_vectors
    )
    assert_same_rows(
        actual_df,
        [
            (n, int(adjacency[n].sum()) - 1, min_id, n == min_id)
            for n, min_id in components.items()
        ],
    )


def test_skewed_bucket_finds_all_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = rotate_vectors(rng.normal(size=(1, 64)).repeat(400, axis=0), 0.9999, rng)
    actual_df = near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )
    assert_same_rows(actual_df, [(n, 399, 0, n == 0) for n in range(400)])


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-320, 0.0]),
        (21, [1e308, 1e307]),
        (21, [1e308, 1e307]),
        (22, [1.0, 0.0, 0.0]),
    ]
    actual = collect_by_id(
        near_duplicate_vectors(
            spark.createDataFrame([*rows, (None, [1.0, 0.0])], VECTORS_SCHEMA)
        )
    )
    expected = {n: (n, 0, n, True) for n in [*range(12), 22]} | {
        20: (20, 1, 20, True),
        21: (21, 1, 20, False),
    }
    assert {vec_id: tuple(row) for vec_id, row in actual.items()} == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).isEmpty()
