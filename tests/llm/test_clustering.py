"""Test bisector-based clustering against a brute-force k-means reference that uses arbitrary-precision integers."""

from __future__ import annotations

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from firmatlas.llm.bisectors import Bisectors, max_int64_safe_component
from firmatlas.llm.clustering import cluster_vectors
from firmatlas.llm.queries import embedding_clusters
from tests.comparing import assert_same_rows
from tests.llm.corpora import query, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_nearest_centroid(
    point: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_kmeans(
    rows: list[tuple], k: int, dimensions: int, num_iterations: int, seed: int
) -> list[tuple]:
    points = [
        (vec_id, [math.floor(1024 * Fraction(value)) for value in vector])
        for vec_id, vector in rows
        if vec_id is not None and len(vector or ()) == dimensions
        if all(value is not None and math.isfinite(value) for value in vector)
    ]
    centroids = [
        point
        for _, point in sorted(points, key=lambda row: digest(f"{seed}:{row[0]}"))[:k]
    ]
    for _ in range(num_iterations):
        clusters = [find_nearest_centroid(point, centroids)[1] for _, point in points]
        for i in set(clusters):
            members = [
                point for (_, point), cluster in zip(points, clusters) if cluster == i
            ]
            centroids[i] = [sum(values) // len(members) for values in zip(*members)]
    assignments = [find_nearest_centroid(point, centroids) for _, point in points]
    inertias = [
        sum(distance for distance, cluster in assignments if cluster == i)
        for i in range(k)
    ]
    return [
        (
            vec_id,
            cluster,
            *(
                value if value < 2**63 else None
                for value in (distance, inertias[cluster], sum(inertias))
            ),
            digest(",".join(map(str, centroids[cluster]))),
        )
        for (vec_id, _), (distance, cluster) in zip(points, assignments)
    ]


def generate_random_vectors(count: int, spread: float = 1.0) -> list[tuple]:
    rng = random.Random(count)
    return [
        (rng.getrandbits(64) - 2**63, [rng.gauss(0, spread) for _ in range(3)])
        for _ in range(count)
    ]


_POINTS_STRATEGY = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=9
)


@given(
    _POINTS_STRATEGY,
    _POINTS_STRATEGY,
    st.sampled_from([1, max_int64_safe_component(3) // 2]),
    st.sampled_from([1, 2, 10**30]),
)
@settings(max_examples=400, deadline=None, database=None)
def test_bisectors_find_nearest_centroid_with_lowest_index(
    points, centroids, scale, centroid_scale
):
    points = [[scale * value for value in point] for point in points]
    centroids = [
        [scale * centroid_scale * value for value in centroid] for centroid in centroids
    ]
    bisectors = Bisectors.between(centroids)
    clusters = bisectors.nearest(np.array(points))
    actual = zip(
        bisectors.distances(np.array(points), clusters).tolist(), clusters.tolist()
    )
    assert list(actual) == [find_nearest_centroid(point, centroids) for point in points]


def test_sample_data_matches_reference_kmeans(spark, small):
    rows = query(small, "embeddings", "SELECT vec_id, embedding FROM embeddings")
    assert_same_rows(
        embedding_clusters(spark, small), reference_kmeans(rows, 8, 64, 10, 3)
    )


INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0] * 100_000,
    [1.0, None, 1.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
]
CASES = {
    "odd": [
        *enumerate(INVALID_VECTORS),
        (None, [1.0] * 3),
        (20, [0.0, -0.0, -1e-300]),
        *generate_random_vectors(60),
        *generate_random_vectors(60)[:9],
    ],
    "ties": [(i, [i % 3 / 1024, 0.0, 0.0]) for i in range(40)],
    "fewer than k": generate_random_vectors(2),
    "large": generate_random_vectors(30, spread=4e5),
    "huge": [
        *generate_random_vectors(30),
        (1, [3e38, 0.0, 1.0]),
        (2, [-1.7e308, 0.5, 0.0]),
    ],
    "nothing usable": list(enumerate(INVALID_VECTORS)),
    "empty": [],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_edge_case_vectors_match_reference_kmeans(spark, rows):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA)
    ).withColumn("cluster", lit("mine"))
    assignments_df, _ = cluster_vectors(vectors_df, k=5, dimensions=3, rounds=3, seed=1)
    assert [dtype for _, dtype in assignments_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(assignments_df, reference_kmeans(rows, 5, 3, 3, 1))


def test_result_is_independent_of_partitioning(spark):
    vectors_df = spark.createDataFrame(generate_random_vectors(500), VECTORS_SCHEMA)
    single_partition, multi_partition = (
        cluster_vectors(
            vectors_df.repartition(num_partitions), k=4, dimensions=3, rounds=2
        )
        for num_partitions in (1, 13)
    )
    assert single_partition[1] == multi_partition[1]
    assert_same_rows(single_partition[0], multi_partition[0])


def test_rejects_bisectors_exceeding_broadcast_limit(spark):
    with pytest.raises(ValueError):
        cluster_vectors(
            spark.createDataFrame([], VECTORS_SCHEMA), k=1000, dimensions=64
        )
