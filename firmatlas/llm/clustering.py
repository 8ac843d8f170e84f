"""Integer-quantized k-means whose results are bit-identical across partitionings, retries and machines.

Points are packed and materialized once. Each iteration scans them once and shuffles only per-task
partial sums; only centroid data is exchanged with the Spark driver.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    forall,
    get,
    lit,
    sha2,
    size,
)

from firmatlas.llm.arrays import pack_binary, unpack_binary
from firmatlas.llm.bisectors import Bisectors, max_int64_safe_component
from firmatlas.llm.corpus import shared, steps
from firmatlas.sources.workspace import save

# The bisector normals of all centroid pairs are broadcast, so cap them at this many values (128 MB).
MAX_BISECTOR_VALUES = 1 << 24

_COMPONENTS_PER_BATCH = 1 << 18
_DIGIT_BITS = 32
_LONG_MAX = (1 << 63) - 1
_RESULT_SCHEMA = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"

Batches = Iterable[pa.RecordBatch]
Centroids = list[list[int]]


def _quantize(vector: Iterable[float], bits: int) -> list[int]:
    return [
        (numer << bits) // denom
        for numer, denom in (value.as_integer_ratio() for value in vector)
    ]


def _pack_points(
    batches: Batches, dimensions: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Pack each vector into a binary ``point``: quantized int32 values, or the raw doubles if it is ``huge``."""
    for batch in batches:
        vectors = batch["embedding"].flatten().to_numpy().reshape(-1, dimensions)
        is_huge = (
            np.abs(vectors).max(axis=1) > max_int64_safe_component(dimensions) / 2**bits
        )
        quantized = np.floor(vectors[~is_huge] * 2**bits).astype(np.int32)
        for huge, values in ((False, quantized), (True, vectors[is_huge])):
            points = pack_binary(
                values.ravel(), np.arange(len(values) + 1) * dimensions
            )
            ids = batch["vec_id"].filter(is_huge == huge)
            yield pa.record_batch(
                {"vec_id": ids, "huge": np.full(len(ids), huge), "point": points}
            )


def _unpack_points(
    batches: Batches, dimensions: int, bits: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield ids and their quantized points in chunks of bounded size."""
    max_rows = max(_COMPONENTS_PER_BATCH // dimensions, 1)
    for chunk in (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    ):
        small = chunk.filter(pc.invert(chunk["huge"]))
        huge = chunk.filter(chunk["huge"])
        if small.num_rows:
            yield small["vec_id"], unpack_binary(small["point"], np.int32)[0].reshape(
                -1, dimensions
            ).astype(np.int64)
        if huge.num_rows:
            vectors = (
                unpack_binary(huge["point"], np.float64)[0]
                .reshape(-1, dimensions)
                .tolist()
            )
            yield huge["vec_id"], np.array(
                [_quantize(vector, bits) for vector in vectors], object
            )


def _compute_partial_sums(
    batches: Batches, bisectors: Broadcast, bits: int
) -> Iterator[pa.RecordBatch]:
    """Compute this task's sums per cluster and component; an extra component holds the member count.

    Each sum is emitted as base 2 ** 32 digits, so Spark can aggregate arbitrarily large sums without overflow.
    """
    num_clusters, dimensions = bisectors.value.centroids.shape
    sums = np.zeros((num_clusters, dimensions + 1), object)
    for _, points in _unpack_points(batches, dimensions, bits):
        clusters = bisectors.value.nearest(points)
        for cluster in np.unique(clusters):
            members = points[clusters == cluster]
            sums[cluster] += np.array(
                [*members.sum(axis=0).tolist(), len(members)], object
            )
    digits = [
        (
            *index,
            shift,
            (abs(total) >> shift) % (1 << _DIGIT_BITS) * (1 if total > 0 else -1),
        )
        for index, total in np.ndenumerate(sums)
        for shift in range(0, total.bit_length(), _DIGIT_BITS)
    ]
    columns = np.array(digits, np.int64).reshape(-1, 4).T
    yield pa.record_batch(
        dict(zip(("cluster", "component", "shift", "digit"), columns))
    )


def _assign_clusters(
    batches: Batches, bisectors: Broadcast, bits: int
) -> Iterator[pa.RecordBatch]:
    for ids, points in _unpack_points(
        batches, bisectors.value.centroids.shape[1], bits
    ):
        clusters = bisectors.value.nearest(points)
        exact_distances = bisectors.value.distances(points, clusters)
        distances = pa.array(
            np.minimum(exact_distances, _LONG_MAX).astype(np.int64),
            mask=exact_distances > _LONG_MAX,
        )
        yield pa.record_batch(
            {"vec_id": ids, "cluster": clusters, "distance": distances}
        )


def _init_centroids(points_df: DataFrame, k: int, seed: int, bits: int) -> Centroids:
    seeded_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    return [
        (
            _quantize(np.frombuffer(row.point).tolist(), bits)
            if row.huge
            else np.frombuffer(row.point, np.int32).tolist()
        )
        for row in points_df.withColumn("draw", seeded_hash)
        .orderBy("draw", "point")
        .limit(k)
        .collect()
    ]


def _update_centroids(
    points_df: DataFrame, centroids: Centroids, bits: int
) -> Centroids:
    """Run one iteration: set each centroid to the floored mean of its points. Empty clusters keep their centroid."""
    with shared(points_df.sparkSession, Bisectors.between(centroids)) as bisectors:
        sum_partition = partial(_compute_partial_sums, bisectors=bisectors, bits=bits)
        digits = points_df.mapInArrow(
            sum_partition, "cluster long, component long, shift long, digit long"
        )
        digits = (
            digits.groupBy("cluster", "component", "shift")
            .agg(F.sum("digit"))
            .collect()
        )
    sums, dimensions = Counter(), len(centroids[0])
    for cluster, component, shift, digit in digits:
        sums[cluster, component] += digit << shift
    return [
        (
            [
                sums[cluster, component] // cluster_size
                for component in range(dimensions)
            ]
            if (cluster_size := sums[cluster, dimensions])
            else centroid
        )
        for cluster, centroid in enumerate(centroids)
    ]


def _lookup_by_cluster(values: list, data_type: str) -> Column:
    return get(array(*(lit(value).cast(data_type) for value in values)), "cluster")


def _add_cluster_stats(assignments_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add inertia and centroid digest columns. An overflowed distance makes every sum that includes it null."""
    distance = coalesce(
        col("distance").cast("decimal(28, 0)"), expr(f"{_LONG_MAX + 1}BD")
    )
    sums = dict(assignments_df.groupBy("cluster").agg(F.sum(distance)).collect())
    inertias = [int(sums.get(cluster, 0)) for cluster in range(len(centroids))]
    *inertias, total_inertia = (
        total if total <= _LONG_MAX else None for total in (*inertias, sum(inertias))
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return assignments_df.withColumns(
        {
            "cluster_inertia": _lookup_by_cluster(inertias, "long"),
            "inertia": lit(total_inertia).cast("long"),
            "centroid_sha256": _lookup_by_cluster(digests, "string"),
        }
    )


def cluster_vectors(
    vectors_df: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 10,
    seed: int = 0,
    bits: int = 10,
) -> tuple[DataFrame, Centroids]:
    """Run k-means on ``(vec_id, embedding)`` rows and return the cluster assignments and final centroids.

    Each component x is quantized to floor(x * 2 ** bits). The ``k`` vectors with the smallest SHA-256
    of ``<seed>:<vec_id>`` are the initial centroids, which are updated for up to ``rounds`` iterations.
    Each output row has its ``cluster``, its squared ``distance``, the per-cluster and overall distance
    sums ``cluster_inertia`` and ``inertia``, and ``centroid_sha256``, a digest of its centroid's
    comma-separated components.

    Rows with a null id are dropped, as are vectors that are null, do not have ``dimensions`` components,
    or contain a null or non-finite value. If fewer than ``k`` vectors remain, each initializes a cluster;
    if none remain, the result is empty. Ties go to the lowest cluster index, so later duplicates of a
    centroid start out empty. Duplicate rows are all counted, and other columns are ignored. Arithmetic
    is exact for components of any magnitude; a distance or sum that overflows a long is null.
    """
    if (
        min(k, dimensions) < 1
        or min(rounds, bits) < 0
        or k * k * dimensions > MAX_BISECTOR_VALUES
    ):
        raise ValueError(
            f"k * k * dimensions must be from 1 to {MAX_BISECTOR_VALUES}, and no parameter negative"
        )
    spark = vectors_df.sparkSession
    vectors_df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    vectors_df = vectors_df.filter(
        col("vec_id").isNotNull() & (size("embedding") == dimensions) & is_finite
    )
    with steps(spark, "clustering") as ws:
        pack = partial(_pack_points, dimensions=dimensions, bits=bits)
        points_df = ws.save(
            vectors_df.mapInArrow(pack, "vec_id long, huge boolean, point binary")
        )
        centroids = _init_centroids(points_df, k, seed, bits)
        if not centroids:
            return spark.createDataFrame([], _RESULT_SCHEMA), []
        for _ in range(rounds):
            centroids, previous_centroids = (
                _update_centroids(points_df, centroids, bits),
                centroids,
            )
            # Converged: further iterations would produce the same centroids.
            if centroids == previous_centroids:
                break
        with shared(spark, Bisectors.between(centroids)) as bisectors:
            assign = partial(_assign_clusters, bisectors=bisectors, bits=bits)
            assignments_df = save(
                points_df.mapInArrow(assign, "vec_id long, cluster int, distance long")
            )
    return _add_cluster_stats(assignments_df, centroids), centroids
