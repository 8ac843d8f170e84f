"""Near-duplicate embedding detection based on cosine similarity.

Identical vectors collapse into one *node* with a copy count. Nodes are first prefiltered within
their LSH buckets using 16-byte signatures, a few hash tables at a time. Full vectors are shuffled
only for nodes with a similar signature in the same bucket, and are compared in double precision.
Large buckets are split into blocks, so each block pair is one bounded matrix product. A pair is
counted only in its first shared bucket, so tasks emit counts and spanning trees rather than all pairs.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from firmatlas.llm.arrays import column, sizes_to_run_ids, ranges
from firmatlas.llm.corpus import deduplicate_by_id, steps
from firmatlas.llm.crosspolytope import (
    CrossPolytopeLSH,
    max_signature_distance,
    padded_width,
)
from firmatlas.llm.linking import find_connected_components, add_component
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.session import parallelism
from firmatlas.sources.workspace import Workspace, save, workspace

_COORDINATES_PER_BATCH = 1 << 19
_BUCKETS_PER_BATCH = 1024
_TABLES_PER_PASS = 5
_MAX_PREFILTER_BUCKET_SIZE = 128
_ENTRIES_PER_CALL = 1 << 18
_ENTRY_SCHEMA = "node long, bucket long, signs_0 long, signs_1 long"


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return L2-normalised rows in double precision, zero-padded to the longest vector."""
    values, sizes = _flatten_lists(vectors)
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[sizes_to_run_ids(sizes), ranges(np.zeros_like(sizes), sizes)] = values
    # Scaling by a power of two is exact and avoids overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _entries(
    batches: Iterable[pa.RecordBatch], hashers: dict[int, CrossPolytopeLSH]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            hasher = hashers.get(padded_width(dim))
            if hasher is None:
                continue
            chunk_size = max(
                _COORDINATES_PER_BATCH // (hasher.width * hasher.tables), 1
            )
            for start in range(0, rows.num_rows, chunk_size):
                chunk = rows.slice(start, chunk_size)
                unit_vectors = _normalize_vectors(chunk["vector"])
                buckets = hasher.buckets(unit_vectors)
                signatures = hasher.signatures(unit_vectors).T.repeat(
                    buckets.shape[1], axis=1
                )
                nodes = column(chunk, "node").repeat(buckets.shape[1])
                yield pa.record_batch(
                    [nodes, buckets.ravel(), *signatures],
                    ["node", "bucket", "signs_0", "signs_1"],
                )


def _filter_by_signature(entries: pa.Table, max_distance: int) -> pa.Table:
    """Keep entries whose signature is within Hamming distance ``max_distance`` of another in the same bucket."""
    entries = entries.sort_by("bucket")
    buckets = column(entries, "bucket")
    signatures = [column(entries, f"signs_{n}").view(np.uint64) for n in (0, 1)]
    right = np.searchsorted(buckets, buckets, "right") - 1
    left, has_match = np.arange(len(buckets)), np.zeros(len(buckets), bool)
    while (pending := left < right).any():
        left, right = left[pending], right[pending]
        is_close = (
            sum(np.bitwise_count(half[left] ^ half[right]) for half in signatures)
            <= max_distance
        )
        has_match[left[is_close]] = has_match[right[is_close]] = True
        right -= 1
    return entries.select(["node", "bucket"]).filter(has_match)


def _prefilter_pass(
    nodes: DataFrame,
    hashers: dict[int, CrossPolytopeLSH],
    max_distance: int,
    work: Workspace,
) -> DataFrame:
    """Return ``node`` and ``bucket`` for entries that pass the prefilter. Rejected entries are not kept on disk.

    An oversized bucket would overload a single task, so it skips the prefilter and is verified in blocks.
    """
    spark = nodes.sparkSession
    with workspace(spark, "vector-wave") as scratch:
        entries = nodes.mapInArrow(partial(_entries, hashers=hashers), _ENTRY_SCHEMA)
        entries, num_entries = scratch.save_measured(entries, F.count("*"))
        large_buckets = (
            entries.groupBy("bucket")
            .count()
            .filter(col("count") > _MAX_PREFILTER_BUCKET_SIZE)
        )
        large_buckets = scratch.save(large_buckets.select("bucket"))
        num_calls = max(num_entries // _ENTRIES_PER_CALL, 4 * parallelism(spark))
        small_bucket_entries = skew_safe_join(
            entries, large_buckets, "bucket", "anti"
        ).withColumn("call", pmod("bucket", lit(num_calls)))
        filtered = small_bucket_entries.groupBy("call").applyInArrow(
            lambda table: _filter_by_signature(table, max_distance),
            "node long, bucket long",
        )
        return work.save(
            filtered.union(
                skew_safe_join(entries, large_buckets, "bucket", "semi").select(
                    "node", "bucket"
                )
            )
        )


def _generate_candidates(
    nodes: DataFrame, cosine: float, recall: float, work: Workspace
) -> DataFrame:
    """Return the prefiltered entries of all hash tables. Larger inputs need more tables, but no more per pass."""
    counts_by_width = Counter({padded_width(1): 0})
    for dim, count in nodes.groupBy(size("vector")).count().collect():
        counts_by_width[padded_width(dim)] += count
    hashers_by_pass = defaultdict(dict)
    for width, count in counts_by_width.items():
        for pass_index, hasher in enumerate(
            CrossPolytopeLSH.tuned(width, count, cosine, recall).waves(_TABLES_PER_PASS)
        ):
            hashers_by_pass[pass_index][width] = hasher
    max_distance = max_signature_distance(cosine, (1 - recall) / 100)
    return union_by_name(
        _prefilter_pass(nodes, hashers, max_distance, work)
        for hashers in hashers_by_pass.values()
    )


def _shares_earlier_bucket(earlier_buckets: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of rows whose ``earlier_buckets`` overlap."""
    buckets, sizes = _flatten_lists(earlier_buckets)
    row_indices = sizes_to_run_ids(sizes)
    codes = np.unique(buckets, return_inverse=True)[1]
    shares_bucket = np.zeros((len(sizes), len(sizes)), bool)
    for start in range(0, codes.max(initial=-1) + 1, _BUCKETS_PER_BATCH):
        in_batch = (codes >= start) & (codes < start + _BUCKETS_PER_BATCH)
        membership = np.zeros(
            (len(sizes), codes[in_batch].max() - start + 1), np.float32
        )
        membership[row_indices[in_batch], codes[in_batch] - start] = 1
        shares_bucket |= membership @ membership.T > 0
    return shares_bucket


def _verify_pairs(rows: pa.Table, cosine: float) -> pa.Table:
    """Return each matched ``node`` with its link count (including copies) and ``root``, skipping pairs from earlier buckets."""
    unit_vectors = _normalize_vectors(rows["vector"])
    buckets = column(rows, "bucket")
    sides = column(rows, "side")
    adjacency = (
        (unit_vectors @ unit_vectors.T >= cosine)
        & (buckets[:, None] == buckets)
        & (sides[:, None] == -sides)
    )
    adjacency = np.triu(adjacency, 1)
    adjacency |= adjacency.T
    matched = np.flatnonzero(adjacency.any(axis=1))
    rows = rows.take(matched)
    adjacency = adjacency[np.ix_(matched, matched)] & ~_shares_earlier_bucket(
        rows["earlier"]
    )

    roots = np.arange(len(matched), dtype=np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = np.where(adjacency, roots, roots[:, None]).min(
            axis=1, initial=len(roots)
        )
        roots = np.minimum(roots, prev_roots)
        roots = roots[roots]
    nodes = column(rows, "node")
    link_counts = adjacency @ column(rows, "copies")
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _verify_candidates(
    nodes: DataFrame,
    entries: DataFrame,
    cosine: float,
    block_vectors: int,
    work: Workspace,
) -> DataFrame:
    digests = (
        bit_xor(xxhash64(lit(seed), "node")).alias(f"members_{seed}") for seed in (0, 1)
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), *digests)
        .filter("size > 1")
    )
    # Similar vectors produce many buckets with identical members, so deduplicate buckets by membership.
    buckets = buckets.groupBy("size", "members_0", "members_1").agg(
        F.min("bucket").alias("bucket")
    )
    buckets = buckets.select(
        "bucket", "size", ceil(col("size") / block_vectors).alias("blocks")
    )
    buckets, num_entries = work.save_measured(buckets, F.sum("size"))

    node_buckets = skew_safe_join(entries, buckets, "bucket", "inner").groupBy("node")
    node_buckets = node_buckets.agg(
        array_sort(collect_list(struct("bucket", "blocks"))).alias("own")
    )
    rows = node_buckets.join(nodes, "node").select(
        "*", posexplode("own").alias("place", "entry")
    )
    rows = rows.select(
        "node",
        "copies",
        "vector",
        "entry.*",
        expr("slice(own.bucket, 1, place) AS earlier"),
    )
    rows = rows.withColumn("block", pmod(xxhash64("node"), "blocks"))
    rows = rows.withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))

    # Small buckets share a UDF call. Side 0 is compared with itself, and side 1 with side -1.
    num_calls = max(
        4 * (num_entries or 0) // block_vectors, 4 * parallelism(nodes.sparkSession)
    )
    pair_key = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    )
    call_key = when(
        col("blocks") == 1, pmod(xxhash64("bucket"), lit(num_calls))
    ).otherwise(pair_key)
    side = signum(col("partner") - col("block")).cast("int")
    rows = rows.select(
        call_key.alias("call"),
        side.alias("side"),
        "node",
        "copies",
        "vector",
        "bucket",
        "earlier",
    )
    return work.save(
        rows.groupBy("call").applyInArrow(
            lambda table: _verify_pairs(table, cosine),
            "node long, links long, root long",
        )
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.999,
    block_vectors: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per vector.

    The input needs ``vec_id`` and ``embedding``. Two vectors are linked if their cosine similarity
    is at least ``cosine``; there are no false positives. The hash tables are sized to the input so
    that a pair at the threshold is found with probability about ``recall``, and closer pairs with
    higher probability. ``component_id`` is the smallest id in the connected component, and that
    vector is marked ``kept``. ``block_vectors`` does not affect the result. Exact duplicates take
    linear time. Counting links within a cluster of distinct but similar vectors is quadratic in
    its size, and that work is distributed over as many tasks as needed.

    Vectors that are null, empty, all zero, or contain a null or non-finite value match nothing, and
    vectors of different lengths do not match each other. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("cosine and recall must lie between 0 and 1")
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    vector = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    vectors = embeddings.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("long"), vector.alias("vector")
    )
    with steps(embeddings.sparkSession, "near-vectors") as work:
        vectors = deduplicate_by_id(vectors, work).withColumn(
            "unusable", when(isnull("vector"), col("vec_id"))
        )
        digest_cols = [
            xxhash64(lit(seed), "vector", "unusable").alias(f"digest_{seed}")
            for seed in (0, 1)
        ]
        vectors = vectors.select("vec_id", "vector", *digest_cols)
        nodes = vectors.groupBy("digest_0", "digest_1").agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        nodes = work.save(nodes)

        valid_nodes = nodes.filter("vector IS NOT NULL").select(
            "node", "copies", "vector"
        )
        matches = _verify_candidates(
            valid_nodes,
            _generate_candidates(valid_nodes, cosine, recall, work),
            cosine,
            block_vectors,
            work,
        )
        components = find_connected_components(
            matches.filter("node != root")
            .selectExpr("node AS a", "root AS b")
            .distinct(),
            work,
        )

        nodes = skew_safe_join(
            nodes.drop("vector"),
            matches.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
        )
        labeled = skew_safe_join(
            vectors.drop("vector"),
            add_component(nodes, components),
            ["digest_0", "digest_1"],
        )
        n_links_expr = "copies - 1 + coalesce(links, 0) AS n_links"
        return save(
            labeled.selectExpr(
                "vec_id",
                n_links_expr,
                "component AS component_id",
                "vec_id = component AS kept",
            )
        )
