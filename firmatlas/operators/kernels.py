"""NumPy and Arrow kernels that run inside Spark tasks on bounded chunks of a partition.

The module is pickled by value with each task, so executors do not need the library installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def _rebatch(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Regroup ``batches`` into tables of at most ``max_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        while buffered_rows >= max_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, max_rows)
            buffer = table.slice(max_rows).to_batches()
            buffered_rows = buffered_rows - max_rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def local_roots(
    batches: Iterable[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every ``node`` to ``root``, the lowest-ranked node in its component."""
    for edges in _rebatch(batches, edges_at_once):
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
        rank_order = np.argsort(ranks)
        a, b = np.argsort(rank_order)[codes].reshape(2, -1)

        root = np.arange(len(rank_order))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
            a, b = root[a], root[b]
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which mixes every input bit into all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def minhash_buckets(
    batches: Iterable[pa.RecordBatch], bands: int, hashes_per_band: int
) -> Iterator[pa.RecordBatch]:
    """Assign each ``text`` one LSH ``bucket`` per band of the MinHash signature of its trigrams.

    Texts must be ASCII and at least three characters long.
    """
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (bands, hashes_per_band), np.uint64
    ) | np.uint64(1)
    for chunk in _rebatch(batches, 4096):
        texts = chunk["text"].combine_chunks()
        lengths = pc.binary_length(texts).to_numpy()
        chars = np.frombuffer(
            "".join(texts.to_pylist()).encode("ascii"), np.uint8
        ).astype(np.uint64)
        # Mask the last two positions of each text so that no trigram crosses a text boundary.
        valid_starts = np.ones(len(chars), bool)
        valid_starts[np.cumsum(lengths) - 1] = valid_starts[np.cumsum(lengths) - 2] = (
            False
        )
        trigrams = _splitmix64(
            (chars[:-2] << 16 | chars[1:-1] << 8 | chars[2:])[valid_starts[:-2]]
        )
        offsets = np.cumsum(lengths - 2) - (lengths - 2)

        for band in multipliers:
            bucket = np.zeros(len(texts), np.uint64)
            for multiplier in band:
                bucket = _splitmix64(
                    bucket ^ np.minimum.reduceat(trigrams * multiplier, offsets)
                )
            yield pa.record_batch({"text": texts, "bucket": bucket.view(np.int64)})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
