"""Batched shuffling of rows of 64-bit values.

Spark's per-row overhead exceeds the size and processing time of a hashed n-gram. Each task
therefore packs all rows for one shard into a single message, and Spark groups the messages by shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from firmatlas.llm.arrays import (
    mix,
    sizes_to_offsets,
    pack_binary,
    run_start_mask,
    unpack_binary,
)

MESSAGE_SCHEMA = "shard int, kind int, data binary"

# Each pass rereads the texts, and a quarter of the n-grams already uses less disk space than the texts do.
_MAX_PASSES = 4
_SHARD_BYTES = 2 << 20
# Hash tables and Bloom filters use the key bits below and above those that select the pass.
_PASS_SHIFT = 24


@dataclass(frozen=True)
class KeyPartitioner:
    """Partitions keys into sequential ``passes``, and each pass into ``shards`` processed in parallel."""

    passes: int
    shards: int

    @classmethod
    def of(
        cls, spark: SparkSession, text_bytes: int, pass_bytes: int
    ) -> KeyPartitioner:
        passes = min(text_bytes // pass_bytes + 1, _MAX_PASSES)
        return cls(
            passes,
            max(
                text_bytes // passes // _SHARD_BYTES + 1,
                spark.sparkContext.defaultParallelism,
            ),
        )

    def in_pass(self, keys: np.ndarray, number: int) -> np.ndarray:
        """Return a mask of the keys that belong to pass ``number``."""
        return (keys.view(np.int64) >> _PASS_SHIFT).astype(
            np.uint16
        ) % self.passes == number

    def dealt(
        self, keys: np.ndarray, *columns: np.ndarray, kind: int = 0
    ) -> pa.RecordBatch:
        """Hash-partition the rows of ``columns`` by key into one ``MESSAGE_SCHEMA`` row per non-empty shard."""
        shard_ids = (mix(keys.view(np.uint64)) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        sizes = np.bincount(shard_ids)
        target_shards = np.flatnonzero(sizes).astype(np.int32)
        data = pack_columns(
            [values[order] for values in columns],
            sizes_to_offsets(sizes[target_shards]),
        )
        return pa.record_batch(
            {
                "shard": target_shards,
                "kind": np.full_like(target_shards, kind),
                "data": data,
            }
        )


def pack_columns(columns: list[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Serialize ``columns`` into one binary value per row range delimited by ``offsets``."""
    return pack_binary(
        np.stack([values.view(np.uint64) for values in columns], axis=1).ravel(),
        offsets * len(columns),
    )


def unpack_columns(data: pa.Array | pa.ChunkedArray, n_columns: int) -> np.ndarray:
    """Deserialize all rows in ``data`` into ``n_columns`` columns of unsigned 64-bit integers."""
    return unpack_binary(data, np.uint64)[0].reshape(-1, n_columns).T


def received(messages: pa.Table, n_columns: int, kind: int = 0) -> np.ndarray:
    return unpack_columns(
        messages["data"].filter(pc.equal(messages["kind"], kind)), n_columns
    )


def sum_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc = np.add
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the sum of ``values`` for each distinct key, in ascending key order."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return order[starts], reducer.reduceat(values[order], starts)


def lookup_sums(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sum of ``values`` for each key in ``wanted``, or zero if the key is missing."""
    key_indices, sums = sum_by_key(keys, values)
    sum_indices = pc.index_in(wanted, value_set=pa.array(keys[key_indices])).fill_null(
        len(key_indices)
    )
    return np.append(sums, 0)[sum_indices.to_numpy()]
