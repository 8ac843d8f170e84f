"""A keyed merge-on-read table where upserting a batch costs about as much as writing that batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, get, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from firmatlas.operators.joins import skew_safe_join
from firmatlas.sources import folders
from firmatlas.sources.tables import create_empty_df, write_partitions

# Limited by the size of the bucket bitmask that fits in a commit marker's file name.
MAX_BUCKETS = 896
MAX_PENDING_BATCHES = 16


class _TableState(NamedTuple):
    """A commit's version, bucket count (fixed by the first merge), active-folder bitmask and pending batch count."""

    number: int
    buckets: int
    bits: int = 0
    pending: int = 0


class MergedTable:
    """A single-writer table with one row per non-null ``key`` that stays readable if a merge is interrupted.

    ``combine`` reduces each key's rows to one, and its result must not depend on how they are grouped
    or duplicated. A merge only appends its batch, and keys with pending rows are combined on read.
    Compaction runs once there are too many pending batches, or stale rows could make up half the table.

    Compacted rows are hash-partitioned by key into ``buckets``, each alternating between two folders.
    Every write ends with a commit marker whose name encodes a version, one bit per bucket and the
    number of pending batches; the latest marker determines which folders are active.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        buckets: int = 16,
    ) -> None:
        if not 1 <= buckets <= MAX_BUCKETS:
            raise ValueError(f"a table has from 1 to {MAX_BUCKETS} buckets")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = key
        self.combine = combine
        self.buckets = buckets

    def _state(self) -> _TableState:
        markers = (
            name.split("-")
            for name in folders.list_names(self.spark, f"{self.path}/_merges")
        )
        states = (
            _TableState(int(version), int(num_buckets), int(bits, 16), *map(int, rest))
            for version, num_buckets, bits, *rest in markers
        )
        return max(states, default=_TableState(0, self.buckets))

    def _mark(self, state: _TableState, bits: int, pending_count: int) -> None:
        folders.touch(
            self.spark,
            f"{self.path}/_merges/{state.number + 1}-{state.buckets}-{bits:x}-{pending_count}",
        )

    def _folded(self, buckets: Iterable[int], bits: int) -> list[str]:
        active_folders = {
            f"folder={2 * bucket + (bits >> bucket & 1)}" for bucket in buckets
        }
        return [
            f"{self.path}/{name}"
            for name in folders.list_names(self.spark, self.path)
            if name in active_folders
        ]

    def _batches(self, count: int) -> list[str]:
        return [f"{self.path}/_pending/{batch_index}" for batch_index in range(count)]

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def read(self) -> DataFrame:
        state = self._state()
        path_groups = [
            self._folded(range(state.buckets), state.bits),
            *([path] for path in self._batches(state.pending)),
        ]
        base_paths, *change_groups = [paths for paths in path_groups if paths] or [[]]
        base = self._read(base_paths)
        if not change_groups:
            return base
        changes = self._read([path for (path,) in change_groups])
        unchanged, outdated = (
            skew_safe_join(base, changes.select(self.key), self.key, how)
            for how in ("anti", "semi")
        )
        return unchanged.unionByName(self.combine(outdated.unionByName(changes)))

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``, evaluating the DataFrame only once."""
        state = self._state()
        batch_paths = self._batches(state.pending + 1)
        self.combine(rows).write.parquet(batch_paths[-1], mode="overwrite")
        self._mark(state, state.bits, len(batch_paths))
        compacted_bytes = sum(
            folders.get_size_bytes(self.spark, path)
            for path in self._folded(range(state.buckets), state.bits)
        )
        sizes = [
            compacted_bytes,
            *(folders.get_size_bytes(self.spark, path) for path in batch_paths),
        ]
        if len(batch_paths) >= MAX_PENDING_BATCHES or sum(sizes) > 2 * max(sizes):
            self.fold()

    def fold(self) -> None:
        """Compact pending batches by rewriting the affected buckets, so that reads no longer need to merge them."""
        state = self._state()
        changes = self._read(self._batches(state.pending))
        bucket_col = pmod(xxhash64(self.key), lit(state.buckets)).cast("int")
        affected_buckets = changes.agg(collect_set(bucket_col)).first()[0]
        merged = self.combine(
            changes.unionByName(self._read(self._folded(affected_buckets, state.bits)))
        )
        bits = state.bits ^ sum(1 << bucket for bucket in affected_buckets)
        folder_col = get(
            lit([2 * bucket + (bits >> bucket & 1) for bucket in range(state.buckets)]),
            bucket_col,
        )
        write_partitions(
            merged.withColumn("folder", folder_col).hint("rebalance", "folder"),
            self.path,
            ["folder"],
        )
        self._mark(state, bits, 0)
