"""Look up hashed words and n-grams in a table that may be far too large to broadcast.

A few hot keys account for most of any text and would skew a join. They are broadcast to every task
in a table of bounded size. Only the remaining keys, which are individually rare, are joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log2,
    shiftright,
    xxhash64,
)

from firmatlas.llm.arrays import column, mix
from firmatlas.llm.corpus import alias_passthrough_columns
from firmatlas.llm.shards import pack_columns, received, sum_by_key, unpack_columns
from firmatlas.operators.joins import skew_safe_join

_SLOTS_PER_KEY = 4
_BLOOM_SHIFTS = (40, 46, 52, 58)


def commonest(df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent rows, sorted by descending ``count`` and then ``key``.

    The cutoff comes from a histogram of log counts, so tasks only send rows that belong in the result.
    """
    bucket_col = floor(8 * log2(col("count") + 1))
    min_bucket = 0
    for bucket, num_rows in sorted(
        df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        limit -= num_rows
        if limit < 0:
            min_bucket = bucket + 1
            break
    return (
        df.filter(bucket_col >= min_bucket)
        .toArrow()
        .sort_by([("count", "descending"), ("key", "ascending")])
    )


class HotKeyTable:
    """A single-probe hash table. On collision, the first key keeps the slot and the others fall back to the join."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.append(keys, 0).view(np.uint64)
        self.slots = np.full(
            1 << (_SLOTS_PER_KEY * len(keys)).bit_length(), -1, np.int32
        )
        occupied_slots, first_idx = np.unique(
            self._slot(self.keys[:-1]), return_index=True
        )
        self.slots[occupied_slots] = first_idx

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & len(self.slots) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the array passed to the constructor, or -1 if not found."""
        indices = self.slots[self._slot(keys)]
        return np.where(self.keys[indices] == keys, indices, -1)


def _bloom_bit_mask(key: Column) -> Column:
    """Return the mask of bits that a key sets in its Bloom filter word."""
    bit_positions = (
        shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _BLOOM_SHIFTS
    )
    return reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )


def _build_bloom_words(df: DataFrame, max_words: int) -> tuple[int, DataFrame]:
    """Return the word count of a Bloom filter over the keys in ``df``, and the ``bits`` of each nonzero ``word``."""
    num_words = min(1 << (df.count() // 4).bit_length(), max_words)
    grouped = df.groupBy(col("key").bitwiseAND(num_words - 1).alias("word"))
    return num_words, grouped.agg(bit_or(_bloom_bit_mask(col("key"))).alias("bits"))


def anti_join_documents(
    docs: DataFrame, excluded_df: DataFrame, max_words: int = 1 << 20
) -> DataFrame:
    """Return the rows of ``docs`` with a non-null ``doc_id`` not in ``excluded_df``, without shuffling most of them.

    A Bloom filter of at most ``max_words`` rows is broadcast, and only possible matches go through
    the exact anti join. An undersized filter affects performance but not correctness.
    """
    key = xxhash64(col("doc_id").cast("long"))
    num_words, bloom_df = _build_bloom_words(
        excluded_df.select(key.alias("key")), max_words
    )
    aliased_cols, restored_cols = alias_passthrough_columns(docs, ())
    keyed_df = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", key.alias("key"), *aliased_cols
    )
    keyed_df = keyed_df.join(
        broadcast(bloom_df), col("key").bitwiseAND(num_words - 1) == col("word"), "left"
    )
    bit_mask = _bloom_bit_mask(col("key"))
    is_candidate = col("bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    false_positives_df = keyed_df.filter(is_candidate).join(
        excluded_df.select("doc_id"), "doc_id", "anti"
    )
    return (
        keyed_df.filter(~is_candidate)
        .unionByName(false_positives_df)
        .select(restored_cols)
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of a table's keys. It prunes most unmatched keys before a join and has no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, max_words: int = 1 << 21) -> BloomFilter:
        """Build a filter of at most ``max_words`` 64-bit words using an aggregation."""
        num_words, nonzero_words = _build_bloom_words(df, max_words)
        nonzero_words = nonzero_words.toArrow()
        words = np.zeros(num_words, np.uint64)
        words[column(nonzero_words, "word")] = column(nonzero_words, "bits").view(
            np.uint64
        )
        return cls(words)

    @classmethod
    def of_messages(cls, messages: DataFrame, num_words: int) -> BloomFilter:
        """Build a filter from keys already sharded by word index. ``num_words`` must be a power of two."""

        def build_shard_words(shard: pa.Table) -> pa.Table:
            (keys,) = received(shard, 1)
            bits = np.bitwise_or.reduce(
                [1 << (keys >> shift & 63) for shift in _BLOOM_SHIFTS]
            )
            first_idx, bits = sum_by_key(keys & num_words - 1, bits, np.bitwise_or)
            return pa.table(
                {
                    "data": pack_columns(
                        [keys[first_idx] & num_words - 1, bits],
                        np.array([0, len(first_idx)]),
                    )
                }
            )

        word_idx, bits = unpack_columns(
            messages.groupBy("shard")
            .applyInArrow(build_shard_words, "data binary")
            .toArrow()["data"],
            2,
        )
        words = np.zeros(num_words, np.uint64)
        words[word_idx] = bits
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[keys.view(np.int64) & len(self.words) - 1]
        return (
            np.bitwise_and.reduce(
                [words >> (keys >> shift & 63) for shift in _BLOOM_SHIFTS]
            )
            & 1
            == 1
        )


def requests(
    doc_ids: np.ndarray,
    totals: dict[str, np.ndarray],
    doc_idx: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    """Build one row of ``totals`` per document, plus one request row with null totals for each key to be joined."""
    is_request = np.arange(len(doc_ids) + len(keys)) >= len(doc_ids)
    columns = {
        "doc_id": np.concatenate([doc_ids, doc_ids[doc_idx]]),
        # Totals rows match nothing, but a synthetic join key distributes them evenly to avoid skew.
        "key": np.concatenate([mix(doc_ids.view(np.uint64)), keys]).view(np.int64),
        "wanted": is_request,
    }
    totals = {
        name: pa.array(np.pad(values, (0, len(keys))), mask=is_request)
        for name, values in totals.items()
    }
    return pa.record_batch(columns | totals)


def sum_lookup_values(requests_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Sum the totals per ``doc_id``, adding the same-named ``lookup_df`` columns for each requested key."""
    total_cols = [
        name for name in requests_df.columns if name not in ("doc_id", "key", "wanted")
    ]
    lookup_aliases = {
        name: f"found_{name}" for name in lookup_df.columns if name != "key"
    }
    joined_df = skew_safe_join(
        requests_df, lookup_df.withColumnsRenamed(lookup_aliases), "key"
    )
    return joined_df.groupBy("doc_id").agg(
        *(
            F.sum(coalesce(name, lookup_aliases.get(name, name))).alias(name)
            for name in total_cols
        )
    )
