"""Deduplicate passages within and across documents, keeping only the first occurrence.

The corpus is partitioned once into *chunks* of bounded size, and the window hash space into
*shards* of bounded size. The number of both grows with the corpus, so the sketch never saturates
and nothing is broadcast.

1. Each chunk builds a sketch of its windows. Each shard merges its part of those sketches and
   returns one bit per entry: whether the count-min estimate marks it as a duplicate candidate.
2. Each chunk resends only the candidate windows, under 128-bit keys. The shards group them by
   exact key and return every occurrence but the first.
3. Each chunk removes the words covered by duplicate windows from its texts.

A chunk sends a window at most twice, which limits skew: a passage shared by a third of all
documents adds only one entry per chunk to its shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from firmatlas.llm.arrays import (
    column,
    sizes_to_offsets,
    sizes_to_run_ids,
    pack_binary,
    ranges,
    release_memory,
    run_start_mask,
    unpack_binary,
)
from firmatlas.llm.corpus import quoted
from firmatlas.llm.countmin import SATURATION_COUNT, CountMinSketch, build_sparse_sketch
from firmatlas.llm.words import TokenizedTexts, hash_windows
from firmatlas.session import parallelism

_ADDED_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)
_CANDIDATES_SCHEMA = "shard long, chunk long, key_a binary, key_b binary, doc_ids binary, places binary, settled binary"
_COUNTERS_PER_ENTRY = 4
_ROW_BYTES = 64


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort a chunk so that word positions match across passes and the first occurrence has the lowest position."""
    return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])


@dataclass(frozen=True)
class _DedupPasses:
    window: int
    shards: int

    def _windows(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start position, hash and sketch key (shard id and 32-bit code in one integer)."""
        positions = ranges(
            words.offsets[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        hashes = hash_windows(words.hashes(), positions, self.window)
        return (
            positions,
            hashes,
            ((hashes >> 32) * np.uint64(self.shards) >> 32 << 32)
            | (hashes & 0xFFFFFFFF),
        )

    def sketch(self, chunk: pa.Table) -> pa.Table:
        entries = build_sparse_sketch(
            self._windows(TokenizedTexts.of(chunk["text"]))[2]
        )
        starts = np.flatnonzero(run_start_mask(entries >> 32))
        codes = pack_binary(entries.astype(np.uint32), np.append(starts, len(entries)))
        shard_ids = (entries[starts] >> 32).view(np.int64)
        return pa.table(
            {
                "shard": shard_ids,
                "chunk": np.full(len(starts), chunk["chunk"][0].as_py()),
                "codes": codes,
            }
        )

    def estimate(self, sketches: pa.Table) -> pa.Table:
        codes, offsets = unpack_binary(sketches["codes"], np.uint32)
        merged = CountMinSketch(_COUNTERS_PER_ENTRY * len(codes))
        merged.merge(codes)
        is_repeated = merged.estimate(codes) >= SATURATION_COUNT
        bitmaps = [
            np.packbits(is_repeated[start:end]).tobytes()
            for start, end in zip(offsets, offsets[1:])
        ]
        columns = [
            sketches["chunk"],
            sketches["shard"],
            np.diff(offsets),
            pa.array(bitmaps, pa.binary()),
        ]
        return pa.table(columns, ["chunk", "shard", "entries", "bits"])

    def suspects(self, chunk: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return the candidate duplicate windows. Duplicates already confirmed within the chunk go in ``settled``."""
        release_memory()
        chunk = _sort_chunk(chunk)
        estimates = estimates.sort_by("shard")
        words = TokenizedTexts.of(chunk["text"])
        positions, key_a, sketch_keys = self._windows(words)
        bitmaps, offsets = unpack_binary(estimates["bits"])
        is_repeated = np.unpackbits(bitmaps).view(bool)[
            ranges(8 * offsets[:-1], column(estimates, "entries"))
        ]
        candidate_keys = np.append(
            build_sparse_sketch(sketch_keys)[is_repeated], np.uint64(2**64 - 1)
        )
        is_candidate = (
            candidate_keys[np.searchsorted(candidate_keys, sketch_keys)] == sketch_keys
        )
        positions, key_a, shard_ids = (
            positions[is_candidate],
            key_a[is_candidate],
            (sketch_keys[is_candidate] >> 32).view(np.int64),
        )
        key_b = hash_windows(words.hashes(seed=1), positions, self.window)

        # Sorting by key_a also sorts by shard, and the stable sort keeps each window's earliest position first.
        order = np.lexsort((key_b, key_a))
        positions, key_a, key_b, shard_ids = (
            positions[order],
            key_a[order],
            key_b[order],
            shard_ids[order],
        )
        is_first = run_start_mask(key_a, key_b)
        target_shards = shard_ids[run_start_mask(shard_ids)]
        doc_ids = column(chunk, "doc_id")[
            np.searchsorted(words.offsets, positions, "right") - 1
        ]

        def pack_by_shard(values: np.ndarray, mask: np.ndarray) -> pa.Array:
            return pack_binary(
                values[mask],
                np.append(np.searchsorted(shard_ids[mask], target_shards), mask.sum()),
            )

        positions = positions.astype(np.uint32)
        payload = {
            "key_a": key_a,
            "key_b": key_b,
            "doc_ids": doc_ids,
            "places": positions,
        }
        return pa.table(
            {
                "shard": target_shards,
                "chunk": np.full(len(target_shards), chunk["chunk"][0].as_py()),
            }
            | {
                name: pack_by_shard(values, is_first)
                for name, values in payload.items()
            }
            | {"settled": pack_by_shard(positions, ~is_first)}
        )

    def repeats(self, candidates: pa.Table) -> pa.Table:
        """Return, for each chunk, the positions of the windows that duplicate an earlier one."""
        key_a, key_b = (
            unpack_binary(candidates[name], np.uint64)[0] for name in ("key_a", "key_b")
        )
        order = np.lexsort(
            (unpack_binary(candidates["doc_ids"], np.int64)[0], key_b, key_a)
        )
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = ~run_start_mask(key_a[order], key_b[order])
        positions, offsets = unpack_binary(candidates["places"], np.uint32)
        duplicate_positions = pack_binary(
            positions[is_duplicate], sizes_to_offsets(is_duplicate)[offsets]
        )
        return pa.table(
            {
                "chunk": candidates["chunk"],
                "places": duplicate_positions,
                "settled": candidates["settled"],
            }
        )

    def cut(self, chunk: pa.Table, duplicates: pa.Table) -> pa.Table:
        release_memory()
        chunk = _sort_chunk(chunk)
        words = TokenizedTexts.of(chunk["text"])
        positions = np.concatenate(
            [
                unpack_binary(duplicates[name], np.uint32)[0]
                for name in ("places", "settled")
            ]
        )
        cumulative_starts = np.bincount(
            positions, minlength=len(words.starts) + 1
        ).cumsum()
        is_covered = (
            cumulative_starts
            - np.concatenate([np.zeros(self.window, np.int64), cumulative_starts])[
                : len(cumulative_starts)
            ]
        )[:-1] > 0

        word_rows = sizes_to_run_ids(words.counts)
        run_bounds = np.append(
            np.flatnonzero(run_start_mask(is_covered, word_rows)), len(is_covered)
        )
        is_removed = is_covered[run_bounds[:-1]]
        starts = run_bounds[:-1][is_removed]
        ends = run_bounds[1:][is_removed]
        span_rows = word_rows[starts]
        spans = pa.StructArray.from_arrays(
            [starts - words.offsets[span_rows], ends - words.offsets[span_rows]],
            ["start", "end"],
        )
        span_offsets = sizes_to_offsets(
            np.bincount(span_rows, minlength=chunk.num_rows)
        ).astype(np.int32)
        added_columns = {
            "n_words": pa.array(words.counts),
            "n_removed": pa.array(
                np.bincount(word_rows[is_covered], minlength=chunk.num_rows)
            ),
            "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
        columns = {name: chunk[name] for name in chunk.column_names[1:]}
        return pa.table(
            columns
            | {"text": _remove_spans(chunk["text"], words, span_rows, starts, ends)}
            | added_columns
        )


def _remove_spans(
    texts: pa.ChunkedArray,
    words: TokenizedTexts,
    span_rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove the word spans ``[starts, ends)`` and their trailing whitespace from the ``texts`` at ``span_rows``."""
    values = texts.cast(pa.binary()).to_pylist()
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = words.starts[starts] - words.text_starts[span_rows]
    byte_ends = word_starts[ends] - words.text_starts[span_rows]
    bounds = np.append(np.flatnonzero(run_start_mask(span_rows)), len(span_rows))
    for begin, end in zip(bounds, bounds[1:]):
        text, kept_ranges = values[span_rows[begin]], zip(
            [0, *byte_ends[begin:end]], [*byte_starts[begin:end], None]
        )
        values[span_rows[begin]] = b"".join(
            text[start:stop] for start, stop in kept_ranges
        )
    return pa.array(values, pa.binary()).view(pa.string())


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    chunk_bytes: int = 4 << 20,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it is part of a sequence of ``window`` words that also starts earlier,
    either in a document with a smaller ``doc_id`` or in the same document. Duplicates are detected
    on the original input, and words are compared without normalization. Spans are zero-based,
    end-exclusive word ranges. The remaining text keeps its whitespace. A chunk holds about
    ``chunk_bytes`` of text, and a shard holds the windows of about ``shard_bytes`` of text; scale
    both with executor memory. Neither affects the result.

    Each input row with a non-null id produces one output row. A null text has no words and stays
    null. Long texts are never truncated. Rows that share an id are ordered by text, so a duplicate
    row has its passages removed. Other columns pass through, except those named like the three
    added columns, which are replaced. Empty input produces empty output.
    """
    added_schema = StructType.fromDDL(_ADDED_SCHEMA)
    column_names = [
        name for name in docs.columns if name.lower() not in added_schema.names
    ]
    passthrough_aliases = {
        name: f"column_{index}"
        for index, name in enumerate(column_names)
        if name.lower() not in ("doc_id", "text")
    }
    valid_docs = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        *(quoted(name).alias(alias) for name, alias in passthrough_aliases.items()),
    )
    total_bytes = (
        valid_docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    min_partitions = parallelism(docs.sparkSession)
    passes = _DedupPasses(
        window, max(math.ceil(total_bytes / shard_bytes), min_partitions)
    )
    chunk_id = pmod(
        xxhash64("doc_id"),
        lit(max(math.ceil(total_bytes / chunk_bytes), min_partitions)),
    )

    def group_by_chunk():
        """Group documents by chunk with an identical plan on each call, so all three passes reuse one shuffle."""
        return valid_docs.select(chunk_id.alias("chunk"), "*").groupBy("chunk")

    sketches = group_by_chunk().applyInArrow(
        lambda group: passes.sketch(group), "shard long, chunk long, codes binary"
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        lambda group: passes.estimate(group),
        "chunk long, shard long, entries long, bits binary",
    )
    candidates = (
        group_by_chunk()
        .cogroup(estimates.groupBy("chunk"))
        .applyInArrow(
            lambda left, right: passes.suspects(left, right), _CANDIDATES_SCHEMA
        )
    )
    duplicates = candidates.groupBy("shard").applyInArrow(
        lambda group: passes.repeats(group), "chunk long, places binary, settled binary"
    )
    schema = StructType([*valid_docs.schema, *added_schema])
    deduplicated = (
        group_by_chunk()
        .cogroup(duplicates.groupBy("chunk"))
        .applyInArrow(lambda left, right: passes.cut(left, right), schema)
    )
    return deduplicated.select(
        *(
            col(passthrough_aliases.get(name, name)).alias(name)
            for name in column_names
        ),
        *added_schema.names,
    )
