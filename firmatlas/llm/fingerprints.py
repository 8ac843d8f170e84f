"""Locality-sensitive text fingerprints based on TLSH (Oliver et al., 2013): similar texts have similar digests.

A digest has 70 hex digits: a checksum byte, a length byte, a byte for two quartile ratios, and
two bits for each of 128 buckets, encoding the quartile of that bucket's triplet count.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bitwise_not,
    col,
    conv,
    greatest,
    least,
    lit,
    shiftright,
    substring,
    when,
)

from firmatlas.llm.arrays import (
    mix,
    sizes_to_run_ids,
    slice_text_batches,
    unpack_binary,
)
from firmatlas.llm.corpus import select_texts

MAX_DISTANCE = 300

_NUM_BUCKETS = 128
_MAX_LOOKBACK = 4
# A triplet is the current byte plus two of the four preceding bytes, given here as lookback offsets.
_TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
_LENGTH_STEP = 1.2
_HEADER_DIGITS = 6
_WINDOW_BYTES = 1 << 18


def _bucket_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's triplets per bucket. Zero padding ensures every byte counts, even in very short texts."""
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(texts, "\0" * _MAX_LOOKBACK, "")
    )
    data = np.concatenate([np.zeros(_MAX_LOOKBACK, np.uint8), data])
    multipliers = (mix(np.arange(1, len(_TRIPLETS) + 1, dtype=np.uint64)) | 1).astype(
        np.uint32
    )
    counts = np.zeros(len(texts) * _NUM_BUCKETS, np.int64)
    # Intermediate arrays are 30 times the input size, so process long texts in windows to bound memory.
    for start in range(0, offsets[-1], _WINDOW_BYTES):
        window = data[start : start + _MAX_LOOKBACK + _WINDOW_BYTES].astype(np.uint32)
        row_offsets = (
            sizes_to_run_ids(np.diff(offsets.clip(start, start + _WINDOW_BYTES)))
            * _NUM_BUCKETS
        )
        for multiplier, (near, far) in zip(multipliers, _TRIPLETS):
            triplets = (
                window[_MAX_LOOKBACK:]
                | window[_MAX_LOOKBACK - near : -near] << 8
                | window[_MAX_LOOKBACK - far : -far] << 16
            )
            counts += np.bincount(
                row_offsets + (triplets * multiplier >> 25), minlength=len(counts)
            )
    return counts.reshape(-1, _NUM_BUCKETS)


def _compute_digests(texts: pa.Array) -> list[str]:
    counts = _bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[
        :, _NUM_BUCKETS // 4 - 1 : -1 : _NUM_BUCKETS // 4
    ]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    body = codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1]
    ratios = np.minimum(
        16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1), 15
    ) @ [16, 1]
    log_lengths = np.log1p(pc.binary_length(texts).to_numpy()) // np.log(_LENGTH_STEP)
    checksums = [
        zlib.crc32(text) & 0xFF for text in texts.cast(pa.binary()).to_pylist()
    ]
    return [
        row.tobytes().hex()
        for row in np.column_stack([checksums, log_lengths, ratios, body]).astype(
            np.uint8
        )
    ]


def fingerprint(text: Column) -> Column:
    """Return the digest of the full text. Nulls are treated as empty, and texts of any length are supported."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts.cast(pa.string()).fill_null("")})
        chunks = slice_text_batches([batch], max_bytes=1 << 17)
        return pa.array(
            [digest for chunk in chunks for digest in _compute_digests(chunk["text"])],
            pa.string(),
        )

    return arrow_udf(fingerprint_batch, "string")(text)


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests: 0 if equal, capped at ``MAX_DISTANCE``, null if either is null.

    A bucket adds 1 or 2 if its codes are that many quartiles apart, and 6 if they are opposite. A one-step
    difference in length or in a ratio may be a rounding artifact and adds 1; each further step adds 6.
    """

    def parse_hex_fields(start: int, num_digits: int) -> list[Column]:
        return [
            conv(substring(digest, start + 1, num_digits), 16, 10).cast("long")
            for digest in (left, right)
        ]

    distance = (substring(left, 1, 2) != substring(right, 1, 2)).cast("int")
    for a, b in (
        parse_hex_fields(2, 2),
        parse_hex_fields(4, 1),
        parse_hex_fields(5, 1),
    ):
        distance += greatest(F.abs(a - b), 6 * F.abs(a - b) - 5)
    for start in range(_HEADER_DIGITS, _HEADER_DIGITS + _NUM_BUCKETS // 2, 8):
        a, b = parse_hex_fields(start, 8)
        low, high = (
            shiftright(a.bitwiseXOR(b), shift).bitwiseAND(0x55555555)
            for shift in (0, 1)
        )
        # Codes that differ in both bits are either adjacent (01, 10) or opposite (00, 11).
        both = low.bitwiseAND(high)
        opposite = both.bitwiseAND(bitwise_not(a.bitwiseXOR(shiftright(a, 1))))
        distance += (
            bit_count(low)
            + 2 * bit_count(high)
            - 2 * bit_count(both)
            + 5 * bit_count(opposite)
        )
    return when(
        left.isNotNull() & right.isNotNull(), least(distance, lit(MAX_DISTANCE))
    )


def likeness(left: Column, right: Column) -> Column:
    """Convert ``fingerprint_distance`` to a similarity score from 0 (unrelated digests) to 1 (equal digests)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def compare_texts(df: DataFrame, other_names: Sequence[str]) -> DataFrame:
    """Add ``fingerprint`` for ``text``, plus ``<name>_fingerprint`` and a ``near_<name>`` score per ``<name>_text``.

    Rows are processed independently, null texts are treated as empty, and same-named columns are overwritten.
    """
    prefixes = ["", *(f"{name}_" for name in other_names)]
    df = df.withColumns(
        {
            f"{prefix}fingerprint": fingerprint(col(f"{prefix}text"))
            for prefix in prefixes
        }
    )
    base_digest = col("fingerprint")
    return df.withColumns(
        {
            f"near_{name}": likeness(base_digest, col(f"{name}_fingerprint"))
            for name in other_names
        }
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row with a non-null id, without a shuffle.

    Null texts are treated as empty, long texts are not truncated, and duplicate rows are preserved.
    Other columns are ignored, and empty input produces an empty result.
    """
    return select_texts(docs_df).select(
        "doc_id", fingerprint(col("text")).alias("fingerprint")
    )
