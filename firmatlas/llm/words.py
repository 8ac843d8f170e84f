"""Vectorised word tokenisation and hashing over UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmatlas.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    sizes_to_offsets,
    sizes_to_run_ids,
    ranges,
    unpack_binary,
)

# A word is a run of any characters except space and the control characters from tab to CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Sentinel word hashes for beginning-of-text padding and the end-of-text token.
BEGIN, END = mix(np.array([1, 2], np.uint64) * GOLDEN_RATIO_64)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return (
        (data > 0x7F)
        | ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenised batch of texts, where text ``i`` spans the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False, bare: bool = False
    ) -> TokenizedTexts:
        """Tokenise ``texts``, treating nulls as empty strings.

        ``lower`` lowercases A-Z, and ``bare`` also splits on ASCII punctuation.
        """
        texts = texts.cast(pa.string()).fill_null("")
        # Padding separates the texts and makes it safe to read a full lane at any word's last byte.
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, " " * _LANE_BYTES, ""
        )
        data, text_starts = unpack_binary(padded)
        is_word_byte = (_is_alphanumeric if bare else _is_non_whitespace)(data)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            text_starts,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def _lanes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each of ``starts``, packed into a uint64."""
        lanes = np.ndarray(
            max(len(self.data) - _LANE_BYTES + 1, 0), "<u8", self.data, strides=(1,)
        )
        return lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into a uint64."""
        return self._lanes(self.starts, np.minimum(self.lengths, size))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        salt = mix(np.array([seed + 1], np.uint64))
        hashes = mix(
            (self.prefixes(_LANE_BYTES) ^ salt)
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.lengths > _LANE_BYTES)
        if len(long_words):
            extra_lanes = (self.lengths[long_words] - 1) // _LANE_BYTES
            word_ids = long_words[sizes_to_run_ids(extra_lanes)]
            byte_offsets = ranges(np.ones_like(extra_lanes), extra_lanes) * _LANE_BYTES
            lanes = self._lanes(
                self.starts[word_ids] + byte_offsets,
                self.lengths[word_ids] - byte_offsets,
            )
            lane_hashes = mix(
                mix(lanes ^ salt) + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64
            )
            hashes[long_words] = mix(
                hashes[long_words]
                + np.add.reduceat(lane_hashes, sizes_to_offsets(extra_lanes)[:-1])
            )
        return hashes


def hash_windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` consecutive ``hashes`` beginning at each of ``starts``."""
    num_windows = max(len(hashes) - size + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for offset in range(size):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + num_windows]
    return mix(windows[starts])


def pad_sequences(
    values: np.ndarray,
    counts: np.ndarray,
    pad_before: int,
    pad_after: int,
    fill_value=0,
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each sequence in the flat ``values`` with ``fill_value``; return the result and the new start indices."""
    offsets = sizes_to_offsets(counts + pad_before + pad_after)
    starts = offsets[:-1] + pad_before
    padded = np.full((offsets[-1], *values.shape[1:]), fill_value, values.dtype)
    padded[ranges(starts, counts)] = values
    return padded, starts


def append_end_token(
    values: np.ndarray, words: TokenizedTexts, end_token=END
) -> np.ndarray:
    """Append ``end_token`` after each text in ``values``, which has one entry per word in ``words``."""
    return pad_sequences(values, words.counts, 0, 1, end_token)[0]
