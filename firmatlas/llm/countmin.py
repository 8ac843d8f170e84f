"""A saturating count-min sketch (Cormode and Muthukrishnan, 2005) that distinguishes unique from repeated items."""

from __future__ import annotations

import numpy as np

from firmatlas.llm.arrays import mix

SATURATION_COUNT = 2


def build_sparse_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build a partition's sparse sketch for transfer: its sorted hashes, each kept at most twice.

    A partition updates only a few counters, so its hashes are much smaller than the dense table.
    """
    hashes = np.sort(hashes)
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[SATURATION_COUNT:] = (
        hashes[SATURATION_COUNT:] != hashes[:-SATURATION_COUNT]
    )
    return hashes[keep_mask]


class CountMinSketch:
    """``depth`` rows of ``width`` counters that saturate at ``SATURATION_COUNT``. Never undercounts up to that cap."""

    def __init__(self, width: int, depth: int = 4) -> None:
        self.width = width
        self.counters = np.zeros((depth, width), np.uint8)
        self.factors = mix(np.arange(1, depth + 1, dtype=np.uint64)) | np.uint64(1)

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return ((hashes * self.factors[row] >> 32) * np.uint64(self.width) >> 32).view(
            np.int64
        )

    def merge(self, sparse_sketch: np.ndarray) -> None:
        """Add the counts from one or more concatenated sparse sketches."""
        for row, counters in enumerate(self.counters):
            counts = np.bincount(self._cells(sparse_sketch, row), minlength=self.width)
            counts += counters
            counters[:] = np.minimum(counts, SATURATION_COUNT, out=counts)

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        return np.minimum.reduce(
            [
                counters[self._cells(hashes, row)]
                for row, counters in enumerate(self.counters)
            ]
        )
