"""SetSketch (Ertl, 2021): a compact, mergeable sketch for LSH banding and Jaccard similarity estimation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from firmatlas.llm.arrays import GOLDEN_RATIO_64, mix, sizes_to_run_ids

# Points use fixed-point arithmetic, so that a set's registers never depend on the other sets in its batch.
_UNIT = float(1 << 40)
_POINTS_PER_BATCH = 1 << 16
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SetSketch:
    """A sketch with ``bands * band_width`` 16-bit registers.

    Each register holds ``floor(1 - log_base(x))``, where ``x`` is the minimum of the exponentially
    distributed values that the set's elements assign to it. Two sets with Jaccard similarity J
    match in a register with a probability of about J, so they collide in at least one band with
    probability ``1 - (1 - J^band_width)^bands``. With the defaults, the false negative rate at
    similarity 0.75 is about two in a million.
    """

    bands: int = 48
    band_width: int = 5
    base: float = 1.001
    rate: float = 20.0

    @property
    def size(self) -> int:
        return self.bands * self.band_width

    def registers(self, elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set. The sets are consecutive runs of hashed ``elements``.

        Each element generates exponentially spaced points and assigns each to a random register.
        It stops once it reaches its set's largest register minimum, usually at its first point.
        """
        minima = np.full((len(sizes), self.size), np.iinfo(np.int64).max)
        set_ids = sizes_to_run_ids(sizes)
        last_points = np.zeros(len(elements), np.int64)
        n_generated = 0
        while len(elements):
            stride = min(max(_POINTS_PER_BATCH // len(elements), 1), 4 * self.size)
            bits = mix(
                elements
                + GOLDEN_RATIO_64
                * np.arange(n_generated, n_generated + stride, dtype=np.uint64)[:, None]
            ).view(np.int64)
            gaps = -np.log(((bits & (1 << 40) - 1) + 0.5) / _UNIT) * _UNIT
            points = last_points + np.cumsum(gaps.astype(np.int64), axis=0)
            register_indices = set_ids * self.size + (
                (bits >> 40 & 0xFFFFFF) * self.size >> 24
            )
            np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
            is_active = points[-1] < minima.max(axis=1)[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            last_points = points[-1][is_active]
            n_generated = n_generated + stride
        scaled_minima = (minima + 0.5) / (_UNIT * self.size * self.rate)
        return np.clip(
            np.floor(1 - np.log(scaled_minima) / np.log(self.base)),
            0,
            _MAX_REGISTER_VALUE,
        ).astype(np.uint16)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sets."""
        return np.maximum(left, right)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band for each row of ``registers``."""
        banded = registers.reshape(len(registers), self.bands, self.band_width)
        keys = mix(np.arange(1, self.bands + 1, dtype=np.uint64))
        for index in range(self.band_width):
            keys = mix(keys + banded[:, :, index])
        return keys.view(np.int64)

    def compare(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        query_size: int,
        candidate_sizes: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated Jaccard similarity of ``query`` to each candidate, and a log-likelihood ratio.

        The maximum-likelihood estimate combines the set sizes with the counts of greater, smaller
        and equal registers. The ratio compares the estimate with ``threshold``, and is 0 if the
        estimate reaches it. For a pair whose true similarity reaches the threshold, the ratio
        exceeds ``d`` with a probability below ``exp(-d)``.
        """
        n_greater = (query > candidates).sum(axis=1)
        n_smaller = (query < candidates).sum(axis=1)
        n_equal = self.size - n_greater - n_smaller
        u = query_size / (query_size + candidate_sizes)
        v = candidate_sizes / (query_size + candidate_sizes)

        def log_likelihood(similarity) -> np.ndarray:
            p_greater = self._chance_greater(u - v * similarity)
            p_smaller = self._chance_greater(v - u * similarity)
            probabilities = np.maximum(
                [p_greater, p_smaller, 1 - p_greater - p_smaller], 1e-300
            )
            return (np.log(probabilities) * [n_greater, n_smaller, n_equal]).sum(axis=0)

        # Closed-form maximum-likelihood estimate in the limit as the base approaches 1.
        left = u * u * (n_equal + n_smaller)
        right = v * v * (n_equal + n_greater)
        root = np.sqrt((left - right) ** 2 + 4 * n_greater * n_smaller * (u * v) ** 2)
        estimate = np.clip(
            (left + right - root) / (2 * self.size * u * v), 0, np.minimum(u / v, v / u)
        )
        return estimate, np.where(
            estimate < threshold,
            log_likelihood(estimate) - log_likelihood(threshold),
            0.0,
        )

    def _chance_greater(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(
            -np.maximum(exclusive_fraction, 0) * (self.base - 1) / self.base
        ) / np.log(self.base)
