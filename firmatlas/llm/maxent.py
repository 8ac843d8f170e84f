"""A maximum-entropy language model with hashed features and a class-factored softmax, in NumPy.

Words are sorted by spelling, which groups those with the same script or stem, and form the leaves
of a class hierarchy (Goodman, 2001):

    P(word | history) = P(class | history) * P(subclass | class, history) * ... * P(leaf | last class, history)

Each factor is a softmax over sums of hashed n-gram and skip-gram features. The model size is bounded
but the vocabulary is not, so a word too rare for its own leaf shares one with its neighbours in sort
order. Rare and out-of-vocabulary words are assigned their smoothed fraction of that leaf's count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firmatlas.llm.arrays import GOLDEN_RATIO_64, mix, ranges
from firmatlas.llm.classtree import ClassTree
from firmatlas.llm.lookup import HotKeyTable
from firmatlas.llm.words import BEGIN, TokenizedTexts, pad_sequences, append_end_token

SMOOTHING = 0.1
_CHOICES_PER_BATCH = 1 << 18
# A spelling sort key packs a word's first five bytes and this many bits of its hash into a signed long.
_HASH_BITS = 23
_INITIALS_SHIFT = _HASH_BITS + 3 * 8


@dataclass(frozen=True)
class ModelLayout:
    """Model dimensions and feature templates. A template lists the backward offsets of the words in one feature.

    ``initial_templates`` use only the first two bytes of those words, so they also generalize to rare words.
    """

    branches: int = 4
    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    initial_templates: tuple[tuple[int, ...], ...] = ((1,), (2,))
    row_bits: int = 16

    def __post_init__(self) -> None:
        if self.branches < 2 or not self.templates or not 0 < self.row_bits < 32:
            raise ValueError(
                "a layout needs two branches or more, a template, and 1 to 31 row bits"
            )

    @property
    def weights_shape(self) -> tuple[int, int, int]:
        """Shape as (template, row, branch), where the row is a hash of the feature and class."""
        return (
            len(self.templates + self.initial_templates),
            1 << self.row_bits,
            self.branches,
        )

    @property
    def gradient_shape(self) -> tuple[int, int, int]:
        """Shape as (template, branch, row). Accumulating per branch is fastest, as its rows fit in the CPU cache."""
        num_templates, num_rows, num_branches = self.weights_shape
        return num_templates, num_branches, num_rows

    def features(
        self, keys: np.ndarray, sort_keys: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Return a 32-bit hash of each token's preceding context within its text, indexed by (template, token)."""
        max_offset = max(map(max, self.templates + self.initial_templates))
        feature_hashes = []
        prefix_hashes = mix((sort_keys >> _INITIALS_SHIFT).view(np.uint64))
        for symbols, templates in (keys, self.templates), (
            prefix_hashes,
            self.initial_templates,
        ):
            symbols, starts = pad_sequences(symbols, token_counts, max_offset, 0, BEGIN)
            positions = ranges(starts, token_counts)
            for template in templates:
                feature = np.uint64(0)
                for offset in template:
                    feature = (
                        feature + symbols.take(positions - offset)
                    ) * GOLDEN_RATIO_64
                feature_hashes.append((feature >> 32).astype(np.uint32))
        return np.array(feature_hashes)

    def rows(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Hash each pair of ``features`` and ``classes`` to a row index in the weight table."""
        hashes = features + classes.view(np.uint32) * np.uint32(GOLDEN_RATIO_64 >> 32)
        hashes >>= 32 - self.row_bits
        return hashes.astype(np.intp)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash and spelling sort key, and the token count of each text."""
    words = TokenizedTexts.of(texts, lower=True)
    keys = words.hashes()
    sort_keys = words.prefixes(5).byteswap() >> 1 | keys >> 64 - _HASH_BITS
    return (
        append_end_token(keys, words),
        append_end_token(sort_keys.view(np.int64), words, 0),
        words.counts + 1,
    )


def assign_leaves(sort_keys: np.ndarray, leaf_starts: np.ndarray) -> np.ndarray:
    """Map sort keys to leaf indices. Each leaf spans from its start to the next leaf's; the first starts at 0."""
    return np.searchsorted(leaf_starts, sort_keys, "right") - 1


@dataclass(frozen=True)
class TokenBatch:
    """Target tokens: their hashes, head vocabulary ranks (-1 if absent), leaves and features, plus counts per text."""

    keys: np.ndarray
    ranks: np.ndarray
    leaves: np.ndarray
    features: np.ndarray
    counts: np.ndarray


class MaxEntModel:
    """The model structure that is fixed during training: the most frequent words, the leaves and the class tree."""

    def __init__(
        self,
        layout: ModelLayout,
        common: pa.Table,
        leaf_starts: np.ndarray,
        leaf_masses: np.ndarray,
    ) -> None:
        """``common`` has ``key``, ``spelling`` and ``count`` columns; ``leaf_masses`` is each leaf's total smoothed count."""
        keys, sort_keys, counts = (
            common[name].to_numpy() for name in ("key", "spelling", "count")
        )
        self.layout = layout
        self.head = HotKeyTable(keys)
        self.counts = np.append(counts, 0)
        self.leaf_starts = leaf_starts
        self.head_leaves = assign_leaves(np.append(sort_keys, 0), leaf_starts).astype(
            np.int32
        )
        self.log_masses = np.log(leaf_masses)
        self.tree = ClassTree(leaf_masses, layout.branches)

    def events(self, texts: pa.Array) -> TokenBatch:
        keys, sort_keys, token_counts = hash_tokens(texts)
        ranks = self.head.find(keys)
        leaves = self.head_leaves.take(ranks)
        miss_indices = np.flatnonzero(ranks < 0)
        leaves[miss_indices] = assign_leaves(sort_keys[miss_indices], self.leaf_starts)
        return TokenBatch(
            keys,
            ranks,
            leaves,
            self.layout.features(keys, sort_keys, token_counts),
            token_counts,
        )

    def _softmaxes(self, weights: np.ndarray, batch: TokenBatch) -> Iterator[tuple]:
        """Yield chunks of (token indices, active rows per template, probabilities per branch, target branches)."""
        for token_indices, classes, targets in self.tree.ways(
            batch.leaves, _CHOICES_PER_BATCH
        ):
            active_rows = [
                self.layout.rows(features.take(token_indices), classes).ravel()
                for features in batch.features
            ]
            # With all-zero weights, the log priors alone give the smoothed unigram model.
            logits = self.tree.log_shares.take(classes.ravel(), axis=0)
            gathered = np.empty_like(logits)
            for table, rows in zip(weights, active_rows):
                # Indices are always in range. Wrap mode only lets NumPy write directly into ``gathered``.
                logits += table.take(rows, axis=0, out=gathered, mode="wrap")
            probs = np.ascontiguousarray(logits.T)
            probs -= probs.max(axis=0)
            np.exp(probs, out=probs)
            probs /= probs.sum(axis=0)
            yield token_indices, active_rows, probs, targets.ravel()

    def leaf_log_probabilities(
        self, weights: np.ndarray, batch: TokenBatch
    ) -> np.ndarray:
        """Return the natural logarithm of P(leaf | history) for each token."""
        leaf_log_probs = np.zeros(len(batch.leaves))
        for token_indices, _, probs, targets in self._softmaxes(weights, batch):
            branch_log_probs = np.log(
                np.maximum(
                    probs.take(targets * len(targets) + np.arange(len(targets))), 1e-37
                )
            )
            leaf_log_probs[token_indices] = branch_log_probs.reshape(
                -1, len(token_indices)
            ).sum(axis=0, dtype=float)
        return leaf_log_probs

    def add_gradient(
        self, weights: np.ndarray, batch: TokenBatch, gradient_sums: np.ndarray
    ) -> None:
        """Accumulate the log-loss gradient of ``batch`` into ``gradient_sums``, indexed by (template, branch, row).

        Each row's gradient sums to zero across branches, so the last branch is omitted and
        its slot stores the row's usage count instead.
        """
        for _, active_rows, probs, targets in self._softmaxes(weights, batch):
            errors = probs[:-1].astype(float)
            errors -= targets == np.arange(len(errors), dtype=targets.dtype)[:, None]
            # This scale far exceeds any error sum, so one bincount packs a row's usage count and first-branch sum.
            count_scale = 4.0 * len(targets)
            errors[0] += count_scale
            for table, rows in zip(gradient_sums, active_rows):
                packed_sums = np.bincount(rows, errors[0], table.shape[1])
                usage_counts = np.rint(packed_sums * (1 / count_scale))
                table[-1] += usage_counts
                table[0] += packed_sums - usage_counts * count_scale
                for branch_sums, branch_errors in zip(table[1:], errors[1:]):
                    branch_sums += np.bincount(rows, branch_errors, len(branch_sums))


class AdaptiveOptimizer:
    """Gradient descent that normalizes each weight row's update by its exponentially decayed usage count.

    Updates therefore follow a feature's mean error, so the same learning rate works for any batch size.
    """

    # Pseudo-count added to each row's usage count to damp updates for rare features.
    PRIOR_USES = 16.0
    MEMORY = 0.8

    def __init__(self, layout: ModelLayout, learning_rate: float) -> None:
        self.layout, self.rate = layout, learning_rate
        self.weights = np.zeros(layout.weights_shape, np.float32)
        self.uses = 0.0

    def step(self, gradient_sums: np.ndarray) -> None:
        """Apply one update using the sums that ``MaxEntModel.add_gradient`` accumulated over a full batch."""
        gradient_sums = gradient_sums.reshape(self.layout.gradient_shape).transpose(
            0, 2, 1
        )
        gradient = np.concatenate(
            [
                gradient_sums[..., :-1],
                -gradient_sums[..., :-1].sum(axis=2, keepdims=True),
            ],
            axis=2,
        )
        self.uses = self.MEMORY * self.uses + gradient_sums[..., -1:]
        update = self.rate * gradient / (self.uses + self.PRIOR_USES)
        self.weights = np.ascontiguousarray(self.weights - update, np.float32)
