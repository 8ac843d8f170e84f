"""Weight-balanced tree of word classes for an efficient hierarchical softmax over a large vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from firmatlas.llm.arrays import run_start_mask


class ClassTree:
    """Tree built by recursively splitting ordered leaves into ``branches`` ranges of roughly equal weight.

    Adjacent leaves share classes, and high-weight leaves are close to the root. Class 0 is the root,
    and branch ``b`` of class ``c`` has the *edge* index ``c * branches + b``.
    """

    def __init__(self, weights: np.ndarray, branches: int) -> None:
        self.branches = branches
        self.leaf_edges = np.empty(len(weights), np.int32)
        self.depths = np.empty(len(weights), np.int16)
        cum_weights = np.concatenate([[0], np.cumsum(weights)])
        midpoints = cum_weights[:-1] + weights / 2
        quantiles = np.arange(branches + 1) / branches
        low = np.array([[0]])
        high = np.array([[len(weights)]])
        class_edges = [[-1]]
        branch_weights = []
        first_edge = 0
        while len(low):
            splits = np.searchsorted(
                midpoints,
                cum_weights[low] + quantiles * (cum_weights[high] - cum_weights[low]),
            )
            splits = np.where(
                high - low <= branches,
                np.minimum(low + np.arange(branches + 1), high),
                splits,
            )
            branch_weights.append(np.diff(cum_weights[splits]))
            starts = splits[:, :-1].ravel()
            sizes = np.diff(splits).ravel()
            edges = first_edge + np.arange(len(sizes))
            self.leaf_edges[starts[sizes == 1]] = edges[sizes == 1]
            self.depths[starts[sizes == 1]] = len(branch_weights)
            class_edges.append(edges[sizes > 1])
            low = starts[sizes > 1, None]
            high = (starts + sizes)[sizes > 1, None]
            first_edge = edges[-1] + 1
        self.class_edges = np.concatenate(class_edges).astype(np.int32)
        branch_weights = np.concatenate(branch_weights)
        with np.errstate(divide="ignore"):
            self.log_shares = np.log(
                branch_weights / branch_weights.sum(axis=1, keepdims=True)
            ).astype(np.float32)

    def ways(
        self, leaves: np.ndarray, max_choices: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the leaf-to-root paths of ``leaves`` in equal-depth batches of up to about ``max_choices`` edges.

        Each batch holds its indices into ``leaves``, then the classes and branches, both indexed by step and leaf.
        Its leaves are sorted, so each distinct path is traversed once and entries for the same class are contiguous.
        """
        sorted_keys = np.sort(leaves.astype(np.int64) << 32 | np.arange(len(leaves)))
        depths = self.depths.take(sorted_keys >> 32)
        for depth in np.flatnonzero(np.bincount(depths)):
            depth_keys = sorted_keys[depths == depth]
            for batch in np.array_split(
                depth_keys,
                min(len(depth_keys) * depth // max_choices + 1, len(depth_keys)),
            ):
                run_starts = np.flatnonzero(run_start_mask(batch >> 32))
                edges = [self.leaf_edges.take(batch[run_starts] >> 32)]
                for _ in range(depth - 1):
                    edges.append(self.class_edges.take(edges[-1] // self.branches))
                edges = np.repeat(edges, np.diff(run_starts, append=len(batch)), axis=1)
                classes = edges // self.branches
                yield batch & 0xFFFFFFFF, classes, edges - classes * self.branches
