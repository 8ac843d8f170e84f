"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmatlas.llm.arrays import GOLDEN_RATIO_64, mix, sizes_to_offsets, ranges
from firmatlas.llm.words import TokenizedTexts, pad_sequences

# A word's vector is the sum of its own embedding and those of its prefixes of these byte lengths,
# so that what is learned about a stem generalizes to its unseen forms.
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_BATCH_SIZE = 32
# Smooth each embedding row's counts as if it had also occurred in this many texts with the overall label distribution.
_PRIOR_TEXTS = 10.0
# Responses within this tolerance of a peak count as the same peak, so repeating a phrase does not add to its weight.
_PEAK_TOLERANCE = 1e-4
_WORD_SEPARATOR_PATTERN = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class TextCnnConfig:
    """Model and training hyperparameters. The model size is independent of the data."""

    rows: int = 1 << 21
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    peaks: int = 5
    epochs: int = 4
    least_steps: int = 300
    rate: float = 0.05

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices of each lowercased word in ``texts``, and each text's word count."""
        words = TokenizedTexts.of(pc.utf8_lower(texts), bare=True)
        prefixes = words.prefixes(8)
        feature_ids = np.empty((len(words.starts), 1 + len(_PREFIX_LENGTHS)), np.int32)
        feature_ids[:, 0] = self._row(words.hashes())
        for index, length in enumerate(_PREFIX_LENGTHS, 1):
            feature_ids[:, index] = self._row(
                mix(
                    (prefixes << 8 * (8 - length) >> 8 * (8 - length)) * GOLDEN_RATIO_64
                    + length
                )
            )
        return feature_ids, words.counts

    def _row(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to embedding row indices. Row 0 is reserved for padding."""
        return ((hashes >> 32) * np.uint64(self.rows - 1) >> 32) + 1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _chunk_text(text: pa.Buffer, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield a text in chunks, as one-element arrays, splitting at the first word separator after ``chunk_bytes``."""
    start = 0
    while start < len(text):
        separator = _WORD_SEPARATOR_PATTERN.search(text, start + chunk_bytes)
        end = separator.start() if separator else len(text)
        yield pa.array([text[start:end].to_pybytes()], pa.string())
        start = end


class TextCnn:
    """A classifier with embeddings, convolution filters of several widths, global pooling and a logistic output.

    Pooling keeps each filter's top ``peaks`` responses (k-max pooling, Kalchbrenner et al., 2014), so
    the model can distinguish a single suspicious word in a long text from several of them.
    """

    def __init__(self, config: TextCnnConfig, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.shape = config
        self.reach = max(config.widths)
        widths = np.repeat(config.widths, config.filters_per_width)
        self.mask = (np.arange(self.reach) < widths[:, None])[:, :, None]
        self.embeddings = np.zeros((config.rows, config.dimensions), np.float32)
        self.filters = rng.normal(
            0, 0.2, (len(widths), self.reach, config.dimensions)
        ).astype(np.float32)
        self.filters[:, :, 0] += 0.5
        self.filters *= self.mask
        self.biases = np.zeros(len(widths), np.float32)
        self.output = np.full(
            (config.peaks, len(widths)), 1 / (config.peaks * len(widths)), np.float32
        )
        self.intercept = np.zeros(1, np.float32)

    def _convolve(
        self, feature_ids: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the padded feature ids, the window vectors, the filter responses by position, and the text offsets.

        Padding prevents a window from spanning two texts and ensures that empty texts have a position too.
        """
        feature_ids = np.concatenate(
            [
                pad_sequences(feature_ids, word_counts, self.reach, 0)[0],
                np.zeros((self.reach, feature_ids.shape[1]), np.int32),
            ]
        )
        return (
            feature_ids,
            *self._responses(feature_ids),
            sizes_to_offsets(word_counts + self.reach),
        )

    def _responses(self, feature_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window vectors and filter responses at all but the last ``reach`` positions."""
        vectors = sum(self.embeddings.take(ids, axis=0) for ids in feature_ids.T)
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), self.filters[0].size
        )
        windows = np.ascontiguousarray(windows[:: self.shape.dimensions][:-1])
        return windows, self.filters.reshape(len(self.filters), -1) @ windows.T

    def _peaks(
        self, responses: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the top-k responses per text and filter, highest first, masking ``responses`` in place between yields."""
        for remaining in reversed(range(self.shape.peaks)):
            maxima = np.maximum.reduceat(responses, offsets[:-1], axis=1)
            yield maxima.T
            if remaining:
                np.putmask(
                    responses,
                    responses
                    >= np.repeat(maxima - _PEAK_TOLERANCE, np.diff(offsets), axis=1),
                    -np.inf,
                )

    def _pooled(self, peaks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled activations, indexed by text, rank and filter, and each text's logit."""
        pooled = np.maximum(np.stack(list(peaks), axis=1) + self.biases, 0)
        return (
            pooled,
            (pooled * self.output).sum(axis=(1, 2), dtype=float) + self.intercept[0],
        )

    def _logit_in_pieces(self, text: pa.Buffer, chunk_bytes: int) -> float:
        """Compute a text's logit in chunks, carrying over trailing words and running peaks so no window is missed."""
        feature_ids = padding = np.zeros(
            (self.reach, 1 + len(_PREFIX_LENGTHS)), np.int32
        )
        peaks = []
        for chunk_features in chain(
            (self.shape.features(chunk)[0] for chunk in _chunk_text(text, chunk_bytes)),
            [padding],
        ):
            if len(chunk_features):
                feature_ids = np.concatenate(
                    [feature_ids[-self.reach :], chunk_features]
                )
                responses = np.concatenate(
                    [self._responses(feature_ids)[1], *(peak.T for peak in peaks)],
                    axis=1,
                )
                peaks = list(self._peaks(responses, np.array([0, responses.shape[1]])))
        return self._pooled(peaks)[1][0]

    def logits(self, texts: pa.Array, chunk_bytes: int = 1 << 20) -> np.ndarray:
        """Return each text's logit. Texts longer than ``chunk_bytes`` are processed in chunks to bound memory use."""
        is_long = pc.binary_length(texts).fill_null(0).to_numpy() > chunk_bytes
        logits = np.empty(len(texts))
        logits[is_long] = [
            self._logit_in_pieces(texts[index].as_buffer(), chunk_bytes)
            for index in np.flatnonzero(is_long)
        ]
        if not is_long.all():
            _, _, responses, offsets = self._convolve(
                *self.shape.features(texts.filter(~is_long))
            )
            logits[~is_long] = self._pooled(self._peaks(responses, offsets))[1]
        return logits

    def fit(self, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> None:
        """Train with Adagrad on the logistic loss. Features are computed per batch, as they are larger than the text."""
        self._start_from_counts(texts, labels)
        parameters = (self.filters, self.biases, self.output, self.intercept)
        accumulators = [np.full_like(parameter, 0.1) for parameter in parameters]
        embedding_accumulators = np.ones(self.shape.rows, np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(
            max(self.shape.epochs * len(texts) // _BATCH_SIZE, self.shape.least_steps)
            if len(texts)
            else 0
        ):
            batch_indices = rng.integers(len(texts), size=_BATCH_SIZE)
            gradients, feature_ids, embedding_gradients = self.gradients(
                texts.take(batch_indices), labels[batch_indices]
            )
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter -= self.shape.rate * gradient / np.sqrt(accumulator)
            embedding_accumulators[feature_ids] += (embedding_gradients**2).sum(axis=1)
            self.embeddings[feature_ids] -= (
                self.shape.rate
                * embedding_gradients
                / np.sqrt(embedding_accumulators[feature_ids, None])
            )

    def _start_from_counts(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Initialize the first embedding dimension from each row's log odds ratio.

        Max pooling propagates gradients to one window per filter, so with random initialization it
        would take many epochs to find a few predictive words in long texts. Each positive count is
        reduced by one, since every rare word occurs in some text by chance.
        """
        doc_frequencies = np.zeros((2, self.shape.rows), np.float32)
        for start in range(0, len(texts), _BATCH_SIZE):
            feature_ids, word_counts = self.shape.features(
                texts.slice(start, _BATCH_SIZE)
            )
            for text_features, label in zip(
                np.split(feature_ids, np.cumsum(word_counts)[:-1]), labels[start:]
            ):
                doc_frequencies[label, text_features.ravel()] += 1
        positive_rate = float((labels.sum() + 1) / (len(labels) + 2))
        positive_counts = np.maximum(doc_frequencies[1] - 1, 0)
        negative_counts = doc_frequencies[0]
        odds_ratio = (1 + positive_counts / (_PRIOR_TEXTS * positive_rate)) / (
            1 + negative_counts / (_PRIOR_TEXTS * (1 - positive_rate))
        )
        self.embeddings[:, 0] = np.log(np.maximum(odds_ratio, 1)) / (
            1 + len(_PREFIX_LENGTHS)
        )
        self.intercept[0] = np.log(positive_rate / (1 - positive_rate)) - 1

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the summed loss.

        Returns the dense gradients (filters, biases, output, intercept), the indices of the affected
        embedding rows, and the gradients of those rows.
        """
        feature_ids, windows, responses, offsets = self._convolve(
            *self.shape.features(texts)
        )
        peak_values, peak_positions = [], []
        for maxima in self._peaks(responses, offsets):
            peak_values.append(maxima)
            peak_positions.append(
                [
                    start + responses[:, start:end].argmax(axis=1)
                    for start, end in zip(offsets, offsets[1:])
                ]
            )
        peak_positions, (pooled, logits) = np.stack(
            peak_positions, axis=1
        ), self._pooled(peak_values)
        errors = sigmoid(logits) - labels
        peak_gradients = errors[:, None, None] * self.output * (pooled > 0)
        filter_gradients = (
            np.einsum("tkf,tkfw->fw", peak_gradients, windows[peak_positions]).reshape(
                self.filters.shape
            )
            * self.mask
        )

        word_positions = ranges(
            peak_positions.ravel(), np.full(peak_positions.size, self.reach)
        )
        word_gradients = (peak_gradients[..., None, None] * self.filters).reshape(
            len(word_positions), -1
        )
        unique_ids, inverse = np.unique(
            feature_ids[word_positions].ravel(), return_inverse=True
        )
        embedding_gradients = np.column_stack(
            [
                np.bincount(inverse, np.repeat(component, feature_ids.shape[1]))
                for component in word_gradients.T
            ]
        )
        dense_gradients = [
            filter_gradients,
            peak_gradients.sum(axis=(0, 1)),
            np.tensordot(errors, pooled, 1),
            errors.sum(),
        ]
        return (
            dense_gradients,
            unique_ids[unique_ids > 0],
            embedding_gradients[unique_ids > 0],
        )
