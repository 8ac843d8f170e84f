"""Batch tokenization with a cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmatlas.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    run_start_mask,
    unpack_binary,
)

_REMEMBERED_WORDS = 800_000
_WORDS_PER_CALL = 5_000
_BYTES_PER_RUN = 1024
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# A space followed by letters from scripts that are stable across Unicode versions. Always exactly one pre-token.
_PLAIN_WORD_PATTERN = r"^ [^\PL\x{530}-\x{10FFFF}]+$"
# A space after a non-whitespace character, in byte-level vocabulary encoding: "Ġ" is a space and "Âł" a no-break space.
_INNER_SPACE_PATTERN = re.compile("[^Ā-Ġ](?<!Âł)Ġ")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where byte-level BPE starts a new pre-token regardless of context.

    These are a space or newline after a non-whitespace character (limited here to visible ASCII
    and U+00C0 to U+07FF), and a period or comma after an ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    after_visible = previous - np.uint8(0x21) < 0x7F - 0x21
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    after_visible[1:] |= data[:-2] - np.uint8(0xC3) < 0xE0 - 0xC3
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = after_visible & (
        (current == 0x20) | (current == 0x0A)
    ) | after_letter & ((current == 0x2E) | (current == 0x2C))
    return split_mask


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Texts are split only where that cannot change their token ids, and the segments' ids are stored
    in a bounded cache. Cache misses are concatenated before encoding, since the tokenizer's per-text
    overhead exceeds the cost of encoding a word. If splitting is not known to be safe for a tokenizer,
    texts are encoded whole. Broadcast the encoder so that each worker reuses its cache across tasks.
    """

    def __init__(self, path: str) -> None:
        # Imported lazily: only packing needs this package, so the other operators work without it.
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.cuts_words = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                _find_safe_split_points(
                    np.frombuffer(token.content.encode(), np.uint8)
                ).any()
                for token in added_tokens
            )
        )
        # Words can be concatenated if the tokens reproduce the input, one character per byte, and none spans two words.
        model = self.tokenizer.model
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.joins_words = (
            self.cuts_words
            and isinstance(model, models.BPE)
            and not any(
                [
                    model.dropout,
                    model.continuing_subword_prefix,
                    model.end_of_word_suffix,
                    model.ignore_merges,
                ]
            )
            and all(byte in vocabulary for byte in pre_tokenizers.ByteLevel.alphabet())
            and not any(map(_INNER_SPACE_PATTERN.search, vocabulary))
            and all(token.content.isascii() for token in added_tokens)
        )
        token_to_id = vocabulary | self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(token_to_id.values(), default=0) + 1, np.int32)
        self.token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)
        self.recurred = np.empty(0, bool)

    def _forget(self) -> None:
        """Evict the words that have had no cache hit since they were added or since the last eviction."""
        self.words, self.ids = self.words.filter(self.recurred), self.ids.filter(
            self.recurred
        )
        self.recurred = np.zeros(len(self.words), bool)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_numpy(zero_copy_only=False), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _encode_joined(self, words: pa.Array, plain: bool) -> pa.Array:
        """Encode words concatenated at safe split points, with the same result as ``_encode_each``.

        If ``plain`` is true, the words need no regex pre-tokenization, so it is skipped.
        """
        data, offsets = unpack_binary(words)
        is_run_start = (
            run_start_mask(offsets[:-1] // _BYTES_PER_RUN)
            | ~_find_safe_split_points(data)[offsets[:-1]]
        )
        runs = pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_run_start), len(words)), words
        )
        self.tokenizer.pre_tokenizer.use_regex = not plain
        ids = self._encode_each(pc.binary_join(runs, "")).flatten()
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets), ids
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache the new ``words``, and return their cache indices."""
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        word_arrays = [self.words]
        id_arrays = [self.ids]
        cache_indices = np.empty(len(words), np.int64)
        for plain in (True, False):
            group = words.filter(is_plain == plain)
            cache_indices[is_plain == plain] = sum(map(len, word_arrays)) + np.arange(
                len(group)
            )
            word_arrays.append(group)
            for start in range(0, len(group), _WORDS_PER_CALL):
                batch = group.slice(start, _WORDS_PER_CALL)
                id_arrays.append(
                    self._encode_joined(batch, plain)
                    if self.joins_words
                    else self._encode_each(batch)
                )
        self.words, self.ids = pa.concat_arrays(word_arrays), pa.concat_arrays(
            id_arrays
        )
        self.recurred = np.append(self.recurred, np.zeros(len(words), bool))
        return cache_indices

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, encoding and caching any cache misses."""
        # Arrow builds a hash table of the second argument on every call, so pass the batch there rather than the cache.
        matches = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        self.recurred[cache_indices[~is_miss]] = True
        cache_indices[is_miss] = self._learn(words.filter(is_miss))
        return self.ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's token count."""
        while (
            len(self.words) > _REMEMBERED_WORDS
            or len(self.ids.values) > 8 * _REMEMBERED_WORDS
        ):
            self._forget()
        data, offsets = unpack_binary(texts)
        split_mask = (
            _find_safe_split_points(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[offsets] = True
        segment_offsets = np.flatnonzero(split_mask)
        segments = (
            pack_binary(data, segment_offsets).view(pa.string()).dictionary_encode()
        )
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        token_counts = np.diff(
            ids.offsets.to_numpy()[np.searchsorted(segment_offsets, offsets)]
        )
        return ids.flatten().to_numpy(), token_counts.astype(np.int64)
