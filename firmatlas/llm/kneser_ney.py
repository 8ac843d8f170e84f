"""Distributed training and scoring of an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

The model is a table of weights keyed by n-gram. Interpolation multiplies the lower-order
probability by one factor for a known context and by another for a known n-gram, so a text's log
probability is a constant per token plus the weights of the n-grams it contains, regardless of their
order. Each of those terms can be looked up independently in any shard.

A text's n-grams are several times its size, so only their compressed counts are stored in full.
An n-gram shares its second-to-last word with its context and its suffix, so counting is split into
passes by that word. Scoring uses the same passes, computing, using and dropping the weights of each.
Within a pass, n-grams are partitioned by context for counting and by suffix for weighting. They are
deduplicated first, which bounds skew: even the hottest key has no more n-grams than the vocabulary has words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64

from firmatlas.llm.arrays import (
    column,
    sizes_to_run_ids,
    pack_binary,
    ranges,
    run_start_mask,
    slice_text_batches,
    unpack_binary,
)
from firmatlas.llm.corpus import shared, select_texts
from firmatlas.llm.lookup import HotKeyTable, BloomFilter, commonest
from firmatlas.llm.shards import (
    MESSAGE_SCHEMA,
    KeyPartitioner,
    pack_columns,
    lookup_sums,
    received,
    sum_by_key,
    unpack_columns,
)
from firmatlas.llm.words import BEGIN, END, TokenizedTexts, pad_sequences
from firmatlas.operators.joins import union_by_name
from firmatlas.session import tuned
from firmatlas.sources.workspace import Workspace, new_table_path, workspace

# Inputs smaller than this are processed in a single pass.
PASS_BYTES = 8 << 20

# An n-gram's key is the XOR of its word hashes, each rotated by this many more bits than the next.
_ROTATION = 7
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# N-gram counts are stored in blocks of about this many rows. A context is never split across blocks.
_ROWS_PER_BLOCK = 4096
# The number of distinct n-grams, the sum of their counts, and the number with each count from 1 to 4.
_COUNT_STATS = ("grams", "total", "seen_1", "seen_2", "seen_3", "seen_4")
# Packed blocks of (key, weight), (key, count) for frequent keys only, and (key, probability).
_WEIGHTS_SCHEMA = "weights binary, common binary, shorter binary"
_MIN_FREQUENT_COUNT = 4
_MAX_FILTER_WORDS = 1 << 21
# A request is a key and a document id. Thanks to the hot-key table and the Bloom filter, most tokens
# need no request unless the filter is saturated.
_REQUEST_BYTES = 16
_TOKENS_PER_REQUEST = 4
_MAX_LOOKUP_ROUNDS = 4
# Each pass writes one small file per shard. Opening a file is far cheaper than running a Python task for it.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(128 << 10)}
_SCORES_SCHEMA = "doc_id long, n_tokens long, weight double"
# Message kinds: lookup requests, key-value pairs, and partial sums that are passed through.
_ASKING, _VALUES, _SUMS = range(3)

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``weights`` holds about ``ngrams`` entries in packed blocks, each tagged with its ``pass``.

    Weights are computed lazily from the stored counts. An n-gram that is also a context may have
    an entry for each role, possibly in different passes, and these are summed. All logarithms are natural.
    """

    order: int
    log_unknown: float
    weights: DataFrame
    ngrams: int
    text_bytes: int
    spread: KeyPartitioner


def _hash_tokens(
    texts: pa.Array, order: int, num_leading: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, a mask of token positions, and the token count of each text.

    Each text is left-padded with ``order`` BEGIN markers. The mask also includes the last ``num_leading`` of them.
    """
    tokenized = TokenizedTexts.of(texts)
    hashes, starts = pad_sequences(
        tokenized.hashes(), tokenized.counts, order, 1, BEGIN
    )
    hashes[starts + tokenized.counts] = END
    token_mask = np.ones(len(hashes), bool)
    token_mask[ranges(starts - order, np.full_like(starts, order - num_leading))] = (
        False
    )
    return hashes, token_mask, tokenized.counts + 1


def _gather_ngram_words(
    hashes: np.ndarray, places: np.ndarray, size: int
) -> list[np.ndarray]:
    """Return the word hashes of the n-grams ending at the positions in ``places``, last word first."""
    return [hashes[places - lag] for lag in range(size)]


def _rotate_hashes(hashes: np.ndarray, lag: int) -> np.ndarray:
    return hashes << lag * _ROTATION % 64 | hashes >> -lag * _ROTATION % 64


def _ngram_key(words: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(
        np.bitwise_xor,
        (_rotate_hashes(hashes, lag) for lag, hashes in enumerate(words)),
    )


def _context_key(words: Sequence[np.ndarray]) -> np.ndarray:
    """Return the partition key for counting n-grams. Unigrams have no context, so they use their own key."""
    return _ngram_key(words[1:] or words)


def discounts(counts_of_counts: list[int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if min(counts_of_counts) > 0:
        base_discount = counts_of_counts[0] / (
            counts_of_counts[0] + 2 * counts_of_counts[1]
        )
        estimates = tuple(
            k - (k + 1) * base_discount * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        )
        if min(estimates) > 0:
            return estimates
    return _FALLBACK_DISCOUNTS


def _partition_by_context(
    words: Sequence[np.ndarray], spread: KeyPartitioner
) -> pa.RecordBatch:
    first_idx, counts = sum_by_key(_ngram_key(words), np.ones(len(words[0]), np.int64))
    words = [hashes[first_idx] for hashes in words]
    return spread.dealt(_context_key(words), *words, counts)


def _emit_ngram_occurrences(
    batches: Batches, order: int, spread: KeyPartitioner, number: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, reuse_memory=True):
        hashes, token_mask, _ = _hash_tokens(batch["text"], order, 0)
        pass_mask = np.roll(spread.in_pass(hashes, number), min(order - 1, 1))
        yield _partition_by_context(
            _gather_ngram_words(hashes, np.flatnonzero(token_mask & pass_mask), order),
            spread,
        )


def _count_columns(size: int) -> list[str]:
    return [*(f"word_{lag}" for lag in range(size)), "count"]


def _unpack_counts(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Unpack the word hashes and counts from a batch of stored n-grams."""
    *words, counts = (unpack_binary(values, np.uint64)[0] for values in batch.columns)
    return words, counts.view(np.int64)


def _emit_suffixes(
    batches: Batches, spread: KeyPartitioner
) -> Iterator[pa.RecordBatch]:
    """Emit n-gram suffixes. Lower orders use continuation counts: the number of distinct preceding words."""
    for batch in batches:
        yield _partition_by_context(_unpack_counts(batch)[0][:-1], spread)


def _count_shard(messages: pa.Table, size: int) -> pa.Table:
    *words, counts = received(messages, size + 1)
    first_idx, counts = sum_by_key(_ngram_key(words), counts.view(np.int64))
    contexts = _context_key(words)[first_idx]
    sort_idx = np.argsort(contexts)
    # Cluster contexts that end in the same word to improve compression.
    sort_idx = sort_idx[
        np.argsort(
            words[min(size - 1, 1)][first_idx[sort_idx]].astype(np.uint16),
            kind="stable",
        )
    ]
    first_idx, counts, starts = (
        first_idx[sort_idx],
        counts[sort_idx],
        np.flatnonzero(run_start_mask(contexts[sort_idx])),
    )
    starts = starts[run_start_mask(starts // _ROWS_PER_BLOCK)]
    packed = (
        pack_binary(values, np.append(starts, len(first_idx)))
        for values in (*(hashes[first_idx] for hashes in words), counts)
    )
    terms = np.ones_like(counts), counts, *(counts == k for k in (1, 2, 3, 4))
    stats = (np.add.reduceat(term, starts, dtype=np.int64) for term in terms)
    return pa.table([*packed, *stats], [*_count_columns(size), *_COUNT_STATS])


def _count_ngrams(
    messages: DataFrame, size: int, table: str
) -> tuple[DataFrame, np.ndarray]:
    """Count n-grams of ``size`` words, append the blocks to ``table``, and return them with their ``_COUNT_STATS``.

    Words repeat and most counts are one, so storing each in its own column compresses well.
    """
    columns = _count_columns(size)
    observation = Observation()
    schema = ", ".join(
        [
            *(f"{name} binary" for name in columns),
            *(f"{name} long" for name in _COUNT_STATS),
        ]
    )
    counts_df = messages.groupBy("shard").applyInArrow(
        lambda shard: _count_shard(shard, size), schema
    )
    counts_df = counts_df.observe(
        observation,
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_STATS),
    )
    counts_df = counts_df.select(lit(size).alias("size"), *columns)
    counts_df.write.option("parquet.enable.dictionary", False).parquet(
        table, mode="append", compression="zstd"
    )
    stored_df = (
        messages.sparkSession.read.schema(counts_df.schema)
        .parquet(table)
        .filter(col("size") == size)
    )
    return stored_df.select(columns), np.array(
        [observation.get[name] for name in _COUNT_STATS]
    )


def _lookup_discounts(counts: np.ndarray, taken: Sequence[float]) -> np.ndarray:
    return np.array(taken)[np.minimum(counts, 3) - 1]


def _group_by_context(batch: pa.RecordBatch, taken: Sequence[float]) -> tuple:
    """Return a batch's words and counts, plus each context's start offset, total count and discount mass."""
    words, counts = _unpack_counts(batch)
    starts = np.flatnonzero(run_start_mask(_context_key(words)))
    return (
        words,
        counts,
        starts,
        np.add.reduceat(counts, starts),
        np.add.reduceat(_lookup_discounts(counts, taken), starts),
    )


def _build_weight_rows(
    keys: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
    shorter: np.ndarray | None = None,
) -> dict:
    offsets = np.append(np.arange(0, len(keys), _ROWS_PER_BLOCK), len(keys))
    frequent_idx = np.flatnonzero(counts >= _MIN_FREQUENT_COUNT)
    return {
        "weights": pack_columns([keys, weights], offsets),
        "common": pack_columns(
            [keys[frequent_idx], counts[frequent_idx]],
            np.searchsorted(frequent_idx, offsets),
        ),
        "shorter": (
            pa.nulls(len(offsets) - 1, pa.binary())
            if shorter is None
            else pack_columns([keys, shorter], offsets)
        ),
    }


def _compute_unigram_weights(
    batches: Batches,
    total: int,
    inherited: float,
    taken: Sequence[float],
    wanted: Callable | None = None,
) -> Iterator[pa.RecordBatch]:
    """Compute unigram weights and the ``shorter`` probabilities for bigrams, optionally filtered by ``wanted``."""
    for batch in batches:
        (words,), counts = _unpack_counts(batch)
        if wanted:
            mask = wanted(words)
            words, counts = words[mask], counts[mask]
        discounted = counts - _lookup_discounts(counts, taken)
        yield pa.record_batch(
            _build_weight_rows(
                words,
                counts,
                np.log1p(discounted / inherited),
                (discounted + inherited) / total,
            )
        )


def _compute_context_weights(
    batches: Batches, taken: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    """Compute the backoff weight of each context.

    Most multi-word contexts occur once and share the same weight. They need no entry, because that
    weight is included in every lower-order n-gram that can be followed by a token. Other contexts store
    the difference. A context made only of BEGIN padding is not an n-gram, so it stores its full weight.
    """
    for batch in batches:
        words, _, starts, totals, discount_mass = _group_by_context(batch, taken)
        is_ngram = (words[1][starts] != BEGIN) & (len(words) > 2)
        weights, needs_entry = np.log(discount_mass / totals) - is_ngram * math.log(
            taken[0]
        ), ~is_ngram | (totals > 1)
        keys = _context_key([hashes[starts[needs_entry]] for hashes in words])
        yield pa.record_batch(
            _build_weight_rows(keys, totals[needs_entry], weights[needs_entry])
        )


def _partition_by_suffix(
    batches: Batches,
    taken: Sequence[float],
    above: Sequence[float] | None,
    spread: KeyPartitioner,
) -> Iterator[pa.RecordBatch]:
    """Partition n-grams by suffix. Probabilities are only needed if ``above``, the next order's discounts, is given."""
    for batch in batches:
        words, counts, starts, totals, discount_mass = _group_by_context(batch, taken)
        suffixes = _ngram_key(words[:-1])
        context_idx = sizes_to_run_ids(np.diff(starts, append=len(counts)))
        extra_columns = (
            (totals[context_idx], (words[0] != END) * math.log(above[0]))
            if above
            else ()
        )
        yield spread.dealt(
            suffixes,
            suffixes,
            words[-1],
            counts,
            discount_mass[context_idx],
            *extra_columns,
            kind=_ASKING,
        )


def _emit_key_values(
    table: DataFrame, name: str, spread: KeyPartitioner, wanted: Broadcast | None = None
) -> DataFrame:
    """Emit the key-value pairs packed in column ``name``, optionally pruned by the Bloom filter ``wanted``."""

    def partition_by_key(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = unpack_columns(batch[name], 2)
            selected = (
                slice(None)
                if wanted is None
                else np.flatnonzero(wanted.value.may_hold(keys))
            )
            yield spread.dealt(
                keys[selected], keys[selected], values[selected], kind=_VALUES
            )

    return table.select(name).mapInArrow(partition_by_key, MESSAGE_SCHEMA)


def _compute_shard_weights(
    messages: pa.Table, size: int, taken: Sequence[float], is_highest_order: bool
) -> pa.Table:
    """Compute a shard's n-gram weights and the ``shorter`` probabilities needed by the next higher order."""
    suffixes, first_words, counts, discount_mass, *extra_columns = received(
        messages, 4 if is_highest_order else 6, _ASKING
    )
    keys, lower_order_probs = received(messages, 2, _VALUES)
    backoff_mass = discount_mass.view(np.float64) * lookup_sums(
        suffixes, keys, lower_order_probs.view(np.float64)
    )
    keys = suffixes ^ _rotate_hashes(first_words, size - 1)
    counts = counts.view(np.int64)
    discounted = counts - _lookup_discounts(counts, taken)
    weights = np.log1p(discounted / backoff_mass)
    if is_highest_order:
        return pa.table(_build_weight_rows(keys, counts, weights))
    totals, context_weights = extra_columns
    return pa.table(
        _build_weight_rows(
            keys,
            counts,
            weights + context_weights.view(np.float64),
            (discounted + backoff_mass) / totals,
        )
    )


def _compute_ngram_weights(
    counts_df: DataFrame,
    shorter: DataFrame,
    size: int,
    taken: Sequence,
    above: Sequence | None,
    spread: KeyPartitioner,
) -> DataFrame:
    requests_df = counts_df.mapInArrow(
        partial(_partition_by_suffix, taken=taken, above=above, spread=spread),
        MESSAGE_SCHEMA,
    )
    shards = union_by_name(
        [requests_df, _emit_key_values(shorter, "shorter", spread)]
    ).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _compute_shard_weights(shard, size, taken, above is None),
        _WEIGHTS_SCHEMA,
    )


def _total_text_bytes() -> Column:
    return coalesce(F.sum(octet_length("text") + lit(1).cast("long")), lit(0))


def train_ngram_model(
    docs: DataFrame, order: int, work: Workspace, pass_bytes: int = PASS_BYTES
) -> NgramModel:
    """Train a model on all of ``docs`` and store it in ``work``. Tokens are unnormalized words plus an end token.

    Counts are written to one table per pass, plus one for unigrams. ``pass_bytes`` does not affect the result.
    """
    spark = docs.sparkSession
    stats = np.zeros((order + 1, len(_COUNT_STATS)), np.int64)
    with tuned(spark, _SMALL_FILES_CONF), workspace(spark, "ngram-texts") as texts_work:
        texts, text_bytes = texts_work.save_measured(
            select_texts(docs).select("text"), _total_text_bytes()
        )
        partitioner = KeyPartitioner.of(spark, text_bytes, pass_bytes)
        counts_by_pass = []
        unigram_messages = []
        for pass_idx in range(partitioner.passes):
            table_path, counts_by_order = new_table_path(spark, work.folder), {}
            messages = texts.mapInArrow(
                partial(
                    _emit_ngram_occurrences,
                    order=order,
                    spread=partitioner,
                    number=pass_idx,
                ),
                MESSAGE_SCHEMA,
            )
            for size in range(order, 1, -1):
                counts_by_order[size], pass_stats = _count_ngrams(
                    messages, size, table_path
                )
                stats[size] += pass_stats
                messages = counts_by_order[size].mapInArrow(
                    partial(_emit_suffixes, spread=partitioner), MESSAGE_SCHEMA
                )
            counts_by_pass.append(counts_by_order)
            unigram_messages.append(messages)
        unigrams_df, stats[1] = _count_ngrams(
            union_by_name(unigram_messages), 1, new_table_path(spark, work.folder)
        )

    discounts_by_order = {
        size: discounts(order_stats[2:])
        for size, order_stats in enumerate(stats.tolist())
    }
    vocab_size, total, seen_once, seen_twice, *_ = stats[1].tolist()
    uniform_prob = 1 / (vocab_size + 1)
    discount_mass = float(
        np.dot(
            discounts_by_order[1],
            [seen_once, seen_twice, vocab_size - seen_once - seen_twice],
        )
    )
    unigram_weights_fn = partial(
        _compute_unigram_weights,
        total=total,
        inherited=discount_mass * uniform_prob,
        taken=discounts_by_order[1],
    )
    weights_by_pass = []
    for pass_idx, counts_by_order in enumerate(counts_by_pass):
        ngram_weights_df = unigrams_df.mapInArrow(unigram_weights_fn, _WEIGHTS_SCHEMA)
        weight_dfs = [
            unigrams_df.mapInArrow(
                partial(
                    unigram_weights_fn,
                    wanted=partial(partitioner.in_pass, number=pass_idx),
                ),
                _WEIGHTS_SCHEMA,
            )
        ]
        for size, counts_df in reversed(counts_by_order.items()):
            ngram_weights_df = _compute_ngram_weights(
                counts_df,
                ngram_weights_df,
                size,
                discounts_by_order[size],
                discounts_by_order.get(size + 1),
                partitioner,
            )
            weight_dfs += [
                ngram_weights_df,
                counts_df.mapInArrow(
                    partial(_compute_context_weights, taken=discounts_by_order[size]),
                    _WEIGHTS_SCHEMA,
                ),
            ]
        weights_by_pass.append(
            union_by_name(weight_dfs).select(
                lit(pass_idx).alias("pass"), "weights", "common"
            )
        )
    log_unknown = math.log(uniform_prob) + (
        math.log(discount_mass / total) if total else 0
    )
    return NgramModel(
        order,
        log_unknown,
        union_by_name(weights_by_pass),
        int(stats[:, 0].sum()),
        text_bytes,
        partitioner,
    )


def _unpack_frequent_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = unpack_columns(batch["common"], 2).view(np.int64)
        yield pa.record_batch({"key": keys, "count": counts})


def _build_hot_key_table(
    table: DataFrame, limit: int, work: Workspace
) -> tuple[HotKeyTable, np.ndarray]:
    """Return a lookup table of the most frequent keys and the total weight of each."""
    frequent_df = work.save(
        table.select("common").mapInArrow(_unpack_frequent_keys, "key long, count long")
    )
    hot_keys = HotKeyTable(column(commonest(frequent_df, limit), "key"))
    with shared(table.sparkSession, hot_keys) as broadcast:

        def select_hot_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, weights = unpack_columns(batch["weights"], 2)
                positions = broadcast.value.find(keys).astype(np.int64)
                matched = np.flatnonzero(positions >= 0)
                yield pa.record_batch(
                    {
                        "data": pack_columns(
                            [positions[matched], weights[matched]],
                            np.array([0, len(matched)]),
                        )
                    }
                )

        hot_weights = (
            table.select("weights")
            .mapInArrow(select_hot_weights, "data binary")
            .toArrow()
        )
    positions, weights = unpack_columns(hot_weights["data"], 2)
    return hot_keys, np.bincount(
        positions.view(np.int64), weights.view(np.float64), len(hot_keys.keys)
    )


def _build_bloom_filter(
    table: DataFrame, name: str, rows: int, spread: KeyPartitioner
) -> BloomFilter:
    """Build a Bloom filter of the keys packed in column ``name``, sized for about ``rows`` entries."""
    num_words = min(1 << (rows // 4).bit_length(), _MAX_FILTER_WORDS)

    def partition_by_filter_word(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = unpack_columns(batch[name], 2)[0]
            yield spread.dealt(keys & num_words - 1, keys)

    return BloomFilter.of_messages(
        table.select(name).mapInArrow(partition_by_filter_word, MESSAGE_SCHEMA),
        num_words,
    )


def _emit_lookup_requests(
    batches: Batches,
    order: int,
    spread: KeyPartitioner,
    number: int,
    common: Broadcast,
    present: Broadcast,
) -> Iterator[pa.RecordBatch]:
    hot_keys, hot_weights = common.value
    for batch in slice_text_batches(batches, reuse_memory=True):
        # Include the position before the first token: it is not predicted, but it is the first context.
        hashes, token_mask, counts = _hash_tokens(batch["text"], order, 1)
        doc_ids = column(batch, "doc_id")
        doc_idx = sizes_to_run_ids(counts + order)
        partial_sums, requests = np.zeros(len(counts)), []
        # Unigrams and contexts are assigned to a pass by their last word, longer n-grams by the previous word.
        last_in_pass = spread.in_pass(hashes, number)
        last_in_pass, prev_in_pass = token_mask & last_in_pass, token_mask & np.roll(
            last_in_pass, 1
        )
        for size in range(1, order + 1):
            positions = np.flatnonzero(
                last_in_pass
                if size == 1
                else prev_in_pass if size == order else last_in_pass | prev_in_pass
            )
            keys = _ngram_key(_gather_ngram_words(hashes, positions, size))
            candidates = present.value.may_hold(keys)
            if size > 1:
                # Prune longer n-grams: one with an unknown suffix cannot be in the model.
                prev_in_pass[positions] &= candidates
            candidates = np.flatnonzero(candidates)
            keys = keys[candidates]
            request_docs = doc_idx[positions[candidates]]
            hot_idx = hot_keys.find(keys)
            partial_sums += np.bincount(
                request_docs, hot_weights.take(hot_idx), len(counts)
            )
            missing = np.flatnonzero(hot_idx < 0)
            requests.append((keys[missing], doc_ids[request_docs[missing]]))
        keys, request_docs = map(np.concatenate, zip(*requests))
        yield spread.dealt(keys, keys, request_docs, kind=_ASKING)
        yield spread.dealt(
            doc_ids, doc_ids, counts * (number == 0), partial_sums, kind=_SUMS
        )


def _resolve_shard_lookups(messages: pa.Table) -> pa.Table:
    (request_keys, request_docs), (keys, weights) = received(
        messages, 2, _ASKING
    ), received(messages, 2, _VALUES)
    first_idx, doc_weights = sum_by_key(
        request_docs, lookup_sums(request_keys, keys, weights.view(np.float64))
    )
    doc_ids, counts, partial_sums = received(messages, 3, _SUMS)
    return pa.table(
        {
            "doc_id": np.concatenate([doc_ids, request_docs[first_idx]]).view(np.int64),
            "n_tokens": np.pad(counts.view(np.int64), (0, len(first_idx))),
            "weight": np.concatenate([partial_sums.view(np.float64), doc_weights]),
        }
    )


def _sum_by_document(scores: DataFrame) -> DataFrame:
    return scores.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("weight").alias("weight")
    )


def _lookup_document_weights(
    texts: DataFrame,
    emit_requests: Callable,
    head: tuple,
    known: BloomFilter,
    table: DataFrame,
    spread: KeyPartitioner,
    work: Workspace,
) -> DataFrame:
    """Sum each document's weights from ``table``. Most weights are never requested and are pruned before the shuffle."""
    spark = texts.sparkSession
    is_request = col("kind") == _ASKING
    with workspace(spark, "ngram-requests") as requests_work:
        with shared(spark, head) as hot_keys_bc, shared(
            spark, known
        ) as model_filter_bc:
            messages = texts.mapInArrow(
                partial(emit_requests, common=hot_keys_bc, present=model_filter_bc),
                MESSAGE_SCHEMA,
            )
            messages, request_bytes = requests_work.save_measured(
                messages, F.sum(when(is_request, octet_length("data")))
            )
        request_filter = _build_bloom_filter(
            messages.filter(is_request),
            "data",
            (request_bytes or 0) // _REQUEST_BYTES,
            spread,
        )
        with shared(spark, request_filter) as request_filter_bc:
            shards = union_by_name(
                [
                    messages,
                    _emit_key_values(table, "weights", spread, request_filter_bc),
                ]
            ).groupBy("shard")
            return work.save(
                _sum_by_document(
                    shards.applyInArrow(_resolve_shard_lookups, _SCORES_SCHEMA)
                )
            )


def _num_lookup_rounds(pass_ratio: float, known: BloomFilter) -> int:
    """Return the number of lookup rounds per pass that keeps each round small, even if the Bloom filter saturates."""
    false_positive_rate = (np.bitwise_count(known.words).mean() / 64) ** 4
    return max(
        round(pass_ratio * (1 + (_MAX_LOOKUP_ROUNDS - 1) * false_positive_rate)), 1
    )


def score_ngrams(
    docs: DataFrame,
    model: NgramModel,
    work: Workspace,
    head_ngrams: int = 1 << 19,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return ``n_tokens`` and ``log_probability`` for each ``doc_id``.

    Weights are computed and looked up one pass at a time: the most frequent keys in a broadcast table,
    and the rest through a shuffle. ``head_ngrams`` and ``pass_bytes`` do not affect the result.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    partial_scores = []
    required_partitioning = KeyPartitioner.of(
        spark, model.text_bytes + texts.agg(_total_text_bytes()).first()[0], pass_bytes
    )
    partitioner = KeyPartitioner(
        model.spread.passes,
        max(model.spread.shards, required_partitioning.shards // _TOKENS_PER_REQUEST),
    )
    with tuned(spark, _SMALL_FILES_CONF), workspace(spark, "ngram-sums") as scores_work:
        for pass_idx in range(partitioner.passes):
            with workspace(spark, "ngram-weights") as weights_work:
                weights_df = weights_work.save(
                    model.weights.filter(col("pass") == pass_idx).drop("pass")
                )
                hot_keys = _build_hot_key_table(weights_df, head_ngrams, weights_work)
                model_filter = _build_bloom_filter(
                    weights_df,
                    "weights",
                    model.ngrams // partitioner.passes,
                    model.spread,
                )
                emit_requests = partial(
                    _emit_lookup_requests,
                    order=model.order,
                    spread=partitioner,
                    number=pass_idx,
                )
                for round_idx in range(
                    num_rounds := _num_lookup_rounds(
                        required_partitioning.passes / partitioner.passes, model_filter
                    )
                ):
                    round_texts = texts.filter(
                        pmod(xxhash64("doc_id"), lit(num_rounds)) == round_idx
                    )
                    partial_scores.append(
                        _lookup_document_weights(
                            round_texts,
                            emit_requests,
                            hot_keys,
                            model_filter,
                            weights_df,
                            partitioner,
                            scores_work,
                        )
                    )
        log_probability = (col("weight") + col("n_tokens") * model.log_unknown).alias(
            "log_probability"
        )
        return work.save(
            _sum_by_document(union_by_name(partial_scores)).select(
                "doc_id", "n_tokens", log_probability
            )
        )
