"""Train a maximum-entropy language model on a corpus and score documents with it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log1p, pmod, xxhash64

from firmatlas.llm.arrays import (
    column,
    sizes_to_offsets,
    sizes_to_run_ids,
    pack_binary,
    slice_text_batches,
    unpack_binary,
)
from firmatlas.llm.corpus import shared, steps, select_texts
from firmatlas.llm.lookup import sum_lookup_values, commonest, requests
from firmatlas.llm.maxent import (
    SMOOTHING,
    AdaptiveOptimizer,
    ModelLayout,
    MaxEntModel,
    hash_tokens,
    assign_leaves,
)
from firmatlas.sources.workspace import Workspace, new_table_path, save

_NUM_GRADIENT_SHARDS = 64
# Each task emits one fixed-size gradient, so its input should be much larger to amortize that cost.
_TOKENS_PER_TASK = 1 << 24
_TOTALS_SCHEMA = "n_tokens long, n_known long, log_counts double, log_leaves double"


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices large enough to amortize a pass over the weights at each depth of the class tree."""
    return slice_text_batches(batches, 4 << 20, reuse_memory=True)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        keys, spellings, _ = hash_tokens(batch["text"])
        encoded = pa.array(keys.view(np.int64)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        spelling_by_code = np.empty(len(encoded.dictionary), np.int64)
        spelling_by_code[codes] = spellings
        yield pa.record_batch(
            {
                "key": encoded.dictionary,
                "spelling": spelling_by_code,
                "count": np.bincount(codes),
            }
        )


def _map_counts_to_leaves(
    batches: Iterable[pa.RecordBatch], leaf_starts: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = assign_leaves(column(batch, "spelling"), leaf_starts.value)
        yield pa.record_batch({"leaf": leaves, "count": batch["count"]})


def build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return the ``key``, ``spelling`` and ``count`` of each distinct token in the ``text`` column."""
    counts = texts.select("text").mapInArrow(
        _count_tokens, "key long, spelling long, count long"
    )
    return counts.groupBy("key").agg(
        F.min("spelling").alias("spelling"), F.sum("count").alias("count")
    )


def build_model(
    vocabulary: DataFrame, layout: ModelLayout, head_words: int
) -> MaxEntModel:
    """Build a model with a leaf for each of the top ``head_words`` words, weighted by all words assigned to it."""
    top_words = commonest(vocabulary, head_words)
    # The end-of-text token has spelling 0 and gets a dedicated leaf.
    leaf_starts = np.union1d(column(top_words, "spelling"), [0, 1])
    with shared(vocabulary.sparkSession, leaf_starts) as leaf_starts_bc:
        counts_df = vocabulary.select("spelling", "count")
        counts_df = counts_df.mapInArrow(
            partial(_map_counts_to_leaves, leaf_starts=leaf_starts_bc),
            "leaf long, count long",
        )
        leaves = (
            counts_df.groupBy("leaf")
            .agg((F.sum("count") + SMOOTHING * count("*")).alias("mass"))
            .toArrow()
        )
    masses = SMOOTHING + np.bincount(
        column(leaves, "leaf"), column(leaves, "mass"), len(leaf_starts)
    )
    return MaxEntModel(layout, top_words, leaf_starts, masses)


def _compute_task_gradient(
    batches: Iterable[pa.RecordBatch], model: Broadcast, weights: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute the gradient over one task's texts and emit it as shards in the ``sums`` column."""
    gradient = None
    for batch in _slice_batches(batches):
        gradient = (
            np.zeros(model.value.layout.gradient_shape)
            if gradient is None
            else gradient
        )
        model.value.add_gradient(
            weights.value, model.value.events(batch["text"]), gradient
        )
    if gradient is not None:
        gradient = gradient.astype(np.float32).ravel()
        shards = pack_binary(
            gradient,
            sizes_to_offsets(
                [len(part) for part in np.array_split(gradient, _NUM_GRADIENT_SHARDS)]
            ),
        )
        yield pa.record_batch({"shard": np.arange(len(shards)), "sums": shards})


def _sum_gradient_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each gradient shard across tasks incrementally, so memory use does not grow with the task count."""
    totals = {}
    for batch in batches:
        values, offsets = unpack_binary(batch["sums"], np.float32)
        for shard, gradient in zip(
            column(batch, "shard"), np.split(values, offsets[1:-1])
        ):
            totals[shard] = totals.get(shard, 0) + gradient.astype(float)
    for shard, total in totals.items():
        yield pa.record_batch(
            {"shard": [shard], "sums": [total.astype(np.float32).tobytes()]}
        )


def train_weights(
    texts: DataFrame,
    num_tokens: int,
    model: Broadcast,
    optimizer: AdaptiveOptimizer,
    batches: int,
    work: Workspace,
) -> np.ndarray:
    """Run one epoch of synchronous gradient descent over ``texts``, which contain about ``num_tokens`` tokens.

    Texts are hashed by id into ``batches`` mini-batches. All tasks process a batch with the same
    weights, and their gradients are summed into a single update. The texts are first written
    partitioned by batch, without a shuffle, so that each step reads only its own partition.
    """
    spark = texts.sparkSession
    path = new_table_path(texts.sparkSession, work.folder)
    batched_df = texts.select(
        "text", pmod(xxhash64("doc_id"), lit(batches)).alias("batch")
    )
    batched_df.write.partitionBy("batch").parquet(path)
    batched_df = spark.read.schema(batched_df.schema).parquet(path)
    num_tasks = max(
        num_tokens // (batches * _TOKENS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    for batch_idx in range(batches):
        batch_df = (
            batched_df.filter(col("batch") == batch_idx)
            .select("text")
            .coalesce(num_tasks)
        )
        with shared(spark, optimizer.weights) as weights:
            shards = batch_df.mapInArrow(
                partial(_compute_task_gradient, model=model, weights=weights),
                "shard long, sums binary",
            )
            gradient = (
                shards.repartition("shard")
                .mapInArrow(_sum_gradient_shards, shards.schema)
                .toArrow()
                .sort_by("shard")
            )
        if gradient.num_rows:
            optimizer.step(unpack_binary(gradient["sums"], np.float32)[0])
    return optimizer.weights


def _compute_partial_scores(
    batches: Iterable[pa.RecordBatch], model: Broadcast, weights: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Score the leaves and the broadcast words. Other words count as unknown unless the vocabulary join matches them."""
    for batch in _slice_batches(batches):
        events = model.value.events(batch["text"])
        doc_idx = sizes_to_run_ids(events.counts)
        is_known = events.ranks >= 0
        log_leaves = (
            model.value.leaf_log_probabilities(weights.value, events)
            - model.value.log_masses[events.leaves]
        )
        totals = {
            "n_tokens": events.counts,
            "n_known": np.bincount(doc_idx[is_known], minlength=len(events.counts)),
            "log_counts": np.bincount(
                doc_idx, np.log1p(model.value.counts[events.ranks] / SMOOTHING)
            ),
            "log_leaves": np.bincount(doc_idx, log_leaves),
        }
        yield requests(
            column(batch, "doc_id"), totals, doc_idx[~is_known], events.keys[~is_known]
        )


def score_language(
    docs: DataFrame,
    training: DataFrame,
    layout: ModelLayout = ModelLayout(),
    batches: int = 12,
    rate: float = 1.2,
    head_words: int = 1 << 19,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each ``doc_id``.

    Tokens are words, with A-Z lowercased, plus an end token. Every token in ``training`` is counted
    and used in one of ``batches`` gradient steps. ``score`` is the text's log10 probability under the
    model, and ``base_score`` under a unigram model with add-0.1 smoothing that includes an unknown
    word. The vocabulary stays distributed. Its ``head_words`` most frequent words are broadcast and
    get their own output classes; a rarer word shares the class of its neighbor in spelling order, in
    proportion to its count. Input partitioning and row order affect ``score`` only through rounding.

    A null or wordless text has only the end token, and long texts are not truncated. Rows with the same
    id are scored as parts of one document. With no training text, all tokens are unknown. Other columns
    are ignored, and empty input produces empty output.
    """
    if batches < 1:
        raise ValueError("training needs at least one batch")
    spark = docs.sparkSession
    training = select_texts(training)
    with steps(spark, "language-scores") as work:
        vocabulary = work.save(build_vocabulary(training))
        num_tokens, vocab_size = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        with shared(spark, build_model(vocabulary, layout, head_words)) as model:
            trained_weights = train_weights(
                training,
                num_tokens,
                model,
                AdaptiveOptimizer(layout, rate),
                batches,
                work,
            )
            with shared(spark, trained_weights) as weights:
                score_batches = partial(
                    _compute_partial_scores, model=model, weights=weights
                )
                requests_df = select_texts(docs).mapInArrow(
                    score_batches,
                    f"doc_id long, key long, wanted boolean, {_TOTALS_SCHEMA}",
                )
                lookup_df = vocabulary.select(
                    "key",
                    lit(1).alias("n_known"),
                    log1p(col("count") / SMOOTHING).alias("log_counts"),
                )
                return save(
                    _compute_final_scores(
                        sum_lookup_values(requests_df, lookup_df),
                        num_tokens,
                        vocab_size,
                    )
                )


def _compute_final_scores(
    totals: DataFrame, num_tokens: int, vocab_size: int
) -> DataFrame:
    log_counts = col("log_counts") + col("n_tokens") * math.log(SMOOTHING)
    log_total = math.log(num_tokens + SMOOTHING * (vocab_size + 1))
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(num_tokens).cast("long").alias("train_tokens"),
        ((log_counts - col("n_tokens") * log_total) / math.log(10)).alias("base_score"),
        ((log_counts + col("log_leaves")) / math.log(10)).alias("score"),
    )
