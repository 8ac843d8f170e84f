"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from firmatlas.llm.arrays import (
    column,
    sizes_to_offsets,
    sizes_to_run_ids,
    pack_binary,
    ranges,
    slice_text_batches,
)
from firmatlas.llm.corpus import (
    broadcast,
    alias_passthrough_columns,
    create_small_df,
    steps,
    select_texts,
)
from firmatlas.llm.patterns import plan_sequences
from firmatlas.llm.tokenizing import Encoder, default_tokenizer_path
from firmatlas.llm.words import pad_sequences
from firmatlas.sources.workspace import save

_SLOT_TYPE = pa.struct(
    dict.fromkeys(("first", "past", "copies", "sequence", "offset"), pa.int64())
)


def _tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 4 << 20):
        ids, token_counts = encoder.value.encode(batch["text"])
        ids, doc_starts = pad_sequences(ids, token_counts, 0, 1, end_id)
        piece_counts = token_counts // max_tokens + 1
        row_indices = sizes_to_run_ids(piece_counts)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.where(
            piece_indices == 0, token_counts[row_indices] % max_tokens + 1, max_tokens
        )
        offsets = sizes_to_offsets(lengths)
        columns = [
            column(batch, "doc_id")[row_indices],
            piece_indices.astype(np.int32),
            offsets[:-1] - doc_starts[row_indices],
            lengths,
        ]
        yield pa.record_batch(
            [*columns, pack_binary(ids, offsets)],
            ["doc_id", "piece", "start", "length", "ids"],
        )


def chunk_documents(
    docs: DataFrame,
    max_tokens: int = 1024,
    end_id: int = 2,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer than
    ``max_tokens`` are split; the first piece holds the remainder and all others are full. ``ids``
    holds little-endian unsigned 32-bit integers. ``tokenizer`` is the path to a ``tokenizers``
    file and defaults to the byte-level one in ``$TOKENIZER_DIR``.

    A null or empty text yields only ``end_id``. Long texts are not truncated, and duplicate rows
    yield duplicate pieces. Other columns are ignored, and empty input produces empty output.
    """
    encoder = broadcast(
        docs.sparkSession, Encoder(tokenizer or default_tokenizer_path())
    )
    chunk_fn = partial(
        _tokenize_and_chunk, encoder=encoder, max_tokens=max_tokens, end_id=end_id
    )
    return select_texts(docs).mapInArrow(
        chunk_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_slot_table(spark: SparkSession, histogram: np.ndarray) -> DataFrame:
    """Build a per-``length`` lookup table mapping rank ranges to a slot in consecutive sequences of one pattern."""
    slots, sequence_id = defaultdict(list), 0
    for pattern, count in plan_sequences(histogram).items():
        offset = 0
        for length, copies in Counter(pattern).items():
            first_rank = slots[length][-1][1] if slots[length] else 0
            slots[length].append(
                (first_rank, first_rank + count * copies, copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += count
    return create_small_df(
        spark,
        length=pa.array(list(slots), pa.int64()),
        lanes=pa.array([isqrt(int(histogram[length])) for length in slots], pa.int64()),
        slots=pa.array(list(slots.values()), pa.list_(_SLOT_TYPE)),
    )


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    The input needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``max_tokens``; any other length
    raises an error. All columns pass through, except that existing ``sequence_id`` and ``offset``
    columns are replaced. Pieces of equal length are interchangeable, so the plan is computed from
    the length histogram alone, in time cubic in ``max_tokens``. Each piece is then assigned a slot
    by its rank among pieces of the same length. To avoid skew on common lengths, the n pieces of
    a length are ranked in sqrt(n) salted partitions (``lane``).

    Duplicate rows get separate slots, and empty input produces empty output.
    """
    spark = pieces.sparkSession
    aliased_cols, restored_cols = alias_passthrough_columns(
        pieces, ("sequence_id", "offset")
    )
    with steps(spark, "packing") as work:
        rows = work.save(
            pieces.select("doc_id", "piece", col("length").cast("long"), *aliased_cols)
        )
        is_valid_length = col("length").between(1, max_tokens)
        histogram = np.zeros(max_tokens + 1, np.int64)
        for length, count in (
            rows.groupBy(when(is_valid_length, col("length")).otherwise(0))
            .count()
            .collect()
        ):
            histogram[length] = count
        if histogram[0]:
            raise ValueError(
                f"{histogram[0]} pieces have no length from 1 to {max_tokens}"
            )

        # The slot table has at most one row per length, so it is safe to broadcast.
        slot_table = _build_slot_table(spark, histogram)
        rows = rows.join(F.broadcast(slot_table.select("length", "lanes")), "length")
        rows = rows.withColumn("lane", pmod(xxhash64("doc_id", "piece"), "lanes"))
        rank_offset = F.sum("count").over(
            Window.partitionBy("length").orderBy("lane")
        ) - col("count")
        rank_offsets = (
            rows.groupBy("length", "lane")
            .count()
            .select("length", "lane", rank_offset.alias("before"))
        )
        local_rank = row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
        )
        rows = rows.join(rank_offsets, ["length", "lane"]).withColumn(
            "rank", col("before") + local_rank - 1
        )

        rows = rows.join(F.broadcast(slot_table.select("length", "slots")), "length")
        rows = rows.withColumn(
            "slot",
            expr("filter(slots, slot -> slot.first <= rank AND rank < slot.past)[0]"),
        )
        sequence_id = expr("slot.sequence + (rank - slot.first) DIV slot.copies").alias(
            "sequence_id"
        )
        offset = expr("slot.offset + (rank - slot.first) % slot.copies * length").alias(
            "offset"
        )
        packed = save(
            rows.select(
                *(f"_carried_{i}" for i in range(len(aliased_cols))),
                sequence_id,
                offset,
            )
        )
        return packed.select(*restored_cols, "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its pieces' ``ids``, ``doc_ids`` and ``lengths`` in offset order."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
