"""Compare each document with the next one in id order, shuffling the texts only once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lead,
    lit,
    spark_partition_id,
    when,
)

from firmatlas.llm.corpus import steps, select_texts
from firmatlas.session import parallelism
from firmatlas.sources.workspace import save

_PAIRS_SCHEMA = (
    "doc_id long, text string, range int, next_text string, first_text string"
)


def _pair_with_next(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``next_text`` to each row of a sorted partition. The last row gets the partition's ``first_text`` instead."""
    last_row = first_text = None
    for batch in batches:
        rows = batch if last_row is None else pa.concat_batches([last_row, batch])
        first_text = rows["text"].take([0]) if first_text is None else first_text
        paired = rows.slice(0, len(rows) - 1)
        last_row = rows.take([len(rows) - 1])
        yield paired.append_column("next_text", rows["text"][1:]).append_column(
            "first_text", pa.nulls(len(paired), first_text.type)
        )
    if last_row is not None:
        yield last_row.append_column(
            "next_text", pa.nulls(1, first_text.type)
        ).append_column("first_text", first_text)


def compare_with_next(
    docs: DataFrame,
    measure: Callable[[DataFrame], DataFrame],
    documents_per_task: int = 10_000,
) -> DataFrame:
    """Return ``doc_id`` and the columns that ``measure`` computes row-wise from ``text`` and ``next_text``.

    Documents are ordered by id, which may have any magnitude or sign; the last wraps around to the
    first. They are range-partitioned, sorted and paired in a streaming pass. Only each partition's
    first and last texts are stored, to pair its last document with the first of the next partition.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same id are
    ordered by text, and rows with a null id are dropped. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    num_partitions = max(
        math.ceil(texts.count() / documents_per_task), parallelism(spark)
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    with steps(spark, "neighbours") as work:
        pairs = sorted_texts.withColumn("range", spark_partition_id()).mapInArrow(
            _pair_with_next, _PAIRS_SCHEMA
        )
        pairs = pairs.withColumn(
            "last_text", when(col("next_text").isNull(), col("text"))
        )
        metrics = work.save(measure(pairs).drop("text", "next_text"))

        # The global window is small: it holds only one id per range partition.
        last_rows = metrics.filter("first_text IS NOT NULL")
        window = Window.partitionBy(lit(0)).orderBy("range")
        next_partition = coalesce(
            lead("range").over(window), first("range").over(window)
        )
        boundary_pairs = last_rows.selectExpr("doc_id", "last_text AS text", "range")
        boundary_pairs = boundary_pairs.join(
            last_rows.select("range", next_partition.alias("following")), "range"
        )
        boundary_pairs = boundary_pairs.join(
            last_rows.selectExpr("range AS following", "first_text AS next_text"),
            "following",
        )
        interior_metrics = metrics.filter("first_text IS NULL").drop(
            "range", "first_text", "last_text"
        )
        return save(
            interior_metrics.unionByName(
                measure(boundary_pairs).select(*interior_metrics.columns)
            )
        )
