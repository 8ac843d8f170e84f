"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Collection, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.workspace import Workspace, workspace

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: they contain full texts and are held off-heap by both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20),
}


def read(spark: SparkSession, directory: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{table}.parquet")


def quoted(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_passthrough_columns(
    df: DataFrame, excluded: Collection[str]
) -> tuple[list[Column], list[Column]]:
    """Return expressions that alias all but the ``excluded`` columns to collision-free names, and that restore them."""
    names = [name for name in df.columns if name.lower() not in excluded]
    aliased = [
        quoted(name).alias(f"_carried_{index}") for index, name in enumerate(names)
    ]
    return aliased, [
        col(f"_carried_{index}").alias(name) for index, name in enumerate(names)
    ]


def deduplicate_by_id(df: DataFrame, ws: Workspace) -> DataFrame:
    """Keep the maximum value per id of ``(id, value)`` rows. Without duplicates, the values are not shuffled."""
    key, value = df.columns
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    duplicate_ids, num_duplicate_ids = ws.save_measured(duplicate_ids, count("*"))
    if not num_duplicate_ids:
        return df
    deduplicated_df = (
        skew_safe_join(df, duplicate_ids, key, "semi")
        .groupBy(key)
        .agg(F.max(value).alias(value))
    )
    return union_by_name(
        [skew_safe_join(df, duplicate_ids, key, "anti"), deduplicated_df]
    )


def select_texts(docs_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls as empty strings, dropping rows with a null id."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs_df.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def language_column(docs_df: DataFrame) -> Column:
    """Return ``lang``, or the empty string if it is null or missing, which is treated as its own language."""
    language = col("lang").cast("string") if "lang" in docs_df.columns else lit(None)
    return coalesce(language, lit("")).alias("lang")


def held_out(num_folds: int) -> Column:
    """Return a holdout flag for one in ``num_folds`` documents, using CRC32 so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0


def seeded_fraction(seed: int | str, *columns: str | Column) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) by hashing ``seed`` and ``columns``."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def sample_bounded_ids(
    sizes_df: DataFrame, max_documents: int, max_bytes: int, seed: int = 0
) -> list[int]:
    """Return the ids of a seeded sample of ``(doc_id, bytes)`` rows within both limits, or all ids if they fit."""
    sizes_df = sizes_df.filter(col("bytes") <= max_bytes)
    ranked_df = sizes_df.select(
        "doc_id", "bytes", seeded_fraction(seed, "doc_id").alias("rank")
    )
    # Pre-filter by rank to keep each task's top-k small, regardless of the number of tasks.
    candidates_df = ranked_df.filter(
        col("rank") <= (2 * max_documents + 100) / max(sizes_df.count(), 1)
    )
    sampled_ids = []
    for row in candidates_df.orderBy("rank", "doc_id").limit(max_documents).collect():
        max_bytes -= row.bytes
        if max_bytes < 0:
            break
        sampled_ids.append(row.doc_id)
    return sampled_ids


def create_small_df(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    """Create a DataFrame from Arrow ``columns``. The caller must bound their size.

    Spark reads Arrow data inside the JVM. A list of rows would start a second pool of Python
    workers on the executors, which would then sit idle and hold memory for the rest of the job.
    """
    return spark.createDataFrame(pa.table(columns))


def create_id_df(spark: SparkSession, ids: list[int]) -> DataFrame:
    """Create a broadcast ``doc_id`` DataFrame from ``sample_bounded_ids`` output, so joins do not shuffle the texts."""
    return F.broadcast(create_small_df(spark, doc_id=pa.array(ids, pa.int64())))


@contextmanager
def steps(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Open a workspace for a job that materializes every step as a table.

    No step reads an earlier step's shuffle output, so shuffle files are cleaned up eagerly instead
    of at a later garbage collection, and the job only needs enough disk for its largest step.
    """
    original_conf = {name: spark.conf.get(name) for name in _STEP_SPARK_CONF}
    for name, value in _STEP_SPARK_CONF.items():
        spark.conf.set(name, value)
    try:
        with workspace(spark, label) as ws:
            yield ws
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class _PickledByValue:
    """Serializes a value with cloudpickle. Broadcasts use plain pickle, which would need this package on executors."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` to all executors. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy the broadcast variable when the context exits."""
    broadcast_var = broadcast(spark, value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()
