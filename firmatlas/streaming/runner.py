"""Helpers for running available-now streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, unix_micros

from firmatlas.sources import folders
from firmatlas.sources.tables import read_table, write_partitions


def run_available_now(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> None:
    """Call ``process_batch`` on each micro-batch available since the last checkpoint, then stop."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def has_uncommitted_batch(spark: SparkSession, checkpoint_path: str) -> bool:
    """Return whether the last run stopped after planning a micro-batch but before committing it."""
    last_planned_id, last_committed_id = (
        max(
            map(
                int,
                filter(
                    str.isdecimal,
                    folders.list_names(spark, f"{checkpoint_path}/{log_name}"),
                ),
            ),
            default=-1,
        )
        for log_name in ("offsets", "commits")
    )
    return last_planned_id > last_committed_id


def write_batch_and_read_partitions(
    batch: DataFrame,
    batch_id: int,
    path: str,
    partition_col: str,
    hour_col: str | None = None,
) -> DataFrame:
    """Write a micro-batch and return all stored rows in the affected partitions.

    A replayed batch overwrites its own directories. ``partition_col`` is a day or a month, so the list of
    affected values stays small. If ``hour_col`` names a timestamp column, the result is also filtered to
    that column's values in the batch.
    """
    observation = Observation()
    batch_with_id = batch.withColumn("batch_id", lit(batch_id)).hint(
        "rebalance", partition_col
    )
    # Unlike timestamps, epoch microseconds round-trip through Python without daylight saving time ambiguity.
    filter_cols = {"partitions": col(partition_col)} | (
        {"hours": unix_micros(hour_col)} if hour_col else {}
    )
    metrics = (collect_set(column).alias(name) for name, column in filter_cols.items())
    write_partitions(
        batch_with_id.observe(observation, *metrics), path, [partition_col, "batch_id"]
    )
    stored_rows = read_table(batch.sparkSession, path, batch.schema)
    for name, column in filter_cols.items():
        stored_rows = stored_rows.filter(column.isin(observation.get[name]))
    return stored_rows
