"""Incrementally ingest new archives on each scheduled run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from firmatlas.plans.ingest.loader import load_new_archives, count_stored_rows
from firmatlas.sources.feeds import SOURCE_ARCHIVES
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.landing import stream_landed_files
from firmatlas.sources.load_log import LoadLog, archive_histories
from firmatlas.sources.registry import list_snapshot_periods
from firmatlas.sources.site import (
    ARCHIVE_KEY,
    downloads_from_files,
    downloads_from_responses,
    with_dataset,
)
from firmatlas.sources.workspace import workspace
from firmatlas.streaming.runner import has_uncommitted_batch, run_available_now


def get_warehouse_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the counts of loaded archives, failed archives and stored rows per dataset and month."""
    outcomes = LoadLog(spark, warehouse).state().filter("event IN ('loaded', 'failed')")
    archives = with_dataset(
        outcomes.groupBy(*ARCHIVE_KEY).agg(
            bool_or(col("event") == "loaded").alias("loaded")
        )
    )
    key = ["dataset", "year", "month"]
    archive_counts = archives.groupBy(*key).agg(
        count_if("loaded").alias("archives_loaded"),
        count_if(~col("loaded")).alias("archives_failed"),
    )
    row_counts = (
        count_stored_rows(spark, warehouse)
        .groupBy(*key)
        .agg(F.sum("row_count").alias("row_count"))
    )
    return archive_counts.join(row_counts, key, "left").fillna({"row_count": 0})


def scheduled_incremental_ingest(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load the archives added to ``source_archives`` since the last run, and return the status of all months.

    A late-arriving shard is added to its month, an invalid archive does not block the others, and a
    replayed micro-batch skips or overwrites the data it already wrote.
    """
    warehouse = warehouse or new_folder_path(spark, "warehouse")
    downloads = downloads_from_responses(
        SOURCE_ARCHIVES.stream(spark, source, files_per_batch)
    )
    checkpoint_path = f"{warehouse}/_progress/{SOURCE_ARCHIVES.name}"
    run_available_now(
        downloads, lambda batch, _: load_new_archives(batch, warehouse), checkpoint_path
    )
    return get_warehouse_status(spark, warehouse)


def ingest_landed_archives(
    spark: SparkSession, landing: str, warehouse: str
) -> DataFrame:
    """Load new ZIP files from ``<landing>/<yyyy>-<MM>/``, and return the status of all months.

    The stream contains only file paths. Unchanged month directories are skipped without being listed.
    A month with a failed archive is rescanned on every run, since a valid file may have overwritten it.
    """

    def process_batch(files: DataFrame, _: int) -> None:
        # Materialize the listing once, so files that arrive mid-batch are deferred to the next batch.
        with workspace(spark, "listing") as scratch:
            load_new_archives(downloads_from_files(scratch.save(files)), warehouse)

    checkpoint_path = f"{warehouse}/_progress/month_folders"
    # A Python data source yields one batch per run, so replaying an uncommitted batch requires an extra run.
    for _ in range(1 + has_uncommitted_batch(spark, checkpoint_path)):
        failed_periods = list_snapshot_periods(
            archive_histories(LoadLog(spark, warehouse).state()).filter(
                "tried AND NOT loaded"
            )
        )
        run_available_now(
            stream_landed_files(spark, landing, failed_periods),
            process_batch,
            checkpoint_path,
        )
    return get_warehouse_status(spark, warehouse)
