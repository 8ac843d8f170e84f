"""Stream the load log and match each load attempt with its outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lead, struct

from firmatlas.functions.periods import period
from firmatlas.operators.joins import skew_safe_join
from firmatlas.sources.feeds import LOAD_LOG
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.site import ARCHIVE_KEY
from firmatlas.sources.tables import read_table, write_partitions
from firmatlas.streaming.runner import (
    write_batch_and_read_partitions,
    run_available_now,
)

ATTEMPTS_SCHEMA = (
    "entry_id bigint, year int, month int, archive_name string, attempt int, started_at timestamp, "
    "outcome string, ended_at timestamp"
)


def pair_attempts(entries: DataFrame) -> DataFrame:
    """Return one row per ``started`` entry, with its attempt number and the outcome from the archive's next entry.

    Entries are bucketed by minute and ordered within and across buckets. This avoids skew: an archive
    stuck in a retry loop is not sorted by a single task.
    """
    entry = struct("logged_at", "entry_id", "event")
    is_start = col("event") == "started"
    entries = entries.distinct().withColumn(
        "minute", expr("unix_seconds(logged_at) div 60")
    )
    minute_key = (*ARCHIVE_KEY, "minute")

    archive_window = Window.partitionBy(*ARCHIVE_KEY).orderBy("minute")
    minute_stats = (
        entries.groupBy(*minute_key)
        .agg(count_if(is_start).alias("starts"), F.min(entry).alias("first"))
        .select(
            *minute_key,
            (F.sum("starts").over(archive_window) - col("starts")).alias(
                "earlier_starts"
            ),
            lead("first").over(archive_window).alias("next_minute"),
        )
    )
    minute_window = Window.partitionBy(*minute_key).orderBy("logged_at", "entry_id")
    ordered_entries = entries.withColumns(
        {
            "start": count_if(is_start).over(minute_window),
            "next": lead(entry).over(minute_window),
        }
    )
    start_entries = ordered_entries.filter(is_start)
    return (
        skew_safe_join(start_entries, minute_stats, minute_key)
        .withColumn("next", coalesce("next", "next_minute"))
        .selectExpr(
            "entry_id",
            *ARCHIVE_KEY,
            "int(earlier_starts + start) AS attempt",
            "logged_at AS started_at",
            "if(next.event = 'started', 'abandoned', coalesce(next.event, 'open')) AS outcome",
            "CASE WHEN next.event != 'started' THEN next.logged_at END AS ended_at",
        )
    )


def stream_load_attempts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``<output>/attempts``, marking each attempt as loaded, failed, abandoned or open.

    An outcome may arrive before its start event. Each micro-batch recomputes only the affected snapshots.
    """
    output = output or new_folder_path(spark, "attempts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        entries = write_batch_and_read_partitions(
            batch, batch_id, f"{output}/entries", "period"
        )
        write_partitions(
            pair_attempts(entries).hint("rebalance", "year", "month"),
            f"{output}/attempts",
        )

    log = LOAD_LOG.stream(spark, source, files_per_batch)
    entries = log.filter(
        "event IN ('started', 'loaded', 'failed') AND archive_name IS NOT NULL"
    )
    entries = entries.select(
        "entry_id", "logged_at", *ARCHIVE_KEY, "event", period().alias("period")
    )
    run_available_now(entries, process_batch, f"{output}/_progress")
    return read_table(spark, f"{output}/attempts", ATTEMPTS_SCHEMA)
