"""Append-only log of probes and loads, and the source of truth for which archives have been loaded."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources import folders
from firmatlas.sources.feeds import LOAD_LOG
from firmatlas.sources.site import ARCHIVE_KEY
from firmatlas.sources.tables import read_table

# HTTP statuses from probing a month folder that indicate the month is published.
PUBLISHED_STATUSES = (200, 301)

# A summary is written whenever this many files have been appended since the last one.
FILES_PER_SUMMARY = 32

_ENTRY_SCHEMA = f"{LOAD_LOG.schema}, row_count bigint"
_DETAIL_COLUMN_TYPES = {
    "archive_name": "string",
    "http_status": "int",
    "seconds": "double",
    "error": "string",
    "row_count": "bigint",
}


class LoadLog:
    """A warehouse's load log, with the columns of the ``load_log`` feed plus ``row_count``.

    Every run appends files, which are never modified or deleted. The log is periodically compacted
    into numbered summaries so that planning does not have to read every file. Each log file name is
    prefixed with the version of the preceding summary. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        files_per_summary: int = FILES_PER_SUMMARY,
    ) -> None:
        self.spark = spark
        self.path = f"{warehouse}/{LOAD_LOG.name}.parquet"
        self.summaries = f"{warehouse}/_{LOAD_LOG.name}_summaries"
        self.files_per_summary = files_per_summary

    def read(self) -> DataFrame:
        """Read the full log history."""
        return read_table(self.spark, self.path, _ENTRY_SCHEMA)

    def _last_summary(self) -> int:
        return max(
            map(int, folders.list_names(self.spark, self.summaries, "[0-9]*")),
            default=0,
        )

    def _files_after(self, summary_version: int) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in folders.list_names(
                self.spark, self.path, f"{summary_version}-*"
            )
        ]

    def state(self) -> DataFrame:
        """Read the latest summary and all later entries, scanning a bounded number of files.

        For the queries in this module, the result is equivalent to the full log. The summary keeps only
        the latest entry per archive and event, with ``earlier`` counting the entries it supersedes.
        """
        summary_version = self._last_summary()
        if not summary_version:
            return self.read().withColumn("earlier", lit(None).cast("long"))
        paths = [
            f"{self.summaries}/{summary_version}",
            *self._files_after(summary_version),
        ]
        return self.spark.read.schema(f"{_ENTRY_SCHEMA}, earlier bigint").parquet(
            *paths
        )

    def summarise(self) -> None:
        """Compact the current state into a new summary, which becomes visible only once fully written."""
        entries = self.state()
        key_columns = [*ARCHIVE_KEY, "event"]
        detail_columns = [
            name
            for name in entries.columns
            if name not in (*key_columns, "logged_at", "entry_id", "earlier")
        ]
        compacted = entries.groupBy(*key_columns).agg(
            F.max(struct("logged_at", "entry_id", *detail_columns)).alias("last"),
            expr("count(DISTINCT entry_id) - 1 + coalesce(sum(earlier), 0) AS earlier"),
        )
        with folders.scratch_folder(
            self.spark, "_summary", self.summaries
        ) as staging_path:
            compacted.select(*key_columns, "last.*", "earlier").write.parquet(
                staging_path
            )
            folders.move(
                self.spark, staging_path, f"{self.summaries}/{self._last_summary() + 1}"
            )

    def append(self, entries: DataFrame, event: Column) -> None:
        """Append one ``event`` per row, filling missing detail columns with null."""
        input_columns = set(entries.columns)
        detail_exprs = (
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in _DETAIL_COLUMN_TYPES.items()
        )
        events = entries.withColumn("event", event).selectExpr(
            "year", "month", "event", *detail_exprs
        )
        audit_columns = {
            "entry_id": xxhash64(lit(uuid.uuid4().hex), *events.columns),
            "logged_at": lit(datetime.now(UTC)),
        }
        summary_version = self._last_summary()
        with folders.scratch_folder(self.spark, "_entries", self.path) as staging_path:
            events.withColumns(audit_columns).hint("rebalance").write.parquet(
                staging_path
            )
            files = folders.list_names(self.spark, staging_path, "*.parquet")
            folders.move_all(
                self.spark, files, staging_path, self.path, prefix=f"{summary_version}-"
            )
        if len(self._files_after(summary_version)) >= self.files_per_summary:
            self.summarise()


def read_combined_log_state(spark: SparkSession, *roots: str | None) -> DataFrame:
    """Union the ``state`` of the logs under ``roots``, reading each distinct location once."""
    unique_roots = dict.fromkeys(
        folders.qualify_path(spark, root) for root in roots if root
    )
    return union_by_name(LoadLog(spark, root).state() for root in unique_roots)


def latest(column_name: str) -> Column:
    """Aggregate to the column's value in each group's latest entry, ordered by ``logged_at``, then ``entry_id``."""
    return F.max(struct("logged_at", "entry_id", column_name))[column_name]


def published_months(log: DataFrame) -> DataFrame:
    """Return the months that are published according to their latest probe, which excludes withdrawn months."""
    probes = log.filter(col("event") == "probe").groupBy("year", "month")
    latest_statuses = probes.agg(latest("http_status").alias("http_status"))
    return latest_statuses.filter(col("http_status").isin(*PUBLISHED_STATUSES)).drop(
        "http_status"
    )


def loaded_archives(log: DataFrame) -> DataFrame:
    """Return the archives with a ``loaded`` entry. Stored rows alone never mark an archive as loaded."""
    return log.filter(col("event") == "loaded").select(*ARCHIVE_KEY).distinct()


def filter_published_months(archives: DataFrame, log: DataFrame) -> DataFrame:
    return skew_safe_join(archives, published_months(log), ["year", "month"], "semi")


def exclude_loaded_archives(archives: DataFrame, log: DataFrame) -> DataFrame:
    return skew_safe_join(archives, loaded_archives(log), ARCHIVE_KEY, "anti")


def archive_histories(log: DataFrame) -> DataFrame:
    """Return each archive's ``attempts`` count, ``last_event``, and ``tried`` and ``loaded`` flags."""
    event = col("event")
    earlier_count = col("earlier") if "earlier" in log.columns else lit(0)
    compacted_attempts = coalesce(
        F.sum(when(event == "started", earlier_count)), lit(0)
    )
    return log.groupBy(*ARCHIVE_KEY).agg(
        (
            count_distinct(when(event == "started", col("entry_id")))
            + compacted_attempts
        ).alias("attempts"),
        latest("event").alias("last_event"),
        bool_or(event.isin("started", "failed")).alias("tried"),
        bool_or(event == "loaded").alias("loaded"),
    )
