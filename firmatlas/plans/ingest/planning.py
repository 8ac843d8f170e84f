"""Load planning and reporting: archive manifests, pending loads, downloads and run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    month,
    octet_length,
    struct,
    when,
    year,
)

from firmatlas.functions.periods import to_local_date, shift_month
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.feeds import LOAD_LOG, SOURCE_ARCHIVES
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.load_log import (
    archive_histories,
    filter_published_months,
    read_combined_log_state,
)
from firmatlas.sources.site import (
    ARCHIVE_KEY,
    archive_path_column,
    below,
    build_expected_archives,
    download_archives,
    downloads_from_responses,
    with_dataset,
)

BASE_URL = "https://registry.example/dados"
SCHEDULE_ZONE = "America/Sao_Paulo"


def archive_manifest(
    spark: SparkSession, source: str, base_url: str = BASE_URL
) -> DataFrame:
    """Return the URL of every expected archive for each known month, and whether the site lists it.

    The expected archives are one per dataset, plus any additional shards that the site lists.
    """
    listed = SOURCE_ARCHIVES.read(spark, source).select(*ARCHIVE_KEY)
    months = (
        union_by_name([listed, LOAD_LOG.read(spark, source)])
        .select("year", "month")
        .distinct()
    )
    archives = union_by_name(
        [
            build_expected_archives(months).withColumn("listed", lit(False)),
            listed.withColumn("listed", lit(True)),
        ]
    )
    manifest = with_dataset(
        archives.groupBy(*ARCHIVE_KEY).agg(bool_or("listed").alias("listed"))
    )
    return manifest.select(
        *ARCHIVE_KEY,
        "dataset",
        below(base_url, archive_path_column()).alias("url"),
        "listed",
    )


def available_loads(
    spark: SparkSession, source: str, base_url: str = BASE_URL
) -> DataFrame:
    """Return the manifest filtered to months that are published according to their latest probe."""
    return filter_published_months(
        archive_manifest(spark, source, base_url), LOAD_LOG.read(spark, source)
    )


def pending_loads(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the archives the next run would load: those in published months with no ``loaded`` entry.

    Each archive's size comes from its latest response. The load logs in both ``source`` and ``warehouse``
    are checked. If a log has a summary, only the summary and the files written after it are read.
    """
    log_state = read_combined_log_state(spark, source, warehouse)
    latest_size = F.max(
        struct(
            "published_at",
            "archive_id",
            octet_length("content").cast("long").alias("size"),
        )
    )["size"]
    archives = with_dataset(
        SOURCE_ARCHIVES.read(spark, source)
        .groupBy(*ARCHIVE_KEY)
        .agg(latest_size.alias("size_bytes"))
    )
    archives = skew_safe_join(
        filter_published_months(archives, log_state),
        archive_histories(log_state),
        ARCHIVE_KEY,
    )
    return archives.filter("loaded IS NOT TRUE").selectExpr(
        *ARCHIVE_KEY,
        "dataset",
        "coalesce(attempts, 0) AS attempts",
        "last_event",
        "size_bytes",
    )


def fetch_archives(
    spark: SparkSession, source: str, landing_dir: str | None = None
) -> DataFrame:
    """Download every available archive to the landing directory and report each landed file's size and checksum."""
    downloads = downloads_from_responses(SOURCE_ARCHIVES.read(spark, source))
    download_results = download_archives(
        downloads, landing_dir or new_folder_path(spark, "landing")
    )
    status = expr("if(error IS NULL, 'fetched', 'failed') AS status")
    return download_results.select(
        *ARCHIVE_KEY,
        archive_path_column().alias("path"),
        status,
        "size_bytes",
        "sha256",
    )


def schedule_periods(
    spark: SparkSession, source: str, time_zone: str = SCHEDULE_ZONE
) -> DataFrame:
    """Return the initial and monthly load periods and the next run date for each day with log entries.

    An initial load targets the month before the run date; a monthly load targets the run date's month.
    """
    entries_by_day = LOAD_LOG.read(spark, source).groupBy(
        to_local_date("logged_at", time_zone).alias("run_day")
    )
    previous_month = shift_month("run_day", -1)
    return entries_by_day.agg(count_distinct("entry_id").alias("entries")).select(
        "run_day",
        year(previous_month).alias("previous_year"),
        month(previous_month).alias("previous_month"),
        year("run_day").alias("current_year"),
        month("run_day").alias("current_month"),
        shift_month("run_day", 1).alias("next_run"),
        "entries",
    )


def load_log_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarize load outcomes and durations per dataset and month, after deduplicating log entries."""
    events = ("started", "loaded", "failed", "skipped")
    entries = with_dataset(LOAD_LOG.read(spark, source).filter("event != 'probe'"))
    entries = entries.select(
        "entry_id", "dataset", *ARCHIVE_KEY, "event", "seconds", "logged_at"
    ).distinct()
    load_seconds = when(col("event") == "loaded", col("seconds"))
    archive_stats = entries.groupBy("dataset", *ARCHIVE_KEY).agg(
        *(count_if(col("event") == event).alias(event) for event in events),
        F.sum(load_seconds).alias("total_seconds"),
        F.max(load_seconds).alias("max_seconds"),
        F.max("logged_at").alias("last_entry_at"),
    )
    return archive_stats.groupBy("dataset", "year", "month").agg(
        count("*").alias("archives"),
        count_if(col("loaded") == 0).alias("unfinished_archives"),
        *(F.sum(name).alias(name) for name in (*events, "total_seconds")),
        *(F.max(name).alias(name) for name in ("max_seconds", "last_entry_at")),
    )
