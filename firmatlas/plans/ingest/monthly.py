"""Monthly ingestion from recorded HTTP responses or a live site, and recovery of interrupted loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull, lit

from firmatlas.catalog import DATASETS, Dataset
from firmatlas.functions.periods import validate_year_month
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.plans.ingest.loader import (
    load_archives,
    load_new_archives,
    count_stored_rows,
)
from firmatlas.sources import transfers
from firmatlas.sources.discovery import (
    SHARD_SEARCH_WINDOW,
    discover_archives,
    make_http_probe,
    make_replay_probe,
)
from firmatlas.sources.feeds import SOURCE_ARCHIVES
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.load_log import (
    PUBLISHED_STATUSES,
    LoadLog,
    archive_histories,
    latest,
    loaded_archives,
    read_combined_log_state,
    published_months,
)
from firmatlas.sources.registry import snapshot_filter
from firmatlas.sources.site import (
    ARCHIVE_KEY,
    build_expected_archives,
    get_latest_responses,
    list_remote_archives,
    probe_months,
    downloads_from_responses,
    downloads_from_urls,
    with_dataset,
)
from firmatlas.sources.tables import with_period_columns
from firmatlas.sources.transfers import Opener, Retries, StatusOf
from firmatlas.sources.workspace import leaves_only_its_result, save, save_measured

logger = logging.getLogger(__name__)

# These HTTP statuses mean the directory listing is denied; its files may still be accessible.
_ACCESS_DENIED_STATUSES = (401, 403, 405)
_REPORT_COLUMNS = (*ARCHIVE_KEY, "dataset", "status", "row_count", "error")


def _load_published(
    archives: DataFrame,
    downloads: DataFrame,
    log_state: DataFrame,
    warehouse: str,
    datasets: Sequence[Dataset] = DATASETS,
    opener: Opener = transfers.open_url,
    retries: Retries = Retries(),
) -> DataFrame:
    """Load the archives that ``log_state`` shows as published but not loaded, and report every archive's status."""
    archives = with_dataset(archives.select("archive_id", *ARCHIVE_KEY), datasets)
    archives = skew_safe_join(
        archives,
        published_months(log_state).withColumn("published", lit(True)),
        ["year", "month"],
    )
    archives = skew_safe_join(
        archives, loaded_archives(log_state).withColumn("done", lit(True)), ARCHIVE_KEY
    )
    status = expr(
        "CASE WHEN published IS NULL THEN 'unavailable' WHEN done THEN 'skipped' END"
    )
    load_plan, pending_count = save_measured(
        archives.withColumn("status", status), count_if(isnull("status"))
    )

    excluded = load_plan.filter(col("status").isNotNull())
    LoadLog(downloads.sparkSession, warehouse).append(excluded, col("status"))
    if not pending_count:
        return excluded.selectExpr(
            *_REPORT_COLUMNS[:-2], "bigint(NULL) AS row_count", "string(NULL) AS error"
        )
    pending = skew_safe_join(
        downloads,
        load_plan.filter(col("status").isNull()).select("archive_id"),
        "archive_id",
        "semi",
    )
    load_results = load_archives(
        pending, warehouse, datasets, land=True, opener=opener, retries=retries
    )
    return union_by_name([load_results, excluded]).select(*_REPORT_COLUMNS)


def _read_responses(
    spark: SparkSession, source: str, year: int | str | None, month: int | str | None
) -> DataFrame:
    responses = SOURCE_ARCHIVES.read(spark, source)
    return (
        responses
        if year is None and month is None
        else responses.filter(snapshot_filter(*validate_year_month(year, month)))
    )


def load_recorded_responses(
    responses: DataFrame, log_state: DataFrame, warehouse: str
) -> DataFrame:
    """Run the monthly load from recorded HTTP responses, using the latest response for each archive."""
    return _load_published(
        get_latest_responses(responses),
        downloads_from_responses(responses),
        log_state,
        warehouse,
    )


@leaves_only_its_result
def monthly_snapshot_ingest(
    spark: SparkSession,
    source: str,
    year: int | str | None = None,
    month: int | str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load all nine datasets for one month, or for every available month if none is given.

    Each archive is reported as ``unavailable`` (month not published), ``skipped`` (already loaded),
    ``failed`` or ``loaded``. The load logs in both ``source`` and the warehouse are checked,
    so a rerun only retries the failures.
    """
    warehouse = warehouse or new_folder_path(spark, "warehouse")
    return load_recorded_responses(
        _read_responses(spark, source, year, month),
        read_combined_log_state(spark, source, warehouse),
        warehouse,
    )


@leaves_only_its_result
def unlisted_site_ingest(
    spark: SparkSession,
    source: str,
    year: int | str | None = None,
    month: int | str | None = None,
    reach: int = SHARD_SEARCH_WINDOW,
    warehouse: str | None = None,
) -> DataFrame:
    """Load one month, or every recorded month, from a site without directory listings.

    Shard numbers are probed until ``reach`` consecutive shards are missing. Each probed archive is
    reported as ``absent``, ``failed``, or ``loaded`` with its stored row count. A rerun probes the
    same archives and only retries the failures. ``ingest_from_site`` uses the same discovery
    against a live site.
    """
    warehouse = warehouse or new_folder_path(spark, "warehouse")
    responses = _read_responses(spark, source, year, month)
    months = (
        responses.select("year", "month").distinct()
        if year is None
        else with_period_columns(spark.range(1), year, month)
    )
    probed = discover_archives(months, make_replay_probe(responses), reach=reach)
    found_ids = save(
        skew_safe_join(
            get_latest_responses(responses), probed.filter("found"), ARCHIVE_KEY, "semi"
        ).select("archive_id")
    )
    load_new_archives(
        skew_safe_join(
            downloads_from_responses(responses), found_ids, "archive_id", "semi"
        ),
        warehouse,
    )

    loaded = (
        LoadLog(spark, warehouse)
        .state()
        .filter("event = 'loaded'")
        .groupBy(*ARCHIVE_KEY)
    )
    loaded = loaded.agg(
        lit("loaded").alias("status"), latest("row_count").alias("logged_rows")
    )
    loaded = skew_safe_join(
        loaded, count_stored_rows(spark, warehouse).drop("dataset"), ARCHIVE_KEY
    )
    # Fall back to the logged row count: empty archives and those in compacted months have no directory to count.
    return skew_safe_join(probed, loaded, ARCHIVE_KEY).selectExpr(
        *ARCHIVE_KEY,
        "dataset",
        "if(found, coalesce(status, 'failed'), 'absent') AS status",
        "if(found, coalesce(row_count, logged_rows), NULL) AS row_count",
    )


@leaves_only_its_result
def ingest_from_site(
    spark: SparkSession,
    base_url: str,
    year: int | str,
    month: int | str,
    warehouse: str,
    datasets: Sequence[Dataset] = DATASETS,
    status_of: StatusOf = transfers.head_status,
    opener: Opener = transfers.open_url,
    reach: int = SHARD_SEARCH_WINDOW,
    has_folders: bool = True,
    retries: Retries = Retries(),
) -> DataFrame:
    """Probe ``<base_url>/<yyyy>-<MM>`` on a live site, then discover, download and load its archives.

    Every archive in the directory listing is included, regardless of shard number. If the listing
    is denied, fails to download or links to no archives, archive URLs are probed instead until
    ``reach`` consecutive shards are missing. The report then includes every probed archive, most of
    them ``absent``, and the month is treated as published if any is found. Set ``has_folders=False``
    for sites that return 404 for every directory, such as object stores.

    A dataset with no archives is reported as ``unavailable``. ``status_of`` and ``opener`` make the
    HTTP requests; override them to add a proxy or credentials.
    """
    months = with_period_columns(spark.range(1, numPartitions=1), year, month)
    status = (
        probe_months(months, base_url, status_of, retries).first().http_status
        if has_folders
        else None
    )
    listable_months = months.filter(lit(status in PUBLISHED_STATUSES))
    archives = with_dataset(
        save(list_remote_archives(listable_months, base_url, opener)), datasets
    ).withColumn("found", lit(True))
    if archives.isEmpty() and (
        status in PUBLISHED_STATUSES + _ACCESS_DENIED_STATUSES or not has_folders
    ):
        logger.warning(
            "%s lists no archive for %s-%s, so their addresses are tried",
            base_url,
            year,
            month,
        )
        archives = discover_archives(
            months, make_http_probe(base_url, status_of, retries), datasets, reach
        )
        if status not in PUBLISHED_STATUSES and not archives.filter("found").isEmpty():
            status = PUBLISHED_STATUSES[0]
    load_log = LoadLog(spark, warehouse)
    load_log.append(months.withColumn("http_status", lit(status)), lit("probe"))

    downloads = downloads_from_urls(archives.filter("found"), base_url)
    report = _load_published(
        downloads, downloads, load_log.state(), warehouse, datasets, opener, retries
    )
    expected = with_dataset(build_expected_archives(months, datasets), datasets)
    unavailable = skew_safe_join(
        expected, report.select("dataset"), "dataset", "anti"
    ).withColumn("status", lit("unavailable"))
    absent = skew_safe_join(
        archives.filter("NOT found"), unavailable, ARCHIVE_KEY, "anti"
    ).withColumn("status", lit("absent"))
    return union_by_name([report, unavailable, absent]).select(*_REPORT_COLUMNS)


def find_interrupted_archives(downloads: DataFrame, log_state: DataFrame) -> DataFrame:
    """Return the downloads whose load started or failed but never completed, with ``dataset`` and ``attempts``."""
    unfinished = (
        archive_histories(log_state)
        .filter("tried AND NOT loaded")
        .select(*ARCHIVE_KEY, "attempts")
    )
    return skew_safe_join(with_dataset(downloads), unfinished, ARCHIVE_KEY, "inner")


@leaves_only_its_result
def resume_loads(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Rerun interrupted loads, overwriting any partially written rows.

    Reports each interrupted archive with its previous ``attempts`` and its stored row count
    before (``leftover_rows``) and after (``row_count``) the rerun.
    """
    log_state = read_combined_log_state(spark, source, warehouse)
    downloads = downloads_from_responses(SOURCE_ARCHIVES.read(spark, source))
    join_keys = ("dataset", *ARCHIVE_KEY)

    interrupted = find_interrupted_archives(
        downloads.select("archive_id", *ARCHIVE_KEY), log_state
    )
    leftover_counts = count_stored_rows(spark, warehouse).withColumnRenamed(
        "row_count", "leftover_rows"
    )
    initial_state = save(skew_safe_join(interrupted, leftover_counts, join_keys))
    load_results = load_archives(
        skew_safe_join(
            downloads, initial_state.select("archive_id"), "archive_id", "semi"
        ),
        warehouse,
    )

    report = skew_safe_join(
        skew_safe_join(
            initial_state, load_results.select(*join_keys, "status"), join_keys
        ),
        count_stored_rows(spark, warehouse),
        join_keys,
    )
    columns = (
        *ARCHIVE_KEY,
        "dataset",
        "attempts",
        "leftover_rows",
        "status",
        "row_count",
    )
    return report.fillna(0, ["leftover_rows", "row_count"]).select(*columns)
