"""Locate archives on the download site, check whether a month is published, and download archives.

A *download* is a row with ``archive_id``, ``year``, ``month``, ``archive_name`` and a ``source``:
the archive's bytes, URL or landing path. If ``source`` is null, ``error`` gives the reason. The row
may also include the file's ``size_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    lit,
    regexp_extract,
    struct,
    udf,
    when,
    xxhash64,
)

from firmatlas.catalog import DATASETS, Dataset
from firmatlas.sources import folders, transfers
from firmatlas.sources.records import (
    list_monthly_files,
    build_output_schema,
    repartition_files,
)
from firmatlas.sources.transfers import Opener, Retries, StatusOf
from firmatlas.sources.workspace import save

ARCHIVE_KEY = ("year", "month", "archive_name")


def dataset_name_column(datasets: Iterable[Dataset] = DATASETS) -> Column:
    """Map ``archive_name`` (a stem plus an optional shard number) to its dataset name, or null if unmatched."""
    cases = " ".join(
        rf"WHEN archive_name RLIKE r'^{dataset.stem}[0-9]*\z' THEN '{dataset.name}'"
        for dataset in datasets
    )
    return expr(f"CASE {cases} END")


def with_dataset(
    archives_df: DataFrame, datasets: Iterable[Dataset] = DATASETS
) -> DataFrame:
    """Add a ``dataset`` name column and drop archives that match none of ``datasets``."""
    return archives_df.withColumn("dataset", dataset_name_column(datasets)).filter(
        col("dataset").isNotNull()
    )


def month_folder_column() -> Column:
    return format_string("%d-%02d", "year", "month")


def archive_path_column() -> Column:
    """Build an archive's path relative to the base URL or landing folder."""
    return concat(month_folder_column(), lit("/"), "archive_name", lit(".zip"))


def below(base: str, relative_path: Column) -> Column:
    return concat(lit(base.rstrip("/") + "/"), relative_path)


def build_expected_archives(
    months_df: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return the minimum set of archive names expected for each row of ``months_df``."""
    names = [dataset.first_archive for dataset in datasets]
    return months_df.select("year", "month", explode(lit(names)).alias("archive_name"))


def list_remote_archives(
    months_df: DataFrame, base_url: str, opener: Opener = transfers.open_url
) -> DataFrame:
    """List the archives in each month's folder on the site, regardless of shard number."""
    list_udf = udf(
        lambda url: transfers.list_archives(url, opener), "array<string>", useArrow=True
    )
    names = list_udf.asNondeterministic()(below(base_url, month_folder_column()))
    return months_df.select("year", "month", explode(names).alias("archive_name"))


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the latest ``archive_id`` and ``http_status`` per archive key, without reading response bodies."""
    latest = F.max(struct("published_at", "archive_id", "http_status")).alias("newest")
    return (
        responses_df.groupBy(*ARCHIVE_KEY)
        .agg(latest)
        .select(*ARCHIVE_KEY, "newest.archive_id", "newest.http_status")
    )


def downloads_from_responses(responses_df: DataFrame) -> DataFrame:
    """Build download rows from HTTP responses. Only status 200 with a body yields a ``source``."""
    is_success = col("http_status").eqNullSafe(200) & col("content").isNotNull()
    error_message = expr(
        "CASE WHEN http_status IS NULL THEN 'the site did not answer' "
        "WHEN http_status = 200 THEN 'the site sent no body' "
        "ELSE concat('the site answered ', string(http_status)) END"
    )
    return responses_df.select(
        "archive_id",
        *ARCHIVE_KEY,
        when(is_success, col("content")).alias("source"),
        when(~is_success, error_message).alias("error"),
    )


def _build_downloads(archives_df: DataFrame, source: Column) -> DataFrame:
    return archives_df.select(
        xxhash64(*ARCHIVE_KEY).alias("archive_id"),
        *ARCHIVE_KEY,
        source.alias("source"),
        lit(None).cast("string").alias("error"),
        *{"size_bytes"} & set(archives_df.columns),
    )


def downloads_from_urls(archives_df: DataFrame, base_url: str) -> DataFrame:
    """Build download rows whose ``source`` is the archive's URL on a live site."""
    return _build_downloads(archives_df, below(base_url, archive_path_column()))


def downloads_from_files(files_df: DataFrame) -> DataFrame:
    """Build download rows from a listing of ZIP files in monthly folders."""
    archives_df = files_df.withColumn(
        "archive_name", regexp_extract("source", r"([^/]*)\.zip\z", 1)
    )
    return _build_downloads(archives_df, col("source"))


def downloads_from_landing(
    spark: SparkSession, landing_dir: str, periods: Sequence[int] | None = None
) -> DataFrame:
    return downloads_from_files(
        list_monthly_files(spark, landing_dir, "*.zip", periods)
    )


def http_status_column(
    url: Column,
    get_status: StatusOf = transfers.head_status,
    retries: Retries = Retries(),
) -> Column:
    """Return the HTTP status of ``url``. The request is sent each time the column is evaluated."""
    status_udf = udf(
        lambda request_url: transfers.get_status_with_retries(
            request_url, get_status, retries
        ),
        "int",
        useArrow=True,
    )
    return status_udf.asNondeterministic()(url)


def probe_months(
    months_df: DataFrame,
    base_url: str,
    get_status: StatusOf = transfers.head_status,
    retries: Retries = Retries(),
) -> DataFrame:
    """Return the ``http_status`` of each month's folder on the site."""
    status = http_status_column(
        below(base_url, month_folder_column()), get_status, retries
    )
    return months_df.select("year", "month", status.alias("http_status"))


def download_archives(
    downloads_df: DataFrame,
    landing_dir: str,
    report_dir: str | None = None,
    opener: Opener = transfers.open_url,
    retries: Retries = Retries(),
) -> DataFrame:
    """Download archives on the executors to ``<landing_dir>/<yyyy>-<MM>/<name>.zip``.

    Interrupted downloads are resumed. A file gets its final name only when complete, so failures
    and task retries leave no partial archive. Returns download rows for the landed files, with
    ``size_bytes`` and ``sha256``, saved under ``report_dir``. Failures are isolated per archive.
    """
    spark = downloads_df.sparkSession
    downloads_df = downloads_df.drop("size_bytes")
    landing_dir = folders.qualify_path(spark, landing_dir)
    has_path_traversal = col("archive_name").rlike(r"(^|[/\\])\.\.[/\\]")
    transfers_df = downloads_df.withColumns(
        {
            "target": below(landing_dir, archive_path_column()),
            "error": coalesce(
                "error",
                when(has_path_traversal, "the name leads out of the landing folder"),
            ),
        }
    )
    schema = build_output_schema(
        downloads_df, "source string, size_bytes bigint, sha256 string, error string"
    )
    with folders.scratch_folder(spark, "_incoming", landing_dir) as staging_dir:
        download_fn = partial(
            transfers.land, incoming=staging_dir, opener=opener, retries=retries
        )
        return save(
            repartition_files(transfers_df).mapInArrow(download_fn, schema), report_dir
        )
