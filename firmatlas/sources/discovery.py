"""Discover a month's archives by probing candidate URLs on a site with no directory listing.

Discovery runs in rounds. Each round probes a range of shard numbers for every month and dataset in
parallel across the cluster, and the highest shard number found determines the next range.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count_if, expr, lit

from firmatlas.catalog import DATASETS, Dataset
from firmatlas.operators.joins import skew_safe_join
from firmatlas.session import parallelism
from firmatlas.sources import transfers
from firmatlas.sources.site import (
    ARCHIVE_KEY,
    archive_path_column,
    below,
    get_latest_responses,
    http_status_column,
)
from firmatlas.sources.transfers import Retries, StatusOf
from firmatlas.sources.workspace import new_table_path, save, save_measured

# Number of consecutive missing shards after which the search for a dataset stops.
SHARD_SEARCH_WINDOW = 1000

# Adds each archive URL's ``http_status`` to a DataFrame of archives, null if there is no response.
SiteProbe = Callable[[DataFrame], DataFrame]

_SEARCH_COLUMNS = ("year", "month", "dataset", "stem", "first_archive")
# Sentinel for an archive name with no shard suffix.
_NO_SHARD = -1


def make_http_probe(
    base_url: str,
    get_status: StatusOf = transfers.head_status,
    retries: Retries = Retries(),
) -> SiteProbe:
    """Return a probe that sends HEAD requests from the executors."""

    def probe(archives: DataFrame) -> DataFrame:
        repartitioned = archives.repartition(
            parallelism(archives.sparkSession), *ARCHIVE_KEY
        )
        return repartitioned.withColumn(
            "http_status",
            http_status_column(
                below(base_url, archive_path_column()), get_status, retries
            ),
        )

    return probe


def make_replay_probe(responses: DataFrame) -> SiteProbe:
    """Return a probe that replays each archive's latest recorded response, or 404 for unknown archives."""
    statuses = save(
        get_latest_responses(responses).withColumnRenamed("archive_id", "answer")
    )

    def probe(archives: DataFrame) -> DataFrame:
        joined = skew_safe_join(archives, statuses, ARCHIVE_KEY)
        return joined.withColumn(
            "http_status", expr("if(answer IS NULL, 404, http_status)")
        ).drop("answer")

    return probe


def _probe_shard_ranges(ranges: DataFrame, probe: SiteProbe) -> DataFrame:
    """Probe shards ``first`` to ``last``, after probing a random name to get the site's not-found status.

    If that baseline request gets no response, only the start of the range is probed.
    """
    baseline_requests = ranges.withColumn(
        "archive_name", concat("stem", lit(f"-{uuid.uuid4().hex}"))
    )
    candidates = probe(baseline_requests).selectExpr(
        *_SEARCH_COLUMNS,
        "last",
        "http_status AS refusal",
        "explode(sequence(first, if(http_status IS NULL, greatest(first, 0), last))) AS number",
    )
    probed = probe(
        candidates.withColumn(
            "archive_name",
            expr(f"if(number = {_NO_SHARD}, stem, concat(stem, number))"),
        )
    )
    probed = probed.withColumn(
        "evident", expr("NOT http_status <=> 404 AND NOT http_status <=> refusal")
    )
    fallback_condition = (
        "archive_name = first_archive OR refusal IS NULL AND number > 0"
    )
    return probed.withColumn(
        "found", expr(f"evident OR NOT http_status <=> 404 AND ({fallback_condition})")
    )


def discover_archives(
    months: DataFrame,
    probe: SiteProbe,
    datasets: Sequence[Dataset] = DATASETS,
    reach: int = SHARD_SEARCH_WINDOW,
) -> DataFrame:
    """Return every archive name probed for ``months``, with its ``dataset``, ``http_status`` and ``found`` flag.

    Probes each dataset's unsuffixed stem and shards 0 to ``reach``. Each shard found extends the
    search to ``reach`` numbers past it. Any result other than 404, including no response, counts as
    found, so that the load reports a faulty archive instead of silently skipping it.

    Some sites return a different status for missing files, or the same status for every name. That
    status is also treated as not found, or the search would never terminate. In that case only the
    archive expected in every month is assumed to exist.
    """
    if reach < 0:
        raise ValueError("the reach cannot be negative")
    dataset_structs = ", ".join(
        f"struct('{dataset.name}', '{dataset.stem}', '{dataset.first_archive}')"
        for dataset in datasets
    )
    ranges = months.selectExpr(
        "year",
        "month",
        f"inline(array({dataset_structs})) AS (dataset, stem, first_archive)",
        f"{_NO_SHARD}L AS first",
        f"{reach}L AS last",
    )
    spark = months.sparkSession
    results_path = new_table_path(spark)
    extends_search = expr(f"evident AND number + {reach} > last")
    while True:
        probed, extension_count = save_measured(
            _probe_shard_ranges(ranges, probe), count_if(extends_search), results_path
        )
        if not extension_count:
            all_results = spark.read.schema(probed.schema).parquet(
                results_path, recursiveFileLookup=True
            )
            return all_results.select(*ARCHIVE_KEY, "dataset", "http_status", "found")
        ranges = (
            probed.filter(extends_search)
            .groupBy(*_SEARCH_COLUMNS)
            .agg(
                (F.max("last") + 1).alias("first"),
                (F.max("number") + reach).alias("last"),
            )
        )
