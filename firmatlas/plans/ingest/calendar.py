"""Scheduled ingestion jobs that derive the target month from the run time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from firmatlas.operators.joins import union_by_name
from firmatlas.plans.ingest.monthly import ingest_from_site, load_recorded_responses
from firmatlas.plans.ingest.planning import SCHEDULE_ZONE
from firmatlas.sources import transfers
from firmatlas.sources.discovery import SHARD_SEARCH_WINDOW
from firmatlas.sources.feeds import LOAD_LOG, SOURCE_ARCHIVES
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.load_log import PUBLISHED_STATUSES, LoadLog, latest
from firmatlas.sources.registry import snapshot_filter
from firmatlas.sources.tables import with_period_columns
from firmatlas.sources.transfers import Opener, StatusOf
from firmatlas.sources.workspace import leaves_only_its_result

# An initial run, one late in the same month, one just before midnight in Brazil, and two in later months.
EXAMPLE_RUN_TIMES = (
    "2024-04-01T03:00",
    "2024-04-28T12:00",
    "2024-05-01T02:00",
    "2024-05-15T00:00",
    "2024-06-01T03:00",
)


def _resolve_run_time(now: str | datetime | None) -> datetime:
    """Return a timezone-aware run time, defaulting to the current time. Naive values are treated as UTC."""
    now = (
        datetime.fromisoformat(now)
        if isinstance(now, str)
        else now or datetime.now(UTC)
    )
    return now if now.tzinfo else now.replace(tzinfo=UTC)


def get_due_month(
    log: LoadLog, now: datetime, time_zone: str = SCHEDULE_ZONE
) -> tuple[int, int]:
    """Return the (year, month) of ``now`` in ``time_zone``, or the previous month if the log has no site probe yet."""
    local_time = now.astimezone(ZoneInfo(time_zone))
    is_first_run = log.state().filter("event = 'probe'").isEmpty()
    year, month = divmod(12 * local_time.year + local_time.month - 1 - is_first_run, 12)
    return year, month + 1


def ingest_due_month(
    spark: SparkSession,
    base_url: str,
    warehouse: str,
    now: str | datetime | None = None,
    status_of: StatusOf = transfers.head_status,
    opener: Opener = transfers.open_url,
    reach: int = SHARD_SEARCH_WINDOW,
    has_folders: bool = True,
) -> DataFrame:
    """Run ``ingest_from_site`` for the previous month on a warehouse's first run, and for the current month otherwise."""
    year, month = get_due_month(LoadLog(spark, warehouse), _resolve_run_time(now))
    site_options = {
        "status_of": status_of,
        "opener": opener,
        "reach": reach,
        "has_folders": has_folders,
    }
    return ingest_from_site(spark, base_url, year, month, warehouse, **site_options)


def _replay_run(
    spark: SparkSession, source: str, warehouse: str, now: datetime
) -> DataFrame:
    log = LoadLog(spark, warehouse)
    year, month = get_due_month(log, now)
    month_filter = snapshot_filter(year, month)
    probes = LOAD_LOG.read(spark, source).filter(
        month_filter & (col("event") == "probe") & (col("logged_at") <= now)
    )
    http_status = probes.agg(latest("http_status")).first()[0]
    log.append(
        with_period_columns(spark.range(1, numPartitions=1), year, month).withColumn(
            "http_status", lit(http_status)
        ),
        lit("probe"),
    )

    responses = SOURCE_ARCHIVES.read(spark, source).filter(
        month_filter & (col("published_at") <= now)
    )
    totals = load_recorded_responses(responses, log.state(), warehouse).agg(
        *(
            count_if(col("status") == status).alias(status)
            for status in ("loaded", "skipped", "failed")
        ),
        expr("coalesce(sum(row_count), 0) AS row_count"),
    )
    run_metadata = {
        "year": year,
        "month": month,
        "published": http_status in PUBLISHED_STATUSES,
    }
    return totals.select(
        *(lit(value).alias(name) for name, value in run_metadata.items()), "*"
    )


@leaves_only_its_result
def calendar_driven_ingest(
    spark: SparkSession,
    source: str,
    instants: Sequence[str] = EXAMPLE_RUN_TIMES,
    warehouse: str | None = None,
) -> DataFrame:
    """Replay the scheduled load at each of ``instants``, using the site responses in ``source`` as of that time.

    Returns one row per run: the target month, whether it was published, the number of archives loaded,
    skipped and failed, and the number of rows written. A failed archive is retried whenever a later run
    targets its month. Use this to backfill a warehouse as the scheduler would have, or to test a schedule.
    """
    warehouse = warehouse or new_folder_path(spark, "warehouse")
    return union_by_name(
        _replay_run(spark, source, warehouse, _resolve_run_time(run_time)).select(
            lit(run_number).alias("run_no"), "*"
        )
        for run_number, run_time in enumerate(instants, start=1)
    )
