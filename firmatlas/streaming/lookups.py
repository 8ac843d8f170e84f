"""Streaming jobs that resolve user lookup requests and compute traffic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from firmatlas.catalog import COMPANIES, ESTABLISHMENTS
from firmatlas.functions.labels import is_active
from firmatlas.functions.periods import to_local_date, truncate_to_hour
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.plans.lookup.requests import (
    REQUESTED_PERIOD_SQL,
    REQUEST_KEY,
    parse_requests,
)
from firmatlas.sources.feeds import LOOKUP_REQUESTS
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.merging import MergedTable
from firmatlas.sources.registry import Registry, list_snapshot_periods
from firmatlas.sources.tables import read_table, write_partitions
from firmatlas.streaming.runner import (
    write_batch_and_read_partitions,
    run_available_now,
)

RESPONSES_SCHEMA = (
    "request_id bigint, year int, month int, cnpj_basico string, outcome string, establishments bigint, "
    "active_establishments bigint, razao_social string"
)
HOURLY_METRICS_SCHEMA = (
    "window_start timestamp, requests bigint, bad_requests bigint, companies bigint, top_company string, "
    "top_requests bigint"
)

_BAD_REQUEST_CONDITION = "year IS NULL OR month IS NULL OR cnpj_basico IS NULL"


def resolve_requests(
    requests: DataFrame, registry: Registry, periods: list[int]
) -> DataFrame:
    """Enrich parsed requests with the outcome, establishment counts and company name.

    Only the stored snapshots listed in ``periods`` are read.
    """
    registry = registry.during(periods)
    request_keys = requests.select(*REQUEST_KEY).distinct()
    by_establishment = skew_safe_join(
        registry.establishments(), request_keys, REQUEST_KEY, "semi"
    ).groupBy(*REQUEST_KEY, "cnpj")
    company_names = skew_safe_join(
        registry.keyed(COMPANIES), request_keys, REQUEST_KEY, "semi"
    ).select(*REQUEST_KEY, "razao_social")
    matches = (
        union_by_name(
            [by_establishment.agg(bool_or(is_active()).alias("active")), company_names]
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            count("cnpj").alias("establishments"),
            count_if("active").alias("active_establishments"),
            F.max("razao_social").alias("razao_social"),
        )
    )
    outcome = (
        when(expr(_BAD_REQUEST_CONDITION), "bad_parameter")
        .when(col("establishments").isNotNull(), "found")
        .when(expr(REQUESTED_PERIOD_SQL).isin(periods), "not_found")
        .otherwise("no_snapshot")
    )
    responses = skew_safe_join(
        requests, matches.filter("establishments > 0"), REQUEST_KEY
    ).withColumn("outcome", outcome)
    return responses.fillna(0, ["establishments", "active_establishments"])


def stream_lookup_answers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Resolve each lookup request exactly once, even if duplicated or late, and record the reason for any miss.

    Responses are appended to ``<output>/answers``, partitioned by request date. Duplicates of a request
    share its timestamp, so deduplication scans only the date partitions present in the micro-batch.
    """
    output = output or new_folder_path(spark, "answers")
    table_path = f"{output}/answers"
    registry = Registry(spark, source)
    stored_periods = list_snapshot_periods(registry.table(ESTABLISHMENTS))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        requested_period = expr(REQUESTED_PERIOD_SQL)
        days, periods = batch.agg(
            collect_set("day"),
            collect_set(when(requested_period.isin(stored_periods), requested_period)),
        ).first()
        prior_responses = read_table(
            spark, table_path, "request_id bigint, day date, batch_id int"
        )
        prior_responses = prior_responses.filter(
            col("day").isin(days) & (col("batch_id") < batch_id)
        )
        new_requests = batch.distinct().join(prior_responses, "request_id", "anti")
        responses = resolve_requests(new_requests, registry, periods).withColumn(
            "batch_id", lit(batch_id)
        )
        write_partitions(
            responses.hint("rebalance", "day"), table_path, ["day", "batch_id"]
        )

    requests = parse_requests(LOOKUP_REQUESTS.stream(spark, source, files_per_batch))
    requests = requests.select(
        "request_id", *REQUEST_KEY, to_local_date("requested_at").alias("day")
    )
    run_available_now(requests, process_batch, f"{output}/_progress")
    return read_table(spark, table_path, RESPONSES_SCHEMA)


def compute_hourly_metrics(requests: DataFrame) -> DataFrame:
    """Return hourly counts of requests, bad requests and distinct companies, plus the most requested company."""
    company_counts = (
        requests.distinct()
        .groupBy("window_start", "cnpj_basico")
        .agg(count("*").alias("requests"), count_if("is_bad").alias("bad_requests"))
    )
    hourly_metrics = company_counts.groupBy("window_start").agg(
        F.sum("requests").alias("requests"),
        F.sum("bad_requests").alias("bad_requests"),
        count("cnpj_basico").alias("companies"),
        expr(
            "min(CASE WHEN cnpj_basico IS NOT NULL THEN struct(-requests AS negated, cnpj_basico) END) AS top"
        ),
    )
    top_company_exprs = (
        "top.cnpj_basico AS top_company",
        "coalesce(-top.negated, 0) AS top_requests",
    )
    return hourly_metrics.selectExpr("*", *top_company_exprs).drop("top")


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest metrics for each hour. Request counts never decrease, so the maximum is the latest."""
    latest_metrics = F.max(struct(*counts.columns[1:])).alias("figures")
    return (
        counts.groupBy("window_start")
        .agg(latest_metrics)
        .select("window_start", "figures.*")
    )


def stream_request_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain exact metrics per UTC hour in ``<output>/hours``. Each micro-batch recomputes only affected hours."""
    output = output or new_folder_path(spark, "traffic")
    metrics_table = MergedTable(
        spark,
        f"{output}/hours",
        HOURLY_METRICS_SCHEMA,
        "window_start",
        _get_latest_counts,
        buckets=1,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        requests = write_batch_and_read_partitions(
            batch, batch_id, f"{output}/requests", "day", "window_start"
        )
        metrics_table.merge(compute_hourly_metrics(requests))

    requests = parse_requests(
        LOOKUP_REQUESTS.stream(spark, source, files_per_batch)
    ).select(
        "request_id",
        "cnpj_basico",
        expr(_BAD_REQUEST_CONDITION).alias("is_bad"),
        truncate_to_hour("requested_at").alias("window_start"),
        to_local_date("requested_at").alias("day"),
    )
    run_available_now(requests, process_batch, f"{output}/_progress")
    return metrics_table.read()
