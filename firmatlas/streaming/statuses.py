"""Maintain each establishment's status history from a stream of snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, sort_array, struct

from firmatlas.catalog import ESTABLISHMENTS
from firmatlas.functions.identifiers import cnpj
from firmatlas.functions.parsing import cast_to_schema
from firmatlas.functions.periods import period
from firmatlas.sources.feeds import Feed
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.merging import MergedTable
from firmatlas.streaming.runner import run_available_now

SNAPSHOT_FEED = Feed(ESTABLISHMENTS.name, ESTABLISHMENTS.raw_schema)
STATUSES_SCHEMA = (
    "cnpj string, situacao_cadastral string, last_period int, months_seen int, changes int, "
    "last_change_period int, previous_status string, history array<struct<period: int, status: string>>"
)


def _merge_status_histories(rows: DataFrame) -> DataFrame:
    """Merge partial histories into one per establishment, deduplicated by month, and add summary columns."""
    monthly_statuses = (
        rows.selectExpr("cnpj", "inline(history)")
        .groupBy("cnpj", "period")
        .agg(F.max("status").alias("status"))
    )
    histories = monthly_statuses.groupBy("cnpj").agg(
        sort_array(collect_list(struct("period", "status"))).alias("history")
    )
    transitions_sql = "transform(history, (month, i) -> struct(month.period, month.status, get(history, i - 1).status AS before))"
    return histories.withColumn(
        "switches",
        expr(f"filter({transitions_sql}, step -> step.status != step.before)"),
    ).selectExpr(
        "cnpj",
        "element_at(history, -1).status AS situacao_cadastral",
        "element_at(history, -1).period AS last_period",
        "size(history) AS months_seen",
        "size(switches) AS changes",
        "try_element_at(switches, -1).period AS last_change_period",
        "try_element_at(switches, -1).before AS previous_status",
        "history",
    )


def stream_establishment_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Maintain each establishment's latest status and status change count in ``<output>/statuses``.

    The table stores one status per observed month, so late-arriving rows correct the history
    and duplicate rows or replayed batches have no effect. Each micro-batch writes only its own
    rows, which are periodically compacted into the table's ``buckets``.
    """
    output = output or new_folder_path(spark, "statuses")
    table = MergedTable(
        spark,
        f"{output}/statuses",
        STATUSES_SCHEMA,
        "cnpj",
        _merge_status_histories,
        buckets,
    )
    rows = cast_to_schema(
        SNAPSHOT_FEED.stream(spark, source, files_per_batch), ESTABLISHMENTS
    )
    history_entry = struct(
        period().alias("period"), col("situacao_cadastral").alias("status")
    )
    rows = rows.dropna(subset=["cnpj_basico", "situacao_cadastral"]).select(
        cnpj().alias("cnpj"), array(history_entry).alias("history")
    )
    run_available_now(rows, lambda batch, _: table.merge(batch), f"{output}/_progress")
    return table.read().drop("history")
