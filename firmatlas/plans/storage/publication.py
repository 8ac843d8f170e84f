"""Write-audit-publish: a month becomes visible to readers only after it passes user-defined SQL checks."""

from __future__ import annotations

from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from firmatlas.catalog import DATASETS, PARTITION_COLUMNS, Dataset
from firmatlas.functions.periods import validate_year_month, to_period
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.plans.lookup.stored_sql import STATEMENTS_DIR, run_script
from firmatlas.plans.storage.snapshots import stage_months
from firmatlas.session import run_concurrently
from firmatlas.sources import folders
from firmatlas.sources.commits import StagingArea, staging
from firmatlas.sources.registry import Registry
from firmatlas.sources.tables import read_table, with_period_columns

_LOG_SCHEMA = "year int, month int, script string, audited_at timestamp, published boolean, error string"
_REPORT_SCHEMA = (
    "year int, month int, dataset string, failed_check string, staged_rows bigint"
)


def publication_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row per audit of a month, with its script, timestamp, publication status and any error."""
    return read_table(spark, f"{warehouse}/publications", _LOG_SCHEMA)


def _row_counts(registry: Registry, count_col: str) -> DataFrame:
    def select_partition_columns(dataset: Dataset) -> DataFrame:
        return registry.table(dataset).select(
            *PARTITION_COLUMNS, lit(dataset.name).alias("dataset")
        )

    rows = union_by_name(
        run_concurrently(registry.spark, select_partition_columns, DATASETS)
    )
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_col))


def _stage_tables(incoming: Registry, stage: StagingArea) -> Registry:
    run_concurrently(
        stage.spark,
        lambda dataset: stage_months(
            stage, dataset, incoming.table(dataset), "audited"
        ),
        DATASETS,
    )
    return Registry(stage.spark, stage.root)


def _run_audit_script(
    staged: Registry, published: Registry, script: str, folder: str | Path
) -> str | None:
    """Run the script and return its ``raise_error`` message, if any. Other script or cluster errors propagate."""

    def register_temp_views(dataset: Dataset) -> None:
        staged.table(dataset).createOrReplaceTempView(f"staged_{dataset.name}")
        published.table(dataset).createOrReplaceTempView(f"published_{dataset.name}")

    run_concurrently(staged.spark, register_temp_views, DATASETS)
    try:
        return run_script(staged.spark, script, folder=folder, fetch=False)
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        return error.getMessageParameters()["errorMessage"]
    finally:
        for dataset in DATASETS:
            for prefix in ("staged", "published"):
                staged.spark.catalog.dropTempView(f"{prefix}_{dataset.name}")


def _log_audit_result(
    spark: SparkSession,
    warehouse: str,
    year: int,
    month: int,
    script: str,
    error: str | None,
) -> None:
    audit_columns = {
        "script": lit(script),
        "audited_at": current_timestamp(),
        "published": lit(error is None),
        "error": lit(error).cast("string"),
    }
    entry = (
        with_period_columns(spark.range(1, numPartitions=1), year, month)
        .withColumns(audit_columns)
        .drop("id")
    )
    entry.write.parquet(f"{warehouse}/publications", mode="append")


def audit_and_publish_months(
    spark: SparkSession,
    source: str,
    year: int | str | None = None,
    month: int | str | None = None,
    script: str = "month_checks",
    folder: str | Path = STATEMENTS_DIR,
    warehouse: str | None = None,
) -> DataFrame:
    """Audit one month, or all months in ascending order, and publish each that passes to all nine tables at once.

    ``<folder>/<script>.sql`` can query the month as ``staged_<table>`` and all published data as
    ``published_<table>``. A check is a query that fails by calling ``raise_error('<check>: <why>')``. The first
    failure aborts the script and blocks only that month; its message is recorded in ``publication_log``. A
    passing month replaces its previous version in one commit, which is atomic even if the job is interrupted.

    Returns the ``failed_check`` and the staged and published row counts per month and table.
    """
    warehouse = warehouse or folders.new_folder_path(spark, "warehouse")
    requested_months = (
        [] if year is None and month is None else [validate_year_month(year, month)]
    )
    incoming = Registry(spark, source)
    published = Registry(spark, warehouse)
    tables = [dataset.name for dataset in DATASETS]
    report = []
    with staging(spark, warehouse) as stage:
        staged = _stage_tables(
            incoming.at(*requested_months[0]) if requested_months else incoming, stage
        )
        staged_counts = {
            tuple(key): count
            for *key, count in _row_counts(staged, "staged_rows").collect()
        }
        for year, month in requested_months or sorted(
            {key[:2] for key in staged_counts}
        ):
            error = _run_audit_script(staged.at(year, month), published, script, folder)
            if error is None:
                stage.commit_months(tables, [to_period(year, month)])
            _log_audit_result(spark, warehouse, year, month, script, error)
            failed_check = error and error.partition(":")[0]
            report += [
                (
                    year,
                    month,
                    table,
                    failed_check,
                    staged_counts.get((year, month, table), 0),
                )
                for table in tables
            ]
    published_counts = _row_counts(published, "published_rows")
    report = skew_safe_join(
        spark.createDataFrame(report, _REPORT_SCHEMA),
        published_counts,
        [*PARTITION_COLUMNS, "dataset"],
    )
    return report.fillna({"published_rows": 0})
