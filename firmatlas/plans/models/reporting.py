"""Logging and persistence of model quality metrics."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import SparkSession

from firmatlas.sources.tables import overwrite_table

logger = logging.getLogger(__name__)


def write_quality_metrics(
    spark: SparkSession, output: str, **metrics: float | None
) -> None:
    """Log the metrics and write them to ``<output>/quality`` as ``metric`` and ``value`` columns."""
    logger.info("quality of %s: %s", output, metrics)
    table = pa.table(
        {"metric": list(metrics), "value": pa.array(metrics.values(), pa.float64())}
    )
    overwrite_table(spark.createDataFrame(table).coalesce(1), output, "quality")
