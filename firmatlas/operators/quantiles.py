"""Exact medians for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, struct

from firmatlas.operators.joins import skew_safe_join


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Return the exact ``median`` of the non-null ``value_col`` values per group, keyed by the ``group`` struct.

    Spark's built-in median collects all of a group's values in one task. This instead bounds the
    median with approximate percentiles. Values outside the bounds are only counted as below or above,
    so just the distinct values in roughly ``10 / accuracy`` of the group's rows need to be sorted.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        struct(*keys).alias("group"), col(value_col).alias("x")
    )
    margin = min(5 / accuracy, 0.5)
    bounds = percentile_approx("x", [0.5 - margin, 0.5 + margin], accuracy)
    group_bounds = values.groupBy("group").agg(bounds.alias("bracket"))

    clamped = expr(
        "CASE WHEN x < bracket[0] THEN double('-inf') WHEN x > bracket[1] THEN double('inf') ELSE x END"
    )
    counts = (
        skew_safe_join(values, group_bounds, "group")
        .groupBy("group", clamped.alias("x"))
        .agg(count("*").alias("n"))
    )
    group_window = Window.partitionBy("group")
    ranked = counts.withColumns(
        {
            "last": F.sum("n").over(group_window.orderBy("x")),
            "total": F.sum("n").over(group_window),
        }
    )
    middle_values = ranked.filter(
        "last >= (total + 1) div 2 AND last - n < total div 2 + 1"
    )
    return middle_values.groupBy("group").agg(
        (F.min("x") / 2 + F.max("x") / 2).alias("median")
    )
