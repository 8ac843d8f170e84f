"""Per-group row numbering that avoids sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    rank,
    sequence,
    spark_partition_id,
    struct,
)

from firmatlas.operators.joins import skew_safe_join
from firmatlas.session import parallelism
from firmatlas.sources.workspace import save

DUPLICATES_PER_TASK = 100_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame | None:
    """Return the keys with at least ``min_rows`` rows as the ``group`` struct, or None if there are none."""
    key_counts = df.groupBy(*keys).count()
    hot_keys = key_counts.filter(col("count") >= min_rows).select(
        struct(*keys).alias("group")
    )
    return None if hot_keys.isEmpty() else save(hot_keys)


def _sort_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(column) for column in df.columns if column not in keys]


def _ordered_window(df: DataFrame, keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*_sort_columns(df, keys))


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    hot_keys: DataFrame | None = None,
    copies_per_task: int = DUPLICATES_PER_TASK,
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number within each group. Null keys form a group.

    Rows are ordered by their non-key columns, ascending with nulls last. Regular groups use a single
    window, while ``hot_keys`` groups are range-partitioned; both give the same result.
    """
    row_number = F.row_number().over(_ordered_window(df, keys)).cast("long")
    if hot_keys is None:
        return df.withColumn(output_col, row_number)
    is_hot_key = struct(*keys) == col("group")
    regular_df = df.join(hot_keys, is_hot_key, "anti").withColumn(
        output_col, row_number
    )
    return regular_df.unionByName(
        add_row_numbers_by_range(
            df.join(hot_keys, is_hot_key, "semi"), keys, output_col, copies_per_task
        )
    )


def join_with_row_numbers(
    left: DataFrame, right: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Left join two inputs that have no hot keys, and number the result as ``add_row_numbers`` would.

    Each side is numbered in the sort order that the join already requires, and a joined row's number is
    derived from those of its two input rows. The join output therefore needs no shuffle or sort.
    """
    columns = dict.fromkeys([*left.columns, *right.columns])
    left_window = _ordered_window(left, keys)
    right_window = _ordered_window(right, keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_bounds = {
        "_before": rank().over(left_window) - 1,
        "_through": count("*").over(left_window),
    }
    left = add_row_numbers(left, keys, "_row").withColumns(rank_bounds)
    right = add_row_numbers(
        right.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys)),
        keys,
        "_detail",
    )
    right = right.withColumn("_details", count("*").over(right_window))
    joined = left.join(right, list(keys), "left").fillna(1, ["_detail", "_details"])
    # Count the matches of all smaller left rows, then those of this row and its duplicates with earlier right rows.
    row_number = expr(
        "_before * _details + (_through - _before) * (_detail - 1) + (_row - _before)"
    )
    return joined.select(*columns, row_number.alias(output_col))


def add_row_numbers_by_range(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    copies_per_task: int = DUPLICATES_PER_TASK,
) -> DataFrame:
    """Number rows by collapsing duplicates, range-partitioning, and exploding each distinct row's run of numbers.

    Range boundaries come from sampling, so the partitioned rows are materialised to keep later reads consistent.
    """
    sort_cols = _sort_columns(df, keys)
    distinct_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .repartitionByRange(*keys, *sort_cols)
    )
    distinct_df = save(
        distinct_df.withColumn(
            "_piece", struct(*keys, spark_partition_id().alias("range"))
        )
    )

    offset_window = Window.partitionBy(*(f"_piece.{key}" for key in keys)).orderBy(
        "_piece.range"
    )
    offsets = (
        distinct_df.groupBy("_piece")
        .agg(F.sum("_copies").alias("size"))
        .select(
            "_piece", (F.sum("size").over(offset_window) - col("size")).alias("_offset")
        )
    )
    range_window = Window.partitionBy("_piece").orderBy(*sort_cols)
    with_offsets = skew_safe_join(
        distinct_df.withColumn("_last", F.sum("_copies").over(range_window)),
        offsets,
        "_piece",
    )

    last_number = col("_offset") + col("_last")
    chunk_starts = sequence(
        last_number - col("_copies") + 1, last_number, lit(copies_per_task).cast("long")
    )
    chunks = with_offsets.select(
        *df.columns, last_number.alias("_last"), explode(chunk_starts).alias("_first")
    )
    chunks = chunks.repartition(parallelism(df.sparkSession), "_first", *keys)
    row_numbers = sequence(
        "_first", least("_last", col("_first") + (copies_per_task - 1))
    )
    return chunks.select(*df.columns, explode(row_numbers).alias(output_col))
