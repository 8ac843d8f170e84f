"""Change detection between snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct, when

from firmatlas.functions.periods import following


def monthly_states(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``period``, with ``value_cols`` packed into the ``state`` struct.

    Duplicate keys within a month resolve to the greatest row by ``value_cols``, with nulls lowest.
    Partial aggregation collapses any number of duplicates before the shuffle.
    """
    return df.groupBy(*keys, "period").agg(F.max(struct(*value_cols)).alias("state"))


def pair_consecutive_states(
    states: DataFrame, keys: Sequence[str], periods: Sequence[int]
) -> DataFrame:
    """Pair each key's ``state`` in every snapshot with its state in the previous snapshot.

    ``states`` has one row per key and ``period``, and ``periods`` lists the table's snapshots.
    The result has the keys, the later ``period``, ``before`` and ``after``; a state is null on
    the side where the key is absent. Each window partition holds at most one row per month.
    """
    key_window = Window.partitionBy(*keys).orderBy("period")
    transitions = states.withColumn("next_period", following("period", periods)).select(
        "*",
        when(
            lag("next_period").over(key_window) == col("period"),
            lag("state").over(key_window),
        ).alias("before"),
        lead("period").over(key_window).alias("next_seen"),
    )
    present = struct("period", "before", col("state").alias("after"))
    deleted = when(
        ~col("next_period").eqNullSafe(col("next_seen")),
        struct(
            col("next_period").alias("period"),
            col("state").alias("before"),
            lit(None).alias("after"),
        ),
    )
    pairs = transitions.select(*keys, inline(array(present, deleted)))
    return pairs.filter(col("period") > min(periods, default=0))
