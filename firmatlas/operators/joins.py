"""Join and union helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Equi-join ``left`` and ``right``, tolerating hot keys in ``left``.

    ``on`` names the shared join keys, or maps the keys of ``left`` to those of ``right``. Null
    keys never match, and only the key columns of ``left`` are kept.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A plain equi-join would reuse the partitioning of an aggregated or windowed ``right``
    and leave the hot key in one task. A null-safe comparison, after dropping the null keys of
    ``right``, is equivalent but forces a separate shuffle on each side. There is no broadcast
    hint: Spark broadcasts ``right`` whenever its estimated or measured size allows.
    """
    if not isinstance(on, Mapping):
        on = {key: key for key in ([on] if isinstance(on, str) else on)}
    key_aliases = {key: f"_matched_{key}" for key in on.values()}
    aliased_right = right.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in key_aliases)
    ).withColumnsRenamed(key_aliases)
    if how in ("semi", "anti"):
        # Semi and anti joins are often followed by a join on the same keys. Comparing structs stops
        # that join from inheriting this one's partitioning, which would prevent skew splitting in both.
        condition = struct(*on) == struct(*(key_aliases[key] for key in on.values()))
    else:
        condition = expr(
            " AND ".join(
                f"`{left_key}` <=> `{key_aliases[right_key]}`"
                for left_key, right_key in on.items()
            )
        )
    return left.join(aliased_right, condition, how).drop(*key_aliases.values())


def bucketed_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join like ``skew_safe_join``, for inputs that are identically bucketed by ``key`` and have no hot keys.

    One task sort-merges each pair of buckets, with no shuffle or broadcast.
    """
    return left.join(right.hint("merge"), key, "left")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def two_sided_skew_join(
    left: DataFrame, right: DataFrame, on: Mapping[str, str], right_keys: DataFrame
) -> DataFrame:
    """Left join like ``skew_safe_join``, tolerating hot keys in ``right`` as well.

    Only an inner join can be split on both sides, so matched and unmatched rows are computed
    separately. ``right_keys`` holds the join keys of ``right``, from whichever source is cheapest.
    """
    return union_by_name(
        [
            skew_safe_join(left, right, on, "inner"),
            skew_safe_join(left, right_keys.distinct(), on, "anti"),
        ]
    )
