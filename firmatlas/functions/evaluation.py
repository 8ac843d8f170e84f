"""Helpers for controlling how often an expression is evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row, at the point in the plan where it is defined.

    Predicate pushdown inlines a column's expression into every filter on it, which multiplies the
    cost of normalizing or comparing text. A generator acts as an optimization barrier.
    """
    return explode(array(expr))
