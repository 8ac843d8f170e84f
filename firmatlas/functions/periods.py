"""Periods (year × 100 + month) and date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

from firmatlas.functions.parsing import parse_int_param

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def validate_year_month(year: int | str, month: int | str) -> tuple[int, int]:
    """Validate year and month and return them as integers, so ``"01"`` and ``1`` refer to the same snapshot."""
    year_month = parse_int_param(year), parse_int_param(month)
    if year_month[0] is None or year_month[1] not in range(1, 13):
        raise ValueError(f"{year!r} and {month!r} do not name a month")
    return year_month


def to_period(year: int | str, month: int | str) -> int:
    year, month = validate_year_month(year, month)
    return year * 100 + month


def period() -> Column:
    """Compute the period from the ``year`` and ``month`` columns."""
    return expr("year * 100 + month")


def split_period(col_name: str = "period") -> list[Column]:
    """Split a period into ``year`` and ``month`` columns."""
    return [
        expr(f"int(`{col_name}` div 100) AS year"),
        expr(f"int(`{col_name}` % 100) AS month"),
    ]


def following(col_name: str, periods: Sequence[int]) -> Column:
    """Map ``col_name`` to the next period in the ascending ``periods``, or to null for the last one."""
    map_args = ", ".join(
        f"{current_period}, {next_period}"
        for current_period, next_period in zip(periods, periods[1:])
    )
    return (
        expr(f"try_element_at(map({map_args}), `{col_name}`)")
        if map_args
        else lit(None).cast("int")
    )


def shift_month(date_col: str | Column, months: int) -> Column:
    """Truncate ``date_col`` to the first day of its month and add ``months``."""
    return add_months(trunc(date_col, "month"), months)


def _floor_micros(timestamp_col: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(timestamp_col)
    return micros - pmod(micros, lit(unit_micros))


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp_col, _HOUR_MICROS))


def to_local_date(timestamp_col: str, time_zone: str = "UTC") -> Column:
    """Return the calendar date of ``timestamp_col`` in ``time_zone``."""
    midnight_micros = _floor_micros(
        from_utc_timestamp(timestamp_col, time_zone), _DAY_MICROS
    )
    return date_from_unix_date((midnight_micros / _DAY_MICROS).cast("int"))


def epoch_millis(date_col: str) -> Column:
    """Convert ``date_col`` to Unix epoch milliseconds at midnight UTC."""
    return unix_date(date_col).cast("long") * (_DAY_MICROS // 1000)
