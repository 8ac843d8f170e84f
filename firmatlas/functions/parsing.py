"""Parse raw string fields into typed values.

The expressions are built as SQL strings: a table has up to thirty fields, and one string per
field is planned ten times faster than the same expression tree built through the Column API.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, trim, when

from firmatlas.catalog import NULL_TOKENS, Dataset

# Dates outside this range (yyyyMMdd) are treated as data entry errors.
MIN_DATE = "16770922"
MAX_DATE = "22620411"

_AMOUNT_PATTERN = r"^[+-]?[0-9]+([.,][0-9]+)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_REQUEST_INT_PATTERN = "[ ]*[+-]?[0-9]{1,9}[ ]*"


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_cast_sql(
    field: str, data_type: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> str:
    """Build SQL that casts the string expression ``field`` to ``data_type``, yielding null on failure."""
    if data_type == "date":
        iso_date = f"overlay(overlay({field} PLACING '-' FROM 7 FOR 0) PLACING '-' FROM 5 FOR 0)"
        in_range = f"{field} BETWEEN '{MIN_DATE}' AND '{MAX_DATE}'"
        return f"CASE WHEN {in_range} AND {field} RLIKE r'^[0-9]{{8}}\\z' THEN try_cast({iso_date} AS date) END"
    if data_type == "double":
        return f"CASE WHEN {field} RLIKE r'{_AMOUNT_PATTERN}' THEN try_cast(replace({field}, ',', '.') AS double) END"
    if data_type == "int":
        return f"CASE WHEN {field} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({field} AS int) END"
    null_literals = ", ".join(sql_text(token) for token in ("", *null_tokens))
    return f"if({field} IN ({null_literals}), NULL, {field})"


def build_cast_failure_sql(
    field: str, data_type: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> str:
    """Build a SQL predicate that is true where ``field`` has a value that cannot be cast to ``data_type``."""
    return f"({build_cast_sql(field, 'string', null_tokens)} IS NOT NULL AND {build_cast_sql(field, data_type)} IS NULL)"


def parse_date(col_name: str) -> Column:
    """Parse an eight-digit yyyyMMdd string as a date. Sentinels such as ``00000000`` become null."""
    return expr(build_cast_sql(f"`{col_name}`", "date"))


def parse_amount(col_name: str) -> Column:
    """Parse a number with a decimal comma or point as a double. Values with thousands separators become null."""
    return expr(build_cast_sql(f"`{col_name}`", "double"))


def normalize_nulls(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace empty strings and null tokens with null. Every field remains an untrimmed string."""
    return _cast_columns(raw_df, dataset, dict.fromkeys(dataset.fields, "string"))


def cast_to_schema(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast every field to its declared type. Missing and unparseable values become null."""
    return _cast_columns(raw_df, dataset, dataset.fields)


def _cast_columns(raw_df: DataFrame, dataset: Dataset, column_types) -> DataFrame:
    return raw_df.selectExpr(
        *(
            (
                f"{build_cast_sql(f'`{name}`', column_types[name], dataset.null_words)} AS `{name}`"
                if name in column_types
                else f"`{name}`"
            )
            for name in raw_df.columns
        )
    )


def split_fields_to_columns(
    records_df: DataFrame, dataset: Dataset, *passthrough_cols: str
) -> DataFrame:
    """Expand the ``fields`` array into named columns by position, padding short records with nulls."""
    field_exprs = (
        f"get(fields, {position}) AS `{name}`"
        for position, name in enumerate(dataset.fields)
    )
    return records_df.selectExpr(*field_exprs, *passthrough_cols)


def parse_request_int(col_name: str) -> Column:
    """Parse a user-supplied year or month, such as ``01`` or `` +1``, as an integer, or null if invalid."""
    return when(
        col(col_name).rlike(rf"^{_REQUEST_INT_PATTERN}\z"),
        trim(col_name).try_cast("int"),
    )


def parse_int_param(value: int | str | None) -> int | None:
    """Parse a job parameter using the same rules as ``parse_request_int``."""
    return (
        int(value)
        if value is not None and re.fullmatch(_REQUEST_INT_PATTERN, str(value))
        else None
    )
