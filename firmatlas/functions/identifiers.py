"""Column expressions for establishment numbers (CNPJ), activity codes and row hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    substring,
    when,
)

# Weights of the two modulo-11 check digits of an establishment number.
FIRST_CHECK_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def cnpj() -> Column:
    """Concatenate the company key, branch and check digits into a CNPJ, treating nulls as empty strings."""
    return concat_ws("", "cnpj_basico", "cnpj_ordem", "cnpj_dv")


def compute_check_digits(col_name: str) -> Column:
    """Compute the two expected check digits of a CNPJ, or null if it is malformed."""

    def check_digit_sql(values: list[str], weights: tuple[int, ...]) -> str:
        weighted_sum = " + ".join(
            f"{value} * {weight}" for value, weight in zip(values, weights, strict=True)
        )
        # (10 * weighted_sum) mod 11 is 11 minus the remainder; remainders 0 and 1 both map to 0.
        return f"(10 * ({weighted_sum}) % 11 % 10)"

    values = [
        f"(ascii(substr(`{col_name}`, {position}, 1)) - 48)"
        for position in range(1, 13)
    ]
    first_digit = check_digit_sql(values, FIRST_CHECK_DIGIT_WEIGHTS)
    second_digit = check_digit_sql([*values, first_digit], SECOND_CHECK_DIGIT_WEIGHTS)
    is_well_formed = col(col_name).rlike(r"^[0-9A-Z]{12}[0-9]{2}\z")
    return when(
        is_well_formed, expr(f"concat(string({first_digit}), string({second_digit}))")
    )


def division(col_name: str = "cnae_fiscal_principal") -> Column:
    """Return the industry division of an activity code, which is its first two characters."""
    return substring(col_name, 1, 2)


def activity_codes() -> Column:
    """Return an establishment's primary and secondary activity codes as an array, keeping duplicates."""
    secondary = regexp_extract_all(
        "cnae_fiscal_secundario", lit("[^, ](?:[^,]*[^, ])?"), 0
    )
    primary = array_compact(array("cnae_fiscal_principal"))
    return concat(primary, coalesce(secondary, array()))


def fingerprint(columns: Iterable[str]) -> Column:
    """Compute a 64-bit row hash. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return expr(f"xxhash64({hash_args})")
