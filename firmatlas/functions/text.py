"""Column expressions for normalizing and formatting names, addresses and phone numbers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

# Accented uppercase letters and the ASCII letters they are folded to.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUY"


def fold(text: str | Column) -> Column:
    """Normalize text for matching to uppercase ASCII alphanumeric words separated by one space; null if empty."""
    uppercased = translate(
        text,
        _ACCENTED + _ACCENTED.lower() + ascii_lowercase,
        _UNACCENTED + _UNACCENTED + ascii_uppercase,
    )
    normalized = trim(regexp_replace(uppercased, "[^A-Z0-9]+", " "))
    # Unlike nullif, this form references the expensive expression only once.
    return get(array_remove(array(normalized), ""), 0)


def words(text: str | Column) -> Column:
    """Split text into normalized words, or return null if it has none."""
    return split(fold(text), " ")


def deletion_variant_hashes(text: str) -> Column:
    """Hash a text and each of its single-character deletions. Texts within edit distance 1 share a hash.

    Each variant is hashed as it is generated, so memory use is linear in the text length rather than quadratic.
    """
    hash_sql = f"xxhash64(overlay({text} PLACING '' FROM position FOR 1))"
    return expr(
        f"array_append(transform(sequence(1, length({text})), position -> {hash_sql}), xxhash64({text}))"
    )


def _join_with_spaces(*col_names: str) -> Column:
    # concat_ws would drop the separator next to a null, but the output format requires every space.
    return concat_ws(" ", *(coalesce(name, lit("")) for name in col_names))


def address_line() -> Column:
    """Concatenate street, number and complement with single spaces, treating nulls as empty strings."""
    return _join_with_spaces("logradouro", "numero", "complemento")


def phone_number() -> Column:
    """Concatenate the first area code and phone number with a space, treating nulls as empty strings."""
    return _join_with_spaces("ddd_1", "telefone_1")


def address_key() -> Column:
    """Build a match key from the postcode and the normalized street and number; null if any part is missing."""
    return concat("cep", lit("|"), fold("logradouro"), lit("|"), fold("numero"))


def email_key() -> Column:
    """Trim the email address and lowercase its ASCII letters; null if it has no ``@``."""
    email = translate(trim("correio_eletronico"), ascii_uppercase, ascii_lowercase)
    return when(col("correio_eletronico").contains("@"), email)
