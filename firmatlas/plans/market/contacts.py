"""Search for businesses by location and activity, by name, or by shared contact details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_or,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from firmatlas import defaults
from firmatlas.catalog import COMPANIES
from firmatlas.functions.identifiers import activity_codes
from firmatlas.functions.labels import is_active
from firmatlas.functions.text import address_key, email_key, phone_number, words
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.registry import Registry
from firmatlas.sources.workspace import save

EXAMPLE_PHRASES = ("café", "Panificação Ltda", "mercado vrandoxi", "S/A")

# Match the registry's CSV dialect (semicolon delimiter, quotes escaped by doubling) and preserve whitespace.
PROSPECT_CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def prospect_list(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    state: str = "SP",
    division: str = "56",
    output: str | None = None,
) -> DataFrame:
    """Return active establishments in a state and activity division that have a phone number or email.

    Both main and secondary activities are matched. The result is also written to ``<output>/prospects`` as CSV.
    """
    registry = Registry(spark, source).at(year, month)
    contactable = registry.active_establishments().filter(
        (col("uf") == state)
        & expr("telefone_1 IS NOT NULL OR correio_eletronico IS NOT NULL")
        & exists(activity_codes(), lambda code: code.startswith(division))
    )
    contact = struct(
        phone_number().alias("telefone"),
        col("correio_eletronico").alias("email"),
        "nome_fantasia",
        "cnpj_basico",
    )
    deduplicated = (
        contactable.groupBy("cnpj")
        .agg(F.max(contact).alias("contact"))
        .select("cnpj", "contact.*")
    )
    with_names = skew_safe_join(deduplicated, registry.company_names(), "cnpj_basico")
    prospects = save(
        with_names.select("cnpj", "razao_social", "nome_fantasia", "telefone", "email")
    )
    prospects.write.mode("overwrite").options(**PROSPECT_CSV_OPTIONS).csv(
        f"{output or new_folder_path(spark, 'output')}/prospects"
    )
    return prospects


def company_name_search(
    spark: SparkSession,
    source: str,
    phrases: Sequence[str] = EXAMPLE_PHRASES,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Find companies whose legal or trade name contains every word of a phrase, in any order.

    Case, accents and punctuation are ignored. All phrases are evaluated in one scan, and only the
    matches are shuffled.
    """
    registry = Registry(spark, source).at(year, month)
    names = union_by_name(
        [
            registry.keyed(COMPANIES).selectExpr("cnpj_basico", "razao_social AS name"),
            registry.establishments().selectExpr(
                "cnpj_basico", "nome_fantasia AS name", "cnpj"
            ),
        ]
    ).filter("name IS NOT NULL")

    def match_phrase(phrase: str) -> Column:
        return when(size(array_except(words(lit(phrase)), "words")) == 0, phrase)

    matched_phrases = array_compact(
        array(*map(match_phrase, dict.fromkeys(phrases)))
    ).cast("array<string>")
    matches = names.withColumn("words", words("name")).select(
        explode(matched_phrases).alias("phrase"), "cnpj_basico", "cnpj"
    )
    return (
        matches.distinct()
        .groupBy("phrase", "cnpj_basico")
        .agg(
            bool_or(col("cnpj").isNull()).alias("in_legal_name"),
            count("cnpj").alias("matching_establishments"),
        )
    )


def explode_contacts(establishments: DataFrame) -> DataFrame:
    """Explode each establishment row into one row per non-null email, phone number and street address."""
    keys_by_kind = {
        "email": [email_key()],
        "phone": [
            concat(f"ddd_{index}", lit(" "), f"telefone_{index}") for index in (1, 2)
        ],
        "address": [address_key()],
    }
    contacts = [
        struct(lit(kind).alias("kind"), key.alias("contact"))
        for kind in keys_by_kind
        for key in keys_by_kind[kind]
    ]
    exploded = establishments.select(
        inline(array(*contacts)), "cnpj_basico", "cnpj", is_active().alias("active")
    )
    return exploded.filter("contact IS NOT NULL")


def shared_contacts(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    min_companies: int = 3,
) -> DataFrame:
    """Find contacts shared by at least ``min_companies`` companies, such as accountants or mail-drop addresses."""
    contacts = explode_contacts(
        Registry(spark, source).at(year, month).establishments()
    )
    # Unpivot company and establishment IDs into one column so both are deduplicated in a single shuffle.
    entities = contacts.selectExpr(
        "kind",
        "contact",
        "active",
        "stack(2, true, cnpj_basico, false, cnpj) AS (is_company, user)",
    )
    entities = entities.groupBy("kind", "contact", "is_company", "user").agg(
        bool_or("active").alias("active")
    )
    contact_counts = entities.groupBy("kind", "contact").agg(
        count_if("is_company").alias("companies"),
        expr("count_if(NOT is_company) AS establishments"),
        expr("count_if(NOT is_company AND active) AS active_establishments"),
    )
    return contact_counts.filter(col("companies") >= min_companies)
