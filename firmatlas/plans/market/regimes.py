"""Membership statistics for the simplified tax regimes (Simples and MEI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_if, explode, expr, lit, sequence

from firmatlas import defaults
from firmatlas.catalog import TAX_REGIMES
from firmatlas.functions.identifiers import division
from firmatlas.functions.labels import REGIMES, is_in_regime, is_headquarters
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.registry import Registry


def regime_flags(registry: Registry) -> DataFrame:
    """Return ``in_simples`` and ``in_mei`` per company and month, true if any of its rows has the flag set."""
    grouped = registry.keyed(TAX_REGIMES).groupBy("year", "month", "cnpj_basico")
    return grouped.agg(
        *(bool_or(is_in_regime(regime)).alias(f"in_{regime}") for regime in REGIMES)
    )


_YEARS_PER_MASK = 62


def tax_regime_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Compute each regime's share of companies with an active headquarters, by month, state and division."""
    registry = Registry(spark, source)
    group_columns = ("year", "month", "uf", "division")
    headquarters = (
        registry.active_establishments()
        .filter(is_headquarters())
        .withColumn("division", division())
    )
    companies = skew_safe_join(
        headquarters.select(*group_columns, "cnpj_basico").distinct(),
        regime_flags(registry),
        ["year", "month", "cnpj_basico"],
    )
    counts = companies.groupBy(*group_columns).agg(
        count("*").alias("companies"),
        *(count_if(f"in_{regime}").alias(f"{regime}_companies") for regime in REGIMES),
    )
    return counts.selectExpr(
        "*",
        *(f"{regime}_companies / companies AS {regime}_share" for regime in REGIMES),
    )


def tax_regime_members_by_year(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    first_year: int = 2007,
    last_year: int = 2023,
) -> DataFrame:
    """Count year-end members, entries and exits per regime and year from the dates in one snapshot.

    Each company's years are encoded as a bitmask, so it is shuffled once rather than once per
    year, and overlapping membership intervals are counted once.
    """
    num_years = last_year - first_year + 1
    if num_years < 1:
        raise ValueError("the last year lies before the first")
    if num_years > _YEARS_PER_MASK:
        return union_by_name(
            tax_regime_members_by_year(
                spark,
                source,
                year,
                month,
                start,
                min(start + _YEARS_PER_MASK - 1, last_year),
            )
            for start in range(first_year, last_year + 1, _YEARS_PER_MASK)
        )

    def mask_before(year_sql: str) -> str:
        """Return SQL for a bitmask of the years before ``year_sql``."""
        return f"(shiftleft(1L, least(greatest({year_sql} - {first_year}, 0), {num_years})) - 1)"

    stack_args = ", ".join(
        f"'{regime}', year(data_de_opcao_pelo_{regime}), year(data_de_exclusao_do_{regime})"
        for regime in REGIMES
    )
    memberships = Registry(spark, source).at(year, month).keyed(TAX_REGIMES)
    memberships = memberships.selectExpr(
        "cnpj_basico", f"stack({len(REGIMES)}, {stack_args}) AS (regime, entry, exit)"
    )
    memberships = memberships.filter("entry IS NOT NULL").fillna(
        last_year + 1, ["exit"]
    )
    masks = {
        "members": f"{mask_before('exit')} & ~{mask_before('entry')}",
        "entries": f"{mask_before('entry + 1')} & ~{mask_before('entry')}",
        "exits": f"{mask_before('exit + 1')} & ~{mask_before('exit')}",
    }
    company_masks = memberships.groupBy("regime", "cnpj_basico").agg(
        *(expr(f"bit_or({sql}) AS {name}") for name, sql in masks.items())
    )
    mask_counts = company_masks.groupBy("regime", *masks).count()
    zero_counts = spark.range(1, numPartitions=1).select(
        explode(lit(list(REGIMES))).alias("regime"),
        *(lit(0).cast("long").alias(name) for name in (*masks, "count")),
    )
    yearly = union_by_name([mask_counts, zero_counts]).withColumn(
        "calendar_year", explode(sequence(lit(first_year), lit(last_year)))
    )
    return yearly.groupBy("regime", "calendar_year").agg(
        *(
            expr(
                f"sum(count * bit_get({name}, calendar_year - {first_year})) AS {name}"
            )
            for name in masks
        )
    )
